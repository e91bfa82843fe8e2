"""Attendance reports over the raw lesson records.

The lesson table is the largest one, and one shared subject holds about
a tenth of its rows. Reports keyed by subject alone therefore aggregate
map-side first (the hot subject collapses to one partial row per task);
reports that need a per-series order partition by enrollment and
subject, which spreads the hot subject over all tasks.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.functions.dates import as_of_date
from boletim.operators.joins import sized_broadcast
from boletim.operators.status import PAIR_KEYS

MICROS_PER_DAY = 86_400_000_000


def _flag():
    return F.col("presente").cast("boolean")


def lesson_start_micros(day) -> object:
    """Microseconds since the epoch of 00:00 UTC on ``day``, independent of
    the session time zone."""
    return F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY)


def running_enrollments(enrollments: DataFrame, classes: DataFrame, as_of) -> DataFrame:
    """Distinct enrollment ids with a class row running on ``as_of``
    (``data_inicio <= as_of <= data_fim``; NULL dates never run)."""
    day = as_of_date(as_of)
    running_classes = sized_broadcast(
        classes.where((F.col("data_inicio") <= day) & (day <= F.col("data_fim"))).select("id_turma").distinct()
    )
    return enrollments.select("id_matricula", "id_turma").join(
        running_classes, "id_turma", "left_semi"
    ).select("id_matricula").distinct()


def early_warning(
    lessons: DataFrame,
    enrollments: DataFrame,
    classes: DataFrame,
    as_of: str | dt.date,
    numerator: int = 7,
    denominator: int = 10,
) -> DataFrame:
    """Running enrollments whose attendance so far in a subject is below
    ``numerator / denominator``."""
    day = as_of_date(as_of)
    flag = _flag()
    so_far = (
        lessons.where(
            F.col("id_disciplina").isNotNull() & (F.col("data_aula") <= day) & flag.isNotNull()
        )
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count(F.lit(1)).alias("aulas"),
            F.count(F.when(flag, 1)).alias("presencas"),
        )
        .where(F.col("presencas") * F.lit(denominator) < F.col("aulas") * F.lit(numerator))
    )
    running = running_enrollments(enrollments, classes, as_of)
    return so_far.join(running, "id_matricula", "left_semi").select(
        *PAIR_KEYS, "aulas", "presencas", (F.col("presencas") / F.col("aulas")).alias("taxa")
    )


def absence_streaks(lessons: DataFrame, min_run: int = 3) -> DataFrame:
    """Pairs with at least ``min_run`` consecutive missed lessons.

    A lesson date is known when it has a non-NULL flag, and absent when all
    its non-NULL flags are false; records without a date have no place in
    the order and are left out. Runs are counted over known lessons in
    date order; dates with only NULL flags are skipped. Records are first
    reduced map-side to one row per (enrollment, subject, date), so even a
    pair holding a large share of the records reaches the window as one
    row per lesson date; the window and the run aggregation then share one
    shuffle by (enrollment, subject).
    """
    flag = _flag()
    known = (
        lessons.where(
            F.col("id_matricula").isNotNull()
            & F.col("id_disciplina").isNotNull()
            & F.col("data_aula").isNotNull()
            & flag.isNotNull()
        )
        .select(*PAIR_KEYS, "data_aula", flag.cast("int").alias("_p"))
        .groupBy(*PAIR_KEYS, "data_aula")
        .agg(F.max("_p").alias("_present"))
    )
    series = Window.partitionBy(*PAIR_KEYS).orderBy("data_aula").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Absent lessons of one run share the count of present lessons seen so far.
    runs = (
        known.withColumn("_island", F.sum("_present").over(series))
        .where(F.col("_present") == 0)
        .groupBy(*PAIR_KEYS, "_island")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("data_aula").alias("_start"))
    )
    best = runs.groupBy(*PAIR_KEYS).agg(
        F.max(F.struct(F.col("_len"), F.negative(F.unix_date("_start")).alias("_neg"))).alias("_b")
    )
    return best.select(
        *PAIR_KEYS,
        F.col("_b._len").cast("long").alias("maior_sequencia"),
        F.date_from_unix_date(F.negative(F.col("_b._neg"))).alias("inicio"),
    ).where(F.col("maior_sequencia") >= min_run)


def weekly_attendance_series(lessons: DataFrame) -> DataFrame:
    """Per subject and week (Monday on or before the lesson): records with
    a flag, attended lessons and their share."""
    flag = _flag()
    week = F.date_trunc("week", F.col("data_aula")).cast("date")
    return (
        lessons.groupBy("id_disciplina", week.alias("semana"))
        .agg(F.count(flag).alias("registros"), F.count(F.when(flag, 1)).alias("presencas"))
        .withColumn(
            "taxa", F.when(F.col("registros") > 0, F.col("presencas") / F.col("registros")).cast("double")
        )
    )


def lesson_weekday_mismatch(lessons: DataFrame, subjects: DataFrame) -> DataFrame:
    """Per subject, lesson records whose date is not on a scheduled weekday
    of some subject row (0 = Monday)."""
    schedule = sized_broadcast(
        subjects.where(F.col("id_disciplina").isNotNull() & F.col("dia_semana").isNotNull())
        .select("id_disciplina", F.col("dia_semana").cast("long").alias("_dia"))
        .distinct()
    )
    cond = (lessons["id_disciplina"] == schedule["id_disciplina"]) & (
        F.weekday(lessons["data_aula"]).cast("long") != schedule["_dia"]
    )
    return (
        lessons.where(F.col("data_aula").isNotNull())
        .join(schedule, cond, "left_semi")
        .groupBy("id_disciplina")
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.min("data_aula").alias("primeira"),
            F.max("data_aula").alias("ultima"),
        )
    )


def late_attendance_records(lessons: DataFrame, atraso_dias: int = 7) -> DataFrame:
    """Per subject: records, records entered more than ``atraso_dias`` days
    after 00:00 UTC of the lesson, and the worst delay in whole days."""
    delay = F.unix_micros(F.col("registrado_em")) - lesson_start_micros(F.col("data_aula"))
    limit = F.lit(int(atraso_dias) * MICROS_PER_DAY)
    return (
        lessons.select("id_disciplina", delay.alias("_d"))
        .groupBy("id_disciplina")
        .agg(
            F.count(F.lit(1)).alias("registros"),
            F.count(F.when(F.col("_d") > limit, 1)).alias("atrasados"),
            F.max("_d").alias("_max"),
        )
        .select(
            "id_disciplina",
            "registros",
            "atrasados",
            F.floor(F.col("_max") / F.lit(MICROS_PER_DAY)).cast("long").alias("atraso_max_dias"),
        )
    )
