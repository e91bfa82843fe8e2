"""Enrollment versions, rosters and dropout reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.config import shared_dir
from boletim.operators.attendance import MICROS_PER_DAY
from boletim.operators.joins import left_join_keyed, sized_broadcast

ENROLLMENT_COLUMNS = [
    "id_matricula",
    "id_turma",
    "id_aluno",
    "data_matricula",
    "situacao",
    "data_situacao",
]
# Version order: the latest status date wins; ties go to the largest
# status, class, student and enrollment date, NULL lowest everywhere.
VERSION_ORDER = ["data_situacao", "situacao", "id_turma", "id_aluno", "data_matricula"]
DROPOUT = "Evadido"


def distinct_by_enrollment(enrollments: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct ``columns`` of the enrollments. Repeats are dropped
    map-side before the shuffle, so an id repeated very often never lands
    in one task whole."""
    return enrollments.select(*columns).distinct()


def latest_versions(enrollments: DataFrame) -> DataFrame:
    """One row per non-NULL ``id_matricula``: its newest version.

    ``max`` over a struct compares field by field with NULL lowest, which
    is exactly the version order; it is associative and idempotent, so the
    result does not depend on input order or batching, and the reduction
    runs map-side before the shuffle.
    """
    version = F.struct(*[F.col(c) for c in VERSION_ORDER])
    return (
        enrollments.where(F.col("id_matricula").isNotNull())
        .groupBy("id_matricula")
        .agg(F.max(version).alias("_v"))
        .select("id_matricula", *[F.col(f"_v.{c}").alias(c) for c in VERSION_ORDER])
        .select(*ENROLLMENT_COLUMNS)
    )


def status_history(enrollments: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every distinct version of each enrollment, numbered oldest first by
    the version order, with the status date of the next version
    (``vigente_ate``, NULL for the newest) and ``atual`` marking the
    version :func:`latest_versions` keeps.

    No enrollment id is numbered whole in one task. Repeats collapse
    map-side first; the distinct versions are then range-partitioned on
    ``(id_matricula, version order)``, which splits an id with very many
    versions over consecutive partitions. Each (partition, id) segment is
    numbered locally, and a small table of segment sizes and first status
    dates (at most one row per id and partition) gives every segment its
    offset and the next segment's first date. ``partitions`` sets the
    number of ranges (default: the session's shuffle partitions). The
    range-assigned rows are checkpointed eagerly, so calling this runs a
    job."""
    order = [F.col(c).asc_nulls_first() for c in VERSION_ORDER]
    distinct = (
        enrollments.where(F.col("id_matricula").isNotNull())
        .select(*ENROLLMENT_COLUMNS)
        .distinct()
    )
    range_keys = [F.col("id_matricula"), *order]
    ranged = (
        distinct.repartitionByRange(partitions, *range_keys)
        if partitions
        else distinct.repartitionByRange(*range_keys)
    ).withColumn("_p", F.spark_partition_id())
    # Range bounds come from a sample whose input order may vary between
    # runs; both branches below must see the same ranges, so the assigned
    # rows are written once to the shared checkpoint folder.
    shared_dir(enrollments.sparkSession)
    ranged = ranged.checkpoint(eager=True)

    local = Window.partitionBy("_p", "id_matricula").orderBy(*order)
    segment = Window.partitionBy("_p", "id_matricula")
    numbered = ranged.select(
        *ENROLLMENT_COLUMNS,
        "_p",
        F.row_number().over(local).alias("_r"),
        F.lead("data_situacao").over(local).alias("_next_local"),
        F.lead("id_matricula").over(local).isNotNull().alias("_more_local"),
        F.count(F.lit(1)).over(segment).alias("_n"),
    )
    # One head row per segment; both sides of the join below read the same
    # numbered rows, so they agree on the ranges.
    segments = numbered.where(F.col("_r") == 1).select(
        "_p", "id_matricula", "_n", F.col("data_situacao").alias("_first")
    )
    across = Window.partitionBy("id_matricula").orderBy("_p")
    offsets = segments.select(
        "_p",
        "id_matricula",
        F.coalesce(
            F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_off"),
        F.lead("_first").over(across).alias("_next_segment"),
        F.lead("_p").over(across).isNotNull().alias("_more_segments"),
    )
    return numbered.drop("_n").join(offsets, ["_p", "id_matricula"]).select(
        "id_matricula",
        (F.col("_off") + F.col("_r")).cast("long").alias("versao"),
        *ENROLLMENT_COLUMNS[1:],
        F.when(F.col("_more_local"), F.col("_next_local"))
        .otherwise(F.col("_next_segment"))
        .alias("vigente_ate"),
        (~F.col("_more_local") & ~F.col("_more_segments")).alias("atual"),
    )


def grades_by_enrollment_version(grades: DataFrame, history: DataFrame) -> DataFrame:
    """Every grade row with the enrollment version in force when it was posted:
    of the versions in ``history`` (see :func:`status_history`) dated on or
    before that day in UTC, the one with the highest number. A version without
    a date counts as older than all others. Grades posted before the first
    version, or without enrollment or posting time, have NULLs.

    The search runs on one row per enrollment and day, on both sides, so an
    enrollment with very many grades or versions gives its task no more rows
    than the calendar has days. Its grades then meet the answers by enrollment
    and day, spread over tasks."""
    micros = F.unix_micros("lancado_em")
    day = F.date_from_unix_date(((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))
    posted = grades.withColumn("_day", day)
    version = F.struct("versao", "id_turma", "situacao", "data_situacao")
    versions = history.groupBy("id_matricula", F.col("data_situacao").alias("_day")).agg(F.max(version).alias("_version"))
    asked = posted.where("id_matricula is not null and _day is not null").select("id_matricula", "_day").distinct()
    events = versions.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    # On one day, the versions come before the question.
    so_far = Window.partitionBy("id_matricula").orderBy(F.col("_day").asc_nulls_first(), "_asked").rowsBetween(Window.unboundedPreceding, 0)
    key = F.concat("id_matricula", F.lit(" "), "_day")
    answers = events.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("_asked").select(key.alias("_answer"), "_version")
    return left_join_keyed(posted.withColumn("_posted", key), answers, "_posted", "_answer").select(*grades.columns, "_version.*")


def merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the current-enrollments table: a row replaces
    the stored one only when it is newer by the version order."""
    rows = batch.select(*ENROLLMENT_COLUMNS)
    if current is not None:
        rows = current.select(*ENROLLMENT_COLUMNS).unionByName(rows)
    return latest_versions(rows)


def _class_courses(classes: DataFrame) -> DataFrame:
    return sized_broadcast(
        classes.select("id_turma", F.col("codigo_curso").alias("id_curso"))
        .where(F.col("id_turma").isNotNull())
        .distinct()
    )


def dropout_by_course(current: DataFrame, classes: DataFrame) -> DataFrame:
    """Per course: current enrollments and the share whose status is
    exactly 'Evadido'."""
    return (
        current.join(_class_courses(classes), "id_turma", "inner")
        .groupBy("id_curso")
        .agg(
            F.count(F.lit(1)).alias("matriculas"),
            F.count(F.when(F.col("situacao") == DROPOUT, 1)).alias("evadidas"),
        )
        .withColumn("taxa_evasao", (F.col("evadidas") / F.col("matriculas")).cast("double"))
    )


def approx_distinct_students_per_course(
    enrollments: DataFrame, classes: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """HyperLogLog++ estimate of distinct students per course; sketches are
    merged map-side, so the cost does not grow with distinct counts."""
    return (
        enrollments.where(F.col("id_aluno").isNotNull())
        .select("id_turma", "id_aluno")
        .join(_class_courses(classes), "id_turma", "inner")
        .groupBy("id_curso")
        .agg(F.approx_count_distinct("id_aluno", rsd).cast("double").alias("alunos_aprox"))
    )


def class_roster_counts(enrollments: DataFrame) -> DataFrame:
    """Per class: rows, distinct enrollments and distinct students."""
    return enrollments.groupBy("id_turma").agg(
        F.count(F.lit(1)).alias("linhas"),
        F.count_distinct("id_matricula").alias("matriculas"),
        F.count_distinct("id_aluno").alias("alunos"),
    )


def repeat_enrollments(enrollments: DataFrame) -> DataFrame:
    """Students holding two or more enrollment ids in the same class."""
    return (
        enrollments.where(
            F.col("id_aluno").isNotNull() & F.col("id_turma").isNotNull() & F.col("id_matricula").isNotNull()
        )
        .groupBy("id_aluno", "id_turma")
        .agg(
            F.count_distinct("id_matricula").alias("matriculas"),
            F.min("data_matricula").alias("primeira"),
            F.max("data_matricula").alias("ultima"),
        )
        .where(F.col("matriculas") >= 2)
    )


def monthly_active_enrollments(current: DataFrame) -> DataFrame:
    """Monthly series of active enrollments and of active dropouts.

    Each enrollment adds +1 in its start month and -1 in the month after
    its status month, so the series is a running sum over months. The
    events reduce to one row per month map-side; only that month series
    (bounded by the calendar span, not by the data) is summed in order.
    """
    rows = current.where(F.col("data_matricula").isNotNull()).select(
        F.trunc("data_matricula", "month").alias("_start"),
        F.trunc("data_situacao", "month").alias("_end"),
        (F.col("situacao") == DROPOUT).alias("_drop"),
    )
    # An enrollment whose status month precedes its start month is never active.
    live = rows.where(F.col("_end").isNull() | (F.col("_end") >= F.col("_start")))
    drop = F.coalesce(F.col("_drop"), F.lit(False)).cast("int")
    starts = live.select(F.col("_start").alias("mes"), F.lit(1).alias("_a"), drop.alias("_e"))
    ends = live.where(F.col("_end").isNotNull()).select(
        F.add_months("_end", 1).alias("mes"), F.lit(-1).alias("_a"), (-drop).alias("_e")
    )
    deltas = starts.unionByName(ends).groupBy("mes").agg(F.sum("_a").alias("_a"), F.sum("_e").alias("_e"))
    span = rows.agg(
        F.min("_start").alias("_lo"), F.greatest(F.max("_start"), F.max("_end")).alias("_hi")
    )
    months = span.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("mes")
    )
    ordered = Window.orderBy("mes").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        months.join(deltas, "mes", "left")
        .select(
            "mes",
            F.sum(F.coalesce("_a", F.lit(0))).over(ordered).cast("long").alias("ativas"),
            F.sum(F.coalesce("_e", F.lit(0))).over(ordered).cast("long").alias("evadidas"),
        )
    )


def enrollment_date_anomalies(
    enrollments: DataFrame, classes: DataFrame, students: DataFrame
) -> DataFrame:
    """One row per (distinct enrollment row, failing reason)."""
    facts = sized_broadcast(
        classes.where(F.col("id_turma").isNotNull())
        .groupBy("id_turma")
        .agg(
            F.min("data_fim").alias("_min_fim"),
            F.max("data_inicio").alias("_max_inicio"),
            F.lit(True).alias("_known_class"),
        )
    )
    known_students = students.select(F.col("id").alias("id_aluno")).distinct().withColumn(
        "_known_student", F.lit(True)
    )
    rows = left_join_keyed(
        enrollments.select(*ENROLLMENT_COLUMNS).distinct().join(facts, "id_turma", "left"),
        known_students,
        "id_aluno",
    )
    dm, ds = F.col("data_matricula"), F.col("data_situacao")
    checks = [
        ("status_before_enrollment", ds < dm),
        ("status_after_class_end", ds > F.col("_min_fim")),
        ("enrollment_year_before_class", F.datediff(F.col("_max_inicio"), dm) > 365),
        ("blank_status", F.col("situacao").isNull() | (F.trim(F.regexp_replace("situacao", r"\s", " ")) == "")),
        ("missing_status_date", ds.isNull()),
        ("unknown_class", F.col("_known_class").isNull()),
        ("unknown_student", F.col("_known_student").isNull()),
    ]
    reasons = F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )
    return rows.select(*ENROLLMENT_COLUMNS, F.explode(reasons).alias("motivo"))
