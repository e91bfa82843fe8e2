"""Reports over the gold tables and verdicts.

All inputs are the lazy gold DataFrames of :mod:`boletim.operators.status`;
every report is one or two aggregations whose partial step runs map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators.enrollments import distinct_by_enrollment
from boletim.operators.status import FAILED, PAIR_KEYS, PASSED


def _ratio(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def enrollment_summary(verdicts: DataFrame) -> DataFrame:
    """One verdict per enrollment: it passes only when every subject it
    has a verdict for passes (a NULL subject counts as one subject)."""
    per_subject = verdicts.groupBy(*PAIR_KEYS).agg(
        F.min(F.when(F.col("situacao_final") == PASSED, 1).otherwise(0)).alias("_ok")
    )
    return (
        per_subject.groupBy("id_matricula")
        .agg(F.count(F.lit(1)).alias("disciplinas"), F.sum("_ok").cast("long").alias("aprovadas"))
        .withColumn(
            "situacao",
            F.when(F.col("aprovadas") == F.col("disciplinas"), F.lit(PASSED)).otherwise(F.lit(FAILED)),
        )
    )


def course_pass_rates(grade_gold: DataFrame, attendance_gold: DataFrame) -> DataFrame:
    """Per course name: rows and passes of each gold table and the pass
    share; a course on one side only has zero counts on the other."""

    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("nome_curso").agg(
            F.count(F.lit(1)).alias(f"{prefix}_linhas"),
            F.sum(F.when(F.col("situacao") == PASSED, 1).otherwise(0)).cast("long").alias(
                f"{prefix}_aprovadas"
            ),
        )

    g = side(grade_gold, "notas").withColumnRenamed("nome_curso", "_g")
    a = side(attendance_gold, "presenca").withColumnRenamed("nome_curso", "_a")
    joined = g.join(a, g["_g"].eqNullSafe(a["_a"]), "full")
    zero = F.lit(0).cast("long")
    return joined.select(
        F.coalesce("_g", "_a").alias("nome_curso"),
        F.coalesce("notas_linhas", zero).alias("notas_linhas"),
        F.coalesce("notas_aprovadas", zero).alias("notas_aprovadas"),
        _ratio("notas_aprovadas", "notas_linhas").alias("taxa_notas"),
        F.coalesce("presenca_linhas", zero).alias("presenca_linhas"),
        F.coalesce("presenca_aprovadas", zero).alias("presenca_aprovadas"),
        _ratio("presenca_aprovadas", "presenca_linhas").alias("taxa_presenca"),
    )


def subject_pass_rates(verdicts: DataFrame) -> DataFrame:
    """Per subject (NULL as one group): verdict rows, passes and the pass
    share, to spot subjects that fail most of their students."""
    return (
        verdicts.groupBy("id_disciplina")
        .agg(
            F.count(F.lit(1)).alias("veredictos"),
            F.count(F.when(F.col("situacao_final") == PASSED, 1)).alias("aprovados"),
        )
        .withColumn("taxa_aprovacao", _ratio("aprovados", "veredictos"))
    )


def class_pass_rates(verdicts: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per class: verdicts of its enrollments and the pass share. A verdict
    counts once per distinct (enrollment, class) pair of its enrollment."""
    pairs = distinct_by_enrollment(enrollments, ["id_matricula", "id_turma"])
    # Reduce verdicts to per-enrollment counts before the join, so the
    # shuffle join moves one row per enrollment.
    per_enrollment = verdicts.groupBy("id_matricula").agg(
        F.count(F.lit(1)).alias("_v"),
        F.sum(F.when(F.col("situacao_final") == PASSED, 1).otherwise(0)).alias("_p"),
    )
    return (
        per_enrollment.join(pairs, "id_matricula", "inner")
        .groupBy("id_turma")
        .agg(F.sum("_v").cast("long").alias("veredictos"), F.sum("_p").cast("long").alias("aprovados"))
        .withColumn("taxa_aprovacao", _ratio("aprovados", "veredictos"))
    )


def student_transcript(paired: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Each grade status row (paired with attendance as in the verdict)
    under every real student of its enrollment."""
    pairs = distinct_by_enrollment(
        enrollments.where(F.col("id_matricula").isNotNull() & F.col("id_aluno").isNotNull()),
        ["id_matricula", "id_aluno"],
    )
    return paired.join(pairs, "id_matricula", "inner").select(
        "id_aluno", "id_matricula", "id_disciplina", "nome_curso", "nota", "presenca", "situacao_final"
    )


def grade_attendance_correlation(grade_gold: DataFrame, attendance_gold: DataFrame) -> DataFrame:
    """Per course name, Pearson correlation of mean grade and attendance
    rate over matching groups; NULL below two pairs or with a constant
    side."""
    g = grade_gold.where(F.col("nota").isNotNull()).select(*PAIR_KEYS, "nome_curso", "nota")
    a = attendance_gold.where(F.col("presenca").isNotNull()).select(
        *PAIR_KEYS, F.col("nome_curso").alias("_n"), "presenca"
    )
    cond = [g[k] == a[k] for k in PAIR_KEYS] + [g["nome_curso"].eqNullSafe(a["_n"])]
    pairs = g.join(a, cond, "inner").select(g["nome_curso"], "nota", "presenca")
    stats = pairs.groupBy("nome_curso").agg(
        F.count(F.lit(1)).alias("pares"),
        F.corr("nota", "presenca").alias("_r"),
        F.var_pop("nota").alias("_vx"),
        F.var_pop("presenca").alias("_vy"),
    )
    defined = (F.col("pares") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return stats.select(
        "nome_curso", "pares", F.when(defined, F.col("_r")).cast("double").alias("correlacao")
    )


def fact_pair_reconcile(
    registrations: DataFrame, grades: DataFrame, lessons: DataFrame
) -> DataFrame:
    """Which sources hold each (enrollment, subject) pair. One shuffle: the
    three key sets are unioned with source flags and reduced together."""

    def keyed(df: DataFrame, flag: int) -> DataFrame:
        return (
            df.select(*PAIR_KEYS)
            .where(F.col("id_matricula").isNotNull() & F.col("id_disciplina").isNotNull())
            .withColumn("_src", F.lit(flag))
        )

    flags = keyed(registrations, 1).unionByName(keyed(grades, 2)).unionByName(keyed(lessons, 4))
    merged = flags.groupBy(*PAIR_KEYS).agg(F.bit_or("_src").alias("_s"))
    return merged.select(
        *PAIR_KEYS,
        ((F.col("_s") % 2) == 1).alias("inscrita"),
        ((F.floor(F.col("_s") / 2) % 2) == 1).alias("tem_notas"),
        ((F.floor(F.col("_s") / 4) % 2) == 1).alias("tem_aulas"),
    )
