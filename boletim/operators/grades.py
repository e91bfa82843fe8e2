"""Grade reports over the raw grade rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.enrollments import distinct_by_enrollment
from boletim.operators.joins import sized_broadcast
from boletim.operators.status import GRADE_SCALE, PAIR_KEYS, exact_total, grade_parts, sum_grade_parts, valid_grade


def valid_grades(grades: DataFrame, require_subject: bool = True) -> DataFrame:
    """Grade rows with a non-NULL, non-NaN grade from 0 to 10 inclusive
    (and a non-NULL subject unless ``require_subject`` is False)."""
    nota = F.col("nota")
    cond = valid_grade(nota) & (nota >= 0) & (nota <= 10)
    if require_subject:
        cond = cond & F.col("id_disciplina").isNotNull()
    return grades.where(cond)


def subject_grade_stats(grades: DataFrame) -> DataFrame:
    """Per subject: count, distinct graded enrollments, mean, extremes and
    sample standard deviation of the valid grades."""
    return valid_grades(grades).groupBy("id_disciplina").agg(
        F.count("nota").alias("notas"),
        F.count_distinct("id_matricula").alias("matriculas"),
        F.avg("nota").alias("media"),
        F.min("nota").alias("minima"),
        F.max("nota").alias("maxima"),
        F.stddev_samp("nota").alias("desvio"),
    )


def grade_histogram(grades: DataFrame) -> DataFrame:
    """Valid grades per subject in one-point bands 0 to 9 (10 falls in 9)."""
    band = F.least(F.floor("nota"), F.lit(9)).cast("int")
    return (
        valid_grades(grades)
        .groupBy("id_disciplina", band.alias("faixa"))
        .agg(F.count(F.lit(1)).alias("notas"))
    )


def approx_grade_quantiles(grades: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of the valid grades per
    subject; both are grades that occur in the subject.

    A quantile sketch, merged map-side, proposes a grade ``v`` per subject
    and level. Grades repeat a lot, so the number of grades at or below
    ``v`` can overshoot the target rank by a whole run of ties; a second
    aggregation counts the grades below and at or below ``v`` and finds the
    largest grade below it, and the one of the two whose count at or below
    lies closer to the target rank is returned. Both passes combine
    map-side; only one row per subject is broadcast between them."""
    valid = valid_grades(grades).select("id_disciplina", "nota")
    levels = [0.5, 0.9]
    sketch = valid.groupBy("id_disciplina").agg(
        F.count("nota").alias("notas"), F.percentile_approx("nota", levels, accuracy).alias("_q")
    )
    proposals = sized_broadcast(
        sketch.select("id_disciplina", "notas", *[F.col("_q")[i].alias(f"_v{i}") for i in range(len(levels))])
    )
    nota = F.col("nota")
    stats = []
    for i in range(len(levels)):
        v = F.col(f"_v{i}")
        stats += [
            F.count(F.when(nota < v, 1)).alias(f"_below{i}"),
            F.count(F.when(nota <= v, 1)).alias(f"_upto{i}"),
            F.max(F.when(nota < v, nota)).alias(f"_prev{i}"),
        ]
    counted = valid.join(proposals, "id_disciplina").groupBy("id_disciplina", "notas", "_v0", "_v1").agg(*stats)

    def pick(i: int, level: float):
        target = F.col("notas") * F.lit(level)
        prev_better = F.col(f"_prev{i}").isNotNull() & (
            F.abs(F.col(f"_below{i}") - target) < F.abs(F.col(f"_upto{i}") - target)
        )
        return F.when(prev_better, F.col(f"_prev{i}")).otherwise(F.col(f"_v{i}"))

    return counted.select("id_disciplina", "notas", pick(0, 0.5).alias("mediana"), pick(1, 0.9).alias("p90"))


def assessment_coverage(grades: DataFrame, subjects: DataFrame) -> DataFrame:
    """Planned assessments (largest ``avaliacao`` of the subject) against
    the valid grades recorded per enrollment and subject."""
    planned = sized_broadcast(
        subjects.groupBy("id_disciplina").agg(F.max("avaliacao").alias("previstas"))
    )
    recorded = (
        grades.where(F.col("id_matricula").isNotNull() & F.col("id_disciplina").isNotNull())
        .groupBy(*PAIR_KEYS)
        .agg(F.count(F.when(valid_grade(F.col("nota")), 1)).alias("lancadas"))
    )
    return recorded.join(planned, "id_disciplina", "left").select(
        *PAIR_KEYS,
        F.col("previstas").cast("long").alias("previstas"),
        "lancadas",
        (F.col("lancadas") - F.col("previstas")).cast("long").alias("diferenca"),
    )


def top_students_per_class(
    grades: DataFrame, enrollments: DataFrame, top: int = 3, buckets: int = 64
) -> DataFrame:
    """The ``top`` best students of each class by mean valid grade, ties
    included: ``posicao`` is 1 plus the number of students of the class
    with a strictly higher mean.

    A class can hold very many students, so it is never ranked in one
    task. A row has ``posicao <= top`` exactly when its mean is at least
    the ``top``-th largest mean of the class (counting repeats). That cut
    value is found in two bounded steps: the best ``top`` means of each
    (class, hash bucket of student), then the best ``top`` of those per
    class (at most ``top * buckets`` rows). Rows above the cut (fewer than
    ``top`` per class) are ranked by a window; rows at the cut, however
    many tie there, rank one past the number of rows above it.
    """
    factor = 10**GRADE_SCALE
    triples = distinct_by_enrollment(enrollments, ["id_matricula", "id_turma", "id_aluno"])
    parts = valid_grades(grades, require_subject=False).select("id_matricula", *grade_parts(F.col("nota")))
    per_enrollment = sum_grade_parts(parts, ["id_matricula"])
    # One division for most means, so that equal ones are equal doubles.
    media = F.when(F.col("fine").isNull(), F.col("units") / (F.col("n") * F.lit(factor))).otherwise(
        exact_total(F.col("units"), F.col("fine")).cast("double") / F.col("n")
    )
    means = sum_grade_parts(
        per_enrollment.join(triples, "id_matricula", "inner"), ["id_turma", "id_aluno"]
    ).select("id_turma", "id_aluno", media.alias("media"))
    bucket = F.pmod(F.xxhash64("id_aluno"), F.lit(buckets))
    by_bucket = Window.partitionBy("id_turma", "_b").orderBy(F.col("media").desc())
    local_best = (
        means.withColumn("_b", bucket)
        .withColumn("_r", F.row_number().over(by_bucket))
        .where(F.col("_r") <= top)
    )
    by_class = Window.partitionBy("id_turma").orderBy(F.col("media").desc())
    cuts = (
        local_best.withColumn("_r", F.row_number().over(by_class))
        .where(F.col("_r") <= top)
        .groupBy("id_turma")
        .agg(F.min("media").alias("_cut"))
        .withColumnRenamed("id_turma", "_t")
    )
    candidates = means.join(
        sized_broadcast(cuts), F.col("id_turma").eqNullSafe(F.col("_t")), "inner"
    ).where(F.col("media") >= F.col("_cut"))
    # Fewer than ``top`` rows of a class lie strictly above its cut, so
    # only they are ranked by a window. Every row at the cut, however many
    # tie there, ranks one past the count of rows above it.
    above = candidates.where(F.col("media") > F.col("_cut")).select("id_turma", "id_aluno", "media")
    ranked_above = above.withColumn(
        "posicao", F.rank().over(Window.partitionBy("id_turma").orderBy(F.col("media").desc()))
    )
    counts_above = above.groupBy(F.col("id_turma").alias("_t")).agg(F.count(F.lit(1)).alias("_k"))
    at_cut = (
        candidates.where(F.col("media") == F.col("_cut"))
        .select("id_turma", "id_aluno", "media")
        .join(sized_broadcast(counts_above), F.col("id_turma").eqNullSafe(F.col("_t")), "left")
        .select("id_turma", "id_aluno", "media", (F.coalesce(F.col("_k"), F.lit(0)) + 1).alias("posicao"))
    )
    return ranked_above.unionByName(at_cut).select(
        "id_turma", "id_aluno", "media", F.col("posicao").cast("long")
    )
