"""Data-quality checks: quarantine of fact rows, repeats and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.text import name_key
from boletim.operators.attendance import lesson_start_micros
from boletim.operators.joins import left_join_keyed, sized_broadcast
from boletim.operators.status import valid_grade

GRADE_COLUMNS = ["id_matricula", "id_disciplina", "titulo", "nota", "lancado_em"]
LESSON_COLUMNS = ["id_matricula", "id_disciplina", "data_aula", "presente", "registrado_em"]


def _foreign_key_flags(facts: DataFrame, subjects: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Adds ``_subject_ok`` and ``_enrollment_ok``. The subject ids are a
    small broadcast; the enrollment ids are joined by a shuffle on the
    enrollment id, which spreads the hot subject over all tasks."""
    subject_ids = sized_broadcast(
        subjects.select("id_disciplina").where(F.col("id_disciplina").isNotNull()).distinct()
        .withColumn("_subject_ok", F.lit(True))
    )
    enrollment_ids = (
        enrollments.select("id_matricula").where(F.col("id_matricula").isNotNull()).distinct()
        .withColumn("_enrollment_ok", F.lit(True))
    )
    return left_join_keyed(facts.join(subject_ids, "id_disciplina", "left"), enrollment_ids, "id_matricula")


def _first_reason(checks: list[tuple[str, object]]):
    expr = None
    for name, cond in checks:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def tag_grades(grades: DataFrame, subjects: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Grade rows with ``motivo``, the first check each fails (NULL when it
    passes them all): null_key, unknown_subject, unknown_enrollment,
    missing_grade, out_of_range."""
    nota = F.col("nota")
    flagged = _foreign_key_flags(grades.select(*GRADE_COLUMNS), subjects, enrollments)
    reason = _first_reason(
        [
            ("null_key", F.col("id_matricula").isNull() | F.col("id_disciplina").isNull()),
            ("unknown_subject", F.col("_subject_ok").isNull()),
            ("unknown_enrollment", F.col("_enrollment_ok").isNull()),
            ("missing_grade", ~valid_grade(nota)),
            ("out_of_range", (nota < 0) | (nota > 10)),
        ]
    )
    return flagged.select(*GRADE_COLUMNS, reason.alias("motivo"))


def tag_lessons(lessons: DataFrame, subjects: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Lesson rows with ``motivo``: null_key, unknown_subject,
    unknown_enrollment, missing_flag, entered_before_lesson (recorded
    before 00:00 UTC of the lesson day)."""
    flagged = _foreign_key_flags(lessons.select(*LESSON_COLUMNS), subjects, enrollments)
    before = F.unix_micros(F.col("registrado_em")) < lesson_start_micros(F.col("data_aula"))
    reason = _first_reason(
        [
            ("null_key", F.col("id_matricula").isNull() | F.col("id_disciplina").isNull()),
            ("unknown_subject", F.col("_subject_ok").isNull()),
            ("unknown_enrollment", F.col("_enrollment_ok").isNull()),
            ("missing_flag", F.col("presente").isNull()),
            ("entered_before_lesson", before),
        ]
    )
    return flagged.select(*LESSON_COLUMNS, reason.alias("motivo"))


def with_part(tagged: DataFrame) -> DataFrame:
    """Adds ``parte``: ``validas`` for rows that pass all checks and
    ``quarentena`` for the others."""
    return tagged.withColumn("parte", F.when(F.col("motivo").isNull(), "validas").otherwise("quarentena"))


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, distinct whole rows (NULL equals NULL, NaN equals
    NaN, text compared exactly) and repeats."""
    parts = []
    for name, df in tables.items():
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
        parts.append(
            counted.agg(
                F.sum("_c").cast("long").alias("linhas"), F.count(F.lit(1)).alias("linhas_distintas")
            ).select(F.lit(name).alias("tabela"), "linhas", "linhas_distintas")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "tabela",
        F.coalesce("linhas", F.lit(0).cast("long")).alias("linhas"),
        "linhas_distintas",
        (F.coalesce("linhas", F.lit(0).cast("long")) - F.col("linhas_distintas")).alias("repetidas"),
    )


def duplicate_students(students: DataFrame) -> DataFrame:
    """Students sharing a non-empty name key and a birth date with another
    id: ``grupo`` is the smallest id of the group, ``copias`` its size."""
    keyed = students.select(
        "id", name_key("nome").alias("chave"), "data_nascimento"
    ).where((F.col("chave") != "") & F.col("data_nascimento").isNotNull())
    # Group sizes combine map-side; joining them back lets AQE split a
    # very common (name, birth date) pair instead of one task holding it.
    groups = (
        keyed.groupBy("chave", "data_nascimento")
        .agg(F.count("id").alias("copias"), F.min("id").alias("grupo"))
        .where(F.col("copias") >= 2)
    )
    return keyed.join(groups, ["chave", "data_nascimento"], "inner").select(
        "id", "chave", "data_nascimento", "grupo", "copias"
    )


def assessment_date_clashes(assessments: DataFrame) -> DataFrame:
    """Class days with assessments of two or more distinct subjects."""
    return (
        assessments.where(F.col("id_turma").isNotNull() & F.col("data_avaliacao").isNotNull())
        .groupBy("id_turma", "data_avaliacao")
        .agg(
            F.count_distinct("id_disciplina").alias("disciplinas"),
            F.count(F.lit(1)).alias("avaliacoes"),
        )
        .where(F.col("disciplinas") >= 2)
    )


def assessment_outside_class(assessments: DataFrame, classes: DataFrame) -> DataFrame:
    """Distinct planned assessments dated before their class starts or
    after it ends, once per class row of equal id."""
    cls = sized_broadcast(classes.select("id_turma", "data_inicio", "data_fim"))
    d = F.col("data_avaliacao")
    return (
        assessments.select("id_turma", "id_disciplina", "data_avaliacao", "titulo")
        .distinct()
        .join(cls, "id_turma", "inner")
        .where((d < F.col("data_inicio")) | (d > F.col("data_fim")))
    )
