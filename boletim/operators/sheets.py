"""Clean, typed forms of the catalog sheets and the seeded students.

These are pure DataFrame transforms; the silver jobs in
:mod:`boletim.plans.silver` validate and write them. Nothing is filtered
or deduplicated: repeated sheet rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.casts import blank_to_zero, cast_int_strict, parse_iso_date, parse_mixed_date
from boletim.functions.text import clean_text

COURSE_COLUMNS = ["id_curso", "nome_curso", "area_conhecimento"]
SUBJECT_COLUMNS = [
    "id_disciplina",
    "id_curso",
    "nome_disciplina",
    "sigla",
    "dia_semana",
    "carga_horaria",
    "avaliacao",
]
CLASS_COLUMNS = ["id_turma", "nome_turma", "data_inicio", "data_fim", "codigo_curso"]


def clean_courses(cursos: DataFrame) -> DataFrame:
    """Courses with cleaned names and area."""
    return cursos.select(
        F.col("id_curso").cast("long").alias("id_curso"),
        clean_text("nome_curso").alias("nome_curso"),
        clean_text("area_conhecimento").alias("area_conhecimento"),
    )


def clean_subjects(disciplinas: DataFrame) -> DataFrame:
    """Subjects with cleaned text, strict integer workload and planned
    assessment count (blank or NULL gives 0)."""
    return disciplinas.select(
        F.col("id_disciplina").cast("long").alias("id_disciplina"),
        F.col("id_curso").cast("long").alias("id_curso"),
        clean_text("nome_disciplina").alias("nome_disciplina"),
        clean_text("sigla").alias("sigla"),
        F.col("dia_semana").cast("long").alias("dia_semana"),
        cast_int_strict(F.col("carga_horaria").cast("string"), "carga_horaria").alias("carga_horaria"),
        blank_to_zero(F.col("avaliacao").cast("string"), "avaliacao").alias("avaliacao"),
    )


def _whole_number_errors(*columns: str) -> dict[str, object]:
    """Rows whose value in a column is not a whole number, by column."""
    return {c: F.col(c).isNotNull() & F.col(c).cast("string").try_cast("long").isNull() for c in columns}


def course_cast_errors(cursos: DataFrame) -> dict[str, object]:
    """Bad-row conditions of :func:`clean_courses`."""
    return _whole_number_errors("id_curso")


def subject_cast_errors(disciplinas: DataFrame) -> dict[str, object]:
    """Bad-row conditions of :func:`clean_subjects`, for validation
    before anything is written."""
    hours = F.col("carga_horaria").cast("string")
    planned = F.col("avaliacao").cast("string")
    integer = r"^\s*[+-]?[0-9]+\s*$"
    return _whole_number_errors("id_disciplina", "id_curso", "dia_semana") | {
        "carga_horaria": hours.isNull() | ~hours.rlike(integer)
        | F.trim(hours).try_cast("long").isNull(),
        "avaliacao": planned.isNotNull() & (F.trim(planned) != "")
        & (~planned.rlike(integer) | F.trim(planned).try_cast("long").isNull()),
    }


def typed_classes(turmas: DataFrame) -> DataFrame:
    """Classes with real dates and the name left as it is."""
    return turmas.select(
        F.col("id_turma").cast("long").alias("id_turma"),
        F.col("nome_turma"),
        parse_iso_date(F.col("data_inicio").cast("string"), "data_inicio").alias("data_inicio"),
        parse_iso_date(F.col("data_fim").cast("string"), "data_fim").alias("data_fim"),
        F.col("codigo_curso").cast("long").alias("codigo_curso"),
    )


def clean_classes(turmas: DataFrame) -> DataFrame:
    """Classes with real dates (parsed before cleaning, which would delete
    the hyphens) and a cleaned name."""
    return typed_classes(turmas).withColumn("nome_turma", clean_text("nome_turma"))


def _date_error(c):
    text = F.when(F.trim(c) != "", c)
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    return text.isNotNull() & iso.isNull()


def class_cast_errors(turmas: DataFrame) -> dict[str, object]:
    """Bad-row conditions of :func:`clean_classes`."""
    return _whole_number_errors("id_turma", "codigo_curso") | {
        "data_inicio": _date_error(F.col("data_inicio").cast("string")),
        "data_fim": _date_error(F.col("data_fim").cast("string")),
    }


def typed_students(alunos: DataFrame) -> DataFrame:
    """Students with the seeded birth-date text parsed (ISO or compact)."""
    return alunos.select(
        F.col("id").cast("long").alias("id"),
        F.col("nome"),
        parse_mixed_date(F.col("data_nascimento").cast("string"), "data_nascimento").alias(
            "data_nascimento"
        ),
    )


def student_date_errors(alunos: DataFrame):
    c = F.col("data_nascimento").cast("string")
    text = F.when(F.trim(c) != "", c)
    iso = F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    compact = F.when(text.rlike(r"^[0-9]{8}$"), F.try_to_date(text, "yyyyMMdd"))
    return text.isNotNull() & F.coalesce(iso, compact).isNull()


def first_errors(df: DataFrame, checks: dict[str, object]) -> dict[str, int]:
    """Count the rows failing each check in one pass; only failing checks
    are returned."""
    if not checks:
        return {}
    row = df.agg(
        *[F.sum(F.when(cond, 1).otherwise(0)).alias(name) for name, cond in checks.items()]
    ).first()
    return {name: int(row[name] or 0) for name in checks if (row[name] or 0) > 0}


def require_valid(df: DataFrame, checks: dict[str, object], table: str) -> None:
    """Raise before any write when a strict cast would fail."""
    bad = first_errors(df, checks)
    if bad:
        detail = ", ".join(f"{k}: {v} rows" for k, v in bad.items())
        raise ValueError(f"{table}: values that do not parse ({detail})")
