"""Student reports, and students registered twice merged into one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.dates import age_flag, age_years
from boletim.functions.text import ascii_fold, clean_text, strip_symbols
from boletim.operators.enrollments import ENROLLMENT_COLUMNS
from boletim.operators.joins import left_join_keyed
from boletim.operators.quality import duplicate_students
from boletim.operators.report_sql import DUPLICATE_STUDENTS_SQL


def student_age_flag(students: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Age on ``as_of`` (days / 365.25, rounded down) and the valid-age flag."""
    age = age_years(F.col("data_nascimento"), as_of)
    return students.select("id", age.alias("idade")).withColumn("idade_valida", age_flag(F.col("idade")))


def age_distribution(students: DataFrame, as_of: str | dt.date | None = None) -> DataFrame:
    """Students per age on ``as_of``, with the flag of that age."""
    return (
        student_age_flag(students, as_of)
        .groupBy("idade")
        .agg(F.count(F.lit(1)).alias("alunos"))
        .withColumn("idade_valida", age_flag(F.col("idade")))
    )


def clean_student_names(alunos: DataFrame) -> DataFrame:
    return alunos.select(F.col("id").cast("long"), clean_text("nome").alias("nome_limpo"))


def ascii_fold_subjects(disciplinas: DataFrame) -> DataFrame:
    return disciplinas.select(
        F.col("id_disciplina").cast("long"), ascii_fold("nome_disciplina").alias("nome_ascii")
    )


def strip_symbols_classes(turmas: DataFrame) -> DataFrame:
    return turmas.select(F.col("id_turma").cast("long"), strip_symbols("nome_turma").alias("nome_simples"))


def merge_students(students: DataFrame, enrollments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Students with one row for each person, the one with the smallest id,
    and the enrollments pointing to it, with the id they had before in
    ``id_aluno_original``.

    Who is one person is decided by :func:`duplicate_students`. Ids that no
    student has stay as they are. What is left has no duplicates, so merging
    it again changes nothing."""
    merged = duplicate_students(students).where("id <> grupo").select(F.col("id").alias("_merged_"), F.col("grupo").alias("_kept_"))
    people = students.join(merged, students["id"] == merged["_merged_"], "left_anti")
    moved = left_join_keyed(enrollments.select(*ENROLLMENT_COLUMNS), merged, "id_aluno", "_merged_")
    return people, moved.select(
        *[F.coalesce("_kept_", c).alias(c) if c == "id_aluno" else c for c in ENROLLMENT_COLUMNS],
        F.col("id_aluno").alias("id_aluno_original"),
    )


STUDENT_MERGE_SQL = f"""
SELECT m.id_matricula, m.id_turma, coalesce(d.grupo, m.id_aluno) AS id_aluno, m.data_matricula, m.situacao,
       m.data_situacao, m.id_aluno AS id_aluno_original
FROM matriculas m LEFT JOIN ({DUPLICATE_STUDENTS_SQL}) d ON m.id_aluno = d.id"""
