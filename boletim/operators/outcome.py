"""The published outcome table: subject verdicts with class dates and the
student age check.

Two readings are offered. :func:`enrollment_outcome` keeps the original
rule: class and dates come from the assessment calendar joined by subject
alone (one copy of each verdict per planned assessment of the subject, in
any class), and the student is looked up with ``alunos.id =
id_matricula``. That key compares an enrollment id with a student id and
matches the wrong student or none; it is kept on purpose so the published
rows stay comparable with earlier publications.
:func:`enrollment_outcome_by_enrollment` takes class and student from the
enrollment table instead.

Plan shape: the student lookup runs before the calendar fan-out, so the
shuffle join on the student key moves one row per verdict rather than one
per verdict and assessment. The calendar (a few thousand rows) is joined
last with a size-checked broadcast, so the fan-out happens map-side with
no shuffle of the multiplied rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.functions.dates import age_valid, age_years
from boletim.operators.enrollments import distinct_by_enrollment
from boletim.operators.joins import left_join_keyed, sized_broadcast
from boletim.operators.status import FAILED, GOLD_CTES_SQL, PASSED, clean_text_sql

OUTCOME_COLUMNS = [
    "id_matricula",
    "id_turma",
    "id_aluno",
    "data_matricula",
    "situacao",
    "data_situacao",
]


def assessment_calendar(assessments: DataFrame, classes: DataFrame) -> DataFrame:
    """Each planned assessment with every class row of equal ``id_turma``
    (clean name, dates, course); unmatched assessments keep NULL class
    fields. ``classes`` is the silver classes table."""
    cls = sized_broadcast(classes).select(
        "id_turma", "nome_turma", "data_inicio", "data_fim", "codigo_curso"
    )
    return assessments.select("id_turma", "id_disciplina", "data_avaliacao", "titulo").join(
        cls, "id_turma", "left"
    ).select(
        "id_turma",
        "id_disciplina",
        "data_avaliacao",
        "titulo",
        "nome_turma",
        "data_inicio",
        "data_fim",
        "codigo_curso",
    )


def calendar_fanout_join(verdicts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each verdict once per calendar row of its subject (repeats
    included), or once with NULL class fields."""
    cal = sized_broadcast(calendar).select("id_disciplina", "id_turma", "data_inicio", "data_fim")
    return verdicts.join(cal, "id_disciplina", "left").select(
        "id_matricula", "id_disciplina", "situacao_final", "id_turma", "data_inicio", "data_fim"
    )


def student_age_check(students: DataFrame, as_of: str | dt.date | None) -> DataFrame:
    """``(id, _age_ok)``: whether each student is 18 to 90 on ``as_of``."""
    return students.select(
        F.col("id"), age_valid(age_years(F.col("data_nascimento"), as_of)).alias("_age_ok")
    )


def _final_status() -> object:
    ok = (F.col("situacao_final") == PASSED) & F.coalesce(F.col("_age_ok"), F.lit(False))
    return F.when(ok, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("situacao")


def enrollment_outcome(
    verdicts: DataFrame,
    calendar: DataFrame,
    students: DataFrame,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Final pass/fail rows: a verdict passes only with a valid student
    age. ``students`` has ``id`` and a typed ``data_nascimento``; the
    student is matched on ``id = id_matricula`` (see module notes)."""
    ages = student_age_check(students, as_of).withColumnRenamed("id", "id_aluno")
    with_student = left_join_keyed(verdicts, ages, "id_matricula", "id_aluno")
    cal = sized_broadcast(calendar).select("id_disciplina", "id_turma", "data_inicio", "data_fim")
    return with_student.join(cal, "id_disciplina", "left").select(
        "id_matricula",
        "id_turma",
        "id_aluno",
        F.col("data_inicio").alias("data_matricula"),
        _final_status(),
        F.col("data_fim").alias("data_situacao"),
    )


def enrollment_outcome_by_enrollment(
    verdicts: DataFrame,
    enrollments: DataFrame,
    classes: DataFrame,
    students: DataFrame,
    as_of: str | dt.date | None = None,
) -> DataFrame:
    """Final pass/fail rows with class and student taken from the distinct
    ``(id_matricula, id_turma, id_aluno)`` triples of the enrollments; an
    unknown student gives a NULL ``id_aluno`` and fails."""
    triples = distinct_by_enrollment(enrollments, ["id_matricula", "id_turma", "id_aluno"])
    with_enrollment = left_join_keyed(verdicts, triples, "id_matricula")
    ages = student_age_check(students, as_of)
    with_student = (
        left_join_keyed(with_enrollment, ages, "id_aluno", "id")
        .withColumn("id_aluno", F.col("id"))
        .drop("id")
    )
    cls = sized_broadcast(classes).select("id_turma", "data_inicio", "data_fim")
    return with_student.join(cls, "id_turma", "left").select(
        "id_matricula",
        "id_turma",
        "id_aluno",
        F.col("data_inicio").alias("data_matricula"),
        _final_status(),
        F.col("data_fim").alias("data_situacao"),
    )


# DuckDB statements of the same results over the raw tables, for tests.
CALENDAR_CTES_SQL = f"""
classes AS (
  SELECT CAST(id_turma AS BIGINT) AS id_turma, {clean_text_sql('nome_turma')} AS nome_turma,
         CAST(NULLIF(trim(data_inicio), '') AS DATE) AS data_inicio,
         CAST(NULLIF(trim(data_fim), '') AS DATE) AS data_fim,
         CAST(codigo_curso AS BIGINT) AS codigo_curso
  FROM turmas
), assessment_calendar AS (
  SELECT a.id_turma, a.id_disciplina, a.data_avaliacao, a.titulo,
         c.nome_turma, c.data_inicio, c.data_fim, c.codigo_curso
  FROM turma_avaliacoes a LEFT JOIN classes c ON a.id_turma = c.id_turma
)"""

STUDENT_CTES_SQL = """
students AS (
  SELECT CAST(id AS BIGINT) AS id, nome,
         CAST(coalesce(try_strptime(NULLIF(trim(data_nascimento), ''), '%Y-%m-%d'),
                       try_strptime(NULLIF(trim(data_nascimento), ''), '%Y%m%d')) AS DATE) AS data_nascimento
  FROM alunos
), student_ages AS (
  SELECT id, CAST(floor(datediff('day', data_nascimento, DATE '2025-01-01') / 365.25) AS BIGINT) AS idade
  FROM students
)"""

ASSESSMENT_CALENDAR_SQL = f"WITH {CALENDAR_CTES_SQL} SELECT * FROM assessment_calendar"

CALENDAR_FANOUT_JOIN_SQL = f"""WITH {GOLD_CTES_SQL}, {CALENDAR_CTES_SQL}
SELECT v.id_matricula, v.id_disciplina, v.situacao_final, c.id_turma, c.data_inicio, c.data_fim
FROM subject_verdict v LEFT JOIN assessment_calendar c ON v.id_disciplina = c.id_disciplina"""

ENROLLMENT_OUTCOME_SQL = f"""WITH {GOLD_CTES_SQL}, {CALENDAR_CTES_SQL}, {STUDENT_CTES_SQL}
SELECT v.id_matricula, c.id_turma, s.id AS id_aluno, c.data_inicio AS data_matricula,
       CASE WHEN v.situacao_final = 'Aprovado' AND s.idade BETWEEN 18 AND 90
            THEN 'Aprovado' ELSE 'Reprovado' END AS situacao,
       c.data_fim AS data_situacao
FROM subject_verdict v
LEFT JOIN assessment_calendar c ON v.id_disciplina = c.id_disciplina
LEFT JOIN student_ages s ON s.id = v.id_matricula"""

ENROLLMENT_OUTCOME_BY_ENROLLMENT_SQL = f"""WITH {GOLD_CTES_SQL}, {CALENDAR_CTES_SQL}, {STUDENT_CTES_SQL},
triples AS (SELECT DISTINCT id_matricula, id_turma, id_aluno FROM matriculas)
SELECT v.id_matricula, t.id_turma, s.id AS id_aluno, c.data_inicio AS data_matricula,
       CASE WHEN v.situacao_final = 'Aprovado' AND s.idade BETWEEN 18 AND 90
            THEN 'Aprovado' ELSE 'Reprovado' END AS situacao,
       c.data_fim AS data_situacao
FROM subject_verdict v
LEFT JOIN triples t ON v.id_matricula = t.id_matricula
LEFT JOIN student_ages s ON s.id = t.id_aluno
LEFT JOIN classes c ON c.id_turma = t.id_turma"""
