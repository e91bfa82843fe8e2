"""Exam days: no student has two exams on one day, and few days are used."""

import datetime as dt
import itertools
import random

import duckdb
import pytest

from boletim.operators import timetable
from boletim.plans import jobs

D = dt.date


def fewest_days(subjects, clashes):
    """By trying all ways to give the subjects days."""
    for n in range(1, len(subjects) + 1):
        for days in itertools.product(range(n), repeat=len(subjects)):
            day = dict(zip(subjects, days, strict=True))
            if all(day[a] != day[b] for a, b in clashes):
                return n
    return 0


def check_laws(rows, clashes):
    day = {r.id_disciplina: r.dia for r in rows}
    assert len(day) == len(rows)
    assert all(day[a] != day[b] for a, b in clashes)
    last = max(day.values(), default=0)
    assert set(day.values()) == set(range(1, last + 1))
    degrees = sorted((r.conflitos for r in rows), reverse=True)
    assert last <= max((k for k in range(1, len(rows) + 1) if degrees[k - 1] >= k - 1), default=0)
    return last


def test_who_takes_a_subject(spark):
    classes = spark.createDataFrame(
        [(1, D(2024, 1, 1), D(2024, 3, 15)), (1, None, None), (2, D(2024, 3, 16), D(2024, 6, 1)), (3, D(2024, 3, 15), None), (4, D(2024, 3, 15), D(2024, 3, 15))],
        "id_turma long, data_inicio date, data_fim date",
    )
    enrollments = spark.createDataFrame(
        [(10, 1, 100), (10, 1, 100), (11, 2, 100), (12, 3, 101), (13, 4, 100), (14, 4, None), (None, 4, 102), (15, None, 103), (10, 2, 104), (10, 4, 105)],
        "id_matricula long, id_turma long, id_aluno long",
    )
    registrations = spark.createDataFrame(
        [(10, 7), (10, 7), (10, None), (11, 8), (12, 8), (13, 9), (13, 7), (14, 9), (None, 9), (15, 9)], "id_matricula long, id_disciplina long"
    )
    got = timetable.subjects_taken(registrations, enrollments, classes, "2024-03-15")
    assert sorted(map(tuple, got.collect())) == [(100, 7), (100, 9), (105, 7)]


@pytest.mark.parametrize("seed", [1, 2])
def test_close_to_the_fewest_days(spark, seed):
    draw = random.Random(seed)
    taken = sorted({(student, draw.randrange(7)) for student in range(8) for _ in range(2)} | {(99, 50)})
    clashes = {(a, b) for s, a in taken for t, b in taken if s == t and a != b}
    rows = timetable.exam_timetable(spark.createDataFrame(taken, "id_aluno long, id_disciplina long")).collect()
    last = check_laws(rows, clashes)
    subjects = sorted({b for _, b in taken})
    assert last <= fewest_days(subjects, clashes) + 1
    assert {(r.id_disciplina, r.alunos, r.conflitos) for r in rows} == {
        (b, sum(c == b for _, c in taken), sum(a == b for a, _ in clashes)) for b in subjects
    }


def test_student_of_many_subjects_and_no_students(spark):
    schema = "id_aluno long, id_disciplina long"
    rows = timetable.exam_timetable(spark.createDataFrame([(1, b) for b in range(12)], schema)).collect()
    assert sorted(r.dia for r in rows) == list(range(1, 13))
    assert timetable.exam_timetable(spark.createDataFrame([], schema)).isEmpty()


def test_running_term(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    con = duckdb.connect()
    for name in ("matriculas", "matricula_disciplinas", "turmas"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{root}/{name}.parquet'")
    counts = con.sql(timetable.subject_clashes_sql(jobs.TERM_AS_OF)).fetchall()
    result = jobs.exam_timetable(spark, root)
    rows = result.collect()
    assert result.columns == ["id_disciplina", "dia", "alunos", "conflitos"]
    assert {(r.id_disciplina, r.alunos, r.conflitos) for r in rows} == set(counts) and len(rows) > 100
    s = jobs.School(spark, root)
    taken = timetable.subjects_taken(s.registrations(), s.enrollments(), s.classes(), jobs.TERM_AS_OF).toPandas()
    day = {r.id_disciplina: r.dia for r in rows}
    assert not taken.assign(dia=taken.id_disciplina.map(day)).duplicated(["id_aluno", "dia"]).any()
    check_laws(rows, [])


def test_size_estimates_do_not_grow_with_the_moves(spark):
    """All 24 subjects start on days of their own; 22 can move, one after the other."""
    taken = [(student, subject) for student in range(23) for subject in (student, student + 1)]
    rows = timetable.exam_timetable(spark.createDataFrame(taken, "id_aluno long, id_disciplina long"))
    estimate = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    assert estimate < 10**300
    check_laws(rows.collect(), {(a, b) for s, a in taken for t, b in taken if s == t and a != b})
