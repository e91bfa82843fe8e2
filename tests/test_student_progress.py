"""Reports on how students fare, on made-up rows with results by hand."""

import datetime as dt

import pytest

from boletim.operators import changes, failures, retention, students
from boletim.operators.enrollments import ENROLLMENT_COLUMNS
from boletim.plans import jobs

D = dt.date
ENROLLMENTS = "id_matricula long, id_turma long, id_aluno long, data_matricula date, situacao string, data_situacao date"


def test_failure_pairs(spark):
    A, R = "Aprovado", "Reprovado"
    verdicts = [
        (1, 7, R), (1, 8, R), (1, 9, A),
        (2, 7, A), (3, 7, R), (3, 8, R),  # both enrollments of student 20, who failed 7 in one
        (4, 7, A), (4, 8, A), (4, None, R),
        (5, 7, R), (5, 8, A), (6, 7, R), (6, 8, R), (None, 7, R),
    ]
    owners = [(1, 10), (2, 20), (3, 20), (4, 30), (5, 40), (5, 40), (6, None)]
    df = spark.createDataFrame(verdicts * 2, "id_matricula long, id_disciplina long, situacao_final string")
    got = failures.subject_failure_pairs(df, spark.createDataFrame(owners, "id_matricula long, id_aluno long"))
    # 7 and 8: students 10, 20, 30 and 40 took both; 10, 20 and 40 failed 7, 10 and 20 failed 8.
    assert [tuple(r) for r in got.collect()] == [(7, 8, 4, 3, 2, 2, pytest.approx(4 / 3))]


def test_common_subject_is_spread_over_tasks(spark, data_dir):
    plan = jobs.subject_failure_pairs(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(id_aluno" in plan and "hashpartitioning(id_disciplina" not in plan


def test_verdict_changes(spark, data_dir):
    at = lambda *day: dt.datetime(*day, tzinfo=dt.timezone.utc)
    june, july = at(2024, 6, 30, 23, 59), at(2024, 7, 1)
    grades = spark.createDataFrame(
        [
            (1, 7, 8.0, june), (1, 7, 5.0, july),  # falls from 8 to 6.5
            (2, 7, None, june), (2, 7, 9.0, july),  # has a grade row, then a grade
            (3, 7, 9.0, july),  # nothing known before
            (4, 7, 9.0, june), (4, 7, 1.0, None),  # the other one is never known
            (5, 7, 9.0, june),  # attendance comes later
            (None, 7, 9.0, june), (None, 7, 1.0, july),
        ],
        "id_matricula long, id_disciplina long, nota double, lancado_em timestamp",
    )
    lessons = spark.createDataFrame(
        [(m, 7, True, june) for m in (1, 2, 3, 4)] + [(5, 7, None, june), (5, 7, True, july)],
        "id_matricula long, id_disciplina long, presente boolean, registrado_em timestamp",
    )
    got = changes.verdict_changes(grades, lessons, "2024-06-30", D(2024, 12, 31)).orderBy("id_matricula").collect()
    assert [tuple(r) for r in got] == [
        (1, 7, 8.0, 6.5, 1.0, 1.0, "Aprovado", "Reprovado"),
        (2, 7, None, 9.0, 1.0, 1.0, "Reprovado", "Aprovado"),
        (5, 7, 9.0, 9.0, None, 1.0, "Reprovado", "Aprovado"),
    ]
    plan = jobs.verdict_changes(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 2  # each table of facts is read once


def test_retention_curve(spark):
    classes = spark.createDataFrame(
        [(1, 5, D(2024, 1, 1)), (1, 5, D(2024, 1, 1)), (2, None, D(2024, 1, 1)), (3, 6, D(2024, 1, 1)), (4, 5, None)],
        "id_turma long, codigo_curso long, data_inicio date",
    )
    current = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2), (5, 3), (6, 4)], "id_matricula long, id_turma long")
    lessons = spark.createDataFrame(
        [(1, D(2024, 1, 7), True), (1, D(2024, 3, 1), False), (2, D(2024, 1, 29), True), (2, D(2024, 1, 2), True), (4, D(2024, 1, 8), True),
         (5, D(2023, 12, 31), True), (6, D(2024, 1, 1), True), (None, D(2024, 5, 1), True)],
        "id_matricula long, data_aula date, presente boolean",
    )
    got = retention.retention_curve(current, classes, lessons).collect()
    # Course 5: 1 attends in week 0 only, 2 up to week 4, 3 never. Course 6 has no lesson since its start.
    want = [(5, 0, 3, 2, 2 / 3), *((5, w, 3, 1, 1 / 3) for w in (1, 2, 3, 4)), (None, 0, 1, 1, 1.0), (None, 1, 1, 1, 1.0)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_fewer_stay_from_week_to_week(spark, data_dir):
    curve = {(r.id_curso, r.semana): r for r in jobs.retention_curve(spark, f"{data_dir}/sf0.001").collect()}
    assert len(curve) > 100
    for (course, week), r in curve.items():
        before = curve.get((course, week - 1))
        assert week == 0 or r.ativas <= before.ativas <= r.matriculas == before.matriculas


def test_merged_students(spark):
    born = D(1990, 1, 1)
    people = [(3, " Ana  LIMA", born), (1, "Ána Lima", born), (2, "Ana Lima", D(1991, 1, 1)), (4, "Rui", None), (5, "Rui", None), (9, "ana lima", born)]
    pupils = spark.createDataFrame(people, "id long, nome string, data_nascimento date")
    rows = [(i, 1, student, born, "Finalizado", None) for i, student in enumerate([3, 3, 1, 2, 9, 5, None, 77])]
    kept, moved = students.merge_students(pupils, spark.createDataFrame([*rows, rows[0]], ENROLLMENTS))
    assert sorted(r.id for r in kept.collect()) == [1, 2, 4, 5] and kept.columns == pupils.columns
    assert sorted((r.id_matricula, r.id_aluno, r.id_aluno_original) for r in moved.where("id_matricula <> 6").collect()) == [
        (0, 1, 3), (0, 1, 3), (1, 1, 3), (2, 1, 1), (3, 2, 2), (4, 1, 9), (5, 5, 5), (7, 77, 77),
    ]
    assert moved.where("id_aluno is null and id_aluno_original is null").count() == 1
    again, same = students.merge_students(kept, moved)
    assert again.count() == 4 and same.where("not id_aluno <=> id_aluno_original").isEmpty()
    assert same.columns == [*ENROLLMENT_COLUMNS, "id_aluno_original"]
