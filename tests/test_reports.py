"""Reports on small tables made up for these tests, with results worked out
by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from boletim import config
from boletim.operators import attendance, enrollments, status

LESSONS = "id_matricula long, id_disciplina long, data_aula date, presente boolean, registrado_em timestamp"


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def lessons(spark, rows):
    return spark.createDataFrame([(*r, None) for r in rows], LESSONS)


def test_absence_streaks(spark):
    missed = False
    rows = [
        # Three missed, one attended, three missed: the earlier run counts.
        *[(1, 1, day(n), missed) for n in (1, 2, 3)],
        (1, 1, day(4), True),
        *[(1, 1, day(n), missed) for n in (5, 6, 7)],
        # A day without any flag breaks no run; a repeated record adds no lesson.
        (2, 1, day(1), missed),
        (2, 1, day(1), missed),
        (2, 1, day(2), None),
        (2, 1, day(3), missed),
        (2, 1, day(4), missed),
        # Present in one of two records of a day means present.
        (3, 1, day(1), missed),
        (3, 1, day(2), missed),
        (3, 1, day(2), True),
        (3, 1, day(3), missed),
        # Other subjects are other runs; records without ids count nowhere.
        *[(4, n, day(n), missed) for n in (1, 2, 3)],
        *[(None, 1, day(n), missed) for n in (1, 2, 3)],
    ]
    found = attendance.absence_streaks(lessons(spark, rows))
    assert sorted(map(tuple, found.collect())) == [(1, 1, 3, day(1)), (2, 1, 3, day(1))]


def test_early_warning(spark):
    classes = spark.createDataFrame(
        [(1, day(1), day(31)), (2, day(1), day(9)), (3, None, day(31))], "id_turma long, data_inicio date, data_fim date"
    )
    enrolled = spark.createDataFrame([(10, 1), (10, 1), (20, 2), (30, 3), (40, 1)], "id_matricula long, id_turma long")
    rows = [
        # Two of three attended by the tenth; what comes later or has no flag does not count.
        *[(10, 1, day(n), n != 3) for n in (1, 2, 3)],
        (10, 1, day(4), None),
        (10, 1, day(11), True),
        # Class 2 has ended and class 3 has no start.
        (20, 1, day(1), False),
        (30, 1, day(1), False),
        # Seven of ten is enough.
        *[(40, 1, day(n), n <= 7) for n in range(1, 11)],
        (40, None, day(1), False),
    ]
    found = attendance.early_warning(lessons(spark, rows), enrolled, classes, "2024-03-10")
    assert [tuple(r) for r in found.collect()] == [(10, 1, 3, 2, 2 / 3)]


def test_late_attendance_records(spark):
    utc = dt.timezone.utc
    rows = [
        (1, 1, day(1), True, dt.datetime(2024, 3, 8, tzinfo=utc)),  # seven days exactly are not late
        (1, 1, day(1), True, dt.datetime(2024, 3, 8, 0, 0, 1, tzinfo=utc)),
        (1, 1, day(1), True, None),
        (1, None, day(2), True, dt.datetime(2024, 3, 1, 12, tzinfo=utc)),  # entered half a day before
    ]
    found = attendance.late_attendance_records(spark.createDataFrame(rows, LESSONS))
    assert {tuple(r) for r in found.collect()} == {(1, 3, 1, 7), (None, 1, 0, -1)}


def test_dropout_by_course(spark):
    current = spark.createDataFrame(
        [(1, 1, "Evadido"), (2, 1, "evadido"), (3, 1, "Evadido "), (4, 2, "Evadido"), (5, 9, "Evadido")],
        "id_matricula long, id_turma long, situacao string",
    )
    # Class 1 is listed twice for one course; class 9 is unknown.
    classes = spark.createDataFrame([(1, 7), (1, 7), (2, 7), (2, None)], "id_turma long, codigo_curso long")
    found = enrollments.dropout_by_course(current, classes)
    assert {tuple(r) for r in found.collect()} == {(7, 4, 2, 0.5), (None, 1, 1, 1.0)}


def test_embedded_warehouse_is_for_one_machine(spark, monkeypatch):
    monkeypatch.setattr(config, "_is_local", lambda spark: False)
    with pytest.raises(RuntimeError, match="boletim.warehouse.url"):
        config.warehouse_options(spark)


def test_copies_of_a_subject_multiply_exact_totals(spark):
    # Subject 7 is listed three times for one course and once for another.
    catalog = spark.createDataFrame([(7, "Um")] * 3 + [(7, "Dois"), (8, None)], "id_disciplina long, nome_curso string")
    fine = Decimal("-12345.123456789012345678")
    pairs = spark.createDataFrame(
        [(1, 7, 5_000_000, fine, None, 3), (1, 8, None, None, 2e9, 1), (1, 9, None, -fine, None, 1), (None, None, 1, None, None, 1)],
        "id_matricula long, id_disciplina long, units long, fine decimal(37,18), huge double, n long",
    )
    got = {(r.id_disciplina, r.nome_curso): tuple(r)[3:] for r in status.course_grade_totals(pairs, catalog).collect()}
    assert got == {
        (7, "Um"): (15_000_000, 3 * fine, None, 9),
        (7, "Dois"): (5_000_000, fine, None, 3),
        (8, None): (None, None, 2e9, 1),
        (9, None): (None, -fine, None, 1),
        (None, None): (1, None, None, 1),
    }
