"""Grades with the enrollment version in force when they were posted."""

import datetime as dt

from boletim.operators import enrollments as enr

D = dt.date
GRADES = "id_matricula long, id_disciplina long, titulo string, nota double, lancado_em timestamp"
VERSIONS = "id_matricula long, id_turma long, id_aluno long, data_matricula date, situacao string, data_situacao date"


def at(*when):
    return dt.datetime(*when, tzinfo=dt.timezone.utc)


def search(grades, history):
    """Each grade against every version."""
    out = []
    for g in grades:
        ok = [
            (h.versao, h.id_turma, h.situacao, h.data_situacao)
            for h in history
            if g[0] is not None and h.id_matricula == g[0] and g[4] is not None and (h.data_situacao or D.min) <= g[4].date()
        ]
        out.append((*g[:4], *(max(ok, key=lambda v: v[0]) if ok else (None,) * 4)))
    return sorted(out, key=str)


def result(spark, grades, versions):
    history = enr.status_history(spark.createDataFrame(versions, VERSIONS))
    found = enr.grades_by_enrollment_version(spark.createDataFrame(grades, GRADES), history)
    assert found.columns == ["id_matricula", "id_disciplina", "titulo", "nota", "lancado_em", "versao", "id_turma", "situacao", "data_situacao"]
    return sorted((tuple(r[:4] + r[5:]) for r in found.collect()), key=str), history.collect(), found


def test_version_in_force(spark):
    start = D(2024, 1, 1)
    versions = [
        (1, 5, 9, start, "Em Andamento", D(2024, 2, 1)), (1, 6, 9, start, "Em Andamento", D(2024, 3, 1)), (1, 6, 9, start, "Evadido", D(2024, 3, 1)),
        (2, 5, 9, start, None, None), (2, 5, 9, start, "Finalizado", D(2024, 3, 1)), (None, 5, 9, start, "Evadido", None),
    ]
    grades = [
        (1, 7, "before", 1.0, at(2024, 1, 31, 23, 59)), (1, 7, "first day", 2.0, at(2024, 2, 1)), (1, 7, "eve", 3.0, at(2024, 2, 29, 23, 59, 59)),
        (1, 7, "left", None, at(2024, 3, 1)), (2, None, "undated", 5.0, at(1969, 12, 31, 12)), (2, 7, "later", 6.0, at(2025, 1, 1)),
        (3, 7, "unknown", 7.0, at(2024, 3, 1)), (None, 7, "no id", 8.0, at(2024, 3, 1)), (1, 7, "no time", 9.0, None),
    ]
    got, history, _ = result(spark, grades * 2, versions * 2)
    by_title = {r[2]: r[4:] for r in got}
    assert by_title["before"] == by_title["unknown"] == by_title["no id"] == by_title["no time"] == (None,) * 4
    assert by_title["first day"] == by_title["eve"] == (1, 5, "Em Andamento", D(2024, 2, 1))
    assert by_title["left"] == (3, 6, "Evadido", D(2024, 3, 1))
    assert by_title["undated"] == (1, 5, None, None) and by_title["later"] == (2, 5, "Finalizado", D(2024, 3, 1))
    assert got == search(grades * 2, history)


def test_enrollment_with_most_grades_is_spread_over_tasks(spark):
    versions = [(1, t, 9, None, "Em Andamento", D(2024, 1, 1) + dt.timedelta(t // 3)) for t in range(300)]
    grades = [(1, i % 5, str(i), 5.0, at(2023, 12, 20, 5) + dt.timedelta(hours=3 * i)) for i in range(1000)]
    got, history, found = result(spark, grades, versions)
    assert got == search(grades, history)
    # The grades are shuffled by enrollment and day together, never by enrollment alone.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_jk" in plan
