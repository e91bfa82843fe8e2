import datetime as dt
import itertools

from hypothesis import given, settings
from hypothesis import strategies as st

from boletim.operators import outcome, status

GRADES = "id_matricula long, id_disciplina long, nota double"
LESSONS = "id_matricula long, id_disciplina long, presente boolean"
CATALOG = "id_disciplina long, id_curso long, nome_disciplina string, nome_curso string"


def _catalog(spark, rows=((10, 1, "Calculo", "Exatas"),)):
    return spark.createDataFrame(list(rows), CATALOG)


def test_mean_threshold_does_not_depend_on_order(spark):
    catalog = _catalog(spark)
    for perm in itertools.permutations([6.6, 9.7, 4.7]):
        grades = spark.createDataFrame([(1, 10, g) for g in perm], GRADES).repartition(3)
        row = status.grade_status(grades, catalog).first()
        assert row.nota == 7.0 and row.situacao == "Aprovado"


def test_grade_nulls_and_nan(spark):
    rows = [(1, 10, 8.0), (1, 10, None), (2, 10, 6.99), (3, 10, None), (4, 10, 1.0), (4, 10, float("nan"))]
    out = {
        r.id_matricula: (r.nota, r.situacao)
        for r in status.grade_status(spark.createDataFrame(rows, GRADES), _catalog(spark)).collect()
    }
    assert out == {
        1: (8.0, "Aprovado"),
        2: (6.99, "Reprovado"),
        3: (None, "Reprovado"),
        4: (1.0, "Reprovado"),
    }


def test_grades_count_as_given(spark):
    inf = float("inf")
    marks = {
        1: [6.9999999],
        2: [1e13],
        3: [inf, 1.0],
        4: [inf, -inf],
        5: [6.9999999, 7.0000001],
        6: [6.9999999, 7.0],
        7: [-1e13, 10.0],
        8: [123456.75, -123442.75],
    }
    rows = [(m, 10, g) for m, grades in marks.items() for g in grades]
    out = {r.id_matricula: r for r in status.grade_status(spark.createDataFrame(rows, GRADES), _catalog(spark)).collect()}
    assert [m for m in marks if out[m].situacao == "Aprovado"] == [2, 3, 5, 8]
    assert [out[m].nota for m in (1, 2, 3, 5, 8)] == [6.9999999, 1e13, inf, 7.0, 7.0]


def test_repeated_course_doubles_rows_but_not_the_mean(spark):
    catalog = _catalog(spark, [(10, 1, "Calculo", "Exatas"), (10, 1, "Calculo", "Exatas"), (11, None, "X", None)])
    grades = spark.createDataFrame([(1, 10, 8.0), (1, 10, 6.0), (1, 11, 9.0), (1, None, 9.0)], GRADES)
    out = sorted(
        (r.id_disciplina or 0, r.nome_curso or "", r.nota) for r in status.grade_status(grades, catalog).collect()
    )
    assert out == [(0, "", 9.0), (10, "Exatas", 7.0), (11, "", 9.0)]


def test_attendance_threshold(spark):
    rows = [(1, 10, i < 7) for i in range(10)] + [(2, 10, i < 2) for i in range(3)] + [(3, 10, None)]
    out = {
        r.id_matricula: (r.presenca, r.situacao)
        for r in status.attendance_status(spark.createDataFrame(rows, LESSONS), _catalog(spark)).collect()
    }
    assert out[1] == (0.7, "Aprovado")
    assert out[2][1] == "Reprovado"
    assert out[3] == (None, "Reprovado")


def test_verdict_needs_both_and_is_driven_by_grades(spark):
    catalog = _catalog(spark, [(10, 1, "A", "C"), (20, 1, "B", "C")])
    grades = spark.createDataFrame([(1, 10, 9.0), (2, 10, 9.0)], GRADES)
    lessons = spark.createDataFrame([(1, 10, True), (3, 20, True)], LESSONS)
    verdicts = status.subject_verdict(
        status.grade_status(grades, catalog), status.attendance_status(lessons, catalog)
    )
    assert sorted(tuple(r) for r in verdicts.collect()) == [(1, 10, "Aprovado"), (2, 10, "Reprovado")]


def test_calendar_fanout_and_student_key(spark):
    verdicts = spark.createDataFrame(
        [(42, 10, "Aprovado"), (42, 20, "Aprovado")], "id_matricula long, id_disciplina long, situacao_final string"
    )
    classes = spark.createDataFrame(
        [(4, "T4", dt.date(2021, 1, 4), dt.date(2021, 6, 1), 1)],
        "id_turma long, nome_turma string, data_inicio date, data_fim date, codigo_curso long",
    )
    assessments = spark.createDataFrame(
        [(4, 10, dt.date(2021, 2, 1), f"AV{i}") for i in range(3)],
        "id_turma long, id_disciplina long, data_avaliacao date, titulo string",
    )
    students = spark.createDataFrame(
        [(4, dt.date(1990, 1, 1)), (42, dt.date(1990, 1, 1))], "id long, data_nascimento date"
    )
    calendar = outcome.assessment_calendar(assessments, classes)
    rows = outcome.enrollment_outcome(verdicts, calendar, students, "2025-01-01").collect()
    by_subject = sorted((r.id_turma or 0, r.id_aluno, r.situacao) for r in rows)
    assert by_subject == [(0, 42, "Aprovado")] + [(4, 42, "Aprovado")] * 3

    enrollments = spark.createDataFrame(
        [(42, 4, 4, dt.date(2021, 1, 4), "Finalizado", None)] * 2,
        "id_matricula long, id_turma long, id_aluno long, data_matricula date, situacao string, data_situacao date",
    )
    rows = outcome.enrollment_outcome_by_enrollment(verdicts, enrollments, classes, students, "2025-01-01").collect()
    assert sorted((r.id_turma, r.id_aluno, r.data_matricula) for r in rows) == [
        (4, 4, dt.date(2021, 1, 4)),
        (4, 4, dt.date(2021, 1, 4)),
    ]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(1, 4),
            st.sampled_from([10, 20, None]),
            st.one_of(st.none(), st.just(float("nan")), st.integers(0, 100).map(lambda x: x / 10)),
        ),
        min_size=1,
        max_size=40,
    ),
    st.integers(1, 5),
)
def test_grade_status_does_not_depend_on_partitioning(spark, rows, parts):
    catalog = _catalog(spark, [(10, 1, "A", "C"), (20, 2, "B", None)])
    df = spark.createDataFrame(rows, GRADES)
    one = sorted(map(tuple, status.grade_status(df.coalesce(1), catalog).collect()), key=repr)
    many = sorted(map(tuple, status.grade_status(df.repartition(parts), catalog).collect()), key=repr)
    assert one == many
    # The exact rule: pass when the decimal sum reaches 7 per grade.
    by_key = {}
    for m, d, g in rows:
        if g is not None and g == g:
            by_key.setdefault((m, d), []).append(round(g * 10))
    for m, d, _, nota, situacao in one:
        tenths = by_key.get((m, d), [])
        assert (situacao == "Aprovado") == (bool(tenths) and sum(tenths) >= 70 * len(tenths))


def test_top_students_ties_at_the_cut(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from boletim.operators.grades import top_students_per_class

    enrollments_schema = (
        "id_matricula long, id_turma long, id_aluno long, data_matricula date, situacao string, data_situacao date"
    )
    # Class 1: one student above, then 200 students tied at 8.0 and more below.
    # Class 2: two students tie at the top. A NULL class is its own group.
    marks = [(1, 1, 10.0)] + [(1, 100 + i, 8.0) for i in range(200)] + [(1, 400 + i, 5.0) for i in range(50)]
    marks += [(2, 1, 9.0), (2, 2, 9.0), (2, 3, 7.0), (2, 4, 6.0), (None, 7, 4.0)]
    grade_rows, enrollment_rows = [], []
    for n, (turma, aluno, nota) in enumerate(marks):
        grade_rows += [(n, 10, nota), (n, 11, nota), (n, 12, None)]
        enrollment_rows += [(n, turma, aluno, None, "Ativo", None), (n, turma, aluno, None, "Ativo", None)]
    grades = spark.createDataFrame(grade_rows, GRADES)
    enrollments = spark.createDataFrame(enrollment_rows, enrollments_schema)
    def key(r):
        return (r.id_turma is None, r.id_turma or 0, r.id_aluno)

    got = sorted(top_students_per_class(grades, enrollments, buckets=4).collect(), key=key)

    means = spark.createDataFrame(marks, "id_turma long, id_aluno long, media double")
    by_class = Window.partitionBy("id_turma").orderBy(F.col("media").desc())
    brute = means.withColumn("posicao", F.rank().over(by_class).cast("long")).where("posicao <= 3")
    assert got == sorted(brute.collect(), key=key)
    assert len([r for r in got if r.id_turma == 1]) == 201
