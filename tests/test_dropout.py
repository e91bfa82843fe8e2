"""The dropout model learns from the past and is blind to the future."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boletim.operators import dropout
from boletim.sources.tables import RawTables

AS_OF = "2024-05-01"
END = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)


def test_features_as_known_on_each_day(spark):
    at = lambda *day: dt.datetime(*day, 12, tzinfo=dt.timezone.utc)
    # Made up: enrollment 1 runs on both days and drops out on the second; 2 still runs.
    enrollments = spark.createDataFrame(
        [(1, 1, 5, dt.date(2023, 12, 1), "Evadido", dt.date(2024, 4, 30)), (2, 1, 6, dt.date(2024, 4, 1), "Finalizado", dt.date(2024, 6, 1))],
        "id_matricula long, id_turma long, id_aluno long, data_matricula date, situacao string, data_situacao date",
    )
    grades = spark.createDataFrame([(1, 6.0, at(2023, 12, 20)), (1, 0.0, at(2024, 3, 1)), (2, 9.0, at(2024, 5, 1)), (2, 1.0, at(2024, 5, 2))], "id_matricula long, nota double, lancado_em timestamp")
    lessons = spark.createDataFrame(
        [(1, dt.date(2023, 12, 5), True, at(2023, 12, 5)), (1, dt.date(2023, 12, 30), False, at(2023, 12, 30)), (1, dt.date(2024, 1, 2), True, at(2024, 1, 9))],
        "id_matricula long, data_aula date, presente boolean, registrado_em timestamp",
    )
    students = spark.createDataFrame([(5, dt.date(2000, 1, 1))], "id long, data_nascimento date")
    rows = {(r.id_matricula, r.dia): r for r in dropout.examples(enrollments, grades, lessons, students, AS_OF).collect()}
    assert set(rows) == {(1, dt.date(2024, 1, 2)), (2, dt.date(2024, 5, 1))}  # 120 days apart
    first, second = rows[1, dt.date(2024, 1, 2)], rows[2, dt.date(2024, 5, 1)]
    assert (first.evadiu, first.dias, first.idade, first.presenca, first.presenca_recente, first.media) == (1.0, 32, 24, 0.5, 0.0, 6.0)
    assert (second.evadiu, second.dias, second.aulas, second.media) == (None, 30, 0, 9.0)


def test_later_records_do_not_change_a_score(spark, data_dir):
    raw = RawTables(spark, f"{data_dir}/sf0.01")
    students = raw.alunos.select("id", F.try_to_date("data_nascimento", "yyyy-MM-dd").alias("data_nascimento"))
    risks, quality = dropout.dropout_risk(raw.matriculas, raw.matricula_notas, raw.matricula_aulas, students, AS_OF)
    report = quality.first()
    assert report.exemplos > 30 and report.area_roc > 0.8 and report.acertos > report.acertos_sem_modelo
    # As the tables were on that day: what came later is missing, and no one knew how running enrollments end.
    later = F.col("data_situacao") > AS_OF
    then = raw.matriculas.withColumns({"situacao": F.when(~later, F.col("situacao")), "data_situacao": F.when(~later, F.col("data_situacao"))})
    grades, lessons = raw.matricula_notas.where(F.col("lancado_em") < END), raw.matricula_aulas.where(F.col("registrado_em") < END)
    known, _ = dropout.dropout_risk(then, grades, lessons, students, AS_OF)
    want = {r.id_matricula: r.risco for r in risks.collect()}
    got = {r.id_matricula: r.risco for r in known.collect()}
    assert len(want) > 50 and got == pytest.approx(want, abs=1e-6)


def test_nothing_to_learn_from(spark, data_dir):
    raw = RawTables(spark, f"{data_dir}/sf0.001")
    students = raw.alunos.selectExpr("id", "cast(null as date) as data_nascimento")
    with pytest.raises(ValueError, match="nothing to learn"):
        dropout.dropout_risk(raw.matriculas.limit(0), raw.matricula_notas, raw.matricula_aulas, students, AS_OF)
