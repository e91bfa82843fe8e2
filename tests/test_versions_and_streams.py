import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from boletim.operators.enrollments import (
    VERSION_ORDER,
    latest_versions,
    merge_latest,
    monthly_active_enrollments,
    status_history,
)
from boletim.operators.status import subject_catalog
from boletim.plans.incremental import merge_grade_batch, read_grade_gold
from boletim.streaming import enrollments

ENROLLMENTS = (
    "id_matricula long, id_turma long, id_aluno long, data_matricula date, situacao string, data_situacao date"
)
D = dt.date


def _versions(spark):
    return spark.createDataFrame(
        [
            (1, 5, 7, D(2021, 1, 4), "Finalizado", D(2021, 6, 1)),
            (1, 5, 7, D(2021, 1, 4), "Evadido", D(2021, 3, 1)),
            (1, 5, 7, D(2021, 1, 4), "Evadido", D(2021, 3, 1)),
            (2, 5, 8, D(2021, 1, 4), "Trancado", None),
            (2, 5, 8, D(2021, 1, 4), "Cancelado", None),
            (3, 5, 9, D(2021, 1, 4), "Evadido", D(2021, 2, 1)),
            (3, 6, 9, D(2021, 1, 4), "Evadido", D(2021, 2, 1)),
            (None, 5, 9, D(2021, 1, 4), "Evadido", None),
        ],
        ENROLLMENTS,
    )


def test_latest_version_order(spark):
    rows = {r.id_matricula: (r.situacao, r.id_turma) for r in latest_versions(_versions(spark)).collect()}
    assert rows == {1: ("Finalizado", 5), 2: ("Trancado", 5), 3: ("Evadido", 6)}


def _history_by_one_window(rows):
    order = [F.col(c).asc_nulls_first() for c in VERSION_ORDER]
    w = Window.partitionBy("id_matricula").orderBy(*order)
    return (
        rows.where(F.col("id_matricula").isNotNull())
        .distinct()
        .select(
            "id_matricula",
            F.row_number().over(w).cast("long").alias("versao"),
            "id_turma",
            "id_aluno",
            "data_matricula",
            "situacao",
            "data_situacao",
            F.lead("data_situacao").over(w).alias("vigente_ate"),
            F.lead("id_matricula").over(w).isNull().alias("atual"),
        )
    )


def test_status_history_splits_a_hot_enrollment(spark):
    # One enrollment holds most versions, with NULL and repeated dates and
    # statuses, so its versions span several ranges.
    hot = [
        (9, 5 + i % 3, 7, D(2021, 1, 4), ["Ativo", "Trancado", None][i % 3],
         None if i % 11 == 0 else D(2021, 1, 1) + dt.timedelta(days=i // 2))
        for i in range(300)
    ]
    rows = spark.createDataFrame(hot + hot[:40], ENROLLMENTS).unionByName(_versions(spark))
    expected = sorted(_history_by_one_window(rows).collect())
    for parts in (1, 3, 7):
        history = status_history(rows, partitions=parts)
        assert sorted(history.collect()) == expected
    assert history.where("id_matricula = 9 AND atual").count() == 1
    assert history.where("id_matricula = 9").agg(F.max("versao")).first()[0] == len(set(hot))


def test_merge_in_batches_equals_one_pass(spark):
    rows = _versions(spark)
    first = rows.where(F.col("situacao") != "Finalizado")
    second = rows.where(F.col("situacao") == "Finalizado")
    merged = merge_latest(merge_latest(None, second), first)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, latest_versions(rows).collect()))


def test_monthly_active_series(spark):
    current = spark.createDataFrame(
        [
            (1, 5, 7, D(2021, 1, 10), "Evadido", D(2021, 3, 5)),
            (2, 5, 8, D(2021, 2, 1), "Finalizado", None),
            (3, 5, 9, D(2021, 4, 1), "Finalizado", D(2021, 2, 1)),
        ],
        ENROLLMENTS,
    )
    rows = [(r.mes, r.ativas, r.evadidas) for r in monthly_active_enrollments(current).orderBy("mes").collect()]
    assert rows == [
        (D(2021, 1, 1), 1, 1),
        (D(2021, 2, 1), 2, 1),
        (D(2021, 3, 1), 2, 1),
        (D(2021, 4, 1), 1, 0),
    ]


GRADES = "id_matricula long, id_disciplina long, nota double"


def _catalog(spark):
    subjects = spark.createDataFrame([(10, 1, "A"), (20, 2, "B")], "id_disciplina long, id_curso long, nome_disciplina string")
    courses = spark.createDataFrame([(1, "Um")], "id_curso long, nome_curso string")
    return subject_catalog(subjects, courses)


def test_incremental_refresh_touches_only_new_groups(spark, tmp_dir):
    catalog = _catalog(spark)
    path = f"{tmp_dir}/gold"
    merge_grade_batch(spark, path, spark.createDataFrame([(1, 10, 6.6), (2, 20, 5.0)], GRADES), catalog, 4)
    merge_grade_batch(spark, path, spark.createDataFrame([(1, 10, 9.7), (1, 10, 4.7)], GRADES), catalog, 4)
    rows = sorted((r.id_matricula, r.nota, r.situacao) for r in read_grade_gold(spark, path).collect())
    assert rows == [(1, 7.0, "Aprovado"), (2, 5.0, "Reprovado")]


def test_repeated_batch_changes_nothing(spark, tmp_dir):
    catalog, path = _catalog(spark), f"{tmp_dir}/gold"
    first = spark.createDataFrame([(1, 10, 8.0), (2, 20, 5.0), (3, None, 9.0)], GRADES)
    second = spark.createDataFrame([(1, 10, 6.0), (4, 10, 7.0000001)], GRADES)
    for number, batch in [(1, first), (1, first), (2, second), (2, second), (1, first)]:
        merge_grade_batch(spark, path, batch, catalog, 4, batch_id=number)
    rows = sorted((r.id_matricula, r.nota, r.situacao) for r in read_grade_gold(spark, path).collect())
    assert rows == [(1, 7.0, "Aprovado"), (2, 5.0, "Reprovado"), (3, 9.0, "Aprovado"), (4, 7.0000001, "Aprovado")]


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo"])
def test_watermark_stream_finalises_weeks_and_drops_late_records(spark, tmp_dir, zone):
    from boletim.streaming import monitoring

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        _check_watermark_stream(spark, tmp_dir, monitoring)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def _check_watermark_stream(spark, tmp_dir, monitoring):
    source, target, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/weeks", f"{tmp_dir}/ckpt"
    schema = "id_matricula long, id_disciplina long, data_aula date, presente boolean, registrado_em timestamp"
    waves = [
        # Lessons in the week of Monday 2024-03-04, then far later lessons.
        [(1, 10, D(2024, 3, 4), True, None), (2, 10, D(2024, 3, 6), False, None)],
        [(3, 10, D(2024, 5, 6), True, None)],
        # A record for the first week arriving after the watermark passed it.
        [(4, 10, D(2024, 3, 5), True, None), (5, 10, D(2024, 6, 3), True, None)],
    ]
    for wave in waves:
        spark.createDataFrame(wave, schema).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schema).parquet(source)
        monitoring.attendance_watermark_stream(spark, stream, target, ckpt, lateness="7 days").awaitTermination()
    rows = {(r.semana, r.registros, r.presencas) for r in spark.read.parquet(target).collect()}
    assert (D(2024, 3, 4), 2, 1) in rows
    assert all(week != D(2024, 3, 4) or n == 2 for week, n, _ in rows)
