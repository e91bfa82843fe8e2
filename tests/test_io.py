import datetime as dt
import glob

import pytest

from boletim.operators.sheets import typed_students
from boletim.sources.lake import Lake


def test_lake_overwrite_keeps_only_last_write(spark, tmp_dir):
    lake = Lake(spark, tmp_dir)
    lake.overwrite(spark.createDataFrame([(1,), (2,)], "v long"), "silver", "t")
    lake.overwrite(spark.createDataFrame([(3,)], "v long"), "silver", "t")
    assert [r.v for r in lake.read("silver", "t").collect()] == [3]


def test_failed_overwrite_keeps_the_table(spark, tmp_dir):
    lake = Lake(spark, tmp_dir)
    lake.overwrite(spark.createDataFrame([("1",), ("2",)], "v string"), "silver", "t")
    lake.overwrite(lake.read("silver", "t").where("v = '2'"), "silver", "t")
    bad = spark.createDataFrame([("3",), ("abc",)], "v string").repartition(2)
    for _ in range(2):
        with pytest.raises(Exception, match="abc"):
            lake.overwrite(bad.selectExpr("cast(assert_true(v <> 'abc', v) as string) as v", "v as w"), "silver", "t")
        assert [r.v for r in lake.read("silver", "t").collect()] == ["2"]
    lake.overwrite(lake.read("silver", "t"), "silver", "t")
    assert [r.v for r in lake.read("silver", "t").collect()] == ["2"]


STUDENTS = "id long, nome string, data_nascimento string"
ENROLLMENTS = (
    "id_matricula long, id_turma long, id_aluno long, data_matricula date, situacao string, data_situacao date"
)


def test_rule_of_the_caller(spark, data_dir):
    from boletim.plans import jobs

    root = f"{data_dir}/sf0.001"
    sql = "SELECT d.id_curso, count(*) AS aulas FROM matricula_aulas a JOIN disciplinas d USING (id_disciplina) GROUP BY 1"
    found = jobs.sql_rule(spark, root, "matricula_aulas", sql, "aulas_por_curso")
    lessons, subjects = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("matricula_aulas", "disciplinas"))
    want = lessons.join(subjects, "id_disciplina").groupBy("id_curso").count()
    assert sorted((int(r[0]), r[1]) for r in found.collect()) == sorted((int(r[0]), r[1]) for r in want.collect())


GRADES = "id_matricula long, id_disciplina long, titulo string, nota double, lancado_em timestamp"


@pytest.mark.parametrize("empty", [False, True])
def test_quarantine_and_valid_rows_are_the_input(spark, tmp_dir, empty):
    from boletim.plans import jobs

    # Made-up grades: one for each reason, some that fail several checks, and a repeated valid row.
    grades = {
        (None, 9, "a", None): "null_key",
        (1, None, "b", 5.0): "null_key",
        (8, 9, "c", 11.0): "unknown_subject",
        (8, 1, "d", None): "unknown_enrollment",
        (1, 1, "e", None): "missing_grade",
        (1, 1, "f", float("nan")): "missing_grade",
        (1, 1, "g", -0.1): "out_of_range",
        (1, 1, "h", 10.5): "out_of_range",
        (1, 1, "i", 10.0): None,
    }
    rows = [] if empty else [(*g, None) for g in grades] + [(1, 1, "i", 10.0, None)]
    spark.createDataFrame(rows, GRADES).write.parquet(f"{tmp_dir}/matricula_notas.parquet")
    spark.createDataFrame([(1,)], "id_disciplina long").write.parquet(f"{tmp_dir}/disciplinas.parquet")
    spark.createDataFrame([(1,)], "id_matricula long").write.parquet(f"{tmp_dir}/matriculas.parquet")
    found = {r.titulo: r.motivo for r in jobs.grade_quarantine(spark, tmp_dir).collect()}
    assert found == ({} if empty else {g[2]: reason for g, reason in grades.items() if reason})
    if not empty:
        lake = jobs.job_lake(spark, tmp_dir, "grade_quarantine")
        every = lake.read("silver", "matricula_notas_conferidas")
        assert every.count() == len(rows)
        assert [r.titulo for r in every.where("parte = 'validas'").collect()] == ["i", "i"]


def test_partitioned_silver_reads_one_month(spark, data_dir):
    from pyspark.sql import functions as F

    from boletim.plans import jobs

    root = f"{data_dir}/sf0.001"
    out = jobs.attendance_partitioned_silver(spark, root)
    lessons = spark.read.parquet(f"{root}/matricula_aulas.parquet")
    assert out.count() == lessons.count()
    one = out.where((F.col("ano") == 2024) & (F.col("mes") == 3)).drop("ano", "mes")
    want = lessons.where((F.year("data_aula") == 2024) & (F.month("data_aula") == 3))
    assert sorted(map(tuple, one.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(ano" in plan


def test_outcome_export_files(spark, data_dir):
    from boletim.plans import jobs

    root = f"{data_dir}/sf0.001"
    first = jobs.outcome_csv_export(spark, root).count()
    back = jobs.outcome_csv_export(spark, root)
    assert back.count() == first == jobs.calendar_fanout_join(spark, root).count()
    folder = jobs.job_lake(spark, root, "outcome_csv_export").path("export", "matriculas").removeprefix("file:")
    parts = glob.glob(f"{folder}/part-*.csv")
    assert parts
    header = "id_matricula;id_turma;id_aluno;data_matricula;situacao;data_situacao\r\n".encode()
    for part in parts:
        raw = open(part, "rb").read()
        assert raw.startswith(b"\xef\xbb\xbf" + header)
        assert b"\n" not in raw.replace(b"\r\n", b"")
