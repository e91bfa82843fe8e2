"""Tables stay whole when a run fails or stops."""

import os

import pytest

from boletim.operators import status
from boletim.plans import rules
from boletim.sources.lake import Lake

GRADES = "id_matricula long, id_disciplina long, nota double"
CATALOG = "id_disciplina long, id_curso long, nome_disciplina string, nome_curso string"


def test_second_of_two_writes_at_the_same_time_is_current(spark, tmp_dir):
    lake = Lake(spark, tmp_dir)
    for v in (1, 2, 3):
        lake.overwrite(spark.createDataFrame([(v,)], "v long"), "silver", "t")
        for folder, _, files in os.walk(tmp_dir):
            for name in files:
                os.utime(f"{folder}/{name}", (1e9, 1e9))
        assert [r.v for r in lake.read("silver", "t").collect()] == [v]


def test_default_rule_decides_like_the_gold_table(spark, tmp_dir):
    inf = float("inf")
    marks = [[6.9999999], [1e13], [inf, 1.0], [inf, -inf], [6.9999999, 7.0000001], [6.9999999, 7.0], [-1e13, 10.0], [6.6, 9.7, 4.7], [None], [None, 8.0]]
    lake = Lake(spark, tmp_dir)
    grades = spark.createDataFrame([(m, 10, g) for m, notas in enumerate(marks) for g in notas], GRADES)
    catalog = spark.createDataFrame([(10, 1, "Calculo", "Exatas")], CATALOG)
    lake.overwrite(grades, "silver", "matricula_notas")
    lake.overwrite(catalog.drop("nome_curso"), "silver", "disciplinas")
    lake.overwrite(catalog.select("id_curso", "nome_curso"), "silver", "cursos")
    got = rules.run_rule(spark, lake, "matricula_notas", rules.GRADE_RULE_SQL, "situacao_notas_alunos")
    assert sorted(map(str, got.collect())) == sorted(map(str, status.grade_status(grades, catalog).collect()))
