"""Pairs of subjects that the same students fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boletim.operators.status import FAILED, GOLD_CTES_SQL


def subject_failure_pairs(verdicts: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Two subjects that at least one student failed both of: how many
    students took both, failed each and failed both, and the ``lift``, by
    which joint failures exceed what chance gives.

    Facts are first reduced to one row per student and subject, before their
    shuffle too, so repeats and a subject that half of all students take cost
    no task more. A student then has at most as many subjects as the catalog,
    and their pairs are counted where they arise."""
    students = enrollments.select("id_matricula", "id_aluno").where("id_matricula is not null and id_aluno is not null").distinct()
    per_enrollment = (
        verdicts.where("id_matricula is not null and id_disciplina is not null")
        .groupBy("id_matricula", "id_disciplina")
        .agg(F.max((F.col("situacao_final") == FAILED).cast("int")).alias("reprovou"))
    )
    taken = per_enrollment.join(students, "id_matricula").groupBy("id_aluno", "id_disciplina").agg(F.max("reprovou").alias("reprovou"))
    sets = taken.groupBy("id_aluno").agg(F.array_sort(F.collect_list(F.struct("id_disciplina", "reprovou"))).alias("todas"))
    firsts = sets.select("todas", F.posexplode("todas").alias("i", "a"))
    pairs = firsts.select("a", F.explode(F.slice("todas", F.col("i") + 2, F.size("todas"))).alias("b"))
    a, b = F.col("a.reprovou"), F.col("b.reprovou")
    counts = pairs.groupBy(F.col("a.id_disciplina").alias("disciplina_a"), F.col("b.id_disciplina").alias("disciplina_b")).agg(
        F.count("*").alias("alunos"), F.sum(a).alias("reprovados_a"), F.sum(b).alias("reprovados_b"), F.sum(a * b).alias("reprovados_ambas")
    )
    expected = F.col("reprovados_a").cast("double") * F.col("reprovados_b") / F.col("alunos")
    return counts.where("reprovados_ambas > 0").withColumn("lift", F.col("reprovados_ambas") / expected)


SUBJECT_FAILURE_PAIRS_SQL = f"""WITH {GOLD_CTES_SQL}, taken AS (
  SELECT m.id_aluno, v.id_disciplina, max(CASE WHEN v.situacao_final = 'Reprovado' THEN 1 ELSE 0 END) AS f
  FROM subject_verdict v JOIN matriculas m ON v.id_matricula = m.id_matricula
  WHERE m.id_aluno IS NOT NULL AND v.id_disciplina IS NOT NULL GROUP BY ALL
)
SELECT a.id_disciplina AS disciplina_a, b.id_disciplina AS disciplina_b, count(*) AS alunos,
       CAST(sum(a.f) AS BIGINT) AS reprovados_a, CAST(sum(b.f) AS BIGINT) AS reprovados_b,
       CAST(sum(a.f * b.f) AS BIGINT) AS reprovados_ambas,
       CAST(sum(a.f * b.f) AS DOUBLE) * count(*) / (sum(a.f) * sum(b.f)) AS lift
FROM taken a JOIN taken b ON a.id_aluno = b.id_aluno AND a.id_disciplina < b.id_disciplina
GROUP BY ALL HAVING sum(a.f * b.f) > 0"""
