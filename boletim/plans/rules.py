"""Rules written as SQL text and run over silver tables.

A rule sees one silver table plus ``disciplinas`` and ``cursos`` as
temporary views under their table names, and its result replaces a gold
table. Spark plans the SQL exactly as it would the DataFrame form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boletim.sources.lake import GOLD, SILVER, Lake

# The gold grade rule: mean of the non-NULL grades per enrollment, subject
# and course name (silver stores NaN grades as NULL). Grades are summed as
# exact decimals; those too large for that, as they are.
GRADE_RULE_SQL = """
SELECT id_matricula, id_disciplina, nome_curso,
       CASE WHEN n > 0 THEN (CAST(exact AS DOUBLE) + coalesce(huge, 0)) / n END AS nota,
       CASE WHEN huge IS NULL AND exact >= 7 * n AND n > 0 THEN 'Aprovado'
            WHEN NOT isnan(huge) AND (CAST(exact AS DOUBLE) + huge) / n >= 7 THEN 'Aprovado'
            ELSE 'Reprovado' END AS situacao
FROM (
  SELECT n.id_matricula, n.id_disciplina, c.nome_curso, count(n.nota) AS n,
         coalesce(sum(CASE WHEN abs(n.nota) < 1e9 THEN CAST(n.nota AS DECIMAL(27, 18)) END), 0) AS exact,
         sum(CASE WHEN abs(n.nota) >= 1e9 THEN n.nota END) AS huge
  FROM matricula_notas n
  LEFT JOIN (
    SELECT d.id_disciplina, k.nome_curso
    FROM disciplinas d LEFT JOIN cursos k ON d.id_curso = k.id_curso
  ) c ON n.id_disciplina = c.id_disciplina
  GROUP BY n.id_matricula, n.id_disciplina, c.nome_curso
)
"""

# The gold attendance rule: share of true flags among the non-NULL ones.
ATTENDANCE_RULE_SQL = """
SELECT a.id_matricula, a.id_disciplina, c.nome_curso,
       CASE WHEN count(a.presente) > 0
            THEN count(CASE WHEN a.presente THEN 1 END) / count(a.presente) END AS presenca,
       CASE WHEN count(a.presente) > 0
             AND 10 * count(CASE WHEN a.presente THEN 1 END) >= 7 * count(a.presente)
            THEN 'Aprovado' ELSE 'Reprovado' END AS situacao
FROM matricula_aulas a
LEFT JOIN (
  SELECT d.id_disciplina, k.nome_curso
  FROM disciplinas d LEFT JOIN cursos k ON d.id_curso = k.id_curso
) c ON a.id_disciplina = c.id_disciplina
GROUP BY a.id_matricula, a.id_disciplina, c.nome_curso
"""


def run_rule(
    spark: SparkSession, lake: Lake, table: str, sql: str, target: str, args: dict | None = None
) -> DataFrame:
    """Run ``sql`` over silver ``table``, ``disciplinas`` and ``cursos``
    and replace gold ``target`` with the result; returns the gold table.

    The rule runs in a session of its own with the caller's settings, so the
    caller's views of the same names stay as they are."""
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if own.conf.isModifiable(key):
            own.conf.set(key, value)
    inside = Lake(own, lake.root, lake.fmt)
    for view in (table, "disciplinas", "cursos"):
        inside.read(SILVER, view).createOrReplaceTempView(view)
    result = own.sql(sql, args=args) if args else own.sql(sql)
    inside.overwrite(result, GOLD, target)
    return lake.read(GOLD, target)
