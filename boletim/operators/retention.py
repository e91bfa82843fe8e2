"""How long enrollments keep attending."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boletim.operators.joins import left_join_keyed, sized_broadcast
from boletim.operators.outcome import CALENDAR_CTES_SQL
from boletim.operators.report_sql import LATEST_CTE_SQL


def retention_curve(current: DataFrame, classes: DataFrame, lessons: DataFrame) -> DataFrame:
    """Per course and week since class start, the enrollments that still
    attend a lesson in that week or later, among all of the course.

    ``current`` has one row per enrollment. It belongs to every course and
    start date of its class. Only its last attended lesson matters, which is
    found before the shuffle. What the weeks are summed over is then one row
    per course and last week."""
    starts = classes.where("data_inicio is not null").select("id_turma", F.col("codigo_curso").alias("id_curso"), "data_inicio").distinct()
    last = lessons.where("presente and id_matricula is not null").groupBy("id_matricula").agg(F.max("data_aula").alias("ultima"))
    members = left_join_keyed(current.select("id_matricula", "id_turma"), last, "id_matricula").join(sized_broadcast(starts), "id_turma")
    week = F.when(F.col("ultima") >= F.col("data_inicio"), F.floor(F.datediff("ultima", "data_inicio") / 7))
    ends = members.groupBy("id_curso", week.alias("ate")).agg(F.count("*").alias("n"))
    course = Window.partitionBy("id_curso")
    until = course.orderBy(F.col("ate").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = ends.select(
        "id_curso",
        "ate",
        (F.coalesce(F.lag("ate").over(course.orderBy(F.col("ate").asc_nulls_first())), F.lit(-1)) + 1).alias("desde"),
        F.sum("n").over(course).alias("matriculas"),
        F.sum("n").over(until).alias("ativas"),
    )
    # Nobody stops between two of these weeks, so the weeks between have the same number.
    weeks = steps.where("ate is not null").select("id_curso", F.explode(F.sequence("desde", "ate")).alias("semana"), "matriculas", "ativas")
    return weeks.withColumn("taxa", F.col("ativas") / F.col("matriculas"))


RETENTION_CURVE_SQL = f"""WITH {CALENDAR_CTES_SQL}, {LATEST_CTE_SQL}, members AS (
  SELECT DISTINCT l.id_matricula, c.codigo_curso AS id_curso, c.data_inicio
  FROM latest l JOIN classes c ON l.id_turma = c.id_turma WHERE c.data_inicio IS NOT NULL
), attended AS (
  SELECT m.id_matricula, m.id_curso, m.data_inicio, max((a.data_aula - m.data_inicio) // 7) AS ultima
  FROM members m JOIN matricula_aulas a ON a.id_matricula = m.id_matricula AND a.presente AND a.data_aula >= m.data_inicio
  GROUP BY ALL
), totals AS (SELECT id_curso, count(*) AS matriculas FROM members GROUP BY ALL),
longest AS (SELECT id_curso, max(ultima) AS ultima FROM attended GROUP BY ALL),
weeks AS (SELECT id_curso, unnest(range(ultima + 1)) AS semana FROM longest)
SELECT w.id_curso, w.semana, t.matriculas, count(*) AS ativas, count(*) / t.matriculas AS taxa
FROM weeks w JOIN attended a ON a.id_curso IS NOT DISTINCT FROM w.id_curso AND a.ultima >= w.semana
JOIN totals t ON t.id_curso IS NOT DISTINCT FROM w.id_curso
GROUP BY w.id_curso, w.semana, t.matriculas"""
