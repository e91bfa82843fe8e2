"""Verdicts that later grades and attendance have changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.operators.attendance import MICROS_PER_DAY
from boletim.operators.status import (
    ATTENDANCE_TOTALS,
    FAILED,
    GRADE_TOTALS,
    PAIR_KEYS,
    PASSED,
    attendance_decision,
    grade_decision,
    grade_parts,
)


def known_on(entered: str, day: str | dt.date) -> Column:
    """Whether a row was entered before ``day`` ended in UTC."""
    date = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    end = (date - dt.date(1970, 1, 1)).days + 1
    return F.coalesce(F.unix_micros(entered) < end * MICROS_PER_DAY, F.lit(False))


def _totals(facts: DataFrame, parts: dict[str, Column], entered: str, days: dict[str, str | dt.date]) -> DataFrame:
    """Sums of ``parts`` per enrollment and subject over what was known on
    each day, and ``known_<day>``, the number of rows. One pass over the facts
    serves all days."""
    known = {name: known_on(entered, day) for name, day in days.items()}
    rows = facts.where(" and ".join(f"{k} is not null" for k in PAIR_KEYS)).select(
        *PAIR_KEYS, *[c.alias(p) for p, c in parts.items()], *[c.alias(f"known_{name}") for name, c in known.items()]
    )
    return rows.where(" or ".join(f"known_{name}" for name in days)).groupBy(*PAIR_KEYS).agg(
        *[F.sum(F.when(F.col(f"known_{name}"), F.col(p))).alias(f"{p}_{name}") for name in days for p in parts],
        *[F.count_if(F.col(f"known_{name}")).alias(f"known_{name}") for name in days],
    )


def verdict_changes(grades: DataFrame, lessons: DataFrame, de: str | dt.date, ate: str | dt.date) -> DataFrame:
    """Enrollments and subjects with a grade known on ``de`` whose verdict
    differs between what was known on ``de`` and on ``ate``, with the mean
    grade and attendance of both dates.

    A row is known from the day it was entered, by UTC; without that time it
    never is. A verdict passes when grade and attendance do."""
    days = {"de": de, "ate": ate}
    flag = F.col("presente").cast("boolean")
    marks = _totals(grades, dict(zip(GRADE_TOTALS, grade_parts(F.col("nota")), strict=True)), "lancado_em", days)
    presence = {"present": F.when(flag, 1).otherwise(0), "n": F.when(flag.isNotNull(), 1).otherwise(0)}
    attended = _totals(lessons, {f"lessons_{p}": presence[p] for p in ATTENDANCE_TOTALS}, "registrado_em", days)
    both = marks.where("known_de > 0").join(attended.drop("known_de", "known_ate"), PAIR_KEYS, "left")
    columns = {}
    for name in days:
        nota, good = grade_decision(*[F.col(f"{p}_{name}") for p in GRADE_TOTALS])
        presenca, there = attendance_decision(*[F.col(f"lessons_{p}_{name}") for p in ATTENDANCE_TOTALS])
        status = F.when(good & there, F.lit(PASSED)).otherwise(F.lit(FAILED))
        columns |= {f"nota_{name}": nota, f"presenca_{name}": presenca, f"situacao_{name}": status}
    order = [f"{column}_{name}" for column in ("nota", "presenca", "situacao") for name in days]
    return both.select(*PAIR_KEYS, *[columns[c].alias(c) for c in order]).where("situacao_de <> situacao_ate")


def verdict_changes_sql(de: str, ate: str) -> str:
    """The same for DuckDB, over grades with up to six decimals."""
    state = lambda name, day: f"""g_{name} AS (
  SELECT id_matricula, id_disciplina, count(nota) FILTER (WHERE NOT isnan(nota)) AS n,
         sum(TRY_CAST(nota AS DECIMAL(18, 6))) FILTER (WHERE NOT isnan(nota)) AS s
  FROM matricula_notas WHERE lancado_em < TIMESTAMPTZ '{day} 00:00:00+00' + INTERVAL 1 DAY GROUP BY ALL
), a_{name} AS (
  SELECT id_matricula, id_disciplina, count(presente) AS n, count(*) FILTER (WHERE presente) AS p
  FROM matricula_aulas WHERE registrado_em < TIMESTAMPTZ '{day} 00:00:00+00' + INTERVAL 1 DAY GROUP BY ALL
), v_{name} AS (
  SELECT g.id_matricula, g.id_disciplina, CASE WHEN g.n > 0 THEN CAST(g.s AS DOUBLE) / g.n END AS nota,
         CASE WHEN a.n > 0 THEN CAST(a.p AS DOUBLE) / a.n END AS presenca,
         CASE WHEN g.n > 0 AND g.s >= 7 * g.n AND a.n > 0 AND 10 * a.p >= 7 * a.n THEN 'Aprovado' ELSE 'Reprovado' END AS situacao
  FROM g_{name} g LEFT JOIN a_{name} a USING (id_matricula, id_disciplina)
  WHERE g.id_matricula IS NOT NULL AND g.id_disciplina IS NOT NULL
)"""
    return f"""WITH {state('de', de)}, {state('ate', ate)}
SELECT id_matricula, id_disciplina, d.nota AS nota_de, e.nota AS nota_ate, d.presenca AS presenca_de,
       e.presenca AS presenca_ate, d.situacao AS situacao_de, e.situacao AS situacao_ate
FROM v_de d JOIN v_ate e USING (id_matricula, id_disciplina) WHERE d.situacao <> e.situacao"""
