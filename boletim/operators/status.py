"""Gold rules: grade status, attendance status and the combined verdict.

Both gold tables group by ``(id_matricula, id_disciplina, nome_curso)``
after attaching the course name through the subject catalog. The facts
are first reduced to one partial row per ``(id_matricula,
id_disciplina)`` (map-side combine, one shuffle on those keys); the
catalog, with one row per subject and course name and the number of its
copies, is then joined to the partials with a size-checked broadcast.
Copies of a subject multiply the partial sums exactly as they would
multiply the raw rows, so the result equals joining first and aggregating
after, while the shuffle carries partial sums instead of raw facts and no
task holds them in a second aggregate. The verdict join between the two gold
tables reuses the hash partitioning on ``(id_matricula, id_disciplina)``.

The grade mean is decided exactly: grades with up to ``scale`` decimals are
summed as integers in units of ``10**-scale``, so the 7.0 threshold does not
depend on summation order (6.6, 9.7 and 4.7 pass in any order). The few with
more decimals are summed as decimals, and those too large for that as
doubles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.operators.joins import copies_per_key, sized_broadcast

PASSED = "Aprovado"
FAILED = "Reprovado"
GROUP_KEYS = ["id_matricula", "id_disciplina", "nome_curso"]
PAIR_KEYS = ["id_matricula", "id_disciplina"]

# Default thresholds of the pass rules.
GRADE_THRESHOLD = 7
ATTENDANCE_NUMERATOR = 7
ATTENDANCE_DENOMINATOR = 10
GRADE_SCALE = 6

# Sums kept for each group of grades, see ``grade_parts``.
GRADE_TOTALS = ["units", "fine", "huge", "n"]
# Sums kept for each group of lessons: attended ones, and those with a flag.
ATTENDANCE_TOTALS = ["present", "n"]
# Grades up to these sizes are summed as integers and as decimals.
MOST_UNITS = 10_000
MOST_FINE = 1_000_000_000


def subject_catalog(subjects: DataFrame, courses: DataFrame) -> DataFrame:
    """Each subject row with the name of every course row of equal
    ``id_curso``; a subject without one keeps a NULL name."""
    names = sized_broadcast(courses).select("id_curso", "nome_curso")
    return subjects.select("id_disciplina", "id_curso", "nome_disciplina").join(
        names, "id_curso", "left"
    ).select("id_disciplina", "id_curso", "nome_disciplina", "nome_curso")


def valid_grade(nota) -> object:
    """A grade that is neither NULL nor NaN."""
    return nota.isNotNull() & ~F.isnan(nota)


def _per_course(pairs: DataFrame, catalog: DataFrame, totals: list[str]) -> DataFrame:
    """Totals per group from those per enrollment and subject, of which
    ``pairs`` has one row each: every copy of a subject under a course name
    counts them once more."""
    names = copies_per_key(catalog, ["id_disciplina", "nome_curso"], "_copies")
    copies = F.coalesce(F.col("_copies"), F.lit(1))
    types = dict(pairs.dtypes)
    times = lambda c: _decimal_times(F.col(c), copies) if types[c].startswith("decimal") else F.col(c) * copies
    return pairs.join(names, "id_disciplina", "left").select(*GROUP_KEYS, *[times(c).alias(c) for c in totals])


def _decimal_times(value: Column, copies: Column) -> Column:
    """``value * copies`` with all 18 decimals, which Spark's product of such
    wide decimals would cut: the whole part and the rest are multiplied apart."""
    whole, rest, count = F.floor(value), F.pmod(value, F.lit(Decimal(1))), copies.cast("decimal(10,0)")
    return (whole * count).cast("decimal(37,18)") + (rest * count).cast("decimal(37,18)")


def grade_parts(nota: Column, scale: int = GRADE_SCALE) -> list[Column]:
    """What a grade adds to each of ``GRADE_TOTALS``: to ``units``, in units
    of 10**-scale, if that is exact; else to ``fine``, with 18 decimals; from
    ``MOST_FINE`` on, infinity included, to ``huge``. ``n`` counts the valid
    grades."""
    factor = F.lit(float(10**scale))
    valid, size, units = valid_grade(nota), F.abs(nota), F.rint(nota * factor)
    whole = (size <= MOST_UNITS) & (units / factor == nota)
    return [
        F.when(valid & whole, units.cast("long")).alias("units"),
        F.when(valid & ~whole & (size < MOST_FINE), nota.cast("decimal(27,18)")).alias("fine"),
        F.when(valid & (size >= MOST_FINE), nota).alias("huge"),
        F.when(valid, 1).otherwise(0).alias("n"),
    ]


def sum_grade_parts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``GRADE_TOTALS`` summed per ``keys``."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in GRADE_TOTALS])


def exact_total(units: Column, fine: Column, scale: int = GRADE_SCALE) -> Column:
    """Sums ``units`` and ``fine`` together, as a decimal."""
    whole = F.coalesce(units, F.lit(0)).cast("decimal(19,0)") * F.lit(Decimal(1).scaleb(-scale))
    return whole.cast("decimal(37,18)") + F.coalesce(fine, F.lit(0)).cast("decimal(37,18)")


def grade_decision(
    units: Column, fine: Column, huge: Column, n: Column, threshold: float = GRADE_THRESHOLD, scale: int = GRADE_SCALE
) -> tuple[Column, Column]:
    """Mean of the grades with these ``GRADE_TOTALS``, and whether it is at
    least ``threshold``."""
    exact = exact_total(units, fine, scale)
    factor = 10**scale
    total = (
        F.when(huge.isNotNull(), exact.cast("double") + huge)
        .when(fine.isNotNull(), exact.cast("double"))
        .otherwise(units / F.lit(float(factor)))
    )
    mean = F.when(n > 0, total / n)
    # Infinities of both signs have no mean, which does not pass.
    passed = (n > 0) & (
        F.when(huge.isNotNull(), ~F.isnan(mean) & (mean >= threshold))
        .when(fine.isNotNull(), exact >= F.lit(Decimal(str(threshold))) * n)
        .otherwise(units >= F.lit(int(round(threshold * factor))) * n)
    )
    return mean.cast("double"), passed


def pair_grade_totals(grades: DataFrame, scale: int = GRADE_SCALE) -> DataFrame:
    """``GRADE_TOTALS`` per enrollment and subject."""
    return sum_grade_parts(grades.select(*PAIR_KEYS, *grade_parts(F.col("nota"), scale)), PAIR_KEYS)


def course_grade_totals(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``GRADE_TOTALS`` per group from those per enrollment and subject."""
    return _per_course(pairs, catalog, GRADE_TOTALS)


def grade_totals(grades: DataFrame, catalog: DataFrame, scale: int = GRADE_SCALE) -> DataFrame:
    """``GRADE_TOTALS`` per group. Used by the gold grade table and by its
    incremental refresh."""
    return course_grade_totals(pair_grade_totals(grades, scale), catalog)


def grade_status_from_totals(
    totals: DataFrame,
    threshold: float = GRADE_THRESHOLD,
    scale: int = GRADE_SCALE,
    keep_totals: bool = False,
) -> DataFrame:
    """Gold grade columns from ``GRADE_TOTALS`` (with the totals themselves
    when ``keep_totals``)."""
    mean, passed = grade_decision(*map(F.col, GRADE_TOTALS), threshold, scale)
    return totals.select(
        *GROUP_KEYS,
        mean.alias("nota"),
        F.when(passed, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("situacao"),
        *(GRADE_TOTALS if keep_totals else []),
    )


def grade_status(
    grades: DataFrame,
    catalog: DataFrame,
    threshold: float = GRADE_THRESHOLD,
    scale: int = GRADE_SCALE,
) -> DataFrame:
    """Mean of the non-NULL, non-NaN grades per enrollment, subject and
    course name; 'Aprovado' when that mean is at least ``threshold``."""
    return grade_status_from_totals(grade_totals(grades, catalog, scale), threshold, scale)


def sum_attendance(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``ATTENDANCE_TOTALS`` summed per ``keys``."""
    return rows.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in ATTENDANCE_TOTALS])


def pair_attendance_totals(lessons: DataFrame) -> DataFrame:
    """``ATTENDANCE_TOTALS`` per enrollment and subject."""
    flag = F.col("presente").cast("boolean")
    known = F.when(flag.isNotNull(), 1).otherwise(0)
    return sum_attendance(lessons.select(*PAIR_KEYS, F.when(flag, 1).otherwise(0).alias("present"), known.alias("n")), PAIR_KEYS)


def course_attendance_totals(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """``ATTENDANCE_TOTALS`` per group from those per enrollment and subject."""
    return _per_course(pairs, catalog, ATTENDANCE_TOTALS)


def attendance_totals(lessons: DataFrame, catalog: DataFrame) -> DataFrame:
    """``ATTENDANCE_TOTALS`` per group."""
    return course_attendance_totals(pair_attendance_totals(lessons), catalog)


def attendance_decision(
    present: Column, n: Column, numerator: int = ATTENDANCE_NUMERATOR, denominator: int = ATTENDANCE_DENOMINATOR
) -> tuple[Column, Column]:
    """Share of attended lessons, and whether it is at least ``numerator`` of
    ``denominator``."""
    passed = (n > 0) & (present * F.lit(denominator) >= n * F.lit(numerator))
    return F.when(n > 0, present / n).cast("double"), passed


def attendance_status_from_totals(
    totals: DataFrame,
    numerator: int = ATTENDANCE_NUMERATOR,
    denominator: int = ATTENDANCE_DENOMINATOR,
) -> DataFrame:
    share, passed = attendance_decision(*map(F.col, ATTENDANCE_TOTALS), numerator, denominator)
    return totals.select(
        *GROUP_KEYS,
        share.alias("presenca"),
        F.when(passed, F.lit(PASSED)).otherwise(F.lit(FAILED)).alias("situacao"),
    )


def attendance_status(
    lessons: DataFrame,
    catalog: DataFrame,
    numerator: int = ATTENDANCE_NUMERATOR,
    denominator: int = ATTENDANCE_DENOMINATOR,
) -> DataFrame:
    """Share of attended lessons among the non-NULL flags per enrollment,
    subject and course name; 'Aprovado' when
    ``denominator * present >= numerator * recorded`` (7 of 10 passes,
    2 of 3 fails). Workload hours play no part."""
    return attendance_status_from_totals(attendance_totals(lessons, catalog), numerator, denominator)


def paired_status(grade_gold: DataFrame, attendance_gold: DataFrame) -> DataFrame:
    """Each grade status row with every attendance status row of equal
    enrollment and subject (course name not compared), or unpaired.
    Keeps both sides' measures for reports."""
    att = attendance_gold.select(
        *PAIR_KEYS,
        F.col("presenca"),
        F.col("situacao").alias("situacao_presenca"),
    )
    joined = grade_gold.select(
        *PAIR_KEYS, "nome_curso", "nota", F.col("situacao").alias("situacao_nota")
    ).join(att, PAIR_KEYS, "left")
    both = (F.col("situacao_nota") == PASSED) & (F.col("situacao_presenca") == PASSED)
    return joined.withColumn(
        "situacao_final", F.when(both, F.lit(PASSED)).otherwise(F.lit(FAILED))
    )


def subject_verdict(grade_gold: DataFrame, attendance_gold: DataFrame) -> DataFrame:
    """'Aprovado' only when the grade status and the paired attendance
    status both pass; an unpaired grade row fails. Attendance without a
    grade row gives nothing."""
    return paired_status(grade_gold, attendance_gold).select(*PAIR_KEYS, "situacao_final")


# DuckDB statements of the same results over the raw tables, used by the
# tests. ``CLEAN_TEXT_SQL`` is the silver text cleaning for names whose
# only non-ASCII characters are accented letters and dashes.
def clean_text_sql(expr: str) -> str:
    return f"regexp_replace(strip_accents({expr}), '[^A-Za-z0-9\\x09-\\x0D\\x1C-\\x20]', '', 'g')"


CATALOG_CTES_SQL = f"""
courses AS (
  SELECT CAST(id_curso AS BIGINT) AS id_curso, {clean_text_sql('nome_curso')} AS nome_curso FROM cursos
), subject_catalog AS (
  SELECT CAST(s.id_disciplina AS BIGINT) AS id_disciplina, CAST(s.id_curso AS BIGINT) AS id_curso,
         {clean_text_sql('s.nome_disciplina')} AS nome_disciplina, c.nome_curso
  FROM disciplinas s LEFT JOIN courses c ON s.id_curso = c.id_curso
)"""

GOLD_CTES_SQL = f"""{CATALOG_CTES_SQL}, grade_status AS (
  SELECT g.id_matricula, g.id_disciplina, c.nome_curso,
         CASE WHEN count(g.nota) FILTER (WHERE NOT isnan(g.nota)) > 0 THEN
           CAST(sum(TRY_CAST(g.nota AS DECIMAL(18, 6))) FILTER (WHERE NOT isnan(g.nota)) AS DOUBLE)
           / count(g.nota) FILTER (WHERE NOT isnan(g.nota)) END AS nota,
         CASE WHEN count(g.nota) FILTER (WHERE NOT isnan(g.nota)) > 0
               AND sum(TRY_CAST(g.nota AS DECIMAL(18, 6))) FILTER (WHERE NOT isnan(g.nota))
                   >= 7 * count(g.nota) FILTER (WHERE NOT isnan(g.nota))
              THEN 'Aprovado' ELSE 'Reprovado' END AS situacao
  FROM matricula_notas g LEFT JOIN subject_catalog c ON g.id_disciplina = c.id_disciplina
  GROUP BY ALL
), attendance_status AS (
  SELECT a.id_matricula, a.id_disciplina, c.nome_curso,
         CASE WHEN count(a.presente) > 0 THEN
           CAST(count(*) FILTER (WHERE a.presente) AS DOUBLE) / count(a.presente) END AS presenca,
         CASE WHEN count(a.presente) > 0
               AND 10 * count(*) FILTER (WHERE a.presente) >= 7 * count(a.presente)
              THEN 'Aprovado' ELSE 'Reprovado' END AS situacao
  FROM matricula_aulas a LEFT JOIN subject_catalog c ON a.id_disciplina = c.id_disciplina
  GROUP BY ALL
), paired_status AS (
  SELECT g.id_matricula, g.id_disciplina, g.nome_curso, g.nota, a.presenca,
         CASE WHEN g.situacao = 'Aprovado' AND a.situacao = 'Aprovado'
              THEN 'Aprovado' ELSE 'Reprovado' END AS situacao_final
  FROM grade_status g LEFT JOIN attendance_status a
    ON g.id_matricula = a.id_matricula AND g.id_disciplina = a.id_disciplina
), subject_verdict AS (
  SELECT id_matricula, id_disciplina, situacao_final FROM paired_status
)"""

SUBJECT_CATALOG_SQL = f"WITH {CATALOG_CTES_SQL} SELECT * FROM subject_catalog"
GRADE_STATUS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM grade_status"
ATTENDANCE_STATUS_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM attendance_status"
SUBJECT_VERDICT_SQL = f"WITH {GOLD_CTES_SQL} SELECT * FROM subject_verdict"
