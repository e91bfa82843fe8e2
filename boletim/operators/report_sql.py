"""DuckDB statements of the report results over the raw tables.

Each constant states, in plain SQL over the raw tables registered as
views under their own names, what the report of the same name returns.
The tests run them beside the Spark jobs and compare the rows.
"""

from __future__ import annotations

from boletim.operators.outcome import CALENDAR_CTES_SQL, STUDENT_CTES_SQL
from boletim.operators.status import GOLD_CTES_SQL, clean_text_sql

_WS = "\\x09-\\x0D\\x1C-\\x20"

ENROLLMENT_SUMMARY_SQL = f"""WITH {GOLD_CTES_SQL}, per_subject AS (
  SELECT id_matricula, id_disciplina,
         min(CASE WHEN situacao_final = 'Aprovado' THEN 1 ELSE 0 END) AS ok
  FROM subject_verdict GROUP BY ALL
)
SELECT id_matricula, count(*) AS disciplinas, CAST(sum(ok) AS BIGINT) AS aprovadas,
       CASE WHEN sum(ok) = count(*) THEN 'Aprovado' ELSE 'Reprovado' END AS situacao
FROM per_subject GROUP BY id_matricula"""

COURSE_PASS_RATES_SQL = f"""WITH {GOLD_CTES_SQL},
g AS (SELECT nome_curso, count(*) AS n, count(*) FILTER (WHERE situacao = 'Aprovado') AS p
      FROM grade_status GROUP BY ALL),
a AS (SELECT nome_curso, count(*) AS n, count(*) FILTER (WHERE situacao = 'Aprovado') AS p
      FROM attendance_status GROUP BY ALL)
SELECT coalesce(g.nome_curso, a.nome_curso) AS nome_curso,
       coalesce(g.n, 0) AS notas_linhas, coalesce(g.p, 0) AS notas_aprovadas,
       CAST(g.p AS DOUBLE) / g.n AS taxa_notas,
       coalesce(a.n, 0) AS presenca_linhas, coalesce(a.p, 0) AS presenca_aprovadas,
       CAST(a.p AS DOUBLE) / a.n AS taxa_presenca
FROM g FULL OUTER JOIN a ON g.nome_curso IS NOT DISTINCT FROM a.nome_curso"""

CLASS_PASS_RATES_SQL = f"""WITH {GOLD_CTES_SQL},
pairs AS (SELECT DISTINCT id_matricula, id_turma FROM matriculas)
SELECT p.id_turma, count(*) AS veredictos,
       count(*) FILTER (WHERE v.situacao_final = 'Aprovado') AS aprovados,
       CAST(count(*) FILTER (WHERE v.situacao_final = 'Aprovado') AS DOUBLE) / count(*) AS taxa_aprovacao
FROM subject_verdict v JOIN pairs p ON v.id_matricula = p.id_matricula
GROUP BY p.id_turma"""

SUBJECT_PASS_RATES_SQL = f"""WITH {GOLD_CTES_SQL}
SELECT id_disciplina, count(*) AS veredictos,
       count(*) FILTER (WHERE situacao_final = 'Aprovado') AS aprovados,
       CAST(count(*) FILTER (WHERE situacao_final = 'Aprovado') AS DOUBLE) / count(*) AS taxa_aprovacao
FROM subject_verdict GROUP BY id_disciplina"""

STUDENT_TRANSCRIPT_SQL =f"""WITH {GOLD_CTES_SQL},
pairs AS (SELECT DISTINCT id_matricula, id_aluno FROM matriculas
          WHERE id_matricula IS NOT NULL AND id_aluno IS NOT NULL)
SELECT p.id_aluno, s.id_matricula, s.id_disciplina, s.nome_curso, s.nota, s.presenca, s.situacao_final
FROM paired_status s JOIN pairs p ON s.id_matricula = p.id_matricula"""

GRADE_ATTENDANCE_CORRELATION_SQL = f"""WITH {GOLD_CTES_SQL},
pairs AS (
  SELECT g.nome_curso, g.nota, a.presenca
  FROM grade_status g JOIN attendance_status a
    ON g.id_matricula = a.id_matricula AND g.id_disciplina = a.id_disciplina
   AND g.nome_curso IS NOT DISTINCT FROM a.nome_curso
  WHERE g.nota IS NOT NULL AND a.presenca IS NOT NULL
)
SELECT nome_curso, count(*) AS pares,
       CASE WHEN count(*) >= 2 AND var_pop(nota) > 0 AND var_pop(presenca) > 0
            THEN corr(nota, presenca) END AS correlacao
FROM pairs GROUP BY nome_curso"""

FACT_PAIR_RECONCILE_SQL = """WITH
r AS (SELECT DISTINCT id_matricula, id_disciplina FROM matricula_disciplinas
      WHERE id_matricula IS NOT NULL AND id_disciplina IS NOT NULL),
g AS (SELECT DISTINCT id_matricula, id_disciplina FROM matricula_notas
      WHERE id_matricula IS NOT NULL AND id_disciplina IS NOT NULL),
a AS (SELECT DISTINCT id_matricula, id_disciplina FROM matricula_aulas
      WHERE id_matricula IS NOT NULL AND id_disciplina IS NOT NULL),
k AS (SELECT * FROM r UNION SELECT * FROM g UNION SELECT * FROM a)
SELECT k.id_matricula, k.id_disciplina,
       r.id_matricula IS NOT NULL AS inscrita,
       g.id_matricula IS NOT NULL AS tem_notas,
       a.id_matricula IS NOT NULL AS tem_aulas
FROM k
LEFT JOIN r ON k.id_matricula = r.id_matricula AND k.id_disciplina = r.id_disciplina
LEFT JOIN g ON k.id_matricula = g.id_matricula AND k.id_disciplina = g.id_disciplina
LEFT JOIN a ON k.id_matricula = a.id_matricula AND k.id_disciplina = a.id_disciplina"""

_VALID_GRADES = """valid AS (
  SELECT * FROM matricula_notas
  WHERE nota IS NOT NULL AND NOT isnan(nota) AND nota BETWEEN 0 AND 10 AND id_disciplina IS NOT NULL
)"""

SUBJECT_GRADE_STATS_SQL = f"""WITH {_VALID_GRADES}
SELECT id_disciplina, count(*) AS notas, count(DISTINCT id_matricula) AS matriculas,
       avg(nota) AS media, min(nota) AS minima, max(nota) AS maxima, stddev_samp(nota) AS desvio
FROM valid GROUP BY id_disciplina"""

GRADE_HISTOGRAM_SQL = f"""WITH {_VALID_GRADES}
SELECT id_disciplina, CAST(least(floor(nota), 9) AS INTEGER) AS faixa, count(*) AS notas
FROM valid GROUP BY ALL"""

ASSESSMENT_COVERAGE_SQL = """WITH
planned AS (
  SELECT id_disciplina,
         max(CASE WHEN avaliacao IS NULL OR trim(avaliacao) = '' THEN 0
                  ELSE CAST(trim(avaliacao) AS BIGINT) END) AS previstas
  FROM disciplinas GROUP BY id_disciplina
), recorded AS (
  SELECT id_matricula, id_disciplina,
         count(*) FILTER (WHERE nota IS NOT NULL AND NOT isnan(nota)) AS lancadas
  FROM matricula_notas WHERE id_matricula IS NOT NULL AND id_disciplina IS NOT NULL
  GROUP BY ALL
)
SELECT r.id_matricula, r.id_disciplina, p.previstas, r.lancadas, r.lancadas - p.previstas AS diferenca
FROM recorded r LEFT JOIN planned p ON r.id_disciplina = p.id_disciplina"""

TOP_STUDENTS_PER_CLASS_SQL = """WITH
triples AS (SELECT DISTINCT id_matricula, id_turma, id_aluno FROM matriculas),
valid AS (
  SELECT id_matricula, CAST(round(nota * 1000000) AS BIGINT) AS u FROM matricula_notas
  WHERE nota IS NOT NULL AND NOT isnan(nota) AND nota BETWEEN 0 AND 10
), means AS (
  SELECT t.id_turma, t.id_aluno, CAST(sum(v.u) AS DOUBLE) / (count(*) * 1000000.0) AS media
  FROM valid v JOIN triples t ON v.id_matricula = t.id_matricula GROUP BY ALL
), ranked AS (
  SELECT *, rank() OVER (PARTITION BY id_turma ORDER BY media DESC) AS posicao FROM means
)
SELECT id_turma, id_aluno, media, CAST(posicao AS BIGINT) AS posicao FROM ranked WHERE posicao <= 3"""

EARLY_WARNING_SQL = f"""WITH {CALENDAR_CTES_SQL},
running AS (
  SELECT DISTINCT m.id_matricula FROM matriculas m JOIN classes c ON m.id_turma = c.id_turma
  WHERE c.data_inicio <= DATE '2024-05-01' AND DATE '2024-05-01' <= c.data_fim
), so_far AS (
  SELECT id_matricula, id_disciplina, count(*) AS aulas, count(*) FILTER (WHERE presente) AS presencas
  FROM matricula_aulas
  WHERE id_disciplina IS NOT NULL AND data_aula <= DATE '2024-05-01' AND presente IS NOT NULL
  GROUP BY ALL
)
SELECT id_matricula, id_disciplina, aulas, presencas, CAST(presencas AS DOUBLE) / aulas AS taxa
FROM so_far
WHERE 10 * presencas < 7 * aulas AND id_matricula IN (SELECT id_matricula FROM running)"""

ABSENCE_STREAKS_SQL = """WITH
days AS (
  SELECT id_matricula, id_disciplina, data_aula, max(CAST(presente AS INTEGER)) AS p
  FROM matricula_aulas
  WHERE id_matricula IS NOT NULL AND id_disciplina IS NOT NULL AND presente IS NOT NULL
    AND data_aula IS NOT NULL
  GROUP BY ALL
), islands AS (
  SELECT *, sum(p) OVER (PARTITION BY id_matricula, id_disciplina ORDER BY data_aula
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS isl
  FROM days
), runs AS (
  SELECT id_matricula, id_disciplina, isl, count(*) AS len, min(data_aula) AS start
  FROM islands WHERE p = 0 GROUP BY ALL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY id_matricula, id_disciplina ORDER BY len DESC, start) AS rn
  FROM runs
)
SELECT id_matricula, id_disciplina, CAST(len AS BIGINT) AS maior_sequencia, start AS inicio
FROM best WHERE rn = 1 AND len >= 3"""

WEEKLY_ATTENDANCE_SERIES_SQL = """
SELECT id_disciplina, CAST(date_trunc('week', data_aula) AS DATE) AS semana,
       count(presente) AS registros, count(*) FILTER (WHERE presente) AS presencas,
       CASE WHEN count(presente) > 0
            THEN CAST(count(*) FILTER (WHERE presente) AS DOUBLE) / count(presente) END AS taxa
FROM matricula_aulas GROUP BY ALL"""

LESSON_WEEKDAY_MISMATCH_SQL = """WITH
schedule AS (SELECT DISTINCT id_disciplina, dia_semana FROM disciplinas
             WHERE id_disciplina IS NOT NULL AND dia_semana IS NOT NULL)
SELECT a.id_disciplina, count(*) AS registros, min(a.data_aula) AS primeira, max(a.data_aula) AS ultima
FROM matricula_aulas a
WHERE a.data_aula IS NOT NULL AND EXISTS (
  SELECT 1 FROM schedule s
  WHERE s.id_disciplina = a.id_disciplina AND s.dia_semana <> isodow(a.data_aula) - 1)
GROUP BY a.id_disciplina"""

LATE_ATTENDANCE_RECORDS_SQL = """WITH d AS (
  SELECT id_disciplina, epoch_us(registrado_em) - epoch_us(CAST(data_aula AS TIMESTAMP)) AS atraso
  FROM matricula_aulas
)
SELECT id_disciplina, count(*) AS registros,
       count(*) FILTER (WHERE atraso > 7 * 86400000000) AS atrasados,
       CAST(floor(max(atraso) / 86400000000.0) AS BIGINT) AS atraso_max_dias
FROM d GROUP BY id_disciplina"""

LATEST_CTE_SQL = """latest AS (
  SELECT id_matricula, id_turma, id_aluno, data_matricula, situacao, data_situacao FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id_matricula
      ORDER BY data_situacao DESC NULLS LAST, situacao DESC NULLS LAST, id_turma DESC NULLS LAST,
               id_aluno DESC NULLS LAST, data_matricula DESC NULLS LAST) AS rn
    FROM matriculas WHERE id_matricula IS NOT NULL)
  WHERE rn = 1
)"""

ENROLLMENTS_LATEST_SQL = f"WITH {LATEST_CTE_SQL} SELECT * FROM latest"

STATUS_HISTORY_SQL = """WITH v AS (
  SELECT DISTINCT id_matricula, id_turma, id_aluno, data_matricula, situacao, data_situacao
  FROM matriculas WHERE id_matricula IS NOT NULL
), w AS (
  SELECT *,
    row_number() OVER o AS versao,
    lead(data_situacao) OVER o AS vigente_ate,
    lead(id_matricula) OVER o IS NULL AS atual
  FROM v
  WINDOW o AS (PARTITION BY id_matricula
               ORDER BY data_situacao NULLS FIRST, situacao NULLS FIRST, id_turma NULLS FIRST,
                        id_aluno NULLS FIRST, data_matricula NULLS FIRST)
)
SELECT id_matricula, CAST(versao AS BIGINT) AS versao, id_turma, id_aluno, data_matricula, situacao,
       data_situacao, vigente_ate, atual
FROM w"""

GRADES_BY_ENROLLMENT_VERSION_SQL = f"""WITH history AS ({STATUS_HISTORY_SQL}), posted AS (
  SELECT *, CAST(lancado_em AT TIME ZONE 'UTC' AS DATE) AS dia FROM matricula_notas
), found AS (
  SELECT p.id_matricula, p.dia, max(h.versao) AS versao
  FROM (SELECT DISTINCT id_matricula, dia FROM posted) p JOIN history h
    ON h.id_matricula = p.id_matricula AND p.dia IS NOT NULL AND (h.data_situacao IS NULL OR h.data_situacao <= p.dia)
  GROUP BY ALL
)
SELECT p.* EXCLUDE (dia), h.versao, h.id_turma, h.situacao, h.data_situacao
FROM posted p LEFT JOIN found f ON f.id_matricula = p.id_matricula AND f.dia = p.dia
LEFT JOIN history h ON h.id_matricula = f.id_matricula AND h.versao = f.versao"""

DROPOUT_BY_COURSE_SQL = f"""WITH {LATEST_CTE_SQL},
courses AS (SELECT DISTINCT id_turma, codigo_curso FROM turmas WHERE id_turma IS NOT NULL)
SELECT c.codigo_curso AS id_curso, count(*) AS matriculas,
       count(*) FILTER (WHERE l.situacao = 'Evadido') AS evadidas,
       CAST(count(*) FILTER (WHERE l.situacao = 'Evadido') AS DOUBLE) / count(*) AS taxa_evasao
FROM latest l JOIN courses c ON l.id_turma = c.id_turma
GROUP BY c.codigo_curso"""

MONTHLY_ACTIVE_ENROLLMENTS_SQL = f"""WITH {LATEST_CTE_SQL},
e AS (SELECT * FROM latest WHERE data_matricula IS NOT NULL),
span AS (
  SELECT CAST(date_trunc('month', min(data_matricula)) AS DATE) AS lo,
         CAST(greatest(date_trunc('month', max(data_matricula)),
                       date_trunc('month', max(data_situacao))) AS DATE) AS hi
  FROM e
), months AS (
  SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS mes FROM span
)
SELECT m.mes, count(e.id_matricula) AS ativas,
       count(e.id_matricula) FILTER (WHERE e.situacao = 'Evadido') AS evadidas
FROM months m LEFT JOIN e
  ON e.data_matricula <= last_day(m.mes) AND (e.data_situacao IS NULL OR e.data_situacao >= m.mes)
GROUP BY m.mes"""

CLASS_ROSTER_COUNTS_SQL = """
SELECT id_turma, count(*) AS linhas, count(DISTINCT id_matricula) AS matriculas,
       count(DISTINCT id_aluno) AS alunos
FROM matriculas GROUP BY id_turma"""

REPEAT_ENROLLMENTS_SQL = """
SELECT id_aluno, id_turma, count(DISTINCT id_matricula) AS matriculas,
       min(data_matricula) AS primeira, max(data_matricula) AS ultima
FROM matriculas
WHERE id_aluno IS NOT NULL AND id_turma IS NOT NULL AND id_matricula IS NOT NULL
GROUP BY id_aluno, id_turma HAVING count(DISTINCT id_matricula) >= 2"""

_ANOMALY_REASONS = [
    ("status_before_enrollment", "data_situacao < data_matricula"),
    ("status_after_class_end", "data_situacao > min_fim"),
    ("enrollment_year_before_class", "datediff('day', data_matricula, max_inicio) > 365"),
    ("blank_status", "situacao IS NULL OR regexp_full_match(situacao, '\\s*')"),
    ("missing_status_date", "data_situacao IS NULL"),
    ("unknown_class", "NOT known_class"),
    ("unknown_student", "NOT known_student"),
]

ENROLLMENT_DATE_ANOMALIES_SQL = f"""WITH {CALENDAR_CTES_SQL},
class_facts AS (
  SELECT id_turma, min(data_fim) AS min_fim, max(data_inicio) AS max_inicio
  FROM classes WHERE id_turma IS NOT NULL GROUP BY id_turma
), rows AS (
  SELECT DISTINCT id_matricula, id_turma, id_aluno, data_matricula, situacao, data_situacao FROM matriculas
), checked AS (
  SELECT r.*, f.min_fim, f.max_inicio, f.id_turma IS NOT NULL AS known_class,
         coalesce(r.id_aluno IN (SELECT id FROM alunos), false) AS known_student
  FROM rows r LEFT JOIN class_facts f ON r.id_turma = f.id_turma
)
""" + "\nUNION ALL\n".join(
    f"SELECT id_matricula, id_turma, id_aluno, data_matricula, situacao, data_situacao, "
    f"'{name}' AS motivo FROM checked WHERE coalesce({cond}, false)"
    for name, cond in _ANOMALY_REASONS
)

GRADE_QUARANTINE_SQL = """WITH
t AS (
  SELECT g.id_matricula, g.id_disciplina, g.titulo, g.nota, g.lancado_em,
    CASE WHEN g.id_matricula IS NULL OR g.id_disciplina IS NULL THEN 'null_key'
         WHEN NOT EXISTS (SELECT 1 FROM disciplinas s WHERE s.id_disciplina = g.id_disciplina)
           THEN 'unknown_subject'
         WHEN NOT EXISTS (SELECT 1 FROM matriculas m WHERE m.id_matricula = g.id_matricula)
           THEN 'unknown_enrollment'
         WHEN g.nota IS NULL OR isnan(g.nota) THEN 'missing_grade'
         WHEN g.nota < 0 OR g.nota > 10 THEN 'out_of_range' END AS motivo
  FROM matricula_notas g
)
SELECT * FROM t WHERE motivo IS NOT NULL"""

ATTENDANCE_QUARANTINE_SQL = """WITH
t AS (
  SELECT a.id_matricula, a.id_disciplina, a.data_aula, a.presente, a.registrado_em,
    CASE WHEN a.id_matricula IS NULL OR a.id_disciplina IS NULL THEN 'null_key'
         WHEN NOT EXISTS (SELECT 1 FROM disciplinas s WHERE s.id_disciplina = a.id_disciplina)
           THEN 'unknown_subject'
         WHEN NOT EXISTS (SELECT 1 FROM matriculas m WHERE m.id_matricula = a.id_matricula)
           THEN 'unknown_enrollment'
         WHEN a.presente IS NULL THEN 'missing_flag'
         WHEN epoch_us(a.registrado_em) < epoch_us(CAST(a.data_aula AS TIMESTAMP))
           THEN 'entered_before_lesson' END AS motivo
  FROM matricula_aulas a
)
SELECT * FROM t WHERE motivo IS NOT NULL"""

_RAW_TABLES = [
    "cursos",
    "disciplinas",
    "turmas",
    "turma_avaliacoes",
    "alunos",
    "matriculas",
    "matricula_disciplinas",
    "matricula_notas",
    "matricula_aulas",
]

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS tabela, (SELECT count(*) FROM {t}) AS linhas, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS linhas_distintas, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repetidas"
    for t in _RAW_TABLES
)

DUPLICATE_STUDENTS_SQL = f"""WITH {STUDENT_CTES_SQL},
keyed AS (
  SELECT id, lower(trim(regexp_replace({clean_text_sql('nome')}, '[{_WS}]+', ' ', 'g'))) AS chave,
         data_nascimento
  FROM students
), candidates AS (
  SELECT * FROM keyed WHERE chave <> '' AND data_nascimento IS NOT NULL
)
SELECT id, chave, data_nascimento,
       min(id) OVER (PARTITION BY chave, data_nascimento) AS grupo,
       count(*) OVER (PARTITION BY chave, data_nascimento) AS copias
FROM candidates
QUALIFY count(*) OVER (PARTITION BY chave, data_nascimento) >= 2"""

ASSESSMENT_DATE_CLASHES_SQL = """
SELECT id_turma, data_avaliacao, count(DISTINCT id_disciplina) AS disciplinas, count(*) AS avaliacoes
FROM turma_avaliacoes WHERE id_turma IS NOT NULL AND data_avaliacao IS NOT NULL
GROUP BY id_turma, data_avaliacao HAVING count(DISTINCT id_disciplina) >= 2"""

ASSESSMENT_OUTSIDE_CLASS_SQL = f"""WITH {CALENDAR_CTES_SQL},
a AS (SELECT DISTINCT id_turma, id_disciplina, data_avaliacao, titulo FROM turma_avaliacoes)
SELECT a.id_turma, a.id_disciplina, a.data_avaliacao, a.titulo, c.data_inicio, c.data_fim
FROM a JOIN classes c ON a.id_turma = c.id_turma
WHERE a.data_avaliacao < c.data_inicio OR a.data_avaliacao > c.data_fim"""

STUDENTS_TYPED_SQL = f"WITH {STUDENT_CTES_SQL} SELECT id, nome, data_nascimento FROM students"

STUDENT_AGE_FLAG_SQL = f"""WITH {STUDENT_CTES_SQL}
SELECT id, idade, CASE WHEN idade BETWEEN 18 AND 90 THEN 'sim' ELSE 'não' END AS idade_valida
FROM student_ages"""

AGE_DISTRIBUTION_SQL = f"""WITH {STUDENT_CTES_SQL}
SELECT idade, count(*) AS alunos,
       CASE WHEN idade BETWEEN 18 AND 90 THEN 'sim' ELSE 'não' END AS idade_valida
FROM student_ages GROUP BY idade"""

CLEAN_STUDENT_NAMES_SQL = f"SELECT CAST(id AS BIGINT) AS id, {clean_text_sql('nome')} AS nome_limpo FROM alunos"

ASCII_FOLD_SUBJECTS_SQL = """
SELECT CAST(id_disciplina AS BIGINT) AS id_disciplina,
       regexp_replace(strip_accents(nome_disciplina), '[^\\x00-\\x7F]', '', 'g') AS nome_ascii
FROM disciplinas"""

STRIP_SYMBOLS_CLASSES_SQL = f"""
SELECT CAST(id_turma AS BIGINT) AS id_turma,
       regexp_replace(nome_turma, '[^A-Za-z0-9{_WS}]', '', 'g') AS nome_simples
FROM turmas"""

SILVER_COURSES_SQL = f"""
SELECT CAST(id_curso AS BIGINT) AS id_curso, {clean_text_sql('nome_curso')} AS nome_curso,
       {clean_text_sql('area_conhecimento')} AS area_conhecimento
FROM cursos"""

SILVER_SUBJECTS_SQL = f"""
SELECT CAST(id_disciplina AS BIGINT) AS id_disciplina, CAST(id_curso AS BIGINT) AS id_curso,
       {clean_text_sql('nome_disciplina')} AS nome_disciplina, {clean_text_sql('sigla')} AS sigla,
       CAST(dia_semana AS BIGINT) AS dia_semana, CAST(trim(carga_horaria) AS BIGINT) AS carga_horaria,
       CASE WHEN avaliacao IS NULL OR trim(avaliacao) = '' THEN 0
            ELSE CAST(trim(avaliacao) AS BIGINT) END AS avaliacao
FROM disciplinas"""

SILVER_CLASSES_SQL = f"WITH {CALENDAR_CTES_SQL} SELECT * FROM classes"

ATTENDANCE_PARTITIONED_SILVER_SQL = """
SELECT id_matricula, id_disciplina, data_aula, presente, registrado_em,
       CAST(year(data_aula) AS INTEGER) AS ano, CAST(month(data_aula) AS INTEGER) AS mes
FROM matricula_aulas"""


def _counts_sql(tables: list[tuple[str, str | None]]) -> str:
    parts = []
    for name, pasta in tables:
        extra = f"'{pasta}' AS pasta, " if pasta else ""
        parts.append(f"SELECT '{name}' AS tabela, {extra}count(*) AS linhas FROM {name}")
    return "\nUNION ALL\n".join(parts)


LAND_BRONZE_SQL = _counts_sql(
    [("cursos", "sheets"), ("disciplinas", "sheets"), ("turmas", "sheets")]
    + [(t, "nativos") for t in ("turma_avaliacoes", "matricula_notas", "matricula_aulas", "matricula_disciplinas")]
)
SILVER_PASSTHROUGH_SQL = _counts_sql(
    [(t, None) for t in ("turma_avaliacoes", "matricula_notas", "matricula_aulas", "matricula_disciplinas")]
)
SILVER_REFRESH_SQL = _counts_sql(
    [(t, None) for t in ("cursos", "disciplinas", "turmas", "turma_avaliacoes", "matricula_notas",
                         "matricula_aulas", "matricula_disciplinas")]
)
SEED_WAREHOUSE_SQL = _counts_sql([("alunos", None), ("matriculas", None)])
WAREHOUSE_ROUNDTRIP_SQL = STUDENTS_TYPED_SQL
