"""Each job against its DuckDB statement over the same raw tables."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb
import pytest

from boletim.operators import changes, failures, outcome, report_sql, retention, status, students
from boletim.plans import jobs


def outcome_of_loaded_students(spark, root):
    jobs.warehouse_roundtrip(spark, root)
    return jobs.enrollment_outcome(spark, root)


CASES = {
    "subject_catalog": (jobs.subject_catalog, status.SUBJECT_CATALOG_SQL),
    "grade_status": (jobs.grade_status, status.GRADE_STATUS_SQL),
    "attendance_status": (jobs.attendance_status, status.ATTENDANCE_STATUS_SQL),
    "subject_verdict": (jobs.subject_verdict, status.SUBJECT_VERDICT_SQL),
    "assessment_calendar": (jobs.assessment_calendar, outcome.ASSESSMENT_CALENDAR_SQL),
    "calendar_fanout_join": (jobs.calendar_fanout_join, outcome.CALENDAR_FANOUT_JOIN_SQL),
    "enrollment_outcome": (outcome_of_loaded_students, outcome.ENROLLMENT_OUTCOME_SQL),
    "enrollment_outcome_by_enrollment": (
        jobs.enrollment_outcome_by_enrollment,
        outcome.ENROLLMENT_OUTCOME_BY_ENROLLMENT_SQL,
    ),
    "enrollment_summary": (jobs.enrollment_summary, report_sql.ENROLLMENT_SUMMARY_SQL),
    "course_pass_rates": (jobs.course_pass_rates, report_sql.COURSE_PASS_RATES_SQL),
    "class_pass_rates": (jobs.class_pass_rates, report_sql.CLASS_PASS_RATES_SQL),
    "subject_pass_rates": (jobs.subject_pass_rates, report_sql.SUBJECT_PASS_RATES_SQL),
    "subject_failure_pairs": (jobs.subject_failure_pairs, failures.SUBJECT_FAILURE_PAIRS_SQL),
    "verdict_changes": (jobs.verdict_changes, changes.verdict_changes_sql(jobs.CHANGES_FROM, jobs.CHANGES_TO)),
    "retention_curve": (jobs.retention_curve, retention.RETENTION_CURVE_SQL),
    "student_merge": (jobs.student_merge, students.STUDENT_MERGE_SQL),
    "student_transcript": (jobs.student_transcript, report_sql.STUDENT_TRANSCRIPT_SQL),
    "grade_attendance_correlation": (
        jobs.grade_attendance_correlation,
        report_sql.GRADE_ATTENDANCE_CORRELATION_SQL,
    ),
    "fact_pair_reconcile": (jobs.fact_pair_reconcile, report_sql.FACT_PAIR_RECONCILE_SQL),
    "subject_grade_stats": (jobs.subject_grade_stats, report_sql.SUBJECT_GRADE_STATS_SQL),
    "grade_histogram": (jobs.grade_histogram, report_sql.GRADE_HISTOGRAM_SQL),
    "assessment_coverage": (jobs.assessment_coverage, report_sql.ASSESSMENT_COVERAGE_SQL),
    "top_students_per_class": (jobs.top_students_per_class, report_sql.TOP_STUDENTS_PER_CLASS_SQL),
    "early_warning": (jobs.early_warning, report_sql.EARLY_WARNING_SQL),
    "absence_streaks": (jobs.absence_streaks, report_sql.ABSENCE_STREAKS_SQL),
    "weekly_attendance_series": (jobs.weekly_attendance_series, report_sql.WEEKLY_ATTENDANCE_SERIES_SQL),
    "lesson_weekday_mismatch": (jobs.lesson_weekday_mismatch, report_sql.LESSON_WEEKDAY_MISMATCH_SQL),
    "late_attendance_records": (jobs.late_attendance_records, report_sql.LATE_ATTENDANCE_RECORDS_SQL),
    "enrollments_latest": (jobs.enrollments_latest, report_sql.ENROLLMENTS_LATEST_SQL),
    "dropout_by_course": (jobs.dropout_by_course, report_sql.DROPOUT_BY_COURSE_SQL),
    "status_history": (jobs.status_history, report_sql.STATUS_HISTORY_SQL),
    "grades_by_enrollment_version": (jobs.grades_by_enrollment_version, report_sql.GRADES_BY_ENROLLMENT_VERSION_SQL),
    "monthly_active_enrollments": (jobs.monthly_active_enrollments, report_sql.MONTHLY_ACTIVE_ENROLLMENTS_SQL),
    "class_roster_counts": (jobs.class_roster_counts, report_sql.CLASS_ROSTER_COUNTS_SQL),
    "repeat_enrollments": (jobs.repeat_enrollments, report_sql.REPEAT_ENROLLMENTS_SQL),
    "enrollment_date_anomalies": (jobs.enrollment_date_anomalies, report_sql.ENROLLMENT_DATE_ANOMALIES_SQL),
    "grade_quarantine": (jobs.grade_quarantine, report_sql.GRADE_QUARANTINE_SQL),
    "attendance_quarantine": (jobs.attendance_quarantine, report_sql.ATTENDANCE_QUARANTINE_SQL),
    "duplicate_row_report": (jobs.duplicate_row_report, report_sql.DUPLICATE_ROW_REPORT_SQL),
    "duplicate_students": (jobs.duplicate_students, report_sql.DUPLICATE_STUDENTS_SQL),
    "assessment_date_clashes": (jobs.assessment_date_clashes, report_sql.ASSESSMENT_DATE_CLASHES_SQL),
    "assessment_outside_class": (jobs.assessment_outside_class, report_sql.ASSESSMENT_OUTSIDE_CLASS_SQL),
    "students_typed": (jobs.students_typed, report_sql.STUDENTS_TYPED_SQL),
    "student_age_flag": (jobs.student_age_flag, report_sql.STUDENT_AGE_FLAG_SQL),
    "age_distribution": (jobs.age_distribution, report_sql.AGE_DISTRIBUTION_SQL),
    "clean_student_names": (jobs.clean_student_names, report_sql.CLEAN_STUDENT_NAMES_SQL),
    "ascii_fold_subjects": (jobs.ascii_fold_subjects, report_sql.ASCII_FOLD_SUBJECTS_SQL),
    "strip_symbols_classes": (jobs.strip_symbols_classes, report_sql.STRIP_SYMBOLS_CLASSES_SQL),
    "silver_courses": (jobs.silver_courses, report_sql.SILVER_COURSES_SQL),
    "silver_subjects": (jobs.silver_subjects, report_sql.SILVER_SUBJECTS_SQL),
    "silver_classes": (jobs.silver_classes, report_sql.SILVER_CLASSES_SQL),
    "attendance_partitioned_silver": (
        jobs.attendance_partitioned_silver,
        report_sql.ATTENDANCE_PARTITIONED_SILVER_SQL,
    ),
    "land_bronze": (jobs.land_bronze, report_sql.LAND_BRONZE_SQL),
    "silver_passthrough": (jobs.silver_passthrough, report_sql.SILVER_PASSTHROUGH_SQL),
    "silver_refresh": (jobs.silver_refresh, report_sql.SILVER_REFRESH_SQL),
    "seed_warehouse": (jobs.seed_warehouse, report_sql.SEED_WAREHOUSE_SQL),
    "warehouse_roundtrip": (jobs.warehouse_roundtrip, report_sql.WAREHOUSE_ROUNDTRIP_SQL),
    "outcome_csv_export": (jobs.outcome_csv_export, outcome.ENROLLMENT_OUTCOME_SQL),
    "sql_rule": (jobs.sql_rule, status.GRADE_STATUS_SQL),
    "full_refresh": (jobs.full_refresh, outcome.ENROLLMENT_OUTCOME_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(sf001):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM '{sf001}/{f}'")
    yield con
    con.close()


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    df = job(spark, sf001)
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    rel = duck.sql(sql)
    want = Counter(tuple(_norm(v) for v in r) for r in rel.fetchall())
    assert list(df.columns) == list(rel.columns)
    assert got == want


def test_approx_distinct_students_within_five_percent(spark, sf001, duck):
    got = {r.id_curso: r.alunos_aprox for r in jobs.approx_distinct_students_per_course(spark, sf001).collect()}
    exact = dict(
        duck.sql(
            """SELECT t.codigo_curso, count(DISTINCT m.id_aluno)
               FROM matriculas m JOIN (SELECT DISTINCT id_turma, codigo_curso FROM turmas) t
                 ON m.id_turma = t.id_turma
               WHERE m.id_aluno IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    assert set(got) == set(exact)
    for course, n in exact.items():
        assert abs(got[course] - n) <= 0.05 * n, course


def test_approx_quantiles_rank_within_one_percent(spark, sf001, duck):
    rows = jobs.approx_grade_quantiles(spark, sf001).collect()
    grades = {}
    for d, nota in duck.sql(
        """SELECT id_disciplina, nota FROM matricula_notas
           WHERE nota IS NOT NULL AND NOT isnan(nota) AND nota BETWEEN 0 AND 10
             AND id_disciplina IS NOT NULL"""
    ).fetchall():
        grades.setdefault(d, []).append(nota)
    assert {r.id_disciplina for r in rows} == set(grades)
    for r in rows:
        values = grades[r.id_disciplina]
        n = len(values)
        assert r.notas == n
        slack = max(1, 0.01 * n)
        distinct = sorted(set(values))
        for q, value in ((0.5, r.mediana), (0.9, r.p90)):
            assert value in values
            at_or_below = sum(1 for v in values if v <= value)
            # No grade of the subject lies closer to the target rank.
            best = min(abs(sum(1 for v in values if v <= c) - q * n) for c in distinct)
            assert abs(at_or_below - q * n) <= max(slack, best) + 1e-9, (r.id_disciplina, q)
