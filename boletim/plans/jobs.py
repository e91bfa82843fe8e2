"""Runnable jobs: each takes a Spark session and the folder of raw tables.

Jobs that write keep their lake under the session's lake root (see
:mod:`boletim.config`), in a folder named for the job and the input
folder, and return what they wrote read back. Report jobs return lazy
DataFrames over the raw tables.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from boletim.config import lake_root, warehouse_options
from boletim.operators import attendance as att
from boletim.operators import changes, dropout
from boletim.operators import enrollments as enr
from boletim.operators import failures
from boletim.operators import grades as grd
from boletim.operators import outcome as out
from boletim.operators import quality as qual
from boletim.operators import reports as rep
from boletim.operators import retention
from boletim.operators import students as stu
from boletim.operators import timetable
from boletim.plans import bronze, incremental, pipeline, rules, silver
from boletim.plans import warehouse as whp
from boletim.plans.school import School
from boletim.sources import upsert
from boletim.sources.files import read_sheet, write_sheet
from boletim.sources.lake import GOLD, SILVER, Lake
from boletim.sources.tables import ALL_TABLES, NATIVE_TABLES, SHEET_TABLES
from boletim.sources.warehouse import Warehouse

AS_OF = "2025-01-01"
TERM_AS_OF = "2024-03-15"
EARLY_WARNING_AS_OF = "2024-05-01"
CHANGES_FROM, CHANGES_TO = "2024-06-30", "2024-12-31"
GRADE_GOLD = "situacao_notas_alunos"
ATTENDANCE_GOLD = "situacao_presenca_alunos"
DROPOUT_RISK = "risco_evasao"
CURRENT_ENROLLMENTS = "matriculas_vigentes"
OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("id_matricula", T.LongType()),
        T.StructField("id_turma", T.LongType()),
        T.StructField("id_aluno", T.LongType()),
        T.StructField("data_matricula", T.DateType()),
        T.StructField("situacao", T.StringType()),
        T.StructField("data_situacao", T.DateType()),
    ]
)


def _tag(root: str) -> str:
    base = os.path.basename(root.rstrip("/")) or "root"
    digest = hashlib.sha1(root.encode()).hexdigest()[:8]
    return f"{base}-{digest}"


def job_lake(spark: SparkSession, root: str, job: str) -> Lake:
    """The lake a job writes for one input folder."""
    return Lake(spark, f"{lake_root(spark)}/{job}/{_tag(root)}")


def warehouse(spark: SparkSession) -> Warehouse:
    url, props, write_partitions = warehouse_options(spark)
    return Warehouse(url, props, write_partitions)


# ---------------------------------------------------------------- gold


def grade_status(spark: SparkSession, root: str) -> DataFrame:
    """Gold grade table, written to the lake and read back."""
    lake = job_lake(spark, root, "grade_status")
    lake.overwrite(School(spark, root).grade_status(), GOLD, GRADE_GOLD)
    return lake.read(GOLD, GRADE_GOLD)


def attendance_status(spark: SparkSession, root: str) -> DataFrame:
    """Gold attendance table, written to the lake and read back."""
    lake = job_lake(spark, root, "attendance_status")
    lake.overwrite(School(spark, root).attendance_status(), GOLD, ATTENDANCE_GOLD)
    return lake.read(GOLD, ATTENDANCE_GOLD)


def subject_verdict(spark: SparkSession, root: str) -> DataFrame:
    return School(spark, root).verdicts()


def subject_catalog(spark: SparkSession, root: str) -> DataFrame:
    return School(spark, root).catalog()


def assessment_calendar(spark: SparkSession, root: str) -> DataFrame:
    return School(spark, root).calendar()


def calendar_fanout_join(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return out.calendar_fanout_join(s.verdicts(), s.calendar())


def enrollment_outcome(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Flagship: read the students from warehouse table ``alunos``, which
    ``seed_warehouse`` fills, compute the outcome rows and publish them to
    warehouse table ``matriculas``; returns the published rows."""
    s = School(spark, root)
    wh = warehouse(spark)
    students = whp.read_students(spark, wh)
    rows = out.enrollment_outcome(s.verdicts(), s.calendar(), students, as_of)
    return whp.publish_outcome(spark, wh, rows)


def enrollment_outcome_by_enrollment(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Flagship variant with class and student from the enrollment table,
    published to warehouse table ``matriculas``."""
    rows = School(spark, root).outcome_by_enrollment(as_of)
    return whp.publish_outcome(spark, warehouse(spark), rows)


# ------------------------------------------------------------- reports


def enrollment_summary(spark: SparkSession, root: str) -> DataFrame:
    return rep.enrollment_summary(School(spark, root).verdicts())


def course_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return rep.course_pass_rates(s.grade_status(), s.attendance_status())


def subject_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    return rep.subject_pass_rates(School(spark, root).verdicts())


def subject_failure_pairs(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return failures.subject_failure_pairs(s.verdicts(), s.enrollments())


def verdict_changes(spark: SparkSession, root: str, de: str = CHANGES_FROM, ate: str = CHANGES_TO) -> DataFrame:
    s = School(spark, root)
    return changes.verdict_changes(s.grades(), s.lessons(), de, ate)


def class_pass_rates(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return rep.class_pass_rates(s.verdicts(), s.enrollments())


def student_transcript(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return rep.student_transcript(s.paired_status(), s.enrollments())


def grade_attendance_correlation(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return rep.grade_attendance_correlation(s.grade_status(), s.attendance_status())


def fact_pair_reconcile(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return rep.fact_pair_reconcile(s.registrations(), s.grades(), s.lessons())


def subject_grade_stats(spark: SparkSession, root: str) -> DataFrame:
    return grd.subject_grade_stats(School(spark, root).grades())


def grade_histogram(spark: SparkSession, root: str) -> DataFrame:
    return grd.grade_histogram(School(spark, root).grades())


def approx_grade_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return grd.approx_grade_quantiles(School(spark, root).grades())


def assessment_coverage(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return grd.assessment_coverage(s.grades(), s.subjects())


def top_students_per_class(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return grd.top_students_per_class(s.grades(), s.enrollments())


def early_warning(spark: SparkSession, root: str, as_of: str = EARLY_WARNING_AS_OF) -> DataFrame:
    s = School(spark, root)
    return att.early_warning(s.lessons(), s.enrollments(), s.classes(), as_of)


def absence_streaks(spark: SparkSession, root: str) -> DataFrame:
    return att.absence_streaks(School(spark, root).lessons())


def weekly_attendance_series(spark: SparkSession, root: str) -> DataFrame:
    return att.weekly_attendance_series(School(spark, root).lessons())


def lesson_weekday_mismatch(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return att.lesson_weekday_mismatch(s.lessons(), s.raw.disciplinas)


def late_attendance_records(spark: SparkSession, root: str, atraso_dias: int = 7) -> DataFrame:
    return att.late_attendance_records(School(spark, root).lessons(), atraso_dias)


def enrollments_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge every enrollment version into the current-enrollments table
    (newest version wins; stored rows are kept when newer) and return the
    table."""
    lake = job_lake(spark, root, "enrollments_latest")
    path = lake.path(SILVER, CURRENT_ENROLLMENTS)
    incremental.merge_enrollment_versions(spark, path, School(spark, root).enrollments())
    return upsert.read_table(spark, path).select(*enr.ENROLLMENT_COLUMNS)


def status_history(spark: SparkSession, root: str) -> DataFrame:
    return enr.status_history(School(spark, root).enrollments())


def grades_by_enrollment_version(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return enr.grades_by_enrollment_version(s.grades(), enr.status_history(s.enrollments()))


def dropout_risk_model(spark: SparkSession, root: str, as_of: str = EARLY_WARNING_AS_OF) -> DataFrame:
    """Train the dropout model on what was known by ``as_of`` and write the
    risk of each running enrollment to gold, and how well the model does on
    enrollments that it has not seen; returns the risks."""
    s = School(spark, root)
    lake = job_lake(spark, root, "dropout_risk_model")
    risks, quality = dropout.dropout_risk(s.enrollments(), s.grades(), s.lessons(), s.students(), as_of)
    commits = [lake.stage(risks, GOLD, DROPOUT_RISK), lake.stage(quality, GOLD, f"{DROPOUT_RISK}_qualidade")]
    for commit in commits:
        commit()
    return lake.read(GOLD, DROPOUT_RISK)


def dropout_by_course(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return enr.dropout_by_course(enr.latest_versions(s.enrollments()), s.raw.turmas)


def retention_curve(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return retention.retention_curve(enr.latest_versions(s.enrollments()), s.classes(), s.lessons())


def monthly_active_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return enr.monthly_active_enrollments(enr.latest_versions(School(spark, root).enrollments()))


def class_roster_counts(spark: SparkSession, root: str) -> DataFrame:
    return enr.class_roster_counts(School(spark, root).enrollments())


def repeat_enrollments(spark: SparkSession, root: str) -> DataFrame:
    return enr.repeat_enrollments(School(spark, root).enrollments())


def approx_distinct_students_per_course(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return enr.approx_distinct_students_per_course(s.enrollments(), s.raw.turmas)


def enrollment_date_anomalies(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return enr.enrollment_date_anomalies(s.enrollments(), s.classes(), s.raw.alunos)


def _split_table(lake: Lake, name: str, tagged: DataFrame) -> DataFrame:
    """Write checked rows once, with the valid ones and the quarantine as the
    two partitions of one table; returns the quarantine."""
    parts = qual.with_part(tagged)
    lake.overwrite(parts, SILVER, name, partition_by=["parte"])
    return lake.read(SILVER, name, parts.schema).where("parte = 'quarentena'").drop("parte")


def grade_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write clean grade rows and quarantined rows (with reason) to
    silver; returns the quarantine."""
    s = School(spark, root)
    tagged = qual.tag_grades(s.grades(), s.raw.disciplinas, s.enrollments())
    return _split_table(job_lake(spark, root, "grade_quarantine"), "matricula_notas_conferidas", tagged)


def attendance_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write clean attendance rows and quarantined rows (with reason) to
    silver; returns the quarantine."""
    s = School(spark, root)
    tagged = qual.tag_lessons(s.lessons(), s.raw.disciplinas, s.enrollments())
    return _split_table(job_lake(spark, root, "attendance_quarantine"), "matricula_aulas_conferidas", tagged)


def duplicate_row_report(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return qual.duplicate_row_report({name: s.raw[name] for name in ALL_TABLES})


def duplicate_students(spark: SparkSession, root: str) -> DataFrame:
    return qual.duplicate_students(School(spark, root).students())


def student_merge(spark: SparkSession, root: str) -> DataFrame:
    """Write the students with one row for each person, and the enrollments
    pointing to them, to silver, both at once; returns the enrollments."""
    s = School(spark, root)
    lake = job_lake(spark, root, "student_merge")
    people, enrollments = stu.merge_students(s.students(), s.enrollments())
    commits = [lake.stage(people, SILVER, "alunos"), lake.stage(enrollments, SILVER, "matriculas")]
    for commit in commits:
        commit()
    return lake.read(SILVER, "matriculas")


def assessment_date_clashes(spark: SparkSession, root: str) -> DataFrame:
    return qual.assessment_date_clashes(School(spark, root).assessments())


def exam_timetable(spark: SparkSession, root: str, as_of: str = TERM_AS_OF) -> DataFrame:
    s = School(spark, root)
    return timetable.exam_timetable(timetable.subjects_taken(s.registrations(), s.enrollments(), s.classes(), as_of))


def assessment_outside_class(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return qual.assessment_outside_class(s.assessments(), s.classes())


def students_typed(spark: SparkSession, root: str) -> DataFrame:
    return School(spark, root).students()


def student_age_flag(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return stu.student_age_flag(School(spark, root).students(), as_of)


def age_distribution(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    return stu.age_distribution(School(spark, root).students(), as_of)


def clean_student_names(spark: SparkSession, root: str) -> DataFrame:
    return stu.clean_student_names(School(spark, root).raw.alunos)


def ascii_fold_subjects(spark: SparkSession, root: str) -> DataFrame:
    return stu.ascii_fold_subjects(School(spark, root).raw.disciplinas)


def strip_symbols_classes(spark: SparkSession, root: str) -> DataFrame:
    return stu.strip_symbols_classes(School(spark, root).raw.turmas)


# -------------------------------------------------------- lake layers


def land_bronze(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    lake = job_lake(spark, root, "land_bronze")
    return bronze.land_bronze(spark, lake, {n: s.raw[n] for n in SHEET_TABLES + NATIVE_TABLES})


def _silver_sheet_job(spark: SparkSession, root: str, name: str) -> DataFrame:
    lake = job_lake(spark, root, f"silver_{name}")
    return silver.write_silver_sheet(lake, name, School(spark, root).raw[name])


def silver_courses(spark: SparkSession, root: str) -> DataFrame:
    return _silver_sheet_job(spark, root, "cursos")


def silver_subjects(spark: SparkSession, root: str) -> DataFrame:
    return _silver_sheet_job(spark, root, "disciplinas")


def silver_classes(spark: SparkSession, root: str) -> DataFrame:
    return _silver_sheet_job(spark, root, "turmas")


def silver_passthrough(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    lake = job_lake(spark, root, "silver_passthrough")
    written = silver.promote_native(lake, {n: s.raw[n] for n in NATIVE_TABLES})
    return silver.table_counts(spark, written)


def silver_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Land the seven sources in bronze, then build all seven silver
    tables from what was landed."""
    s = School(spark, root)
    lake = job_lake(spark, root, "silver_refresh")
    bronze.land_bronze(spark, lake, {n: s.raw[n] for n in SHEET_TABLES + NATIVE_TABLES}).collect()
    return silver.refresh_silver(spark, lake)


def attendance_partitioned_silver(spark: SparkSession, root: str) -> DataFrame:
    """Attendance written to silver partitioned by lesson year and month,
    read back."""
    lake = job_lake(spark, root, "attendance_partitioned_silver")
    lessons = School(spark, root).lessons()
    with_month = lessons.withColumns(
        {"ano": F.year("data_aula"), "mes": F.month("data_aula")}
    ).repartitionByRange("ano", "mes", F.xxhash64(*lessons.columns))
    lake.overwrite(with_month, SILVER, "matricula_aulas_mensal", partition_by=["ano", "mes"])
    return lake.read(SILVER, "matricula_aulas_mensal").select(
        "id_matricula",
        "id_disciplina",
        "data_aula",
        "presente",
        "registrado_em",
        F.col("ano").cast("int"),
        F.col("mes").cast("int"),
    )


# ----------------------------------------------------------- warehouse


def seed_warehouse(spark: SparkSession, root: str) -> DataFrame:
    s = School(spark, root)
    return whp.seed_warehouse(spark, warehouse(spark), s.raw.alunos, s.enrollments())


def outcome_csv_export(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Export the outcome rows as ';' text files with BOM, header and CRLF
    and read them back with their types."""
    lake = job_lake(spark, root, "outcome_csv_export")
    path = lake.path("export", "matriculas")
    rows = School(spark, root).outcome(as_of)
    write_sheet(rows, path)
    return read_sheet(spark, path, OUTCOME_SCHEMA)


def sql_rule(
    spark: SparkSession,
    root: str,
    table: str = "matricula_notas",
    sql: str = rules.GRADE_RULE_SQL,
    target: str = GRADE_GOLD,
) -> DataFrame:
    """Promote one native table, subjects and courses to silver, then run a
    rule as SQL over them into the gold table ``target``. The default is the
    grade rule."""
    s = School(spark, root)
    lake = job_lake(spark, root, "sql_rule")
    silver.write_silver_sheet(lake, "cursos", s.raw.cursos)
    silver.write_silver_sheet(lake, "disciplinas", s.raw.disciplinas)
    silver.promote_native(lake, {table: s.raw[table]})
    return rules.run_rule(spark, lake, table, sql, target)


def full_refresh(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Land, build silver and gold, seed the warehouse and publish the
    outcome table; returns the published rows."""
    s = School(spark, root)
    lake = job_lake(spark, root, "full_refresh")
    return pipeline.full_refresh(spark, lake, warehouse(spark), {n: s.raw[n] for n in ALL_TABLES}, as_of)


def warehouse_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Replace warehouse table ``alunos`` with the typed students and read
    it back as parallel ranges of id."""
    wh = warehouse(spark)
    wh.load(School(spark, root).students(), "alunos", whp.STUDENT_SQL_TYPES)
    return whp.read_students(spark, wh)
