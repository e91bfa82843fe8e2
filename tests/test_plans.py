"""Physical plan shape: no Python evaluation, no Cartesian products, scans
that read only the needed columns, and one shuffle of the facts per gold
rule."""

import re

from boletim.plans import jobs
from boletim.plans.school import School


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_in_reports(spark, sf001):
    for job in (
        jobs.subject_verdict,
        jobs.enrollment_summary,
        jobs.top_students_per_class,
        jobs.absence_streaks,
        jobs.clean_student_names,
        jobs.ascii_fold_subjects,
        jobs.monthly_active_enrollments,
        jobs.enrollment_date_anomalies,
    ):
        plan = _plan(job(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, job.__name__


def test_gold_rule_shuffles_facts_once_and_prunes_columns(spark, sf001):
    plan = School(spark, sf001).grade_status()
    text = plan._jdf.queryExecution().executedPlan().toString()
    # One hash exchange for the grades (the catalog is broadcast).
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 1
    assert "BroadcastHashJoin" in text
    scan = [line for line in text.splitlines() if "matricula_notas" in line and "FileScan" in line][0]
    assert "ReadSchema: struct<id_matricula:bigint,id_disciplina:bigint,nota:double>" in scan


def test_gold_rule_aggregates_facts_once(spark, sf001):
    # A task holds its groups in one table, not again per course name.
    for gold in (School(spark, sf001).grade_status(), School(spark, sf001).attendance_status()):
        text = gold._jdf.queryExecution().executedPlan().toString()
        assert len(re.findall(r"HashAggregate\(keys=\[id_matricula", text)) == 2  # before and after the shuffle


def test_verdict_join_reuses_gold_partitioning(spark, sf001):
    text = _plan(School(spark, sf001).verdicts())
    # Grades and attendance are each shuffled once; the verdict join adds none.
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 2
