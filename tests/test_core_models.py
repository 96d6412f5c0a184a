"""Warehouse models against equivalent SQL over the same tables."""

import pytest

from rollbook import jobs
from rollbook.plans import dimensions, facts, long, marts, snapshot, staging
from tests.compare import assert_same

CASES = {
    "stage_attendance": (jobs.stage_attendance, staging.STAGE_ATTENDANCE_SQL),
    "stage_gradebook": (jobs.stage_gradebook, staging.STAGE_GRADEBOOK_SQL),
    "stage_isat": (jobs.stage_isat, staging.STAGE_ISAT_SQL),
    "attendance_long": (jobs.attendance_long, long.ATTENDANCE_LONG_SQL),
    "attendance_long_all_days": (jobs.attendance_long_all_days, long.ATTENDANCE_LONG_ALL_DAYS_SQL),
    "grades_long": (jobs.grades_long, long.GRADES_LONG_SQL),
    "grades_long_with_missing": (jobs.grades_long_with_missing, long.GRADES_LONG_WITH_MISSING_SQL),
    "dim_student": (jobs.dim_student, dimensions.DIM_STUDENT_SQL),
    "dim_course": (jobs.dim_course, dimensions.DIM_COURSE_SQL),
    "dim_section": (jobs.dim_section, dimensions.DIM_SECTION_SQL),
    "dim_assignment": (jobs.dim_assignment, dimensions.DIM_ASSIGNMENT_SQL),
    "fact_grade": (jobs.fact_grade, facts.FACT_GRADE_SQL),
    "fact_attendance": (jobs.fact_attendance, facts.FACT_ATTENDANCE_SQL),
    "fact_assessment": (jobs.fact_assessment, facts.FACT_ASSESSMENT_SQL),
    "student_snapshot": (jobs.student_snapshot, snapshot.STUDENT_SNAPSHOT_SQL),
    "student_snapshot_with_missing": (jobs.student_snapshot_with_missing, snapshot.STUDENT_SNAPSHOT_WITH_MISSING_SQL),
    "class_summary": (jobs.class_summary, marts.CLASS_SUMMARY_SQL),
    "class_summary_unique_sections": (jobs.class_summary_unique_sections, marts.CLASS_SUMMARY_UNIQUE_SECTIONS_SQL),
    "student_dashboard": (jobs.student_dashboard, marts.STUDENT_DASHBOARD_SQL),
    "student_dashboard_severity_order": (jobs.student_dashboard_severity_order, marts.STUDENT_DASHBOARD_SEVERITY_ORDER_SQL),
    "dashboard_with_missing_work": (jobs.dashboard_with_missing_work, marts.DASHBOARD_WITH_MISSING_WORK_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_equivalent_sql(spark, folder, duck_for, name):
    job, sql = CASES[name]
    assert_same(job(spark, folder), duck_for(folder), sql)
