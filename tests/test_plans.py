"""Physical plan checks: work stays in the JVM, filters and projections reach
the Parquet scan, and nothing pairs every row with every row."""

import pytest
from pyspark.sql import functions as F

from rollbook import jobs
from rollbook.plans import serving
from rollbook.plans.staging import clean_gradebook
from rollbook.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["student_snapshot", "class_summary", "fact_grade", "fact_attendance", "grades_long", "absence_streaks",
     "lowest_grades_per_class", "orphan_enrollments", "unmatched_state_records", "attendance_mark_profile"],
)
def test_no_python_or_cartesian_operators(spark, small_folder, name):
    plan = physical(getattr(jobs, name)(spark, small_folder))
    assert not any(op in plan for op in FORBIDDEN), plan


def test_filter_reaches_the_scan(spark, small_folder):
    gradebook = clean_gradebook(read_table(spark, small_folder, "gradebook"))
    plan = physical(gradebook.filter(F.col("course_id") == "VRT-MATH-9"))
    assert "PushedFilters: [IsNotNull(course_id), EqualTo(course_id,VRT-MATH-9)]" in plan


def test_only_needed_columns_are_read(spark, small_folder):
    plan = physical(jobs.proficiency_by_course(spark, small_folder))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "eduid" not in read_schema and "math_scale_score" not in read_schema


def test_unpivot_stays_in_one_stage(spark, small_folder):
    plan = physical(jobs.attendance_long(spark, small_folder))
    assert "Exchange" not in plan and "Generate" in plan


def test_pivot_merges_marks_before_it_sorts_or_moves_them(spark, small_folder):
    lines = physical(jobs.pivot_attendance_wide(spark, small_folder)).split("\n")
    marks = next(i for i, line in enumerate(lines) if "Generate" in line)
    moved = max(i for i, line in enumerate(lines[:marks]) if "Exchange" in line)
    assert not any("Sort" in line for line in lines[moved:marks]), lines


def test_unpivoted_rows_carry_only_their_values(spark, small_folder):
    plan = physical(jobs.grades_long(spark, small_folder))
    assert "Generate posexplode(array(" in plan and "struct(" not in plan


def test_wide_rows_of_a_fact_move_once(spark, small_folder):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = physical(jobs.fact_attendance(spark, small_folder)).split("\n")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    moved = [below for line, below in zip(lines, lines[1:]) if "Exchange hashpartitioning" in line]
    assert sum("day_2026" in below for below in moved) == 1


def test_snapshot_rows_multiply_after_the_last_shuffle(spark, small_folder):
    plan = physical(jobs.student_snapshot(spark, small_folder))
    assert plan.split("Exchange")[0].count("Generate explode") == 3
