"""A hand-worked class: six students, four items, one week of attendance.

The rows are made up for the test; expected values were worked out by hand
from the warehouse rules.
"""

import pytest

from rollbook.plans.warehouse import Warehouse
from rollbook.sources.tables import SchoolTables

ITEMS = ["assignment_1_2026_01_23", "assignment_2_2026_02_13", "test_1_2026_03_06", "test_2_2026_03_28"]
DAYS = ["day_2026_01_05", "day_2026_01_06", "day_2026_01_07", "day_2026_01_08", "day_2026_01_09"]
SCORES = {
    1: (70, 80, 90, 100, 85.0),
    2: (90, 80, 70, 80, 80.0),
    3: (50, 55, 60, 95, 65.0),
    4: (90, None, 90, 90, 90.0),
    5: (60, 60, 60, 60, 60.0),
    6: (None, None, None, None, None),
}
ABSENT_DAYS = {1: 0, 2: 1, 3: 0, 4: 0, 5: 2}


@pytest.fixture(scope="module")
def tables(spark):
    gb_schema = "student_id long, student_name string, course_id string, section_id string, teacher string, " + ", ".join(
        f"{c} double" for c in ITEMS
    ) + ", current_grade double"
    gradebook = spark.createDataFrame(
        [
            (sid, f"Student {sid}", "CRS-MATH-7", "SEC-01", "Teacher 1",
             *[None if v is None else float(v) for v in s[:4]], s[4])
            for sid, s in SCORES.items()
        ],
        gb_schema,
    )
    att_schema = "student_id long, student_name string, course_id string, section_id string, " + ", ".join(
        f"{d} string" for d in DAYS
    )
    attendance = spark.createDataFrame(
        [
            (sid, f"Student {sid}", "CRS-MATH-7", "SEC-01", *(["Absent"] * n + [""] * (5 - n)))
            for sid, n in ABSENT_DAYS.items()
        ],
        att_schema,
    )
    isat = spark.createDataFrame(
        [(f"E{sid:08d}", f"Student {sid}", "CRS-MATH-7", "SEC-01", 700, "Basic", 700, "Basic") for sid in SCORES],
        "eduid string, student_name string, course_id string, section_id string, math_scale_score long, "
        "math_performance_level string, ela_scale_score long, ela_performance_level string",
    )
    return SchoolTables(attendance, gradebook, isat)


def test_long_tables_and_dimension(tables):
    wh = Warehouse(tables)
    assert wh.grades_long().count() == 19
    assert wh.grades_long(include_nulls=True).count() == 24
    assert wh.attendance_long().count() == 25
    assert wh.dim_student.count() == 6


def test_dashboard_in_report_order(tables):
    rows = Warehouse(tables).dashboard().orderBy("row_position").collect()
    got = [
        (r.student_id, r.week_3_grade_check, r.week_6_grade_check, r.week_9_grade_check, r.trend_status,
         r.total_assignments, r.attendance_pct, r.attendance_status, r.grade_risk, r.overall_risk_level)
        for r in rows
    ]
    assert got == [
        (1, 70.0, 75.0, 80.0, "Improving", 4, 1.0, "Good", "None", "On Track"),
        (4, 90.0, 90.0, 90.0, "Fluctuating", 3, 1.0, "Good", "None", "On Track"),
        (2, 90.0, 85.0, 80.0, "Declining", 4, 0.8, "Good", "None", "Monitor"),
        (5, 60.0, 60.0, 60.0, "Fluctuating", 4, 0.6, "Critical", "Medium", "High"),
        (3, 50.0, 52.5, 55.0, "Failing", 4, 1.0, "Good", "Low", "Critical"),
    ]


def test_missing_work_mode(tables):
    rows = {r.student_id: r for r in Warehouse(tables).dashboard(include_nulls=True).collect()}
    assert (rows[4].total_assignments, rows[4].missing_assignments_pct, rows[4].missing_work_risk, rows[4].overall_risk_level) == (
        4, 25.0, "High", "Medium")
    six = rows[6]
    assert (six.missing_assignments_pct, six.week_3_grade_check, six.trend_status, six.attendance_status, six.grade_risk,
            six.overall_risk_level) == (100.0, None, "Fluctuating", "Good", "None", "Medium")


@pytest.mark.parametrize("include_nulls", [False, True])
def test_class_summary(tables, include_nulls):
    from rollbook.plans import marts

    wh = Warehouse(tables)
    (row,) = marts.class_summary(wh.snapshot(include_nulls=include_nulls)).collect()
    assert (row.total_students, row.lowest_grade, row.highest_grade, row.class_average) == (5, 60.0, 90.0, 76.0)
    assert (row.count_a, row.count_b, row.count_c, row.count_d, row.count_f) == (1, 2, 0, 2, 0)


def test_second_teacher_multiplies_rows(spark, tables):
    from pyspark.sql import functions as F

    gradebook = tables.gradebook.withColumn(
        "teacher", F.when(F.col("student_id") == 5, "Teacher 2").otherwise(F.col("teacher"))
    ).unionByName(tables.gradebook.filter("student_id = 5"))
    wh = Warehouse(SchoolTables(tables.attendance, gradebook, tables.isat))
    assert wh.dim_section.count() == 2
    assert wh.snapshot().count() == 10
