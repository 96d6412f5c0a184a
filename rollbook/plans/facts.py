"""Transaction facts: long rows with surrogate keys in place of natural keys.

Student, course and section keys depend only on the enrollment row, so they are
joined onto the wide rows, one row per source row, before the unpivot
multiplies rows by items or days. Item and date keys depend only on the
column, so they enter the unpivot as literals; both dimensions are bounded by
the number of columns and calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.config import ENROLLMENT_KEYS
from rollbook.operators.reshape import unpivot_cells
from rollbook.plans.long import item_headers, school_days

_KEYS = ["student_key", "course_key", "section_key"]
_KEY_TYPES = {"assignment_key": "BIGINT", "date_key": "BIGINT"}


def _with_enrollment_keys(wide: DataFrame, dim_student, dim_course, dim_section) -> DataFrame:
    """Each source row once per matching student, course and section row; a side
    with no match gives a NULL key.

    The keys are looked up for the enrollments alone. The wide rows then move once, by
    enrollment, so a class or course holding many of them stays spread over the tasks.
    """
    keys = (
        wide.select(*ENROLLMENT_KEYS).distinct()
        .join(dim_course.select("course_id", "course_key"), "course_id", "left")
        .join(dim_section.select("course_id", "section_id", "section_key"), ["course_id", "section_id"], "left")
        .join(dim_student.select("student_id", "student_key"), "student_id", "left")
        .withColumnsRenamed({k: f"key_{k}" for k in ENROLLMENT_KEYS})
    )
    return wide.join(keys, [F.col(k).eqNullSafe(F.col(f"key_{k}")) for k in ENROLLMENT_KEYS])


def _date_keys(dim_date: DataFrame) -> dict:
    # The calendar has one row per term day: a bounded lookup.
    return {r["full_date"]: r["date_key"] for r in dim_date.select("full_date", "date_key").collect()}


def fact_grade(
    stg_gradebook: DataFrame,
    dim_student: DataFrame,
    dim_course: DataFrame,
    dim_section: DataFrame,
    dim_assignment: DataFrame,
    dim_date: DataFrame,
    test_prefix: str = "test",
) -> DataFrame:
    # One row per scored item column: a bounded lookup.
    item_keys = {
        r["assignment_name"]: r["assignment_key"]
        for r in dim_assignment.select("assignment_name", "assignment_key").collect()
    }
    date_keys = _date_keys(dim_date)
    cells = {
        h.name: {"assignment_key": item_keys.get(h.name), "date_key": date_keys.get(h.due_date)}
        for h in item_headers(stg_gradebook, test_prefix)
    }
    keyed = _with_enrollment_keys(stg_gradebook, dim_student, dim_course, dim_section)
    long = unpivot_cells(keyed, _KEYS, cells, "score", "double", attribute_types=_KEY_TYPES)
    return long.select(*_KEYS, "assignment_key", "date_key", "score", F.lit(True).alias("is_submitted"))


def fact_attendance(
    stg_attendance: DataFrame,
    dim_student: DataFrame,
    dim_course: DataFrame,
    dim_section: DataFrame,
    dim_date: DataFrame,
) -> DataFrame:
    date_keys = _date_keys(dim_date)
    cells = {name: {"date_key": date_keys.get(day)} for name, day in school_days(stg_attendance).items()}
    keyed = _with_enrollment_keys(stg_attendance, dim_student, dim_course, dim_section)
    long = unpivot_cells(keyed, _KEYS, cells, "attendance_status", "string", attribute_types=_KEY_TYPES)
    return long.select(
        *_KEYS, "date_key", "attendance_status", (F.col("attendance_status") == "Absent").alias("is_absent")
    )


def fact_assessment(stg_isat: DataFrame, dim_student: DataFrame) -> DataFrame:
    """Every state-test row, once per student linked to its state id."""
    return stg_isat.join(dim_student.select("eduid", "student_key"), "eduid", "left").select(
        "student_key", "math_scale_score", "math_performance_level", "ela_scale_score", "ela_performance_level"
    )


def _facts_sql():
    from rollbook.plans.dimensions import DIM_ASSIGNMENT_SQL, DIM_COURSE_SQL, DIM_DATE_SQL, DIM_SECTION_SQL, DIM_STUDENT_SQL
    from rollbook.plans.long import ATTENDANCE_LONG_SQL, GRADES_LONG_SQL

    dims = f"""
WITH ds AS ({DIM_STUDENT_SQL}), dc AS ({DIM_COURSE_SQL}), dse AS ({DIM_SECTION_SQL}),
     da AS ({DIM_ASSIGNMENT_SQL}), dd AS ({DIM_DATE_SQL})"""
    grade = f"""{dims}
SELECT ds.student_key, dc.course_key, dse.section_key, da.assignment_key, dd.date_key, g.score, g.is_submitted
FROM ({GRADES_LONG_SQL}) g
LEFT JOIN ds ON g.student_id = ds.student_id
LEFT JOIN dc ON g.course_id = dc.course_id
LEFT JOIN dse ON g.course_id = dse.course_id AND g.section_id = dse.section_id
LEFT JOIN da ON g.assignment_name = da.assignment_name
LEFT JOIN dd ON g.due_date = dd.full_date
"""
    attendance = f"""{dims}
SELECT ds.student_key, dc.course_key, dse.section_key, dd.date_key, a.attendance_status, a.is_absent
FROM ({ATTENDANCE_LONG_SQL}) a
LEFT JOIN ds ON a.student_id = ds.student_id
LEFT JOIN dc ON a.course_id = dc.course_id
LEFT JOIN dse ON a.course_id = dse.course_id AND a.section_id = dse.section_id
LEFT JOIN dd ON a.school_date = dd.full_date
"""
    assessment = f"""
WITH ds AS ({DIM_STUDENT_SQL})
SELECT ds.student_key, i.math_scale_score, i.math_performance_level, i.ela_scale_score, i.ela_performance_level
FROM isat i LEFT JOIN ds ON i.eduid = ds.eduid
"""
    return grade, attendance, assessment


# Equivalent SQL (DuckDB dialect) for the facts.
FACT_GRADE_SQL, FACT_ATTENDANCE_SQL, FACT_ASSESSMENT_SQL = _facts_sql()
