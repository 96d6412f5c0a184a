"""Staging: the raw sheets with id columns first and clean value types.

Value columns are discovered from the schema, so a new day or item column in
the source flows through without a code change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollbook.config import GRADEBOOK_IDS, GRADEBOOK_NON_ITEMS, ISAT_COLUMNS, SHEET_IDS
from rollbook.functions.columns import clean_double, col

STAGED_GRADEBOOK_IDS = SHEET_IDS + ("teacher_name",)


def day_columns(attendance: DataFrame) -> list[str]:
    return [c for c in attendance.columns if c not in SHEET_IDS]


def raw_item_columns(gradebook: DataFrame) -> list[str]:
    return [c for c in gradebook.columns if c not in GRADEBOOK_NON_ITEMS]


def staged_item_columns(stg_gradebook: DataFrame) -> list[str]:
    fixed = set(STAGED_GRADEBOOK_IDS) | {"current_grade"}
    return [c for c in stg_gradebook.columns if c not in fixed]


def stage_attendance(attendance: DataFrame) -> DataFrame:
    """Ids first, then every day column in source order; values unchanged."""
    return attendance.select(*[col(c) for c in SHEET_IDS], *[col(c) for c in day_columns(attendance)])


def stage_gradebook(gradebook: DataFrame) -> DataFrame:
    """Ids, teacher as teacher_name, current_grade, then every item; NaN as NULL."""
    return gradebook.select(
        *[col(c) for c in SHEET_IDS],
        col("teacher").alias("teacher_name"),
        clean_double(gradebook, "current_grade"),
        *[clean_double(gradebook, c) for c in raw_item_columns(gradebook)],
    )


def stage_isat(isat: DataFrame) -> DataFrame:
    return isat.select(*[col(c) for c in ISAT_COLUMNS])


def clean_gradebook(gradebook: DataFrame) -> DataFrame:
    """The raw gradebook in its own column order, NaN scores as NULL."""
    return gradebook.select(
        *[col(c) for c in GRADEBOOK_IDS],
        *[clean_double(gradebook, c) for c in raw_item_columns(gradebook)],
        clean_double(gradebook, "current_grade"),
    )


# Equivalent SQL (DuckDB dialect) for the staged tables, over the source tables
# registered as views under their own names. Tests compare the models with it.
STAGE_ATTENDANCE_SQL = """
SELECT student_id, student_name, course_id, section_id,
       COLUMNS(* EXCLUDE (student_id, student_name, course_id, section_id))
FROM attendance
"""

STAGE_GRADEBOOK_SQL = """
SELECT student_id, student_name, course_id, section_id, teacher AS teacher_name,
       CASE WHEN isnan(current_grade) THEN NULL ELSE current_grade END AS current_grade,
       CASE WHEN isnan(COLUMNS(* EXCLUDE (student_id, student_name, course_id, section_id, teacher, current_grade)))
            THEN NULL
            ELSE COLUMNS(* EXCLUDE (student_id, student_name, course_id, section_id, teacher, current_grade)) END
FROM gradebook
"""

STAGE_ISAT_SQL = """
SELECT eduid, student_name, course_id, section_id,
       math_scale_score, math_performance_level, ela_scale_score, ela_performance_level
FROM isat
"""
