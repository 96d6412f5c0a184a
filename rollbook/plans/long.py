"""Long tables: one row per enrollment row and school day, or per graded item.

By default an empty cell gives no row, so every long row holds a value;
``include_nulls`` keeps every cell, so missing work can be counted and
unrecorded days become Present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.config import SHEET_IDS
from rollbook.functions.headers import ItemHeader, parse_day_header, parse_item_header
from rollbook.operators.reshape import unpivot_cells
from rollbook.plans.staging import STAGED_GRADEBOOK_IDS, day_columns, staged_item_columns

GRADES_LONG_COLUMNS = (
    "student_id", "student_name", "course_id", "section_id", "teacher_name", "current_grade",
    "assignment_name", "score", "assignment_type", "assignment_number", "due_date", "is_submitted",
)
ATTENDANCE_LONG_COLUMNS = (
    "student_id", "student_name", "course_id", "section_id", "school_date", "attendance_status", "is_absent",
)


def item_headers(stg_gradebook: DataFrame, test_prefix: str = "test") -> list[ItemHeader]:
    return [parse_item_header(c, test_prefix) for c in staged_item_columns(stg_gradebook)]


def school_days(stg_attendance: DataFrame) -> dict[str, object]:
    """Day column -> its date; a column that is not a school day fails the job."""
    return {c: parse_day_header(c) for c in day_columns(stg_attendance)}


ITEM_ATTRIBUTE_TYPES = {"assignment_type": "STRING", "assignment_number": "INT", "due_date": "DATE"}


def _item_literals(h: ItemHeader) -> dict:
    return {"assignment_type": h.assignment_type, "assignment_number": h.assignment_number, "due_date": h.due_date}


def grades_long(stg_gradebook: DataFrame, include_nulls: bool = False, test_prefix: str = "test") -> DataFrame:
    headers = item_headers(stg_gradebook, test_prefix)
    cells = {h.name: _item_literals(h) for h in headers}
    ids = list(STAGED_GRADEBOOK_IDS) + ["current_grade"]
    long = unpivot_cells(
        stg_gradebook, ids, cells, "score", "double", header_name="assignment_name", keep_nulls=include_nulls,
        attribute_types=ITEM_ATTRIBUTE_TYPES,
    )
    return long.select(
        *ids,
        "assignment_name",
        "score",
        "assignment_type",
        "assignment_number",
        "due_date",
        F.col("score").isNotNull().alias("is_submitted"),
    )


def attendance_long(stg_attendance: DataFrame, include_nulls: bool = False) -> DataFrame:
    days = school_days(stg_attendance)
    cells = {name: {"school_date": day} for name, day in days.items()}
    long = unpivot_cells(
        stg_attendance, SHEET_IDS, cells, "mark", "string", keep_nulls=include_nulls, attribute_types={"school_date": "DATE"}
    )
    mark = F.col("mark")
    status = F.when(mark.isNull() | (mark == ""), "Present").otherwise(mark) if include_nulls else mark
    return long.select(
        *SHEET_IDS,
        "school_date",
        status.alias("attendance_status"),
        F.coalesce(mark == "Absent", F.lit(False)).alias("is_absent"),
    )


def _grades_long_sql(include_nulls: bool) -> str:
    from rollbook.plans.staging import STAGE_GRADEBOOK_SQL

    nulls = "INCLUDE NULLS" if include_nulls else "EXCLUDE NULLS"
    return f"""
WITH stg AS ({STAGE_GRADEBOOK_SQL}),
cells AS (
  SELECT * FROM stg UNPIVOT {nulls} (score FOR assignment_name IN (
    COLUMNS(* EXCLUDE (student_id, student_name, course_id, section_id, teacher_name, current_grade))))
)
SELECT student_id, student_name, course_id, section_id, teacher_name, current_grade,
       assignment_name, score,
       CASE WHEN starts_with(assignment_name, 'test') THEN 'Test' ELSE 'Assignment' END AS assignment_type,
       TRY_CAST(nullif(regexp_extract(assignment_name, '[0-9]+'), '') AS INTEGER) AS assignment_number,
       CAST(try_strptime(regexp_extract(assignment_name, '[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}'), '%Y_%m_%d') AS DATE)
         AS due_date,
       score IS NOT NULL AS is_submitted
FROM cells
"""


def _attendance_long_sql(include_nulls: bool) -> str:
    nulls = "INCLUDE NULLS" if include_nulls else "EXCLUDE NULLS"
    status = "CASE WHEN mark IS NULL OR mark = '' THEN 'Present' ELSE mark END" if include_nulls else "mark"
    return f"""
WITH cells AS (
  SELECT * FROM attendance UNPIVOT {nulls} (mark FOR day_column IN (
    COLUMNS(* EXCLUDE (student_id, student_name, course_id, section_id))))
)
SELECT student_id, student_name, course_id, section_id,
       CAST(strptime(regexp_extract(day_column, '^day_([0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}})$', 1), '%Y_%m_%d') AS DATE)
         AS school_date,
       {status} AS attendance_status,
       coalesce(mark = 'Absent', false) AS is_absent
FROM cells
"""


# Equivalent SQL (DuckDB dialect) for the long tables.
GRADES_LONG_SQL = _grades_long_sql(False)
GRADES_LONG_WITH_MISSING_SQL = _grades_long_sql(True)
ATTENDANCE_LONG_SQL = _attendance_long_sql(False)
ATTENDANCE_LONG_ALL_DAYS_SQL = _attendance_long_sql(True)
