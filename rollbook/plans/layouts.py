"""Long tables laid out wide again: one row per enrollment, one column per day
or graded item."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.config import SHEET_IDS
from rollbook.functions.columns import col
from rollbook.functions.sql_text import count_where, ident, sum_of
from rollbook.functions.headers import day_header
from rollbook.functions.rounding import round_half_up
from rollbook.operators.reshape import pivot_wide


def attendance_wide(attendance_long: DataFrame) -> DataFrame:
    """One row per (student, name, course, section); a column per day that has
    any mark, in date order, holding the greatest mark of the key that day."""
    days = sorted(r["school_date"] for r in attendance_long.select("school_date").distinct().collect())
    headers = {day_header(d): d for d in days}
    return pivot_wide(attendance_long, SHEET_IDS, "school_date", "attendance_status", headers)


def gradebook_wide(stg_gradebook: DataFrame, item_order: list[str]) -> DataFrame:
    """One row per (student, name, course, section, teacher); a column per item
    in ``item_order`` with the greatest score, then current_grade recomputed as
    the mean of the row's scores to one place. The staged sheet has a column per
    item already, so its rows are merged as they are."""
    keys = list(SHEET_IDS) + ["teacher_name"]
    wide = stg_gradebook.groupBy(*[col(c) for c in keys]).agg(
        *[F.max(col(c).cast("double")).alias(c) for c in item_order]
    )
    n = count_where(f"{ident(c)} IS NOT NULL" for c in item_order)
    grade = round_half_up(F.when(n > 0, sum_of(ident(c) for c in item_order) / n), 1)
    return wide.select(*[col(c) for c in keys], *[col(c) for c in item_order], grade.alias("current_grade"))


def _attendance_wide_sql() -> str:
    from rollbook.plans.long import ATTENDANCE_LONG_SQL

    return f"""
PIVOT (
  SELECT student_id, student_name, course_id, section_id,
         'day_' || strftime(school_date, '%Y_%m_%d') AS day, attendance_status
  FROM ({ATTENDANCE_LONG_SQL})
) ON day USING max(attendance_status) GROUP BY student_id, student_name, course_id, section_id
"""


# Equivalent SQL (DuckDB dialect) for the attendance layout.
ATTENDANCE_WIDE_SQL = _attendance_wide_sql()
