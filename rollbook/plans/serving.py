"""Serving the source sheets as a records API does: filtered pages, key
lookups and JSON page envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.numbering import number_rows_with_total
from rollbook.operators.paging import all_columns_order, filter_equalities, lookup, page
from rollbook.sources.json_records import json_record


def attendance_page(attendance: DataFrame, student_id=None, course_id=None, limit: int = 100, offset: int = 0) -> DataFrame:
    matches = filter_equalities(attendance, {"student_id": student_id, "course_id": course_id})
    return page(matches, all_columns_order(matches), limit, offset)


def gradebook_page(
    gradebook: DataFrame, student_id=None, course_id=None, teacher=None, limit: int = 100, offset: int = 0
) -> DataFrame:
    """``gradebook`` with NaN already read as NULL, as the records API writes it."""
    matches = filter_equalities(gradebook, {"student_id": student_id, "course_id": course_id, "teacher": teacher})
    return page(matches, all_columns_order(matches), limit, offset)


def isat_page(isat: DataFrame, course_id=None, math_level=None, ela_level=None, limit: int = 100, offset: int = 0) -> DataFrame:
    matches = filter_equalities(
        isat,
        {"course_id": course_id, "math_performance_level": math_level, "ela_performance_level": ela_level},
    )
    return page(matches, all_columns_order(matches), limit, offset)


def rows_of_student(table: DataFrame, student_id) -> DataFrame:
    return lookup(table, "student_id", student_id)


def rows_of_state_id(isat: DataFrame, eduid: str) -> DataFrame:
    return lookup(isat, "eduid", eduid)


def page_envelopes(table: DataFrame, page_size: int = 500) -> DataFrame:
    """The whole table as JSON page envelopes of ``page_size`` records, ending
    with the first short page (empty when the row count is a multiple).

    Rows are numbered in a stable order without a single-partition window;
    a page gathers at most ``page_size`` records.
    """
    spark = table.sparkSession
    numbered = number_rows_with_total(table, all_columns_order(table), "__position")
    total = numbered.total
    rows = numbered.frame.select(
        (F.floor((F.col("__position") - 1) / page_size) * page_size).cast("long").alias("page_offset"),
        F.struct(F.col("__position").alias("position"), json_record(table, table.columns).alias("record")).alias("item"),
    )
    pages = rows.groupBy("page_offset").agg(F.sort_array(F.collect_list("item")).alias("items"))
    data = F.array_join(F.transform("items", lambda x: x["record"]), ",")
    if total % page_size == 0:
        empty = spark.range(1).select(F.lit(total).cast("long").alias("page_offset"), F.lit("").alias("data"))
        pages = pages.select("page_offset", data.alias("data")).unionByName(empty)
    else:
        pages = pages.select("page_offset", data.alias("data"))
    body = F.concat(
        F.lit(f'{{"total":{total},"limit":{page_size},"offset":'),
        F.col("page_offset").cast("string"),
        F.lit(',"data":['),
        F.col("data"),
        F.lit("]}"),
    )
    return pages.select("page_offset", body.alias("body"))


_FIRST_VRT_STUDENT = "(SELECT min(student_id) FROM gradebook WHERE course_id = 'VRT-MATH-9')"
_GRADEBOOK_VALUES = "COLUMNS(* EXCLUDE (student_id, student_name, course_id, section_id, teacher))"
_ISAT_ORDER = ", ".join(
    f"{c} NULLS FIRST"
    for c in ("eduid", "student_name", "course_id", "section_id", "math_scale_score", "math_performance_level",
              "ela_scale_score", "ela_performance_level")
)

# Equivalent SQL (DuckDB dialect) for the lookups and the state-test page, by query name.
SERVING_SQL = {
    "attendance_by_student": f"SELECT * FROM attendance WHERE student_id = {_FIRST_VRT_STUDENT}",
    "gradebook_by_student": f"""
SELECT student_id, student_name, course_id, section_id, teacher,
       CASE WHEN isnan({_GRADEBOOK_VALUES}) THEN NULL ELSE {_GRADEBOOK_VALUES} END
FROM gradebook WHERE student_id = {_FIRST_VRT_STUDENT}""",
    "isat_by_eduid": """
SELECT * FROM isat
WHERE eduid = (SELECT eduid FROM isat GROUP BY eduid ORDER BY count(*) DESC, eduid LIMIT 1)""",
    "isat_filtered": f"""
WITH m AS (SELECT * FROM isat WHERE course_id = 'VRT-MATH-9' AND math_performance_level = 'Advanced'),
n AS (SELECT CAST(row_number() OVER (ORDER BY {_ISAT_ORDER}) AS BIGINT) AS page_position, * FROM m)
SELECT (SELECT count(*) FROM m) AS total, * FROM n WHERE page_position BETWEEN 1 AND 100""",
}
