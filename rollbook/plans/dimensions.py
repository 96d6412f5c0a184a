"""Conformed dimensions with dense 1-based surrogate keys.

The gradebook defines the population of students, courses and sections.
Student, course and section dimensions grow with the data, so their keys come
from distributed dense numbering; the item and date dimensions are bounded by
the number of columns and calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.config import Term
from rollbook.functions import calendar
from rollbook.functions.columns import col
from rollbook.operators.numbering import number_rows
from rollbook.plans.long import item_headers


# Orders in which the keys of the large dimensions are dealt out.
def student_order() -> list[Column]:
    return [F.col("student_id").asc(), F.col("eduid").asc_nulls_last(), F.col("student_name").asc()]


def course_order() -> list[Column]:
    return [F.col("course_id").asc()]


def section_order() -> list[Column]:
    return [F.col("course_id").asc(), F.col("section_id").asc(), F.col("teacher_name").asc_nulls_last()]


def student_rows(stg_gradebook: DataFrame, stg_isat: DataFrame) -> DataFrame:
    """Gradebook (student_id, name) pairs linked to state ids by exact name.

    A name shared by k state ids gives k rows per student; students with no
    matching name keep one row with a NULL eduid.
    """
    students = stg_gradebook.select("student_id", "student_name").distinct()
    state_ids = stg_isat.select("eduid", "student_name").distinct()
    return students.join(state_ids, "student_name", "left").select("student_id", "student_name", "eduid")


def dim_student(stg_gradebook: DataFrame, stg_isat: DataFrame) -> DataFrame:
    keyed = number_rows(
        student_rows(stg_gradebook, stg_isat),
        student_order(),
        "student_key",
    )
    return keyed.select("student_key", "student_id", "student_name", "eduid")


def parse_grade_level(course_id_col):
    """Third dash-separated field of the course code as an integer; any other
    text fails the job instead of becoming NULL."""
    level = F.split_part(course_id_col, F.lit("-"), F.lit(3))
    parsed = level.try_cast("int")
    return F.when(level.rlike("^[+-]?[0-9]+$") & parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("course code without an integer grade level: "), F.coalesce(course_id_col, F.lit("NULL"))))
    ).cast("int")


def dim_course(stg_gradebook: DataFrame) -> DataFrame:
    courses = stg_gradebook.select("course_id").distinct().select(
        "course_id",
        F.split_part(F.col("course_id"), F.lit("-"), F.lit(2)).alias("subject"),
        parse_grade_level(F.col("course_id")).alias("grade_level"),
    )
    keyed = number_rows(courses, course_order(), "course_key")
    return keyed.select("course_key", "course_id", "subject", "grade_level")


def section_rows(stg_gradebook: DataFrame, unique_sections: bool = False) -> DataFrame:
    """One row per (course, section, teacher); with ``unique_sections`` one row per
    class carrying its least non-NULL teacher."""
    if unique_sections:
        return stg_gradebook.groupBy("course_id", "section_id").agg(F.min("teacher_name").alias("teacher_name"))
    return stg_gradebook.select("course_id", "section_id", "teacher_name").distinct()


def dim_section(stg_gradebook: DataFrame, unique_sections: bool = False) -> DataFrame:
    keyed = number_rows(
        section_rows(stg_gradebook, unique_sections),
        section_order(),
        "section_key",
    )
    return keyed.select("section_key", "course_id", "section_id", "teacher_name")


def scored_items(stg_gradebook: DataFrame) -> list[str]:
    """Item columns holding at least one score, found in one aggregation pass."""
    headers = [h.name for h in item_headers(stg_gradebook)]
    if not headers:
        return []
    counts = stg_gradebook.agg(*[F.count(col(h)).alias(f"c{i}") for i, h in enumerate(headers)]).first()
    return [h for i, h in enumerate(headers) if counts[f"c{i}"] > 0]


def dim_assignment(stg_gradebook: DataFrame, test_prefix: str = "test") -> DataFrame:
    """Graded items with at least one score; bounded by the number of item columns."""
    spark = stg_gradebook.sparkSession
    keep = set(scored_items(stg_gradebook))
    rows = [
        (h.name, h.assignment_type, h.assignment_number, h.due_date)
        for h in item_headers(stg_gradebook, test_prefix)
        if h.name in keep
    ]
    items = spark.createDataFrame(
        rows, "assignment_name string, assignment_type string, assignment_number int, due_date date"
    )
    # At most one row per item column, so a single ordered window is safe here.
    order = Window.orderBy(
        F.col("due_date").asc_nulls_last(),
        F.col("assignment_type").asc_nulls_last(),
        F.col("assignment_number").asc_nulls_last(),
        F.col("assignment_name").asc(),
    )
    return items.select(
        F.row_number().over(order).cast("long").alias("assignment_key"),
        "assignment_name",
        "assignment_type",
        "assignment_number",
        "due_date",
    )


def dim_date(spark: SparkSession, term: Term = Term()) -> DataFrame:
    """One row per calendar day of the term; the key counts days from its start."""
    checkpoint_name = None
    for cp in term.checkpoints:
        cond = F.col("full_date") == F.lit(cp.cutoff)
        checkpoint_name = F.when(cond, cp.name) if checkpoint_name is None else checkpoint_name.when(cond, cp.name)
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(term.first_day), F.lit(term.last_day))).alias("full_date")
    )
    d = F.col("full_date")
    return days.select(
        (F.datediff(d, F.lit(term.first_day)) + 1).cast("long").alias("date_key"),
        d,
        calendar.iso_week(d).cast("long").alias("week_number"),
        F.month(d).cast("long").alias("month_number"),
        calendar.month_name(d).alias("month_name"),
        F.quarter(d).cast("long").alias("quarter"),
        calendar.day_of_week_sunday0(d).cast("long").alias("day_of_week"),
        checkpoint_name.alias("checkpoint_name"),
        d.isin(*[cp.cutoff for cp in term.checkpoints]).alias("is_checkpoint_date"),
        calendar.is_weekday(d).alias("is_school_day"),
    )


# Equivalent SQL (DuckDB dialect) for the dimensions.
DIM_STUDENT_SQL = """
WITH students AS (SELECT DISTINCT student_id, student_name FROM gradebook),
     state_ids AS (SELECT DISTINCT eduid, student_name FROM isat),
     linked AS (
       SELECT s.student_id, s.student_name, i.eduid
       FROM students s LEFT JOIN state_ids i ON s.student_name = i.student_name
     )
SELECT CAST(row_number() OVER (ORDER BY student_id, eduid NULLS LAST, student_name) AS BIGINT) AS student_key,
       student_id, student_name, eduid
FROM linked
"""

DIM_COURSE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY course_id) AS BIGINT) AS course_key,
       course_id,
       split_part(course_id, '-', 2) AS subject,
       CAST(split_part(course_id, '-', 3) AS INTEGER) AS grade_level
FROM (SELECT DISTINCT course_id FROM gradebook)
"""

DIM_SECTION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY course_id, section_id, teacher NULLS LAST) AS BIGINT) AS section_key,
       course_id, section_id, teacher AS teacher_name
FROM (SELECT DISTINCT course_id, section_id, teacher FROM gradebook)
"""

DIM_SECTION_UNIQUE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY course_id, section_id) AS BIGINT) AS section_key,
       course_id, section_id, teacher_name
FROM (SELECT course_id, section_id, min(teacher) AS teacher_name FROM gradebook GROUP BY course_id, section_id)
"""


def _dim_assignment_sql() -> str:
    from rollbook.plans.long import GRADES_LONG_SQL

    return f"""
SELECT CAST(row_number() OVER (ORDER BY due_date NULLS LAST, assignment_type NULLS LAST,
                                        assignment_number NULLS LAST, assignment_name) AS BIGINT)
         AS assignment_key,
       assignment_name, assignment_type, assignment_number, due_date
FROM (SELECT DISTINCT assignment_name, assignment_type, assignment_number, due_date FROM ({GRADES_LONG_SQL}))
"""


DIM_ASSIGNMENT_SQL = _dim_assignment_sql()

DIM_DATE_SQL = """
SELECT CAST(date_diff('day', DATE '2026-01-05', d) + 1 AS BIGINT) AS date_key,
       d AS full_date,
       CAST(week(d) AS BIGINT) AS week_number,
       CAST(month(d) AS BIGINT) AS month_number,
       strftime(d, '%B') AS month_name,
       CAST(quarter(d) AS BIGINT) AS quarter,
       CAST(dayofweek(d) AS BIGINT) AS day_of_week,
       CASE d WHEN DATE '2026-01-23' THEN 'Week 3' WHEN DATE '2026-02-13' THEN 'Week 6'
              WHEN DATE '2026-03-06' THEN 'Week 9' END AS checkpoint_name,
       d IN (DATE '2026-01-23', DATE '2026-02-13', DATE '2026-03-06') AS is_checkpoint_date,
       dayofweek(d) BETWEEN 1 AND 5 AS is_school_day
FROM (SELECT CAST(unnest(generate_series(DATE '2026-01-05', DATE '2026-03-28', INTERVAL 1 DAY)) AS DATE) AS d)
"""
