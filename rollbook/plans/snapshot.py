"""Term-to-date snapshot per enrollment (student, course, section).

The grade side and the attendance side are each aggregated to the enrollment
grain before they meet; joining the long tables first would multiply items by
days. Both sides aggregate straight from the wide rows: every measure of the
long tables is a per-row sum over the value columns, so the partial aggregate
runs map-side on one row per source row, and nothing is exploded before the
shuffle. The results equal grouping the long tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.config import ENROLLMENT_KEYS, Settings, DEFAULT
from rollbook.functions import rules
from rollbook.functions.columns import col
from rollbook.functions.sql_text import count_where, ident, sum_of
from rollbook.functions.rounding import round_half_up
from rollbook.plans.long import item_headers, school_days

SNAPSHOT_COLUMNS = (
    "student_key", "course_key", "section_key", "student_id", "student_name", "course_id", "section_id",
    "current_grade", "total_assignments", "completed_assignments", "missing_assignments", "missing_pct",
    "week_3_grade", "week_6_grade", "week_9_grade", "trend_status", "total_school_days", "days_absent",
    "attendance_pct", "math_scale_score", "math_performance_level", "ela_scale_score", "ela_performance_level",
)
STATE_SCORE_COLUMNS = ("math_scale_score", "math_performance_level", "ela_scale_score", "ela_performance_level")
CHECKPOINT_COLUMNS = ("week_3_grade", "week_6_grade", "week_9_grade")


def grade_groups(stg_gradebook: DataFrame, settings: Settings = DEFAULT, include_nulls: bool = False) -> DataFrame:
    """Completion, reported grade and unrounded checkpoint means per enrollment.

    Equals grouping ``grades_long`` by enrollment: rows count per scored cell
    (or per cell with ``include_nulls``), and a checkpoint mean averages the
    scores of items due on or before its cutoff.
    """
    headers = item_headers(stg_gradebook, settings.test_prefix)
    scored = count_where(f"{ident(h.name)} IS NOT NULL" for h in headers)
    row_measures = [col(c) for c in ENROLLMENT_KEYS] + [
        scored.alias("scored"),
        F.lit(len(headers)).alias("cells"),
        col("current_grade"),
    ]
    for i, cp in enumerate(settings.term.checkpoints):
        due = [h for h in headers if h.due_date is not None and h.due_date <= cp.cutoff]
        row_measures.append(sum_of(ident(h.name) for h in due).alias(f"sum{i}"))
        row_measures.append(count_where(f"{ident(h.name)} IS NOT NULL" for h in due).alias(f"n{i}"))
    rows = stg_gradebook.select(*row_measures)
    if include_nulls:
        total, grade = F.sum("cells"), F.max("current_grade")
    else:
        total = F.sum("scored")
        grade = F.max(F.when(F.col("scored") > 0, F.col("current_grade")))
    aggs = [
        total.cast("long").alias("total_assignments"),
        F.sum("scored").cast("long").alias("completed_assignments"),
        grade.alias("current_grade"),
    ]
    for i in range(len(settings.term.checkpoints)):
        aggs += [F.sum(f"sum{i}").alias(f"sum{i}"), F.sum(f"n{i}").alias(f"n{i}")]
    groups = rows.groupBy(*ENROLLMENT_KEYS).agg(*aggs).filter(F.col("total_assignments") > 0)
    means = [
        F.when(F.col(f"n{i}") > 0, F.col(f"sum{i}") / F.col(f"n{i}")).alias(f"mean{i}")
        for i in range(len(settings.term.checkpoints))
    ]
    return groups.select(
        *ENROLLMENT_KEYS, "current_grade", "total_assignments", "completed_assignments", *means
    )


def attendance_groups(stg_attendance: DataFrame, include_nulls: bool = False) -> DataFrame:
    """Recorded days, absences and attendance rate per enrollment.

    Equals grouping ``attendance_long``: a day counts when its mark is not NULL
    (every day with ``include_nulls``); only the exact mark 'Absent' is absent.
    """
    days = list(school_days(stg_attendance))
    recorded = F.lit(len(days)) if include_nulls else count_where(f"{ident(d)} IS NOT NULL" for d in days)
    absent = count_where(f"{ident(d)} = 'Absent'" for d in days)
    rows = stg_attendance.select(*ENROLLMENT_KEYS, recorded.alias("recorded"), absent.alias("absent"))
    groups = rows.groupBy(*ENROLLMENT_KEYS).agg(
        F.sum("recorded").cast("long").alias("total_school_days"),
        F.sum("absent").cast("long").alias("days_absent"),
    ).filter(F.col("total_school_days") > 0)
    # Thousandths are divided once, so a tie such as 31 of 80 days is an exact half.
    present = (F.col("total_school_days") - F.col("days_absent")) * 1000
    rate = F.round(present / F.col("total_school_days"), 0) / 1000
    return groups.select(*ENROLLMENT_KEYS, "total_school_days", "days_absent", rate.alias("attendance_pct"))


@dataclass(frozen=True)
class MatchedEnrollments:
    """The snapshot before its rows are multiplied by their matches.

    ``rows`` has one row per enrollment and name of its student. The keys of this
    student and the state scores of this name are lists, ``students`` and ``scores``.
    ``classes`` lists the section keys of each class as ``sections``: a class taught by
    many teachers would repeat a long list with each of its enrollments.
    """

    rows: DataFrame
    classes: DataFrame

    def multiplied(self) -> DataFrame:
        """Each enrollment once per student, section and state-test match."""
        rows = self.rows.join(self.classes, ["course_id", "section_id"], "left")
        for matches in ("students", "scores", "sections"):
            rows = rows.select("*", F.explode_outer(matches).alias("match")).select("*", "match.*").drop("match", matches)
        return rows

    def counted(self) -> DataFrame:
        """``rows`` with ``copies``, the number of snapshot rows that each stands for."""
        sizes = self.classes.select("course_id", "section_id", F.size("sections").alias("n"))
        copies = F.coalesce("n", F.lit(1)).cast("long") * list_length("students") * list_length("scores")
        return self.rows.join(sizes, ["course_id", "section_id"], "left").withColumn("copies", copies).drop("n")


def list_length(name: str) -> Column:
    """How many rows a list of matches gives; without a match there is still one."""
    return F.greatest(F.coalesce(F.size(name), F.lit(1)), F.lit(1))


def matched_enrollments(
    stg_gradebook: DataFrame,
    stg_attendance: DataFrame,
    stg_isat: DataFrame,
    dim_student: DataFrame,
    dim_course: DataFrame,
    dim_section: DataFrame,
    settings: Settings = DEFAULT,
    include_nulls: bool | None = None,
) -> MatchedEnrollments:
    """The grade groups with their attendance and their matches.

    The state-test link is by the student dimension's name, so a name shared by
    several state rows multiplies the row, as the warehouse defines it.
    """
    if include_nulls is None:
        include_nulls = settings.options.include_nulls
    grades = grade_groups(stg_gradebook, settings, include_nulls)
    attendance = attendance_groups(stg_attendance, include_nulls)
    missing = F.col("total_assignments") - F.col("completed_assignments")
    w3, w6, w9 = (F.col(f"mean{i}") for i in range(3))
    enrollments = grades.join(attendance, list(ENROLLMENT_KEYS), "left").select(
        *ENROLLMENT_KEYS,
        "current_grade",
        "total_assignments",
        "completed_assignments",
        missing.cast("long").alias("missing_assignments"),
        round_half_up(missing / F.col("total_assignments") * F.lit(100.0), 1).alias("missing_pct"),
        round_half_up(w3, 1).alias("week_3_grade"),
        round_half_up(w6, 1).alias("week_6_grade"),
        round_half_up(w9, 1).alias("week_9_grade"),
        rules.trend_status(w3, w6, w9, settings.thresholds.failing_grade).alias("trend_status"),
        "total_school_days", "days_absent", "attendance_pct",
    )
    students = student_lists(dim_student).join(
        _listed(stg_isat, ["student_name"], STATE_SCORE_COLUMNS, "scores"), "student_name", "left"
    )
    rows = enrollments.join(dim_course.select("course_key", "course_id"), "course_id", "left").join(
        students, "student_id", "left"
    )
    return MatchedEnrollments(rows, class_lists(dim_section))


def student_snapshot(
    stg_gradebook: DataFrame,
    stg_attendance: DataFrame,
    stg_isat: DataFrame,
    dim_student: DataFrame,
    dim_course: DataFrame,
    dim_section: DataFrame,
    settings: Settings = DEFAULT,
    include_nulls: bool | None = None,
) -> DataFrame:
    """One row per grade group, times its student, section and state-test matches.

    An enrollment meets its matches as lists and is multiplied by them last, so the
    multiplied rows are never shuffled.
    """
    matched = matched_enrollments(
        stg_gradebook, stg_attendance, stg_isat, dim_student, dim_course, dim_section, settings, include_nulls
    )
    return matched.multiplied().select(*SNAPSHOT_COLUMNS)


def student_lists(dim_student: DataFrame) -> DataFrame:
    return _listed(dim_student, ["student_id", "student_name"], ["student_key"], "students")


def class_lists(dim_section: DataFrame) -> DataFrame:
    return _listed(dim_section, ["course_id", "section_id"], ["section_key"], "sections")


def _listed(df: DataFrame, keys: Sequence[str], values: Sequence[str], name: str) -> DataFrame:
    """One row per key with the values of all its rows as a sorted list of structs."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(*values))).alias(name))


def snapshot_sql(include_nulls: bool = False, unique_sections: bool = False) -> str:
    """Equivalent SQL (DuckDB dialect) for the snapshot, grouping the long tables."""
    from rollbook.plans.dimensions import DIM_COURSE_SQL, DIM_SECTION_SQL, DIM_SECTION_UNIQUE_SQL, DIM_STUDENT_SQL
    from rollbook.plans.long import (
        ATTENDANCE_LONG_ALL_DAYS_SQL, ATTENDANCE_LONG_SQL, GRADES_LONG_SQL, GRADES_LONG_WITH_MISSING_SQL,
    )

    grades = GRADES_LONG_WITH_MISSING_SQL if include_nulls else GRADES_LONG_SQL
    attendance = ATTENDANCE_LONG_ALL_DAYS_SQL if include_nulls else ATTENDANCE_LONG_SQL
    sections = DIM_SECTION_UNIQUE_SQL if unique_sections else DIM_SECTION_SQL
    return f"""
WITH g AS (
  SELECT student_id, course_id, section_id,
         count(*) AS total, count(score) AS completed, max(current_grade) AS current_grade,
         avg(CASE WHEN due_date <= DATE '2026-01-23' THEN score END) AS w3,
         avg(CASE WHEN due_date <= DATE '2026-02-13' THEN score END) AS w6,
         avg(CASE WHEN due_date <= DATE '2026-03-06' THEN score END) AS w9
  FROM ({grades}) GROUP BY student_id, course_id, section_id
),
a AS (
  SELECT student_id, course_id, section_id, count(*) AS days, count(*) FILTER (WHERE is_absent) AS absent
  FROM ({attendance}) GROUP BY student_id, course_id, section_id
),
ds AS ({DIM_STUDENT_SQL}), dc AS ({DIM_COURSE_SQL}), dse AS ({sections})
SELECT ds.student_key, dc.course_key, dse.section_key, g.student_id, ds.student_name, g.course_id, g.section_id,
       g.current_grade,
       CAST(g.total AS BIGINT) AS total_assignments,
       CAST(g.completed AS BIGINT) AS completed_assignments,
       CAST(g.total - g.completed AS BIGINT) AS missing_assignments,
       round(CAST(g.total - g.completed AS DOUBLE) / g.total * 100 * 10, 0) / 10 AS missing_pct,
       round(g.w3 * 10, 0) / 10 AS week_3_grade,
       round(g.w6 * 10, 0) / 10 AS week_6_grade,
       round(g.w9 * 10, 0) / 10 AS week_9_grade,
       CASE WHEN g.w9 < 60 THEN 'Failing'
            WHEN g.w3 < g.w6 AND g.w6 < g.w9 THEN 'Improving'
            WHEN g.w3 > g.w6 AND g.w6 > g.w9 THEN 'Declining'
            ELSE 'Fluctuating' END AS trend_status,
       CAST(a.days AS BIGINT) AS total_school_days,
       CAST(a.absent AS BIGINT) AS days_absent,
       round((a.days - a.absent) * 1000 / CAST(a.days AS DOUBLE), 0) / 1000 AS attendance_pct,
       i.math_scale_score, i.math_performance_level, i.ela_scale_score, i.ela_performance_level
FROM g
LEFT JOIN a ON g.student_id = a.student_id AND g.course_id = a.course_id AND g.section_id = a.section_id
LEFT JOIN ds ON g.student_id = ds.student_id
LEFT JOIN dc ON g.course_id = dc.course_id
LEFT JOIN dse ON g.course_id = dse.course_id AND g.section_id = dse.section_id
LEFT JOIN isat i ON ds.student_name = i.student_name
"""


# Equivalent SQL (DuckDB dialect) for the two snapshots.
STUDENT_SNAPSHOT_SQL = snapshot_sql()
STUDENT_SNAPSHOT_WITH_MISSING_SQL = snapshot_sql(include_nulls=True)
