"""Reporting marts over the snapshot: class summaries and the student dashboard."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.config import Thresholds
from rollbook.functions import rules
from rollbook.functions.rounding import exact_mean
from rollbook.operators.numbering import rows_before
from rollbook.plans.snapshot import (
    STATE_SCORE_COLUMNS,
    STUDENT_SNAPSHOT_SQL,
    STUDENT_SNAPSHOT_WITH_MISSING_SQL,
    MatchedEnrollments,
    list_length,
    snapshot_sql,
)
from rollbook.sources.json_records import json_members, json_record, json_values

CLASS_SUMMARY_COLUMNS = (
    "course_id", "section_id", "total_students", "lowest_grade", "highest_grade", "class_average",
    "count_a", "count_b", "count_c", "count_d", "count_f",
)
DASHBOARD_COLUMNS = (
    "student_key", "student_id", "student_name", "course_key", "course_id", "section_key", "section_id",
    "week_3_grade_check", "week_6_grade_check", "week_9_grade_check", "current_grade", "trend_status",
    "status_label", "total_assignments", "completed_assignments", "missing_assignments",
    "missing_assignments_pct", "total_school_days", "days_absent", "attendance_pct", "attendance_status",
    "isat_math_score", "isat_math_level", "isat_ela_score", "isat_ela_level", "grade_risk",
    "missing_work_risk", "overall_risk_level",
)


REPORT_NAMES = {
    "week_3_grade": "week_3_grade_check", "week_6_grade": "week_6_grade_check", "week_9_grade": "week_9_grade_check",
    "missing_pct": "missing_assignments_pct",
    "math_scale_score": "isat_math_score", "math_performance_level": "isat_math_level",
    "ela_scale_score": "isat_ela_score", "ela_performance_level": "isat_ela_level",
}
ENROLLMENT_TIE_BREAKS = ("student_key", "course_key", "section_key", "student_id", "course_id", "section_id")
DASHBOARD_TIE_BREAKS = (*ENROLLMENT_TIE_BREAKS, *[REPORT_NAMES[c] for c in STATE_SCORE_COLUMNS])


def class_summary(snapshot: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    """Class size, grade range, exact mean and letter counts over graded rows.

    Letter counts count rows, so rows repeated by joins count each time, while
    total_students counts distinct students.
    """
    graded = snapshot.filter(F.col("current_grade").isNotNull())
    grade = F.col("current_grade")
    bands = rules.letter_band_conditions(grade, t)
    summary = graded.groupBy("course_id", "section_id").agg(
        F.count_distinct("student_id").alias("total_students"),
        F.min(grade).alias("lowest_grade"),
        F.max(grade).alias("highest_grade"),
        exact_mean(grade, 1).alias("class_average"),
        *[F.count_if(cond).cast("long").alias(name) for name, cond in bands.items()],
    )
    return summary.orderBy("course_id", "section_id")


def risk_labels(t: Thresholds = Thresholds()) -> dict[str, Column]:
    """The dashboard's label and risk bands, from the snapshot's measures."""
    trend, grade = F.col("trend_status"), F.col("current_grade")
    attendance, missing = F.col("attendance_pct"), F.col("missing_pct")
    return {
        "status_label": rules.status_label(trend),
        "attendance_status": rules.attendance_band(attendance, t),
        "grade_risk": rules.grade_risk(grade, t),
        "missing_work_risk": rules.missing_work_risk(missing, t),
        "overall_risk_level": rules.overall_risk(trend, grade, attendance, missing, t),
    }


def dashboard_rows(snapshot: DataFrame, t: Thresholds = Thresholds()) -> DataFrame:
    """The snapshot with report names, a status label and four risk bands."""
    return snapshot.withColumns(risk_labels(t)).withColumnsRenamed(REPORT_NAMES).select(*DASHBOARD_COLUMNS)


def dashboard_order(severity_first: bool = False) -> list:
    """Risk label text descending (On Track first), or most severe first; then
    grade ascending with NULL last, then name. The remaining columns break
    ties between enrollments; the rows of one follow by section key and state scores."""
    level = F.col("overall_risk_level")
    first = rules.risk_severity_rank(level).asc() if severity_first else level.desc_nulls_last()
    tie_breaks = [F.col(c).asc_nulls_first() for c in ENROLLMENT_TIE_BREAKS]
    return [first, F.col("current_grade").asc_nulls_last(), F.col("student_name").asc_nulls_last(), *tie_breaks]


def _ordered_enrollments(matched: MatchedEnrollments, t: Thresholds, severity_first: bool) -> DataFrame:
    """One row per enrollment and student key under the dashboard's names, with its
    ``scores`` and ``before``, the number of dashboard rows that come earlier.

    The rows of an enrollment lie side by side in the report, as a class has consecutive
    section keys. So enrollments are put in order, not the many rows they become.
    """
    classes = matched.classes.select(
        "course_id", "section_id", F.size("sections").alias("n_sections"),
        F.get("sections", F.lit(0))["section_key"].alias("section_key"),
    )
    rows = (
        matched.rows.select("*", F.explode_outer("students").alias("student"))
        .select("*", "student.student_key")
        .drop("students", "student")
        .join(classes, ["course_id", "section_id"], "left")
        .withColumn("overall_risk_level", risk_labels(t)["overall_risk_level"])
        .withColumn("copies", F.coalesce("n_sections", F.lit(1)).cast("long") * list_length("scores"))
    )
    ordered = rows_before(rows, dashboard_order(severity_first), "copies", "before")
    return ordered.drop("section_key", "n_sections", "copies").withColumns(risk_labels(t)).withColumnsRenamed(REPORT_NAMES)


def _multiplied(ordered: DataFrame, classes: DataFrame) -> DataFrame:
    """Each ordered enrollment once per ``section_key`` and ``score``, with ``row_position``."""
    rows = ordered.join(classes, ["course_id", "section_id"], "left").withColumn("n_scores", list_length("scores"))
    rows = rows.select("*", F.posexplode_outer("sections").alias("nth_section", "section")).drop("sections")
    rows = rows.select("*", F.posexplode_outer("scores").alias("nth_score", "score")).drop("scores")
    nth = F.coalesce("nth_section", F.lit(0)).cast("long") * F.col("n_scores") + F.coalesce("nth_score", F.lit(0))
    return rows.withColumns({"section_key": F.col("section.section_key"), "row_position": F.col("before") + nth + 1})


def student_dashboard(
    matched: MatchedEnrollments, t: Thresholds = Thresholds(), severity_first: bool = False
) -> DataFrame:
    """The dashboard with ``row_position`` numbering rows in report order."""
    rows = _multiplied(_ordered_enrollments(matched, t, severity_first), matched.classes)
    return rows.select("*", "score.*").withColumnsRenamed(REPORT_NAMES).select(*DASHBOARD_COLUMNS, "row_position")


def dashboard_json(dashboard: DataFrame) -> DataFrame:
    """One JSON object per dashboard row, every column a key, NULL and NaN as null."""
    fields = [c for c in dashboard.columns if c != "row_position"]
    return dashboard.select("row_position", json_record(dashboard, fields).alias("record"))


def dashboard_records(
    matched: MatchedEnrollments, t: Thresholds = Thresholds(), severity_first: bool = False
) -> DataFrame:
    """``dashboard_json`` of the enrollments' dashboard.

    What the rows of an enrollment have in common is written as JSON once; each row
    then only puts its section key and state scores between these texts.
    """
    ordered = _ordered_enrollments(matched, t, severity_first)
    key, state = DASHBOARD_COLUMNS.index("section_key"), DASHBOARD_COLUMNS.index("isat_math_score")
    parts = {
        "to_key": DASHBOARD_COLUMNS[:key],
        "to_scores": DASHBOARD_COLUMNS[key + 1 : state],
        "to_end": DASHBOARD_COLUMNS[state + len(STATE_SCORE_COLUMNS) :],
    }

    def scores_text(score: Column | None) -> Column:
        values = [(F.lit(None).cast("string") if score is None else score[c]).alias(REPORT_NAMES[c]) for c in STATE_SCORE_COLUMNS]
        return json_members(F.struct(*values))

    texts = ordered.select(
        "course_id", "section_id", "before", F.transform("scores", scores_text).alias("scores"),
        *[json_members(json_values(ordered, names)).alias(part) for part, names in parts.items()],
    )
    section = F.concat(F.lit('"section_key":'), F.coalesce(F.col("section_key").cast("string"), F.lit("null")))
    score = F.coalesce("score", scores_text(None))
    members = F.concat_ws(",", "to_key", section, "to_scores", score, "to_end")
    return _multiplied(texts, matched.classes).select("row_position", F.concat(F.lit("{"), members, F.lit("}")).alias("record"))


def class_summary_sql(snapshot_sql: str) -> str:
    """Equivalent SQL (DuckDB dialect) for a class summary over a snapshot query."""
    return f"""
SELECT course_id, section_id,
       count(DISTINCT student_id) AS total_students,
       min(current_grade) AS lowest_grade,
       max(current_grade) AS highest_grade,
       CAST(round(avg(CAST(current_grade AS DECIMAL(28,6))), 1) AS DOUBLE) AS class_average,
       count(*) FILTER (WHERE current_grade >= 90) AS count_a,
       count(*) FILTER (WHERE current_grade >= 80 AND current_grade < 90) AS count_b,
       count(*) FILTER (WHERE current_grade >= 70 AND current_grade < 80) AS count_c,
       count(*) FILTER (WHERE current_grade >= 60 AND current_grade < 70) AS count_d,
       count(*) FILTER (WHERE current_grade < 60) AS count_f
FROM ({snapshot_sql})
WHERE current_grade IS NOT NULL
GROUP BY course_id, section_id
ORDER BY course_id, section_id
"""


DASHBOARD_ROWS_SQL_TEMPLATE = """
SELECT student_key, student_id, student_name, course_key, course_id, section_key, section_id,
       week_3_grade AS week_3_grade_check, week_6_grade AS week_6_grade_check, week_9_grade AS week_9_grade_check,
       current_grade, trend_status,
       CASE WHEN trend_status IN ('Improving', 'Declining', 'Fluctuating', 'Failing') THEN trend_status
            ELSE 'Unknown' END AS status_label,
       total_assignments, completed_assignments, missing_assignments, missing_pct AS missing_assignments_pct,
       total_school_days, days_absent, attendance_pct,
       CASE WHEN attendance_pct < 0.65 THEN 'Critical' WHEN attendance_pct < 0.75 THEN 'Warning'
            WHEN attendance_pct < 0.80 THEN 'Monitor' ELSE 'Good' END AS attendance_status,
       math_scale_score AS isat_math_score, math_performance_level AS isat_math_level,
       ela_scale_score AS isat_ela_score, ela_performance_level AS isat_ela_level,
       CASE WHEN current_grade < 60 THEN 'High' WHEN current_grade < 65 THEN 'Medium'
            WHEN current_grade < 70 THEN 'Low' ELSE 'None' END AS grade_risk,
       CASE WHEN missing_pct >= 20 THEN 'High' WHEN missing_pct >= 15 THEN 'Medium' ELSE 'Low' END
         AS missing_work_risk,
       CASE WHEN trend_status = 'Failing' THEN 'Critical'
            WHEN current_grade < 60 OR attendance_pct < 0.65 THEN 'High'
            WHEN current_grade < 70 OR attendance_pct < 0.75 OR missing_pct >= 20 THEN 'Medium'
            WHEN trend_status = 'Declining' THEN 'Monitor'
            ELSE 'On Track' END AS overall_risk_level
FROM ({snapshot})
"""


def dashboard_sql(snapshot_sql: str, severity_first: bool = False) -> str:
    """Equivalent SQL (DuckDB dialect) for the numbered dashboard."""
    first = (
        "CASE overall_risk_level WHEN 'Critical' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 "
        "WHEN 'Monitor' THEN 3 WHEN 'On Track' THEN 4 ELSE 5 END"
        if severity_first
        else "overall_risk_level DESC"
    )
    ties = ", ".join(f"{c} NULLS FIRST" for c in DASHBOARD_TIE_BREAKS)
    rows = DASHBOARD_ROWS_SQL_TEMPLATE.format(snapshot=snapshot_sql)
    return f"""
SELECT *, CAST(row_number() OVER (ORDER BY {first}, current_grade NULLS LAST, student_name, {ties}) AS BIGINT)
         AS row_position
FROM ({rows})
"""


def _mart_sql():
    return (
        class_summary_sql(STUDENT_SNAPSHOT_SQL),
        class_summary_sql(snapshot_sql(unique_sections=True)),
        dashboard_sql(STUDENT_SNAPSHOT_SQL),
        dashboard_sql(STUDENT_SNAPSHOT_SQL, severity_first=True),
        dashboard_sql(STUDENT_SNAPSHOT_WITH_MISSING_SQL),
    )


# Equivalent SQL (DuckDB dialect) for the marts.
(
    CLASS_SUMMARY_SQL,
    CLASS_SUMMARY_UNIQUE_SECTIONS_SQL,
    STUDENT_DASHBOARD_SQL,
    STUDENT_DASHBOARD_SEVERITY_ORDER_SQL,
    DASHBOARD_WITH_MISSING_WORK_SQL,
) = _mart_sql()
