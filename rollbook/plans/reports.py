"""Reports over the warehouse: counts by class, absence rates, item statistics,
grade distributions and attendance streaks.

Each report is a function of the model DataFrames it reads. Aggregations run
with a map-side partial step, so a class or course that holds a large share of
the rows is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.config import ENROLLMENT_KEYS
from rollbook.functions import calendar
from rollbook.functions.columns import nan_to_null
from rollbook.functions.sql_text import ident, literal
from rollbook.plans.long import school_days


def _ratio(num, den):
    return F.when(den > 0, num / den)


def trend_counts_by_class(enrollments: DataFrame) -> DataFrame:
    """Snapshot rows and students, from enrollments that each stand for ``copies``
    snapshot rows. A student's rows are added up first, so no task holds the ids of a
    whole class."""
    students = enrollments.groupBy("course_id", "section_id", "trend_status", "student_id").agg(F.sum("copies").alias("n"))
    return students.groupBy("course_id", "section_id", "trend_status").agg(
        F.sum("n").alias("rows"), F.count("student_id").alias("students")
    )


def risk_counts_by_class(dashboard: DataFrame) -> DataFrame:
    return dashboard.groupBy("course_id", "section_id", "overall_risk_level").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("student_id").alias("students")
    )


def attendance_band_counts(dashboard: DataFrame) -> DataFrame:
    return dashboard.groupBy("course_id", "attendance_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("attendance_pct").isNull()).cast("long").alias("no_attendance"),
    )


def _absence_counts(attendance_long: DataFrame, keys) -> DataFrame:
    out = attendance_long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("marks"), F.count_if("is_absent").cast("long").alias("absences")
    )
    return out.withColumn("absence_rate", _ratio(F.col("absences"), F.col("marks")))


def absence_by_weekday(attendance_long: DataFrame) -> DataFrame:
    """Monday = 1 ... Friday = 5."""
    days = attendance_long.select(
        calendar.day_of_week_monday1(F.col("school_date")).cast("int").alias("day_of_week"), "is_absent"
    )
    return _absence_counts(days, ["day_of_week"])


def daily_absence_rate(attendance_long: DataFrame) -> DataFrame:
    return _absence_counts(attendance_long, ["course_id", "school_date"])


def weekly_absence_rate(attendance_long: DataFrame) -> DataFrame:
    weeks = attendance_long.select(
        "course_id", calendar.iso_week(F.col("school_date")).cast("int").alias("iso_week"), "is_absent"
    )
    return _absence_counts(weeks, ["course_id", "iso_week"])


def item_completion(grades_long_all: DataFrame) -> DataFrame:
    """Per course and item, over every gradebook row and item (empty cells kept)."""
    out = grades_long_all.groupBy("course_id", "assignment_name", "due_date").agg(
        F.count(F.lit(1)).alias("assigned"),
        F.count("score").alias("submitted"),
        F.avg("score").alias("mean_score"),
    )
    return out.select(
        "course_id", "assignment_name", "due_date", "assigned", "submitted",
        _ratio(F.col("submitted"), F.col("assigned")).alias("completion_rate"), "mean_score",
    )


def score_bin(score):
    """Ten-point bins; exactly 100 joins the 90s, above 100 is 100, below 0 is -10."""
    return (
        F.when(score > 100, 100)
        .when(score == 100, 90)
        .when(score < 0, -10)
        .otherwise((F.floor(score / 10) * 10).cast("int"))
    ).cast("int")


def item_score_histogram(grades_long: DataFrame) -> DataFrame:
    return grades_long.groupBy("assignment_name", score_bin(F.col("score")).alias("bin")).agg(
        F.count(F.lit(1)).alias("scores")
    )


def teacher_grade_summary(gradebook: DataFrame) -> DataFrame:
    """Per teacher value (NULL is one group), from the raw gradebook."""
    return gradebook.groupBy("teacher").agg(
        F.count_distinct("course_id", "section_id").alias("classes"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("student_id").alias("students"),
        F.avg(nan_to_null(F.col("current_grade"))).alias("mean_grade"),
    )


def proficiency_by_course(isat: DataFrame) -> DataFrame:
    proficient = ("Proficient", "Advanced")
    out = isat.groupBy("course_id").agg(
        F.count("math_performance_level").alias("math_tested"),
        F.count_if(F.col("math_performance_level").isin(*proficient)).cast("long").alias("math_proficient"),
        F.count("ela_performance_level").alias("ela_tested"),
        F.count_if(F.col("ela_performance_level").isin(*proficient)).cast("long").alias("ela_proficient"),
    )
    return out.select(
        "course_id", "math_tested", "math_proficient",
        _ratio(F.col("math_proficient"), F.col("math_tested")).alias("math_rate"),
        "ela_tested", "ela_proficient",
        _ratio(F.col("ela_proficient"), F.col("ela_tested")).alias("ela_rate"),
    )


def grade_by_state_level(snapshot: DataFrame) -> DataFrame:
    graded = snapshot.filter(F.col("current_grade").isNotNull())
    return graded.groupBy("math_performance_level").agg(
        F.count(F.lit(1)).alias("rows"), F.avg("current_grade").alias("mean_grade")
    )


def student_course_load(gradebook: DataFrame) -> DataFrame:
    return gradebook.groupBy("student_id").agg(
        F.count_distinct("course_id", "section_id").alias("classes"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("student_name").alias("names"),
    )


def missing_work_list(grades_long_all: DataFrame) -> DataFrame:
    """Items without a score per enrollment, due date first (undated last), then name.

    A list holds at most one entry per item column and source row of the
    enrollment, so it is bounded by the width of the sheet.
    """
    missing = grades_long_all.filter(F.col("score").isNull())
    item = F.struct(
        F.col("due_date").isNull().alias("undated"), F.col("due_date").alias("due"), F.col("assignment_name").alias("name")
    )
    grouped = missing.groupBy(*ENROLLMENT_KEYS).agg(F.sort_array(F.collect_list(item)).alias("items"))
    return grouped.select(
        *ENROLLMENT_KEYS,
        F.size("items").cast("long").alias("missing_count"),
        F.transform("items", lambda x: x["name"]).alias("missing_items"),
    )


def lowest_grades_per_class(enrollments: DataFrame, k: int = 5) -> DataFrame:
    """Snapshot rows ranked 1..k by current grade within their class, ties kept, from
    enrollments that each stand for ``copies`` snapshot rows.

    Rank is 1 plus the rows with a strictly lower grade. Rows are first counted
    per (class, grade), so the ordered window runs over distinct grades of a
    class rather than over its rows, and a very large class is pre-aggregated
    before it is shuffled. The few cut-off grades per class then select rows
    with a join that adaptive execution can broadcast.
    """
    graded = enrollments.filter(F.col("current_grade").isNotNull())
    per_grade = graded.groupBy("course_id", "section_id", "current_grade").agg(F.sum("copies").alias("n"))
    in_class = Window.partitionBy("course_id", "section_id").orderBy("current_grade")
    lower = F.sum("n").over(in_class.rowsBetween(Window.unboundedPreceding, -1))
    ranked = per_grade.select(
        "course_id", "section_id", "current_grade", (F.coalesce(lower, F.lit(0)) + 1).cast("long").alias("rank")
    ).filter(F.col("rank") <= k)
    lowest = graded.join(ranked, ["course_id", "section_id", "current_grade"]).select(
        "course_id", "section_id", "rank", "student_id", "student_name", "current_grade",
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy"),
    )
    return lowest.drop("copy")


def absence_streaks(stg_attendance: DataFrame) -> DataFrame:
    """Longest run of absent school days per enrollment.

    Rows of an enrollment are merged day by day (absent if any row says
    'Absent', unrecorded if every row is NULL) in one map-side-combined
    aggregation; the run is then found by folding over the enrollment's days
    in date order, skipping unrecorded days.
    """
    days = sorted(school_days(stg_attendance).items(), key=lambda kv: kv[1])
    # 2 = absent, 1 = another mark, 0 = no mark.
    codes = [
        F.expr(f"max(CASE WHEN {ident(name)} = 'Absent' THEN 2 WHEN {ident(name)} IS NOT NULL THEN 1 ELSE 0 END)").alias(f"d{i}")
        for i, (name, _) in enumerate(days)
    ]
    merged = stg_attendance.groupBy(*ENROLLMENT_KEYS).agg(*codes)
    pairs = ", ".join(f"named_struct('day', {literal(day)}, 'code', d{i})" for i, (_, day) in enumerate(days))
    series = F.filter(F.expr(f"array({pairs})"), lambda x: x["code"] > 0)
    start = F.struct(
        F.lit(0).alias("run"), F.lit(None).cast("date").alias("run_start"),
        F.lit(0).alias("best"), F.lit(None).cast("date").alias("best_start"),
    )

    def step(acc, x):
        absent = x["code"] == 2
        run = F.when(absent, acc["run"] + 1).otherwise(0)
        run_start = F.when(absent & (acc["run"] == 0), x["day"]).when(absent, acc["run_start"])
        better = run > acc["best"]
        return F.struct(
            run.alias("run"), run_start.alias("run_start"),
            F.when(better, run).otherwise(acc["best"]).alias("best"),
            F.when(better, run_start).otherwise(acc["best_start"]).alias("best_start"),
        )

    folded = merged.select(*ENROLLMENT_KEYS, F.aggregate(series, start, step).alias("s"))
    return folded.select(
        *ENROLLMENT_KEYS, F.col("s.best").cast("long").alias("longest_streak"), F.col("s.best_start").alias("streak_start")
    )


def attendance_grade_correlation(snapshot: DataFrame) -> DataFrame:
    pairs = snapshot.filter(F.col("attendance_pct").isNotNull() & F.col("current_grade").isNotNull())
    out = pairs.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.corr("attendance_pct", "current_grade").alias("r"),
        F.var_pop("attendance_pct").alias("vx"),
        F.var_pop("current_grade").alias("vy"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    return out.select("course_id", "pairs", F.when(defined, F.col("r")).alias("correlation"))


def cohort_by_subject_level(snapshot: DataFrame, dim_course: DataFrame) -> DataFrame:
    joined = snapshot.join(dim_course.select("course_key", "subject", "grade_level"), "course_key", "left")
    return joined.groupBy("subject", "grade_level").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("current_grade").alias("mean_grade"),
        F.avg("attendance_pct").alias("mean_attendance"),
    )


def checkpoint_gain_by_course(snapshot: DataFrame) -> DataFrame:
    both = snapshot.filter(F.col("week_3_grade").isNotNull() & F.col("week_9_grade").isNotNull())
    return both.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(F.col("week_9_grade") - F.col("week_3_grade")).alias("mean_gain")
    )


def _reported_grades(gradebook: DataFrame) -> DataFrame:
    grade = nan_to_null(F.col("current_grade"))
    return gradebook.select("course_id", "section_id", grade.alias("grade")).filter(F.col("grade").isNotNull())


def class_median_grade(gradebook: DataFrame) -> DataFrame:
    """Exact quartiles, linear between neighbours. Spark's exact percentile keeps
    a count per distinct value and merges partial states, so a large class costs
    memory in its distinct grades, not its rows."""
    out = _reported_grades(gradebook).groupBy("course_id", "section_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("grade", [0.25, 0.5, 0.75]).alias("q")
    )
    return out.select("course_id", "section_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))])


def approx_grade_quantiles(gradebook: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles from a mergeable quantile sketch; each is a real grade of the
    class whose rank is within n/accuracy of the exact rank."""
    out = _reported_grades(gradebook).groupBy("course_id", "section_id").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("grade", [0.25, 0.5, 0.75], accuracy).alias("q")
    )
    return out.select("course_id", "section_id", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("q1", "median", "q3"))])


def approx_students_per_course(attendance: DataFrame, gradebook: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct students per course from a HyperLogLog++ sketch over both sheets."""
    ids = attendance.select("course_id", "student_id").unionByName(gradebook.select("course_id", "student_id"))
    return ids.groupBy("course_id").agg(
        F.approx_count_distinct("student_id", rsd).alias("students"), F.count(F.lit(1)).alias("rows")
    )


def attendance_mark_profile(stg_attendance: DataFrame) -> DataFrame:
    """Every distinct day-cell value, NULL included, with cell and row counts.

    Each row contributes its distinct marks with how often each occurs in the
    row, so one aggregation gives both counts.
    """
    days = list(school_days(stg_attendance))
    marks = F.expr(f"array({', '.join(ident(d) for d in days)})")
    per_row = stg_attendance.select(marks.alias("marks")).select(
        "marks", F.explode(F.array_distinct("marks")).alias("mark")
    )
    counted = per_row.select(
        "mark", F.size(F.filter("marks", lambda x: x.eqNullSafe(F.col("mark")))).alias("cells")
    )
    out = counted.groupBy("mark").agg(
        F.sum("cells").cast("long").alias("cells"), F.count(F.lit(1)).alias("source_rows")
    )
    return out.select(
        "mark", "cells", "source_rows",
        F.coalesce(F.col("mark") == "Absent", F.lit(False)).alias("is_absent"),
        F.col("mark").isNotNull().alias("kept_in_long"),
    )


def _reports_sql() -> dict[str, str]:
    from rollbook.plans.dimensions import DIM_COURSE_SQL
    from rollbook.plans.long import ATTENDANCE_LONG_SQL, GRADES_LONG_SQL, GRADES_LONG_WITH_MISSING_SQL
    from rollbook.plans.marts import DASHBOARD_ROWS_SQL_TEMPLATE
    from rollbook.plans.snapshot import STUDENT_SNAPSHOT_SQL

    snap = f"({STUDENT_SNAPSHOT_SQL})"
    dash = "(" + DASHBOARD_ROWS_SQL_TEMPLATE.format(snapshot=STUDENT_SNAPSHOT_SQL) + ")"
    att = f"({ATTENDANCE_LONG_SQL})"
    proficient = "('Proficient', 'Advanced')"
    return {
        "trend_counts_by_class": f"""
SELECT course_id, section_id, trend_status, count(*) AS rows, count(DISTINCT student_id) AS students
FROM {snap} GROUP BY course_id, section_id, trend_status""",
        "risk_counts_by_class": f"""
SELECT course_id, section_id, overall_risk_level, count(*) AS rows, count(DISTINCT student_id) AS students
FROM {dash} GROUP BY course_id, section_id, overall_risk_level""",
        "attendance_band_counts": f"""
SELECT course_id, attendance_status, count(*) AS rows, count(*) FILTER (WHERE attendance_pct IS NULL) AS no_attendance
FROM {dash} GROUP BY course_id, attendance_status""",
        "absence_by_weekday": f"""
SELECT CAST(isodow(school_date) AS INTEGER) AS day_of_week, count(*) AS marks,
       count(*) FILTER (WHERE is_absent) AS absences,
       count(*) FILTER (WHERE is_absent) / count(*) AS absence_rate
FROM {att} GROUP BY ALL""",
        "daily_absence_rate": f"""
SELECT course_id, school_date, count(*) AS marks, count(*) FILTER (WHERE is_absent) AS absences,
       count(*) FILTER (WHERE is_absent) / count(*) AS absence_rate
FROM {att} GROUP BY course_id, school_date""",
        "weekly_absence_rate": f"""
SELECT course_id, CAST(week(school_date) AS INTEGER) AS iso_week, count(*) AS marks,
       count(*) FILTER (WHERE is_absent) AS absences,
       count(*) FILTER (WHERE is_absent) / count(*) AS absence_rate
FROM {att} GROUP BY ALL""",
        "item_completion": f"""
SELECT course_id, assignment_name, due_date, count(*) AS assigned, count(score) AS submitted,
       count(score) / count(*) AS completion_rate, avg(score) AS mean_score
FROM ({GRADES_LONG_WITH_MISSING_SQL}) GROUP BY course_id, assignment_name, due_date""",
        "item_score_histogram": f"""
SELECT assignment_name,
       CAST(CASE WHEN score > 100 THEN 100 WHEN score = 100 THEN 90 WHEN score < 0 THEN -10
                 ELSE floor(score / 10) * 10 END AS INTEGER) AS bin,
       count(*) AS scores
FROM ({GRADES_LONG_SQL}) GROUP BY ALL""",
        "teacher_grade_summary": """
SELECT teacher, count(DISTINCT (course_id, section_id)) AS classes, count(*) AS rows,
       count(DISTINCT student_id) AS students,
       avg(CASE WHEN isnan(current_grade) THEN NULL ELSE current_grade END) AS mean_grade
FROM gradebook GROUP BY teacher""",
        "proficiency_by_course": f"""
SELECT course_id,
       count(math_performance_level) AS math_tested,
       count(*) FILTER (WHERE math_performance_level IN {proficient}) AS math_proficient,
       CASE WHEN count(math_performance_level) > 0 THEN
         count(*) FILTER (WHERE math_performance_level IN {proficient}) / count(math_performance_level) END
         AS math_rate,
       count(ela_performance_level) AS ela_tested,
       count(*) FILTER (WHERE ela_performance_level IN {proficient}) AS ela_proficient,
       CASE WHEN count(ela_performance_level) > 0 THEN
         count(*) FILTER (WHERE ela_performance_level IN {proficient}) / count(ela_performance_level) END
         AS ela_rate
FROM isat GROUP BY course_id""",
        "grade_by_state_level": f"""
SELECT math_performance_level, count(*) AS rows, avg(current_grade) AS mean_grade
FROM {snap} WHERE current_grade IS NOT NULL GROUP BY math_performance_level""",
        "student_course_load": """
SELECT student_id, count(DISTINCT (course_id, section_id)) AS classes, count(*) AS rows,
       count(DISTINCT student_name) AS names
FROM gradebook GROUP BY student_id""",
        "missing_work_list": f"""
SELECT student_id, course_id, section_id, count(*) AS missing_count,
       list(assignment_name ORDER BY due_date NULLS LAST, assignment_name) AS missing_items
FROM ({GRADES_LONG_WITH_MISSING_SQL}) WHERE score IS NULL GROUP BY student_id, course_id, section_id""",
        "lowest_grades_per_class": f"""
SELECT course_id, section_id, rank, student_id, student_name, current_grade FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY course_id, section_id ORDER BY current_grade) AS BIGINT) AS rank
  FROM {snap} WHERE current_grade IS NOT NULL
) WHERE rank <= 5""",
        "attendance_grade_correlation": f"""
SELECT course_id, count(*) AS pairs,
       CASE WHEN count(*) >= 2 AND var_pop(attendance_pct) > 0 AND var_pop(current_grade) > 0
            THEN corr(attendance_pct, current_grade) END AS correlation
FROM {snap} WHERE attendance_pct IS NOT NULL AND current_grade IS NOT NULL GROUP BY course_id""",
        "cohort_by_subject_level": f"""
SELECT c.subject, c.grade_level, count(*) AS rows, avg(s.current_grade) AS mean_grade,
       avg(s.attendance_pct) AS mean_attendance
FROM {snap} s LEFT JOIN ({DIM_COURSE_SQL}) c ON s.course_key = c.course_key
GROUP BY c.subject, c.grade_level""",
        "checkpoint_gain_by_course": f"""
SELECT course_id, count(*) AS rows, avg(week_9_grade - week_3_grade) AS mean_gain
FROM {snap} WHERE week_3_grade IS NOT NULL AND week_9_grade IS NOT NULL GROUP BY course_id""",
        "class_median_grade": """
SELECT course_id, section_id, count(*) AS n,
       quantile_cont(current_grade, 0.25) AS q1, quantile_cont(current_grade, 0.5) AS median,
       quantile_cont(current_grade, 0.75) AS q3
FROM gradebook WHERE current_grade IS NOT NULL AND NOT isnan(current_grade)
GROUP BY course_id, section_id""",
        "attendance_mark_profile": """
WITH rows AS (SELECT row_number() OVER () AS rid, * FROM attendance),
cells AS (
  SELECT * FROM rows UNPIVOT INCLUDE NULLS (mark FOR day_column IN (
    COLUMNS(* EXCLUDE (rid, student_id, student_name, course_id, section_id))))
)
SELECT mark, count(*) AS cells, count(DISTINCT rid) AS source_rows,
       coalesce(mark = 'Absent', false) AS is_absent, mark IS NOT NULL AS kept_in_long
FROM cells GROUP BY mark""",
    }


# Equivalent SQL (DuckDB dialect) for the reports, by report name.
REPORTS_SQL = _reports_sql()
