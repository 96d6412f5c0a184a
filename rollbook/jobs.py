"""Jobs: each reads the source tables from a folder and returns one result.

Every function takes ``(spark, folder)``, where the folder holds the source
tables as ``<name>.parquet``, and returns a DataFrame; nothing is collected.
Jobs that publish tables write them under a fresh folder inside the session's
checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.plans import (
    audits,
    changes,
    credited_grades,
    data_tests,
    expiry,
    extract,
    history,
    layouts,
    linking,
    long,
    marts,
    publish,
    reports,
    serving,
    staging,
)
from rollbook.plans.warehouse import Warehouse
from rollbook.session import new_output_dir
from rollbook.sources.tables import SOURCE_TABLES, read_school_tables, read_table


def warehouse(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(read_school_tables(spark, folder))


# Staging and long tables
def stage_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_attendance(read_table(spark, folder, "attendance"))


def stage_gradebook(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_gradebook(read_table(spark, folder, "gradebook"))


def stage_isat(spark: SparkSession, folder: str) -> DataFrame:
    return staging.stage_isat(read_table(spark, folder, "isat"))


def attendance_long(spark: SparkSession, folder: str) -> DataFrame:
    return long.attendance_long(staging.stage_attendance(read_table(spark, folder, "attendance")))


def attendance_long_all_days(spark: SparkSession, folder: str) -> DataFrame:
    return long.attendance_long(staging.stage_attendance(read_table(spark, folder, "attendance")), include_nulls=True)


def grades_long(spark: SparkSession, folder: str) -> DataFrame:
    return long.grades_long(staging.stage_gradebook(read_table(spark, folder, "gradebook")))


def grades_long_with_missing(spark: SparkSession, folder: str) -> DataFrame:
    return long.grades_long(staging.stage_gradebook(read_table(spark, folder, "gradebook")), include_nulls=True)


# Dimensions and facts
def dim_student(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_student


def dim_course(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_course


def dim_section(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_section


def dim_assignment(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_assignment


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dim_date


def fact_grade(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_grade()


def fact_attendance(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_attendance()


def fact_assessment(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).fact_assessment()


# Snapshot and marts
def student_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).snapshot()


def student_snapshot_with_missing(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).snapshot(include_nulls=True)


def class_summary(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).class_summary()


def class_summary_unique_sections(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).class_summary(unique_sections=True)


def student_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dashboard()


def student_dashboard_severity_order(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dashboard(severity_first=True)


def dashboard_with_missing_work(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).dashboard(include_nulls=True)


def export_dashboard_json(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return marts.dashboard_records(wh.matched_enrollments(), wh.settings.thresholds, wh.settings.options.severity_first)


# Reports
def trend_counts_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return reports.trend_counts_by_class(warehouse(spark, folder).matched_without_keys().counted())


def risk_counts_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return reports.risk_counts_by_class(warehouse(spark, folder).dashboard_rows_without_keys())


def attendance_band_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attendance_band_counts(warehouse(spark, folder).dashboard_rows_without_keys())


def absence_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    return reports.absence_by_weekday(attendance_long(spark, folder))


def daily_absence_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_absence_rate(attendance_long(spark, folder))


def weekly_absence_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_absence_rate(attendance_long(spark, folder))


def item_completion(spark: SparkSession, folder: str) -> DataFrame:
    return reports.item_completion(grades_long_with_missing(spark, folder))


def item_score_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.item_score_histogram(grades_long(spark, folder))


def teacher_grade_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.teacher_grade_summary(read_table(spark, folder, "gradebook"))


def proficiency_by_course(spark: SparkSession, folder: str) -> DataFrame:
    return reports.proficiency_by_course(read_table(spark, folder, "isat"))


def grade_by_state_level(spark: SparkSession, folder: str) -> DataFrame:
    return reports.grade_by_state_level(warehouse(spark, folder).snapshot_without_keys())


def student_course_load(spark: SparkSession, folder: str) -> DataFrame:
    return reports.student_course_load(read_table(spark, folder, "gradebook"))


def missing_work_list(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_work_list(grades_long_with_missing(spark, folder))


def lowest_grades_per_class(spark: SparkSession, folder: str) -> DataFrame:
    return reports.lowest_grades_per_class(warehouse(spark, folder).matched_without_keys().counted())


def absence_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return reports.absence_streaks(stage_attendance(spark, folder))


def attendance_grade_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attendance_grade_correlation(warehouse(spark, folder).snapshot_without_keys())


def cohort_by_subject_level(spark: SparkSession, folder: str) -> DataFrame:
    wh = warehouse(spark, folder)
    return reports.cohort_by_subject_level(wh.snapshot(), wh.dim_course)


def checkpoint_gain_by_course(spark: SparkSession, folder: str) -> DataFrame:
    return reports.checkpoint_gain_by_course(warehouse(spark, folder).snapshot_without_keys())


def class_median_grade(spark: SparkSession, folder: str) -> DataFrame:
    return reports.class_median_grade(read_table(spark, folder, "gradebook"))


def approx_grade_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_grade_quantiles(read_table(spark, folder, "gradebook"))


def approx_students_per_course(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_students_per_course(read_table(spark, folder, "attendance"), read_table(spark, folder, "gradebook"))


def attendance_mark_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.attendance_mark_profile(stage_attendance(spark, folder))


# Audits
def recompute_current_grade(spark: SparkSession, folder: str) -> DataFrame:
    return audits.recompute_current_grade(read_table(spark, folder, "gradebook"))


def current_grade_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.current_grade_audit(read_table(spark, folder, "gradebook"))


def gradebook_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    root = new_output_dir(spark, "gradebook_split")
    return audits.gradebook_quarantine(read_table(spark, folder, "gradebook"), f"{root}/clean", f"{root}/quarantine")


def isat_level_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.isat_level_check(read_table(spark, folder, "isat"))


def exact_duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.exact_duplicate_summary({name: read_table(spark, folder, name) for name in SOURCE_TABLES})


def duplicate_name_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_name_report(read_table(spark, folder, "gradebook"))


def duplicate_eduid_report(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_eduid_report(read_table(spark, folder, "isat"))


def unmatched_state_records(spark: SparkSession, folder: str) -> DataFrame:
    return audits.unmatched_state_records(read_table(spark, folder, "isat"), read_table(spark, folder, "gradebook"))


def orphan_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    return audits.orphan_enrollments(read_table(spark, folder, "attendance"), read_table(spark, folder, "gradebook"))


def section_teacher_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.section_teacher_conflicts(read_table(spark, folder, "gradebook"))


# Landing from stored page responses
def _land(spark: SparkSession, folder: str, endpoint: str, filters=None, path: str | None = None) -> DataFrame:
    """Replace the raw table at ``path`` (a new one by default) and return its rows."""
    schema = read_table(spark, folder, endpoint).schema
    path = path or new_output_dir(spark, f"raw_{endpoint}")
    report = extract.land_source(read_table(spark, folder, "api_pages"), endpoint, schema, path, filters)
    return spark.read.parquet(report.path)


def extract_attendance(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return _land(spark, folder, "attendance", path=path)


def extract_gradebook(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return _land(spark, folder, "gradebook", path=path)


def extract_isat(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    return _land(spark, folder, "isat", path=path)


def extract_gradebook_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return _land(spark, folder, "gradebook", {"course_id": "VRT-MATH-9"})


def page_fetch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return extract.page_fetch_audit(read_table(spark, folder, "api_pages"))


# Extract runs over the term
def score_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Scores added, changed or removed between the extract runs of each source."""
    return changes.score_changes(read_table(spark, folder, "api_pages"), read_table(spark, folder, "gradebook").schema)


def fact_grade_at_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Scores credited to the section and teacher that the student had when the item was due."""
    pages = read_table(spark, folder, "term_pages")
    return credited_grades.grades_at_due_date(pages, read_table(spark, folder, "gradebook").schema)


def section_roster_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Students who moved to another section or teacher between extract runs."""
    return changes.roster_changes(read_table(spark, folder, "term_pages"), read_table(spark, folder, "gradebook").schema)


def student_history(spark: SparkSession, folder: str) -> DataFrame:
    """Record the snapshot of every extract run of the term and report each enrollment's course through them."""
    kept = history.SnapshotHistory(new_output_dir(spark, "snapshot_history"))
    schemas = {name: read_table(spark, folder, name).schema for name in SOURCE_TABLES}
    history.record_builds(read_table(spark, folder, "term_pages"), schemas, kept)
    return history.enrollment_history(spark, kept)


def published_table_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every extract run's tables, and remove versions replaced a week before the
    middle of March that no reader needs any more."""
    published = expiry.PublishedVersions(spark, new_output_dir(spark, "published_versions"))
    schemas = {name: read_table(spark, folder, name).schema for name in SOURCE_TABLES}
    pages, reads = read_table(spark, folder, "term_pages"), read_table(spark, folder, "version_reads")
    return expiry.expire(pages, reads, schemas, published, dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc))


# Serving
def attendance_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return serving.attendance_page(read_table(spark, folder, "attendance"), course_id="VRT-MATH-9", limit=1000, offset=500)


def gradebook_filtered(spark: SparkSession, folder: str) -> DataFrame:
    gradebook = staging.clean_gradebook(read_table(spark, folder, "gradebook"))
    return serving.gradebook_page(gradebook, course_id="VRT-MATH-9", limit=1000, offset=2000)


def isat_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return serving.isat_page(read_table(spark, folder, "isat"), course_id="VRT-MATH-9", math_level="Advanced", limit=100, offset=0)


def _first_student_of(gradebook: DataFrame, course_id: str):
    student = gradebook.filter(F.col("course_id") == course_id).agg(F.min("student_id")).first()[0]
    if student is None:
        raise LookupError(f"no gradebook rows for course {course_id}")
    return student


def attendance_by_student(spark: SparkSession, folder: str) -> DataFrame:
    student = _first_student_of(read_table(spark, folder, "gradebook"), "VRT-MATH-9")
    return serving.rows_of_student(read_table(spark, folder, "attendance"), student)


def gradebook_by_student(spark: SparkSession, folder: str) -> DataFrame:
    gradebook = read_table(spark, folder, "gradebook")
    student = _first_student_of(gradebook, "VRT-MATH-9")
    return serving.rows_of_student(staging.clean_gradebook(gradebook), student)


def isat_by_eduid(spark: SparkSession, folder: str) -> DataFrame:
    isat = read_table(spark, folder, "isat")
    busiest = isat.groupBy("eduid").count().orderBy(F.desc("count"), F.asc("eduid")).first()
    if busiest is None:
        raise LookupError("the state-test table has no rows")
    return serving.rows_of_state_id(isat, busiest["eduid"])


def serve_gradebook_pages(spark: SparkSession, folder: str) -> DataFrame:
    return serving.page_envelopes(staging.clean_gradebook(read_table(spark, folder, "gradebook")), 500)


# Layouts
def pivot_attendance_wide(spark: SparkSession, folder: str) -> DataFrame:
    return layouts.attendance_wide(attendance_long(spark, folder))


def pivot_gradebook_wide(spark: SparkSession, folder: str) -> DataFrame:
    stg = staging.stage_gradebook(read_table(spark, folder, "gradebook"))
    return layouts.gradebook_wide(stg, staging.staged_item_columns(stg))


# Publishing
def sink_create_only(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Publish the class summary at ``path`` (a new one by default); fails if a table is there."""
    path = path or new_output_dir(spark, "published") + "/mart_class_summary"
    return publish.publish_class_summary(class_summary(spark, folder), path)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    root = new_output_dir(spark, "warehouse")
    return publish.build_report(spark, publish.build_warehouse(warehouse(spark, folder), root))


def materialize_all(spark: SparkSession, folder: str) -> DataFrame:
    """Land the three sources from their stored pages, rebuild every model and report all relations."""
    schemas = {name: read_table(spark, folder, name).schema for name in SOURCE_TABLES}
    return publish.materialize(read_table(spark, folder, "api_pages"), schemas, new_output_dir(spark, "publication"))


def warehouse_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated business keys, missing keys and keys without a dimension row in the star schema."""
    return data_tests.run_data_tests(warehouse(spark, folder).stored_models())


def state_record_link(spark: SparkSession, folder: str) -> DataFrame:
    """The school student of each state-test record."""
    return linking.linked_state_records(read_table(spark, folder, "isat"), read_table(spark, folder, "gradebook"))


# Spark SQL, run over the registered warehouse views.
AT_RISK_BY_SUBJECT_SQL = """
SELECT c.subject, c.grade_level, count(*) AS enrollments,
       count_if(d.overall_risk_level IN ('Critical', 'High')) AS at_risk,
       avg(d.attendance_pct) AS mean_attendance
FROM mart_student_dashboard d JOIN dim_course c ON d.course_key = c.course_key
GROUP BY c.subject, c.grade_level
"""


def ad_hoc_sql(spark: SparkSession, folder: str, statement: str = AT_RISK_BY_SUBJECT_SQL) -> DataFrame:
    """Build the warehouse and run a Spark SQL statement over its published tables,
    each a view of its own name (here: enrollments at high or critical risk per
    subject and grade level)."""
    root = new_output_dir(spark, "warehouse")
    built = publish.build_warehouse(warehouse(spark, folder), root)
    publish.published_views(spark, built)
    return publish.run_sql(spark, statement)


# Streaming over stored page responses
def _stream_paths(spark: SparkSession, label: str):
    from rollbook.streaming.pages import StreamPaths

    return StreamPaths(new_output_dir(spark, label))


def _page_stream(spark: SparkSession, folder: str):
    from rollbook.streaming.pages import read_page_stream

    schema = read_table(spark, folder, "api_pages").schema
    # As a pattern, the path may name one file or a folder of files.
    return read_page_stream(spark, folder.rstrip("/") + "/{api_pages.parquet}", schema)


def stream_land_gradebook(spark: SparkSession, folder: str) -> DataFrame:
    from rollbook.streaming import pages

    paths = _stream_paths(spark, "stream_land_gradebook")
    schema = read_table(spark, folder, "gradebook").schema
    pages.land_latest_complete_runs(_page_stream(spark, folder), "gradebook", schema, paths).awaitTermination()
    return pages.landed_records(spark, paths, schema)


def stream_gradebook_upsert(spark: SparkSession, folder: str) -> DataFrame:
    from rollbook.streaming import pages

    paths = _stream_paths(spark, "stream_gradebook_upsert")
    schema = read_table(spark, folder, "gradebook").schema
    pages.upsert_records(_page_stream(spark, folder), "gradebook", schema, paths).awaitTermination()
    return pages.upserted_records(spark, paths, schema)


def stream_fetch_monitor(spark: SparkSession, folder: str) -> DataFrame:
    from rollbook.streaming import pages

    paths = _stream_paths(spark, "stream_fetch_monitor")
    pages.monitor_fetches(_page_stream(spark, folder), paths).awaitTermination()
    return pages.fetch_totals(spark, paths)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return audits.identity_clusters(read_table(spark, folder, "gradebook"), read_table(spark, folder, "isat"))


# Learning
def early_warning_model(spark: SparkSession, folder: str) -> DataFrame:
    from rollbook.plans import learning

    wh = warehouse(spark, folder)
    return learning.early_warning(wh.stg_gradebook, wh.stg_attendance, wh.snapshot(include_nulls=True))


def week9_grade_forecast(spark: SparkSession, folder: str) -> DataFrame:
    from rollbook.plans import learning

    wh = warehouse(spark, folder)
    return learning.week9_forecast(wh.stg_gradebook, wh.stg_attendance)


def first_extract(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse over the sources as the term's first stored extract found them."""
    from rollbook.sources.pages import extract_endpoint
    from rollbook.sources.tables import SchoolTables

    pages = read_table(spark, folder, "term_pages")
    first = pages.groupBy("source_id", "endpoint").agg(F.min("run_id").alias("run_id"))
    pages = pages.join(first, ["source_id", "endpoint", "run_id"], "left_semi")
    frames = [extract_endpoint(pages, name, read_table(spark, folder, name).schema) for name in SOURCE_TABLES]
    return Warehouse(SchoolTables(*frames))


def incremental_snapshot_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store the snapshot as of the term's first extract, then bring it up to the
    current tables, recomputing only enrollments whose inputs changed."""
    from rollbook.plans import incremental

    stored = incremental.StoredSnapshot(new_output_dir(spark, "snapshot"))
    incremental.store_snapshot(first_extract(spark, folder), stored)
    current = warehouse(spark, folder)
    incremental.refresh_snapshot(current, stored)
    return incremental.read_snapshot(current, stored)


def _at_risk_by_subject_equivalent_sql() -> str:
    from rollbook.plans.dimensions import DIM_COURSE_SQL
    from rollbook.plans.marts import DASHBOARD_ROWS_SQL_TEMPLATE
    from rollbook.plans.snapshot import STUDENT_SNAPSHOT_SQL

    rows = DASHBOARD_ROWS_SQL_TEMPLATE.format(snapshot=STUDENT_SNAPSHOT_SQL)
    return f"""
SELECT c.subject, c.grade_level, count(*) AS enrollments,
       count(*) FILTER (WHERE d.overall_risk_level IN ('Critical', 'High')) AS at_risk,
       avg(d.attendance_pct) AS mean_attendance
FROM ({rows}) d JOIN ({DIM_COURSE_SQL}) c ON d.course_key = c.course_key
GROUP BY c.subject, c.grade_level
"""


# Equivalent SQL (DuckDB dialect) for the ad hoc statement above.
AT_RISK_BY_SUBJECT_EQUIVALENT_SQL = _at_risk_by_subject_equivalent_sql()
