"""Enrollments are stored, sorted and counted before their matches multiply them."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollbook.operators.numbering import rows_before
from rollbook.plans import  marts, reports
from rollbook.plans.warehouse import Warehouse
from rollbook.sources.tables import SchoolTables, read_school_tables


@pytest.fixture(scope="module")
def co_taught(spark, small_folder):
    """The small tables with two more, made-up teachers in every class."""
    tables = read_school_tables(spark, small_folder)
    turn = F.pmod("student_id", F.lit(3)).cast("string")
    gradebook = tables.gradebook.withColumn("teacher", F.concat(F.lit("Made Up "), turn))
    return Warehouse(SchoolTables(tables.attendance, gradebook, tables.isat))


def test_rows_before_adds_up_copies_in_order(spark):
    rows = [(i * 7 % 101, i % 4 + 1) for i in range(101)]
    got = rows_before(spark.createDataFrame(rows, "k long, n long").repartition(5), [F.col("k").asc()], "n", "before")
    want, total = {}, 0
    for k, n in sorted(rows):
        want[k], total = total, total + n
    assert {r.k: r.before for r in got.collect()} == want


def test_dashboard_sorts_enrollments_not_their_copies(co_taught):
    matched = co_taught.matched_enrollments()
    ordered = marts._ordered_enrollments(matched, co_taught.settings.thresholds, False)
    dashboard = co_taught.dashboard().drop("row_position")
    assert ordered.count() < dashboard.count()
    whole = marts.dashboard_rows(co_taught.snapshot())
    assert dashboard.exceptAll(whole).isEmpty() and whole.exceptAll(dashboard).isEmpty()
    at = sorted(r.row_position for r in co_taught.dashboard().select("row_position").collect())
    assert at == list(range(1, len(at) + 1))


def test_records_put_together_equal_whole_ones(co_taught):
    import json

    whole = {r.row_position: json.loads(r.record) for r in marts.dashboard_json(co_taught.dashboard()).collect()}
    parts = {r.row_position: json.loads(r.record) for r in marts.dashboard_records(co_taught.matched_enrollments()).collect()}
    assert parts == whole
    assert all(list(parts[i]) == list(whole[i]) for i in whole)


def test_trends_count_enrollments_by_their_copies(spark):
    rows = [("C", "S", "Failing", 1, 3), ("C", "S", "Failing", 1, 2), ("C", "S", "Failing", 2, 1)]
    enrollments = spark.createDataFrame(rows, "course_id string, section_id string, trend_status string, student_id long, copies long")
    assert [tuple(r) for r in reports.trend_counts_by_class(enrollments).collect()] == [("C", "S", "Failing", 6, 2)]


def test_lowest_grades_rank_enrollments_by_their_copies(spark):
    rows = [("C", "S", 1, "Aa", 50.0, 4), ("C", "S", 2, "Bb", 60.0, 2), ("C", "S", 3, "Cc", 70.0, 1)]
    enrollments = spark.createDataFrame(
        rows, "course_id string, section_id string, student_id long, student_name string, current_grade double, copies long"
    )
    got = sorted((r["rank"], r.student_id) for r in reports.lowest_grades_per_class(enrollments).collect())
    assert got == [(1, 1)] * 4 + [(5, 2)] * 2
