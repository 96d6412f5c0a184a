"""Generic operators: dense numbering, paging, header parsing and rules."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from rollbook.config import Thresholds
from rollbook.functions import rules
from rollbook.functions.headers import parse_day_header, parse_item_header
from rollbook.operators.numbering import number_rows
from rollbook.operators.paging import all_columns_order, check_page, filter_equalities, lookup, page
from rollbook.operators.reshape import pivot_wide


def test_item_headers_parse_type_number_and_date():
    h = parse_item_header("test_2_2026_02_16")
    assert (h.assignment_type, h.assignment_number, h.due_date) == ("Test", 2, date(2026, 2, 16))
    h = parse_item_header("extra_credit")
    assert (h.assignment_type, h.assignment_number, h.due_date) == ("Assignment", None, None)
    assert parse_item_header("assignment_7_2026_02_30").due_date is None
    assert parse_item_header("Test_1_2026_01_27").assignment_type == "Assignment"
    assert parse_item_header("quiz_99999999999_2026_01_27").assignment_number is None
    assert parse_item_header("a.b_3_2026_01_05").assignment_number == 3


def test_day_headers_must_be_school_days():
    assert parse_day_header("day_2026_01_05") == date(2026, 1, 5)
    for bad in ("notes", "day_2026_02_30", "day_2026_1_5"):
        with pytest.raises(ValueError):
            parse_day_header(bad)


def test_numbering_is_dense_and_ordered(spark):
    rows = [(i % 7, None if i % 5 == 0 else f"n{i % 3}", i) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b string, c int").repartition(5)
    order = [F.col("a").desc(), F.col("b").asc_nulls_last(), F.col("c").asc()]
    got = number_rows(df, order, "k").collect()
    assert sorted(r["k"] for r in got) == list(range(1, 201))
    by_key = [(r["a"], r["b"], r["c"]) for r in sorted(got, key=lambda r: r["k"])]
    expected = sorted(rows, key=lambda r: (-r[0], r[1] is None, r[1] or "", r[2]))
    assert by_key == expected


def test_filters_ignore_empty_values(spark):
    df = spark.createDataFrame([(0, "A"), (1, "A"), (2, "B")], "student_id long, course_id string")
    assert filter_equalities(df, {"student_id": 0, "course_id": ""}).count() == 3
    assert filter_equalities(df, {"student_id": None, "course_id": "A"}).count() == 2


def test_page_bounds_are_checked():
    for limit, offset in [(0, 0), (1001, 0), (10, -1)]:
        with pytest.raises(ValueError):
            check_page(limit, offset)


def test_page_matches_sorted_slice(spark):
    # Made-up rows with NULLs, NaN and repeats.
    rows = [(i % 4, None if i % 3 == 0 else f"s{i % 5}", float("nan") if i % 7 == 0 else float(i % 6)) for i in range(60)]
    df = spark.createDataFrame(rows, "a long, b string, c double")
    got = page(df, all_columns_order(df), limit=10, offset=20).collect()
    assert {r["total"] for r in got} == {60}
    assert [r["page_position"] for r in sorted(got, key=lambda r: r["page_position"])] == list(range(21, 31))

    def key(r):
        c = None if r[2] != r[2] else r[2]
        return (r[0], r[1] is not None, r[1] or "", c is not None, c or 0.0)

    expected = sorted(rows, key=key)[20:30]
    got_rows = [(r["a"], r["b"], r["c"]) for r in sorted(got, key=lambda r: r["page_position"])]
    assert [key(r) for r in got_rows] == [key(r) for r in expected]
    assert page(df, all_columns_order(df), limit=10, offset=100).count() == 0


def test_lookup_treats_zero_as_a_key(spark):
    df = spark.createDataFrame([(0, "x"), (1, "y")], "student_id long, v string")
    assert lookup(df, "student_id", 0).count() == 1
    with pytest.raises(LookupError):
        lookup(df, "student_id", 5)


def test_bands_start_at_their_bounds(spark):
    t = Thresholds()
    df = spark.createDataFrame(
        [(60.0, 0.65, 15.0), (59.99, 0.6499, 20.0), (65.0, 0.75, 14.9), (70.0, 0.80, None), (None, None, None)],
        "g double, a double, m double",
    )
    out = df.select(
        rules.grade_risk(F.col("g"), t).alias("grade"),
        rules.attendance_band(F.col("a"), t).alias("att"),
        rules.missing_work_risk(F.col("m"), t).alias("miss"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("Medium", "Warning", "Medium"),
        ("High", "Critical", "High"),
        ("Low", "Monitor", "Low"),
        ("None", "Good", "Low"),
        ("None", "Good", "Low"),
    ]


def test_trend_uses_unrounded_means(spark):
    df = spark.createDataFrame([(70.0, 65.0, 59.96), (50.0, 55.0, 60.0), (80.0, 75.0, 70.0), (None, 1.0, 90.0)], "a double, b double, c double")
    got = [r[0] for r in df.select(rules.trend_status(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["Failing", "Improving", "Declining", "Fluctuating"]


def test_calendar_matches_equivalent_sql(spark):
    import duckdb

    from rollbook.plans.dimensions import DIM_DATE_SQL, dim_date

    got = sorted(tuple(r) for r in dim_date(spark).collect())
    assert len(got) == 83
    assert got == sorted(tuple(r) for r in duckdb.sql(DIM_DATE_SQL).fetchall())


def test_pivot_keeps_the_greatest_value_of_each_header(spark):
    headers = {f"h{i}": i for i in range(70)}
    rows = [(1, 0, "a"), (1, 63, "a"), (1, 64, "a"), (1, 64, "b"), (1, 69, None), (None, 63, "c"), (None, 63, "b"), (2, 99, "a")]
    long = spark.createDataFrame(rows, "id int, header int, value string")
    found = {r.id: {h: r[h] for h in headers if r[h] is not None} for r in pivot_wide(long, ["id"], "header", "value", headers).collect()}
    assert found == {1: {"h0": "a", "h63": "a", "h64": "b"}, None: {"h63": "c"}, 2: {}}
