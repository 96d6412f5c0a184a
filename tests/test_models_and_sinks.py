"""Components, learning, layouts, sinks and the incremental refresh."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollbook import jobs
from rollbook.operators.graph import hub_components
from rollbook.plans import  layouts, learning, marts
from rollbook.plans.warehouse import Warehouse
from rollbook.sources.tables import read_school_tables, read_table


def test_components_follow_long_chains(spark):
    # s1 - n1 - s2 - n2 - s3 ... a chain of made-up members.
    rows = [(i, f"n{i}") for i in range(12)] + [(i + 1, f"n{i}") for i in range(12)]
    df = spark.createDataFrame(rows, "member long, hub string")
    comps = {r.member: r.component for r in hub_components(df).collect()}
    assert set(comps.values()) == {0}


def test_early_warning_beats_majority_on_held_out(spark, small_folder):
    scored = jobs.early_warning_model(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    held = scored.filter(F.col("split") == "held_out")
    n, correct, positives = held.agg(
        F.count(F.lit(1)), F.sum((F.col("prediction") == F.col("label")).cast("int")), F.sum("label")
    ).first()
    majority = max(positives, n - positives) / n
    assert correct / n > majority
    assert scored.count() == scored.select("student_id", "course_id", "section_id").distinct().count()


def test_week9_forecast_beats_mean_on_held_out(spark):
    scored = jobs.week9_grade_forecast(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    train_mean = scored.filter("split = 'train' AND actual_week_9 IS NOT NULL").agg(F.avg("actual_week_9")).first()[0]
    held = scored.filter("split = 'held_out' AND actual_week_9 IS NOT NULL")
    model_se, mean_se = held.agg(
        F.avg(F.pow(F.col("forecast_week_9") - F.col("actual_week_9"), 2)),
        F.avg(F.pow(F.lit(train_mean) - F.col("actual_week_9"), 2)),
    ).first()
    assert model_se < 0.5 * mean_se


def test_attendance_pivot_round_trip(spark, folder):
    wh = Warehouse(read_school_tables(spark, folder))
    marks = wh.attendance_long()
    wide = layouts.attendance_wide(marks)
    keys = ["student_id", "student_name", "course_id", "section_id"]
    day_cols = [c for c in wide.columns if c.startswith("day_")]
    back = wide.unpivot(keys, day_cols, "day", "attendance_status").filter("attendance_status IS NOT NULL").select(
        *keys, F.to_date(F.substring("day", 5, 10), "yyyy_MM_dd").alias("school_date"), "attendance_status"
    )
    single = marks.groupBy(*keys).count().filter("count = 45 OR count <= 45").join(
        marks.groupBy(*keys, "school_date").count().filter("count > 1").select(*keys).distinct(), keys, "left_anti"
    )
    expected = marks.join(single.select(*keys), keys, "left_semi").select(*keys, "school_date", "attendance_status").distinct()
    restricted = back.join(single.select(*keys), keys, "left_semi")
    assert restricted.exceptAll(expected).isEmpty() and expected.exceptAll(restricted).isEmpty()


def test_approximate_answers_stay_within_their_bounds(spark):
    import math

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    approx = {r.course_id: r.students for r in jobs.approx_students_per_course(spark, folder).collect()}
    ids = read_table(spark, folder, "attendance").select("course_id", "student_id").unionByName(
        read_table(spark, folder, "gradebook").select("course_id", "student_id")
    )
    exact = {r[0]: r[1] for r in ids.groupBy("course_id").agg(F.count_distinct("student_id")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[c] - n) <= math.ceil(0.05 * n) for c, n in exact.items())

    quartiles = {(r.course_id, r.section_id): r for r in jobs.approx_grade_quantiles(spark, folder).collect()}
    grades = {}
    for r in read_table(spark, folder, "gradebook").select("course_id", "section_id", "current_grade").collect():
        if r.current_grade is not None and not math.isnan(r.current_grade):
            grades.setdefault((r.course_id, r.section_id), []).append(r.current_grade)
    for key, values in grades.items():
        values.sort()
        n = len(values)
        assert quartiles[key].n == n
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            ranks = [i + 1 for i, v in enumerate(values) if v == getattr(quartiles[key], name)]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= math.ceil(0.01 * n)


def test_absence_streaks_match_python(spark, folder):
    from datetime import date

    attendance = read_table(spark, folder, "attendance")
    days = sorted((c, date(*map(int, c[4:].split("_")))) for c in attendance.columns if c.startswith("day_"))
    merged = {}
    for r in attendance.collect():
        key = (r.student_id, r.course_id, r.section_id)
        codes = merged.setdefault(key, [0] * len(days))
        for i, (c, _) in enumerate(days):
            mark = r[c]
            code = 2 if mark == "Absent" else (1 if mark is not None else 0)
            codes[i] = max(codes[i], code)
    want = {}
    for key, codes in merged.items():
        best, best_start, run, run_start = 0, None, 0, None
        for (_, day), code in zip(days, codes):
            if code == 0:
                continue
            if code == 2:
                run_start = day if run == 0 else run_start
                run += 1
                if run > best:
                    best, best_start = run, run_start
            else:
                run = 0
        want[key] = (best, best_start)
    got = {(r.student_id, r.course_id, r.section_id): (r.longest_streak, r.streak_start)
           for r in jobs.absence_streaks(spark, folder).collect()}
    assert got == want


def test_gradebook_pivot_matches_python(spark, folder):
    import math
    from decimal import ROUND_HALF_UP, Decimal

    gradebook = read_table(spark, folder, "gradebook")
    items = [c for c in gradebook.columns if c not in ("student_id", "student_name", "course_id", "section_id", "teacher", "current_grade")]
    want = {}
    for r in gradebook.collect():
        key = (r.student_id, r.student_name, r.course_id, r.section_id, r.teacher)
        cells = want.setdefault(key, [None] * len(items))
        for i, c in enumerate(items):
            v = r[c]
            if v is not None and not math.isnan(v):
                cells[i] = v if cells[i] is None else max(cells[i], v)
    got = {tuple(r[:5]): tuple(r[5:]) for r in jobs.pivot_gradebook_wide(spark, folder).collect()}
    assert got.keys() == want.keys()
    for key, cells in want.items():
        present = [v for v in cells if v is not None]
        mean = None
        if present:
            mean = float((Decimal(repr(sum(present) / len(present) * 10)).quantize(Decimal(1), ROUND_HALF_UP)) / 10)
        assert got[key] == (*cells, mean), key


def test_dashboard_json_round_trips(spark, small_folder):
    import json

    wh = Warehouse(read_school_tables(spark, small_folder))
    dashboard = wh.dashboard()
    rows = {r.row_position: r.asDict() for r in dashboard.collect()}
    records = marts.dashboard_json(dashboard).collect()
    assert len(records) == len(rows)
    for rec in records:
        parsed = json.loads(rec.record)
        expected = {k: v for k, v in rows[rec.row_position].items() if k != "row_position"}
        assert list(parsed) == list(expected)
        assert parsed == expected


def test_attendance_rate_rounds_a_tie_up(spark):
    from rollbook.plans.snapshot import attendance_groups

    days = [f"day_2026_{m:02}_{d:02}" for m, d in ((1, 5), (1, 6), (1, 7), (1, 8), (1, 9), (1, 12), (1, 13), (1, 14), (1, 15), (1, 16))]
    # 49 absences in 80 days, over eight rows of one enrollment made up for the test.
    marks = ["Absent"] * 49 + [""] * 31
    rows = [(1, "C-MATH-1", "SEC-01", *marks[i * 10 : i * 10 + 10]) for i in range(8)]
    columns = ", ".join(f"{d} string" for d in days)
    df = spark.createDataFrame(rows, f"student_id long, course_id string, section_id string, {columns}")
    assert attendance_groups(df, include_nulls=False).first()["attendance_pct"] == 0.388
