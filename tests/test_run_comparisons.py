"""Comparisons between extract runs, and the snapshot history, against plain Python."""

import datetime as dt
import json
import math
import os
import tempfile
from collections import defaultdict

import pytest

from rollbook.config import ENROLLMENT_KEYS
from rollbook.plans import changes, credited_grades
from rollbook.plans.long import item_headers
from rollbook.plans.snapshot import SNAPSHOT_COLUMNS
from rollbook.plans.staging import raw_item_columns, stage_gradebook
from rollbook.sources.tables import SOURCE_TABLES, read_table


def readable(body):
    try:
        page = json.loads(body or "")
        return page if isinstance(page["total"], int) and isinstance(page["data"], list) else None
    except (ValueError, KeyError, TypeError):
        return None


def runs_by_source(page_rows, endpoint):
    """``{source: {run: records}}`` of complete runs, page by page."""
    fetched, totals = defaultdict(dict), defaultdict(set)
    for r in page_rows:
        if r.endpoint == endpoint and r.status_code == 200 and readable(r.body):
            fetched[r.source_id, r.run_id][r.page_offset] = (r.page_limit, readable(r.body))
            totals[r.source_id, r.run_id].add(readable(r.body)["total"])
    out = defaultdict(dict)
    for (source, run), pages in sorted(fetched.items()):
        limit, offset, records = next(iter(pages.values()))[0], 0, []
        while offset in pages:
            data = pages[offset][1]["data"]
            records += data
            if len(data) < limit:
                break
            offset += limit
        else:
            continue
        if len(totals[source, run]) == 1:
            out[source][run] = records
    return out


def consecutive(runs):
    for source, by_run in runs.items():
        order = sorted(by_run)
        for before, after in zip(order, order[1:], strict=False):
            yield source, before, after, by_run[before], by_run[after]


@pytest.fixture(scope="module", params=[("sf0.001", "api_pages"), ("odd", "api_pages"), ("odd", "term_pages")], ids="-".join)
def pages(request, spark):
    name, table = request.param
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    return read_table(spark, folder, table), read_table(spark, folder, "gradebook").schema


def test_score_changes_equal_a_comparison_of_all_cells(pages, spark):
    table, schema = pages
    items = raw_item_columns(spark.createDataFrame([], schema))

    def scores(records):
        best = {}
        for r in records:
            row = best.setdefault(tuple(r[k] for k in ENROLLMENT_KEYS), dict.fromkeys(items))
            for item in items:
                if r[item] is not None:
                    row[item] = max(r[item], -math.inf if row[item] is None else row[item])
        return best

    want = set()
    for source, before, after, old, new in consecutive(runs_by_source(table.collect(), "gradebook")):
        old, new = scores(old), scores(new)
        for key in old.keys() & new.keys():
            for item in items:
                a, b = old[key][item], new[key][item]
                if a != b:
                    kind = "added" if a is None else "removed" if b is None else "changed"
                    want.add((source, before, after, *key, item, a, b, kind))
    rows = changes.score_changes(table, schema).drop("due_date").collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_grades_are_credited_to_the_class_at_the_due_date(pages, spark):
    table, schema = pages
    due = {h.name: h.due_date for h in item_headers(stage_gradebook(spark.createDataFrame([], schema)))}
    page_rows, started = table.collect(), {}
    for r in page_rows:
        if r.endpoint == "gradebook":
            key = r.source_id, r.run_id
            started[key] = min(started.get(key, r.fetched_at), r.fetched_at)
    day = {key: at.astimezone(dt.timezone.utc).date() for key, at in started.items()}
    last = lambda value: (value is None, (value or "").encode())
    want = {}
    for source, by_run in runs_by_source(page_rows, "gradebook").items():
        classes = defaultdict(lambda: defaultdict(set))
        for run, records in by_run.items():
            for r in records:
                classes[r["student_id"], r["course_id"]][run].add((r["section_id"], r["teacher"]))
        for r in by_run[max(by_run)]:
            seen = classes[r["student_id"], r["course_id"]]
            for item, date in due.items():
                if r[item] is None:
                    continue
                key = (source, *[r[k] for k in ENROLLMENT_KEYS], item)
                before = [run for run in seen if date is None or day[source, run] <= date]
                run = max(before) if before else min(seen)
                place = min(seen[run], key=lambda p: (p[0] != r["section_id"], last(p[0]), last(p[1])))
                score = max(r[item], want[key][1]) if key in want else r[item]
                want[key] = date, score, run, *place
    rows = credited_grades.grades_at_due_date(table, schema).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in rows} == want and len(rows) == len(want)


def test_roster_changes_equal_a_comparison_of_sets(pages):
    table, schema = pages

    def rosters(records):
        out = defaultdict(lambda: (set(), set()))
        for r in records:
            sections, teachers = out[r["student_id"], r["course_id"]]
            sections.add(r["section_id"])
            teachers.add(r["teacher"])
        return out

    listed = lambda values: sorted((v for v in values if v is not None), key=lambda v: v.encode())
    want = {}
    for source, before, after, old, new in consecutive(runs_by_source(table.collect(), "gradebook")):
        old, new = rosters(old), rosters(new)
        for key in old.keys() & new.keys():
            (s0, t0), (s1, t1) = old[key], new[key]
            if s0 != s1 or t0 != t1:
                want[(source, before, after, *key)] = (s0 != s1, t0 != t1, listed(s0), listed(s1), listed(t0), listed(t1))
    rows = changes.roster_changes(table, schema).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in rows} == want and len(rows) == len(want)


@pytest.fixture(scope="module")
def term(spark, small_folder):
    schemas = {name: read_table(spark, small_folder, name).schema for name in SOURCE_TABLES}
    return read_table(spark, small_folder, "term_pages"), schemas
