"""Landing from stored pages and serving pages, against plain Python."""

import json
import os

import pytest
from pyspark.sql import functions as F

from rollbook import jobs
from rollbook.plans import extract, serving
from rollbook.plans.staging import clean_gradebook
from rollbook.sources.tables import read_table


def expected_records(pages, endpoint):
    """The landing rules applied with plain Python over collected page rows."""
    rows = [r for r in pages if r["endpoint"] == endpoint]
    latest = {}
    for r in rows:
        latest[r["source_id"]] = max(latest.get(r["source_id"], r["run_id"]), r["run_id"])
    out = []
    for source, run in latest.items():
        ok = {}
        for r in rows:
            if r["source_id"] == source and r["run_id"] == run and r["status_code"] == 200:
                ok.setdefault(r["page_offset"], json.loads(r["body"]))
        limit = next(r["page_limit"] for r in rows if r["source_id"] == source and r["run_id"] == run)
        offset = 0
        while True:
            body = ok[offset]
            out.extend(body["data"])
            if len(body["data"]) < limit:
                break
            offset += limit
    return out


def _pages(spark, rows):
    schema = "source_id string, endpoint string, run_id long, page_offset long, page_limit long, fetched_at timestamp, status_code int, body string"
    return spark.createDataFrame(rows, schema)


def _body(total, offset, n):
    # Made-up page envelope for the test.
    return json.dumps({"total": total, "limit": 2, "offset": offset, "data": [{"eduid": f"E{offset + i}"} for i in range(n)]})


def test_page_audit_counts_fetches(spark, small_folder):
    pages = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"), "api_pages")
    audit = extract.page_fetch_audit(pages)
    assert audit.agg(F.sum("fetches")).first()[0] == pages.count()
    assert audit.count() == pages.select("source_id", "endpoint", "run_id", "page_offset").distinct().count()


@pytest.mark.parametrize("rows,size", [(23, 5), (20, 5), (0, 5)])
def test_page_envelopes_round_trip(spark, rows, size):
    df = spark.createDataFrame([(i, None if i % 4 == 0 else f"r{i}", float(i)) for i in range(rows)], "id long, s string, x double")
    pages = sorted(serving.page_envelopes(df, size).collect(), key=lambda r: r.page_offset)
    bodies = [json.loads(p.body) for p in pages]
    assert [b["offset"] for b in bodies] == list(range(0, rows // size * size + 1, size))
    assert all(b["total"] == rows and b["limit"] == size for b in bodies)
    assert len(bodies[-1]["data"]) < size and all(len(b["data"]) == size for b in bodies[:-1])
    records = [rec for b in bodies for rec in b["data"]]
    assert [rec["id"] for rec in records] == list(range(rows))
    assert all(list(rec) == ["id", "s", "x"] for rec in records)


def test_gradebook_pages_hold_every_row(spark, small_folder):
    gradebook = clean_gradebook(read_table(spark, small_folder, "gradebook"))
    pages = serving.page_envelopes(gradebook, 500).collect()
    records = [rec for p in pages for rec in json.loads(p.body)["data"]]
    assert len(records) == gradebook.count()
    assert "NaN" not in "".join(p.body for p in pages)


def test_served_gradebook_pages_have_no_nan(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = [f.name for f in read_table(spark, folder, "gradebook").schema if f.dataType.simpleString() == "double"]
    nan = " or ".join(f"isnan({c})" for c in scores)
    assert read_table(spark, folder, "gradebook").filter(f"course_id = 'VRT-MATH-9' and ({nan})").count() > 0
    served = jobs.gradebook_filtered(spark, folder)
    assert served.count() == 1000 and served.filter(nan).isEmpty()
