"""Expiry of published versions, while a reader reads an old one."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rollbook.plans import expiry
from rollbook.sources.tables import SOURCE_TABLES, read_table

from .test_run_comparisons import runs_by_source

NOW = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
WEEK = dt.timedelta(days=7)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_versions_nobody_needs_are_removed(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    pages, reads = read_table(spark, folder, "term_pages"), read_table(spark, folder, "version_reads")
    schemas = {table: read_table(spark, folder, table).schema for table in SOURCE_TABLES}
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    published = expiry.PublishedVersions(spark, f"{root}/versions")
    got = {(r.source_id, r.endpoint, r.run_id): tuple(r)[3:] for r in expiry.expire(pages, reads, schemas, published, NOW).collect()}

    utc = lambda t: t.astimezone(dt.timezone.utc) if t.tzinfo else t.replace(tzinfo=dt.timezone.utc)
    page_rows, read_rows = pages.collect(), reads.collect()
    fetched = {}
    for r in page_rows:
        if r.status_code == 200:
            key = (r.source_id, r.endpoint, r.run_id)
            fetched[key] = max(fetched.get(key, r.fetched_at), r.fetched_at)
    want = {}
    for endpoint in SOURCE_TABLES:
        for source, runs in runs_by_source(page_rows, endpoint).items():
            order = sorted(runs)
            for run, after in zip(order, [*order[1:], None], strict=True):
                replaced = after and fetched[source, endpoint, after]
                users = {r.reader for r in read_rows if (r.source_id, r.endpoint, r.run_id) == (source, endpoint, run) and utc(r.used_until) > NOW}
                removed = bool(after) and utc(replaced) < NOW - WEEK and not users
                want[source, endpoint, run] = (fetched[source, endpoint, run], replaced, len(users), removed, None if removed else len(runs[run]))
    # Where a page was stored with different bodies, either may be the one that counts.
    repeated = pages.filter("status_code = 200").groupBy("source_id", "endpoint", "run_id", "page_offset").agg(F.count_distinct("body").alias("n"))
    unsure = {(r.source_id, r.endpoint, r.run_id) for r in repeated.filter("n > 1").collect()}
    assert got.keys() == want.keys() and any(v[3] for v in want.values())
    assert {k: v for k, v in got.items() if k not in unsure} == {k: v for k, v in want.items() if k not in unsure}


def test_readers_read_on_and_nothing_more_goes_when_repeated(spark, small_folder):
    pages, reads = (read_table(spark, small_folder, name) for name in ("term_pages", "version_reads"))
    schemas = {"gradebook": read_table(spark, small_folder, "gradebook").schema}
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    published = expiry.PublishedVersions(spark, f"{root}/versions")
    versions = expiry.versions_of(pages, ["gradebook"]).checkpoint()
    published.publish(pages, schemas, versions)
    # The reader of the oldest version starts before the expiry and ends after it.
    oldest = versions.orderBy("published_at").first()
    own = published.version("gradebook", schemas["gradebook"], oldest.source_id, oldest.run_id)
    reader = own.toLocalIterator()
    seen = [next(reader)]
    registered = reads.limit(0).union(spark.createDataFrame([("r", oldest.source_id, "gradebook", oldest.run_id, NOW, NOW + WEEK)], reads.select("reader", "source_id", "endpoint", "run_id", "registered_at", "used_until").schema))
    gone = expiry.expired_versions(versions, registered, NOW, WEEK).filter("removed")
    count = published.remove(gone)
    assert count == gone.count() > 0
    seen += list(reader)
    assert len(seen) == own.count()
    files = sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names)
    assert published.remove(gone) == 0
    assert sorted(os.path.join(d, f) for d, _, names in os.walk(root) for f in names) == files
    left = published.records("gradebook", schemas["gradebook"]).select("source_id", "run_id").distinct()
    assert left.join(gone, ["source_id", "run_id"]).isEmpty()
