"""Streaming jobs fed page files in a scrambled order, with a restart between."""

import os
import tempfile

import pytest

from rollbook import jobs
from rollbook.sources.tables import read_table


@pytest.fixture(scope="module")
def page_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return read_table(spark, folder, "api_pages"), read_table(spark, folder, "gradebook").schema


def _drop(df, landing, name):
    df.coalesce(1).write.parquet(os.path.join(landing, name))


def _files_read(df):
    """Source or bucket folders of the files that a plan opens."""
    return {part for path in df.inputFiles() for part in path.split("/") if part.startswith(("source_id=", "run_id=", "bucket="))}


@pytest.mark.parametrize("parts", [0, 3])
def test_page_table_may_be_one_file_or_a_folder_of_files(spark, parts):
    import duckdb

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    table = os.path.join(root, "api_pages.parquet")
    rows = """SELECT 'D1' AS source_id, 'isat' AS endpoint, 1::BIGINT AS run_id, i * 2 AS page_offset, 2::BIGINT AS page_limit,
                     TIMESTAMPTZ '2026-03-01 10:00:00+00' AS fetched_at, CASE WHEN i = 4 THEN 500 ELSE 200 END::BIGINT AS status_code,
                     '{"total": 9, "limit": 2, "offset": 0, "data": [{}, {}]}' AS body
              FROM range(6) r(i)"""
    if parts:
        os.mkdir(table)
    for part in range(max(parts, 1)):
        path = os.path.join(table, f"part-{part}.parquet") if parts else table
        duckdb.sql(f"COPY (SELECT * FROM ({rows}) WHERE page_offset / 2 % {max(parts, 1)} = {part}) TO '{path}' (FORMAT parquet)")
    total = jobs.stream_fetch_monitor(spark, root).collect()
    assert [(r.endpoint, r.fetches, r.failures, r.records) for r in total] == [("isat", 6, 1, 10)]
