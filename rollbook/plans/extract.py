"""Landing the sources from stored page responses, and auditing the fetches."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.operators.paging import filter_equalities
from rollbook.sources.pages import PAGE_KEYS, envelope_head, extract_endpoint
from rollbook.sources.sinks import LoadReport, replace_table


def land_source(
    api_pages: DataFrame,
    endpoint: str,
    record_schema: StructType,
    path: str,
    filters: Mapping[str, object] | None = None,
) -> LoadReport:
    """Replace the raw table at ``path`` with the records of each source's latest
    complete run of ``endpoint``, optionally keeping only records that match
    equality filters. Fails, writing nothing, on a missing page or a changed total."""
    records = extract_endpoint(api_pages, endpoint, record_schema)
    if filters:
        records = filter_equalities(records, filters)
    return replace_table(records, path, name=f"land_{endpoint}")


def page_fetch_audit(api_pages: DataFrame) -> DataFrame:
    """Per distinct page: reported total and record count from a successful
    body, fetch attempts, failures, first fetch time, and whether its successful
    bodies disagree with each other or its total with the rest of its run."""
    ok = F.col("status_code") == 200
    head = envelope_head(F.col("body"))
    fetches = api_pages.select(
        *PAGE_KEYS, "fetched_at", "status_code",
        F.when(ok, head["total"]).alias("total"),
        F.when(ok, F.size(head["data"])).alias("records"),
        F.when(ok, F.sha2(F.col("body"), 256)).alias("digest"),
    )
    pages = fetches.groupBy(*PAGE_KEYS).agg(
        F.max("total").alias("total"),
        F.max("records").cast("long").alias("record_count"),
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(F.col("status_code") != 200).cast("long").alias("failures"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.count_distinct("digest").alias("bodies"),
    )
    run_keys = list(PAGE_KEYS[:3])
    runs = pages.groupBy(*run_keys).agg(F.count_distinct("total").alias("run_totals"))
    joined = pages.join(runs, run_keys, "left")
    conflicting = (F.col("bodies") > 1) | (F.col("total").isNotNull() & (F.col("run_totals") > 1))
    return joined.select(
        *PAGE_KEYS, "total", "record_count", "fetches", "failures", "first_fetched_at",
        conflicting.alias("conflicting"),
    )


# Equivalent SQL (DuckDB dialect) for the page audit.
PAGE_FETCH_AUDIT_SQL = """
WITH f AS (
  SELECT source_id, endpoint, run_id, page_offset, fetched_at, status_code,
         CASE WHEN status_code = 200 THEN CAST(json_extract(body, '$.total') AS BIGINT) END AS total,
         CASE WHEN status_code = 200 THEN CAST(json_array_length(body, '$.data') AS BIGINT) END AS records,
         CASE WHEN status_code = 200 THEN sha256(body) END AS digest
  FROM api_pages
),
p AS (
  SELECT source_id, endpoint, run_id, page_offset, max(total) AS total, max(records) AS record_count,
         count(*) AS fetches, count(*) FILTER (WHERE status_code <> 200) AS failures,
         min(fetched_at) AS first_fetched_at, count(DISTINCT digest) AS bodies
  FROM f GROUP BY source_id, endpoint, run_id, page_offset
),
r AS (SELECT source_id, endpoint, run_id, count(DISTINCT total) AS run_totals FROM p GROUP BY ALL)
SELECT p.source_id, p.endpoint, p.run_id, p.page_offset, p.total, p.record_count, p.fetches, p.failures,
       p.first_fetched_at, (p.bodies > 1 OR (p.total IS NOT NULL AND r.run_totals > 1)) AS conflicting
FROM p JOIN r USING (source_id, endpoint, run_id)
"""
