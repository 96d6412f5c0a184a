"""Published versions of landed tables, and removing those that nobody needs.

Every complete extract run publishes a new version of a source's table. A version
expires once it has been replaced for longer than a retention time and no reader has
registered to use it longer; the newest version always stays. Each version lies in a
folder of its own, so removing one touches no file of a version that is being read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.session import ensure_checkpoint_dir
from rollbook.sources.pages import complete_runs, records_of_runs
from rollbook.sources.versions import remove_folder

VERSION = ["source_id", "endpoint", "run_id"]


def versions_of(pages: DataFrame, endpoints: list[str]) -> DataFrame:
    """``(source_id, endpoint, run_id, published_at, replaced_at)``: each run that is
    complete for its endpoint, from its last successful fetch until the next version's."""
    found = None
    for endpoint in endpoints:
        own = pages.filter(F.col("endpoint") == endpoint)
        times = own.filter("status_code = 200").groupBy(*VERSION).agg(F.max("fetched_at").alias("published_at"))
        complete = times.join(complete_runs(own, [endpoint]), ["source_id", "run_id"], "left_semi").select(*VERSION, "published_at")
        found = complete if found is None else found.unionByName(complete)
    order = Window.partitionBy("source_id", "endpoint").orderBy("run_id")
    return found.withColumn("replaced_at", F.lead("published_at").over(order))


def expired_versions(versions: DataFrame, reads: DataFrame, now: dt.datetime, retention: dt.timedelta) -> DataFrame:
    """``versions`` with the number of ``readers`` that still need each, and whether it is
    to be ``removed``. A reader that registered several times counts once."""
    in_use = reads.filter(F.col("used_until") > F.lit(now)).groupBy(*VERSION).agg(F.count_distinct("reader").alias("readers"))
    readers = F.coalesce("readers", F.lit(0))
    old = F.coalesce(F.col("replaced_at") < F.lit(now - retention), F.lit(False))
    return versions.join(in_use, VERSION, "left").select(
        *VERSION, "published_at", "replaced_at", readers.alias("readers"), (old & (readers == 0)).alias("removed")
    )


class PublishedVersions:
    """The stored versions of one publication. Only folders that this object wrote are
    ever removed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._written: dict[tuple, str] = {}

    def publish(self, pages: DataFrame, schemas: Mapping[str, StructType], versions: DataFrame) -> None:
        """Store the records of ``versions``, each in a folder of its own."""
        # Hexadecimal digits, so that no source's name has to be escaped in a path.
        folder = F.concat(F.lower(F.hex(F.encode("source_id", "utf-8"))), F.lit("-"), F.col("run_id"))
        for endpoint, schema in schemas.items():
            runs = versions.filter(F.col("endpoint") == endpoint)
            records = records_of_runs(pages, endpoint, schema, runs).withColumn("version", folder)
            records.write.mode("errorifexists").partitionBy("version").parquet(f"{self.root}/{endpoint}")
            for r in runs.select(*VERSION, folder.alias("version")).collect():
                self._written[r.source_id, r.endpoint, r.run_id] = f"{self.root}/{endpoint}/version={r.version}"

    def records(self, endpoint: str, schema: StructType) -> DataFrame:
        """The records of all versions there are, after ``source_id`` and ``run_id``."""
        stored = StructType(list(schema.fields)).add("source_id", "string").add("run_id", "long").add("version", "string")
        rows = self.spark.read.schema(stored).parquet(f"{self.root}/{endpoint}")
        return rows.select("source_id", "run_id", *schema.names)

    def version(self, endpoint: str, schema: StructType, source_id: str, run_id: int) -> DataFrame:
        """One version's records. It opens no other version's files, which may go meanwhile."""
        path = f"{self.root}/{endpoint}/version={source_id.encode().hex()}-{run_id}"
        return self.spark.read.schema(schema).parquet(path)

    def remove(self, versions: DataFrame) -> int:
        """Delete the records of ``versions``; returns how many were still there."""
        there = [self._written.pop(tuple(r), None) for r in versions.select(*VERSION).collect()]
        for path in filter(None, there):
            remove_folder(self.spark, path)
        return sum(path is not None for path in there)


def expire(
    pages: DataFrame, reads: DataFrame, schemas: Mapping[str, StructType], published: PublishedVersions,
    now: dt.datetime, retention: dt.timedelta = dt.timedelta(days=7),
) -> DataFrame:
    """Publish every version in ``pages``, remove those that have expired, and report all
    with the ``row_count`` that can still be read (NULL once removed)."""
    ensure_checkpoint_dir(pages.sparkSession)
    versions = versions_of(pages, list(schemas)).checkpoint()
    published.publish(pages, schemas, versions)
    report = expired_versions(versions, reads, now, retention).checkpoint()
    published.remove(report.filter("removed"))
    counts = None
    for endpoint, schema in schemas.items():
        rows = published.records(endpoint, schema).groupBy("source_id", "run_id").agg(F.count("*").alias("n"))
        rows = rows.withColumn("endpoint", F.lit(endpoint))
        counts = rows if counts is None else counts.unionByName(rows)
    row_count = F.when(~F.col("removed"), F.coalesce("n", F.lit(0)))
    return report.join(counts, VERSION, "left").select(*report.columns, row_count.alias("row_count"))
