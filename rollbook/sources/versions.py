"""Tables that are replaced by adding versions, never by deleting files.

A replaced table, or a replaced part of one (a bucket, a source system), is
written as a new version folder beside the older ones, and readers take the
newest version of each part. Nothing a writer did not just create is removed,
and a reader never sees a half-written version: Spark commits a folder's files
only when its write succeeds, and readers skip folders without a success
marker. Old versions can be expired by the table's owner.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_name() -> str:
    """Sorts in creation order: UTC time to the microsecond, then a random tail."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (its success marker exists)."""
    fs, p = _fs(spark, path.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed ``version=...`` folder under ``root``."""
    names = [n for n in child_folders(spark, root) if n.startswith("version=")]
    for name in reversed(names):
        if committed(spark, f"{root}/{name}"):
            return f"{root}/{name}"
    return None


def newest_rows(df: DataFrame, part_cols: list[str], version_col: str) -> DataFrame:
    """Rows of the newest version of each part. Parts are few and the newest
    version per part is found on the part columns alone, then applied as a
    semi join that adaptive execution can broadcast."""
    newest = df.groupBy(*part_cols).agg(F.max(version_col).alias(version_col))
    return df.join(newest, [*part_cols, version_col], "left_semi")
