"""Exact duplicates by progressive refinement, with DataFrame functions only.

Texts are equal when identical after lower-casing A-Z. Rows are grouped by byte
length, then by a hash of the text's head, then by a hash of the whole text, and
each step looks only at rows whose group still holds others. Between steps, the
groups that hold more than one row are marked in a bitmap of fixed size that goes
to every task. So whole texts are read only where length and head already agree,
and texts are never shuffled to find duplicates. Two groups can fall on one bit;
that costs a needless hash, never a wrong answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.bitmap import bitmap, flag_marked

HEAD = 128  # characters in the second step's hash
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def folded(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is; NULL is empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def text_sha256(text: Column) -> Column:
    """Lower-case hex digest of the folded text."""
    return F.sha2(folded(text), 256)


def _mark_shared(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Clear ``shared`` where no other row still in question has the same ``keys``."""
    groups = rows.filter("shared").groupBy(*keys).agg(F.count("*").alias("size")).filter("size > 1")
    return flag_marked(rows, keys, bitmap(groups, keys), "marked").withColumn("shared", F.expr("shared and marked")).drop("marked")


def _refined(documents: DataFrame) -> DataFrame:
    """``(row, doc_id, text, digest)``; ``digest`` is NULL where length or head tell
    the text from all others."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(
        F.struct("*").alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        F.octet_length(text).alias("bytes"),
        F.lit(True).alias("shared"),
    )
    rows = _mark_shared(rows, ["bytes"])
    rows = rows.withColumn("head", F.when(F.col("shared"), F.xxhash64(folded(F.substring("text", 1, HEAD)))))
    rows = _mark_shared(rows, ["bytes", "head"])
    return rows.select("row", "doc_id", F.when(F.col("shared"), text_sha256(F.col("text"))).alias("digest"))


def duplicate_groups(documents: DataFrame) -> DataFrame:
    """``(digest, keep_id, group_size)`` for each text that several rows hold.

    ``keep_id`` is the largest ``doc_id`` of the group, NULL if no row has one;
    ``group_size`` counts rows, repeated ones too. A NULL text is an empty text.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return (
        _refined(documents.select("doc_id", "text"))
        .filter("digest is not null")
        .groupBy("digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )


def without_duplicates(documents: DataFrame) -> DataFrame:
    """``documents`` with one row for each text: that of the largest ``doc_id``.

    Of rows that repeat both text and ``doc_id``, one stays, whichever it is.
    """
    rows = _refined(documents)
    alone = rows.filter("digest is null")
    groups = rows.filter("digest is not null").groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    kept = (
        rows.filter("digest is not null")
        .join(groups, "digest")
        .filter("doc_id <=> keep_id")
        .dropDuplicates(["digest"])
    )
    return alone.select("row.*").union(kept.select("row.*"))


def duplicate_report(documents: DataFrame) -> DataFrame:
    """Every row's group: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    digest of its text. Rows that repeat text and ``doc_id`` share their answer."""
    digests = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_sha256(F.col("text")).alias("text_sha256")
    )
    groups = duplicate_groups(documents).withColumnRenamed("digest", "text_sha256")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
