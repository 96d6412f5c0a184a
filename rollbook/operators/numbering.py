"""Dense row numbers 1..N in a global order, without a single-partition window.

A window ordered over the whole table runs in one task. Instead the rows are
range-partitioned on the sort key and sorted within partitions, and stored with
their partition and position. Each partition's row count is then known, and a
row's number is the rows of earlier partitions plus its position in its own.
Only one count per partition reaches the driver.

Every input takes this path; for a small one, adaptive execution merges the
ranges into few partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rollbook.functions.columns import col
from rollbook.session import shuffle_partitions, store_rows

_PART = "__part"
_MONO = "__mono"
_BEFORE = "__before"


@dataclass(frozen=True)
class Numbered:
    frame: DataFrame
    total: int


def _in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` in ranges of ``order``, each sorted. Its rows are stored first, so finding
    the ranges does not compute them again."""
    return store_rows(df, "unordered").repartitionByRange(*order).sortWithinPartitions(*order)


def _with_offsets(ordered: DataFrame, rows: Column) -> tuple[DataFrame, int]:
    """``ordered`` with the rows of all earlier partitions, and the rows in all."""
    sizes = sorted((r[_PART], r["n"]) for r in ordered.groupBy(_PART).agg(rows.alias("n")).collect())
    offsets, total = [], 0
    for part, n in sizes:
        offsets.append((part, total))
        total += n
    offsets_df = ordered.sparkSession.createDataFrame(offsets, f"{_PART} int, {_BEFORE} long")
    return ordered.join(F.broadcast(offsets_df), _PART), total


def number_rows_with_total(df: DataFrame, order: Sequence[Column], name: str) -> Numbered:
    columns = df.columns
    ordered = _in_order(df, order).select(
        *[col(c) for c in columns],
        F.spark_partition_id().alias(_PART),
        F.monotonically_increasing_id().alias(_MONO),
    )
    offset, total = _with_offsets(store_rows(ordered, "ordered"), F.count("*"))
    # The monotonically increasing id holds the partition in its upper bits and
    # the row's position within the partition in its lower 33 bits.
    position = F.col(_MONO) - F.shiftleft(F.col(_PART).cast("long"), 33)
    numbered = offset.select(
        *[col(c) for c in columns],
        (F.col(_BEFORE) + position + F.lit(1)).cast("long").alias(name),
    )
    return Numbered(numbered, total)


def rows_before(df: DataFrame, order: Sequence[Column], copies: str, name: str) -> DataFrame:
    """``df`` with ``name``, the sum of ``copies`` over all rows that come earlier by
    ``order``. Rows that each stand for several are numbered this way before they are
    multiplied, so only the few have to be sorted."""
    spread = store_rows(df, "unordered").repartitionByRange(shuffle_partitions(df.sparkSession), *order)
    ordered = spread.sortWithinPartitions(*order).withColumn(_PART, F.spark_partition_id())
    at = ordered.columns.index(copies)

    def running(batches):
        before = 0
        for batch in batches:
            n = batch.column(at)
            through = pc.add(pc.cumulative_sum(n), before)
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.subtract(through, n)], names=[*batch.schema.names, name])
            before = through[-1].as_py() if len(n) else before

    counted = ordered.mapInArrow(running, StructType([*ordered.schema.fields, StructField(name, LongType())]))
    offset, _ = _with_offsets(store_rows(counted, "ordered"), F.sum(col(copies)))
    return offset.select(*[col(c) for c in df.columns], (F.col(name) + F.col(_BEFORE)).alias(name))


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name`` numbering its rows 1..N by ``order``; ties in any order."""
    return number_rows_with_total(df, order, name).frame


def number_rows_within(df: DataFrame, groups: Sequence[Column], order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name`` numbering the rows of each group 1..N by ``order``. All rows
    are numbered in one order, so a group may be of any size; each group's numbers then
    start from its first."""
    keys = [f"__group{i}" for i in range(len(groups))]
    grouped = df.select("*", *[g.alias(k) for g, k in zip(groups, keys, strict=True)])
    numbered = number_rows(grouped, [*map(F.col, keys), *order], name)
    first = numbered.groupBy(*keys).agg(F.min(name).alias(_BEFORE))
    same = [numbered[k].eqNullSafe(first[k]) for k in keys]
    return numbered.join(first, same).select(
        *[numbered[c] for c in df.columns], (F.col(name) - F.col(_BEFORE) + 1).alias(name)
    )
