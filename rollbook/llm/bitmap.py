"""A set of keys as a bitmap of fixed size, small enough to send to every task.

Keys are hashed to bits, so a row whose key is not in the set can pass, but never the
other way round: whoever filters by a bitmap decides exactly afterwards. Large tables
are thus reduced where they are read instead of being shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26  # a bitmap takes 8 MB at most


def _bit(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BITS))


def bitmap(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The ``keys`` of ``rows`` as blocks of bits."""
    return rows.select(_bit(keys).alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("block")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )


def flag_marked(rows: DataFrame, keys: list[str], marks: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether the bit of their ``keys`` is set in ``marks``."""
    is_set = F.expr(
        "shiftright(cast(conv(hex(substring(bits, cast(bitmap_bit_position(bit) div 8 as int) + 1, 1)), 16, 10) as int),"
        " cast(bitmap_bit_position(bit) % 8 as int)) & 1 = 1"
    )
    return (
        rows.withColumn("bit", _bit(keys))
        .withColumn("block", F.bitmap_bucket_number("bit"))
        .join(F.broadcast(marks), "block", "left")
        .withColumn(flag, F.coalesce(is_set, F.lit(False)))
        .drop("block", "bits", "bit")
    )
