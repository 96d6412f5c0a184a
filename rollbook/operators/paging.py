"""Filtered, paged and keyed reads of a table, as a records API serves them.

Filters are exact equalities ANDed together; a filter given as None, '' or 0
means "no filter". A page is a slice of the matching rows in a stable order,
with the count of matches before slicing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from rollbook.functions.columns import col, nan_to_null
from rollbook.operators.numbering import number_rows_with_total

MAX_LIMIT = 1000


def filter_equalities(df: DataFrame, filters: Mapping[str, object]) -> DataFrame:
    for name, value in filters.items():
        if value is None or value == "" or value == 0:
            continue
        df = df.filter(col(name) == F.lit(value))
    return df


def check_page(limit: int, offset: int) -> None:
    if not isinstance(limit, int) or not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be between 1 and {MAX_LIMIT}, got {limit!r}")
    if not isinstance(offset, int) or offset < 0:
        raise ValueError(f"offset must be 0 or more, got {offset!r}")


def all_columns_order(df: DataFrame) -> list[Column]:
    """Every column in column order, ascending, NULL first, NaN sorted as NULL."""
    order = []
    for field in df.schema.fields:
        c = col(field.name)
        if isinstance(field.dataType, (DoubleType, FloatType)):
            c = nan_to_null(c)
        order.append(c.asc_nulls_first())
    return order


def page(df: DataFrame, order: Sequence[Column], limit: int, offset: int) -> DataFrame:
    """Rows offset+1..offset+limit of ``df`` in ``order``, each with ``total``
    (matches before slicing) and ``page_position``, then its own columns."""
    check_page(limit, offset)
    numbered = number_rows_with_total(df, order, "page_position")
    rows = numbered.frame.filter((F.col("page_position") > offset) & (F.col("page_position") <= offset + limit))
    return rows.select(F.lit(numbered.total).cast("long").alias("total"), "page_position", *[col(c) for c in df.columns])


def lookup(df: DataFrame, column: str, value: object) -> DataFrame:
    """Every row whose ``column`` equals ``value``; no match is an error, not an
    empty answer. Zero is a real key here."""
    if value is None or value == "":
        raise ValueError(f"{column} must be given")
    found = df.filter(col(column) == F.lit(value))
    if found.isEmpty():
        raise LookupError(f"no rows with {column} = {value!r}")
    return found
