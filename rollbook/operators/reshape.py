"""Wide-to-long and long-to-wide reshaping.

``unpivot_cells`` turns value columns whose headers carry data into rows. Each
header's parsed attributes are looked up by its position in literal lists, so the
reshape is one generator inside the scan's stage, with no shuffle and no per-row
parsing, and a row's array holds nothing but its values. An attribute that is NULL
for some headers (an undated item) stays NULL. ``DataFrame.unpivot`` takes the value
type from the first column alone, which would read such a NULL back as 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.columns import col
from rollbook.functions.sql_text import ident, literal, nan_to_null_sql

_POSITION = "__position"
_VALUE = "__value"


def unpivot_cells(
    df: DataFrame,
    ids: Sequence[str],
    cells: Mapping[str, Mapping[str, object]],
    value_name: str,
    value_type: str,
    header_name: str | None = None,
    keep_nulls: bool = False,
    attribute_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per input row and value column.

    ``cells`` maps each value column to the literal attributes of its header
    (Python values, typed by ``attribute_types``). The output holds the ids,
    the header (when ``header_name`` is given), the attributes and the value
    cast to ``value_type``; a double NaN becomes NULL. NULL values are dropped
    unless ``keep_nulls``.
    """
    if not cells:
        raise ValueError("nothing to unpivot: the table has no value columns")
    attribute_types = dict(attribute_types or {})
    names = list(next(iter(cells.values())))
    values = [f"CAST({ident(header)} AS {value_type})" for header in cells]
    if value_type == "double":
        values = [nan_to_null_sql(v) for v in values]
    cell = F.expr(f"posexplode(array({', '.join(values)}))").alias(_POSITION, _VALUE)
    long = df.select(*[col(i) for i in ids], cell)
    if not keep_nulls:
        long = long.filter(F.col(_VALUE).isNotNull())

    def by_position(literals: Iterable[str], name: str) -> Column:
        return F.expr(f"get(array({', '.join(literals)}), {_POSITION})").alias(name)

    header = [by_position(map(literal, cells), header_name)] if header_name else []
    attributes = [by_position((literal(c[k], attribute_types.get(k)) for c in cells.values()), k) for k in names]
    return long.select(*[col(i) for i in ids], *header, *attributes, F.col(_VALUE).alias(value_name))


def pivot_wide(
    long: DataFrame,
    keys: Sequence[str],
    header_col: str,
    value_col: str,
    headers: Mapping[str, object],
) -> DataFrame:
    """One row per key; one column per header, holding the greatest value.

    ``headers`` maps each column to what ``header_col`` holds for it. The rows of a key
    that share a value become one before they are shuffled, with a bit set for each of
    their headers, so a key moves once per distinct value and not once per header.
    """
    names = [col(k) for k in keys]
    if not headers:
        return long.select(*names).distinct()
    position = F.nullif(F.array_position(F.array(*map(F.lit, headers.values())), col(header_col)), F.lit(0)) - 1
    placed = long.select(*names, col(value_col).alias(_VALUE), position.cast("int").alias(_POSITION))
    bits = [
        F.expr(f"bit_or(CASE WHEN {_POSITION} DIV 64 = {i} THEN shiftleft(1L, {_POSITION} % 64) END)").alias(f"__bits{i}")
        for i in range((len(headers) + 63) // 64)
    ]
    merged = placed.groupBy(*names, _VALUE).agg(*bits)
    cells = [
        F.max(F.when(F.getbit(f"__bits{i // 64}", F.lit(i % 64)) == 1, F.col(_VALUE))).alias(header)
        for i, header in enumerate(headers)
    ]
    # The narrow rows are brought together first; a partial result would be a wide row.
    return merged.repartition(*names).groupBy(*names).agg(*cells)
