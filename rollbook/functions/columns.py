"""Small column helpers shared by every layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def col(name: str) -> Column:
    """Reference a column by its exact header, even if it holds dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL, so that NaN neither sorts above 100 nor counts as a score."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clean_double(df, name: str) -> Column:
    """A double column with NaN as NULL; other types pass through."""
    dtype = df.schema[name].dataType
    quoted = "`" + name.replace("`", "``") + "`"
    if isinstance(dtype, (DoubleType, FloatType)):
        return F.expr(f"nanvl(CAST({quoted} AS DOUBLE), CAST(NULL AS DOUBLE))").alias(name)
    return col(name)
