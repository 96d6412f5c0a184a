"""Wide row expressions written as one SQL expression each.

A sheet has one column per school day or graded item, and a per-row measure
touches all of them. Built from Column objects such an expression costs one
call into the JVM per node, thousands for one measure; written as SQL text
it is parsed in one call. The text is built only from column names and
literals, each quoted here.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def literal(value, sql_type: str | None = None) -> str:
    """A SQL literal; NULL is typed when ``sql_type`` is given."""
    if value is None:
        return f"CAST(NULL AS {sql_type})" if sql_type else "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        text = str(value)
        return f"CAST({text} AS {sql_type})" if sql_type else text
    if isinstance(value, float):
        return f"{value!r}D"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    raise TypeError(f"no SQL literal for {value!r}")


def nan_to_null_sql(expr: str) -> str:
    return f"nanvl({expr}, CAST(NULL AS DOUBLE))"


def count_where(predicates: Iterable[str]) -> Column:
    """How many predicates hold on the row; NULL counts as false."""
    terms = [f"IF({p}, 1, 0)" for p in predicates]
    return F.expr(" + ".join(terms) if terms else "0")


def sum_of(values: Iterable[str]) -> Column:
    """Sum of the values on the row, NULL as 0."""
    terms = [f"COALESCE({v}, 0D)" for v in values]
    return F.expr(" + ".join(terms) if terms else "0D")


def any_of(predicates: Iterable[str]) -> Column:
    terms = [f"COALESCE({p}, FALSE)" for p in predicates]
    return F.expr(" OR ".join(terms) if terms else "FALSE")
