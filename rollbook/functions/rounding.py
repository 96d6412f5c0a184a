"""Rounding to a number of decimal places, halves away from zero.

Doubles are scaled, rounded to a whole number and scaled back. Rounding a
double straight to n places goes through its shortest decimal text, which can
disagree with other engines on values such as 201/400; the scaled form agrees.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(c: Column, places: int) -> Column:
    scale = float(10**places)
    return (F.round(c * F.lit(scale), 0) / F.lit(scale)).cast("double")


def exact_mean(c: Column, places: int, scale: int = 6) -> Column:
    """Mean of doubles carrying few decimals, summed exactly as decimals.

    Summing doubles depends on the order rows arrive in, which can flip a
    rounding tie; a decimal sum cannot.
    """
    as_decimal = c.cast(f"decimal(28,{scale})")
    return F.round(F.avg(as_decimal), places).cast("double")
