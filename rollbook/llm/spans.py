"""Spans that patterns match in a text, as column expressions.

A span is ``struct<start int, rank int, end int, kind string, match string>`` in code
points, end exclusive; ``rank`` is the place of its rule, so that arrays of spans
sort by start and then by rule.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS = "array<struct<start: int, rank: int, end: int, kind: string, match: string>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, less those that
    ``accept`` turns down. ``hint`` is a string that every match contains."""

    kind: str
    pattern: str
    accept: Callable[[Column], Column] = lambda match: F.lit(True)
    hint: str = ""


def matches(text: Column, pattern: Column, kind: str, rank: int) -> Column:
    """Every match of ``pattern``. The texts between matches give their places; they
    are only looked for where there is a match."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda m, gap: F.struct(m.alias("m"), gap.alias("gap")))
    begin = F.struct(F.lit(0).alias("reached"), F.array().cast(SPANS).alias("spans"))

    def step(so_far: Column, x: Column) -> Column:
        start = so_far["reached"] + x["gap"]
        end = start + F.char_length(x["m"])
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["m"].alias("match")
        )
        return F.struct(end.alias("reached"), F.array_append(so_far["spans"], span).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(steps, begin, step, lambda x: x["spans"])).otherwise(F.array().cast(SPANS))


def _accepted(spans: Column, rule: Rule) -> Column:
    return F.filter(spans, lambda s: rule.accept(s["match"]))


def spans_of(text: Column, rules: Sequence[Rule]) -> Column:
    """All accepted spans of ``rules`` in order."""
    parts = []
    for rank, rule in enumerate(rules):
        found = _accepted(matches(text, F.lit(rule.pattern), rule.kind, rank), rule)
        parts.append(F.when(F.contains(text, F.lit(rule.hint)), found).otherwise(F.array().cast(SPANS)))
    return F.array_sort(F.concat(*parts))


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
