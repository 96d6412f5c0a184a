"""Mixing sources to target weights by weighted sampling without replacement.

Every source gets a target of words from its weight. A source whose target
exceeds its size gives whole epochs first; the rest of the target is a weighted
sample (Efraimidis and Spirakis): each document draws an exponential key divided
by its quality weight, and documents are taken by ascending key until their
sizes reach what is left of the target.

Only DataFrame functions are used. No source is ever sorted as a whole: keys fall
into ranges, the ranges' sizes are summed first, and only the one range in which a
source's target ends is ordered row by row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.session import ensure_checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixOptions:
    weights: tuple[float, ...] = (5, 2, 1)  # of the sources in code point order, repeating
    most_epochs: int = 3  # no target exceeds this many times its source
    key_ranges: int = 4096  # ranges that each source's keys fall into
    seed: int = 17


def lexical_variety(words: Column) -> Column:
    """A text's quality weight: log of its distinct words over log of its words,
    which depends little on length; 0.05 at least, 1 for a single word."""
    ratio = F.log(F.size(F.array_distinct(words))) / F.log(F.size(words))
    return F.when(F.size(words) > 1, F.greatest(ratio, F.lit(0.05))).otherwise(1.0)


def _sized(documents: DataFrame, options: MixOptions, carried: list[Column]) -> DataFrame:
    words = F.regexp_extract_all(F.lower(F.coalesce(F.col("text").cast("string"), F.lit(""))), F.lit(WORD), F.lit(0))
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), words.alias("words"), *carried
    )
    rows = rows.select(
        "*", F.size("words").cast("long").alias("size"), lexical_variety(F.col("words")).alias("weight")
    ).drop("words")
    draw = (F.pmod(F.xxhash64(F.lit(options.seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = rows.withColumn("key", -F.log(draw) / F.col("weight"))
    return rows.withColumn("range", F.floor((1 - F.exp(-F.col("key"))) * options.key_ranges)).drop("weight")


def source_targets(sizes: DataFrame, options: MixOptions = MixOptions()) -> DataFrame:
    """``(source, source_size, target)`` from one row of ``(source, source_size)`` per source.

    Targets share the total by weight. None exceeds ``most_epochs`` times its source;
    the excess is shared among the others by weight until none is above. With the
    sources ordered by how soon they reach their limit, ``level`` is what a weight of 1
    gets if all sources before are at theirs. It rises while that is so and falls
    after, so its maximum is the true one. The window sees one row per source.
    """
    weights = F.array(*[F.lit(float(w)) for w in options.weights])
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    limits = sizes.select(
        "source",
        "source_size",
        F.get(weights, number % len(options.weights)).alias("weight"),
        (F.col("source_size") * options.most_epochs).cast("double").alias("limit"),
    )
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = limits.withColumn("level", left / F.sum("weight").over(after))
    return levels.select(
        "source",
        "source_size",
        F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def mixture(documents: DataFrame, options: MixOptions = MixOptions()) -> DataFrame:
    """What the mix takes of each row: ``doc_id``, ``source``, ``size`` in words,
    ``source_size``, ``target`` of its source, ``copies`` and ``taken`` words.

    Whole documents are taken; the last one of a source is taken if that brings the
    source nearer to its target. A NULL text has size 0, NULL is a source of its own,
    after the others, and rows that repeat a ``doc_id`` draw the same key. The same
    rows always give the same mix. Other columns are ignored.
    """
    return _mixture(documents, options, whole_rows=False)


def _mixture(documents: DataFrame, options: MixOptions, whole_rows: bool) -> DataFrame:
    """``mixture``, with the document itself as ``row`` if ``whole_rows``."""
    ensure_checkpoint_dir(documents.sparkSession)
    carried = [F.struct("*").alias("row")] if whole_rows else []
    sized = _sized(documents, options, carried).checkpoint()
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), options)
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(running), F.lit(0)))

    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    r, t = ranges.alias("r"), targets.alias("t")
    plan = (
        r.join(t, F.expr("r.source <=> t.source"))
        .select("r.source", "r.range", "range_size", "before", "source_size", "target", epochs.alias("epochs"))
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size"))
    )
    s, p = sized.alias("s"), plan.alias("p")
    rows = s.join(p, F.expr("s.source <=> p.source and s.range = p.range")).select(
        "s.*", "range_size", "before", "source_size", "target", "epochs", "budget"
    )
    ends_here = F.expr("before < budget and before + range_size > budget")
    ties = ["row.text"] if whole_rows else []
    by_key = (
        Window.partitionBy("source").orderBy("key", "doc_id", "size", *ties).rowsBetween(Window.unboundedPreceding, -1)
    )
    reached = F.col("before") + F.coalesce(F.sum("size").over(by_key), F.lit(0))
    cut = rows.filter(ends_here).withColumn("sampled", reached + F.col("size") / 2 <= F.col("budget"))
    whole = rows.filter(~ends_here).withColumn("sampled", F.expr("before + range_size <= budget and before < budget"))
    copies = F.col("epochs") + F.col("sampled").cast("long")
    return whole.union(cut).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        *(["row"] if whole_rows else []),
    )


def mixed_documents(documents: DataFrame, options: MixOptions = MixOptions()) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as it has copies itself,
    also where ``doc_id`` repeats or is NULL."""
    taken = _mixture(documents, options, whole_rows=True).filter("copies > 0")
    return taken.select("row", F.explode(F.expr("sequence(1, copies)"))).select("row.*")
