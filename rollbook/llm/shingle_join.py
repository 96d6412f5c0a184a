"""Near-duplicate documents: a Jaccard join on word shingles with adaptive prefixes.

Two documents link when their shingle sets have a Jaccard similarity of at
least ``percent``/100. The join is exact and returns groups of linked documents.

Fix any order of shingles. Two sets that must share ``k`` shingles have, for every
m, at least m in common among the first ``n - k + m`` of each. The join uses that
twice:

1. Each document emits a short prefix in hash order, with m a small share of its
   size. A document with fewer than m shingles there that other documents have too
   has no partner and is done; most documents end here.
2. The others' shingles are counted and ordered rare first. Each document then
   chooses how many matches to ask for: one more match makes its prefix one shingle
   longer, which costs more list entries to read but leaves fewer candidates to
   verify. The least estimated cost wins, so documents full of common passages ask
   for many matches and others for one or two. A pair is a candidate when it shares
   the smaller of its two numbers of matches, within the prefixes that the two
   sizes allow: an edited copy whose own words fill its prefix meets nobody.

Groups of copies never become all their pairs. Equal sets collapse to one node.
Each document is first compared with the most central of the documents it meets, the
one with the fewest shingles of its own: edited copies are often too far from each
other but close to their original. That joins nearly every group; after that only pairs
from different groups are formed, and a list that one group dominates is read once
for each of its other members. Of these pairs each document's closest are verified
first, then those that still lie across groups. Every link is verified on whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.bitmap import bitmap, flag_marked
from rollbook.llm.words import mix, shingle_set, slices, words_of
from rollbook.operators.graph import link_components
from rollbook.session import ensure_checkpoint_dir


ADAPTED = 512  # documents whose prefixes are chosen at once
ARROW_ROWS = 1024  # rows sent to Python at once


@dataclass(frozen=True)
class JoinOptions:
    words: int = 5  # words in a shingle
    percent: int = 80  # least similarity
    short_share: int = 20  # the short prefix asks for one match per this many shingles
    verify_cost: int = 500  # verifying a pair costs as much as reading this many list entries

    def least_shared(self, size: int) -> int:
        """Shingles that a set of ``size`` shares at least with any partner."""
        return -(-size * self.percent // 100)

    def short_prefix(self, size: int) -> int:
        return min(size, size - self.least_shared(size) - (-size // self.short_share))

    def shared_by(self, sizes: int) -> int:
        """Shingles that two similar sets share at least, whose sizes add up to ``sizes``."""
        return -(-sizes * self.percent // (100 + self.percent))


@contextmanager
def arrow_batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most so many rows at once to Python in the jobs that run meanwhile."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _shingle_slices(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets of the batch's rows ``(doc_id, text)``, a bounded slice of text
    at a time, so that memory does not follow the size of the batch."""
    for first, data, bounds in slices(batch.column(1)):
        found = words_of(data, bounds)
        sets = [shingle_set(found.hashes[a:b], words) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        yield batch.column(0).slice(first, len(sets)), sets


def _shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for _, data, bounds in slices(texts):
        found = words_of(data, bounds)
        for i in range(len(bounds) - 1):
            yield shingle_set(found.hashes[found.bounds[i] : found.bounds[i + 1]], words)


def set_fingerprints(docs: DataFrame, options: JoinOptions) -> DataFrame:
    """``(doc_id, n_shingles, print_a, print_b)``: equal sets have equal prints."""

    def run(batches):
        for batch in batches:
            for ids, sets in _shingle_slices(batch, options.words):
                yield pa.RecordBatch.from_arrays(
                    [
                        ids,
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([s.sum(dtype=np.uint64).astype(np.int64) for s in sets], pa.int64()),
                        pa.array([mix(s + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64) for s in sets], pa.int64()),
                    ],
                    names=["doc_id", "n_shingles", "print_a", "print_b"],
                )

    return docs.mapInArrow(run, "doc_id long, n_shingles long, print_a long, print_b long")


def _entries(docs: DataFrame, short: bool, options: JoinOptions) -> DataFrame:
    """``(shingle, doc_id, n)`` for each document's shingles, or for its ``short`` prefix
    in hash order. Six bytes of a shingle's hash do here: should two meet in them, a
    pair is verified in vain."""

    def run(batches):
        for batch in batches:
            for ids, sets in _shingle_slices(batch, options.words):
                kept = [(s[: options.short_prefix(len(s))] if short else s) >> np.uint64(16) for s in sets]
                lengths = [len(k) for k in kept]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(kept).view(np.int64)),
                        pa.array(np.repeat(ids.to_numpy(zero_copy_only=False), lengths), pa.int64()),
                        pa.array(np.repeat(np.array([len(s) for s in sets], np.int32), lengths)),
                    ],
                    names=["shingle", "doc_id", "n"],
                )

    return docs.mapInArrow(run, "shingle long, doc_id long, n int")


def _adapt(postings: DataFrame, options: JoinOptions) -> DataFrame:
    """For each document with enough repeated shingles: ``need``, the matches it asks
    for; ``prefix``, the repeated shingles among which it asks for them, rare first;
    and ``own``, how many shingles of no other document come before these."""

    def run(batches):
        for batch in (b.slice(i, ADAPTED) for b in batches for i in range(0, b.num_rows, ADAPTED)):
            sizes, found = batch.column(1).to_numpy(zero_copy_only=False), batch.column(2)
            ends = np.cumsum(found.value_lengths().to_numpy(zero_copy_only=False))
            dfs, shingles = (c.to_numpy(zero_copy_only=False) for c in found.flatten().flatten())
            needs, owns, prefixes = [], [], []
            for size, start, end in zip(sizes, np.concatenate(([0], ends)), ends, strict=False):
                df, shingle = dfs[start:end], shingles[start:end]
                size = int(size)
                own = max(0, size - len(df))
                order = np.lexsort((shingle, df))
                need = np.arange(1, options.least_shared(size) + 1)
                # Most partners are about as long, so their prefixes decide the cost.
                length = np.clip(size - options.shared_by(2 * size) + need - own, 0, len(df))
                read = np.concatenate(([0], np.cumsum(df[order] - 1)))[length]
                best = int(np.argmin(read + options.verify_cost * read / need))
                needs.append(int(need[best]))
                owns.append(own)
                prefixes.append(shingle[order[: max(0, size - options.least_shared(size) + int(need[best]) - own)]])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(needs, pa.int32()),
                    batch.column(1),
                    pa.array(owns, pa.int32()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                ],
                names=["doc_id", "need", "n", "own", "prefix"],
            )

    return postings.mapInArrow(run, "doc_id long, need int, n int, own int, prefix array<long>")


def _central_partners(adapted: DataFrame, options: JoinOptions) -> DataFrame:
    """``(a, b)``: for each document, the one that is the most central holder of most of
    its prefix shingles and could be similar by its size."""
    entries = adapted.select(F.explode("prefix").alias("shingle"), "doc_id", "n", "own")
    central = entries.groupBy("shingle").agg(F.min(F.struct("own", "doc_id", "n")).alias("central"))
    met = entries.join(central, "shingle").filter(
        "doc_id <> central.doc_id"
        f" and 100 * least(n, central.n) >= {options.percent} * greatest(n, central.n)"
    )
    return met.groupBy(F.col("doc_id").alias("a")).agg(F.mode("central.doc_id", True).alias("b"))


def similar_pairs(docs: DataFrame, pairs: DataFrame, options: JoinOptions) -> DataFrame:
    """Those ``(a, b)`` of ``pairs`` whose whole texts are similar enough."""
    left = docs.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = docs.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    texts = pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b")

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(
                _shingle_sets(batch.column(2), options.words), _shingle_sets(batch.column(3), options.words), strict=True
            ):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared > 0 and 100 * shared >= options.percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return texts.mapInArrow(run, "a long, b long")


def _cross_group_candidates(adapted: DataFrame, groups: DataFrame, options: JoinOptions) -> DataFrame:
    """Pairs of documents from different groups that share enough prefix shingles.

    In each shingle's list the largest group is its main group. Members of other
    groups meet the whole list; members of the main group never meet each other.
    """
    sizes = groups.groupBy("component").agg(F.count("*").alias("size"))
    grouped = groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "size")
    entries = (
        adapted.join(grouped, "doc_id", "left")
        .select(
            F.posexplode("prefix").alias("place", "shingle"),
            "own",
            "doc_id",
            "need",
            "n",
            F.coalesce("component", "doc_id").alias("group"),
            F.coalesce("size", F.lit(1)).alias("size"),
        )
        .withColumn("place", F.col("own") + F.col("place"))
    )
    main = (
        entries.groupBy("shingle")
        .agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(F.struct("size", "group")).alias("main"))
        .filter("low < high")
        .select("shingle", F.col("main.group").alias("main"))
    )
    mixed = entries.join(main, "shingle").select("shingle", "place", "doc_id", "need", "n", "group", "main")
    one, other = mixed.filter("group <> main").alias("x"), mixed.alias("y")
    total = 100 + options.percent
    spare = f"least(x.need, y.need) - ({options.percent} * (x.n + y.n) + {total - 1}) div {total}"
    met = one.join(
        other,
        F.expr(
            "x.shingle = y.shingle and x.group <> y.group and (y.group = y.main or x.doc_id < y.doc_id)"
            f" and 100 * least(x.n, y.n) >= {options.percent} * greatest(x.n, y.n)"
            f" and x.place < x.n + {spare} and y.place < y.n + {spare}"
        ),
    )
    return (
        met.groupBy(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .agg(F.count("*").alias("shared"), F.min(F.least("x.need", "y.need")).alias("need"))
        .filter("shared >= need")
        .select("a", "b", "shared")
    )


def _closest(pairs: DataFrame) -> DataFrame:
    """For each document, the pair that shares most."""
    ends = pairs.select(F.col("a").alias("doc_id"), "*").union(pairs.select(F.col("b").alias("doc_id"), "*"))
    best = ends.groupBy("doc_id").agg(F.max(F.struct("shared", "a", "b")).alias("best"))
    return best.select("best.a", "best.b").distinct()


def _across(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Those ``pairs`` whose documents are in different groups."""
    a = groups.select(F.col("node").alias("a"), F.col("component").alias("group_a"))
    b = groups.select(F.col("node").alias("b"), F.col("component").alias("group_b"))
    joined = pairs.join(a, "a", "left").join(b, "b", "left")
    return joined.filter("coalesce(group_a, a) <> coalesce(group_b, b)").select("a", "b")


def near_duplicate_groups(documents: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, one row per row of ``documents``.

    ``component_id`` is the least ``doc_id`` that links reach, its own included.
    A null text or one without words has an empty set and links with nothing.
    Rows that repeat a ``doc_id`` are placed by their own texts, and those that are
    the least row of their text count as linked. A row without a ``doc_id`` has a
    component only if an equal set elsewhere has one. Columns other than ``doc_id``
    and ``text`` are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # All Python work is done when this returns; its rows hold whole texts or their shingles.
    with arrow_batches_of(documents.sparkSession, ARROW_ROWS):
        return _groups(docs, options)


def _groups(docs: DataFrame, options: JoinOptions) -> DataFrame:
    prints = set_fingerprints(docs, options).checkpoint()
    keys = ["n_shingles", "print_a", "print_b"]
    nodes = prints.filter("n_shingles > 0").groupBy(*keys).agg(F.min("doc_id").alias("node"))
    one_each = nodes.select(F.col("node").alias("doc_id")).distinct()

    def repeated(texts: DataFrame, short: bool) -> DataFrame:
        """Entries whose shingle others have too."""
        entries = _entries(texts, short, options)
        counts = entries.groupBy("shingle").agg(F.count("*").alias("df")).filter("df > 1")
        return entries.join(counts, "shingle")

    least_shared = f"ceil(n * {options.percent} / 100)"
    promising = (
        repeated(docs.filter("doc_id is not null"), short=True)
        .groupBy("doc_id", "n")
        .agg(F.count("*").alias("found"))
        .filter(f"found >= ceil({least_shared} / {options.short_share})")
        .join(one_each, "doc_id")
    )
    marks = bitmap(promising, ["doc_id"]).checkpoint()
    docs = flag_marked(docs, ["doc_id"], marks, "marked").filter("marked").select("doc_id", "text")

    postings = (
        repeated(docs, short=False)
        .groupBy("doc_id", "n")
        .agg(F.collect_list(F.struct("df", "shingle")).alias("found"))
        .filter(f"size(found) >= {least_shared}")
        .select("doc_id", "n", "found")
        .join(one_each, "doc_id")
    )
    adapted = _adapt(postings, options).checkpoint()

    links = similar_pairs(docs, _central_partners(adapted, options), options).checkpoint()
    groups = link_components(links)
    pairs = _cross_group_candidates(adapted, groups, options).checkpoint()
    # Pairs of documents that end in one group anyway need no verification of their own.
    closest = _closest(pairs).checkpoint()
    groups = link_components(_links_of(groups).union(similar_pairs(docs, closest, options)))
    rest = _across(pairs.join(closest, ["a", "b"], "left_anti"), groups)
    components = link_components(_links_of(groups).union(similar_pairs(docs, rest, options)))

    named = nodes.join(components, "node", "left").select(*keys, F.coalesce("component", "node").alias("component"))
    return prints.join(named, keys, "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def _links_of(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
