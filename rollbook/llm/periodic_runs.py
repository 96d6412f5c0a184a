"""Stretches of a text that repeat one passage over and over.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are equal)
that holds the period several times and that no neighbouring word extends. Runs come
from an enhanced suffix array: the sorted suffixes, each one's rank and the lengths of
common prefixes. Where the sorted suffixes part after ``depth`` words, those of the
smaller side look up the rank of the suffix ``depth`` words before and after them. If
it lies on the other side, the two make a square (a passage twice in a row) that ends
where its run ends. Moved to the left as far as words agree, the square gives the run.
No tree is built, and looking only from smaller sides takes n log n steps for n words.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LOOKUPS = 1 << 20  # ranks looked up at once
RUN = "struct<start: long, length: long, period: long>"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass(frozen=True)
class RunOptions:
    fewest_words: int = 6
    fewest_periods: int = 4  # two or more


def suffix_array(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts of the suffixes of ``ids`` in order, and the rank of each. Ranks by the
    first words are made into ranks by twice as many until all differ."""
    size, known = len(ids), 1
    rank = np.unique(ids, return_inverse=True)[1].astype(np.int64)
    while True:
        after = np.zeros(size, np.int64)
        after[: size - known] = rank[known:] + 1
        keys = rank * (size + 1) + after
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        rank[order] = np.concatenate(([0], np.cumsum(keys[1:] != keys[:-1])))
        known *= 2
        if known >= size or rank[order[-1]] == size - 1:
            return order, rank


def common_prefixes(ids: list[int], order: list[int], rank: list[int]) -> list[int]:
    """Words that each suffix in order shares with the one before it."""
    size, shared = len(ids), 0
    out = [0] * size
    for start, place in enumerate(rank):
        if not place:
            shared = 0
            continue
        other = order[place - 1]
        longest = size - max(start, other)
        while shared < longest and ids[start + shared] == ids[other + shared]:
            shared += 1
        out[place] = shared
        if shared:
            shared -= 1
    return out


def _partings(shared: list[int], deepest: int) -> np.ndarray:
    """Rows ``(first, place, last, depth)``: suffixes ``first`` to ``place - 1`` and
    ``place`` to ``last`` share ``depth`` words, 1 to ``deepest``, and then part."""
    out, open_places = [], []  # open_places: (place, first) by rising depth
    for place, depth in enumerate([*shared, -1]):
        first = place - 1
        while open_places and shared[open_places[-1][0]] >= depth:
            at, first = open_places.pop()
            if 0 < shared[at] <= deepest:
                out.append((first, at, place - 1, shared[at]))
        open_places.append((place, first))
    return np.array(out, np.int64).reshape(-1, 4)


def _squares(ids: np.ndarray, deepest: int) -> np.ndarray:
    """Rows ``(end, period)``, ascending, of squares that can't move to the right."""
    order, rank = suffix_array(ids)
    first, place, last, depth = _partings(common_prefixes(ids.tolist(), order.tolist(), rank.tolist()), deepest).T
    left = place - first <= last - place + 1
    low, count = np.where(left, first, place), np.where(left, place - first, last - place + 1)
    other_low, other_high = np.where(left, place, first), np.where(left, last, place - 1)
    reached, found, at = np.cumsum(count), [np.zeros((0, 2), np.int64)], 0
    while at < len(count):
        stop = max(at + 1, int(np.searchsorted(reached, reached[at] - count[at] + LOOKUPS)))
        parting = np.repeat(np.arange(at, stop), count[at:stop])
        within = np.arange(len(parting)) - np.repeat(reached[at:stop] - count[at:stop] - (reached[at] - count[at]), count[at:stop])
        suffix, step = order[low[parting] + within], depth[parting]
        for start, partner in ((suffix, suffix + step), (suffix - step, suffix - step)):
            inside = (partner >= 0) & (partner < len(ids))
            place_of = rank[np.where(inside, partner, 0)]
            hit = inside & (place_of >= other_low[parting]) & (place_of <= other_high[parting])
            found.append(np.stack((start[hit] + 2 * step[hit], step[hit]), 1))
        at = stop
    return np.unique(np.concatenate(found), axis=0)


def runs_of(ids: np.ndarray, options: RunOptions = RunOptions()) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of each run in the numbers ``ids``, in order."""
    words, runs, end_before, periods = ids.tolist(), [], -1, []
    for end, period in _squares(ids, len(ids) // options.fewest_periods).tolist() if len(ids) else ():
        if end != end_before:
            end_before, periods = end, []
        # A period several times over makes squares too, inside the run of the shorter one.
        if any(period % p == 0 and start <= end - 2 * period for start, p in periods):
            continue
        start = end - 2 * period
        while start and words[start - 1] == words[start - 1 + period]:
            start -= 1
        periods.append((start, period))
        if end - start >= max(options.fewest_words, options.fewest_periods * period):
            runs.append((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def text_runs(words: list[bytes], options: RunOptions = RunOptions()) -> list[tuple[int, int, int]]:
    """Runs of ``words``. In a run, each pair of neighbouring words occurs at least once
    for every period but one; only stretches of such pairs go into the suffix array,
    with a number of its own between any two stretches."""
    if len(words) < options.fewest_words:
        return []
    codes: dict[bytes, int] = {}
    ids = np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int64, len(words))
    pairs, counts = np.unique(ids[:-1] * len(codes) + ids[1:], return_inverse=True, return_counts=True)[1:]
    often = np.concatenate(([False], counts[pairs] >= options.fewest_periods - 1, [False]))
    edges = np.flatnonzero(often[1:] != often[:-1])
    first, last = edges[::2], edges[1::2] + 1  # a stretch of pairs holds one word more
    enough = last - first >= options.fewest_words
    if not enough.any():
        return []
    parts, places = [], []
    for k, (a, b) in enumerate(zip(first[enough].tolist(), last[enough].tolist(), strict=True)):
        parts += [ids[a:b], [len(codes) + k]]
        places.append(np.arange(a, b + 1))
    places = np.concatenate(places)
    return [(int(places[start]), length, period) for start, length, period in runs_of(np.concatenate(parts), options)]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` with one period of each run: a word goes if any run holds it after its first period."""
    if not runs:
        return words
    start, length, period = np.array(runs, np.int64).T
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    return [w for w, inside in zip(words, np.cumsum(depth).tolist(), strict=False) if not inside]


def periodic_runs(documents: DataFrame, options: RunOptions = RunOptions()) -> DataFrame:
    """Per row: ``doc_id``, ``runs`` (by start, then period), the ``strongest`` of them
    and the text ``collapsed`` to one period of each.

    Words are what lies between spaces and the control characters 9 to 13, compared as
    written and numbered from 0. The strongest run holds its period most often; of
    equals, the first and then the one of the shortest period; NULL without runs. The
    collapsed text joins its words by one space. A NULL text has no words. Texts of any
    length are searched whole; memory follows the longest. Rows may repeat and lack a
    ``doc_id``; other columns are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def search(batches):
        for batch in batches:
            found, strongest, texts = [], [], []
            for text in batch.column("text").cast(pa.large_binary()):
                words = (text.as_py() or b"").split()
                runs = text_runs(words, options)
                found.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in runs])
                best = max(found[-1], key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
                strongest.append(best)
                texts.append(b" ".join(collapsed(words, runs)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(found, pa.list_(_ARROW_RUN)),
                    pa.array(strongest, _ARROW_RUN),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                names=["doc_id", "runs", "strongest", "collapsed"],
            )

    return docs.mapInArrow(search, f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string")


def run_report(documents: DataFrame, options: RunOptions = RunOptions()) -> DataFrame:
    """Digests of ``periodic_runs``: ``doc_id``, ``n_runs``, the strongest run's ``start``,
    ``length``, ``period`` and ``exponent_milli`` (length over period in thousandths,
    rounded down), ``runs_sha256`` over a line ``start,length,period`` for each run, and
    ``collapsed_sha256``."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic_runs(documents, options).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
