"""Quality rules on repetition: how much of a text lies inside repeated parts.

For several n-gram lengths, the characters of words inside n-grams that occur
before in the same text are measured against all its characters, and so are the
characters of repeated lines. Hashes of runs of words are made with numpy for whole
slices of texts, so no string is made for a word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.words import run_hashes, slices, words_of

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class RepetitionOptions:
    # Published limits for web text: share of characters inside repeated n-grams, and lines.
    gram_limits: tuple[tuple[int, float], ...] = ((5, 0.15), (6, 0.14), (7, 0.13), (8, 0.12), (9, 0.11), (10, 0.10))
    line_limit: float = 0.20
    fewest_words: int = 50
    repeat_words_percent: int = 50


def _later(hashes: np.ndarray) -> np.ndarray:
    """True where an equal hash comes earlier."""
    order = np.argsort(hashes, kind="stable")
    out = np.zeros(len(hashes), bool)
    out[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    return out


def _every(hashes: np.ndarray) -> np.ndarray:
    """True where an equal hash comes earlier or later."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    out = np.zeros(len(hashes), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def _covered(marked: np.ndarray, length: int, words: int) -> np.ndarray:
    """Words inside a marked run of ``length`` words."""
    edges = np.zeros(words + 1, np.int64)
    at = np.flatnonzero(marked)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + length, -1)
    return np.cumsum(edges[:-1]) > 0


def _measure(hashes: np.ndarray, chars: np.ndarray, options: RepetitionOptions) -> tuple[int, float]:
    """Words in repeated 3-word windows, and the largest excess over a limit."""
    total, excess = max(1, int(chars.sum())), -1.0
    repeated = int(_covered(_every(run_hashes(hashes, 3)), 3, len(hashes)).sum()) if len(hashes) > 2 else 0
    for length, limit in options.gram_limits if repeated else ():
        marked = _later(run_hashes(hashes, length))
        if not marked.any():
            break  # longer runs repeat only where shorter ones do
        excess = max(excess, chars[_covered(marked, length, len(hashes))].sum() / total - limit)
    return repeated, excess


def _lines(raw: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and the characters of their words."""
    if b"\n" not in raw:
        return 0, 0
    seen, count, size = set(), 0, 0
    for line in raw.split(b"\n"):
        if line in seen:
            count += 1
            size += sum(len(w.decode("utf-8", "replace")) for w in line.split())
        elif line and not line.isspace():
            seen.add(line)
    return count, size


def repetition_report(documents: DataFrame, options: RepetitionOptions = RepetitionOptions()) -> DataFrame:
    """Per row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` and ``kept``.

    ``n_repeat_words`` counts words inside 3-word windows that occur more than once,
    the first included. A text fails the base rules with too few words or too large a
    share of such words; it is kept if it passes them and no repetition measure is
    above its limit. A NULL text has no words. Words are compared as written. Columns
    other than ``doc_id`` and ``text`` are ignored.
    """
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    leads = np.ones(256, np.int64)
    leads[0x80:0xC0] = 0  # bytes that continue a character
    symbols = np.zeros(256, np.int64)
    symbols[list(SYMBOLS)] = 1

    def run(batches):
        for batch in batches:
            out = []
            for _, data, bounds in slices(batch.column(1)):
                words = words_of(data, bounds, as_written=True)
                chars = np.concatenate(([0], np.cumsum(leads[data])))
                marks = np.concatenate(([0], np.cumsum(symbols[data])))
                size = chars[words.ends] - chars[words.starts]
                for i in range(len(bounds) - 1):
                    own = slice(words.bounds[i], words.bounds[i + 1])
                    count, total = own.stop - own.start, int(size[own].sum())
                    repeated, excess = _measure(words.hashes[own], size[own], options)
                    lines, line_chars = _lines(data[bounds[i] : bounds[i + 1]].tobytes())
                    failed = count < options.fewest_words or 100 * repeated > options.repeat_words_percent * count
                    kept = not failed and excess <= 0 and line_chars <= options.line_limit * total
                    out.append((count, total, marks[bounds[i + 1]] - marks[bounds[i]], lines, repeated, failed, kept))
            columns = zip(*out, strict=True) if out else [()] * 7
            kinds = [pa.int64()] * 5 + [pa.bool_()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(map(t, c), k) for c, k, t in zip(columns, kinds, [int] * 5 + [bool] * 2, strict=True))],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"],
            )

    return docs.mapInArrow(
        run,
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean",
    )
