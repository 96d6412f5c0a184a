"""Words of many texts at once, hashed with numpy.

A word is a run of bytes other than space and the control characters 9 to 13;
the letters A-Z count as a-z unless ``as_written``. Texts are read from Arrow buffers without making
Python strings, in slices of bounded size, so memory follows the longest text
rather than the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 5  # odd, and 5 modulo 8: no short power is near 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, SLICE_BYTES + 1)
_DOWN = _powers(pow(_BASE, -1, 2**64), SLICE_BYTES + 1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (a one-to-one mapping)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, data, bounds)`` for runs of texts of about ``SLICE_BYTES`` together:
    text ``first + i`` is ``data[bounds[i]:bounds[i + 1]]``. A null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass(frozen=True)
class Words:
    """Words of a slice: ``hashes``, byte ``starts`` and ``ends``; those of text
    ``i`` are at ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def words_of(data: np.ndarray, bounds: np.ndarray, as_written: bool = False) -> Words:
    size = len(data)
    inside = ~_SPACE[data]
    edge = np.zeros(size + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate(([False], inside[:-1]))))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.concatenate((inside[1:], [False])))) + 1
    up, down = (_UP, _DOWN) if size <= SLICE_BYTES else (_powers(_BASE, size + 1), _powers(pow(_BASE, -1, 2**64), size + 1))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum((_CODES if as_written else _FOLDED)[data] * up[:size], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, bounds))


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive words."""
    count = max(0, len(hashes) - length + 1)
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = out * np.uint64(0xD1342543DE82EF95) + hashes[i : i + count]
        out ^= out >> np.uint64(29)
    return mix(out)


def shingle_set(hashes: np.ndarray, length: int) -> np.ndarray:
    """Distinct hashes, ascending, of all runs of ``length`` words; of a shorter
    text, the whole sequence as one run; of no words, none."""
    return np.unique(run_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes
