"""Shards of bounded size in which documents with similar words meet.

A document's sketch is a short vector: the sum of one random direction for each of
its terms, weighted by how telling the term is, so that documents that share telling
terms have close sketches. All sketches are summed up in cells of similar ones, and a tree of
cuts divides the cells where they separate best until each part fits a shard. What no
cut divides, such as many copies of one text, is dealt over several shards.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

DIMENSIONS = 256
MOST_BITS = 16  # 65,536 cells of 1 KB at most, whatever the number of documents
CELLS = "cell long, size double, total binary"


def common_terms(ids: Sequence[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The terms in ``ids`` and how many documents hold each."""
    docs = np.bincount(np.concatenate([np.zeros(0, np.int64), *map(np.unique, ids)]))
    return np.flatnonzero(docs), docs[docs > 0]


@dataclass(frozen=True)
class Sketch:
    idf: np.ndarray  # by term; the last one stands for all terms above
    share: np.ndarray  # of the documents, that hold the term

    @classmethod
    def of_counts(cls, terms: np.ndarray, docs: np.ndarray, count: int) -> Sketch:
        df = np.zeros(int(terms.max(initial=0)) + 2)
        df[terms] = docs
        count = max(count, df.max(), 1)
        return cls(np.log1p((count - df + 0.5) / (df + 0.5)).astype(np.float32), (df / count).astype(np.float32))

    @cached_property
    def directions(self) -> np.ndarray:
        drawn = np.random.default_rng(0).standard_normal((len(self.idf), DIMENSIONS), np.float32)
        drawn *= self.idf[:, None]
        return drawn

    @cached_property
    def middle(self) -> np.ndarray:
        """The mean of all documents, from which sketches are taken."""
        return self.share @ self.directions

    def vectors(self, terms: Sequence[np.ndarray]) -> np.ndarray:
        """The sketch of each document, given its distinct terms."""
        out = np.zeros((len(terms), DIMENSIONS), np.float32)
        for row, x in zip(out, terms, strict=True):
            self.directions.take(x, 0, mode="clip").sum(0, out=row)
        out -= self.middle
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


class Cells:
    """Sums of sketches, weighted by their documents' sizes, by the signs of their first
    ``bits`` numbers."""

    def __init__(self, bits: int):
        self.bits = bits
        self.place = np.full(1 << bits, -1)
        self.sizes = np.zeros(0)
        self.totals = np.zeros((0, DIMENSIONS), np.float32)
        self.count = 0

    @staticmethod
    def bits_for(cells: float) -> int:
        return int(np.clip(np.ceil(np.log2(max(cells, 1))), 8, MOST_BITS))

    def _sum(self, cells: np.ndarray, sizes: np.ndarray, totals: np.ndarray) -> None:
        new = np.unique(cells[self.place[cells] < 0])
        self.place[new] = np.arange(self.count, self.count + len(new))
        self.count += len(new)
        if self.count > len(self.sizes):
            more = max(self.count, min(2 * len(self.sizes), len(self.place))) - len(self.sizes)
            self.sizes = np.append(self.sizes, np.zeros(more))
            self.totals = np.concatenate([self.totals, np.zeros((more, DIMENSIONS), np.float32)])
        np.add.at(self.sizes, self.place[cells], sizes)
        np.add.at(self.totals, self.place[cells], totals)

    def add(self, vectors: np.ndarray, sizes: np.ndarray) -> None:
        cells = (vectors[:, : self.bits] > 0) @ (1 << np.arange(self.bits))
        self._sum(cells, sizes, vectors * sizes[:, None].astype(np.float32))

    def merge(self, batch: pa.RecordBatch) -> None:
        totals = np.frombuffer(b"".join(batch.column("total").to_pylist()), np.float32).reshape(-1, DIMENSIONS)
        self._sum(batch.column("cell").to_numpy(), batch.column("size").to_numpy(), totals)

    def batches(self, rows: int = 1024) -> Iterator[pa.RecordBatch]:
        cells = np.flatnonzero(self.place >= 0)
        for at in range(0, len(cells), rows):
            some = cells[at : at + rows]
            place = self.place[some]
            total = pa.array([x.tobytes() for x in self.totals[place]], pa.binary())
            yield pa.RecordBatch.from_pydict({"cell": some, "size": self.sizes[place], "total": total})

    @staticmethod
    def middles(cells: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The mean sketch and the size of each cell."""
        cells = cells.sort_by("cell")
        sizes = cells["size"].to_numpy()
        totals = np.frombuffer(b"".join(cells["total"].to_pylist()), np.float32).reshape(-1, DIMENSIONS)
        return totals / sizes[:, None].astype(np.float32), sizes


@dataclass(frozen=True)
class Shards:
    """A leaf of ``parts`` shards from ``first`` on, or a cut at ``limit`` along ``axis``."""

    first: int = 0
    parts: int = 1
    axis: np.ndarray | None = None
    limit: float = 0.0
    low: Shards | None = None
    high: Shards | None = None

    def of(self, vectors: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """The shard of each document; ``draws`` deals out what no cut divides."""
        if self.axis is None:
            return self.first + draws % self.parts
        above = vectors @ self.axis > self.limit
        out = np.empty(len(vectors), np.int64)
        for side, part in ((self.low, ~above), (self.high, above)):
            if part.any():
                out[part] = side.of(vectors[part], draws[part])
        return out


def _cut(vectors: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, float] | None:
    """The axis along which the sketches differ most, and the limit that leaves the
    least variance on its two sides; None if all are alike."""
    middle = np.average(vectors, axis=0, weights=sizes)
    around = (vectors - middle) * np.sqrt(sizes / sizes.sum())[:, None]
    axis = np.linalg.eigh(around.T @ around)[1][:, -1].astype(np.float32)
    place = vectors @ axis
    order = np.argsort(place, kind="stable")
    place, weight = place[order].astype(float), sizes[order]
    low = np.cumsum(weight)[:-1]
    moment = np.cumsum(weight * (place - place.mean()))
    high = weight.sum() - low
    between = low * high * (moment[:-1] / low - (moment[-1] - moment[:-1]) / high) ** 2
    between[np.diff(place) < 1e-5] = -1
    best = int(np.argmax(between))
    return None if between[best] < 0 else (axis, float(place[best] + place[best + 1]) / 2)


def fit_shards(vectors: np.ndarray, sizes: np.ndarray, shard_size: float, first: int = 0) -> Shards:
    """Shards for documents of which ``vectors`` are the means of parts of ``sizes``."""
    return _grow(vectors, sizes, shard_size, first)[0]


def _grow(vectors: np.ndarray, sizes: np.ndarray, shard_size: float, first: int) -> tuple[Shards, int]:
    total = sizes.sum()
    cut = _cut(vectors, sizes) if total > 1.25 * shard_size and len(sizes) > 1 else None
    if cut is None:
        parts = max(1, round(total / shard_size))
        return Shards(first, parts), first + parts
    above = vectors @ cut[0] > cut[1]
    low, reached = _grow(vectors[~above], sizes[~above], shard_size, first)
    high, reached = _grow(vectors[above], sizes[above], shard_size, reached)
    return Shards(axis=cut[0], limit=cut[1], low=low, high=high), reached
