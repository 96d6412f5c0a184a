"""Packing documents into training sequences with lexically similar neighbours.

Documents with similar words share a shard (see ``similar_shards``). Each shard gets a
BM25 index over its token ids. A seed document opens a window, all its
ids query the index, and the best unused documents that fit join the window; the
gap that remains takes the beginning of the best one that does not fit, whose rest
opens the next window. So only the last sequence of an index is short. Shards are aimed
at a size but some are larger; these are read and packed in parts, so that memory is
bounded whatever a shard holds.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.similar_shards import CELLS, Cells, Shards, Sketch, common_terms, fit_shards
from rollbook.session import store_rows

# The byte-level BPE's split pattern, with possessive quantifiers, which never go back.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
ENCODED = 1 << 20
WRITTEN = 1024  # pieces in a batch of results
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class PackOptions:
    length: int = 2048  # tokens in a sequence
    end_id: int = 1  # closes each document
    shard_bytes: int = 16 << 20  # text in a shard, about
    index_tokens: int = 8 << 20  # tokens in one index; a larger shard gets several
    shard_cells: int = 32  # cells of alike documents for each shard, which tell where its borders lie
    neighbours: int = 32  # best documents tried whole before one is cut
    k1: float = 1.2
    b: float = 0.75


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT, mergeable_ranks={base64.b64decode(t): int(i) for t, i in pairs}, special_tokens={}
    )


def _text_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` with about ``ENCODED`` bytes of text at a time, so that
    memory does not follow the size of a batch."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy().astype(np.int64))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + ENCODED, "right")))
            yield batch.slice(at, end - at)
            at = end


class _Index:
    """BM25 over the token ids of a shard's documents."""

    def __init__(self, ids: list[np.ndarray], options: PackOptions):
        self.options = options
        found = [(t.astype(np.int32), c.astype(np.float32)) for t, c in (np.unique(x, return_counts=True) for x in ids)]
        self.terms = [t for t, _ in found]
        sizes = np.array([len(x) for x in ids], np.float32)
        docs = np.repeat(np.arange(len(ids), dtype=np.int32), [len(t) for t in self.terms])
        terms = np.concatenate(self.terms)
        counts = np.concatenate([c for _, c in found])
        df = np.bincount(terms)
        self.idf = np.log1p((len(ids) - df + 0.5) / (df + 0.5)).astype(np.float32)
        long = options.k1 * (1 - options.b + options.b * sizes / sizes.mean())
        weights = self.idf[terms] * counts * (options.k1 + 1) / (counts + long[docs])
        # An id of one document finds no other. Ids of many documents have a row of
        # weights for all documents, which adds up faster than a list of documents.
        common = df > max(1, len(ids) // 16)
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((common.sum(), len(ids)), np.float32)
        often = common[terms]
        self.rows[self.row[terms[often]], docs[often]] = weights[often]
        rare = ~often & (df[terms] > 1)
        order = np.argsort(terms[rare], kind="stable")
        self.docs, self.weights = docs[rare][order], weights[rare][order]
        self.starts = np.concatenate(([0], np.cumsum(np.where(common | (df < 2), 0, df))))
        self.held = np.arange(len(ids))  # the document of each column of weights

    def _drop_used(self, unused: np.ndarray) -> None:
        keep = unused[self.held]
        self.held, self.rows = self.held[keep], self.rows.compress(keep, 1)
        kept = keep[self.docs]
        self.docs, self.weights = (np.cumsum(keep) - 1)[self.docs[kept]], self.weights[kept]
        self.starts = np.concatenate(([0], np.cumsum(kept)))[self.starts]

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """The best unused documents, best first; ones that share nothing come last.
        A document that was used once stays so."""
        if np.count_nonzero(unused) < 0.9 * len(self.held):
            self._drop_used(unused)
        terms = self.terms[seed]
        row = self.row[terms]
        spans = [slice(a, b) for a, b in zip(self.starts[terms], self.starts[terms + 1], strict=True) if a < b]
        found = np.zeros(len(self.held), np.float32)
        for r in row[row >= 0].tolist():  # adding row by row needs no copy of them all
            found += self.rows[r]
        if spans:
            docs, weights = (np.concatenate([x[s] for s in spans]) for x in (self.docs, self.weights))
            found = found + np.bincount(docs, weights, len(found))
        scores = np.full(len(unused), -1.0)
        scores[self.held] = found
        scores[~unused] = -1
        count = min(self.options.neighbours, len(scores) - 1)
        best = np.argpartition(-scores, count)[: count + 1]
        best = best[np.lexsort((best, -scores[best]))]
        return best[scores[best] >= 0]


def pack_shard(ids: list[np.ndarray], options: PackOptions) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` of each piece of ``ids``."""
    index, unused = _Index(ids, options), np.ones(len(ids), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = filled = 0

    def put(doc: int, start: int, length: int) -> int:
        nonlocal sequence, filled
        pieces.append((doc, start, length, sequence, filled))
        filled += length
        if filled == options.length:
            sequence, filled = sequence + 1, 0
        return start + length

    next_seed, seed, start = 0, None, 0
    while True:
        if seed is None:
            while next_seed < len(ids) and not unused[next_seed]:
                next_seed += 1
            if next_seed == len(ids):
                return pieces
            seed, start = next_seed, 0
            unused[seed] = False
        while start < len(ids[seed]):  # a long document fills windows by itself
            start = put(seed, start, min(len(ids[seed]) - start, options.length - filled))
        near, cut = seed, None
        seed = None
        while filled and cut is None:
            found = index.neighbours(near, unused)
            if not len(found):
                break
            for doc in found.tolist():
                if len(ids[doc]) <= options.length - filled:
                    unused[doc] = False
                    put(doc, 0, len(ids[doc]))
                    if not filled:
                        break
                elif cut is None:
                    cut = doc
        if filled and cut is not None:
            unused[cut] = False
            seed, start = cut, put(cut, 0, options.length - filled)


def packed_pieces(documents: DataFrame, vocabulary: str, options: PackOptions = PackOptions()) -> DataFrame:
    """One row per piece of a document, in ``sequence_id`` at ``offset``.

    ``vocabulary`` is a tiktoken rank file, read by the driver. ``ids`` holds the
    piece's token ids as little-endian 32-bit numbers, ``start`` the document's ids
    before it and ``doc_tokens`` all its ids with ``end_id``. Names of special tokens
    in a text are ordinary text. A NULL or empty text is just ``end_id``. Each row is
    a document of its own, also where ``doc_id`` repeats or is NULL. Columns other
    than ``doc_id`` and ``text`` are ignored.
    """
    with open(os.path.expanduser(vocabulary), "rb") as f:
        ranks = f.read()
    width = 2 if max(_encoding(ranks).max_token_value, options.end_id) < 1 << 16 else 4
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    docs = docs.withColumn("draw", F.xxhash64("doc_id", F.substring("text", 1, 64)))

    def encode(batches):
        encoding = _encoding(ranks)
        for batch in _text_slices(batches):
            ids = [np.array([*encoding.encode_ordinary(t.as_py()), options.end_id], f"<u{width}") for t in batch.column("text")]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "draw": batch.column("draw"),
                "size": pc.add(pc.binary_length(batch.column("text")), 1),
                "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
                "terms": pa.array([np.unique(x).tobytes() for x in ids], pa.binary()),
            })

    # Stored once, as every text is needed again: to count terms, to find the borders
    # of the shards and to be packed.
    encoded = docs.mapInArrow(encode, "doc_id long, draw long, size long, ids binary, terms binary")
    encoded = store_rows(encoded, "encoded-documents")
    sketch, shards = _fit(encoded, width, options)

    def deal(batches):
        for batch in batches:
            shard = shards.of(sketch.vectors(_numbers(batch.column("terms"), width)), batch.column("draw").to_numpy())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "shard": shard})

    def pack_part(rows: list[pa.RecordBatch], first: int) -> tuple[int, Iterator[pa.RecordBatch]]:
        part = pa.Table.from_batches(rows).sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        rows.clear()
        ids = _numbers(part.column("ids"), width)
        sizes = np.array([len(x) for x in ids], np.int64)
        pieces = np.array(pack_shard(ids, options), np.int64).reshape(-1, 5)

        def out():
            for at in range(0, len(pieces), WRITTEN):
                doc, start, length, sequence, offset = pieces[at : at + WRITTEN].T
                cut = [ids[d][s : s + n].astype("<u4").tobytes() for d, s, n in zip(doc, start, length, strict=True)]
                doc_ids = part.column("doc_id").take(pa.array(doc)).combine_chunks()
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids, "start": start, "length": length, "ids": pa.array(cut, pa.binary()),
                    "doc_tokens": sizes[doc], "sequence_id": first + sequence, "offset": offset,
                })

        return int(pieces[:, 3].max()) + 1, out()

    def pack(shard: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, rows, tokens = shard[0].as_py() << 32, [], 0
        for batch in batches:
            lengths = np.cumsum(pc.binary_length(batch.column("ids")).to_numpy() // width)
            at = 0
            while at < batch.num_rows:  # as many rows as the index has room for, one at least
                before = lengths[at - 1] if at else 0
                end = int(np.searchsorted(lengths, before + options.index_tokens - tokens, "right"))
                end = max(end, at + 1 if not rows else at)
                rows.append(batch.slice(at, end - at))
                tokens, at = tokens + int(lengths[end - 1] if end else 0) - int(before), end
                if at < batch.num_rows:
                    count, pieces = pack_part(rows, first)
                    yield from pieces
                    first, rows, tokens = first + count, [], 0
        if rows:
            yield from pack_part(rows, first)[1]

    dealt = encoded.select("doc_id", "draw", "ids", "terms").mapInArrow(deal, "doc_id long, ids binary, shard long")
    return dealt.groupBy("shard").applyInArrow(pack, PIECES)


def _numbers(column: pa.Array | pa.ChunkedArray, width: int) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), f"<u{width}") for x in column]


def _fit(encoded: DataFrame, width: int, options: PackOptions) -> tuple[Sketch, Shards]:
    """Learn from all documents which terms are telling and where the shards' borders lie."""
    count, total = encoded.agg(F.count("*"), F.sum("size")).first()

    def count_terms(batches):
        docs = np.zeros(0, np.int64)
        for batch in batches:
            terms, found = common_terms(_numbers(batch.column("terms"), width))
            docs = np.append(docs, np.zeros(max(0, int(terms.max(initial=-1)) + 1 - len(docs)), np.int64))
            docs[terms] += found
        terms = np.flatnonzero(docs)
        yield pa.RecordBatch.from_pydict({"term": terms, "docs": docs[terms]})

    counts = encoded.select("terms").mapInArrow(count_terms, "term long, docs long")
    counts = counts.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    sketch = Sketch.of_counts(counts["term"].to_numpy(), counts["docs"].to_numpy(), count)
    bits = Cells.bits_for(options.shard_cells * (total or 0) / options.shard_bytes)

    def summed(batches):
        cells = Cells(bits)
        for batch in batches:
            cells.add(sketch.vectors(_numbers(batch.column("terms"), width)), batch.column("size").to_numpy())
        yield from cells.batches()

    def merged(batches):
        cells = Cells(bits)
        for batch in batches:
            cells.merge(batch)
        yield from cells.batches()

    cells = encoded.select("terms", "size").mapInArrow(summed, CELLS).repartition("cell").mapInArrow(merged, CELLS)
    return sketch, fit_shards(*Cells.middles(cells.toArrow()), options.shard_bytes)
