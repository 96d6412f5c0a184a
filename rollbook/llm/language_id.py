"""Language identification with a string kernel.

Two texts are as similar as the character n-grams of all lengths that both have
(presence, not counts), divided by the geometric mean of how many each has: the
normalised blended-spectrum presence kernel. A bounded sample of labelled texts is
mapped to the kernel's Nystrom features over landmark texts, and kernel ridge
regression is fitted one language against the rest.

The kernel is linear in the presence vectors, so landmarks and coefficients fold
into one weight per n-gram and language. A batch of texts is then scored by one
product of its presence matrix with those weights, which gives the same numbers as
comparing every text with every landmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from rollbook.llm.words import slices

UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageOptions:
    lengths: tuple[int, ...] = (1, 2, 3, 4)  # n-grams, in bytes of UTF-8
    features: int = 1 << 15  # columns that n-grams are hashed to
    rows_per_language: int = 400  # labelled texts that the fit reads at most
    landmarks_per_language: int = 60
    ridge: float = 0.1


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # features x languages
    bias: np.ndarray
    options: LanguageOptions


def _symbols() -> np.ndarray:
    """Bytes as the kernel sees them: letters in lower case, parts of non-ASCII
    characters as they are, everything else a blank."""
    table = np.arange(256, dtype=np.int64)
    table[65:91] += 32
    letters = np.zeros(256, bool)
    letters[97:123] = letters[65:91] = letters[128:] = True
    return np.where(letters, table, 32)


_SYMBOLS = _symbols()
_ROWS = 64  # texts in a presence matrix


def presence(texts: pa.Array, options: LanguageOptions) -> Iterator[np.ndarray]:
    """For each run of texts, a matrix with a row per text: 1 where it has an n-gram."""
    for _, data, bounds in slices(texts):
        symbols = _SYMBOLS[data]
        for first in range(0, len(bounds) - 1, _ROWS):
            ends = bounds[first : first + _ROWS + 1]
            part = symbols[ends[0] : ends[-1]]
            row = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
            out = np.zeros((len(ends) - 1, options.features), np.uint8)
            code = np.zeros(len(part), np.int64)
            for n in range(1, max(options.lengths) + 1):
                code = code[: len(part) - n + 1] * 257 + part[n - 1 :] + 1 if len(part) >= n else code[:0]
                if n in options.lengths and len(code):
                    same = row[: len(code)] == row[n - 1 :]
                    hashed = ((code * 0x9E3779B1) >> 12) % options.features
                    out.reshape(-1)[(row[: len(code)] * options.features + hashed)[same]] = 1
            yield out


def _normalised(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float32)
    return matrix / np.sqrt(np.maximum(matrix.sum(1, keepdims=True), 1))


def _sample(labelled: DataFrame, options: LanguageOptions) -> tuple[np.ndarray, np.ndarray]:
    """Presence rows, packed to bits, and languages of at most ``rows_per_language`` texts of each language."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        labelled.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(order))
        .filter(F.col("place") <= options.rows_per_language)
        .select("doc_id", "lang")
    )
    texts = labelled.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "text")

    def run(batches):
        for batch in batches:
            bits = [row.tobytes() for rows in presence(batch.column(1), options) for row in np.packbits(rows, axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], names=["lang", "bits"])

    rows = sorted((r.lang, bytes(r.bits)) for r in texts.mapInArrow(run, "lang string, bits binary").collect())
    bits = np.frombuffer(b"".join(b for _, b in rows), np.uint8).reshape(len(rows), options.features // 8)
    return bits, np.array([lang for lang, _ in rows], object)


def fit_language_model(labelled: DataFrame, options: LanguageOptions = LanguageOptions()) -> LanguageModel:
    """A model from rows of ``(doc_id, text, lang)``; rows without text or ``lang`` are ignored.

    The fit reads at most ``rows_per_language`` texts of each language, chosen by a
    hash of ``doc_id``. The driver receives their n-gram bits, not their texts.
    """
    labelled = labelled.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("lang"),
    ).filter("lang is not null and trim(text) <> ''")
    bits, langs = _sample(labelled, options)
    languages = sorted(set(langs))
    if not languages:
        return LanguageModel([], np.zeros((options.features, 0), np.float32), np.zeros(0), options)
    # Rows of a language come ordered by their bits, so every k-th is a fair choice.
    chosen = [np.flatnonzero(langs == lang) for lang in languages]
    chosen = np.concatenate([c[:: max(1, -(-len(c) // options.landmarks_per_language))] for c in chosen])
    landmarks = _normalised(np.unpackbits(bits[chosen], axis=1))
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6 * values.max()
    root = vectors[:, keep] / np.sqrt(values[keep])
    # Unpacked, all rows at once would take hundreds of megabytes.
    parts = (np.unpackbits(bits[i : i + _ROWS], axis=1) for i in range(0, len(bits), _ROWS))
    features = np.concatenate([_normalised(part) @ landmarks.T for part in parts]).astype(np.float64) @ root
    targets = np.where(langs[:, None] == np.array(languages, object)[None, :], 1.0, -1.0)
    balance = np.array([1.0 / np.count_nonzero(langs == lang) for lang in langs])[:, None] * len(langs) / len(languages)
    mean, middle = (features * balance).mean(0), (targets * balance).mean(0)
    centred = features - mean
    gram = centred.T @ (balance * centred) + options.ridge * np.eye(centred.shape[1])
    beta = np.linalg.solve(gram, centred.T @ (balance * (targets - middle)))
    weights = landmarks.T @ (root @ beta).astype(np.float32)
    return LanguageModel(languages, weights, middle - mean @ beta, options)


def _has_letter(text: bytes) -> bool:
    return text.isalpha() or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def _predictions(texts: pa.Array, m: LanguageModel) -> tuple[pa.Array, pa.Array]:
    scores = [_normalised(rows) @ m.weights + m.bias for rows in presence(texts, m.options)]
    scores = np.concatenate(scores) if scores else np.zeros((0, len(m.languages)))
    known = np.array([_has_letter(t) for t in _bytes(texts)], bool) & (len(m.languages) > 0)
    best = scores.argmax(1) if m.languages else np.zeros(len(texts), int)
    names = [m.languages[b] if k else UNKNOWN for b, k in zip(best, known, strict=True)]
    top = scores.max(1) if m.languages else np.zeros(len(texts))
    return pa.array(names, pa.string()), pa.array(np.where(known, np.clip((top + 1) / 2, 0, 1), 0.0), pa.float64())


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred string, score double>`` of ``text``, as ``identify_language``
    has them. Only texts go to Python; the row's other columns stay where they are."""
    sent = SparkSession.getActiveSession().sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(_predictions(texts, sent.value), names=["lang_pred", "score"])

    # A function that may give other results is not repeated where a filter reads its result.
    return predict.asNondeterministic()(text.cast("string"))


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred`` and ``score`` (0 to 1) from ``text`` alone.

    A text that is NULL or has no letter gets ``und`` and 0, as does every text where
    the model knows no language. Columns of these names are replaced. Texts of any length
    are read whole, a slice of texts at a time.
    """
    docs = documents.drop("lang_pred", "score")
    place = docs.columns.index("text")
    schema = StructType([*docs.schema.fields, StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *_predictions(batch.column(place), sent.value)],
                names=[*batch.schema.names, "lang_pred", "score"],
            )

    return docs.mapInArrow(run, schema)


def _bytes(texts: pa.Array) -> Iterator[bytes]:
    for _, data, bounds in slices(texts):
        raw = data.tobytes()
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            yield raw[start:end]
