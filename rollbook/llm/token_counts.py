"""Token counts with a cache of digests.

Every text is addressed by a digest of its normalised content. A cache holds the
count of each content under each tokenizer version, so only contents that the cache
lacks are encoded, each once however many rows hold it, and their counts are added to
the cache. A later run over a corpus that has grown encodes what is new.

The cache is a folder of Parquet files with one subfolder for each tokenizer version.
Files are only added. A run that broke off leaves no partial file, and a content that
two runs counted at the same time has the same count twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.bitmap import bitmap, flag_marked

SPACES = r"[\x20\x09-\x0D]+"
REMEMBERED = 1 << 18  # words whose counts a task remembers


@dataclass(frozen=True)
class Vocabulary:
    """A ``tokenizers`` file. With ``words_only``, white space separates words and has
    no tokens of its own, so runs of it count as one space and words count alone."""

    data: str
    words_only: bool

    @classmethod
    def read(cls, path: str, words_only: bool) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            return cls(f.read(), words_only)

    @property
    def version(self) -> str:
        """A digest of all that a count depends on besides the text."""
        return hashlib.sha256(f"{tokenizers.__version__}:{self.words_only}:{self.data}".encode()).hexdigest()

    def content(self, text: Column) -> Column:
        """The part of ``text`` that its count depends on; NULL is empty."""
        text = F.coalesce(text.cast("string"), F.lit(""))
        return F.trim(F.regexp_replace(text, SPACES, " ")) if self.words_only else text


@lru_cache(maxsize=2)
def _counter(vocabulary: Vocabulary) -> Callable[[str], int]:
    tokenizer = tokenizers.Tokenizer.from_str(vocabulary.data)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count(text: str) -> int:
        return len(tokenizer.encode(text, add_special_tokens=False))

    if not vocabulary.words_only:
        return count
    word_count = lru_cache(maxsize=REMEMBERED)(count)
    return lambda content: sum(map(word_count, content.split(" "))) if content else 0


def _cached(like: DataFrame, cache: str, version: str) -> DataFrame:
    """``(content, n_tokens)`` on record for a tokenizer version."""
    schema = "content binary, n_tokens long"
    try:
        return like.sparkSession.read.schema(schema).parquet(f"{cache}/{version}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.sparkSession.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def _addressed(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.unhex(F.sha2(vocabulary.content(F.col("text")), 256)).alias("content"),
    )


def count_new_contents(documents: DataFrame, vocabulary: Vocabulary, cache: str) -> None:
    """Encode the contents of ``documents`` that ``cache`` lacks and add their counts.

    Rows are first held against a bitmap of what is missing, so texts whose counts
    are known are not shuffled."""
    rows = _addressed(documents, vocabulary)
    known = _cached(documents, cache, vocabulary.version).select("content")
    missing = rows.select("content").distinct().join(known, "content", "left_anti")
    texts = (
        flag_marked(rows.select("content", "text"), ["content"], bitmap(missing, ["content"]), "missing")
        .filter("missing")
        .dropDuplicates(["content"])
        .join(known, "content", "left_anti")
        .select("content", vocabulary.content(F.col("text")).alias("text"))
    )

    def encode(batches):
        count = _counter(vocabulary)
        for batch in batches:
            counts = np.fromiter((count(t.as_py()) for t in batch.column("text")), np.int64, batch.num_rows)
            yield pa.RecordBatch.from_pydict({"content": batch.column("content"), "n_tokens": counts})

    counted = texts.mapInArrow(encode, "content binary, n_tokens long")
    counted.write.mode("append").parquet(f"{cache}/{vocabulary.version}")


def token_counts(documents: DataFrame, vocabulary: Vocabulary, cache: str, limit: int = 2048) -> DataFrame:
    """Per row: ``doc_id``, ``n_bytes`` (of the text in UTF-8), ``n_tokens`` and
    ``over_limit`` (more than ``limit`` tokens).

    Counts are those of the tokenizer without added tokens, truncation or padding;
    names of special tokens in a text count as the tokenizer has them by default.
    ``cache`` is a folder that all executors reach; it may not exist yet. A NULL text
    is empty and has no tokens. Texts of any length are counted whole. Rows may repeat
    and lack a ``doc_id``; other columns are ignored.
    """
    count_new_contents(documents, vocabulary, cache)
    counts = _cached(documents, cache, vocabulary.version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    rows = _addressed(documents, vocabulary).select("doc_id", size.alias("n_bytes"), "content")
    return rows.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
