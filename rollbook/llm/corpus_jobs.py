"""Text corpus jobs: one function of ``(spark, folder)`` per operator.

The folder holds ``documents``, ``pages`` and ``conversations`` as
``<name>.parquet``. Every job reads its whole table and returns one result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import (
    chat_repair,
    exact_dedup,
    language_id,
    main_text,
    packing,
    personal_data,
    repetition,
    secret_ledger,
    shingle_join,
    source_mixing,
    token_counts,
)
from rollbook.session import new_output_dir
from rollbook.sources.tables import read_table


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(doc_id: Column) -> Column:
    """Documents that models never learn from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of each document."""
    return shingle_join.near_duplicate_groups(read_table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The copies of each document, and which of them stays."""
    return exact_dedup.duplicate_report(read_table(spark, folder, "documents"))


def chats_for_training(spark: SparkSession, folder: str) -> DataFrame:
    """Conversations with legal turns, rendered."""
    return chat_repair.rendered_chats(read_table(spark, folder, "conversations"))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, from a ledger that starts with this run."""
    return secret_ledger.secret_report(read_table(spark, folder, "documents"), new_output_dir(spark, "secret-ledger"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = language_id.fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    return language_id.identify_language(docs.select("doc_id", "text"), model).select(
        F.col("doc_id").cast("long").alias("doc_id"), held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix of sources takes from each document."""
    return source_mixing.mixture(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.personal_data_report(read_table(spark, folder, "documents"))


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Packed pieces with a checksum in place of their token ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    return with_checksums(packing.packed_pieces(read_table(spark, folder, "documents"), default_vocabulary()))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.page_texts(read_table(spark, folder, "pages"))


def repetition_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of each document, and whether it is kept."""
    return repetition.repetition_report(read_table(spark, folder, "documents"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document in the lower-case word vocabulary of the
    folder that TOKENIZER_DIR names, with a cache that starts with this run."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    vocabulary = token_counts.Vocabulary.read(path, words_only=True)
    return token_counts.token_counts(read_table(spark, folder, "documents"), vocabulary, new_output_dir(spark, "token-counts"))
