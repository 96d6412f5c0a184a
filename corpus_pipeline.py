"""A training corpus from raw documents, in stages.

Each stage takes ``(spark, docs, sf_dir)`` and works on all rows that the stage before
it kept; ``run`` writes every stage's result as Parquet and reads it again for the next
one. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import exact_dedup, language_id, packing, shingle_join, source_mixing
from rollbook.llm.corpus_jobs import default_vocabulary, held_out, with_checksums
from rollbook.session import new_output_dir
from rollbook.sources.tables import read_table


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language (no text or no letter); fill in ``lang`` where it is missing."""
    model = language_id.fit_language_model(docs.filter(~held_out(F.col("doc_id"))))
    rows = docs.select(F.struct("*").alias("row"), language_id.language_of(F.col("text"), model)["lang_pred"].alias("found"))
    lang = F.coalesce("row.lang", "found")
    return rows.filter(F.col("found") != language_id.UNKNOWN).select(
        *[lang.alias(c) if c == "lang" else F.col("row").getField(c).alias(c) for c in docs.columns]
    )


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row of the largest ``doc_id`` of each text."""
    return exact_dedup.without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document of the smallest ``doc_id`` of each group of near-duplicates."""
    groups = shingle_join.near_duplicate_groups(docs)
    first = groups.filter("doc_id <=> component_id").select(F.col("doc_id").alias("first_id")).distinct()
    return docs.join(first, docs["doc_id"].eqNullSafe(first["first_id"]), "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by their sources' weights, some of them more than once."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents' tokens into sequences next to similar documents."""
    return with_checksums(packing.packed_pieces(docs, default_vocabulary()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_output_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
