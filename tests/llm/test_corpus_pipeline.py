"""The pipeline's stages, each on the rows that the one before it kept."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rollbook.sources.tables import read_table

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no TOKENIZER_DIR")


def test_each_stage_decides_over_its_own_input(spark, folder):
    docs = read_table(spark, folder, "documents")
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        seen[name] = docs
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    once = seen["exact_dedup"]
    assert once.count() == once.select(lower).distinct().count() == seen["language_id"].select(lower).distinct().count()
    assert seen["near_dedup"].count() < once.count()
    assert seen["near_dedup"].join(once, "doc_id", "left_anti").isEmpty()
    mixed = {r.doc_id for r in seen["source_mixing"].select("doc_id").distinct().collect()}
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == mixed


def test_run_returns_the_last_stage(spark, small_folder):
    packed = corpus_pipeline.run(spark, small_folder)
    assert packed.count() > 0 and "sequence_id" in packed.columns


def test_odd_rows_and_columns_of_the_same_names(spark, small_folder):
    # Made-up documents; score and lang_pred are columns of their own here.
    words = " ".join(f"word{i}" for i in range(60))
    texts = [words, words, words.upper(), None, "", "12 34", words + " more", "short text", "short text"]
    rows = [(i, t, "en" if i % 2 else None, "web", i / 100, "mine") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, lang_pred string")
    known = corpus_pipeline.identify_languages(spark, docs, small_folder)
    assert known.columns == docs.columns
    assert {r.doc_id: (r.score, r.lang_pred, r.lang) for r in known.collect()} == {
        i: (i / 100, "mine", "en") for i in (0, 1, 2, 6, 7, 8)
    }
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_folder).checkpoint()
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == {2, 8}
    empty = read_table(spark, small_folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        empty = stage(spark, empty, small_folder).checkpoint()
    assert empty.isEmpty()
