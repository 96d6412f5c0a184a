"""Language identification: held-out accuracy, odd texts and the kernel identity."""

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from rollbook.llm.language_id import LanguageOptions, fit_language_model, identify_language, presence


def test_held_out_accuracy(spark):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")
    docs = spark.read.parquet(path)
    model = fit_language_model(docs.filter("doc_id % 4 <> 0"))
    scored = identify_language(docs.filter("doc_id % 4 = 0").drop("lang_pred"), model)
    right = scored.join(docs.select("doc_id", F.col("lang").alias("truth")), "doc_id")
    assert right.filter("lang_pred = truth").count() >= 0.98 * right.count()
    assert scored.filter("score < 0 or score > 1").isEmpty()


def test_odd_texts_and_unlabelled_rows(spark):
    # Labelled lines made up for the test.
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 9)]
    rows += [(90, "no label", None), (91, None, "fr"), (92, " ", "it"), (None, "the the", "en")]
    schema = "doc_id long, text string, lang string"
    model = fit_language_model(spark.createDataFrame(rows, schema))
    assert model.languages == ["de", "en"]
    odd = [(None, "the dog"), (1, None), (2, ""), (3, "12 34 !?"), (4, "die Katze" * 9000), (5, "日本"), (5, "日本"), (6, "é")]
    df = spark.createDataFrame([(d, t, "old") for d, t in odd], "doc_id long, text string, score string")
    got = [(r.lang_pred, r.score) for r in identify_language(df, model).collect()]
    assert [g[0] for g in got[:5]] == ["en", "und", "und", "und", "de"]
    assert got[1][1] == 0 and got[5] == got[6] and got[5][0] != "und" and got[7][0] != "und"


def test_no_labels_and_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = fit_language_model(empty)
    assert identify_language(empty, model).collect() == []
    one = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert [(r.lang_pred, r.score) for r in identify_language(one, model).collect()] == [("und", 0.0)]


def test_presence_ignores_neighbouring_texts():
    options = LanguageOptions()
    alone = np.concatenate([m for t in ("abc", "", "É x") for m in presence(pa.array([t]), options)])
    together = np.concatenate(list(presence(pa.array(["abc", "", "É x"]), options)))
    assert (alone == together).all() and alone[0].sum() == 6
