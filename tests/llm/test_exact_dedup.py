"""Exact duplicates against a plain grouping of the same rows."""

import hashlib
import random
import string

from rollbook.llm.exact_dedup import duplicate_report, without_duplicates

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def made_up_rows():
    """Rows made up for the test: copies in other case, texts that differ only at
    the end, letters that only Unicode rules would lower, and odd rows."""
    rng = random.Random(5)
    long = "x" * 300
    texts = ["Abc", "aBC", "abd", "ÉA", "éa", "Éa", None, "", " ", long + "a", long + "b", long.upper() + "B", "İ", "ſ", "s"]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [(100 + i, rng.choice(["copy one", "COPY one", "other", f"only {i}"])) for i in range(200)]
    return rows


def expected(rows):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(doc_id)
    return groups


def test_report_equals_plain_grouping(spark):
    rows = made_up_rows()
    want = set()
    for text, ids in expected(rows).items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        want |= {(d, max(ids), len(ids), d == max(ids), digest) for d in ids}
    df = spark.createDataFrame([(d, t, 1, "z") for d, t in rows], "doc_id long, text string, digest int, row string")
    got = duplicate_report(df)
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(rows)


def test_one_row_of_each_text_stays_with_all_columns(spark):
    rows = made_up_rows()
    rows += [rows[0], rows[0], (None, "nameless"), (None, "NAMELESS"), (None, "other")]
    df = spark.createDataFrame([(d, t, "s", 3) for d, t in rows], "doc_id long, text string, bits string, block int")
    kept = without_duplicates(df)
    assert kept.columns == df.columns
    ids = [r.doc_id for r in kept.collect()]
    want = [max((i for i in g if i is not None), default=None) for g in expected(rows).values()]
    assert sorted(ids, key=str) == sorted(want, key=str)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert duplicate_report(empty).collect() == without_duplicates(empty).collect() == []
