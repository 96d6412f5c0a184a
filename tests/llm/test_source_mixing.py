"""The mix against targets found by repeated sharing, and its sampling rules."""

import random
from collections import defaultdict

import pytest

from rollbook.llm.source_mixing import MixOptions, mixed_documents, mixture

SCHEMA = "doc_id long, text string, source string, size string, range int"


def shared_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets, open_ = {}, set(names)
    while True:
        left = sum(sizes.values()) - sum(targets.values())
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        above = {s for s in open_ if share[s] > most * sizes[s]}
        if not above:
            return targets | share
        targets |= {s: most * sizes[s] for s in above}
        open_ -= above


def made_up_rows(seed):
    rng = random.Random(seed)
    rows, scale = [], {"src1": 1, "src10": 30, "é": 2, "Z": 300, None: 5, "a": 3, "void": 0}
    if seed == 2:  # no source reaches its limit
        scale = {f"s{i}": 9 for i in range(9)}
    for source, k in scale.items():
        for _ in range(2 + 3 * k):
            words = [f"w{rng.randrange(50)}" for _ in range(rng.randrange(1, 40))] if source != "void" else []
            rows.append((len(rows), " ".join(words) or None, source, "x", 1))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_targets_and_taken_words(spark, seed):
    rows = made_up_rows(seed)
    got = mixture(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.doc_id for r in got) == [r[0] for r in rows]
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
        largest[source] = max(largest[source], len((text or "").split()))
    targets = shared_targets(sizes)
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(targets[r.source])
        epochs = int(targets[r.source] / sizes[r.source] + 1e-9) if sizes[r.source] else 0
        assert r.taken in (epochs * r.size, (epochs + 1) * r.size) and r.taken <= 3 * r.size
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= largest[source] / 2 + 1e-6


def test_few_key_ranges_and_reruns_agree(spark):
    df = spark.createDataFrame(made_up_rows(3), SCHEMA)
    runs = [sorted(map(str, mixture(df.repartition(n), MixOptions(key_ranges=k)).collect())) for n, k in ((1, 1), (7, 1), (3, 4096))]
    assert runs[0] == runs[1] == runs[2]


def test_better_texts_are_taken_more_often(spark):
    same, varied = "dull " * 20, " ".join(f"w{i}" for i in range(20))
    rows = [(i, same if i % 2 else varied, "big", "", 0) for i in range(2000)] + [(9000 + i, varied, "c", "", 0) for i in range(900)]
    taken = [r.doc_id % 2 for r in mixture(spark.createDataFrame(rows, SCHEMA), MixOptions(weights=(1, 4))).collect() if r.source == "big" and r.copies]
    assert 0 < sum(taken) < 0.2 * len(taken)


def test_documents_repeat_as_often_as_taken(spark):
    df = spark.createDataFrame(made_up_rows(4), SCHEMA)
    copies = {r.doc_id: r.copies for r in mixture(df).collect() if r.copies}
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns
    counts = defaultdict(int)
    for r in mixed.collect():
        counts[r.doc_id] += 1
    assert counts == copies


def test_rows_without_an_id_of_their_own_are_taken_by_themselves(spark):
    rows = [(None if i % 2 else 7, f"w{i} " * (1 + i % 5), "ab"[i % 3 == 0], "", 0) for i in range(90)]
    df = spark.createDataFrame(rows, SCHEMA)
    want = sum(r.taken for r in mixture(df).collect())
    got = sum(len(r.text.split()) for r in mixed_documents(df).collect())
    assert want > 0 and abs(got - want) <= 10  # equal keys may fall in another order


def test_empty_table_and_texts(spark):
    assert mixture(spark.createDataFrame([], SCHEMA)).collect() == []
    got = mixture(spark.createDataFrame([(1, None, None, "", 0), (None, "", "a", "", 0)], SCHEMA)).collect()
    assert all(r.taken == r.size == 0 and r.target == 0 for r in got) and len(got) == 2
