"""The shingle join against all pairs compared one by one."""

import random

import pytest

from rollbook.llm.shingle_join import JoinOptions, _central_partners, near_duplicate_groups


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_groups(rows):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    label = {d: d for d in sets}

    def top(d):
        while label[d] != d:
            d = label[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            shared = len(sets[a] & sets[b])
            if shared and 100 * shared >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                label[y] = x
    return {d: (len(s), top(d)) for d, s in sets.items()}


def made_up_corpus(seed, count=260):
    """Texts made up for the test: originals, edited copies of copies, shared
    passages of every proportion, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    passages = [[word() for _ in range(40)] for _ in range(3)]
    texts = []
    for _ in range(count):
        kind = rng.random()
        if texts and kind < 0.55:
            words = list(rng.choice(texts[-40:]))
            for _ in range(rng.randrange(0, 1 + len(words) // 25)):
                words[rng.randrange(len(words))] = word()
        else:
            words = [word() for _ in range(rng.choice([1, 3, 5, 30, 80, 200]))]
            if kind > 0.7:
                words += rng.choice(passages)
        texts.append(words)
    rows = [(i, " ".join(w)) for i, w in enumerate(texts)]
    odd = [None, "", " \n\t", "one two three four", "ONE two\nthree  four", "one two three", " ", "É é É é É é"]
    return rows + [(count + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_all_pairs(spark, seed):
    rows = made_up_corpus(seed)
    docs = spark.createDataFrame([(d, t, 7) for d, t in rows], "doc_id long, text string, component_id int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_groups(rows)


def test_every_number_of_matches_keeps_all_links(spark):
    rows = made_up_corpus(9)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for options in (JoinOptions(short_share=2, verify_cost=0), JoinOptions(short_share=50, verify_cost=10**6)):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs, options).collect()}
        assert got == brute_groups(rows)


def test_many_edited_copies_of_one_text(spark):
    rng = random.Random(4)
    text = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(80):
        words = text[: rng.choice([100, 110, 120])]
        for _ in range(rng.randrange(1, 6)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(60)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert got == brute_groups(rows)
    assert 1 < len({c for _, c in got.values()}) < len(rows)


def test_empty_table_and_missing_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicate_groups(spark.createDataFrame([], schema)).collect() == []
    rows = [(None, "a b c d e f"), (4, "A b c d e f"), (4, "A b c d e f"), (None, "x")]
    got = sorted(map(tuple, near_duplicate_groups(spark.createDataFrame(rows, schema)).collect()), key=str)
    assert got == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 1, None)], key=str)


def test_edited_copies_meet_their_original_first(spark):
    # The original (9) has no shingle of its own; 5 is too long to be similar to the others.
    rows = [(1, 6, 2, [11, 12, 13]), (2, 6, 2, [11, 12, 14]), (9, 6, 0, [11, 12, 13, 14]), (5, 60, 1, [14])]
    adapted = spark.createDataFrame(rows, "doc_id long, n int, own int, prefix array<long>")
    met = {r.a: r.b for r in _central_partners(adapted, JoinOptions()).collect()}
    assert met == {1: 9, 2: 9}
