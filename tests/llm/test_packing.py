"""Packing: an exact round trip, full windows and similar neighbours."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from rollbook.llm.packing import PackOptions, pack_shard, packed_pieces
from rollbook.llm.similar_shards import Sketch, common_terms, fit_shards

FOLDER = os.environ.get("TOKENIZER_DIR", "")
RANKS = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
pytestmark = pytest.mark.skipif(not os.path.exists(RANKS), reason="no vocabulary in TOKENIZER_DIR")


def made_up_texts():
    rng = random.Random(3)
    word = lambda: rng.choice(["été", "the", "and", "zwölf", "x1", "--", "don't", "\n", "  ", "日本"]) + rng.choice("abc ")
    texts = [" ".join(word() for _ in range(rng.choice([1, 20, 200, 900]))) for _ in range(60)]
    return texts + [" ".join(word() for _ in range(9000)), None, "", "", "<|endoftext|>", "same", "same"]


@pytest.mark.parametrize("index_tokens", [PackOptions.index_tokens, 9_000])
def test_round_trip_and_little_padding(spark, index_tokens):
    texts = made_up_texts()
    rows = [(None if i == 3 else i, t, i, "s") for i, t in enumerate(texts)] + [(7, texts[7], 0, "s")]
    df = spark.createDataFrame(rows, "doc_id long, text string, start int, shard string")
    options = PackOptions(length=256, shard_bytes=40_000, index_tokens=index_tokens)
    got = packed_pieces(df, RANKS, options).collect()
    tokenizer = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    want = defaultdict(list)
    for doc_id, text, *_ in rows:
        want[doc_id].append([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
    found, sequences = defaultdict(dict), defaultdict(dict)
    for p in got:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        if p.doc_id != 7:
            found[p.doc_id][p.start] = ids
            assert p.doc_tokens == len(want[p.doc_id][0])
        sequences[p.sequence_id][p.offset] = p.length
    for doc_id, parts in found.items():
        assert [i for start in sorted(parts) for i in parts[start]] == want[doc_id][0]
    assert sum(p.length for p in got if p.doc_id == 7) == 2 * len(want[7][0])
    short = 0
    for parts in sequences.values():
        reached = 0
        for offset in sorted(parts):
            assert offset == reached
            reached += parts[offset]
        assert reached <= 256
        short += reached < 256
    # The last one of each index; two indexes in a row hold more than one has room for.
    assert short <= len({s >> 32 for s in sequences}) + 2 * sum(p.length for p in got) // index_tokens


def test_neighbours_share_words():
    rng = np.random.default_rng(1)
    ids = [np.append(rng.integers(100 * (i % 4), 100 * (i % 4) + 100, 60), 1).astype(np.int32) for i in range(64)]
    windows = defaultdict(set)
    for doc, _, length, sequence, _ in pack_shard(ids, PackOptions(length=244)):
        if length > 20:
            windows[sequence].add(doc % 4)
    assert sum(len(topics) == 1 for topics in windows.values()) >= 0.8 * len(windows)


def test_ids_of_one_document_do_not_displace_shared_ones():
    rng = np.random.default_rng(2)
    own = iter(range(1000, 100_000))
    topic = lambda i: rng.integers(100 * (i % 4), 100 * (i % 4) + 100, 60)
    ids = [np.array([*topic(i), *(next(own) for _ in range(40)), 1], np.int32) for i in range(64)]
    windows = defaultdict(set)
    for doc, _, length, sequence, _ in pack_shard(ids, PackOptions(length=404)):
        if length > 20:
            windows[sequence].add(doc % 4)
    assert sum(len(topics) == 1 for topics in windows.values()) >= 0.8 * len(windows)


def test_similar_documents_share_a_shard(spark):
    rng = random.Random(4)
    words = [[f"{a}{b}{topic}" for a in "bdfgk" for b in "aeiou"] for topic in ("lor", "min", "tas", "wup")]
    rows = [(i, " ".join(rng.choices(words[i % 4], k=100))) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    size = sum(len(text) + 1 for _, text in rows)
    topics = defaultdict(set)
    for p in packed_pieces(df, RANKS, PackOptions(length=512, shard_bytes=size // 4)).collect():
        topics[p.sequence_id >> 32].add(p.doc_id % 4)
    assert len(topics) >= 4 and all(len(t) == 1 for t in topics.values())


def test_few_long_documents_tell_where_shards_end(spark):
    rng = random.Random(6)
    words = [[f"{a}{b}{topic}" for a in "bdfgk" for b in "aeiou"] for topic in ("lor", "min", "tas")]
    texts = [" ".join(rng.choices(words[i % 2], k=10)) for i in range(3000)]
    texts += [" ".join(rng.choices(words[2], k=7000)) for _ in range(4)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    options = PackOptions(length=512, shard_bytes=sum(map(len, texts)) // 4)
    shards = defaultdict(set)
    for p in packed_pieces(df, RANKS, options).collect():
        shards[p.doc_id >= 3000].add(p.sequence_id >> 32)
    assert not shards[True] & shards[False]


def test_many_copies_are_dealt_over_shards():
    rng = np.random.default_rng(5)
    ids = [np.arange(50)] * 600 + [rng.integers(50, 500, 50) for _ in range(200)]
    vectors = Sketch.of_counts(*common_terms(ids), len(ids)).vectors(ids)
    shards = fit_shards(vectors, np.ones(800), 100).of(vectors, np.arange(800))
    assert np.bincount(shards).max() <= 150


def test_empty_table(spark):
    assert packed_pieces(spark.createDataFrame([], "doc_id long, text string"), RANKS).collect() == []
