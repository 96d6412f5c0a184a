"""Token counts against the tokenizer on whole texts, and what the cache saves."""

import os
import random

import pytest
from tokenizers import Tokenizer

from rollbook.llm.token_counts import Vocabulary, token_counts
from rollbook.session import new_output_dir


def made_up_texts():
    rng = random.Random(4)
    parts = ["Hello", "it's", "don't", "Ünïcode", "é", "́", "日本語", "<|endoftext|>", "<|EndOfText|>", "x<|startoftext|>y", "12345", "a1b2", "...!?", "🙂", "İ", "\x1c", "\x85", "　", " ", "'LL"]
    gaps = [" ", " ", "  ", "\n", "\t", "\r\n", "", "\x0b"]
    texts = ["".join(rng.choice(parts) + rng.choice(gaps) for _ in range(rng.randrange(40))) for _ in range(150)]
    return [*texts, None, "", " ", "\n\n", "a", " a", "word " * 3000, "z" * 5000, texts[0], texts[0]]


def vocabulary(name, words_only):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return Vocabulary.read(path, words_only), Tokenizer.from_file(path)


@pytest.mark.parametrize(("name", "words_only"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_counts_equal_the_tokenizer(spark, name, words_only):
    vocab, tokenizer = vocabulary(name, words_only)
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, content string")
    got = {r.doc_id: tuple(r)[1:] for r in token_counts(df, vocab, new_output_dir(spark, "counts"), limit=100).collect()}
    for i, text in enumerate(texts):
        n = len(tokenizer.encode(text or "", add_special_tokens=False))
        assert got[i] == (len((text or "").encode()), n, n > 100), text
    assert len(got) == len(texts)


def test_only_unseen_contents_are_counted(spark):
    vocab, _ = vocabulary("word_bpe_49k.json", True)
    cache = new_output_dir(spark, "counts")

    def stored():
        return spark.read.parquet(f"{cache}/{vocab.version}").count()

    rows = lambda *texts: spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert token_counts(rows("one two", "one  two\n", "three"), vocab, cache).count() == 3
    assert stored() == 2
    assert token_counts(rows("one two", "four", "four"), vocab, cache).count() == 3
    assert stored() == 3
    other = Vocabulary(vocab.data, words_only=False)
    assert {r.n_tokens for r in token_counts(rows("one two"), other, cache).collect()} == {2}
    assert stored() == 3


def test_empty_table(spark):
    vocab, _ = vocabulary("word_bpe_49k.json", True)
    df = spark.createDataFrame([], "doc_id long, text string")
    assert token_counts(df, vocab, new_output_dir(spark, "counts")).collect() == []
