"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

from rollbook.llm.spelling_variants import VariantOptions, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def compare_all(texts, options):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = [w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    uses = {w: n for w, n in Counter(w for w in runs if len(w) >= options.fewest_letters).items() if n >= options.fewest_uses}
    out, form_of = {}, {}
    for w, n in uses.items():
        near = [v for v in uses if one_edit(w, v)]
        best = min(near, key=lambda v: (-uses[v], v), default=None)
        form_of[w] = best if best and uses[best] >= options.dominance * n else None
        out[w] = [n, len(near), uses.get(form_of[w])]
    for w in uses:
        root = w
        while form_of[root]:
            root = form_of[root]
        out[w] = (form_of[w], root, *out[w])
    return out


def misspelled(rng, word):
    at = rng.randrange(len(word))
    return word[:at] + rng.choice(["", "x", "é", word[at] * 2, "X"]) + word[at + rng.randrange(2) :]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(6)
    stems = ["".join(rng.choice("aeioustrnlé") for _ in range(rng.randrange(6, 11))) for _ in range(25)]
    words = []
    for stem in stems:  # made-up misspellings of made-up words, some of them misspelled again
        once = misspelled(rng, stem)
        words += [stem] * rng.randrange(200) + [once] * rng.randrange(12) + [misspelled(rng, once)] * rng.randrange(3)
        words += [misspelled(rng, stem) for _ in range(12)]
    rng.shuffle(words)
    texts = [rng.choice([" ", ", ", "7", "\n"]).join(words[i : i + 50]) for i in range(0, len(words), 50)]
    texts += [None, "", "short", texts[0], texts[0]]
    for options in (VariantOptions(), VariantOptions(3, 1, 2)):
        df = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
        got = {r.word: tuple(r)[1:] for r in spelling_variants(df, options).collect()}
        want = compare_all(texts, options)
        assert got == want
    assert any(root != form for form, root, *_ in want.values() if form)


def test_every_edit_is_found(spark):
    word = "straßen"
    edits = {word[:i] + c + word[j:] for i in range(8) for j in (i, i + 1) for c in ("", "a", "ÿ", "t") if j <= 7} - {word}
    near = near_words(spark.createDataFrame([(w,) for w in edits | {word}], "word string"))
    assert {r.near for r in near.filter(f"word = '{word}'").collect()} == {w for w in edits if one_edit(w, word)}


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
