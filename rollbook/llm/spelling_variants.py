"""Spelling variants of the words of a corpus, found by exact letter signatures.

A word's letters, each with its count, are a binary vector: one place for the first
``e``, one for the second, and so on. One edit changes at most two places. The places
are dealt to four parts, so two words one edit apart agree in at least two whole parts,
and every choice of two parts gives a signature. Words meet by equal signatures and
are then compared.

A signature also holds the half of the word that one edit leaves as it is. Many words
can have the same letters in another order; without the half they would all meet.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.exact_dedup import folded
from rollbook.session import ensure_checkpoint_dir

# Common letters of European texts, most frequent first: dealt in turn, the parts are of like weight.
LETTERS = "etaonisrhldcumfpgwybvkxjqz"
PARTS = 4


@dataclass(frozen=True)
class VariantOptions:
    fewest_letters: int = 7
    fewest_uses: int = 2
    dominance: int = 10  # a form is used at least so many times as often as its variant


def word_uses(documents: DataFrame, options: VariantOptions = VariantOptions()) -> DataFrame:
    """``(word, n)`` for each run of letters A-Z, a-z and U+00C0 to U+00FF, A-Z lower-cased."""
    runs = F.regexp_extract_all(folded(F.col("text")), F.lit(rf"[a-zÀ-ÿ]{{{options.fewest_letters},}}"), F.lit(0))
    return (
        documents.select(F.explode(runs).alias("word"))
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= options.fewest_uses)
    )


def near_words(words: DataFrame) -> DataFrame:
    """``(word, near)``, both ways, for all pairs of different ``word`` one inserted,
    deleted or replaced code point apart."""
    place = f"locate(c, '{LETTERS}') % {PARTS}"  # other letters are at 0
    parts = [f"array_join(filter(letters, c -> {place} = {p}), '')" for p in range(PARTS)]
    # Of two words one edit apart, the first or the last half of the shorter one is in both.
    halves = [
        f"{side}(word, cast((char_length(word) - {longer}) div 2 as int))" for side in ("left", "right") for longer in (0, 1)
    ]
    signatures = [
        f"xxhash64({i}, parts[{a}], parts[{b}], {k // 2}, halves[{k}])"
        for i, (a, b) in enumerate(combinations(range(PARTS), 2))
        for k in range(len(halves))
    ]
    signed = (
        words.select("word", F.expr("array_sort(split(word, ''))").alias("letters"))
        .select("word", F.expr(f"array({', '.join(parts)})").alias("parts"), F.expr(f"array({', '.join(halves)})").alias("halves"))
        .select("word", F.explode(F.expr(f"array_distinct(array({', '.join(signatures)}))")).alias("signature"))
    )
    a, b = signed.alias("a"), signed.alias("b")
    met = F.expr("a.signature = b.signature and a.word < b.word and levenshtein(a.word, b.word, 1) = 1")
    pairs = a.join(b, met).select(F.col("a.word").alias("word"), F.col("b.word").alias("near")).distinct()
    both = F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))
    return pairs.select(F.inline(both))


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the end of each word's chain of forms. A form is used more often
    than its variant, so chains end; each round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        if longer.filter("next is not null").isEmpty():
            return roots
        roots = longer.drop("next")


def spelling_variants(documents: DataFrame, options: VariantOptions = VariantOptions()) -> DataFrame:
    """Per word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    Words are the runs of at least ``fewest_letters`` letters with ``fewest_uses`` in
    all texts together, ``n`` times; ``n_near`` others are one edit away. The ``form``
    is the near word used most (of equals, the first in code point order) if it is used
    ``dominance`` times as often, ``form_n`` times, else NULL. ``root`` follows the
    forms to the last; it is the word itself if there is none. NULL and empty texts have
    no words, repeated rows count each, and columns other than ``text`` are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    uses = word_uses(documents, options).checkpoint()
    near = near_words(uses).join(uses.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    )
    ruled = (-F.col("best.rank")) >= options.dominance * F.col("n")
    words = uses.join(best, "word", "left").select(
        "word",
        F.when(ruled, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(ruled, -F.col("best.rank")).alias("form_n"),
    ).checkpoint()
    roots = _roots(words.filter("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
