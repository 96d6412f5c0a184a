"""Periodic runs against a search of every period."""

import hashlib
import random
from fractions import Fraction

import pytest

from rollbook.llm.periodic_runs import RunOptions, periodic_runs, run_report, text_runs


def every_period(words, options):
    """Runs by comparing all words one period apart, for each period in turn."""
    found = set()
    for period in range(1, len(words) // options.fewest_periods + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(options.fewest_words, options.fewest_periods * period):
                part = words[start : start + length]
                if not any(part[p:] == part[:-p] for p in range(1, period)):
                    found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    while len(words) < rng.randrange(60):
        if rng.random() < 0.5:
            words += [rng.choice("abc") for _ in range(rng.randrange(1, 6))]
        else:
            unit = [rng.choice("abcd") for _ in range(rng.randrange(1, 5))]
            words += (unit * 8)[: rng.randrange(1, len(unit) * 7)]
    return words


@pytest.mark.parametrize("options", [RunOptions(), RunOptions(2, 2), RunOptions(4, 3)])
def test_runs_equal_a_search_of_every_period(options):
    rng = random.Random(3)
    for _ in range(500):
        words = made_up_words(rng)
        assert text_runs([w.encode() for w in words], options) == every_period(words, options), words


def test_long_texts():
    assert text_runs([b"a"] * 60_000) == [(0, 60_000, 1)]
    unit = [b"%d" % i for i in range(7_000)]
    assert text_runs([b"x", *unit * 5, b"y"]) == [(1, 35_000, 7_000)]


def test_report(spark):
    rng = random.Random(5)
    texts = [rng.choice([" ", "\n", " \t"]).join(made_up_words(rng)) for _ in range(60)]
    texts += [None, "", " ", "é é é é é é", "A a A a A a A a", "a a a a a", texts[0], "la " * 9 + "ho ho ho ho ho ho ho ho ho"]
    df = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    got = {r.doc_id: tuple(r)[1:] for r in run_report(df).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = every_period(words, RunOptions())
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = " ".join(w for k, w in enumerate(words) if k not in dropped)
        lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        digests = tuple(hashlib.sha256(x.encode()).hexdigest() for x in (lines, kept))
        assert got[i] == (len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None, *digests)


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
