"""Repetition measures against plain Python on whole texts."""

import random
import re

from rollbook.llm.repetition import repetition_report

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup, len(covered), failed


def made_up_texts():
    rng = random.Random(8)
    word = lambda k: rng.choice(["é", "A", "a", "日本", "x#", "||", "w"]) + str(rng.randrange(k))
    texts = [" ".join(word(rng.choice([1, 5, 5000])) + rng.choice(["", "", "\n", "\t"]) for _ in range(rng.randrange(300))) for _ in range(80)]
    return texts + [None, "", "\n\n \n", "a a a a", "one", "x\ny\nx\n x\nx", "\x85a\xa0b \x1c c", "u " * 49, "v\n" * 60]


def test_counts_equal_plain_python(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    got = {r.doc_id: tuple(r)[1:7] for r in repetition_report(df).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_verdicts(spark):
    fresh = [f"w{i}" for i in range(400)]
    line = " ".join(f"n{i}" for i in range(30))
    cases = {
        "clean": (" ".join(fresh), True),
        "short": (" ".join(fresh[:49]), False),
        "a tenth of it again": (" ".join(fresh + fresh[:30]), True),
        "a quarter of it again": (" ".join(fresh + fresh[:140]), False),
        "repeated lines": ("\n".join([" ".join(fresh[:200]), line, line, line]), False),
    }
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases.values())], "doc_id long, text string")
    kept = {r.doc_id: r.kept for r in repetition_report(df).collect()}
    assert [kept[i] for i in range(len(cases))] == [k for _, k in cases.values()]


def test_empty_table(spark):
    assert repetition_report(spark.createDataFrame([], "doc_id long, text string")).collect() == []
