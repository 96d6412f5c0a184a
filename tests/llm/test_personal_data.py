"""Personal data against plain regular expressions, and terms that give it away.

All addresses and numbers here are made up for the test.
"""

import hashlib
import random
import re

from rollbook.llm.personal_data import personal_data, personal_data_report, sanitised_documents


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d)
    return total % 10 == 0


def plain(text):
    text, found = text or "", []
    digits = lambda m: re.sub(r"[^0-9]", "", m[0])
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found.append((m.start(), 0, m.end(), "email"))
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(x) <= 255 for x in m[0].split(".")):
            found.append((m.start(), 1, m.end(), "ip"))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        if 12 <= len(digits(m)) <= 19 and luhn(digits(m)):
            found.append((m.start(), 2, m.end(), "card"))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(digits(m)) <= 15:
            found.append((m.start(), 3, m.end(), "phone"))
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))


def made_up_texts():
    rng = random.Random(2)
    parts = ["a.b", "@", "x-y.example", ".com", "_", "+", "1", "(555) ", "4111 1111 1111 1111", "4111-1111-1111-1112", "10.0.0.255",
             "256.1.1.1", "007.08.9.1", ".", " ", "é", "😀", "-", "+1 (017) 555-7713", "9807915762804490", "\n", "%"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(1, 25))) for _ in range(500)]
    return texts + [None, "", "1" * 40_000, "a" * 40_000, "1 " * 20_000]


def test_spans_equal_plain_expressions(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i % 500, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    got = personal_data_report(df).collect()
    wanted = sorted((i % 500, plain(t)) for i, t in enumerate(texts))
    base = lambda spans: ",".join(s for s in spans.split(",") if not s.startswith("term"))
    assert sorted((r.doc_id, base(r.spans)) for r in got) == wanted
    for r in got:
        assert r.base_sha256 == hashlib.sha256(base(r.spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [r.spans.count(k) for k in ("email", "ip", "card", "phone")]


def test_terms_that_give_an_address_away(spark):
    filler = lambda i: " ".join(f"w{(i * 7 + k) % 90}" for k in range(12))
    rows = [(i, f"{filler(i)} Zanzibar-desk {filler(i + 3)} ann@mail.example {filler(i + 5)}") for i in range(5)]
    rows += [(10 + i, filler(i)) for i in range(80)]
    # One text copied five times: its rare word is one piece of evidence, not five.
    rows += [(100 + i, f"unusual words here bob@mail.example {filler(1)}") for i in range(5)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    terms = {r.doc_id: [s["match"] for s in r.found if s["kind"] == "term"] for r in personal_data(df).collect()}
    assert all(terms[i] == ["Zanzibar-desk"] for i in range(5))
    assert not any(terms[i] for i in terms if i >= 10)
    clean = {r.doc_id: r.text for r in sanitised_documents(df).collect()}
    assert clean[0] == f"{filler(0)} <name> {filler(3)} <email> {filler(5)}"
    assert clean[10] == filler(0) and clean[100] == f"unusual words here <email> {filler(1)}"


def test_names_in_a_fixed_signature(spark):
    filler = lambda i: " ".join(f"w{(i * 7 + k) % 90}" for k in range(12))
    rows = [(i, f"{filler(i)} Regards, Jane Doe jane@mail.example") for i in range(5)]
    rows += [(10 + i, f"{filler(i)} Regards, all") for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    terms = {r.doc_id: [s["match"] for s in r.found if s["kind"] == "term"] for r in personal_data(df).collect()}
    assert all(terms[i] == (["Jane", "Doe"] if i < 10 else []) for i in terms)


def test_user_name_that_stands_alone(spark):
    filler = lambda i: " ".join(f"w{(i * 7 + k) % 90}" for k in range(12))
    rows = [(i, f"jdoe42 {filler(i)} jdoe42@mail.example or +1 (017) 555-7713") for i in range(5)]
    rows += [(10 + i, f"{filler(i)} or") for i in range(80)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    terms = {r.doc_id: [s["match"] for s in r.found if s["kind"] == "term"] for r in personal_data(df).collect()}
    assert all(terms[i] == (["jdoe42"] if i < 10 else []) for i in terms)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data_report(empty).collect() == sanitised_documents(empty).collect() == []
