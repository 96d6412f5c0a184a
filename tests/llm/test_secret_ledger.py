"""Secret spans against plain regular expressions, and the ledger's increments.

All credentials here are made up for the test.
"""

import hashlib
import random
import re

from rollbook.llm.secret_ledger import SECRET_RULES, scan_new_blobs, secret_report
from rollbook.llm.spans import Rule
from rollbook.session import new_output_dir

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def plain(text):
    text = text or ""
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 32]
    return ",".join(f"{k}:{s}:{e}" for s, _, e, k in sorted(found))


def made_up_texts():
    rng = random.Random(11)
    parts = ["token", "Secret: token:abcdefgh12", 'api_key="', "PASSWORD = ", "abcdef12" * 4, "AKIA" + "Z9" * 6, "AKIA", "é", "日本", " ",
             "\n", "= ", ": ", "x.y-z/1234567", "0" * 31, "'", "f", "passwd:hunter2", "passwd:hunter2222", "AKIAAKIA" + "0" * 8, "😀"]
    return ["".join(rng.choice(parts) for _ in range(rng.randrange(30))) for _ in range(300)] + [None, "", "token=" + "a" * 50_000]


def test_spans_equal_plain_expressions(spark):
    texts = made_up_texts() + made_up_texts()[:20]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, blob string")
    got = {r.doc_id: r for r in secret_report(df, new_output_dir(spark, "test-ledger")).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = plain(text)
        assert got[i].spans == want
        assert got[i].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert (got[i].n_assign, got[i].n_access, got[i].n_hex) == tuple(want.count(k) for k in ("assign", "access", "hex"))


def test_only_new_contents_and_rules_are_scanned(spark):
    ledger = new_output_dir(spark, "test-ledger")
    rows = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scanned = lambda: sorted((r.blob[:6], tuple(r.rules)) for r in spark.read.parquet(f"{ledger}/scanned").collect())
    some = {k: SECRET_RULES[k] for k in ("assign-1", "hex-1")}
    scan_new_blobs(rows("one", "two", "one"), ledger, some)
    assert [r for _, r in scanned()] == [("assign-1", "hex-1")] * 2
    scan_new_blobs(rows("two", "three"), ledger, some)
    assert len(scanned()) == 3
    text = "-----BEGIN RSA PRIVATE KEY----- token=abcdefgh"
    scan_new_blobs(rows("two", text), ledger, some)
    got = secret_report(rows("two", text, text), ledger).collect()
    assert sorted(r.spans for r in got) == ["", *["pem:0:31,assign:32:46"] * 2]
    assert sum(r == ("access-1", "pem-1", "jwt-1") for _, r in scanned()) == 2


def test_findings_of_a_corrected_rule_are_not_reported(spark):
    ledger = new_output_dir(spark, "test-ledger")
    docs = spark.createDataFrame([(1, "id " + "0" * 32), (2, "id " + "0a" * 16)], "doc_id long, text string")
    spans = lambda rules: {r.doc_id: r.spans for r in secret_report(docs, ledger, rules).collect()}
    first = {"hex-1": SECRET_RULES["hex-1"]}
    assert spans(first) == {1: "hex:3:35", 2: "hex:3:35"}
    corrected = {"hex-2": Rule("hex", r"[0-9a-f]{32,}", lambda m: m.rlike("[a-f]"))}
    assert spans(corrected) == {1: "", 2: "hex:3:35"}
    assert spans(first) == {1: "hex:3:35", 2: "hex:3:35"}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert secret_report(empty, new_output_dir(spark, "test-ledger")).collect() == []
