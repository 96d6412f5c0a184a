"""Secret scans over every version of every text, with an incremental ledger.

Each text is addressed by the hash of its content. A ledger records which rules, by
name and version, have seen which contents and what they found. A scan reads only
contents and rules that the ledger does not have together, adds them, and joins the
ledger's findings back to every row that holds the content. So a text that occurs in
many places or many runs is searched once for each version of each rule.

Only DataFrame functions are used. The ledger is a folder with two Parquet tables,
``findings`` and ``scanned``; the second is written last, so a scan that broke off is
done again and its findings count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.spans import SPANS, Rule, count_of, spans_of, written

_ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_KINDS = ("assign", "access", "hex")
# Versions name a rule's meaning: a changed pattern needs a new one.
SECRET_RULES: dict[str, Rule] = {
    "assign-1": Rule("assign", _ASSIGN, lambda m: F.length(F.regexp_extract(m, _ASSIGN, 2)) >= 8),
    "access-1": Rule("access", r"AKIA[A-Z0-9]{12,}", hint="AKIA"),
    "hex-1": Rule("hex", r"[0-9a-f]{32,}"),
    "pem-1": Rule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----", hint="PRIVATE KEY"),
    "jwt-1": Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hint="eyJ"),
}


def _read(like: DataFrame, path: str, schema: str) -> DataFrame:
    try:
        return like.sparkSession.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return like.sparkSession.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def content_address(documents: DataFrame) -> DataFrame:
    """``(doc_id, blob, text)``; a NULL text is empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.sha2(text, 256).alias("blob"), text.alias("text"))


def scan_new_blobs(documents: DataFrame, ledger: str, rules: dict[str, Rule] = SECRET_RULES) -> None:
    """Bring ``ledger`` up to date with the contents of ``documents`` and ``rules``."""
    blobs = content_address(documents)
    seen = _read(documents, f"{ledger}/scanned", "blob string, rules array<string>")
    seen = seen.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("seen"))
    every = F.array(*map(F.lit, rules))
    todo = F.array_except(every, F.coalesce("seen", F.array().cast("array<string>")))

    def unseen(rows: DataFrame) -> DataFrame:
        return rows.dropDuplicates(["blob"]).join(seen, "blob", "left").withColumn("todo", todo).filter("size(todo) > 0")

    def found_by(name: str, rule: Rule) -> Column:
        spans = F.when(F.array_contains("todo", name), spans_of(F.col("text"), [rule])).otherwise(F.array().cast(SPANS))
        return F.transform(spans, lambda s: F.struct(F.lit(name).alias("rule"), s["start"].alias("start"), s["end"].alias("end")))

    found = F.concat(*[found_by(name, rule) for name, rule in rules.items()])
    findings = unseen(blobs.select("blob", "text")).select("blob", F.explode(found).alias("s"))
    scanned = unseen(blobs.select("blob")).select("blob", F.col("todo").alias("rules"))
    findings.select("blob", "s.rule", "s.start", "s.end").write.mode("append").parquet(f"{ledger}/findings")
    scanned.write.mode("append").parquet(f"{ledger}/scanned")


def secret_findings(documents: DataFrame, ledger: str, rules: dict[str, Rule] = SECRET_RULES) -> DataFrame:
    """``doc_id``, ``found`` (an array of spans) for every row of ``documents``.

    ``ledger`` is a folder that all executors reach; it may not exist yet. Findings of
    a rule's earlier version stay on record but are reported only to scans that use it.
    Rows may repeat and lack a ``doc_id``; other columns are ignored. Texts are searched
    whole, however long.
    """
    scan_new_blobs(documents, ledger, rules)
    kinds = {name: (rank, rule.kind) for rank, (name, rule) in enumerate(rules.items(), 1)}
    place = F.create_map(*[F.lit(x) for name, (rank, _) in kinds.items() for x in (name, rank)])
    kind = F.create_map(*[F.lit(x) for name, (_, kind) in kinds.items() for x in (name, kind)])
    span = F.struct(
        F.col("start"), place[F.col("rule")].alias("rank"), F.col("end"), kind[F.col("rule")].alias("kind"),
        F.lit(None).cast("string").alias("match"),
    )
    findings = (
        _read(documents, f"{ledger}/findings", "blob string, rule string, start int, end int")
        .filter(F.col("rule").isin(list(rules)))
        .distinct()
        .groupBy("blob")
        .agg(F.array_sort(F.collect_list(span)).alias("found"))
    )
    rows = content_address(documents).select("doc_id", "blob")
    return rows.join(findings, "blob", "left").select(
        "doc_id", F.coalesce("found", F.array().cast(SPANS)).alias("found")
    )


def secret_report(documents: DataFrame, ledger: str, rules: dict[str, Rule] = SECRET_RULES) -> DataFrame:
    """Counts and digests of ``secret_findings``: ``n_assign``, ``n_access``, ``n_hex``,
    ``base_sha256`` over the spans of these three kinds, and all ``spans`` as text."""
    return span_report(secret_findings(documents, ledger, rules), BASE_KINDS)


def span_report(found: DataFrame, kinds: Sequence[str]) -> DataFrame:
    base = F.filter("found", lambda s: s["kind"].isin(list(kinds)))
    return found.select(
        "doc_id",
        *[count_of(F.col("found"), kind).alias(f"n_{kind}") for kind in kinds],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"),
    )
