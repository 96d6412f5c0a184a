"""Personal data: direct identifiers, and the terms that give them away.

Patterns find e-mail and IP addresses, card and phone numbers. Deleting these does
not hide whom a text is about if other terms occur only around the same address. So
the corpus is asked how much a term tells about an identifier: the pointwise mutual
information of the two, as a share of the identifier's information content, is 1
when the term occurs with that identifier alone and 0 when it tells nothing. Terms
above a threshold are spans too, in the texts that hold the identifier.

Evidence counts by different texts, so that copies of one text are one piece of
evidence, and a signature that many texts share is as many as there are texts. Only DataFrame functions are used; counts are summed
before they are shuffled, and only words near identifiers of several texts are ever
paired with them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.secret_ledger import span_report
from rollbook.llm.spans import Rule, matches, spans_of
from rollbook.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "A-Za-z0-9._%+-"
_MARK = "\uFFFF"  # no character: marks words inside a span
_OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


@dataclass(frozen=True)
class DisclosureOptions:
    threshold: float = 0.8  # share of an identifier's information that a term may tell
    least_texts: int = 3  # different texts in which the two must meet


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _passes_luhn(match: Column) -> Column:
    """From the right, every second digit counts double, less 9 if above 9; the sum ends in 0."""
    digits = F.transform(F.split(F.reverse(_digits(match)), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    worth = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(worth, F.lit(0), lambda total, d: total + d) % 10 == 0


# Starts only where a run of characters starts, or right after the last match, so a
# long run without a match is read once.
PERSONAL_RULES = (
    Rule("email", rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", hint="@"),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda m: F.rlike(m, F.lit(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")),
        hint=".",
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda m: F.char_length(_digits(m)).between(12, 19) & _passes_luhn(m),
    ),
    Rule(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.char_length(_digits(m)).between(9, 15),
        hint="+",
    ),
)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _marked_words(text: Column, found: Column) -> Column:
    """The words of ``text``, with ``_MARK`` in those that a span of ``found`` touches."""
    begin = F.struct(F.lit(0).alias("reached"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, span: Column) -> Column:
        start = F.greatest(so_far["reached"], span["start"])  # spans may overlap
        end = F.greatest(so_far["reached"], span["end"])
        kept = F.substring(text, so_far["reached"] + 1, start - so_far["reached"])
        inside = F.regexp_replace(F.substring(text, start + 1, end - start), r"([\x20\x09-\x0D])", f"$1{_MARK}")
        parts = F.concat(so_far["parts"], F.array(kept, F.when(end > start, F.concat(F.lit(_MARK), inside)).otherwise("")))
        return F.struct(end.alias("reached"), parts.alias("parts"))

    def finish(so_far: Column) -> Column:
        return F.array_join(F.array_append(so_far["parts"], F.substring(text, so_far["reached"] + 1, F.char_length(text))), "")

    return _words(F.aggregate(found, begin, step, finish))


def _contents(documents: DataFrame) -> DataFrame:
    """``(doc_id, blob, text, found)`` with the spans of direct identifiers."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    return rows.select("doc_id", F.sha2("text", 256).alias("blob"), "text", spans_of(F.col("text"), PERSONAL_RULES).alias("found"))


def disclosing_terms(held: DataFrame, texts: DataFrame, options: DisclosureOptions = DisclosureOptions()) -> DataFrame:
    """``(identifier, term, disclosure)`` for terms at or above the threshold.

    ``held`` has a row of ``blob`` (the text's hash), ``text``, ``found`` (its spans) and
    ``identifier`` for each text and identifier in it, and ``texts`` every ``text`` of the corpus. Probabilities are shares of word
    occurrences: of the term's, those in texts with the identifier, against the share
    that these texts have of all words.
    """
    common = held.groupBy("identifier").agg(F.count("*").alias("texts")).filter(F.col("texts") >= options.least_texts)
    near = held.join(common, "identifier").select("identifier", "blob", _marked_words(F.col("text"), F.col("found")).alias("words"))
    reach = near.groupBy("identifier").agg(F.sum(F.size("words")).alias("reach"))
    met = (
        near.select("identifier", "blob", F.explode("words").alias("word"))
        .withColumn("term", F.replace("word", F.lit(_MARK), F.lit("")))
        .groupBy("identifier", "term", "blob")
        .agg(F.count("*").alias("times"), F.bool_or(~F.contains("word", F.lit(_MARK))).alias("outside"))
        .groupBy("identifier", "term")
        .agg(F.sum("times").alias("together"), F.count_if("outside").alias("texts"))
        .filter(F.col("texts") >= options.least_texts)
        .drop("texts")
    )
    frequency = texts.select(F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("times"))
    total = texts.agg(F.sum(F.size(_words(F.col("text")))).alias("total"))
    share = F.col("reach") / F.col("total")
    told = F.log(F.col("together") / F.col("times") / share) / -F.log(share)
    return (
        met.join(frequency, "term")
        .join(reach, "identifier")
        .join(F.broadcast(total))  # one row
        .filter("reach < total")
        .select("identifier", "term", told.alias("disclosure"))
        .filter(F.col("disclosure") >= options.threshold)
    )


def _term_spans(text: Column, terms: Column) -> Column:
    """Where ``terms`` stand in ``text`` as whole words."""
    quoted = F.transform(terms, lambda t: F.concat(F.lit(r"\Q"), F.replace(t, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E")))
    blank = r"\x20\x09-\x0D"
    pattern = F.concat(F.lit(f"(?<![^{blank}])(?:"), F.array_join(quoted, "|"), F.lit(f")(?![^{blank}])"))
    return matches(text, pattern, "term", len(KINDS))


def personal_data(documents: DataFrame, options: DisclosureOptions = DisclosureOptions()) -> DataFrame:
    """``doc_id``, ``blob`` (the text's hash) and ``found``, its spans, for every row.

    Spans are of the kinds ``email``, ``ip``, ``card``, ``phone`` and ``term``. A NULL
    text is empty. Rows may repeat and lack a ``doc_id``; other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    contents = _contents(documents)
    rows = contents.select("doc_id", "blob", "found").checkpoint()
    identifiers = F.array_distinct(F.transform("found", lambda s: s["match"]))
    held = contents.filter("size(found) > 0").select("blob", "text", "found", F.explode(identifiers).alias("identifier"))
    terms = disclosing_terms(held, contents.select("text"), options)

    def apart(term: Column) -> Column:
        return ~F.exists("found", lambda s: (s["start"] < term["end"]) & (term["start"] < s["end"]))

    more = (
        held.dropDuplicates(["blob", "identifier"])
        .join(terms, "identifier")
        .groupBy("blob")
        .agg(F.first("text").alias("text"), F.first("found").alias("found"), F.sort_array(F.collect_set("term")).alias("terms"))
        .select("blob", F.filter(_term_spans(F.col("text"), F.col("terms")), apart).alias("more"))
    )
    found = F.when(F.col("more").isNull(), F.col("found")).otherwise(F.array_sort(F.concat("found", "more")))
    return rows.join(more, "blob", "left").select("doc_id", "blob", found.alias("found"))


def _replacement(span: Column) -> Column:
    """The kind for an identifier; for a term what it is in general, or nothing."""
    term = (
        F.when(F.rlike(span["match"], F.lit("[0-9]")), "<number>")
        .when(F.rlike(span["match"], F.lit(r"^\p{Lu}")), "<name>")
        .otherwise("")
    )
    return F.when(span["kind"] == "term", term).otherwise(F.concat(F.lit("<"), span["kind"], F.lit(">")))


def sanitised(text: Column, found: Column) -> Column:
    """``text`` with its spans generalised or removed; of spans that overlap, the first counts."""
    begin = F.struct(F.lit(0).alias("reached"), F.array().cast("array<string>").alias("parts"))

    def step(so_far: Column, span: Column) -> Column:
        start = so_far["reached"]
        kept = F.substring(text, start + 1, span["start"] - start)
        parts = F.array_append(F.array_append(so_far["parts"], kept), _replacement(span))
        ahead = F.struct(span["end"].alias("reached"), parts.alias("parts"))
        return F.when(span["start"] >= start, ahead).otherwise(so_far)

    def finish(so_far: Column) -> Column:
        rest = F.substring(text, so_far["reached"] + 1, F.char_length(text))
        return F.array_join(F.array_append(so_far["parts"], rest), "")

    return F.when(F.size(found) > 0, F.aggregate(found, begin, step, finish)).otherwise(text)


def sanitised_documents(documents: DataFrame, options: DisclosureOptions = DisclosureOptions()) -> DataFrame:
    """``documents`` with personal data in ``text`` generalised or removed."""
    found = personal_data(documents, options).filter("size(found) > 0").dropDuplicates(["blob"]).select("blob", "found")
    rows = documents.select(F.struct("*").alias("row"), F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256).alias("blob"))
    clean = F.when(F.col("found").isNull(), F.col("row.text")).otherwise(sanitised(F.col("row.text"), F.col("found")))
    return rows.join(found, "blob", "left").select(F.col("row").withField("text", clean).alias("row")).select("row.*")


def personal_data_report(documents: DataFrame, options: DisclosureOptions = DisclosureOptions()) -> DataFrame:
    """Counts and digests of ``personal_data``: ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` over the spans of these kinds, and all ``spans`` as text."""
    return span_report(personal_data(documents, options), KINDS)
