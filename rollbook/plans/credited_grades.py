"""Scores credited to the class a student was in when the item was due.

The grade fact names a student's class of today. A student who changed section, or whose
class changed teacher, did earlier work elsewhere; the extract runs of the term tell where.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.config import ENROLLMENT_KEYS
from rollbook.functions.calendar import utc_date
from rollbook.functions.columns import col, nan_to_null
from rollbook.plans.changes import gradebook_runs
from rollbook.plans.long import item_headers
from rollbook.plans.staging import stage_gradebook

_STUDENT_IN_COURSE = ("source_id", "student_id", "course_id")


def _classes_by_run(records: DataFrame, runs: DataFrame) -> DataFrame:
    """For each student in a course, ``seen``: the runs that have them, oldest first, each
    with its date and the section and teacher of every record, NULL last.

    It holds an entry per run of the term, so its length doesn't grow with the tables.
    """
    place = F.struct(
        F.col("section_id").isNull().alias("no_section"), F.col("section_id"),
        F.col("teacher").isNull().alias("no_teacher"), F.col("teacher"),
    )
    started = utc_date(F.col("started_at"))
    per_run = records.groupBy(*_STUDENT_IN_COURSE, "run_id").agg(F.sort_array(F.collect_set(place)).alias("places"))
    dated = per_run.join(runs.select("source_id", "run_id", started.alias("run_date")), ["source_id", "run_id"])
    return dated.groupBy(*_STUDENT_IN_COURSE).agg(
        F.sort_array(F.collect_list(F.struct("run_id", "run_date", "places"))).alias("seen")
    )


def grades_at_due_date(pages: DataFrame, gradebook_schema: StructType, test_prefix: str = "test") -> DataFrame:
    """Every score of each source's newest complete run, with the section and teacher that
    the student had in the course when the item was due.

    They come from the latest run up to the due date that has the student in the course,
    else from the earliest that has; for an undated item from the newest. Of several
    sections in that run, the score's own goes first, then the least. An enrollment's
    score for an item is the greatest over its records. Runs that lack a page are passed over.
    """
    runs, records = gradebook_runs(pages, gradebook_schema)
    headers = item_headers(stage_gradebook(records.drop("source_id", "run_id")), test_prefix)
    newest = runs.groupBy("source_id").agg(F.max("run_id").alias("run_id"))
    cells = F.array(*[
        F.struct(
            F.lit(h.name).alias("assignment_name"), F.lit(h.due_date).cast("date").alias("due_date"), F.col(f"s{i}").alias("score")
        )
        for i, h in enumerate(headers)
    ])
    scores = (
        records.join(newest, ["source_id", "run_id"], "left_semi")
        .groupBy("source_id", *ENROLLMENT_KEYS)
        .agg(*[F.max(nan_to_null(col(h.name))).alias(f"s{i}") for i, h in enumerate(headers)])
    )
    s, c = scores.alias("s"), _classes_by_run(records, runs).alias("c")
    same = F.expr(" and ".join(f"s.{k} <=> c.{k}" for k in _STUDENT_IN_COURSE))
    scored = s.join(c, same).select(
        *[F.col(f"s.{k}").alias(k) for k in ("source_id", *ENROLLMENT_KEYS)],
        "seen", F.inline(F.filter(cells, lambda x: x["score"].isNotNull())),
    )
    by_then = F.filter("seen", lambda r: F.col("due_date").isNull() | (r["run_date"] <= F.col("due_date")))
    run = F.coalesce(F.try_element_at(by_then, F.lit(-1)), F.get("seen", F.lit(0)))
    own = F.filter("run.places", lambda p: p["section_id"].eqNullSafe(F.col("section_id")))
    place = F.coalesce(F.get(own, F.lit(0)), F.get("run.places", F.lit(0)))
    return (
        scored.withColumn("run", run)
        .withColumn("place", place)
        .select(
            "source_id", *ENROLLMENT_KEYS, "assignment_name", "due_date", "score", F.col("run.run_id").alias("run_id"),
            F.col("place.section_id").alias("due_section_id"), F.col("place.teacher").alias("due_teacher"),
        )
    )
