"""What changed between two extract runs of one source: scores and class rosters.

Each source's complete runs are compared one after another; a run that lacks a page is
passed over, so a missing page never shows as a change. An enrollment's runs lie next to
each other in one window, so each record is shuffled once and nothing is joined to itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.config import ENROLLMENT_KEYS
from rollbook.functions.columns import col, nan_to_null
from rollbook.plans.long import item_headers
from rollbook.plans.staging import stage_gradebook
from rollbook.session import ensure_checkpoint_dir
from rollbook.sources.pages import complete_runs, records_of_runs


def with_previous_run(runs: DataFrame) -> DataFrame:
    """``runs`` (one row per source and run) with ``previous_run_id``, NULL for the first."""
    order = Window.partitionBy("source_id").orderBy("run_id")
    return runs.withColumn("previous_run_id", F.lag("run_id").over(order))


def _consecutive(records: DataFrame, runs: DataFrame, keys: Sequence[str], state: Sequence[Column]) -> DataFrame:
    """``state`` of each entity (``keys`` within a source) in a run, ``new``, and in the
    complete run before it, ``old``; entities that only one of the two has are left out."""
    entity = ["source_id", *keys]
    per_run = (
        records.repartition(*[col(c) for c in entity])
        .groupBy(*entity, "run_id")
        .agg(*state)
        .select(*entity, "run_id", F.struct(*[c for c in _names(state)]).alias("new"))
    )
    order = Window.partitionBy(*[col(c) for c in entity]).orderBy("run_id")
    paired = per_run.withColumn("old", F.lag("new").over(order)).withColumn("seen_in", F.lag("run_id").over(order))
    before = with_previous_run(runs.select("source_id", "run_id"))
    return paired.join(before, ["source_id", "run_id"]).filter(F.col("seen_in") == F.col("previous_run_id"))


def _names(columns: Sequence[Column]) -> list[str]:
    return [f"s{i}" for i in range(len(columns))]


def gradebook_runs(pages: DataFrame, gradebook_schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Complete gradebook runs, and their records."""
    ensure_checkpoint_dir(pages.sparkSession)
    pages = pages.filter(F.col("endpoint") == "gradebook")
    runs = complete_runs(pages, ["gradebook"]).checkpoint()
    return runs, records_of_runs(pages, "gradebook", gradebook_schema, runs)


def score_changes(pages: DataFrame, gradebook_schema: StructType, test_prefix: str = "test") -> DataFrame:
    """Every score that was added, changed or removed between two runs.

    An enrollment's score for an item is the greatest over its records of the run. Rows
    stay wide until they are compared; only cells that differ become rows.
    """
    runs, records = gradebook_runs(pages, gradebook_schema)
    headers = item_headers(stage_gradebook(records.drop("source_id", "run_id")), test_prefix)
    state = [F.max(nan_to_null(col(h.name))).alias(f"s{i}") for i, h in enumerate(headers)]
    cells = [
        F.struct(
            F.lit(h.name).alias("assignment_name"), F.lit(h.due_date).cast("date").alias("due_date"),
            F.col(f"old.s{i}").alias("old_score"), F.col(f"new.s{i}").alias("new_score"),
        )
        for i, h in enumerate(headers)
    ]
    pairs = _consecutive(records, runs, ENROLLMENT_KEYS, state)
    differ = F.filter(F.array(*cells), lambda c: ~c["old_score"].eqNullSafe(c["new_score"]))
    change = F.when(F.col("old_score").isNull(), "added").when(F.col("new_score").isNull(), "removed").otherwise("changed")
    run = ["source_id", "previous_run_id", "run_id", *ENROLLMENT_KEYS]
    return pairs.select(*run, F.inline(differ)).withColumn("change", change)


def roster_changes(pages: DataFrame, gradebook_schema: StructType) -> DataFrame:
    """Enrollments (student and course) whose sections or teachers changed between two runs.

    A missing teacher is a value of its own when sets are compared; the lists leave it out.
    """
    runs, records = gradebook_runs(pages, gradebook_schema)
    values = lambda name: F.array_sort(F.collect_set(F.struct(col(name).alias("value"))))
    pairs = _consecutive(
        records, runs, ["student_id", "course_id"], [values("section_id").alias("s0"), values("teacher").alias("s1")]
    )
    listed = lambda name: F.array_compact(F.col(f"{name}.value"))
    return pairs.select(
        "source_id", "previous_run_id", "run_id", "student_id", "course_id",
        (F.col("old.s0") != F.col("new.s0")).alias("section_changed"),
        (F.col("old.s1") != F.col("new.s1")).alias("teacher_changed"),
        listed("old.s0").alias("old_sections"), listed("new.s0").alias("new_sections"),
        listed("old.s1").alias("old_teachers"), listed("new.s1").alias("new_teachers"),
    ).filter("section_changed or teacher_changed")
