"""Early warning and forecasting models trained with Spark ML.

Features are aggregated per enrollment from the wide sheets in one map-side
combined pass, as the snapshot is. Enrollments are split into training and
held-out sets by a hash of their key, so the split is the same on every run
and on any partitioning, and every enrollment is scored.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.config import ENROLLMENT_KEYS, Term
from rollbook.functions.sql_text import count_where, ident, sum_of
from rollbook.plans.long import item_headers, school_days

HELD_OUT_BUCKETS = 5  # one bucket in five is held out


def split_column(keys=ENROLLMENT_KEYS):
    bucket = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(HELD_OUT_BUCKETS))
    return F.when(bucket == 0, "held_out").otherwise("train")


def progress_features(stg_gradebook: DataFrame, stg_attendance: DataFrame, cutoff: date) -> DataFrame:
    """Per enrollment, using only items due and days up to ``cutoff``: mean
    score, share of due items scored, and attendance rate."""
    due = [h for h in item_headers(stg_gradebook) if h.due_date is not None and h.due_date <= cutoff]
    grades = stg_gradebook.select(
        *ENROLLMENT_KEYS,
        sum_of(ident(h.name) for h in due).alias("s"),
        count_where(f"{ident(h.name)} IS NOT NULL" for h in due).alias("n"),
        F.lit(len(due)).alias("cells"),
    ).groupBy(*ENROLLMENT_KEYS).agg(F.sum("s").alias("s"), F.sum("n").alias("n"), F.sum("cells").alias("cells"))
    days = [name for name, day in school_days(stg_attendance).items() if day <= cutoff]
    attendance = stg_attendance.select(
        *ENROLLMENT_KEYS,
        count_where(f"{ident(d)} IS NOT NULL" for d in days).alias("marked"),
        count_where(f"{ident(d)} = 'Absent'" for d in days).alias("absent"),
    ).groupBy(*ENROLLMENT_KEYS).agg(F.sum("marked").alias("marked"), F.sum("absent").alias("absent"))
    joined = grades.join(attendance, list(ENROLLMENT_KEYS), "left")
    return joined.select(
        *ENROLLMENT_KEYS,
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("mean_score"),
        F.when(F.col("cells") > 0, F.col("n") / F.col("cells")).alias("completion"),
        F.when(F.col("marked") > 0, 1.0 - F.col("absent") / F.col("marked")).alias("attendance"),
    )


def _pipeline(features: list[str], estimator) -> Pipeline:
    filled = [f"{c}_filled" for c in features]
    return Pipeline(stages=[
        Imputer(inputCols=features, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        estimator,
    ])


def early_warning(stg_gradebook: DataFrame, stg_attendance: DataFrame, snapshot: DataFrame, term: Term = Term()) -> DataFrame:
    """Probability that an enrollment ends the term Failing (the trend that
    makes its overall risk Critical), from week-3 progress only.

    Returns every enrollment with its label, split, probability and prediction.
    """
    week3 = term.checkpoints[0].cutoff
    features = progress_features(stg_gradebook, stg_attendance, week3)
    outcome = snapshot.groupBy(*ENROLLMENT_KEYS).agg(
        F.max((F.col("trend_status") == "Failing").cast("double")).alias("label")
    )
    data = features.join(outcome, list(ENROLLMENT_KEYS)).withColumn("split", split_column())
    names = ["mean_score", "completion", "attendance"]
    model = _pipeline(names, LogisticRegression(labelCol="label", maxIter=50)).fit(data.filter(F.col("split") == "train"))
    scored = model.transform(data)
    return scored.select(
        *ENROLLMENT_KEYS, *names, "label", "split",
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction"),
    )


def week9_forecast(stg_gradebook: DataFrame, stg_attendance: DataFrame, term: Term = Term()) -> DataFrame:
    """Forecast of each enrollment's week-9 checkpoint grade from scores and
    attendance up to week 6. Enrollments without a week-9 grade are scored but
    not trained on."""
    week3, week6, week9 = (cp.cutoff for cp in term.checkpoints)
    early = progress_features(stg_gradebook, stg_attendance, week3).select(
        *ENROLLMENT_KEYS, F.col("mean_score").alias("week_3_mean")
    )
    mid = progress_features(stg_gradebook, stg_attendance, week6)
    target = progress_features(stg_gradebook, stg_attendance, week9).select(
        *ENROLLMENT_KEYS, F.col("mean_score").alias("week_9_mean")
    )
    data = (
        mid.join(early, list(ENROLLMENT_KEYS), "left")
        .join(target, list(ENROLLMENT_KEYS), "left")
        .withColumn("split", split_column())
    )
    names = ["week_3_mean", "mean_score", "completion", "attendance"]
    train = data.filter((F.col("split") == "train") & F.col("week_9_mean").isNotNull())
    model = _pipeline(names, LinearRegression(labelCol="week_9_mean", regParam=0.01)).fit(train)
    scored = model.transform(data)
    return scored.select(
        *ENROLLMENT_KEYS,
        F.col("week_3_mean"), F.col("mean_score").alias("week_6_mean"), "completion", "attendance",
        "split", F.col("week_9_mean").alias("actual_week_9"), F.col("prediction").alias("forecast_week_9"),
    )
