"""School rules as column expressions.

Every rule is a chain of conditions tried in order; the first true one wins.
A comparison with NULL is not true, so NULL inputs fall through to the last
branch: a student without attendance is in band Good.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.config import RISK_SEVERITY, TREND_LABELS, Thresholds


def trend_status(w3: Column, w6: Column, w9: Column, failing_grade: float = 60.0) -> Column:
    """Failing below the bar at week 9, else strictly rising or falling, else Fluctuating.

    Give it unrounded checkpoint means: 59.96 shows as 60.0 yet is Failing.
    """
    return (
        F.when(w9 < failing_grade, "Failing")
        .when((w3 < w6) & (w6 < w9), "Improving")
        .when((w3 > w6) & (w6 > w9), "Declining")
        .otherwise("Fluctuating")
    )


def status_label(trend: Column) -> Column:
    return F.when(trend.isin(*TREND_LABELS), trend).otherwise("Unknown")


def _below_bands(value: Column, bands, default: str) -> Column:
    out = None
    for bound, label in bands:
        out = F.when(value < bound, label) if out is None else out.when(value < bound, label)
    return F.lit(default) if out is None else out.otherwise(default)


def _at_least_bands(value: Column, bands, default: str) -> Column:
    out = None
    for bound, label in bands:
        out = F.when(value >= bound, label) if out is None else out.when(value >= bound, label)
    return F.lit(default) if out is None else out.otherwise(default)


def attendance_band(attendance_pct: Column, t: Thresholds = Thresholds()) -> Column:
    return _below_bands(attendance_pct, t.attendance_bands, t.attendance_default)


def grade_risk(current_grade: Column, t: Thresholds = Thresholds()) -> Column:
    return _below_bands(current_grade, t.grade_bands, t.grade_default)


def missing_work_risk(missing_pct: Column, t: Thresholds = Thresholds()) -> Column:
    return _at_least_bands(missing_pct, t.missing_bands, t.missing_default)


def overall_risk(
    trend: Column,
    current_grade: Column,
    attendance_pct: Column,
    missing_pct: Column,
    t: Thresholds = Thresholds(),
) -> Column:
    return (
        F.when(trend == "Failing", "Critical")
        .when(
            (current_grade < t.high_risk_grade) | (attendance_pct < t.high_risk_attendance),
            "High",
        )
        .when(
            (current_grade < t.medium_risk_grade)
            | (attendance_pct < t.medium_risk_attendance)
            | (missing_pct >= t.medium_risk_missing),
            "Medium",
        )
        .when(trend == "Declining", "Monitor")
        .otherwise("On Track")
    )


def risk_severity_rank(level: Column) -> Column:
    """0 for Critical up to 4 for On Track; unknown labels sort last."""
    out = None
    for rank, label in enumerate(RISK_SEVERITY):
        out = F.when(level == label, rank) if out is None else out.when(level == label, rank)
    return out.otherwise(len(RISK_SEVERITY))


def letter_band_conditions(grade: Column, t: Thresholds = Thresholds()) -> dict[str, Column]:
    a, b, c, d = t.letter_bounds
    return {
        "count_a": grade >= a,
        "count_b": (grade >= b) & (grade < a),
        "count_c": (grade >= c) & (grade < b),
        "count_d": (grade >= d) & (grade < c),
        "count_f": grade < d,
    }


def performance_level_for(score: Column) -> Column:
    """State-test band of a scale score; NULL outside 600-800 or for NULL."""
    return (
        F.when(score.between(600, 659), "Below Basic")
        .when(score.between(660, 719), "Basic")
        .when(score.between(720, 769), "Proficient")
        .when(score.between(770, 800), "Advanced")
    )
