"""Term calendar, checkpoint dates, risk thresholds and model options.

The school rules live here once, as frozen values, so that the calendar, the
snapshot and the dashboard cannot disagree about a checkpoint date or a band.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Id columns of the two wide sheets and of the state-test file.
ENROLLMENT_KEYS = ("student_id", "course_id", "section_id")
SHEET_IDS = ("student_id", "student_name", "course_id", "section_id")
GRADEBOOK_IDS = SHEET_IDS + ("teacher",)
GRADEBOOK_NON_ITEMS = GRADEBOOK_IDS + ("current_grade",)
ISAT_COLUMNS = (
    "eduid",
    "student_name",
    "course_id",
    "section_id",
    "math_scale_score",
    "math_performance_level",
    "ela_scale_score",
    "ela_performance_level",
)


@dataclass(frozen=True)
class Checkpoint:
    name: str
    cutoff: date


@dataclass(frozen=True)
class Term:
    """The calendar the warehouse reports against."""

    first_day: date = date(2026, 1, 5)
    last_day: date = date(2026, 3, 28)
    # Grading checkpoints: label and the last due date that counts towards it.
    checkpoints: tuple[Checkpoint, ...] = (
        Checkpoint("Week 3", date(2026, 1, 23)),
        Checkpoint("Week 6", date(2026, 2, 13)),
        Checkpoint("Week 9", date(2026, 3, 6)),
    )


@dataclass(frozen=True)
class Thresholds:
    """Risk bands; each rule is tried in order and the first true one wins."""

    failing_grade: float = 60.0
    # attendance_pct (0..1) bands: below each bound gives the label.
    attendance_bands: tuple[tuple[float, str], ...] = (
        (0.65, "Critical"),
        (0.75, "Warning"),
        (0.80, "Monitor"),
    )
    attendance_default: str = "Good"
    # current_grade bands.
    grade_bands: tuple[tuple[float, str], ...] = (
        (60.0, "High"),
        (65.0, "Medium"),
        (70.0, "Low"),
    )
    grade_default: str = "None"
    # missing_pct (0..100) bands: at or above each bound gives the label.
    missing_bands: tuple[tuple[float, str], ...] = (
        (20.0, "High"),
        (15.0, "Medium"),
    )
    missing_default: str = "Low"
    # Overall risk inputs.
    high_risk_grade: float = 60.0
    high_risk_attendance: float = 0.65
    medium_risk_grade: float = 70.0
    medium_risk_attendance: float = 0.75
    medium_risk_missing: float = 20.0
    # Letter bands for class summaries: lower bound of A, B, C, D.
    letter_bounds: tuple[float, float, float, float] = (90.0, 80.0, 70.0, 60.0)


# Trend and risk labels as the dashboard prints them.
TREND_LABELS = ("Improving", "Declining", "Fluctuating", "Failing")
RISK_SEVERITY = ("Critical", "High", "Medium", "Monitor", "On Track")


@dataclass(frozen=True)
class Options:
    """Switches between the warehouse as written and its documented intent.

    include_nulls: keep empty score and attendance cells in the long tables,
        so missing work is counted and NULL attendance marks become Present.
    unique_sections: one section row per class (least non-NULL teacher), so
        co-teachers do not multiply snapshot rows.
    severity_first: sort the dashboard by risk severity instead of label text.
    """

    include_nulls: bool = False
    unique_sections: bool = False
    severity_first: bool = False


@dataclass(frozen=True)
class Settings:
    term: Term = field(default_factory=Term)
    thresholds: Thresholds = field(default_factory=Thresholds)
    options: Options = field(default_factory=Options)
    # Graded item headers starting with this text are tests.
    test_prefix: str = "test"


DEFAULT = Settings()
