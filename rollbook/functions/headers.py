"""Metadata carried by column headers of the wide sheets.

Gradebook item headers look like ``assignment_12_2026_01_31`` or
``test_2_2026_02_16``; attendance day headers look like ``day_2026_01_05``.
Headers are schema, not data, so they are parsed once on the driver and enter
the plan as literals; no per-cell regular expression runs on executors.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date

INT_MAX = 2**31 - 1
_DIGITS = re.compile(r"[0-9]+")
_DATE = re.compile(r"([0-9]{4})_([0-9]{2})_([0-9]{2})")
_DAY = re.compile(r"day_([0-9]{4})_([0-9]{2})_([0-9]{2})")


@dataclass(frozen=True)
class ItemHeader:
    name: str
    assignment_type: str
    assignment_number: int | None
    due_date: date | None


def _real_date(y: str, m: str, d: str) -> date | None:
    try:
        return date(int(y), int(m), int(d))
    except ValueError:
        return None


def parse_item_header(name: str, test_prefix: str = "test") -> ItemHeader:
    """Type from the prefix, number from the first digit run, due date from the
    first ``YYYY_MM_DD`` run (NULL when absent or not a calendar date)."""
    kind = "Test" if name.startswith(test_prefix) else "Assignment"
    digits = _DIGITS.search(name)
    number = int(digits.group(0)) if digits else None
    if number is not None and number > INT_MAX:
        number = None
    found = _DATE.search(name)
    due = _real_date(*found.groups()) if found else None
    return ItemHeader(name, kind, number, due)


def parse_day_header(name: str) -> date:
    """The school day a ``day_YYYY_MM_DD`` column holds; anything else is an error."""
    found = _DAY.fullmatch(name)
    day = _real_date(*found.groups()) if found else None
    if day is None:
        raise ValueError(f"attendance column {name!r} is not a day_YYYY_MM_DD school day")
    return day


def day_header(day: date) -> str:
    return "day_" + day.strftime("%Y_%m_%d")
