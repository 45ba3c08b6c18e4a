"""School calendar, code lists and report settings shared by every layer.

Everything here is a plain value so jobs can be re-run for another school year
by passing a different :class:`SchoolConfig`.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Local zone of the school; timestamps are stored in UTC and converted for reporting.
LOCAL_ZONE = "Europe/Podgorica"

# Attendance status codes accepted by the register: code -> (English, Russian) name.
ATTENDANCE_STATUSES = {
    0: ("Not marked", "не отмечен"),
    1: ("Present", "присутствовал"),
    2: ("Late", "опоздал"),
    3: ("Left early", "ушел раньше"),
    6: ("Late and left early", "опоздал и ушел раньше"),
    7: ("Absent", "отсутствовал"),
}
VALID_STATUS_CODES = tuple(ATTENDANCE_STATUSES)

# Programme codes and the names printed on reports.
PROGRAMMES = {
    "IB": "International Baccalaureate",
    "IPC": "International Primary Curriculum",
    "PEARSON": "Pearson",
    "STATE": "National Curriculum",
}
UNKNOWN_PROGRAMME = ("UNKNOWN", "Unknown programme")

# Labels for non-grade assessment schemes, indexed by the rounded mark 1..6.
NON_GRADE_LABELS = {
    "Non-grade (En)": (
        "Could do better",
        "Tried",
        "Progress made",
        "Quite a progress",
        "Good job!",
        "Excellent job!",
    ),
    "Non-grade (Ru)": (
        "Включайся",
        "Попытался",
        "Поработал!",
        "Постарался!",
        "Молодец!",
        "Умница!",
    ),
}


@dataclass(frozen=True)
class Period:
    period_id: int
    period_name: str
    school_year: str
    start_date: dt.date
    end_date: dt.date


# Academic periods of the school year (both ends inclusive); dates between them are holidays.
PERIODS = (
    Period(1, "First academic semester", "2025-2026", dt.date(2025, 9, 1), dt.date(2025, 12, 26)),
    Period(2, "Second academic semester", "2025-2026", dt.date(2026, 1, 12), dt.date(2026, 6, 26)),
)


@dataclass(frozen=True)
class SchoolConfig:
    """Parameters of one school year's warehouse run."""

    zone: str = LOCAL_ZONE
    year_start: dt.date = dt.date(2025, 9, 1)
    periods: tuple = PERIODS
    gap_days: int = 14
    daily_lookback_days: int = 2
    deep_lookback_days: int = 90
    page_size: int = 30
    weekly_teacher_page_size: int = 26
    programmes: dict = field(default_factory=lambda: dict(PROGRAMMES))


DEFAULT = SchoolConfig()
