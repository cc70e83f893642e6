"""Defaults and fixed vocabularies of the feature table."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

# Priority names as stored in the priority lookup, and the feature column
# each one becomes.  Matching is exact and case-sensitive.
PRIORITY_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Urgent", "urgent"),
    ("High", "high"),
    ("Normal", "normal"),
    ("Low", "low"),
    ("Very low", "verylow"),
    ("On hold", "onhold"),
)

# Issue-type codes that have a share column: 1, 3, 5 and 9 to 39.
# Other codes still count in a person's type total.
ISSUE_TYPES: tuple[int, ...] = (1, 3, 5) + tuple(range(9, 40))

MEASURE_COLUMNS: tuple[str, ...] = (
    "avg_timespent",
    "diff_time",
    "times_sat_sun",
    "times_ten",
    "num_daysoff",
)
PRIORITY_SHARE_COLUMNS: tuple[str, ...] = tuple(c for _, c in PRIORITY_COLUMNS)
ISSUETYPE_SHARE_COLUMNS: tuple[str, ...] = tuple(f"issuetype{t}" for t in ISSUE_TYPES)
SHARE_COLUMNS: tuple[str, ...] = PRIORITY_SHARE_COLUMNS + ISSUETYPE_SHARE_COLUMNS

# The 45 model inputs, in feature-table order.
FEATURE_COLUMNS: tuple[str, ...] = MEASURE_COLUMNS + SHARE_COLUMNS
LABEL_COLUMN = "is_off"
PREDICTION_QUALIFIER = "predict"

# Full feature table: key, 45 features, label.
FEATURE_TABLE_COLUMNS: tuple[str, ...] = ("staff",) + FEATURE_COLUMNS + (LABEL_COLUMN,)

# Qualifiers of the `content` family in the serving store.
CONTENT_QUALIFIERS: tuple[str, ...] = FEATURE_COLUMNS + (LABEL_COLUMN, PREDICTION_QUALIFIER)

# Default publish time of cells, epoch milliseconds (2015-05-12 10:00 UTC).
DEFAULT_CELL_VERSION = 1431424800000


@dataclass(frozen=True)
class FeatureConfig:
    """Parameters of the feature table.

    as_of / inactive_days: the label is 1 when a person's last logged date is
    more than `inactive_days` calendar days before `as_of`.
    day_shift: days added to a stored start date to get the working date that
    decides the week and the weekend (stored dates are one day behind).
    long_day_seconds: a weekday total strictly above this is a long day.
    outlier_factor: an issue's effort is zeroed when |estimate - spent| is
    above this many times the time spent.
    week_length: working days per week for the days-off count.
    iso_year: pair the ISO week with its ISO year instead of the calendar
    year (off by default, which merges late-December days into week 1).
    """

    as_of: dt.date = dt.date(2015, 4, 25)
    inactive_days: int = 25
    day_shift: int = 1
    long_day_seconds: int = 36000
    outlier_factor: int = 5
    week_length: int = 5
    iso_year: bool = False
    priority_columns: tuple[tuple[str, str], ...] = PRIORITY_COLUMNS
    issue_types: tuple[int, ...] = ISSUE_TYPES

    @property
    def share_columns(self) -> tuple[str, ...]:
        return tuple(c for _, c in self.priority_columns) + tuple(
            f"issuetype{t}" for t in self.issue_types
        )

    @property
    def feature_columns(self) -> tuple[str, ...]:
        return MEASURE_COLUMNS + self.share_columns


DEFAULT_CONFIG = FeatureConfig()
