"""Per-person joins that assemble the feature table step by step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tenurelens.config import FEATURE_TABLE_COLUMNS
from tenurelens.operators import issues as iss
from tenurelens.operators import shares as sh
from tenurelens.operators import worklogs as wl


def workload_profile(weekend: DataFrame, long_count: DataFrame, effort: DataFrame) -> DataFrame:
    """Full outer match of weekend days, long days and effort on staff.

    Joining by column name coalesces the key.  Null keys never match, so each
    input's null-staff row stays on its own.
    """
    return (weekend.join(long_count, "staff", "full")
            .join(effort, "staff", "full")
            .select("staff", "avg_timespent", "diff_time", "times_ten", "times_sat_sun"))


def staff_profile(workload: DataFrame, attendance: DataFrame) -> DataFrame:
    """The seven non-share columns of the feature table (inner match on staff)."""
    return workload.join(attendance, "staff").select(
        "staff", "avg_timespent", "diff_time", "times_sat_sun", "times_ten",
        "num_daysoff", "is_off")


def feature_table(profile: DataFrame, wide_shares: DataFrame) -> DataFrame:
    """Staff profile joined with the pivoted shares, in feature-table column order."""
    return profile.join(wide_shares, "staff").select(*FEATURE_TABLE_COLUMNS)


def workload_profile_of(issues: DataFrame, worklogs: DataFrame, cfg) -> DataFrame:
    return workload_profile(
        wl.weekend_day_count(worklogs, cfg.day_shift),
        wl.long_day_count(worklogs, cfg.long_day_seconds, cfg.day_shift),
        iss.effort_stats(issues, cfg.outlier_factor),
    )


def attendance_profile_of(worklogs: DataFrame, cfg) -> DataFrame:
    return wl.attendance_profile(
        wl.days_off(worklogs, cfg.week_length, cfg.day_shift, cfg.iso_year),
        wl.inactivity_label(worklogs, cfg.as_of, cfg.inactive_days),
    )


def staff_profile_of(issues: DataFrame, worklogs: DataFrame, cfg) -> DataFrame:
    return staff_profile(workload_profile_of(issues, worklogs, cfg),
                         attendance_profile_of(worklogs, cfg))


def pivot_shares_of(issues: DataFrame, priorities: DataFrame, cfg) -> DataFrame:
    return sh.pivot_shares(sh.distinct_shares_of(issues, priorities), cfg.priority_columns, cfg.issue_types)


def feature_table_stepwise(issues: DataFrame, worklogs: DataFrame, priorities: DataFrame,
                           cfg) -> DataFrame:
    """The feature table through every intermediate step (pairs, melt, pivot)."""
    return feature_table(staff_profile_of(issues, worklogs, cfg),
                         pivot_shares_of(issues, priorities, cfg))


# Expected-result SQL (DuckDB).

WORKLOAD_PROFILE_SQL = f"""
SELECT coalesce(w.staff, l.staff, e.staff) AS staff, e.avg_timespent, e.diff_time,
       l.times_ten, w.times_sat_sun
FROM ({wl.WEEKEND_DAY_COUNT_SQL}) w
FULL JOIN ({wl.LONG_DAY_COUNT_SQL}) l ON w.staff = l.staff
FULL JOIN ({iss.EFFORT_STATS_SQL}) e ON coalesce(w.staff, l.staff) = e.staff
"""

STAFF_PROFILE_SQL = f"""
SELECT w.staff, w.avg_timespent, w.diff_time, w.times_sat_sun, w.times_ten,
       a.num_daysoff, a.is_off
FROM ({WORKLOAD_PROFILE_SQL}) w JOIN ({wl.ATTENDANCE_PROFILE_SQL}) a ON w.staff = a.staff
"""

FEATURE_TABLE_SQL = f"""
SELECT {", ".join("p." + c if c in ("staff", "avg_timespent", "diff_time", "times_sat_sun",
                                     "times_ten", "num_daysoff", "is_off") else "s." + c
                  for c in FEATURE_TABLE_COLUMNS)}
FROM ({STAFF_PROFILE_SQL}) p JOIN ({sh.PIVOT_SHARES_SQL}) s ON p.staff = s.staff
"""
