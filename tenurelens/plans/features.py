"""The feature table in one plan that reads each fact table once.

Work logs roll up to (person, day) with map-side partial sums, so a person
who authors a large part of all entries still yields at most one row per
day.  The day rows are then hash-partitioned by person once; the first and
last week, the interior-week filter and every measure come from that one
partitioning.  Issues are summarised in a single grouped
aggregation with conditional counts, after a left match against the
size-checked, broadcast priority lookup.  The two per-person results meet in
one join.  Results equal the step-by-step route in `operators.profiles`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.config import DEFAULT_CONFIG, FEATURE_TABLE_COLUMNS, FeatureConfig
from tenurelens.functions.effort import cleaned, effort_is_valid
from tenurelens.functions.joins import checked_broadcast
from tenurelens.operators.issues import before_year
from tenurelens.operators.worklogs import attendance_measures
from tenurelens.operators.profiles import FEATURE_TABLE_SQL


def worklog_person_features(worklogs: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """staff, times_sat_sun, times_ten, num_daysoff, is_off for people with an interior week."""
    return attendance_measures(worklogs, cfg)


def issue_totals(issues: DataFrame, priorities: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, *by: str) -> DataFrame:
    """Numbers of issues and sums of effort per staff and, where given, the columns `by`."""
    lookup = checked_broadcast(priorities.select(F.col("id").alias("priority"), "pname"))
    valid = effort_is_valid(F.col("timespent"), F.col("timeoriginalestimate"), cfg.outlier_factor)
    rows = (
        issues.where(F.col("assignee").isNotNull())
        .select(F.col("assignee").alias("staff"), *by, "issuetype", "priority",
                cleaned(F.col("timespent"), valid).alias("spent"),
                cleaned(F.col("timeoriginalestimate"), valid).alias("estimate"))
        .join(lookup, "priority", "left")
    )
    counts = [F.count_if(F.col("pname") == name).alias(f"n_{c}") for name, c in cfg.priority_columns]
    counts += [F.count_if(F.col("issuetype") == t).alias(f"n_issuetype{t}") for t in cfg.issue_types]
    return rows.groupBy("staff", *by).agg(
        F.count(F.lit(1)).alias("n_all"), F.count("pname").alias("n_known"),
        F.sum("spent").alias("sum_spent"), F.sum("estimate").alias("sum_estimate"), *counts)


def issue_measures(totals: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG, *by: str) -> DataFrame:
    """staff, the columns `by`, avg_timespent, diff_time and the share columns, where a priority is known."""
    shares = [(F.col(f"n_{c}") / F.col("n_known")).alias(c) for _, c in cfg.priority_columns]
    shares += [(F.col(f"n_issuetype{t}") / F.col("n_all")).alias(f"issuetype{t}") for t in cfg.issue_types]
    return totals.where(F.col("n_known") > 0).select(
        "staff", *by,
        F.expr("sum_spent div n_all").alias("avg_timespent"),
        F.abs(F.col("sum_spent") - F.col("sum_estimate")).alias("diff_time"),
        *shares,
    )


def issue_person_features(issues: DataFrame, priorities: DataFrame,
                          cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """staff, avg_timespent, diff_time and the share columns, for people with a known priority."""
    return issue_measures(issue_totals(issues, priorities, cfg), cfg)


def prepare_features(issues: DataFrame, worklogs: DataFrame, priorities: DataFrame,
                     cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """One 47-column row per person: measures, shares, inactivity label.

    A person appears only with an interior week, a work-log row and an issue
    with a known priority.  Names match exactly.
    """
    person = worklog_person_features(worklogs, cfg)
    effort = issue_person_features(issues, priorities, cfg)
    cols = [c for c in FEATURE_TABLE_COLUMNS if c in cfg.feature_columns or c in ("staff", "is_off")]
    return person.join(effort, "staff").select(*cols)


def features_before_year(issues: DataFrame, worklogs: DataFrame, priorities: DataFrame,
                         year: int = 2015, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The feature table from rows created before `year`, labelled as of January 1 of it."""
    from dataclasses import replace
    cut = replace(cfg, as_of=dt.date(year, 1, 1))
    return prepare_features(before_year(issues, year), before_year(worklogs, year), priorities, cut)


# Expected-result SQL (DuckDB): the feature table over rows created before 2015,
# labelled as of 2015-01-01, projected to the columns the job reports.
def _before_2015(sql: str) -> str:
    return (sql.replace("FROM worklogs", "FROM (SELECT * FROM worklogs WHERE created < TIMESTAMP '2015-01-01')")
               .replace("FROM issues", "FROM (SELECT * FROM issues WHERE created < TIMESTAMP '2015-01-01')")
               .replace("DATE '2015-04-25'", "DATE '2015-01-01'"))


FEATURES_BEFORE_YEAR_SQL = (
    "SELECT staff, avg_timespent, diff_time, times_sat_sun, times_ten, num_daysoff, normal, high, "
    "issuetype1, is_off FROM (" + _before_2015(FEATURE_TABLE_SQL) + ")")
