"""Feature tables as of several past dates, built in one plan, and what they show.

`features_over_time` gives each person one row per date, from the rows that had been
created by then.  What each date adds is summed per person, and running totals give the
state on it, so neither entries nor days are repeated for the later dates.

* `feature_drift`: how the classifier's inputs are spread at each month end.
* `forecast_table`: people still working on January 1 of each year, with their features
  on that day and whether they had gone quiet by late April, to test a forecast honestly.
* `early_warning_table`: people still working at each quarterly snapshot, with the hours of
  their last weeks and whether they had gone quiet by the next snapshot.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.config import DEFAULT_CONFIG, FEATURE_COLUMNS, FeatureConfig
from tenurelens.functions import calendar as cal
from tenurelens.plans.features import issue_measures, issue_totals


def _dates_from(dates: Sequence[dt.date], first: Column) -> Column:
    return F.filter(F.array(*[F.lit(d) for d in dates]), lambda d: d >= first)


def _running(rows: DataFrame, *keys: str) -> DataFrame:
    """Totals of the other columns up to each `since`, and the `until` from which the next ones hold."""
    order = Window.partitionBy(*keys).orderBy("since")
    return rows.select(*keys, "since", F.lead("since").over(order).alias("until"),
                       *[F.sum(c).over(order).alias(c) for c in rows.columns if c not in (*keys, "since")])


def _attendance_over_time(days: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """staff, since, until and the measures of attendance that hold in between, for people with an interior week.

    `days` has staff, log_date, since and the seconds that were added to the day then.
    """
    def week(log_date: Column) -> Column:
        day = cal.work_date(log_date, cfg.day_shift)
        return F.struct(cal.week_year(day, cfg.iso_year).alias("year"), cal.week_number(day).alias("number"))

    added = Window.partitionBy("staff", "log_date").orderBy("since")
    weekend = cal.is_weekend(cal.work_date(F.col("log_date"), cfg.day_shift))
    states = (days.withColumn("new", F.row_number().over(added) == 1)
              .withColumn("long", F.coalesce(~weekend & (F.sum("seconds").over(added) > cfg.long_day_seconds), F.lit(False)).cast("int"))
              .withColumn("long", F.col("long") - F.coalesce(F.lag("long").over(added), F.lit(0))))
    changes = states.groupBy("staff", week(F.col("log_date")).alias("week"), "since").agg(
        F.min("log_date").alias("first_date"), F.max("log_date").alias("last_date"),
        F.count_if(F.col("new") & weekend).alias("weekend_days"), F.sum("long").alias("long_days"),
        F.count_if(F.col("new") & ~weekend).alias("worked"))
    # A week counts from its first weekday on; each day worked in it is one day off less.
    order = Window.partitionBy("staff", "week").orderBy("since")
    begins = ((F.col("worked") > 0) & (F.sum("worked").over(order) == F.col("worked"))).cast("int")
    person = changes.withColumn("weeks", begins).groupBy("staff", "since").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        *[F.sum(c).alias(c) for c in ("weekend_days", "long_days", "weeks", "worked")])
    so_far = Window.partitionBy("staff").orderBy("since")
    totals = person.select("staff", "since", F.lead("since").over(so_far).alias("until"),
                           F.min("first_date").over(so_far).alias("first_date"), F.max("last_date").over(so_far).alias("last_date"),
                           *[F.sum(c).over(so_far).alias(c) for c in ("weekend_days", "long_days", "weeks", "worked")])
    # The first and the last week are left out, as they stood at the time.
    edges = totals.select("staff", F.col("since").alias("at"),
                          F.explode(F.array_distinct(F.array(week(F.col("first_date")), week(F.col("last_date"))))).alias("week"))
    outer = (edges.join(_running(changes.select("staff", "week", "since", "worked"), "staff", "week"), ["staff", "week"])
             .where((F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until"))) & (F.col("worked") > 0))
             .groupBy("staff", F.col("at").alias("since")).agg(F.count("*").alias("outer_weeks"), F.sum("worked").alias("outer_worked")))
    weeks = F.col("weeks") - F.coalesce("outer_weeks", F.lit(0))
    return totals.join(outer, ["staff", "since"], "left").where(weeks > 0).select(
        "staff", "since", "until", "last_date",
        F.nullif("weekend_days", F.lit(0)).alias("times_sat_sun"), F.nullif("long_days", F.lit(0)).alias("times_ten"),
        (cfg.week_length * weeks - F.col("worked") + F.coalesce("outer_worked", F.lit(0))).alias("num_daysoff"))


def features_over_time(issues: DataFrame, worklogs: DataFrame, priorities: DataFrame, dates: Sequence[dt.date],
                       lag_days: int = 0, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """as_of, staff, the feature columns and is_off, for each of `dates`.

    A row counts from `lag_days` after the day it was created.
    """
    since = F.array_min(_dates_from(dates, F.date_add(F.to_date("created"), lag_days)))
    days = (worklogs.where("author IS NOT NULL AND startdate IS NOT NULL").withColumn("since", since).where("since IS NOT NULL")
            .groupBy(F.col("author").alias("staff"), cal.log_date(F.col("startdate")).alias("log_date"), "since")
            .agg(F.sum("timeworked").alias("seconds")))
    totals = issue_totals(issues.withColumn("since", since).where("since IS NOT NULL"), priorities, cfg, "since")
    effort = issue_measures(_running(totals, "staff"), cfg, "since", "until").withColumnsRenamed({"since": "from", "until": "to"})
    both = _attendance_over_time(days, cfg).join(effort, "staff")
    held = F.filter(_dates_from(dates, F.greatest("since", "from")),
                    lambda d: F.coalesce(d < F.least("until", "to"), F.lit(True)))
    label = F.when(F.datediff("as_of", "last_date") > cfg.inactive_days, 1).otherwise(0).alias("is_off")
    return both.withColumn("as_of", F.explode(held)).select("as_of", "staff", *cfg.feature_columns, label)


def month_ends(issues: DataFrame, worklogs: DataFrame) -> list[dt.date]:
    """Last days of the months in which anything was created."""
    month = F.last_day("created").alias("month_end")
    return [r[0] for r in issues.select(month).union(worklogs.select(month)).distinct().orderBy("month_end").collect()]


def feature_drift(issues: DataFrame, worklogs: DataFrame, priorities: DataFrame,
                  cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean and quartiles of every feature at each month end, nulls as 0.

    A quartile is the smallest value that the given share of the people do not
    exceed.  Equal values are counted first, so sorting handles distinct values.
    """
    dates = month_ends(issues, worklogs)
    if not dates:
        return issues.sparkSession.createDataFrame(
            [], "as_of date, feature string, people bigint, mean double, q1 double, q2 double, q3 double")
    table = features_over_time(issues, worklogs, priorities, dates, 0, cfg)
    filled = table.select("as_of", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cfg.feature_columns])
    counts = filled.unpivot("as_of", list(cfg.feature_columns), "feature", "value") \
        .groupBy("as_of", "feature", "value").agg(F.count("*").alias("n"))
    group = Window.partitionBy("as_of", "feature")
    ranked = counts.withColumn("people", F.sum("n").over(group)).withColumn(
        "reached", F.sum("n").over(group.orderBy("value").rowsBetween(Window.unboundedPreceding, 0)))
    quartiles = [F.min(F.when(4 * F.col("reached") >= k * F.col("people"), F.col("value"))).alias(f"q{k}")
                 for k in (1, 2, 3)]
    return ranked.groupBy("as_of", "feature").agg(
        F.max("people").alias("people"), (F.sum(F.col("value") * F.col("n")) / F.max("people")).alias("mean"), *quartiles)


def forecast_table(issues: DataFrame, worklogs: DataFrame, priorities: DataFrame, last_year: int = 2015,
                   outcome: tuple[int, int] = (4, 25), cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """year, staff, features on January 1 and went_quiet, for people then still active.

    went_quiet is the inactivity label on the outcome's month and day, from work logs
    created before it.
    """
    logs = worklogs.where("author IS NOT NULL AND startdate IS NOT NULL")
    # A year can only have active people if someone's last day reaches close enough to its start.
    first, last = F.year("created") + 1, F.least(F.year(F.date_add("startdate", cfg.inactive_days)), F.lit(last_year))
    years = [r[0] for r in logs.where(first <= last).select(F.explode(F.sequence(first, last)).alias("year"))
             .distinct().orderBy("year").collect()] or [last_year]
    features = features_over_time(issues, worklogs, priorities, [dt.date(y, 1, 1) for y in years], 1, cfg) \
        .where("is_off = 0").select(F.year("as_of").alias("year"), "staff", *FEATURE_COLUMNS)
    quiet = _quiet_on(logs, [dt.date(y, *outcome) for y in years], 1, cfg)
    return features.join(quiet.select("staff", F.year("end").alias("year"), "went_quiet"), ["staff", "year"])


def _quiet_on(logs: DataFrame, ends: Sequence[dt.date], lag_days: int, cfg: FeatureConfig) -> DataFrame:
    """staff, end and the inactivity label on that day, from work logs that counted by then."""
    since = F.array_min(_dates_from(ends, F.date_add(F.to_date("created"), lag_days))).alias("since")
    return (logs.groupBy(F.col("author").alias("staff"), since).agg(F.max(F.to_date("startdate")).alias("last"))
            .select("staff", "last", F.explode(_dates_from(ends, F.col("since"))).alias("end"))
            .groupBy("staff", "end").agg(F.max("last").alias("last"))
            .select("staff", "end",
                    F.when(F.datediff("end", "last") > cfg.inactive_days, 1).otherwise(0).alias("went_quiet")))


WEEK_COLUMNS = tuple(f"seconds_week_{i}" for i in range(1, 14))


def quarterly_snapshots(issues: DataFrame, worklogs: DataFrame, last: dt.date) -> list[dt.date]:
    """Every third month's day like `last`, from the first row's creation up to `last`."""
    created = issues.select("created").union(worklogs.select("created"))
    first = created.agg(F.min(F.to_date("created"))).first()[0] or last
    months = range(last.year * 12 + last.month - 1, first.year * 12 + first.month - 2, -3)
    return sorted(d for d in (dt.date(n // 12, n % 12 + 1, last.day) for n in months) if d >= first) or [last]


def early_warning_table(issues: DataFrame, worklogs: DataFrame, priorities: DataFrame,
                        cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """as_of, staff, features, seconds of the last 13 weeks (also as an array) and went_quiet, for active people.

    Snapshots are three months apart and end with the configured date, whose day must exist
    in every month.  Week 1 is the seven days that end with the snapshot.  Each snapshot sees
    only rows created by then; went_quiet is the label at the next one, null at the last.
    """
    dates = quarterly_snapshots(issues, worklogs, cfg.as_of)
    logs = worklogs.where("author IS NOT NULL AND startdate IS NOT NULL")
    features = features_over_time(issues, worklogs, priorities, dates, 0, cfg).where("is_off = 0").drop("is_off")
    day, since = F.to_date("startdate"), F.to_date("created")
    # Only the one or two snapshots whose weeks hold the day repeat an entry.
    recent = F.filter(F.array(*[F.lit(d) for d in dates]),
                      lambda d: (d >= since) & F.datediff(d, day).between(0, 7 * len(WEEK_COLUMNS) - 1))
    week = F.floor(F.datediff("as_of", "day") / 7)
    weeks = (logs.select(F.col("author").alias("staff"), day.alias("day"), "timeworked", F.explode(recent).alias("as_of"))
             .groupBy("as_of", "staff")
             .agg(*[F.sum(F.when(week == i, F.col("timeworked"))).alias(c) for i, c in enumerate(WEEK_COLUMNS)]))
    following = F.create_map(*[F.lit(d) for pair in zip(dates[1:], dates) for d in pair]) if dates[1:] else None
    quiet = _quiet_on(logs, dates, 0, cfg)
    quiet = (quiet.select(F.try_element_at(following, F.col("end")).alias("as_of"), "staff", "went_quiet")
             if following is not None else quiet.where("false").withColumnRenamed("end", "as_of"))
    return (features.join(weeks, ["as_of", "staff"], "left").join(quiet, ["as_of", "staff"], "left")
            .select("as_of", "staff", *cfg.feature_columns,
                    *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in WEEK_COLUMNS], "went_quiet")
            .withColumn("weeks", F.array(*WEEK_COLUMNS)))
