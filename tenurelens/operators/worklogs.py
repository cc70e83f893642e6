"""Attendance measures derived from work logs.

Each function is one step of the attendance side of the feature table; they
compose lazily.  `author` becomes `staff`.  A null author forms its own group
wherever a step groups by person, and never matches in a join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.config import DEFAULT_CONFIG, FeatureConfig
from tenurelens.functions import calendar as cal


def work_calendar(worklogs: DataFrame, day_shift: int = 1, iso_year: bool = False) -> DataFrame:
    """Each entry with its log date, shifted work date, week key and weekend flag."""
    log_day = cal.log_date(F.col("startdate"))
    wd = cal.work_date(log_day, day_shift)
    return worklogs.select(
        "id", "author", "timeworked",
        log_day.alias("log_date"),
        wd.alias("work_date"),
        cal.week_year(wd, iso_year).alias("year"),
        cal.week_number(wd).alias("week"),
        cal.is_weekend(wd).alias("is_weekend"),
    )


def _dated(worklogs: DataFrame, day_shift: int, iso_year: bool = False) -> DataFrame:
    return work_calendar(worklogs.where(F.col("startdate").isNotNull()), day_shift, iso_year)


def long_days(worklogs: DataFrame, seconds: int = 36000, day_shift: int = 1) -> DataFrame:
    """Weekday totals per person and log date strictly above `seconds`."""
    return (
        _dated(worklogs, day_shift)
        .where(~F.col("is_weekend"))
        .groupBy(F.col("author").alias("staff"), "log_date")
        .agg(F.sum("timeworked").alias("seconds"))
        .where(F.col("seconds") > seconds)
    )


def long_day_count(worklogs: DataFrame, seconds: int = 36000, day_shift: int = 1) -> DataFrame:
    """Number of long days per person; people without one have no row."""
    return (long_days(worklogs, seconds, day_shift)
            .groupBy("staff").agg(F.count(F.lit(1)).alias("times_ten")))


def weekend_day_count(worklogs: DataFrame, day_shift: int = 1) -> DataFrame:
    """Distinct weekend log dates per person, whatever the time logged."""
    return (
        _dated(worklogs, day_shift)
        .where(F.col("is_weekend"))
        .groupBy(F.col("author").alias("staff"))
        .agg(F.count_distinct("log_date").alias("times_sat_sun"))
    )


def weekly_days_worked(worklogs: DataFrame, day_shift: int = 1, iso_year: bool = False) -> DataFrame:
    """Distinct weekday days of month worked per person and week key."""
    return (
        _dated(worklogs, day_shift, iso_year)
        .where(~F.col("is_weekend"))
        .groupBy(F.col("author").alias("staff"), "year", "week")
        .agg(F.count_distinct(F.dayofmonth("work_date")).alias("num_dayswork"))
    )


def activity_span(worklogs: DataFrame, day_shift: int = 1) -> DataFrame:
    """First and last work date per person, weekends included."""
    return (
        _dated(worklogs, day_shift)
        .groupBy(F.col("author").alias("staff"))
        .agg(F.min("work_date").alias("min_date"), F.max("work_date").alias("max_date"))
    )


def drop_boundary_weeks(weekly: DataFrame, span: DataFrame, iso_year: bool = False) -> DataFrame:
    """Remove each person's first and last week from weekly rows.

    The boundary weeks are the week keys of the first and last work date.
    Comparing keys, not dates, keeps the merged year-end bucket semantics.
    """
    first_y, first_w = cal.week_year(F.col("min_date"), iso_year), cal.week_number(F.col("min_date"))
    last_y, last_w = cal.week_year(F.col("max_date"), iso_year), cal.week_number(F.col("max_date"))
    y, w = F.col("year"), F.col("week")
    keep = ~((y == first_y) & (w == first_w)) & ~((y == last_y) & (w == last_w))
    return (weekly.join(span, "staff").where(keep)
            .select("staff", "year", "week", "num_dayswork"))


def interior_weeks(worklogs: DataFrame, day_shift: int = 1, iso_year: bool = False) -> DataFrame:
    """Weekly days-worked rows without each person's first and last week."""
    return drop_boundary_weeks(
        weekly_days_worked(worklogs, day_shift, iso_year),
        activity_span(worklogs, day_shift), iso_year)


def days_off(worklogs: DataFrame, week_length: int = 5, day_shift: int = 1,
             iso_year: bool = False) -> DataFrame:
    """Sum of week_length minus days worked over interior weeks with weekday logs."""
    return (
        interior_weeks(worklogs, day_shift, iso_year)
        .groupBy("staff")
        .agg(F.sum(F.lit(week_length) - F.col("num_dayswork")).alias("num_daysoff"))
    )


def inactivity_label(worklogs: DataFrame, as_of: dt.date = dt.date(2015, 4, 25),
                     days: int = 25) -> DataFrame:
    """1 when the last unshifted log date is more than `days` before `as_of`."""
    last = F.max(F.to_date("startdate"))
    return (
        worklogs.groupBy(F.col("author").alias("staff"))
        .agg(F.when(F.datediff(F.lit(as_of), last) > days, 1).otherwise(0).alias("is_off"))
    )


def attendance_profile(days_off_df: DataFrame, labels: DataFrame) -> DataFrame:
    """Days off joined with the inactivity label (inner, non-null staff)."""
    return days_off_df.join(labels, "staff").select("staff", "num_daysoff", "is_off")


def dedupe_worklogs(worklogs: DataFrame) -> DataFrame:
    """One row per distinct work-log row (exact repeats from overlapping exports)."""
    return worklogs.distinct()


def orphan_worklogs(worklogs: DataFrame, issues: DataFrame) -> DataFrame:
    """Work-log rows whose issue id matches no issue, repeats kept."""
    return worklogs.join(issues.select(F.col("id").alias("issueid")), "issueid", "left_anti")


def _null_if_zero(c: Column) -> Column:
    return F.when(c > 0, c)


def attendance_measures(worklogs: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG,
                        as_of: Column | None = None) -> DataFrame:
    """staff, times_sat_sun, times_ten, num_daysoff, is_off for people with an interior week.

    `as_of` can replace the configured date by one that depends on `staff`.

    One scan: entries roll up to (person, day) with map-side partial sums;
    the day rows are hash-partitioned by person once, a whole-partition
    window adds each person's first and last work date, and a two-level
    aggregation over the same partitioning (person and week key,
    then person) yields every measure.
    """
    days = (
        worklogs.where(F.col("author").isNotNull() & F.col("startdate").isNotNull())
        .groupBy(F.col("author").alias("staff"), cal.log_date(F.col("startdate")).alias("log_date"))
        .agg(F.sum("timeworked").alias("seconds"))
    )
    wd = cal.work_date(F.col("log_date"), cfg.day_shift)
    span = Window.partitionBy("staff")
    days = days.select(
        "staff", "log_date", "seconds",
        wd.alias("work_date"),
        cal.is_weekend(wd).alias("is_weekend"),
        cal.week_year(wd, cfg.iso_year).alias("year"),
        cal.week_number(wd).alias("week"),
        F.min(wd).over(span).alias("min_date"),
        F.max(wd).over(span).alias("max_date"),
    )
    y, w = F.col("year"), F.col("week")
    first = (y == cal.week_year(F.col("min_date"), cfg.iso_year)) & (w == cal.week_number(F.col("min_date")))
    last = (y == cal.week_year(F.col("max_date"), cfg.iso_year)) & (w == cal.week_number(F.col("max_date")))
    weekday = ~F.col("is_weekend")
    # (person, week key) buckets; grouping by a superset of the person key
    # reuses the window's partitioning, so neither grouping shuffles again.
    weeks = days.groupBy("staff", "year", "week").agg(
        F.max("log_date").alias("last_date"),
        F.count_if(F.col("is_weekend")).alias("weekend_days"),
        F.count_if(weekday & (F.col("seconds") > cfg.long_day_seconds)).alias("long_days"),
        F.count_if(weekday).alias("weekday_rows"),
        F.count_distinct(F.when(weekday, F.dayofmonth("work_date"))).alias("worked"),
        F.max(~first & ~last).alias("interior"),
    )
    counted = F.col("interior") & (F.col("weekday_rows") > 0)
    person = weeks.groupBy("staff").agg(
        F.max("last_date").alias("last_date"),
        F.sum("weekend_days").alias("weekend_days"),
        F.sum("long_days").alias("long_days"),
        F.count_if(counted).alias("interior_weeks"),
        F.sum(F.when(counted, F.lit(cfg.week_length) - F.col("worked"))).alias("num_daysoff"),
    )
    label = F.when(F.datediff(F.lit(cfg.as_of) if as_of is None else as_of, F.col("last_date"))
                   > cfg.inactive_days, 1).otherwise(0)
    return person.where(F.col("interior_weeks") > 0).select(
        "staff",
        _null_if_zero(F.col("weekend_days")).alias("times_sat_sun"),
        _null_if_zero(F.col("long_days")).alias("times_ten"),
        "num_daysoff",
        label.alias("is_off"),
    )



# Expected-result SQL (DuckDB) for the steps above, over tables named as stored.

WORK_CALENDAR_SQL = """
SELECT id, author, timeworked,
       CAST(startdate AS DATE) AS log_date,
       CAST(startdate AS DATE) + 1 AS work_date,
       CAST(year(CAST(startdate AS DATE) + 1) AS INTEGER) AS year,
       CAST(weekofyear(CAST(startdate AS DATE) + 1) AS INTEGER) AS week,
       isodow(CAST(startdate AS DATE) + 1) >= 6 AS is_weekend
FROM worklogs
"""

_CAL_CTE = """
WITH cal AS (
  SELECT author AS staff, timeworked,
         CAST(startdate AS DATE) AS log_date,
         CAST(startdate AS DATE) + 1 AS work_date,
         isodow(CAST(startdate AS DATE) + 1) >= 6 AS is_weekend
  FROM worklogs WHERE startdate IS NOT NULL
)"""

LONG_DAYS_SQL = _CAL_CTE + """
SELECT staff, log_date, CAST(SUM(timeworked) AS BIGINT) AS seconds
FROM cal WHERE NOT is_weekend
GROUP BY staff, log_date
HAVING SUM(timeworked) > 36000
"""

LONG_DAY_COUNT_SQL = f"""
SELECT staff, COUNT(*) AS times_ten FROM ({LONG_DAYS_SQL}) GROUP BY staff
"""

WEEKEND_DAY_COUNT_SQL = _CAL_CTE + """
SELECT staff, COUNT(DISTINCT log_date) AS times_sat_sun
FROM cal WHERE is_weekend GROUP BY staff
"""

WEEKLY_DAYS_WORKED_SQL = _CAL_CTE + """
SELECT staff, CAST(year(work_date) AS INTEGER) AS year,
       CAST(weekofyear(work_date) AS INTEGER) AS week,
       COUNT(DISTINCT dayofmonth(work_date)) AS num_dayswork
FROM cal WHERE NOT is_weekend
GROUP BY 1, 2, 3
"""

ACTIVITY_SPAN_SQL = _CAL_CTE + """
SELECT staff, MIN(work_date) AS min_date, MAX(work_date) AS max_date
FROM cal GROUP BY staff
"""

INTERIOR_WEEKS_SQL = f"""
SELECT w.staff, w.year, w.week, w.num_dayswork
FROM ({WEEKLY_DAYS_WORKED_SQL}) w JOIN ({ACTIVITY_SPAN_SQL}) s ON w.staff = s.staff
WHERE NOT (w.year = year(s.min_date) AND w.week = weekofyear(s.min_date))
  AND NOT (w.year = year(s.max_date) AND w.week = weekofyear(s.max_date))
"""

DAYS_OFF_SQL = f"""
SELECT staff, CAST(SUM(5 - num_dayswork) AS BIGINT) AS num_daysoff
FROM ({INTERIOR_WEEKS_SQL}) GROUP BY staff
"""

INACTIVITY_LABEL_SQL = """
SELECT author AS staff,
       CAST(CASE WHEN DATE '2015-04-25' - MAX(CAST(startdate AS DATE)) > 25 THEN 1 ELSE 0 END
            AS INTEGER) AS is_off
FROM worklogs GROUP BY author
"""

ATTENDANCE_PROFILE_SQL = f"""
SELECT d.staff, d.num_daysoff, l.is_off
FROM ({DAYS_OFF_SQL}) d JOIN ({INACTIVITY_LABEL_SQL}) l ON d.staff = l.staff
"""

DEDUPE_WORKLOGS_SQL = """
SELECT id, issueid, author, startdate, timeworked FROM (SELECT DISTINCT * FROM worklogs)
"""

ORPHAN_WORKLOGS_SQL = """
SELECT w.id, w.issueid, w.author, w.created FROM worklogs w
WHERE NOT EXISTS (SELECT 1 FROM issues i WHERE i.id = w.issueid)
"""
