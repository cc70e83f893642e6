"""Review tables for the people behind the features.

* `person_week_activity`: the weekly buckets behind days off, one row per
  person and week key, with the interior flag that decides whether the week
  counts.
* `name_variants`: names that differ only in case or surrounding spaces, with
  how many work logs and issues each spelling has, since such spellings count
  as different people everywhere else.
* `monthly_inactivity`: at each month end, how many people had started
  logging and how many of them had been silent for more than the inactivity
  window, computed from the history up to that date only.
* `label_backtest`: the inactivity label as of a past cut-off, from the
  history up to it, next to whether the person logged work again later;
  it measures how often the rule marks someone who comes back.
* `effort_trend`: per person and month, seconds logged, weekday days
  worked and long days, to show the slowdown that can precede silence.

* `project_inactivity`: per project, the people who logged work on its
  issues and how many of them the inactivity label marks, to see where
  attrition concentrates.
* `published_accuracy`: for each publishing run in the serving store, how well
  it told which people still working then have gone quiet since.

A missing duration adds nothing to a total of seconds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.functions import calendar as cal
from tenurelens.operators.cells import numeric
from tenurelens.operators.model import evaluation_row
from tenurelens.operators.worklogs import INACTIVITY_LABEL_SQL, inactivity_label


def person_week_activity(worklogs: DataFrame, day_shift: int = 1) -> DataFrame:
    """Per person and (calendar year, ISO week) of the work date: days, seconds, interior flag."""
    days = (worklogs.where(F.col("author").isNotNull() & F.col("startdate").isNotNull())
            .groupBy(F.col("author").alias("staff"), cal.log_date(F.col("startdate")).alias("log_date"))
            .agg(F.sum(F.coalesce(F.col("timeworked"), F.lit(0))).alias("seconds")))
    wd = cal.work_date(F.col("log_date"), day_shift)
    span = Window.partitionBy("staff")
    days = days.select("staff", "seconds", wd.alias("work_date"),
                       cal.is_weekend(wd).alias("is_weekend"),
                       cal.week_year(wd).alias("year"), cal.week_number(wd).alias("week"),
                       F.min(wd).over(span).alias("min_date"), F.max(wd).over(span).alias("max_date"))
    y, w = F.col("year"), F.col("week")
    edge = (((y == F.year("min_date")) & (w == F.weekofyear("min_date")))
            | ((y == F.year("max_date")) & (w == F.weekofyear("max_date"))))
    return days.groupBy("staff", "year", "week").agg(
        F.count_if(~F.col("is_weekend")).alias("weekday_days"),
        F.count_if(F.col("is_weekend")).alias("weekend_days"),
        F.sum("seconds").alias("seconds"),
        (~F.max(edge)).alias("interior"),
    )


def name_variants(worklogs: DataFrame, issues: DataFrame) -> DataFrame:
    """Exact spellings that share a case- and space-insensitive key with another spelling."""
    names = (worklogs.select(F.col("author").alias("name"), F.lit(1).alias("w"), F.lit(0).alias("i"))
             .unionByName(issues.select(F.col("assignee").alias("name"), F.lit(0).alias("w"),
                                        F.lit(1).alias("i")))
             .where(F.col("name").isNotNull())
             .groupBy("name")
             .agg(F.sum("w").cast("bigint").alias("worklog_rows"),
                  F.sum("i").cast("bigint").alias("issue_rows"))
             .withColumn("name_key", F.lower(F.trim(F.col("name")))))
    spellings = F.count(F.lit(1)).over(Window.partitionBy("name_key"))
    return (names.withColumn("_n", spellings).where(F.col("_n") > 1)
            .select("name_key", "name", "worklog_rows", "issue_rows"))


def monthly_inactivity(worklogs: DataFrame, days: int = 25) -> DataFrame:
    """Per month end D: people with a log on or before D, and those with none in [D - days, D].

    Month ends are those of months in which anyone logged work.  Each logged day
    marks only the month ends within `days` after it, and people are counted by their
    first month before the counts are added up, so no step pairs people with all months.
    """
    per_day = (worklogs.where(F.col("author").isNotNull() & F.col("startdate").isNotNull())
               .select(F.col("author").alias("staff"), F.to_date("startdate").alias("d")).distinct())
    months = [r[0] for r in per_day.select(F.last_day("d")).distinct().collect()]
    later = F.filter(F.array(*[F.lit(e) for e in months]).cast("array<date>"), lambda e: e >= F.col("first"))
    seen = (per_day.groupBy("staff").agg(F.last_day(F.min("d")).alias("first"))
            .groupBy("first").agg(F.count("*").alias("new"))
            .select("new", F.explode(later).alias("month_end"))
            .groupBy("month_end").agg(F.sum("new").alias("people_seen")))
    reach = F.date_add("d", days)
    ends = F.filter(F.transform(F.sequence(F.trunc("d", "month"), reach, F.expr("interval 1 month")), F.last_day),
                    lambda e: e <= reach)
    active = (per_day.select("staff", F.explode(ends).alias("month_end")).distinct()
              .groupBy("month_end").agg(F.count("*").alias("people_active")))
    return (seen.join(active, "month_end", "left")
            .select("month_end", "people_seen",
                    (F.col("people_seen") - F.coalesce("people_active", F.lit(0))).alias("people_off"))
            .withColumn("off_share", F.col("people_off") / F.col("people_seen")))


def label_backtest(worklogs: DataFrame, cutoff: dt.date = dt.date(2015, 1, 1),
                   days: int = 25) -> DataFrame:
    """Per author with a log on or before `cutoff`: last date, label at the cut-off, return.

    One grouped aggregation with conditional min/max, so it is a single
    shuffle with partial aggregation.
    """
    d = F.to_date("startdate")
    before = F.max(F.when(d <= F.lit(cutoff), d))
    after = F.min(F.when(d > F.lit(cutoff), d))
    per = (worklogs.where(F.col("author").isNotNull() & F.col("startdate").isNotNull())
           .groupBy(F.col("author").alias("staff"))
           .agg(before.alias("last_date"), after.alias("first_return")))
    label = F.when(F.datediff(F.lit(cutoff), F.col("last_date")) > days, 1).otherwise(0)
    return per.where(F.col("last_date").isNotNull()).select(
        "staff", "last_date", label.alias("is_off"),
        F.col("first_return").isNotNull().alias("returned"), "first_return")


def project_inactivity(worklogs: DataFrame, issues: DataFrame,
                       as_of: dt.date = dt.date(2015, 4, 25), days: int = 25) -> DataFrame:
    """Per project: people who logged work on its issues, how many are inactive, the share.

    Work logs first collapse to (author, issue) with their last date (partial
    aggregation, so repeated and heavy authors shrink before any shuffle);
    the label per author and the (project, author) pairs both come from that
    table, and a join on the author brings them together.
    """
    per_issue = (worklogs.where(F.col("author").isNotNull())
                 .groupBy(F.col("author").alias("staff"), "issueid")
                 .agg(F.max(F.to_date("startdate")).alias("last_date")))
    label = F.when(F.datediff(F.lit(as_of), F.max("last_date")) > days, 1).otherwise(0)
    labels = per_issue.groupBy("staff").agg(label.alias("is_off"))
    projects = issues.select(F.col("id").alias("issueid"), "project")
    pairs = per_issue.join(projects, "issueid").select("project", "staff").distinct()
    return (pairs.join(labels, "staff")
            .groupBy("project")
            .agg(F.count(F.lit(1)).alias("people"), F.sum("is_off").cast("bigint").alias("inactive"))
            .withColumn("inactive_share", F.col("inactive") / F.col("people")))


def effort_trend(worklogs: DataFrame, long_day_seconds: int = 36000, day_shift: int = 1) -> DataFrame:
    """Per person and month of the log date: seconds, weekday days worked, long days.

    Entries roll up to (person, day) first, so the monthly grouping sees at
    most one row per person and day.
    """
    days = (worklogs.where(F.col("author").isNotNull() & F.col("startdate").isNotNull())
            .groupBy(F.col("author").alias("staff"), cal.log_date(F.col("startdate")).alias("log_date"))
            .agg(F.sum(F.coalesce(F.col("timeworked"), F.lit(0))).alias("seconds")))
    weekday = ~cal.is_weekend(cal.work_date(F.col("log_date"), day_shift))
    return (days.groupBy("staff", F.trunc("log_date", "month").alias("month"))
            .agg(F.sum("seconds").alias("seconds"),
                 F.count_if(weekday).alias("weekday_days"),
                 F.count_if(weekday & (F.col("seconds") > long_day_seconds)).alias("long_days")))


def published_accuracy(cells: DataFrame, worklogs: DataFrame, as_of: dt.date = dt.date(2015, 4, 25), days: int = 25,
                       family: str = "content") -> DataFrame:
    """Per version in the store: counts and ratios of its predictions against today's inactivity label.

    A prediction is a row key and version with both an `is_off` of 0 (still working when
    it was published) and a `predict` of 0 or 1.  People without a label are left out.
    """
    def newest(qualifier: str):
        return numeric(F.max(F.when(F.col("qualifier") == qualifier, F.col("value")))).alias(qualifier)

    published = (cells.where((F.col("family") == family) & F.col("qualifier").isin("is_off", "predict"))
                 .groupBy("row_key", "version").agg(newest("is_off"), newest("predict"))
                 .where("is_off = 0 AND predict IN (0, 1)").select(F.col("row_key").alias("staff"), "version", "predict"))
    outcome = inactivity_label(worklogs, as_of, days).select("staff", F.col("is_off").alias("label"))
    return evaluation_row(published.join(outcome, "staff"), prediction="predict", by=("version",))



# Expected-result SQL (DuckDB).

PERSON_WEEK_ACTIVITY_SQL = """
WITH d AS (SELECT author AS staff, CAST(startdate AS DATE) AS log_date, SUM(coalesce(timeworked, 0)) AS seconds
           FROM worklogs WHERE author IS NOT NULL AND startdate IS NOT NULL GROUP BY 1, 2),
c AS (SELECT staff, seconds, log_date + 1 AS work_date, isodow(log_date + 1) >= 6 AS is_weekend,
             CAST(year(log_date + 1) AS INTEGER) AS year, CAST(weekofyear(log_date + 1) AS INTEGER) AS week,
             MIN(log_date + 1) OVER (PARTITION BY staff) AS min_date,
             MAX(log_date + 1) OVER (PARTITION BY staff) AS max_date FROM d)
SELECT staff, year, week,
       COUNT(*) FILTER (WHERE NOT is_weekend) AS weekday_days,
       COUNT(*) FILTER (WHERE is_weekend) AS weekend_days,
       CAST(SUM(seconds) AS BIGINT) AS seconds,
       NOT bool_or((year = year(min_date) AND week = weekofyear(min_date))
                   OR (year = year(max_date) AND week = weekofyear(max_date))) AS interior
FROM c GROUP BY staff, year, week
"""

NAME_VARIANTS_SQL = """
WITH n AS (SELECT name, CAST(SUM(w) AS BIGINT) AS worklog_rows, CAST(SUM(i) AS BIGINT) AS issue_rows
           FROM (SELECT author AS name, 1 AS w, 0 AS i FROM worklogs
                 UNION ALL SELECT assignee, 0, 1 FROM issues) WHERE name IS NOT NULL GROUP BY name),
k AS (SELECT lower(trim(name)) AS name_key, * FROM n)
SELECT name_key, name, worklog_rows, issue_rows FROM k
WHERE name_key IN (SELECT name_key FROM k GROUP BY name_key HAVING COUNT(*) > 1)
"""

MONTHLY_INACTIVITY_SQL = """
WITH d AS (SELECT DISTINCT author AS staff, CAST(startdate AS DATE) AS d FROM worklogs
           WHERE author IS NOT NULL AND startdate IS NOT NULL),
e AS (SELECT DISTINCT CAST(last_day(d) AS DATE) AS month_end FROM d),
f AS (SELECT staff, MIN(d) AS first FROM d GROUP BY staff),
seen AS (SELECT e.month_end, COUNT(*) AS people_seen FROM e JOIN f ON f.first <= e.month_end
         GROUP BY e.month_end),
act AS (SELECT e.month_end, COUNT(DISTINCT d.staff) AS people_active FROM e JOIN d
          ON d.d <= e.month_end AND e.month_end <= d.d + 25 GROUP BY e.month_end)
SELECT s.month_end, s.people_seen, s.people_seen - coalesce(a.people_active, 0) AS people_off,
       (s.people_seen - coalesce(a.people_active, 0)) / s.people_seen AS off_share
FROM seen s LEFT JOIN act a ON s.month_end = a.month_end
"""

LABEL_BACKTEST_SQL = """
WITH p AS (SELECT author AS staff,
                  MAX(CASE WHEN CAST(startdate AS DATE) <= DATE '2015-01-01'
                           THEN CAST(startdate AS DATE) END) AS last_date,
                  MIN(CASE WHEN CAST(startdate AS DATE) > DATE '2015-01-01'
                           THEN CAST(startdate AS DATE) END) AS first_return
           FROM worklogs WHERE author IS NOT NULL AND startdate IS NOT NULL GROUP BY author)
SELECT staff, last_date,
       CAST(CASE WHEN DATE '2015-01-01' - last_date > 25 THEN 1 ELSE 0 END AS INTEGER) AS is_off,
       first_return IS NOT NULL AS returned, first_return
FROM p WHERE last_date IS NOT NULL
"""

PROJECT_INACTIVITY_SQL = """
WITH l AS (SELECT author AS staff,
                  CASE WHEN DATE '2015-04-25' - MAX(CAST(startdate AS DATE)) > 25 THEN 1 ELSE 0 END
                    AS is_off
           FROM worklogs WHERE author IS NOT NULL GROUP BY author),
p AS (SELECT DISTINCT i.project, w.author AS staff FROM worklogs w JOIN issues i ON w.issueid = i.id
      WHERE w.author IS NOT NULL)
SELECT p.project, COUNT(*) AS people, CAST(SUM(l.is_off) AS BIGINT) AS inactive,
       SUM(l.is_off) / COUNT(*) AS inactive_share
FROM p JOIN l ON p.staff = l.staff GROUP BY p.project
"""

EFFORT_TREND_SQL = """
WITH d AS (SELECT author AS staff, CAST(startdate AS DATE) AS log_date, SUM(coalesce(timeworked, 0)) AS seconds
           FROM worklogs WHERE author IS NOT NULL AND startdate IS NOT NULL GROUP BY 1, 2)
SELECT staff, CAST(date_trunc('month', log_date) AS DATE) AS month,
       CAST(SUM(seconds) AS BIGINT) AS seconds,
       COUNT(*) FILTER (WHERE isodow(log_date + 1) < 6) AS weekday_days,
       COUNT(*) FILTER (WHERE isodow(log_date + 1) < 6 AND seconds > 36000) AS long_days
FROM d GROUP BY 1, 2
"""

PUBLISHED_ACCURACY_SQL = f"""
WITH p AS (
  SELECT row_key, version, try_cast(max(value) FILTER (qualifier = 'is_off') AS DOUBLE) AS was_off,
         try_cast(max(value) FILTER (qualifier = 'predict') AS DOUBLE) AS predict
  FROM served_cells WHERE family = 'content' GROUP BY row_key, version),
c AS (
  SELECT version, count(*) FILTER (is_off = 1 AND predict = 1) AS tp, count(*) FILTER (is_off = 0 AND predict = 0) AS tn,
         count(*) FILTER (is_off = 0 AND predict = 1) AS fp, count(*) FILTER (is_off = 1 AND predict = 0) AS fn
  FROM p JOIN ({INACTIVITY_LABEL_SQL}) l ON l.staff = p.row_key
  WHERE was_off = 0 AND predict IN (0, 1) GROUP BY version)
SELECT version, tp, tn, fp, fn, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision, CASE WHEN tn + fn > 0 THEN tn / (tn + fn) END AS npv
FROM c
"""
