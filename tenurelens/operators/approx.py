"""Approximate summaries with bounded error and bounded memory per group.

All of them are single grouped aggregations with mergeable sketches
(HyperLogLog++ for distinct counts, quantile summaries for percentiles), so
partial aggregation on the map side keeps a heavy author's data from
landing in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.config import MEASURE_COLUMNS
from tenurelens.functions import calendar as cal

# Relative standard deviation of distinct counts; five deviations stay under 5 %.
DISTINCT_RSD = 0.01
# Quantile accuracy: rank error at most 1/QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def active_authors_per_week(worklogs: DataFrame, day_shift: int = 1,
                            rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct authors per (calendar year, ISO week) of the work date."""
    wd = cal.work_date(cal.log_date(F.col("startdate")), day_shift)
    return (worklogs.where(F.col("startdate").isNotNull() & F.col("author").isNotNull())
            .groupBy(cal.week_year(wd).alias("year"), cal.week_number(wd).alias("week"))
            .agg(F.approx_count_distinct("author", rsd).alias("active")))


def daily_totals(worklogs: DataFrame) -> DataFrame:
    """Seconds logged per (author, date of startdate), repeats counting.

    A missing duration adds nothing, so a day whose entries all lack one
    totals 0 seconds.
    """
    return (worklogs.where(F.col("startdate").isNotNull() & F.col("author").isNotNull())
            .groupBy(F.col("author").alias("staff"), F.to_date("startdate").alias("log_date"))
            .agg(F.sum(F.coalesce(F.col("timeworked"), F.lit(0))).alias("seconds")))


def daily_seconds_quantiles(worklogs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per person: number of days, approximate median and 90th percentile of daily totals."""
    q = F.percentile_approx("seconds", [0.5, 0.9], accuracy)
    return (daily_totals(worklogs).groupBy("staff")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("staff", "days", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def feature_quantiles(features: DataFrame, measures=MEASURE_COLUMNS,
                      accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Non-null count and approximate quartiles of each measure, one row per measure.

    One pass over the table computes every measure's sketch; the result is
    then turned into rows.
    """
    aggs = []
    for m in measures:
        aggs += [F.count(m).alias(f"{m}__n"),
                 F.percentile_approx(F.col(m).cast("double"), [0.25, 0.5, 0.75], accuracy)
                 .alias(f"{m}__q")]
    wide = features.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}__n").alias("non_null"),
                              F.col(f"{m}__q")[0].alias("q1"), F.col(f"{m}__q")[1].alias("q2"),
                              F.col(f"{m}__q")[2].alias("q3")) for m in measures])
    return wide.select(F.inline(rows))
