"""Work-log measures kept current as entries arrive, late entries included.

After each run the batches written so far are folded into a snapshot, so a
read costs the current state plus the batches of later runs.

No watermark is set: an entry may arrive months after the day it reports,
and it must still update that day, so the aggregation state keeps every
(person, day) or person key.  That state grows with people times days, not
with entries, and lives in the checkpoint's state store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.functions import calendar as cal
from tenurelens.schemas import WORKLOGS
from tenurelens.streaming.sinks import FILES_PER_BATCH, KeyedUpsertSink, run_available

DAY_KEYS = ("staff", "log_date")


def read_worklog_stream(spark: SparkSession, source_dir: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.schema(WORKLOGS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _day_totals(entries: DataFrame) -> DataFrame:
    return (entries.where(F.col("startdate").isNotNull())
            .groupBy(F.col("author").alias("staff"), cal.log_date(F.col("startdate")).alias("log_date"))
            .agg(F.sum(F.coalesce(F.col("timeworked"), F.lit(0))).alias("seconds"),
                 F.count(F.lit(1)).alias("entries")))


def daily_totals_sink(output_dir: str) -> KeyedUpsertSink:
    return KeyedUpsertSink(output_dir, DAY_KEYS,
                           "staff string, log_date date, seconds bigint, entries bigint")


def stream_daily_worklog_totals(spark: SparkSession, source_dir: str, output_dir: str,
                                checkpoint: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Per (author, log date) seconds and entry count, upserted per batch.

    A missing duration adds nothing, so a day whose entries all lack one
    totals 0 seconds.
    """
    sink = daily_totals_sink(output_dir)
    run_available(_day_totals(read_worklog_stream(spark, source_dir, files_per_batch)),
                  sink, checkpoint)
    sink.compact(spark)
    return sink.read(spark)


def stream_long_days(spark: SparkSession, source_dir: str, output_dir: str, checkpoint: str,
                     seconds: int = 36000, day_shift: int = 1, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Weekday totals per (author, log date); the long days are those above `seconds`.

    Totals of every weekday are kept, so a day can enter (or, after a
    negative correction, leave) the result when a late entry arrives.
    """
    entries = read_worklog_stream(spark, source_dir, files_per_batch)
    weekday = ~cal.is_weekend(cal.work_date(cal.log_date(F.col("startdate")), day_shift))
    sink = daily_totals_sink(output_dir)
    run_available(_day_totals(entries.where(weekday)), sink, checkpoint)
    sink.compact(spark)
    return (sink.read(spark).where(F.col("seconds") > seconds)
            .select("staff", "log_date", "seconds"))


def stream_inactivity_label(spark: SparkSession, source_dir: str, output_dir: str,
                            checkpoint: str, as_of: dt.date = dt.date(2015, 4, 25),
                            days: int = 25, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Last logged date per author (never lowered by late entries) and the label."""
    last = (read_worklog_stream(spark, source_dir, files_per_batch)
            .groupBy(F.col("author").alias("staff"))
            .agg(F.max(cal.log_date(F.col("startdate"))).alias("last_date")))
    sink = KeyedUpsertSink(output_dir, ("staff",), "staff string, last_date date")
    run_available(last, sink, checkpoint)
    sink.compact(spark)
    label = F.when(F.datediff(F.lit(as_of), F.col("last_date")) > days, 1).otherwise(0)
    return sink.read(spark).select("staff", "last_date", label.alias("is_off"))
