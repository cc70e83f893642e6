"""Which issues exceed their estimate: the analysis job keyed by issue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.config import DEFAULT_CONFIG, FeatureConfig
from tenurelens.functions.joins import checked_broadcast


def overrun_table(issues: DataFrame, priorities: DataFrame, cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """id, overrun, the estimate and a 0/1 column per known priority and type, for estimated issues.

    overrun is 1 when a resolved issue took longer than estimated, else 0, and null
    for issues without a resolution or time spent.
    """
    lookup = checked_broadcast(priorities.select(F.col("id").alias("priority"), "pname"))
    overrun = F.when(F.col("resolution").isNotNull() & F.col("timespent").isNotNull(),
                     (F.col("timespent") > F.col("timeoriginalestimate")).cast("int"))
    return (issues.where("timeoriginalestimate IS NOT NULL").join(lookup, "priority", "left")
            .select("id", overrun.alias("overrun"), "timeoriginalestimate",
                    *[F.coalesce((F.col("pname") == name).cast("int"), F.lit(0)).alias(c)
                      for name, c in cfg.priority_columns],
                    *[F.coalesce((F.col("issuetype") == t).cast("int"), F.lit(0)).alias(f"issuetype{t}")
                      for t in cfg.issue_types]))


def overrun_features(cfg: FeatureConfig = DEFAULT_CONFIG) -> tuple[str, ...]:
    return ("timeoriginalestimate", *cfg.share_columns)
