"""Refreshing a stored feature table after new issues and work logs arrive.

Every feature of a person depends only on rows where that person is the
author or assignee (plus the fixed priority lookup and parameters).  So a
refresh recomputes exactly the people named in the new rows, from all of
their rows, and keeps every other stored row as it is.  People who newly
qualify appear, people who no longer qualify disappear, and the result
equals a full rebuild.  The refreshed table is written as the store's next
generation, so a rerun after a stop produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.config import DEFAULT_CONFIG, FeatureConfig
from tenurelens.plans.features import prepare_features
from tenurelens.sources.storage import publish_generation, read_current


def affected_people(new_issues: DataFrame, new_worklogs: DataFrame) -> DataFrame:
    """Distinct non-null assignees and authors of the new rows."""
    a = new_issues.select(F.col("assignee").alias("staff"))
    b = new_worklogs.select(F.col("author").alias("staff"))
    return a.unionByName(b).where(F.col("staff").isNotNull()).distinct()


def refresh_features(stored: DataFrame, issues: DataFrame, worklogs: DataFrame,
                     priorities: DataFrame, new_issues: DataFrame, new_worklogs: DataFrame,
                     cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored table with the people of the new rows recomputed.

    `issues` and `worklogs` are the full tables, new rows included.
    """
    changed = affected_people(new_issues, new_worklogs)
    their_issues = issues.join(changed.withColumnRenamed("staff", "assignee"), "assignee", "left_semi")
    their_logs = worklogs.join(changed.withColumnRenamed("staff", "author"), "author", "left_semi")
    recomputed = prepare_features(their_issues, their_logs, priorities, cfg)
    kept = stored.join(changed, "staff", "left_anti")
    return kept.unionByName(recomputed)


def refresh_feature_store(store_root: str, issues: DataFrame, worklogs: DataFrame,
                          priorities: DataFrame, new_issues: DataFrame, new_worklogs: DataFrame,
                          cfg: FeatureConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge the refresh into the feature store's next generation and return it."""
    spark = issues.sparkSession
    stored = read_current(spark, store_root)
    if stored is None:
        raise FileNotFoundError(f"no committed feature table under {store_root}")
    refreshed = refresh_features(stored, issues, worklogs, priorities, new_issues, new_worklogs, cfg)
    return publish_generation(refreshed, store_root)
