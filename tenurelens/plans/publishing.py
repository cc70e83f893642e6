"""Publishing scores and links to the serving store (see `sources.cell_store`)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.config import DEFAULT_CELL_VERSION
from tenurelens.operators import cells as c
from tenurelens.sources.cell_store import CellStore


def scored_features(features: DataFrame, scores: DataFrame) -> DataFrame:
    """Feature rows with the model's prediction attached."""
    return features.join(scores.select("staff", "prediction"), "staff")


def publish_predictions(features: DataFrame, scores: DataFrame, store: CellStore, seed: DataFrame | None = None,
                        version: int = DEFAULT_CELL_VERSION) -> DataFrame:
    """Merge 47 content cells per scored person into the store and return it.

    A store without a version starts from the cells in `seed`.
    """
    return store.merge(c.prediction_cells(scored_features(features, scores), version), seed)


def assigned_issue_cells(issues: DataFrame, version: int = DEFAULT_CELL_VERSION) -> DataFrame:
    """One valueless `issues` cell per issue with an assignee."""
    return c.relation_cells(issues.select(F.col("assignee").alias("row_key"),
                                          F.col("id").alias("target")), "issues", version)


def link_assigned_issues(issues: DataFrame, store: CellStore, seed: DataFrame | None = None,
                         version: int = DEFAULT_CELL_VERSION) -> DataFrame:
    """Merge assignee-to-issue link cells into the store and return it."""
    return store.merge(assigned_issue_cells(issues, version), seed)
