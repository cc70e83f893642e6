"""Split, fit, save, evaluate and score: the analysis job.

The feature table is read from storage once; every later step (fit, hold-out
evaluation, scoring everyone) reads those stored rows instead of re-running
the feature plan.  Evaluation computes all counts in one aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenurelens.config import FEATURE_COLUMNS, LABEL_COLUMN
from tenurelens.functions.sampling import in_sample
from tenurelens.operators import model as m
from tenurelens.sources.storage import write_parquet


@dataclass
class Analysis:
    model: PipelineModel | None
    scores: DataFrame   # key, label, in_training, probability, prediction
    metrics: DataFrame  # tp, tn, fp, fn and five ratios, one row


def fit_and_score(table: DataFrame, in_training: Column, model_path: str, output_dir: str | None = None,
                  estimator: Estimator | None = None, feature_columns=FEATURE_COLUMNS,
                  label_column: str = LABEL_COLUMN, keys: tuple[str, ...] = ("staff",)) -> Analysis:
    """Fit on the rows that `in_training` selects, save the model, evaluate and score.

    Rows without a label are scored only; labelled rows outside the training rows
    are the hold-out.  Without training rows there is no model, and probabilities
    and predictions are null.  With `output_dir`, the hold-out metrics and all scores
    are written there (`metrics/`, `scores/`) and returned read back.
    """
    known = F.col(label_column).isNotNull()
    flagged = m.with_label(table, label_column).withColumn("in_training", known & F.coalesce(in_training, F.lit(False)))
    train, keep = flagged.where("in_training"), (*keys, "label", "in_training")
    if train.isEmpty():
        model, unknown = None, F.lit(None).cast("double")
        scores = flagged.select(*keep, unknown.alias("probability"), unknown.alias("prediction"))
    else:
        model = m.save_model(m.train_classifier(train, estimator, feature_columns, label_column), model_path)
        scores = m.score(model, flagged, keep=keep)
    if output_dir:
        scores = write_parquet(scores, f"{output_dir}/scores")
    metrics = m.evaluation_row(scores.where("label IS NOT NULL AND NOT in_training"))
    if output_dir:
        metrics = write_parquet(metrics, f"{output_dir}/metrics")
    return Analysis(model, scores, metrics)


def analyze_features(table: DataFrame, model_path: str, output_dir: str | None = None,
                     estimator: Estimator | None = None, fraction: float = 0.7,
                     seed: int = 11, feature_columns=FEATURE_COLUMNS,
                     label_column: str = LABEL_COLUMN, key: str = "staff") -> Analysis:
    """`fit_and_score` with training rows chosen by a hash of `key`."""
    return fit_and_score(table, in_sample(F.col(key), fraction, seed), model_path, output_dir, estimator,
                         feature_columns, label_column, (key,))


def holdout_evaluation(table: DataFrame, model: PipelineModel, fraction: float = 0.7,
                       seed: int = 11) -> DataFrame:
    """Counts and ratios of the model on the rows outside the training sample."""
    train = m.training_sample(table, fraction, seed)
    rest = m.holdout_rest(table, train)
    return m.evaluation_row(m.score(model, m.with_label(rest), keep=("staff", "label")))
