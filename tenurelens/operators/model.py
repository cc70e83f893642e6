"""Classifier of the inactivity label: assemble, split, fit, persist, score, evaluate.

The model is a Spark ML `PipelineModel`: a SQL stage that turns the 45
feature columns into doubles with nulls as 0, a `VectorAssembler`, and the
classifier.  Any binary classifier `Estimator` can replace the default logistic
regression; scores of one without a `probability` column have null there.  Training rows are
chosen by a hash of the person key, so the split is repeatable on any
cluster layout.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.config import FEATURE_COLUMNS, LABEL_COLUMN
from tenurelens.functions.sampling import in_sample
from tenurelens.operators.profiles import FEATURE_TABLE_SQL

VECTOR_COLUMN = "features_vec"


def _filled(c: str):
    return F.coalesce(F.col(c).cast("double"), F.lit(0.0))


def assemble_features(table: DataFrame, feature_columns=FEATURE_COLUMNS) -> DataFrame:
    """staff, features (array of doubles, nulls as 0) and label (is_off as double)."""
    return table.select(
        "staff",
        F.array(*[_filled(c) for c in feature_columns]).alias("features"),
        F.col(LABEL_COLUMN).cast("double").alias("label"),
    )


def training_sample(rows: DataFrame, fraction: float = 0.7, seed: int = 11,
                    key: str = "staff") -> DataFrame:
    """Rows whose key hash falls in the training fraction."""
    return rows.where(in_sample(F.col(key), fraction, seed))


def holdout_rest(rows: DataFrame, training: DataFrame, on: str | list[str] = "staff") -> DataFrame:
    """Rows not in the training sample, matched by key."""
    keys = [on] if isinstance(on, str) else list(on)
    return rows.join(training.select(*keys).distinct(), keys, "left_anti")


def default_estimator(max_iter: int = 1000) -> Estimator:
    """Logistic regression with no intercept and no penalty."""
    return LogisticRegression(featuresCol=VECTOR_COLUMN, labelCol="label", maxIter=max_iter,
                              regParam=0.0, elasticNetParam=0.0, fitIntercept=False,
                              standardization=True, tol=1e-10, threshold=0.5)


def with_label(table: DataFrame, label_column: str = LABEL_COLUMN) -> DataFrame:
    """The table with `label`: its 0/1 label column as a double."""
    return table.withColumn("label", F.col(label_column).cast("double"))


def _constant_mixes(training: DataFrame, feature_columns) -> dict[str, str]:
    """SQL terms to add to features that are constant but not 0 in the training rows.

    Spark's solver gives a constant column no weight when there is no intercept.
    Adding a multiple of a varying column lets it take one; a linear model on the
    mixed columns is the same family of models on the original ones.
    """
    found = training.agg(*[f(_filled(c)).alias(f"{n}_{c}") for c in feature_columns
                           for n, f in (("lo", F.min), ("hi", F.max))]).first().asDict()
    spread = {c: found[f"hi_{c}"] - found[f"lo_{c}"] for c in feature_columns if found[f"lo_{c}"] is not None}
    varying = next((c for c, s in spread.items() if s), None)
    return {} if varying is None else {
        c: f" + {found[f'lo_{c}'] / spread[varying]!r}D * coalesce(CAST(`{varying}` AS DOUBLE), 0D)"
        for c, s in spread.items() if not s and found[f"lo_{c}"]}


def feature_pipeline(estimator: Estimator | None = None, feature_columns=FEATURE_COLUMNS,
                     mixes: dict[str, str] | None = None) -> Pipeline:
    """Nulls to 0, features into a vector, then the classifier (label column `label`).

    Any table with numeric feature columns fits; the fitted model scores
    tables without a label too.
    """
    fill = ", ".join(f"coalesce(CAST(`{c}` AS DOUBLE), 0D){(mixes or {}).get(c, '')} AS `__in_{c}`"
                     for c in feature_columns)
    prep = SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[f"__in_{c}" for c in feature_columns],
                                outputCol=VECTOR_COLUMN)
    return Pipeline(stages=[prep, assembler, estimator or default_estimator()])


# Training rows per task.  Iterative solvers run one job per iteration, so a
# small table spread over many tasks pays the task overhead hundreds of times.
ROWS_PER_TRAINING_TASK = 500_000


def right_sized(df: DataFrame, rows_per_task: int = ROWS_PER_TRAINING_TASK) -> DataFrame:
    """Merge partitions (without a shuffle) so each holds about `rows_per_task` rows."""
    n = df.count()
    want = max(1, -(-n // rows_per_task))
    return df.coalesce(want) if want < df.rdd.getNumPartitions() else df


def train_classifier(training: DataFrame, estimator: Estimator | None = None,
                     feature_columns=FEATURE_COLUMNS, label_column: str = LABEL_COLUMN) -> PipelineModel:
    """Fit the pipeline on feature-table rows (one row per person)."""
    labelled = right_sized(with_label(training, label_column))
    mixes = None if estimator else _constant_mixes(labelled, feature_columns)
    return feature_pipeline(estimator, feature_columns, mixes).fit(labelled)


def coefficients(spark: SparkSession, model: PipelineModel,
                 feature_columns=FEATURE_COLUMNS) -> DataFrame:
    """One row per feature name with its fitted coefficient, in feature order.

    A linear model's coefficient is the margin of a row with 1 in that feature
    and 0 elsewhere, less the margin of an all-zero row.
    """
    names = list(feature_columns)
    units = [(-1, *[0.0] * len(names))] + [(i, *[float(i == j) for j in range(len(names))]) for i in range(len(names))]
    rows = model.transform(spark.createDataFrame(units, "_row int, " + ", ".join(f"`{c}` double" for c in names)))
    margin = {r[0]: r[1][1] for r in rows.select("_row", vector_to_array("rawPrediction")).collect()}
    return spark.createDataFrame([(c, margin[i] - margin[-1]) for i, c in enumerate(names)],
                                 "feature string, coefficient double")


def score_reasons(table: DataFrame, model: PipelineModel, feature_columns=FEATURE_COLUMNS,
                  key: str = "staff") -> DataFrame:
    """How much each feature moves a linear model's score from the average row's.

    One row per key and feature: value (null as 0), contribution (coefficient times
    the distance from the mean), place (1 raises the score most; ties by feature
    name) and the row's probability.
    """
    weights = dict(coefficients(table.sparkSession, model, feature_columns).collect())
    means = table.agg(*[F.avg(_filled(c)).alias(c) for c in feature_columns]).first()
    scored = score(model, table, keep=(key, *feature_columns))
    reasons = F.array_sort(F.array(*[F.struct(
        (F.lit(weights[c]) * (F.lit(means[c]) - _filled(c))).alias("lowers"), F.lit(c).alias("feature"),
        _filled(c).alias("value")) for c in feature_columns]))
    return (scored.select(key, "probability", F.posexplode(reasons).alias("at", "r"))
            .select(key, "r.feature", "r.value", (F.lit(0.0) - F.col("r.lowers")).alias("contribution"),
                    (F.col("at") + 1).alias("place"), "probability"))


def save_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save over any earlier model at `path`; returns the same model."""
    model.write().overwrite().save(path)
    return model


def persist_model(model: PipelineModel, path: str) -> PipelineModel:
    """Save over any earlier model at `path` and return the reloaded model."""
    save_model(model, path)
    return PipelineModel.load(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score(model: PipelineModel, table: DataFrame, threshold: float = 0.5,
          keep: tuple[str, ...] = ("staff",)) -> DataFrame:
    """Probability of label 1 and the 0/1 prediction (1 when probability > threshold)."""
    scored = model.transform(table)
    if "probability" not in scored.columns:
        return scored.select(*keep, F.lit(None).cast("double").alias("probability"), "prediction")
    p = vector_to_array(F.col("probability")).getItem(1)
    return (scored.select(*keep, p.alias("probability"))
            .withColumn("prediction", (F.col("probability") > threshold).cast("double")))


def confusion_counts(scored: DataFrame, label: str = "label",
                     prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """tp, tn, fp, fn of a scored set, or of each group of it, in one pass."""
    y, p = F.col(label), F.col(prediction)
    return scored.groupBy(*by).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )


def _ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def metric_columns():
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    return [
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        _ratio(tp, tp + fn).alias("sensitivity"),
        _ratio(tn, tn + fp).alias("specificity"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tn, tn + fn).alias("npv"),
    ]


def classification_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, sensitivity, specificity, precision and npv; null on a zero denominator."""
    return counts.select(*metric_columns())


def evaluation_row(scored: DataFrame, label: str = "label",
                   prediction: str = "prediction", by: tuple[str, ...] = ()) -> DataFrame:
    """Counts and ratios in one row, or in one row per group."""
    return confusion_counts(scored, label, prediction, by).select(
        *by, "tp", "tn", "fp", "fn", *metric_columns())


# Expected-result SQL (DuckDB) for the two ratio steps, given a relation `counts`.
CLASSIFICATION_METRICS_FROM_COUNTS_SQL = """
SELECT CASE WHEN tp + tn + fp + fn = 0 THEN NULL ELSE (tp + tn) / (tp + tn + fp + fn) END AS accuracy,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS sensitivity,
       CASE WHEN tn + fp = 0 THEN NULL ELSE tn / (tn + fp) END AS specificity,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tn + fn = 0 THEN NULL ELSE tn / (tn + fn) END AS npv
FROM counts
"""


# Expected-result SQL (DuckDB) for the assembled rows and the key-hash split.
ASSEMBLE_FEATURES_SQL = (
    "SELECT staff, [" + ", ".join(f"coalesce(CAST({c} AS DOUBLE), 0.0)" for c in FEATURE_COLUMNS)
    + "] AS features, CAST(is_off AS DOUBLE) AS label FROM (" + FEATURE_TABLE_SQL + ")")

_IN_SAMPLE = "CAST('0x' || substr(md5('11:' || staff), 1, 8) AS UBIGINT) < 0.7 * 4294967296"

TRAINING_SAMPLE_SQL = f"SELECT * FROM ({ASSEMBLE_FEATURES_SQL}) WHERE {_IN_SAMPLE}"

HOLDOUT_REST_SQL = f"SELECT * FROM ({ASSEMBLE_FEATURES_SQL}) WHERE NOT ({_IN_SAMPLE})"
