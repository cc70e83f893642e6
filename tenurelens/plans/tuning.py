"""Choose how strongly to penalise the classifier's coefficients, by cross-validation.

People are dealt into folds by a hash of their key.  For each penalty, every fold is
scored by a model fitted on the other folds.  The fitted coefficients, one row per fold and
penalty, are joined to the people, so all models score the table in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.config import FEATURE_COLUMNS
from tenurelens.functions.sampling import key_hash32
from tenurelens.operators import model as m


def penalised(penalty: float) -> LogisticRegression:
    """Logistic regression without intercept, with a ridge penalty on standardised features."""
    return LogisticRegression(featuresCol=m.VECTOR_COLUMN, labelCol="label", maxIter=1000, regParam=penalty,
                              elasticNetParam=0.0, fitIntercept=False, standardization=True, tol=1e-10)


def tune_classifier(table: DataFrame, model_path: str, penalties: Sequence[float] = (0.001, 0.01, 0.1, 1.0),
                    folds: int = 5, seed: int = 11, feature_columns: Sequence[str] = FEATURE_COLUMNS,
                    parallelism: int = 4) -> DataFrame:
    """penalty, people, log_loss, accuracy and chosen; saves a model of everyone with the chosen penalty.

    The lowest mean log-loss wins, on a tie the larger penalty.  `table` is read once per
    fit, so pass a stored one.  If all people are in one fold nothing can be compared: people
    is then 0, the measures are null, no penalty is chosen and no model is saved.
    """
    spark = table.sparkSession
    dealt = table.withColumn("_fold", key_hash32(F.col("staff"), seed) % folds)
    present = [r[0] for r in dealt.select("_fold").distinct().orderBy("_fold").collect()]
    runs = [(fold, float(p)) for fold in present for p in penalties] if len(present) > 1 else []

    def fit(fold: int, penalty: float) -> tuple[int, float, list[float]]:
        fitted = m.train_classifier(dealt.where(F.col("_fold") != fold), penalised(penalty), feature_columns)
        return fold, penalty, fitted.stages[-1].coefficients.toArray().tolist()

    with ThreadPoolExecutor(parallelism) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(fit), *run) for run in runs]
        weights = spark.createDataFrame([s.result() for s in started], "_fold long, penalty double, weights array<double>")

    people = m.assemble_features(dealt, feature_columns).withColumn("_fold", key_hash32(F.col("staff"), seed) % folds)
    margin = F.aggregate(F.zip_with("features", "weights", lambda x, w: x * w), F.lit(0.0), lambda a, x: a + x)
    scored = people.join(F.broadcast(weights), "_fold").select("penalty", "label", margin.alias("margin"))
    towards = F.when(F.col("label") == 1, F.col("margin")).otherwise(-F.col("margin"))
    # log(1 + exp(-t)) without overflow for wrong and confident scores.
    loss = F.greatest(-towards, F.lit(0.0)) + F.log1p(F.exp(-F.abs(towards)))
    right = (F.col("margin") > 0) == (F.col("label") == 1)
    found = {r.penalty: r for r in scored.groupBy("penalty").agg(
        F.count("*").alias("people"), F.avg(loss).alias("log_loss"), F.avg(right.cast("int")).alias("accuracy")).collect()}
    best = min(found.values(), key=lambda r: (r.log_loss, -r.penalty)).penalty if found else None
    if best is not None:
        m.save_model(m.train_classifier(table, penalised(best), feature_columns), model_path)
    rows = [(float(p), *(found[p][1:] if p in found else (0, None, None)), p == best) for p in penalties]
    return spark.createDataFrame(rows, "penalty double, people long, log_loss double, accuracy double, chosen boolean")
