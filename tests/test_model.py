"""Split, fit, persistence and evaluation of the inactivity classifier."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tenurelens.config import FEATURE_COLUMNS
from tenurelens.operators import model as m
from tenurelens.plans import analysis as an
from tenurelens.plans.features import prepare_features
from tenurelens.sources.tables import TrackerTables


@pytest.fixture(scope="module")
def table(spark, sf):
    t = TrackerTables(spark, sf)
    return prepare_features(t.issues, t.worklogs, t.priorities).cache()


def test_split_is_disjoint_complete_and_layout_independent(spark, table):
    rows = m.assemble_features(table)
    train = m.training_sample(rows)
    rest = m.holdout_rest(rows, train)
    a = {r.staff for r in train.collect()}
    b = {r.staff for r in rest.collect()}
    everyone = {r.staff for r in rows.collect()}
    assert a.isdisjoint(b) and a | b == everyone
    for n in (1, 3, 17):
        assert {r.staff for r in m.training_sample(rows.repartition(n)).collect()} == a


def test_sample_rule_is_md5_prefix(spark):
    import hashlib
    names = ["a", "qa.shared", "QA.SHARED", "x y ", "ünï"]
    df = spark.createDataFrame([(n,) for n in names], "staff string")
    got = {r.staff for r in m.training_sample(df).collect()}
    want = {n for n in names
            if int(hashlib.md5(f"11:{n}".encode()).hexdigest()[:8], 16) < 0.7 * 2**32}
    assert got == want


def test_holdout_keeps_identical_rows_by_key(spark):
    df = spark.createDataFrame([("a", [1.0], 1.0), ("b", [1.0], 1.0)],
                               "staff string, features array<double>, label double")
    rest = m.holdout_rest(df, df.where("staff = 'a'"))
    assert [r.staff for r in rest.collect()] == ["b"]


def test_fit_reaches_the_likelihood_optimum(spark, table):
    train = m.training_sample(table)
    model = m.train_classifier(train)
    coef = np.array(model.stages[-1].coefficients.toArray())
    X = np.array([[float(r[c] or 0.0) for c in FEATURE_COLUMNS] for r in train.collect()])
    y = np.array([float(r.is_off) for r in train.collect()])
    p = 1 / (1 + np.exp(-np.clip(X @ coef, -700, 700)))
    loss = -np.mean(y * np.log(np.clip(p, 1e-300, 1)) + (1 - y) * np.log(np.clip(1 - p, 1e-300, 1)))
    # at the optimum (or along a separating direction) no small step lowers the loss
    grad = X.T @ (p - y) / len(y)
    scale = X.std(axis=0)
    scale[scale == 0] = 1.0
    step = -grad * scale**2
    if np.linalg.norm(step) > 0:
        step = step / np.linalg.norm(step / scale) * 1e-3
        p2 = 1 / (1 + np.exp(-np.clip(X @ (coef + step), -700, 700)))
        loss2 = -np.mean(y * np.log(np.clip(p2, 1e-300, 1)) + (1 - y) * np.log(np.clip(1 - p2, 1e-300, 1)))
        assert loss2 >= loss - 1e-4
    zero_cols = [i for i in range(X.shape[1]) if not X[:, i].any()]
    assert all(coef[i] == 0.0 for i in zero_cols)


def test_persisted_model_scores_identically(spark, table, tmp_path):
    model = m.train_classifier(m.training_sample(table))
    before = {r.staff: r.probability for r in m.score(model, table).collect()}
    path = str(tmp_path / "model")
    m.persist_model(model, path)
    m.persist_model(model, path)  # saving again replaces the earlier model
    after = m.score(m.load_model(path), table).collect()
    for r in after:
        assert abs(r.probability - before[r.staff]) <= 1e-12
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)


def test_metrics_hand_case(spark):
    rows = [(1.0, 1.0)] * 3 + [(0.0, 0.0)] * 4 + [(0.0, 1.0)] * 2 + [(1.0, 0.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    (r,) = m.evaluation_row(df).collect()
    assert (r.tp, r.tn, r.fp, r.fn) == (3, 4, 2, 1)
    assert r.accuracy == pytest.approx(0.7) and r.sensitivity == pytest.approx(0.75)
    assert r.specificity == pytest.approx(2 / 3) and r.precision == pytest.approx(0.6)
    assert r.npv == pytest.approx(0.8)
    (z,) = m.classification_metrics(m.confusion_counts(
        spark.createDataFrame([(0.0, 0.0)] * 3, "label double, prediction double"))).collect()
    assert z.sensitivity is None and z.precision is None and z.accuracy == 1.0


def test_analysis_job_outputs(spark, table, tmp_path):
    result = an.analyze_features(table, str(tmp_path / "model"), str(tmp_path / "out"))
    scores = result.scores.collect()
    assert len(scores) == table.count()
    (metrics,) = result.metrics.collect()
    holdout = sum(1 for r in scores if not r.in_training)
    assert metrics.tp + metrics.tn + metrics.fp + metrics.fn == holdout
    labels = {r.staff: float(r.is_off) for r in table.select("staff", "is_off").collect()}
    assert all(r.label == labels[r.staff] for r in scores)


def test_other_estimator_plugs_in(spark, table, tmp_path):
    from pyspark.ml.classification import LinearSVC
    svc = LinearSVC(featuresCol=m.VECTOR_COLUMN, labelCol="label", maxIter=20)
    fitted = m.train_classifier(m.training_sample(table), svc)
    out = fitted.transform(table).select("staff", F.col("prediction")).collect()
    assert len(out) == table.count()


def test_any_keyed_table_with_features_and_label(spark, tmp_path):
    # made-up table with two features and its own label column name
    rows = [(f"p{i}", float(i % 7), float(i % 3), 1 if i % 7 > 3 else 0) for i in range(60)]
    df = spark.createDataFrame(rows, "staff string, a double, b double, gone int")
    out = an.analyze_features(df, str(tmp_path / "m"), feature_columns=("a", "b"), label_column="gone")
    assert out.scores.count() == 60
    assert {r.label for r in out.scores.collect()} == {0.0, 1.0}


def test_fitted_model_scores_unlabelled_rows(spark, table):
    model = m.train_classifier(m.training_sample(table))
    unlabelled = table.drop("is_off")
    assert m.score(model, unlabelled).count() == table.count()


def test_one_hot_fit_recovers_group_label_rates(spark):
    # made-up people in three groups with label rates 0.8, 0.25 and 0.6; with one-hot
    # features and no intercept the likelihood optimum predicts each group's rate
    rows = []
    for g, (n, ones) in enumerate(((10, 8), (8, 2), (5, 3))):
        for i in range(n):
            onehot = [1.0 if k == g else 0.0 for k in range(3)]
            rows.append((f"g{g}-{i}", *onehot, 1 if i < ones else 0))
    df = spark.createDataFrame(rows, "staff string, g0 double, g1 double, g2 double, is_off int")
    model = m.train_classifier(df, feature_columns=("g0", "g1", "g2"))
    got = {r.staff[:2]: r.probability for r in m.score(model, df).collect()}
    assert got["g0"] == pytest.approx(0.8, abs=1e-6)
    assert got["g1"] == pytest.approx(0.25, abs=1e-6)
    assert got["g2"] == pytest.approx(0.6, abs=1e-6)
    coef = m.coefficients(spark, model, ("g0", "g1", "g2")).collect()
    assert [r.feature for r in coef] == ["g0", "g1", "g2"]
    assert coef[0].coefficient == pytest.approx(np.log(0.8 / 0.2), rel=1e-4)
