"""Quarterly early warnings and the choice of the classifier's penalty."""

import datetime as dt
import hashlib
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import normalise
from handmade import frames
from tenurelens import entrypoints as ep
from tenurelens.config import DEFAULT_CONFIG, FEATURE_COLUMNS
from tenurelens.operators import model as m
from tenurelens.operators.worklogs import inactivity_label
from tenurelens.plans import history, tuning
from tenurelens.plans.features import prepare_features
from tenurelens.sources.tables import TrackerTables


def test_warning_rows_equal_single_snapshots(spark, odd):
    t = TrackerTables(spark, odd)
    table = history.early_warning_table(t.issues, t.worklogs, t.priorities).cache()
    logs = [r for r in t.worklogs.select("author", "created", "startdate", "timeworked").collect() if r.startdate]
    for as_of, following in ((dt.date(2014, 10, 25), dt.date(2015, 1, 25)), (dt.date(2015, 4, 25), None)):
        def known(rows, day):
            return rows.where(F.to_date("created") <= F.lit(day))

        people = prepare_features(known(t.issues, as_of), known(t.worklogs, as_of), t.priorities,
                                  replace(DEFAULT_CONFIG, as_of=as_of)).where("is_off = 0").collect()
        later = {} if following is None else {
            r.staff: r.is_off for r in inactivity_label(known(t.worklogs, following), following, 25).collect()}
        want = []
        for p in people:
            weeks = [0] * 13
            for r in logs:
                ago = (as_of - r.startdate.date()).days
                if r.author == p.staff and r.created and r.created.date() <= as_of and 0 <= ago < 91:
                    weeks[ago // 7] += r.timeworked or 0
            want.append((p.staff, *[p[c] for c in FEATURE_COLUMNS], weeks, later.get(p.staff)))
        got = table.where(F.col("as_of") == F.lit(as_of)).select("staff", *FEATURE_COLUMNS, "weeks", "went_quiet").collect()
        assert want and normalise(got) == normalise(want)


def test_warnings_of_the_last_snapshot_are_stored(spark, sf):
    rows = ep.early_warning(spark, sf)
    last = rows.where("as_of = DATE'2015-04-25'")
    stored = spark.table(f"`{ep._namespace(spark, sf)}`.early_warnings")
    assert normalise(stored.collect()) == normalise(last.select("staff", "probability").collect())
    assert last.where("went_quiet IS NOT NULL").isEmpty() and rows.where("probability IS NULL").isEmpty()


def test_no_rows_give_no_warnings(spark):
    issues, worklogs, priorities = frames(spark)
    assert history.early_warning_table(issues.limit(0), worklogs.limit(0), priorities).isEmpty()


def _ridge(x, y, penalty):
    """Newton's method for the penalised fit on standardised columns; weights for the original ones."""
    spread = x.std(axis=0, ddof=1)
    use = spread > 0
    z, w = x[:, use] / spread[use], np.zeros(use.sum())
    for _ in range(100):
        p = 1 / (1 + np.exp(-z @ w))
        hessian = (z * (p * (1 - p))[:, None]).T @ z / len(y) + penalty * np.eye(len(w))
        w -= np.linalg.solve(hessian, z.T @ (p - y) / len(y) + penalty * w)
    full = np.zeros(x.shape[1])
    full[use] = w / spread[use]
    return full


def test_penalties_are_compared_on_unseen_people(spark, tmp_path):
    # Made-up people; `c` is constant, and a few labels go against `a`.
    rows = [(f"p{i}", float(i % 7), float(i * i % 5), 1.0, int((i % 7 > 3) != (i % 11 == 0))) for i in range(60)]
    table = spark.createDataFrame(rows, "staff string, a double, b double, c double, is_off int")
    got = tuning.tune_classifier(table, str(tmp_path / "m"), feature_columns=("a", "b", "c")).collect()
    x, y = np.array([r[1:4] for r in rows]), np.array([r[4] for r in rows])
    fold = np.array([int(hashlib.md5(f"11:{r[0]}".encode()).hexdigest()[:8], 16) % 5 for r in rows])
    for r in got:
        margin = np.concatenate([x[fold == k] @ _ridge(x[fold != k], y[fold != k], r.penalty) for k in range(5)])
        label = np.concatenate([y[fold == k] for k in range(5)])
        assert r.people == 60 and r.accuracy == pytest.approx(np.mean((margin > 0) == (label == 1)))
        assert r.log_loss == pytest.approx(np.mean(np.log1p(np.exp(np.where(label == 1, -margin, margin)))), abs=1e-6)
    best = min(got, key=lambda r: r.log_loss)
    assert [r.penalty for r in got if r.chosen] == [best.penalty]
    weights = dict(m.coefficients(spark, m.load_model(str(tmp_path / "m")), ("a", "b", "c")).collect())
    assert np.allclose([weights[c] for c in "abc"], _ridge(x, y, best.penalty), atol=1e-5)


def test_one_person_cannot_be_compared(spark, tmp_path):
    table = spark.createDataFrame([("p", 1.0, 1)], "staff string, a double, is_off int")
    got = tuning.tune_classifier(table, str(tmp_path / "m"), (0.1, 1.0), feature_columns=("a",)).collect()
    assert [tuple(r) for r in got] == [(0.1, 0, None, None, False), (1.0, 0, None, None, False)]
    assert not (tmp_path / "m").exists()
