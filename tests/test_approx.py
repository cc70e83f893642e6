"""Approximate summaries stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from tenurelens.functions import calendar as cal
from tenurelens.operators import approx
from tenurelens.plans.features import prepare_features
from tenurelens.sources.tables import TrackerTables


def test_active_authors_within_five_percent(spark, sf):
    wl = TrackerTables(spark, sf).worklogs
    est = {(r.year, r.week): r.active for r in approx.active_authors_per_week(wl).collect()}
    wd = cal.work_date(cal.log_date(F.col("startdate")), 1)
    exact = {(r.year, r.week): r.n for r in wl.where("startdate IS NOT NULL AND author IS NOT NULL")
             .groupBy(F.year(wd).alias("year"), F.weekofyear(wd).alias("week"))
             .agg(F.count_distinct("author").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def _rank_ok(values, got, q):
    values = sorted(values)
    n = len(values)
    tol = max(1, math.ceil(0.01 * n))
    target = q * n
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol + 1 for r in ranks)


def test_daily_quantiles_are_actual_totals_near_the_rank(spark, sf):
    wl = TrackerTables(spark, sf).worklogs
    totals = {}
    for r in approx.daily_totals(wl).collect():
        totals.setdefault(r.staff, []).append(r.seconds)
    for r in approx.daily_seconds_quantiles(wl).collect():
        vals = [v for v in totals[r.staff] if v is not None]
        assert r.days == len(totals[r.staff])
        assert _rank_ok(vals, r.p50, 0.5) and _rank_ok(vals, r.p90, 0.9)


def test_feature_quartiles(spark, sf):
    t = TrackerTables(spark, sf)
    table = prepare_features(t.issues, t.worklogs, t.priorities)
    rows = table.collect()
    for r in approx.feature_quantiles(table).collect():
        vals = [float(x[r.measure]) for x in rows if x[r.measure] is not None]
        assert r.non_null == len(vals)
        for q, got in ((0.25, r.q1), (0.5, r.q2), (0.75, r.q3)):
            assert _rank_ok(vals, got, q)
