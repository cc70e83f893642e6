"""Hand-worked attendance, effort and share values on invented rows."""

from dataclasses import replace

import pytest
from handmade import frames

from tenurelens.config import DEFAULT_CONFIG, FEATURE_TABLE_COLUMNS, SHARE_COLUMNS
from tenurelens.operators import issues as iss
from tenurelens.operators import profiles as prof
from tenurelens.operators import worklogs as wl
from tenurelens.plans.features import prepare_features

EXPECTED = {
    "u1": dict(avg_timespent=2500, diff_time=3003, times_sat_sun=1, times_ten=1, num_daysoff=7,
               is_off=0, shares={"high": 1 / 3, "normal": 2 / 3, "issuetype1": 0.5, "issuetype3": 0.25}),
    "u2": dict(avg_timespent=0, diff_time=0, times_sat_sun=None, times_ten=None, num_daysoff=4,
               is_off=1, shares={"normal": 1.0, "issuetype16": 1.0}),
    "u4": dict(avg_timespent=100, diff_time=0, times_sat_sun=None, times_ten=None, num_daysoff=-1,
               is_off=1, shares={"onhold": 1.0, "issuetype39": 1.0}),
}


def _check(rows):
    assert sorted(rows) == sorted(EXPECTED)
    for staff, exp in EXPECTED.items():
        r = rows[staff]
        for k in ("avg_timespent", "diff_time", "times_sat_sun", "times_ten", "num_daysoff", "is_off"):
            assert r[k] == exp[k], (staff, k)
        for c in SHARE_COLUMNS:
            assert r[c] == pytest.approx(exp["shares"].get(c, 0.0)), (staff, c)


def test_fused_plan_matches_hand_worked_values(spark):
    issues, worklogs, priorities = frames(spark)
    df = prepare_features(issues, worklogs, priorities)
    assert tuple(df.columns) == FEATURE_TABLE_COLUMNS
    _check({r.staff: r.asDict() for r in df.collect()})


def test_stepwise_route_matches_hand_worked_values(spark):
    issues, worklogs, priorities = frames(spark)
    df = prof.feature_table_stepwise(issues, worklogs, priorities, DEFAULT_CONFIG)
    _check({r.staff: r.asDict() for r in df.collect()})


def test_iso_year_week_key_gives_four_days_off_for_u4(spark):
    issues, worklogs, priorities = frames(spark)
    cfg = replace(DEFAULT_CONFIG, iso_year=True)
    rows = {r.staff: r for r in prepare_features(issues, worklogs, priorities, cfg).collect()}
    assert rows["u4"].num_daysoff == 4
    stepwise = {r.staff: r for r in wl.days_off(worklogs, iso_year=True).collect()}
    assert stepwise["u4"].num_daysoff == 4


def test_boundaries(spark):
    issues, worklogs, _ = frames(spark)
    long = {(r.staff, str(r.log_date)): r.seconds for r in wl.long_days(worklogs).collect()}
    # one second over ten hours counts; exactly ten hours and stored Fridays do not
    assert long == {("u1", "2015-03-08"): 36001}
    labels = {r.staff: r.is_off for r in wl.inactivity_label(worklogs).collect()}
    assert labels["u1"] == 0 and labels["u2"] == 1  # 25 days exactly vs 26
    effort = {r.staff: (r.avg_timespent, r.diff_time) for r in iss.effort_stats(issues).collect()}
    assert effort["u1"] == (2500, 3003)
    spans = {r.staff for r in wl.days_off(worklogs).collect()}
    assert "u3" not in spans  # no interior week


def test_fused_equals_stepwise_on_stored_tables(spark, sf, odd):
    from tenurelens.sources.tables import TrackerTables
    for folder in (sf, odd):
        t = TrackerTables(spark, folder)
        fused = prepare_features(t.issues, t.worklogs, t.priorities)
        steps = prof.feature_table_stepwise(t.issues, t.worklogs, t.priorities, DEFAULT_CONFIG)
        assert fused.exceptAll(steps).count() == 0 and steps.exceptAll(fused).count() == 0


def test_shares_sum_to_one_per_person(spark, sf):
    from pyspark.sql import functions as F

    from tenurelens.sources.tables import TrackerTables
    t = TrackerTables(spark, sf)
    for df in (iss.issuetype_share(t.issues), iss.priority_share(t.issues, t.priorities)):
        sums = df.groupBy("staff").agg(F.sum("percentage").alias("s")).collect()
        assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
