"""Randomised check: the one-scan feature plan equals the step-by-step route.

The rows are generated (invented names, dates and durations), including
nulls, repeats, zero and negative durations, year-end weeks and names that
differ only in case.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from handmade import frames
from tenurelens.config import DEFAULT_CONFIG
from tenurelens.operators import profiles as prof
from tenurelens.plans.features import prepare_features

NAMES = st.sampled_from(["a", "b", "B", "b ", "c", None])
DAYS = st.dates(min_value=dt.date(2013, 12, 20), max_value=dt.date(2014, 2, 20)).map(str)
LOG = st.tuples(NAMES, DAYS, st.sampled_from([None, -600, 0, 3600, 20000, 36000, 36001]))
ISSUE = st.tuples(NAMES, st.sampled_from([None, 1, 2, 3, 16, 39, 40]),
                  st.sampled_from([None, 1, 2, 3, 6, 7]),
                  st.sampled_from([None, 0, 100, 1000]), st.sampled_from([None, 0, 100, 6000, 6001]))


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(logs=st.lists(LOG, min_size=1, max_size=40), issues=st.lists(ISSUE, min_size=1, max_size=15))
def test_fused_equals_stepwise(spark, logs, issues):
    i, w, p = frames(spark, logs, issues)
    fused = prepare_features(i, w, p)
    steps = prof.feature_table_stepwise(i, w, p, DEFAULT_CONFIG)
    a = sorted(fused.collect(), key=repr)
    b = sorted(steps.collect(), key=repr)
    assert a == b
