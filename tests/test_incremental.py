"""Refreshing a stored feature table equals rebuilding it."""

import datetime as dt

from handmade import frames
from pyspark.sql import functions as F

from tenurelens.plans.features import prepare_features
from tenurelens.plans.incremental import refresh_feature_store, refresh_features
from tenurelens.sources.storage import publish_generation
from tenurelens.sources.tables import TrackerTables


def _split(df, when):
    old = F.col("created") < F.lit(when.isoformat(sep=" ")).cast("timestamp_ntz")
    return df.where(old), df.where(~old)


def test_refresh_equals_rebuild_on_stored_tables(spark, sf, tmp_path):
    t = TrackerTables(spark, sf)
    issues, worklogs, priorities = t.issues, t.worklogs, t.priorities
    for cut in (dt.datetime(2013, 6, 1), dt.datetime(2015, 3, 1)):
        old_i, new_i = _split(issues, cut)
        old_w, new_w = _split(worklogs, cut)
        store = str(tmp_path / f"store-{cut:%Y%m}")
        publish_generation(prepare_features(old_i, old_w, priorities), store)
        got = refresh_feature_store(store, issues, worklogs, priorities, new_i, new_w)
        again = refresh_feature_store(store, issues, worklogs, priorities, new_i, new_w)
        want = prepare_features(issues, worklogs, priorities)
        assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
        assert sorted(again.collect(), key=repr) == sorted(want.collect(), key=repr)


def test_people_who_newly_qualify_are_added(spark):
    issues, worklogs, priorities = frames(spark)
    start = prepare_features(issues, worklogs, priorities)
    # a made-up later log for u3 gives u3 an interior week
    extra_logs = spark.createDataFrame(
        [(900, 1, "u3", None, None, "", dt.datetime(2015, 5, 1, 9), "u3", dt.datetime(2015, 5, 1, 9),
          dt.datetime(2015, 4, 27, 9), 3600)], worklogs.schema)
    all_logs = worklogs.unionByName(extra_logs)
    refreshed = refresh_features(start, issues, all_logs, priorities,
                                 issues.limit(0), extra_logs)
    want = prepare_features(issues, all_logs, priorities)
    assert sorted(refreshed.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert "u3" in {r.staff for r in refreshed.collect()}
