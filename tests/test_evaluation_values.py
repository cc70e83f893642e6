import pyarrow.parquet as pq

from tenurelens import entrypoints as ep


def test_scan_returns_every_stored_row(spark, odd):
    stored = pq.read_table(f"{odd}/worklogs.parquet")
    got = ep.scan_table(spark, odd)
    assert got.columns == stored.column_names
    at = stored.column_names.index("timeworked")
    assert sorted((r[at] is None, r[at] or 0) for r in got.collect()) == \
        sorted((x is None, x or 0) for x in stored["timeworked"].to_pylist())


def test_holdout_counts_follow_from_each_persons_score(spark, sf):
    held = {r.staff for r in ep.holdout_rest(spark, sf).select("staff").collect()}
    pairs = [(int(r.label), int(r.prediction)) for r in ep.score_staff(spark, sf).collect() if r.staff in held]
    got = ep.holdout_evaluation(spark, sf).first()
    assert pairs
    assert (got.tp, got.tn, got.fp, got.fn) == tuple(map(pairs.count, [(1, 1), (0, 0), (0, 1), (1, 0)]))
    assert abs(got.accuracy - sum(a == b for a, b in pairs) / len(pairs)) < 1e-12
