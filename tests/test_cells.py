"""Versioned cell merges and reads."""

from tenurelens.operators import cells as c

CELL = "row_key string, family string, qualifier string, value string, version bigint"


def _store(spark):
    writes = spark.createDataFrame(
        [("u1", "content", "predict", "0", 1), ("u1", "content", "predict", "0", 2),
         ("u1", "content", "predict", "1", 3), ("u1", "content", "is_off", "0", 1)], CELL)
    store = c.upsert_cells(spark.createDataFrame([], CELL), writes, max_versions=2)
    edges = spark.createDataFrame([("u1", 10), ("u1", 11), ("u1", 11)], "row_key string, target bigint")
    return c.upsert_cells(store, c.relation_cells(edges, "issues", 5), max_versions=2)


def test_version_cases(spark):
    store = _store(spark)
    keys = spark.createDataFrame([("u1",), ("nobody",)], "row_key string")
    req = lambda fam: spark.createDataFrame([("u1", fam)], "row_key string, family string")
    rows = c.lookup_rows(store, keys).collect()
    assert len(rows) == 4
    assert [r.version for r in rows if r.qualifier == "predict"] == [3]
    assert len(c.lookup_family(store, req("content")).collect()) == 2
    assert len(c.lookup_versions(store, keys, 3).collect()) == 5
    linked = c.lookup_family_versions(store, req("issues"), 3).collect()
    assert len(linked) == 2 and all(r.value is None for r in linked)


def test_upsert_rules_and_idempotence(spark):
    store = spark.createDataFrame(
        [("k", "f", "q", "old", 5), ("k", "f", "q", "old", 5), ("k", "f", "q", None, 4),
         ("k", "f", "q", "b", 4), ("k", "f", "r", "keep", 1)], CELL)
    puts = spark.createDataFrame(
        [(1, "k", "f", "q", "late", 3, "2015-01-02 00:00:00"),
         (2, "k", "f", "q", "p5a", 5, "2015-01-01 00:00:00"),
         (3, "k", "f", "q", "p5b", 5, "2015-01-01 00:00:00"),
         (4, "k", "F", "q", "other family", 1, "2015-01-01 00:00:00")],
        "put_id bigint, row_key string, family string, qualifier string, value string, "
        "version bigint, arrived_at string").selectExpr("*", "cast(arrived_at as timestamp_ntz) as at") \
        .drop("arrived_at").withColumnRenamed("at", "arrived_at")
    once = c.upsert_cells(store, puts, max_versions=2)
    got = sorted(once.collect(), key=repr)
    assert ("k", "f", "q", "p5b", 5) in [tuple(r) for r in got]  # update wins, larger put_id
    assert ("k", "f", "q", "b", 4) in [tuple(r) for r in got]  # greatest stored value, null lowest
    assert ("k", "F", "q", "other family", 1) in [tuple(r) for r in got]
    assert ("k", "f", "r", "keep", 1) in [tuple(r) for r in got]
    assert len(got) == 4
    twice = c.upsert_cells(once, puts, max_versions=2)
    assert sorted(twice.collect(), key=repr) == got


def test_prediction_cells_are_47_per_person(spark, sf):
    from pyspark.sql import functions as F

    from tenurelens.plans.features import prepare_features
    from tenurelens.sources.tables import TrackerTables
    t = TrackerTables(spark, sf)
    scored = prepare_features(t.issues, t.worklogs, t.priorities).withColumn("prediction", F.lit(1.0))
    cells = c.prediction_cells(scored, 7)
    per = {r.row_key: r.n for r in cells.groupBy("row_key").agg(F.count("*").alias("n")).collect()}
    assert set(per.values()) == {47}
    back = c.cells_to_profile(cells).where("row_key IS NOT NULL")
    (row,) = back.where(F.col("row_key") == scored.first().staff).collect()
    assert row.predict == 1.0
    assert c.decimal_text(F.lit(2255913.0)) is not None
    (txt,) = spark.range(1).select(c.decimal_text(F.lit(12345678.0)).alias("t")).collect()
    assert txt.t == "12345678.0"


def test_merge_of_a_merged_store_touches_only_updated_cells(spark, sf):
    store = spark.read.parquet(f"{sf}/served_cells.parquet")
    puts = spark.read.parquet(f"{sf}/cell_puts.parquet")
    half = puts.where("put_id % 2 = 0")
    rest = puts.where("put_id % 2 = 1")
    for cap in (1, 2, None):
        base = c.upsert_cells(store, half, max_versions=cap).cache()
        full = c.upsert_cells(base, rest, max_versions=cap)
        fast = c.upsert_cells(base, rest, max_versions=cap, store_is_merged=True)
        assert sorted(fast.collect(), key=repr) == sorted(full.collect(), key=repr)


def test_read_requests(spark):
    store = spark.createDataFrame(
        [("u1", "content", "predict", "0", 1), ("u1", "content", "predict", "1", 2),
         ("u1", "issues", "10", None, 1), ("U1", "content", "predict", "1", 5)], CELL)
    ranked = c.upsert_cells(store, spark.createDataFrame([], CELL), max_versions=None,
                            rank_column="_pos")
    gets = spark.createDataFrame(
        [(1, "u1", None, None), (2, "u1", "content", 3), (3, "u1", "content", 0),
         (4, "u1", "nope", 1), (5, "nobody", None, 1), (6, "U1", None, 1)],
        "get_id bigint, row_key string, family string, versions int")
    got = sorted((r.get_id, r.family, r.qualifier, r.version)
                 for r in c.answer_gets(ranked, gets).collect())
    assert got == [(1, "content", "predict", 2), (1, "issues", "10", 1),
                   (2, "content", "predict", 1), (2, "content", "predict", 2),
                   (6, "content", "predict", 5)]
