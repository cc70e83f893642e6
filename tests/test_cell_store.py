"""The stored cells: what merges rewrite and what reads open."""

import os

import pytest

from tenurelens.operators import cells as c
from tenurelens.session import work_path
from tenurelens.sources import cell_store
from tenurelens.sources.cell_store import CELL_SCHEMA, CellStore


@pytest.fixture
def store(spark, tmp_path):
    return CellStore(spark, str(tmp_path / "store"))


def cells(spark, rows):
    return spark.createDataFrame(rows, CELL_SCHEMA)


def many(spark, people=2000):
    return cells(spark, [(f"p{i:05d}", "content", q, str(i), 1) for i in range(people) for q in ("is_off", "predict")])


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_small_merge_leaves_other_buckets_alone(spark, store):
    first = many(spark)
    store.merge(cells(spark, []), seed=first, buckets=16)
    before, used = files(store.root), set(store.read().inputFiles())
    batch = cells(spark, [("p00007", "content", "predict", "new", 2), ("p00007", "issues", "9", None, 2)])
    merged = store.merge(batch)
    assert rows(merged) == rows(c.upsert_cells(first, batch))
    assert {f: t for f, t in files(store.root).items() if f in before} == before
    assert len(used - set(merged.inputFiles())) == 1  # the touched bucket's old file
    assert rows(store.read(version=1)) == rows(first)


def test_a_failed_merge_changes_nothing_for_readers(spark, store):
    store.merge(many(spark, 50))
    want = rows(store.read())
    broken = cells(spark, [("p00001", "content", "predict", "x", 2)]).selectExpr(
        "row_key", "family", "qualifier", "raise_error('lost') as value", "version")
    with pytest.raises(Exception, match="lost"):
        store.merge(broken)
    assert rows(store.read()) == want and store.version() == 1


def scanned(df):
    """Rows that left the file scan."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()) if leaves.apply(i).metrics().contains("numOutputRows"))


def test_a_read_of_few_keys_opens_few_row_groups(spark, store, monkeypatch):
    monkeypatch.setitem(cell_store.FILE_OPTIONS, "parquet.block.size", "20000")
    monkeypatch.setitem(cell_store.FILE_OPTIONS, "parquet.page.size", "5000")
    monkeypatch.setitem(cell_store.FILE_OPTIONS, "parquet.block.size.row.check.min", "100")
    first = many(spark, 20_000)
    store.merge(cells(spark, []), seed=first, buckets=4)
    keys = spark.createDataFrame([("p00003",), ("p01999",), ("nobody",), (None,)], "row_key string")
    with_conf = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        found = store.cells_of(keys)
        assert rows(found) == rows(first.where("row_key in ('p00003', 'p01999')"))
        assert scanned(found) < 40_000 / 4
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", with_conf)


def test_many_keys_are_matched_by_a_join(spark, store):
    first = many(spark, 500)
    store.merge(cells(spark, []), seed=first)
    keys = first.where("row_key < 'p00300'").select("row_key")
    assert rows(store.cells_of(keys)) == rows(first.where("row_key < 'p00300'"))


def test_empty_stores_and_batches(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read()
    assert store.merge(cells(spark, [])).count() == 0
    assert store.merge(cells(spark, [])).count() == 0 and store.version() == 1
    assert store.merge(cells(spark, [(None, "f", "q", "v", 1)])).count() == 1
    assert store.cells_of(cells(spark, [("a", "f", "q", "v", 1)])).count() == 0


def test_merges_in_parts_reach_the_same_store(spark, sf):
    served, puts = (spark.read.parquet(f"{sf}/{t}.parquet") for t in ("served_cells", "cell_puts"))
    for cap in (1, 3):
        store = CellStore(spark, work_path(spark, f"merged-in-parts-{cap}"), cap)
        store.merge(puts.where("put_id % 2 = 0"), seed=served)
        got = store.merge(puts.where("put_id % 2 = 1"))
        want = c.upsert_cells(c.upsert_cells(served, puts.where("put_id % 2 = 0"), cap), puts.where("put_id % 2 = 1"), cap)
        assert rows(got) == rows(want)
