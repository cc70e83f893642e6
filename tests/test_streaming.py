"""Stream jobs reach the batch result, late entries and restarts included."""

from handmade import LOGS, worklog_rows
from pyspark.sql import functions as F

from tenurelens.operators import cells as c
from tenurelens.operators import worklogs as wl
from tenurelens.schemas import CELL_PUTS, CELLS, WORKLOGS
from tenurelens.streaming import cell_streams, worklog_streams

# Invented late and odd entries: a row for an old day arriving last, a negative
# correction, a repeat, a null author and a null start date.
EXTRA = [("u1", "2015-03-09", 1), ("u1", "2015-03-08", -5), ("u1", "2015-03-08", 20000),
         (None, "2015-03-03", 40000), (None, "2015-03-03", 100)]


def _pieces(spark):
    rows = worklog_rows(LOGS + EXTRA)
    rows.append((999, 1, "u9", None, None, "", rows[0][6], "u9", rows[0][8], None, 50))
    rows.append(rows[3])  # exact repeat
    df = spark.createDataFrame(rows, WORKLOGS)
    n = len(rows)
    return df, [spark.createDataFrame(rows[i:j], WORKLOGS) for i, j in
                ((0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n))]


def _run_in_two_parts(pieces, source, run):
    for p in pieces[:2]:
        p.write.mode("append").parquet(source)
    run()
    pieces[2].write.mode("append").parquet(source)
    return run()


def test_daily_totals_and_long_days(spark, tmp_path):
    whole, pieces = _pieces(spark)
    src = str(tmp_path / "src")
    totals = _run_in_two_parts(pieces, src, lambda: worklog_streams.stream_daily_worklog_totals(
        spark, src, str(tmp_path / "out"), str(tmp_path / "ckpt")))
    batch = (whole.where(F.col("startdate").isNotNull())
             .groupBy(F.col("author").alias("staff"), F.to_date("startdate").alias("log_date"))
             .agg(F.sum(F.coalesce("timeworked", F.lit(0))).alias("seconds"),
                  F.count("*").alias("entries")))
    assert sorted(totals.collect(), key=repr) == sorted(batch.collect(), key=repr)

    src2 = str(tmp_path / "src2")
    long = _run_in_two_parts(pieces, src2, lambda: worklog_streams.stream_long_days(
        spark, src2, str(tmp_path / "out2"), str(tmp_path / "ckpt2")))
    assert sorted(long.collect(), key=repr) == sorted(wl.long_days(whole).collect(), key=repr)


def test_inactivity_label_stream(spark, tmp_path):
    whole, pieces = _pieces(spark)
    src = str(tmp_path / "src")
    got = _run_in_two_parts(pieces, src, lambda: worklog_streams.stream_inactivity_label(
        spark, src, str(tmp_path / "out"), str(tmp_path / "ckpt")))
    rows = {r.staff: (r.last_date, r.is_off) for r in got.collect()}
    assert rows["u9"] == (None, 0)
    want = {r.staff: r.is_off for r in wl.inactivity_label(whole).collect()}
    assert {k: v[1] for k, v in rows.items()} == want


def test_cell_stream_equals_one_batch(spark, sf, tmp_path):
    store = spark.read.parquet(f"{sf}/served_cells.parquet")
    puts = spark.read.parquet(f"{sf}/cell_puts.parquet")
    ordered = puts.orderBy("arrived_at", "put_id").collect()
    n = len(ordered)
    pieces = [spark.createDataFrame(ordered[i:j], CELL_PUTS)
              for i, j in ((0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n))]
    src = str(tmp_path / "src")
    got = _run_in_two_parts(pieces, src, lambda: cell_streams.stream_cell_upserts(
        spark, store, src, str(tmp_path / "log"), str(tmp_path / "ckpt")))
    want = c.upsert_cells(store, puts, max_versions=1)
    assert sorted(got.collect(), key=repr) == sorted(want.collect(), key=repr)
    assert got.schema == spark.createDataFrame([], CELLS).schema


def test_replayed_batch_replaces_its_own_output(spark, tmp_path):
    from tenurelens.streaming.sinks import KeyedUpsertSink
    sink = KeyedUpsertSink(str(tmp_path / "t"), ("k",), "k string, v bigint")
    b0 = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v bigint")
    b1 = spark.createDataFrame([("a", 5)], "k string, v bigint")
    sink(b0, 0)
    sink(b1, 1)
    sink(b1, 1)  # the same batch again after a restart
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [("a", 5), ("b", 2)]


def test_compaction_keeps_the_same_view(spark, tmp_path):
    from tenurelens.streaming.sinks import KeyedUpsertSink
    sink = KeyedUpsertSink(str(tmp_path / "t"), ("k",), "k string, v bigint")
    ddl = "k string, v bigint"
    sink(spark.createDataFrame([("a", 1), ("b", 2)], ddl), 0)
    sink(spark.createDataFrame([("a", 5)], ddl), 1)
    assert sink.compact(spark) == 1
    sink(spark.createDataFrame([("b", 7), ("c", 1)], ddl), 2)
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [("a", 5), ("b", 7), ("c", 1)]
    assert sink.compact(spark) == 2
    assert sink.compact(spark) == 2
    assert sorted(tuple(r) for r in sink.read(spark).collect()) == [("a", 5), ("b", 7), ("c", 1)]


def test_put_log_compaction_keeps_the_same_store(spark, sf, tmp_path):
    store = spark.read.parquet(f"{sf}/served_cells.parquet")
    puts = spark.read.parquet(f"{sf}/cell_puts.parquet")
    rows = puts.orderBy("arrived_at", "put_id").collect()
    n = len(rows)
    log = cell_streams.PutLog(str(tmp_path / "log"))
    for b, (i, j) in enumerate(((0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n))):
        log(spark.createDataFrame(rows[i:j], CELL_PUTS), b)
        if b == 1:
            assert log.compact(store) == 1
    want = sorted(c.upsert_cells(store, puts).collect(), key=repr)
    assert sorted(log.view(store).collect(), key=repr) == want
    assert log.compact(store) == 2
    assert sorted(log.view(store).collect(), key=repr) == want
