"""Round trips through delimited text and catalog tables."""

import pytest

from tenurelens.schemas import FEATURE_TABLE
from tenurelens.sources import delimited as text
from tenurelens.sources import tables as tbl

# Invented text with the awkward characters real exports carry.
ODD_TEXT = [
    (0, "P-0", "a\rb", "first\r\nline ends\rthree\nways", "\r"),
    (1, "P-1", "ann", "plain", None),
    (2, "P-2", "bob ", 'has "quotes", and commas', "tab\tinside"),
    (3, "P-3", None, "line\nbreak", ""),
    (4, "P-4", "ÉLODIE", "ünïcødé ✓", "x" * 50000),
    (5, "P-5", "  lead", "", '"'),
    (6, r"\N", r"\\N", r"\N\N", "\\N\n"),
]
SCHEMA = "id bigint, pkey string, assignee string, summary string, description string"


def test_export_then_load_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(ODD_TEXT, SCHEMA)
    folder = str(tmp_path / "export")
    text.export_delimited(df, folder)
    text.export_delimited(df.limit(2), folder)  # replaces the folder
    assert len(text.load_delimited(spark, folder, df.schema).collect()) == 2
    text.export_delimited(df, folder)
    back = text.load_delimited(spark, folder, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    import os
    assert any(f.startswith("part-") for f in os.listdir(folder))  # source files stay


def test_load_into_a_named_table(spark, tmp_path):
    df = spark.createDataFrame(ODD_TEXT, SCHEMA)
    folder = str(tmp_path / "export2")
    text.export_delimited(df, folder)
    tbl.ensure_namespace(spark, "t_load", str(tmp_path / "wh"))
    out = text.load_delimited(spark, folder, df.schema, "t_load.issue_text")
    assert sorted(out.collect()) == sorted(df.collect())


def test_delimited_table_round_trip_with_nulls(spark, tmp_path):
    row = ["a,b \"c\""] + [None] * 5 + [0.1 + 0.2] * 40 + [1]
    row[1], row[2] = 12345678901, -3
    df = spark.createDataFrame([tuple(row), tuple(["z"] + [None] * 45 + [0])], FEATURE_TABLE)
    tbl.ensure_namespace(spark, "t_text", str(tmp_path / "wh"))
    back = text.write_delimited_table(df, "t_text.features_text")
    assert back.schema == df.schema
    assert sorted(back.collect()) == sorted(df.collect())


def test_overwrite_table_by_position(spark, tmp_path):
    from pyspark.sql import types as T
    tbl.ensure_namespace(spark, "t_over", str(tmp_path / "wh"))
    decl = T.StructType([T.StructField("staff", T.StringType()), T.StructField("n", T.LongType())])
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, None)], "who string, cnt int")
    out = tbl.overwrite_table(df, "t_over.t", decl)
    assert out.schema == decl and sorted(out.collect(), key=repr) == sorted(
        [("a", 1), ("a", 1), (None, None)], key=repr)
    out = tbl.overwrite_table(df.limit(1), "t_over.t", decl)
    assert out.count() == 1
    with pytest.raises(ValueError):
        tbl.overwrite_table(df, "t_over.t2", T.StructType([]))
    with pytest.raises(ValueError):
        tbl.overwrite_table(df.select("who"), "t_over.t", decl)
    assert spark.table("t_over.t").count() == 1


def test_snapshot_overwrite_and_ignore(spark, tmp_path):
    tbl.ensure_namespace(spark, "t_snap", str(tmp_path / "wh"))
    a = spark.createDataFrame([(1,), (1,)], "id bigint")
    b = spark.createDataFrame([(2,)], "id bigint")
    assert tbl.snapshot_table(a, "t_snap.s").count() == 2
    assert [r.id for r in tbl.snapshot_table(b, "t_snap.s", "ignore").collect()] == [1, 1]
    assert [r.id for r in tbl.snapshot_table(b, "t_snap.s").collect()] == [2]


def test_tables_survive_a_fresh_catalog(spark, tmp_path):
    # dropping the catalog entries (files stay) stands for a new session
    tbl.ensure_namespace(spark, "t_fresh", str(tmp_path / "wh"))
    a = spark.createDataFrame([(1,)], "id bigint")
    b = spark.createDataFrame([(2,), (3,)], "id bigint")
    tbl.snapshot_table(a, "t_fresh.s")
    spark.sql("DROP TABLE t_fresh.s")
    assert [r.id for r in tbl.snapshot_table(b, "t_fresh.s", "ignore").collect()] == [1]
    spark.sql("DROP TABLE t_fresh.s")
    assert sorted(r.id for r in tbl.snapshot_table(b, "t_fresh.s").collect()) == [2, 3]
    from pyspark.sql import types as T
    decl = T.StructType([T.StructField("id", T.LongType())])
    tbl.overwrite_table(a, "t_fresh.o", decl)
    spark.sql("DROP TABLE t_fresh.o")
    assert sorted(r.id for r in tbl.overwrite_table(b, "t_fresh.o", decl).collect()) == [2, 3]
    text.write_delimited_table(a, "t_fresh.c")
    spark.sql("DROP TABLE t_fresh.c")
    assert sorted(r.id for r in text.write_delimited_table(b, "t_fresh.c").collect()) == [2, 3]


def test_export_quotes_tabs_and_keeps_timestamps(spark, tmp_path):
    import datetime as dt
    import glob
    df = spark.createDataFrame(
        [(1, "a\tb", None, "", dt.datetime(2015, 1, 2, 3, 4, 5, 670000), 1.5e7, True)],
        "id bigint, a string, b string, c string, t timestamp_ntz, x double, f boolean")
    folder = str(tmp_path / "tabs")
    text.export_delimited(df, folder)
    content = "".join(open(p, encoding="utf-8").read() for p in glob.glob(folder + "/part-*"))
    assert '"a\tb"' in content and r",\N," in content and ',"",' in content
    assert text.load_delimited(spark, folder, df.schema).collect() == df.collect()


def test_large_exports_are_many_files(spark, tmp_path):
    df = spark.range(0, 1000, 1, 1).selectExpr("id", "concat('line\n', id) AS text")
    folder = str(tmp_path / "many")
    text.export_delimited(df, folder, rows_per_file=100)
    back = text.load_delimited(spark, folder, df.schema)
    assert len(back.inputFiles()) == 10
    assert sorted(back.collect()) == sorted(df.collect())
    tbl.ensure_namespace(spark, "t_many", str(tmp_path / "wh"))
    stored = text.write_delimited_table(df, "t_many.t", rows_per_file=100)
    assert len(stored.inputFiles()) == 10 and sorted(stored.collect()) == sorted(df.collect())


def test_a_failed_write_leaves_the_old_rows(spark, tmp_path):
    from pyspark.sql import types as T
    tbl.ensure_namespace(spark, "t_fail", str(tmp_path / "wh"))
    good = spark.createDataFrame([(1,), (2,)], "id bigint")
    broken = spark.range(0, 4, 1, 4).selectExpr("if(id = 3, raise_error('lost'), id) AS id")
    decl = T.StructType([T.StructField("id", T.LongType())])
    writes = {"s": tbl.snapshot_table, "c": text.write_delimited_table, "o": lambda df, name: tbl.overwrite_table(df, name, decl)}
    for name, write in writes.items():
        write(good, f"t_fail.{name}")
        with pytest.raises(Exception, match="lost"):
            write(broken.selectExpr("cast(id as bigint) id"), f"t_fail.{name}")
        assert sorted(r.id for r in spark.table(f"t_fail.{name}").collect()) == [1, 2]


def test_a_table_may_be_replaced_by_a_plan_that_reads_it(spark, tmp_path):
    tbl.ensure_namespace(spark, "t_self", str(tmp_path / "wh"))
    tbl.snapshot_table(spark.createDataFrame([(1,)], "id bigint"), "t_self.s")
    tbl.snapshot_table(spark.table("t_self.s").selectExpr("id + 1 AS id"), "t_self.s")
    assert [tuple(r) for r in spark.table("t_self.s").collect()] == [(2,)]
    other = tbl.snapshot_table(spark.table("t_self.s").selectExpr("id", "'x' AS note"), "t_self.s")
    assert [tuple(r) for r in other.collect()] == [(2, "x")]
