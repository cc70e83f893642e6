"""The whole job by database and table names."""

import pytest
from pyspark.sql import functions as F

from tenurelens.config import FEATURE_COLUMNS
from tenurelens.operators.cells import cells_to_profile
from tenurelens.plans.attrition_job import run_from_database
from tenurelens.plans.features import prepare_features
from tenurelens.sources.tables import DatabaseTables, ensure_namespace, snapshot_table


@pytest.fixture
def source(spark, data_root, tmp_path):
    name = "tracker_source"
    ensure_namespace(spark, name, str(tmp_path / "source"))
    for table in ("issues", "worklogs", "priorities"):
        snapshot_table(spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet"), f"{name}.{table}")
    yield name
    spark.sql(f"DROP DATABASE {name} CASCADE")


def profiles(spark, table):
    return {r.row_key: r.asDict() for r in cells_to_profile(spark.table(table)).collect()}


def test_runs_publish_to_a_named_table(spark, source, tmp_path):
    ensure_namespace(spark, "attrition_work", str(tmp_path / "work"))
    output = "attrition_serving.scores"
    try:
        run_from_database(spark, source, "attrition_work", output, version=1)
        t = DatabaseTables(spark, source)
        want = {r.staff: r for r in prepare_features(t.issues, t.worklogs, t.priorities).collect()}
        first = profiles(spark, output)
        assert set(first) == set(want)
        for name, row in first.items():
            assert all(row[c] == (want[name][c] or 0) for c in (*FEATURE_COLUMNS, "is_off"))
            assert row["predict"] in (0, 1)
        stored = {r.tableName for r in spark.sql("SHOW TABLES IN attrition_work").collect()}
        assert {"issues", "worklogs", "priorities", "issues_before_2015", "worklogs_before_2015", "features", "scores"} <= stored
        assert (tmp_path / "work" / "attrition_model").is_dir()

        # Someone's work logs are gone from the source: their earlier cells stay, all others are new.
        gone = sorted(want)[0]
        snapshot_table(t.worklogs.where(F.col("author") != gone), f"{source}.worklogs")
        run_from_database(spark, source, "attrition_work", output, version=2)
        versions = {r.row_key: r.version for r in spark.table(output).groupBy("row_key").agg(F.max("version").alias("version")).collect()}
        assert versions.pop(gone) == 1 and set(versions.values()) == {2}
    finally:
        spark.sql("DROP DATABASE IF EXISTS attrition_work CASCADE")
        spark.sql("DROP DATABASE IF EXISTS attrition_serving CASCADE")
