"""The end-to-end attrition job: snapshot, features, analysis, publish.

Every stage writes its output to its own folder under the run folder and
reads its inputs back from the previous stage's folder, which cuts lineage
between stages.  A stage whose output has committed is skipped on a rerun
of the same run, so a job stopped midway (or killed with its executors)
resumes where it stopped and reaches the same tables as an uninterrupted
run.  A new run id starts from scratch and picks up changed input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.config import DEFAULT_CELL_VERSION, DEFAULT_CONFIG, FeatureConfig
from tenurelens.operators import model as m
from tenurelens.operators.cells import prediction_cells, upsert_cells
from tenurelens.operators.issues import before_year
from tenurelens.plans import analysis as an
from tenurelens.plans import publishing as pub
from tenurelens.plans.features import prepare_features
from tenurelens.sources.cell_store import CELL_SCHEMA, CellStore
from tenurelens.sources.storage import is_committed, write_parquet
from tenurelens.sources.tables import (
    DatabaseTables,
    TrackerTables,
    ensure_namespace,
    namespace_location,
    snapshot_table,
)

STAGES = ("snapshot", "features", "analysis", "publish")

# Columns the feature table reads; the job snapshots only these, so long text
# columns (descriptions, work-log bodies) are never copied.
FEATURE_INPUTS = {
    "issues": ("id", "assignee", "issuetype", "priority", "created", "timeoriginalestimate",
               "timespent"),
    "worklogs": ("id", "author", "created", "startdate", "timeworked"),
    "priorities": ("id", "pname"),
}


def snapshot_source_tables(tables: TrackerTables, namespace: str, year: int = 2015,
                           location: str | None = None) -> DataFrame:
    """Copy issues, work logs and priorities into `namespace`, plus pre-`year` copies.

    Earlier copies are replaced.  Returns (table_name, row_count) per table.
    """
    spark = tables.spark
    ensure_namespace(spark, namespace, location)
    copies = {
        "issues": tables.issues,
        "worklogs": tables.worklogs,
        "priorities": tables.priorities,
        f"issues_before_{year}": before_year(tables.issues, year),
        f"worklogs_before_{year}": before_year(tables.worklogs, year),
    }
    counts = None
    for name, df in copies.items():
        stored = snapshot_table(df, f"`{namespace}`.`{name}`", "overwrite")
        row = stored.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        counts = row if counts is None else counts.unionByName(row)
    return counts


@dataclass
class JobPaths:
    root: str

    def stage(self, name: str) -> str:
        return f"{self.root}/{name}"

    @property
    def features(self) -> str:
        return self.stage("features")

    @property
    def model(self) -> str:
        return self.stage("analysis/model")

    @property
    def analysis(self) -> str:
        return self.stage("analysis")

    @property
    def store(self) -> str:
        return self.stage("publish/store")


def _snapshot_paths(paths: JobPaths) -> dict[str, str]:
    return {t: paths.stage(f"snapshot/{t}") for t in FEATURE_INPUTS}


def run_attrition_job(spark: SparkSession, tables: TrackerTables, run_root: str,
                      cfg: FeatureConfig = DEFAULT_CONFIG, version: int = DEFAULT_CELL_VERSION,
                      resume: bool = True, stop_after: str | None = None,
                      store_root: str | None = None) -> DataFrame | None:
    """Run (or resume) the job under `run_root`; returns the published store.

    `stop_after` ends the run after the named stage (None runs all stages).
    The cells are merged into the store at `store_root`, or into one under the run
    folder.  A new store starts from the tables' `served_cells`.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after}")
    paths = JobPaths(run_root.rstrip("/"))
    snaps = _snapshot_paths(paths)

    def done(path: str) -> bool:
        return resume and is_committed(spark, path)

    # A resumed run must have the parameters that its finished stages were built with.
    settings, wanted = paths.stage("parameters"), f"{cfg!r}, version={version}"
    if done(settings):
        known = spark.read.parquet(settings).first()[0]
        if known != wanted:
            raise ValueError(f"{run_root} holds a run with other parameters: {known}")
    else:
        write_parquet(spark.createDataFrame([(wanted,)], "parameters string"), settings)

    # 1. snapshot the columns the job reads (row for row)
    for name, path in snaps.items():
        if not done(path):
            write_parquet(getattr(tables, name).select(*FEATURE_INPUTS[name]), path)
    if stop_after == "snapshot":
        return None
    issues, worklogs, priorities = (spark.read.parquet(snaps[t])
                                    for t in ("issues", "worklogs", "priorities"))

    # 2. feature table
    if not done(paths.features):
        write_parquet(prepare_features(issues, worklogs, priorities, cfg), paths.features)
    features = spark.read.parquet(paths.features)
    if stop_after == "features":
        return None

    # 3. fit, save, evaluate, score
    metrics_path = f"{paths.analysis}/metrics"
    if not done(metrics_path):
        an.analyze_features(features, paths.model, paths.analysis)
    scores = spark.read.parquet(f"{paths.analysis}/scores")
    if stop_after == "analysis":
        return None

    # 4. publish cells into the store
    store, marker = CellStore(spark, store_root or paths.store), paths.stage("publish/published")
    if done(marker):
        return store.read(spark.read.parquet(marker).first()[0])
    published = pub.publish_predictions(features, scores, store, tables.served_cells, version)
    write_parquet(spark.createDataFrame([(store.version(),)], "version int"), marker)
    return published


def publish_to_table(cells: DataFrame, name: str) -> DataFrame:
    """Merge cells into the catalog table `name`, creating it if needed, and return the table.

    Readers of the table see its old cells until the new ones are complete.
    """
    spark = cells.sparkSession
    if "." in name:
        ensure_namespace(spark, name.rsplit(".", 1)[0].strip("`"))
    known = spark.catalog.tableExists(name)
    store = spark.table(name) if known else spark.createDataFrame([], CELL_SCHEMA)
    return snapshot_table(upsert_cells(store, cells, store_is_merged=known), name)


def run_from_database(spark: SparkSession, source: str, working: str, output: str, version: int = DEFAULT_CELL_VERSION,
                      cfg: FeatureConfig = DEFAULT_CONFIG, year: int = 2015) -> DataFrame:
    """Run the whole job on the tables of database `source` and publish to table `output`.

    Copies of the source tables, the feature table, the scores and the hold-out metrics go
    to database `working`, which is created if needed, and the fitted model to its folder.
    The source is only read.  Each run reads it anew; people whom a later run no longer
    finds keep their earlier cells in `output`.  Returns that table.
    """
    snapshot_source_tables(DatabaseTables(spark, source), working, year)
    copies = DatabaseTables(spark, working)
    features = snapshot_table(prepare_features(copies.issues, copies.worklogs, copies.priorities, cfg), f"`{working}`.features")
    folder = namespace_location(spark, working)
    if folder is None:
        raise ValueError(f"database {working} has no folder to keep the model in")
    result = an.analyze_features(features, f"{folder}/attrition_model")
    scores = snapshot_table(result.scores, f"`{working}`.scores")
    snapshot_table(m.evaluation_row(scores.where("label IS NOT NULL AND NOT in_training")), f"`{working}`.metrics")
    return publish_to_table(prediction_cells(pub.scored_features(features, scores), version), output)


def load_model_of_run(run_root: str):
    return m.load_model(JobPaths(run_root.rstrip("/")).model)


# Expected-result SQL (DuckDB): row counts of the five copies.
SNAPSHOT_COUNTS_SQL = """
SELECT 'issues' AS table_name, COUNT(*) AS row_count FROM issues
UNION ALL SELECT 'worklogs', COUNT(*) FROM worklogs
UNION ALL SELECT 'priorities', COUNT(*) FROM priorities
UNION ALL SELECT 'issues_before_2015', COUNT(*) FROM issues
          WHERE created < TIMESTAMP '2015-01-01'
UNION ALL SELECT 'worklogs_before_2015', COUNT(*) FROM worklogs
          WHERE created < TIMESTAMP '2015-01-01'
"""
