"""Tracker tables as stored, and catalog tables in a working namespace.

Tables written here are external ones.  New rows always go to a folder of their own, and
only when they are complete does the catalog point to it.  So a write that fails leaves
the old rows readable, and a plan that reads a table may replace it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenurelens.sources.storage import current_generation, generation_path, next_generation_path

TRACKER_TABLES = ("issues", "worklogs", "priorities", "dump_lines",
                  "served_cells", "cell_puts", "cell_gets")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table `<root>/<name>.parquet`, schema as stored."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class TrackerTables:
    """Lazy accessors for the tables of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TRACKER_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


class DatabaseTables(TrackerTables):
    """Lazy accessors for the tracker tables of a catalog database."""

    def __getattr__(self, name: str) -> DataFrame:
        if name in TRACKER_TABLES:
            return self.spark.table(f"`{self.root}`.`{name}`")
        raise AttributeError(name)


def scan_table(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """A source or derived table by name: from a data folder, else from the catalog."""
    if root is not None:
        return read_table(spark, root, name)
    return spark.table(name)


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> str:
    """Create the working namespace if missing; tables go under `location` when given."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`{loc}")
    return namespace


def _split_name(name: str) -> tuple[str | None, str]:
    parts = [p.strip("`") for p in name.split(".")]
    return (parts[-2] if len(parts) > 1 else None), parts[-1]


def namespace_location(spark: SparkSession, namespace: str) -> str | None:
    """The folder of a database; None in catalogs that keep none."""
    for row in spark.sql(f"DESCRIBE NAMESPACE `{namespace}`").collect():
        if row[0].lower() == "location" and row[1]:
            return row[1].rstrip("/")
    return None


def table_path(spark: SparkSession, name: str) -> str | None:
    """Where table `name` keeps its generations: `<namespace location>/<table>`.

    The place is fixed, so a new session with a fresh catalog finds the rows that an
    earlier one left.
    """
    namespace, table = _split_name(name)
    location = namespace_location(spark, namespace or spark.catalog.currentDatabase())
    return location and f"{location}/{table}"


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    return {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect() if r[0] in ("Provider", "Type")}


def _types(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def _point_to(spark: SparkSession, name: str, path: str, fmt: str, schema: T.StructType, options: dict[str, str]) -> DataFrame:
    """Let table `name` read the complete files at `path`.

    Where columns and format stay, only the location changes, in one step.
    """
    if spark.catalog.tableExists(name):
        known = _described(spark, name)
        if known.get("Provider", "").lower() == fmt and _types(spark.table(name).schema) == _types(schema):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
            return spark.table(name)
        if known.get("Type") != "EXTERNAL":
            raise ValueError(f"{name} has other columns, and replacing it would delete its files: drop it first")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source=fmt, schema=schema, **options)
    return spark.table(name)


def replace_table(df: DataFrame, name: str, location: str | None = None, fmt: str = "parquet",
                  options: dict[str, str] | None = None) -> DataFrame:
    """Store `df` as table `name` in place of its old rows, and return it read back."""
    spark, options = df.sparkSession, options or {}
    root = location or table_path(spark, name)
    if root is None:  # such catalogs replace tables in one step themselves
        df.write.mode("overwrite").saveAsTable(name)
        return spark.table(name)
    path = next_generation_path(spark, root)
    df.write.mode("overwrite").format(fmt).options(**options).save(path)
    return _point_to(spark, name, path, fmt, df.schema, options)


def _registered(spark: SparkSession, name: str, root: str | None) -> bool:
    """True when the table is in the catalog, registering its newest complete rows under `root` if needed."""
    if spark.catalog.tableExists(name):
        return True
    newest = root and current_generation(spark, root)
    if newest:
        spark.catalog.createTable(name, path=generation_path(root, newest), source="parquet")
    return bool(newest)


def snapshot_table(df: DataFrame, name: str, if_exists: str = "overwrite",
                   location: str | None = None) -> DataFrame:
    """Store `df` as table `name`; 'ignore' leaves an existing table alone.

    Returns the stored table read back.
    """
    if if_exists not in ("overwrite", "ignore"):
        raise ValueError("if_exists must be 'overwrite' or 'ignore'")
    spark = df.sparkSession
    if if_exists == "ignore" and _registered(spark, name, location or table_path(spark, name)):
        return spark.table(name)
    return replace_table(df, name, location)


def overwrite_table(df: DataFrame, name: str, schema: T.StructType,
                    location: str | None = None) -> DataFrame:
    """Replace the rows of declared table `name` with `df`, matching columns by position.

    Column i of `df` is cast to the type of declared column i.  A declaration
    with no columns or a different column count is rejected before anything
    is written.
    """
    if not schema.fields:
        raise ValueError(f"table {name} declares no columns")
    if len(schema.fields) != len(df.columns):
        raise ValueError(f"table {name} declares {len(schema.fields)} columns, "
                         f"input has {len(df.columns)}")
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and _types(spark.table(name).schema) != _types(schema):
        raise ValueError(f"table {name} exists with a different declaration")
    typed = df.select(*[F.col(f"`{src}`").cast(f.dataType).alias(f.name)
                        for src, f in zip(df.columns, schema.fields, strict=True)])
    return replace_table(typed, name, location)
