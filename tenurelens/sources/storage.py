"""Stored outputs: Parquet folders and generation folders with atomic switch-over.

A generation store keeps each complete version of a table in its own
numbered folder `<root>/g=<n>`.  A generation becomes visible to readers only
once its writer has committed (Spark writes `_SUCCESS` last), so readers
never see a half-written table, and writing generation n+1 never touches the
files that readers of generation n are using.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to `path` finished (its `_SUCCESS` marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the folder `path` with the rows of `df` and return them read back."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def generations(spark: SparkSession, root: str) -> list[int]:
    """Committed generation numbers under `root`, ascending."""
    found = []
    for name in list_children(spark, root):
        if name.startswith("g=") and name[2:].isdigit():
            if is_committed(spark, f"{root}/{name}"):
                found.append(int(name[2:]))
    return sorted(found)


def current_generation(spark: SparkSession, root: str) -> int | None:
    gens = generations(spark, root)
    return gens[-1] if gens else None


def generation_path(root: str, n: int) -> str:
    return f"{root.rstrip('/')}/g={n}"


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest committed generation, or None when there is none."""
    n = current_generation(spark, root)
    return None if n is None else spark.read.parquet(generation_path(root, n))


def next_generation_path(spark: SparkSession, root: str) -> str:
    """The folder for the generation after the newest committed one."""
    return generation_path(root, (current_generation(spark, root) or 0) + 1)


def publish_generation(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `df` as the next generation and return it once committed.

    The rows are written to a fresh folder; readers that pick the newest
    committed generation switch to it only after the write has completed.
    """
    return write_parquet(df, next_generation_path(df.sparkSession, root), partition_by)
