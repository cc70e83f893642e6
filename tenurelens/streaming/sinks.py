"""Idempotent micro-batch sinks and their readers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.sources.storage import (
    current_generation,
    generation_path,
    is_committed,
    list_children,
    write_parquet,
)

BATCH_COLUMN = "batch"
# Landed files that one micro-batch takes at most.
FILES_PER_BATCH = 1_000


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{BATCH_COLUMN}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def committed_batches(spark: SparkSession, root: str, after: int | None = None) -> list[int]:
    """Numbers of the committed batches, ascending; with `after`, only later ones."""
    names = [n for n in list_children(spark, root) if n.startswith(f"{BATCH_COLUMN}=")]
    numbers = sorted(int(n.partition("=")[2]) for n in names)
    return [n for n in numbers if (after is None or n > after) and is_committed(spark, batch_path(root, n))]


def read_batches(spark: SparkSession, root: str, schema_ddl: str, numbers: list[int] | None = None) -> DataFrame:
    """The given batches, or all committed ones (with the `batch` column); may be empty."""
    paths = [batch_path(root, n) for n in (committed_batches(spark, root) if numbers is None else numbers)]
    if not paths:
        return spark.createDataFrame([], f"{schema_ddl}, {BATCH_COLUMN} bigint")
    return spark.read.option("basePath", root).parquet(*paths)


class KeyedUpsertSink:
    """A keyed table fed by update-mode output: each batch replaces its keys.

    In update mode an aggregation emits the full current value of every key
    it touched, so the newest batch that mentions a key holds that key's
    value.  Writes are append-only per batch (and idempotent); reads pick
    the newest row per key.  `compact` folds the batches seen so far into a
    snapshot (`<root>_compacted/g=<last batch>`); later reads start from the
    newest snapshot and only the batch folders after it.
    """

    def __init__(self, root: str, keys: tuple[str, ...], schema_ddl: str):
        self.root, self.keys, self.schema_ddl = root.rstrip("/"), keys, schema_ddl
        self.snapshots = self.root + "_compacted"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.root, batch_id)

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != BATCH_COLUMN]
        latest = F.max_by(F.struct(*values, F.col(BATCH_COLUMN)), F.col(BATCH_COLUMN)).alias("_v")
        return rows.groupBy(*self.keys).agg(latest).select(*self.keys, "_v.*")

    def _rows(self, spark: SparkSession, folded: int | None, later: list[int]) -> DataFrame:
        rows = read_batches(spark, self.root, self.schema_ddl, later)
        if folded is None:
            return rows
        return spark.read.parquet(generation_path(self.snapshots, folded)).unionByName(rows)

    def read(self, spark: SparkSession) -> DataFrame:
        folded = current_generation(spark, self.snapshots)
        later = committed_batches(spark, self.root, folded)
        return self._latest(self._rows(spark, folded, later)).drop(BATCH_COLUMN)

    def compact(self, spark: SparkSession) -> int | None:
        """Fold every committed batch into a new snapshot; returns the last batch folded."""
        folded = current_generation(spark, self.snapshots)
        later = committed_batches(spark, self.root, folded)
        if not later:
            return folded
        write_parquet(self._latest(self._rows(spark, folded, later)), generation_path(self.snapshots, later[-1]))
        return later[-1]


def run_available(stream_df: DataFrame, sink: Callable[[DataFrame, int], None],
                  checkpoint: str, output_mode: str = "update",
                  name: str | None = None) -> None:
    """Process everything that has landed, in micro-batches, then stop.

    Progress lives in `checkpoint`; calling this again later processes only
    files that arrived since.
    """
    writer = (stream_df.writeStream.outputMode(output_mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
