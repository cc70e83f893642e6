"""Cell puts applied to the serving store as they arrive.

Each micro-batch of puts is logged to its own folder (idempotently).  The
store a reader sees is the base store merged with every committed batch of
puts; since the newest version wins and, at one version, the latest put
wins, merging all logged puts at once equals applying the batches one by
one in arrival order.  A batch that has not committed is invisible, so
readers never see half of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurelens.operators.cells import upsert_cells
from tenurelens.schemas import CELL_PUTS
from tenurelens.sources.storage import current_generation, generation_path, write_parquet
from tenurelens.streaming.sinks import (
    BATCH_COLUMN,
    FILES_PER_BATCH,
    committed_batches,
    read_batches,
    run_available,
    write_batch,
)

PUT_DDL = ("put_id bigint, row_key string, family string, qualifier string, value string, "
           "version bigint, arrived_at timestamp_ntz")


class PutLog:
    """Per-batch folders of puts, with optional compaction into merged stores.

    `compact` writes base + every committed batch as a merged store
    (`<root>_compacted/g=<last batch>`); later views merge only the batches
    after it into that store, touching only the cells they name.  Snapshots
    keep the order of the puts, so late puts win or lose as they would without one.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.snapshots = self.root + "_compacted"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.root, batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.root, PUT_DDL).drop(BATCH_COLUMN)

    def _merged(self, base: DataFrame, max_versions: int | None, folded: int | None, later: list[int],
                keep_put_order: bool) -> DataFrame:
        spark = base.sparkSession
        puts = read_batches(spark, self.root, PUT_DDL, later).drop(BATCH_COLUMN)
        start = base if folded is None else spark.read.parquet(generation_path(self.snapshots, folded))
        return upsert_cells(start, puts, max_versions, store_is_merged=folded is not None,
                            keep_put_order=keep_put_order)

    def view(self, base: DataFrame, max_versions: int | None = 1) -> DataFrame:
        folded = current_generation(base.sparkSession, self.snapshots)
        later = committed_batches(base.sparkSession, self.root, folded)
        return self._merged(base, max_versions, folded, later, keep_put_order=False)

    def compact(self, base: DataFrame, max_versions: int | None = 1) -> int | None:
        """Fold the batches since the last snapshot into a new one; returns the last batch."""
        spark = base.sparkSession
        folded = current_generation(spark, self.snapshots)
        later = committed_batches(spark, self.root, folded)
        if not later:
            return folded
        write_parquet(self._merged(base, max_versions, folded, later, keep_put_order=True),
                      generation_path(self.snapshots, later[-1]))
        return later[-1]


def store_view(base: DataFrame, log: PutLog, max_versions: int | None = 1) -> DataFrame:
    """The store as readers see it: base merged with every committed batch of puts."""
    return log.view(base, max_versions)


def stream_cell_upserts(spark: SparkSession, base: DataFrame, source_dir: str, log_dir: str,
                        checkpoint: str, max_versions: int | None = 1,
                        files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Apply puts landing in `source_dir` to the store `base`; returns the current store."""
    puts = (spark.readStream.schema(CELL_PUTS).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))
    log = PutLog(log_dir)
    run_available(puts, log, checkpoint, output_mode="append")
    log.compact(base, max_versions)
    return store_view(base, log, max_versions)
