"""Export lines parsed into typed work logs as they land, with a live quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tenurelens.schemas import DUMP_LINES, WORKLOGS
from tenurelens.sources.dumps import classify_lines, quarantined, typed_records
from tenurelens.streaming.sinks import BATCH_COLUMN, FILES_PER_BATCH, read_batches, run_available, write_batch

RECORD_DDL = ("line_id bigint, " + ", ".join(f"{f.name} {f.dataType.simpleString()}"
                                             for f in WORKLOGS.fields))
QUARANTINE_DDL = "line_id bigint, file string, line_no int, reason string"


class ImportSink:
    """Writes each batch's typed records and quarantined lines to their own folders."""

    def __init__(self, records_dir: str, quarantine_dir: str, file_name: str = "worklog.csv"):
        self.records_dir, self.quarantine_dir, self.file_name = records_dir, quarantine_dir, file_name

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch, self.file_name, WORKLOGS)
        write_batch(typed_records(classified, WORKLOGS), self.records_dir, batch_id)
        write_batch(quarantined(classified), self.quarantine_dir, batch_id)

    def records(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.records_dir, RECORD_DDL).drop(BATCH_COLUMN)

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.quarantine_dir, QUARANTINE_DDL).drop(BATCH_COLUMN)


def stream_worklog_import(spark: SparkSession, source_dir: str, records_dir: str,
                          quarantine_dir: str, checkpoint: str,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Import work-log export lines landing in `source_dir`; returns all records so far."""
    lines = (spark.readStream.schema(DUMP_LINES).option("maxFilesPerTrigger", files_per_batch)
             .parquet(source_dir))
    sink = ImportSink(records_dir, quarantine_dir)
    run_available(lines, sink, checkpoint, output_mode="append")
    return sink.records(spark)
