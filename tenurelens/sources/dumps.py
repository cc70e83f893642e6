"""Typed import of raw tracker exports, with a quarantine for unreadable lines.

The exports arrive as a table of text lines (line_id, file, line_no, line).
Each file starts with a header line; every other line is one record of the
table the file name names (worklog.csv, issue.csv, priority.csv).  A record
is imported when it has exactly the table's number of fields and every
numeric and timestamp field parses (id must be present); any other
non-header line is quarantined with a reason: 'blank', 'field_count' or
'bad_value'.  Lines are classified independently, so the job is one
narrow map over the lines with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenurelens.functions import delimited as d
from tenurelens.schemas import ISSUES, PRIORITIES, WORKLOGS
from tenurelens.sources.storage import write_parquet

# Export file name (last path part) -> table schema.
DUMP_FILES: dict[str, T.StructType] = {
    "worklog.csv": WORKLOGS,
    "issue.csv": ISSUES,
    "priority.csv": PRIORITIES,
}


def classify_lines(lines: DataFrame, file_name: str, schema: T.StructType) -> DataFrame:
    """Non-header lines of one export kind with their decoded fields and a reason.

    `reason` is null for an importable record.  Line 1 of each file is the
    header.
    """
    return (lines.where(F.col("file").endswith(file_name) & (F.col("line_no") != 1))
            .withColumn("_text", d.strip_line_end(F.col("line")))
            .withColumn("_raw", d.raw_fields(F.col("_text")))
            .withColumn("_fields", d.decode_fields(F.col("_raw")))
            .withColumn("reason", d.line_reason(F.col("_text"), F.col("_raw"), schema)))


def typed_records(classified: DataFrame, schema: T.StructType, with_line_id: bool = True) -> DataFrame:
    """Importable records as typed rows in table order."""
    cols = [d.typed_value(F.col("_fields")[i], f.dataType).alias(f.name)
            for i, f in enumerate(schema.fields)]
    keep = [F.col("line_id")] if with_line_id else []
    return classified.where(F.col("reason").isNull()).select(*keep, *cols)


def quarantined(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("line_id", "file", "line_no", "reason")


def import_dump(lines: DataFrame, file_name: str, with_line_id: bool = True) -> DataFrame:
    """Typed rows of one export kind (unreadable lines left out)."""
    schema = DUMP_FILES[file_name]
    return typed_records(classify_lines(lines, file_name, schema), schema, with_line_id)


def quarantine_dump_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line of a known export that cannot be imported, with the reason."""
    return (lines.where(F.col("line_no") != 1)
            .withColumn("_text", d.strip_line_end(F.col("line")))
            .withColumn("reason", F.coalesce(*[
                F.when(F.col("file").endswith(name), d.line_reason(F.col("_text"), d.raw_fields(F.col("_text")), schema))
                for name, schema in DUMP_FILES.items()]))
            .where(F.col("reason").isNotNull()).select("line_id", "file", "line_no", "reason"))


@dataclass
class ImportResult:
    records: DataFrame
    quarantine: DataFrame


def import_dump_to(lines: DataFrame, file_name: str, records_path: str,
                   quarantine_path: str, with_line_id: bool = True) -> ImportResult:
    """Import one export kind, writing typed rows and quarantined lines as tables.

    Both writes are narrow passes over the lines.
    """
    schema = DUMP_FILES[file_name]
    classified = classify_lines(lines, file_name, schema)
    return ImportResult(write_parquet(typed_records(classified, schema, with_line_id), records_path),
                        write_parquet(quarantined(classified), quarantine_path))


def merge_worklog_exports(stored: DataFrame, exported: DataFrame) -> DataFrame:
    """One whole row per work-log id found in the stored table or in exported rows.

    The latest `updated` wins, null being the oldest.  At equal times a stored row
    stays, and among exported rows the one with the largest `line_id` wins, so merging
    the same exports again changes nothing.
    """
    names = WORKLOGS.names
    rows = stored.select(*names, F.lit(True).alias("_stored"), F.lit(None).cast("bigint").alias("line_id")) \
        .unionByName(exported.select(*names, F.lit(False).alias("_stored"), "line_id"))
    newest = F.max_by(F.struct(*names), F.struct("updated", "_stored", "line_id"))
    return rows.groupBy("id").agg(newest.alias("_row")).select("_row.*")


# A header line: dotted column names such as `issue.id,issue.pkey,...`.
HEADER_PATTERN = r"^[A-Za-z_]+\.[A-Za-z_]+(,[A-Za-z_]+\.[A-Za-z_]+)*\r?$"


def read_export_files(spark, path: str) -> DataFrame:
    """Export files as a table of lines (line_id, file, line_no, line).

    Files are read as text in parallel; a line's position within its file is
    not tracked, so header lines are recognised by their dotted column names
    and given line_no 1, every other line 0.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    return text.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.input_file_name().alias("file"),
        F.when(F.col("value").rlike(HEADER_PATTERN), 1).otherwise(0).alias("line_no"),
        F.col("value").alias("line"),
    )


def read_export(spark, path: str, file_name: str) -> DataFrame:
    """Typed rows of the export files under `path` of one kind (e.g. 'worklog.csv')."""
    return import_dump(read_export_files(spark, path), file_name, with_line_id=False)
