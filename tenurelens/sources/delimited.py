"""Headerless comma-separated text: tables, folder exports and typed loads.

Text is written and read with the same dialect: comma separator, fields
quoted with double quotes when they hold commas, quotes, tabs or line
breaks (and empty strings, to tell them from nulls), quotes doubled inside,
null written as \\N, UTF-8, no header, and no trimming of leading or
trailing white space.  A text that is itself a backslash and N gets one more backslash in
front, as do those with more backslashes before the N, so none reads back as null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenurelens.sources.tables import overwrite_table, replace_table

NULL_TEXT = r"\N"

TEXT_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": NULL_TEXT,
    "header": "false",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "multiLine": "true",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

# Characters that make a field quoted in folder exports.
NEEDS_QUOTES = '[,"\t\r\n]'

# Rows in one exported file.  A file whose fields may hold line breaks is read by one task.
ROWS_PER_FILE = 100_000


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """The table with `change` applied to its text columns."""
    return df.select(*[(change(F.col(f"`{f.name}`")) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`")).alias(f.name)
                       for f in df.schema.fields])


def _escaped(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), text)).otherwise(text)


def _unescaped(text: Column) -> Column:
    return F.when(text.rlike(r"\A\\{2,}N\z"), F.substr(text, F.lit(2))).otherwise(text)


def _field_text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        txt = F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    else:
        txt = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(txt, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(c.isNull(), F.lit(NULL_TEXT))
            .when(txt.rlike(NEEDS_QUOTES) | (txt == ""), quoted)
            .otherwise(txt))


def delimited_lines(df: DataFrame) -> DataFrame:
    """Each row as one line of the text dialect (a single `value` column)."""
    fields = [_field_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields]
    return _texts(df, _escaped).select(F.concat_ws(",", *fields).alias("value"))


def write_delimited_table(df: DataFrame, name: str, location: str | None = None,
                          rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Store `df` as a comma-separated text table (replacing it) and read it back.

    The catalog keeps the schema, so the rows read back with their types.
    """
    options = {**TEXT_OPTIONS, "maxRecordsPerFile": str(rows_per_file)}
    return _texts(replace_table(_texts(df, _escaped), name, location, "csv", options), _unescaped)


def export_delimited(df: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Replace the folder `path` with the rows as headerless comma-separated text.

    Files have at most `rows_per_file` rows, so that many tasks can load them.

    Lines are formatted with JVM expressions (so fields with tabs are quoted
    too) and written through Spark's file commit protocol with the version-1
    committer: task files are staged and only moved into `path` when the
    whole job commits, and an aborted job removes its staged files, so a
    failure leaves no partial export behind.
    """
    (delimited_lines(df).write.mode("overwrite")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "1")
     .option("lineSep", "\n").option("maxRecordsPerFile", rows_per_file)
     .text(path))


def load_delimited(spark: SparkSession, path: str, schema: T.StructType,
                   name: str | None = None) -> DataFrame:
    """Read headerless comma-separated files by position with `schema`.

    The source files stay in place.  With `name`, that table's rows are
    replaced by the loaded rows and the table is returned.
    """
    df = spark.read.schema(schema).options(**TEXT_OPTIONS).option("mode", "PERMISSIVE").csv(path)
    df = _texts(df, _unescaped)
    if name is None:
        return df
    return overwrite_table(df, name, schema)
