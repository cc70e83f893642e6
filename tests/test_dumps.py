"""Raw export import against a plain-Python reading of the same lines."""

import csv
import datetime as dt
import re

from pyspark.sql import types as T

from tenurelens.schemas import DUMP_LINES
from tenurelens.sources import dumps


def _convert(value, dtype):
    if value in ("NULL", "null"):
        return None, True
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        if re.fullmatch(r"-?\d+(\.0+)?", value):
            return int(value.split(".")[0]), True
        return None, False
    if isinstance(dtype, T.TimestampNTZType):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{1,3}", value):
            try:
                return dt.datetime.fromisoformat(value), True
            except ValueError:
                return None, False
        return None, False
    return value, True


def brute_force(lines):
    records, bad = {k: [] for k in dumps.DUMP_FILES}, []
    for r in lines:
        name = r.file.rsplit("/", 1)[-1]
        if name not in dumps.DUMP_FILES or r.line_no == 1:
            continue
        schema = dumps.DUMP_FILES[name]
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            bad.append((r.line_id, "blank"))
            continue
        fields = next(csv.reader([text]))
        if len(fields) != len(schema.fields) or text.count('"') % 2:
            bad.append((r.line_id, "field_count"))
            continue
        values, ok = [], True
        for v, f in zip(fields, schema.fields):
            x, good = _convert(v, f.dataType)
            ok = ok and good and not (f.name == "id" and x is None)
            values.append(x)
        if ok:
            records[name].append((r.line_id, *values))
        else:
            bad.append((r.line_id, "bad_value"))
    return records, sorted(bad)


# Invented export lines covering each reason and the quoting rules.
MADE_UP = [
    (1, "x/worklog.csv", 1, "worklog_evaluation.id,worklog_evaluation.issueid\r"),
    (2, "x/worklog.csv", 2, '7.0,8.0,ann,NULL,null,"a, ""b""",2015-01-02 03:04:05.6,ann,'
                           '2015-01-02 03:04:05.67,2015-01-01 17:00:00.000,3600.0\r'),
    (3, "x/worklog.csv", 3, "\r"),
    (4, "x/worklog.csv", 4, "n/a,8.0,ann,,,,2015-01-02 03:04:05.6,ann,2015-01-02 03:04:05.6,"
                           "2015-01-01 17:00:00.0,3600.0\r"),
    (5, "x/worklog.csv", 5, "9.0,8.0,ann,,,\r"),
    (6, "x/worklog.csv", 6, "10.0,8.0,bo b ,,,,yesterday,ann,2015-01-02 03:04:05.6,"
                           "2015-01-01 17:00:00.0,3600.0\r"),
    (7, "x/worklog.csv", 7, '11.0,8.0,"unclosed, quote,,,2015-01-02 03:04:05.6,ann,'
                           '2015-01-02 03:04:05.6,2015-01-01 17:00:00.0,3600.0\r'),
    (8, "x/priority.csv", 2, "1.0,1.0,Urgent,Stops a release; drop other work,/u.svg,#000\r"),
]


def _compare(spark, lines_df):
    lines = lines_df.collect()
    records, bad = brute_force(lines)
    got_bad = sorted((r.line_id, r.reason) for r in dumps.quarantine_dump_lines(lines_df).collect())
    assert got_bad == bad
    for name in dumps.DUMP_FILES:
        got = sorted(tuple(r) for r in dumps.import_dump(lines_df, name).collect())
        assert got == sorted(records[name]), name


def test_made_up_lines(spark):
    df = spark.createDataFrame(MADE_UP, DUMP_LINES)
    _compare(spark, df)
    (rec,) = dumps.import_dump(df, "worklog.csv").collect()
    assert rec.worklogbody == 'a, "b"' and rec.grouplevel is None and rec.rolelevel is None


def test_stored_export_lines(spark, sf, odd):
    for folder in (sf, odd):
        _compare(spark, spark.read.parquet(f"{folder}/dump_lines.parquet"))


def test_priority_export_equals_lookup(spark, sf):
    lines = spark.read.parquet(f"{sf}/dump_lines.parquet")
    got = sorted(tuple(r) for r in dumps.import_dump(lines, "priority.csv", with_line_id=False).collect())
    want = sorted(tuple(r) for r in spark.read.parquet(f"{sf}/priorities.parquet").collect())
    assert got == want


def test_import_writes_records_and_quarantine(spark, tmp_path):
    df = spark.createDataFrame(MADE_UP, DUMP_LINES)
    out = dumps.import_dump_to(df, "worklog.csv", str(tmp_path / "rec"), str(tmp_path / "bad"))
    assert out.records.count() == 1
    assert {r.reason for r in out.quarantine.collect()} == {"blank", "bad_value", "field_count"}


def test_read_export_files_from_disk(spark, sf, tmp_path):
    lines = spark.read.parquet(f"{sf}/dump_lines.parquet")
    rows = lines.where("file LIKE '%worklog.csv'").orderBy("line_no").collect()
    folder = tmp_path / "export-1"
    folder.mkdir()
    with open(folder / "worklog.csv", "w", encoding="utf-8", newline="") as f:
        for r in rows:
            f.write(r.line if r.line.endswith("\r") else r.line + "\r")
            f.write("\n")
    got = sorted(tuple(r) for r in dumps.read_export(spark, str(folder), "worklog.csv").collect())
    want = sorted(tuple(r)[1:] for r in dumps.import_dump(lines, "worklog.csv").collect())
    assert got == want


def test_file_names_inner_quotes_and_fraction_digits(spark):
    # Made-up lines: a prefixed file name, quotes inside an unquoted field, and timestamps
    # with too many and without fraction digits.
    def line(created, body="x"):
        return f"7.0,8.0,ann,,,{body},{created},ann,2015-01-02 03:04:05.6,2015-01-01 17:00:00.0,60.0\r"
    rows = [(1, "x/jan_worklog.csv", 2, line("2015-01-02 03:04:05.123", 'see "ticket" five')),
            (2, "x/jan_worklog.csv", 3, line("2015-01-02 03:04:05.1234")), (3, "x/jan_worklog.csv", 4, line("2015-01-02 03:04:05"))]
    lines = spark.createDataFrame(rows, "line_id long, file string, line_no int, line string")
    assert [(r.line_id, r.worklogbody) for r in dumps.import_dump(lines, "worklog.csv").collect()] == [(1, 'see "ticket" five')]
    assert sorted((r.line_id, r.reason) for r in dumps.quarantine_dump_lines(lines).collect()) == [(2, "bad_value"), (3, "bad_value")]
