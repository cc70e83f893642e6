"""Fixed schemas of the tracker tables, the feature table and the cell store."""

from __future__ import annotations

from pyspark.sql import types as T

from tenurelens.config import FEATURE_TABLE_COLUMNS, MEASURE_COLUMNS

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ISSUES = _struct(
    ("id", L), ("pkey", S), ("project", L), ("reporter", S), ("assignee", S),
    ("issuetype", I), ("summary", S), ("description", S), ("environment", S),
    ("priority", I), ("resolution", I), ("issuestatus", I),
    ("created", TS), ("updated", TS), ("duedate", TS), ("resolutiondate", TS),
    ("votes", L), ("timeoriginalestimate", L), ("timeestimate", L), ("timespent", L),
    ("workflow_id", L), ("security", L), ("fixfor", L), ("component", L), ("watches", L),
)

WORKLOGS = _struct(
    ("id", L), ("issueid", L), ("author", S), ("grouplevel", S), ("rolelevel", S),
    ("worklogbody", S), ("created", TS), ("updateauthor", S), ("updated", TS),
    ("startdate", TS), ("timeworked", L),
)

PRIORITIES = _struct(
    ("id", I), ("sequence", L), ("pname", S), ("description", S), ("iconurl", S),
    ("status_color", S),
)

CELLS = _struct(("row_key", S), ("family", S), ("qualifier", S), ("value", S), ("version", L))

CELL_PUTS = _struct(
    ("put_id", L), ("row_key", S), ("family", S), ("qualifier", S), ("value", S),
    ("version", L), ("arrived_at", TS),
)

CELL_GETS = _struct(("get_id", L), ("row_key", S), ("family", S), ("versions", I))

DUMP_LINES = _struct(("line_id", L), ("file", S), ("line_no", I), ("line", S))


def _feature_type(name: str) -> T.DataType:
    if name == "staff":
        return S
    if name in MEASURE_COLUMNS:
        return L
    if name == "is_off":
        return I
    return T.DoubleType()


FEATURE_TABLE = _struct(*[(c, _feature_type(c)) for c in FEATURE_TABLE_COLUMNS])

# A declared table of seconds logged per person and day.
DAILY_SECONDS = _struct(("staff", S), ("log_date", T.DateType()), ("seconds", L))

# The text columns of issues, as exported to delimited text.
ISSUE_TEXT = _struct(("id", L), ("pkey", S), ("assignee", S), ("summary", S), ("description", S))

# Tracker tables by name, for typed loads of text exports.
TRACKER_SCHEMAS = {"issues": ISSUES, "worklogs": WORKLOGS, "priorities": PRIORITIES}
