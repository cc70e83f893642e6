"""Parsing one comma-separated export line with built-in expressions.

Fields are comma-separated; a field in double quotes may hold commas, and a
doubled quote inside it is one quote.  An unquoted empty field is an empty
string; the unquoted words NULL and null are null.  Integer fields may be
written with a trailing '.0'.  Everything runs as JVM expressions (regular
expressions and higher-order array functions), so no Python touches a row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field per match, starting at the line start or right after a comma:
# either a quoted field (possessive, so long fields need no backtracking) or
# a run of characters without commas that does not start with a quote.
FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"(?=,|$)|[^,"][^,]*+|)'

INTEGER_TEXT = r"^-?[0-9]+(\.0+)?$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}$"


def strip_line_end(line: Column) -> Column:
    """The line without its trailing carriage return."""
    return F.regexp_replace(line, r"\r$", "")


def raw_fields(text: Column) -> Column:
    """The line's fields as written, quotes included."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def well_formed(text: Column, raw: Column) -> Column:
    """True when the fields joined by commas give back the line (quotes balanced)."""
    return F.array_join(raw, ",") == text


def decode_fields(raw: Column) -> Column:
    """Unquote each field; unquoted NULL / null become null."""
    def decode(f: Column) -> Column:
        quoted = f.startswith('"')
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return (F.when(quoted, inner)
                .when(f.isin("NULL", "null"), F.lit(None).cast("string"))
                .otherwise(f))
    return F.transform(raw, decode)


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """`text` converted to `dtype`; null when it does not parse."""
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        digits = F.regexp_replace(text, r"\.0+$", "")
        return F.when(text.rlike(INTEGER_TEXT), digits.try_cast(dtype))
    if isinstance(dtype, T.TimestampNTZType):
        return F.when(text.rlike(TIMESTAMP_TEXT), text.try_cast(dtype))
    if isinstance(dtype, T.DoubleType):
        return text.try_cast(dtype)
    return text


def _kind(dtype: T.DataType, required: bool) -> str:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        base = "long" if isinstance(dtype, T.LongType) else "int"
    elif isinstance(dtype, T.TimestampNTZType):
        base = "ts"
    else:
        base = "text"
    return base + ("!" if required else "")


def _field_ok(value: Column, kind: Column) -> Column:
    def ok(dtype):
        return typed_value(value, dtype).isNotNull()
    return (F.when(kind.endswith("!") & value.isNull(), F.lit(False))
            .when(value.isNull(), F.lit(True))
            .when(kind.startswith("long"), ok(T.LongType()))
            .when(kind.startswith("int"), ok(T.IntegerType()))
            .when(kind.startswith("ts"), ok(T.TimestampNTZType()))
            .otherwise(F.lit(True)))


def line_reason(text: Column, raw: Column, schema: T.StructType, required=("id",)) -> Column:
    """'blank', 'field_count', 'bad_value', or null for an importable record.

    `raw` is referenced once (bound through a one-element array), so the
    field split is not repeated per field even when the optimizer inlines
    this expression into a filter.
    """
    n = len(schema.fields)
    kinds = F.array(*[F.lit(_kind(f.dataType, f.name in required)) for f in schema.fields])

    def judge(r: Column) -> Column:
        values = decode_fields(r)
        all_ok = F.forall(F.zip_with(values, kinds, _field_ok), lambda b: b)
        return (F.when(text == "", F.lit("blank"))
                .when((F.array_join(r, ",") != text) | (F.size(r) != n), F.lit("field_count"))
                .when(~all_ok, F.lit("bad_value")))
    return F.element_at(F.transform(F.array(raw), judge), 1)
