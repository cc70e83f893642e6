"""Expressions over long arrays and texts whose time grows with the length and not its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 256
PART_CHARS = 4096


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _last(array: Column) -> Column:
    return F.coalesce(F.get(array, F.size(array) - 1), F.lit(0))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array of whole numbers, all up to it combined, starting from 0.

    Appending to an array copies it, so totals are built in short blocks first.
    """
    none = F.array().cast("array<int>")

    def totals(array: Column) -> Column:
        return F.aggregate(array, none, lambda acc, x: F.array_append(acc, combine(_last(acc), x)))

    def joined(blocks: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), totals(F.transform(blocks, _last)))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), lambda b, t: F.transform(b, lambda x: combine(t, x))))

    def cut(array: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor((F.size(array) - 1) / BLOCK).cast("int"))
        return F.transform(numbers, lambda b: totals(F.slice(array, b * BLOCK + 1, F.lit(BLOCK))))
    return once(values, lambda array: F.when(F.size(array) > 0, once(cut(array), joined)).otherwise(none))


def text_parts(text: Column) -> Column:
    """A text in parts of PART_CHARS characters, for `cut`."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PART_CHARS}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """The characters from `start` to `end`, counted from 0, without walking through those before."""
    first = F.floor(start / PART_CHARS).cast("int")
    near = F.array_join(F.slice(parts, first + 1, F.floor(end / PART_CHARS).cast("int") - first + 1), "")
    return F.substr(near, start - first * PART_CHARS + 1, end - start)
