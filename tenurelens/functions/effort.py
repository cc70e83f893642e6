"""Cleaning rule for an issue's spent and estimated time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def effort_is_valid(spent: Column, estimate: Column, factor: int = 5) -> Column:
    """False when either value is missing or the estimate is an outlier.

    An estimate is an outlier when |estimate - spent| > factor * spent;
    equality keeps the pair.
    """
    return (spent.isNotNull() & estimate.isNotNull()
            & ~(F.abs(estimate - spent) > F.lit(factor) * spent))


def cleaned(value: Column, valid: Column) -> Column:
    return F.when(valid, value).otherwise(F.lit(0).cast("bigint"))
