"""Repeatable key-hash sampling.

A key is selected when the first 8 hex digits of MD5('<seed>:<key>'), read as
an unsigned 32-bit integer, are below fraction * 2^32.  The decision depends
on the key alone, so it does not change with partitioning, row order or the
number of executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_hash32(key: Column, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def in_sample(key: Column, fraction: float = 0.7, seed: int = 11) -> Column:
    return key_hash32(key, seed) < F.lit(fraction * 2**32)
