"""Block-list decisions as of the time a page was fetched.

A block list is a log of dated entries: a host is blocked or allowed from a day
on, until its next entry.  The log becomes validity intervals.  A page is tested
against its host and every parent domain, and the most specific one with an
active interval at fetch time decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of an absolute URL, without user, port or final dot."""
    host = F.regexp_extract(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*+://(?:[^/?#@\\]*+@)?+([^/?#:\\]*+)", 1)
    return F.nullif(F.rtrim(F.lower(host), F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turn dated entries (domain, action, listed_at) into intervals [valid_from, valid_to).

    An entry holds until the domain's next one; the last has a null valid_to.  Of
    entries for one domain and moment, `block` wins.  Entries lacking a domain or
    a time are ignored, and repeated entries count once.
    """
    clean = entries.select(F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), "action", "listed_at") \
        .where("domain <> '' and listed_at is not null") \
        .groupBy("domain", "listed_at").agg(F.max(F.col("action") == "block").alias("blocks"))
    later = Window.partitionBy("domain").orderBy("listed_at")
    return clean.select("domain", F.coalesce("blocks", F.lit(False)).alias("blocks"), F.col("listed_at").alias("valid_from"),
                        F.lead("listed_at").over(later).alias("valid_to"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each capture was blocked when it was fetched.

    `captures` has page_id, url and fetched_at.  Distinct (host, fetch time) pairs
    are looked up, so a host with many pages is joined once per moment, and only with
    the intervals that touch its month.  A capture
    without a readable host or without a time matches no entry and is kept.
    Returns one row per capture: page_id, host, fetched_at, matched_domain,
    listed_at (both null without a match) and blocked.
    """
    pages = captures.select("page_id", host_of(F.col("url")).alias("host"), "fetched_at")
    moments = pages.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    labels = F.split("host", r"\.")
    parents = moments.select("host", "fetched_at", F.explode(F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("domain"),
        F.trunc("fetched_at", "month").alias("month"))
    active = parents.select("domain", "month").distinct().join(validity_intervals(entries), "domain") \
        .where("valid_from < add_months(month, 1) and (valid_to is null or valid_to > month)")
    decided = parents.join(active, ["domain", "month"]) \
        .where("fetched_at >= valid_from and (valid_to is null or fetched_at < valid_to)") \
        .groupBy("host", "fetched_at").agg(F.max(F.struct(
            F.length("domain").alias("size"), "domain", "valid_from", "blocks")).alias("hit"))
    return pages.join(decided, ["host", "fetched_at"], "left").select(
        "page_id", "host", "fetched_at", F.col("hit.domain").alias("matched_domain"),
        F.col("hit.valid_from").alias("listed_at"), F.coalesce("hit.blocks", F.lit(False)).alias("blocked"))
