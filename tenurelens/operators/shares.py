"""Priority and issue-type shares, from long pairs to one wide row per person.

`share_pairs` -> `melt_share_pairs` -> `distinct_shares` -> `pivot_shares` is
the step-by-step route.  Pairing is bounded per person by the number of
priority names times the number of issue types the person has, not by data
volume.  The fused feature plan computes the same wide row without pairing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenurelens.config import ISSUE_TYPES, PRIORITY_COLUMNS
from tenurelens.operators.issues import (
    ISSUETYPE_SHARE_SQL,
    PRIORITY_SHARE_SQL,
    issuetype_share,
    priority_share,
)


def share_pairs(priority_shares: DataFrame, issuetype_shares: DataFrame) -> DataFrame:
    """Each of a person's priority shares against each of their type shares."""
    p = priority_shares.withColumnRenamed("percentage", "percentage_priority")
    t = issuetype_shares.withColumnRenamed("percentage", "percentage_issuetype")
    return p.join(t, "staff").select(
        "staff", "priority", "percentage_priority", "issuetype", "percentage_issuetype")


def share_pairs_of(issues: DataFrame, priorities: DataFrame) -> DataFrame:
    return share_pairs(priority_share(issues, priorities), issuetype_share(issues))


def melt_share_pairs(pairs: DataFrame) -> DataFrame:
    """Two rows per pair: (staff, 'priority', name, share), (staff, 'issuetype', code, share)."""
    both = F.array(
        F.struct(F.lit("priority").alias("kind"), F.col("priority").alias("category"),
                 F.col("percentage_priority").alias("share")),
        F.struct(F.lit("issuetype").alias("kind"), F.col("issuetype").cast("string").alias("category"),
                 F.col("percentage_issuetype").alias("share")),
    )
    return pairs.select("staff", F.inline(both))


def distinct_shares(melted: DataFrame) -> DataFrame:
    """One row per person, kind and category."""
    return melted.distinct()


def distinct_shares_of(issues: DataFrame, priorities: DataFrame) -> DataFrame:
    """The same rows straight from the two share tables, for people who are in both."""
    by_priority, by_type = priority_share(issues, priorities), issuetype_share(issues)
    return (by_priority.join(by_type.select("staff").distinct(), "staff", "left_semi")
            .select("staff", F.lit("priority").alias("kind"), F.col("priority").alias("category"),
                    F.col("percentage").alias("share"))
            .unionByName(by_type.join(by_priority.select("staff").distinct(), "staff", "left_semi")
                         .select("staff", F.lit("issuetype").alias("kind"),
                                 F.col("issuetype").cast("string").alias("category"),
                                 F.col("percentage").alias("share"))))


def pivot_shares(shares: DataFrame,
                 priority_columns: tuple[tuple[str, str], ...] = PRIORITY_COLUMNS,
                 issue_types: tuple[int, ...] = ISSUE_TYPES) -> DataFrame:
    """One row per person over a fixed vocabulary; absent categories are 0.

    A single grouped aggregation with one conditional max per output column:
    no value-discovery job and one shuffle.
    """
    kind, category, share = F.col("kind"), F.col("category"), F.col("share")

    def pick(k: str, value: str, name: str):
        hit = F.max(F.when((kind == k) & (category == value), share))
        return F.coalesce(hit, F.lit(0.0)).alias(name)

    cols = [pick("priority", pname, c) for pname, c in priority_columns]
    cols += [pick("issuetype", str(t), f"issuetype{t}") for t in issue_types]
    return shares.groupBy("staff").agg(*cols)


# Expected-result SQL (DuckDB), built on the issue-side SQL.

SHARE_PAIRS_SQL = f"""
SELECT p.staff, p.priority, p.percentage AS percentage_priority,
       t.issuetype, t.percentage AS percentage_issuetype
FROM ({PRIORITY_SHARE_SQL}) p JOIN ({ISSUETYPE_SHARE_SQL}) t ON p.staff = t.staff
"""

MELT_SHARE_PAIRS_SQL = f"""
SELECT staff, 'priority' AS kind, priority AS category, percentage_priority AS share
FROM ({SHARE_PAIRS_SQL})
UNION ALL
SELECT staff, 'issuetype' AS kind, CAST(issuetype AS VARCHAR) AS category,
       percentage_issuetype AS share
FROM ({SHARE_PAIRS_SQL})
"""

DISTINCT_SHARES_SQL = f"SELECT DISTINCT * FROM ({MELT_SHARE_PAIRS_SQL})"

PIVOT_SHARES_SQL = "SELECT staff, " + ", ".join(
    [f"coalesce(max(CASE WHEN kind = 'priority' AND category = '{n}' THEN share END), 0.0) AS {c}"
     for n, c in PRIORITY_COLUMNS]
    + [f"coalesce(max(CASE WHEN kind = 'issuetype' AND category = '{t}' THEN share END), 0.0)"
       f" AS issuetype{t}" for t in ISSUE_TYPES]
) + f" FROM ({DISTINCT_SHARES_SQL}) GROUP BY staff"
