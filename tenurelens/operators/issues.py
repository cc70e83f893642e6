"""Effort and category measures derived from issues.

`assignee` becomes `staff`; a null assignee forms its own group.  Priority
names come from the priority lookup by an inner match, so issues with a null
or unknown priority take no part in priority counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.functions.effort import cleaned, effort_is_valid
from tenurelens.functions.joins import checked_broadcast


def before_year(df: DataFrame, year: int = 2015) -> DataFrame:
    """Rows created before January 1 of `year` (a range test the scan can push down)."""
    return df.where(F.col("created") < F.make_timestamp_ntz(
        F.lit(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0)))


def clean_effort(issues: DataFrame, factor: int = 5) -> DataFrame:
    """spent/estimate, both zeroed when either is missing or the estimate is an outlier."""
    valid = effort_is_valid(F.col("timespent"), F.col("timeoriginalestimate"), factor)
    return issues.select(
        "id", "assignee",
        cleaned(F.col("timespent"), valid).alias("spent"),
        cleaned(F.col("timeoriginalestimate"), valid).alias("estimate"),
    )


def with_priority_name(issues: DataFrame, priorities: DataFrame) -> DataFrame:
    """Issues with the name of their priority; unknown or null priorities drop out."""
    lookup = checked_broadcast(priorities.select(F.col("id").alias("priority"), "pname"))
    return issues.join(lookup, "priority").select("id", "assignee", "priority", "pname")


def issuetype_counts(issues: DataFrame) -> DataFrame:
    """Issues per assignee and issue type."""
    return (issues.groupBy(F.col("assignee").alias("staff"), "issuetype")
            .agg(F.count(F.lit(1)).alias("num")))


def priority_counts(issues: DataFrame, priorities: DataFrame) -> DataFrame:
    """Issues per assignee and priority name, over known priorities."""
    return (with_priority_name(issues, priorities)
            .groupBy(F.col("assignee").alias("staff"), F.col("pname").alias("priority"))
            .agg(F.count(F.lit(1)).alias("num")))


def effort_stats(issues: DataFrame, factor: int = 5) -> DataFrame:
    """Truncated mean cleaned spent time per issue, and |total spent - total estimate|."""
    return (
        clean_effort(issues, factor)
        .groupBy(F.col("assignee").alias("staff"))
        .agg(
            F.expr("sum(spent) div count(1)").alias("avg_timespent"),
            F.abs(F.sum("spent") - F.sum("estimate")).alias("diff_time"),
        )
    )


def _share(counts: DataFrame, category: str) -> DataFrame:
    total = F.sum("num").over(Window.partitionBy("staff"))
    return counts.select("staff", category, (F.col("num") / total).alias("percentage"))


def issuetype_share(issues: DataFrame) -> DataFrame:
    """Each issue type's fraction of the assignee's issues (0 to 1)."""
    return _share(issuetype_counts(issues), "issuetype")


def priority_share(issues: DataFrame, priorities: DataFrame) -> DataFrame:
    """Each priority name's fraction of the assignee's issues with a known priority."""
    return _share(priority_counts(issues, priorities), "priority")


# Expected-result SQL (DuckDB).

BEFORE_YEAR_SQL = """
SELECT id, assignee, created FROM issues WHERE created < TIMESTAMP '2015-01-01 00:00:00'
"""

CLEAN_EFFORT_SQL = """
SELECT id, assignee,
  CASE WHEN timespent IS NULL OR timeoriginalestimate IS NULL
         OR abs(timeoriginalestimate - timespent) > 5 * timespent THEN 0 ELSE timespent END AS spent,
  CASE WHEN timespent IS NULL OR timeoriginalestimate IS NULL
         OR abs(timeoriginalestimate - timespent) > 5 * timespent THEN 0
       ELSE timeoriginalestimate END AS estimate
FROM issues
"""

WITH_PRIORITY_NAME_SQL = """
SELECT i.id, i.assignee, i.priority, p.pname FROM issues i JOIN priorities p ON i.priority = p.id
"""

ISSUETYPE_COUNTS_SQL = """
SELECT assignee AS staff, issuetype, COUNT(*) AS num FROM issues GROUP BY assignee, issuetype
"""

PRIORITY_COUNTS_SQL = """
SELECT i.assignee AS staff, p.pname AS priority, COUNT(*) AS num
FROM issues i JOIN priorities p ON i.priority = p.id GROUP BY i.assignee, p.pname
"""

EFFORT_STATS_SQL = f"""
SELECT assignee AS staff,
       CAST(SUM(spent) // COUNT(*) AS BIGINT) AS avg_timespent,
       CAST(abs(SUM(spent) - SUM(estimate)) AS BIGINT) AS diff_time
FROM ({CLEAN_EFFORT_SQL}) GROUP BY assignee
"""

ISSUETYPE_SHARE_SQL = f"""
SELECT staff, issuetype, num / SUM(num) OVER (PARTITION BY staff) AS percentage
FROM ({ISSUETYPE_COUNTS_SQL})
"""

PRIORITY_SHARE_SQL = f"""
SELECT staff, priority, num / SUM(num) OVER (PARTITION BY staff) AS percentage
FROM ({PRIORITY_COUNTS_SQL})
"""
