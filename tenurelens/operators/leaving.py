"""People who leave: how long they stayed, who follows them, and who can take over their open issues."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenurelens.operators.worklogs import inactivity_label


def tenure_survival(worklogs: DataFrame, as_of: dt.date = dt.date(2015, 4, 25), days: int = 25) -> DataFrame:
    """Kaplan-Meier estimate of the share still working, per starting year and length of tenure.

    People who are still active count as staying at least until `as_of`.
    """
    today = F.lit(as_of)
    people = (worklogs.where("author IS NOT NULL AND startdate IS NOT NULL").groupBy("author")
              .agg(F.min(F.to_date("startdate")).alias("first"), F.max(F.to_date("startdate")).alias("last"))
              .withColumn("left", F.datediff(today, "last") > days)
              .where(F.col("left") | (F.col("first") <= today)))
    tenures = (people.groupBy(F.year("first").alias("start_year"), F.datediff(F.when(F.col("left"), F.col("last"))
                              .otherwise(today), "first").alias("tenure_days"))
               .agg(F.count("*").alias("people"), F.count_if("left").alias("leavers")))
    year = Window.partitionBy("start_year")
    return (tenures.withColumn("at_risk", F.sum("people").over(year.orderBy(F.desc("tenure_days"))))
            .where("leavers > 0")
            .withColumn("survival", F.product(1 - F.col("leavers") / F.col("at_risk")).over(year.orderBy("tenure_days")))
            .select("start_year", "tenure_days", "at_risk", "leavers", "survival"))


def handover_plan(issues: DataFrame, worklogs: DataFrame, as_of: dt.date = dt.date(2015, 4, 25),
                  days: int = 25, places: int = 3) -> DataFrame:
    """Per open issue of an inactive assignee, the active people who know it and its project best.

    People are ordered by seconds on the issue, seconds on the project, then name.  An
    issue's best people are among those who worked on it and the first of its project, so
    issues are not paired with everyone in their project.  Entries of negative length can
    put someone behind those who never worked on the issue; as many more people of the
    project are then looked at.
    """
    labels = inactivity_label(worklogs.where("author IS NOT NULL"), as_of, days)
    open_issues = (issues.where("resolution IS NULL").select("id", "project", F.col("assignee").alias("staff"))
                   .join(labels.where("is_off = 1").select("staff"), "staff")
                   .select("id", "project", F.col("staff").alias("assignee")))
    seconds = (worklogs.select("id", "issueid", "author", "timeworked").distinct()
               .groupBy("issueid", F.col("author").alias("staff"))
               .agg(F.sum(F.coalesce("timeworked", F.lit(0))).alias("issue_seconds")))
    on_issue = (seconds.join(labels.where("is_off = 0").select("staff"), "staff")
                .join(issues.select(F.col("id").alias("issueid"), "project"), "issueid"))
    best = [F.desc("project_seconds"), F.col("staff")]
    on_project = on_issue.groupBy("project", "staff").agg(F.sum("issue_seconds").alias("project_seconds"))
    behind = (on_issue.where("issue_seconds < 0").groupBy("project", "issueid").agg(F.count("*").alias("n"))
              .groupBy("project").agg(F.max("n").alias("behind")))
    first = (on_project.withColumn("at", F.row_number().over(Window.partitionBy("project").orderBy(*best)))
             .join(behind, "project", "left").where(F.col("at") <= places + F.coalesce("behind", F.lit(0)))
             .select("project", "staff", "project_seconds"))
    known = (on_issue.join(open_issues.select(F.col("id").alias("issueid")), "issueid", "left_semi")
             .join(on_project, ["project", "staff"])
             .select(F.col("issueid").alias("id"), "staff", "issue_seconds", "project_seconds"))
    others = open_issues.join(first, "project").select("id", "staff", F.lit(0).cast("long").alias("issue_seconds"), "project_seconds")
    ranked = (known.unionByName(others).groupBy("id", "staff")
              .agg(F.sum("issue_seconds").alias("issue_seconds"), F.max("project_seconds").alias("project_seconds"))
              .withColumn("place", F.row_number().over(Window.partitionBy("id").orderBy(F.desc("issue_seconds"), *best)))
              .where(F.col("place") <= places))
    return open_issues.join(ranked, "id", "left").select(
        "id", "assignee", F.coalesce("place", F.lit(1)).alias("place"), F.col("staff").alias("candidate"),
        "issue_seconds", "project_seconds")


def departure_contagion(worklogs: DataFrame, as_of: dt.date = dt.date(2015, 4, 25), days: int = 25,
                        months: int = 3) -> DataFrame:
    """Per month, how many people had lost how many colleagues shortly before, and how many then left.

    Colleagues have both logged work on one same issue before the month.  Someone leaves on
    their last day, if that is more than `days` before `as_of`; months after the last full one
    before `as_of` are left out, as nobody can be said to have left in them yet.  Only people
    who left are paired with colleagues, and each pair is reduced to the first day that links it.
    """
    def month_after(date, n=1):
        return F.add_months(F.trunc(date, "month"), n)

    def each_month(first, last):
        return F.explode(F.when(first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))).alias("month")

    end = F.add_months(F.trunc(F.lit(as_of), "month"), -1)
    on_issue = (worklogs.where("author IS NOT NULL AND startdate IS NOT NULL")
                .groupBy("issueid", F.col("author").alias("staff"))
                .agg(F.min(F.to_date("startdate")).alias("since"), F.max(F.to_date("startdate")).alias("until")))
    people = (on_issue.groupBy("staff").agg(F.min("since").alias("first"), F.max("until").alias("last"))
              .withColumn("left", F.datediff(F.lit(as_of), "last") > days))
    left = (on_issue.join(people.where("left"), "staff")
            .select("issueid", F.col("staff").alias("leaver"), F.col("last").alias("left_on")))
    pairs = (on_issue.join(people, "staff").join(left, "issueid")
             .where((F.col("last") >= month_after("left_on")) & (F.col("since") < month_after("left_on", months)))
             .groupBy("staff", "last", "leaver", "left_on").agg(F.min("since").alias("since")))
    lost = (pairs.select("staff", each_month(F.greatest(month_after("left_on"), month_after("since")),
                                             F.least(month_after("left_on", months), F.trunc("last", "month"))))
            .groupBy("staff", "month").agg(F.count("*").alias("lost_colleagues")))
    present = people.select("staff", "left", "last", each_month(month_after("first"), F.least(F.trunc("last", "month"), end)))
    return (present.join(lost, ["staff", "month"], "left")
            .groupBy("month", F.coalesce("lost_colleagues", F.lit(0).cast("long")).alias("lost_colleagues"))
            .agg(F.count("*").alias("people"),
                 F.count_if(F.col("left") & (F.trunc("last", "month") == F.col("month"))).alias("leavers")))


# Expected-result SQL (DuckDB), comparing all people of a project.
_LABELS = """
l AS (SELECT author AS staff,
             coalesce(DATE '2015-04-25' - max(CAST(startdate AS DATE)) > 25, false) AS is_off
      FROM worklogs WHERE author IS NOT NULL GROUP BY author)
"""

TENURE_SURVIVAL_SQL = """
WITH p AS (SELECT min(CAST(startdate AS DATE)) AS f, max(CAST(startdate AS DATE)) AS l
           FROM worklogs WHERE author IS NOT NULL AND startdate IS NOT NULL GROUP BY author),
t AS (SELECT year(f) AS y, DATE '2015-04-25' - l > 25 AS gone,
             CASE WHEN DATE '2015-04-25' - l > 25 THEN l - f ELSE DATE '2015-04-25' - f END AS days
      FROM p WHERE DATE '2015-04-25' - l > 25 OR f <= DATE '2015-04-25'),
r AS (SELECT a.y, a.days, (SELECT count(*) FROM t b WHERE b.y = a.y AND b.days >= a.days) AS at_risk,
             count(*) AS leavers
      FROM t a WHERE a.gone GROUP BY a.y, a.days)
SELECT CAST(y AS INTEGER) AS start_year, CAST(days AS INTEGER) AS tenure_days, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (PARTITION BY y ORDER BY days) AS survival
FROM r
"""

HANDOVER_PLAN_SQL = f"""
WITH {_LABELS},
w AS (SELECT DISTINCT id, issueid, author, timeworked FROM worklogs),
s AS (SELECT i.project, w.issueid, w.author AS staff, sum(coalesce(w.timeworked, 0)) AS seconds
      FROM w JOIN issues i ON i.id = w.issueid JOIN l ON l.staff = w.author AND NOT l.is_off
      GROUP BY ALL),
p AS (SELECT project, staff, sum(seconds) AS project_seconds FROM s GROUP BY ALL),
o AS (SELECT i.id, i.project, i.assignee FROM issues i JOIN l ON l.staff = i.assignee AND l.is_off
      WHERE i.resolution IS NULL),
c AS (SELECT o.id, o.assignee, p.staff, CASE WHEN p.staff IS NOT NULL THEN coalesce(s.seconds, 0) END AS issue_seconds,
             p.project_seconds
      FROM o LEFT JOIN p ON p.project = o.project LEFT JOIN s ON s.issueid = o.id AND s.staff = p.staff)
SELECT id, assignee, CAST(row_number() OVER (PARTITION BY id ORDER BY issue_seconds DESC, project_seconds DESC, staff)
                          AS INTEGER) AS place,
       staff AS candidate, CAST(issue_seconds AS BIGINT) AS issue_seconds, CAST(project_seconds AS BIGINT) AS project_seconds
FROM c QUALIFY place <= 3
"""

DEPARTURE_CONTAGION_SQL = """
WITH w AS (SELECT issueid, author AS staff, CAST(startdate AS DATE) AS d FROM worklogs
           WHERE author IS NOT NULL AND startdate IS NOT NULL),
p AS (SELECT staff, min(d) AS f, max(d) AS l, DATE '2015-04-25' - max(d) > 25 AS gone FROM w GROUP BY staff),
m AS (SELECT CAST(unnest(generate_series(DATE '1990-01-01', DATE '2015-03-01', INTERVAL 1 MONTH)) AS DATE) AS month),
pm AS (SELECT month, staff, l, gone FROM m JOIN p ON f < month AND l >= month),
c AS (SELECT pm.month, pm.staff, count(DISTINCT q.staff) AS lost
      FROM pm JOIN w a ON a.staff = pm.staff AND a.d < pm.month
      JOIN w b ON b.issueid = a.issueid AND b.d < pm.month
      JOIN p q ON q.staff = b.staff AND q.gone AND q.staff <> pm.staff
           AND q.l < pm.month AND q.l >= pm.month - INTERVAL 3 MONTH
      GROUP BY ALL)
SELECT month, coalesce(lost, 0) AS lost_colleagues, count(*) AS people,
       count(*) FILTER (gone AND date_trunc('month', l) = month) AS leavers
FROM pm LEFT JOIN c USING (month, staff) GROUP BY ALL
"""
