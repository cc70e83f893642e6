"""Small invented tracker rows for hand-worked cases (names and values are made up)."""

import datetime as dt

from tenurelens.schemas import ISSUES, PRIORITIES, WORKLOGS

PRIORITY_ROWS = [
    (1, 1, "Urgent", "d", "i", "c"), (2, 2, "High", "d", "i", "c"), (3, 3, "Normal", "d", "i", "c"),
    (4, 4, "Low", "d", "i", "c"), (5, 5, "Very low", "d", "i", "c"), (6, 6, "On hold", "d", "i", "c"),
]

# (author, stored date, seconds); each entry is one row at 09:30.
LOGS = [
    ("u1", "2015-03-01", 28800), ("u1", "2015-03-08", 20000), ("u1", "2015-03-08", 16001),
    ("u1", "2015-03-09", 36000), ("u1", "2015-03-13", 40000), ("u1", "2015-03-13", 40000),
    ("u1", "2015-03-23", 3600), ("u1", "2015-03-31", 3600),
    ("u2", "2015-03-02", 3600), ("u2", "2015-03-09", 3600), ("u2", "2015-03-30", 3600),
    ("u3", "2015-04-13", 3600), ("u3", "2015-04-20", 3600),
    ("u4", "2013-12-15", 3600), ("u4", "2015-01-11", 3600),
    ("u4", "2013-12-31", 3600), ("u4", "2014-01-01", 3600), ("u4", "2014-01-02", 3600),
    ("u4", "2014-12-28", 3600), ("u4", "2014-12-29", 3600), ("u4", "2014-12-30", 3600),
]

# (assignee, issuetype, priority, timespent, timeoriginalestimate)
ISSUE_ROWS = [
    ("u1", 1, 3, 1000, 6000), ("u1", 1, 3, 1000, 6001), ("u1", 3, 2, 9003, 1000),
    ("u1", 2, 9, None, 500), ("u2", 16, 3, 7200, None), ("u3", 1, 1, 100, 100),
    ("u4", 39, 6, 100, 100), (None, 1, 3, 100, 100),
]


def _ts(day: str, hour: int = 9, minute: int = 30) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, minute=minute)


def worklog_rows(logs=LOGS):
    rows = []
    for i, (author, day, secs) in enumerate(logs, start=1):
        start = _ts(day)
        rows.append((i, 100 + i, author, None, None, "", start + dt.timedelta(hours=8), author,
                     start + dt.timedelta(hours=8), start, secs))
    return rows


def issue_rows(rows=ISSUE_ROWS):
    out = []
    for i, (who, itype, prio, spent, est) in enumerate(rows, start=1):
        created = _ts("2014-06-01")
        out.append((i, f"P-{i}", 1, "rep", who, itype, "s", None, None, prio, None, 1,
                    created, created, None, None, 0, est, None, spent, 1, None, None, None, None))
    return out


def frames(spark, logs=LOGS, issues=ISSUE_ROWS):
    return (spark.createDataFrame(issue_rows(issues), ISSUES),
            spark.createDataFrame(worklog_rows(logs), WORKLOGS),
            spark.createDataFrame(PRIORITY_ROWS, PRIORITIES))
