"""Review tables on invented rows with hand-worked answers."""

import datetime as dt

from handmade import frames

from tenurelens.operators import reviews

LOGS = [("a", "2015-01-06", 3600), ("a", "2015-02-03", 3600),   # a: 25 days silent at each month end
        ("b", "2015-01-05", 3600),                                # b: silent 26 days at Jan 31
        ("c", "2015-02-20", 3600)]                                # c: starts in February


def test_monthly_inactivity_boundaries(spark):
    _, w, _ = frames(spark, LOGS)
    rows = {str(r.month_end): (r.people_seen, r.people_off)
            for r in reviews.monthly_inactivity(w).collect()}
    # Jan 31: a last logged Jan 6 (25 days, still active), b Jan 5 (26 days, off)
    assert rows["2015-01-31"] == (2, 1)
    # Feb 28: a Feb 3 (25 days, active), b off, c active
    assert rows["2015-02-28"] == (3, 1)


def test_label_backtest(spark):
    _, w, _ = frames(spark, LOGS)
    got = {r.staff: (r.is_off, r.returned) for r in
           reviews.label_backtest(w, dt.date(2015, 1, 31)).collect()}
    assert got == {"a": (0, True), "b": (1, False)}
