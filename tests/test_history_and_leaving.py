"""Features as of past dates, forecasts, score reasons and merged exports."""

import datetime as dt
import math
import random
from dataclasses import replace

import pytest
from pyspark.ml.classification import LinearSVC
from pyspark.sql import functions as F

from conftest import normalise
from tenurelens import entrypoints as ep
from tenurelens.config import DEFAULT_CONFIG, FEATURE_COLUMNS
from tenurelens.operators import model as m
from tenurelens.plans import analysis, attrition_job, history
from tenurelens.plans.features import features_before_year, prepare_features
from tenurelens.schemas import WORKLOGS
from tenurelens.sources.dumps import merge_worklog_exports
from tenurelens.sources.tables import TrackerTables
from tenurelens.streaming.cell_streams import PUT_DDL, PutLog


def test_features_over_time_equal_single_tables(spark, odd):
    t = TrackerTables(spark, odd)
    tables = (t.issues, t.worklogs, t.priorities)
    both = history.features_over_time(*tables, [dt.date(2014, 1, 1), dt.date(2015, 1, 1)], 1).collect()
    for year in (2014, 2015):
        want = features_before_year(*tables, year).collect()
        assert normalise([r[1:] for r in both if r.as_of.year == year]) == normalise(want)


def test_drift_of_one_month(spark, odd):
    t, end = TrackerTables(spark, odd), dt.date(2014, 6, 30)
    rows = ep.feature_drift(spark, odd).where(F.col("as_of") == F.lit(end)).collect()
    until = F.to_date("created") <= F.lit(end)
    people = prepare_features(t.issues.where(until), t.worklogs.where(until), t.priorities).collect()
    assert len(rows) == len(FEATURE_COLUMNS)
    for r in rows:
        values = sorted(float(p[r.feature] or 0) for p in people)
        assert r.people == len(values) and math.isclose(r["mean"], sum(values) / len(values), abs_tol=1e-9)
        assert [r.q1, r.q2, r.q3] == [values[math.ceil(len(values) * k / 4) - 1] for k in (1, 2, 3)]


def test_forecast_rows_are_active_people_with_a_later_outcome(spark, odd):
    t = TrackerTables(spark, odd)
    got = {(r.year, r.staff): r.went_quiet for r in history.forecast_table(t.issues, t.worklogs, t.priorities).collect()}
    last = {r.author: r.last for r in t.worklogs.where("created < '2015-04-25' AND author IS NOT NULL")
            .groupBy("author").agg(F.max(F.to_date("startdate")).alias("last")).collect()}
    active = features_before_year(t.issues, t.worklogs, t.priorities, 2015).where("is_off = 0").collect()
    want = {(2015, r.staff): int((dt.date(2015, 4, 25) - last[r.staff]).days > 25) for r in active}
    assert {k: v for k, v in got.items() if k[0] == 2015} == want


def test_score_reasons_add_up_to_the_score(spark):
    # Made-up people; the model is fitted on these rows.
    rows = [(f"p{i}", float(i % 5), float(i % 3), int(i % 4 == 0)) for i in range(40)]
    table = spark.createDataFrame(rows, "staff string, a double, b double, is_off int")
    model = m.train_classifier(table, None, ("a", "b"))
    by_person = {}
    for r in m.score_reasons(table, model, ("a", "b")).collect():
        by_person.setdefault(r.staff, []).append(r)
    gaps = []
    for reasons in by_person.values():
        reasons.sort(key=lambda r: r.place)
        assert [r.place for r in reasons] == [1, 2] and reasons[0].contribution >= reasons[1].contribution
        p = reasons[0].probability
        gaps.append(sum(r.contribution for r in reasons) - math.log(p / (1 - p)))
    assert max(gaps) - min(gaps) < 1e-9


def test_constant_column_gets_its_weight(spark):
    # With x always 0.5 or -0.5 and balanced, the best weight of the constant is the log odds of 4 to 1.
    rows = [(1.0, x, y) for x in (0.5, -0.5) for y in (1, 1, 1, 1, 0)]
    model = m.train_classifier(spark.createDataFrame(rows, "one double, x double, is_off int"), None, ("one", "x"))
    weights = dict(m.coefficients(spark, model, ("one", "x")).collect())
    assert weights["one"] == pytest.approx(math.log(4), rel=1e-3) and weights["x"] == pytest.approx(0, abs=1e-3)


def test_any_classifier_and_key(spark, tmp_path):
    rows = [(i, float(i % 10), int(i % 10 > 4) if i % 7 else None) for i in range(100)]
    table = spark.createDataFrame(rows, "id long, x double, late int")
    svc = LinearSVC(featuresCol=m.VECTOR_COLUMN, labelCol="label", maxIter=20)
    result = analysis.analyze_features(table, str(tmp_path / "m"), str(tmp_path / "o"), svc, feature_columns=("x",),
                                       label_column="late", key="id")
    got = result.scores.collect()
    assert len(got) == 100 and all(r.probability is None and r.prediction in (0.0, 1.0) for r in got)
    assert not any(r.in_training for r in got if r.label is None)
    none = analysis.analyze_features(table.where("late IS NULL"), str(tmp_path / "n"), feature_columns=("x",),
                                     label_column="late", key="id")
    assert none.model is None and {(r.probability, r.prediction) for r in none.scores.collect()} == {(None, None)}


def test_merged_exports_keep_the_latest_whole_row(spark):
    def row(i, body, day):
        at = dt.datetime(2015, 1, day) if day else None
        return (i, 1, body, None, None, body, dt.datetime(2015, 1, 1), None, at, at, 60)

    stored = spark.createDataFrame([row(1, "old", 1), row(2, "same", 2), row(2, "same", 2), row(3, "only", None)], WORKLOGS)
    exported = [(7, *row(1, "edited", 3)), (8, *row(1, "edited again", 3)), (9, *row(2, "loses", 2)), (10, *row(4, "new", None))]
    lines = spark.createDataFrame(exported, "line_id long, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in WORKLOGS))
    once = merge_worklog_exports(stored, lines)
    assert {r.id: (r.author, r.worklogbody) for r in once.collect()} == {
        i: (b, b) for i, b in ((1, "edited again"), (2, "same"), (3, "only"), (4, "new"))}
    assert normalise(merge_worklog_exports(once, lines).collect()) == normalise(once.collect())


def test_late_put_loses_with_and_without_a_snapshot(spark, tmp_path):
    def put(i, value, hour):
        return spark.createDataFrame([(i, "r", "f", "q", value, 5, dt.datetime(2015, 1, 1, hour))], PUT_DDL)

    base = spark.createDataFrame([("r", "f", "q", "stored", 5)], "row_key string, family string, qualifier string, value string, version long")
    log = PutLog(str(tmp_path / "puts"))
    log(put(2, "later", 9), 0)
    log.compact(base)
    log(put(1, "earlier", 8), 1)
    assert [r.value for r in log.view(base).collect()] == ["later"]
    log.compact(base)
    assert [r.value for r in log.view(base).collect()] == ["later"]


def test_resume_refuses_other_parameters(spark, data_root, tmp_path):
    t = TrackerTables(spark, f"{data_root}/sf0.001")
    attrition_job.run_attrition_job(spark, t, str(tmp_path / "run"), stop_after="snapshot")
    with pytest.raises(ValueError, match="other parameters"):
        attrition_job.run_attrition_job(spark, t, str(tmp_path / "run"), version=1, stop_after="snapshot")


def test_late_entries_change_only_later_dates(spark):
    # Made-up entries of three people, many of them written months late or corrected by negative seconds.
    rng, day = random.Random(5), dt.datetime(2014, 12, 1)
    logs = [(i, rng.choice("abc"), day + dt.timedelta(days=rng.randrange(60)), rng.choice([9000, 30000, 40000, -20000]),
             day + dt.timedelta(days=rng.randrange(200))) for i in range(300)]
    work = [(i, rng.choice("abc"), rng.choice(["1", "3"]), rng.choice(["1", "2", None]), rng.choice([50, 900, None]), 100,
             day + dt.timedelta(days=rng.randrange(200))) for i in range(60)]
    worklogs = spark.createDataFrame(logs, "id long, author string, startdate timestamp_ntz, timeworked long, created timestamp_ntz")
    issues = spark.createDataFrame(work, "id long, assignee string, issuetype string, priority string, timespent long, "
                                         "timeoriginalestimate long, created timestamp_ntz")
    priorities = spark.createDataFrame([("1", "Blocker"), ("2", "Major")], "id string, pname string")
    dates = [dt.date(2014, 12, 20), dt.date(2015, 1, 10), dt.date(2015, 2, 1), dt.date(2015, 4, 1), dt.date(2015, 7, 1)]
    table = history.features_over_time(issues, worklogs, priorities, dates)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[:plan.index("Generate explode")], "rows are repeated for each date before a shuffle"
    got = table.collect()
    for date in dates:
        known = F.to_date("created") <= F.lit(date)
        want = prepare_features(issues.where(known), worklogs.where(known), priorities, replace(DEFAULT_CONFIG, as_of=date)).collect()
        assert normalise([r[1:] for r in got if r.as_of == date]) == normalise(want)
    assert len(got) > 9
