"""Each operator against expected-result SQL run by DuckDB over the same tables."""

import pytest

from conftest import assert_same_rows, duck_for
from tenurelens import entrypoints as ep
from tenurelens.operators import cells, issues, leaving, model, profiles, reviews, shares, worklogs
from tenurelens.plans import attrition_job, features, history

CASES = [
    ("work_calendar", worklogs.WORK_CALENDAR_SQL),
    ("long_days", worklogs.LONG_DAYS_SQL),
    ("long_day_count", worklogs.LONG_DAY_COUNT_SQL),
    ("weekend_day_count", worklogs.WEEKEND_DAY_COUNT_SQL),
    ("weekly_days_worked", worklogs.WEEKLY_DAYS_WORKED_SQL),
    ("activity_span", worklogs.ACTIVITY_SPAN_SQL),
    ("interior_weeks", worklogs.INTERIOR_WEEKS_SQL),
    ("days_off", worklogs.DAYS_OFF_SQL),
    ("inactivity_label", worklogs.INACTIVITY_LABEL_SQL),
    ("attendance_profile", worklogs.ATTENDANCE_PROFILE_SQL),
    ("dedupe_worklogs", worklogs.DEDUPE_WORKLOGS_SQL),
    ("orphan_worklogs", worklogs.ORPHAN_WORKLOGS_SQL),
    ("before_year", issues.BEFORE_YEAR_SQL),
    ("clean_effort", issues.CLEAN_EFFORT_SQL),
    ("with_priority_name", issues.WITH_PRIORITY_NAME_SQL),
    ("issuetype_counts", issues.ISSUETYPE_COUNTS_SQL),
    ("priority_counts", issues.PRIORITY_COUNTS_SQL),
    ("effort_stats", issues.EFFORT_STATS_SQL),
    ("issuetype_share", issues.ISSUETYPE_SHARE_SQL),
    ("priority_share", issues.PRIORITY_SHARE_SQL),
    ("share_pairs", shares.SHARE_PAIRS_SQL),
    ("melt_share_pairs", shares.MELT_SHARE_PAIRS_SQL),
    ("distinct_shares", shares.DISTINCT_SHARES_SQL),
    ("pivot_shares", shares.PIVOT_SHARES_SQL),
    ("workload_profile", profiles.WORKLOAD_PROFILE_SQL),
    ("staff_profile", profiles.STAFF_PROFILE_SQL),
    ("prepare_features_plan", profiles.FEATURE_TABLE_SQL),
    ("features_before_year", features.FEATURES_BEFORE_YEAR_SQL),
    ("assemble_features", model.ASSEMBLE_FEATURES_SQL),
    ("training_sample", model.TRAINING_SAMPLE_SQL),
    ("holdout_rest", model.HOLDOUT_REST_SQL),
    ("upsert_cells", cells.UPSERT_CELLS_SQL),
    ("relation_cells", cells.RELATION_CELLS_SQL),
    ("link_assigned_issues", cells.LINK_ASSIGNED_ISSUES_SQL),
    ("lookup_rows", cells.LOOKUP_ROWS_SQL),
    ("lookup_family", cells.LOOKUP_FAMILY_SQL),
    ("lookup_versions", cells.LOOKUP_VERSIONS_SQL),
    ("lookup_family_versions", cells.LOOKUP_FAMILY_VERSIONS_SQL),
    ("serve_cell_gets", cells.SERVE_CELL_GETS_SQL),
    ("cells_to_profile", cells.CELLS_TO_PROFILE_SQL),
    ("serving_staleness", cells.SERVING_STALENESS_SQL),
    ("snapshot_source_tables", attrition_job.SNAPSHOT_COUNTS_SQL),
    ("person_week_activity", reviews.PERSON_WEEK_ACTIVITY_SQL),
    ("name_variants", reviews.NAME_VARIANTS_SQL),
    ("monthly_inactivity", reviews.MONTHLY_INACTIVITY_SQL),
    ("label_backtest", reviews.LABEL_BACKTEST_SQL),
    ("project_inactivity", reviews.PROJECT_INACTIVITY_SQL),
    ("effort_trend", reviews.EFFORT_TREND_SQL),
    ("handover_plan", leaving.HANDOVER_PLAN_SQL),
    ("tenure_survival", leaving.TENURE_SURVIVAL_SQL),
    ("published_accuracy", reviews.PUBLISHED_ACCURACY_SQL),
    ("departure_contagion", leaving.DEPARTURE_CONTAGION_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf, name, sql):
    assert_same_rows(getattr(ep, name)(spark, sf), duck_for(sf), sql)


ODD_CASES = ["long_days", "days_off", "inactivity_label", "effort_stats", "pivot_shares",
             "workload_profile", "prepare_features_plan", "upsert_cells", "serve_cell_gets",
             "cells_to_profile", "serving_staleness", "lookup_family_versions",
             "person_week_activity", "name_variants", "monthly_inactivity", "label_backtest",
             "project_inactivity", "effort_trend", "published_accuracy",
             "departure_contagion"]


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_expected_sql_on_odd_rows(spark, odd, name):
    sql = dict(CASES)[name]
    assert_same_rows(getattr(ep, name)(spark, odd), duck_for(odd), sql)


def test_month_ends(spark):
    import datetime as dt
    created = [spark.sql(f"SELECT TIMESTAMP_NTZ '{t}' AS created") for t in ("2011-12-05 23:00:00", "2012-02-29 00:00:00")]
    assert history.month_ends(*created) == [dt.date(2011, 12, 31), dt.date(2012, 2, 29)]
