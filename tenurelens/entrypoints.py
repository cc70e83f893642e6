"""Ready-to-run jobs over a data folder.

Each function takes a session and the folder that holds the tracker tables
(`issues.parquet`, `worklogs.parquet`, ...) and returns the job's result as a
lazy DataFrame.  Jobs that store tables, models or stream progress write them
under the session's shared folder (see `tenurelens.session.shared_dir`).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenurelens.config import DEFAULT_CELL_VERSION
from tenurelens.config import DEFAULT_CONFIG as CFG
from tenurelens.operators import approx
from tenurelens.operators import cells as c
from tenurelens.operators import issues as iss
from tenurelens.operators import leaving
from tenurelens.operators import model as m
from tenurelens.operators import profiles as prof
from tenurelens.operators import reviews
from tenurelens.operators import shares as sh
from tenurelens.operators import worklogs as wl
from tenurelens.plans import analysis as an
from tenurelens.plans import attrition_job as job
from tenurelens.plans import features as feat
from tenurelens.plans import history, overruns, tuning
from tenurelens.plans import publishing as pub
from tenurelens.schemas import DAILY_SECONDS, ISSUE_TEXT
from tenurelens.session import work_path
from tenurelens.sources import delimited as text
from tenurelens.sources import dumps
from tenurelens.sources import tables as tbl
from tenurelens.sources.cell_store import CellStore
from tenurelens.sources.storage import write_parquet
from tenurelens.sources.tables import TrackerTables


def _t(spark: SparkSession, root: str) -> TrackerTables:
    return TrackerTables(spark, root)


def _slug(root: str) -> str:
    """A name for outputs derived from one data folder; different paths have different names."""
    return hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:32]


def _out(spark: SparkSession, root: str, *parts: str) -> str:
    return work_path(spark, "jobs", _slug(root), *parts)


def _fresh(spark: SparkSession, root: str, *parts: str) -> str:
    """A new folder for one run's result, so later runs leave earlier results readable."""
    return _out(spark, root, *parts, uuid.uuid4().hex)


# Work-log measures

def work_calendar(spark: SparkSession, root: str) -> DataFrame:
    return wl.work_calendar(_t(spark, root).worklogs, CFG.day_shift)


def long_days(spark: SparkSession, root: str) -> DataFrame:
    return wl.long_days(_t(spark, root).worklogs, CFG.long_day_seconds, CFG.day_shift)


def long_day_count(spark: SparkSession, root: str) -> DataFrame:
    return wl.long_day_count(_t(spark, root).worklogs, CFG.long_day_seconds, CFG.day_shift)


def weekend_day_count(spark: SparkSession, root: str) -> DataFrame:
    return wl.weekend_day_count(_t(spark, root).worklogs, CFG.day_shift)


def weekly_days_worked(spark: SparkSession, root: str) -> DataFrame:
    return wl.weekly_days_worked(_t(spark, root).worklogs, CFG.day_shift)


def activity_span(spark: SparkSession, root: str) -> DataFrame:
    return wl.activity_span(_t(spark, root).worklogs, CFG.day_shift)


def interior_weeks(spark: SparkSession, root: str) -> DataFrame:
    return wl.interior_weeks(_t(spark, root).worklogs, CFG.day_shift)


def days_off(spark: SparkSession, root: str) -> DataFrame:
    """Days off per person, from the one-scan attendance plan."""
    return wl.attendance_measures(_t(spark, root).worklogs, CFG).select("staff", "num_daysoff")


def inactivity_label(spark: SparkSession, root: str) -> DataFrame:
    return wl.inactivity_label(_t(spark, root).worklogs, CFG.as_of, CFG.inactive_days)


def attendance_profile(spark: SparkSession, root: str) -> DataFrame:
    """Days off and the inactivity label per person, from the one-scan attendance plan."""
    return wl.attendance_measures(_t(spark, root).worklogs, CFG).select(
        "staff", "num_daysoff", "is_off")


def dedupe_worklogs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct work-log rows, reported by five columns.

    Rows with equal ids are copies of each other, so the distinct rows of the
    projection (which keeps the id) are the distinct rows of the table; the
    projection keeps long text columns out of the shuffle.
    """
    return wl.dedupe_worklogs(_t(spark, root).worklogs.select(
        "id", "issueid", "author", "startdate", "timeworked"))


def orphan_worklogs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return wl.orphan_worklogs(t.worklogs, t.issues).select("id", "issueid", "author", "created")


# Issue measures

def before_year(spark: SparkSession, root: str) -> DataFrame:
    return iss.before_year(_t(spark, root).issues, 2015).select("id", "assignee", "created")


def clean_effort(spark: SparkSession, root: str) -> DataFrame:
    return iss.clean_effort(_t(spark, root).issues, CFG.outlier_factor)


def with_priority_name(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return iss.with_priority_name(t.issues, t.priorities)


def issuetype_counts(spark: SparkSession, root: str) -> DataFrame:
    return iss.issuetype_counts(_t(spark, root).issues)


def priority_counts(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return iss.priority_counts(t.issues, t.priorities)


def effort_stats(spark: SparkSession, root: str) -> DataFrame:
    return iss.effort_stats(_t(spark, root).issues, CFG.outlier_factor)


def issuetype_share(spark: SparkSession, root: str) -> DataFrame:
    return iss.issuetype_share(_t(spark, root).issues)


def priority_share(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return iss.priority_share(t.issues, t.priorities)


# Shares and profiles

def share_pairs(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.share_pairs_of(t.issues, t.priorities)


def melt_share_pairs(spark: SparkSession, root: str) -> DataFrame:
    return sh.melt_share_pairs(share_pairs(spark, root))


def distinct_shares(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return sh.distinct_shares_of(t.issues, t.priorities)


def pivot_shares(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return prof.pivot_shares_of(t.issues, t.priorities, CFG)


def workload_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return prof.workload_profile_of(t.issues, t.worklogs, CFG)


def staff_profile(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return prof.staff_profile_of(t.issues, t.worklogs, CFG)


def prepare_features_plan(spark: SparkSession, root: str) -> DataFrame:
    """The feature table as a lazy plan (not stored)."""
    t = _t(spark, root)
    return feat.prepare_features(t.issues, t.worklogs, t.priorities, CFG)


def prepare_features(spark: SparkSession, root: str) -> DataFrame:
    """Build the feature table, store it in a folder of its own and read it back."""
    return write_parquet(prepare_features_plan(spark, root), _fresh(spark, root, "features"))


def features_before_year(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return feat.features_before_year(t.issues, t.worklogs, t.priorities, 2015, CFG).select(
        "staff", "avg_timespent", "diff_time", "times_sat_sun", "times_ten", "num_daysoff",
        "normal", "high", "issuetype1", "is_off")


# Classifier

def _stored_features(spark: SparkSession, root: str) -> DataFrame:
    return prepare_features(spark, root)


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    return m.assemble_features(_stored_features(spark, root))


def training_sample(spark: SparkSession, root: str) -> DataFrame:
    return m.training_sample(assemble_features(spark, root))


def holdout_rest(spark: SparkSession, root: str) -> DataFrame:
    rows = assemble_features(spark, root)
    return m.holdout_rest(rows, m.training_sample(rows))


def _fit(spark: SparkSession, root: str):
    table = _stored_features(spark, root)
    return table, m.train_classifier(m.training_sample(table))


def train_classifier(spark: SparkSession, root: str) -> DataFrame:
    _, model = _fit(spark, root)
    return m.coefficients(spark, model)


def _model_path(spark: SparkSession, root: str) -> str:
    return _out(spark, root, "model")


def persist_model(spark: SparkSession, root: str) -> DataFrame:
    table, model = _fit(spark, root)
    reloaded = m.persist_model(model, _model_path(spark, root))
    return m.score(reloaded, table)


def score_staff(spark: SparkSession, root: str) -> DataFrame:
    table, model = _fit(spark, root)
    return m.score(model, m.with_label(table), keep=("staff", "label")).select(
        "staff", "label", "probability", "prediction")


def holdout_evaluation(spark: SparkSession, root: str) -> DataFrame:
    table, model = _fit(spark, root)
    return write_parquet(an.holdout_evaluation(table, model), _fresh(spark, root, "holdout_metrics"))


def score_with_saved_model(spark: SparkSession, root: str) -> DataFrame:
    """Save a fitted model, then load it and score features prepared as of 2015-05-31."""
    import datetime as dt
    from dataclasses import replace
    path = _model_path(spark, root)
    _, model = _fit(spark, root)
    m.save_model(model, path)
    t = _t(spark, root)
    later = feat.prepare_features(t.issues, t.worklogs, t.priorities,
                                  replace(CFG, as_of=dt.date(2015, 5, 31)))
    return m.score(m.load_model(path), later)


def analyze_features(spark: SparkSession, root: str) -> DataFrame:
    result = an.analyze_features(_stored_features(spark, root), _model_path(spark, root),
                                 _fresh(spark, root, "analysis"))
    return result.scores


def analyze_with_estimator(spark: SparkSession, root: str) -> DataFrame:
    """The analysis job with a random forest in place of logistic regression."""
    from pyspark.ml.classification import RandomForestClassifier
    forest = RandomForestClassifier(featuresCol=m.VECTOR_COLUMN, labelCol="label",
                                    numTrees=50, maxDepth=5, seed=11)
    result = an.analyze_features(_stored_features(spark, root), _out(spark, root, "forest_model"),
                                 _fresh(spark, root, "forest_analysis"), estimator=forest)
    return result.scores


def score_reasons(spark: SparkSession, root: str) -> DataFrame:
    """What raises and lowers each person's score, compared with the average person."""
    table, model = _fit(spark, root)
    return m.score_reasons(table, model)


def forecast_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """Learn from earlier years who goes quiet by late April, and test it on 2015."""
    t = _t(spark, root)
    table = write_parquet(history.forecast_table(t.issues, t.worklogs, t.priorities, 2015),
                          _fresh(spark, root, "forecast_table"))
    result = an.fit_and_score(table, F.col("year") < 2015, _out(spark, root, "forecast_model"),
                              _fresh(spark, root, "forecast"), label_column="went_quiet", keys=("year", "staff"))
    return result.scores.select("year", "staff", F.col("label").cast("int").alias("went_quiet"), "in_training",
                                "probability", "prediction")


def early_warning(spark: SparkSession, root: str) -> DataFrame:
    """Learn from each quarter who goes quiet by the next; store today's people with their probability."""
    t = _t(spark, root)
    table = write_parquet(history.early_warning_table(t.issues, t.worklogs, t.priorities, CFG),
                          _fresh(spark, root, "early_warning_table"))
    scores = an.fit_and_score(
        table, F.lit(True), _out(spark, root, "early_warning_model"), _fresh(spark, root, "early_warning"),
        feature_columns=(*CFG.feature_columns, *history.WEEK_COLUMNS), label_column="went_quiet",
        keys=("as_of", "staff", "weeks")).scores
    scored = scores.select("as_of", "staff", "weeks", F.col("label").cast("int").alias("went_quiet"), "probability")
    today = scored.where(F.col("as_of") == F.lit(CFG.as_of)).select("staff", "probability")
    tbl.snapshot_table(today, f"`{_namespace(spark, root)}`.early_warnings", "overwrite")
    return scored


def tune_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Compare penalties on people the models never saw; save the model with the best one."""
    return tuning.tune_classifier(_stored_features(spark, root), _out(spark, root, "tuned_model"))


def feature_drift(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return history.feature_drift(t.issues, t.worklogs, t.priorities, CFG)


def analyze_overruns(spark: SparkSession, root: str) -> DataFrame:
    """Learn from resolved issues which estimates are exceeded, and score every estimated issue."""
    t = _t(spark, root)
    table = write_parquet(overruns.overrun_table(t.issues, t.priorities, CFG), _fresh(spark, root, "overrun_table"))
    result = an.analyze_features(table, _out(spark, root, "overrun_model"), _fresh(spark, root, "overruns"),
                                 feature_columns=overruns.overrun_features(CFG), label_column="overrun", key="id")
    return result.scores.select("id", F.col("label").cast("int").alias("overrun"), "in_training", "probability",
                                "prediction")


# Serving store

def _served_store(spark: SparkSession, root: str) -> CellStore:
    """The cells of `served_cells` as a store, built once for each state of the table's files."""
    cells = _t(spark, root).served_cells
    files = cells.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    state = files.agg(F.bit_xor(F.xxhash64("*"))).first()[0] or 0
    store = CellStore(spark, _out(spark, root, "served_cells", f"{state % 2 ** 64:016x}"), max_versions=None)
    if store.version() is None:
        store.merge(cells.limit(0), seed=cells)
    return store


def upsert_cells(spark: SparkSession, root: str) -> DataFrame:
    """Merge all puts into the served cells and store the result."""
    t = _t(spark, root)
    return CellStore(spark, _fresh(spark, root, "cell_store")).merge(t.cell_puts, seed=t.served_cells)


def relation_cells(spark: SparkSession, root: str) -> DataFrame:
    wl_ = _t(spark, root).worklogs
    edges = wl_.select(F.col("author").alias("row_key"), F.col("issueid").alias("target"))
    return c.relation_cells(edges, "issues", DEFAULT_CELL_VERSION)


def link_assigned_issues(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return pub.link_assigned_issues(t.issues, CellStore(spark, _fresh(spark, root, "links_store")), t.served_cells)


def lookup_rows(spark: SparkSession, root: str) -> DataFrame:
    gets = _t(spark, root).cell_gets
    return c.lookup_rows(_served_store(spark, root).cells_of(gets), gets)


def lookup_family(spark: SparkSession, root: str) -> DataFrame:
    gets = _t(spark, root).cell_gets
    return c.lookup_family(_served_store(spark, root).cells_of(gets), gets)


def lookup_versions(spark: SparkSession, root: str) -> DataFrame:
    gets = _t(spark, root).cell_gets
    return c.lookup_versions(_served_store(spark, root).cells_of(gets), gets, 3)


def lookup_family_versions(spark: SparkSession, root: str) -> DataFrame:
    gets = _t(spark, root).cell_gets
    return c.lookup_family_versions(_served_store(spark, root).cells_of(gets), gets, 3)


def serve_cell_gets(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return c.serve_gets(_served_store(spark, root).cells_of(t.cell_gets), t.cell_puts, t.cell_gets)


def cells_to_profile(spark: SparkSession, root: str) -> DataFrame:
    return c.cells_to_profile(_t(spark, root).served_cells)


def serving_staleness(spark: SparkSession, root: str) -> DataFrame:
    return c.serving_staleness(_t(spark, root).served_cells)


def publish_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Score everyone and merge their cells into the given store at the default version."""
    features = _stored_features(spark, root)
    result = an.analyze_features(features, _model_path(spark, root), _fresh(spark, root, "analysis"))
    return pub.publish_predictions(features, result.scores, CellStore(spark, _fresh(spark, root, "prediction_store")),
                                   _t(spark, root).served_cells)


# Raw exports

def _import(spark: SparkSession, root: str, file_name: str, table: str,
            with_line_id: bool = True) -> DataFrame:
    result = dumps.import_dump_to(_t(spark, root).dump_lines, file_name,
                                  _fresh(spark, root, "imported", table),
                                  _fresh(spark, root, "quarantine", table), with_line_id)
    return result.records


def import_worklog_dump(spark: SparkSession, root: str) -> DataFrame:
    return _import(spark, root, "worklog.csv", "worklogs")


def import_issue_dump(spark: SparkSession, root: str) -> DataFrame:
    return _import(spark, root, "issue.csv", "issues")


def import_priority_dump(spark: SparkSession, root: str) -> DataFrame:
    return _import(spark, root, "priority.csv", "priorities", with_line_id=False)


def quarantine_dump_lines(spark: SparkSession, root: str) -> DataFrame:
    return dumps.quarantine_dump_lines(_t(spark, root).dump_lines)


def merge_worklog_exports(spark: SparkSession, stored: DataFrame, lines: DataFrame, root: str) -> DataFrame:
    """Merge export lines into a work-log table; unreadable lines go to a quarantine table."""
    found = dumps.import_dump_to(lines, "worklog.csv", _fresh(spark, root, "imported", "worklogs"),
                                 _fresh(spark, root, "quarantine", "worklogs"))
    return write_parquet(dumps.merge_worklog_exports(stored, found.records), _fresh(spark, root, "merged_worklogs"))


# Tables and text

def _namespace(spark: SparkSession, root: str) -> str:
    return tbl.ensure_namespace(spark, "work_" + _slug(root), _out(spark, root, "warehouse"))


def scan_table(spark: SparkSession, root: str) -> DataFrame:
    return tbl.scan_table(spark, "worklogs", root)


def snapshot_table(spark: SparkSession, root: str) -> DataFrame:
    ns = _namespace(spark, root)
    rows = _t(spark, root).issues.select("id", "assignee", "issuetype", "priority", "created",
                                         "timeoriginalestimate", "timespent")
    return tbl.snapshot_table(rows, f"`{ns}`.issues_snapshot", "overwrite")


def overwrite_table(spark: SparkSession, root: str) -> DataFrame:
    ns = _namespace(spark, root)
    rows = _t(spark, root).worklogs.select("author", "startdate", "timeworked")
    return tbl.overwrite_table(rows, f"`{ns}`.daily_seconds", DAILY_SECONDS)


def write_delimited_table(spark: SparkSession, root: str) -> DataFrame:
    ns = _namespace(spark, root)
    stored = text.write_delimited_table(_stored_features(spark, root), f"`{ns}`.features_text")
    return stored.select("staff", "avg_timespent", "diff_time", "times_sat_sun", "times_ten",
                         "num_daysoff", "normal", "issuetype1", "is_off")


def export_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Export issue text columns to a folder and read the folder back by position."""
    path = _out(spark, root, "exports", "issues")
    text.export_delimited(_t(spark, root).issues.select(*ISSUE_TEXT.names), path)
    return text.load_delimited(spark, path, ISSUE_TEXT)


def snapshot_source_tables(spark: SparkSession, root: str) -> DataFrame:
    return job.snapshot_source_tables(_t(spark, root), _namespace(spark, root), 2015)


def run_attrition_job(spark: SparkSession, root: str) -> DataFrame:
    """The whole job in a fresh run folder; returns the published store."""
    import uuid
    run_root = _out(spark, root, "runs", uuid.uuid4().hex)
    return job.run_attrition_job(spark, _t(spark, root), run_root)


# People who leave

def tenure_survival(spark: SparkSession, root: str) -> DataFrame:
    return leaving.tenure_survival(_t(spark, root).worklogs, CFG.as_of, CFG.inactive_days)


def handover_plan(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return leaving.handover_plan(t.issues, t.worklogs, CFG.as_of, CFG.inactive_days)


def departure_contagion(spark: SparkSession, root: str) -> DataFrame:
    return leaving.departure_contagion(_t(spark, root).worklogs, CFG.as_of, CFG.inactive_days)


# Approximate summaries

def approx_active_authors_per_week(spark: SparkSession, root: str) -> DataFrame:
    return approx.active_authors_per_week(_t(spark, root).worklogs, CFG.day_shift)


def approx_daily_seconds_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.daily_seconds_quantiles(_t(spark, root).worklogs)


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.feature_quantiles(prepare_features_plan(spark, root))


# Review tables

def person_week_activity(spark: SparkSession, root: str) -> DataFrame:
    return reviews.person_week_activity(_t(spark, root).worklogs, CFG.day_shift)


def name_variants(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reviews.name_variants(t.worklogs, t.issues)


def monthly_inactivity(spark: SparkSession, root: str) -> DataFrame:
    return reviews.monthly_inactivity(_t(spark, root).worklogs, CFG.inactive_days)


def label_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The label as of 2015-01-01 next to whether each person logged work again after it."""
    import datetime as dt
    return reviews.label_backtest(_t(spark, root).worklogs, dt.date(2015, 1, 1), CFG.inactive_days)


def project_inactivity(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reviews.project_inactivity(t.worklogs, t.issues, CFG.as_of, CFG.inactive_days)


def effort_trend(spark: SparkSession, root: str) -> DataFrame:
    return reviews.effort_trend(_t(spark, root).worklogs, CFG.long_day_seconds, CFG.day_shift)


def published_accuracy(spark: SparkSession, root: str) -> DataFrame:
    t = _t(spark, root)
    return reviews.published_accuracy(t.served_cells, t.worklogs, CFG.as_of, CFG.inactive_days)
