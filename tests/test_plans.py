"""Physical-plan checks: no Python in the hot path, no Cartesian products, pruned scans."""

from tenurelens.operators import cells as c
from tenurelens.plans.features import prepare_features
from tenurelens.sources.tables import TrackerTables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_shape(spark, sf):
    spark.catalog.clearCache()  # plan the scans, not a cached copy
    t = TrackerTables(spark, sf)
    plan = _plan(prepare_features(t.issues, t.worklogs, t.priorities))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    # each fact table is scanned once, reading only the columns it needs
    assert plan.count("worklogs.parquet") == 1
    assert plan.count("issues.parquet") == 1
    assert "worklogbody" not in plan and "description" not in plan
    assert "isnotnull(author" in plan.lower()


def test_cell_merge_shuffles_once(spark, sf):
    t = TrackerTables(spark, sf)
    plan = _plan(c.upsert_cells(t.served_cells, t.cell_puts))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_lookups_prune_before_ranking(spark, sf):
    t = TrackerTables(spark, sf)
    plan = _plan(c.lookup_rows(t.served_cells, t.cell_gets))
    assert "LeftSemi" in plan


def _windows_on_one_partition(plan: str) -> bool:
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if "Window [" in line:
            for nxt in lines[i + 1:]:
                if "Exchange" in nxt:
                    if "SinglePartition" in nxt:
                        return True
                    break
    return False


def test_no_python_no_cartesian_no_global_window_in_any_job(spark, data_root):
    import inspect

    from tenurelens import entrypoints as ep
    small = f"{data_root}/sf0.001"
    # model fits are Spark ML jobs with their own plans; the rest are checked here
    fitted = {"train_classifier", "persist_model", "score_staff", "holdout_evaluation",
              "score_with_saved_model", "analyze_features", "analyze_with_estimator",
              "publish_predictions", "run_attrition_job"}
    jobs = [f for n, f in inspect.getmembers(ep, inspect.isfunction)
            if f.__module__ == ep.__name__ and not n.startswith("_") and n not in fitted
            and list(inspect.signature(f).parameters) == ["spark", "root"]]
    assert len(jobs) > 45
    for job in jobs:
        df = job(spark, small)
        df.write.format("noop").mode("overwrite").save()
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, (job.__name__, bad)
        assert not _windows_on_one_partition(plan), job.__name__
