"""Command line: build the feature table or run the whole job, on a folder or on a database.

    python -m tenurelens features --data /data/tracker --out /shared/features
    python -m tenurelens run --data /data/tracker --run /shared/runs/2015-05-12 \\
        [--store /shared/cell-store] [--as-of 2015-04-25] [--version 1431424800000]
    python -m tenurelens run-database --source tracker --working attrition --output serving.attrition_scores

Use spark-submit with the same arguments to run on a cluster.  Databases are those of the
session's catalog, which must be one that outlives the session.
"""

from __future__ import annotations

import argparse
import datetime as dt
from dataclasses import replace

from tenurelens.config import DEFAULT_CELL_VERSION, DEFAULT_CONFIG
from tenurelens.plans.attrition_job import run_attrition_job, run_from_database
from tenurelens.plans.features import prepare_features
from tenurelens.session import build_session
from tenurelens.sources.storage import write_parquet
from tenurelens.sources.tables import TrackerTables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tenurelens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("features", "run"):
        p = sub.add_parser(name)
        p.add_argument("--data", required=True, help="folder with issues/worklogs/priorities parquet")
        p.add_argument("--as-of", type=dt.date.fromisoformat, default=DEFAULT_CONFIG.as_of)
    sub.choices["features"].add_argument("--out", required=True)
    run = sub.choices["run"]
    run.add_argument("--run", required=True, help="run folder (rerun it to resume)")
    run.add_argument("--store", default=None, help="long-lived cell store folder")
    run.add_argument("--version", type=int, default=DEFAULT_CELL_VERSION)
    database = sub.add_parser("run-database")
    database.add_argument("--source", required=True, help="database with issues, worklogs and priorities")
    database.add_argument("--working", required=True, help="database for copies, features and the model")
    database.add_argument("--output", required=True, help="table that receives the scores as cells")
    database.add_argument("--as-of", type=dt.date.fromisoformat, default=DEFAULT_CONFIG.as_of)
    database.add_argument("--version", type=int, default=DEFAULT_CELL_VERSION)
    args = parser.parse_args(argv)

    spark = build_session()
    cfg = replace(DEFAULT_CONFIG, as_of=args.as_of)
    if args.command == "run-database":
        cells = run_from_database(spark, args.source, args.working, args.output, args.version, cfg)
        print(f"{args.output} has {cells.count()} cells")
        return
    tables = TrackerTables(spark, args.data)
    if args.command == "features":
        out = write_parquet(prepare_features(tables.issues, tables.worklogs, tables.priorities, cfg),
                            args.out)
        print(f"{out.count()} feature rows written to {args.out}")
    else:
        store = run_attrition_job(spark, tables, args.run, cfg, args.version, store_root=args.store)
        print(f"published store with {store.count()} cells")


if __name__ == "__main__":
    main()
