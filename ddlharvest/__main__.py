"""Command line: run one extraction pass or a report over a snapshot folder.

    python -m ddlharvest run --snapshot DIR --history DIR [--include CSV] [--exclude CSV]
    python -m ddlharvest report NAME --snapshot DIR [--out DIR]

`run` chooses the flow (full, retry or selective) from the history and the
include list, fetches definitions from the snapshot's recorded replies, appends
one pass and prints a one-line summary. `report` runs any job of
`ddlharvest.jobs` and writes its result as Parquet.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import functions as F

from ddlharvest import jobs
from ddlharvest.plans import flows
from ddlharvest.plans.fetchers import RecordedReplies
from ddlharvest.session import build_session
from ddlharvest.sources.history_store import HistoryStore
from ddlharvest.sources.tables import SourceTables, read_object_list_csv


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m ddlharvest")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("run", help="append one extraction pass to a history")
    run.add_argument("--snapshot", required=True, help="folder with <table>.parquet snapshot tables")
    run.add_argument("--history", help="history folder (default: a folder store)")
    run.add_argument("--history-table", help="history as a catalog table, e.g. ns.history")
    run.add_argument("--include", help="include list CSV; given means a selective pass")
    run.add_argument("--exclude", help="exclude list CSV (default: the snapshot's exclude_lines)")
    run.add_argument("--rejected", help="folder to append rejected list lines to")
    run.add_argument("--master", help="Spark master, e.g. local[8]")
    report = sub.add_parser("report", help="run a job and write its result as Parquet")
    report.add_argument("name", help="job name in ddlharvest.jobs, e.g. pass_summary")
    report.add_argument("--snapshot", required=True)
    report.add_argument("--out", required=True, help="output folder")
    report.add_argument("--master")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    snap = SourceTables(args.snapshot)
    if args.command == "report":
        job = getattr(jobs, args.name, None)
        if job is None or args.name.startswith("_"):
            print(f"unknown job {args.name!r}", file=sys.stderr)
            return 2
        job(spark, args.snapshot).write.mode("overwrite").parquet(args.out)
        print(json.dumps({"job": args.name, "out": args.out}))
        return 0
    if (args.history is None) == (args.history_table is None):
        print("give exactly one of --history and --history-table", file=sys.stderr)
        return 2
    store = HistoryStore(location=args.history, table=args.history_table)
    inputs = flows.Inputs(
        snap.objects(spark),
        snap.databases(spark),
        include=read_object_list_csv(spark, args.include) if args.include else None,
        exclude=read_object_list_csv(spark, args.exclude) if args.exclude else snap.lines(spark, "exclude"),
    )
    result = flows.run_extraction(store, inputs, RecordedReplies(snap.replies(spark)), rejected_dir=args.rejected)
    counts = result.rows.groupBy("result").agg(F.count(F.lit(1)).alias("n")).collect()
    summary = {"flow": result.flow, "pass_number": result.pass_number, **{r["result"]: r["n"] for r in counts}}
    print(json.dumps(summary))
    return 0


if __name__ == "__main__":
    sys.exit(main())
