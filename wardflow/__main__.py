"""Command line: load delivered files into a store, or print a report or what was rejected.

    python -m wardflow create STORE [--seed TABLES_DIR]
    python -m wardflow load-hhs STORE FILE.csv [--retry]
    python -m wardflow load-quality STORE FILE.csv [--date YYYY-MM-DD]
    python -m wardflow report STORE NAME [--week YYYY-MM-DD]
    python -m wardflow rejects STORE

Uses the active Spark session, or starts one from the environment's Spark
settings; the store folder should be on storage every node can read.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from wardflow.plans.common import resolve_week
from wardflow.plans.loads import LoadRefused, load_csv, rejects
from wardflow.plans.reports import weekly_report_datasets
from wardflow.session import configure
from wardflow.sources.store import TableStore
from wardflow.sources.tables import TableSet


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wardflow")
    sub = parser.add_subparsers(dest="command", required=True)
    create = sub.add_parser("create", help="create an empty store, or one starting from a table folder")
    create.add_argument("store")
    create.add_argument("--seed")
    hhs = sub.add_parser("load-hhs", help="load one weekly capacity CSV")
    hhs.add_argument("store")
    hhs.add_argument("file")
    hhs.add_argument("--retry", action="store_true", help="skip facts already stored instead of refusing")
    quality = sub.add_parser("load-quality", help="load one quality release CSV")
    quality.add_argument("store")
    quality.add_argument("file")
    quality.add_argument("--date", type=dt.date.fromisoformat)
    report = sub.add_parser("report", help="show one dashboard dataset")
    report.add_argument("store")
    report.add_argument("name")
    report.add_argument("--week", type=dt.date.fromisoformat)
    log = sub.add_parser("rejects", help="show what the loads have rejected, file by file")
    log.add_argument("store")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.getOrCreate())
    if args.command == "create":
        seed = TableSet.at(spark, args.seed) if args.seed else None
        TableStore.create(spark, args.store, seed=seed)
        return 0
    store = TableStore(spark, args.store)
    if args.command in ("load-hhs", "load-quality"):
        try:
            if args.command == "load-hhs":
                result = load_csv(store, args.file, "hhs", on_conflict="skip" if args.retry else "refuse")
            else:
                result = load_csv(store, args.file, "quality", date_updated=args.date)
        except LoadRefused as refused:
            print(refused, file=sys.stderr)
            return 1
        for name, value in result.counters.items():
            print(f"{name}: {value}")
        return 0
    if args.command == "rejects":
        for row in rejects(store).orderBy("source_file", "stage", "source_row").toLocalIterator():
            print(row["source_file"], row["message"], sep="\t")
        return 0
    tables = store.tables()
    week = resolve_week(tables.weekly_logs, args.week)
    datasets = weekly_report_datasets(tables, week)
    if args.name not in datasets:
        print(f"unknown dataset {args.name}; one of {sorted(datasets)}", file=sys.stderr)
        return 2
    print(*datasets[args.name].columns, sep="\t")
    for row in datasets[args.name].toLocalIterator():
        print(*row, sep="\t")
    return 0


if __name__ == "__main__":
    sys.exit(main())
