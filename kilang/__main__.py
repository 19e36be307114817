"""Command line for the scheduled jobs: the address load, once or at an interval, and the datamart refresh.

    spark-submit kilang/__main__.py ingest --landing /landing --store /warehouse/addresses \\
        [--seed-history /warehouse/address_history.parquet] [--dry-run]
    spark-submit kilang/__main__.py pickup --landing /landing --store /warehouse/addresses [--interval 86400]
    spark-submit kilang/__main__.py datamart --source /warehouse --output /warehouse/datamart
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from kilang.plans import datamart, ingest
from kilang.sources.landing import DEFAULT_PATTERN


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kilang")
    commands = parser.add_subparsers(dest="command", required=True)
    load = commands.add_parser("ingest", help="load pending address files from the landing folder")
    load.add_argument("--dry-run", action="store_true")
    pickup = commands.add_parser("pickup", help="load pending address files now and at an interval, until stopped")
    pickup.add_argument("--interval", type=float, default=ingest.PICKUP_SECONDS, help="seconds between two rounds")
    for command in (load, pickup):
        command.add_argument("--landing", required=True)
        command.add_argument("--store", required=True)
        command.add_argument("--pattern", default=DEFAULT_PATTERN)
        command.add_argument("--seed-history", help="existing address history to adopt on the first run")
    mart = commands.add_parser("datamart", help="publish the clean views and both reports")
    mart.add_argument("--source", required=True)
    mart.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"kilang-{args.command}").getOrCreate()
    if args.command in ("ingest", "pickup"):
        store = ingest.AddressStore(spark, args.store)
        if args.seed_history:
            store.seed(args.seed_history)
    if args.command == "pickup":
        ingest.pick_up(spark, args.landing, store, args.interval, pattern=args.pattern)
    elif args.command == "ingest":
        result = ingest.ingest(spark, args.landing, store, pattern=args.pattern, dry_run=args.dry_run)
        print(json.dumps({"total_files": result.total_files, "total_rows": result.total_rows,
                          "dry_run": result.dry_run}))
    else:
        for row in datamart.refresh(spark, args.source, args.output).collect():
            print(json.dumps(row.asDict()))


if __name__ == "__main__":
    main()
