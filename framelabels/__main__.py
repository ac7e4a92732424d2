"""Command line: run the daily export, a backfill, or a source snapshot.

    python -m framelabels daily    --source DIR --run-date 2024-07-15 --publish-root DIR --snapshot-path DIR
    python -m framelabels backfill --source DIR --target DIR [--first 2024-07-01] [--last 2024-07-31]
    python -m framelabels snapshot --source DIR --target DIR

Meant to be called once per day by any scheduler (``spark-submit -m`` style or
``python -m`` on a client with a configured Spark).  The session is the one
``SparkSession.builder`` gives under the caller's Spark configuration;
``spark.checkpoint.dir`` must name a shared folder on a cluster.
"""

from __future__ import annotations

import argparse
import json
import sys

from pyspark.sql import SparkSession

from framelabels.plans import runs
from framelabels.session import staging


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="framelabels")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily", help="dated accepted export and all-stage snapshot")
    daily.add_argument("--source", required=True)
    daily.add_argument("--run-date", required=True)
    daily.add_argument("--publish-root", required=True)
    daily.add_argument("--snapshot-path", required=True)
    backfill = sub.add_parser("backfill", help="incremental exports of a range of run dates")
    backfill.add_argument("--source", required=True)
    backfill.add_argument("--target", required=True)
    backfill.add_argument("--first")
    backfill.add_argument("--last")
    snapshot = sub.add_parser("snapshot", help="typed Parquet snapshots of the source tables")
    snapshot.add_argument("--source", required=True)
    snapshot.add_argument("--target", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"framelabels-{args.command}").getOrCreate()
    with staging(spark):
        if args.command == "daily":
            result = runs.daily_export_run(
                spark, args.source, args.run_date, args.publish_root, args.snapshot_path
            )
        elif args.command == "backfill":
            result = runs.daily_export_backfill(spark, args.source, args.first, args.last, args.target)
            result = result.groupBy("run_date").count().withColumnRenamed("count", "rows")
        else:
            result = runs.snapshot_source_tables(spark, args.source, args.target)
        for row in result.collect():
            print(json.dumps(row.asDict(), default=str))
    return 0


if __name__ == "__main__":
    sys.exit(main())
