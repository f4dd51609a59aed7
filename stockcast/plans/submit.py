"""Run one job of the sales-to-risk flow from the command line.

Ship the package and name the job, e.g.::

    spark-submit --py-files stockcast.zip stockcast/plans/submit.py flow \\
        --landing s3a://landing/sales --root s3a://lake/stockcast

    spark-submit --py-files stockcast.zip stockcast/plans/submit.py silver \\
        --bronze s3a://lake/bronze --out s3a://lake/silver --quarantine s3a://lake/quarantine

Each job reads the layer its predecessor wrote, so a scheduler can run them
one by one and rerun any of them on its own.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stockcast.plans import jobs


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stockcast", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="job", required=True)

    p = sub.add_parser("bronze", help="landing rows to the audited bronze layer")
    p.add_argument("--landing", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])

    p = sub.add_parser("silver", help="bronze to silver, with a quarantine for bad dates")
    p.add_argument("--bronze", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--quarantine")
    p.add_argument("--strict", action="store_true", help="fail the run on any malformed date instead")

    p = sub.add_parser("features", help="silver to the gold feature layer")
    p.add_argument("--silver", required=True)
    p.add_argument("--out", required=True)

    p = sub.add_parser("train", help="fit, evaluate and save the demand forest")
    p.add_argument("--features", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--training", required=True)
    p.add_argument("--run-log")

    p = sub.add_parser("risk", help="score features and publish stockout risk")
    p.add_argument("--features", required=True)
    p.add_argument("--model", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--csv", required=True)
    p.add_argument("--jdbc-url")
    p.add_argument("--table", default="stockout_risk_report")

    p = sub.add_parser("flow", help="the whole flow, landing to published risk")
    p.add_argument("--landing", required=True)
    p.add_argument("--root", required=True)
    p.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    p.add_argument("--jdbc-url")
    p.add_argument("--table", default="stockout_risk_report")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"stockcast-{args.job}").getOrCreate()
    if args.job == "bronze":
        jobs.ingest_bronze(spark, args.landing, args.out, fmt=args.format)
    elif args.job == "silver":
        if args.strict:
            jobs.refine_silver(spark, args.bronze, args.out).show()
        else:
            if not args.quarantine:
                raise SystemExit("--quarantine is needed unless --strict is given")
            jobs.refine_silver_lenient(spark, args.bronze, args.out, args.quarantine).show()
    elif args.job == "features":
        jobs.publish_features(spark, args.silver, args.out)
    elif args.job == "train":
        jobs.train_demand_model(spark, args.features, args.model, args.training, run_log=args.run_log).report.show(
            truncate=False
        )
    elif args.job == "risk":
        jobs.publish_risk(spark, args.features, args.model, args.out, args.csv, args.jdbc_url, args.table)
    elif args.job == "flow":
        jobs.run_sales_to_risk(spark, args.landing, args.root, fmt=args.format, jdbc_url=args.jdbc_url, table=args.table)


if __name__ == "__main__":
    main()
