"""Command line for the scheduled jobs.

    python -m voucherlens.cli segment --domain customer --dataset voucher \\
        --raw-base s3://raw --processed-base s3://processed
    python -m voucherlens.cli refresh --handoff s3://processed/customer/voucher \\
        --warehouse-root s3://warehouse

``segment`` cleans and labels ``<raw-base>/<domain>/<dataset>`` and writes the
CSV hand-off to ``<processed-base>/<domain>/<dataset>``; ``refresh`` loads a
hand-off into ``customer.voucher_assignment_segmented`` and publishes the two
winner views.  Bands default to the built-in batch scheme; ``--bands`` names a
band table (Parquet) to read them from instead.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from voucherlens.functions.bands import BATCH_BANDS, scheme_from_table
from voucherlens.plans import segment_history, warehouse_refresh


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="voucherlens")
    sub = parser.add_subparsers(dest="command", required=True)
    seg = sub.add_parser("segment", help="clean and label a raw dataset")
    seg.add_argument("--domain", required=True)
    seg.add_argument("--dataset", required=True)
    seg.add_argument("--raw-base", required=True)
    seg.add_argument("--processed-base", required=True)
    seg.add_argument("--bands", help="Parquet band table; default: built-in batch bands")
    ref = sub.add_parser("refresh", help="load a hand-off and publish the views")
    ref.add_argument("--handoff", required=True)
    ref.add_argument("--warehouse-root", required=True)
    ref.add_argument("--schema", default="customer")
    return parser


def main(argv: list[str] | None = None) -> str:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"voucherlens-{args.command}").getOrCreate()
    if args.command == "segment":
        bands = (scheme_from_table(spark.read.parquet(args.bands), "batch") if args.bands
                 else BATCH_BANDS)
        return segment_history.run_from_bases(spark, args.domain, args.dataset, args.raw_base,
                                              args.processed_base, bands)
    return warehouse_refresh.warehouse_refresh(spark, args.handoff, args.warehouse_root,
                                               schema=args.schema)


if __name__ == "__main__":
    print(main())
