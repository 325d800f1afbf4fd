"""Start a job from a command line: ``python -m featureline JOB ...`` (``--help`` lists them)."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from featureline.plans import conversion, generate, series_features, staff


def features(spark: SparkSession, args: argparse.Namespace) -> None:
    series_features.run_feature_job(
        spark, args.wide, args.narrow, args.output, fmt=args.format, compression=args.compression, mode=args.mode
    )


def chunks(spark: SparkSession, args: argparse.Namespace) -> None:
    series_features.run_chunk_job(spark, args.wide, args.narrow, args.output, fmt=args.format, chunks=args.chunks)


def convert(spark: SparkSession, args: argparse.Namespace) -> None:
    job = conversion.convert_wide if args.series == "wide" else conversion.convert_narrow
    job(spark, args.source, args.output, args.compression)


def load_staff(spark: SparkSession, args: argparse.Namespace) -> None:
    staff.load_batches(spark, spark.read.parquet(args.batches), args.database, args.location)


def generate_input(spark: SparkSession, args: argparse.Namespace) -> None:
    generate.generate_sites(spark, spark.read.parquet(args.sites), args.output, args.step, args.seed)


def parser() -> argparse.ArgumentParser:
    top = argparse.ArgumentParser(prog="featureline")
    jobs = top.add_subparsers(required=True, metavar="JOB")

    def job(name: str, run, text: str, *paths: str) -> argparse.ArgumentParser:
        sub = jobs.add_parser(name, help=text, description=text)
        sub.set_defaults(run=run)
        for path in paths:
            sub.add_argument(path)
        return sub

    pair = job("features", features, "Scale both series, derive the features and write the paired table.", "wide", "narrow", "output")
    pair.add_argument("--mode", choices=["unit_std", "zscore"], default="unit_std")
    cut = job("chunks", chunks, "Write z-score features as numbered CSV files in time order.", "wide", "narrow", "output")
    cut.add_argument("--chunks", type=int, default=16)
    for sub in (pair, cut):
        sub.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the input")
    change = jobs.add_parser("convert", help="Convert a CSV export to Parquet files in time order.")
    change.set_defaults(run=convert)
    change.add_argument("series", choices=["wide", "narrow"])
    change.add_argument("source")
    change.add_argument("output")
    for sub in (pair, change):
        sub.add_argument("--compression", choices=["snappy", "gzip", "zstd"])
    load = job("staff", load_staff, "Apply pending staff batches to the keyed table.", "batches")
    load.add_argument("--database", required=True)
    load.add_argument("--location", required=True)
    make = job("generate", generate_input, "Write random series for every registered site as CSV, for load tests.", "sites", "output")
    make.add_argument("--step", type=float, default=1, help="seconds between two readings")
    make.add_argument("--seed", type=int, default=1)
    return top


def main(arguments: Sequence[str] | None = None) -> None:
    args = parser().parse_args(arguments)
    args.run(SparkSession.builder.appName("featureline").getOrCreate(), args)


if __name__ == "__main__":
    main()
