"""Predict next-day purchases from tab-separated files: ``python -m basketcast --help``."""

import argparse

from basketcast.config import PREDICTED_DAY, Settings, as_date
from basketcast.plans.pipeline import predict_from_files
from basketcast.session import build_session


def main() -> None:
    parser = argparse.ArgumentParser(prog="basketcast", description="Predict next-day purchases from log files.")
    parser.add_argument("--log", nargs="+", required=True, help="log files or folders, with the shard number in each name")
    parser.add_argument("--catalog", required=True, help="file of the target items")
    parser.add_argument("--models", required=True, help="folder of the tables ensembles and ensemble_nodes")
    parser.add_argument("--work", required=True, help="shared folder for the tables of the run")
    parser.add_argument("--out", required=True, help="folder of the result; an earlier one is replaced")
    parser.add_argument("--day", type=as_date, default=PREDICTED_DAY, help="day to predict")
    args = parser.parse_args()
    spark = build_session()
    pairs = predict_from_files(spark, args.log, args.catalog, args.models, args.work, args.out,
                               Settings().with_as_of(args.day))
    print(f"{pairs.count()} pairs written to {args.out}")


if __name__ == "__main__":
    main()
