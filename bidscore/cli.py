"""Command-line entry points: train a click model from landed JSON files, or
score landed JSON files with a saved model.

    python -m bidscore.cli train <json files...> --name NAME --models DIR [--logistic] [--work DIR]
    python -m bidscore.cli predict <json files...> --models DIR --output DIR [--name NAME] [--first N] [--work DIR]

Submitted with ``spark-submit``, the session comes from the submit settings;
work folders default to the session's checkpoint folder.
"""

from __future__ import annotations

import argparse
import sys

from bidscore import schema, storage

USAGE = (
    "usage: bidscore.cli train <json files...> --name NAME --models DIR [--logistic] [--work DIR]\n"
    "       bidscore.cli predict <json files...> --models DIR --output DIR [--name NAME] [--first N] "
    "[--work DIR]"
)


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="bidscore.cli", usage=USAGE)
    parser.add_argument("command", choices=["train", "predict"])
    parser.add_argument("files", nargs="+")
    parser.add_argument("--name", default=None)
    parser.add_argument("--models", required=True)
    parser.add_argument("--output", default=None)
    parser.add_argument("--work", default=None)
    parser.add_argument("--logistic", action="store_true")
    parser.add_argument("--first", type=int, default=None)
    args = parser.parse_args(argv)
    if args.command == "train" and not args.name:
        parser.error("train needs --name, the name to save the model under")
    if args.command == "predict" and not args.output:
        parser.error("predict needs --output, the folder for the scored CSV")
    return args


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    from pyspark.sql import SparkSession

    from bidscore.plans import landing
    from bidscore.sources.json_lines import read_landed_text

    spark = SparkSession.builder.appName(f"bidscore-{args.command}").getOrCreate()
    lines = read_landed_text(spark, args.files)
    work = args.work or storage.work_dir(spark, f"{args.command}-ingest")
    if args.command == "train":
        result = landing.train_command(spark, lines, args.name, args.models, work, logistic=args.logistic)
    else:
        result = landing.predict_command(
            spark, lines, args.name or schema.DEFAULT_MODEL_NAME, args.models, work, args.output, args.first
        )
        result = result.groupBy("label").count()
    result.show(truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
