"""Command-line interface for running queries, streaming jobs and table updates."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tagtide.cli.arguments import parse_arguments
from tagtide.queries import get_builtin_queries
from tagtide.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command specified by `argv`, which defaults to the process arguments."""
    args = parse_arguments(argv)
    if args.command == "list":
        for name, query in get_builtin_queries().items():
            print(f"{name}: {query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tagtide").setLevel(logging.INFO)
    owns_session = SparkSession.getActiveSession() is None
    spark_conf = dict(setting.split("=", 1) for setting in args.spark_conf)
    spark = build_session(f"tagtide {args.command}", spark_conf)
    try:
        result = args.run(spark, args)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(args.rows, truncate=False)
    finally:
        if owns_session:
            spark.stop()
