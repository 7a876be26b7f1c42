"""Command-line interface: `python -m routerisk.llm QUERY DATA_DIR [options]`."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from routerisk.llm.queries import QUERIES
from routerisk.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a query and either write its result to Parquet or show the first rows."""
    parser = argparse.ArgumentParser(
        prog="routerisk.llm", description="Operators for text corpora."
    )
    subparsers = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__,
            help=inspect.getdoc(query),
            description=inspect.getdoc(query),
        )
        subparser.add_argument("data_dir", metavar="DATA_DIR")
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--result-dir", help="a new folder to save the result in, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    result_df = args.query(spark or build_session(args.master), args.data_dir)
    if args.result_dir:
        result_df.write.parquet(args.result_dir)
    else:
        result_df.show(truncate=80)


if __name__ == "__main__":
    main()
