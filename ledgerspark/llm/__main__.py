"""Run a corpus query on a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from ledgerspark.llm import queries
from ledgerspark.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the query."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    registry = {
        name: query for name, query in functions if query.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m ledgerspark.llm", description=__doc__
    )
    parser.add_argument("query", choices=registry)
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    registry[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
