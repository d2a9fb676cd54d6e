"""CLI for the text queries: ``python -m photomill.llm <query> <tables> <output>``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from photomill.llm import queries
from photomill.sources.sinks import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query and write the result to a new Parquet table."""
    parser = ArgumentParser(
        prog="photomill.llm", description="Prepare text for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument("data_dir", help="URI of the folder of tables")
            subparser.add_argument(
                "output", help="URI of a new Parquet table for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    write_parquet(
        args.query(SparkSession.builder.getOrCreate(), args.data_dir), args.output
    )


if __name__ == "__main__":
    main()
