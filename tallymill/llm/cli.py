"""Run one of the corpus queries, and store its rows as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.llm import queries
from tallymill.llm.corpus import TEXT_SETTINGS
from tallymill.session import build_session
from tallymill.sources.outputs import publish


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of ``tallymill.llm.queries``, keyed by name."""
    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: query
        for name, query in functions
        if query.__module__ == queries.__name__ and name[0] != "_"
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tallymill.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}: {query.__doc__}" for name, query in named_queries().items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=named_queries(), metavar="query", help="one of the names below"
    )
    parser.add_argument("corpus", help="folder with the input tables")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"tallymill {args.query}", TEXT_SETTINGS)
    publish(named_queries()[args.query](spark, args.corpus), args.output)
