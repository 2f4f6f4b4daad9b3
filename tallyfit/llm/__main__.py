"""Run a text query on a directory of Parquet tables."""

import argparse
import inspect
from collections.abc import Sequence

from tallyfit.cli import is_query
from tallyfit.llm import queries
from tallyfit.session import session_builder
from tallyfit.sources.commits import CommitFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested query, optionally write its result, and show the first rows."""
    queries_by_name = dict(inspect.getmembers(queries, is_query))
    parser = argparse.ArgumentParser(prog="tallyfit.llm", description=__doc__)
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", help="folder to keep the result in")
    arguments = parser.parse_args(argv)
    name = arguments.name
    spark = session_builder(f"tallyfit {name}").getOrCreate()
    result = queries_by_name[name](spark, arguments.data)
    if arguments.output:
        result = CommitFolder(spark, arguments.output).commit({name: result})[name]
    result.show()


if __name__ == "__main__":
    main()
