"""Run one corpus query on a data folder, and show or save its result."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerloom.llm import queries
from ledgerloom.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and function is not queries.read_table
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the CLI with ``argv``, which defaults to ``sys.argv[1:]``."""
    parser = argparse.ArgumentParser(prog="ledgerloom.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--save", metavar="PATH", help="new Parquet folder for all rows"
    )
    args = parser.parse_args(argv)
    result = QUERIES[args.query](build_session(), args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
