"""CLI entry point: run a corpus query on a directory of tables, and show or write the result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from stationcast.llm import queries
from stationcast.runtime import build_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m stationcast.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query).splitlines()[0]}"
            for name, query in QUERIES.items()
        ),
    )
    parser.add_argument("query", choices=QUERIES, metavar="QUERY")
    parser.add_argument("--inputs", required=True, help="the folder of corpus tables")
    parser.add_argument(
        "--out",
        help="a new folder for the result as Parquet; without it the first rows are shown",
    )
    args = parser.parse_args(argv)

    result_df = QUERIES[args.query](build_session(args.query), args.inputs)
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
