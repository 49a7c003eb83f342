"""CLI entry point: ``python -m musterbook.llm QUERY --data FOLDER --out FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from musterbook.llm.queries import QUERIES
from musterbook.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="musterbook.llm", description="Run one operator on a corpus."
    )
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--data", required=True, help="the folder with the tables")
    parser.add_argument(
        "--out", required=True, help="a new folder for the result, in Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.query](build_session(), args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
