"""Apply one corpus operator to the tables of a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from fareledger.llm import queries
from fareledger.queries import discover_queries
from fareledger.session import session_builder
from fareledger.sources.parquet import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    queries_by_name = discover_queries(queries)
    parser = argparse.ArgumentParser(
        prog="fareledger.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:18}{inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "name", choices=queries_by_name, metavar="NAME", help="one of the queries below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="also write the result as Parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    args = parser.parse_args(argv)
    result = queries_by_name[args.name](
        session_builder(f"fareledger {args.name}").getOrCreate(), args.data
    )
    (write_parquet(result, args.save) if args.save else result).show(args.rows)


if __name__ == "__main__":
    main()
