"""Run a single query: ``python -m tripwright.queries NAME DATA_DIR [--output FOLDER]``."""

import argparse
from collections.abc import Sequence

from tripwright.queries.catalog import get_all_queries
from tripwright.session import build_session
from tripwright.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query and write the result as Parquet, or show its first rows."""
    queries = get_all_queries()
    parser = argparse.ArgumentParser(
        prog="tripwright.queries",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="queries:\n"
        + "\n".join(f"  {name:33}{query.__doc__}" for name, query in queries.items()),
    )
    parser.add_argument(
        "name", metavar="NAME", choices=queries, help="one of the queries below"
    )
    parser.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="a new folder for the result"
    )
    args = parser.parse_args(argv)

    spark = build_session()
    with scratch_scope(spark):
        result_df = queries[args.name](spark, args.data_dir)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(truncate=40)


if __name__ == "__main__":
    main()
