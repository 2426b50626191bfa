"""Run a corpus query on a dataset folder: ``python -m lexitally.llm QUERY DATA_DIR OUTPUT``."""

import argparse

from lexitally.catalog import get_module_queries
from lexitally.llm import queries
from lexitally.session import get_session
from lexitally.sources.outputs import write_table


def main(argv: list[str] | None = None) -> None:
    """Run the selected query and write its result to a new Parquet folder."""
    queries_by_name = get_module_queries(queries)
    parser = argparse.ArgumentParser(
        prog="lexitally.llm", description="Prepare a corpus for training."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument("data_dir")
    parser.add_argument("output")
    args = parser.parse_args(argv)
    write_table(queries_by_name[args.query](get_session(), args.data_dir), args.output)


if __name__ == "__main__":
    main()
