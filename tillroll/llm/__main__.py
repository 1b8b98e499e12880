"""Run one corpus query on a data folder: ``python -m tillroll.llm QUERY DATA_DIR OUTPUT``."""

import argparse
from collections.abc import Sequence

from tillroll.llm.queries import ALL_QUERIES
from tillroll.session import build_session
from tillroll.workspace import scratch_space


def main(argv: Sequence[str] | None = None) -> None:
    """Write the query's result as Parquet, and remove its intermediate tables."""
    queries = {query.__name__: query for query in ALL_QUERIES}
    parser = argparse.ArgumentParser(prog="tillroll.llm", description=__doc__)
    parser.add_argument("query", choices=list(queries))
    parser.add_argument(
        "data_dir", help="the folder with documents, labels and embeddings"
    )
    parser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_space(spark):
        queries[options.query](spark, options.data_dir).write.parquet(options.output)


if __name__ == "__main__":
    main()
