"""Apply one corpus operator to the tables in a folder, and store its whole result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillhouse.llm import queries
from tillhouse.session import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.document_languages,
    queries.toxicity_scores,
    queries.license_findings,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.document_tokens,
    queries.packed_sequences,
    queries.document_shards,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m tillhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for query in _QUERIES:
        doc = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            query.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument("source", help="folder of the corpus tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session("tillhouse-corpus")
    args.query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
