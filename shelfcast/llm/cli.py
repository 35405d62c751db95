"""Run a corpus query on a data directory and write the result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm import queries
from shelfcast.session import build_session
from shelfcast.sources.sinks import write_parquet

QUERIES = {
    query.__name__: query
    for query in (
        queries.language_model_scores,
        queries.archived_pages,
        queries.exact_copies,
        queries.near_copies,
        queries.toxicity_scores,
        queries.license_report,
        queries.benchmark_contamination,
        queries.source_mix,
        queries.page_texts,
        queries.repeated_passages,
    )
}


def build_base_parser(description: str) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(description=description)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result as Parquet"
    )
    return parser


def write_query_result(
    query: Callable[[SparkSession, str], DataFrame], args: argparse.Namespace
) -> None:
    write_parquet(
        query(SparkSession.getActiveSession() or build_session(), args.data),
        args.output,
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_base_parser(__doc__)
    parser.add_argument("query", choices=QUERIES)
    args = parser.parse_args(argv)
    write_query_result(QUERIES[args.query], args)
