"""Parse the landing folder's CSV files into typed tables and quarantine invalid lines."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, isnull

from shelfcast.sources.landing import (
    PRODUCTS_LAYOUT,
    REQUESTS_LAYOUT,
    SALES_LAYOUT,
    FileLayout,
    get_latest_valid_lines,
    parse_lines,
)
from shelfcast.sources.runs import RunStore
from shelfcast.sources.sinks import staged, write_parquet


@dataclass(frozen=True)
class IngestResult:
    """The persisted typed table, and the quarantined lines with their file, line number, error and raw text."""

    table: DataFrame
    quarantine: DataFrame


def ingest_sales(files: DataFrame, folder: str) -> IngestResult:
    """Write all valid sales lines, including duplicates, with their source file and line number."""
    return _ingest(
        files,
        folder,
        SALES_LAYOUT,
        lambda df: df.filter(isnull("fault")).drop("fault", "text"),
    )


def ingest_requests(files: DataFrame, folder: str) -> IngestResult:
    """Write the latest valid line for each request id, filling missing `unit_sales` with 0."""
    return _ingest(
        files,
        folder,
        REQUESTS_LAYOUT,
        lambda df: get_latest_valid_lines(df, REQUESTS_LAYOUT, "id").fillna(
            0, "unit_sales"
        ),
    )


def ingest_products(files: DataFrame, folder: str) -> IngestResult:
    """Write the latest valid line for each item as the item master."""
    return _ingest(
        files,
        folder,
        PRODUCTS_LAYOUT,
        lambda df: get_latest_valid_lines(df, PRODUCTS_LAYOUT, "item_nbr"),
    )


def _ingest(
    files: DataFrame,
    folder: str,
    layout: FileLayout,
    transform: Callable[[DataFrame], DataFrame],
) -> IngestResult:
    run_store = RunStore(files.sparkSession, f"{folder}/{layout.kind}")
    run_path = run_store.begin()
    metadata = {
        "kind": layout.kind,
        "table_path": f"{run_path}/table",
        "quarantine_path": f"{run_path}/quarantine",
    }
    parsed_df = staged(parse_lines(files, layout))
    table_df = write_parquet(transform(parsed_df), metadata["table_path"])
    invalid_df = parsed_df.filter(isnotnull("fault")).select(
        "file_id", "line_no", "fault", "text"
    )
    quarantine_df = write_parquet(invalid_df, metadata["quarantine_path"])
    run_store.finish(run_path, metadata)
    return IngestResult(table_df, quarantine_df)
