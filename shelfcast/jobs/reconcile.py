"""Deduplicate sales files that have no ids and reconcile them against the sales history.

Without ids, there is no way to tell which of two conflicting lines for a key is newer, so both are quarantined.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from shelfcast.operators.deliveries import (
    current_sales,
    aggregate_sale_versions,
    normalized_value_columns,
)
from shelfcast.sources.landing import SALES_LAYOUT, parse_lines
from shelfcast.sources.runs import RunStore
from shelfcast.sources.schemas import SERIES_DAY_KEY
from shelfcast.sources.sinks import staged, write_parquet

KEY_COLUMNS = ["date", "store_nbr", "item_nbr"]
VALUE_COLUMNS = ["unit_sales", "onpromotion"]
STORED_VALUE_COLUMNS = ["stored_units", "stored_promotion"]


@dataclass(frozen=True)
class ReconciliationResult:
    """The persisted report and quarantine, and the path of the conflict-free sales, which the feature job can read."""

    report: DataFrame
    quarantine: DataFrame
    sales_path: str


def reconcile_sales(
    files_df: DataFrame, sales_df: DataFrame, folder: str
) -> ReconciliationResult:
    """Compare the sales files with `sales_df` and assign each incoming key a `status`.

    The status is 'conflict' if the key's lines disagree, otherwise 'new', 'same' or 'differs' relative to `sales_df`.
    """
    run_store = RunStore(files_df.sparkSession, folder)
    run_path = run_store.begin()
    metadata = {
        f"{name}_path": f"{run_path}/{name}"
        for name in ("report", "sales", "quarantine")
    }
    parsed_df = staged(parse_lines(files_df, SALES_LAYOUT))
    valid_df = parsed_df.filter(isnull("fault"))
    incoming_df = staged(aggregate_sale_versions(valid_df))
    history_df = current_sales(sales_df.join(incoming_df, SERIES_DAY_KEY, "left_semi"))
    existing_df = history_df.select(*KEY_COLUMNS, *normalized_value_columns()).toDF(
        *KEY_COLUMNS, *STORED_VALUE_COLUMNS
    )
    status = (
        when(col("n_versions") > 1, "conflict")
        .when(isnull("stored_units"), "new")
        .when(struct(VALUE_COLUMNS) == struct(STORED_VALUE_COLUMNS), "same")
        .otherwise("differs")
    )
    comparison_df = incoming_df.join(existing_df, KEY_COLUMNS, "left").withColumn(
        "status", status
    )
    report_df = write_parquet(comparison_df, metadata["report_path"])
    write_parquet(
        report_df.filter("status != 'conflict'").select(*KEY_COLUMNS, *VALUE_COLUMNS),
        metadata["sales_path"],
    )
    conflicts_df = valid_df.join(
        report_df.filter("status = 'conflict'"), KEY_COLUMNS, "left_semi"
    ).fillna("conflict", "fault")
    quarantine_df = write_parquet(
        parsed_df.filter(isnotnull("fault")).unionByName(conflicts_df),
        metadata["quarantine_path"],
    )
    run_store.finish(run_path, metadata)
    return ReconciliationResult(report_df, quarantine_df, metadata["sales_path"])
