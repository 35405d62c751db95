"""Ingestion queries that parse, validate and upsert incoming data into stored tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.config import DEFAULT_FEATURE_SETTINGS
from shelfcast.jobs.ingest import ingest_products, ingest_requests, ingest_sales
from shelfcast.jobs.lag_table import LagTable
from shelfcast.jobs.reconcile import reconcile_sales
from shelfcast.jobs.sales_table import (
    upsert_corrections,
    upsert_sales,
    correction_status,
    get_sales_table,
)
from shelfcast.operators.deliveries import SALE_COLUMNS, filter_from_date
from shelfcast.operators.quality import (
    compute_arrival_delays,
    classify_history_coverage,
    run_input_checks,
)
from shelfcast.operators.timeline import infer_timeline
from shelfcast.session import new_workspace_path
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SERIES_DAY_KEY

NIGHTLY_RUNS = 3


def ingest_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales files from the landing directory and return parsed rows plus quarantined rows with their errors."""
    result = ingest_sales(
        Inputs(spark, data_dir).landing_files, new_workspace_path(spark, "ingest")
    )
    return result.table.unionByName(
        result.quarantine.drop("text"), allowMissingColumns=True
    )


def ingest_requests_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest request files from the landing directory and return the stored requests."""
    return ingest_requests(
        Inputs(spark, data_dir).landing_files, new_workspace_path(spark, "ingest")
    ).table


def ingest_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest product files from the landing directory and return the stored item master."""
    return ingest_products(
        Inputs(spark, data_dir).landing_files, new_workspace_path(spark, "ingest")
    ).table


def reconcile_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales from the landing directory and reconcile them against the stored history."""
    inputs = Inputs(spark, data_dir)
    return reconcile_sales(
        inputs.landing_files, inputs.sales, new_workspace_path(spark, "reconcile")
    ).report


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check key uniqueness and referential integrity of the feature job's inputs."""
    inputs = Inputs(spark, data_dir)
    return run_input_checks(
        inputs.sales,
        inputs.requests,
        inputs.stores,
        inputs.products,
        inputs.traffic,
        inputs.holidays,
    )


def late_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales arrival delays and restatement counts per store."""
    return compute_arrival_delays(Inputs(spark, data_dir).sales)


def request_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much sales history is available for each requested series."""
    inputs = Inputs(spark, data_dir)
    return classify_history_coverage(inputs.requests, inputs.sales)


def upsert_sales_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales table, upsert the corrections, and return each row with its correction status."""
    inputs = Inputs(spark, data_dir)
    table = get_sales_table(spark, new_workspace_path(spark, "sales"))
    upsert_sales(table, inputs.sales)
    upsert_corrections(table, inputs.corrections)
    return table.read().select(*SALE_COLUMNS, correction_status().alias("row_state"))


def refresh_lags_after_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag table, refresh it with the corrections, and return the rows whose sales changed."""
    inputs = Inputs(spark, data_dir)
    table = LagTable(spark, new_workspace_path(spark, "lags"))
    table.build(inputs.sales, infer_timeline(inputs.sales).last)
    changes = table.refresh(inputs.corrections).filter(
        col("change_kind") != "promotion"
    )
    return changes.select(
        *SERIES_DAY_KEY,
        "unit_sales",
        *[f"sales_lag_{lag}" for lag in DEFAULT_FEATURE_SETTINGS.lags],
        "change_kind",
    )


def append_daily_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the lag table without the last three days, append them one at a time, and return the new rows."""
    sales = Inputs(spark, data_dir).sales
    initial_load_end = infer_timeline(sales).last - timedelta(NIGHTLY_RUNS)
    append_dates = [
        initial_load_end + timedelta(offset + 1) for offset in range(NIGHTLY_RUNS)
    ]
    table = LagTable(spark, new_workspace_path(spark, "lags"))
    table.build(sales, initial_load_end)
    for day in append_dates:
        table.append_day(sales, day)
    return filter_from_date(table.read(), append_dates[0])
