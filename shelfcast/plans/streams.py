"""Queries that run each streaming job over all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import SMALL_TRAINING_SETTINGS
from shelfcast.jobs.features import build_features
from shelfcast.jobs.training import train_model
from shelfcast.session import new_workspace_path
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import REQUESTS, SALES, TRAFFIC, Table
from shelfcast.streaming.answers import run_scoring_stream
from shelfcast.streaming.arrivals import read_parquet_stream
from shelfcast.streaming.live_tables import (
    run_accuracy_stream,
    run_promotion_spells_stream,
    run_sales_stream,
    run_store_totals_stream,
)
from shelfcast.streaming.series_state import run_series_state_stream


def _read_input_stream(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_parquet_stream(spark, Inputs(spark, data_dir).path(table), table)


def stream_current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the current sales table from the sales stream."""
    return run_sales_stream(
        _read_input_stream(spark, data_dir, SALES),
        new_workspace_path(spark, "live-sales"),
    )


def stream_series_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each series' latest week and month of sales from the sales stream."""
    return run_series_state_stream(
        _read_input_stream(spark, data_dir, SALES),
        new_workspace_path(spark, "live-series"),
    )


def stream_store_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals and units per transaction for each store and day from the sales and traffic streams."""
    sales = _read_input_stream(spark, data_dir, SALES)
    traffic = _read_input_stream(spark, data_dir, TRAFFIC)
    return run_store_totals_stream(
        sales, traffic, new_workspace_path(spark, "live-totals")
    )


def stream_accuracy_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the error of the same-weekday lag forecast per day and family as sales arrive."""
    products = Inputs(spark, data_dir).products
    return run_accuracy_stream(
        _read_input_stream(spark, data_dir, SALES),
        products,
        new_workspace_path(spark, "live-accuracy"),
    )


def stream_promotion_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally build each series' promotion periods from the sales stream."""
    return run_promotion_spells_stream(
        _read_input_stream(spark, data_dir, SALES),
        new_workspace_path(spark, "live-spells"),
    )


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save features and a small model, then score the requests as a stream."""
    workspace = new_workspace_path(spark, "forecast")
    build_features(Inputs(spark, data_dir), workspace)
    train_model(spark, workspace, SMALL_TRAINING_SETTINGS)
    return run_scoring_stream(
        _read_input_stream(spark, data_dir, REQUESTS), workspace, f"{workspace}/live"
    )
