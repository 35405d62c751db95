"""Queries for the feature tables and their intermediate datasets."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.features import (
    build_features,
    record_feature_run,
    read_future_features,
    read_train_features,
)
from shelfcast.operators.features import build_enriched_sales
from shelfcast.operators.holdout import (
    build_labelled_holdout,
    count_dropped_rows,
    with_exclusion_reason,
)
from shelfcast.operators.holidays import build_store_calendar
from shelfcast.operators.patterns import trailing_averages
from shelfcast.operators.series import (
    build_demand_history,
    build_dense_panel,
    build_lagged_panel,
    pack_series,
    get_series_start_dates,
)
from shelfcast.operators.timeline import Timeline, infer_timeline
from shelfcast.operators.traffic import (
    interpolate_traffic,
    find_traffic_gaps,
    build_traffic_lags,
)
from shelfcast.session import new_workspace_path
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import REQUESTS


def _load_inputs_and_timeline(
    spark: SparkSession, data_dir: str
) -> tuple[Inputs, Timeline]:
    inputs = Inputs(spark, data_dir)
    return inputs, infer_timeline(inputs.sales, inputs.requests_if_any)


def build_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the stored training table."""
    run = build_features(Inputs(spark, data_dir), new_workspace_path(spark, "features"))
    return read_train_features(spark, run)


def build_future_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the stored features for the forecast period."""
    run = build_features(Inputs(spark, data_dir), new_workspace_path(spark, "features"))
    return read_future_features(spark, run)


def build_features_without_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job without requests and return its future table, which covers the last days of sales."""
    run = build_features(
        Inputs(spark, data_dir, paths={REQUESTS.name: None}),
        new_workspace_path(spark, "features"),
    )
    return read_future_features(spark, run)


def feature_run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record the dates, settings and table sizes of a feature run."""
    return record_feature_run(
        Inputs(spark, data_dir), new_workspace_path(spark, "features")
    )


def dense_sales_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine sales and requests into a dense daily panel with the log target."""
    inputs, timeline = _load_inputs_and_timeline(spark, data_dir)
    return build_dense_panel(
        pack_series(inputs.sales, inputs.requests_if_any, timeline)
    )


def series_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sales and promotion lag features for each series and day."""
    inputs, timeline = _load_inputs_and_timeline(spark, data_dir)
    return build_lagged_panel(
        pack_series(inputs.sales, inputs.requests_if_any, timeline)
    )


def missing_store_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges with missing traffic data for each store."""
    inputs, timeline = _load_inputs_and_timeline(spark, data_dir)
    return find_traffic_gaps(inputs.traffic, timeline)


def fill_store_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled traffic for every store and day."""
    inputs, timeline = _load_inputs_and_timeline(spark, data_dir)
    return interpolate_traffic(inputs.traffic, timeline)


def store_traffic_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build traffic lag features for each store and day."""
    inputs, timeline = _load_inputs_and_timeline(spark, data_dir)
    return build_traffic_lags(inputs.traffic, timeline)


def store_holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily calendar of holidays, events and work days for every store."""
    inputs, timeline = _load_inputs_and_timeline(spark, data_dir)
    return build_store_calendar(inputs.stores, inputs.holidays, timeline)


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich recorded sales with calendar, item and store attributes."""
    inputs, timeline = _load_inputs_and_timeline(spark, data_dir)
    return build_enriched_sales(inputs.sales, inputs.products, inputs.stores, timeline)


def trailing_demand_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing average demand for each series and its item, lagged by the forecast horizon."""
    return trailing_averages(build_demand_history(Inputs(spark, data_dir).sales))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the train/validation split with labels and scoring weights."""
    inputs, timeline = _load_inputs_and_timeline(spark, data_dir)
    series = pack_series(inputs.sales, None, timeline)
    return build_labelled_holdout(
        with_exclusion_reason(
            series, inputs.products, inputs.stores, inputs.traffic, timeline
        ),
        timeline,
    )


def training_row_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the panel rows kept for training and dropped for each exclusion reason, per store."""
    inputs, timeline = _load_inputs_and_timeline(spark, data_dir)
    series = get_series_start_dates(inputs.sales, timeline.first)
    return count_dropped_rows(
        with_exclusion_reason(
            series, inputs.products, inputs.stores, inputs.traffic, timeline
        ),
        timeline,
    )
