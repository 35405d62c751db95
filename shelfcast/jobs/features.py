"""Feature job: build the train and future feature tables from the six raw inputs."""

import logging
from dataclasses import asdict
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, FeatureSettings
from shelfcast.operators.catalog import filter_top_items
from shelfcast.operators.deliveries import filter_from_date
from shelfcast.operators.features import (
    FEATURE_KEYS,
    enrich_series,
    enrich_stores,
    compute_future_features,
    compute_train_features,
)
from shelfcast.operators.holdout import compute_panel_sizes, with_exclusion_reason
from shelfcast.operators.series import pack_series, get_series_start_dates
from shelfcast.operators.timeline import ONE_DAY, Timeline, infer_timeline
from shelfcast.session import checkpointed, run_concurrently, create_small_df
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.runs import Run, RunStore
from shelfcast.sources.schemas import FEATURE_INPUTS
from shelfcast.sources.sinks import staged, write_parquet

log = logging.getLogger(__name__)

RUN_SUMMARY_SCHEMA = (
    "date_from date, cutoff date, last_date date, horizon int, lag_windows array<int>, n_items bigint,"
    " n_series bigint, panel_rows bigint, train_rows bigint, future_rows bigint, lags_cover_future boolean"
)


def get_feature_runs(spark: SparkSession, workspace: str) -> RunStore:
    """Return the feature job's run store in `workspace`."""
    return RunStore(spark, f"{workspace}/features")


def get_feature_dependencies(
    inputs: Inputs, settings: FeatureSettings
) -> dict[str, Any]:
    """Return the input signatures and settings that determine whether a completed feature run can be reused."""
    return {"inputs": inputs.signatures(*FEATURE_INPUTS), "settings": asdict(settings)}


def prepare_feature_inputs(
    inputs: Inputs,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
    top_items: int | None = None,
) -> tuple[DataFrame, Timeline]:
    """Return the packed series enriched with product, store and holiday data, and their timeline.

    If `top_items` is set, only the series of that many top items are included.
    """
    timeline = infer_timeline(inputs.sales, inputs.requests_if_any, settings)
    sales_df = inputs.sales
    requests_df = inputs.requests_if_any
    if top_items is not None:
        recent_sales_df = filter_from_date(sales_df, timeline.first)
        top_items_df = staged(
            filter_top_items(
                recent_sales_df.select("item_nbr").distinct(),
                recent_sales_df,
                top_items,
            )
        )
        sales_df = sales_df.join(top_items_df, "item_nbr", "left_semi")
        requests_df = (
            None
            if requests_df is None
            else requests_df.join(top_items_df, "item_nbr", "left_semi")
        )
    series_df = pack_series(sales_df, requests_df, timeline)
    stores_df = enrich_stores(inputs.stores, inputs.traffic, inputs.holidays, timeline)
    # Materialize both sides but not the join, to avoid storing a copy of each store's traffic with every series.
    series_df, stores_df = run_concurrently(
        inputs.spark, [partial(checkpointed, series_df), partial(staged, stores_df)]
    )
    return (
        enrich_series(series_df, inputs.products, stores_df, inputs.holidays),
        timeline,
    )


def build_timeline_metadata(
    timeline: Timeline, settings: FeatureSettings
) -> dict[str, Any]:
    """Return a run's dates and settings. If `lags_cover_future` is false, the last future rows have placeholder lags."""
    data_fields = {
        "cutoff": timeline.cutoff,
        "last_date": timeline.last,
        "lags_cover_future": (timeline.last - timeline.cutoff).days
        < min(settings.lags),
    }
    settings_fields = {
        "date_from": timeline.first,
        "horizon": settings.horizon,
        "lag_windows": list(settings.lags),
    }
    return settings_fields | (
        data_fields if timeline.has_rows else dict.fromkeys(data_fields)
    )


def build_features(
    inputs: Inputs, workspace: str, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS
) -> Run:
    """Write the train and future feature tables under `workspace`.

    If there are no requests, the last days of sales are held out as the forecast period.
    """
    dependencies = get_feature_dependencies(inputs, settings)
    enriched_df, timeline = prepare_feature_inputs(inputs, settings)
    run_store = get_feature_runs(inputs.spark, workspace)
    run_path = run_store.begin()
    metadata = {
        **build_timeline_metadata(timeline, settings),
        "train_path": f"{run_path}/train",
        "future_path": f"{run_path}/future",
        "basis": dependencies,
    }
    if metadata["lags_cover_future"] is False:
        log.warning(
            "the future outlasts the shortest lag, so its last days get placeholders as lags"
        )

    def write_future_features() -> DataFrame:
        features_df = compute_future_features(enriched_df, timeline, settings)
        return write_parquet(
            features_df, metadata["future_path"], searched_by=FEATURE_KEYS
        )

    def write_train_partition(year: int) -> DataFrame:
        # Write each partition separately because `partitionBy` would first sort the wide rows by year.
        features_df = compute_train_features(
            enriched_df, timeline, settings, date(year, 1, 1), date(year, 12, 31)
        )
        return write_parquet(
            features_df.drop("year"),
            f"{metadata['train_path']}/year={year}",
            searched_by=FEATURE_KEYS,
        )

    years = range(
        timeline.first.year, max(timeline.first, timeline.cutoff - ONE_DAY).year + 1
    )
    future_df, *_ = run_concurrently(
        inputs.spark,
        [
            write_future_features,
            *[partial(write_train_partition, year) for year in years],
        ],
    )
    return run_store.finish(run_path, {**metadata, "columns": future_df.columns})


def read_future_features(spark: SparkSession, run: Run) -> DataFrame:
    """Read the future features of a completed run."""
    return spark.read.parquet(run.record["future_path"])


def read_train_features(
    spark: SparkSession, run: Run, start_date: date | None = None
) -> DataFrame:
    """Read the train features of a completed run, optionally only those on or after `start_date`."""
    df = spark.read.parquet(run.record["train_path"])
    if start_date:
        df = filter_from_date(df.filter(col("year") >= start_date.year), start_date)
    return df.withColumn("year", col("year").cast("smallint")).select(
        *run.record["columns"]
    )


def record_feature_run(
    inputs: Inputs, workspace: str, settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS
) -> DataFrame:
    """Save and return a feature run's dates, settings and counts.

    No features are computed, so this can run before the feature job.
    """
    timeline = infer_timeline(inputs.sales, inputs.requests_if_any, settings)
    df = inputs.sales
    if inputs.requests_if_any is not None:
        df = df.unionByName(inputs.requests, allowMissingColumns=True)
    start_dates_df = get_series_start_dates(df, timeline.first)
    series_df = with_exclusion_reason(
        start_dates_df, inputs.products, inputs.stores, inputs.traffic, timeline
    )
    metadata = (
        build_timeline_metadata(timeline, settings)
        | compute_panel_sizes(series_df, timeline, settings).first().asDict()
    )
    run_store = RunStore(inputs.spark, f"{workspace}/feature_sizes")
    run_store.finish(run_store.begin(), metadata)
    return create_small_df(inputs.spark, [metadata], RUN_SUMMARY_SCHEMA)
