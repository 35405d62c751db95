"""Densify sparse sales into daily time series, as packed arrays or a long-format panel with lags.

A series is an item-store pair. It runs from its first row within the timeline to the end of the
timeline, even if the item was discontinued. Missing days are filled with zero sales and no promotion.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, FeatureSettings
from shelfcast.functions.labels import alias_columns, series_id
from shelfcast.functions.units import log_target, net_units, sold_units
from shelfcast.operators.deliveries import union_sales_and_requests, filter_from_date
from shelfcast.operators.packing import (
    Daily,
    DailyAggregation,
    value_on_day,
    pack_days,
    unpack_days,
)
from shelfcast.operators.timeline import Timeline, infer_timeline
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY


def get_series_start_dates(df: DataFrame, date_from: date) -> DataFrame:
    """Return the earliest date on or after `date_from` for each series, as `first_date`."""
    return (
        filter_from_date(df, date_from)
        .groupBy(*SERIES_KEY)
        .agg(F.min("date").alias("first_date"))
    )


def pack_series(
    sales: DataFrame, requests: DataFrame | None, timeline: Timeline
) -> DataFrame:
    """Pack each series into one row with daily `units` (net of returns) and `promos` arrays."""
    df = (
        sales
        if requests is None
        else union_sales_and_requests(sales, requests, timeline.cutoff)
    )
    return pack_days(
        df.filter(col("date").between(timeline.first, timeline.last)),
        SERIES_KEY,
        timeline.last,
        units=Daily(net_units(), DailyAggregation.GREATEST_ID),
        promos=Daily(col("onpromotion"), DailyAggregation.GREATEST_ID),
    )


def build_net_history(
    sales: DataFrame,
    days: int | None = None,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Build a daily `units` array per series through the last sales date, keeping returns negative.

    `days` limits the arrays to a lookback window of at most that length. `first_date` still holds
    the actual start of the series.
    """
    return _build_history(sales, net_units(), days, settings)


def build_demand_history(
    sales: DataFrame,
    days: int | None = None,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Build the same history as `build_net_history`, with negative daily units clipped to zero."""
    return _build_history(sales, sold_units(), days, settings)


def _build_history(
    sales: DataFrame, units: Column, days: int | None, settings: FeatureSettings
) -> DataFrame:
    last_date = infer_timeline(sales, settings=settings).last
    daily_units = Daily(units, DailyAggregation.GREATEST_ID)
    return pack_days(
        filter_from_date(sales, settings.date_from),
        SERIES_KEY,
        last_date,
        days=days,
        units=daily_units,
    )


def observation_columns() -> dict[str, Column]:
    """Return the daily units, promotion flag and log target columns for unpacked series."""
    return {
        "unit_sales": value_on_day("units"),
        "onpromotion": value_on_day("promos"),
        "unit_sales_log1p": log_target(value_on_day("units")),
    }


def series_lag_columns(lags: Sequence[int]) -> dict[str, Column]:
    """Return sales and promotion (0 or 1) lag columns for unpacked series, null before the series starts."""
    return {
        f"{prefix}_lag_{lag}": value_on_day(array_col, lag).cast("float")
        for lag in lags
        for prefix, array_col in (("sales", "units"), ("promo", "promos"))
    }


def build_dense_panel(series: DataFrame) -> DataFrame:
    """Explode packed series into one row per series and day, with the log target."""
    series_days = unpack_days(series.withColumn("series_id", series_id()))
    return series_days.select(
        "series_id", *SERIES_DAY_KEY, *alias_columns(observation_columns())
    )


def build_lagged_panel(
    series: DataFrame, lags: Sequence[int] = DEFAULT_FEATURE_SETTINGS.lags
) -> DataFrame:
    """Explode packed series into one row per series and day, with sales and promotion lags."""
    return unpack_days(series).select(
        *SERIES_DAY_KEY, *alias_columns(series_lag_columns(lags))
    )
