"""Demand series patterns: trailing averages, weekly seasonality, autocorrelation and zero-sales runs.

All functions take the packed output of `build_demand_history`.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_prepend,
    avg,
    col,
    collect_set,
    count,
    date_sub,
    flatten,
    inline_outer,
    least,
    lit,
    min_by,
    pandas_udf,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    weekday,
    when,
    zip_with,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, DAYS_PER_WEEK
from shelfcast.functions.arrays import count_at_most
from shelfcast.operators.lookups import left_join_aggregate, with_family_and_weight
from shelfcast.operators.packing import (
    Daily,
    DailyAggregation,
    length_in_days,
    value_on_day,
    pack_days,
    unpack_days,
    with_rolling_sums,
)
from shelfcast.session import checkpointed
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY


def _selling_ages() -> Column:
    return array_compact(transform("units", lambda units, age: when(units > 0, age)))


def _days_since_sale() -> Column:
    """Return an array aligned with `units` of days since the last sale (0 on a sale day). Requires `selling_ages`."""

    def days_since_sequence(next_sale_age: Column, sale_age: Column) -> Column:
        return sequence(sale_age - next_sale_age - 1, lit(0))

    return flatten(
        array_compact(
            zip_with(
                array_prepend("selling_ages", -1), "selling_ages", days_since_sequence
            )
        )
    )


def _compute_item_rolling_means(history: DataFrame, span: int) -> DataFrame:
    """Compute each item's `item_means` array: the rolling `span`-day mean over all of its series-days."""
    # Stores are summed map-side, so each item is one packed row regardless of how many stores sell it.
    items = pack_days(
        unpack_days(history),
        ["item_nbr"],
        col("last_date"),
        item_units=Daily(value_on_day("units"), DailyAggregation.SUM),
        item_days=Daily(lit(1), DailyAggregation.SUM),
    )
    rolling_sums = with_rolling_sums(
        with_rolling_sums(items, "item_units", [span]), "item_days", [span]
    )
    means = zip_with(
        f"item_units_{span}", f"item_days_{span}", lambda units, days: units / days
    )
    return rolling_sums.select("item_nbr", means.alias("item_means"))


def trailing_averages(
    history: DataFrame,
    horizon: int = DEFAULT_FEATURE_SETTINGS.horizon,
    spans: Sequence[int] = (7, 28, 120),
    item_span: int = 28,
) -> DataFrame:
    """Compute demand statistics for every series-day as of `horizon` days earlier.

    These are the series' trailing means and days since its last sale, and the item's mean across all stores.
    """
    history = checkpointed(history)
    series = (
        with_rolling_sums(
            left_join_aggregate(
                history, _compute_item_rolling_means(history, item_span), "item_nbr"
            ),
            "units",
            spans,
        )
        .withColumn("selling_ages", _selling_ages())
        .withColumn("idle_days", _days_since_sale())
    )
    available_days = length_in_days() - col("age") - horizon
    return unpack_days(series).select(
        *SERIES_DAY_KEY,
        *[
            try_divide(
                value_on_day(f"units_{span}", horizon), least(available_days, lit(span))
            ).alias(f"mean_{span}")
            for span in spans
        ],
        value_on_day("idle_days", horizon).alias("days_since_sale"),
        value_on_day("item_means", horizon).alias(f"item_mean_{item_span}"),
    )


def compute_weekday_indices(history: DataFrame) -> DataFrame:
    """Compute a seasonal index per series and weekday: the mean ratio of units to the centred weekly mean."""
    half_window = DAYS_PER_WEEK // 2
    # Days outside the series are null, so the trend is null for any window that includes one.
    trend = (
        sum(
            value_on_day("units", offset).cast("double")
            for offset in range(-half_window, half_window + 1)
        )
        / DAYS_PER_WEEK
    )
    ratio = try_divide(value_on_day("units"), trend)
    return (
        unpack_days(history)
        .select(*SERIES_KEY, weekday("date").alias("day_of_week"), ratio.alias("ratio"))
        .groupBy(*SERIES_KEY, "day_of_week")
        .agg(count("ratio").alias("n_days"), avg("ratio").alias("seasonal_index"))
        .where(col("n_days") > 0)
    )


def _lag_product_sums(max_lag: int) -> Column:
    """Return each series' sums of z[t] * z[t - lag], starting at lag 0, where z is the centred log1p of units."""

    def compute_lag_products(units: np.ndarray) -> np.ndarray:
        log_units = np.log1p(units.astype(np.float64))
        # Shift by the first value so a constant series is exactly 0; centring alone would leave rounding error.
        shifted = log_units - log_units[0]
        centred = shifted - shifted.mean()
        return np.correlate(np.pad(centred, (0, min(max_lag, len(units) - 1))), centred)

    @pandas_udf("array<double>")
    def lag_products(units: pd.Series) -> pd.Series:
        return units.map(compute_lag_products)

    return lag_products("units")


def compute_family_autocorrelation(
    history: DataFrame,
    products: DataFrame,
    max_lag: int = DEFAULT_FEATURE_SETTINGS.warm_up,
) -> DataFrame:
    """Compute the pooled autocorrelation of log demand per family and lag, without materializing the pairs."""
    series = with_family_and_weight(history, products).select(
        "family",
        size("units").alias("n_days"),
        _lag_product_sums(max_lag).alias("products"),
    )
    pooled = (
        series.select(
            "family",
            "n_days",
            posexplode_outer("products").alias("lag_days", "product"),
        )
        .groupBy("family", "lag_days")
        .agg(
            F.sum(col("n_days") - col("lag_days")).alias("n_pairs"),
            F.sum("product").alias("product"),
        )
    )
    sum_of_squares = min_by("product", "lag_days").over(Window.partitionBy("family"))
    return pooled.select(
        "family",
        "lag_days",
        "n_pairs",
        try_divide("product", sum_of_squares).alias("autocorrelation"),
    ).where(col("lag_days") > 0)


def find_zero_runs(
    history: DataFrame, traffic: DataFrame, min_days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Find maximal zero-demand runs of at least `min_days`, and count the days the store was open in each."""
    # Each end of a run is bounded by a day with sales or by a boundary of the series.
    runs = zip_with(
        array_prepend("selling_ages", -1),
        array_append("selling_ages", size("units")),
        lambda next_sale_age, prev_sale_age: struct(
            date_sub("last_date", prev_sale_age - 1).alias("run_start"),
            date_sub("last_date", next_sale_age + 1).alias("run_end"),
            (prev_sale_age - next_sale_age - 1).alias("n_days"),
        ),
    )
    series = history.withColumn("selling_ages", _selling_ages()).select(
        *SERIES_KEY,
        "last_date",
        F.filter(runs, lambda run: run["n_days"] >= min_days).alias("runs"),
    )
    store_open_dates = (
        traffic.where(col("transactions") > 0)
        .groupBy("store_nbr")
        .agg(sort_array(collect_set("date")).alias("open_dates"))
    )
    open_dates = col("open_dates")
    open_days = count_at_most(open_dates, col("run_end")) - count_at_most(
        open_dates, date_sub("run_start", 1)
    )
    return (
        left_join_aggregate(series, store_open_dates, "store_nbr")
        .select("*", inline_outer("runs"))
        .dropna(subset="n_days")
        .select(
            *SERIES_KEY,
            "run_start",
            "run_end",
            "n_days",
            open_days.alias("open_days"),
            (col("run_end") == col("last_date")).alias("ongoing"),
        )
    )
