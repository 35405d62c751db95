"""Baseline forecasts that require no training, implemented as column expressions over packed history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    date_add,
    date_sub,
    element_at,
    explode,
    get,
    inline,
    lit,
    log1p,
    pmod,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, DAYS_PER_WEEK
from shelfcast.functions.arrays import array_sum
from shelfcast.functions.units import invert_log_target
from shelfcast.operators.lookups import left_join_aggregate, with_product_attributes
from shelfcast.operators.packing import length_in_days, with_rolling_sums
from shelfcast.session import checkpointed
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY

# Four-week lookback window for estimating demand levels and store shares.
BASELINE_WINDOW_DAYS = 4 * DAYS_PER_WEEK


def units_at(age: Column | int, array_col: str = "units") -> Column:
    """Return a series' units `age` days before its last date, or 0 if that is before the series starts."""
    return coalesce(get(array_col, age), lit(0.0))


def same_weekday_age(days_ahead: Column | int) -> Column:
    """Return the days (0 to 6) from the origin back to the latest date with the same weekday as `origin + days_ahead`."""
    return pmod(-lit(days_ahead), lit(DAYS_PER_WEEK))


def explode_horizon(history: DataFrame, horizon: int) -> DataFrame:
    """Explode each packed series into one row per `days_ahead` from 1 to `horizon`, with its forecast `date`."""
    exploded = history.withColumn("days_ahead", explode(sequence(lit(1), lit(horizon))))
    return exploded.withColumn("date", date_add("last_date", "days_ahead"))


def forecast_naive(
    history: DataFrame, horizon: int = DEFAULT_FEATURE_SETTINGS.horizon
) -> DataFrame:
    """Forecast by repeating the last day's value."""
    return explode_horizon(history, horizon).select(
        *SERIES_DAY_KEY, "days_ahead", units_at(0).alias("pred")
    )


def seasonal_naive(
    history: DataFrame, horizon: int = DEFAULT_FEATURE_SETTINGS.horizon
) -> DataFrame:
    """Forecast by repeating the latest value for the same weekday."""
    age = same_weekday_age(col("days_ahead"))
    return explode_horizon(history, horizon).select(
        *SERIES_DAY_KEY,
        "days_ahead",
        date_sub("last_date", age).alias("source_date"),
        units_at(age).alias("pred"),
    )


def forecast_croston(history: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Forecast intermittent daily demand as smoothed sale size over smoothed interval between sales (Croston, 1972)."""

    def build_state(
        selling_days: Column, size: Column, interval: Column, days_since_sale: Column
    ) -> Column:
        return struct(
            selling_days.alias("selling_days"),
            size.alias("sale_size"),
            interval.alias("sale_gap"),
            days_since_sale.alias("waited"),
        )

    def update_estimate(estimate: Column, observed: Column) -> Column:
        return coalesce((1 - alpha) * estimate + alpha * observed, observed)

    def update_state(state: Column, units: Column) -> Column:
        selling_days = state["selling_days"]
        size = state["sale_size"]
        interval = state["sale_gap"]
        days_since_sale = state["waited"] + 1
        state_after_sale = build_state(
            selling_days + 1,
            update_estimate(size, units),
            update_estimate(interval, days_since_sale),
            lit(0),
        )
        return when(units > 0, state_after_sale).otherwise(
            build_state(selling_days, size, interval, days_since_sale)
        )

    null_double = lit(None).cast("double")
    final_state = aggregate(
        reverse("units"),
        build_state(lit(0).cast("bigint"), null_double, null_double, lit(0)),
        update_state,
    )
    estimates = history.select(*SERIES_KEY, inline(array(final_state))).drop("waited")
    return estimates.withColumn(
        "pred", coalesce(col("sale_size") / col("sale_gap"), lit(0.0))
    )


def top_down(
    history: DataFrame, horizon: int = DEFAULT_FEATURE_SETTINGS.horizon
) -> DataFrame:
    """Forecast each item's chain-wide total by weekday and disaggregate it by each store's share of recent sales.

    `history` must be limited to the last `BASELINE_WINDOW_DAYS` days.
    """
    weekday_totals = [
        F.sum(
            sum(
                units_at(age)
                for age in range(offset, BASELINE_WINDOW_DAYS, DAYS_PER_WEEK)
            )
        )
        for offset in range(DAYS_PER_WEEK)
    ]
    item_totals = history.groupBy("item_nbr").agg(
        array(*weekday_totals).alias("item_week"),
        sum(weekday_totals).alias("item_units"),
    )
    series_totals = history.select(
        *SERIES_KEY, "last_date", array_sum("units").alias("series_units")
    )
    item_pred = get("item_week", same_weekday_age(col("days_ahead"))) / (
        BASELINE_WINDOW_DAYS // DAYS_PER_WEEK
    )
    share = coalesce(try_divide("series_units", "item_units"), lit(0.0))
    return explode_horizon(
        left_join_aggregate(series_totals, item_totals, "item_nbr"), horizon
    ).select(
        *SERIES_DAY_KEY,
        item_pred.alias("item_pred"),
        share.alias("store_share"),
        (item_pred * share).alias("pred"),
    )


def forecast_cold_start(
    requests: DataFrame, history: DataFrame, products: DataFrame
) -> DataFrame:
    """Forecast requests with no history from series of the same item, falling back to the family, then all series.

    `history` must be limited to the last `BASELINE_WINDOW_DAYS` days.
    """
    log_units = transform("units", lambda units: log1p(units))
    series = checkpointed(
        history.select(
            *SERIES_KEY,
            F.size("units").alias("days"),
            array_sum(log_units).alias("logs"),
        )
    )

    def aggregate_peers(basis: str) -> Column:
        peer_days = coalesce(F.sum("days"), lit(0))
        pred = coalesce(
            invert_log_target(try_divide(F.sum("logs"), peer_days)), lit(0.0)
        )
        summary = struct(
            lit(basis).alias("basis"), peer_days.alias("peer_days"), pred.alias("pred")
        )
        return summary.alias(f"{basis}_peers")

    cold_start_df = with_product_attributes(
        requests.join(series, SERIES_KEY, "left_anti"), products
    )
    cold_start_df = left_join_aggregate(
        cold_start_df,
        with_product_attributes(series, products)
        .groupBy("family")
        .agg(aggregate_peers("family")),
        "family",
    )
    cold_start_df = left_join_aggregate(
        cold_start_df,
        series.groupBy("item_nbr").agg(aggregate_peers("item")),
        "item_nbr",
    )
    peer_forecast = coalesce(
        "item_peers", "family_peers", series.agg(aggregate_peers("all")).scalar()
    )
    return cold_start_df.select("id", peer_forecast.alias("peers")).select(
        "id", "peers.*"
    )


def compute_demand_quantiles(
    history: DataFrame,
    horizon: int = DEFAULT_FEATURE_SETTINGS.horizon,
    percentiles: tuple[int, ...] = (10, 50, 90),
) -> DataFrame:
    """Compute exact percentiles of each series' rolling `horizon`-day totals."""
    rolling_sums = with_rolling_sums(
        history.filter(length_in_days() >= horizon), "units", [horizon]
    )
    sorted_totals = rolling_sums.withColumn(
        "totals",
        sort_array(F.slice(f"units_{horizon}", 1, length_in_days() - horizon + 1)),
    )

    def percentile(percent: int) -> Column:
        return element_at(
            "totals", ceil(F.size("totals") * percent / 100).cast("int")
        ).alias(f"p{percent}")

    return sorted_totals.select(
        *SERIES_KEY,
        F.size("totals").cast("bigint").alias("n_runs"),
        *map(percentile, percentiles),
    )
