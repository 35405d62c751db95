"""Effects of promotions, holidays, paydays and store traffic on demand."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS
from shelfcast.functions.calendar import days_since_payday
from shelfcast.functions.labels import alias_columns
from shelfcast.functions.units import sold_units
from shelfcast.operators.deliveries import current_sales, filter_from_date
from shelfcast.operators.holidays import (
    holiday_columns,
    with_national_holidays,
    with_regional_and_local_holidays,
)
from shelfcast.operators.lookups import left_join_aggregate, with_family_and_weight
from shelfcast.operators.packing import (
    Daily,
    DailyAggregation,
    value_on_day,
    pack_days,
    unpack_days,
)
from shelfcast.operators.timeline import Timeline
from shelfcast.operators.traffic import pack_traffic
from shelfcast.sources.schemas import SERIES_KEY

MIN_PAIRS = 3


def compute_promotion_uplift(
    sales: DataFrame, date_from: date = DEFAULT_FEATURE_SETTINGS.date_from
) -> DataFrame:
    """Compute each item's ratio of promoted units to baseline units.

    The baseline is what the same stores sell on an equal number of non-promoted days with sales.
    """
    is_promoted = col("onpromotion")
    units = col("unit_sales")
    series_stats = (
        current_sales(filter_from_date(sales, date_from))
        .filter(units > 0)
        .groupBy(*SERIES_KEY)
        .agg(
            count_if(is_promoted).alias("promo_days"),
            F.sum(when(is_promoted, units)).alias("promo_units"),
            avg(when(~is_promoted, units)).alias("usual_units"),
        )
        .dropna(subset=["promo_units", "usual_units"])
    )
    item_stats = series_stats.groupBy("item_nbr").agg(
        count("*").alias("n_stores"),
        F.sum("promo_days").alias("promo_days"),
        F.sum("promo_units").alias("promo_units"),
        F.sum(col("promo_days") * col("usual_units")).alias("expected_units"),
    )
    return item_stats.withColumn("uplift", col("promo_units") / col("expected_units"))


def _compute_family_means(daily_demand: DataFrame, day_category: Column) -> DataFrame:
    return daily_demand.groupBy("family", day_category).agg(
        count("*").alias("n_days"), avg("units").alias("mean_units")
    )


def compute_holiday_lift(
    history: DataFrame, products: DataFrame, stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Compute each family's mean demand on national, regional and local holidays relative to ordinary days."""
    enriched = left_join_aggregate(
        with_family_and_weight(history, products),
        with_regional_and_local_holidays(stores, holidays),
        "store_nbr",
    )
    daily_demand = unpack_days(with_national_holidays(enriched, holidays)).select(
        "family",
        value_on_day("units").alias("units"),
        *alias_columns(holiday_columns())
    )
    day_kind = (
        when(col("holiday_national") == 1, "national")
        .when(col("holiday_regional") == 1, "regional")
        .when(col("holiday_local") == 1, "local")
        .otherwise("ordinary")
    )
    means = _compute_family_means(daily_demand, day_kind.alias("day_kind"))
    baseline_mean = F.max(when(col("day_kind") == "ordinary", col("mean_units"))).over(
        Window.partitionBy("family")
    )
    return means.withColumn("lift", try_divide("mean_units", baseline_mean))


def compute_payday_lift(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each family's mean demand by days since the last payday, relative to its overall mean."""
    daily_demand = unpack_days(with_family_and_weight(history, products)).select(
        "family", "date", value_on_day("units").alias("units")
    )
    means = _compute_family_means(
        daily_demand, days_since_payday().alias("days_since_payday")
    )
    family_window = Window.partitionBy("family")
    overall_mean = F.sum(col("mean_units") * col("n_days")).over(family_window) / F.sum(
        "n_days"
    ).over(family_window)
    return means.withColumn("lift", try_divide("mean_units", overall_mean))


def compute_traffic_correlations(
    sales: DataFrame,
    traffic: DataFrame,
    timeline: Timeline,
    lags: Sequence[int] = (0, *DEFAULT_FEATURE_SETTINGS.lags),
) -> DataFrame:
    """Compute the correlation between daily units sold and lagged traffic, per store and lag."""
    daily_units = Daily(
        sold_units().cast("double"), DailyAggregation.SUM, fill_gaps=False
    )
    packed_sales = pack_days(
        current_sales(filter_from_date(sales, timeline.first)),
        ["store_nbr"],
        timeline.last,
        totals=daily_units,
    )
    packed_traffic = pack_traffic(traffic, timeline, precision="double").select(
        "store_nbr", "traffic"
    )
    pairs = (
        unpack_days(packed_sales.join(packed_traffic, "store_nbr"))
        .withColumn("lag_days", explode(lit(list(lags))))
        .select(
            "store_nbr",
            "lag_days",
            value_on_day("totals").alias("x"),
            value_on_day("traffic", "lag_days").alias("y"),
        )
        .dropna()
    )
    is_defined = (
        (count("*") >= MIN_PAIRS)
        & (F.min("x") < F.max("x"))
        & (F.min("y") < F.max("y"))
    )
    correlation = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    return pairs.groupBy("store_nbr", "lag_days").agg(
        count("*").alias("n_pairs"), when(is_defined, correlation).alias("correlation")
    )
