"""The feature table: keys, observations, holidays, calendar, lags, and item and store attributes.

All joins run while each series is still a single packed row. The wide daily
rows are generated in the write stage and are never shuffled or sorted.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, get, greatest, lit, when

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, FeatureSettings
from shelfcast.functions.calendar import calendar_features
from shelfcast.functions.labels import alias_columns, null_to_false, series_id
from shelfcast.functions.units import net_units
from shelfcast.operators.deliveries import filter_from_date
from shelfcast.operators.holidays import (
    holiday_columns,
    with_national_holidays,
    with_regional_and_local_holidays,
)
from shelfcast.operators.lookups import (
    left_join_aggregate,
    with_product_attributes,
    with_store_attributes,
)
from shelfcast.operators.packing import (
    Daily,
    DailyAggregation,
    value_on_day,
    pack_days,
    unpack_days,
)
from shelfcast.operators.series import observation_columns, series_lag_columns
from shelfcast.operators.timeline import ONE_DAY, Timeline
from shelfcast.operators.traffic import pack_traffic, traffic_lag_columns
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY

FEATURE_KEYS = ["series_id", "store_nbr", "item_nbr", "date"]
ATTRIBUTE_COLUMNS = ["family", "class", "perishable", "type", "cluster"]


def enrich_stores(
    stores: DataFrame, traffic: DataFrame, holidays: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return one row per store with its attributes, holidays and packed traffic."""
    packed_traffic = pack_traffic(traffic, timeline).select("store_nbr", "traffic")
    return with_regional_and_local_holidays(stores, holidays).join(
        packed_traffic, "store_nbr", "full"
    )


def enrich_series(
    series: DataFrame,
    products: DataFrame,
    enriched_stores: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Add item attributes, enriched store columns and national holidays to packed series."""
    enriched_series = with_national_holidays(
        left_join_aggregate(
            with_product_attributes(series, products), enriched_stores, "store_nbr"
        ),
        holidays,
    )
    return enriched_series.withColumn("has_traffic", get("traffic", 0).isNotNull())


def missing_attribute_reason() -> Column:
    """Return why a series is excluded from training ('item', 'store' or 'traffic'), or null if it is not."""
    return (
        when(col("family").isNull() | col("class").isNull(), "item")
        .when(col("type").isNull() | col("cluster").isNull(), "store")
        .when(~null_to_false("has_traffic"), "traffic")
    )


def compute_train_features(
    enriched_series: DataFrame,
    timeline: Timeline,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
    start_date: date | None = None,
    end_date: date = date.max,
) -> DataFrame:
    """Build the null-free feature rows before the cut-off, optionally limited by `start_date` and `end_date`.

    Nulls come from missing attributes and from lags that precede the start of a series. Both are known
    per series, so incomplete rows are never generated.
    """
    first_usable_date = greatest(
        date_add("first_date", settings.warm_up), lit(start_date or timeline.first)
    )
    complete_series = enriched_series.filter(missing_attribute_reason().isNull())
    return _build_feature_rows(
        complete_series,
        settings,
        first_usable_date,
        min(end_date, timeline.cutoff - ONE_DAY),
    )


def compute_future_features(
    enriched_series: DataFrame,
    timeline: Timeline,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Build all feature rows from the cut-off onwards, filling missing numeric features with 0."""
    features = _build_feature_rows(
        enriched_series, settings, lit(timeline.cutoff), timeline.last
    )
    nullable_columns = [name for name in features.columns if "_lag_" in name] + [
        "class",
        "cluster",
    ]
    filled = features.fillna(0, nullable_columns)
    return filled.withColumn("unit_sales_log1p", col("unit_sales_log1p").cast("float"))


def _build_feature_rows(
    enriched_series: DataFrame,
    settings: FeatureSettings,
    start_date: Column,
    end_date: date,
) -> DataFrame:
    lag_columns = series_lag_columns(settings.lags) | traffic_lag_columns(settings.lags)
    daily_columns = (
        observation_columns() | holiday_columns() | calendar_features() | lag_columns
    )
    series_days = unpack_days(
        enriched_series.withColumn("series_id", series_id()), start_date, end_date
    )
    return series_days.select(
        *FEATURE_KEYS, *alias_columns(daily_columns), *ATTRIBUTE_COLUMNS
    )


def build_enriched_sales(
    sales: DataFrame, products: DataFrame, stores: DataFrame, timeline: Timeline
) -> DataFrame:
    """Enrich recorded sales with calendar, item and store attributes, without filling missing dates."""
    series = pack_days(
        filter_from_date(sales, timeline.first),
        SERIES_KEY,
        timeline.last,
        units=Daily(net_units(), DailyAggregation.GREATEST_ID, fill_gaps=False),
        promos=Daily(col("onpromotion"), DailyAggregation.GREATEST_ID),
    )
    daily_columns = {
        "unit_sales": value_on_day("units"),
        "onpromotion": value_on_day("promos"),
        **calendar_features(),
    }
    return (
        unpack_days(
            with_store_attributes(with_product_attributes(series, products), stores)
        )
        .select(
            *SERIES_DAY_KEY,
            *alias_columns(daily_columns),
            *ATTRIBUTE_COLUMNS,
            "city",
            "state"
        )
        .dropna(subset="unit_sales")
    )
