"""Data quality checks for keys, referential integrity, late-arriving data and history coverage."""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    get,
    lit,
    when,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, FeatureSettings
from shelfcast.functions.arrays import count_at_most, literal_array
from shelfcast.functions.labels import alias_columns, null_to_false
from shelfcast.functions.units import nan_to_null
from shelfcast.operators.holidays import FLAG_TYPES, LOCALE_COLUMNS
from shelfcast.operators.lookups import left_join_aggregate
from shelfcast.operators.series import get_series_start_dates
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY, STORE_DAY_KEY


def run_input_checks(
    sales: DataFrame,
    requests: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    traffic: DataFrame,
    holidays: DataFrame,
) -> DataFrame:
    """Run the data quality checks and return one row per check with its violation count."""
    series_keys = sales.select(*SERIES_KEY).union(requests.select(*SERIES_KEY))
    checks = [
        _check_sales(sales),
        _check_requests(requests, sales),
        _count_violations(
            _find_unmatched_keys(series_keys, products, "item_nbr"),
            unlisted_items=count("*"),
        ),
        _count_violations(
            _find_unmatched_keys(series_keys, stores, "store_nbr"),
            unlisted_stores=count("*"),
        ),
        _check_traffic(traffic),
        _count_violations(
            _find_unmatched_keys(
                stores, traffic.dropna(subset="transactions"), "store_nbr"
            ),
            stores_without_traffic=count("*"),
        ),
        _check_holidays(holidays),
    ]
    return reduce(DataFrame.union, checks).withColumn("passed", col("violations") == 0)


def _count_violations(df: DataFrame, **count_exprs: Column) -> DataFrame:
    totals = df.agg(
        *alias_columns(
            {name: coalesce(expr, lit(0)) for name, expr in count_exprs.items()}
        )
    )
    return totals.unpivot([], list(count_exprs), "check_name", "violations")


def _find_unmatched_keys(
    df: DataFrame, reference_df: DataFrame, join_key: str
) -> DataFrame:
    return (
        df.select(join_key)
        .distinct()
        .join(reference_df.select(join_key).distinct(), join_key, "left_anti")
    )


def _check_sales(sales: DataFrame) -> DataFrame:
    per_id = sales.groupBy(*SERIES_DAY_KEY, "id").agg(
        count("*").alias("copies"), F.max(nan_to_null()).alias("units")
    )
    per_key = per_id.groupBy(*SERIES_DAY_KEY).agg(
        count("*").alias("ids"),
        F.sum(col("copies") - 1).alias("repeats"),
        count_if(col("units").isNull()).alias("missing"),
        count_if(col("units") < 0).alias("negative"),
    )
    return _count_violations(
        per_key,
        sales_repeats=F.sum("repeats"),
        sales_conflicts=count_if(col("ids") > 1),
        sales_missing_units=F.sum("missing"),
        sales_negative_units=F.sum("negative"),
    )


def _check_requests(requests: DataFrame, sales: DataFrame) -> DataFrame:
    per_key = requests.groupBy(*SERIES_DAY_KEY).agg(count("*").alias("ids"))
    overlaps_history = col("date") <= sales.agg(F.max("date")).scalar()
    return _count_violations(
        per_key,
        request_conflicts=count_if(col("ids") > 1),
        requests_in_history=F.sum(when(overlaps_history, col("ids"))),
    )


def _check_traffic(traffic: DataFrame) -> DataFrame:
    per_row = traffic.groupBy(*STORE_DAY_KEY, "transactions").agg(
        count("*").alias("copies")
    )
    per_day = per_row.groupBy(*STORE_DAY_KEY).agg(
        F.sum(col("copies") - 1).alias("repeats"), count("transactions").alias("counts")
    )
    return _count_violations(
        per_day,
        traffic_repeats=F.sum("repeats"),
        traffic_conflicts=count_if(col("counts") > 1),
    )


def _check_holidays(holidays: DataFrame) -> DataFrame:
    known_types = [name for types in FLAG_TYPES.values() for name in types]
    return _count_violations(
        holidays,
        holiday_bad_type=count_if(~null_to_false(col("type").isin(known_types))),
        holiday_bad_locale=count_if(
            ~null_to_false(col("locale").isin(*LOCALE_COLUMNS))
        ),
    )


def compute_arrival_delays(
    sales: DataFrame, horizon: int = DEFAULT_FEATURE_SETTINGS.horizon
) -> DataFrame:
    """Count late-arriving and restated sales rows per store, using `id` as the arrival order.

    A row's delay is measured against the high-water mark: the latest date seen when the row arrived.
    Computing that running maximum directly would require a global sort. Since it can only advance at
    a date's first id, we collect those change points (at most one per day) and search them for each row.
    """
    high_water_marks: list[tuple[int, date]] = []
    for first_id, day in sorted(
        sales.groupBy("date")
        .agg(F.min("id").alias("id"))
        .select("id", "date")
        .collect()
    ):
        if not high_water_marks or day > high_water_marks[-1][1]:
            high_water_marks.append((first_id, day))
    mark_ids = literal_array([first_id for first_id, _ in high_water_marks], "bigint")
    mark_dates = literal_array([day for _, day in high_water_marks], "date")
    latest_seen_date = get(
        mark_dates, count_at_most(mark_ids, col("id"), len(high_water_marks)) - 1
    )

    delays = (
        sales.select(*SERIES_DAY_KEY, "id")
        .distinct()
        .withColumn("delay", datediff(latest_seen_date, "date"))
    )
    return delays.groupBy("store_nbr").agg(
        count("*").alias("n_rows"),
        (count("*") - count_distinct("item_nbr", "date")).alias("n_restatements"),
        count_if(col("delay") > 0).alias("n_late"),
        count_if(col("delay") > horizon).alias("n_beyond_horizon"),
        F.max("delay").alias("max_delay"),
    )


def classify_history_coverage(
    requests: DataFrame,
    sales: DataFrame,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Classify each requested series by lag coverage (full or short), or as a new item, store or pair."""
    cutoff = lit(requests.agg(F.min("date")).first()[0]).cast("date")
    start_dates = get_series_start_dates(
        sales.filter(col("date") < cutoff), settings.date_from
    )
    requested_series = (
        requests.groupBy(*SERIES_KEY)
        .agg(count("*").alias("n_requests"), count_distinct("date").alias("n_dates"))
        .join(start_dates, SERIES_KEY, "left")
    )
    for key, name in (("item_nbr", "item_start"), ("store_nbr", "store_start")):
        requested_series = left_join_aggregate(
            requested_series,
            start_dates.groupBy(key).agg(F.min("first_date").alias(name)),
            key,
        )

    history_days = coalesce(datediff(cutoff, "first_date"), lit(0))
    coverage = (
        when(history_days >= settings.warm_up, "full")
        .when(history_days > 0, "short")
        .when(col("item_start").isNull(), "new_item")
        .when(col("store_start").isNull(), "new_store")
        .otherwise("new_pair")
    )
    return requested_series.select(
        *SERIES_KEY,
        "n_requests",
        "n_dates",
        history_days.alias("history_days"),
        coverage.alias("coverage")
    )
