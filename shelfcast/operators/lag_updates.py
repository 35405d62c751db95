"""Incremental updates to the lag table, avoiding a full rebuild.

The table stores each day's units and promotion flag, so an update needs no other history.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    least,
    lit,
    when,
    zip_with,
)

from shelfcast.functions.labels import alias_columns, null_to_false
from shelfcast.functions.units import net_units
from shelfcast.operators.deliveries import current_sales
from shelfcast.operators.packing import (
    Daily,
    DailyAggregation,
    value_on_day,
    pack_days,
    unpack_days,
)
from shelfcast.operators.series import series_lag_columns
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY

BASE_COLUMNS = [*SERIES_DAY_KEY, "unit_sales", "onpromotion"]


def _lag_table_columns(lags: Sequence[int]) -> list[Column | str]:
    value_columns = {
        "unit_sales": value_on_day("units"),
        "onpromotion": value_on_day("promos"),
        **series_lag_columns(lags),
    }
    return [*SERIES_DAY_KEY, *alias_columns(value_columns)]


def build_lag_table(series: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Build the full lag table from packed series."""
    return unpack_days(series).select(*_lag_table_columns(lags))


def get_required_dates(day: date, lags: Sequence[int]) -> list[date]:
    """Return the stored dates needed to build `day`: the previous day, which lists the series, and one per lag."""
    return [day - timedelta(lag) for lag in {1, *lags}]


def build_next_day_rows(
    lag_table: DataFrame, sales: DataFrame, day: date, lags: Sequence[int]
) -> DataFrame:
    """Build the rows for `day` from its sales and a lag table that ends on the previous day."""
    history = lag_table.filter(col("date").isin(get_required_dates(day, lags))).select(
        *BASE_COLUMNS
    )
    day_sales = current_sales(sales.filter(col("date") == lit(day))).select(
        *BASE_COLUMNS
    )

    def lagged_value(name: str, lag_days: int = 0) -> Column:
        return F.max(when(col("date") == lit(day - timedelta(lag_days)), col(name)))

    return (
        history.union(day_sales)
        .groupBy(*SERIES_KEY)
        .agg(
            lit(day).alias("date"),
            net_units(lagged_value("unit_sales")).alias("unit_sales"),
            null_to_false(lagged_value("onpromotion")).alias("onpromotion"),
            *[
                lagged_value(name, lag).cast("float").alias(f"{prefix}_lag_{lag}")
                for lag in lags
                for prefix, name in (("sales", "unit_sales"), ("promo", "onpromotion"))
            ],
        )
    )


def apply_series_corrections(
    lag_table: DataFrame, corrections: DataFrame, last_date: date
) -> DataFrame:
    """Upsert corrections into a lag table's series and return them packed up to `last_date`.

    The previously stored values are kept in `old_units` and `old_promos`.
    """

    def pack_with_prefix(df: DataFrame, prefix: str) -> DataFrame:
        value_columns = {
            f"{prefix}_units": net_units(),
            f"{prefix}_promos": null_to_false("onpromotion"),
        }
        array_specs = {
            name: Daily(value, fill_gaps=False) for name, value in value_columns.items()
        }
        packed = pack_days(df, SERIES_KEY, last_date, **array_specs)
        return packed.withColumnRenamed("first_date", f"{prefix}_first").drop(
            "last_date"
        )

    def merge_arrays(array_name: str, fill_value: Column) -> Column:
        versions = [
            coalesce(f"{prefix}_{array_name}", array()) for prefix in ("new", "old")
        ]
        return zip_with(
            *versions, lambda new, old: coalesce(new, old, fill_value)
        ).alias(array_name)

    joined = pack_with_prefix(lag_table, "old").join(
        pack_with_prefix(current_sales(corrections), "new"), SERIES_KEY, "full"
    )
    return joined.select(
        *SERIES_KEY,
        least("old_first", "new_first").alias("first_date"),
        lit(last_date).alias("last_date"),
        merge_arrays("units", lit(0).cast("float")),
        merge_arrays("promos", lit(False)),
        "old_units",
        "old_promos",
    )


def get_changed_rows(series: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Return the new or changed lag table rows from the output of `apply_series_corrections`.

    `change_kind` is 'insert' for new rows, 'update' if units or their lags changed, or 'promotion'
    if only promotion flags changed.
    """
    series = series.filter(
        ~col("units").eqNullSafe(col("old_units"))
        | (col("promos") != col("old_promos"))
    )

    def has_changed(array_name: str) -> Column:
        changes = [
            ~value_on_day(array_name, lag).eqNullSafe(
                value_on_day(f"old_{array_name}", lag)
            )
            for lag in (0, *lags)
        ]
        return greatest(*changes)

    change_kind = (
        when(value_on_day("old_units").isNull(), "insert")
        .when(has_changed("units"), "update")
        .when(has_changed("promos"), "promotion")
    )
    return (
        unpack_days(series)
        .select(*_lag_table_columns(lags), change_kind.alias("change_kind"))
        .dropna(subset="change_kind")
    )
