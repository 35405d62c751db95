"""Deduplicate sales deliveries, including restated records, to one row per item, store and date.

The latest record is selected by hash aggregation rather than a window function, so map-side partial
aggregation reduces any number of duplicates of a key to a single row per task.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    shiftrightunsigned,
    when,
    xxhash64,
)

from shelfcast.functions.labels import null_to_false
from shelfcast.functions.units import nan_to_null, net_units
from shelfcast.sources.schemas import SERIES_DAY_KEY

SALE_COLUMNS = ("date", "store_nbr", "item_nbr", "id", "unit_sales", "onpromotion")


def filter_from_date(df: DataFrame, start_date: date) -> DataFrame:
    """Return rows dated on or after `start_date`."""
    return df.filter(col("date") >= lit(start_date))


def current_sales(sales: DataFrame) -> DataFrame:
    """Return the latest record (highest id) for each item, store and date, converting NaN units to null."""
    latest_sales = sales.groupBy(*SERIES_DAY_KEY).agg(
        F.max("id").alias("id"),
        max_by(nan_to_null(), "id").alias("unit_sales"),
        max_by("onpromotion", "id").alias("onpromotion"),
    )
    return latest_sales.select(*SALE_COLUMNS)


def normalized_value_columns() -> list[Column]:
    """Return the sales value columns normalized for comparison, with no nulls, NaN or negative zero."""
    return [
        (net_units() + lit(0).cast("float")).alias("unit_sales"),
        null_to_false("onpromotion").alias("onpromotion"),
    ]


def aggregate_sale_versions(df: DataFrame) -> DataFrame:
    """Return `n_lines`, `n_versions` and the sale values per item, store and date. Values are null if versions conflict."""
    versions = df.groupBy(*SERIES_DAY_KEY, *normalized_value_columns()).count()
    return versions.groupBy(*SERIES_DAY_KEY).agg(
        F.sum("count").alias("n_lines"),
        count("*").alias("n_versions"),
        *[
            when(count("*") == 1, F.max(name)).alias(name)
            for name in ("unit_sales", "onpromotion")
        ],
    )


def ensure_ids(df: DataFrame) -> DataFrame:
    """Generate a surrogate id per key for sales without ids. Raise ValueError if a key has conflicting rows."""
    conflict = aggregate_sale_versions(df).filter("n_versions > 1").first()
    if conflict:
        key_description = (
            f"item {conflict.item_nbr} in store {conflict.store_nbr} on {conflict.date}"
        )
        raise ValueError(
            f"the sales have no id column to choose between the different rows of {key_description}"
        )
    return df.withColumn("id", shiftrightunsigned(xxhash64(*SERIES_DAY_KEY), 1))


def union_sales_and_requests(
    sales: DataFrame, requests: DataFrame, first_request_date: date
) -> DataFrame:
    """Union sales with the requests that have no matching sale. If `requests` lacks `unit_sales`, use 0 as a placeholder."""
    if "unit_sales" not in requests.columns:
        requests = requests.withColumn("unit_sales", lit(0).cast("float"))
    existing_keys = (
        filter_from_date(sales, first_request_date).select(*SERIES_DAY_KEY).distinct()
    )
    return sales.unionByName(requests.join(existing_keys, SERIES_DAY_KEY, "left_anti"))
