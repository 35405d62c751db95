"""Low-cost approximate statistics for sizing a run, computed from fixed-size mergeable sketches."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS
from shelfcast.functions.calendar import month_start
from shelfcast.functions.labels import null_to_false
from shelfcast.operators.deliveries import current_sales, filter_from_date
from shelfcast.operators.lookups import with_family_and_weight
from shelfcast.sources.schemas import SERIES_KEY

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
PERCENTILES = (25, 50, 75, 95, 99)
# Per-partition item sketches are merged in groups to avoid a single-task bottleneck. Each group reports its top
# items, so an item's count error is at most 3.5 / MAX_TRACKED_ITEMS + 1 / MAX_REPORTED_ITEMS of the total rows.
SKETCH_MERGE_GROUPS = 256
MAX_TRACKED_ITEMS = 10_000
MAX_REPORTED_ITEMS = 2000


def estimate_active_series(
    sales: DataFrame,
    products: DataFrame,
    date_from: date = DEFAULT_FEATURE_SETTINGS.date_from,
) -> DataFrame:
    """Estimate distinct series, items and stores per family and month, plus cumulative distinct series."""
    series_months = (
        filter_from_date(sales, date_from)
        .select(*SERIES_KEY, month_start().alias("month_start"))
        .distinct()
    )
    sketch_inputs = {
        "n_series": xxhash64(*SERIES_KEY),
        "n_items": col("item_nbr"),
        "n_stores": col("store_nbr"),
    }
    sketches = (
        with_family_and_weight(series_months, products)
        .groupBy("family", "month_start")
        .agg(
            *[
                hll_sketch_agg(expr, HLL_LOG_REGISTERS).alias(name)
                for name, expr in sketch_inputs.items()
            ]
        )
    )
    cumulative_sketch = hll_union_agg("n_series").over(
        Window.partitionBy("family").orderBy("month_start")
    )
    return sketches.withColumn("series_to_date", cumulative_sketch).select(
        "family",
        "month_start",
        *[
            hll_sketch_estimate(name).alias(name)
            for name in (*sketch_inputs, "series_to_date")
        ],
    )


def estimate_sales_quantiles(
    sales: DataFrame,
    products: DataFrame,
    date_from: date = DEFAULT_FEATURE_SETTINGS.date_from,
) -> DataFrame:
    """Estimate the `PERCENTILES` of recorded daily units by family and promotion status."""
    recorded_sales = current_sales(filter_from_date(sales, date_from)).dropna(
        subset="unit_sales"
    )
    quantiles = percentile_approx(
        "unit_sales", [percent / 100 for percent in PERCENTILES], QUANTILE_ACCURACY
    )
    return (
        with_family_and_weight(recorded_sales, products)
        .groupBy("family", null_to_false("onpromotion").alias("onpromotion"))
        .agg(
            count("*").alias("n_rows"),
            *[
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(PERCENTILES)
            ],
        )
    )


def estimate_heavy_hitters(
    sales: DataFrame,
    min_share: float = 0.0025,
    date_from: date = DEFAULT_FEATURE_SETTINGS.date_from,
) -> DataFrame:
    """Estimate which items have at least `min_share` of the raw rows, in one scan that shuffles only sketches."""
    top_items_by_group = (
        filter_from_date(sales, date_from)
        .withColumn("merge_group", spark_partition_id() % SKETCH_MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k",
                "item_nbr",
                lit(MAX_REPORTED_ITEMS),
                lit(MAX_TRACKED_ITEMS),
            ).alias("top"),
            count("*").alias("n_rows"),
        )
    )
    merged = top_items_by_group.agg(
        flatten(collect_list("top")).alias("top"), F.sum("n_rows").alias("total_rows")
    )
    return (
        merged.select(inline("top"), "total_rows")
        .groupBy(col("item").alias("item_nbr"))
        .agg(F.sum("count").alias("est_rows"), F.max("total_rows").alias("total_rows"))
        .filter(col("est_rows") >= min_share * col("total_rows"))
    )
