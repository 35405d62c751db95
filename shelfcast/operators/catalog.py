"""Sales table summaries: per-series statistics, top items, and weekly totals by location."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    count_if,
    datediff,
    desc,
    expr,
    grouping,
    lit,
    max_by,
    row_number,
    shiftright,
    try_divide,
    unix_date,
    when,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS
from shelfcast.functions.calendar import week_start
from shelfcast.functions.labels import (
    null_to_all,
    null_to_false,
    null_to_unknown,
    series_id,
)
from shelfcast.functions.units import net_units, returned_units, sold_units
from shelfcast.operators.deliveries import current_sales, filter_from_date
from shelfcast.operators.lookups import with_store_attributes
from shelfcast.operators.timeline import Timeline
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY

DEFAULT_TOP_ITEMS = 1000
# Broadcast rankings of up to this many items (about 20 bytes each); above that, Spark chooses the join strategy.
MAX_BROADCAST_ITEMS = 100_000


def summarize_series(sales: DataFrame, timeline: Timeline) -> DataFrame:
    """Return the start date, last sale date, volume and sparsity of each series."""
    has_sale = sold_units() > 0
    n_days = datediff(lit(timeline.last), F.min("date")) + 1
    summary = (
        current_sales(filter_from_date(sales, timeline.first))
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("date").alias("first_date"),
            F.max(when(has_sale, col("date"))).alias("last_sale_date"),
            n_days.alias("n_days"),
            count_if(has_sale).alias("selling_days"),
            count_if("onpromotion").alias("promo_days"),
            F.sum(sold_units()).alias("sold_units"),
            F.sum(returned_units()).alias("returned_units"),
            try_divide(n_days, count_if(has_sale)).alias("mean_interval"),
        )
    )
    return summary.select(series_id().alias("series_id"), "*")


def filter_top_items(
    df: DataFrame, sales: DataFrame, n_items: int = DEFAULT_TOP_ITEMS
) -> DataFrame:
    """Filter `df` to the items with the most distinct store-days in `sales`, adding `item_rows` and `item_rank`.

    Ties are broken by ascending item number.
    """
    sort_cols = [desc("item_rows"), "item_nbr"]
    # Encode dates in a 64-bit bitmap, so up to 64 days of a series aggregate into one row before the shuffle.
    top_items = (
        sales.groupBy(*SERIES_KEY, shiftright(unix_date("date"), 6))
        .agg(expr("bit_or(shiftleft(1L, unix_date(date) & 63))").alias("days"))
        .groupBy("item_nbr")
        .agg(
            expr(
                "coalesce(sum(bit_count(days)) FILTER (WHERE store_nbr IS NOT NULL), 0)"
            ).alias("item_rows")
        )
        .orderBy(*sort_cols)
        .limit(n_items)
        .withColumn("item_rank", row_number().over(Window.orderBy(*sort_cols)))
    )
    return df.join(
        broadcast(top_items) if n_items <= MAX_BROADCAST_ITEMS else top_items,
        "item_nbr",
    )


def get_top_item_sales(
    sales: DataFrame,
    n_items: int = DEFAULT_TOP_ITEMS,
    date_from: date = DEFAULT_FEATURE_SETTINGS.date_from,
) -> DataFrame:
    """Return deduplicated sales for the top items. Only their rows are shuffled for deduplication."""
    sales = filter_from_date(sales, date_from)
    top_item_sales = filter_top_items(sales, sales, n_items)
    return (
        top_item_sales.groupBy(*SERIES_DAY_KEY, "item_rows", "item_rank")
        .agg(
            max_by(net_units(), "id").alias("unit_sales"),
            max_by(null_to_false("onpromotion"), "id").alias("onpromotion"),
        )
        .select(*SERIES_DAY_KEY, "unit_sales", "onpromotion", "item_rows", "item_rank")
    )


def compute_weekly_totals(
    sales: DataFrame,
    stores: DataFrame,
    date_from: date = DEFAULT_FEATURE_SETTINGS.date_from,
) -> DataFrame:
    """Compute weekly unit totals and distinct store and item counts at city, state and chain level."""
    measures = {
        "sold_units": sold_units(),
        "promo_units": when(col("onpromotion"), sold_units()).otherwise(0),
        "returned_units": returned_units(),
    }
    weekly_sales = (
        current_sales(filter_from_date(sales, date_from))
        .groupBy(week_start().alias("week_start"), *SERIES_KEY)
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    )
    with_location = with_store_attributes(weekly_sales, stores).withColumns(
        {"state": null_to_unknown("state"), "city": null_to_unknown("city")}
    )
    group_cols = ["week_start", "state", "city"]
    grain = (
        when(grouping("state") == 1, "chain")
        .when(grouping("city") == 1, "state")
        .otherwise("city")
    )
    totals = with_location.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        grain.alias("grain"),
        *[F.sum(name).alias(name) for name in measures],
        count_distinct("store_nbr").alias("n_stores"),
        count_distinct("item_nbr").alias("n_items"),
    )
    return totals.withColumns(
        {"state": null_to_all("state"), "city": null_to_all("city")}
    ).select("week_start", "grain", "state", "city", *measures, "n_stores", "n_items")
