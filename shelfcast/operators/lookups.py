"""Many-to-one joins that attach item and store attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.functions.labels import null_to_false, null_to_unknown
from shelfcast.functions.metrics import perishable_weight


def left_join_aggregate(
    df: DataFrame, aggregated: DataFrame, join_keys: str | Sequence[str]
) -> DataFrame:
    """Left-join an aggregate with one row per key to `df`, which may be skewed on the join key.

    Item and store tables grow with the data, so there is no broadcast hint: Spark broadcasts a side
    if it is small enough, and otherwise shuffles and splits skewed partitions. Splitting requires
    both sides to come directly from a shuffle, which an aggregate on the join key does not.
    The rebalance hint ensures this, at the cost of an extra shuffle of the small side.
    """
    return df.join(aggregated.hint("rebalance"), join_keys, "left")


def with_product_attributes(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `family`, `class` and `perishable`. Unmatched items are kept and treated as non-perishable."""
    attributes = products.select("item_nbr", "family", "class", "perishable")
    return df.join(attributes, "item_nbr", "left").withColumn(
        "perishable", null_to_false("perishable")
    )


def with_store_attributes(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add `type`, `cluster`, `city` and `state`. Unmatched stores are kept."""
    return df.join(
        stores.select("store_nbr", "type", "cluster", "city", "state"),
        "store_nbr",
        "left",
    )


def with_family_and_weight(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add `family` ('unknown' if missing) and `weight`, which reports use for grouping and scoring."""
    enriched = with_product_attributes(df, products).withColumns(
        {
            "family": null_to_unknown("family"),
            "weight": perishable_weight(col("perishable")),
        }
    )
    return enriched.drop("class", "perishable")
