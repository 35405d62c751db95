"""Sessionization of each series' promoted days into promotion spells, allowing for short gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lag, lit

from shelfcast.functions.units import sold_units
from shelfcast.sources.schemas import SERIES_KEY

# A promoted day without sales has no row, so promoted days up to this far apart belong to the same spell.
MAX_STEP_DAYS = 3


def build_single_day_spells(sales: DataFrame) -> DataFrame:
    """Convert each promoted row of the current sales into a single-day spell."""
    return sales.filter("onpromotion").select(
        *SERIES_KEY,
        col("date").alias("spell_start"),
        col("date").alias("spell_end"),
        lit(1).cast("bigint").alias("promo_days"),
        sold_units().cast("double").alias("promo_units"),
    )


def merge_spells(
    spells: DataFrame,
    keys: Sequence[str] = SERIES_KEY,
    max_step_days: int = MAX_STEP_DAYS,
) -> DataFrame:
    """Merge each key's non-overlapping spells where one starts at most `max_step_days` after the previous one ends."""
    window = Window.partitionBy(*keys).orderBy("spell_start")
    days_since_previous = datediff("spell_start", lag("spell_end").over(window))
    return (
        spells.withColumn("breaks", days_since_previous > max_step_days)
        .withColumn("spell_no", count_if("breaks").over(window))
        .groupBy(*keys, "spell_no")
        .agg(
            F.min("spell_start").alias("spell_start"),
            F.max("spell_end").alias("spell_end"),
            F.sum("promo_days").alias("promo_days"),
            F.sum("promo_units").alias("promo_units"),
        )
        .drop("spell_no")
    )
