"""Gap detection, interpolation and lag features for store traffic (daily transaction counts).

Unlike a missing sale, a missing count does not mean zero, so gaps are interpolated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS
from shelfcast.functions.labels import alias_columns
from shelfcast.operators.packing import Daily, value_on_day, pack_days, unpack_days
from shelfcast.operators.timeline import ONE_DAY, Timeline
from shelfcast.sources.schemas import STORE_DAY_KEY


def deduplicate_traffic(traffic: DataFrame) -> DataFrame:
    """Deduplicate traffic by store and day, keeping the highest transaction count."""
    return traffic.groupBy(*STORE_DAY_KEY).agg(
        F.max("transactions").alias("transactions")
    )


def _is_valid_reading(timeline: Timeline) -> Column:
    return (col("date") >= lit(timeline.first)) & col("transactions").isNotNull()


def get_stores_with_traffic(traffic: DataFrame, timeline: Timeline) -> DataFrame:
    """Return stores with at least one valid reading to fill gaps from, flagged as `has_traffic`."""
    stores = traffic.filter(_is_valid_reading(timeline)).select("store_nbr").distinct()
    return stores.withColumn("has_traffic", lit(True))


def _build_readings(traffic: DataFrame, timeline: Timeline) -> DataFrame:
    """Pair each reading with the store's next date and count, and flag the first reading per store.

    Rows that predate the timeline or have a null count collapse into one null placeholder dated the
    day before the timeline starts, so stores without valid readings are not dropped.
    """
    is_valid = _is_valid_reading(timeline)
    readings = deduplicate_traffic(
        traffic.select(
            "store_nbr",
            when(is_valid, col("date"))
            .otherwise(lit(timeline.first - ONE_DAY))
            .alias("date"),
            when(is_valid, col("transactions").cast("double")).alias("transactions"),
        )
    )
    store_window = Window.partitionBy("store_nbr").orderBy("date")
    return readings.select(
        "store_nbr",
        col("date").alias("read_on"),
        col("transactions").alias("count"),
        lead("date").over(store_window).alias("next_read_on"),
        lead("transactions").over(store_window).alias("next_count"),
        F.lag("date").over(store_window).isNull().alias("is_first"),
    )


def _day_before_next_reading(timeline: Timeline) -> Column:
    return least(date_sub("next_read_on", 1), lit(timeline.last))


def find_traffic_gaps(traffic: DataFrame, timeline: Timeline) -> DataFrame:
    """Find each store's maximal date ranges with missing counts, without exploding to daily rows."""
    first_date = lit(timeline.first)
    last_date = lit(timeline.last)
    gap_before_first_reading = struct(
        when(col("is_first"), first_date).alias("gap_start"),
        least(date_sub("read_on", 1), last_date).alias("gap_end"),
    )
    gap_after_reading = struct(
        date_add("read_on", 1).alias("gap_start"),
        _day_before_next_reading(timeline).alias("gap_end"),
    )
    is_leading = col("gap_start") == first_date
    is_trailing = col("gap_end") == last_date
    gap_kind = (
        when(is_leading & is_trailing, "whole")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return (
        _build_readings(traffic, timeline)
        .select("store_nbr", inline(array(gap_before_first_reading, gap_after_reading)))
        .filter(col("gap_start") <= col("gap_end"))
        .withColumns(
            {"n_days": datediff("gap_end", "gap_start") + 1, "gap_kind": gap_kind}
        )
    )


def interpolate_traffic(traffic: DataFrame, timeline: Timeline) -> DataFrame:
    """Fill each store's missing daily counts by linear interpolation, using the nearest value at the edges."""
    start = when(col("is_first"), lit(timeline.first)).otherwise(col("read_on"))
    end = _day_before_next_reading(timeline)
    store_days = (
        _build_readings(traffic, timeline)
        .filter(start <= end)
        .withColumn("date", explode(sequence(start, end)))
    )

    count = col("count")
    next_count = col("next_count")
    elapsed_days = datediff("date", "read_on")
    interpolated = when(
        elapsed_days > 0,
        count
        + (next_count - count) * elapsed_days / datediff("next_read_on", "read_on"),
    )
    filled_count = coalesce(interpolated, count, next_count)
    fill_kind = (
        when(elapsed_days == 0, "observed")
        .when(interpolated.isNotNull(), "interpolated")
        .when(filled_count.isNotNull(), "edge")
        .otherwise("none")
    )
    return store_days.select(
        *STORE_DAY_KEY, filled_count.alias("transactions"), fill_kind.alias("fill_kind")
    )


def pack_traffic(
    traffic: DataFrame, timeline: Timeline, precision: str = "float"
) -> DataFrame:
    """Pack each store's gap-filled daily counts into a `traffic` array."""
    daily_counts = Daily(col("transactions").cast(precision), fill_gaps=False)
    return pack_days(
        interpolate_traffic(traffic, timeline),
        ["store_nbr"],
        timeline.last,
        traffic=daily_counts,
    )


def traffic_lag_columns(lags: Sequence[int]) -> dict[str, Column]:
    """Return transaction count lag columns for unpacked rows that have a `traffic` array."""
    return {f"transactions_lag_{lag}": value_on_day("traffic", lag) for lag in lags}


def build_traffic_lags(
    traffic: DataFrame,
    timeline: Timeline,
    lags: Sequence[int] = DEFAULT_FEATURE_SETTINGS.lags,
) -> DataFrame:
    """Build lag features from gap-filled traffic for every store and calendar day."""
    store_days = unpack_days(pack_traffic(traffic, timeline))
    return store_days.select(*STORE_DAY_KEY, *alias_columns(traffic_lag_columns(lags)))
