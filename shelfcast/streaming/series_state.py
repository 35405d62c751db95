"""Trailing one-week and four-week sales per series, maintained in Spark's state store.

Each series' state is a ring buffer of `STATE_DAYS` slots. A date always maps to the same slot, which
keeps the record with the latest date, breaking ties by highest id. A series' last date never decreases,
so evicted records are never needed again. This bounds the state without a watermark, and using built-in
aggregates allows map-side partial aggregation. Each micro-batch writes only the slots it updated.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_sub,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    transform,
    try_element_at,
    unix_date,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, DAYS_PER_WEEK
from shelfcast.functions.arrays import array_sum
from shelfcast.functions.units import net_units
from shelfcast.operators.deliveries import filter_from_date
from shelfcast.sources.monthly_table import MonthlyTable
from shelfcast.sources.schemas import SERIES_KEY
from shelfcast.streaming.arrivals import run_stream

STATE_DAYS = 4 * DAYS_PER_WEEK
SLOTS_SCHEMA = "item_nbr bigint, store_nbr bigint, slot int, first_date date, newest struct<date date, id bigint, units float>"


def run_series_state_stream(
    sales: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    date_from: date = DEFAULT_FEATURE_SETTINGS.date_from,
) -> DataFrame:
    """Maintain per-series state and return the first and last dates, last week's daily units and four-week total."""
    slots_table = MonthlyTable(
        sales.sparkSession, f"{output_dir}/slots", SLOTS_SCHEMA, date_column=None
    )
    slot_updates = filter_from_date(sales, date_from).select(
        *SERIES_KEY,
        pmod(unix_date("date"), lit(STATE_DAYS)).alias("slot"),
        col("date").alias("first_date"),
        struct("date", "id", net_units().alias("units")).alias("newest"),
    )

    def write_batch(batch: DataFrame, batch_no: int) -> None:
        slots_table.append(batch, batch_no=batch_no)
        slots_table.compact(_merge_slots)

    run_stream(
        _merge_slots(slot_updates)
        .writeStream.outputMode("update")
        .foreachBatch(write_batch),
        output_dir,
        trigger_interval,
    )
    return _summarize_slots(_merge_slots(slots_table.read().repartition(*SERIES_KEY)))


def _merge_slots(slots: DataFrame) -> DataFrame:
    aggregations = F.min("first_date").alias("first_date"), F.max("newest").alias(
        "newest"
    )
    return slots.groupBy(*SERIES_KEY, "slot").agg(*aggregations)


def _summarize_slots(slots: DataFrame) -> DataFrame:
    series = slots.groupBy(*SERIES_KEY).agg(
        F.min("first_date").alias("first_date"),
        F.max("newest.date").alias("last_date"),
        map_from_entries(collect_list(struct("newest.date", "newest.units"))).alias(
            "by_date"
        ),
    )
    dates = sequence(date_sub("last_date", STATE_DAYS - 1), "last_date")
    recent_units = transform(
        dates, lambda day: net_units(try_element_at("by_date", day))
    )
    metrics = {
        "last_week": F.slice("recent", -DAYS_PER_WEEK, DAYS_PER_WEEK),
        "units_28": array_sum("recent"),
    }
    return (
        series.withColumn("recent", recent_units)
        .withColumns(metrics)
        .drop("by_date", "recent")
    )
