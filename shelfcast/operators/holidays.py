"""Holidays, events and extra work days, resolved by store location.

Each location's entries are packed into a map from date to bitmask, with at most one entry per day.
The maps are joined to stores and packed series, so daily rows can look up their flags without a join.
"""

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    collect_list,
    explode,
    getbit,
    greatest,
    lit,
    map_from_entries,
    struct,
    try_element_at,
    when,
)

from shelfcast.functions.labels import alias_columns, null_to_false
from shelfcast.operators.lookups import left_join_aggregate
from shelfcast.operators.timeline import Timeline
from shelfcast.sources.schemas import STORE_DAY_KEY

# Calendar entry types that set each flag. A Transfer is the observed date of a transferred holiday.
FLAG_TYPES = {
    "holiday": ("Holiday", "Additional", "Bridge", "Transfer"),
    "event": ("Event",),
    "workday": ("Work Day",),
}
FLAG_BITS = {flag: bit for bit, flag in enumerate(FLAG_TYPES)}

# Maps each calendar locale to the store column that an entry's `locale_name` must match.
LOCALE_COLUMNS = {"National": None, "Regional": "state", "Local": "city"}


def _build_holiday_maps(holidays: DataFrame, locale: str) -> DataFrame:
    """Build the `<locale>_days` map for each location, excluding the original dates of transferred holidays."""
    location_column = LOCALE_COLUMNS[locale]
    bitmask = coalesce(
        *[
            when(col("type").isin(*types), 1 << FLAG_BITS[flag])
            for flag, types in FLAG_TYPES.items()
        ]
    )
    return (
        holidays.filter((col("locale") == locale) & ~null_to_false("transferred"))
        .groupBy(
            "date",
            col("locale_name").alias(location_column) if location_column else "locale",
        )
        .agg(bit_or(bitmask).alias("bits"))
        .groupBy(location_column or "locale")
        .agg(
            map_from_entries(collect_list(struct("date", "bits"))).alias(
                f"{locale.lower()}_days"
            )
        )
    )


def with_regional_and_local_holidays(
    stores: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Add the holiday maps for each store's state and city."""
    stores_with_regional = left_join_aggregate(
        stores, _build_holiday_maps(holidays, "Regional"), "state"
    )
    return left_join_aggregate(
        stores_with_regional, _build_holiday_maps(holidays, "Local"), "city"
    )


def with_national_holidays(df: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the national holiday map, which also applies to stores missing from the stores table."""
    return df.withColumn(
        "national_days",
        _build_holiday_maps(holidays, "National").select("national_days").scalar(),
    )


def holiday_columns(day: Column | str = "date") -> dict[str, Column]:
    """Return a 0/1 flag per locale and day type, plus `is_holiday`. Requires all three holiday maps."""
    bitmasks = {
        locale: coalesce(try_element_at(f"{locale.lower()}_days", day), lit(0))
        for locale in LOCALE_COLUMNS
    }
    flags = {
        f"{flag}_{locale.lower()}": getbit(bitmasks[locale], lit(FLAG_BITS[flag]))
        for locale, flag in product(LOCALE_COLUMNS, FLAG_TYPES)
    }
    return {
        **flags,
        "is_holiday": greatest(
            *[flags[f"holiday_{locale.lower()}"] for locale in LOCALE_COLUMNS]
        ),
    }


def build_store_calendar(
    stores: DataFrame, holidays: DataFrame, timeline: Timeline
) -> DataFrame:
    """Return the holiday flags for every store and calendar day."""
    # Each store row explodes to the full calendar, so the scan's few input splits would limit parallelism.
    num_partitions = stores.sparkSession.sparkContext.defaultParallelism
    repartitioned = with_regional_and_local_holidays(stores, holidays).repartition(
        num_partitions, "store_nbr"
    )
    store_days = with_national_holidays(repartitioned, holidays).withColumn(
        "date", explode(timeline.days())
    )
    return store_days.select(*STORE_DAY_KEY, *alias_columns(holiday_columns()))
