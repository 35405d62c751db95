"""Training eligibility of series-days, and their time-based split into fit and validation sets.

A series has no date gaps after its start, so row counts are derived from start dates. None of
the counting functions here materializes the panel.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    date_add,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from shelfcast.config import (
    DEFAULT_FEATURE_SETTINGS,
    DEFAULT_TRAINING_SETTINGS,
    FeatureSettings,
    TrainingSettings,
)
from shelfcast.functions.metrics import perishable_weight
from shelfcast.functions.units import log_target
from shelfcast.operators.deliveries import filter_from_date
from shelfcast.operators.features import missing_attribute_reason
from shelfcast.operators.lookups import left_join_aggregate, with_product_attributes
from shelfcast.operators.packing import value_on_day, unpack_days
from shelfcast.operators.timeline import ONE_DAY, Timeline
from shelfcast.operators.traffic import get_stores_with_traffic
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY


@dataclass(frozen=True)
class Holdout:
    """A time-based split: fit rows before `start`, and validation rows from `start` to `end`."""

    fit: DataFrame
    validation: DataFrame
    start: date
    end: date


def split_holdout(
    train: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
    end_date: date | None = None,
) -> Holdout:
    """Hold out the last days of a training feature table. Series without fit rows are excluded from validation.

    If the table's last date is known, pass it as `end_date` to avoid a scan.
    """
    features = filter_from_date(train, settings.model_from)
    end_date = end_date or features.agg(F.max("date")).first()[0] or settings.model_from
    validation_start = end_date - timedelta(settings.validation_days - 1)
    fit = features.filter(col("date") < lit(validation_start))
    validation = filter_from_date(features, validation_start).join(
        fit.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi"
    )
    return Holdout(
        fit, validation.select(*features.columns), validation_start, end_date
    )


def with_exclusion_reason(
    series: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    traffic: DataFrame,
    timeline: Timeline,
) -> DataFrame:
    """Add series attributes and `lacks`: the reason a series is excluded from training, or null."""
    enriched_stores = stores.join(
        get_stores_with_traffic(traffic, timeline), "store_nbr", "left"
    )
    enriched_series = left_join_aggregate(
        with_product_attributes(series, products), enriched_stores, "store_nbr"
    )
    return enriched_series.withColumn("lacks", missing_attribute_reason())


def build_labelled_holdout(
    series: DataFrame,
    timeline: Timeline,
    feature_settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
    training_settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Return the label, weight and split name of each row that `split_holdout` keeps.

    Expects packed series with the columns added by `with_exclusion_reason`.
    """
    validation_start = lit(
        timeline.cutoff - timedelta(training_settings.validation_days)
    )
    first_usable_date = greatest(
        date_add("first_date", feature_settings.warm_up),
        lit(training_settings.model_from),
    )
    eligible_series = series.filter(
        col("lacks").isNull() & (first_usable_date < validation_start)
    )
    return unpack_days(
        eligible_series, first_usable_date, timeline.cutoff - ONE_DAY
    ).select(
        *SERIES_DAY_KEY,
        when(col("date") < validation_start, "fit")
        .otherwise("validation")
        .alias("split_name"),
        value_on_day("units").alias("unit_sales"),
        log_target(value_on_day("units")).alias("unit_sales_log1p"),
        perishable_weight().alias("weight"),
    )


def _count_days_before(day: date, skipping: int = 0) -> Column:
    """Count the days of a series before `day`, excluding its first `skipping` days."""
    return greatest(datediff(lit(day), "first_date") - skipping, lit(0))


def count_dropped_rows(
    series: DataFrame,
    timeline: Timeline,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Count the series-days before the cut-off that training keeps or drops, per store and reason."""
    days_after_warm_up = _count_days_before(timeline.cutoff, skipping=settings.warm_up)
    outcomes = array(
        struct(
            lit("warm_up").alias("outcome"),
            (_count_days_before(timeline.cutoff) - days_after_warm_up).alias("days"),
        ),
        struct(
            coalesce("lacks", lit("kept")).alias("outcome"),
            days_after_warm_up.alias("days"),
        ),
    )
    # Rebalance to avoid skew: the store join's partitioning would leave a hot store key in a single task.
    return (
        series.hint("rebalance")
        .select("store_nbr", inline(outcomes))
        .filter(col("days") > 0)
        .groupBy("store_nbr", "outcome")
        .agg(F.sum("days").alias("n_rows"), F.count("*").alias("n_series"))
    )


def compute_panel_sizes(
    series: DataFrame,
    timeline: Timeline,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> DataFrame:
    """Return a single row with the counts of items, series, panel rows, train rows and future rows."""
    total_days = _count_days_before(timeline.last + ONE_DAY)
    row_counts = {
        "panel_rows": total_days,
        "train_rows": when(
            col("lacks").isNull(),
            _count_days_before(timeline.cutoff, skipping=settings.warm_up),
        ),
        "future_rows": total_days - _count_days_before(timeline.cutoff),
    }
    return series.agg(
        count_distinct("item_nbr").alias("n_items"),
        F.count("*").alias("n_series"),
        *[
            coalesce(F.sum(count), lit(0)).alias(name)
            for name, count in row_counts.items()
        ],
    )
