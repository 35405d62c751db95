"""Item and store main effects, estimated by alternating least squares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit

from shelfcast.functions.units import log_target
from shelfcast.operators.deliveries import current_sales, filter_from_date
from shelfcast.operators.lookups import left_join_aggregate
from shelfcast.operators.timeline import Timeline
from shelfcast.session import checkpointed
from shelfcast.sources.schemas import SERIES_KEY

SWEEPS_PER_CHECKPOINT = 2


def compute_series_levels(sales: DataFrame, timeline: Timeline) -> DataFrame:
    """Compute mean log demand per series. Days without sales add zero to the sum, so no gap filling is needed."""
    n_days = datediff(lit(timeline.last), F.min("date")) + 1
    latest_sales = current_sales(filter_from_date(sales, timeline.first))
    return latest_sales.groupBy(*SERIES_KEY).agg(
        (F.sum(log_target()) / n_days).alias("level")
    )


def fit_main_effects(
    levels: DataFrame, n_sweeps: int = 10, shrinkage: float = 1.0
) -> DataFrame:
    """Decompose series levels into a global mean, an item effect and a store effect.

    Each sweep refits the item effects and then the store effects. `shrinkage` is a pseudo-count of series with
    zero effect, which shrinks the effects of items and stores with few observations towards 0.
    """
    if n_sweeps < 1:
        raise ValueError("at least one sweep is needed")
    levels = checkpointed(levels)
    global_mean = lit(levels.agg(avg("level")).first()[0]).cast("double")

    def estimate_effects(key: str, with_other_effects: DataFrame) -> DataFrame:
        effect = F.sum(col("level") - global_mean - col("effect")) / (
            count("*") + shrinkage
        )
        return with_other_effects.groupBy(key).agg(
            count("*").alias("n_series"), effect.alias("effect")
        )

    with_store_effects = levels.withColumn("effect", lit(0.0))
    for remaining in reversed(range(n_sweeps)):
        item_effects = estimate_effects("item_nbr", with_store_effects)
        if remaining % SWEEPS_PER_CHECKPOINT == 0:
            item_effects = checkpointed(item_effects)
        store_effects = estimate_effects(
            "store_nbr", left_join_aggregate(levels, item_effects, "item_nbr")
        )
        with_store_effects = left_join_aggregate(levels, store_effects, "store_nbr")

    def format_effects(effects: DataFrame, kind: str) -> DataFrame:
        id_col = col(f"{kind}_nbr").alias("nbr")
        return effects.select(
            lit(kind).alias("kind"),
            id_col,
            "n_series",
            "effect",
            global_mean.alias("overall_level"),
        )

    return format_effects(item_effects, "item").union(
        format_effects(store_effects, "store")
    )
