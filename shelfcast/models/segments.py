"""Store segmentation using k-means clustering on day-of-week sales profiles."""

import math
from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    get,
    row_number,
    sqrt,
    weekday,
    when,
    zip_with,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, DAYS_PER_WEEK
from shelfcast.functions.arrays import array_sum
from shelfcast.operators.deliveries import current_sales, filter_from_date
from shelfcast.session import checkpointed, run_concurrently

STORES_PER_PARTITION = 200_000
KMEANS_SEEDS = (1, 2, 3)
# Maximum centroid shift at convergence. No store is then closer to another centroid by more than twice this value.
TOLERANCE = 1e-4
MAX_ITERATIONS = 300


def compute_weekday_profiles(
    sales: DataFrame, date_from: date = DEFAULT_FEATURE_SETTINGS.date_from
) -> DataFrame:
    """Compute each store's `profile`: its share of units sold on each day of the week, Monday to Sunday."""
    units = col("unit_sales")
    shares = [
        F.sum(when(weekday("date") == day, units).otherwise(0)) / F.sum(units)
        for day in range(DAYS_PER_WEEK)
    ]
    positive_sales = current_sales(filter_from_date(sales, date_from)).filter(units > 0)
    return positive_sales.groupBy("store_nbr").agg(array(*shares).alias("profile"))


def segment_stores(profiles: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add each store's `segment` and `distance` to its centroid. Segments are ordered by their lowest store number."""
    assigned = _assign_clusters(checkpointed(profiles), n_segments)
    clusters = assigned.groupBy("cluster").agg(
        F.min("store_nbr").alias("first_store"),
        array(*[avg(get("profile", day)) for day in range(DAYS_PER_WEEK)]).alias(
            "centre"
        ),
    )
    # There are at most `n_segments` rows, so an unpartitioned window and a broadcast are both safe.
    segments = broadcast(
        clusters.withColumn("segment", row_number().over(Window.orderBy("first_store")))
    )
    distance = sqrt(
        array_sum(
            zip_with("profile", "centre", lambda share, mean: F.pow(share - mean, 2))
        )
    )
    return assigned.join(segments, "cluster").select(
        "store_nbr", "profile", "segment", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add `cluster` from the best of several k-means runs, or use the profile itself if at most `k` are distinct."""
    n_stores, n_distinct = profiles.agg(count("*"), count_distinct("profile")).first()
    if n_distinct <= k:
        return profiles.withColumn("cluster", col("profile"))
    # Seeded sampling is only reproducible with the same partitioning and row order.
    n_partitions = math.ceil(n_stores / STORES_PER_PARTITION)
    sorted_profiles = profiles.repartition(
        n_partitions, "store_nbr"
    ).sortWithinPartitions("store_nbr")
    features_df = checkpointed(
        sorted_profiles.withColumn("features", array_to_vector(col("profile")))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        k_means = KMeans(
            predictionCol="cluster",
            k=k,
            initSteps=k,
            tol=TOLERANCE,
            maxIter=MAX_ITERATIONS,
            seed=seed,
        )
        return k_means.fit(features_df)

    def selection_key(model: KMeansModel) -> tuple[int, float]:
        return model.summary.clusterSizes.count(0), round(
            model.summary.trainingCost, 12
        )

    models = run_concurrently(
        features_df.sparkSession, [partial(fit_kmeans, seed) for seed in KMEANS_SEEDS]
    )
    return min(models, key=selection_key).transform(features_df)
