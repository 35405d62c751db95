"""Feature drift between the data the model was fitted on and the data to be scored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, lit, log2, try_divide, when

from shelfcast.session import checkpointed

DRIFT_SPLITS = ("fit", "future")
BUCKETS_PER_DOUBLING = 64
# Offset that makes the log2 of any non-zero 32-bit float magnitude positive.
EXPONENT_OFFSET = 150


def _value_bucket(value: Column) -> Column:
    """Return a log-scale bucket index that is monotonically non-decreasing in `value`.

    For any data, 32-bit floats map to fewer than 36,000 buckets of fewer than 200,000 distinct values each.
    """
    magnitude = floor((log2(F.abs(value)) + EXPONENT_OFFSET) * BUCKETS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).otherwise(0)


def compute_distribution_drift(
    fit: DataFrame, future: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the means, shares of zeros and exact Kolmogorov-Smirnov distance of the given float features.

    The cumulative counts for the distance are summed within value buckets and then across buckets,
    so that no single task sorts all values of a feature.
    """
    # A placeholder row outside both splits keeps every feature in the result, even if both inputs are empty.
    placeholder = fit.sparkSession.range(1).select(
        *[lit(0).cast("float")] * len(features), lit("neither")
    )
    combined = fit.select(*features, lit("fit").alias("side")).union(
        future.select(*features, lit("future"))
    )
    value = col("value")
    value_counts = checkpointed(
        combined.union(placeholder)
        .unpivot("side", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(*[count_if(col("side") == split).alias(split) for split in DRIFT_SPLITS])
        .withColumn("band", _value_bucket(value))
    )
    feature_window = Window.partitionBy("feature")
    bucket_offsets = (
        value_counts.groupBy("feature", "band")
        .agg(*[F.sum(split).alias(split) for split in DRIFT_SPLITS])
        .select(
            "feature",
            "band",
            *[
                (F.sum(split).over(feature_window.orderBy("band")) - col(split)).alias(
                    f"{split}_below"
                )
                for split in DRIFT_SPLITS
            ],
            *[
                F.sum(split).over(feature_window).alias(f"{split}_total")
                for split in DRIFT_SPLITS
            ],
        )
    )

    def empirical_cdf(split: str) -> Column:
        within_bucket = F.sum(split).over(
            Window.partitionBy("feature", "band").orderBy("value")
        )
        return try_divide(col(f"{split}_below") + within_bucket, f"{split}_total")

    def weighted_mean(column: Column, split: str) -> Column:
        return try_divide(F.sum(column.cast("double") * col(split)), F.sum(split))

    return (
        value_counts.join(bucket_offsets, ["feature", "band"])
        .withColumn("gap", F.abs(empirical_cdf("fit") - empirical_cdf("future")))
        .groupBy("feature")
        .agg(
            *[
                weighted_mean(value, split).alias(f"{split}_mean")
                for split in DRIFT_SPLITS
            ],
            *[
                weighted_mean(value == 0, split).alias(f"{split}_zero_share")
                for split in DRIFT_SPLITS
            ],
            F.max("gap").alias("max_cdf_gap"),
        )
    )
