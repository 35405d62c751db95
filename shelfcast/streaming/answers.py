"""Streaming scoring of forecast requests."""

from functools import cache
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, unix_date

from shelfcast.functions.labels import null_to_false
from shelfcast.functions.units import to_order_quantity
from shelfcast.jobs.features import get_feature_runs, read_future_features
from shelfcast.jobs.training import training_runs
from shelfcast.models.demand_model import DemandModel
from shelfcast.sources.monthly_table import MonthlyTable
from shelfcast.sources.schemas import SERIES_DAY_KEY
from shelfcast.sources.sinks import staged
from shelfcast.streaming.arrivals import run_stream

PREDICTIONS_SCHEMA = (
    "id bigint, date date, onpromotion boolean, pred double, unit_sales bigint"
)


def score_with_planned_promotions(
    requests: DataFrame, future_features: DataFrame, model: DemandModel
) -> DataFrame:
    """Score each request on its precomputed features, overriding `onpromotion` with the request's value."""
    planned_df = requests.select(
        "id", *SERIES_DAY_KEY, null_to_false("onpromotion").alias("onpromotion")
    )
    # Inner join first: unlike an outer join, it lets Spark broadcast a small batch and avoid shuffling the features.
    scored_df = model.predict(
        future_features.drop("onpromotion").join(planned_df, SERIES_DAY_KEY)
    )
    predictions = planned_df.join(scored_df.select("id", "pred"), "id", "left")
    return predictions.withColumn("unit_sales", to_order_quantity("pred"))


def run_scoring_stream(
    requests: DataFrame,
    workspace: str,
    folder: str,
    trigger_interval: str | None = None,
    store_buckets: int = 8,
) -> DataFrame:
    """Append a prediction for each request, using the latest model and future features in `workspace`.

    The first micro-batch scans the features in place. If more follow, the features are staged, partitioned by day
    and store bucket. This costs as much as several scans, but lets later batches read only the partitions they need.
    """
    spark = requests.sparkSession
    model = DemandModel.load(
        spark,
        training_runs(spark, workspace).require("saved model").record["model_path"],
    )
    future_features = read_future_features(
        spark, get_feature_runs(spark, workspace).require("future features")
    )
    partition_key = unix_date("date") * store_buckets + pmod(
        F.hash("store_nbr"), lit(store_buckets)
    )
    predictions_table = MonthlyTable(spark, f"{folder}/answers", PREDICTIONS_SCHEMA)
    batch_counter = count()

    @cache
    def get_partitioned_features() -> DataFrame:
        return staged(
            future_features.withColumn("part", partition_key).hint("rebalance", "part"),
            partition_by="part",
        )

    def get_batch_features(batch_df: DataFrame) -> DataFrame:
        if not next(batch_counter):
            return future_features
        requested_partitions = [
            partition
            for (partition,) in batch_df.select(partition_key).distinct().collect()
        ]
        return (
            get_partitioned_features()
            .filter(col("part").isin(requested_partitions))
            .drop("part")
        )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        if predictions_table.notes() != {"batch_no": batch_id}:
            predictions_table.append(
                score_with_planned_promotions(
                    batch_df, get_batch_features(batch_df), model
                ),
                batch_no=batch_id,
            )
        predictions_table.compact()

    run_stream(requests.writeStream.foreachBatch(score_batch), folder, trigger_interval)
    return predictions_table.read().drop("date")
