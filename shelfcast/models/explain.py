"""Model explainability: global feature importance and per-forecast feature contributions."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    get,
    lit,
    pandas_udf,
    posexplode_outer,
)

from shelfcast.functions.arrays import literal_array
from shelfcast.models.boosting import Booster
from shelfcast.models.demand_model import FORECAST_COLUMNS, DemandModel
from shelfcast.session import create_small_df
from shelfcast.sources.schemas import SERIES_KEY

IMPORTANCE_SCHEMA = "feature string, is_categorical boolean, n_distinct bigint, importance double, importance_rank int"


def rank_features(model: DemandModel, train_df: DataFrame) -> DataFrame:
    """Rank features by importance (share of squared error reduction) and report their cardinality in `train_df`."""
    features = model.encoder.features
    numeric_features = [
        name for name in features if name not in (*model.encoder.n_values, *SERIES_KEY)
    ]
    # Count keys separately, since casting large keys to double can lose precision.
    key_counts = train_df.agg(*[count_distinct(key).alias(key) for key in SERIES_KEY])
    n_distinct = (
        model.encoder.n_values
        | dict(count_distinct_values(train_df, numeric_features).collect())
        | key_counts.first().asDict()
    )
    importances = dict.fromkeys(features, 0.0) | dict(
        zip(features, model.booster.trees.featureImportances.toArray())
    )
    ranked = sorted(features, key=lambda name: (-importances[name], name))
    rows = [
        (
            name,
            name in model.encoder.n_values,
            n_distinct[name],
            importances[name],
            rank,
        )
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_small_df(train_df.sparkSession, rows, IMPORTANCE_SCHEMA)


def count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct value `count` for each numeric `feature`.

    Exploding an array handles all columns in one loop. An unpivot would generate code for each column and hash the
    column name for every value.
    """
    values = posexplode_outer(
        array(*[col(name).cast("double") for name in columns])
    ).alias("index", "value")
    counts = df.select(values).distinct().groupBy("index").count()
    return counts.select(
        get(literal_array(columns, "string"), "index").alias("feature"), "count"
    )


def _compute_leaf_contributions(
    spark: SparkSession, path: str, model: DemandModel
) -> tuple[float, list[np.ndarray]]:
    """Return the baseline prediction before any split and a leaf-by-feature contribution matrix for each tree."""
    nodes = (
        spark.read.parquet(f"{path}/trees/data")
        .select("treeID", "nodeData.*")
        .collect()
    )
    nodes_by_id = {(node.treeID, node.id): node for node in nodes}
    baseline = model.booster.base
    leaf_contributions = []
    for tree_id, weight in enumerate(model.booster.trees.treeWeights):
        baseline += weight * nodes_by_id[tree_id, 0].prediction
        leaves = []
        stack = [(nodes_by_id[tree_id, 0], np.zeros(len(model.encoder.features)))]
        while stack:
            node, contributions = stack.pop()
            if node.leftChild < 0:
                leaves.append(contributions)
                continue
            # MLlib numbers leaves from left to right, so the left child must be popped first.
            for child in (
                nodes_by_id[tree_id, node.rightChild],
                nodes_by_id[tree_id, node.leftChild],
            ):
                child_contributions = contributions.copy()
                child_contributions[node.split.featureIndex] += weight * (
                    child.prediction - node.prediction
                )
                stack.append((child, child_contributions))
        leaf_contributions.append(np.array(leaves))
    return baseline, leaf_contributions


def compute_feature_contributions(df: DataFrame, model_path: str) -> DataFrame:
    """Decompose a saved model's forecasts into one `contribution` per feature, on the log scale.

    At each split on a row's decision path, the change in the node mean is attributed to the split feature.
    As a result, `baseline` and a forecast's contributions sum exactly to its `pred_log1p`.
    """
    spark = df.sparkSession
    model = DemandModel.load(spark, model_path)
    baseline, leaf_contributions = _compute_leaf_contributions(spark, model_path, model)

    @pandas_udf("array<double>")
    def sum_contributions(leaves: pd.Series) -> pd.Series:
        leaf_indices = np.stack(leaves.to_numpy()).astype(np.intp)
        return pd.Series(
            list(
                sum(
                    matrix[leaf_indices[:, tree_id]]
                    for tree_id, matrix in enumerate(leaf_contributions)
                )
            )
        )

    leaf_booster = Booster(model.booster.base, model.booster.trees.setLeafCol("leaves"))
    scored = leaf_booster.predict(model.encoder.with_vector(df)).select(
        *FORECAST_COLUMNS,
        sum_contributions(vector_to_array(col("leaves"))).alias("credits"),
    )
    return scored.select(
        *FORECAST_COLUMNS, posexplode_outer("credits").alias("index", "contribution")
    ).select(
        "series_id",
        "date",
        get(literal_array(model.encoder.features, "string"), "index").alias("feature"),
        "contribution",
        lit(baseline).alias("baseline"),
        "pred_log1p",
        "pred",
    )
