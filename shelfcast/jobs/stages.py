"""Run the feature, training and scoring jobs as one resumable pipeline."""

import logging
from collections.abc import Callable
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from shelfcast.config import (
    DEFAULT_FEATURE_SETTINGS,
    DEFAULT_TRAINING_SETTINGS,
    FeatureSettings,
    TrainingSettings,
)
from shelfcast.jobs.features import (
    build_features,
    get_feature_dependencies,
    get_feature_runs,
    read_future_features,
    read_train_features,
)
from shelfcast.jobs.scoring import (
    score_requests,
    get_scoring_dependencies,
    get_scoring_runs,
)
from shelfcast.jobs.training import train_model, training_basis, training_runs
from shelfcast.sources.files import json_round_trip
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.runs import Run, RunStore
from shelfcast.sources.sinks import read_submission

log = logging.getLogger(__name__)


class StageRuns(NamedTuple):
    """The completed run of each stage."""

    features: Run
    training: Run
    scoring: Run


def run_stages(
    inputs: Inputs,
    workspace: str,
    feature_settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
    training_settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> StageRuns:
    """Run the three stages in order, skipping any whose inputs and settings are unchanged since its latest run."""
    spark = inputs.spark
    feature_run = _run_if_stale(
        get_feature_runs(spark, workspace),
        get_feature_dependencies(inputs, feature_settings),
        lambda: build_features(inputs, workspace, feature_settings),
    )
    training_run = _run_if_stale(
        training_runs(spark, workspace),
        training_basis(feature_run, training_settings),
        lambda: train_model(spark, workspace, training_settings),
    )
    scoring_run = _run_if_stale(
        get_scoring_runs(spark, workspace),
        get_scoring_dependencies(inputs, feature_run, training_run),
        lambda: score_requests(inputs, workspace),
    )
    return StageRuns(feature_run, training_run, scoring_run)


def _run_if_stale(
    run_store: RunStore, dependencies: dict[str, Any], run_stage: Callable[[], Run]
) -> Run:
    latest_run = run_store.latest()
    if latest_run and latest_run.record["basis"] == json_round_trip(dependencies):
        log.info("keeping %s", latest_run.path)
        return latest_run
    log.info("starting a run in %s", run_store.folder)
    return run_stage()


def summarize_outputs(spark: SparkSession, stage_runs: StageRuns) -> DataFrame:
    """Return the row count, series count and date range of each pipeline output."""
    submission_df = read_submission(spark, stage_runs.scoring.record["submission_path"])
    outputs = [
        ("train_features", 1, read_train_features(spark, stage_runs.features)),
        ("future_features", 1, read_future_features(spark, stage_runs.features)),
        (
            "validation_forecast",
            2,
            spark.read.parquet(stage_runs.training.record["forecast_path"]),
        ),
        (
            "future_forecast",
            3,
            spark.read.parquet(stage_runs.scoring.record["forecast_path"]),
        ),
        (
            "submission",
            3,
            submission_df.withColumns(
                {"series_id": lit(None), "date": lit(None).cast("date")}
            ),
        ),
    ]
    summary_dfs = [
        df.agg(
            lit(name).alias("output_name"),
            lit(stage).alias("stage"),
            count("*").alias("n_rows"),
            (lit(None) if name == "submission" else count_distinct("series_id")).alias(
                "n_series"
            ),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        for name, stage, df in outputs
    ]
    return reduce(DataFrame.union, summary_dfs)
