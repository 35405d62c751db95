"""Scoring job: apply the saved model to the future features and join the predictions to the requests."""

from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.labels import series_key_columns
from shelfcast.jobs.features import get_feature_runs, read_future_features
from shelfcast.jobs.training import training_runs
from shelfcast.models.demand_model import FORECAST_COLUMNS, DemandModel
from shelfcast.operators.deliveries import filter_from_date
from shelfcast.operators.submission import join_predictions_to_requests
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.runs import Run, RunStore
from shelfcast.sources.schemas import REQUESTS
from shelfcast.sources.sinks import write_parquet, write_submission


def get_scoring_runs(spark: SparkSession, workspace: str) -> RunStore:
    """Return the scoring job's run store in `workspace`."""
    return RunStore(spark, f"{workspace}/scoring")


def get_scoring_dependencies(
    inputs: Inputs, feature_run: Run, training_run: Run
) -> dict[str, Any]:
    """Return the upstream run names and input signatures that the submission depends on."""
    return {
        "features": feature_run.name,
        "training": training_run.name,
        "inputs": inputs.signatures(REQUESTS),
    }


def write_future_forecast(
    spark: SparkSession, feature_run: Run, training_run: Run, path: str
) -> DataFrame:
    """Write the trained model's unrounded predictions for a feature run's future rows, including unrequested ones."""
    model = DemandModel.load(spark, training_run.record["model_path"])
    model_from = date.fromisoformat(
        training_run.record["basis"]["settings"]["model_from"]
    )
    future_df = filter_from_date(read_future_features(spark, feature_run), model_from)
    if future_df.isEmpty():
        raise ValueError(
            f"there are no future features from {model_from} on in {feature_run.path}"
        )
    return write_parquet(model.predict(future_df).select(*FORECAST_COLUMNS), path)


def score_requests(inputs: Inputs, workspace: str) -> Run:
    """Write the future forecast and a submission with one integer prediction per request id."""
    spark, requests_df = inputs.spark, inputs.requests
    training_run = training_runs(spark, workspace).require("saved model")
    feature_run = get_feature_runs(spark, workspace).require("future features")
    run_store = get_scoring_runs(spark, workspace)
    run_path = run_store.begin()
    metadata = {
        "mode": "test",
        "forecast_path": f"{run_path}/future_forecast",
        "submission_path": f"{run_path}/submission",
        "basis": get_scoring_dependencies(inputs, feature_run, training_run),
    }
    forecast_df = write_future_forecast(
        spark, feature_run, training_run, metadata["forecast_path"]
    )
    write_submission(
        join_predictions_to_requests(
            requests_df, forecast_df.withColumns(series_key_columns())
        ),
        metadata["submission_path"],
    )
    return run_store.finish(
        run_path, {**metadata, "n_scored_rows": forecast_df.count()}
    )
