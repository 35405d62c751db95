"""Training, scoring and evaluation queries for the global models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.config import SINGLE_MODEL_TRAINING_SETTINGS, SMALL_TRAINING_SETTINGS
from shelfcast.functions.labels import series_key_columns
from shelfcast.jobs.experiment import Experiment
from shelfcast.jobs.features import build_features, read_train_features
from shelfcast.jobs.rehearsal import rehearse
from shelfcast.jobs.scoring import write_future_forecast
from shelfcast.jobs.stages import summarize_outputs, run_stages
from shelfcast.jobs.training import train_model
from shelfcast.models.comparison import rank_models
from shelfcast.models.demand_levels import fit_target_encodings
from shelfcast.models.encoding import Encoder
from shelfcast.models.explain import compute_feature_contributions, rank_features
from shelfcast.models.family import fit_family_models
from shelfcast.models.ridge import fit_ridge_on_lags
from shelfcast.models.selection import fit_model, select_model
from shelfcast.operators.catalog import DEFAULT_TOP_ITEMS
from shelfcast.operators.drift import compute_distribution_drift
from shelfcast.operators.series import pack_series
from shelfcast.operators.submission import join_predictions_to_requests
from shelfcast.operators.timeline import infer_timeline
from shelfcast.session import new_workspace_path
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import SERIES_DAY_KEY
from shelfcast.sources.sinks import write_parquet


def _prepare_experiment(spark: SparkSession, data_dir: str) -> Experiment:
    return Experiment.prepare(Inputs(spark, data_dir))


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature and training jobs and return the saved validation forecast joined to the actuals."""
    workspace = new_workspace_path(spark, "forecast")
    feature_run = build_features(Inputs(spark, data_dir), workspace)
    record = train_model(spark, workspace).record
    actuals = read_train_features(
        spark, feature_run, date.fromisoformat(record["validation_start"])
    )
    return (
        actuals.select("series_id", "date", "unit_sales", "perishable")
        .join(spark.read.parquet(record["forecast_path"]), ["series_id", "date"])
        .withColumn("nwrmsle", lit(record["nwrmsle"]))
    )


def score_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save features and a small model, then reload both and score every future row."""
    workspace = new_workspace_path(spark, "forecast")
    feature_run = build_features(Inputs(spark, data_dir), workspace)
    training_run = train_model(spark, workspace, SMALL_TRAINING_SETTINGS)
    return write_future_forecast(
        spark, feature_run, training_run, f"{workspace}/future_forecast"
    )


def export_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages with a small model and return each request's unrounded and exported forecast."""
    inputs = Inputs(spark, data_dir)
    stages = run_stages(
        inputs,
        new_workspace_path(spark, "forecast"),
        training_settings=SMALL_TRAINING_SETTINGS,
    )
    forecast = spark.read.parquet(stages.scoring.record["forecast_path"])
    return join_predictions_to_requests(
        inputs.requests, forecast.withColumns(series_key_columns())
    )


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages with a small model and summarize their outputs."""
    stages = run_stages(
        Inputs(spark, data_dir),
        new_workspace_path(spark, "forecast"),
        training_settings=SMALL_TRAINING_SETTINGS,
    )
    return summarize_outputs(spark, stages)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a categorical encoder on the training rows, save it, and apply it to the future rows."""
    experiment = _prepare_experiment(spark, data_dir)
    path = new_workspace_path(spark, "encoder")
    Encoder.fit(experiment.holdout().fit).save(path)
    encoded_df = Encoder.load(spark, path).with_codes(experiment.future())
    return encoded_df.select(
        *SERIES_DAY_KEY,
        "family_code",
        "type_code",
        "onpromotion_code",
        "perishable_code",
    )


def category_demand_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each row's categories with their mean prior log sales, and save the encodings for scoring."""
    experiment = _prepare_experiment(spark, data_dir)
    return fit_target_encodings(
        experiment.holdout(),
        experiment.future(),
        new_workspace_path(spark, "demand-levels"),
    )


def out_of_time_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the pipeline with a cutoff 16 days earlier; return forecasts, actuals and validation/test scores."""
    record = rehearse(
        Inputs(spark, data_dir), new_workspace_path(spark, "forecast")
    ).record
    scores = {
        name: lit(record[name]).cast("double")
        for name in ("validation_nwrmsle", "test_nwrmsle")
    }
    return spark.read.parquet(record["forecast_path"]).withColumns(scores)


def grid_search_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candidate's holdout score, with the best candidate flagged."""
    return select_model(_prepare_experiment(spark, data_dir).holdout()).scores()


def boosting_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return one candidate's training and validation error for every boosting round."""
    curves = select_model(
        _prepare_experiment(spark, data_dir).holdout(), SINGLE_MODEL_TRAINING_SETTINGS
    ).curves()
    return write_parquet(
        curves.drop("candidate"), new_workspace_path(spark, "learning-curve")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of a small model by importance."""
    train_df = _prepare_experiment(spark, data_dir).holdout().fit
    return rank_features(fit_model(train_df, SMALL_TRAINING_SETTINGS), train_df)


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-feature contributions to each future prediction of a small model."""
    experiment = _prepare_experiment(spark, data_dir)
    path = new_workspace_path(spark, "model")
    fit_model(experiment.holdout().fit, SMALL_TRAINING_SETTINGS).save(path)
    return compute_feature_contributions(experiment.future(), path)


def family_models_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save one model per product family and forecast the holdout with them."""
    return fit_family_models(
        _prepare_experiment(spark, data_dir).holdout(),
        new_workspace_path(spark, "family-models"),
    )


def linear_lag_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a ridge regression of log sales on its lags and the promotion flag."""
    sales = Inputs(spark, data_dir).sales
    return fit_ridge_on_lags(pack_series(sales, None, infer_timeline(sales)))


def _rank_all_models(experiment: Experiment) -> DataFrame:
    holdout = experiment.holdout()
    forecast = fit_model(holdout.fit, SMALL_TRAINING_SETTINGS).predict(
        holdout.validation
    )
    boosted_forecast = forecast.withColumnRenamed("pred", "boosted_trees")
    return rank_models(
        boosted_forecast,
        ["boosted_trees"],
        experiment.series,
        holdout.start,
        holdout.end,
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank four per-series methods and a small boosted model on the same holdout."""
    return _rank_all_models(_prepare_experiment(spark, data_dir))


def top_items_experiment(
    spark: SparkSession, data_dir: str, n_items: int = DEFAULT_TOP_ITEMS
) -> DataFrame:
    """Rank the five models from `compare_models`, fitted and scored only on the items with the most data."""
    return _rank_all_models(Experiment.prepare(Inputs(spark, data_dir), n_items))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in the lag features between the training and future rows."""
    experiment = _prepare_experiment(spark, data_dir)
    train_df = experiment.holdout().fit
    return compute_distribution_drift(
        train_df,
        experiment.future(),
        [name for name in train_df.columns if "_lag_" in name],
    )
