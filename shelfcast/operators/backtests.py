"""Backtests of the naive baselines, with overall scores and breakdowns.

Forecasts and actuals come from the same packed series, so a backtest needs no join: rows are exploded within
each task and aggregated before any shuffle. Pooled scores require history enriched by `with_family_and_weight`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    desc,
    explode,
    get,
    grouping_id,
    least,
    lit,
    log1p,
    row_number,
    sequence,
    struct,
    transform,
    when,
)

from shelfcast.config import (
    DEFAULT_FEATURE_SETTINGS,
    DEFAULT_TRAINING_SETTINGS,
    DAYS_PER_WEEK,
)
from shelfcast.functions.arrays import array_mean
from shelfcast.functions.labels import alias_columns, null_to_all, null_to_unknown
from shelfcast.functions.metrics import nwrmsle, squared_log_error, weighted_rmse
from shelfcast.operators.baselines import (
    BASELINE_WINDOW_DAYS,
    same_weekday_age,
    units_at,
)
from shelfcast.operators.lookups import with_family_and_weight, with_store_attributes
from shelfcast.operators.packing import length_in_days
from shelfcast.sources.schemas import SERIES_KEY

BASELINES = ["naive", "seasonal_naive"]
HOLDOUT_DAYS = DEFAULT_TRAINING_SETTINGS.validation_days
# Days of history required to evaluate the naive baselines on the holdout.
HOLDOUT_HISTORY_DAYS = HOLDOUT_DAYS + DAYS_PER_WEEK
# Scores within this tolerance are tied; ties are broken in favour of the simpler method.
TIE_TOLERANCE = 1e-9


def build_backtest_rows(
    history: DataFrame, horizon: int, every: int | None = None
) -> DataFrame:
    """Return one row per series, `origin` and `days_ahead`, with the `actual` and each baseline's forecast.

    The latest origin is `horizon` days before the last date. If `every` is set, earlier origins are added
    at that interval in days, back to the start of the series.
    """
    min_origin_age = lit(horizon)
    max_origin_age = length_in_days() - 1
    origin_ages = (
        array(min_origin_age)
        if every is None
        else sequence(min_origin_age, max_origin_age, lit(every))
    )
    origin_age = col("origin_age")
    days_ahead = col("days_ahead")
    return (
        history.filter(max_origin_age >= min_origin_age)
        .withColumn("origin_age", explode(origin_ages))
        .withColumn("days_ahead", explode(sequence(lit(1), min_origin_age)))
        .withColumns(
            {
                "origin": date_sub("last_date", origin_age),
                "actual": units_at(origin_age - days_ahead),
                "naive": units_at(origin_age),
                "seasonal_naive": units_at(origin_age + same_weekday_age(days_ahead)),
            }
        )
    )


def _baseline_scores() -> list[Column]:
    return [nwrmsle(model, "actual", "weight").alias(model) for model in BASELINES]


def compute_holdout_scores(history: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Compute each baseline's NWRMSLE over the last `days` days. The result is empty if no series has enough history."""
    scores = build_backtest_rows(history, days).agg(
        count("*").alias("n_rows"),
        F.sum("weight").alias("total_weight"),
        *_baseline_scores(),
    )
    return (
        scores.filter(col("n_rows") > 0)
        .unpivot(["n_rows", "total_weight"], BASELINES, "model_name", "nwrmsle")
        .select("model_name", "n_rows", "total_weight", "nwrmsle")
    )


def compute_rolling_origin_scores(
    history: DataFrame, horizon: int = DEFAULT_FEATURE_SETTINGS.horizon
) -> DataFrame:
    """Compute each baseline's NWRMSLE over consecutive periods of `horizon` days."""
    return (
        build_backtest_rows(history, horizon, every=horizon)
        .groupBy("origin")
        .agg(count_if(col("days_ahead") == 1).alias("n_series"), *_baseline_scores())
        .unpivot(["origin", "n_series"], BASELINES, "model_name", "nwrmsle")
        .select("origin", "model_name", "n_series", "nwrmsle")
    )


def score_baselines_by_days_ahead(
    history: DataFrame, horizon: int = DEFAULT_FEATURE_SETTINGS.horizon
) -> DataFrame:
    """Compute each baseline's NWRMSLE by `days_ahead`, using every day as a forecast origin."""
    # Each value is read 3 * horizon times, so apply the log transform once up front.
    log_history = history.withColumn(
        "units", transform("units", lambda units: log1p(units))
    )
    errors = {model: col(model) - col("actual") for model in BASELINES}
    return (
        build_backtest_rows(log_history, horizon, every=1)
        .groupBy("days_ahead")
        .agg(
            count("*").alias("n_rows"),
            *[
                weighted_rmse(error * error, "weight").alias(model)
                for model, error in errors.items()
            ],
        )
        .unpivot(["days_ahead", "n_rows"], BASELINES, "model_name", "nwrmsle")
        .select("model_name", "days_ahead", "n_rows", "nwrmsle")
    )


def score_holdout_by_segment(
    history: DataFrame, stores: DataFrame, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Compute the seasonal naive holdout error by family and store type, with all subtotals."""
    with_store_type = with_store_attributes(history, stores).withColumn(
        "store_type", null_to_unknown("type")
    )
    grain = get(
        lit(["family_type", "family", "type", "total"]), grouping_id().cast("int")
    )
    measures = {
        "n_rows": count("*"),
        "actual_units": F.sum("actual"),
        "forecast_units": F.sum("seasonal_naive"),
        "nwrmsle": nwrmsle("seasonal_naive", "actual", "weight"),
    }
    return (
        build_backtest_rows(with_store_type, days)
        .cube("family", "store_type")
        .agg(grain.alias("grain"), *alias_columns(measures))
        .withColumns(
            {"family": null_to_all("family"), "store_type": null_to_all("store_type")}
        )
        .select("grain", "family", "store_type", *measures)
    )


def select_best_baselines(history: DataFrame, days: int = HOLDOUT_DAYS) -> DataFrame:
    """Select the best method per series: naive, seasonal naive, or the pre-holdout mean over `BASELINE_WINDOW_DAYS`."""
    recent_mean_col = f"mean_{BASELINE_WINDOW_DAYS}"
    methods = [*BASELINES, recent_mean_col]
    scores = (
        build_backtest_rows(
            history.withColumn(
                recent_mean_col,
                array_mean(F.slice("units", days + 1, BASELINE_WINDOW_DAYS)),
            ),
            days,
        )
        .groupBy(*SERIES_KEY)
        .agg(*[nwrmsle(method, "actual", lit(1.0)).alias(method) for method in methods])
    )
    best_score = least(*methods)
    candidates = [
        when(
            col(method) <= best_score + TIE_TOLERANCE,
            struct(lit(method).alias("model_name"), col(method).alias("rmsle")),
        )
        for method in methods
    ]
    return scores.select(*SERIES_KEY, coalesce(*candidates).alias("best")).select(
        *SERIES_KEY, "best.*"
    )


def find_worst_series(
    history: DataFrame,
    products: DataFrame,
    n_per_family: int = 10,
    days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Return the series in each family that contribute most to the seasonal naive holdout error.

    Spark applies the rank limit within each map task first, which avoids a full sort of large families.
    """
    errors = (
        build_backtest_rows(history, days)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sum(squared_log_error("seasonal_naive", "actual")).alias("squared_error")
        )
    )
    rank = row_number().over(
        Window.partitionBy("family").orderBy(desc("loss"), *SERIES_KEY)
    )
    return (
        with_family_and_weight(errors, products)
        .withColumn("loss", F.round(col("weight") * col("squared_error"), 6))
        .select("family", rank.alias("loss_rank"), *SERIES_KEY, "loss")
        .filter(col("loss_rank") <= n_per_family)
    )
