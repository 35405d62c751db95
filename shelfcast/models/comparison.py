"""Compare per-series forecasting methods and trained models on the same holdout set."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    element_at,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from shelfcast.config import DAYS_PER_WEEK
from shelfcast.functions.metrics import nwrmsle, perishable_weight
from shelfcast.models.smoothing import auto_ets, auto_theta, forecast_array
from shelfcast.operators.baselines import same_weekday_age, units_at
from shelfcast.sources.schemas import SERIES_KEY


def rank_models(
    forecast: DataFrame,
    trained_models: Sequence[str],
    series: DataFrame,
    start: date,
    end: date,
) -> DataFrame:
    """Rank models by their NWRMSLE on the validation rows from `start` to `end`.

    `forecast` holds these rows, with a prediction column for each of `trained_models`. The ranking also includes
    four per-series baselines, which use only the history in the packed `series` before `start`.
    """
    horizon = (end - start).days + 1
    history = F.slice("units", datediff("last_date", lit(start)) + 2, size("units"))
    baseline_forecasts = (
        series.select(*SERIES_KEY, history.alias("units"))
        .join(forecast.select(*SERIES_KEY).distinct(), SERIES_KEY, "left_semi")
        .select(
            *SERIES_KEY,
            F.slice("units", 1, DAYS_PER_WEEK).alias("last_week"),
            forecast_array(auto_ets, col("units"), horizon).alias("ets"),
            forecast_array(auto_theta, col("units"), horizon).alias("theta"),
        )
    )
    days_ahead = datediff("date", lit(start)) + 1
    predictions = {
        "naive": units_at(0, "last_week"),
        "seasonal_naive": units_at(same_weekday_age(days_ahead), "last_week"),
        "auto_ets": element_at("ets", days_ahead),
        "auto_theta": element_at("theta", days_ahead),
        **{name: col(name) for name in trained_models},
    }
    scores = [
        struct(
            nwrmsle(pred, "unit_sales", perishable_weight()).alias("nwrmsle"),
            lit(name).alias("model_name"),
        )
        for name, pred in predictions.items()
    ]
    return (
        forecast.join(baseline_forecasts, SERIES_KEY, "left")
        .agg(count("*").alias("n_rows"), sort_array(array(*scores)).alias("ranking"))
        .select("n_rows", posexplode("ranking").alias("place", "score"))
        .select(
            "score.model_name",
            "n_rows",
            "score.nwrmsle",
            (col("place") + 1).alias("score_rank"),
        )
    )
