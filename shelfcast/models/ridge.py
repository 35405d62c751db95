"""Ridge regression of log demand on its own lags, used as an interpretable benchmark for the tree model."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, lit

from shelfcast.config import (
    DEFAULT_FEATURE_SETTINGS,
    DEFAULT_TRAINING_SETTINGS,
    FeatureSettings,
    TrainingSettings,
)
from shelfcast.functions.labels import alias_columns
from shelfcast.functions.units import log_target
from shelfcast.operators.packing import value_on_day, unpack_days
from shelfcast.session import create_small_df

COEFFICIENTS_SCHEMA = "term string, coefficient double, n_rows bigint"


def fit_ridge_on_lags(
    series: DataFrame,
    penalty: float = 1.0,
    feature_settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
    training_settings: TrainingSettings = DEFAULT_TRAINING_SETTINGS,
) -> DataFrame:
    """Fit a ridge regression on packed series over the modelling period before the holdout.

    A single aggregation computes the Gram matrix, from which the normal equations are solved exactly.
    The intercept is not penalised.
    """
    terms = {
        "intercept": lit(1.0),
        "promo": value_on_day("promos").cast("double"),
        **{
            f"lag_{lag}": log_target(value_on_day("units", lag))
            for lag in feature_settings.lags
        },
    }
    start_date = greatest(
        date_add("first_date", feature_settings.warm_up),
        lit(training_settings.model_from),
    )
    train_df = (
        unpack_days(series, start_date)
        .filter(col("age") >= training_settings.validation_days)
        .select(
            *alias_columns(terms), log_target(value_on_day("units")).alias("target")
        )
    )
    cross_products = train_df.agg(
        *[
            F.sum(col(a) * col(b))
            for a, b in combinations_with_replacement(train_df.columns, 2)
        ]
    ).first()
    if cross_products[0] is None:
        return create_small_df(series.sparkSession, [], COEFFICIENTS_SCHEMA)

    upper = np.zeros((len(train_df.columns), len(train_df.columns)))
    upper[np.triu_indices_from(upper)] = cross_products
    gram = upper + np.triu(upper, 1).T
    penalties = np.diag([0.0 if term == "intercept" else penalty for term in terms])
    coefficients = np.linalg.solve(gram[:-1, :-1] + penalties, gram[:-1, -1])
    coefficient_rows = [
        (term, coefficient, int(gram[0, 0]))
        for term, coefficient in zip(terms, coefficients, strict=True)
    ]
    return create_small_df(series.sparkSession, coefficient_rows, COEFFICIENTS_SCHEMA)
