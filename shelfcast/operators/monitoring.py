"""Daily monitoring metrics, computed from current sales (one row per item, store and day)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_add, lit, when

from shelfcast.functions.metrics import nwrmsle
from shelfcast.functions.units import sold_units
from shelfcast.operators.lookups import with_family_and_weight
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY, STORE_DAY_KEY

# The forecast horizon in days, rounded up to whole weeks.
MONITORED_LAG = 21


def store_day_totals(sales: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute item count, units sold, transactions and units per transaction per store-day with sales or traffic."""
    item_units = sales.select(*STORE_DAY_KEY, sold_units().alias("units"))
    totals = (
        item_units.unionByName(traffic, allowMissingColumns=True)
        .groupBy(*STORE_DAY_KEY)
        .agg(
            count("units").alias("n_items"),
            coalesce(F.sum("units"), lit(0.0)).alias("sold_units"),
            F.max("transactions").alias("transactions"),
        )
    )
    transactions = col("transactions")
    return totals.withColumn(
        "units_per_transaction",
        when(transactions > 0, col("sold_units") / transactions),
    )


def score_lag_forecast(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the NWRMSLE of a seasonal naive forecast (three-week lag) of recorded sales, per day and family."""
    forecasts = sales.select(
        *SERIES_KEY,
        date_add("date", MONITORED_LAG).alias("date"),
        col("unit_sales").alias("forecast")
    )
    return (
        with_family_and_weight(sales.join(forecasts, SERIES_DAY_KEY, "left"), products)
        .groupBy("date", "family")
        .agg(
            count("*").alias("n_rows"),
            nwrmsle(sold_units("forecast"), sold_units(), "weight").alias("nwrmsle"),
        )
    )
