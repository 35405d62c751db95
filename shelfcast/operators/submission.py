"""Build submission rows by joining daily series forecasts to requests."""

from pyspark.sql import DataFrame

from shelfcast.functions.units import to_order_quantity
from shelfcast.sources.schemas import SERIES_DAY_KEY


def join_predictions_to_requests(requests: DataFrame, forecast: DataFrame) -> DataFrame:
    """Return each request id with its `pred` (null if unmatched) and whole-number `unit_sales` for export."""
    joined = requests.select("id", *SERIES_DAY_KEY).join(
        forecast.select(*SERIES_DAY_KEY, "pred"), SERIES_DAY_KEY, "left"
    )
    return joined.select("id", "pred", to_order_quantity("pred").alias("unit_sales"))
