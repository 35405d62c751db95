"""The date range and forecast cutoff of a run."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, sequence

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, FeatureSettings

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Timeline:
    """An inclusive date range from `first` to `last`, with the forecast period starting at `cutoff`.

    Empty inputs produce an empty range, where `last` is the day before `first`.
    """

    first: date
    cutoff: date
    last: date
    has_rows: bool = True

    @property
    def n_days(self) -> int:
        return max((self.last - self.first).days + 1, 0)

    def days(self) -> Column:
        """Return all dates in the range as an array column to explode."""
        if not self.n_days:
            return array().cast("array<date>")
        return sequence(lit(self.first), lit(self.last))


def infer_timeline(
    sales: DataFrame,
    requests: DataFrame | None = None,
    settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
) -> Timeline:
    """Infer the end date and forecast cutoff by scanning the date columns.

    The cutoff is the first requested date; without requests, the last `horizon` days are the forecast period.
    Collecting these dates as literals enables predicate pushdown for downstream date filters.
    """
    dates = sales.select("date", lit(None).cast("date").alias("requested"))
    if requests is not None:
        dates = dates.union(requests.select("date", "date"))
    max_date, first_request_date = dates.agg(F.max("date"), F.min("requested")).first()
    last_date = max_date or settings.date_from - ONE_DAY
    cutoff = first_request_date or last_date - timedelta(settings.horizon - 1)
    return Timeline(
        settings.date_from, cutoff, last_date, has_rows=max_date is not None
    )
