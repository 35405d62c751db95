"""Lag table maintenance: initial build, nightly incremental appends, and refreshes after corrections."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, FeatureSettings
from shelfcast.operators.deliveries import filter_from_date
from shelfcast.operators.lag_updates import (
    get_changed_rows,
    apply_series_corrections,
    get_required_dates,
    build_lag_table,
    build_next_day_rows,
)
from shelfcast.operators.packing import length_in_days
from shelfcast.operators.series import pack_series
from shelfcast.operators.timeline import ONE_DAY, Timeline
from shelfcast.sources.monthly_table import (
    MonthlyTable,
    to_year_month,
    year_month_column,
    collect_months,
)
from shelfcast.sources.schemas import SERIES_KEY
from shelfcast.sources.sinks import staged


class LagTable:
    """Table of unit sales, promotion flags and their lags, with one row per series and day, stored under `folder`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: FeatureSettings = DEFAULT_FEATURE_SETTINGS,
    ) -> None:
        self.settings = settings
        lag_fields = ", ".join(
            f"sales_lag_{lag} float, promo_lag_{lag} float" for lag in settings.lags
        )
        schema = f"item_nbr bigint, store_nbr bigint, date date, unit_sales float, onpromotion boolean, {lag_fields}"
        self._table = MonthlyTable(spark, folder, schema)

    def read(self) -> DataFrame:
        return self._table.read()

    def last_day(self) -> date:
        """Return the last date that the table covers."""
        metadata = self._table.notes()
        if metadata is None:
            raise FileNotFoundError("the lag table has not been built yet")
        return date.fromisoformat(metadata["through"])

    def build(self, sales_df: DataFrame, end_date: date) -> None:
        """Rebuild the whole table from sales up to and including `end_date`."""
        timeline = Timeline(
            self.settings.date_from, cutoff=end_date + ONE_DAY, last=end_date
        )
        self._store(staged(pack_series(sales_df, None, timeline)), end_date)

    def append_day(self, sales_df: DataFrame, day: date) -> None:
        """Append the next day, reading only that day's sales. Does nothing if the table already covers `day`."""
        last_day = self.last_day()
        lags = self.settings.lags
        if day <= last_day:
            return
        if day != last_day + ONE_DAY:
            raise ValueError(
                f"the lag table ends on {last_day}, so {day} cannot be next"
            )
        history_df = self._table.read(
            {
                to_year_month(required_date)
                for required_date in get_required_dates(day, lags)
            }
        )
        self._table.append(
            build_next_day_rows(
                history_df,
                filter_from_date(sales_df, self.settings.date_from),
                day,
                lags,
            ),
            through=day,
        )

    def refresh(self, corrections_df: DataFrame) -> DataFrame:
        """Upsert the rows that corrections add or change, and return them with their `change_kind`."""
        corrections_df = filter_from_date(corrections_df, self.settings.date_from)
        last_day = self.last_day()
        min_date, max_date = corrections_df.agg(F.min("date"), F.max("date")).first()
        end_date = max(last_day, max_date or last_day)
        # Monthly partitions are rewritten in full, so read from the start of the month minus the longest lag.
        lookback_start = min(last_day, min_date or last_day).replace(day=1) - timedelta(
            self.settings.warm_up
        )
        series_df = staged(
            apply_series_corrections(
                filter_from_date(self.read(), lookback_start), corrections_df, end_date
            )
        )
        changes_df = staged(get_changed_rows(series_df, self.settings.lags))
        self._store(series_df, end_date, collect_months(changes_df))
        return changes_df

    def _store(
        self,
        series_df: DataFrame,
        end_date: date,
        months: Collection[int] | None = None,
    ) -> None:
        """Overwrite the given monthly partitions (all by default) from packed series.

        Series are exploded into wide daily rows in the write tasks, after the shuffle.
        """
        n_rows = series_df.agg(F.sum(length_in_days())).first()[0] or 0
        lag_df = build_lag_table(
            series_df.repartition(self._table.writing_tasks(n_rows), *SERIES_KEY),
            self.settings.lags,
        )
        lag_df = (
            lag_df
            if months is None
            else lag_df.filter(year_month_column().isin(list(months)))
        )
        self._table.replace(lag_df, months, laid_out=True, through=end_date)
