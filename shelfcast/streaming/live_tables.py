"""Tables maintained incrementally from the sales stream.

Each micro-batch is deduplicated and appended to a sales table. Derived rows for the affected keys are then recomputed
from that table and appended as a new version. As a result, a batch writes roughly as many rows as it receives, a
restated sale exactly replaces its earlier contribution, and replaying a batch after a restart is idempotent.

Each public function runs its stream (see `run_stream`) and returns a snapshot of the resulting table.
"""

from collections.abc import Collection, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    trunc,
)

from shelfcast.config import DEFAULT_FEATURE_SETTINGS, DEFAULT_TRAINING_SETTINGS
from shelfcast.operators.deliveries import current_sales, filter_from_date
from shelfcast.operators.monitoring import (
    MONITORED_LAG,
    score_lag_forecast,
    store_day_totals,
)
from shelfcast.operators.promotions import merge_spells, build_single_day_spells
from shelfcast.sources.monthly_table import MonthlyTable, to_year_month, collect_months
from shelfcast.sources.schemas import SALES, SERIES_KEY, STORE_DAY_KEY
from shelfcast.streaming.arrivals import run_stream

TOTALS_SCHEMA = "store_nbr bigint, date date, n_items bigint, sold_units double, transactions int, units_per_transaction double"
ACCURACY_SCHEMA = "date date, family string, n_rows bigint, nwrmsle double"
SPELLS_SCHEMA = (
    "item_nbr bigint, store_nbr bigint, date date,"
    " spells array<struct<spell_start date, spell_end date, promo_days bigint, promo_units double>>"
)


class VersionedTable:
    """A derived table versioned by batch number. Reads return the latest version of each key."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ) -> None:
        self._table = MonthlyTable(spark, path, f"{schema}, batch_no bigint")
        self._newest_first = Window.partitionBy(*keys).orderBy(desc("batch_no"))

    def put(self, df: DataFrame, batch_no: int) -> None:
        self._table.append(df.withColumn("batch_no", lit(batch_no).cast("bigint")))
        self._table.compact(self._newest)

    def read(self, dates: Collection[date] | None = None) -> DataFrame:
        return self._newest(
            self._table.read() if dates is None else _read_dates(self._table, dates)
        ).drop("batch_no")

    def _newest(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("age", row_number().over(self._newest_first))
            .filter("age = 1")
            .drop("age")
        )


def _open_sales_table(spark: SparkSession, output_dir: str) -> MonthlyTable:
    """Open the sales table. It may contain multiple rows per key; deduplicate with `current_sales`."""
    return MonthlyTable(spark, f"{output_dir}/sales", SALES.ddl)


def _append_sales_batch(table: MonthlyTable, batch: DataFrame, batch_no: int) -> None:
    table.append(current_sales(batch), batch_no=batch_no)
    table.compact(current_sales)


def _collect_dates(df: DataFrame) -> set[date]:
    return {day for (day,) in df.select("date").distinct().collect()}


def _read_dates(table: MonthlyTable, dates: Collection[date]) -> DataFrame:
    return table.read({to_year_month(day) for day in dates}).filter(
        col("date").isin(list(dates))
    )


def run_sales_stream(
    sales: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> DataFrame:
    """Maintain deduplicated sales, keeping the row with the highest id per item, store and day."""
    sales_table = _open_sales_table(sales.sparkSession, output_dir)
    run_stream(
        sales.writeStream.foreachBatch(partial(_append_sales_batch, sales_table)),
        output_dir,
        trigger_interval,
    )
    return current_sales(sales_table.read())


def run_store_totals_stream(
    sales: DataFrame,
    traffic: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    date_from: date = DEFAULT_FEATURE_SETTINGS.date_from,
) -> DataFrame:
    """Maintain item count, units, transactions and units per transaction for each store and day in either stream."""
    sales_table = _open_sales_table(sales.sparkSession, output_dir)
    totals_table = VersionedTable(
        sales.sparkSession, f"{output_dir}/totals", TOTALS_SCHEMA, STORE_DAY_KEY
    )
    traffic_columns = [*STORE_DAY_KEY, "transactions"]

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        _append_sales_batch(sales_table, batch.dropna(subset="id"), batch_no)
        dates = _collect_dates(batch)
        affected_keys = batch.select(*STORE_DAY_KEY).distinct()
        affected_sales = current_sales(
            _read_dates(sales_table, dates).join(
                affected_keys, STORE_DAY_KEY, "left_semi"
            )
        )
        existing_traffic = (
            totals_table.read(dates)
            .join(affected_keys, STORE_DAY_KEY, "left_semi")
            .select(*traffic_columns)
        )
        totals_table.put(
            store_day_totals(
                affected_sales,
                existing_traffic.union(
                    batch.filter(isnull("id")).select(*traffic_columns)
                ),
            ),
            batch_no,
        )

    combined_stream = filter_from_date(
        sales.unionByName(traffic, allowMissingColumns=True), date_from
    )
    run_stream(
        combined_stream.writeStream.foreachBatch(process_batch),
        output_dir,
        trigger_interval,
    )
    return totals_table.read()


def run_accuracy_stream(
    sales: DataFrame,
    products: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    scored_from: date = DEFAULT_TRAINING_SETTINGS.model_from,
) -> DataFrame:
    """Maintain the error of the same-weekday lag forecast per day and product family."""
    sales_table = _open_sales_table(sales.sparkSession, output_dir)
    lag = timedelta(MONITORED_LAG)
    accuracy_table = VersionedTable(
        sales.sparkSession,
        f"{output_dir}/accuracy",
        ACCURACY_SCHEMA,
        ["date", "family"],
    )

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        _append_sales_batch(sales_table, batch, batch_no)
        # A sale affects two dates: it is the actual for its own date and the forecast for that date plus the lag.
        dates = {
            day
            for sale_date in _collect_dates(batch)
            for day in (sale_date, sale_date + lag)
            if day >= scored_from
        }
        scoring_sales = current_sales(
            _read_dates(sales_table, dates | {day - lag for day in dates})
        )
        accuracy_table.put(
            score_lag_forecast(scoring_sales, products).filter(
                col("date").isin(list(dates))
            ),
            batch_no,
        )

    run_stream(
        filter_from_date(sales, scored_from - lag).writeStream.foreachBatch(
            process_batch
        ),
        output_dir,
        trigger_interval,
    )
    return accuracy_table.read()


def run_promotion_spells_stream(
    sales: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    date_from: date = DEFAULT_FEATURE_SETTINGS.date_from,
) -> DataFrame:
    """Maintain each series' promotion spells. Spells are stored per series and month, and merged on read."""
    sales_table = _open_sales_table(sales.sparkSession, output_dir)
    keys = [*SERIES_KEY, "month"]
    spells_table = VersionedTable(
        sales.sparkSession, f"{output_dir}/spells", SPELLS_SCHEMA, [*SERIES_KEY, "date"]
    )

    def with_month(df: DataFrame, date_column: str = "date") -> DataFrame:
        return df.withColumn("month", trunc(date_column, "month"))

    def process_batch(batch: DataFrame, batch_no: int) -> None:
        _append_sales_batch(sales_table, batch, batch_no)
        affected_keys = with_month(batch).select(*keys).distinct()
        affected_sales = current_sales(
            with_month(sales_table.read(collect_months(batch))).join(
                affected_keys, keys, "left_semi"
            )
        )
        spell = struct("spell_start", "spell_end", "promo_days", "promo_units")
        spells = merge_spells(
            with_month(build_single_day_spells(affected_sales), "spell_start"), keys
        )
        # Left join so that a month with no remaining promotion days also gets a new version.
        updates = affected_keys.join(
            spells.groupBy(*keys).agg(collect_list(spell).alias("spells")), keys, "left"
        )
        spells_table.put(updates.withColumnRenamed("month", "date"), batch_no)

    run_stream(
        filter_from_date(sales, date_from).writeStream.foreachBatch(process_batch),
        output_dir,
        trigger_interval,
    )
    return merge_spells(spells_table.read().select(*SERIES_KEY, inline("spells")))
