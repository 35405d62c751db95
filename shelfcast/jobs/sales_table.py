"""Upsert sales and corrections into the sales table, which has one row per item, store and day.

Both upserts are idempotent and rewrite only the affected monthly partitions. The `delivered` and `corrected`
flags record whether a key has ever appeared in a sales batch or a corrections batch, respectively.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from shelfcast.functions.units import MAX_BIGINT, nan_to_null
from shelfcast.operators.deliveries import current_sales
from shelfcast.sources.monthly_table import MonthlyTable, collect_months
from shelfcast.sources.schemas import SERIES_DAY_KEY, SERIES_KEY

SALES_TABLE_SCHEMA = (
    "date date, store_nbr bigint, item_nbr bigint, id bigint, unit_sales float, onpromotion boolean,"
    " delivered boolean, corrected boolean"
)


def get_sales_table(spark: SparkSession, folder: str) -> MonthlyTable:
    """Return the sales table under `folder`. It is empty until the first upsert."""
    return MonthlyTable(spark, folder, SALES_TABLE_SCHEMA)


def correction_status() -> Column:
    """Return a row's correction status: 'kept', 'updated' or 'inserted'."""
    return (
        when(~col("corrected"), "kept")
        .when(col("delivered"), "updated")
        .otherwise("inserted")
    )


def upsert_sales(table: MonthlyTable, sales_df: DataFrame) -> set[int]:
    """Upsert sales and return the affected months. The largest id wins, but corrections are never overwritten."""
    rank = when(col("corrected"), MAX_BIGINT).otherwise(col("id"))
    return _upsert(table, sales_df, corrected=False, rank=rank)


def upsert_corrections(table: MonthlyTable, corrections_df: DataFrame) -> set[int]:
    """Upsert corrections and return the affected months. A correction replaces the whole row, regardless of id."""
    return _upsert(
        table,
        current_sales(corrections_df),
        corrected=True,
        rank=col("is_new").isNotNull(),
    )


def _upsert(
    table: MonthlyTable, updates_df: DataFrame, corrected: bool, rank: Column
) -> set[int]:
    months = collect_months(updates_df)
    incoming_df = updates_df.withColumns(
        {
            "delivered": lit(not corrected),
            "corrected": lit(corrected),
            "is_new": lit(True),
        }
    )
    versions_df = table.read(months).unionByName(incoming_df, allowMissingColumns=True)
    # Range partitioning co-locates each key's versions and clusters the output files by date in a single shuffle.
    merged_df = (
        versions_df.repartitionByRange(
            table.writing_tasks(versions_df.count()), "date", *SERIES_KEY
        )
        .groupBy(*SERIES_DAY_KEY)
        .agg(
            max_by("id", rank).alias("id"),
            max_by(nan_to_null(), rank).alias("unit_sales"),
            max_by("onpromotion", rank).alias("onpromotion"),
            F.max("delivered").alias("delivered"),
            F.max("corrected").alias("corrected"),
        )
    )
    table.replace(merged_df, months, laid_out=True)
    return months
