"""Output writers. Each writes to a path that must not exist yet and returns the data read back from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.session import new_workspace_path

SUBMISSION_SCHEMA = "id bigint, unit_sales bigint"
FLOATING_TYPES = ("float", "double")

# Parquet v2 pages delta-encode integers that have no dictionary, so a low zstd level is enough.
FAST_PARQUET_OPTIONS = {
    "parquet.writer.version": "v2",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.size.statistics.enabled": False,
}


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: str | None = None,
    searched_by: Sequence[str] | None = None,
) -> DataFrame:
    """Write rows as zstd-compressed Parquet.

    Statistics and dictionary encoding add per-value overhead. If `searched_by` is set, only those columns get
    statistics, and floating-point columns skip dictionary encoding because zstd alone compresses them as well.
    """
    writer = rows.write
    if searched_by is not None:
        stats_options = {
            f"parquet.column.statistics.enabled#{name}": name in searched_by
            for name in rows.columns
        }
        dictionary_options = {
            f"parquet.enable.dictionary#{name}": False
            for name, dtype in rows.dtypes
            if dtype in FLOATING_TYPES
        }
        writer = writer.options(**stats_options, **dictionary_options).option(
            "parquet.size.statistics.enabled", False
        )
    writer.parquet(path, compression="zstd", partitionBy=partition_by)
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return written_df.select(*rows.columns) if partition_by else written_df


def staged(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Stage rows as Parquet in the shared directory. Unlike a checkpoint, this gives join planning a size estimate."""
    return write_parquet(
        rows, new_workspace_path(rows.sparkSession, "staged"), partition_by
    )


def stage_numeric_rows(rows: DataFrame, searched_by: str) -> DataFrame:
    """Stage non-string data more cheaply than `staged`: only `searched_by` gets statistics and dictionary encoding."""
    path = new_workspace_path(rows.sparkSession, "staged")
    settings = ("parquet.column.statistics.enabled", "parquet.enable.dictionary")
    column_options = {
        f"{setting}#{name}": name == searched_by
        for setting in settings
        for name in rows.columns
    }
    rows.write.options(**column_options, **FAST_PARQUET_OPTIONS).parquet(
        path, compression="zstd"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_submission(predictions: DataFrame, path: str) -> DataFrame:
    """Write `(id, unit_sales)` as CSV files with headers, globally sorted by id when read in file name order."""
    predictions.select("id", "unit_sales").orderBy("id").write.csv(path, header=True)
    return read_submission(predictions.sparkSession, path)


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission from CSV."""
    return spark.read.csv(path, SUBMISSION_SCHEMA, header=True)
