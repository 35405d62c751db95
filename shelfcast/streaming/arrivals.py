"""Helpers for reading Parquet file streams and running streaming queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shelfcast.sources.files import FileSystemClient
from shelfcast.sources.schemas import Table


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream, using the table's schema."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if FileSystemClient(spark).is_file(path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.parquet(path)


def run_stream(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> None:
    """Process all available data and return, or run indefinitely if given a trigger interval such as '5 minutes'."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = triggered_writer.option(
        "checkpointLocation", f"{output_dir}/checkpoint"
    ).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
