"""A Parquet table with atomic updates to monthly partitions.

Each update is a run (see `runs`) that writes only the months it changes. The run record is a manifest
of the directories that make up every month, so writing it commits the update atomically.
"""

from collections.abc import Callable, Collection, Iterator
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, year
from pyspark.sql.types import StructType

from shelfcast.sources.files import FileSystemClient
from shelfcast.sources.runs import RunStore

PARTITION_COLUMN = "year_month"
MAX_FOLDERS = 12
MIN_ROWS_PER_TASK = 100_000
MAX_ROWS_PER_TASK = 1_500_000


def to_year_month(day: date) -> int:
    """Convert a date to a YYYYMM integer such as 201708."""
    return day.year * 100 + day.month


def year_month_column(day: Column | str = "date") -> Column:
    """Convert a date column to a YYYYMM integer, like `to_year_month`."""
    return year(day) * 100 + F.month(day)


def collect_months(rows: DataFrame, day: Column | str = "date") -> set[int]:
    """Collect the distinct months in `rows` as YYYYMM integers."""
    return {
        month for (month,) in rows.select(year_month_column(day)).distinct().collect()
    }


class MonthlyTable:
    """A table stored under `folder` with the given `schema`, partitioned by the month of `date_column` if set."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        date_column: str | None = "date",
    ) -> None:
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.date_column = date_column
        self._runs = RunStore(spark, folder)

    def _folders(self) -> dict[int, list[str]]:
        run = self._runs.latest()
        return (
            {int(month): folders for month, folders in run.record["months"].items()}
            if run
            else {}
        )

    def notes(self) -> dict[str, Any] | None:
        """Return the metadata saved with the latest update, or None if the table was never written."""
        run = self._runs.latest()
        return run and run.record["notes"]

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `months`. Later updates do not affect the result."""
        manifest = self._folders()
        return self._read(
            [
                name
                for month in manifest
                if months is None or month in months
                for name in manifest[month]
            ]
        )

    def _read(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[f"{self._runs.folder}/{folder}" for folder in folders]
        )

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append rows without rewriting existing files."""
        self._update(rows, self._folders(), notes)

    def replace(
        self,
        rows: DataFrame,
        months: Collection[int] | None = None,
        *,
        laid_out: bool = False,
        **notes: Any,
    ) -> None:
        """Overwrite the given months with `rows`, or the whole table if `months` is None.

        Set `laid_out` to skip the shuffle when `rows` already has the partition count given by `writing_tasks`.
        """
        manifest = {} if months is None else self._folders()
        retained_folders = {
            month: folders for month, folders in manifest.items() if month not in months
        }
        self._update(rows, retained_folders, notes, laid_out)

    def writing_tasks(self, n_rows: int) -> int:
        """Return a write task count that uses the available cores and lets each task sort by month in memory."""
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, n_rows // MIN_ROWS_PER_TASK
        )
        return max(parallelism, n_rows // MAX_ROWS_PER_TASK + 1)

    def compact(
        self, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """For each month with over `MAX_FOLDERS` directories, compact the newest into one, applying `merge`.

        Beyond the newest two, compaction extends to a directory only once the newer ones total half its size. This
        limits write amplification: a few late rows never rewrite a full month, and each row is rewritten rarely.
        """
        manifest, folders_to_compact = self._folders(), []
        for folders in manifest.values():
            if len(folders) > MAX_FOLDERS:
                sizes = [
                    FileSystemClient(self.spark).size(f"{self._runs.folder}/{folder}")
                    for folder in folders
                ]
                eligible_indices = [
                    index
                    for index, size in enumerate(sizes)
                    if size <= 2 * sum(sizes[index + 1 :])
                ]
                start_index = min([*eligible_indices, len(folders) - 2])
                folders_to_compact += folders[start_index:]
                del folders[start_index:]
        if folders_to_compact:
            self._update(merge(self._read(folders_to_compact)), manifest, self.notes())

    def _update(
        self,
        rows: DataFrame,
        manifest: dict[int, list[str]],
        notes: dict[str, Any],
        laid_out: bool = False,
    ) -> None:
        path = self._runs.begin()
        month, rebalance_keys = (
            (year_month_column(self.date_column), [self.date_column])
            if self.date_column
            else (lit(0), [])
        )
        # Rebalancing coalesces small days into one task and splits large days across tasks. At scale each
        # file therefore holds a single day, which enables file skipping on date filters.
        rows = rows.select(*self.schema.names, month.alias(PARTITION_COLUMN))
        rows = rows if laid_out else rows.hint("rebalance", *rebalance_keys)
        rows.write.parquet(
            f"{path}/data", partitionBy=PARTITION_COLUMN, compression="zstd"
        )
        for month, folder in self._written(path):
            manifest.setdefault(month, []).append(folder)
        self._runs.finish(path, {"months": manifest, "notes": notes})

    def _written(self, path: str) -> Iterator[tuple[int, str]]:
        """Yield each month that a run wrote, with its partition directory relative to the table root."""
        for name in FileSystemClient(self.spark).names_in(f"{path}/data"):
            column, _, month = name.partition("=")
            if column == PARTITION_COLUMN:
                yield int(month), f"{path}/data/{name}".removeprefix(
                    f"{self._runs.folder}/"
                )

    def unused_folders(self) -> list[str]:
        """List directories superseded by later updates. They can be deleted once no reader is using them."""
        written_folders = [
            folder
            for path in self._runs.earlier_paths()
            for _, folder in self._written(path)
        ]
        active_folders = {
            folder for folders in self._folders().values() for folder in folders
        }
        return [
            f"{self._runs.folder}/{folder}"
            for folder in written_folders
            if folder not in active_folders
        ]
