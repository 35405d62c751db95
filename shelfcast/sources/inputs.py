"""Readers for the input tables in a data directory."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any, Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.operators.deliveries import ensure_ids
from shelfcast.sources import schemas
from shelfcast.sources.files import FileSystemClient
from shelfcast.sources.schemas import Table
from shelfcast.sources.sinks import stage_numeric_rows
from shelfcast.sources.typed_csv import read_typed_csv


@dataclass(frozen=True)
class Inputs:
    """Input tables stored as `<folder>/<table>.parquet` or `<folder>/<table>.csv`, each a file or a directory.

    `paths` overrides the location of individual tables; a path of None marks the table as missing.
    """

    spark: SparkSession
    folder: str
    file_format: Literal["parquet", "csv"] = "parquet"
    paths: Mapping[str, str | None] = field(default_factory=dict)

    def find(self, table: Table) -> str | None:
        """Return the path of a table, or None if it does not exist."""
        path = self.paths.get(
            table.name, f"{self.folder}/{table.name}.{self.file_format}"
        )
        return path if path and FileSystemClient(self.spark).exists(path) else None

    def path(self, table: Table) -> str:
        """Return the path of a required table, raising FileNotFoundError if it is missing."""
        path = self.find(table)
        if path is None:
            location = self.paths.get(table.name) or self.folder
            raise FileNotFoundError(
                f"the required input {table.name} is missing from {location}"
            )
        return path

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema. Sales may omit ids if they have no conflicting rows."""
        path = self.path(table)
        if self.file_format == "parquet":
            df = self.spark.read.schema(table.ddl).parquet(path)
            lacks_ids = (
                table is schemas.SALES
                and "id" not in self.spark.read.parquet(path).columns
            )
            return ensure_ids(df) if lacks_ids else df
        df = read_typed_csv(self.spark, path, table)
        # Stage as Parquet: jobs scan these tables repeatedly by column and date, and each CSV scan would parse it all.
        df = (
            stage_numeric_rows(df, searched_by="date")
            if table in (schemas.SALES, schemas.REQUESTS)
            else df
        )
        missing_columns = {
            name: lit(None).cast(dtype)
            for name, dtype in table.columns.items()
            if name not in df.columns
        }
        df = df.withColumns(missing_columns).select(
            *dict.fromkeys([*table.columns, *df.columns])
        )
        return ensure_ids(df) if "id" in missing_columns else df

    def signatures(self, *tables: Table) -> dict[str, Any]:
        """Return the current fingerprint of each given table, used to detect stale results."""
        table_paths = {table.name: self.find(table) for table in tables}
        return {
            name: path and FileSystemClient(self.spark).signature(path)
            for name, path in table_paths.items()
        }

    @cached_property
    def sales(self) -> DataFrame:
        return self.read(schemas.SALES)

    @cached_property
    def corrections(self) -> DataFrame:
        return self.read(schemas.CORRECTIONS)

    @cached_property
    def requests(self) -> DataFrame:
        return self.read(schemas.REQUESTS)

    @cached_property
    def requests_if_any(self) -> DataFrame | None:
        """The requests table, or None if it is missing. A path set explicitly in `paths` must exist."""
        requests_path = self.paths.get(schemas.REQUESTS.name) or self.find(
            schemas.REQUESTS
        )
        return self.requests if requests_path else None

    @cached_property
    def stores(self) -> DataFrame:
        return self.read(schemas.STORES)

    @cached_property
    def products(self) -> DataFrame:
        return self.read(schemas.PRODUCTS)

    @cached_property
    def traffic(self) -> DataFrame:
        return self.read(schemas.TRAFFIC)

    @cached_property
    def holidays(self) -> DataFrame:
        return self.read(schemas.HOLIDAYS)

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.read(schemas.LANDING_FILES)
