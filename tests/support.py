"""Test helpers for running SQL in DuckDB and comparing results."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.sql import expand_sql_fragments
from shelfcast.session import create_small_df
from shelfcast.sources.schemas import ALL_TABLES, Table


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is the first day of the default calendar."""
    return date(2016, 1, 1) + timedelta(day_number - 1)


def make_df(spark: SparkSession, table: Table, rows: Iterable[tuple]) -> DataFrame:
    return create_small_df(spark, rows, table.ddl)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_columns = columns or df.columns
    return [
        tuple(row)
        for row in df.select(*selected_columns).orderBy(*selected_columns).collect()
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in `data_dir`, expanding any shared `$name` fragments."""
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            path = Path(data_dir, f"{table.name}.parquet")
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{source}')"
            )
        return connection.sql(expand_sql_fragments(sql)).to_arrow_table()


def score(actuals: pd.DataFrame, forecast: pd.Series | float) -> float:
    """Compute the NWRMSLE of a forecast. `actuals` must have `unit_sales` and `perishable` columns."""
    logs = [
        np.log1p(np.maximum(np.asarray(values, float), 0))
        for values in (forecast, actuals["unit_sales"])
    ]
    return float(
        np.sqrt(
            np.average(
                (logs[0] - logs[1]) ** 2,
                weights=np.where(actuals["perishable"], 1.25, 1),
            )
        )
    )


@contextmanager
def configured(spark: SparkSession, options: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in options}
    for key, value in options.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for column_name in expected.column_names:
        _assert_same_values(actual[column_name], expected[column_name], column_name)


def _assert_same_values(
    actual: pa.ChunkedArray, expected: pa.ChunkedArray, column_name: str
) -> None:
    if pa.types.is_list(expected.type):
        assert pc.list_value_length(actual).equals(
            pc.list_value_length(expected)
        ), column_name
        actual = pc.list_flatten(actual)
        expected = pc.list_flatten(expected)
    assert actual.type == expected.type, column_name
    assert actual.is_null().equals(expected.is_null()), f"nulls of {column_name}"
    if pa.types.is_floating(expected.type):
        tolerance = 2e-7 if expected.type == pa.float32() else 1e-9
        np.testing.assert_allclose(
            actual.to_numpy(),
            expected.to_numpy(),
            tolerance,
            1e-10,
            err_msg=column_name,
        )
    elif not actual.equals(expected):
        assert actual.to_pylist() == expected.to_pylist(), column_name
