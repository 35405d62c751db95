"""Strict reader for CSV files with a header and a declared schema. Any invalid value fails the job."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    format_string,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from shelfcast.sources.schemas import Table

# Matches a full date with an optional time. A plain cast would also accept just a year.
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9:.]+)?\z"
BOOLEAN_LITERALS = {False: ("false", "False", "0"), True: ("true", "True", "1")}


def read_typed_csv(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, matching columns by name.

    Unknown columns are ignored. Booleans may be words or 0/1, and timestamps are truncated to dates.
    Multiline quoted values are allowed only in tables with string columns, so other files stay splittable.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
        multiLine="string" in table.columns.values(),
    )
    missing_columns = [
        name
        for name in table.columns
        if name not in (*raw_df.columns, *table.dispensable)
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")
    dtypes = {
        name: dtype
        for name, dtype in {**table.columns, **table.optional}.items()
        if name in raw_df.columns
    }
    parsed_df = raw_df.select(
        *dtypes,
        *[
            _cast_column(name, dtype).alias(f"typed_{name}")
            for name, dtype in dtypes.items()
        ],
    )
    error_message = coalesce(
        *[_parse_error_message(table, name, dtype) for name, dtype in dtypes.items()]
    )
    typed_row = array(struct(*[col(f"typed_{name}").alias(name) for name in dtypes]))
    # Validate inside a generator so the check also covers rows and columns that the rest of the plan prunes.
    # Validating in a filter would parse every field twice.
    return parsed_df.select(
        inline(
            when(error_message.isNull(), typed_row).otherwise(
                raise_error(error_message)
            )
        )
    )


def _cast_column(name: str, dtype: str) -> Column:
    raw_value = col(name)
    value = raw_value.try_cast(dtype)
    if dtype == "boolean":
        # Fast path for common literals: the cast trims and lowercases its input up to twice.
        return coalesce(
            *[
                when(raw_value.isin(*literals), flag)
                for flag, literals in BOOLEAN_LITERALS.items()
            ],
            value,
        )
    return when(raw_value.rlike(DATE_PATTERN), value) if dtype == "date" else value


def _parse_error_message(table: Table, name: str, dtype: str) -> Column:
    """Return the parse error message for a field, or null if the field is valid."""
    must_have_value = col(name).isNotNull() | lit(name in table.never_null)
    message = format_string(
        f"{table.name}.{name}: '%s' is not of type {dtype}", coalesce(name, lit(""))
    )
    return when(must_have_value & col(f"typed_{name}").isNull(), message)
