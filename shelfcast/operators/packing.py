"""Daily values packed into arrays, one row per series or store.

Element `k` of an array is the value `k` days before `last_date`; `k` is called the day's *age*. All
arrays in a run share `last_date`, so a given age indexes the same day in each of them. A lag of `n`
days is the element at `age + n`, and days before the start read as null.

An array has one element per calendar day, regardless of data volume. Joins and shuffles operate on
these compact rows; the full daily panel is only generated in the final stage, by `unpack_days`.
"""

from collections.abc import Sequence
from datetime import date
from enum import Enum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    zip_with,
)

# Days are first pivoted into blocks of this size, so the more expensive collect step handles fewer rows.
BLOCK_DAYS = 8


class DailyAggregation(Enum):
    """SQL aggregate templates that reduce one day's rows to a single value."""

    ONLY_ROW = "max(if({is_day}, {value}, null))"
    GREATEST_ID = "max_by({value}, if({is_day}, id, null))"
    SUM = "sum(if({is_day}, {value}, null))"


class Daily(NamedTuple):
    """Specification of a packed array: `value` aggregated over each day's rows using `merge`.

    Null results, such as on days without rows, are filled with 0 or false unless `fill_gaps` is disabled.
    """

    value: Column
    merge: DailyAggregation = DailyAggregation.ONLY_ROW
    fill_gaps: bool = True


def pack_days(
    rows: DataFrame,
    keys: Sequence[str],
    last_date: Column | date,
    *,
    days: int | None = None,
    **array_specs: Daily,
) -> DataFrame:
    """Pack rows dated up to `last_date` into dense arrays that extend back to each key's `first_date`.

    If `days` is given, arrays are truncated to that length. Rows are aggregated map-side, so the shuffle
    volume per key is bounded by the number of calendar days, regardless of the key's row count.
    """
    age = datediff("last_date", "date")
    if days is not None:
        # Older rows only affect `first_date`. Capping their age lets them aggregate before the shuffle.
        age = least(age, lit(days))
    indexed = (
        rows.withColumn("last_date", lit(last_date))
        .withColumns(
            {"block": (age / BLOCK_DAYS).cast("int"), "slot": age % BLOCK_DAYS}
        )
        .withColumns({name: spec.value for name, spec in array_specs.items()})
    )
    dtypes = dict(indexed.dtypes)
    fill_exprs = {
        name: f"cast({0 if spec.fill_gaps else 'null'} as {dtypes[name]})"
        for name, spec in array_specs.items()
    }
    blocks = indexed.groupBy(*keys, "last_date", "block").agg(
        F.min("date").alias("first_date"),
        *[
            _pivot_block(name, spec.merge, fill_exprs[name]).alias(name)
            for name, spec in array_specs.items()
        ],
    )
    # A key's blocks are now spread across partitions, so a partial collect before the shuffle would save nothing.
    collected = (
        blocks.repartition(*keys)
        .groupBy(*keys, "last_date")
        .agg(
            F.min("first_date").alias("first_date"),
            sort_array(collect_list(struct("block", *array_specs))).alias("blocks"),
        )
    )
    length = length_in_days() if days is None else least(length_in_days(), lit(days))
    array_columns = [
        F.slice(_concat_blocks(name, fill_expr), 1, length).alias(name)
        for name, fill_expr in fill_exprs.items()
    ]
    return collected.select(*keys, "first_date", "last_date", *array_columns)


def _pivot_block(
    column_name: str, aggregation: DailyAggregation, fill_expr: str
) -> Column:
    day_exprs = [
        aggregation.value.format(value=column_name, is_day=f"slot = {slot}")
        for slot in range(BLOCK_DAYS)
    ]
    return expr(
        "array({})".format(
            ", ".join(f"coalesce({day_expr}, {fill_expr})" for day_expr in day_exprs)
        )
    )


def _concat_blocks(array_name: str, fill_expr: str) -> Column:
    """Concatenate a key's blocks, padding the days of missing blocks with `fill_expr`."""
    missing_days = (
        f"(this.block - coalesce(get(blocks, place - 1).block, -1) - 1) * {BLOCK_DAYS}"
    )
    padded_block = (
        f"concat(array_repeat({fill_expr}, {missing_days}), this.{array_name})"
    )
    return expr(f"flatten(transform(blocks, (this, place) -> {padded_block}))")


def unpack_days(
    packed: DataFrame,
    start_date: Column | date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Explode packed rows into daily rows with `age` and `date`, optionally limited by `start_date` and `end_date`.

    Select the required elements immediately afterwards, so that the generated code reads the arrays
    in place instead of copying them to every daily row.
    """
    max_age = datediff(
        "last_date",
        "first_date" if start_date is None else greatest("first_date", lit(start_date)),
    )
    min_age = (
        lit(0)
        if end_date is None
        else greatest(datediff("last_date", lit(end_date)), lit(0))
    )
    exploded = packed.filter(max_age >= min_age).withColumn(
        "age", explode(sequence(max_age, min_age, lit(-1)))
    )
    return exploded.withColumn("date", date_sub("last_date", "age"))


def value_on_day(array_name: str, lag_days: int | str = 0) -> Column:
    """Return an array's value `lag_days` (a number or column name) before the row's date. Use after `unpack_days`."""
    return expr(f"get({array_name}, age + {lag_days})")


def length_in_days() -> Column:
    """Return the number of days from `first_date` to `last_date`, inclusive."""
    return expr("datediff(last_date, first_date) + 1")


def with_rolling_sums(
    packed: DataFrame, array_name: str, spans: Sequence[int]
) -> DataFrame:
    """Add `<array_name>_<span>` arrays with the rolling sum over the `span` days ending on each day.

    Partial sums over 1, 2, 4... days are combined, so any span takes only a few passes. No subtraction
    is used, so a very large value cannot cause precision loss in windows that do not contain it.
    """

    def add_shifted(sums: Column, column_name: str, offset: int) -> Column:
        shifted = F.slice(column_name, offset + 1, size(column_name))
        return zip_with(sums, shifted, lambda left, right: coalesce(left + right, left))

    powers = [2**exponent for exponent in range(max(spans).bit_length())]
    partial_sums = packed.withColumn("sum_1", col(array_name).cast("array<double>"))
    for power in powers[:-1]:
        partial_sums = partial_sums.withColumn(
            f"sum_{2 * power}", add_shifted(col(f"sum_{power}"), f"sum_{power}", power)
        )

    def rolling_sum(span: int) -> Column:
        power = 2 ** (span.bit_length() - 1)
        remainder = span - power
        return (
            add_shifted(rolling_sum(remainder), f"sum_{power}", remainder)
            if remainder
            else col(f"sum_{power}")
        )

    return partial_sums.select(
        *packed.columns,
        *[rolling_sum(span).alias(f"{array_name}_{span}") for span in spans],
    )
