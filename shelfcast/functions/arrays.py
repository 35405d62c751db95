"""Literals, aggregations and binary search for array columns."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, from_json, get, lit, size, try_divide, when


def literal_array(values: Sequence[object], element_type: str) -> Column:
    """Build an array literal of numbers or dates, sent to the JVM in one call instead of one per element."""
    return from_json(
        lit(json.dumps(list(values), default=str)), f"array<{element_type}>"
    )


def array_sum(values: Column | str) -> Column:
    """Return the sum of an array as a double, or 0 if the array is empty."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column | str) -> Column:
    """Return the mean of an array, or null if the array is empty."""
    return try_divide(array_sum(values), size(values))


def count_at_most(
    sorted_array: Column, value: Column, max_length: int = date.max.toordinal()
) -> Column:
    """Count the elements of an ascending array that are at most `value`, using binary search.

    The default `max_length` allows one element per representable date. A null array is treated as empty.
    """
    strides = literal_array(
        [2**power for power in reversed(range(max_length.bit_length()))], "int"
    )

    def search_step(count: Column, stride: Column) -> Column:
        return when(
            get(sorted_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return aggregate(strides, lit(0), search_step)
