"""Calendar features: date parts, weekends, month boundaries and paydays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    datediff,
    dayofmonth,
    dayofyear,
    last_day,
    month,
    quarter,
    trunc,
    weekday,
    weekofyear,
    when,
    year,
)

# Days of the month on which wages are paid.
FIRST_PAYDAY, SECOND_PAYDAY = 1, 15
SATURDAY = 5


def calendar_features(date_col: Column | str = "date") -> dict[str, Column]:
    """Return the 14 calendar features by name. Monday is 0; weeks are ISO weeks, but `year` is the calendar year."""
    day_of_month = dayofmonth(date_col)
    days_to_month_end = datediff(last_day(date_col), date_col)
    return {
        "day_of_week": weekday(date_col).cast("tinyint"),
        "day_of_month": day_of_month.cast("tinyint"),
        "day_of_year": dayofyear(date_col).cast("smallint"),
        "week_of_year": weekofyear(date_col).cast("smallint"),
        "month": month(date_col).cast("tinyint"),
        "quarter": quarter(date_col).cast("tinyint"),
        "year": year(date_col).cast("smallint"),
        "is_weekend": (weekday(date_col) >= SATURDAY).cast("tinyint"),
        "is_month_start": (day_of_month == 1).cast("tinyint"),
        "is_month_end": (days_to_month_end == 0).cast("tinyint"),
        "is_payday_1": (day_of_month == FIRST_PAYDAY).cast("tinyint"),
        "is_payday_15": (day_of_month == SECOND_PAYDAY).cast("tinyint"),
        "is_payday_1_15": day_of_month.isin(FIRST_PAYDAY, SECOND_PAYDAY).cast(
            "tinyint"
        ),
        "days_to_month_end": days_to_month_end.cast("tinyint"),
    }


def days_since_payday(date_col: Column | str = "date") -> Column:
    """Return the number of days since the most recent payday (0 on a payday)."""
    day_of_month = dayofmonth(date_col)
    return day_of_month - when(day_of_month >= SECOND_PAYDAY, SECOND_PAYDAY).otherwise(
        FIRST_PAYDAY
    )


def week_start(date_col: Column | str = "date") -> Column:
    """Return the Monday on or before a date."""
    return date_sub(date_col, weekday(date_col))


def month_start(date_col: Column | str = "date") -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")
