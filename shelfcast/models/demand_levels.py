"""Target encoding of categorical columns using mean historical log sales (ordered target statistics).

Each row is encoded using only training rows from earlier dates, which prevents target leakage. The encoding is
(sum + prior) / (count + 1), where the prior is the mean label of all those rows: rare categories shrink towards the
prior, and null or unseen categories fall back to it.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, try_divide

from shelfcast.models.encoding import LABEL
from shelfcast.operators.holdout import Holdout
from shelfcast.session import run_concurrently
from shelfcast.sources.files import FileSystemClient
from shelfcast.sources.schemas import SERIES_DAY_KEY
from shelfcast.sources.sinks import staged, write_parquet

CATEGORICAL_COLUMNS = (
    "family",
    "type",
    "onpromotion",
    "perishable",
    "item_nbr",
    "store_nbr",
)


def fit_target_encodings(
    holdout: Holdout,
    future: DataFrame,
    path: str,
    categorical_cols: Sequence[str] = CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Return the prior and target encodings for every fit, validation and future row.

    Encodings computed from the full fit split are saved to `path`. Labels are pre-aggregated by category and date,
    so each window partition has at most one row per date. Joining back on both keys reduces skew from frequent values.
    """
    spark = future.sparkSession
    columns = list(dict.fromkeys([*SERIES_DAY_KEY, *categorical_cols]))

    def tag_split(df: DataFrame, split_name: str, label: Column) -> DataFrame:
        return df.select(
            *columns,
            lit(split_name).alias("split_name"),
            label.cast("double").alias(LABEL),
        )

    unlabeled = tag_split(holdout.validation, "validation", lit(None)).union(
        tag_split(future, "future", lit(None))
    )
    all_splits = staged(tag_split(holdout.fit, "fit", col(LABEL)).union(unlabeled))
    prior = all_splits.agg(avg(LABEL)).first()[0] or 0.0
    FileSystemClient(spark).write_json(
        f"{path}/levels.json", {"prior": prior, "categories": categorical_cols}
    )

    def fit_column(name: str) -> DataFrame:
        non_null = all_splits.dropna(subset=name)
        encoding = _smoothed_mean(F.sum(LABEL), count(LABEL), lit(prior)).alias(
            f"{name}_level"
        )
        write_parquet(
            non_null.dropna(subset=LABEL).groupBy(name).agg(encoding), f"{path}/{name}"
        )
        return staged(_cumulative_label_totals(non_null, name))

    totals_by_col = dict(
        zip(
            categorical_cols,
            run_concurrently(
                spark, [partial(fit_column, name) for name in categorical_cols]
            ),
            strict=True,
        )
    )
    # Join the largest tables first, so any shuffles happen while the rows are still narrow.
    joined = all_splits
    for name in sorted(totals_by_col, key=lambda name: -totals_by_col[name].count()):
        totals = totals_by_col[name].withColumnsRenamed(
            {"past_total": f"{name}_total", "past_rows": f"{name}_rows"}
        )
        joined = joined.join(totals, [name, "date"], "left")
    expanding_mean = coalesce(try_divide("past_total", "past_rows"), lit(0.0))
    joined = joined.join(
        staged(
            _cumulative_label_totals(all_splits).select(
                "date", expanding_mean.alias("prior")
            )
        ),
        "date",
    )
    encodings = {
        name: _smoothed_mean(col(f"{name}_total"), col(f"{name}_rows"), col("prior"))
        for name in categorical_cols
    }
    encoded_cols = [
        coalesce(encoding, "prior").alias(f"{name}_level")
        for name, encoding in encodings.items()
    ]
    return joined.select(*SERIES_DAY_KEY, "split_name", "prior", *encoded_cols)


def apply_target_encodings(df: DataFrame, path: str) -> DataFrame:
    """Add `prior` and the encodings saved by `fit_target_encodings` to rows dated after the training period."""
    spark = df.sparkSession
    metadata = FileSystemClient(spark).read_json(f"{path}/levels.json")
    for name in metadata["categories"]:
        df = df.join(spark.read.parquet(f"{path}/{name}"), name, "left").fillna(
            metadata["prior"], f"{name}_level"
        )
    return df.withColumn("prior", lit(metadata["prior"]))


def _smoothed_mean(total: Column, n_rows: Column, prior: Column) -> Column:
    return (total + prior) / (n_rows + 1)


def _cumulative_label_totals(df: DataFrame, *keys: str) -> DataFrame:
    """Return the cumulative label sum and count per key and date, excluding the current date."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily = df.groupBy(*keys, "date").agg(
        F.sum(LABEL).alias("total"), count(LABEL).alias("n_rows")
    )
    running_totals = F.sum("total").over(preceding_window).alias("past_total"), F.sum(
        "n_rows"
    ).over(preceding_window).alias("past_rows")
    return daily.select(*keys, "date", *running_totals)
