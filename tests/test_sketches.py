"""Tests that sketch estimates stay within their stated error bounds of the exact results."""

import numpy as np
import pytest
from pyspark.sql.functions import exp, lit, rand

from shelfcast.operators.sketches import (
    PERCENTILES,
    MAX_TRACKED_ITEMS,
    estimate_active_series,
    estimate_heavy_hitters,
)
from shelfcast.plans import analysis
from shelfcast.sources.schemas import PRODUCTS
from tests.support import day, make_df, run_sql, collect_sorted_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_exact_query(data_dir, select_sql):
    return [
        tuple(row.values())
        for row in run_sql(
            data_dir, f"WITH $winners, $families {select_sql}"
        ).to_pylist()
    ]


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        """SELECT DISTINCT family, date_trunc('month', date)::DATE AS month,
                  count(DISTINCT (item_nbr, store_nbr)) OVER this AS n_series,
                  count(DISTINCT item_nbr) OVER this AS n_items, count(DISTINCT store_nbr) OVER this AS n_stores,
                  count(DISTINCT (item_nbr, store_nbr)) OVER (PARTITION BY family ORDER BY month) AS to_date
           FROM sold JOIN families USING (item_nbr) WINDOW this AS (PARTITION BY family, month)""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(analysis.approx_active_series(spark, data_dir))
    }
    assert estimates == {
        row[:2]: pytest.approx(row[2:], rel=0.05, abs=2) for row in exact_counts
    }


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = run_exact_query(
        data_dir,
        """SELECT family, coalesce(onpromotion, false), list(known)
           FROM sold JOIN families USING (item_nbr) WHERE known IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(
            analysis.approx_sales_quantiles(spark, data_dir)
        )
    }
    assert len(estimates) == len(groups)
    for *key, values in groups:
        n_rows, *quantiles = estimates[*key]
        assert (
            n_rows == len(values)
            and quantiles == sorted(quantiles)
            and set(quantiles) <= set(values)
        )
        for percentile, value in zip(PERCENTILES, quantiles, strict=True):
            assert (
                np.less(values, value).mean() - 0.005
                <= percentile / 100
                <= np.less_equal(values, value).mean() + 0.005
            )


def assert_heavy_hitters(actual_rows, exact_counts):
    total = sum(exact_counts.values())
    estimates = {item: estimate for item, estimate, _ in actual_rows}
    assert all(total_rows == total for _, _, total_rows in actual_rows)
    assert {
        item for item, n in exact_counts.items() if n >= 0.003 * total
    } <= estimates.keys()
    assert all(exact_counts[item] >= 0.002 * total for item in estimates)
    assert all(
        abs(estimate - exact_counts[item]) <= 0.001 * total
        for item, estimate in estimates.items()
    )


def test_approx_heavy_hitters_are_within_tolerance(spark, data_dir):
    exact_counts = run_exact_query(
        data_dir,
        "SELECT item_nbr, count(*) FROM daily_sales WHERE date >= '2016-01-01' GROUP BY 1",
    )
    assert_heavy_hitters(
        collect_sorted_tuples(analysis.approx_heavy_items(spark, data_dir)),
        dict(exact_counts),
    )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    # Zipf-like distribution: item n has about 1/n as many rows as item 1.
    item_col = exp(rand(1) * 16).cast("bigint")
    sales_df = spark.range(0, 400_000, numPartitions=3).select(
        lit(day(1)).alias("date"), item_col.alias("item_nbr"), lit(1).alias("store_nbr")
    )
    exact_counts = dict(sales_df.groupBy("item_nbr").count().collect())
    assert len(exact_counts) > 10 * MAX_TRACKED_ITEMS
    assert_heavy_hitters(
        collect_sorted_tuples(estimate_heavy_hitters(sales_df)), exact_counts
    )
    (estimate,) = estimate_active_series(
        sales_df, make_df(spark, PRODUCTS, [])
    ).collect()
    assert [
        estimate.n_series,
        estimate.n_items,
        estimate.series_to_date,
    ] == pytest.approx([len(exact_counts)] * 3, rel=0.05)
