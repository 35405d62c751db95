"""Check that every query expressible in SQL returns the same rows as its DuckDB reference query."""

from datetime import date, timedelta

import pytest

from shelfcast.plans.index import discover_queries
from shelfcast.plans.sql import list_sql_queries, get_query_sql
from tests import datasets
from tests.support import assert_same_rows, run_sql

REQUIRES_TRAINING_ROWS = {"run_all_stages"}
CUTOFF_DEPENDENT_QUERIES = [
    "build_future_features",
    "dense_sales_panel",
    "feature_run_record",
    "holdout_split",
    "request_coverage",
    "training_row_losses",
    "validate_inputs",
]


def assert_matches_sql(spark, name, data_dir):
    assert_same_rows(
        discover_queries()[name](spark, data_dir),
        run_sql(data_dir, get_query_sql(name)),
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_sample_data(spark, sample_dir, name):
    assert_matches_sql(spark, name, sample_dir)


@pytest.mark.parametrize("name", list_sql_queries())
def test_edge_case_rows(spark, awkward_dir, name):
    assert_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name", sorted(set(list_sql_queries()) - REQUIRES_TRAINING_ROWS)
)
def test_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, name, empty_dir)


@pytest.mark.parametrize("name", CUTOFF_DEPENDENT_QUERIES)
def test_requests_overlapping_sales_history(spark, tmp_path, name):
    tables = datasets.make_edge_case_tables()
    tables["forecast_requests"] = [
        (2**62 + request_id, day - timedelta(9), *rest)
        for request_id, day, *rest in tables["forecast_requests"]
    ]
    assert_matches_sql(spark, name, datasets.write_tables(tmp_path, tables))


@pytest.mark.parametrize("name", CUTOFF_DEPENDENT_QUERIES)
def test_empty_requests(spark, tmp_path, name):
    assert_matches_sql(
        spark,
        name,
        datasets.write_tables(
            tmp_path, {**datasets.make_edge_case_tables(), "forecast_requests": []}
        ),
    )


@pytest.mark.parametrize(
    "name",
    ["append_daily_lags", "refresh_lags_after_corrections", "seasonal_naive_forecast"],
)
@pytest.mark.parametrize("last", [date(2015, 12, 25), date(2016, 1, 2)])
def test_sales_history_ending_near_calendar_start(spark, tmp_path, name, last):
    tables = datasets.make_edge_case_tables()
    tables["daily_sales"] = [row for row in tables["daily_sales"] if row[1] <= last]
    assert_matches_sql(spark, name, datasets.write_tables(tmp_path, tables))
