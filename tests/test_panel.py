"""Example-based and property-based tests for the sales panel and its features."""

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfcast.config import FeatureSettings
from shelfcast.jobs.features import prepare_feature_inputs
from shelfcast.operators.catalog import get_top_item_sales
from shelfcast.operators.features import compute_future_features
from shelfcast.operators.holidays import build_store_calendar
from shelfcast.operators.packing import with_rolling_sums
from shelfcast.operators.series import (
    build_dense_panel,
    build_lagged_panel,
    build_net_history,
    pack_series,
)
from shelfcast.operators.timeline import Timeline, infer_timeline
from shelfcast.operators.traffic import interpolate_traffic, find_traffic_gaps
from shelfcast.session import create_small_df
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import HOLIDAYS, REQUESTS, SALES, STORES, TRAFFIC
from tests import datasets
from tests.support import assert_same_rows, day, make_df, collect_sorted_tuples

SIX_DAY_TIMELINE = Timeline(day(1), cutoff=day(6), last=day(6))


def collect_values_by_date(df, column):
    return [value for _, value in collect_sorted_tuples(df, "date", column)]


def test_series_spans_first_row_to_timeline_end(spark):
    rows = [
        (0, day(0), 1, 1, 9.0, True),
        (1, day(2), 1, 1, 3.0, True),
        (2, day(4), 1, 1, -1.0, None),
    ]
    series = pack_series(make_df(spark, SALES, rows), None, SIX_DAY_TIMELINE)
    assert collect_values_by_date(build_dense_panel(series), "unit_sales") == [
        3,
        0,
        -1,
        0,
        0,
    ]
    assert collect_values_by_date(build_lagged_panel(series, [1]), "sales_lag_1") == [
        None,
        3,
        0,
        -1,
        0,
    ]
    assert collect_values_by_date(build_lagged_panel(series, [1]), "promo_lag_1") == [
        None,
        1,
        0,
        0,
        0,
    ]


def test_sale_takes_precedence_over_request_despite_nulls_and_lower_id(spark):
    sales = make_df(
        spark, SALES, [(1, day(5), 1, 1, 4.0, True), (2, day(5), 1, 1, None, None)]
    )
    requests = make_df(
        spark,
        REQUESTS,
        [(7, day(5), 1, 1, True), (8, day(6), 1, 1, False), (9, day(6), 1, 1, True)],
    )
    panel = build_dense_panel(
        pack_series(sales, requests, infer_timeline(sales, requests))
    )
    assert collect_sorted_tuples(panel, "date", "unit_sales", "onpromotion") == [
        (day(5), 0, False),
        (day(6), 0, True),
    ]


def test_unit_sales_on_requests_are_preserved(spark):
    sales = make_df(spark, SALES, [])
    requests = make_df(spark, SALES, [(1, day(6), 1, 1, 2.5, False)])
    assert collect_values_by_date(
        build_dense_panel(pack_series(sales, requests, SIX_DAY_TIMELINE)), "unit_sales"
    ) == [2.5]


def test_timeline_without_requests_holds_out_last_horizon(spark):
    sales = make_df(spark, SALES, [(1, day(40), 1, 1, 1.0, False)])
    assert infer_timeline(sales).cutoff == day(25)
    assert infer_timeline(sales, settings=FeatureSettings(horizon=7)).cutoff == day(34)


def test_traffic_interpolates_inner_gaps_and_fills_edges_with_nearest_value(spark):
    traffic = make_df(
        spark,
        TRAFFIC,
        [(day(0), 1, 999), (day(2), 1, 10), (day(2), 1, 4), (day(5), 1, 41)],
    )
    assert collect_values_by_date(
        interpolate_traffic(traffic, SIX_DAY_TIMELINE), "transactions"
    ) == pytest.approx([10, 10, 61 / 3, 92 / 3, 41, 41])
    assert collect_sorted_tuples(
        find_traffic_gaps(traffic, SIX_DAY_TIMELINE), "gap_start", "n_days", "gap_kind"
    ) == [
        (day(1), 1, "leading"),
        (day(3), 2, "inner"),
        (day(6), 1, "trailing"),
    ]


def test_traffic_is_null_when_all_store_records_precede_timeline(spark):
    assert (
        collect_values_by_date(
            interpolate_traffic(
                make_df(spark, TRAFFIC, [(day(-3), 1, 5)]), SIX_DAY_TIMELINE
            ),
            "transactions",
        )
        == [None] * 6
    )


@pytest.mark.parametrize(
    ("entries", "flags"),
    [
        ([("Holiday", "National", "Land", True)], set()),
        (
            [
                ("Transfer", "National", None, None),
                ("Event", "National", "Land", False),
            ],
            {"holiday_national", "event_national", "is_holiday"},
        ),
        ([("Work Day", "National", "Land", False)], {"workday_national"}),
        (
            [
                ("Holiday", "Local", "Shire", False),
                ("Holiday", "Regional", "Town", False),
            ],
            set(),
        ),
        ([("Bridge", "Regional", "Shire", False)], {"holiday_regional", "is_holiday"}),
    ],
)
def test_holiday_flags(spark, entries, flags):
    stores = make_df(spark, STORES, [(1, "Town", "Shire", "A", 1)])
    holidays = make_df(
        spark,
        HOLIDAYS,
        [(day(2), *entry, "", transferred) for *entry, transferred in entries],
    )
    (row,) = (
        build_store_calendar(stores, holidays, SIX_DAY_TIMELINE)
        .filter(col("date") == day(2))
        .collect()
    )
    assert {name for name, value in row.asDict().items() if value} == {
        "store_nbr",
        "date",
        *flags,
    }


def test_top_items_ignore_duplicates_and_break_ties_by_item_number(spark):
    keys = [
        (day(1), 1, 9),
        (day(1), 2, 9),
        (day(1), 1, 5),
        (day(2), 1, 5),
        *[(day(1), 1, 3)] * 4,
    ]
    sales = make_df(
        spark, SALES, [(sale_id, *key, 1.0, None) for sale_id, key in enumerate(keys)]
    )
    assert collect_sorted_tuples(
        get_top_item_sales(sales, 2), "item_rank", "item_nbr"
    ) == [(1, 5), (1, 5), (2, 9), (2, 9)]


@settings(max_examples=12, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(st.integers(1, 40), st.integers(1, 3), st.integers(-3, 9)),
        min_size=1,
        max_size=25,
    ),
    days=st.none() | st.integers(1, 20),
)
def test_packed_history_keeps_latest_record_per_day(spark, rows, days):
    sales = make_df(
        spark,
        SALES,
        [
            (n, day(d), 1, item, float(units), None)
            for n, (d, item, units) in enumerate(rows)
        ],
    )
    latest_units = {(item, d): units for d, item, units in rows}
    last_day = max(d for _, d in latest_units)
    expected = [
        (
            item,
            day(first_day),
            [
                latest_units.get((item, d), 0)
                for d in range(last_day, first_day - 1, -1)
            ][:days],
        )
        for item in sorted({item for item, _ in latest_units})
        for first_day in [
            min(d for other_item, d in latest_units if other_item == item)
        ]
    ]
    assert (
        collect_sorted_tuples(
            build_net_history(sales, days), "item_nbr", "first_date", "units"
        )
        == expected
    )


def test_rolling_sums_keep_precision_next_to_large_value(spark):
    values = [1.0, 2.0, 0.0, 0.0, 0.0, 2.0**100, 3.0, 4.0, 0.5, 0.0, 7.0]
    window_sizes = [1, 3, 4, 7, 13]
    row = with_rolling_sums(
        create_small_df(spark, [(values,)], "units array<float>"), "units", window_sizes
    ).first()
    for size in window_sizes:
        assert row[f"units_{size}"] == [
            sum(values[offset : offset + size]) for offset in range(len(values))
        ]


def test_sales_on_or_after_cutoff_do_not_leak_into_future_features(spark, tmp_path):
    def build_future_features(name, tables):
        inputs = Inputs(
            spark,
            datasets.write_tables(tmp_path / name, tables),
            paths={REQUESTS.name: None},
        )
        enriched, timeline = prepare_feature_inputs(inputs)
        return compute_future_features(enriched, timeline).drop(
            "unit_sales", "unit_sales_log1p"
        )

    tables = datasets.make_synthetic_tables()
    cutoff = datasets.SYNTHETIC_END - timedelta(15)
    perturbed_sales = [
        (*row[:4], row[4] + 500 * (row[1] >= cutoff), row[5])
        for row in tables["daily_sales"]
    ]
    assert_same_rows(
        build_future_features("changed", {**tables, "daily_sales": perturbed_sales}),
        build_future_features("plain", tables),
    )
