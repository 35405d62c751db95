"""Tests that streaming results match batch results regardless of arrival order, batch boundaries and restarts."""

import math
import random
from itertools import count, product

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from shelfcast.plans.sql import get_query_sql
from shelfcast.sources import monthly_table
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.runs import RunStore
from shelfcast.sources.schemas import REQUESTS, SALES, TRAFFIC
from shelfcast.streaming.answers import run_scoring_stream
from shelfcast.streaming.arrivals import read_parquet_stream
from shelfcast.streaming.live_tables import (
    run_accuracy_stream,
    run_promotion_spells_stream,
    run_sales_stream,
    run_store_totals_stream,
)
from shelfcast.streaming.series_state import run_series_state_stream
from tests import datasets
from tests.support import assert_same_rows, day, run_sql, collect_sorted_tuples


class StreamSource:
    """File-based streaming source for tests, with one input directory per table."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()

    def deliver(self, table, rows):
        (self.folder / table.name).mkdir(exist_ok=True)
        datasets.write_table(
            self.folder / table.name / f"{next(self.numbers)}.parquet", table, rows
        )

    def stream(self, table):
        return read_parquet_stream(
            self.spark, str(self.folder / table.name), table, files_per_batch=1
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamSource(spark, tmp_path)


def crash_after_first_write(monkeypatch, run_stream):
    """Run a stream and fail it after its first table write, before Spark commits the micro-batch."""
    original_finish = RunStore.finish

    def finish_and_raise(*args):
        original_finish(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(RunStore, "finish", finish_and_raise)
        run_stream()


SALES_STREAMS = [
    "current_sales",
    "series_state",
    "store_day_totals",
    "accuracy_monitor",
    "promotion_spells",
]


def make_stream_runner(name, source, output_dir, products_df):
    return {
        "current_sales": lambda: run_sales_stream(source.stream(SALES), output_dir),
        "series_state": lambda: run_series_state_stream(
            source.stream(SALES), output_dir
        ),
        "store_day_totals": lambda: run_store_totals_stream(
            source.stream(SALES), source.stream(TRAFFIC), output_dir
        ),
        "accuracy_monitor": lambda: run_accuracy_stream(
            source.stream(SALES), products_df, output_dir
        ),
        "promotion_spells": lambda: run_promotion_spells_stream(
            source.stream(SALES), output_dir
        ),
    }[name]


def count_stored_rows(folder):
    return sum(
        pq.read_metadata(path).num_rows for path in folder.rglob("part-*.parquet")
    )


@pytest.mark.parametrize("name", SALES_STREAMS)
def test_late_row_write_amplification_is_independent_of_table_size(
    spark, planted_dir, tmp_path_factory, name
):
    def count_rows_written(n_stores):
        folder = tmp_path_factory.mktemp("late")
        source = StreamSource(spark, folder)
        run_stream = make_stream_runner(
            name, source, str(folder / "out"), Inputs(spark, planted_dir).products
        )
        keys = product(range(370, 430), range(n_stores), range(5))
        source.deliver(
            SALES,
            [
                (row_id, day(day_num), *series_key, 2.0, day_num % 9 < 3)
                for row_id, (day_num, *series_key) in enumerate(keys)
            ],
        )
        source.deliver(TRAFFIC, [(day(380), 1, 50)])
        run_stream()
        initial_count = count_stored_rows(folder / "out")
        source.deliver(SALES, [(10**6, day(380), 1, 1, 9.0, True)])
        run_stream()
        return count_stored_rows(folder / "out") - initial_count

    # Rows written in addition to the late row: its store-day total, its series-month row,
    # or accuracy rows for the three families on its date and three weeks later.
    n_derived_rows = {
        "store_day_totals": 1,
        "promotion_spells": 1,
        "accuracy_monitor": 6,
    }.get(name, 0)
    assert count_rows_written(2) == count_rows_written(20) == 1 + n_derived_rows


def test_compaction_merges_small_files_without_rewriting_large_file(
    inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(monthly_table, "MAX_FOLDERS", 3)
    rng = random.Random(1)
    inbox.deliver(
        SALES, [(i, day(5), i, 1, rng.random(), False) for i in range(20_000)]
    )
    run_sales_stream(inbox.stream(SALES), str(tmp_path / "out"))
    for i in range(7):
        inbox.deliver(SALES, [(10**6 - i, day(5), i % 2, 1, 2.0 + i, True)])
    current_df = run_sales_stream(inbox.stream(SALES), str(tmp_path / "out"))
    assert current_df.count() == 20_000
    assert collect_sorted_tuples(
        current_df.filter("onpromotion"), "store_nbr", "unit_sales"
    ) == [(0, 2), (1, 3)]
    assert (
        len(current_df.inputFiles()) <= 3
        and count_stored_rows(tmp_path / "out") < 20_020
    )


@pytest.mark.parametrize("name", SALES_STREAMS)
def test_out_of_order_stream_matches_batch_after_crash_recovery(
    spark, awkward_dir, inbox, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(monthly_table, "MAX_FOLDERS", 2)
    run_stream = make_stream_runner(
        name, inbox, str(tmp_path / "out"), Inputs(spark, awkward_dir).products
    )
    tables = datasets.make_edge_case_tables()
    random.Random(1).shuffle(tables[TRAFFIC.name])

    def write_batch(batch_index):
        for table in (SALES, TRAFFIC):
            inbox.deliver(table, tables[table.name][batch_index::3])

    write_batch(0)
    run_stream()
    write_batch(1)
    crash_after_first_write(monkeypatch, run_stream)
    write_batch(2)
    assert_same_rows(
        run_stream(), run_sql(awkward_dir, get_query_sql(f"stream_{name}"))
    )


def test_late_rows_merge_and_split_promotion_spells_across_month_boundary(
    inbox, tmp_path
):
    def ingest_and_get_spells(*rows):
        inbox.deliver(
            SALES,
            [
                (row_id, day(day_num), 1, 1, 2.0, on_promotion)
                for row_id, day_num, on_promotion in rows
            ],
        )
        return collect_sorted_tuples(
            run_promotion_spells_stream(inbox.stream(SALES), str(tmp_path / "out")),
            "spell_start",
            "promo_days",
        )

    assert ingest_and_get_spells((1, 29, True), (2, 34, True)) == [
        (day(29), 1),
        (day(34), 1),
    ]
    assert ingest_and_get_spells((4, 31, True)) == [(day(29), 3)]
    assert ingest_and_get_spells((3, 31, False)) == [(day(29), 3)]
    assert ingest_and_get_spells((5, 31, False)) == [(day(29), 1), (day(34), 1)]


def test_restatement_updates_dependent_forecast_in_next_month(
    spark, planted_dir, inbox, tmp_path
):
    def ingest_and_get_scores(*rows):
        inbox.deliver(
            SALES,
            [
                (row_id, day(day_num), 1, 1, units, False)
                for row_id, day_num, units in rows
            ],
        )
        scores_df = run_accuracy_stream(
            inbox.stream(SALES),
            Inputs(spark, planted_dir).products,
            str(tmp_path / "out"),
        )
        return dict(collect_sorted_tuples(scores_df, "date", "nwrmsle"))

    assert ingest_and_get_scores((1, 360, 3.0), (2, 381, 3.0)) == {day(381): 0}
    assert ingest_and_get_scores((3, 360, 7.0)) == {
        day(381): pytest.approx(math.log(2))
    }
