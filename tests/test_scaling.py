"""Tests for query plan scalability: pushdown, shuffle size and data skew."""

import re
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, date_add, expr, lit, rand
from shelfcast.jobs.features import build_features, prepare_feature_inputs
from shelfcast.jobs.lag_table import LagTable
from shelfcast.jobs.sales_table import upsert_corrections, upsert_sales, get_sales_table
from shelfcast.models.explain import count_distinct_values
from shelfcast.operators.backtests import find_worst_series
from shelfcast.operators.baselines import top_down
from shelfcast.operators.catalog import filter_top_items
from shelfcast.operators.features import (
    enrich_series,
    enrich_stores,
    compute_train_features,
)
from shelfcast.operators.holdout import count_dropped_rows, with_exclusion_reason
from shelfcast.operators.patterns import trailing_averages
from shelfcast.operators.series import (
    build_demand_history,
    pack_series,
    get_series_start_dates,
)
from shelfcast.operators.timeline import Timeline, infer_timeline
from shelfcast.plans import backtests, forecasts
from shelfcast.plans.index import discover_queries
from shelfcast.plans.sql import get_query_sql
from shelfcast.sources.inputs import Inputs
from tests.support import assert_same_rows, configured, day, run_sql

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
FORCE_SKEW_JOIN_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}
UNPACKING_QUERIES = [
    "dense_sales_panel",
    "error_by_days_ahead",
    "holdout_split",
    "holiday_effect",
    "payday_effect",
    "rolling_origin_backtest",
    "series_lag_features",
    "store_traffic_lags",
    "traffic_sales_correlation",
    "trailing_demand_averages",
    "weekday_seasonal_indices",
]


def get_executed_plan(df: DataFrame):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan()


def iter_shuffle_sizes(plan) -> Iterator[tuple[int, int]]:
    """Yield the row and column counts of every shuffle in an executed plan."""
    if plan.nodeName() == "Exchange":
        yield plan.metrics().apply(
            "shuffleRecordsWritten"
        ).value(), plan.output().size()
    children = plan.children()
    for index in range(children.size()):
        yield from iter_shuffle_sizes(children.apply(index))
    if plan.nodeName().endswith("QueryStage"):
        yield from iter_shuffle_sizes(plan.plan())


@pytest.fixture
def partitioned_writes(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrame of every partitioned Parquet write."""
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        if options.get("partitionBy"):
            written_dfs.append(writer._df)
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return written_dfs


def generate_sales(spark, n_rows, on_day, store, item):
    return spark.range(0, n_rows, numPartitions=4).select(
        "id",
        date_add(lit(day(1)), expr(f"int({on_day})")).alias("date"),
        expr(f"bigint({store})").alias("store_nbr"),
        expr(f"bigint({item})").alias("item_nbr"),
        rand(1).cast("float").alias("unit_sales"),
        lit(False).alias("onpromotion"),
    )


def test_feature_rows_are_computed_in_jvm_and_never_shuffled(
    spark, sample_dir, monkeypatch
):
    # Disable checkpointing and staging so a single plan shows the full lineage from the scans.
    for step in ("checkpointed", "staged"):
        monkeypatch.setattr(f"shelfcast.jobs.features.{step}", lambda df: df)
    inputs = Inputs(spark, sample_dir)
    with configured(spark, NO_BROADCAST_CONF):
        plan = get_executed_plan(
            compute_train_features(*prepare_feature_inputs(inputs))
        )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan.toString())
    assert "GreaterThanOrEqual(date,2016-01-01)" in plan.toString()
    assert (
        max(n_rows for n_rows, _ in iter_shuffle_sizes(plan)) < inputs.sales.count() / 4
    )


@pytest.mark.parametrize("name", UNPACKING_QUERIES)
def test_explode_uses_whole_stage_codegen_with_broadcast_disabled(
    spark, tiny_dir, name
):
    # Outside whole-stage codegen (marked with * in the plan), the arrays would be copied for every exploded row.
    with configured(spark, NO_BROADCAST_CONF):
        df = discover_queries()[name](spark, tiny_dir)
        plan = get_executed_plan(df).toString()
        assert_same_rows(df, run_sql(tiny_dir, get_query_sql(name)))
    explode_markers = re.findall(r"(\S+) Generate explode", plan)
    assert explode_markers and all(marker.startswith("*") for marker in explode_markers)
    assert not re.search("Cartesian|NestedLoop|SinglePartition", plan)


def test_duplicate_keys_are_aggregated_before_shuffle(spark):
    history = build_demand_history(
        generate_sales(spark, 200_000, on_day="0", store="1", item="1")
    )
    assert (
        max(n_rows for n_rows, _ in iter_shuffle_sizes(get_executed_plan(history))) == 4
    )


def test_baseline_shuffles_only_required_days(spark, sample_dir):
    forecast = forecasts.seasonal_naive_forecast(spark, sample_dir)
    plan = get_executed_plan(forecast)
    assert max(n_rows for n_rows, _ in iter_shuffle_sizes(plan)) < forecast.count() / 8
    assert "onpromotion" not in plan.toString()


def test_worst_series_applies_window_group_limit_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(
        backtests.worst_series_per_family(spark, tiny_dir)
    ).toString()
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize("operator", [top_down, trailing_averages])
def test_skewed_item_triggers_skew_join(spark, operator):
    sales = generate_sales(
        spark, 30_000, on_day="0", store="id", item="if(id % 3 = 0, 0, id)"
    )
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        assert (
            "skew=true"
            in get_executed_plan(
                operator(build_demand_history(sales), horizon=1)
            ).toString()
        )


def test_grouping_by_skewed_item_preserves_skew_join(spark, tiny_dir):
    sales = generate_sales(
        spark, 60_000, on_day="id % 2", store="id", item="if(id % 3 = 0, 0, id)"
    )
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        worst_series = find_worst_series(
            build_demand_history(sales), Inputs(spark, tiny_dir).products, days=1
        )
        assert "skew=true" in get_executed_plan(worst_series).toString()


def test_grouping_by_skewed_store_preserves_skew_join(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    timeline = Timeline(day(1), cutoff=day(2), last=day(2))
    start_dates = get_series_start_dates(
        generate_sales(
            spark, 90_000, "id % 300", store="if(id % 3 = 0, 1, id)", item="id"
        ),
        day(1),
    )
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        series = with_exclusion_reason(
            start_dates, inputs.products, inputs.stores, inputs.traffic, timeline
        )
        assert (
            "skew=true"
            in get_executed_plan(count_dropped_rows(series, timeline)).toString()
        )


def test_feature_joins_split_skewed_item_and_store_partitions(spark, tiny_dir):
    inputs = Inputs(spark, tiny_dir)
    sales = generate_sales(
        spark,
        90_000,
        on_day="0",
        store="if(id % 3 = 1, 1, id)",
        item="if(id % 3 = 0, 0, id)",
    )
    timeline = infer_timeline(sales)
    with configured(spark, FORCE_SKEW_JOIN_CONF):
        series = pack_series(sales, None, timeline)
        stores = enrich_stores(inputs.stores, inputs.traffic, inputs.holidays, timeline)
        enriched = enrich_series(series, inputs.products, stores, inputs.holidays)
        assert get_executed_plan(enriched).toString().count("skew=true") == 2


def test_distinct_feature_values_are_counted_without_expand(spark):
    df = spark.range(1000).selectExpr(
        "tinyint(id % 7) AS a", "float(id % 300 / 4) AS b", "1 AS c"
    )
    counts = count_distinct_values(df, df.columns)
    assert dict(counts.collect()) == {"a": 7, "b": 300, "c": 1}
    assert "Expand" not in get_executed_plan(counts).toString()


def test_lag_table_build_and_refresh_do_not_shuffle_daily_rows(
    spark, tmp_path, partitioned_writes
):
    sales = generate_sales(spark, 2000, on_day="id % 200", store="1", item="id div 200")
    corrections = generate_sales(
        spark, 2, on_day="190 + id", store="1", item="id"
    ).withColumn("unit_sales", lit(9))
    corrections = corrections.withColumn("id", col("id") + 2000).to(sales.schema)
    refreshed = LagTable(spark, str(tmp_path / "refreshed"))
    rebuilt = LagTable(spark, str(tmp_path / "rebuilt"))
    refreshed.build(sales, day(200))
    assert refreshed.refresh(corrections).count() == 2
    assert [
        max(iter_shuffle_sizes(get_executed_plan(df)))[0] for df in partitioned_writes
    ] == [10, 10]
    rebuilt.build(sales.union(corrections), day(200))
    assert_same_rows(refreshed.read(), rebuilt.read())


def test_upsert_shuffles_sales_once(spark, tmp_path, partitioned_writes):
    sales = generate_sales(spark, 2000, on_day="id % 20", store="1", item="id div 20")
    table = get_sales_table(spark, str(tmp_path))
    upsert_sales(table, sales)
    upsert_corrections(table, sales.where("id < 5"))
    full_shuffle_counts = [
        sum(n_rows >= 2000 for n_rows, _ in iter_shuffle_sizes(get_executed_plan(df)))
        for df in partitioned_writes
    ]
    assert full_shuffle_counts == [1, 1]
    assert table.read().count() == 2000


def test_items_are_ranked_without_shuffling_daily_rows(spark):
    sales = generate_sales(
        spark,
        6000,
        on_day="id % (300 - id div 2000)",
        store="id div 1000",
        item="id div 2000",
    )
    top_items = filter_top_items(spark.range(3).toDF("item_nbr"), sales, 2)
    assert sorted(map(tuple, top_items.collect())) == [(0, 600, 1), (1, 598, 2)]
    assert max(iter_shuffle_sizes(get_executed_plan(top_items)))[0] < 100


def test_top_items_filter_is_applied_before_packing(spark, planted_dir, monkeypatch):
    item_counts = []

    def spy_pack_series(sales, requests, timeline):
        item_counts.extend(
            df.select("item_nbr").distinct().count() for df in (sales, requests)
        )
        return pack_series(sales, requests, timeline)

    monkeypatch.setattr("shelfcast.jobs.features.pack_series", spy_pack_series)
    prepare_feature_inputs(Inputs(spark, planted_dir), top_items=2)
    assert item_counts == [2, 2]


def test_stored_features_have_min_max_statistics_for_key_columns_only(
    spark, planted_dir, tmp_path
):
    build_features(Inputs(spark, planted_dir), str(tmp_path))
    footers = [pq.read_metadata(path).to_dict() for path in tmp_path.rglob("*.parquet")]
    columns = [
        column
        for footer in footers
        for group in footer["row_groups"]
        for column in group["columns"]
    ]
    columns_with_stats = {
        column["path_in_schema"]
        for column in columns
        if (column["statistics"] or {}).get("has_min_max")
    }
    assert columns_with_stats == {"series_id", "store_nbr", "item_nbr", "date"}


def test_stored_features_do_not_dictionary_encode_floats(spark, planted_dir, tmp_path):
    build_features(Inputs(spark, planted_dir), str(tmp_path))
    footers = [pq.read_metadata(path).to_dict() for path in tmp_path.rglob("*.parquet")]
    columns = [
        column
        for footer in footers
        for group in footer["row_groups"]
        for column in group["columns"]
    ]
    dictionary_encoded_types = {
        column["physical_type"] for column in columns if column["has_dictionary_page"]
    }
    assert dictionary_encoded_types == {"BYTE_ARRAY", "INT32", "INT64"}
