"""Tests for readers, writers and persisted tables."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, lit, raise_error

from shelfcast.jobs.ingest import ingest_products, ingest_requests, ingest_sales
from shelfcast.jobs.reconcile import reconcile_sales
from shelfcast.operators.deliveries import current_sales
from shelfcast.session import (
    require_shared_mount,
    ensure_shared_folder,
    create_small_df,
)
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.monthly_table import MonthlyTable
from shelfcast.sources.runs import RunStore
from shelfcast.sources.schemas import (
    FEATURE_INPUTS,
    LANDING_FILES,
    PRODUCTS,
    REQUESTS,
    SALES,
    TRAFFIC,
)
from shelfcast.sources.sinks import write_submission
from shelfcast.sources.typed_csv import read_typed_csv
from tests import datasets
from tests.support import (
    assert_same_rows,
    configured,
    day,
    make_df,
    collect_sorted_tuples,
)


def read_text(spark, tmp_path, table, text):
    path = tmp_path / "table.csv"
    path.write_text(text)
    return read_typed_csv(spark, str(path), table)


def test_csv_inputs_match_parquet_inputs(spark, tmp_path, awkward_dir):
    csv_inputs = Inputs(
        spark,
        datasets.write_csv_tables(tmp_path, datasets.make_edge_case_tables()),
        "csv",
    )
    for table in FEATURE_INPUTS:
        assert_same_rows(csv_inputs.read(table), Inputs(spark, awkward_dir).read(table))


def test_csv_parses_numeric_booleans_and_truncates_timestamps_to_dates(spark, tmp_path):
    products_df = read_text(
        spark,
        tmp_path,
        PRODUCTS,
        "item_nbr,family,class,perishable,extra\n1,A,2,1,x\n2,,,0,y\n",
    )
    assert collect_sorted_tuples(products_df) == [
        (1, "A", 2, True),
        (2, None, None, False),
    ]
    traffic_df = read_text(
        spark,
        tmp_path,
        TRAFFIC,
        "date,store_nbr,transactions\n2016-01-02 23:59:00,1,5\n",
    )
    assert collect_sorted_tuples(traffic_df) == [(day(2), 1, 5)]


def test_csv_fields_are_parsed_once_and_validated_in_filtered_out_rows(spark, tmp_path):
    # Synthetic data: the second date is intentionally malformed.
    traffic_df = read_text(
        spark,
        tmp_path,
        TRAFFIC,
        "date,store_nbr,transactions\n2016-01-02,1,5\n2016,2,5\n",
    )
    assert (
        traffic_df._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 1
    )
    with pytest.raises(Exception, match="'2016' is not of type date"):
        traffic_df.filter("date > '2016-01-01' AND store_nbr = 1").select(
            "transactions"
        ).collect()


def test_csv_booleans_match_common_literals_and_fall_back_to_cast(spark, tmp_path):
    literals = {
        True: ["true", "True", "1", "TRUE", " y "],
        False: ["false", "False", "0", "FALSE", "no"],
        None: [""],
    }
    cases = [
        (literal, expected) for expected in literals for literal in literals[expected]
    ]
    text = "item_nbr,family,class,perishable\n" + "".join(
        f"{n},A,1,{literal}\n" for n, (literal, _) in enumerate(cases)
    )
    products_df = read_text(spark, tmp_path, PRODUCTS, text)
    assert collect_sorted_tuples(products_df, "item_nbr", "perishable") == [
        (n, expected) for n, (_, expected) in enumerate(cases)
    ]
    assert (
        "IN (true,True,1)"
        in products_df._jdf.queryExecution().optimizedPlan().toString()
    )
    # Synthetic data: the last boolean is intentionally invalid.
    with pytest.raises(Exception, match="'2' is not of type boolean"):
        read_text(spark, tmp_path, PRODUCTS, text + "99,A,1,2\n").collect()


def test_parsed_sales_have_statistics_and_dictionary_encoding_only_for_date(
    spark, tmp_path
):
    lines = "".join(f"{row_id},2016-01-01,1,2,3,0\n" for row_id in range(100))
    (tmp_path / "daily_sales.csv").write_text(",".join(SALES.columns) + "\n" + lines)
    (parquet_path,) = Inputs(spark, str(tmp_path), "csv").sales.inputFiles()
    columns = pq.read_metadata(parquet_path).row_group(0).to_dict()["columns"]
    min_max_cols = {
        column["path_in_schema"]
        for column in columns
        if (column["statistics"] or {}).get("has_min_max")
    }
    dictionary_cols = {
        column["path_in_schema"] for column in columns if column["has_dictionary_page"]
    }
    assert min_max_cols == dictionary_cols == {"date"}


def test_csv_requests_accept_optional_unit_sales(spark, tmp_path):
    text = "id,date,store_nbr,item_nbr,onpromotion,unit_sales\n1,2016-01-01,1,1,False,2.5\n"
    assert collect_sorted_tuples(
        read_text(spark, tmp_path, REQUESTS, text), "unit_sales"
    ) == [(2.5,)]


@pytest.mark.parametrize(
    "line",
    [
        "2016-02-30,1,5",
        "2016,1,5",
        "2016-01-01,1,5.5",
        "2016-01-01,1,3000000000",
        ",1,5",
    ],
)
def test_invalid_csv_value_raises_even_in_unused_column(spark, tmp_path, line):
    traffic_df = read_text(
        spark, tmp_path, TRAFFIC, f"date,store_nbr,transactions\n{line}\n"
    )
    with pytest.raises(Exception, match="is not of type"):
        traffic_df.filter(col("date") > day(100)).select("store_nbr").collect()


def test_missing_csv_column_or_file_raises(spark, tmp_path):
    with pytest.raises(ValueError, match="lacks the columns transactions"):
        read_text(spark, tmp_path, TRAFFIC, "date,store_nbr\n2016-01-01,1\n")
    with pytest.raises(FileNotFoundError, match="store_traffic"):
        Inputs(spark, str(tmp_path), "csv").read(TRAFFIC)


def test_sales_ids_are_optional_unless_duplicates_conflict(spark, tmp_path):
    header = "date,store_nbr,item_nbr,unit_sales,onpromotion\n"
    lines = header + "2016-01-01,1,2,3,\n2016-01-01,1,2,3.0,0\n2016-01-02,1,2,4,1\n"
    (tmp_path / "daily_sales.csv").write_text(lines)
    sales_df = Inputs(spark, str(tmp_path), "csv").sales
    assert sales_df.columns == list(SALES.columns) and collect_sorted_tuples(
        current_sales(sales_df), "unit_sales"
    ) == [(3,), (4,)]
    (tmp_path / "daily_sales.csv").write_text(lines + "2016-01-02,1,2,4,0\n")
    with pytest.raises(ValueError, match="item 2 in store 1 on 2016-01-02"):
        Inputs(spark, str(tmp_path), "csv").read(SALES)


def test_holiday_description_is_optional(spark, tmp_path):
    header = "date,type,locale,locale_name,transferred\n"
    (tmp_path / "holiday_events.csv").write_text(
        header + "2016-01-01,Event,Local,A,0\n"
    )
    assert collect_sorted_tuples(Inputs(spark, str(tmp_path), "csv").holidays) == [
        (day(1), "Event", "Local", "A", None, False)
    ]


def test_reconciled_output_is_valid_sales_input_and_excludes_conflicts(spark, tmp_path):
    # Synthetic files: item 1 has equivalent rows in two formats, item 2 has conflicting rows, and one line is malformed.
    header = "date,store_nbr,item_nbr,unit_sales,onpromotion\n"
    first_batch = (
        "2016-01-01,1,1,-0,\n2016-01-01,1,2,5,true\n2016-01-01,1,3,0.1,\ngarbled"
    )
    second_batch = "2016-01-01,1,1,,FALSE\n2016-01-01,1,2,5,\n2016-01-01,1,4,-2,"
    files_df = make_df(
        spark,
        LANDING_FILES,
        [(1, "sales", header + first_batch), (2, "sales", header + second_batch)],
    )
    history_rows = [
        (1, day(1), 1, 1, float("nan"), None),
        (2, day(1), 1, 3, 0.1, False),
        (3, day(1), 1, 3, 0.1, True),
    ]
    result = reconcile_sales(
        files_df, make_df(spark, SALES, history_rows), str(tmp_path)
    )
    report_rows = collect_sorted_tuples(
        result.report, "item_nbr", "n_lines", "n_versions", "status"
    )
    assert report_rows == [
        (1, 2, 1, "same"),
        (2, 2, 2, "conflict"),
        (3, 1, 1, "differs"),
        (4, 1, 1, "new"),
    ]
    quarantined_rows = collect_sorted_tuples(
        result.quarantine, "file_id", "line_no", "fault"
    )
    assert quarantined_rows == [
        (1, 3, "conflict"),
        (1, 5, "field_count"),
        (2, 3, "conflict"),
    ]
    assert "id" not in spark.read.parquet(result.sales_path).columns
    sales_df = current_sales(
        Inputs(spark, "", paths={"daily_sales": result.sales_path}).sales
    )
    assert collect_sorted_tuples(sales_df, "item_nbr", "unit_sales") == [
        (1, 0),
        (3, pytest.approx(0.1)),
        (4, -2),
    ]


def test_csv_files_with_mismatched_headers_are_not_read_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text("date,store_nbr,transactions\n2016-01-01,1,500\n")
    (tmp_path / "b.csv").write_text("date,transactions,store_nbr\n2016-01-01,500,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_typed_csv(spark, str(tmp_path), TRAFFIC).collect()


def test_malformed_lines_are_quarantined_with_location_and_raw_text(spark, tmp_path):
    # Synthetic data: these files are intentionally malformed.
    files = [
        (
            1,
            "sales",
            "item_nbr,date,store_nbr\r\n5,2016-01-01,1\r\n\r\nx,2016-01-32,1\r\n5,2016-01-01",
        ),
        (2, "requests", "id,date,store_nbr,item_nbr\n,2016-01-01,1,5"),
        (3, "products", 'item_nbr,family\n1,"Tea, ""loose"""\n2,Te"a'),
    ]
    jobs = (ingest_sales, ingest_requests, ingest_products)
    sales, requests, products = (
        job(make_df(spark, LANDING_FILES, files), str(tmp_path)) for job in jobs
    )
    assert collect_sorted_tuples(sales.table) == [(1, 2, day(1), 1, 5, None, None)]
    assert collect_sorted_tuples(sales.quarantine) == [
        (1, 4, "date", "x,2016-01-32,1"),
        (1, 5, "field_count", "5,2016-01-01"),
    ]
    assert collect_sorted_tuples(requests.quarantine) == [
        (2, 2, "id", ",2016-01-01,1,5")
    ]
    assert collect_sorted_tuples(products.table, "family") == [('Tea, "loose"',)]
    assert collect_sorted_tuples(products.quarantine) == [(3, 3, "quoting", '2,Te"a')]


def test_submission_files_have_headers_and_are_sorted_by_id(spark, tmp_path):
    predictions_df = spark.range(200).select(
        (col("id") * 37 % 200).alias("id"), lit(1).alias("unit_sales")
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_submission(predictions_df, str(tmp_path / "out"))
    parts = [
        list(csv.reader(part.read_text().splitlines()))
        for part in sorted(tmp_path.glob("out/*.csv"))
    ]
    assert len(parts) > 1
    assert all(part[0] == ["id", "unit_sales"] for part in parts)
    assert [int(line[0]) for part in parts for line in part[1:]] == list(range(200))


def test_only_finished_runs_are_visible(spark, tmp_path):
    run_store = RunStore(spark, str(tmp_path / "job"))
    run_store.begin()
    with pytest.raises(FileNotFoundError, match="no output"):
        run_store.require("output")
    finished_run = run_store.finish(run_store.begin(), {"day": day(1), "lags": (1, 2)})
    run_store.begin()
    assert run_store.latest() == finished_run
    assert finished_run.record == {"day": "2016-01-01", "lags": [1, 2]}


def test_run_store_resolves_relative_path_to_absolute(spark):
    assert RunStore(spark, "work/features").folder == str(Path.cwd() / "work/features")


def test_monthly_table_updates_only_specified_partitions(spark, tmp_path):
    def to_df(*rows):
        return create_small_df(spark, rows, "date date, n int")

    table = MonthlyTable(spark, str(tmp_path), "date date, n int")
    assert table.read().count() == 0
    table.replace(to_df((day(1), 1), (day(40), 2), (day(70), 3)))
    snapshot_df = table.read()
    january_files = table.read({201601}).inputFiles()

    table.replace(to_df((day(41), 4)), {201602, 201603})
    table.append(to_df((day(42), 5)), by="test")
    assert collect_sorted_tuples(table.read()) == [
        (day(1), 1),
        (day(41), 4),
        (day(42), 5),
    ]
    assert table.read({201601}).inputFiles() == january_files
    assert table.notes() == {"by": "test"}
    assert table.unused_folders() == [
        f"{tmp_path}/run-000001/data/year_month={month}" for month in (201602, 201603)
    ]
    assert collect_sorted_tuples(snapshot_df, "n") == [(1,), (2,), (3,)]

    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("n", raise_error(lit("stopped")).cast("int"))
        )
    assert table.read().count() == 3


def test_shared_folder_uses_configured_checkpoint_dir():
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs://cluster/shared/"},
        sparkContext=SimpleNamespace(
            master="yarn", getCheckpointDir=lambda: "hdfs://cluster/shared/1"
        ),
    )
    assert ensure_shared_folder(session) == "hdfs://cluster/shared"


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_checkpoint_dir_is_optional_only_in_local_mode(master):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    if master == "yarn":
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            ensure_shared_folder(session)
    else:
        assert Path(ensure_shared_folder(session)).samefile(checkpoint_dirs[0])


def test_cluster_rejects_local_path_unreadable_by_executors(
    spark, tmp_path, monkeypatch
):
    ensure_shared_folder(spark)
    require_shared_mount(spark, f"file://{tmp_path}/mounted")
    # Simulate the read failure on executors that lack the mount.
    monkeypatch.setattr(
        DataFrameReader,
        "text",
        lambda *_: spark.range(1).select(raise_error("no such file")),
    )
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="do not share"):
        ensure_shared_folder(spark)
