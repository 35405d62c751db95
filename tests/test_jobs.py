"""Tests for batch jobs: persisted outputs and behaviour on reruns, interruptions and missing input."""

import json
import math
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.cli import main
from shelfcast.config import Candidate, FeatureSettings, TrainingSettings
from shelfcast.jobs.features import (
    build_features,
    get_feature_runs,
    read_future_features,
    read_train_features,
)
from shelfcast.jobs.lag_table import LagTable
from shelfcast.jobs.sales_table import upsert_corrections, upsert_sales, get_sales_table
from shelfcast.jobs.stages import run_stages
from shelfcast.operators.deliveries import SALE_COLUMNS
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.runs import RunStore
from shelfcast.sources.sinks import read_submission
from tests import datasets
from tests.datasets import EDGE_CASE_END, synthetic_units
from tests.support import assert_same_rows, collect_sorted_tuples

FAST_TRAINING_SETTINGS = TrainingSettings(
    candidates=(Candidate(2, 0.3, 2), Candidate(6, 0.5, 12))
)


@pytest.fixture(scope="module")
def finished(spark, planted_dir, tmp_path_factory):
    workspace = str(tmp_path_factory.mktemp("workspace"))
    return workspace, run_stages(
        Inputs(spark, planted_dir), workspace, training_settings=FAST_TRAINING_SETTINGS
    )


def stop(*_, **__):
    raise InterruptedError


def test_every_stage_writes_run_metadata(finished):
    features, model, scoring = (
        json.loads(Path(run.path, "record.json").read_text()) for run in finished[1]
    )
    assert (features["date_from"], features["cutoff"], features["horizon"]) == (
        "2016-01-01",
        "2017-05-01",
        16,
    )
    assert features["lag_windows"] == [16, 21, 30, 60, 120]
    assert model["best_params"] == {
        "depth": 6,
        "learning_rate": 0.5,
        "max_trees": 12,
        "subsample": 0.8,
    }
    assert model["nwrmsle"] == min(
        candidate["nwrmsle"] for candidate in model["candidates"]
    )
    assert (scoring["mode"], scoring["n_scored_rows"]) == ("test", 12 * 16)


def test_tables_are_stored_as_zstd_parquet(finished):
    records = [run.record for run in finished[1]]
    keys = ("train_path", "future_path", "forecast_path", "curves_path")
    for path in (record[key] for record in records for key in keys if key in record):
        largest_file = max(
            Path(path).rglob("*.parquet"), key=lambda file: file.stat().st_size
        )
        assert (
            pq.read_metadata(largest_file).row_group(0).column(0).compression == "ZSTD"
        )


def test_submission_recovers_synthetic_pattern(spark, finished):
    predictions = dict(
        collect_sorted_tuples(
            read_submission(spark, finished[1].scoring.record["submission_path"])
        )
    )
    actuals = {
        request_id: synthetic_units(item, store, day, promoted)
        for request_id, day, store, item, promoted in datasets.make_synthetic_tables()[
            "forecast_requests"
        ]
    }
    assert predictions.keys() == actuals.keys()
    assert (
        math.dist([predictions[request_id] for request_id in actuals], actuals.values())
        / math.sqrt(len(actuals))
        < 1.5
    )


def test_rerun_reuses_completed_stages(spark, planted_dir, finished):
    workspace, stages = finished
    assert (
        run_stages(
            Inputs(spark, planted_dir),
            workspace,
            training_settings=FAST_TRAINING_SETTINGS,
        )
        == stages
    )


def test_rerun_on_changed_inputs_leaves_no_stale_rows(spark, tmp_path):
    tables = datasets.make_synthetic_tables()
    workspace = str(tmp_path / "workspace")
    settings = TrainingSettings(candidates=(Candidate(2, 0.3, 1),))
    run_stages(
        Inputs(spark, datasets.write_tables(tmp_path / "data", tables)),
        workspace,
        training_settings=settings,
    )
    tables["daily_sales"] = [row for row in tables["daily_sales"] if row[3] == 1]
    inputs = Inputs(spark, datasets.write_tables(tmp_path / "data", tables))
    stages = run_stages(inputs, workspace, training_settings=settings)
    assert [run.name for run in stages] == ["run-000002"] * 3
    assert read_train_features(spark, stages.features).groupBy(
        "item_nbr"
    ).count().collect() == [(1, 3 * 140)]


def test_same_size_edit_in_input_directory_reruns_every_stage(spark, tmp_path):
    data_dir = datasets.write_csv_tables(tmp_path, datasets.make_synthetic_tables())
    candidates = (Candidate(2, 0.3, 1),)
    (tmp_path / "traffic").mkdir()
    part_file = (tmp_path / "store_traffic.csv").rename(
        tmp_path / "traffic" / "part.csv"
    )

    def run_pipeline():
        inputs = Inputs(
            spark, data_dir, "csv", {"store_traffic": str(part_file.parent)}
        )
        stages = run_stages(
            inputs,
            str(tmp_path / "workspace"),
            training_settings=TrainingSettings(candidates=candidates),
        )
        return {run.name for run in stages}

    assert run_pipeline() == run_pipeline() == {"run-000001"}
    part_file.write_bytes(
        part_file.read_bytes().replace(b"2017-04-30", b"2017-04-29", 1)
    )
    assert run_pipeline() == {"run-000002"}


def test_custom_lags_and_horizon(spark, planted_dir, tmp_path):
    inputs = Inputs(spark, planted_dir, paths={"forecast_requests": None})
    run = build_features(
        inputs, str(tmp_path), FeatureSettings(horizon=7, lags=(7, 14))
    )
    train_df = read_train_features(spark, run)
    assert (train_df.count(), read_future_features(spark, run).count()) == (
        12 * (260 - 14 - 7),
        12 * 7,
    )
    assert train_df.filter(
        "item_nbr < 4 AND (sales_lag_7 <> unit_sales OR sales_lag_14 <> unit_sales)"
    ).isEmpty()


def test_cli_runs_each_stage_on_csv_input(spark, tmp_path, finished, capsys):
    data_args = [
        "--data",
        datasets.write_csv_tables(tmp_path, datasets.make_synthetic_tables()),
        "--format",
        "csv",
    ]
    (tmp_path / "daily_sales.csv").rename(tmp_path / "history.csv")
    data_args += ["--table", f"daily_sales={tmp_path}/history.csv"]
    workspace_args = ["--workspace", str(tmp_path / "workspace")]
    main(["features", *data_args, *workspace_args])
    main(["train", *workspace_args, "--candidates", "3,0.5,2"])
    capsys.readouterr()
    main(["score", *data_args, *workspace_args])
    assert (
        read_submission(
            spark, json.loads(capsys.readouterr().out)["submission_path"]
        ).count()
        == 12 * 16
    )
    csv_run = get_feature_runs(spark, workspace_args[1]).require("features")
    assert_same_rows(
        read_train_features(spark, csv_run),
        read_train_features(spark, finished[1].features),
    )


@pytest.mark.parametrize(
    ("commands", "output"),
    [
        (["ingest"], "ingested/products/run-000001"),
        (["reconcile"], "reconciled/run-000001"),
        (["evaluate --candidates 2,0.5,2"], "rehearsal/run-000001"),
        (["merge sales", "merge corrections"], "sales/run-000002"),
        (
            ["lags build --day 2017-03-01", "lags append", "lags refresh"],
            "lags/run-000003",
        ),
        (["follow totals"], "live/totals/totals/run-000001"),
    ],
)
def test_maintenance_commands(spark, awkward_dir, tmp_path, commands, output):
    for command in commands:
        main([*command.split(), "--data", awkward_dir, "--workspace", str(tmp_path)])
    assert (tmp_path / output / "record.json").exists()


def test_query_command(spark, planted_dir, tmp_path):
    main(
        [
            "query",
            "series_catalog",
            "--data",
            planted_dir,
            "--output",
            str(tmp_path / "catalog"),
        ]
    )
    assert pq.read_table(tmp_path / "catalog").num_rows == 12


def test_upserts_are_atomic_and_idempotent(spark, awkward_dir, tmp_path, monkeypatch):
    inputs = Inputs(spark, awkward_dir)
    table = get_sales_table(spark, str(tmp_path))
    upsert_sales(table, inputs.sales)
    before = table.read()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunStore, "finish", stop)
        upsert_corrections(table, inputs.corrections)
    assert_same_rows(table.read(), before)

    upsert_corrections(table, inputs.corrections)
    merged = table.read()
    upsert_corrections(table, inputs.corrections)
    upsert_sales(table, inputs.sales)
    assert_same_rows(table.read(), merged)


def test_incremental_lags_match_full_build_and_preserve_existing_files(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sales = Inputs(spark, awkward_dir).sales
    full = LagTable(spark, str(tmp_path / "whole"))
    incremental = LagTable(spark, str(tmp_path / "nightly"))
    full.build(sales, EDGE_CASE_END)
    incremental.build(sales, EDGE_CASE_END - timedelta(2))
    old_files = set(incremental.read().inputFiles())
    with pytest.raises(ValueError, match="cannot be next"):
        incremental.append_day(sales, EDGE_CASE_END)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(RunStore, "finish", stop)
        incremental.append_day(sales, EDGE_CASE_END - timedelta(1))
    for days_ago in (1, 1, 0, 0):
        incremental.append_day(sales, EDGE_CASE_END - timedelta(days_ago))
    assert_same_rows(incremental.read(), full.read())
    assert old_files < set(incremental.read().inputFiles())


def test_refreshed_lags_match_full_rebuild(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)
    corrected = get_sales_table(spark, str(tmp_path / "sales"))
    upsert_sales(corrected, inputs.sales)
    upsert_corrections(corrected, inputs.corrections)
    rebuilt = LagTable(spark, str(tmp_path / "rebuilt"))
    refreshed = LagTable(spark, str(tmp_path / "refreshed"))
    rebuilt.build(corrected.read().select(*SALE_COLUMNS), EDGE_CASE_END + timedelta(2))
    refreshed.build(inputs.sales, EDGE_CASE_END)
    assert not refreshed.refresh(inputs.corrections).isEmpty()
    assert_same_rows(refreshed.read(), rebuilt.read())
    assert refreshed.refresh(inputs.corrections).isEmpty()
