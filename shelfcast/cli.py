"""The command line: `python -m shelfcast <command> --help`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfcast.config import Candidate, FeatureSettings, TrainingSettings
from shelfcast.jobs.features import build_features
from shelfcast.jobs.ingest import ingest_products, ingest_requests, ingest_sales
from shelfcast.jobs.lag_table import LagTable
from shelfcast.jobs.reconcile import reconcile_sales
from shelfcast.jobs.rehearsal import rehearse
from shelfcast.jobs.sales_table import upsert_corrections, upsert_sales, get_sales_table
from shelfcast.jobs.scoring import score_requests
from shelfcast.jobs.stages import run_stages
from shelfcast.jobs.training import train_model
from shelfcast.operators.timeline import infer_timeline
from shelfcast.plans.index import discover_queries
from shelfcast.session import build_session
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.schemas import ALL_TABLES, REQUESTS, SALES, TRAFFIC, Table
from shelfcast.sources.sinks import write_parquet
from shelfcast.streaming import answers, live_tables, series_state
from shelfcast.streaming.arrivals import read_parquet_stream

Options = argparse.Namespace


def features(inputs: Inputs, options: Options) -> dict[str, Any]:
    """Build the train and future feature tables."""
    return build_features(
        inputs, options.workspace, _build_settings(FeatureSettings, options)
    ).record


def train(inputs: Inputs, options: Options) -> dict[str, Any]:
    """Train on the stored features and save the best candidate."""
    return train_model(
        inputs.spark, options.workspace, _build_settings(TrainingSettings, options)
    ).record


def score(inputs: Inputs, options: Options) -> dict[str, Any]:
    """Forecast the stored future features and export the submission."""
    return score_requests(inputs, options.workspace).record


def run(inputs: Inputs, options: Options) -> dict[str, Any]:
    """Run features, train and score in order, keeping stages that are up to date."""
    settings = _build_settings(FeatureSettings, options), _build_settings(
        TrainingSettings, options
    )
    return {
        name: stage.record
        for name, stage in run_stages(inputs, options.workspace, *settings)
        ._asdict()
        .items()
    }


def evaluate(inputs: Inputs, options: Options) -> dict[str, Any]:
    """Rehearse all stages one horizon back, and score the forecast on the true sales."""
    return rehearse(
        inputs, options.workspace, _build_settings(TrainingSettings, options)
    ).record


def reconcile(inputs: Inputs, options: Options) -> dict[str, Any]:
    """Turn the landing folder's sales files into a sales input, holding back lines that contradict each other."""
    stored = reconcile_sales(
        inputs.landing_files, inputs.sales, f"{options.workspace}/reconciled"
    )
    return {
        "sales_path": stored.sales_path,
        "keys": dict(stored.report.groupBy("status").count().collect()),
    }


def ingest(inputs: Inputs, options: Options) -> None:
    """Parse the landing folder's CSV files into typed tables and quarantine bad lines."""
    for job in (ingest_sales, ingest_requests, ingest_products):
        job(inputs.landing_files, f"{options.workspace}/ingested")


def merge(inputs: Inputs, options: Options) -> None:
    """Merge a delivery of sales or of corrections into the stored sales table."""
    table = get_sales_table(inputs.spark, f"{options.workspace}/sales")
    if options.delivery == "sales":
        upsert_sales(table, inputs.sales)
    else:
        upsert_corrections(table, inputs.corrections)


def lags(inputs: Inputs, options: Options) -> dict[str, Any]:
    """Build the stored lag table, append a day to it, or refresh it after corrections."""
    table = LagTable(
        inputs.spark,
        f"{options.workspace}/lags",
        _build_settings(FeatureSettings, options),
    )
    if options.action == "refresh":
        table.refresh(inputs.corrections)
    else:
        step = table.build if options.action == "build" else table.append_day
        step(inputs.sales, options.day or infer_timeline(inputs.sales).last)
    return {"through": table.last_day()}


def follow(inputs: Inputs, options: Options) -> None:
    """Keep a table current from the Parquet files that arrive in the input folders."""

    def stream(table: Table) -> DataFrame:
        return read_parquet_stream(
            inputs.spark, inputs.path(table), table, options.files_per_batch
        )

    sink = f"{options.workspace}/live/{options.result}", options.every
    jobs = {
        "sales": lambda: live_tables.run_sales_stream(stream(SALES), *sink),
        "series": lambda: series_state.run_series_state_stream(stream(SALES), *sink),
        "totals": lambda: live_tables.run_store_totals_stream(
            stream(SALES), stream(TRAFFIC), *sink
        ),
        "accuracy": lambda: live_tables.run_accuracy_stream(
            stream(SALES), inputs.products, *sink
        ),
        "spells": lambda: live_tables.run_promotion_spells_stream(stream(SALES), *sink),
        "answers": lambda: answers.run_scoring_stream(
            stream(REQUESTS), options.workspace, *sink
        ),
    }
    jobs[options.result]()


def query(inputs: Inputs, options: Options) -> None:
    """Run a ready-made query over a Parquet data folder, and store or show its result."""
    result = discover_queries()[options.name](inputs.spark, inputs.folder)
    if options.output:
        write_parquet(result, options.output)
    else:
        result.show()


def _build_settings(kind: type, options: Options) -> Any:
    given = {field.name: getattr(options, field.name, None) for field in fields(kind)}
    return kind(
        **{
            name: tuple(v) if isinstance(v, list) else v
            for name, v in given.items()
            if v is not None
        }
    )


def _candidate(text: str) -> Candidate:
    try:
        depth, rate, trees = text.split(",")
        return Candidate(int(depth), float(rate), int(trees))
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected DEPTH,RATE,TREES, such as 6,0.1,800: {error}"
        ) from error


def _table_path(text: str) -> tuple[str, str | None]:
    name, equals, path = text.partition("=")
    names = [table.name for table in ALL_TABLES]
    if name not in names or not equals:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of the names {', '.join(names)}"
        )
    return name, path or None


def _build_parser() -> argparse.ArgumentParser:
    workspace, data, feature_options, training_options = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    workspace.add_argument(
        "--workspace", required=True, help="shared folder for all that the jobs store"
    )
    data.add_argument("--data", required=True, help="folder of the input tables")
    data.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    data.add_argument(
        "--table",
        type=_table_path,
        action="append",
        metavar="NAME=PATH",
        help="a table's own path; none if empty",
    )
    feature_options.add_argument(
        "--date-from", type=date.fromisoformat, help="first day of history"
    )
    feature_options.add_argument("--horizon", type=int, help="days to forecast")
    feature_options.add_argument(
        "--lags", type=int, nargs="+", help="lags in days, none below the horizon"
    )
    training_options.add_argument(
        "--model-from", type=date.fromisoformat, help="first day to train on"
    )
    training_options.add_argument(
        "--candidates", type=_candidate, nargs="+", metavar="DEPTH,RATE,TREES"
    )
    for name in ("validation-days", "patience", "bins", "seed"):
        training_options.add_argument(f"--{name}", type=int)

    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Daily demand forecasting on Spark."
    )
    parser.set_defaults(data="", format="parquet", table=None)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            parents=parents,
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(command=action)
        return added

    command(features, data, workspace, feature_options)
    command(train, workspace, training_options)
    command(score, data, workspace)
    command(run, data, workspace, feature_options, training_options)
    command(evaluate, data, workspace, training_options)
    command(ingest, data, workspace)
    command(reconcile, data, workspace)
    command(merge, data, workspace).add_argument(
        "delivery", choices=["sales", "corrections"]
    )

    lag_command = command(lags, data, workspace, feature_options)
    lag_command.add_argument("action", choices=["build", "append", "refresh"])
    lag_command.add_argument(
        "--day",
        type=date.fromisoformat,
        help="day to build through or append; default the last",
    )

    follow_command = command(follow, data, workspace)
    follow_command.add_argument(
        "result", choices=["sales", "series", "totals", "accuracy", "spells", "answers"]
    )
    follow_command.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    follow_command.add_argument("--files-per-batch", type=int)

    query_command = command(query)
    query_command.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of %(choices)s",
    )
    query_command.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    query_command.add_argument("--output", help="new folder for the result as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    record = options.command(
        Inputs(spark, options.data, options.format, dict(options.table or ())), options
    )
    if record:
        print(json.dumps(record, indent=2, default=str))
