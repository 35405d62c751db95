"""Helpers for Spark session setup, the shared working directory and concurrent job submission."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.sources.files import FileSystemClient

Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the settings the jobs are tuned for; `options` override them."""
    builder = SparkSession.builder.appName("shelfcast").config(
        map={**SESSION_DEFAULTS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def ensure_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, named by `spark.checkpoint.dir`.

    Also makes sure that `checkpoint()` works. Only a single-machine session may leave the setting
    unset; it then gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    on_cluster = not context.master.startswith("local")
    if not folder:
        if on_cluster:
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="shelfcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    if on_cluster and context.getCheckpointDir().startswith("file:"):
        require_shared_mount(spark, folder)
    return folder.rstrip("/")


@cache
def require_shared_mount(spark: SparkSession, folder: str) -> None:
    """Verify that a `file:` directory is a shared mount; raise if executors cannot read the driver's probe file."""
    probe_path = f"{folder}/shelfcast/probe-{uuid.uuid4().hex}.json"
    FileSystemClient(spark).write_json(probe_path, "shared")
    try:
        spark.read.option("ignoreMissingFiles", False).text(
            [probe_path] * spark.sparkContext.defaultParallelism
        ).collect()
    except (Py4JJavaError, PySparkException) as error:
        raise RuntimeError(
            f"spark.checkpoint.dir names {folder}, which the executors do not share"
        ) from error


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{ensure_shared_folder(spark)}/shelfcast/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, so they are computed once and survive executor loss."""
    ensure_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple | dict], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession,
    funcs: Iterable[Callable[[], Result]],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run the callables in a thread pool so that their Spark jobs execute concurrently."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Each call gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
