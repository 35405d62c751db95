"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage is a function of `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages
except the last preserve the columns of `docs`, including extra ones. In every stage, null text is treated as an
empty string, text is never truncated, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.cli import build_base_parser, write_query_result
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.mixing import mix_sources
from shelfcast.llm.queries import (
    DEDUP_KEEP_POLICY,
    TRAINING_MIX,
    read_table,
    train_toxicity_model,
)
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.session import new_workspace_path
from shelfcast.sources.sinks import write_parquet


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic by a model trained on the labelled documents in `sf_dir`.

    If there are no labels, all rows are kept.
    """
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id (nulls last)."""
    return drop_exact_duplicates(docs, DEDUP_KEEP_POLICY)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id (nulls last) in each SimHash cluster."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item from `sf_dir`. Rows are checked independently, regardless of id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample sources by weight, including the null source. Adds or replaces `epoch`, `shard` and `position`."""
    return mix_sources(docs, TRAINING_MIX)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("mixing", mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared workspace."""
    workspace = new_workspace_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{workspace}/{name}")
    return docs


if __name__ == "__main__":
    write_query_result(run, build_base_parser(__doc__).parse_args())
