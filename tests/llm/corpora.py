"""Small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from shelfcast.session import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
PAGES_SCHEMA = "page_id bigint, url string, html string"
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = "row_key Row_Number key salt node score kept size owner target digest payload weight a.b".split()
# Use tiny Arrow batches and disable partition coalescing so that small tables span batch and partition boundaries.
MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def random_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


LONG_TEXT = random_text(0, 150_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", None),
    (3, " \t\r\n\v\f", "a"),
    (4, random_text(4, 60), "b"),
    (4, random_text(4, 60), "b"),
    (5, random_text(4, 60), "a"),
    (6, random_text(6, 40), "b"),
    (6, random_text(7, 40), "b"),
    (None, random_text(6, 40), "a"),
    (None, random_text(8, 30), None),
    (-(2**63), "Ünï cödé \x00 😀 漢字", "é"),
    (2**63 - 1, LONG_TEXT, "a"),
    (9, "x" * 700_000, "b"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential ids starting at 0."""
    return create_small_df(
        spark,
        [(doc_id, text, "a") for doc_id, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS],
        create_map().alias("lookup"),
    )


def odd_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(
        create_small_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA).repartition(3)
    )


def no_documents(spark: SparkSession) -> DataFrame:
    return create_small_df(spark, [], DOCUMENTS_SCHEMA)


def split_at_spaces(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()
