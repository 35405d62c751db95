"""Weighted mixing of data sources, using only DataFrame operations.

1. The weights determine each source's target word count, capped by the maximum number of epochs.
2. Each source's documents form a stream that is reshuffled every epoch. The stream is truncated at the target and
   split into equal-length blocks; the block count is the source's exact quota.
3. A hypergeometric splitting tree distributes the quotas across the output shards as disjoint slot ranges.
4. A permutation maps each block to a slot, and therefore to a shard. Documents are then shuffled within each shard.

Planning shuffles only IDs and sizes. No step sends a whole source to a single task, however skewed the corpus is.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.hypergeometric import split_quotas
from shelfcast.llm.rows import (
    unique_column_name,
    deduplicate_by_key,
    row_key,
    text_or_empty,
)
from shelfcast.session import checkpointed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_BYTES = 16 * 2**20
# A prime larger than any quota, so multiplying by it modulo the quota permutes a source's blocks.
PERMUTATION_PRIME = 1_000_000_000_000_000_003


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `budget` times the corpus word count that uses each source at most `max_epochs` times.

    `weights` maps sources to weights; omitted sources get 0. If it is a sequence, it is cycled over the sources in
    code point order, nulls last. The output has at least `min_shards` shards, targeting `shard_words` words each.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1.0,)
    budget: float = 1.0
    max_epochs: int = 2
    block_words: int = 2048
    shard_words: int = 4_000_000
    min_shards: int = 16
    seed: int = 42

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "give at least one weight; weights and the budget cannot be negative"
            )
        if (
            min(self.max_epochs, self.block_words, self.shard_words, self.min_shards)
            < 1
        ):
            raise ValueError(
                "epochs, block and shard sizes and the number of shards must be at least 1"
            )


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    - `documents`: `row_no, row_key, source, size` for every input row.
    - `sources`: `source, source_no, source_size, weight, target, n_blocks`.
    - `draws`: `row_no, row_key, source, size, epoch, shard, position` for every sampled occurrence of a document.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id, size, source_size, target, taken, source` and the sorted `places` for each input row."""
        places = sort_array(collect_list(struct("shard", "position"))).alias("places")
        usage_by_row = self.draws.groupBy("row_no").agg(
            F.sum("size").alias("taken"), places
        )
        return (
            _join_source_stats(self.documents, self.sources)
            .join(usage_by_row, "row_no", "left")
            .withColumns(
                {
                    "taken": coalesce("taken", lit(0)),
                    "places": coalesce("places", array()),
                }
            )
            .select(
                "row_key.doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "places",
            )
        )


def plan_mix(docs: DataFrame, settings: MixSettings) -> MixPlan:
    """Sample documents and assign them to shards. A document's size is its word count, split on ASCII whitespace.

    Documents are never split, so a source misses its target by at most half a document. The shortfall from capped
    sources is redistributed to the others by weight; if all are capped, the mix stays below its budget. Texts without
    words are never sampled. Null is treated as a regular source. Duplicate rows and rows without an ID count as
    separate documents.
    """
    size = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = docs.select(
        row_key().alias("row_key"), col("source").cast("string"), size.alias("size")
    )
    # Checkpoint to fix the row order, so that `row_no` is stable across reads.
    documents = checkpointed(doc_sizes).withColumn(
        "row_no", monotonically_increasing_id()
    )
    sources = _allocate_targets(_compute_source_weights(documents, settings), settings)
    n_sources, n_words, n_bytes = sources.agg(
        count("*"), F.sum("target"), F.sum(octet_length(text_or_empty("source")) + 64)
    ).first()
    n_shards = max(
        math.ceil(round(n_words or 0) / settings.shard_words), settings.min_shards
    )
    quotas = sources.filter("n_blocks > 0").select("source_no", "n_blocks")
    slots = checkpointed(
        split_quotas(quotas, n_sources, n_shards, settings.seed)
    ).selectExpr(
        "source_no",
        "shard",
        "explode(sequence(first_slot, first_slot + n_slots - 1)) AS slot",
    )
    sources = broadcast(sources) if (n_bytes or 0) <= MAX_BROADCAST_BYTES else sources
    # Only duplicate rows can tie, so their relative order does not affect the output.
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64("order", "offset"), "row_key", "epoch"
    )
    # Force a sort-merge join: Spark estimates the size of `slots` from the few quota rows and would broadcast it.
    draws = (
        _sample_source_streams(
            _join_source_stats(documents.filter("size > 0"), sources), settings
        )
        .join(slots.hint("merge"), ["source_no", "slot"])
        .withColumn("position", row_number().over(shard_window) - 1)
    )
    return MixPlan(
        documents,
        sources,
        draws.select(*documents.columns, "epoch", "shard", "position"),
    )


def mix_sources(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Return the sampled rows with `epoch, shard, position`, partitioned by shard and sorted within each shard.

    Existing columns with those three names are replaced. See `plan_mix` for the sampling rules.
    """
    added_columns = ["epoch", "shard", "position"]
    key_column = unique_column_name(docs, "row_key")
    draws = plan_mix(docs, settings).draws.select(
        struct("row_key", "source").alias(key_column), *added_columns
    )
    join_key = struct(
        row_key().alias("row_key"), col("source").cast("string").alias("source")
    )
    mixed = (
        deduplicate_by_key(docs.drop(*added_columns), join_key, key_column)
        .join(draws, key_column)
        .drop(key_column)
    )
    return mixed.repartition("shard").sortWithinPartitions("shard", "position")


def _join_source_stats(df: DataFrame, sources: DataFrame) -> DataFrame:
    source_stats = sources.withColumnRenamed("source", "source_name")
    return df.join(source_stats, col("source").eqNullSafe(col("source_name"))).drop(
        "source_name"
    )


def _compute_source_weights(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Return each source's size, weight and index in name order. Range partitions are indexed in parallel."""
    order = col("source").asc_nulls_last()
    totals = documents.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    partitioned = checkpointed(totals.repartitionByRange(order)).withColumn(
        "part", spark_partition_id()
    )
    offsets = (
        partitioned.groupBy("part")
        .count()
        .selectExpr("part", "sum(count) OVER (ORDER BY part) - count AS start")
    )
    source_no = (
        col("start") + row_number().over(Window.partitionBy("part").orderBy(order)) - 1
    )
    indexed = (
        partitioned.join(offsets, "part")
        .withColumn("source_no", source_no)
        .drop("part", "start")
    )
    return checkpointed(indexed.withColumn("weight", _source_weight(settings.weights)))


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if not isinstance(weights, Mapping):
        return lit([*map(float, weights)])[col("source_no") % len(weights)]
    cases = [
        when(col("source").eqNullSafe(lit(name)), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*cases, lit(0.0))


def _allocate_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Allocate targets by water-filling: raise the words per unit weight until uncapped sources cover the shortfall."""
    cap = settings.max_epochs * col("source_size")
    words_per_weight, previous_n_capped = 0.0, None
    while True:
        is_capped = words_per_weight * col("weight") >= cap
        n_capped, n_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(28,12)"))),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            break
        previous_n_capped = n_capped
        words_per_weight = max(
            words_per_weight,
            (settings.budget * n_words - capped_words) / float(uncapped_weight),
        )
    target = least(words_per_weight * col("weight"), cap)
    return sources.withColumns(
        {"target": target, "n_blocks": ceil(target / settings.block_words)}
    )


def _sample_source_streams(documents: DataFrame, settings: MixSettings) -> DataFrame:
    """Sample documents up to each source's target, adding their stream `offset` and their block's `slot`.

    Offsets are a two-level prefix sum, within buckets and across buckets. For a source with n rows, the window
    partitions at both levels hold about sqrt(n) rows.
    """
    epochs = sequence(lit(0), ceil(col("target") / col("source_size")).cast("int") - 1)
    candidates = (
        documents.filter("target > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("order", xxhash64(lit(settings.seed), "row_key", "epoch"))
        .withColumn("bucket", pmod("order", ceil(sqrt("n_documents"))))
    )
    bucket_keys = ["source_no", "epoch", "bucket"]
    bucket_offset = expr(
        "sum(words) OVER (PARTITION BY source_no ORDER BY epoch, bucket) - words"
    ).alias("bucket_offset")
    buckets = (
        candidates.groupBy(bucket_keys)
        .agg(F.sum("size").alias("words"))
        .select(*bucket_keys, bucket_offset)
    )
    cumulative_window = (
        Window.partitionBy(bucket_keys)
        .orderBy("order", "row_key", "row_no")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    block = expr(f"offset DIV {settings.block_words}").cast("decimal(18,0)")
    shift = xxhash64(lit(settings.seed), "source")
    return (
        candidates.join(buckets, bucket_keys)
        .withColumn(
            "offset",
            col("bucket_offset") + F.sum("size").over(cumulative_window) - col("size"),
        )
        .filter("offset + size / 2 < target")
        .withColumn(
            "slot",
            pmod(block * PERMUTATION_PRIME + shift, col("n_blocks")).cast("bigint"),
        )
    )
