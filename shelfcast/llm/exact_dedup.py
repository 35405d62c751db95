"""Exact deduplication using a tree merge of sorted digest runs.

Each partition sorts its text digests into runs. Partitions are then merged as in a binomial tree: at level k,
those whose ids differ only in the last k bits form a merge group (the `team` column). To keep any one task from
receiving all digests, each task's digest range is halved whenever the group size doubles. A single shuffle covers
several levels and merges correspondingly more runs at once.

Each merge reduces a text to one entry holding its smallest id and its count, so even a text with a billion
duplicates causes no skew. The texts themselves are never shuffled.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    lpad,
    octet_length,
    sha2,
    spark_partition_id,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import find_run_starts
from shelfcast.llm.rows import (
    apply_dedup_decisions,
    row_key,
    salted_left_join,
    text_or_empty,
)
from shelfcast.session import checkpointed

DIGEST_BYTES = 32
KEY_BYTES = DIGEST_BYTES + 12
ENTRY_DTYPE = np.dtype(
    [("key", f"S{KEY_BYTES}"), ("rank", "<i8"), ("named", "?"), ("n_rows", "<i8")]
)
RUNS_SCHEMA = "team bigint, digest_range bigint, run binary"
GROUPS_SCHEMA = "key binary, rank bigint, n_rows bigint"


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    levels_per_shuffle: int = 4,
    run_entries: int = 500_000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Group identical texts and return `doc_id, keep_id, group_size, kept, digest, row_key` for each input row.

    `keep` selects which id to retain in each group. `run_entries` is the approximate maximum number of entries
    merged per task. `digest` must return 32 bytes; to guard against hash collisions, entries are merged only if
    their text lengths and independent checksums also match.

    Null and empty texts are treated as equal. A null id is kept only if its group has no non-null id. Duplicate
    rows each count towards `group_size` and get the same `kept` value.
    """
    if keep not in ("smallest", "largest") or min(levels_per_shuffle, run_entries) < 1:
        raise ValueError(
            "keep the 'smallest' or 'largest' id, with at least one level and one entry per merge"
        )
    # Bitwise NOT reverses the order of all 64-bit integers and is its own inverse.
    rank_fn = bitwise_not if keep == "largest" else col
    text = text_or_empty()
    checksum = concat(
        lpad(F.hex(octet_length(text)), 8, "0"), lpad(F.hex(xxhash64(text)), 16, "0")
    )
    rows = checkpointed(
        docs.select(
            row_key().alias("row_key"),
            concat(digest(text), unhex(checksum)).alias("key"),
        )
    )
    entries = rows.select(
        spark_partition_id().alias("partition"),
        "key",
        rank_fn("row_key.doc_id").alias("rank"),
    )
    groups = checkpointed(_tree_merge(entries, levels_per_shuffle, run_entries))
    keep_id = when(isnull("n_rows"), col("row_key.doc_id")).otherwise(rank_fn("rank"))
    return salted_left_join(rows, groups, "key", groups).select(
        "row_key.doc_id",
        keep_id.alias("keep_id"),
        coalesce("n_rows", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("row_key.doc_id")).alias("kept"),
        substring("key", 1, DIGEST_BYTES).alias("digest"),
        "row_key",
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: Literal["smallest", "largest"] = "smallest"
) -> DataFrame:
    """Return one row per distinct text, keeping all columns. Fully identical rows are also deduplicated."""
    return apply_dedup_decisions(docs, find_exact_duplicates(docs, keep))


def _tree_merge(entries: DataFrame, step: int, run_entries: int) -> DataFrame:
    """Return the minimum rank and the row count for each duplicated key."""
    max_partition_id, max_rows = (
        entries.groupBy("partition")
        .count()
        .agg(F.max("partition"), F.max("count"))
        .first()
    )
    height = (max_partition_id or 0).bit_length()
    extra_bits = ((max_rows or 0) // run_entries).bit_length()
    levels = [*range(step, height, step), height]
    runs = entries.mapInArrow(
        partial(_build_sorted_runs, step, extra_bits + levels[0]), RUNS_SCHEMA
    )
    for level in levels[1:]:
        runs = _merge_and_split_runs(runs, step, extra_bits + level)
    return runs.groupBy("team", "digest_range").applyInArrow(
        _merge_final_runs, GROUPS_SCHEMA
    )


def _build_sorted_runs(
    step: int, range_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.ones(batch.num_rows, ENTRY_DTYPE)
        entries["key"] = batch["key"].to_numpy(zero_copy_only=False)
        entries["rank"] = batch["rank"].fill_null(np.iinfo(np.int64).max)
        entries["named"] = batch["rank"].is_valid()
        yield from _partition_run(
            _reduce_by_key(entries), batch["partition"][0].as_py() >> step, range_bits
        ).to_batches()


def _merge_and_split_runs(runs: DataFrame, step: int, range_bits: int) -> DataFrame:
    def merge(group: pa.Table) -> pa.Table:
        return _partition_run(
            _merge_runs(group), group["team"][0].as_py() >> step, range_bits
        )

    return runs.groupBy("team", "digest_range").applyInArrow(merge, RUNS_SCHEMA)


def _merge_final_runs(runs: pa.Table) -> pa.Table:
    merged = _merge_runs(runs)
    duplicates = merged[merged["n_rows"] > 1]
    keys = pa.Array.from_buffers(
        pa.binary(KEY_BYTES),
        len(duplicates),
        [None, pa.py_buffer(duplicates["key"].tobytes())],
    )
    ranks = pa.array(duplicates["rank"].copy(), mask=~duplicates["named"])
    return pa.table(
        {
            "key": keys.cast(pa.binary()),
            "rank": ranks,
            "n_rows": duplicates["n_rows"].copy(),
        }
    )


def _merge_runs(runs: pa.Table) -> np.ndarray:
    return _reduce_by_key(
        np.concatenate(
            [np.frombuffer(run.as_buffer(), ENTRY_DTYPE) for run in runs["run"]]
        )
    )


def _reduce_by_key(entries: np.ndarray) -> np.ndarray:
    """Aggregate to one entry per key, sorted by key. The stable sort is Timsort, so presorted runs are just merged."""
    entries = entries[np.argsort(entries["key"], kind="stable")]
    starts = find_run_starts(entries["key"])
    run = entries[starts]
    for field, reducer in (
        ("rank", np.minimum),
        ("named", np.logical_or),
        ("n_rows", np.add),
    ):
        run[field] = reducer.reduceat(entries[field], starts)
    return run


def _partition_run(run: np.ndarray, merge_group: int, range_bits: int) -> pa.Table:
    """Range-partition a run by its leading digest bits, routing each part to one task in the merge group."""
    digest_ranges = run["key"].astype("S4").view(">u4").astype(np.int64) >> max(
        32 - range_bits, 0
    )
    starts = find_run_starts(digest_ranges)
    parts = [part.tobytes() for part in np.split(run, starts[1:])]
    return pa.table(
        {
            "team": np.full(len(parts), merge_group),
            "digest_range": digest_ranges[starts],
            "run": parts,
        }
    )
