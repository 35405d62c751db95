"""Benchmark contamination detection using greedy string tiling (Wise, 1993).

A seed is an n-gram of `min_match` words. Document seeds are hash-joined with benchmark item seeds, and a pair
becomes a candidate only if its shared seeds could cover enough of the item. The pair's longest common runs of
unmarked words are then greedily marked as tiles. Tiles can occur anywhere and in any order, so an item is detected
even if its sentences were reordered or split up.

The benchmark is broadcast in blocks of bounded size, with one pass over the documents per block. The documents are
never shuffled, so even a passage shared by a third of them causes no data skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    octet_length,
    pmod,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.llm.arrays import chunk_batches, concat_ranges, find_run_starts
from shelfcast.llm.rows import (
    broadcast_if_small,
    unique_column_name,
    valid_utf8_text,
    row_key,
)
from shelfcast.llm.words import RollingHash, TokenizedTexts
from shelfcast.session import checkpointed

OVERLAPS_SCHEMA = (
    "row_key struct<doc_id bigint, text_hash bigint>, item_id bigint, coverage double,"
    " tiles array<struct<doc_word bigint, item_word bigint, n_words bigint>>"
)
OVERLAPS_PER_BATCH = 10_000


@dataclass(frozen=True)
class TilingSettings:
    """A document matches an item if tiles of at least `min_match` words cover `min_coverage` of the item."""

    min_match: int = 4
    min_coverage: float = 0.5
    block_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if min(self.min_match, self.block_bytes) < 1 or not 0 < self.min_coverage <= 1:
            raise ValueError(
                "tiles and blocks cannot be empty, and the coverage must be above 0 and at most 1"
            )


DEFAULT_TILING_SETTINGS = TilingSettings()


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = DEFAULT_TILING_SETTINGS,
) -> DataFrame:
    """Return `doc_id, row_key, item_id, coverage, tiles` for each matching pair of document and benchmark item.

    Words are lowercased runs of letters and digits, indexed from 0. Items shorter than `min_match` words,
    including null and empty ones, never match. Benchmark items are deduplicated; documents are not.
    Null ids are passed through.
    """
    spark = docs.sparkSession
    schema = StructType.fromDDL(OVERLAPS_SCHEMA)
    items = benchmark.select(
        col("item_id").cast("bigint"), valid_utf8_text().alias("text")
    ).distinct()
    n_blocks = (
        items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
    ) // settings.block_bytes + 1
    texts = docs.select(row_key().alias("row_key"), valid_utf8_text().alias("text"))
    overlap_dfs = []
    for block_index in range(n_blocks):
        block = items.where(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_index
        )
        broadcast_block = spark.sparkContext.broadcast(block.toArrow())
        search = partial(
            _find_overlaps_in_batches,
            settings,
            broadcast_block,
            to_arrow_schema(schema),
        )
        overlap_dfs.append(checkpointed(texts.mapInArrow(search, schema)))
        broadcast_block.unpersist()
    return reduce(DataFrame.union, overlap_dfs).select("row_key.doc_id", "*")


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = DEFAULT_TILING_SETTINGS,
) -> DataFrame:
    """Return `doc_id, contaminated, n_items` and the best match's `item_id, coverage, n_tiles` for each input row.

    The best match is the item with the highest coverage, with ties broken by smallest id. Clean documents have a
    null `item_id` and zero counts and coverage.
    """
    match = struct(
        -col("coverage"), "item_id", "coverage", size("tiles").alias("n_tiles")
    )
    matches = (
        find_overlaps(docs, benchmark, settings)
        .select("row_key", match.alias("match"))
        .distinct()
    )
    best = checkpointed(
        matches.groupBy("row_key").agg(
            count("*").alias("n_items"), F.min("match").alias("best")
        )
    )
    return (
        docs.select(row_key().alias("row_key"))
        .join(broadcast_if_small(best), "row_key", "left")
        .withColumn("contaminated", isnotnull("best"))
        .select(
            "row_key.doc_id",
            "contaminated",
            "n_items",
            "best.item_id",
            "best.coverage",
            "best.n_tiles",
        )
        .fillna(0, ["n_items", "coverage", "n_tiles"])
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: TilingSettings = DEFAULT_TILING_SETTINGS,
) -> DataFrame:
    """Drop rows that match a benchmark item, keeping all columns. Clean rows are not deduplicated."""
    key_col = unique_column_name(docs, "row_key")
    flagged = find_overlaps(docs, benchmark, settings).select(
        col("row_key").alias(key_col)
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(broadcast_if_small(flagged), key_col, "left_anti")
        .drop(key_col)
    )


class UnmarkedWords:
    """Tracks the word positions in one text that are still available for tiling."""

    def __init__(
        self, words: TokenizedTexts, rolling_hash: RollingHash, places: np.ndarray
    ) -> None:
        self.words = words
        self.running = rolling_hash
        self.places = places

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and hash of every unmarked window of `length` words."""
        last_positions = self.places[length - 1 :]
        first_positions = self.places[: len(last_positions)]
        starts = first_positions[last_positions - first_positions == length - 1]
        return starts, self.running.windows(starts, length)

    def mark(self, start: int, length: int) -> None:
        self.places = self.places[
            (self.places < start) | (self.places >= start + length)
        ]


def greedy_string_tiling(
    doc: UnmarkedWords, item: UnmarkedWords, min_match: int
) -> Iterator[tuple[int, int, int]]:
    """Repeatedly mark and yield the longest match, breaking ties by earliest item position, then document position."""

    def find_first_match(length: int) -> tuple[int, int] | None:
        (doc_starts, doc_hashes), (item_starts, item_hashes) = doc.windows(
            length
        ), item.windows(length)
        is_shared = np.isin(item_hashes, doc_hashes)
        for item_pos, window_hash in zip(
            item_starts[is_shared].tolist(), item_hashes[is_shared]
        ):
            for doc_pos in doc_starts[doc_hashes == window_hash]:
                if doc.words.phrase(doc_pos, doc_pos + length) == item.words.phrase(
                    item_pos, item_pos + length
                ):
                    return int(doc_pos), item_pos
        return None

    length = min(len(doc.places), len(item.places))
    while length >= min_match:
        if starts := find_first_match(length):
            doc.mark(starts[0], length)
            item.mark(starts[1], length)
            yield *starts, length
            continue
        # Any substring of a match also matches, so binary search finds the longest remaining match length.
        length, upper_bound = min_match - 1, length
        while upper_bound - length > 1:
            mid = (length + upper_bound) // 2
            length, upper_bound = (
                (mid, upper_bound) if find_first_match(mid) else (length, mid)
            )


class _SeedIndex:
    """Inverted index from seed hash to word positions for one block of benchmark items."""

    def __init__(self, items: pa.Table, settings: TilingSettings) -> None:
        self.settings = settings
        self.item_ids = items["item_id"].to_pylist()
        self.words = TokenizedTexts.folded(items["text"].combine_chunks())
        self.running, self.lengths = RollingHash(self.words.hashes()), self.words.counts
        positions = self.words.window_starts(settings.min_match)
        seeds = self.running.windows(positions, settings.min_match)
        order = np.argsort(seeds)
        self.places = positions[order]
        self.firsts = find_run_starts(seeds[order])
        self.seeds, self.n_places = pd.Index(seeds[order[self.firsts]]), np.diff(
            self.firsts, append=len(seeds)
        )

    def search(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int | None, float, list[tuple[int, int, int]]]]:
        """Yield the row index, item id, coverage and tiles of each pair that meets the coverage threshold."""
        min_match = self.settings.min_match
        rolling_hash = RollingHash(words.hashes())
        positions = words.window_starts(min_match)
        seeds = self.seeds.get_indexer(rolling_hash.windows(positions, min_match))
        positions = positions[seeds >= 0]
        seeds = seeds[seeds >= 0]
        offsets = np.searchsorted(positions, words.bounds)
        for row in np.flatnonzero(np.diff(offsets)).tolist():
            doc_positions = positions[offsets[row] : offsets[row + 1]]
            doc_seeds = seeds[offsets[row] : offsets[row + 1]]
            for item, item_positions, item_seeds in self._candidates(
                np.unique(doc_seeds)
            ):
                doc_words = UnmarkedWords(
                    words,
                    rolling_hash,
                    self._covered(doc_positions[np.isin(doc_seeds, item_seeds)]),
                )
                item_words = UnmarkedWords(
                    self.words, self.running, self._covered(item_positions)
                )
                tiles = [
                    (
                        doc_pos - words.bounds[row],
                        item_pos - self.words.bounds[item],
                        length,
                    )
                    for doc_pos, item_pos, length in greedy_string_tiling(
                        doc_words, item_words, min_match
                    )
                ]
                coverage = sum(length for *_, length in tiles) / self.lengths[item]
                if coverage >= self.settings.min_coverage:
                    yield row, self.item_ids[item], coverage, sorted(tiles)

    def _candidates(
        self, seeds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each item that the distinct `seeds` cover to `min_coverage`, with its matching positions and seeds."""
        positions = self.places[concat_ranges(self.firsts[seeds], self.n_places[seeds])]
        order = np.argsort(positions)
        positions = positions[order]
        seeds = np.repeat(seeds, self.n_places[seeds])[order]
        items = self.words.text_of(positions)
        starts = find_run_starts(items)
        n_covered = np.minimum(
            np.diff(positions, append=len(self.words)), self.settings.min_match
        )
        is_candidate = (
            np.add.reduceat(n_covered, starts) / self.lengths[items[starts]]
            >= self.settings.min_coverage
        )
        for start, end in zip(
            starts[is_candidate], np.append(starts[1:], len(positions))[is_candidate]
        ):
            yield items[start], positions[start:end], seeds[start:end]

    def _covered(self, seed_positions: np.ndarray) -> np.ndarray:
        """Return the word positions covered by the given seeds. Only these can be part of a tile."""
        return np.unique(seed_positions[:, None] + np.arange(self.settings.min_match))


def _find_overlaps_in_batches(
    settings: TilingSettings,
    block: Broadcast,
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    index = _SeedIndex(block.value, settings)
    records = []
    for chunk in chunk_batches(batches):
        for row, *overlap in index.search(TokenizedTexts.folded(chunk["text"])):
            records.append(
                dict(zip(schema.names, [chunk["row_key"][row].as_py(), *overlap]))
            )
            if len(records) == OVERLAPS_PER_BATCH:
                yield pa.RecordBatch.from_pylist(records, schema)
                records = []
    yield pa.RecordBatch.from_pylist(records, schema)
