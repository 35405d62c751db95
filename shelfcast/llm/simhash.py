"""Near-duplicate detection using SimHash and a range join on segment bit counts.

Each fingerprint is split into segments and mapped to a point whose coordinates are the segments' set-bit
counts. Flipping a bit changes one coordinate by one, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints.

The range join buckets the points into grids of unit cells. With the axes partitioned into groups, two points
within distance d differ in at most d groups, so they share a cell in the grid that omits those groups. One
grid per choice of d groups therefore covers the whole Manhattan ball, using far fewer cells than the ball
contains. Candidate pairs in a cell are filtered by Manhattan distance, then verified by Hamming distance.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.arrays import (
    chunk_batches,
    concat_ranges,
    find_run_starts,
    rebatch_by_key,
)
from shelfcast.llm.components import (
    EDGES_PER_BATCH,
    EDGES_SCHEMA,
    connected_components,
    compute_star_edges,
)
from shelfcast.llm.rows import (
    broadcast_if_small,
    apply_dedup_decisions,
    row_key,
    salted_left_join,
)
from shelfcast.llm.words import SPLIT_ON_WHITESPACE_LOWER, TokenizedTexts
from shelfcast.session import checkpointed

FINGERPRINT_BITS = 64
POINTS_PER_BATCH = 50_000
# Counting, shuffling and sorting a point costs about as much as this many distance comparisons.
COMPARISONS_PER_SHUFFLED_POINT = 1000
# A tile compares either one block with itself, or a lower-numbered block with a higher-numbered one.
ONLY_BLOCK, LOWER_BLOCK, HIGHER_BLOCK = range(3)


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash parameters. The first three determine the result; the others only affect performance.

    Narrower segments preserve more of the fingerprint and so produce sparser cells. A cell with more than
    `block_points` points is split into blocks, and the block pairs are distributed across tasks.
    """

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    segment_bits: int = 2
    block_points: int = 8192

    def __post_init__(self) -> None:
        if (
            self.segment_bits not in (2, 4, 8, 16)
            or not 0 <= self.max_distance < self.n_axes
        ):
            raise ValueError(
                "segments must have 2, 4, 8 or 16 bits, and outnumber the bits that may differ"
            )
        if min(self.shingle_words, self.block_points) < 1:
            raise ValueError("shingles and blocks cannot be empty")

    @property
    def n_axes(self) -> int:
        return FINGERPRINT_BITS // self.segment_bits


DEFAULT_SIMHASH_SETTINGS = SimHashSettings()


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH_SETTINGS
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id, fingerprint, component_id, kept, row_key` for each input row.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the smallest id in the
    connected component. That document is marked `kept`; if several texts share its id, the text hash breaks the tie.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle counts as one shingle;
    a text with no words has fingerprint 0 and is matched like any other. Null ids sort last. Duplicate rows
    get the same decision.
    """
    fingerprints = checkpointed(
        docs.select(row_key().alias("row_key"), "text").mapInArrow(
            partial(_fingerprint_batches, settings),
            "row_key struct<doc_id bigint, text_hash bigint>, node bigint",
        )
    )
    sort_key = struct(isnull("row_key.doc_id").alias("unnamed"), "row_key")
    nodes = checkpointed(
        fingerprints.groupBy("node").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("n_rows")
        )
    )
    roots = connected_components(build_similarity_edges(nodes.select("node"), settings))
    # Most documents have no near-duplicate and are their own canonical row, so exclude them from the aggregation.
    clustered = nodes.join(roots, "node", "left").filter(
        "root IS NOT NULL OR n_rows > 1"
    )
    members = checkpointed(clustered.withColumn("root", coalesce("root", "node")))
    components = members.groupBy("root").agg(
        F.min("first").alias("first"), F.count("*").alias("n_rows")
    )
    canonical_by_node = salted_left_join(
        members.select("node", "root"), components.drop("n_rows"), "root", components
    )
    canonical_key = coalesce("first.row_key", "row_key")
    return salted_left_join(fingerprints, canonical_by_node, "node", members).select(
        "row_key.doc_id",
        col("node").alias("fingerprint"),
        canonical_key.doc_id.alias("component_id"),
        (canonical_key == col("row_key")).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH_SETTINGS
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns."""
    return apply_dedup_decisions(docs, find_near_duplicates(docs, settings))


def build_similarity_edges(
    fingerprints: DataFrame, settings: SimHashSettings = DEFAULT_SIMHASH_SETTINGS
) -> DataFrame:
    """Build edges between distinct fingerprints (`node`) with the same connectivity as all pairs within range.

    Each task reduces its pairs to star graphs, so a dense cluster yields no more edges than points.
    """
    grids = array(
        *[
            lit(mask).cast("bigint")
            for mask in build_grid_masks(fingerprints.count(), settings)
        ]
    )
    cells = (
        fingerprints.select(
            "node", encode_segment_counts("node", settings.segment_bits).alias("point")
        )
        .withColumn("grid", explode(grids))
        .withColumn("cell", xxhash64("grid", col("point").bitwiseAND(col("grid"))))
    )
    n_blocks = ceil(F.count("*") / settings.block_points).alias("n_blocks")
    hot_cells = checkpointed(cells.groupBy("cell").agg(n_blocks).filter("n_blocks > 1"))
    block = pmod(xxhash64("node"), col("n_blocks"))
    other = col("other_block")
    return (
        cells.join(broadcast_if_small(hot_cells), "cell", "left")
        .fillna({"n_blocks": 1})
        .withColumn("other_block", explode(sequence(lit(0), col("n_blocks") - 1)))
        .select(
            xxhash64("cell", least(block, other), greatest(block, other)).alias("tile"),
            when(block == other, ONLY_BLOCK)
            .when(block < other, LOWER_BLOCK)
            .otherwise(HIGHER_BLOCK)
            .alias("side"),
            "point",
            "node",
        )
        .repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(
            partial(_find_edges_in_batches, settings.max_distance), EDGES_SCHEMA
        )
    )


def encode_segment_counts(fingerprint_col: str, segment_bits: int) -> Column:
    """Map a fingerprint column to a point by replacing each segment with its unary-encoded bit count.

    With this encoding, the Manhattan distance between two points equals the number of differing bits.
    """
    counts = {
        shift: f"bit_count(shiftrightunsigned({fingerprint_col}, {shift}) & {2**segment_bits - 1})"
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    }
    return expr(
        " | ".join(
            f"shiftleft(shiftleft(1L, {count}) - 1, {shift})"
            for shift, count in counts.items()
        )
    )


def build_grid_masks(n_points: int, settings: SimHashSettings) -> list[int]:
    """Return each grid's axes as a signed bit mask. Larger inputs justify the shuffle cost of more, finer grids."""
    segment_bits = settings.segment_bits
    max_distance = settings.max_distance
    n_axes = settings.n_axes
    collision_probability = math.comb(2 * segment_bits, segment_bits) / 4**segment_bits

    def estimate_cost(n_groups: int) -> float:
        points_per_cell = n_points * collision_probability ** (
            n_axes * (1 - max_distance / n_groups)
        )
        return math.comb(n_groups, max_distance) * (
            COMPARISONS_PER_SHUFFLED_POINT + points_per_cell / 2
        )

    n_groups = min(range(max_distance + 1, n_axes + 1), key=estimate_cost)
    axis_masks = [
        (2**segment_bits - 1) << shift
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    ]
    group_masks = [sum(axis_masks[group::n_groups]) for group in range(n_groups)]
    grid_masks = [
        sum(subset) for subset in combinations(group_masks, n_groups - max_distance)
    ]
    return np.array(grid_masks, np.uint64).view(np.int64).tolist()


def _fingerprint_batches(
    settings: SimHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = TokenizedTexts.split(chunk["text"], SPLIT_ON_WHITESPACE_LOWER)
        lengths = np.clip(words.counts, 1, settings.shingle_words)
        n_shingles = words.counts - lengths + 1
        starts = concat_ranges(words.bounds[:-1], n_shingles)
        shingles = words.phrases(starts, starts + np.repeat(lengths, n_shingles))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(settings.seed)),
            "<u8",
            len(shingles),
        )
        yield pa.record_batch(
            {"row_key": chunk["row_key"], "node": _majority_bits(hashes, n_shingles)}
        )


def _majority_bits(hashes: np.ndarray, n_hashes: np.ndarray) -> np.ndarray:
    """Return, for each text, the bits set in more than half of its hashes. Votes are counted one byte at a time."""
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    histogram_offsets = np.repeat(256 * np.arange(len(n_hashes)), n_hashes)
    votes = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(n_hashes)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(votes) > n_hashes[:, None], bitorder="little"
    ).view("<i8")


def _find_edges_in_batches(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile", POINTS_PER_BATCH):
        edges, n_pending = [np.empty((2, 0), np.int64)], 0
        for pairs in _find_close_pairs(tiles, max_distance):
            edges.append(pairs)
            n_pending += pairs.shape[1]
            if n_pending > EDGES_PER_BATCH:
                edges = [np.stack(compute_star_edges(*np.hstack(edges)))]
                n_pending = 0
        nodes, parents = compute_star_edges(*np.hstack(edges))
        yield pa.record_batch({"node": nodes, "parent": parents})


def _find_close_pairs(tiles: pa.Table, max_distance: int) -> Iterator[np.ndarray]:
    """Yield verified fingerprint pairs from sorted tiles. Each step compares every row with its next candidate."""
    tile, side, points, nodes = (
        tiles[name].to_numpy() for name in ("tile", "side", "point", "node")
    )
    starts = find_run_starts(tile)
    sizes = np.diff(starts, append=len(tile))
    ends = np.repeat(starts + sizes, sizes)
    n_higher = np.repeat(np.add.reduceat(side == HIGHER_BLOCK, starts), sizes)
    n_candidates = np.select(
        [side == ONLY_BLOCK, side == LOWER_BLOCK],
        [ends - 1 - np.arange(len(tile)), n_higher],
    )
    order = np.argsort(n_candidates, kind="stable")
    n_candidates = n_candidates[order]
    ends = ends[order]
    sorted_points = points[order]

    def is_within_distance(diff_bits: np.ndarray) -> np.ndarray:
        return np.bitwise_count(diff_bits.view(np.uint64)) <= max_distance

    for step in range(1, n_candidates[-1] + 1):
        active = slice(np.searchsorted(n_candidates, step), None)
        candidates = ends[active] - step
        close_idx = np.flatnonzero(
            is_within_distance(sorted_points[active] ^ points[candidates])
        )
        if len(close_idx):
            pairs = np.stack(
                [nodes[order[active][close_idx]], nodes[candidates[close_idx]]]
            )
            yield pairs[:, is_within_distance(pairs[0] ^ pairs[1])]
