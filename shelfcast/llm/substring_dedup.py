"""Substring deduplication using seed-and-extend matching.

Winnowing (Schleimer et al., 2003) assigns every window of `min_words` words an anchor: its n-gram of
`anchor_words` words with the lowest hash. Identical windows have identical anchors, so joining documents on
their anchors finds every duplicate, even though only about one word in seven starts an anchor.

1. Shuffle the anchor hashes to find those that occur more than once.
2. Turn those anchors into seeds: an anchor plus the words of the windows that selected it.
3. Extend all seeds of an anchor together, one word at a time to the left and right, splitting them into
   equivalence classes as they diverge. A seed that matches an earlier one across `min_words` words is a
   duplicate. This compares words rather than hashes and never enumerates pairs.
4. Merge each document's matches into maximal spans and remove them.

To avoid skew, a hot (`crowded`) anchor, such as one in a common footer, is not sent to a single task. Its seeds
are first extended locally. Those that still contain a window's first occurrence are shuffled by the hash of
their full context, and the remaining first-occurrence windows are then shuffled again by their own hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    expr,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import chunk_batches, find_run_starts
from shelfcast.llm.rows import document_id, row_key, text_bytes
from shelfcast.llm.words import (
    SPLIT_ON_WHITESPACE,
    WHITE_SPACE,
    RollingHash,
    TokenizedTexts,
)

SEEDS_PER_BATCH = 20_000
WORDS_PER_KEY = 1024
# `context` starts at word `start` of its document and has `lead` words before the anchor. A row with a null
# context is a resolved match that ends before word `end`. `owner` is a hash of the document's id and text.
SEEDS_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "doc_id": pa.int64(),
        "owner": pa.int64(),
        "start": pa.int64(),
        "end": pa.int64(),
        "lead": pa.int64(),
        "crowded": pa.bool_(),
        "context": pa.binary(),
    }
)
POSITION_COLUMNS = ["doc_id", "owner", "start"]
SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
CLEANED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.binary(),
        "n_words": pa.int64(),
        "spans": pa.list_(SPAN_TYPE),
    }
)


@dataclass(frozen=True)
class SubstringDedupSettings:
    """Substring dedup parameters. `min_words` is the minimum duplicate length; the others only affect performance.

    A smaller `anchor_words` yields fewer anchors but more coincidental matches. An anchor with more than `crowd`
    occurrences is treated as hot.
    """

    min_words: int = 20
    anchor_words: int = 8
    crowd: int = 200

    def __post_init__(self) -> None:
        if not 1 <= self.anchor_words <= self.min_words or self.crowd < 1:
            raise ValueError(
                "anchors must have from one to `min_words` words, and `crowd` must be at least 1"
            )

    @property
    def slack(self) -> int:
        """The number of words in a window outside its anchor."""
        return self.min_words - self.anchor_words


DEFAULT_SUBSTRING_DEDUP_SETTINGS = SubstringDedupSettings()


def remove_duplicate_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = DEFAULT_SUBSTRING_DEDUP_SETTINGS
) -> DataFrame:
    """Remove every word window that also occurs in a document with a smaller `doc_id` or earlier in the same text.

    Returns `doc_id, text, n_words, spans, n_removed` for every input row. Words are split on ASCII whitespace and
    indexed from 0; `spans` holds the `start` and exclusive `end` of each maximal duplicate span. Those words and
    their trailing whitespace are removed. Windows are matched against the input text, not the cleaned text.

    A text shorter than a window is unchanged. Null ids sort last, and different texts with the same id are
    ordered by hash. Duplicate rows count as one document: each gets the result it would get on its own.
    """
    texts = docs.select(document_id(), xxhash64(row_key()).alias("owner"), text_bytes())
    # Anchors that are hot within a batch are salted, except for one row that carries their count.
    n_occurrences = expr("sum(weight) OVER (PARTITION BY anchor, salt)")
    shared_anchors = (
        texts.drop("doc_id")
        .mapInArrow(
            partial(_find_anchors_in_batches, settings),
            "anchor bigint, salt bigint, owner bigint, weight bigint",
        )
        .select("owner", "anchor", n_occurrences.alias("n_places"))
        .where("n_places > 1")
        .groupBy("owner")
        .agg(
            collect_set(when(col("n_places") <= settings.crowd, col("anchor"))).alias(
                "shared"
            ),
            collect_set(when(col("n_places") > settings.crowd, col("anchor"))).alias(
                "crowded"
            ),
        )
    )
    # Both joins with `texts` reuse the same shuffle.
    texts_with_anchors = texts.hint("merge").join(shared_anchors, "owner")
    seeds = texts_with_anchors.mapInArrow(
        partial(_extract_seeds_in_batches, settings), from_arrow_schema(SEEDS_SCHEMA)
    )
    resolved = _extend_seeds(_extend_seeds(seeds, settings), settings)
    matches = resolved.groupBy("owner").agg(
        collect_set(struct("start", "end", "doc_id")).alias("matches")
    )
    doc_matches = sort_array(
        F.filter("matches", lambda match: match.doc_id.eqNullSafe(col("doc_id")))
    )
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return (
        texts.hint("merge")
        .join(matches, "owner", "left")
        .select(
            "doc_id",
            "text",
            doc_matches.start.alias("starts"),
            doc_matches.end.alias("ends"),
        )
        .mapInArrow(_remove_spans_in_batches, from_arrow_schema(CLEANED_SCHEMA))
        .withColumns({"text": col("text").cast("string"), "n_removed": n_removed})
    )


def winnow(
    words: TokenizedTexts, settings: SubstringDedupSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's hash and word position, and the start and end of the windows that selected it."""
    window_starts = words.window_starts(settings.min_words)
    positions = np.arange(max(len(words) - settings.anchor_words + 1, 0))
    hashes = (
        RollingHash(words.hashes())
        .windows(positions, settings.anchor_words)
        .view(np.int64)
    )
    # Compute the leftmost minimum over `width` hashes from the minima of two overlapping narrower ranges.
    min_hashes, width = hashes, 1
    while width <= settings.slack:
        step = min(width, settings.slack + 1 - width)
        positions = np.where(
            min_hashes[step:] < min_hashes[:-step], positions[step:], positions[:-step]
        )
        min_hashes = np.minimum(min_hashes[step:], min_hashes[:-step])
        width = width + step
    selected = positions[window_starts]
    run_starts = find_run_starts(selected)
    anchors = selected[run_starts]
    starts = window_starts[run_starts]
    return (
        hashes[anchors],
        anchors,
        starts,
        starts + np.diff(run_starts, append=len(selected)) - 1 + settings.min_words,
    )


def _find_anchors_in_batches(
    settings: SubstringDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_anchors = []
        for chunk in chunk_batches([batch]):
            words = TokenizedTexts.split(chunk["text"], SPLIT_ON_WHITESPACE)
            hashes, anchors, _, _ = winnow(words, settings)
            chunk_anchors.append(
                (hashes, chunk["owner"].to_numpy()[words.text_of(anchors)])
            )
        hashes, owners = map(np.concatenate, zip(*chunk_anchors))
        _, first_idx, inverse, counts = np.unique(
            hashes, return_index=True, return_inverse=True, return_counts=True
        )
        is_hot = counts[inverse] > settings.crowd
        salts = np.where(is_hot, owners + np.arange(len(owners)), 0)
        salts[first_idx] = 0
        weights = np.where(is_hot, counts[inverse], 1)
        yield pa.record_batch(
            {"anchor": hashes, "salt": salts, "owner": owners, "weight": weights}
        )


def _extract_seeds_in_batches(
    settings: SubstringDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    hot_batches: list[pa.RecordBatch] = []
    for chunk in chunk_batches(batches):
        for seeds in _extract_seeds(chunk, settings):
            if not seeds["crowded"].true_count:
                yield seeds
                continue
            hot_batches.append(seeds)
            if sum(map(len, hot_batches)) >= SEEDS_PER_BATCH:
                yield from _prune_hot_seeds(hot_batches, settings)
                hot_batches = []
    if hot_batches:
        yield from _prune_hot_seeds(hot_batches, settings)


def _extract_seeds(
    chunk: pa.RecordBatch, settings: SubstringDedupSettings
) -> Iterator[pa.RecordBatch]:
    words = TokenizedTexts.split(chunk["text"], SPLIT_ON_WHITESPACE)
    hashes, anchors, starts, ends = winnow(words, settings)
    for anchor_col in ("shared", "crowded"):
        seed_idx = np.flatnonzero(pc.is_in(hashes, chunk[anchor_col].flatten()))
        for batch_start in range(0, len(seed_idx), SEEDS_PER_BATCH):
            batch_idx = seed_idx[batch_start : batch_start + SEEDS_PER_BATCH]
            rows = words.text_of(anchors[batch_idx])
            yield _build_seed_batch(
                chunk.select(["doc_id", "owner"]).take(rows),
                key=hashes[batch_idx],
                start=starts[batch_idx] - words.bounds[rows],
                lead=anchors[batch_idx] - starts[batch_idx],
                crowded=np.full(len(batch_idx), anchor_col == "crowded"),
                context=words.phrases(starts[batch_idx], ends[batch_idx]),
            )


def _build_seed_batch(doc_keys: pa.RecordBatch, **columns: object) -> pa.RecordBatch:
    """Build a `SEEDS_SCHEMA` batch for the documents in `doc_keys`, filling unspecified columns with nulls."""
    arrays = {"doc_id": doc_keys["doc_id"], "owner": doc_keys["owner"], **columns}
    return pa.record_batch(
        [
            arrays.get(field.name, pa.nulls(len(doc_keys), field.type))
            for field in SEEDS_SCHEMA
        ],
        SEEDS_SCHEMA,
    )


class _SeedExtension:
    """The result of sorting seeds by position and extending each against all earlier seeds.

    Window `w` of a seed starts `w` words into its context. `repeated[seed, w]` is true if the window matches an
    earlier one, and `original[seed, w]` is true if it is the first occurrence.
    """

    def __init__(
        self, batches: list[pa.RecordBatch], settings: SubstringDedupSettings
    ) -> None:
        self.settings = settings
        self.seeds = pa.concat_batches(batches).sort_by(
            [(name, "ascending") for name in POSITION_COLUMNS]
        )
        self.words = TokenizedTexts.split(self.seeds["context"], SPLIT_ON_WHITESPACE)
        self.starts, leads, owners = (
            self.seeds[name].to_numpy() for name in ("start", "lead", "owner")
        )
        codes = self.words.codes()
        anchors = self.words.bounds[:-1] + leads
        n_seeds = len(leads)
        n_windows = self.words.counts - settings.min_words + 1

        def refine_classes(classes: np.ndarray, offset: int) -> np.ndarray:
            """Split equivalence classes by the word at `offset`. Classes that overrun a seed's context are unused."""
            return pd.factorize(
                classes * len(codes) + codes.take(anchors + offset, mode="clip")
            )[0]

        anchor_classes = np.zeros(n_seeds, np.int64)
        for offset in range(settings.anchor_words):
            anchor_classes = refine_classes(anchor_classes, offset)
        left_classes = [anchor_classes]
        right_classes = [anchor_classes]
        for extent in range(settings.slack):
            left_classes.append(refine_classes(left_classes[-1], -1 - extent))
            right_classes.append(
                refine_classes(right_classes[-1], settings.anchor_words + extent)
            )
        self.repeated, self.original = np.zeros((2, n_seeds, settings.slack + 1), bool)
        for extent, (left, right) in enumerate(
            zip(left_classes, reversed(right_classes))
        ):
            rows = np.flatnonzero((extent <= leads) & (leads - extent < n_windows))
            _, first_idx, inverse = np.unique(
                left[rows] * n_seeds + right[rows],
                return_index=True,
                return_inverse=True,
            )
            earliest = first_idx[inverse]
            windows = leads[rows] - extent
            positions = np.stack([owners[rows], self.starts[rows] + windows])
            self.repeated[rows, windows] = (positions != positions[:, earliest]).any(
                axis=0
            )
            self.original[rows[first_idx], windows[first_idx]] = True

    def matches(self) -> pa.RecordBatch:
        """Return one resolved match per run of duplicate windows in a document. Nearby runs share a shuffle key."""
        rows, windows = np.nonzero(self.repeated)
        starts = self.starts[rows] + windows
        owners = self.seeds["owner"].to_numpy()[rows]
        run_starts = find_run_starts(owners, starts - np.arange(len(starts)))
        ends = (
            starts[run_starts]
            + np.diff(run_starts, append=len(starts))
            - 1
            + self.settings.min_words
        )
        doc_keys = self.seeds.select(["doc_id", "owner"]).take(rows[run_starts])
        return _build_seed_batch(
            doc_keys,
            key=(owners + starts // WORDS_PER_KEY)[run_starts],
            start=starts[run_starts],
            end=ends,
        )

    def original_seeds(self) -> pa.RecordBatch:
        """Return the seeds that contain a window's first occurrence, keyed by the hash of their full context."""
        keys = (
            RollingHash(self.words.hashes())
            .windows(self.words.bounds[:-1], self.words.counts)
            .view(np.int64)
        )
        return self.seeds.set_column(0, "key", pa.array(keys)).filter(
            self.original.any(axis=1)
        )

    def crowded_windows(self) -> Iterator[pa.RecordBatch]:
        """Yield a new seed for each first-occurrence window of a hot seed, keyed by the window's hash."""
        length = self.settings.min_words
        rolling_hash = RollingHash(self.words.hashes())
        hot_windows = np.argwhere(
            self.original
            & self.seeds["crowded"].to_numpy(zero_copy_only=False)[:, None]
        )
        for batch_start in range(0, len(hot_windows), SEEDS_PER_BATCH):
            rows, windows = hot_windows[batch_start : batch_start + SEEDS_PER_BATCH].T
            positions = self.words.bounds[rows] + windows
            yield _build_seed_batch(
                self.seeds.select(["doc_id", "owner"]).take(rows),
                key=rolling_hash.windows(positions, length).view(np.int64),
                start=self.starts[rows] + windows,
                lead=np.zeros_like(rows),
                crowded=np.zeros(len(rows), bool),
                context=self.words.phrases(positions, positions + length),
            )


def _prune_hot_seeds(
    hot_batches: list[pa.RecordBatch], settings: SubstringDedupSettings
) -> Iterator[pa.RecordBatch]:
    extension = _SeedExtension(hot_batches, settings)
    yield extension.matches()
    yield extension.original_seeds()


def _extend_seeds(seeds: DataFrame, settings: SubstringDedupSettings) -> DataFrame:
    """Repartition seeds by key and extend them, returning resolved matches and the unresolved windows of hot seeds."""
    partitioned = seeds.repartition("key").sortWithinPartitions(
        "key", *POSITION_COLUMNS
    )
    return partitioned.mapInArrow(
        partial(_extend_seeds_in_batches, settings), seeds.schema
    )


def _extend_seeds_in_batches(
    settings: SubstringDedupSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Extend seeds sorted by key and position. If a key spans batches, only seeds with a first occurrence carry over."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["context"].is_null())
        seeds = batch.filter(batch["context"].is_valid())
        if len(seeds):
            extension = _SeedExtension([*carryover, seeds], settings)
            yield extension.matches()
            yield from extension.crowded_windows()
            is_last_key = extension.seeds["key"].to_numpy() == seeds["key"][-1].as_py()
            carryover = [
                extension.seeds.filter(is_last_key & extension.original.any(axis=1))
            ]


def _remove_spans_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words, texts = (
            TokenizedTexts.split(chunk["text"], SPLIT_ON_WHITESPACE),
            chunk["text"].to_pylist(),
        )
        matches = zip(chunk["starts"].to_pylist(), chunk["ends"].to_pylist())
        all_spans = [_merge_spans(starts or [], ends or []) for starts, ends in matches]
        cleaned = [
            _remove_spans(spans, text, words, row)
            for row, (spans, text) in enumerate(zip(all_spans, texts))
        ]
        yield pa.record_batch(
            [chunk["doc_id"], cleaned, words.counts, all_spans], CLEANED_SCHEMA
        )


def _merge_spans(starts: list[int], ends: list[int]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    spans: list[tuple[int, int]] = []
    for start, end in zip(starts, ends):
        if spans and start <= spans[-1][1]:
            spans[-1] = spans[-1][0], max(spans[-1][1], end)
        else:
            spans.append((start, end))
    return spans


def _remove_spans(
    spans: list[tuple[int, int]], text: bytes, words: TokenizedTexts, row: int
) -> bytes:
    offset = words.bounds[row]
    bounds = [
        0,
        *(
            pos
            for start, end in spans
            for pos in words.byte_range(row, offset + start, offset + end)
        ),
        None,
    ]
    head, *rest = (text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))
    return b"".join([head, *(part.lstrip(WHITE_SPACE) for part in rest)])
