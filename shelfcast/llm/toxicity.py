"""Toxicity scoring with FTRL-proximal logistic regression (McMahan et al., 2013).

Features are hashed words, word stems, bigrams and skip-grams. They are binary: each counts once per document.
The hash space is large enough that a long harmless document does not collide with a toxic feature by chance.
Only features with a nonzero weight are stored, and L1 regularization keeps the model sparse.

During training, each feature is scaled by its log-count ratio between toxic and harmless documents (Wang and
Manning, 2012). This lets a rare insult be learned from a few examples and keeps common words from becoming proxies
for it. Document frequencies are computed once over all labelled data, so the scales do not depend on the sharding.

Training uses iterative parameter mixing (McDonald et al., 2010) over shards of bounded size. In each iteration,
all shards train online from the same state, then each feature's state is averaged over the shards that contain it.
Scoring is a single pass with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from shelfcast.llm.arrays import chunk_batches, find_run_starts
from shelfcast.llm.rows import document_id, valid_utf8_text
from shelfcast.llm.words import GOLDEN_RATIO, TokenizedTexts
from shelfcast.session import checkpointed
from shelfcast.sources.files import FileSystemClient

FEATURE_BITS = 48
INTERCEPT_FEATURE = 0
RANGES_PER_SHARD = 8
# `weight` is a feature's log-odds contribution with its scale applied. `squares` is its sum of squared gradients.
STATE_SCHEMA = pa.schema(
    {"feature": pa.int64(), "weight": pa.float64(), "squares": pa.float64()}
)
# Each feature's document frequency per class, and the number of shards that contain it.
COUNTS_SCHEMA = pa.schema(
    {
        "feature": pa.int64(),
        "harmless": pa.int64(),
        "toxic": pa.int32(),
        "shards": pa.int32(),
    }
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Feature extraction settings, hyperparameters and size limits for the classifier.

    Skip-grams skip up to `max_skip` words, and each word gets a prefix stem for each length in `stem_bytes`.
    `alpha` and `beta` control the per-coordinate learning rates. Log-count ratios are smoothed with a pseudo-count
    of `prior_documents` documents that follow the overall class distribution.

    Training uses at most `max_labels` labelled documents, sampled by a hash of their ID, and keeps at most
    `max_weights` weights. A feature is selected if it occurs in at least `min_documents` of these documents and is
    associated with the toxic class. Each shard trains for `epochs` epochs before each averaging step.
    """

    max_skip: int = 2
    stem_bytes: Sequence[int] = (4, 6, 8)
    prior_documents: float = 30.0
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.0
    epochs: int = 3
    averagings: int = 2
    min_documents: int = 2
    max_labels: int = 50_000
    max_weights: int = 200_000
    shard_bytes: int = 8 * 2**20
    seed: int = 42

    def __post_init__(self) -> None:
        if not all(1 <= length <= 8 for length in self.stem_bytes):
            raise ValueError("a stem has from one to eight bytes")
        if min(self.prior_documents, self.alpha, self.beta) <= 0:
            raise ValueError("`prior_documents`, `alpha` and `beta` must be above 0")


DEFAULT_TOXICITY_SETTINGS = ToxicitySettings()


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model: hashed features, their weights and the training settings."""

    features: np.ndarray
    weights: np.ndarray
    settings: ToxicitySettings

    def score(self, spark: SparkSession) -> Column:
        """Return the probability that `text` is toxic. A text with no words is scored by the intercept alone."""
        model_bc = spark.sparkContext.broadcast((pd.Index(self.features), self.weights))
        settings = self.settings

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            chunks = chunk_batches([pa.record_batch({"text": texts})])
            margins = [
                _compute_margins(
                    TokenizedTexts.folded(chunk["text"]), *model_bc.value, settings
                )
                for chunk in chunks
            ]
            return pa.array(_sigmoid(np.concatenate([[], *margins])))

        return toxicity(valid_utf8_text())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        arrays = {"features": self.features.tolist(), "weights": self.weights.tolist()}
        FileSystemClient(spark).write_json(
            path, {**arrays, "settings": asdict(self.settings)}
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved = FileSystemClient(spark).read_json(path)
        settings = ToxicitySettings(**saved["settings"])
        return cls(
            np.array(saved["features"], np.int64),
            np.array(saved["weights"], float),
            settings,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = DEFAULT_TOXICITY_SETTINGS,
) -> ToxicityModel:
    """Train a model on the documents that have a `toxic` value of 0 or 1 in `labels`.

    Labels with a null ID or value are ignored, and conflicting labels resolve to toxic. Rows are deduplicated
    before training. With no labelled documents, the model has no weights and scores every text 0.5.
    """
    sampled_labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id", lit(settings.seed)), "doc_id")
        .limit(settings.max_labels)
    )
    labelled_docs = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("text", valid_utf8_text())
    )
    row_hash = xxhash64("doc_id", "text")
    doc_sizes = labelled_docs.select(
        row_hash, octet_length("text").alias("n_bytes")
    ).distinct()
    n_shards = (
        doc_sizes.agg(F.sum("n_bytes")).first()[0] or 0
    ) // settings.shard_bytes + 1
    # Use one partition per shard so that a single shuffle serves all passes.
    shards = checkpointed(
        labelled_docs.repartitionById(
            n_shards, pmod(row_hash, lit(n_shards)).cast("int")
        )
    )
    sc = docs.sparkSession.sparkContext
    features_bc = sc.broadcast(
        _select_toxic_features(_count_features(shards, n_shards, settings), settings)
    )
    # Sum as decimals so the result does not depend on row order.
    mean_exprs = [
        F.sum(col(name).cast("decimal(18,9)")).cast("double").alias(name)
        for name in ("weight", "squares")
    ]
    state = STATE_SCHEMA.empty_table()
    for iteration in range(settings.averagings):
        state_bc = sc.broadcast(state)
        state = (
            shards.mapInArrow(
                partial(_train_shard, settings, iteration, features_bc, state_bc),
                from_arrow_schema(STATE_SCHEMA),
            )
            .groupBy("feature")
            .agg(*mean_exprs)
            .where("weight != 0")
            .orderBy(
                col("feature") != INTERCEPT_FEATURE, F.abs("weight").desc(), "feature"
            )
            .limit(settings.max_weights)
            .toArrow()
        )
        state_bc.unpersist()
    features_bc.unpersist()
    return ToxicityModel(
        state["feature"].to_numpy(), state["weight"].to_numpy(), settings
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id` and a `score` in [0, 1] for every input row, including duplicates and rows without an ID."""
    return docs.select(document_id(), model.score(docs.sparkSession).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Score each row independently and keep those below the threshold. A model with no weights keeps all rows."""
    return (
        docs.where(model.score(docs.sparkSession) < threshold)
        if len(model.weights)
        else docs
    )


def _compute_learning_rates(
    grad_norms: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Compute per-coordinate learning rates, which decay with the norm of each coordinate's past gradients."""
    return 1 / ((settings.beta + grad_norms) / settings.alpha + settings.l2)


def _compute_weights(
    grad_sums: np.ndarray,
    grad_norms: np.ndarray,
    l1: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Compute FTRL weights by soft-thresholding the adjusted gradient sums at the L1 penalty."""
    return (np.clip(grad_sums, -l1, l1) - grad_sums) * _compute_learning_rates(
        grad_norms, settings
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _hash_ngrams(
    tokens: TokenizedTexts, settings: ToxicitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (text indices, hashed features) for the intercept, words, stems and word pairs at each distance."""

    def truncate_hashes(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - FEATURE_BITS)).view(np.int64)

    text_ids = np.arange(len(tokens.counts))
    hashes = tokens.hashes()
    word_text_ids = np.repeat(text_ids, tokens.counts)
    yield text_ids, np.full(len(text_ids), INTERCEPT_FEATURE)
    yield word_text_ids, truncate_hashes(hashes)
    for length in settings.stem_bytes:
        # Skip shorter words, whose stem is the word itself.
        long_word_indices = np.flatnonzero(np.diff(tokens.starts) > length)
        yield word_text_ids[long_word_indices], truncate_hashes(
            tokens.prefix_hashes(length)[long_word_indices]
        )
    for distance in range(1, settings.max_skip + 2):
        in_same_text = word_text_ids[:-distance] == word_text_ids[distance:]
        pair_hashes = (
            hashes[:-distance] * pow(GOLDEN_RATIO, distance, 2**64) + hashes[distance:]
        )
        yield word_text_ids[distance:][in_same_text], truncate_hashes(
            pair_hashes[in_same_text]
        )


def _deduplicate_features(
    ngrams: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs as two arrays, sorted by text."""
    packed = np.sort(
        np.concatenate(
            [text_ids << FEATURE_BITS | features for text_ids, features in ngrams]
        )
    )
    packed = packed[find_run_starts(packed)]
    return packed >> FEATURE_BITS, packed & (2**FEATURE_BITS - 1)


def _compute_margins(
    tokens: TokenizedTexts,
    vocab: pd.Index,
    weights: np.ndarray,
    settings: ToxicitySettings,
) -> np.ndarray:
    matches = []
    for text_ids, features in _hash_ngrams(tokens, settings):
        vocab_indices = vocab.get_indexer(features)
        hits = np.flatnonzero(vocab_indices >= 0)
        matches.append((text_ids[hits], vocab_indices[hits]))
    text_ids, vocab_indices = _deduplicate_features(matches)
    return np.bincount(text_ids, weights[vocab_indices], len(tokens.counts))


def _iter_shard_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a shard's deduplicated rows in chunks, in a deterministic order."""
    if shard_batches := list(batches):
        rows = (
            pa.Table.from_batches(shard_batches)
            .group_by(["doc_id", "text", "toxic"], use_threads=False)
            .aggregate([])
        )
        yield from chunk_batches(
            rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]).to_batches()
        )


def _extract_text_features(
    chunk: pa.RecordBatch, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    return _deduplicate_features(
        list(_hash_ngrams(TokenizedTexts.folded(chunk["text"]), settings))
    )


def _count_features(
    shards: DataFrame, n_shards: int, settings: ToxicitySettings
) -> pa.Table:
    """Return a `COUNTS_SCHEMA` table of the features that occur in at least `min_documents` documents.

    Features that never occur in a toxic document are aggregated under a null feature.
    """

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        tables = [
            pq.ParquetFile(pa.BufferReader(blob.as_buffer())).read(use_threads=False)
            for blob in partial_counts["counts"]
        ]
        features, harmless, toxic = (
            column.to_numpy() for column in pa.concat_tables(tables).columns
        )
        order = np.argsort(features, kind="stable")
        starts = find_run_starts(features[order])
        harmless, toxic = (
            np.add.reduceat(counts[order], starts) for counts in (harmless, toxic)
        )
        is_frequent = harmless + toxic >= settings.min_documents
        totals = pa.table(
            [
                features[order[starts]],
                harmless,
                toxic,
                np.diff(starts, append=len(order)),
            ],
            COUNTS_SCHEMA,
        )
        is_candidate = (is_frequent & (toxic > 0)) | (
            totals["feature"].to_numpy() == INTERCEPT_FEATURE
        )
        harmless_only = pa.table(
            [[None], [harmless[is_frequent & ~is_candidate].sum()], [0], [0]],
            COUNTS_SCHEMA,
        )
        return pa.concat_tables([totals.filter(is_candidate), harmless_only])

    count_shard = partial(_count_shard_features, settings, n_shards * RANGES_PER_SHARD)
    partial_counts = shards.mapInArrow(count_shard, "range bigint, counts binary")
    return (
        partial_counts.groupBy("range")
        .applyInArrow(merge_counts, from_arrow_schema(COUNTS_SCHEMA))
        .toArrow()
    )


def _count_shard_features(
    settings: ToxicitySettings, n_ranges: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's feature counts by hash range.

    Features far outnumber words, so the counts are sorted and delta-encoded to reduce shuffle size.
    """
    chunk_keys = []
    for chunk in _iter_shard_chunks(batches):
        text_ids, features = _extract_text_features(chunk, settings)
        chunk_keys.append(
            np.sort(
                features << 1 | chunk["toxic"].to_numpy(zero_copy_only=False)[text_ids]
            )
        )
    bounds = [
        2 * (range_id * 2**FEATURE_BITS // n_ranges) for range_id in range(n_ranges + 1)
    ]
    for range_id, range_bounds in enumerate(pairwise(bounds)):
        range_keys = [
            keys[slice(*np.searchsorted(keys, range_bounds))] for keys in chunk_keys
        ]
        if any(map(len, range_keys)):
            packed = np.sort(np.concatenate(range_keys))
            starts = find_run_starts(packed >> 1)
            toxic = np.add.reduceat(packed & 1, starts)
            counts = [
                packed[starts] >> 1,
                np.diff(starts, append=len(packed)) - toxic,
                toxic,
            ]
            yield pa.record_batch(
                {
                    "range": [range_id],
                    "counts": [
                        _delta_encode(pa.table(counts, COUNTS_SCHEMA.names[:3]))
                    ],
                }
            )


def _delta_encode(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        table,
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding="DELTA_BINARY_PACKED",
    )
    return sink.getvalue().to_pybytes()


def _select_toxic_features(
    counts: pa.Table, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select the intercept and the features associated with the toxic class.

    Returns the sorted features, their scales (smoothed log-count ratios) and their shard counts.
    """
    features = counts["feature"].fill_null(-1).to_numpy()
    doc_freqs = [counts[name].to_numpy() for name in ("harmless", "toxic")]
    totals = [class_freqs.sum() + 1 for class_freqs in doc_freqs]
    harmless, toxic = (
        n * (sum(totals) / total) + settings.prior_documents
        for n, total in zip(doc_freqs, totals)
    )
    scales = np.where(features == INTERCEPT_FEATURE, 1, np.log(toxic / harmless))
    selected = np.flatnonzero(scales > 0)
    selected = selected[np.argsort(features[selected])]
    return features[selected], scales[selected], counts["shards"].to_numpy()[selected]


def _encode_shard(
    batches: Iterator[pa.RecordBatch], vocab: np.ndarray, settings: ToxicitySettings
) -> tuple[np.ndarray, list[np.ndarray], list[bool]]:
    """Encode a shard as sparse training examples.

    Returns the indices of the shard's features in the sorted `vocab`, each document's shard-local feature
    indices, and the labels.
    """
    examples, labels, in_shard = [], [], np.zeros(len(vocab), bool)
    for chunk in _iter_shard_chunks(batches):
        text_ids, features = _extract_text_features(chunk, settings)
        vocab_indices = np.searchsorted(vocab, features, "right").astype(np.int32) - 1
        in_vocab = vocab[vocab_indices] == features
        in_shard[vocab_indices[in_vocab]] = True
        examples += np.split(
            vocab_indices[in_vocab], find_run_starts(text_ids[in_vocab])[1:]
        )
        labels += chunk["toxic"].to_pylist()
    local_indices = np.cumsum(in_shard, dtype=np.int32) - 1
    return (
        np.flatnonzero(in_shard),
        [local_indices[vocab_indices] for vocab_indices in examples],
        labels,
    )


def _train_shard(
    settings: ToxicitySettings,
    turn: int,
    leaning: Broadcast,
    shared: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run FTRL on one shard and yield its contribution to the averaged state.

    `turn` is the iteration number, `leaning` holds the output of `_select_toxic_features`, and `shared` holds the
    previous state. Each feature's state is divided by its shard count, so summing over shards gives the mean.
    """
    vocab_indices, examples, labels = _encode_shard(batches, leaning.value[0], settings)
    features, scales, n_shards = (values[vocab_indices] for values in leaning.value)
    penalties = np.where(features == INTERCEPT_FEATURE, 0, settings.l1)
    prev_features, prev_weights, prev_sq_sums = (
        column.to_numpy() for column in shared.value.columns
    )
    _, restored, prev_indices = np.intersect1d(
        features, prev_features, assume_unique=True, return_indices=True
    )
    grad_sums, grad_sq_sums = np.zeros((2, len(features)))
    grad_sq_sums[restored] = prev_sq_sums[prev_indices]
    excess = (
        -prev_weights[prev_indices]
        / scales[restored]
        / _compute_learning_rates(np.sqrt(grad_sq_sums[restored]), settings)
    )
    grad_sums[restored] = excess + np.sign(excess) * penalties[restored]
    rng = np.random.default_rng([settings.seed, turn])
    for _ in range(settings.epochs):
        for row in rng.permutation(len(examples)):
            indices = examples[row]
            active_sums, active_sq_sums, values = (
                grad_sums[indices],
                grad_sq_sums[indices],
                scales[indices],
            )
            grad_norms = np.sqrt(active_sq_sums)
            weights = _compute_weights(
                active_sums, grad_norms, penalties[indices], settings
            )
            gradients = (_sigmoid((weights * values).sum()) - labels[row]) * values
            grad_sq_sums[indices] = active_sq_sums = active_sq_sums + gradients**2
            grad_sums[indices] = (
                active_sums
                + gradients
                - (np.sqrt(active_sq_sums) - grad_norms) / settings.alpha * weights
            )
    weights = scales * _compute_weights(
        grad_sums, np.sqrt(grad_sq_sums), penalties, settings
    )
    output_indices = np.union1d(np.flatnonzero(weights), restored)
    yield from pa.table(
        [features, weights / n_shards, grad_sq_sums / n_shards], STATE_SCHEMA
    ).take(output_indices).to_batches()
