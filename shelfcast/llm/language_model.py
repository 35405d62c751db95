"""Document scoring by masked pseudo-log-likelihood (Salazar et al., 2020).

A context-window network is trained to predict each word of the corpus from its left and right context. A document's
score is the sum of its words' conditional log-probabilities. Junk, lists and garbled text get low per-word scores.

Word counts are computed over the whole corpus, and the network is trained for one epoch. Documents are
hash-partitioned into shards of bounded size. In each training round (`wave`), shards train in parallel from the same
weights, and Spark then averages the results. Each round has twice as many shards as the previous one: early rounds
converge quickly, later rounds average out the noise, and the number of rounds is logarithmic in the corpus size.

The word count table stays distributed, and only its head (the most frequent words) is broadcast. For any other word
the network predicts the tail leaf, and a join with the table supplies the word's probability within that leaf.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    exp,
    floor,
    inline,
    least,
    length,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from shelfcast.llm.arrays import lengths_to_offsets, chunk_batches, find_run_starts
from shelfcast.llm.rows import document_id, row_key, text_bytes
from shelfcast.llm.window_network import (
    UNKNOWN_WORD_ID,
    NetworkShape,
    WindowNetwork,
    assign_leaves,
    initialize_weights,
)
from shelfcast.llm.words import SPLIT_ON_WHITESPACE, TokenizedTexts
from shelfcast.session import checkpointed
from shelfcast.sources.sinks import staged

WORDS_PER_COUNT_BATCH = 2_000_000
WEIGHTS_PER_ROW = 512
SCORES_SCHEMA = "doc_id bigint, n_words bigint, log_likelihood double, others array<struct<word: bigint, times: bigint>>"


@dataclass(frozen=True)
class LanguageModelSettings:
    """Vocabulary and training settings.

    Words that occur at least `min_count` times are modelled by their own count. The rest share the unknown-word
    probability.

    The `vocabulary_size` most frequent words are broadcast, and the others are looked up with a join. This does not
    affect scores as long as `shape.ranked_words` fits in the broadcast vocabulary; ranked words that do not fit move
    to the tail leaf and keep their own counts.
    """

    shape: NetworkShape = NetworkShape()
    vocabulary_size: int = 2**18
    min_count: int = 2
    shard_words: int = 400_000
    batch_words: int = 4096
    learning_rate: float = 0.2
    seed: int = 42


DEFAULT_LANGUAGE_MODEL_SETTINGS = LanguageModelSettings()


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language model.

    Word ID `i + 1` has the hash `vocabulary[i]`. `log_shares` holds each ID's log-probability within its leaf.
    `tail` holds the `word` hash and the tail-leaf `log_share` of all remaining known words, or None if there are none.
    """

    settings: LanguageModelSettings
    vocabulary: pd.Index
    leaves: np.ndarray
    log_shares: np.ndarray
    weights: np.ndarray
    tail: DataFrame | None


@dataclass(frozen=True)
class _CorpusStats:
    """Total and unknown word counts of a corpus, and its numbers of distinct known and unknown words."""

    words: int
    unknown_words: int
    known_kinds: int
    unknown_kinds: int


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = DEFAULT_LANGUAGE_MODEL_SETTINGS
) -> LanguageModel:
    """Build the vocabulary and train the model. Words are split on ASCII whitespace and keep case and punctuation.

    Duplicate rows all contribute to the word counts but are deduplicated for training. A corpus without words
    produces a model with an empty vocabulary.
    """
    sc = docs.sparkSession.sparkContext
    texts = docs.select(
        xxhash64(row_key(), lit(settings.seed)).alias("draw"), text_bytes()
    )
    word_counts, head, stats = _count_words(texts.select("text"), settings)
    vocabulary = pd.Index(head["word"].to_numpy())
    head_counts = head["n"].to_numpy()
    ranked_counts, unranked_counts = np.split(
        head_counts, [settings.shape.ranked_words]
    )
    tail_mass = int(stats.words - ranked_counts.sum()) + 1
    counts = np.append(tail_mass, ranked_counts)
    leaves, log_shares = assign_leaves(counts, settings.shape)
    log_shares[UNKNOWN_WORD_ID] += np.log(
        (stats.unknown_words + 1) / tail_mass
    ) - np.log1p(stats.unknown_kinds)

    n_shards = int(counts.sum()) // settings.shard_words + 1
    n_rounds = (n_shards + 1).bit_length() - 1
    shard = pmod("draw", lit(n_shards))
    encode_words = partial(
        _encode_batches, sc.broadcast(vocabulary[: len(ranked_counts)])
    )
    encoded = staged(
        texts.mapInArrow(encode_words, "draw bigint, words binary").withColumns(
            {"shard": shard, "wave": least(length(F.bin(shard + 1)), lit(n_rounds))}
        ),
        partition_by="wave",
    )
    weights = initialize_weights(counts, leaves, settings.shape, settings.seed)
    state = np.stack([weights, np.ones_like(weights)])
    for round_no in range(1, n_rounds + 1):
        shared = sc.broadcast((leaves, state))
        state = _average_shard_states(
            _train_round(encoded.where(col("wave") == round_no), shared, settings),
            state,
        )
        shared.unpersist()

    log_shares = np.append(log_shares, np.log(unranked_counts / tail_mass))
    tail = _exclude_head_words(word_counts, head).select(
        "word", log(col("n") / tail_mass).alias("log_share")
    )
    has_tail = stats.known_kinds > head.num_rows
    return LanguageModel(
        settings, vocabulary, leaves, log_shares, state[0], tail if has_tail else None
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id, n_words, log_likelihood, perplexity` for every input row, regardless of its ID.

    `perplexity` is exp(-log_likelihood / n_words). A text without words has a log-likelihood of 0 and a null
    perplexity. Document text is never shuffled.
    """
    shared = docs.sparkSession.sparkContext.broadcast(
        (model.vocabulary, model.leaves, model.log_shares, model.weights)
    )
    scores = docs.select(document_id(), text_bytes()).mapInArrow(
        partial(_score_batches, model.settings, shared), SCORES_SCHEMA
    )
    if model.tail is not None:
        scores = _rescore_tail_words(
            scores, model.tail, float(model.log_shares[UNKNOWN_WORD_ID])
        )
    return scores.drop("others").withColumn(
        "perplexity", exp(-try_divide("log_likelihood", "n_words"))
    )


def _rescore_tail_words(
    scores: DataFrame, tail: DataFrame, unknown_log_share: float
) -> DataFrame:
    """Rescore the words in `others`, initially scored as unknown, using their own log-probability if in `tail`."""
    rows = staged(scores.withColumn("row", monotonically_increasing_id()))
    # Quantize so that floating-point sums are exact regardless of aggregation order.
    word_gains = tail.select(
        "word",
        (rint((col("log_share") - unknown_log_share) * 2**24) / 2**24).alias("gain"),
    )
    row_gains = (
        rows.select("row", inline("others"))
        .hint("merge")
        .join(word_gains, "word")
        .groupBy("row")
        .agg(F.sum(col("times") * col("gain")).alias("gain"))
    )
    log_likelihood = (col("log_likelihood") + coalesce("gain", lit(0.0))).alias(
        "log_likelihood"
    )
    return rows.join(row_gains.hint("merge"), "row", "left").select(
        "doc_id", "n_words", log_likelihood
    )


def _count_words(
    texts: DataFrame, settings: LanguageModelSettings
) -> tuple[DataFrame, pa.Table, _CorpusStats]:
    """Return the known words (`word` hash, count `n`), that table's head by descending count, and corpus stats."""
    partial_counts = texts.mapInArrow(_count_words_in_batches, "word bigint, n bigint")
    counts = checkpointed(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    is_known = col("n") >= settings.min_count
    # A log-scale histogram (at most about 500 rows) gives a lower bound on the count of any word in the head.
    histogram = (
        counts.groupBy(is_known.alias("known"), floor(8 * log2("n")))
        .agg(
            F.min("n").alias("lowest"),
            count("*").alias("kinds"),
            F.sum("n").alias("words"),
        )
        .collect()
    )
    min_head_count = np.iinfo(np.int64).max
    known_kinds = 0
    for bucket in sorted(
        (bucket for bucket in histogram if bucket.known), reverse=True
    ):
        if known_kinds < settings.vocabulary_size:
            min_head_count = bucket.lowest
        known_kinds += bucket.kinds
    head = (
        counts.where(col("n") >= min_head_count)
        .orderBy(desc("n"), "word")
        .limit(settings.vocabulary_size)
    )
    stats = _CorpusStats(
        words=sum(bucket.words for bucket in histogram),
        unknown_words=sum(bucket.words for bucket in histogram if not bucket.known),
        known_kinds=known_kinds,
        unknown_kinds=sum(bucket.kinds for bucket in histogram if not bucket.known),
    )
    return counts.where(is_known), head.toArrow(), stats


def _exclude_head_words(word_counts: DataFrame, head: pa.Table) -> DataFrame:
    """Return the rows of `word_counts` that are not in `head`."""
    if not head.num_rows:
        return word_counts
    last_word = head["word"][-1].as_py()
    last_count = head["n"][-1].as_py()
    return word_counts.where(
        (col("n") < last_count) | ((col("n") == last_count) & (col("word") > last_word))
    )


def _train_round(
    texts: DataFrame, shared: Broadcast, settings: LanguageModelSettings
) -> DataFrame:
    """Train each shard and return its state (weights and squared gradients), split into numbered parts."""

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_by_row_hash: dict[int, bytes] = {}
        for batch in batches:
            words_by_row_hash.update(
                zip(batch["draw"].to_pylist(), batch["words"].to_pylist())
            )
        word_ids = [
            np.frombuffer(words_by_row_hash[row_hash], np.int32)
            for row_hash in sorted(words_by_row_hash)
        ]
        leaves = shared.value[0]
        state = shared.value[1].copy()
        lengths = np.array([*map(len, word_ids)])
        network = WindowNetwork(
            settings.shape, state[0], leaves, np.concatenate(word_ids), lengths
        )
        network.learn(
            state[1],
            settings.learning_rate,
            settings.batch_words,
            np.random.default_rng(settings.seed),
        )
        parts = np.split(
            _quantize(state.ravel()),
            range(WEIGHTS_PER_ROW, state.size, WEIGHTS_PER_ROW),
        )
        yield pa.record_batch({"part": np.arange(len(parts)), "values": parts})

    return texts.groupBy("shard").applyInArrow(
        train_shard, "part bigint, values array<float>"
    )


def _average_shard_states(
    shard_states: DataFrame, previous_state: np.ndarray
) -> np.ndarray:
    """Average the shard states. Their values are quantized, so sums are exact regardless of aggregation order."""
    sums = vector_to_array(Summarizer.sum(array_to_vector("values")))
    parts = (
        shard_states.groupBy("part")
        .agg(sums.alias("sums"), count("*").alias("n_shards"))
        .toArrow()
        .sort_by("part")
    )
    if not parts.num_rows:
        return previous_state
    total = _quantize(parts["sums"].combine_chunks().flatten().to_numpy())
    return (
        (total / parts["n_shards"][0].as_py())
        .astype(np.float32)
        .reshape(previous_state.shape)
    )


def _quantize(values: np.ndarray) -> np.ndarray:
    return np.round(values * 2**14) / 2**14


def _numbers(hashes: np.ndarray, vocabulary: pd.Index) -> np.ndarray:
    return (vocabulary.get_indexer(hashes.view(np.int64)) + 1).astype(np.int32)


def _to_network_ids(
    word_ids: np.ndarray, hashes: np.ndarray, n_ranked: int
) -> np.ndarray:
    """Keep the IDs of ranked words and give the others negative hash-based IDs, to distinguish them as context."""
    return np.where(
        (word_ids != UNKNOWN_WORD_ID) & (word_ids <= n_ranked),
        word_ids,
        ~(hashes >> 48).astype(np.int32),
    )


def _count_words_per_text(
    text_indices: np.ndarray, hashes: np.ndarray, n_texts: int
) -> pa.Array:
    """Return, for each text, a list of its distinct words and their counts."""
    order = np.lexsort((hashes, text_indices))
    text_indices = text_indices[order]
    hashes = hashes[order].view(np.int64)
    starts = find_run_starts(text_indices, hashes)
    counts = pa.StructArray.from_arrays(
        [hashes[starts], np.diff(starts, append=len(text_indices))], ["word", "times"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(text_indices[starts], minlength=n_texts)), counts
    )


def _count_words_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.concatenate(hashes), return_counts=True)), ["word", "n"]
        )

    buffer = []
    for chunk in chunk_batches(batches):
        buffer.append(
            TokenizedTexts.split(chunk["text"], SPLIT_ON_WHITESPACE)
            .hashes()
            .view(np.int64)
        )
        if sum(map(len, buffer)) >= WORDS_PER_COUNT_BATCH:
            yield count_hashes(buffer)
            buffer = []
    if buffer:
        yield count_hashes(buffer)


def _encode_batches(
    vocabulary: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        words = TokenizedTexts.split(chunk["text"], SPLIT_ON_WHITESPACE)
        hashes = words.hashes()
        network_ids = _to_network_ids(
            _numbers(hashes, vocabulary.value), hashes, len(vocabulary.value)
        )
        encoded_texts = [
            part.tobytes() for part in np.split(network_ids, words.bounds[1:-1])
        ]
        yield pa.record_batch({"draw": chunk["draw"], "words": encoded_texts}).filter(
            words.counts > 0
        )


def _score_batches(
    settings: LanguageModelSettings,
    shared: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocabulary, leaves, log_shares, weights = shared.value
    for chunk in chunk_batches(batches):
        words = TokenizedTexts.split(chunk["text"], SPLIT_ON_WHITESPACE)
        hashes, lengths = words.hashes(), words.counts
        word_ids = _numbers(hashes, vocabulary)
        text_indices = np.repeat(np.arange(len(lengths)), lengths)
        network_ids = _to_network_ids(word_ids, hashes, len(leaves) - 1)
        network = WindowNetwork(settings.shape, weights, leaves, network_ids, lengths)
        log_probs = network.log_chances(settings.batch_words) + log_shares[word_ids]
        sums = np.bincount(text_indices, log_probs, len(lengths)).astype(float)
        oov_counts = _count_words_per_text(
            text_indices[word_ids == UNKNOWN_WORD_ID],
            hashes[word_ids == UNKNOWN_WORD_ID],
            len(lengths),
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": lengths,
                "log_likelihood": sums,
                "others": oov_counts,
            }
        )
