import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from shelfcast.llm.language_model import (
    LanguageModelSettings,
    fit_language_model,
    score_documents,
)
from shelfcast.llm.window_network import (
    NetworkShape,
    WindowNetwork,
    assign_leaves,
    initialize_weights,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    MANY_PARTITIONS_CONF,
    documents,
    no_documents,
    odd_documents,
    random_text,
)
from tests.support import configured, collect_sorted_tuples

TINY_SHAPE = NetworkShape(
    reach=2,
    context_words=10,
    embedding_width=3,
    hidden_width=5,
    branches=3,
    shared_rows=7,
)
SHARDED_SETTINGS = LanguageModelSettings(shard_words=25_000, batch_words=128)
WORD_COUNTS = np.arange(30, 0, -1)


def random_sentence(seed, n_words=100):
    """Sample a sentence from a 40-word Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(40)]
    while len(word_ids) < n_words:
        word_ids.append((word_ids[-1] * 7 + rng.choice([1, 12])) % 40)
    return [f"w{word_id}" for word_id in word_ids]


CORPUS = [" ".join(random_sentence(seed)) for seed in range(1000)]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(documents(spark, CORPUS), SHARDED_SETTINGS)


def random_network(word_ids, doc_lengths):
    leaves, _ = assign_leaves(WORD_COUNTS, TINY_SHAPE)
    weights = np.random.default_rng(1).normal(
        size=len(initialize_weights(WORD_COUNTS, leaves, TINY_SHAPE, 1))
    )
    return WindowNetwork(
        TINY_SHAPE, weights, leaves, np.array(word_ids), np.array(doc_lengths)
    )


def test_word_probabilities_at_a_position_sum_to_one():
    texts = [[3, 5, word_id, 1, 25] for word_id in range(len(WORD_COUNTS))]
    log_probs = random_network(np.ravel(texts), [5] * len(texts)).log_chances(16)[2::5]
    assert np.exp(
        log_probs + assign_leaves(WORD_COUNTS, TINY_SHAPE)[1]
    ).sum() == pytest.approx(1)


def test_context_window_is_bidirectional_and_stops_at_document_boundaries():
    before = random_network([1, 2, 3, 4, 5, 6, 7], [5, 2]).log_chances(4)
    after = random_network([1, 2, 3, 9, 5, 6, 7], [5, 2]).log_chances(4)
    assert (~np.isclose(before, after)).tolist() == [
        False,
        True,
        True,
        True,
        True,
        False,
        False,
    ]


def test_gradient_matches_finite_differences():
    network = random_network(np.random.default_rng(2).integers(30, size=40), [25, 15])
    gradient = network.gradient(np.argsort(network.targets))
    loss = -network.log_chances(64).sum()
    for index in range(len(gradient)):
        network.weights[index] += 1e-6
        assert (-network.log_chances(64).sum() - loss) / 1e-6 == pytest.approx(
            gradient[index], abs=1e-3
        )
        network.weights[index] -= 1e-6


def test_held_out_text_has_lower_perplexity_than_shuffled_or_unknown_words(
    spark, model
):
    words = random_sentence(-5000, 400)
    texts = [
        " ".join(words),
        " ".join(random.Random(1).sample(words, 400)),
        "never seen " * 200,
    ]
    rows = sorted(score_documents(documents(spark, texts), model).collect())
    assert (
        rows[0].perplexity < 1.5
        and rows[1].perplexity > 1000
        and rows[2].perplexity > 1000
    )
    assert all(
        row.log_likelihood == pytest.approx(-400 * math.log(row.perplexity))
        for row in rows
    )


def test_zero_learning_rate_gives_unigram_scores(spark):
    docs = documents(spark, ["a a\nb", "a b A b,"])
    scores = score_documents(
        docs, fit_language_model(docs, replace(SHARDED_SETTINGS, learning_rate=0))
    )
    log_prob_a = math.log(3 / 8)
    log_prob_b = math.log(2 / 8)
    log_prob_unknown = math.log(3 / 8 / 3)
    expected = pytest.approx(
        [2 * log_prob_a + log_prob_b, log_prob_a + log_prob_b + 2 * log_prob_unknown],
        rel=1e-4,
    )
    assert [row.log_likelihood for row in sorted(scores.collect())] == expected


@pytest.mark.parametrize("vocabulary_size", [0, 20])
def test_words_outside_broadcast_vocabulary_get_unigram_scores(spark, vocabulary_size):
    texts = [random_text(seed, 40, vocabulary=10 * seed) for seed in range(1, 30)]
    docs = documents(spark, texts)
    counts = Counter(" ".join(texts).split())
    model = fit_language_model(
        docs,
        replace(SHARDED_SETTINGS, learning_rate=0, vocabulary_size=vocabulary_size),
    )
    expected = [
        sum(math.log(counts[word] / (counts.total() + 1)) for word in text.split())
        for text in texts
    ]
    assert [
        row.log_likelihood for row in sorted(score_documents(docs, model).collect())
    ] == pytest.approx(expected, rel=1e-4)


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    docs = odd_documents(spark)
    settings = LanguageModelSettings(NetworkShape(ranked_words=300))
    full_model, small_model = (
        fit_language_model(docs, replace(settings, vocabulary_size=size))
        for size in (10_000, 300)
    )
    assert (
        full_model.tail is None
        and len(small_model.vocabulary)
        == 300
        == len(full_model.vocabulary) - small_model.tail.count()
    )
    expected, actual = (
        score_documents(docs, model).orderBy("doc_id", "log_likelihood").collect()
        for model in (full_model, small_model)
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-8
    )


@pytest.mark.parametrize("ranked_words", [2, 100])
def test_distinguishes_context_words_without_dedicated_embeddings(spark, ranked_words):
    """Train on 20 rare words, each of which determines which of two frequent words follows it."""
    shape = NetworkShape(context_words=3, ranked_words=ranked_words)
    docs = documents(
        spark, [f"w{index % 20} {'ab'[index % 2]}" for index in range(4000)]
    )
    model = fit_language_model(docs, replace(SHARDED_SETTINGS, shape=shape))
    rows = sorted(
        score_documents(
            documents(spark, ["w0 a", "w1 b", "w1 a", "w0 b"]), model
        ).collect()
    )
    assert (
        min(row.log_likelihood for row in rows[:2])
        > max(row.log_likelihood for row in rows[2:]) + 2
    )


def test_model_is_independent_of_partitioning(spark, model):
    with configured(spark, MANY_PARTITIONS_CONF):
        refitted_model = fit_language_model(
            documents(spark, CORPUS).repartition(7), SHARDED_SETTINGS
        )
    assert refitted_model.vocabulary.equals(model.vocabulary) and np.array_equal(
        refitted_model.weights, model.weights
    )


def test_handles_edge_case_rows(spark):
    docs = odd_documents(spark)
    model = fit_language_model(docs, LanguageModelSettings(vocabulary_size=2000))
    assert 500 < len(model.vocabulary) <= 2000
    rows = collect_sorted_tuples(
        score_documents(docs, model), "n_words", "log_likelihood", "perplexity"
    )
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and rows[:3] == [(0, 0, None)] * 3
        and rows[-1][0] == 150_000
    )
    assert all(-math.inf < log_likelihood < 0 for _, log_likelihood, _ in rows[3:])


def test_handles_empty_table(spark):
    empty_model = fit_language_model(no_documents(spark))
    assert score_documents(no_documents(spark), empty_model).collect() == []
    assert score_documents(
        documents(spark, ["a b"]), empty_model
    ).first().perplexity == pytest.approx(1)
