"""Toxicity classifier tests, using made-up insults injected into synthetic text."""

import random

import numpy as np
import pytest

from shelfcast.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from shelfcast.session import create_small_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    MANY_PARTITIONS_CONF,
    documents,
    no_documents,
    odd_documents,
    random_text,
)
from tests.support import configured, collect_sorted_tuples

SHARDED_SETTINGS = ToxicitySettings(shard_bytes=150_000)
N_LABELLED = 1500


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, toxic int")


def planted(seed):
    """Return (text, label). Toxic texts contain a toxic unigram, bigram or skip-gram; benign ones reorder or omit it."""
    gap = f"gap{seed}"
    toxic = ["grelb", "soggy turnip", f"you {gap} lump"]
    benign = ["turnip soggy", f"lump {gap} you", "", ""]
    phrase = random.Random(-seed).choice(toxic + benign)
    return f"{random_text(seed, 25)} {phrase} {random_text(seed + 10**6, 25)}", int(
        phrase in toxic
    )


TEXTS, TRUTH = zip(*map(planted, range(1, 2001)))


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity_model(
        documents(spark, TEXTS),
        make_labels_df(spark, enumerate(TRUTH[:N_LABELLED])),
        SHARDED_SETTINGS,
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    scores = np.array(
        [
            score
            for _, score in collect_sorted_tuples(
                score_toxicity(documents(spark, TEXTS), model)
            )
        ]
    )
    assert ((scores >= 0.5) == TRUTH)[N_LABELLED:].mean() > 0.99
    assert 3 < len(model.weights) < 100


def test_learns_rare_insults_among_common_words(spark):
    """Each of 25 insults appears in eight labelled texts whose other words come from a small shared vocabulary."""
    insults = [
        f"{chr(97 + i // 10 % 25)}zgrelb" if i % 10 == 0 else "" for i in range(2500)
    ]
    texts = [
        f"{random_text(i, 20 + i % 199, vocabulary=1000)} {insult}"
        for i, insult in enumerate(insults)
    ]
    docs = documents(spark, texts)
    is_toxic = np.array(insults) != ""
    model = fit_toxicity_model(
        docs, make_labels_df(spark, enumerate(map(int, is_toxic[:2000])))
    )
    flagged = np.array(
        [
            score >= 0.5
            for _, score in collect_sorted_tuples(score_toxicity(docs, model))
        ]
    )
    assert (
        flagged[2000:][is_toxic[2000:]].mean() > 0.9
        and flagged[2000:][~is_toxic[2000:]].mean() < 0.01
    )


def test_learns_rare_insults_spread_across_shards(spark):
    """Each of 25 insults appears in eight labelled texts, with the training data split into about 30 shards."""
    insults = [
        f"{chr(97 + i // 10 % 25)}zgrelb" if i % 10 == 0 else "" for i in range(2500)
    ]
    texts = [
        f"{random_text(i, 20 + i % 199, vocabulary=1000)} {insult}"
        for i, insult in enumerate(insults)
    ]
    docs = documents(spark, texts)
    is_toxic = np.array(insults) != ""
    train_labels = make_labels_df(spark, enumerate(map(int, is_toxic[:2000])))
    model = fit_toxicity_model(docs, train_labels, ToxicitySettings(shard_bytes=40_000))
    flagged = np.array(
        [
            score >= 0.5
            for _, score in collect_sorted_tuples(score_toxicity(docs, model))
        ]
    )
    assert (
        flagged[2000:][is_toxic[2000:]].mean() > 0.9
        and flagged[2000:][~is_toxic[2000:]].mean() < 0.01
    )


@pytest.mark.parametrize("toxic", [0, 1])
def test_model_trained_on_one_class_always_predicts_that_class(spark, toxic):
    docs = documents(spark, TEXTS[:60])
    model = fit_toxicity_model(
        docs, make_labels_df(spark, [(doc_id, toxic) for doc_id in range(40)])
    )
    assert {
        score >= 0.5 for _, score in collect_sorted_tuples(score_toxicity(docs, model))
    } == {bool(toxic)}


@pytest.mark.parametrize(
    "setting", [{"stem_bytes": (9,)}, {"prior_documents": 0}, {"alpha": 0}]
)
def test_invalid_settings_are_rejected(setting):
    with pytest.raises(ValueError):
        ToxicitySettings(**setting)


def test_model_is_independent_of_partitioning_and_duplicate_rows(spark, model):
    with configured(spark, MANY_PARTITIONS_CONF):
        docs = documents(spark, TEXTS).repartition(7)
        refitted = fit_toxicity_model(
            docs.union(docs),
            make_labels_df(spark, enumerate(TRUTH[:N_LABELLED])),
            SHARDED_SETTINGS,
        )
    assert (
        refitted.features.tolist() == model.features.tolist()
        and refitted.weights.tolist() == model.weights.tolist()
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    filtered_df = drop_toxic(
        documents(spark, [LONG_TEXT, f"{LONG_TEXT} Grelb!"]), model
    )
    assert collect_sorted_tuples(filtered_df, "doc_id") == [(0,)]


def test_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model.json")
    docs = documents(spark, TEXTS[:20])
    loaded = ToxicityModel.load(spark, f"{tmp_path}/model.json")
    assert collect_sorted_tuples(score_toxicity(docs, loaded)) == collect_sorted_tuples(
        score_toxicity(docs, model)
    )


def test_edge_case_rows(spark, model):
    docs = odd_documents(spark)
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.count() == len(
        EDGE_CASE_ROWS
    )
    edge_case_labels = make_labels_df(
        spark, [(None, 1), (1, 0), (2, 0), (3, None), (4, 0), (4, 1), (5, 1), (77, 1)]
    )
    scores = collect_sorted_tuples(
        score_toxicity(
            docs, fit_toxicity_model(docs, edge_case_labels, ToxicitySettings(l1=0.1))
        )
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    scores_by_id = dict(scores)
    assert scores_by_id[1] == scores_by_id[2] == scores_by_id[3] < 0.5 < scores_by_id[4]


def test_empty_tables(spark, model):
    assert score_toxicity(no_documents(spark), model).collect() == []
    docs = documents(spark, ["a b", None])
    empty_model = fit_toxicity_model(docs, make_labels_df(spark, []))
    assert (
        collect_sorted_tuples(score_toxicity(docs, empty_model)) == [(0, 0.5), (1, 0.5)]
        and drop_toxic(docs, empty_model).count() == 2
    )
