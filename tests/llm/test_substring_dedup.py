import random

import pytest

from shelfcast.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from tests.llm.corpora import (
    MANY_PARTITIONS_CONF,
    documents,
    no_documents,
    odd_documents,
    random_text,
    split_at_spaces,
)
from tests.support import configured, collect_sorted_tuples


def reference_removals(texts, window_size):
    seen = set()
    for words in map(split_at_spaces, texts):
        removed = set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            removed.update(range(start, start + window_size) if window in seen else ())
            seen.add(window)
        yield words, removed


def assert_matches_reference(spark, texts, settings):
    with configured(spark, MANY_PARTITIONS_CONF):
        rows = remove_duplicate_substrings(documents(spark, texts), settings).collect()
    expected = list(reference_removals(texts, settings.min_words))
    assert any(0 < len(removed) < len(words) for words, removed in expected)
    for row, (words, removed) in zip(sorted(rows), expected, strict=True):
        assert [
            index for start, end in row.spans for index in range(start, end)
        ] == sorted(removed)
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert split_at_spaces(row.text) == [
            word for index, word in enumerate(words) if index not in removed
        ]


@pytest.mark.parametrize("crowd", [1, 6, 200])
def test_removes_overlapping_duplicate_passages(spark, crowd):
    rng = random.Random(1)
    texts = [random_text(1, 90)]
    for i in range(150):
        excerpts = [
            rng.choice(texts).split()[rng.randrange(40) :][: rng.randrange(15, 45)]
            for _ in range(2)
        ]
        footer = random_text(2, 25) if i % 3 == 0 else ""
        texts.append(
            " ".join([random_text(i + 10, 12), *excerpts[0], *excerpts[1], footer])
        )
    rng.shuffle(texts)
    assert_matches_reference(spark, texts, SubstringDedupSettings(crowd=crowd))


@pytest.mark.parametrize(
    ("min_words", "anchor_words", "crowd"), [(12, 3, 20), (11, 11, 5), (10, 1, 10**6)]
)
def test_two_word_vocabulary_and_periodic_texts(spark, min_words, anchor_words, crowd):
    texts = [random_text(seed, seed % 70, vocabulary=2) for seed in range(80)] + [
        "a " * 500,
        "a b c " * 40,
    ]
    assert_matches_reference(
        spark, texts, SubstringDedupSettings(min_words, anchor_words, crowd)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    passage = random_text(1, 20)
    texts = [
        passage,
        " one\ttwo\n" + passage.replace(" ", " \n") + "\n\nthree  four\n",
        random_text(1, 19),
        passage.upper(),
    ]
    actual = collect_sorted_tuples(
        remove_duplicate_substrings(documents(spark, texts)), "doc_id", "text"
    )
    assert actual == [
        (0, passage),
        (1, " one\ttwo\nthree  four\n"),
        (2, texts[2]),
        (3, texts[3]),
    ]


def test_texts_are_shuffled_once(spark, tiny_dir):
    with configured(spark, MANY_PARTITIONS_CONF):
        deduped_df = remove_duplicate_substrings(
            spark.read.parquet(f"{tiny_dir}/documents.parquet")
        )
        deduped_df.collect()
    assert (
        "ReusedExchange [doc_id"
        in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_edge_case_rows(spark):
    assert collect_sorted_tuples(
        remove_duplicate_substrings(odd_documents(spark)),
        "doc_id",
        "n_words",
        "n_removed",
    ) == [
        (None, 30, 0),
        (None, 40, 40),
        (-(2**63), 4, 0),
        (1, 0, 0),
        (2, 0, 0),
        (3, 0, 0),
        (4, 60, 0),
        (4, 60, 0),
        (5, 60, 60),
        (6, 40, 0),
        (6, 40, 0),
        (9, 1, 0),
        (2**63 - 1, 150_000, 0),
    ]


def test_empty_table(spark):
    assert remove_duplicate_substrings(no_documents(spark)).collect() == []
