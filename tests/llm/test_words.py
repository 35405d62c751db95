import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from shelfcast.llm.arrays import MAX_CHUNK_BYTES, chunk_batches, rebatch_by_key
from shelfcast.llm.words import SPLIT_ON_WHITESPACE, RollingHash, TokenizedTexts
from tests.llm.corpora import split_at_spaces

TEXTS_STRATEGY = st.lists(
    st.none() | st.text("aaabé\x00  \t\n", max_size=60), max_size=6
)


@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_reference(texts):
    words = TokenizedTexts.split(
        pa.array(["cut off", *texts], pa.string())[1:], SPLIT_ON_WHITESPACE
    )
    for row, text in enumerate(texts):
        word_indices = range(words.bounds[row], words.bounds[row + 1])
        assert [
            words.phrase(i, i + 1).decode() for i in word_indices
        ] == split_at_spaces(text)
        byte_spans = [slice(*words.byte_range(row, i, i + 1)) for i in word_indices]
        assert [text.encode()[span].decode() for span in byte_spans] == split_at_spaces(
            text
        )


@given(TEXTS_STRATEGY, st.integers(1, 3))
def test_hashes_and_codes_map_one_to_one_to_phrases(texts, window_size):
    words = TokenizedTexts.split(pa.array(texts, pa.string()), SPLIT_ON_WHITESPACE)
    starts = words.window_starts(window_size)
    phrases = words.phrases(starts, starts + window_size)
    codes = words.codes()
    for keys in RollingHash(words.hashes()).windows(starts, window_size), [
        (*codes[i : i + window_size],) for i in starts
    ]:
        assert len(set(keys)) == len(set(phrases)) == len(set(zip(keys, phrases)))


def test_folding_normalizes_unicode_case_and_punctuation():
    assert (
        TokenizedTexts.folded(pa.array(["«ÉTÉ»—it’s Ω_2!"])).data.decode()
        == "été it s ω 2 "
    )


def test_chunk_batches_preserves_rows_and_limits_chunk_size():
    texts = [
        "a" * size
        for size in (
            10,
            MAX_CHUNK_BYTES * 2,
            MAX_CHUNK_BYTES // 2,
            MAX_CHUNK_BYTES // 2,
            1,
        )
    ] + [None] * 5000
    chunks = list(chunk_batches([pa.record_batch({"text": texts})]))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert [len(chunk) for chunk in chunks] == [1, 1, 2, 2048, 2048, 905]


def test_rebatch_by_key_keeps_each_key_in_one_batch():
    keys = np.repeat(np.arange(6), [1, 9, 2, 2, 7, 1])
    tables = list(rebatch_by_key(pa.table({"key": keys}).to_batches(2), "key", 4))
    assert np.concatenate([table["key"] for table in tables]).tolist() == keys.tolist()
    assert len(tables) > 2 and sum(len(table["key"].unique()) for table in tables) == 6
