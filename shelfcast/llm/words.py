"""Vectorized word tokenization and hashing for batches of texts, using NumPy."""

import string
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO = 0x9E3779B97F4A7C15
MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

WHITE_SPACE = b" \t\n\v\f\r"
ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]+"


def _build_translation_table(separators: bytes, lower: bool) -> bytes:
    uppercase = string.ascii_uppercase.encode() if lower else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


SPLIT_ON_WHITESPACE = _build_translation_table(WHITE_SPACE, lower=False)
SPLIT_ON_WHITESPACE_LOWER = _build_translation_table(WHITE_SPACE, lower=True)
SPLIT_ON_PUNCTUATION_LOWER = _build_translation_table(ASCII_SEPARATORS, lower=True)


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed from 0 across the whole batch.

    `data` holds each word followed by one space. Word `i` begins at byte offset `starts[i]`, and text `t` spans
    the words in `[bounds[t], bounds[t + 1])`. `origins` and `text_origins` hold the byte offsets of words and
    texts before consecutive separators were collapsed.
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray
    origins: np.ndarray
    text_origins: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> Self:
        """Apply a byte translation table to the texts and split on spaces. Null texts produce no words."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        text_origins = lengths_to_offsets(pc.binary_length(padded).to_numpy())
        translated = np.frombuffer(
            padded.buffers()[2].to_pybytes().translate(translation_table),
            np.uint8,
            text_origins[-1],
        )
        in_word = translated != ord(" ")
        is_boundary = np.diff(in_word, prepend=False)
        origins, ends = np.flatnonzero(is_boundary).reshape(-1, 2).T
        bounds = np.searchsorted(origins, text_origins)
        return cls(
            translated[in_word | is_boundary].tobytes(),
            lengths_to_offsets(ends - origins + 1),
            bounds,
            origins,
            text_origins,
        )

    @classmethod
    def folded(cls, texts: pa.Array) -> Self:
        """Tokenize into lowercase runs of Unicode letters and digits. The texts must be valid UTF-8."""
        return cls.split(
            pc.replace_substring_regex(
                pc.utf8_lower(texts), NON_ASCII_SEPARATOR_PATTERN, " "
            ),
            SPLIT_ON_PUNCTUATION_LOWER,
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of `length` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))

    def phrase(self, start: int, end: int) -> bytes:
        """Return the words in `[start, end)` joined by spaces. The range must not be empty."""
        return self.data[self.starts[start] : self.starts[end] - 1]

    def phrases(
        self, start_indices: np.ndarray, end_indices: np.ndarray
    ) -> list[bytes]:
        """Return the `phrase` for each word range."""
        data = self.data
        byte_ranges = zip(
            self.starts[start_indices].tolist(), (self.starts[end_indices] - 1).tolist()
        )
        return [data[start:stop] for start, stop in byte_ranges]

    def byte_range(self, text_index: int, start: int, end: int) -> tuple[int, int]:
        """Return the byte range of the words in `[start, end)` within their source text."""
        end_offset = self.origins[end - 1] + self.starts[end] - self.starts[end - 1] - 1
        return int(self.origins[start] - self.text_origins[text_index]), int(
            end_offset - self.text_origins[text_index]
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words as integers from 0. Two words share a code if and only if they are equal."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        return (
            pa.Array.from_buffers(pa.large_binary(), len(self), buffers)
            .dictionary_encode()
            .indices.to_numpy()
        )

    def prefix_hashes(self, n_bytes: int) -> np.ndarray:
        """Return a 64-bit hash of the first `n_bytes` bytes (at most 8) of each word."""
        return mix64(
            self._read(self.starts[:-1], np.minimum(np.diff(self.starts), n_bytes))
        )

    def hashes(self) -> np.ndarray:
        """Hash each word to 64 bits by summing its mixed 8-byte blocks. Hashes are stable across batches."""
        hashes = self.prefix_hashes(8)
        lengths = np.diff(self.starts)
        long_word_indices = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, n_extra_blocks)
        block_offsets = 8 * concat_ranges(
            np.ones_like(long_word_indices), n_extra_blocks
        )
        blocks = self._read(
            self.starts[word_indices] + block_offsets,
            np.minimum(lengths[word_indices] - block_offsets, 8),
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(blocks + block_offsets.view(np.uint64) * GOLDEN_RATIO),
        )
        return hashes

    def _read(self, offsets: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        """Read up to 8 bytes of `data` at each offset as a little-endian uint64."""
        masks = np.array([2 ** (8 * width) - 1 for width in range(9)], np.uint64)
        return (
            np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))[
                offsets
            ]
            & masks[n_bytes]
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


class RollingHash:
    """A Karp-Rabin rolling hash over a sequence of word hashes. Hashing a window of any length is O(1)."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), GOLDEN_RATIO, np.uint64).cumprod(),
            out=self._sums[1:],
        )
        self._inverse_powers = np.full(
            len(hashes), pow(GOLDEN_RATIO, -1, 2**64), np.uint64
        ).cumprod()

    def windows(self, starts: np.ndarray, length: int | np.ndarray) -> np.ndarray:
        """Return the hash of the window of `length` words at each start index."""
        return (
            self._sums[starts + length] - self._sums[starts]
        ) * self._inverse_powers[starts]
