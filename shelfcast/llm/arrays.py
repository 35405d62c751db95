"""NumPy and Arrow helpers for executor-side code."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_CHUNK_BYTES = 2**19
MAX_CHUNK_ROWS = 2**11


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into small chunks to bound the size of derived arrays. An oversized text gets its own chunk."""
    for batch in batches:
        offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        start = 0
        while start < batch.num_rows:
            n_within_limit = (
                np.searchsorted(offsets, offsets[start] + MAX_CHUNK_BYTES, "right")
                - 1
                - start
            )
            n_rows = int(np.clip(n_within_limit, 1, MAX_CHUNK_ROWS))
            yield batch.slice(start, n_rows)
            start += n_rows


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int
) -> Iterator[pa.Table]:
    """Regroup batches sorted by `key` into tables of about `min_rows` rows, never splitting a key across tables."""
    buffered, n_buffered = [], 0
    for batch in batches:
        buffered.append(batch)
        n_buffered += batch.num_rows
        if n_buffered >= min_rows:
            table = pa.Table.from_batches(buffered)
            keys = table[key].to_numpy()
            if split_index := int(np.searchsorted(keys, keys[-1])):
                yield table.slice(0, split_index)
                buffered = table.slice(split_index).to_batches()
                n_buffered = n_buffered - split_index
    if n_buffered:
        yield pa.Table.from_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for values in columns:
        is_run_start[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)
