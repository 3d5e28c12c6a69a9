"""Executor-side helpers for Arrow batches of text: size-bounded chunking and vectorized word splitting."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1024**2

_ROW_BYTES = 512
# An odd multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield row slices with about ``CHUNK_BYTES`` of text each. Longer texts are not split."""
    row_sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // CHUNK_BYTES, prepend=-1)
    )
    yield from starmap(slice, pairwise([*chunk_starts.tolist(), len(texts)]))
    _release_memory()


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_chunk_slices(batch["text"])
    )


def get_string_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated string bytes and their start offsets, plus the end offset. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, and return the flattened words and the word count per text."""
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word), np.bincount(
        text_indices, minlength=len(texts)
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of every word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )[encoded.indices.to_numpy()]


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the sequence hashes, each updated with its next value."""
    mixed = (hashes ^ (hashes >> np.uint64(32))) * _HASH_MULTIPLIER
    return ((mixed ^ (mixed >> np.uint64(29))) + values) * _HASH_MULTIPLIER


def offsets_from_counts(counts: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs of the given lengths."""
    return np.cumsum(counts) - counts


def positions_within_runs(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, for consecutive runs of the given lengths."""
    return np.arange(counts.sum()) - np.repeat(offsets_from_counts(counts), counts)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def pack_runs(values: np.ndarray, run_starts: np.ndarray) -> pa.Array:
    """Pack each run into one binary value, which Spark transfers much faster than one row per element."""
    offsets = (np.append(run_starts, len(values)) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(run_starts),
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def unpack_values(packed_runs: pa.Array, dtype: type) -> np.ndarray:
    """Unpack binary runs into one flat array of ``dtype``."""
    return get_string_buffers(packed_runs)[0].view(dtype)


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the integer column ``key`` with a stream of its rows. Input must be sorted by ``key``."""

    def split_by_key() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in pairwise(
                [*find_run_starts(batch[key].to_numpy()).tolist(), len(batch)]
            ):
                yield batch[start:end]

    yield from groupby(split_by_key(), lambda batch_slice: batch_slice[key][0].as_py())
    _release_memory()
