"""Arrow and NumPy helpers for processing text batches in Python workers."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from payrisk.memory import release_memory

SLICE_BYTES = 2 * 1024 * 1024
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

ArrowBatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frugal_task(run: ArrowBatchTransform) -> ArrowBatchTransform:
    """Wrap a ``mapInArrow`` function to release unused memory to the OS before and after it runs.

    Spark reuses Python workers, and their allocators retain memory freed by earlier tasks. Without this, peak memory
    usage would accumulate across the stages of a job.
    """

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.collect()
        release_memory()
        yield from run(batches)
        release_memory()

    return wrapper


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a batch at row boundaries so that working memory scales with ``slice_bytes`` or the longest text."""
    slice_ids = np.cumsum(pc.binary_length(texts).to_numpy()) // slice_bytes
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    return map(slice, boundaries, boundaries[1:])


def map_slices(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    results = pa.concat_arrays(
        [func(texts[row_slice]) for row_slice in text_slices(texts)]
    )
    release_memory()
    return results


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array. The last offset is the total size."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_binary()
) -> pa.Array:
    """Build an Arrow array from a data buffer and offsets. Inverse of ``to_byte_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with the index of each word's source text."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word).dictionary_encode(), text_indices


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[words.indices.to_numpy()]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values, so that ``mix_hash(a) ^ b`` hashes an ordered pair of hashes."""
    values = values * _GOLDEN_RATIO
    return (values ^ (values >> 32)) * _GOLDEN_RATIO


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return starts


def positions_in_runs(run_lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(run_lengths.sum()) - np.repeat(
        np.cumsum(run_lengths) - run_lengths, run_lengths
    )
