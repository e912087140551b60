"""Tokenization cache that avoids re-encoding repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payrisk.llm.batches import from_byte_buffers, to_byte_buffers

# Bytes that cannot start a whitespace character in UTF-8.
_IS_WORD_START = np.arange(256) > ord(" ")
_IS_WORD_START[[0xC2, 0xE1, 0xE2, 0xE3]] = False
_MAX_CHUNKS = 500_000
_MAX_CHUNK_BYTES = 32


class ChunkCache:
    """Caching encoder for tokenizers that use GPT-2-style pre-tokenization.

    The pattern always starts a new match at a space before a word, regardless of the preceding text, so texts can be
    split there and the chunks encoded independently. A bounded number of short chunks is cached in two Arrow arrays,
    since Python objects would use several times more memory.
    """

    def __init__(self, encode_chunks: Callable[[list[bytes]], list[bytes]]):
        self._encode_chunks = encode_chunks
        self._known = self._encodings = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the concatenated chunk encodings for each text."""
        data, text_offsets = to_byte_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: max(len(data) - 1, 0)] = (data[:-1] == ord(" ")) & _IS_WORD_START[
            data[1:]
        ]
        # Don't split at a text's last byte: the lookahead byte belongs to the next text.
        is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = from_byte_buffers(data, chunk_offsets).dictionary_encode()
        encoded, encoded_offsets = to_byte_buffers(
            self._look_up(chunks.dictionary).take(chunks.indices)
        )
        return from_byte_buffers(
            encoded, encoded_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )

    def _look_up(self, chunks: pa.Array) -> pa.Array:
        """Look up the encodings of distinct chunks, encoding any cache misses."""
        positions = pc.index_in(self._known, value_set=chunks)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(chunks)), hit_indices)
        misses = chunks.take(miss_indices)
        new_encodings = pa.array(
            self._encode_chunks(misses.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        encodings = pa.concat_arrays(
            [self._encodings.filter(positions.is_valid()), new_encodings]
        )
        self._remember(misses, new_encodings)
        return encodings.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _remember(self, chunks: pa.Array, encodings: pa.Array) -> None:
        # Frequent chunks tend to be cached early, so evict the newest entries.
        n_retained = (
            3 * _MAX_CHUNKS // 4 if len(self._known) > _MAX_CHUNKS else len(self._known)
        )
        is_short = pc.less_equal(pc.binary_length(chunks), _MAX_CHUNK_BYTES)
        self._known = pa.concat_arrays(
            [self._known[:n_retained], chunks.filter(is_short)]
        )
        self._encodings = pa.concat_arrays(
            [self._encodings[:n_retained], encodings.filter(is_short)]
        )
        # The arrays keep growing, so the pool could rarely reuse their old, smaller buffers.
        pa.default_memory_pool().release_unused()
