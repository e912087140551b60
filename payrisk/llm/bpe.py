"""Byte-level BPE implemented as a tree reduction over a monoid.

A token sequence is the BPE encoding of its bytes if and only if the same holds for every adjacent token pair. Two
encodings can therefore be joined by re-encoding a window around their boundary, expanding it until its outermost
tokens are unchanged, at which point all adjacent pairs are valid. This join is associative, with the empty sequence
as identity, so a word of any length can be encoded by divide and conquer.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Callable, Iterator, Mapping
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.batches import from_byte_buffers, to_byte_buffers, text_slices
from payrisk.llm.chunks import ChunkCache
from payrisk.llm.rows import text_or_empty, with_struct_fields
from payrisk.runtime import broadcast_value, repartition_small_input

# The GPT-2 pre-tokenization pattern. Merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_split = regex.compile(SPLIT_PATTERN).findall
_LEAF_BYTES = 8
_LEAF_TOKENS = 1 << 16
_MERGE_CACHE_SIZE = 1 << 17
_BLOCK_BYTES = 64

Tokens = tuple[bytes, ...]


class BytePairCodec:
    """Byte-level BPE encoder and decoder. A token's id is also its merge rank, as in tiktoken."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if not all(bytes([value]) in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Load a ``.tiktoken`` file, where each line holds a base64-encoded token and its rank."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __reduce__(self):
        return BytePairCodec, (self.ranks,)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffers(self._chunks.encode(texts))
        return pa.ListArray.from_arrays(
            pa.array(offsets // 4, pa.int32()), data.view(np.int32)
        )

    def encode_in_slices(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield token ids one slice at a time, since they use more memory than the source text."""
        return (
            self.encode(texts[row_slice])
            for texts in batches
            for row_slice in text_slices(texts)
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._spell(ids.flatten())
        if tokens.null_count:
            raise ValueError("Cannot decode ids that are null or not in the vocabulary")
        data, offsets = to_byte_buffers(tokens)
        ends = np.cumsum(pc.list_value_length(ids).fill_null(0).to_numpy())
        return from_byte_buffers(data, offsets[np.concatenate([[0], ends])]).cast(
            pa.binary()
        )

    def reduce(self, piece: bytes) -> Tokens:
        """Recursively encode both halves of a piece and join the results."""
        if len(piece) <= _LEAF_BYTES:
            return self._merged(piece)
        middle = len(piece) // 2
        # Long runs of one character merge in powers of two. Block-aligned splits keep the re-encoded window small.
        middle = middle // _BLOCK_BYTES * _BLOCK_BYTES or middle
        return self.join(self.reduce(piece[:middle]), self.reduce(piece[middle:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine two encodings into the encoding of their concatenated bytes."""
        if not left or not right:
            return left + right
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            text = b"".join(window)
            merged = (
                self._merged(text) if len(text) <= _BLOCK_BYTES else self._merge(text)
            )
            left_stable = n_left >= len(left) or merged[0] == window[0]
            right_stable = n_right >= len(right) or merged[-1] == window[-1]
            if left_stable and right_stable:
                return left[:-n_left] + merged + right[n_right:]
            n_left = n_left if left_stable else 2 * n_left
            n_right = n_right if right_stable else 2 * n_right

    def _merge(self, piece: bytes) -> Tokens:
        """Apply standard BPE to a leaf or window: repeatedly merge the lowest-ranked pair, leftmost first on ties."""
        get_rank, size = self.ranks.get, len(piece)
        # ``ends`` maps a token's start offset to its end offset (0 once merged away); ``starts`` is the inverse.
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            if not 0 < (middle := ends[start]) < size or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (rank := get_rank(piece[starts[start] : end])) is not None:
                heappush(heap, (rank, starts[start], end))
            if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
                heappush(heap, (rank, start, ends[end]))
        return tuple([piece[start:end] for start, end in enumerate(ends) if end])

    def _encode_chunk(self, chunk: bytes) -> bytes:
        ids = array("i")
        for match in _split(chunk.decode(errors="replace")):
            piece = match.encode()
            # Emit a match that is in the vocabulary as one token, even if no merge sequence produces it.
            ids.extend(
                map(
                    self.ranks.get,
                    (piece,) if piece in self.ranks else self.reduce(piece),
                )
            )
        return ids.tobytes()

    def _spell(self, ids: pa.Array) -> pa.Array:
        """Look up the bytes of each token id, recursively splitting large inputs and concatenating the results."""
        if len(ids) <= _LEAF_TOKENS:
            return self._tokens.take(ids)
        middle = len(ids) // 2
        return pa.concat_arrays([self._spell(ids[:middle]), self._spell(ids[middle:])])

    @cached_property
    def _merged(self) -> Callable[[bytes], Tokens]:
        return lru_cache(_MERGE_CACHE_SIZE)(self._merge)

    @cached_property
    def _chunks(self) -> ChunkCache:
        return ChunkCache(lambda chunks: list(map(self._encode_chunk, chunks)))

    @cached_property
    def _tokens(self) -> pa.Array:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.large_binary()
        )


def encode_documents(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add an ``ids`` column with the token ids of each full text. Special tokens are encoded as ordinary text.

    Null or empty text yields an empty array. Rows are encoded independently, including duplicates and rows with a null
    id. Other columns are preserved, but an existing ``ids`` column is replaced. Empty input yields an empty DataFrame.
    """
    broadcast_codec = broadcast_value(docs.sparkSession, codec)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return broadcast_codec.value.encode_in_slices(batches)

    return repartition_small_input(docs).withColumn("ids", encode(text_or_empty()))


def decode_documents(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``ids``. A null array yields empty bytes; unknown ids fail the job."""
    broadcast_codec = broadcast_value(encoded_df.sparkSession, codec)

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return broadcast_codec.value.decode(ids)

    return encoded_df.withColumn("decoded", decode("ids"))


def encode_and_decode(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Combine ``encode_documents`` and ``decode_documents`` in one UDF to validate a vocabulary against a corpus."""
    broadcast_codec = broadcast_value(docs.sparkSession, codec)

    @F.arrow_udf("ids array<int>, decoded binary")
    def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in broadcast_codec.value.encode_in_slices(batches):
            yield pa.StructArray.from_arrays(
                [ids, broadcast_codec.value.decode(ids)], ["ids", "decoded"]
            )

    return with_struct_fields(
        repartition_small_input(docs), round_trip(text_or_empty()), "ids", "decoded"
    )
