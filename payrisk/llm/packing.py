"""Pack tokenised documents into as few training sequences as possible, splitting only those that are too long.

``tokenize_and_split`` → ``pack_pieces`` → ``assemble_sequences``. Token ids are stored in a binary column as
little-endian unsigned 32-bit integers, the format that trainers memory-map.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from payrisk.llm.batches import (
    from_byte_buffers,
    frugal_task,
    positions_in_runs,
    to_byte_buffers,
    text_slices,
)
from payrisk.llm.chunks import ChunkCache
from payrisk.llm.packing_plan import Run, plan_sequences
from payrisk.llm.rows import deduplicate_by_id, text_or_empty
from payrisk.operators.joins import lookup
from payrisk.operators.ordering import with_rank
from payrisk.runtime import (
    broadcast_value,
    collect_bounded,
    frugal_actions,
    create_local_df,
    repartition_small_input,
    store_rows,
)

CAPACITY = 2048
_ID = np.dtype("<u4")
_CHUNKS_PER_RUN = 256


class DocumentTokenizer:
    """Wrapper for a ``tokenizers`` file, read on the driver and sent to the executors as a JSON string."""

    def __init__(self, path: str | Path, special_tokens_as_text: bool = False):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_tokens_as_text = special_tokens_as_text
        config = json.loads(self._definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        self._splits_before_words = (
            not config.get("normalizer")
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not (
                model.get("continuing_subword_prefix")
                or model.get("end_of_word_suffix")
            )
            and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
            and not any(
                tok["lstrip"] or tok["rstrip"] or " " in tok["content"]
                for tok in config["added_tokens"]
            )
        )

    def __getstate__(self) -> dict:
        return {
            name: value
            for name, value in vars(self).items()
            if name not in ("_tokenizer", "_chunks")
        }

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._splits_before_words:
            return self._chunks.encode(texts)
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(
            (np.array(encoding.ids, _ID).tobytes() for encoding in encodings),
            pa.large_binary(),
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks in concatenated runs, which halves the cost, then split the ids by byte offset."""
        words = [chunk.decode(errors="replace") for chunk in chunks]
        runs = []
        for word in words:
            if (
                runs
                and len(runs[-1]) < _CHUNKS_PER_RUN
                and word[0] == " "
                and word[1:2].strip()
            ):
                runs[-1].append(word)
            else:
                runs.append([word])
        # An encoding uses far more memory than its ids, so only one is held at a time.
        encodings = (
            self._tokenizer.encode_batch_fast(["".join(run)], add_special_tokens=False)[
                0
            ]
            for run in runs
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), _ID
        )
        word_ends = np.cumsum([0, *(len(word.encode()) for word in words)])
        offsets = (
            np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, side="right")
            * _ID.itemsize
        ).tolist()
        data = ids.tobytes()
        return [data[start:end] for start, end in pairwise(offsets)]

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Byte length of each token, indexed by id. A byte-level vocabulary uses one character per byte."""
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        sizes |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since each Spark task gets one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_tokens_as_text
        return tokenizer

    @cached_property
    def _chunks(self) -> ChunkCache:
        return ChunkCache(self._encode_chunks)


def tokenize_and_split(
    docs: DataFrame, tokenizer: DocumentTokenizer, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise each full text, append ``end_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``. Only a
    document's first piece can be shorter than ``capacity``. A null or empty text yields just ``end_id``. Rows with a
    null ``doc_id`` are dropped, and duplicate ids keep the text that sorts last. Other columns are ignored.
    """
    tokenizer_bc = broadcast_value(docs.sparkSession, tokenizer)

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = to_byte_buffers(tokenizer_bc.value.encode(batch["text"]))
        ids = np.insert(data.view(_ID), offsets[1:] // _ID.itemsize, end_id)
        doc_lengths = np.diff(offsets) // _ID.itemsize + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = positions_in_runs(piece_counts)
        ends = (
            doc_lengths[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(ends, capacity)
        pieces = from_byte_buffers(
            ids, np.concatenate([[0], np.cumsum(lengths)]) * _ID.itemsize
        ).cast(pa.binary())
        columns = [
            batch["doc_id"].take(doc_indices),
            piece_indices.astype(np.int32),
            ends - lengths,
            lengths,
            pieces,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    @frugal_task
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            split_batch(batch[row_slice])
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )

    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    return repartition_small_input(texts).mapInArrow(
        process_partition,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    large_share: float = 1 / 3,
    groups: int = 128,
) -> DataFrame:
    """Assign pieces to sequences, adding or replacing ``sequence_id`` and ``offset`` (contiguous from 0).

    ``pieces`` must be unique on ``doc_id`` and ``piece``; a ``length`` outside 1 to ``capacity`` raises an error. Other
    columns pass through. Only the length histogram is collected; see ``plan_sequences`` for the algorithm and its two
    tuning parameters. Pieces of equal length are assigned in id order. Empty input returns no rows.
    """
    with frugal_actions(pieces.sparkSession):
        pieces = store_rows(pieces.drop("sequence_id", "offset"))
    histogram = dict(
        collect_bounded(
            pieces.groupBy("length").count(), capacity, "distinct piece lengths"
        )
    )
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must hold between 1 and {capacity} tokens")
    slots = _assign_slots(plan_sequences(histogram, capacity, large_share, groups))
    plan_columns = [
        "length",
        "times",
        "first_sequence",
        "first_offset",
        "first_rank",
        "end_rank",
    ]
    plan = create_local_df(
        pieces.sparkSession, slots, ", ".join(f"{name} bigint" for name in plan_columns)
    )

    sort_keys = ["length", "doc_id", "piece"]
    ranked = with_rank(pieces.select(*sort_keys), sort_keys, "rank")
    # The plan is safe to broadcast: it has a few runs per possible length, regardless of the number of pieces.
    assignments = ranked.join(F.broadcast(plan), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assignments = assignments.selectExpr(
        "doc_id",
        "piece",
        "first_sequence + (rank - first_rank) DIV times AS sequence_id",
        "first_offset + (rank - first_rank) % times * length AS offset",
    )
    return lookup(pieces, store_rows(assignments), "doc_id", "piece")


def _assign_slots(runs: list[Run]) -> Iterator[tuple[int, ...]]:
    """Yield the plan's slots sorted by length, each with the rank range of the pieces assigned to it."""
    slots, first_sequence = [], 0
    for run in runs:
        offset = 0
        for length, per_sequence in run.contents:
            slots.append(
                (length, per_sequence, first_sequence, offset, run.count * per_sequence)
            )
            offset += length * per_sequence
        first_sequence += run.count
    rank = 1
    for *slot, num_pieces in sorted(slots):
        yield *slot, rank, rank + num_pieces
        rank += num_pieces


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    sequences = packed.groupBy("sequence_id").agg(parts)
    boundary_columns = F.col("parts.doc_id").alias("doc_ids"), F.col(
        "parts.offset"
    ).alias("offsets")
    return sequences.select("sequence_id", ids, *boundary_columns)
