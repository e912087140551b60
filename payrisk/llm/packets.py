"""Shuffle narrow integer rows as compressed columnar packets, using a few bytes per row instead of a few dozen."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from payrisk.llm.batches import is_run_start

PACKET_SCHEMA = "target bigint, packet binary"
BUFFERED_ROWS = 500_000

Columns = Mapping[str, np.ndarray]


def pack(
    targets: np.ndarray,
    columns: Columns,
    repetitive: Sequence[str] = (),
    rising: Sequence[str] = (),
) -> pa.RecordBatch:
    """Serialize rows into one Parquet packet per target, preserving row order.

    ``repetitive`` lists the columns to dictionary-encode and ``rising`` those to delta-encode. Neither changes values.
    """
    order = np.argsort(targets, kind="stable")
    table, targets = pa.table(columns), targets[order]
    starts = np.flatnonzero(is_run_start(targets))
    encodings = {
        name: "DELTA_BINARY_PACKED" if name in rising else "BYTE_STREAM_SPLIT"
        for name in columns
    }
    options = {
        "use_dictionary": list(repetitive),
        "column_encoding": {
            name: encoding
            for name, encoding in encodings.items()
            if name not in repetitive
        },
        "compression": "zstd",
        "write_statistics": False,
        "store_schema": False,
    }
    packets = []
    for row_indices in np.split(order, starts)[1:]:
        sink = pa.BufferOutputStream()
        pq.write_table(table.take(row_indices), sink, **options)
        packets.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {
            "target": targets[starts].astype(np.int64),
            "packet": pa.array(packets, pa.binary()),
        }
    )


def unpack(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[Columns]]]:
    """Yield each target with its lazily deserialized packets. The partition must be sorted by target."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["target"].to_pylist(), batch["packet"])
    )
    for target, group in groupby(rows, itemgetter(0)):
        tables = (
            pq.ParquetFile(pa.BufferReader(packet.as_buffer())).read(use_threads=False)
            for _, packet in group
        )
        yield target, (
            {name: table[name].to_numpy() for name in table.column_names}
            for table in tables
        )


def concat_parts(parts: Sequence[Columns]) -> Columns:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def buffer_parts(parts: Iterable[Columns]) -> Iterator[Columns]:
    """Concatenate small parts into batches of about ``BUFFERED_ROWS`` rows."""
    buffer, num_rows = [], 0
    for part in parts:
        buffer.append(part)
        num_rows += len(next(iter(part.values())))
        if num_rows >= BUFFERED_ROWS:
            batch = concat_parts(buffer)
            buffer = []
            num_rows = 0
            yield batch
    if buffer:
        yield concat_parts(buffer)


def sum_by(key: str, columns: Columns) -> Columns:
    """Group by ``key`` and sum the other columns. The result is sorted by key."""
    order = np.argsort(columns[key])
    starts = np.flatnonzero(is_run_start(columns[key][order]))
    return {
        name: (
            values[order[starts]]
            if name == key
            else np.add.reduceat(values[order], starts)
        )
        for name, values in columns.items()
    }


def streaming_sum_by(key: str, parts: Iterable[Columns]) -> Columns:
    """Apply ``sum_by`` incrementally to one or more parts. Memory scales with distinct keys rather than row count."""
    totals = []
    for batch in buffer_parts(parts):
        totals = [sum_by(key, concat_parts([*totals, batch]))]
    return totals[0]
