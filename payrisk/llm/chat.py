"""Rebuild conversations from their event logs and render them as training text with a loss mask.

A log has one row per event: ``conv_id``; the message's ``turn`` and ``message_id``; ``seq``, the event's sequence
number within that message; the ``event`` type; a ``role``; and a ``text``.

- ``message`` starts the message with this text.
- ``delta`` appends a streamed chunk.
- ``edit`` replaces the text.
- ``regenerate`` discards the current response; this text and later deltas replace it.
- ``delete`` removes the message, unless a later ``message``, ``edit`` or ``regenerate`` event recreates it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import groupby, islice
from operator import itemgetter
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrisk.runtime import ship_library

_BATCH_ROWS = 256
_FORMATTED_SCHEMA = "conv_id bigint, part bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>"
_DIGEST_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings that delimit each role's turns. Turns from other roles have the role name on their first line.

    A control string in message text is escaped by inserting a backslash after its first character, in addition to any
    already there. Nothing else changes, so escaping is reversible and does not affect ordinary text.
    """

    markers: Mapping[str, tuple[str, str]] = field(default_factory=_MARKERS.copy)
    other_markers: tuple[str, str] = ("[ROLE]", "[/ROLE]")
    trained_role: str = "assistant"

    def __post_init__(self):
        reserved = {"\\", *(control[:1] for control in self._controls)}
        for control in self._controls:
            is_prefix = sum(other.startswith(control) for other in self._controls) > 1
            if (
                len(control) < 2
                or control[0] == "\\"
                or reserved & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"The control string {control!r} could be confused with text or with another one"
                )
        if len(self._roles) <= len(self.markers):
            raise ValueError("Every role needs an opening marker of its own")

    @cached_property
    def _controls(self) -> list[str]:
        return sorted(
            {
                control
                for pair in [*self.markers.values(), self.other_markers]
                for control in pair
            }
        )

    @cached_property
    def _roles(self) -> dict[str, str | None]:
        return {
            self.other_markers[0]: None,
            **{opening: role for role, (opening, _) in self.markers.items()},
        }

    @cached_property
    def _inside_control(self) -> str:
        return "|".join(
            rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in self._controls
        )

    def escape(self, text: str) -> str:
        return (
            re.sub(self._inside_control, r"\\", text)
            if self._may_hold_control(text)
            else text
        )

    def unescape(self, text: str) -> str:
        return (
            re.sub(rf"(?:{self._inside_control})\\", "", text)
            if self._may_hold_control(text)
            else text
        )

    def _may_hold_control(self, text: str) -> bool:
        return any(control[0] in text for control in self._controls)

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered turns and their loss spans, the code point ranges of the trained role's content."""
        rendered, spans, offset = [], [], 0
        for role, text in turns:
            opening, closing = self.markers.get(role, self.other_markers)
            if role not in self.markers:
                opening += self.escape(quote(role, safe="")) + "\n"
            rendered.append(opening + self.escape(text) + closing)
            if role == self.trained_role:
                spans.append(
                    (offset + len(opening), offset + len(rendered[-1]) - len(closing))
                )
            offset += len(rendered[-1])
        return "".join(rendered), spans

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into ``(role, text)`` turns. Inverse of ``render``."""
        segments = re.split(f"({'|'.join(map(re.escape, self._controls))})", formatted)
        for opening, body in zip(segments[1::4], segments[2::4]):
            role = self._roles[opening]
            text = self.unescape(body)
            if role is None:
                encoded_role, _, text = text.partition("\n")
                role = unquote(encoded_role)
            yield role, text


def format_conversations(
    events: DataFrame, template: ChatTemplate = ChatTemplate(), part_turns: int = 256
) -> DataFrame:
    """Replay an event log and render the final messages as ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each conversation yields one row per ``part_turns`` turn numbers, which spreads large ones across tasks; the parts
    concatenate to the full text. Messages are ordered by ``turn`` and ``message_id``, events by ``seq`` and then by
    content. Nulls sort last, and rows with a null ``conv_id`` form one conversation. Duplicate events are applied once,
    and null or unknown event types are ignored. Null text is treated as empty. The role is the last non-empty one, or
    empty if there is none. Other columns are ignored, and empty input yields an empty DataFrame.
    """
    log_df = events.select(
        F.col("conv_id").cast("long"),
        F.expr(f"turn DIV {part_turns}").alias("part"),
        *("turn", "message_id", "seq", "event", "role", "text"),
    )

    def render_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for key, part in groupby(rows, itemgetter("conv_id", "part")):
            messages = (
                _replay_events(history)
                for _, history in groupby(part, itemgetter("turn", "message_id"))
            )
            yield *key, *template.render(filter(None, messages))

    sorted_df = log_df.repartition("conv_id", "part").sortWithinPartitions(
        *map(F.asc_nulls_last, log_df.columns)
    )
    return _map_rows(sorted_df, render_partition, _FORMATTED_SCHEMA)


def _replay_events(history: Iterable[dict]) -> tuple[str, str] | None:
    """Replay a message's events and return its final role and text, or None if it is deleted or has no valid events."""
    role, chunks, deleted = "", [], False
    for event, _ in groupby(history):
        if event["event"] in ("message", "edit", "regenerate"):
            chunks, deleted = [], False
        elif event["event"] == "delete":
            deleted = True
        elif event["event"] != "delta":
            continue
        chunks.append(event["text"] or "")
        role = event["role"] or role
    return (role, "".join(chunks)) if chunks and not deleted else None


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and checksum formatted conversations to verify that the text and loss mask round-trip.

    Returns, per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's newline-terminated role and text;
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans; and ``formatted_chars``. SHA-256 is
    sequential, so a conversation's parts stream through one task, which holds only a few in memory at a time.
    """

    def digest_partition(rows: Iterator[dict]) -> Iterator[tuple]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for part in parts:
                formatted_chars += len(part["formatted"])
                for role, text in template.parse(part["formatted"]):
                    n_turns += 1
                    turns_hash.update(f"{role}\n{text}\n".encode())
                for span in part["loss_spans"]:
                    text = template.unescape(
                        part["formatted"][span["start"] : span["end"]]
                    )
                    loss_chars += len(text)
                    loss_hash.update(text.encode())
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    parts_df = formatted_df.select(
        "conv_id", "part", "formatted", "loss_spans"
    ).repartition("conv_id")
    return _map_rows(
        parts_df.sortWithinPartitions("conv_id", F.asc_nulls_last("part")),
        digest_partition,
        _DIGEST_SCHEMA,
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    """Apply a generator function to the rows of each partition, streaming input and output in small Arrow batches."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = (
            batch.slice(start, _BATCH_ROWS)
            for batch in batches
            for start in range(0, len(batch), _BATCH_ROWS)
        )
        results = func(row for batch_slice in slices for row in batch_slice.to_pylist())
        while output_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(map_partition, schema_ddl)
