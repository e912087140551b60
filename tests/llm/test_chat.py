"""Tests for event log replay and chat template round trips. All chat turns are synthetic."""

import hashlib
import random

import pytest

from payrisk.llm.chat import ChatTemplate, digest_conversations, format_conversations
from payrisk.runtime import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows

EVENT_SCHEMA = "conv_id bigint, turn bigint, message_id int, seq int, event string, role string, text string"


def test_template_round_trips_any_text_and_role_without_turn_injection():
    rng, template = random.Random(1), ChatTemplate()
    control_tokens = [
        "</s>",
        "<s>",
        "[INST]",
        "[/INST]",
        "[SYS]",
        "[/SYS]",
        "[ROLE]",
        "[/ROLE]",
    ]
    fragments = [*control_tokens, *"<[\\\\/>]\né😀", "s>", "INST]", "/INST]", "%0A"]

    def make_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    for _ in range(2000):
        turns = [
            (rng.choice(["user", "assistant", "system", make_text()]), make_text())
            for _ in range(rng.randrange(5))
        ]
        formatted, spans = template.render(turns)
        assert list(template.parse(formatted)) == turns
        assert sum(map(formatted.count, control_tokens)) == 2 * len(turns)
        assistant_texts = [text for role, text in turns if role == "assistant"]
        assert [
            template.unescape(formatted[start:end]) for start, end in spans
        ] == assistant_texts


def test_template_rejects_ambiguous_markers():
    for markers in (
        {"user": ("<a<b>", "</a>")},
        {"user": ("<a>", "</a>"), "assistant": ("<a>", "</b>")},
    ):
        with pytest.raises(ValueError):
            ChatTemplate(markers)


def test_applies_deltas_edits_regenerations_and_deletions_in_order(spark):
    events = [
        (1, 0, 0, 0, "message", "user", "Helo"),
        (1, 0, 0, 9, "edit", None, "Hello </s>"),
        (1, 1, 0, 1, "message", "assistant", "Go"),
        (1, 1, 0, 2, "delta", None, " away"),
        (1, 1, 0, 3, "regenerate", None, None),
        (1, 1, 0, 4, "delta", None, "Hi"),
        (1, 1, 0, 5, "delta", None, "!"),
        (1, 1, 0, 5, "delta", None, "!"),
        (1, 1, 0, None, "delta", None, "?"),
        (1, 1, 0, 6, "thumbs_up", None, "ignored"),
        (1, 2, 0, 7, "message", "user", "oops"),
        (1, 2, 0, 8, "delete", None, None),
        (1, 3, 0, 8, None, "user", "ignored"),
        (None, None, None, None, "delta", None, None),
    ]
    events_df = with_conflicting_columns(
        create_local_df(
            spark, random.Random(2).sample(events, len(events)), EVENT_SCHEMA
        ),
        "part",
        "formatted",
    )

    actual = {row.conv_id: row for row in format_conversations(events_df).collect()}

    assert actual[1][1:] == (0, r"[INST]Hello <\/s>[/INST]<s>Hi!?</s>", [(27, 31)])
    assert actual[None][1:] == (None, "[ROLE]\n[/ROLE]", [])
    assert digest_conversations(format_conversations(events_df.limit(0))).count() == 0


def test_large_conversation_is_split_into_parts_and_round_trips(spark):
    turns = [
        (["user", "assistant"][n % 2], f"{n} é" * (50_000 if n == 7 else 1))
        for n in range(3000)
    ]
    events_df = create_local_df(
        spark,
        [(5, n, 0, 0, "message", *turn) for n, turn in enumerate(turns)],
        EVENT_SCHEMA,
    )

    formatted = format_conversations(events_df, part_turns=100)

    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    assistant_text = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest()
        for text in (transcript, assistant_text)
    ]
    rendered_length = len(ChatTemplate().render(turns)[0])
    assert formatted.count() == 30
    assert_same_rows(
        digest_conversations(formatted),
        [(5, 3000, digests[0], len(assistant_text), digests[1], rendered_length)],
    )
