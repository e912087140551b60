"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Hashable, Iterable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.runtime import create_local_df

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One  two",
    "a b\x1cc\x00d",
    "É é 😀😀\r\n\r\n",
    "x" * 5000,
]


def make_random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        VOCABULARY[int(len(VOCABULARY) * rng.random() ** 3)] for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randrange(2)] = rng.choices(
            VOCABULARY, k=rng.randrange(2)
        )
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered_words(text: str | None) -> list[str]:
    return [word.encode().lower().decode() for word in split_on_whitespace(text)]


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return create_local_df(spark, enumerate(texts), "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one that needs quoting."""
    return df.select(
        "*",
        *(
            F.lit("mine").alias(name)
            for name in (*names, "_record0", "_salt0", "_place0", "a.b")
        ),
    )


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def vocabulary_file(name: str) -> Path:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "Set TOKENIZER_DIR to the folder that holds the vocabulary files",
            pytrace=False,
        )
    return Path(os.environ["TOKENIZER_DIR"]) / name
