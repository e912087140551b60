"""Classify document quality with k-nearest neighbours in a latent semantic space."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrisk.llm.batches import (
    hash_words,
    map_slices,
    mix_hash,
    to_byte_buffers,
    split_words,
    is_run_start,
)
from payrisk.llm.rows import binary_labels, text_or_empty
from payrisk.operators.ordering import first_per_group
from payrisk.runtime import broadcast_value, ship_library, repartition_small_input

_WORD_TERMS, _FORM_TERMS = 512, 512
_TERMS = _WORD_TERMS + _FORM_TERMS
_BLOCK_ROWS = 256

# Word shapes keep punctuation but reduce letters and digits to their character class.
_KIND_OF_BYTE = np.arange(256, dtype=np.uint64)
_KIND_OF_BYTE[ord("a") : ord("z") + 1] = _KIND_OF_BYTE[128:] = ord("a")
_KIND_OF_BYTE[ord("A") : ord("Z") + 1] = ord("A")
_KIND_OF_BYTE[ord("0") : ord("9") + 1] = ord("0")


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return L2-normalised rows of square-root term counts. Terms are hashed words, word shapes and shape bigrams."""
    words, rows = split_words(texts)
    indices = words.indices.to_numpy()
    data, offsets = to_byte_buffers(words.dictionary)
    first, last = offsets[:-1], offsets[1:] - 1
    char_classes = [
        _KIND_OF_BYTE[data[position]]
        for position in (first, np.maximum(last - 1, first), last)
    ]
    is_repeat = ~is_run_start(rows, indices)
    shapes = mix_hash(
        (char_classes[0] << 24 | char_classes[1] << 16 | char_classes[2] << 8)[indices]
        | is_repeat
    )
    bigrams = mix_hash(mix_hash(np.roll(shapes, 1) * ~is_run_start(rows)) ^ shapes)
    terms = [
        _FORM_TERMS + hash_words(words) % _WORD_TERMS,
        *((h >> 32) % _FORM_TERMS for h in (shapes, bigrams)),
    ]
    counts = sum(
        np.bincount(
            rows * _TERMS + term.astype(np.int64), minlength=len(texts) * _TERMS
        )
        for term in terms
    )
    return _normalize_rows(np.sqrt(counts.reshape(len(texts), _TERMS)))


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


@dataclass(frozen=True)
class NeighbourClassifier:
    """k-NN model: the latent ``axes``, distinct ``examples`` as projected unit vectors, and their mean ``labels``."""

    axes: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, texts: pa.Array) -> pa.Array:
        scores = np.full(len(texts), self.labels.mean() if len(self.labels) else 1.0)
        for start in range(0, len(texts) if len(self.labels) else 0, _BLOCK_ROWS):
            block = slice(start, start + _BLOCK_ROWS)
            similarities = (
                _normalize_rows(term_vectors(texts[block]) @ self.axes)
                @ self.examples.T
            )
            kth = max(len(self.labels) - self.neighbours, 0)
            rows, nearest = np.nonzero(
                similarities >= np.partition(similarities, kth, axis=1)[:, [kth]]
            )
            weights = similarities[rows, nearest].clip(min=0)
            total = np.bincount(rows, weights)
            positive = np.bincount(rows, weights * self.labels[nearest])
            np.divide(positive, total, out=scores[block], where=total > 0)
        return pa.array(scores)


def fit_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    *,
    max_examples: int = 4096,
    dimensions: int = 48,
    neighbours: int = 7,
) -> NeighbourClassifier:
    """Fit the classifier on documents labelled 0 or 1 in ``labels`` (``doc_id`` and ``label_col``).

    At most ``max_examples`` documents are sampled by id hash, which bounds the size of the broadcast model. Null and
    conflicting labels are ignored. Identical texts are deduplicated so they cannot dominate the nearest neighbours.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("array<float>")
    def vectorize(texts: pa.Array) -> pa.Array:
        return map_slices(
            lambda batch: pa.array(list(term_vectors(batch).astype(np.float32))), texts
        )

    matched_labels = binary_labels(labels, label_col).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    sample = first_per_group(texts, ["doc_id"], F.desc("text")).groupBy("text")
    sample = sample.agg(F.min("doc_id").alias("doc_id"), F.avg("label").alias("label"))
    matrix, mean_labels = _collect_sample(
        sample.select("doc_id", "label", vectorize("text").alias("terms"))
    )

    _, eigenvectors = np.linalg.eigh(matrix.T @ matrix)
    axes = eigenvectors[:, ::-1][:, : min(dimensions, len(matrix))]
    examples = _normalize_rows((matrix @ axes).astype(np.float64))
    return NeighbourClassifier(
        axes.astype(np.float64), examples, mean_labels, neighbours
    )


def _collect_sample(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Collect the bounded sample's term vectors and labels, sorted by id. The vectors are copied only once."""
    table = sample.toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    matrix = np.array(
        [table["terms"][row].values.to_numpy() for row in order.tolist()], np.float32
    )
    return matrix.reshape(-1, _TERMS), table["label"].to_numpy()[order]


def score_quality(
    docs: DataFrame, model: NeighbourClassifier, cutoff: float = 0.7
) -> DataFrame:
    """Add ``score``, the similarity-weighted mean label of the nearest neighbours, and ``predicted``.

    ``predicted`` is 1 when ``score >= cutoff``. Examples tied with the k-th neighbour are all included. A text similar
    to no example, such as a null or empty one, gets the mean label; a model with no examples always scores 1. Each row
    is scored independently on its full text, including duplicates and rows with a null id. Existing ``score`` and
    ``predicted`` columns are replaced and others pass through. There is no shuffle unless the input is too small to
    use all cores.
    """
    model_bc = broadcast_value(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return map_slices(model_bc.value.scores, texts)

    scored = repartition_small_input(docs).withColumn("score", score(text_or_empty()))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))
