"""Detect toxic documents using fuzzy lexicon matching, weighting each match by its context.

Terms are learned from labelled documents and can also be supplied directly. Levenshtein automata match every word
against a trie of terms. A match is down-weighted inside quotation marks or after a reporting verb, and up-weighted if
it addresses someone. A small logistic regression model converts a document's matches into a probability.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.numeric import sum_columns, sigmoid
from payrisk.llm.batches import (
    from_byte_buffers,
    hash_words,
    map_slices,
    mix_hash,
    to_byte_buffers,
    split_words,
    is_run_start,
    text_slices,
)
from payrisk.llm.levenshtein import MAX_EDITS, MAX_TERM_CHARS, TermTrie
from payrisk.llm.rows import (
    binary_labels,
    deduplicate_by_id,
    text_or_empty,
    with_struct_fields,
)
from payrisk.operators.joins import lookup
from payrisk.runtime import (
    Materializer,
    broadcast_value,
    collect_bounded,
    scratch_tables,
    ship_library,
    repartition_small_input,
)

# Second-person and reported-speech cue words in English, German, French and Spanish.
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yourself",
    "u",
    "dich",
    "dein",
    "deine",
    "tu",
    "toi",
    "vous",
    "tú",
    "eres",
    "usted",
)
REPORTED_SPEECH_WORDS = (
    *(
        "said",
        "says",
        "called",
        "calling",
        "wrote",
        "quoted",
        "reported",
        "word",
        "term",
        "slur",
    ),
    *("sagte", "nannte", "wort", "dit", "traité", "mot", "dijo", "llamó", "palabra"),
)
_CUE_WORDS = 4
_QUOTE_WORDS = 32
_PASSAGE_WORDS = 256
_ADDRESSED_FACTOR = 2.0
_REPORTED_FACTOR = 0.4
_QUOTED_FACTOR = 0.2

# Priors: the fraction of words that are abusive, and the fraction of their occurrences that are in toxic documents.
_TERM_PRIOR, _TERM_PRECISION = 0.004, 0.95
# Pseudo-count, in words, given to _TERM_PRIOR when the abusive fraction is re-estimated from the labels.
_PRIOR_VOCABULARY = 40_000
# Regardless of corpus size, a word becomes a term if its local false-discovery rate is at most one minus this value.
_MIN_TERM_WEIGHT = 0.2
_VARIANT_PRIOR, _VARIANT_PRIOR_USES = 0.9, 2
_CONTEXT_BITS = 64
# In order: intercept, ln(1 + evidence), ln(1 + peak evidence) and ln(1 + words / passage length).
DEFAULT_COEFFICIENTS = (-4.5, 3.0, 3.0, -0.7)
_PRIOR_STRENGTH = 0.5

# Characters used to obfuscate letters are kept when they occur inside a word.
_OBFUSCATION_CHARS = "*@$!"
_PUNCTUATION_TO_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_SPACE[
    [ord(char) for char in string.punctuation if char not in _OBFUSCATION_CHARS + '"']
] = ord(" ")
_MEASURES = ("evidence", "peak_evidence", "n_words", "terms")


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return lower-cased tokens without punctuation, and their document indices. Quotes become the token ``"``."""
    data, offsets = to_byte_buffers(
        pc.replace_substring_regex(texts, '["“”„«»]', ' " ')
    )
    words, doc_indices = split_words(
        from_byte_buffers(_PUNCTUATION_TO_SPACE[data], offsets, pa.large_string())
    )
    normalized = pc.utf8_trim(
        pc.utf8_lower(words.dictionary), _OBFUSCATION_CHARS + "‘’…¡¿—–"
    ).dictionary_encode()
    return (
        pa.DictionaryArray.from_arrays(
            normalized.indices.take(words.indices), normalized.dictionary
        ),
        doc_indices,
    )


class Lexicon:
    """Lower-case terms with weights up to 1.

    ``trust`` is each term's per-edit discount factor for fuzzy matches. ``harmless`` is an allowlist of words that
    would otherwise fuzzy-match a term.
    """

    def __init__(
        self,
        weights: Mapping[str, float],
        trust: np.ndarray | None = None,
        harmless: Sequence[str] = (),
    ):
        self.terms = sorted(weights, key=lambda term: (-weights[term], term))
        self.weights = np.array([weights[term] for term in self.terms], np.float64)
        self.trust = (
            np.full(len(weights), _VARIANT_PRIOR**2) if trust is None else trust
        )
        self.harmless = pa.array(harmless, pa.large_string())
        self.trie = TermTrie(self.terms)

    def measure(self, texts: pa.Array) -> pa.StructArray:
        words, doc_indices = _tokenize(texts)
        word_ids = words.indices.to_numpy()
        term_ids, edit_distances = self.trie.nearest(words.dictionary)
        term_ids[
            pc.is_in(words.dictionary, self.harmless).to_numpy(zero_copy_only=False)
        ] = -1
        # Consecutive repeats of a word count as a single match.
        matches = np.flatnonzero(
            (term_ids[word_ids] >= 0) & is_run_start(doc_indices, word_ids)
        )
        match_terms = term_ids[word_ids[matches]]
        match_docs = doc_indices[matches]
        doc_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
        doc_start = doc_offsets[match_docs]
        doc_end = doc_offsets[match_docs + 1]
        scores = (
            self.weights[match_terms]
            * self.trust[match_terms] ** edit_distances[word_ids[matches]]
            * _context_weights(words, matches, doc_start, doc_end)
        )

        # Round to integer millionths so the prefix sums give the same result whatever else is in the batch.
        prefix_sums = np.concatenate([[0], np.cumsum(np.rint(scores * 1e6))])
        window_sums = (
            prefix_sums[
                np.searchsorted(matches, np.minimum(matches + _PASSAGE_WORDS, doc_end))
            ]
            - prefix_sums[:-1]
        )
        peaks = np.zeros(len(texts))
        np.maximum.at(peaks, match_docs, window_sums)
        pair_docs, pair_terms = np.unique(np.stack([match_docs, match_terms]), axis=1)
        list_offsets = pa.array(
            np.searchsorted(pair_docs, np.arange(len(texts) + 1)), pa.int32()
        )
        terms_per_doc = pa.ListArray.from_arrays(
            list_offsets, pa.array(self.terms, pa.string()).take(pair_terms)
        )
        totals = np.diff(prefix_sums[np.searchsorted(matches, doc_offsets)])
        return pa.StructArray.from_arrays(
            [totals / 1e6, peaks / 1e6, np.diff(doc_offsets), terms_per_doc], _MEASURES
        )


def _context_weights(
    words: pa.DictionaryArray,
    matches: np.ndarray,
    doc_start: np.ndarray,
    doc_end: np.ndarray,
) -> np.ndarray:
    """Return each match's weight based on nearby cue words, with windows clipped to its document's token range."""

    def find_positions(cues: Sequence[str]) -> np.ndarray:
        is_cue = pc.is_in(words.dictionary, pa.array(cues, pa.large_string())).to_numpy(
            zero_copy_only=False
        )
        return np.flatnonzero(is_cue[words.indices.to_numpy()])

    def count_in_window(
        cue_positions: np.ndarray, before: int, after: int
    ) -> np.ndarray:
        window_start = np.maximum(matches - before, doc_start)
        window_end = np.minimum(matches + after + 1, doc_end)
        return np.searchsorted(cue_positions, window_end) - np.searchsorted(
            cue_positions, window_start
        )

    quote_positions = find_positions(['"'])
    is_quoted = (count_in_window(quote_positions, len(words), 0) % 2 == 1) & (
        count_in_window(quote_positions, 0, _QUOTE_WORDS) > 0
    )
    is_reported = (
        count_in_window(find_positions(REPORTED_SPEECH_WORDS), _CUE_WORDS, 0) > 0
    )
    is_addressed = (
        (
            count_in_window(find_positions(SECOND_PERSON_WORDS), _CUE_WORDS, _CUE_WORDS)
            > 0
        )
        & ~is_quoted
        & ~is_reported
    )
    return (
        _QUOTED_FACTOR**is_quoted
        * _REPORTED_FACTOR**is_reported
        * _ADDRESSED_FACTOR**is_addressed
    )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: Sequence[float] = DEFAULT_COEFFICIENTS


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if the score is at least ``threshold``) and supporting columns.

    These are ``evidence``, the sum of the match scores; ``peak_evidence``, the maximum sum in any 256-word window;
    ``n_words``; and the matched ``terms``. Null or empty text has zero evidence. Each row is scored independently on
    its full text, including duplicates and rows without an id. Input columns pass through unless they share a name
    with an output column. Empty input returns an empty DataFrame.
    """
    margin = sum_columns(
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _features(), strict=True)
    )
    scored_df = _with_lexicon_measures(
        repartition_small_input(docs), model.lexicon
    ).withColumn("score", sigmoid(margin))
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _features() -> list[Column]:
    return [
        F.lit(1.0),
        F.log1p("evidence"),
        F.log1p("peak_evidence"),
        F.log1p(F.col("n_words") / _PASSAGE_WORDS),
    ]


def _with_lexicon_measures(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    broadcast_lexicon = broadcast_value(docs.sparkSession, lexicon)

    @F.arrow_udf(
        "evidence double, peak_evidence double, n_words bigint, terms array<string>"
    )
    def measure(texts: pa.Array) -> pa.Array:
        return map_slices(broadcast_lexicon.value.measure, texts)

    return with_struct_fields(docs, measure(text_or_empty()), *_MEASURES)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    *,
    known_terms: Sequence[str] = (),
    max_terms: int = 10_000,
    max_variants: int = 200_000,
    max_calibration_rows: int = 50_000,
) -> ToxicityModel:
    """Fit a model on all documents labelled 0 or 1 in ``labels`` (columns ``doc_id`` and ``label``).

    The lexicon contains ``known_terms``, all learned terms and an allowlist of similarly spelled harmless words. It is
    broadcast, so exceeding ``max_terms`` learned terms or ``max_variants`` allowlisted words raises a ``ValueError``;
    nothing is truncated. The coefficients are fitted on a held-out quarter of the documents, capped at
    ``max_calibration_rows``, using a lexicon learned without that quarter. Null and conflicting labels are ignored.
    With no labels, the model uses the known terms and the default coefficients.
    """
    ship_library(docs.sparkSession)
    texts_df = repartition_small_input(
        deduplicate_by_id(docs.select("doc_id", text_or_empty().alias("text")))
    )
    with scratch_tables(docs.sparkSession) as materialize:
        split_labels_df = materialize(
            binary_labels(labels, label).withColumn(
                "spare", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
            )
        )
        occurrences_df = materialize(
            _count_word_occurrences(
                lookup(texts_df, split_labels_df, "doc_id").filter(F.isnotnull("label"))
            )
        )
        lexicon_args = [term.lower() for term in known_terms], max_terms, max_variants
        held_out_df = (
            split_labels_df.filter("spare")
            .orderBy(F.xxhash64("doc_id"))
            .limit(max_calibration_rows)
        )
        train_lexicon = _learn_lexicon(
            occurrences_df.filter(~F.col("spare")), materialize, *lexicon_args
        )
        calibration_df = _with_lexicon_measures(
            texts_df.join(F.broadcast(held_out_df), "doc_id"), train_lexicon
        )
        sample = calibration_df.select(
            "doc_id", "label", F.array(*_features()).alias("features")
        ).toArrow()
        return ToxicityModel(
            _learn_lexicon(occurrences_df, materialize, *lexicon_args),
            _calibrate(sample.sort_by("doc_id")),
        )


def _count_word_occurrences(labelled_df: DataFrame) -> DataFrame:
    """Count occurrences (``uses``) by ``word``, ``label`` and ``spare`` (the held-out flag).

    ``contexts`` is a bitmap in which each occurrence sets one bit, chosen by hashing its neighbouring words.
    """

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, doc_indices = _tokenize(batch["text"])
        hashes = hash_words(words)
        has_previous = ~is_run_start(doc_indices)
        context_hashes = mix_hash(
            mix_hash(np.roll(hashes, 1) * has_previous)
            ^ np.roll(hashes * has_previous, -1)
        )
        doc_groups = 2 * batch["label"].to_numpy() + batch["spare"].to_numpy(
            zero_copy_only=False
        )
        group_keys = (
            4 * words.indices.to_numpy().astype(np.int64) + doc_groups[doc_indices]
        )
        counts = np.bincount(group_keys)
        bitmaps = np.zeros(len(counts), np.uint64)
        np.bitwise_or.at(
            bitmaps, group_keys, np.uint64(1) << (context_hashes >> 32) % _CONTEXT_BITS
        )
        seen_keys = np.flatnonzero(counts)
        word = words.dictionary.take(seen_keys // 4).cast(pa.string())
        columns = [
            word,
            seen_keys // 2 % 2,
            seen_keys % 2 == 1,
            counts[seen_keys],
            bitmaps[seen_keys].view(np.int64),
        ]
        return pa.record_batch(columns, ["word", "label", "spare", "uses", "contexts"])

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            count_batch(batch[row_slice])
            for batch in batches
            for row_slice in text_slices(batch["text"])
        )

    word_counts = labelled_df.mapInArrow(
        count_partition,
        "word string, label bigint, spare boolean, uses bigint, contexts bigint",
    )
    word_counts = word_counts.filter(
        F.length("word").between(2, MAX_TERM_CHARS + MAX_EDITS)
    ).groupBy("word", "label", "spare")
    return word_counts.agg(
        F.sum("uses").alias("uses"), F.bit_or("contexts").alias("contexts")
    )


def _count_independent_occurrences(label: int) -> Column:
    """Return an aggregate that estimates a word's distinct contexts for ``label``, so duplicated text counts once."""
    has_label = F.col("label") == label
    unset_fraction = (
        1 - F.bit_count(F.bit_or(F.when(has_label, F.col("contexts")))) / _CONTEXT_BITS
    )
    # Linear counting. When the bitmap is saturated the logarithm is null, so this falls back to the raw count.
    return F.zeroifnull(
        F.least(
            F.sum(F.when(has_label, F.col("uses"))),
            F.round(-_CONTEXT_BITS * F.log(unset_fraction)),
        )
    )


def _abuse_log_odds(word_counts_df: DataFrame) -> Column:
    """Return the log odds that a word is abusive, estimating the prior by expectation-maximisation."""
    histogram = (
        word_counts_df.groupBy("toxic", "clean")
        .count()
        .toArrow()
        .sort_by([("toxic", "ascending"), ("clean", "ascending")])
    )
    toxic, clean, counts = (column.to_numpy() for column in histogram.columns)
    base_rate = min(
        (counts @ toxic + 1) / (counts @ (toxic + clean) + 2), _TERM_PRECISION
    )
    toxic_log_ratio = math.log(_TERM_PRECISION / base_rate)
    clean_log_ratio = math.log((1 - _TERM_PRECISION) / (1 - base_rate))
    log_likelihood_ratio = toxic * toxic_log_ratio + clean * clean_log_ratio
    prior = _TERM_PRIOR
    for _ in range(500):
        posterior = (
            1 + np.tanh((math.log(prior / (1 - prior)) + log_likelihood_ratio) / 2)
        ) / 2
        prior = ((counts * posterior).sum() + _TERM_PRIOR * _PRIOR_VOCABULARY) / (
            counts.sum() + _PRIOR_VOCABULARY
        )
    return (
        math.log(prior / (1 - prior))
        + F.col("toxic") * toxic_log_ratio
        + F.col("clean") * clean_log_ratio
    )


def _learn_lexicon(
    occurrences_df: DataFrame,
    materialize: Materializer,
    known_terms: Sequence[str],
    max_terms: int,
    max_variants: int,
) -> Lexicon:
    """Learn a lexicon, weighting each term by the probability that it is abusive, not in toxic documents by chance."""
    word_counts_df = materialize(
        occurrences_df.groupBy("word").agg(
            _count_independent_occurrences(1).alias("toxic"),
            _count_independent_occurrences(0).alias("clean"),
        )
    )
    log_odds = _abuse_log_odds(word_counts_df)
    terms = word_counts_df.filter(
        (sigmoid(log_odds) >= _MIN_TERM_WEIGHT) & (F.length("word") <= MAX_TERM_CHARS)
    )
    terms = collect_bounded(
        terms.select("word", sigmoid(log_odds)),
        max_terms,
        "abusive terms; raise max_terms",
    )
    weights = dict(terms) | dict.fromkeys(known_terms, 1.0)
    broadcast_trie = broadcast_value(occurrences_df.sparkSession, Lexicon(weights).trie)

    @F.arrow_udf("bigint")
    def match_misspellings(candidates: pa.Array) -> pa.Array:
        term_ids, edit_distances = broadcast_trie.value.nearest(candidates)
        return pa.array(term_ids, mask=edit_distances == 0)

    variants_df = with_struct_fields(
        word_counts_df, F.struct(match_misspellings("word").alias("term")), "term"
    ).filter(F.isnotnull("term"))
    variants_df = materialize(variants_df)
    # Use variants seen exactly once to estimate the probability that an unseen variant is abusive.
    singletons_df = (
        variants_df.filter(F.col("toxic") + F.col("clean") == 1)
        .groupBy("term")
        .agg(F.sum("toxic"), F.count("*"))
    )
    precision = np.full(len(weights), _VARIANT_PRIOR)
    for term_id, toxic_count, total_count in singletons_df.collect():
        precision[term_id] = (toxic_count + _VARIANT_PRIOR * _VARIANT_PRIOR_USES) / (
            total_count + _VARIANT_PRIOR_USES
        )
    allowlist = variants_df.filter(F.col("clean") >= F.col("toxic")).select("word")
    allowlist = collect_bounded(
        allowlist, max_variants, "harmless words near the terms; raise max_variants"
    )
    return Lexicon(weights, precision**2, sorted(row.word for row in allowlist))


def _calibrate(sample: pa.Table) -> list[float]:
    """Fit a logistic regression with damped Newton steps.

    The coefficients are regularised towards the defaults to avoid overfitting when there are few labels.
    """
    prior_weights = np.array(DEFAULT_COEFFICIENTS)
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(prior_weights))
    )
    labels = sample["label"].to_numpy()
    weights = prior_weights
    for _ in range(100):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (probabilities - labels) + _PRIOR_STRENGTH * (
            weights - prior_weights
        )
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + _PRIOR_STRENGTH * np.eye(len(prior_weights))
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / max(np.abs(step).max(), 1)
    return weights.tolist()
