"""Test the compressed trie against sorted arrays, and its scores against a dict-based reference, on synthetic text."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from payrisk.llm import queries, queries_sql
from payrisk.llm.elias_fano import EliasFano, TrieLevel, prefix_keys
from payrisk.llm.language_model import (
    LanguageModel,
    fit_language_model,
    score_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    lowered_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql


@pytest.mark.parametrize(
    ("size", "bound"),
    [(0, 1), (1, 1), (63, 64), (500, 20), (3000, 10**6), (1, 2**62), (900, 2**62)],
)
def test_elias_fano_lookups_match_sorted_array(size, bound):
    rng = np.random.default_rng(size)
    values = np.sort(rng.integers(0, bound, size) >> rng.integers(0, 9, size))
    targets = np.concatenate(
        [values, values + 1, rng.integers(0, bound, 500), [0, 2**62]]
    )
    arrays = EliasFano.encode(values)
    sequence = EliasFano(prefix_keys("values", arrays), "values")

    indices, is_exact_match = sequence.successor(targets)

    assert sequence[np.arange(size)].tolist() == values.tolist()
    assert indices.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()
    encoded_bits = sum(8 * array.nbytes for array in arrays.values())
    assert encoded_bits <= 400 + size * (4.5 + math.log2(1 + bound / max(size, 1)))


def test_trie_level_finds_child_only_under_its_parent():
    children = [(0, 0), (0, 4), (1, 0), (2, 1), (2, 2), (2, 5)]
    probabilities = np.array([1, 0.5, 0.1, 1e-3, 1e-6, 1e-12])
    level = TrieLevel(
        prefix_keys("level", TrieLevel.encode(*np.transpose(children), probabilities)),
        "level",
    )
    lookup_keys = [(parent, label) for parent in range(-1, 3) for label in range(14)]
    expected = [children.index(key) if key in children else -1 for key in lookup_keys]
    assert level.find(*np.transpose(lookup_keys)).tolist() == expected
    assert level.log_values(np.arange(6)) == pytest.approx(
        np.log10(probabilities), rel=0.02
    )


def reference_kneser_ney(train_docs: list[list[str]], discount: float, strength: float):
    """Return a dict-based Kneser-Ney scorer for a text's log10 probability. None is both the start and end token."""

    def trigrams(words):
        return zip([None, None, *words], [None, *words], [*words, None])

    unigram_counts = Counter()
    trigram_counts = defaultdict(Counter)
    continuation_counts = defaultdict(Counter)
    for w1, w2, w3 in (trigram for words in train_docs for trigram in trigrams(words)):
        continuation_counts[w2][w3] += w3 not in trigram_counts[w1, w2]
        trigram_counts[w1, w2][w3] += 1
        unigram_counts[w3] += 1

    def compute_probability(w1, w2, w3):
        prob = (unigram_counts[w3] + 0.5) / (
            unigram_counts.total() + 0.5 * (len(unigram_counts) + 1)
        )
        for counts in (continuation_counts[w2], trigram_counts[w1, w2]):
            backoff_mass = discount * len(counts) + strength
            prob = (max(counts[w3] - discount, 0) + backoff_mass * prob) / (
                counts.total() + strength
            )
        return prob * max(unigram_counts[w3], 0.5) / (unigram_counts[w3] + 0.5)

    return lambda words: sum(
        math.log10(compute_probability(*trigram)) for trigram in trigrams(words)
    )


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    phrases = [
        "the cat",
        "The dog sat",
        "on the mat",
        "the the",
        *(f"w{n}" for n in range(40)),
    ]
    return [
        " ".join(rng.choices(phrases, [30] * 4 + [1] * 40, k=rng.randrange(40)))
        for _ in range(80)
    ]


def test_scores_match_kneser_ney_reference_within_quantisation_error(
    spark, texts, tmp_path
):
    train_texts = [*texts[:60], None]
    eval_texts = [*texts[50:], *EDGE_CASE_TEXTS, "the cat " * 20_000]
    fit_language_model(
        make_documents(spark, train_texts),
        str(tmp_path / "a model"),
        discount=0.7,
        strength=2,
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, eval_texts), "score", "target"
    )
    docs_df = docs_df.union(docs_df.limit(3)).union(docs_df.limit(1).replace(0, None))

    actual = sorted(
        score_documents(
            docs_df, LanguageModel.load(spark, str(tmp_path / "a model"))
        ).collect()
    )

    reference_scorer = reference_kneser_ney(
        list(map(lowered_words, train_texts)), 0.7, 2
    )
    assert [row.score for row in actual] == pytest.approx(
        [reference_scorer(lowered_words(text)) for text in eval_texts], rel=0.03
    )
    assert [row.n_tokens for row in actual] == [
        len(lowered_words(text)) + 1 for text in eval_texts
    ]


def test_counts_are_exact_when_frequent_words_span_shards(spark, texts, tmp_path):
    model = fit_language_model(
        make_documents(spark, texts[:60]), str(tmp_path / "model"), shard_tokens=100
    )
    counts = Counter(
        word for text in texts[:60] for word in [*lowered_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in enumerate(eval_texts := [*texts, "never seen the"]):
        token_counts = [counts[word] for word in [*lowered_words(text), None]]
        expected.append(
            (
                doc_id,
                len(token_counts),
                sum(map(bool, token_counts)),
                sum(math.log10((n + 0.1) / smoothed_total) for n in token_counts),
            )
        )

    assert (model.tokens, model.distinct_tokens) == (counts.total(), len(counts))
    assert len(list(tmp_path.glob("model/shard-*"))) > counts["the"] / 100 > 5
    assert_same_rows(
        score_documents(make_documents(spark, eval_texts), model).drop("score"),
        expected,
    )


def test_scores_are_independent_of_shard_size(spark, texts, tmp_path):
    train_df = make_documents(spark, [*texts[:60], None])
    eval_df = make_documents(
        spark, [*texts, *EDGE_CASE_TEXTS, "never seen the cat", "unheard the unheard"]
    )

    def fit_and_score(shard_tokens):
        model = fit_language_model(
            train_df, str(tmp_path / str(shard_tokens)), shard_tokens=shard_tokens
        )
        return sorted(score_documents(eval_df, model).collect())

    unsharded_scores = fit_and_score(1_000_000)
    # The largest size splits only "the" across shards; the smallest also splits the start-of-text token.
    for shard_tokens in (600, 100, 11):
        assert fit_and_score(shard_tokens) == unsharded_scores


def test_handles_empty_input(spark, tmp_path):
    model = fit_language_model(make_documents(spark, []), str(tmp_path / "model"))
    assert score_documents(make_documents(spark, []), model).count() == 0
    assert_same_rows(
        score_documents(make_documents(spark, ["two words"]), model),
        [(0, 3, 0, 0.0, 0.0)],
    )


def test_query_matches_sql_and_outperforms_unigram_baseline_on_held_out_text(
    spark, medium_dir
):
    rows = queries.language_model_scores(spark, medium_dir).toArrow()
    assert_same_rows(
        rows.drop_columns("score"), run_sql(medium_dir, queries_sql.UNIGRAM_SCORES)
    )
    held_out = rows.filter(rows["held_out"]).to_pandas()
    assert held_out.score.sum() > 0.85 * held_out.base_score.sum()
