"""Test quality and toxicity filters on held-out data and worked examples. Junk text and insults are synthetic."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from payrisk.llm import queries, queries_sql
from payrisk.llm.levenshtein import TermTrie, allowed_edits
from payrisk.llm.quality_classifier import (
    fit_quality_classifier,
    score_quality,
    term_vectors,
)
from payrisk.llm.quality_rules import apply_quality_rules, fit_log_ratios
from payrisk.llm.toxicity import (
    Lexicon,
    ToxicityModel,
    fit_toxicity_model,
    score_toxicity,
)
from payrisk.runtime import create_local_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_same_rows, column, compute_pairwise_auc, run_sql


def make_labels(spark, label_rows, label_col):
    return create_local_df(spark, label_rows, f"doc_id bigint, {label_col} int")


def collect_holdout_rows(spark, query, data_dir):
    labels_df = queries.read_corpus_table(spark, data_dir, "labels")
    return query(spark, data_dir).where("held_out").join(labels_df, "doc_id").toPandas()


class TestNeighbourVote:
    def test_held_out_accuracy(self, spark, medium_dir):
        rows = collect_holdout_rows(spark, queries.quality_scores, medium_dir)
        assert compute_pairwise_auc(rows.quality, rows.score) > 0.98
        assert (rows.predicted == rows.quality).mean() > 0.97

    def test_scores_match_weighted_knn_vote_including_edge_cases(self, spark):
        rng = random.Random(1)
        texts = [
            make_random_text(rng, 30).replace(" ", " | " if n % 3 == 0 else " ")
            for n in range(40)
        ]
        label_rows = [(n, int(n % 3 > 0)) for n in range(30)] + [
            (30, 0),
            (30, 1),
            (31, None),
            (None, 1),
            (0, 0),
            (999, 1),
        ]
        texts += [*EDGE_CASE_TEXTS, make_random_text(rng, 30_000)]
        docs_df = with_conflicting_columns(
            make_documents(spark, texts), "label", "score"
        )
        docs_df = docs_df.union(docs_df)

        model = fit_quality_classifier(
            docs_df, make_labels(spark, label_rows, "quality"), neighbours=14
        )
        scored_df = score_quality(docs_df, model)

        expected_scores = []
        for latent_vector in (
            term_vectors(pa.array(text or "" for text in texts)) @ model.axes
        ):
            votes = sorted(
                zip((model.examples @ latent_vector).clip(min=0), model.labels),
                reverse=True,
            )[:14]
            total_weight = sum(weight for weight, _ in votes)
            expected_scores.append(
                sum(weight * label for weight, label in votes) / total_weight
                if total_weight
                else 2 / 3
            )
        assert len(model.labels) == 30
        expected_rows = [
            (doc_id, float(score), int(score >= 0.7), "mine")
            for doc_id, score in enumerate(expected_scores)
        ]
        assert_same_rows(
            scored_df.select("doc_id", "score", "predicted", "label"), expected_rows * 2
        )

    def test_caps_training_sample_and_keeps_all_documents_when_labels_are_empty(
        self, spark
    ):
        docs_df = make_documents(spark, map(str, range(50)))
        labels_df = make_labels(spark, [(n, 0) for n in range(50)], "quality")
        assert (
            len(fit_quality_classifier(docs_df, labels_df, max_examples=8).labels) == 8
        )
        assert set(
            column(
                score_quality(
                    docs_df, fit_quality_classifier(docs_df, labels_df.limit(0))
                ),
                "score",
                "doc_id",
            )
        ) == {1}


class TestRules:
    @staticmethod
    def measured(text):
        words = split_on_whitespace(text)
        lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
        offsets_by_ngram = {}
        for i in range(len(words) - 4):
            offsets_by_ngram.setdefault(tuple(words[i : i + 5]), []).append(i)
        n_repeat_words = len(
            {
                i + j
                for offsets in offsets_by_ngram.values()
                if len(offsets) > 1
                for i in offsets
                for j in range(5)
            }
        )
        n_symbols = sum(char in "#*$%&|<>" for char in text or "")
        base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
        return (
            len(words),
            len("".join(words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeat_words,
            base_failed,
        )

    def test_counts_match_python_reference(self, spark):
        rng = random.Random(2)
        texts = [
            "".join(rng.choices("ab#  \n", k=rng.randrange(300))) for _ in range(200)
        ]
        text_at_threshold = " ".join([*"abcde", *map(str, range(40)), *"abcde"])
        texts += [
            *EDGE_CASE_TEXTS,
            text_at_threshold,
            "la " * 20_000,
            make_random_text(rng, 20_000),
            "x\n \n \nx\nx \n<*>",
        ]
        docs_df = with_conflicting_columns(
            make_documents(spark, texts), "n_words", "kept"
        )

        result_df = apply_quality_rules(
            docs_df.union(docs_df.withColumn("doc_id", F.lit(None))), [0.0]
        )

        expected = [
            (*self.measured(text), not self.measured(text)[-1], "mine")
            for text in texts
        ]
        count_cols = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ]
        assert_same_rows(
            result_df.select(*count_cols, "base_failed", "kept", "_record0"),
            expected * 2,
        )

    def test_query_matches_sql_and_keeps_good_documents_without_python_udfs(
        self, spark, medium_dir, capsys
    ):
        result_df = queries.quality_rule_results(spark, medium_dir)
        result_df.explain()
        assert "Python" not in capsys.readouterr().out
        rows = result_df.toArrow()
        assert_same_rows(
            rows.drop_columns(["kept", "log_ratio"]),
            run_sql(medium_dir, queries_sql.TEXT_COUNTS),
        )
        rows = rows.to_pandas().merge(run_sql(medium_dir, "FROM labels").to_pandas())
        assert rows.kept[(rows.quality == 1) & ~rows.base_failed].all()
        assert rows.kept[rows.quality == 0].mean() < 0.1

    def test_log_ratios_match_worked_example_and_are_zero_without_trusted_text(
        self, spark
    ):
        raw_df = make_documents(spark, ["good", "good", "bad", None])
        # With add-one smoothing over 1,024 buckets, "good" has 3 of 1,030 raw counts and 2 of 4 trusted counts.
        log_ratios = fit_log_ratios(
            raw_df, F.col("doc_id") < 2, buckets=1024, smoothing=1 / 1024
        )
        assert sorted(set(log_ratios)) == pytest.approx(
            [math.log(1 / 5), math.log((2 * 1030 / 3 + 1) / 5)], abs=1e-6
        )
        assert set(fit_log_ratios(raw_df, F.lit(False))) == {0}


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


class TestToxicity:
    def test_levenshtein_automata_match_brute_force_edit_distance(self):
        rng = random.Random(3)
        terms = [
            *dict.fromkeys(
                "".join(rng.choices("abé", k=rng.randrange(2, 11))) for _ in range(40)
            ),
            "a" * 60,
        ]
        words = [
            "".join(rng.choices("abé😀", [4, 4, 4, 1], k=rng.randrange(13)))
            for _ in range(1200)
        ]
        words += ["a" * length for length in (57, 58, 62, 63, 500)]
        expected = []
        for word in words:
            distances = [
                (edit_distance(word, term), i, min(len(word), len(term)))
                for i, term in enumerate(terms)
            ]
            matches = [
                (edits, i)
                for edits, i, length in distances
                if edits <= allowed_edits(length)
            ]
            expected.append(min(matches, default=(0, -1)))
        actual_indices, actual_edits = TermTrie(terms).nearest(pa.array(words))
        assert list(zip(actual_edits, actual_indices)) == expected
        assert {edits for edits, _ in expected} == {0, 1, 2}

    def test_flags_misspelled_abuse_but_not_quoted_terms(self, spark):
        filler = make_random_text(random.Random(4), 20_000)
        expected_predictions = {
            "You worthless idiot!": 1,
            "you w0rthles id*ot": 1,
            "They called me a “worthless idiot” and I reported it.": 0,
            'The word "idiot" is old.': 0,
            'A stray " does not excuse you, idiot': 1,
            "Your idiom is odd.": 0,
            f"{filler} you worthless idiot": 1,
            filler: 0,
            **dict.fromkeys(EDGE_CASE_TEXTS, 0),
        }
        model = ToxicityModel(Lexicon({"idiot": 1, "worthless": 1}, harmless=["idiom"]))
        scored_df = score_toxicity(
            with_conflicting_columns(
                make_documents(spark, [*expected_predictions] * 2), "score", "evidence"
            ),
            model,
        )
        assert_same_rows(
            scored_df.select("text", "predicted"), [*expected_predictions.items()] * 2
        )
        assert column(scored_df, "terms", "doc_id")[1] == ["idiot", "worthless"]

    def test_learns_toxic_terms_without_false_positives_from_duplicate_documents(
        self, spark
    ):
        rng = random.Random(5)
        texts = [
            f"{make_random_text(rng, 20)} {'snollygoster' * (n % 8 == 0)} {make_random_text(rng, 20)}"
            for n in range(200)
        ]
        texts += ["innocent snollygoster bystanders"] * 100
        label_rows = [(n, int("snolly" in text)) for n, text in enumerate(texts)] + [
            (None, 1),
            (1, None),
        ]
        model = fit_toxicity_model(
            make_documents(spark, [*texts, None]),
            make_labels(spark, [*label_rows, (300, 1)], "toxic"),
        )
        assert model.lexicon.terms[0] == "snollygoster"
        assert not {"innocent", "bystanders"} & set(model.lexicon.terms)

    @pytest.mark.parametrize("size", [300, 6000])
    def test_learns_rare_terms_from_small_and_large_vocabularies(self, spark, size):
        # Synthetic data: each text has 50 unique words, and every tenth text has an insult that occurs in three texts.
        insults = {n: f"blorf{n // 30}" for n in range(0, size, 10)}
        rng = random.Random(6)
        texts = [
            f"{insults.get(n, '')} "
            + " ".join(rng.randbytes(6).hex() for _ in range(50))
            for n in range(size)
        ]
        labels_df = make_labels(
            spark, [(n, int(n in insults)) for n in range(size)], "toxic"
        )
        terms = set(
            fit_toxicity_model(make_documents(spark, texts), labels_df).lexicon.terms
        )
        assert terms <= set(insults.values())
        # Occurrences whose context hashes collide count only once, so a few insults lack enough support.
        assert len(terms) >= 0.9 * size / 30

    def test_oversized_lexicon_raises_instead_of_truncating(self, spark):
        # Two synthetic insults and two harmless words with similar spellings.
        words = ["blorfhead", "snarfwit", "blorfheap", "snarfkit"]
        docs_df = make_documents(
            spark, [f"a{n} {words[n % 4]} b{n}" for n in range(120)]
        )
        labels_df = make_labels(
            spark, [(n, int(n % 4 < 2)) for n in range(120)], "toxic"
        )
        for limit_name in ("max_terms", "max_variants"):
            with pytest.raises(ValueError, match=limit_name):
                fit_toxicity_model(docs_df, labels_df, **{limit_name: 1})
        lexicon = fit_toxicity_model(
            docs_df, labels_df, max_terms=2, max_variants=2
        ).lexicon
        assert sorted(lexicon.terms) + lexicon.harmless.to_pylist() == words

    def test_handles_empty_input(self, spark):
        model = fit_toxicity_model(
            make_documents(spark, []), make_labels(spark, [], "toxic")
        )
        assert score_toxicity(make_documents(spark, []), model).count() == 0
        assert (
            score_toxicity(make_documents(spark, ["anything"]), model).first().predicted
            == 0
        )

    def test_held_out_accuracy(self, spark, data_root):
        rows = collect_holdout_rows(
            spark, queries.toxicity_scores, str(data_root / "sf0.1")
        )
        assert compute_pairwise_auc(rows.toxic, rows.score) > 0.95
        assert (
            2
            * (rows.predicted & rows.toxic).sum()
            / (rows.predicted.sum() + rows.toxic.sum())
            > 0.9
        )
