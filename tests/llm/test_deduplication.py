"""Test line, document and embedding deduplication against brute-force pairwise comparison. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from payrisk.llm import buckets, embedding_dedup
from payrisk.llm.components import connected_components
from payrisk.llm.embedding_dedup import find_near_duplicates
from payrisk.llm.jaccard_join import NgramSimilarity, group_similar, similar_pairs
from payrisk.llm.line_dedup import LineSimilarity, remove_duplicate_lines
from payrisk.llm.rows import WHITESPACE
from payrisk.runtime import create_local_df, scratch_tables
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    apply_random_edits,
    lowered_words,
    make_random_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import INF, NAN, assert_same_rows


def make_near_duplicates(rng: random.Random) -> list[str]:
    """Generate near-duplicate clusters around the similarity threshold, plus an edit chain with dissimilar ends."""
    texts = []
    for length, num_copies in [(12, 4), (40, 25), (70, 12), (450, 6)]:
        original = make_random_text(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(2 + length // 15))
            for _ in range(num_copies)
        ]
    texts.append(make_random_text(rng, 90))
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    return texts


def make_documents_with_edge_case_ids(spark, texts):
    """Build documents from the texts, adding a null ID, a duplicate row and a duplicate ID with empty text."""
    edge_case_df = create_local_df(
        spark, [(None, texts[0]), (0, texts[0]), (1, "")], "doc_id bigint, text string"
    )
    return make_documents(spark, texts).union(edge_case_df)


def test_connected_components_handles_long_path_and_star_graphs(spark):
    path_nodes = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((999, node) for node in range(500, 600)),
        (700, 700),
    ]
    with scratch_tables(spark) as store:
        components_df = connected_components(
            create_local_df(spark, edges, "left bigint, right bigint"), store
        )
        assert dict(components_df.collect()) == dict.fromkeys(
            range(1, 200), 0
        ) | dict.fromkeys([*range(501, 600), 999], 500)


def test_large_bucket_yields_only_cross_component_pairs_without_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(buckets, "TILE_MEMBERS", 3)
    members_df = spark.range(40).selectExpr("0L AS bucket", "id AS node", "0 AS rank")
    component_ids = {
        node: 0 if node < 33 else node - node % 2 * (node > 33) for node in range(40)
    }
    components_df = create_local_df(
        spark, component_ids.items(), "node bigint, component bigint"
    )
    with scratch_tables(spark) as store:
        pairs_df = buckets.cross_component_pairs(
            buckets.multi_component_members(members_df, components_df, store)
        )
        actual_df = pairs_df.select(
            F.least("left.node", "right.node"), F.greatest("left.node", "right.node")
        )
        assert_same_rows(
            actual_df,
            [
                (a, b)
                for a, b in combinations(range(40), 2)
                if component_ids[a] != component_ids[b]
            ],
        )


class TestLines:
    def test_keeps_first_line_of_each_component(self, spark, join_mode):
        rng = random.Random(2)
        lines = make_near_duplicates(rng) + [
            make_random_text(rng, 9) for _ in range(30)
        ]
        lines += ["Share this"] * 40 + ["", " ", " short", "short\r"]
        rng.shuffle(lines)
        long_line = make_random_text(rng, 6000)
        texts = ["\n".join(lines[i : i + 4]) for i in range(0, len(lines), 4)]
        texts += [*EDGE_CASE_TEXTS, long_line, long_line + " é", "ab" * 40, "ab" * 900]
        similarity = LineSimilarity(bands=16, band_rows=2)

        lines_by_key = {
            (doc_id, n): line
            for doc_id, text in enumerate(texts)
            for n, line in enumerate((text or "").split("\n"))
        }
        trimmed = {
            key: line.strip(WHITESPACE)
            for key, line in lines_by_key.items()
            if line.strip(WHITESPACE)
        }
        shingles = {
            key: {line[i : i + 8] for i in range(max(len(line) - 7, 1))}
            for key, line in trimmed.items()
        }
        edges = [
            (a, b)
            for a, b in combinations(shingles, 2)
            if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
        ]
        duplicate_keys = {
            key
            for key, root in reference_connected_components(shingles, edges).items()
            if key != root
        }
        assert len(duplicate_keys) > len(trimmed) - len(set(trimmed.values())) + 20
        expected = []
        for doc_id, text in enumerate(texts):
            retained_lines = [
                line
                for key, line in lines_by_key.items()
                if key[0] == doc_id and key not in duplicate_keys
            ]
            expected.append(
                (
                    doc_id,
                    text and "\n".join(retained_lines),
                    sum(key[0] == doc_id for key in duplicate_keys),
                    "mine",
                    "mine",
                )
            )

        deduplicated_df = remove_duplicate_lines(
            with_conflicting_columns(
                make_documents_with_edge_case_ids(spark, texts), "line", "_removed0"
            ),
            similarity,
        )

        assert_same_rows(
            deduplicated_df.select(
                "doc_id", "text", "n_removed_lines", "_removed0", "`a.b`"
            ),
            expected,
        )

    def test_default_bands_have_high_recall_just_above_threshold(self, spark):
        rng = random.Random(3)
        prefixes = [
            "".join(rng.choices("abcdefghijklmnopé ", k=97)).join("<>")
            for _ in range(300)
        ]
        # Each pair shares 92 of 112 shingles.
        docs_df = make_documents(
            spark, [f"{prefix}0123456789\n{prefix}ABCDEFGHIJ" for prefix in prefixes]
        )
        assert (
            remove_duplicate_lines(docs_df).filter("n_removed_lines = 1").count()
            >= 0.97 * 300
        )

    def test_default_bands_reach_theoretical_recall_on_short_lines(self, spark):
        rng, texts = random.Random(6), []
        # (Length of the shorter line, extra characters in the longer line), giving similarities from 0.8 to 0.92.
        cases = [(11, 1), (12, 1), (15, 2), (16, 1), (19, 1), (23, 4), (31, 6), (34, 6)]
        for length, extra_chars in cases:
            lines = (
                "".join(rng.choices("abcdefghijklmnopé", k=length + extra_chars))
                for _ in range(1000)
            )
            texts += [f"{line[:length]}\n{line}" for line in lines]

        deduplicated_df = remove_duplicate_lines(make_documents(spark, texts))

        matches_by_length = dict(
            deduplicated_df.filter("n_removed_lines = 1")
            .groupBy(F.length("text"))
            .count()
            .collect()
        )
        for length, extra_chars in cases:
            expected_misses = (
                1000 * (1 - ((length - 7) / (length - 7 + extra_chars)) ** 4) ** 8
            )
            assert (
                1000 - matches_by_length[length]
                <= expected_misses + 3 * expected_misses**0.5 + 1
            ), sorted(matches_by_length.items())

    def test_removes_near_duplicates_with_few_distinct_shingles(self, spark):
        pairs = [
            ("All rights reserved", "All rights reserved!"),
            ("Home | Shop | " * 90 + "#", "Home | Shop | " * 3),
        ]
        deduplicated_df = remove_duplicate_lines(
            make_documents(spark, map("\n".join, pairs))
        )
        assert_same_rows(
            deduplicated_df,
            [(doc_id, first_line, 1) for doc_id, (first_line, _) in enumerate(pairs)],
        )


class TestJaccardJoin:
    @staticmethod
    def brute_force(texts, ngram_size: int, threshold_pct: int):
        ngram_sets = []
        for words in map(lowered_words, texts):
            ngram_sets.append(
                {
                    tuple(words[i : i + ngram_size])
                    for i in range(max(len(words) - ngram_size + 1, bool(words)))
                }
            )
        pairs = (
            (a, b) for a, b in combinations(range(len(ngram_sets)), 2) if ngram_sets[a]
        )
        return ngram_sets, [
            (a, b)
            for a, b in pairs
            if 100 * len(ngram_sets[a] & ngram_sets[b])
            >= threshold_pct * len(ngram_sets[a] | ngram_sets[b])
        ]

    @pytest.fixture
    def texts(self):
        rng = random.Random(4)
        boilerplate = make_random_text(rng, 60)
        long_text = make_random_text(rng, 8000)
        pair_at_threshold = [
            " ".join(f"w{n}" for n in range(length)) for length in (11, 12)
        ]
        boilerplate_texts = [
            f"{boilerplate} {make_random_text(rng, rng.randrange(30))}"
            for _ in range(20)
        ]
        edge_cases = [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "ONE",
            "one TWO",
            "é",
            "É",
            "la " * 50,
            "la la la la la",
        ]
        return [
            *make_near_duplicates(rng),
            *boilerplate_texts,
            long_text,
            apply_random_edits(rng, long_text, 60),
            *pair_at_threshold,
            *edge_cases,
        ]

    def test_groups_match_brute_force(self, spark, texts, join_mode):
        ngram_size, threshold_pct = (3, 90) if join_mode == "broadcast" else (5, 80)
        ngram_sets, edges = self.brute_force(texts, ngram_size, threshold_pct)
        component_ids = reference_connected_components(range(len(texts)), edges)

        groups_df = group_similar(
            with_conflicting_columns(
                make_documents_with_edge_case_ids(spark, texts), "size"
            ),
            NgramSimilarity(ngram_size, threshold_pct / 100),
        )

        assert_same_rows(
            groups_df,
            [
                (doc_id, len(ngrams), component_ids[doc_id])
                for doc_id, ngrams in enumerate(ngram_sets)
            ],
        )

    def test_similar_pairs_returns_all_matches_between_distinct_sets(
        self, spark, texts
    ):
        ngram_sets, edges = self.brute_force(texts, 2, 70)
        canonical_ids = [
            ngram_sets.index(ngrams) if ngrams else doc_id
            for doc_id, ngrams in enumerate(ngram_sets)
        ]
        canonical_edges = [
            (a, b) for a, b in edges if (canonical_ids[a], canonical_ids[b]) == (a, b)
        ]

        pairs_df, members_df = similar_pairs(
            make_documents(spark, texts),
            NgramSimilarity(2, 0.7, fragments=3, counter_bits=8),
        )

        assert_same_rows(
            pairs_df,
            [
                (
                    a,
                    b,
                    len(ngram_sets[a] & ngram_sets[b])
                    / len(ngram_sets[a] | ngram_sets[b]),
                )
                for a, b in canonical_edges
            ],
        )
        assert_same_rows(members_df, enumerate(canonical_ids))


class TestEmbeddings:
    SCHEMA = "vec_id bigint, embedding array<double>, label int"

    @pytest.mark.parametrize("block_rows", [40, 700])
    def test_near_duplicates_match_brute_force(self, spark, block_rows):
        rng = np.random.default_rng(5)
        vectors = rng.normal(size=(1200, 5)) * [5, 3, 2, 1, 1]
        vectors[:400] = vectors[0] + rng.normal(size=(400, 5)) * 0.3
        vectors[400:450], vectors[450] = vectors[500], 3 * vectors[500]
        labels = (rng.random(1200) < 0.2).astype(int)
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        adjacency = (
            (unit_vectors @ unit_vectors.T >= 0.98)
            & (labels[:, None] == labels)
            & ~np.eye(1200, dtype=bool)
        )
        component_ids = reference_connected_components(
            range(1200), np.argwhere(adjacency).tolist()
        )
        expected = [
            (
                vec_id,
                int(adjacency[vec_id].sum()),
                component_ids[vec_id],
                component_ids[vec_id] == vec_id,
            )
            for vec_id in range(1200)
        ]

        invalid_vectors = [None, [], [0.0] * 5, [1.0, None], [1.0, NAN], [1.0, INF]]
        unmatched_rows = [
            *((vector, 0) for vector in invalid_vectors * 2),
            ([1.0], None),
            ([1.0], None),
            (vectors[0, :4].tolist(), 0),
        ]
        extreme_rows = [([1e300, 1e300], 0), ([1e-300, 1e-300], 0)]
        rows = [
            (vec_id, *fields)
            for vec_id, fields in enumerate(
                [
                    *zip(vectors.tolist(), labels.tolist()),
                    *extreme_rows,
                    *unmatched_rows,
                ]
            )
        ]
        expected += [
            (1200, 1, 1200, True),
            (1201, 1, 1200, False),
            *((vec_id, 0, vec_id, True) for vec_id, *_ in rows[1202:]),
        ]
        embeddings_df = with_conflicting_columns(
            create_local_df(spark, [*rows, rows[7], (None, *rows[0][1:])], self.SCHEMA),
            "digest",
            "kept",
        )

        assert_same_rows(
            find_near_duplicates(embeddings_df, block_rows=block_rows), expected
        )

    def test_prunes_distant_block_pairs(self, spark):
        points_df = spark.range(2000).selectExpr(
            "id DIV 10 AS block", "0L AS space", "array(id / 1000) AS place"
        )
        with scratch_tables(spark) as store:
            pairs_df = embedding_dedup._candidate_block_pairs(
                points_df, 1, 0.015, store
            )
            assert_same_rows(
                pairs_df,
                [(a, b) for a in range(200) for b in range(a, min(a + 3, 200))],
            )

    def test_handles_empty_input(self, spark):
        assert (
            find_near_duplicates(create_local_df(spark, [], self.SCHEMA)).count() == 0
        )
