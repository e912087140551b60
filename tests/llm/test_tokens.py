"""Test encoding against tiktoken and tokenizers, and check sequence packing invariants. All texts are synthetic."""

import hashlib
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from payrisk.llm import chunks, queries
from payrisk.llm.bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from payrisk.llm.packing import (
    DocumentTokenizer,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from payrisk.llm.packing_plan import plan_sequences
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_random_text,
    vocabulary_file,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_sql

TEXT_FRAGMENTS = [
    *"    \n\t\r\x1c\x85  　'.,!-19éßж中😀",
    "the",
    "ing",
    "'s",
    "'ll",
    "aaaa",
    "<|endoftext|>",
]


def generate_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(25))) for _ in range(count)
    ]
    return [
        *texts,
        "a" * 30_001,
        "abc" * 3000,
        " " * 999 + "x",
        "=" * 1500,
        make_random_text(rng, 900).replace(" ", ""),
    ]


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file(vocabulary_file("byte_bpe_multi_50k.tiktoken"))


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


class TestBytePairs:
    def test_edge_case_encoding_matches_tiktoken_under_cache_eviction(
        self, codec, monkeypatch
    ):
        monkeypatch.setattr(chunks, "_MAX_CHUNKS", 100)
        texts = generate_edge_case_texts(4000)
        for batch in (texts[:2000], texts[1000:]):
            token_ids = codec.encode(pa.array(batch))
            assert token_ids.to_pylist() == list(
                map(make_tiktoken_encoder(codec.ranks), batch)
            )
            assert codec.decode(token_ids).to_pylist() == [
                text.encode() for text in batch
            ]

    @pytest.mark.parametrize("seed", range(5))
    def test_join_is_associative_with_long_range_merges(self, seed):
        rng = random.Random(seed)
        tokens = sorted(
            {bytes(rng.choices(b"ab", k=rng.randrange(2, 7))) for _ in range(70)}
        )
        rng.shuffle(tokens)
        codec = BytePairCodec(
            {
                token: rank
                for rank, token in enumerate(
                    [*(bytes([b]) for b in range(256)), *tokens]
                )
            }
        )
        reference_encoder = make_tiktoken_encoder(codec.ranks)
        for _ in range(200):
            parts = [
                bytes(rng.choices(b"ab", k=rng.randrange(min_length, 30)))
                for min_length in (0, 0, 7)
            ]
            a, b, c = map(codec.reduce, parts)
            joined = codec.join(codec.join(a, b), c)
            assert joined == codec.join(a, codec.join(b, c))
            assert [codec.ranks[token] for token in joined] == reference_encoder(
                b"".join(parts).decode()
            )

    def test_edge_case_documents_round_trip(self, spark, codec):
        texts = [
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            make_random_text(random.Random(2), 40_000),
        ]
        docs_df = with_conflicting_columns(
            make_documents(spark, texts), "ids", "decoded"
        )
        reference_encoder = make_tiktoken_encoder(codec.ranks)
        decoded_df = decode_documents(encode_documents(docs_df, codec), codec)
        expected = [
            (reference_encoder(text or ""), (text or "").encode()) for text in texts
        ]
        assert_same_rows(decoded_df.select("ids", "decoded"), expected)
        assert encode_documents(docs_df.limit(0), codec).count() == 0

    def test_token_digests_match_tiktoken(self, spark, small_dir, codec):
        expected = []
        reference_encoder = make_tiktoken_encoder(codec.ranks)
        for doc in run_sql(small_dir, "FROM documents").to_pylist():
            token_ids = reference_encoder(doc["text"])
            digests = (
                hashlib.sha256(text.encode()).hexdigest()
                for text in (",".join(map(str, token_ids)), doc["text"])
            )
            expected.append((doc["doc_id"], len(token_ids), *digests))
        assert_same_rows(queries.token_digests(spark, small_dir), expected)


class TestPacking:
    @pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
    def test_token_ids_match_whole_text_encoding(self, name):
        texts = generate_edge_case_texts(2000)
        reference_tokenizer = Tokenizer.from_file(str(vocabulary_file(name)))
        actual = (
            DocumentTokenizer(vocabulary_file(name)).encode(pa.array(texts)).to_pylist()
        )
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            np.frombuffer(token_ids, "<u4").tolist() for token_ids in actual
        ] == expected

    @pytest.mark.parametrize("seed", range(30))
    def test_plan_assigns_each_piece_once_within_capacity(self, seed):
        rng = random.Random(seed)
        histogram = {
            rng.randint(1, 100): rng.choice([1, 7, 10**11])
            for _ in range(rng.randrange(40))
        }
        assigned_counts = Counter()
        for run in plan_sequences(
            histogram, 100, rng.choice([0.1, 1 / 3]), rng.choice([1, 5, 128])
        ):
            assert (
                0
                <= run.free
                == 100 - sum(length * num_pieces for length, num_pieces in run.contents)
            )
            for length, num_pieces in run.contents:
                assigned_counts[length] += run.count * num_pieces
        assert assigned_counts == histogram

    def test_configurations_find_optimum_when_best_fit_is_suboptimal(self):
        histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
        assert [
            sum(run.count for run in plan_sequences(histogram, 100, fraction, 5))
            for fraction in (0.2, 1)
        ] == [900, 1100]

    def test_documents_round_trip_through_packed_sequences(self, spark):
        rng = random.Random(3)
        vocab_path = vocabulary_file("byte_bpe_50k.json")
        texts = [
            *EDGE_CASE_TEXTS,
            *(" the" * n for n in (62, 63, 64, 127)),
            *["tie"] * 40,
        ]
        texts += [make_random_text(rng, num_words) for num_words in range(40)]
        docs_df = with_conflicting_columns(
            make_documents(spark, texts), "length", "ids"
        )
        docs_df = docs_df.union(docs_df.limit(3)).union(
            docs_df.limit(1).replace(0, None)
        )
        packed_df = pack_pieces(
            tokenize_and_split(
                docs_df, DocumentTokenizer(vocab_path), end_id=0, capacity=64
            ),
            capacity=64,
        )

        sequences = {
            row.sequence_id: np.frombuffer(row.ids, "<u4")
            for row in assemble_sequences(packed_df).collect()
        }
        tokens_by_doc = [[] for _ in texts]
        for piece in sorted(packed_df.collect()):
            assert piece.start == len(tokens_by_doc[piece.doc_id]) and (
                piece.piece == 0 or piece.length == 64
            )
            tokens_by_doc[piece.doc_id] += sequences[piece.sequence_id][
                piece.offset : piece.offset + piece.length
            ].tolist()
        reference_tokenizer = Tokenizer.from_file(str(vocab_path))
        assert tokens_by_doc == [
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
            for text in texts
        ]
        assert max(map(len, sequences.values())) == 64

    def test_corpus_sequence_count_is_near_lower_bound(self, spark, medium_dir):
        pieces = (
            queries.packed_pieces(spark, medium_dir)
            .toPandas()
            .sort_values(["sequence_id", "offset"])
        )
        assert (
            pieces.groupby("sequence_id").length.cumsum()
            == pieces.offset + pieces.length
        ).all()
        assert (pieces.offset + pieces.length).max() == 2048
        assert pieces.sequence_id.nunique() <= pieces.length.sum() / 2048 * 1.005
        piece = pieces[pieces.piece > 0].iloc[0]
        text = run_sql(medium_dir, f"FROM documents WHERE doc_id = {piece.doc_id}")[
            "text"
        ][0].as_py()
        token_ids = np.array(
            [
                *Tokenizer.from_file(str(vocabulary_file("byte_bpe_50k.json")))
                .encode(text)
                .ids,
                0,
            ],
            "<u4",
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length]
        )
