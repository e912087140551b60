"""Test the codegen efficiency and correctness of line deduplication's inner loops. All texts are synthetic."""

import random
import re

import pytest
from pyspark.errors import ArithmeticException
from pyspark.sql import functions as F

from payrisk.llm import line_dedup
from payrisk.llm.buckets import cross_component_pairs
from payrisk.llm.line_dedup import LineSimilarity, remove_duplicate_lines
from payrisk.runtime import create_local_df, store_rows
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, make_random_text
from tests.support import assert_same_rows, settings

ANSI_SETTING = "spark.sql.ansi.enabled"
# The JVM interprets methods larger than this many bytes instead of JIT-compiling them.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def generated_code(spark, capsys):
    def explain_codegen(df):
        with settings(
            spark,
            {
                "spark.sql.adaptive.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
            },
        ):
            df.explain("codegen")
        return capsys.readouterr().out

    return explain_codegen


def get_max_method_size(code: str) -> int:
    return max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))


def get_pairs_passing_sketch_filter(spark, pairs, similarity):
    """Assign each pair of lines to its own bucket and return the indices of the pairs that pass the sketch filter."""
    lines_df = create_local_df(
        spark,
        enumerate(line for pair in pairs for line in pair),
        "node bigint, line string",
    )
    members_df = line_dedup._sketches(lines_df, similarity).selectExpr(
        "*",
        "node DIV 2 bucket",
        "0 rank",
        "node component",
        "node - node % 2 main",
        "1 strays",
        "2 count",
    )
    candidates_df = cross_component_pairs(store_rows(members_df)).filter(
        line_dedup._passes_sketch_filter(similarity)
    )
    return candidates_df.selectExpr("left.node DIV 2").distinct()


def test_signatures_compile_without_overflow_checks(spark, generated_code):
    with settings(spark, {ANSI_SETTING: "true"}):
        lines_df = line_dedup._explode_lines(
            make_documents(spark, ["one line\nand another"])
        )
        code = generated_code(line_dedup._signatures(lines_df, LineSimilarity()))
    assert code.count("multiplyExact") == 0
    assert get_max_method_size(code) <= JIT_METHOD_SIZE_LIMIT


def test_bucket_loop_fits_jit_method_size_limit(spark, generated_code):
    candidates_df = get_pairs_passing_sketch_filter(
        spark, [("one line", "and another")], LineSimilarity()
    )
    assert get_max_method_size(generated_code(candidates_df)) <= JIT_METHOD_SIZE_LIMIT


def test_signatures_match_reference_minhash(spark):
    rng = random.Random(7)
    lines_df = line_dedup._explode_lines(
        make_documents(
            spark,
            [
                *EDGE_CASE_TEXTS,
                *(make_random_text(rng, num_words) for num_words in range(1, 60)),
            ],
        )
    )
    shingles_df = (
        lines_df.selectExpr("key", "encode(line, 'UTF-16BE') chars")
        .selectExpr(
            "*", "explode(sequence(1, greatest(length(chars) - 15, 1), 2)) start"
        )
        .selectExpr("key", "bigint(hash(substring(chars, start, 16))) shingle")
    )
    minhashes = [
        F.min(F.pmod(F.col("shingle") * (random.Random(n).getrandbits(31) | 1), 2**32))
        for n in range(32)
    ]
    expected_df = shingles_df.groupBy("key").agg(
        F.array(*(F.xxhash64(F.lit(band), *minhashes[band::8]) for band in range(8)))
    )

    assert_same_rows(
        line_dedup._signatures(lines_df, LineSimilarity()).select("key", "buckets"),
        expected_df,
    )


@pytest.mark.parametrize("tenths", [7, 8, 9])
def test_sketch_filter_accepts_pairs_at_threshold_and_rejects_unrelated_pairs(
    spark, tenths
):
    line = "".join(map(chr, range(0x4E00, 0x5000)))
    pairs_at_threshold = [
        (line[: 7 + tenths * scale], line[: 7 + 10 * scale]) for scale in range(1, 30)
    ]
    candidates_df = get_pairs_passing_sketch_filter(
        spark,
        [*pairs_at_threshold, (line[:200], line[200:400])],
        LineSimilarity(tenths / 10),
    )
    assert_same_rows(candidates_df, [(i,) for i in range(len(pairs_at_threshold))])


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_preserves_session_ansi_setting(spark, ansi):
    with settings(spark, {ANSI_SETTING: ansi}):
        line_dedup._signatures(
            line_dedup._explode_lines(make_documents(spark, ["one line"])),
            LineSimilarity(),
        )
        assert spark.conf.get(ANSI_SETTING) == ansi


def test_upstream_overflow_still_raises_in_ansi_mode(spark):
    with settings(spark, {ANSI_SETTING: "true"}), pytest.raises(ArithmeticException):
        remove_duplicate_lines(
            spark.range(3).selectExpr("id doc_id", f"string(id * {2**62}) text")
        ).collect()
