"""Pipeline from raw documents to packed training sequences: quality filtering, line and document dedup, packing.

Every stage takes the Spark session, the previous stage's output and the warehouse directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.jaccard_join import NgramSimilarity, deduplicate_documents
from payrisk.llm.line_dedup import remove_duplicate_lines
from payrisk.llm.packing import pack_pieces
from payrisk.llm.queries import (
    checksummed_pieces,
    classify_quality,
    evaluate_quality_rules,
    read_corpus_table,
)
from payrisk.llm.rows import WHITESPACE, apply_preserving_columns
from payrisk.runtime import store_rows


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the nearest-neighbour classifier predicts as high quality. Without labels, keep all."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return apply_preserving_columns(
        docs, lambda df: classify_quality(df, labels).filter(F.col("predicted") == 1)
    )


def drop_rule_breakers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null, empty and very short texts are dropped."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return apply_preserving_columns(
        docs, lambda df: evaluate_quality_rules(df, labels).filter("kept")
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and drop documents that become blank as a result.

    ``n_chars`` is recomputed if present. Rows with a null id are dropped, and one row is kept per id.
    """
    has_content = (F.col("n_removed_lines") == 0) | F.col("text").rlike(
        f"[^{WHITESPACE}]"
    )
    deduped = apply_preserving_columns(
        docs, lambda df: remove_duplicate_lines(df).filter(has_content)
    )
    return (
        deduped.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return apply_preserving_columns(
        docs,
        lambda df: deduplicate_documents(df, NgramSimilarity(words=5, threshold=0.8)),
    )


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return document pieces with their token ids and packed positions. A null or empty text becomes one end token."""
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("quality_classifier", drop_poor_documents),
    ("quality_rules", drop_rule_breakers),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result as Parquet to the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store_rows(stage(spark, docs, sf_dir))
    return docs
