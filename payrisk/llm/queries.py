"""Queries that run each corpus operator on a full table in a warehouse directory.

The tables are ``documents`` (doc_id, text, …), ``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id,
embedding, label). Vocabulary files are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
environment variable.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.bpe import BytePairCodec, encode_and_decode
from payrisk.llm.embedding_dedup import find_near_duplicates
from payrisk.llm.jaccard_join import NgramSimilarity, group_similar
from payrisk.llm.language_model import fit_language_model, score_documents
from payrisk.llm.line_dedup import remove_duplicate_lines
from payrisk.llm.packing import DocumentTokenizer, tokenize_and_split, pack_pieces
from payrisk.llm.quality_classifier import fit_quality_classifier, score_quality
from payrisk.llm.quality_rules import apply_quality_rules, fit_log_ratios
from payrisk.llm.toxicity import fit_toxicity_model, score_toxicity
from payrisk.operators.joins import lookup
from payrisk.runtime import create_scratch_dir, store_rows
from payrisk.sources.tables import table_path


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the fold held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def _vocabulary_file(name: str, tokenizer_dir: str | None) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or name it in TOKENIZER_DIR"
        )
    return Path(directory) / name


def classify_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with a nearest-neighbour classifier trained on a 75% split of the labels."""
    return score_quality(
        docs, fit_quality_classifier(docs, labels.filter(~_is_held_out(4, 2)))
    )


def evaluate_quality_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply the quality rules, using documents labelled ``quality = 1`` as the trusted text."""
    trusted_ids = (
        labels.filter(F.col("quality") == 1)
        .select("doc_id", F.lit(True).alias("is_good"))
        .distinct()
    )
    flagged_docs = lookup(
        docs.select("doc_id", "text"), store_rows(trusted_ids), "doc_id"
    )
    return apply_quality_rules(docs, fit_log_ratios(flagged_docs, F.col("is_good")))


def checksummed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents, each terminated by id 0, into pieces of at most 2,048 tokens and add a CRC-32 of their ids."""
    tokenizer = DocumentTokenizer(_vocabulary_file("byte_bpe_50k.json", tokenizer_dir))
    return tokenize_and_split(docs, tokenizer, end_id=0).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    scored = classify_quality(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id", _is_held_out(4, 2).alias("held_out"), "score", "predicted"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        checksummed_pieces(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    return remove_duplicate_lines(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and are linked by a cosine similarity of at least 0.98."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and matched terms, training on an 80% split of the labels."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(5, 0)
    model = fit_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "terms"
    )


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least 0.9 on three-word shingles."""
    return group_similar(
        read_corpus_table(spark, data_dir), NgramSimilarity(words=3, threshold=0.9)
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        _vocabulary_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return encode_and_decode(read_corpus_table(spark, data_dir), codec).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rule_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, similarity to trusted text, and filter result."""
    results = evaluate_quality_rules(
        read_corpus_table(spark, data_dir), read_corpus_table(spark, data_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select("doc_id", *count_columns, "base_failed", "kept", "log_ratio")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on a 90% split of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_held_out(10, 0)
    model = fit_language_model(
        docs.filter(~held_out), f"{create_scratch_dir(spark, 'language')}/model"
    )
    counts = (
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
    )
    return score_documents(docs, model).select(
        "doc_id", held_out.alias("held_out"), *counts, "base_score", "score"
    )
