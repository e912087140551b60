"""Exact Jaccard similarity self-join of documents on word n-grams, using vertical partitioning.

N-grams are ordered globally by ascending frequency and range-partitioned into fragments of equal total frequency. Each
document's n-gram set is split into one segment per fragment. A pair's overlap is computed per fragment and then summed.
Prefix filtering limits the candidates: only pairs that share n-grams early in the order can reach the threshold.
N-grams are compared by their 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from payrisk.llm.batches import (
    frugal_task,
    hash_words,
    mix_hash,
    positions_in_runs,
    split_words,
    text_slices,
)
from payrisk.llm.buckets import (
    cross_component_pairs,
    leader_pairs,
    drop_singleton_buckets,
    multi_component_members,
)
from payrisk.llm.components import connected_components, with_component
from payrisk.llm.counting import STRIPES, count_buckets
from payrisk.llm.rows import deduplicate_by_id, text_or_empty
from payrisk.operators.joins import lookup, filter_by_batch_keys, salted_lookup
from payrisk.runtime import (
    Materializer,
    broadcast_value,
    scratch_tables,
    repartition_small_input,
    store_rows,
)

# Long documents can share a rare n-gram by chance. For every this many n-grams in a document, extend its prefix by one
# n-gram and require one more prefix match.
_GRAMS_PER_EXTRA_MATCH = 200


@dataclass(frozen=True)
class NgramSimilarity:
    """Join settings. Documents match if their ``words``-word n-gram sets have Jaccard similarity >= ``threshold``.

    The other fields only affect performance. The global order is split into ``fragments`` ranges and is based on
    frequencies from 2^``counter_bits`` counters, which are broadcast. More counters help distinguish rare n-grams in a
    larger corpus.
    """

    words: int = 5
    threshold: float = 0.8
    fragments: int = 8
    counter_bits: int = 22

    def __post_init__(self):
        if self.words < 1 or not 0.01 <= self.threshold <= 1:
            raise ValueError(
                "An n-gram needs at least one word, and the threshold must lie between 0.01 and 1"
            )
        if not 8 <= self.counter_bits <= 28:
            raise ValueError("The counters must number between 2^8 and 2^28")

    @cached_property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)


def group_similar(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest id in its connected component).

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text with fewer than n words yields a single
    n-gram; a null, empty or blank text has no n-grams and no matches. Long texts are never truncated. Rows with a null
    ``doc_id`` are dropped, and duplicate ids are resolved by keeping the greatest text. Other columns are ignored, and
    empty input produces empty output.

    Pairs already known to be connected are skipped, so a cluster of near-duplicates takes linear work.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        join = _FragmentJoin(docs, similarity, materialize)
        components = connected_components(
            join.links(leader_pairs(join.members, materialize, salted_lookup)),
            materialize,
        )
        remaining_pairs = cross_component_pairs(
            multi_component_members(
                join.members, components, materialize, salted_lookup
            )
        )
        components = connected_components(
            materialize(join.links(remaining_pairs)), materialize, components
        )
        labelled = with_component(
            join.sets.drop("prefix"), components, "class_id", "component_id"
        )
        return store_rows(
            labelled.select("doc_id", F.col("size").alias("n_shingles"), "component_id")
        )


def deduplicate_documents(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> DataFrame:
    """Keep the document with the smallest id in each ``group_similar`` component, preserving all columns."""
    representatives = group_similar(docs, similarity).where(
        F.col("doc_id") == F.col("component_id")
    )
    return filter_by_batch_keys(deduplicate_by_id(docs), representatives, "doc_id")


def similar_pairs(
    docs: DataFrame, similarity: NgramSimilarity = NgramSimilarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs rather than just their components. Edge cases are handled as in ``group_similar``.

    Documents with identical n-gram sets form an equivalence class, identified by its smallest id. Returns the matching
    class pairs (``left`` < ``right``, with their ``jaccard`` similarity) and the ``doc_id`` to ``class_id`` mapping.
    """
    with scratch_tables(docs.sparkSession) as materialize:
        join = _FragmentJoin(docs, similarity, materialize)
        empty_components = join.members.select(
            "node", F.col("node").alias("component")
        ).limit(0)
        matches = join.links(
            cross_component_pairs(
                multi_component_members(
                    join.members, empty_components, materialize, salted_lookup
                )
            )
        )
        return store_rows(matches), store_rows(join.sets.select("doc_id", "class_id"))


def _hash_ngrams(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch's n-gram hashes, concatenated in text order, and the n-gram count of each text."""
    words, text_idx = split_words(pc.ascii_lower(texts))
    hashes = hash_words(words)
    lengths = np.bincount(text_idx, minlength=len(texts))
    positions = positions_in_runs(lengths)
    remaining = lengths[text_idx] - positions
    ngrams = hashes
    for offset in range(1, ngram_size):
        ngrams = mix_hash(ngrams) ^ (np.roll(hashes, -offset) * (remaining > offset))
    is_ngram_start = (remaining >= ngram_size) | (positions == 0)
    return ngrams[is_ngram_start], np.bincount(
        text_idx[is_ngram_start], minlength=len(texts)
    )


class _GlobalOrder:
    """Maps n-gram hashes one-to-one to keys that sort by ascending frequency, and stores the fragment boundaries."""

    def __init__(self, docs: DataFrame, similarity: NgramSimilarity):
        self.similarity = similarity
        shift = self.shift = 64 - similarity.counter_bits
        self.places = np.empty(1 << similarity.counter_bits, np.uint32)
        stripes = count_buckets(
            docs,
            lambda texts: _hash_ngrams(texts, similarity.words)[0] >> shift,
            len(self.places),
        )
        # Each stripe is an unbiased sample of the counters, so rank the stripes separately and interleave the ranks.
        weights = np.zeros(len(self.places) // STRIPES, np.int64)
        for stripe, counts in enumerate(stripes):
            by_frequency = np.argsort(counts, kind="stable")
            self.places.reshape(STRIPES, -1)[stripe, by_frequency] = np.arange(
                stripe, len(self.places), STRIPES
            )
            weights += counts[by_frequency]
        weight_cutoffs = (
            np.arange(1, similarity.fragments) * weights.sum() // similarity.fragments
        )
        self.pivots = (
            STRIPES * np.searchsorted(np.cumsum(weights), weight_cutoffs)
        ).astype(np.uint64) << shift

    def sorted_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        ngrams, counts = _hash_ngrams(texts, self.similarity.words)
        keys = (
            self.places[ngrams >> self.shift].astype(np.uint64) << self.shift
            | ngrams & (1 << self.shift) - 1
        )
        for doc_keys in np.split(keys, np.cumsum(counts)[:-1]):
            doc_keys.sort()
            yield np.concatenate(
                [doc_keys[:1], doc_keys[1:][doc_keys[1:] != doc_keys[:-1]]]
            )

    def summary(self, keys: np.ndarray) -> Iterator[tuple]:
        """Yield the set's size, its digest, and the prefix that any similar set must overlap."""
        size = len(keys)
        prefix_length = (
            size
            - math.ceil(self.similarity.ratio * size)
            + size // _GRAMS_PER_EXTRA_MATCH
            + 1
        )
        yield size, xxhash.xxh3_128_digest(keys), keys[:prefix_length].view(np.int64)

    def segments(self, keys: np.ndarray) -> Iterator[tuple]:
        segments = np.split(keys.view(np.int64), np.searchsorted(keys, self.pivots))
        return (
            (fragment, segment)
            for fragment, segment in enumerate(segments)
            if len(segment)
        )


class _FragmentJoin:
    """Holds one join's set summaries (``sets``) and inverted index of shared prefix n-grams (``members``)."""

    def __init__(
        self, docs: DataFrame, similarity: NgramSimilarity, materialize: Materializer
    ):
        self.similarity = similarity
        self.store = materialize
        self.docs = repartition_small_input(
            deduplicate_by_id(
                docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
            )
        )
        self.order = broadcast_value(
            docs.sparkSession, _GlobalOrder(self.docs, similarity)
        )

        sets = materialize(
            self._rows_of(
                self.docs,
                _GlobalOrder.summary,
                "size bigint, digest binary, prefix array<bigint>",
            )
        )
        duplicate_groups = sets.where(F.col("size") > 0).groupBy("digest")
        duplicate_groups = duplicate_groups.agg(
            F.min("doc_id").alias("class_id"), F.count("*").alias("count")
        )
        duplicate_groups = materialize(duplicate_groups.where(F.col("count") > 1))
        sets = lookup(sets, duplicate_groups, "digest", key_counts=duplicate_groups)
        self.sets = sets.select(
            "doc_id",
            "size",
            "prefix",
            F.coalesce("class_id", "doc_id").alias("class_id"),
        )

        unique_sets = self.sets.where(F.col("doc_id") == F.col("class_id"))
        postings = unique_sets.select(
            F.col("doc_id").alias("node"),
            "size",
            F.posexplode("prefix").alias("rank", "bucket"),
        )
        # Negate the rank so the document with the fewest rarer n-grams, most likely the original, is the bucket leader.
        postings = postings.withColumn("rank", -F.col("rank"))
        # Positional filter: drop postings too far into the prefix to match even the bucket's smallest set. Otherwise,
        # documents just below the threshold would each be compared with every member of a near-duplicate cluster.
        position_filter = F.expr(
            f"size + rank >= {self._needed_sql('size + smallest')} - size DIV {_GRAMS_PER_EXTRA_MATCH}"
        )
        self.members = drop_singleton_buckets(
            postings,
            materialize,
            salted_lookup,
            position_filter,
            smallest=F.min("size"),
        )

    def links(self, prefix_matches: DataFrame) -> DataFrame:
        """Return matching pairs (``left``, ``right``, ``jaccard``), given one row per pair and shared prefix n-gram."""
        pairs = self.store(self._candidates(prefix_matches))
        candidate_docs = filter_by_batch_keys(
            self.docs,
            pairs.select(F.explode(F.array("left", "right")).alias("doc_id")),
            "doc_id",
        )
        segments = self.store(
            self._rows_of(
                candidate_docs,
                _GlobalOrder.segments,
                "fragment int, grams array<bigint>",
            )
        )
        pair_fragments = pairs.withColumn(
            "fragment",
            F.explode(F.sequence(F.lit(0), F.lit(self.similarity.fragments - 1))),
        )
        for side in ("right", "left"):
            side_segments = segments.toDF(side, "fragment", f"{side}_grams")
            pair_fragments = salted_lookup(
                pair_fragments,
                side_segments,
                side,
                "fragment",
                key_counts=pairs.groupBy(side).count(),
            )
        partial_overlap = F.array_size(F.array_intersect("left_grams", "right_grams"))
        overlaps = pair_fragments.groupBy("left", "right", "sizes", "needed").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        jaccard = F.col("overlap") / (F.col("sizes") - F.col("overlap"))
        return overlaps.where(F.col("overlap") >= F.col("needed")).select(
            "left", "right", jaccard.alias("jaccard")
        )

    def _candidates(self, prefix_matches: DataFrame) -> DataFrame:
        """Prune candidate pairs with length and positional filters, neither of which causes false negatives.

        If two sets share ``needed`` n-grams, both have at least ``needed - extra`` n-grams remaining at each of their
        first ``extra + 1`` shared n-grams, counting that n-gram itself.
        """
        pairs = prefix_matches.selectExpr(
            "least(left.node, right.node) AS left",
            "greatest(left.node, right.node) AS right",
            "left.size + right.size AS sizes",
            f"{self._needed_sql('left.size + right.size')} AS needed",
            f"least(left.size, right.size) DIV {_GRAMS_PER_EXTRA_MATCH} AS extra",
            "least(left.size + left.rank, right.size + right.rank) AS remaining",
        )
        filtered_pairs = pairs.where(
            F.col("remaining") >= F.col("needed") - F.col("extra")
        )
        match_counts = filtered_pairs.groupBy(
            "left", "right", "sizes", "needed", "extra"
        ).count()
        return match_counts.where(F.col("count") > F.col("extra")).drop(
            "count", "extra"
        )

    def _needed_sql(self, total_size_sql: str) -> str:
        """Return integer SQL for the minimum overlap two sets of this combined size need to reach the threshold."""
        numerator, denominator = self.similarity.ratio.as_integer_ratio()
        return f"(({total_size_sql}) * {numerator} + {numerator + denominator - 1}) DIV {numerator + denominator}"

    def _rows_of(
        self,
        docs: DataFrame,
        build_rows: Callable[..., Iterator[tuple]],
        columns_ddl: str,
    ) -> DataFrame:
        """Apply ``build_rows`` to each document's sorted n-gram set and prepend ``doc_id`` to the resulting rows."""
        order = self.order
        schema = StructType.fromDDL(f"doc_id bigint, {columns_ddl}")
        arrow_schema = to_arrow_schema(schema)

        @frugal_task
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk in text_slices(batch["text"]):
                    sets = zip(
                        batch["doc_id"][chunk].to_pylist(),
                        order.value.sorted_sets(batch["text"][chunk]),
                    )
                    rows = [
                        (doc_id, *row)
                        for doc_id, keys in sets
                        for row in build_rows(order.value, keys)
                    ]
                    if rows:
                        yield pa.record_batch(
                            list(map(list, zip(*rows))), schema=arrow_schema
                        )

        return docs.mapInArrow(process_batches, schema)
