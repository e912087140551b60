"""Remove lines that repeat, exactly or nearly, anywhere in a corpus. Built-in functions only.

Distinct lines get MinHash signatures of their character shingles. Lines that agree on a whole band are compared by
exact Jaccard similarity, the verified links are united, and the first line of each component stays.
"""

from __future__ import annotations

import operator
import random
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payrisk.functions.binding import bind_once
from payrisk.functions.numeric import sum_columns
from payrisk.llm.buckets import (
    cross_component_pairs,
    leader_pairs,
    drop_singleton_buckets,
    multi_component_members,
)
from payrisk.llm.components import connected_components, with_component
from payrisk.llm.rows import WHITESPACE, deduplicate_by_id
from payrisk.operators.joins import (
    lookup,
    filter_by_batch_keys,
    salted_lookup,
    unique_column_name,
)
from payrisk.runtime import (
    Materializer,
    scratch_tables,
    repartition_small_input,
    store_rows,
    wrapping_arithmetic,
)

# A fixed-width encoding reaches any character in constant time. Verification uses UTF-32. Signatures use UTF-16, which
# halves the bytes to hash and only makes the shingles around a character such as an emoji shorter.
_CHAR_BYTES, _UNIT_BYTES = 4, 2
# One generated row hashes this many shingles, which share the cost of updating the aggregate.
_SHINGLES_PER_ROW = 16
_SKETCH_WORDS = 16
_SIGN_BIT = -(2**31)
# Keeps rounding from rejecting a pair that lies exactly on the threshold.
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class LineSimilarity:
    """Lines are alike if their sets of ``shingle_chars``-character shingles reach the Jaccard ``threshold``.

    A pair of similarity s is compared with probability 1 − (1 − s^band_rows)^bands. By default that is 98.5 % at
    0.8 and 99.98 % at 0.9. Longer shingles or bands mean fewer chance meetings in a larger corpus.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 8
    band_rows: int = 4

    def __post_init__(self):
        if self.bands * self.band_rows not in (2, 4, 8, 16, 32, 64):
            raise ValueError(
                "The bands together must have a power of two of rows, from 2 to 64"
            )


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the documents without the lines of ``find_duplicate_lines``, and their number as ``n_removed_lines``.

    A document that loses nothing keeps its text unchanged, be it null; one that loses every line has an empty text.
    Other columns pass through, except one named ``n_removed_lines``. Rows without a ``doc_id`` are left out, and of
    rows that share one, the greatest text stands for all. An empty table gives an empty table.
    """
    docs = deduplicate_by_id(docs)
    name = unique_column_name(docs, "removed")
    removed = F.coalesce(name, F.array().cast("array<int>"))

    def kept(lines: Column) -> Column:
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
        return F.array_join(F.transform(numbers, lambda number: lines[number]), "\n")

    text = F.when(F.isnull(name), F.col("text")).otherwise(
        bind_once(F.split("text", "\n"), kept)
    )
    marked = lookup(
        docs,
        _duplicate_lines(docs, similarity).withColumnRenamed("line_numbers", name),
        "doc_id",
    )
    return marked.withColumns(
        {"text": text, "n_removed_lines": F.size(removed).cast("long")}
    ).drop(name)


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """``doc_id`` and sorted ``line_numbers`` (from 0) of all lines but the first of their component.

    First means the least ``doc_id``, then the earliest line. Lines end at ``\\n`` and compare without surrounding
    white space; blank ones are never duplicates. A line shorter than a shingle matches only its exact copies. Lines
    of any length are compared whole. Missing and repeated ids are treated as in ``remove_duplicate_lines``.
    """
    return _duplicate_lines(deduplicate_by_id(docs), similarity)


def _duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    lines = _explode_lines(repartition_small_input(docs.select("doc_id", "text")))
    with scratch_tables(docs.sparkSession) as store:
        distinct = store(_signatures(lines, similarity))
        # The most copied line of a bucket is the likeliest original of the others, so it leads.
        entries = distinct.select(
            F.explode("buckets").alias("bucket"), "node", F.col("count").alias("rank")
        )
        members = drop_singleton_buckets(entries, store)
        occurrences = store(_occurrences(lines, distinct, members, store))
        texts = store(
            occurrences.filter(F.isnotnull("line")).select("node", "line").distinct()
        )

        leader_links = _filter_similar_pairs(
            leader_pairs(members, store), texts, similarity, store
        )
        components = connected_components(leader_links, store)
        # In a bucket of two, the leader has met the only other member already.
        unsettled = multi_component_members(members, components, store).filter(
            F.col("count") > 2
        )
        sketches = store(
            _sketches(filter_by_batch_keys(texts, unsettled, "node"), similarity)
        )
        rest = cross_component_pairs(lookup(unsettled, sketches, "node")).filter(
            _passes_sketch_filter(similarity)
        )
        components = connected_components(
            store(_filter_similar_pairs(rest, texts, similarity, store)),
            store,
            components,
        )
        return store_rows(
            _collect_duplicate_line_numbers(
                with_component(occurrences.drop("line"), components, "node"), store
            )
        )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """The lines that are not blank, identified by two hashes, ``key`` and ``check``."""
    lines = docs.select(
        "doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line = F.col("line")
    # Trimming a set of characters walks the whole line, so it is left to the few lines that need it.
    is_padded = reduce(
        operator.or_,
        (line.startswith(space) | line.endswith(space) for space in WHITESPACE),
    )
    trimmed = lines.withColumn(
        "line", F.when(is_padded, F.btrim(line, F.lit(WHITESPACE))).otherwise(line)
    )
    trimmed = trimmed.filter(line != "")
    return trimmed.withColumns(
        {"key": F.xxhash64("line"), "check": F.xxhash64(F.lit(1), "line")}
    )


def _signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Per distinct line: a ``node`` number, its ``count``, its ``first_doc`` and the ``buckets`` of its bands."""
    width = _UNIT_BYTES * similarity.shingle_chars
    size = similarity.bands * similarity.band_rows
    names = [f"shingle{place}" for place in range(_SHINGLES_PER_ROW)]
    shingles = {
        name: F.expr(
            f"hash(substring(chars, least(start + {_UNIT_BYTES * place}, last), {width})) ^ {_SIGN_BIT}"
        )
        for place, name in enumerate(names)
    }
    # Every value of the signature orders all the shingles in its own way, by an odd multiplier modulo 2^32. That keeps
    # the bands independent however few shingles a line has. Wrapping products cost far less than checked ones, and with
    # the sign bit flipped they sort like unsigned numbers.
    multipliers = (random.Random(number).getrandbits(31) | 1 for number in range(size))
    rehashed = (
        ", ".join(f"{name} * {multiplier}" for name in names)
        for multiplier in multipliers
    )
    minima = [
        (F.expr(f"bigint(min(least({hashes})))") - _SIGN_BIT).alias(f"minimum{number}")
        for number, hashes in enumerate(rehashed)
    ]
    buckets = (
        F.xxhash64(
            F.lit(band),
            *(f"minimum{number}" for number in range(band, size, similarity.bands)),
        )
        for band in range(similarity.bands)
    )
    starts = (
        lines.withColumn("chars", F.encode("line", "UTF-16BE"))
        .withColumn("last", _last_shingle_start(F.col("chars"), width))
        .withColumn(
            "start",
            F.explode_outer(
                F.sequence(F.lit(1), "last", F.lit(_UNIT_BYTES * _SHINGLES_PER_ROW))
            ),
        )
    )
    count = F.count_if(F.col("start") == 1).alias("count")
    first_doc = F.min("doc_id").alias("first_doc")
    with wrapping_arithmetic(lines.sparkSession):
        hashed = (
            starts.withColumns(shingles)
            .groupBy("key", "check")
            .agg(count, first_doc, *minima)
        )
    banded = hashed.select(
        "key", "check", "count", "first_doc", F.array(*buckets).alias("buckets")
    )
    return banded.withColumn("node", F.monotonically_increasing_id())


def _last_shingle_start(chars: Column, width: int) -> Column:
    return F.greatest(F.length(chars) - width + 1, F.lit(1))


def _occurrences(
    lines: DataFrame, distinct: DataFrame, members: DataFrame, store: Materializer
) -> DataFrame:
    """Where the repeated and the bucket-sharing lines stand. The latter keep their text in their first document."""
    compared = store(members.select("node", F.lit(True).alias("compared")).distinct())
    suspects = lookup(distinct.drop("buckets"), compared, "node").filter(
        (F.col("count") > 1) | F.col("compared")
    )
    suspects = store(suspects)
    found = lookup(lines, suspects, "key", "check", key_counts=suspects).filter(
        F.isnotnull("node")
    )
    line = F.when(
        F.col("compared") & (F.col("doc_id") == F.col("first_doc")), F.col("line")
    )
    return found.select("node", "doc_id", "line_no", line.alias("line"))


def _shingle_set(line: str, similarity: LineSimilarity) -> Column:
    """The distinct shingles of a line, as 64-bit hashes."""
    width = _CHAR_BYTES * similarity.shingle_chars

    def shingles(chars: Column) -> Column:
        starts = F.sequence(
            F.lit(1), _last_shingle_start(chars, width), F.lit(_CHAR_BYTES)
        )
        return F.transform(
            starts, lambda start: F.xxhash64(F.substring(chars, start, width))
        )

    return F.array_distinct(bind_once(F.encode(line, "UTF-32"), shingles))


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity, store: Materializer
) -> DataFrame:
    """The pairs of nodes whose exact Jaccard similarity reaches the threshold."""
    pairs = store(
        pairs.select(
            F.col("left.node").alias("left"), F.col("right.node").alias("right")
        ).distinct()
    )
    joined = pairs
    for side in ("right", "left"):
        joined = salted_lookup(
            joined,
            texts.toDF(side, f"{side}_line"),
            side,
            key_counts=pairs.groupBy(side).count(),
        )
    sets = joined.withColumns(
        {
            f"{side}_set": _shingle_set(f"{side}_line", similarity)
            for side in ("left", "right")
        }
    )
    sizes = F.size("left_set") + F.size("right_set")
    either = F.size(F.array_union("left_set", "right_set"))
    measured = sets.select(
        "left",
        "right",
        F.inline_outer(F.array(F.struct(sizes, either))).alias("sizes", "either"),
    )
    return measured.filter(
        F.expr("(sizes - either) / either") >= similarity.threshold
    ).select("left", "right")


def _sketches(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Per node, the ``size`` of its shingle set and the words ``sketch0``, … in which each shingle flips one bit."""
    flips = [
        F.expr(f"bit_xor(if(word = {word}, bit, 0L))").alias(f"sketch{word}")
        for word in range(_SKETCH_WORDS)
    ]
    return (
        texts.select("node", _shingle_set("line", similarity).alias("shingles"))
        .select("node", F.explode_outer("shingles").alias("shingle"))
        .withColumn("word", F.expr(f"shiftright(shingle, 6) & {_SKETCH_WORDS - 1}"))
        .withColumn("bit", F.expr("shiftleft(1L, int(shingle & 63))"))
        .groupBy("node")
        .agg(F.count("*").alias("size"), *flips)
    )


def _passes_sketch_filter(similarity: LineSimilarity) -> Column:
    """Every bit in which two sketches differ proves a shingle that only one line has, so no link is lost here.

    A join repeats the code of an expression for each mention. Counting the bits once, in plain columns, keeps its loop
    over the pairs small enough for the JVM to compile.
    """
    differing = sum_columns(
        F.expr(f"bit_count(left.sketch{word} ^ right.sketch{word})")
        for word in range(_SKETCH_WORDS)
    )
    sizes = F.col("left.size") + F.col("right.size")
    threshold = similarity.threshold - _ROUNDING_MARGIN
    return differing * (1 + threshold) <= sizes * (1 - threshold)


def _collect_duplicate_line_numbers(
    occurrences: DataFrame, store: Materializer
) -> DataFrame:
    place = F.struct("doc_id", "line_no")
    firsts = store(
        occurrences.groupBy("component").agg(
            F.min(place).alias("first"), F.count("*").alias("count")
        )
    )
    later = lookup(occurrences, firsts, "component", key_counts=firsts).filter(
        place != F.col("first")
    )
    return later.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line_no")).alias("line_numbers")
    )
