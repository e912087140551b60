"""Filter documents by fixed rules and by how much they read like trusted text. Built-in functions only.

Tokens (words and runs of punctuation) and their pairs are hashed into buckets. Trusted text and the raw corpus each
give a multinomial over the buckets. A document is measured by its log-likelihood ratio between the two, per n-gram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payrisk.functions.binding import bind_once
from payrisk.functions.literals import array_literal
from payrisk.llm.rows import WHITESPACE, text_or_empty, with_struct_fields
from payrisk.operators.columns import with_pushdown_barrier
from payrisk.runtime import repartition_small_input

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_WINDOW_WORDS = 5
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def fit_log_ratios(
    docs: DataFrame, is_trusted: Column, buckets: int = 16384, smoothing: float = 2.0
) -> list[float]:
    """Per bucket, ln(p_trusted / p_raw), counted in one pass over every text. ``buckets`` is a power of two.

    The raw corpus is all of ``docs``, and its counts are smoothed by adding one. The trusted ones get ``smoothing``
    n-grams per bucket, dealt out as in the raw corpus. So scant trusted text gives ratios near 0, and none exactly 0.
    """
    trusted = F.when(is_trusted, 1).otherwise(0).alias("trusted")
    tokens = repartition_small_input(docs).select(
        trusted, with_pushdown_barrier(_tokens()).alias("tokens")
    )
    pairs = F.inline(F.arrays_zip("tokens", _next_tokens(F.col("tokens")))).alias(
        "token", "next"
    )
    hashed = F.explode(F.array(*_buckets(F.col("token"), F.col("next"), buckets)))
    seen = tokens.select("trusted", pairs).select(
        hashed.alias("bucket"), "trusted", F.lit(1).alias("raw")
    )
    ones = docs.sparkSession.range(buckets, numPartitions=1).selectExpr(
        "int(id) AS bucket", "0 AS trusted", "1 AS raw"
    )
    counts = (
        seen.unionByName(ones)
        .groupBy("bucket")
        .agg(F.sum("trusted").alias("trusted"), F.sum("raw").alias("raw"))
    )

    # One row per bucket is left, however large the corpus.
    everything = Window.partitionBy(F.lit(0))
    raw_share = F.col("raw") / F.sum("raw").over(everything)
    prior = smoothing * buckets
    ratio = (F.col("trusted") / raw_share + prior) / (
        F.sum("trusted").over(everything) + prior
    )
    return [
        value
        for _, value in sorted(
            counts.select("bucket", F.round(F.log(ratio), 6)).collect()
        )
    ]


def apply_quality_rules(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = -0.25
) -> DataFrame:
    """Measure and judge every document. Words are runs of anything but ASCII white space. Adds:

    - ``n_words``, ``word_chars`` (their code points) and ``n_symbols`` (characters out of ``#*$%&|<>``);
    - ``n_dup_lines``: lines with a word that equal an earlier line of the text;
    - ``n_repeat_words``: words inside any five-word window that the text holds more than once;
    - ``base_failed``: there are under ten words, or over a fifth of them are such repeats;
    - ``log_ratio``: the mean of ``log_ratios`` over the text's tokens and token pairs;
    - ``kept``: the base rules pass and ``log_ratio`` is at least ``threshold``.

    A null or empty text measures 0 throughout and is not kept. Every row is judged on its own whole text, also if it
    repeats or has no id. Other columns pass through, except those named above. An empty table gives an empty table.
    """
    weights = array_literal(log_ratios, "double")

    def weight(token: Column, following: Column) -> Column:
        single, pair = _buckets(token, following, len(log_ratios))
        return weights[single] + weights[pair]

    def mean_weight(tokens: Column) -> Column:
        total = F.aggregate(
            F.zip_with(tokens, _next_tokens(tokens), weight),
            F.lit(0.0),
            lambda so_far, x: so_far + x,
        )
        return total / F.greatest(2 * F.size(tokens), F.lit(1))

    def measures(words: Column) -> Column:
        lines = F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(f"[^{WHITESPACE}]")
        )
        counts = [
            F.size(words),
            F.length(F.array_join(words, "")),
            F.regexp_count(text_or_empty(), F.lit("[#*$%&|<>]")),
            bind_once(
                lines, lambda found: F.size(found) - F.size(F.array_distinct(found))
            ),
            _count_repeated_words(words),
        ]
        log_ratio = bind_once(_tokens(), mean_weight).alias("log_ratio")
        return F.struct(
            *(count.cast("long").alias(name) for name, count in zip(_COUNTS, counts)),
            log_ratio,
        )

    measured = with_struct_fields(
        repartition_small_input(docs),
        bind_once(_words(), measures),
        *_COUNTS,
        "log_ratio",
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    return measured.withColumns(
        {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= threshold)}
    )


def _words() -> Column:
    # Splitting at one plain character is much faster than splitting at a class of them.
    return F.array_remove(
        F.split(F.regexp_replace(text_or_empty(), r"[\x09-\x0D]", " "), " "), ""
    )


def _window_starts(items: Column, width: int) -> Column:
    """The indexes at which ``width`` items in a row begin."""
    return F.when(
        F.size(items) >= width, F.sequence(F.lit(0), F.size(items) - width)
    ).otherwise(F.array())


def _tokens() -> Column:
    return F.array_remove(
        F.split(
            F.regexp_replace(text_or_empty(), r"[\p{Punct}\x09-\x0D]+", " $0 "), " "
        ),
        "",
    )


def _next_tokens(tokens: Column) -> Column:
    """The token after each token. A space, which is none, follows the last."""
    return F.slice(F.concat(tokens, F.array(F.lit(" "))), 2, F.size(tokens))


def _buckets(token: Column, following: Column, buckets: int) -> list[Column]:
    if buckets.bit_count() != 1:
        raise ValueError(f"The number of buckets must be a power of two, not {buckets}")
    return [
        F.hash(*gram).bitwiseAND(buckets - 1) for gram in ([token], [token, following])
    ]


def _count_repeated_words(words: Column) -> Column:
    """Sorting brings equal windows together, so the work is n log n in the words.

    What is sorted is one number per window: its hash, with its start in as many low bits as that needs. Neighbours
    with the same high bits are then compared word by word.
    """

    def window(start: Column) -> list[Column]:
        return [
            words[start],
            *(words[start + step] for step in range(1, _WINDOW_WORDS)),
        ]

    def count(high_bits: Column) -> Column:
        def key_of(start: Column) -> Column:
            return F.xxhash64(*window(start)).bitwiseAND(high_bits).bitwiseOR(start)

        def starts_if_equal(key: Column, following: Column) -> Column:
            first, second = (
                one.bitwiseAND(F.bitwise_not(high_bits)).cast("int")
                for one in (key, following)
            )
            is_close = key.bitwiseXOR(following).bitwiseAND(high_bits) == 0
            return F.when(
                is_close & (F.array(*window(first)) == F.array(*window(second))),
                F.array(first, second),
            )

        def covered(keys: Column) -> Column:
            starts = F.flatten(
                F.array_compact(
                    F.zip_with(keys, F.slice(keys, 2, F.size(keys)), starts_if_equal)
                )
            )
            places = F.transform(
                F.array_distinct(starts),
                lambda start: F.sequence(start, start + _WINDOW_WORDS - 1),
            )
            return F.size(F.array_distinct(F.flatten(places)))

        return bind_once(
            F.sort_array(F.transform(_window_starts(words, _WINDOW_WORDS), key_of)),
            covered,
        )

    return bind_once(
        F.call_function(
            "shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size(words)))
        ),
        count,
    )
