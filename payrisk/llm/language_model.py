"""Train a trigram language model stored in Elias-Fano tries and score documents with it.

Words are hashed into two million classes, whose ids are assigned by frequency. A word's probability is the probability
of its class given the previous two classes (interpolated Kneser-Ney smoothing), multiplied by the word's exact
relative frequency within the class. No n-grams are pruned.

The model grows with the corpus, so it is never broadcast. It is sharded by the middle word of the trigram, which
co-locates a trigram, both of its back-off contexts and that word's count in one file. To score documents, their
trigrams are shuffled to the shards in compressed packets, and each shard returns partial sums per document.

A class that is too frequent for one shard is split across several by the preceding word. Its bigrams (at most one per
class) are counted over the whole corpus and stored in a separate file shared by all of its shards.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.batches import (
    hash_words,
    mix_hash,
    positions_in_runs,
    split_words,
    is_run_start,
    text_slices,
)
from payrisk.llm.counting import count_buckets
from payrisk.llm.elias_fano import Arrays, EliasFano, TrieLevel, prefix_keys
from payrisk.llm.packets import (
    BUFFERED_ROWS,
    PACKET_SCHEMA,
    buffer_parts,
    pack,
    concat_parts,
    sum_by,
    streaming_sum_by,
    unpack,
)
from payrisk.llm.rows import deduplicate_by_id, text_or_empty
from payrisk.runtime import (
    broadcast_value,
    frugal_actions,
    get_shuffle_partitions,
    repartition_small_input,
)
from payrisk.sources.files import FilePath

# Three class ids fit in one 64-bit key. Id 0 (the class of token 0) marks the start and end of a text.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
_UNSEEN_COUNT = 0.5
_UNIGRAM_SMOOTHING = 0.1
_PACKET_TEXT_BYTES = 6 * 1024 * 1024
# Scores are summed as fixed-point integers in these units, so results do not depend on summation order.
_SCORE_UNIT, _UNIGRAM_UNIT = 2.0**-12, 2.0**-34


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: its shared ``folder`` and the training counts of ``tokens`` and ``distinct_tokens``."""

    folder: str
    shard_tokens: int
    tokens: int
    distinct_tokens: int

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        path = FilePath(spark, folder)
        return cls(
            **(path / "model.json").require("language model").read_json()
            | {"folder": path.uri}
        )


def fit_language_model(
    docs: DataFrame,
    folder: str,
    *,
    discount: float = 0.9,
    strength: float = 30.0,
    shard_tokens: int = 1_500_000,
) -> LanguageModel:
    """Train on the full text of every document and write the model to a new ``folder``.

    The folder must be accessible to PyArrow on the executors. Texts are split on ASCII whitespace, A-Z is lowercased,
    and one end token is appended. Smoothing moves ``discount`` from each n-gram's count, plus ``strength``
    pseudo-counts per context, to the lower-order context. Each shard is built from about ``shard_tokens`` tokens, which
    bounds task memory. A word more frequent than that is split across several shards without affecting scores.
    Duplicate rows are all counted.
    """
    spark = docs.sparkSession
    path = FilePath(docs.sparkSession, folder).require_new()
    texts = repartition_small_input(docs.select(text_or_empty().alias("text")))
    uri = path.uri
    counts = np.concatenate(
        list(
            count_buckets(
                texts, lambda batch: _word_class_ids(_tokens(batch)[0]), 1 << _ID_BITS
            )
        )
    )
    _write_arrays(uri, "classes", {"counts": counts})
    classes = broadcast_value(spark, _WordClasses(counts, shard_tokens))

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, packets in unpack(batches):
            arrays, num_words = _build_shard(
                uri, shard_id, packets, classes.value, discount, strength
            )
            _write_arrays(uri, f"shard-{shard_id}", arrays)
            yield pa.record_batch({"words": [num_words]})

    with frugal_actions(spark):
        if counts.max() > shard_tokens:
            _write_shared_bigrams(texts, uri, classes, discount, strength)
        packets = (
            _build_packets(texts, classes, _trigram_counts)
            .repartition("target")
            .sortWithinPartitions("target")
        )
        vocab_size = (
            packets.mapInArrow(write_shards, "words bigint")
            .agg(F.sum("words"))
            .collect()[0][0]
        )
    model = LanguageModel(uri, shard_tokens, int(counts.sum()), vocab_size or 0)
    (path / "model.json").write_json(asdict(model))
    return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` per document.

    ``score`` is the log10 probability of the whole text. ``base_score`` is the same measure under a baseline unigram
    model with add-0.1 smoothing. A null or empty text consists of the end token only, and both scores are 0 if the
    model was trained on an empty corpus. Rows with a null ``doc_id`` are dropped, and duplicate ids are resolved by
    keeping the text that sorts last. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    )
    classes = broadcast_value(
        spark,
        _WordClasses(
            _read_arrays(model.folder, "classes")["counts"], model.shard_tokens
        ),
    )
    num_buckets = max(get_shuffle_partitions(spark), texts.count() // BUFFERED_ROWS)

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[Arrays]:
        for shard_id, packets in unpack(batches):
            yield from map(_Shard(model, shard_id, classes.value).answer, packets)

    def compute_partial_scores(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in buffer_parts(score_requests(batches)):
            sums = sum_by("doc_id", rows)
            yield pack(
                (mix_hash(sums["doc_id"].view(np.uint64)) >> 32).view(np.int64)
                % num_buckets,
                sums,
                rising=["doc_id"],
            )

    def merge_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(streaming_sum_by("doc_id", packets))
            for _, packets in unpack(batches)
        )

    # Any task can open any shard, so Spark is free to split the skewed partition of a hot shard.
    requests = _build_packets(
        repartition_small_input(texts), classes, _trigram_requests
    ).hint("rebalance", "target")
    partial_scores = requests.sortWithinPartitions("target").mapInArrow(
        compute_partial_scores, PACKET_SCHEMA
    )
    shuffled = partial_scores.repartition("target").sortWithinPartitions("target")
    return shuffled.mapInArrow(
        merge_scores,
        "doc_id bigint, tokens bigint, unknown bigint, unigram bigint, score bigint",
    ).select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        (F.col("tokens") - F.col("unknown")).alias("n_known"),
        (F.col("unigram") * _UNIGRAM_UNIT).alias("base_score"),
        (F.col("score") * _SCORE_UNIT).alias("score"),
    )


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the tokens (per text, a 0 followed by positive 62-bit word hashes) and each text's token count."""
    words, text_indices = split_words(pc.ascii_lower(texts))
    tokens = np.zeros(len(words) + len(texts), np.int64)
    tokens[np.arange(len(words)) + text_indices + 1] = (hash_words(words) >> 2).clip(
        min=1
    )
    return tokens, np.bincount(text_indices, minlength=len(texts)) + 1


def _word_class_ids(words: np.ndarray) -> np.ndarray:
    return words % _ID_MASK + (words > 0)


class _WordClasses:
    """The fixed-size part of a model: class ids, class counts and shard assignments."""

    def __init__(self, counts: np.ndarray, shard_tokens: int):
        seen = np.flatnonzero(counts[1:]) + 1
        ranked = np.concatenate([[0], seen[np.argsort(-counts[seen], kind="stable")]])
        # All classes not seen in training share the last id.
        self._ids = np.full(len(counts), len(ranked), np.int32)
        self._ids[ranked] = np.arange(len(ranked))
        self.counts = np.append(counts[ranked], 0)
        self.parts = np.maximum(-(-self.counts // shard_tokens), 1).astype(np.int32)
        self.first_shards = (
            (np.cumsum(self.counts) - self.counts) // shard_tokens
        ).astype(np.int32)
        self.first_shards[-1] = self.first_shards[-2]
        self._divided = np.flatnonzero(self.parts > 1)
        self._total = self.counts.sum() + _UNSEEN_COUNT * (
            np.count_nonzero(self.counts) + 1
        )

    def ids(self, words: np.ndarray) -> np.ndarray:
        return self._ids[_word_class_ids(words)]

    def shards(self, middle_ids: np.ndarray, neighbour_ids: np.ndarray) -> np.ndarray:
        return self.first_shards[middle_ids] + neighbour_ids % self.parts[middle_ids]

    def divided_in(self, shard_id: int) -> list[int]:
        """Return the ids of the split classes that overlap a shard (at most two)."""
        first_shards = self.first_shards[self._divided]
        return self._divided[
            (first_shards <= shard_id)
            & (shard_id < first_shards + self.parts[self._divided])
        ].tolist()

    def probabilities(self, class_ids: np.ndarray) -> np.ndarray:
        return (self.counts[class_ids] + _UNSEEN_COUNT) / self._total


def _keys(
    middle_ids: np.ndarray, prev_ids: np.ndarray, next_ids: np.ndarray
) -> np.ndarray:
    return (middle_ids.astype(np.int64) << _ID_BITS | prev_ids) << _ID_BITS | next_ids


def _suffix_bigram_keys(keys: np.ndarray) -> np.ndarray:
    """Return the key of each trigram's suffix bigram."""
    return keys >> 2 * _ID_BITS << _ID_BITS | keys & _ID_MASK


def _neighbours(middle_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.roll(middle_ids, 1) * (middle_ids > 0), np.roll(middle_ids, -1)


def _sorted_trigrams(
    words: np.ndarray, classes: _WordClasses
) -> tuple[np.ndarray, dict[str, np.ndarray], np.ndarray]:
    """Return the shard id, columns and token position of the trigram centred on each token, in trie order."""
    middle_ids = classes.ids(words)
    prev_ids, next_ids = _neighbours(middle_ids)
    order = np.argsort(_keys(middle_ids, prev_ids, next_ids))
    columns = {
        "word": words[order],
        "before": prev_ids[order],
        "after": next_ids[order],
    }
    return classes.shards(middle_ids[order], columns["before"]), columns, order


def _trigram_counts(
    batch: pa.RecordBatch, classes: _WordClasses
) -> tuple[np.ndarray, Arrays]:
    """Count a batch's trigrams. Rows with ``after`` = -1 replicate a split class's word counts to all its shards."""
    words = _tokens(batch["text"])[0]
    shard_ids, columns, _ = _sorted_trigrams(words, classes)
    starts = np.flatnonzero(is_run_start(*columns.values()))
    trigram_rows = {name: values[starts] for name, values in columns.items()} | {
        "count": np.diff(starts, append=len(words))
    }

    hot_words, counts = np.unique(
        words[classes.parts[classes.ids(words)] > 1], return_counts=True
    )
    num_shards = classes.parts[classes.ids(hot_words)]
    hot_words = np.repeat(hot_words, num_shards)
    salts = positions_in_runs(num_shards).astype(np.int32)
    word_rows = {
        "word": hot_words,
        "before": salts,
        "after": np.full_like(salts, -1),
        "count": np.repeat(counts, num_shards),
    }
    return np.append(
        shard_ids[starts], classes.shards(classes.ids(hot_words), salts)
    ), concat_parts([trigram_rows, word_rows])


def _trigram_requests(
    batch: pa.RecordBatch, classes: _WordClasses
) -> tuple[np.ndarray, Arrays]:
    words, lengths = _tokens(batch["text"])
    shard_ids, columns, order = _sorted_trigrams(words, classes)
    return shard_ids, columns | {
        "doc_id": np.repeat(batch["doc_id"].to_numpy(), lengths)[order]
    }


def _split_class_trigrams(
    batch: pa.RecordBatch, classes: _WordClasses
) -> tuple[np.ndarray, Arrays]:
    """Return a batch's distinct trigrams centred on split classes, partitioned by suffix bigram."""
    middle_ids = classes.ids(_tokens(batch["text"])[0])
    keys = np.sort(
        _keys(middle_ids, *_neighbours(middle_ids))[classes.parts[middle_ids] > 1]
    )
    keys = keys[is_run_start(keys)]
    return classes.shards(keys >> 2 * _ID_BITS, keys & _ID_MASK), {"key": keys}


def _write_shared_bigrams(
    texts: DataFrame, folder: str, classes: Broadcast, discount: float, strength: float
) -> None:
    """Write one bigram file per split class, including unquantized probabilities for trigram interpolation."""

    def count_continuations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, packets in unpack(batches):
            bigram_keys, continuations = np.unique(
                _suffix_bigram_keys(streaming_sum_by("key", packets)["key"]),
                return_counts=True,
            )
            yield pack(
                bigram_keys >> _ID_BITS,
                {"key": bigram_keys, "count": continuations},
                rising=["key"],
            )

    def write_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for middle_id, packets in unpack(batches):
            totals = streaming_sum_by("key", packets)
            arrays, probabilities = _Bigrams.encode(
                totals["key"], totals["count"], classes.value, discount, strength
            )
            _write_arrays(
                folder,
                f"bigrams-{middle_id}",
                {**arrays, "probabilities": probabilities},
            )
            yield pa.record_batch({"middle": [middle_id]})

    trigrams = (
        _build_packets(texts, classes, _split_class_trigrams)
        .repartition("target")
        .sortWithinPartitions("target")
    )
    bigrams = (
        trigrams.mapInArrow(count_continuations, PACKET_SCHEMA)
        .repartition("target")
        .sortWithinPartitions("target")
    )
    bigrams.mapInArrow(write_bigrams, "middle bigint").collect()


def _build_smoothed_level(
    keys: np.ndarray,
    counts: np.ndarray,
    lower_order_probs: np.ndarray,
    discount: float,
    strength: float,
) -> tuple[Arrays, np.ndarray, np.ndarray, np.ndarray]:
    """Return the trie level, smoothed probabilities, contexts and context back-off weights for sorted n-grams."""
    is_context_start = is_run_start(keys >> _ID_BITS)
    parents = np.cumsum(is_context_start) - 1
    totals = np.bincount(parents, counts) + strength
    backoff_weights = (discount * np.bincount(parents) + strength) / totals
    probabilities = (counts - discount) / totals[parents] + backoff_weights[
        parents
    ] * lower_order_probs
    level = TrieLevel.encode(parents, keys & _ID_MASK, probabilities)
    return level, probabilities, keys[is_context_start] >> _ID_BITS, backoff_weights


def _find_at_root(level: TrieLevel, ids: np.ndarray) -> np.ndarray:
    """Find each id's node in the top level of a trie. Consecutive equal ids are looked up only once."""
    is_start = is_run_start(ids)
    return level.find(np.zeros(np.count_nonzero(is_start), np.int64), ids[is_start])[
        np.cumsum(is_start) - 1
    ]


class _Bigrams:
    """A two-level trie: middle words with their back-off weights, then all of their bigrams."""

    def __init__(self, arrays: Arrays):
        self._middles = TrieLevel(arrays, "middles")
        self._bigrams = TrieLevel(arrays, "bigrams")

    @staticmethod
    def encode(
        keys: np.ndarray,
        continuations: np.ndarray,
        classes: _WordClasses,
        discount: float,
        strength: float,
    ) -> tuple[Arrays, np.ndarray]:
        """Encode sorted bigrams and return the trie arrays and the bigram probabilities."""
        unigram_probs = classes.probabilities(keys & _ID_MASK)
        level, probabilities, middle_ids, backoff_weights = _build_smoothed_level(
            keys, continuations, unigram_probs, discount, strength
        )
        top_level = TrieLevel.encode(
            np.zeros_like(middle_ids), middle_ids, backoff_weights
        )
        return (
            prefix_keys("middles", top_level) | prefix_keys("bigrams", level),
            probabilities,
        )

    def find(
        self, middle_ids: np.ndarray, next_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the middle-word nodes and the bigram nodes, with -1 where not found."""
        middle_nodes = _find_at_root(self._middles, middle_ids)
        return middle_nodes, self._bigrams.find(middle_nodes, next_ids)

    def log_probabilities(
        self, middle_ids: np.ndarray, next_ids: np.ndarray, classes: _WordClasses
    ) -> np.ndarray:
        middle_nodes, bigram_nodes = self.find(middle_ids, next_ids)
        backoff_log_probs = self._middles.log_values(middle_nodes) + np.log10(
            classes.probabilities(next_ids)
        )
        return np.where(
            bigram_nodes >= 0, self._bigrams.log_values(bigram_nodes), backoff_log_probs
        )


def _build_shard(
    folder: str,
    shard_id: int,
    packets: Iterable[Arrays],
    classes: _WordClasses,
    discount: float,
    strength: float,
) -> tuple[Arrays, int]:
    """Return a shard's arrays and the number of distinct words for which it is the first shard."""
    words = trigrams = {"key": np.zeros(0, np.int64), "count": np.zeros(0, np.int64)}
    for rows in buffer_parts(packets):
        middle_ids = classes.ids(rows["word"])
        is_trigram = rows["after"] >= 0
        word_mask = ~is_trigram | (classes.parts[middle_ids] == 1)
        words = sum_by(
            "key",
            concat_parts(
                [
                    words,
                    {"key": rows["word"][word_mask], "count": rows["count"][word_mask]},
                ]
            ),
        )
        keys = _keys(middle_ids, rows["before"], rows["after"])
        trigrams = sum_by(
            "key",
            concat_parts(
                [
                    trigrams,
                    {"key": keys[is_trigram], "count": rows["count"][is_trigram]},
                ]
            ),
        )

    bigram_keys, bigram_indices, continuations = np.unique(
        _suffix_bigram_keys(trigrams["key"]), return_inverse=True, return_counts=True
    )
    bigram_probs = np.empty(len(bigram_keys))
    is_local = classes.parts[bigram_keys >> _ID_BITS] == 1
    bigram_arrays, bigram_probs[is_local] = _Bigrams.encode(
        bigram_keys[is_local], continuations[is_local], classes, discount, strength
    )
    for class_id in classes.divided_in(shard_id):
        shared_arrays = _read_arrays(folder, f"bigrams-{class_id}")
        class_mask = bigram_keys >> _ID_BITS == class_id
        _, nodes = _Bigrams(shared_arrays).find(
            bigram_keys[class_mask] >> _ID_BITS, bigram_keys[class_mask] & _ID_MASK
        )
        bigram_probs[class_mask] = shared_arrays["probabilities"][nodes]
    bigram_probs = bigram_probs[bigram_indices]
    trigram_level, _, contexts, backoff_weights = _build_smoothed_level(
        trigrams["key"], trigrams["count"], bigram_probs, discount, strength
    )
    centre_ids, parents = np.unique(contexts >> _ID_BITS, return_inverse=True)
    arrays = {
        **bigram_arrays,
        **prefix_keys(
            "centres",
            TrieLevel.encode(
                np.zeros_like(centre_ids), centre_ids, np.ones(len(centre_ids))
            ),
        ),
        **prefix_keys(
            "contexts", TrieLevel.encode(parents, contexts & _ID_MASK, backoff_weights)
        ),
        **prefix_keys("trigrams", trigram_level),
        **prefix_keys("words", EliasFano.encode(words["key"])),
        **prefix_keys(
            "uses", EliasFano.encode(np.concatenate([[0], np.cumsum(words["count"])]))
        ),
    }
    return arrays, int(
        np.count_nonzero(classes.first_shards[classes.ids(words["key"])] == shard_id)
    )


class _Shard:
    """A trie of middle words, two-word contexts and trigrams, plus the local and shared bigrams used for back-off."""

    def __init__(self, model: LanguageModel, shard_id: int, classes: _WordClasses):
        self.model, self.classes = model, classes
        if model.tokens:
            arrays = _read_arrays(model.folder, f"shard-{shard_id}")
        else:
            arrays, _ = _build_shard(
                model.folder, shard_id, [], classes, discount=0, strength=1
            )
        levels = (
            TrieLevel(arrays, name) for name in ("centres", "contexts", "trigrams")
        )
        self.centres, self.contexts, self.trigrams = levels
        self.bigrams = _Bigrams(arrays)
        self.shared_bigrams = {
            class_id: _Bigrams(_read_arrays(model.folder, f"bigrams-{class_id}"))
            for class_id in classes.divided_in(shard_id)
        }
        self.words = EliasFano(arrays, "words")
        self.uses = EliasFano(arrays, "uses")

    def answer(self, requests: Arrays) -> Arrays:
        """Return partial sums per document. Each request scores the next class and its own word within its class."""
        is_start = is_run_start(requests["word"])
        words = requests["word"][is_start]
        word_indices = np.cumsum(is_start) - 1
        positions, is_known = self.words.successor(words)
        counts = self.uses[positions + is_known] - self.uses[positions]
        class_ids = self.classes.ids(words)
        word_log_probs = np.log10(
            np.maximum(counts, _UNSEEN_COUNT)
            / (self.classes.counts[class_ids] + _UNSEEN_COUNT)
        )
        smoothed_total = self.model.tokens + _UNIGRAM_SMOOTHING * (
            self.model.distinct_tokens + 1
        )
        unigram_log_probs = np.log10((counts + _UNIGRAM_SMOOTHING) / smoothed_total)
        scores = (
            self._log_probabilities(
                class_ids[word_indices], requests["before"], requests["after"]
            )
            + word_log_probs[word_indices]
        )
        rows = {
            "doc_id": requests["doc_id"],
            "tokens": np.ones(len(word_indices), np.int64),
            "unknown": (~is_known).astype(np.int64)[word_indices],
            "unigram": np.rint(unigram_log_probs / _UNIGRAM_UNIT).astype(np.int64)[
                word_indices
            ],
            "score": np.rint(scores / _SCORE_UNIT).astype(np.int64),
        }
        return sum_by("doc_id", rows)

    def _log_probabilities(
        self, middle_ids: np.ndarray, prev_ids: np.ndarray, next_ids: np.ndarray
    ) -> np.ndarray:
        context_nodes = self.contexts.find(
            _find_at_root(self.centres, middle_ids), prev_ids
        )
        trigram_nodes = self.trigrams.find(context_nodes, next_ids)
        log_probs = self.trigrams.log_values(trigram_nodes)
        is_unseen = trigram_nodes < 0
        middle_ids = middle_ids[is_unseen]
        next_ids = next_ids[is_unseen]
        bigram_log_probs = np.empty(len(middle_ids))
        is_local = self.classes.parts[middle_ids] == 1
        bigram_log_probs[is_local] = self.bigrams.log_probabilities(
            middle_ids[is_local], next_ids[is_local], self.classes
        )
        for class_id, bigrams in self.shared_bigrams.items():
            class_mask = middle_ids == class_id
            bigram_log_probs[class_mask] = bigrams.log_probabilities(
                middle_ids[class_mask], next_ids[class_mask], self.classes
            )
        log_probs[is_unseen] = (
            self.contexts.log_values(context_nodes[is_unseen]) + bigram_log_probs
        )
        return log_probs


def _build_packets(
    texts: DataFrame,
    classes: Broadcast,
    build_rows: Callable[..., tuple[np.ndarray, Arrays]],
) -> DataFrame:
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], _PACKET_TEXT_BYTES):
                yield pack(
                    *build_rows(batch[row_slice], classes.value),
                    repetitive=["doc_id", "word"],
                )

    return texts.mapInArrow(pack_partition, PACKET_SCHEMA)


def _write_arrays(folder: str, name: str, arrays: Arrays) -> None:
    """Write to a unique temporary file and rename it, so duplicate task attempts leave one complete file."""
    filesystem, path = fs.FileSystem.from_uri(quote(folder, safe=":/@"))
    filesystem.create_dir(path)
    temp_path = f"{path}/_pending-{uuid.uuid4().hex}"
    row = pa.record_batch(
        {
            key: pa.LargeListArray.from_arrays([0, len(array)], array)
            for key, array in arrays.items()
        }
    )
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, row.schema
    ) as writer:
        writer.write_batch(row)
    filesystem.move(temp_path, f"{path}/{name}.arrow")


def _read_arrays(folder: str, name: str) -> Arrays:
    """Read arrays as views of a memory-mapped file. A file on remote storage cannot be mapped, so it is fetched."""
    filesystem, path = fs.FileSystem.from_uri(
        quote(f"{folder}/{name}.arrow", safe=":/@")
    )
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        row = pa.ipc.open_file(source).get_batch(0)
    return {key: row[key].values.to_numpy() for key in row.schema.names}
