"""Elias-Fano sequences and trie levels built on them. Lookups are vectorised and run on the compressed arrays."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np

Arrays = Mapping[str, np.ndarray]

_ONE = np.uint64(1)
_LOW_BITS_OF_BYTES = np.uint64(0x0101010101010101)
_HIGH_BITS_OF_BYTES = np.uint64(0x8080808080808080)
# Select lookup table: for each byte value, the positions of its set bits followed by those of its unset bits.
_SET_BITS = np.argsort(
    ~np.arange(256)[:, None] >> np.arange(8) & 1, axis=1, kind="stable"
).ravel()
_CODES_PER_UNIT = 64


def prefix_keys(prefix: str, arrays: Arrays) -> dict[str, np.ndarray]:
    return {f"{prefix}.{name}": array for name, array in arrays.items()}


class EliasFano:
    """A non-decreasing sequence of n integers below u, using about 2 + log2(u / n) bits each plus one for the index.

    The low bits are bit-packed. The high bits are unary-coded: value i sets bit i + 1 + high_part of a bit vector.
    """

    def __init__(self, arrays: Arrays, name: str):
        self.size, self._width = arrays[f"{name}.shape"].tolist()
        self._low = arrays[f"{name}.low"]
        self._high = arrays[f"{name}.high"]
        self._ones_before = arrays[f"{name}.ones_before"].astype(np.int64)
        self._zeros_before = 64 * np.arange(len(self._high)) - self._ones_before
        self._last_bucket = 64 * len(self._high) - self.size - 2

    @staticmethod
    def encode(values: np.ndarray) -> Arrays:
        size = len(values)
        max_value = int(values.max(initial=0))
        width = max((max_value // max(size, 1)).bit_length() - 1, 0)
        values = values.astype(np.uint64)
        indices = np.arange(size, dtype=np.uint64)
        low = np.zeros(size * width // 64 + 2, np.uint64)
        low_parts = values & (1 << width) - 1
        bit_offsets = indices * width
        np.add.at(low, bit_offsets >> 6, low_parts << (bit_offsets & 63))
        np.add.at(
            low, (bit_offsets >> 6) + 1, low_parts >> 1 >> 63 - (bit_offsets & 63)
        )
        high = np.zeros(((max_value >> width) + size + 2) // 64 + 1, np.uint64)
        high_positions = (values >> width) + indices + 1
        np.add.at(high, high_positions >> 6, _ONE << (high_positions & 63))
        popcounts = np.bitwise_count(high)
        ones_before = (np.cumsum(popcounts) - popcounts).astype(np.uint32)
        return {
            "shape": np.array([size, width]),
            "low": low,
            "high": high,
            "ones_before": ones_before,
        }

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return self._select(
            indices, ones=True
        ) - indices - 1 << self._width | self._low_part(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target (``size`` if none) and whether it is an exact match."""
        buckets = np.minimum(targets >> self._width, self._last_bucket)
        target_low = targets & (1 << self._width) - 1
        first = self._select(buckets, ones=False) - buckets
        end = self._select(buckets + 1, ones=False) - buckets - 1
        last = end.copy()
        active = np.flatnonzero(first < end)
        while len(active):
            lower, upper = first[active], last[active]
            middle = lower + upper >> 1
            below_target = self._low_part(middle) < target_low[active]
            lower = np.where(below_target, middle + 1, lower)
            upper = np.where(below_target, upper, middle)
            first[active], last[active] = lower, upper
            active = active[lower < upper]
        return first, (first < end) & (self._low_part(first) == target_low)

    def _low_part(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self._width
        word_idx = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        bits = (
            self._low[word_idx] >> shifts | self._low[word_idx + 1] << 1 << 63 - shifts
        )
        return bits.view(np.int64) & (1 << self._width) - 1

    def _select(self, ranks: np.ndarray, ones: bool) -> np.ndarray:
        """Return the position of the set bit (or unset bit, if ``ones`` is false) with each zero-based rank."""
        rank_index = self._ones_before if ones else self._zeros_before
        idx = np.searchsorted(rank_index, ranks, side="right") - 1
        words = self._high[idx] if ones else ~self._high[idx]
        ranks = (ranks - rank_index[idx]).view(np.uint64)
        # Byte k of this product counts the set bits in bytes 0 to k of the word.
        prefix_counts = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _LOW_BITS_OF_BYTES
        )
        skipped_bytes = (
            ranks * _LOW_BITS_OF_BYTES | _HIGH_BITS_OF_BYTES
        ) - prefix_counts & _HIGH_BITS_OF_BYTES
        shifts = np.bitwise_count(skipped_bytes) << 3
        lookup_idx = (words >> shifts & 255) << 3 | ranks - (
            prefix_counts << 8 >> shifts & 255
        )
        return 64 * idx + shifts + _SET_BITS[lookup_idx.view(np.int64)]


class TrieLevel:
    """One trie level, storing a label and a quantised log10 probability for each child of the previous level.

    Monotone pointers delimit each parent's children. Labels are offset by the last stored value of the previous
    parent, so the whole level is one increasing sequence and a child lookup takes a single successor search.
    """

    def __init__(self, arrays: Arrays, name: str):
        self._pointers = EliasFano(arrays, f"{name}.pointers")
        self._labels = EliasFano(arrays, f"{name}.labels")
        self._codes = arrays[f"{name}.codes"]

    @staticmethod
    def encode(
        parents: np.ndarray, labels: np.ndarray, probabilities: np.ndarray
    ) -> Arrays:
        """Encode a level. Children must be sorted by parent and label, and every parent needs at least one child."""
        pointers = np.concatenate([[0], np.cumsum(np.bincount(parents, minlength=1))])
        spans = labels[pointers[1:-1] - 1] + 1
        values = np.concatenate([[0], np.cumsum(spans)])[parents] + labels + 1
        # Quantise on a square-root scale so high-probability events, which occur most often, get the most precision.
        codes = np.rint(
            np.sqrt(-np.log10(probabilities.clip(max=1))) * _CODES_PER_UNIT
        ).clip(max=255)
        return {
            **prefix_keys("pointers", EliasFano.encode(pointers)),
            **prefix_keys("labels", EliasFano.encode(np.concatenate([[0], values]))),
            "codes": codes.astype(np.uint8),
        }

    def find(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the child index for each (parent, label) pair, or -1 if there is no match or the parent is -1."""
        children = np.full(len(parents), -1)
        valid_idx = np.flatnonzero(parents >= 0)
        # Sorted queries contain runs of the same parent, so decode each parent's range once per run.
        is_run_start = np.diff(parents[valid_idx], prepend=-1) != 0
        run_parents = parents[valid_idx[is_run_start]]
        run_ids = np.cumsum(is_run_start) - 1
        bases = self._labels[self._pointers[run_parents]]
        ends = self._pointers[run_parents + 1]
        positions, is_match = self._labels.successor(
            bases[run_ids] + labels[valid_idx] + 1
        )
        children[valid_idx] = np.where(
            is_match & (positions <= ends[run_ids]), positions - 1, -1
        )
        return children

    def log_values(self, nodes: np.ndarray) -> np.ndarray:
        """Return the dequantised log10 value of each node, or 0 where the node is -1."""
        values = np.zeros(len(nodes))
        values[nodes >= 0] = -((self._codes[nodes[nodes >= 0]] / _CODES_PER_UNIT) ** 2)
        return values
