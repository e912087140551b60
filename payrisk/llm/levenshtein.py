"""Fuzzy-match words against a lexicon by traversing a trie of its terms with Levenshtein automata."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from payrisk.llm.batches import positions_in_runs, to_byte_buffers

MAX_EDITS = 2
# Any word within MAX_EDITS of a term must fit in the automaton's 64-bit state.
MAX_TERM_CHARS = 60
_CHARS_PER_EDIT = 4
_WORDS_PER_WALK = 1024
_WORD_CACHE_SIZE = 400_000


def allowed_edits(length: np.ndarray | int) -> np.ndarray:
    """Return the edit limit for the shorter of word and term: 0 below four characters, 1 below eight, otherwise 2."""
    return np.minimum(length // _CHARS_PER_EDIT, MAX_EDITS)


class TermTrie:
    """A trie of terms, with nodes numbered breadth-first so that each node's children are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_CHARS for term in terms):
            raise ValueError(
                f"A term must have between 1 and {MAX_TERM_CHARS} characters"
            )
        prefixes = {term[:end] for term in terms for end in range(1, len(term) + 1)}
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_by_prefix = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array(
            [node_by_prefix[prefix[:-1]] for prefix in prefixes[1:]], np.int64
        )
        self._first_child = 1 + np.searchsorted(parents, np.arange(len(prefixes) + 1))
        code_points = [-1, *(ord(prefix[-1]) for prefix in prefixes[1:])]
        self._alphabet, self._letters = np.unique(code_points, return_inverse=True)
        self._terms = np.full(len(prefixes), -1)
        self._terms[[node_by_prefix[term] for term in terms]] = np.arange(len(terms))
        self._reach = len(prefixes[-1]) + MAX_EDITS
        self._known: dict[str, int] = {}

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's nearest term within ``allowed_edits`` (or -1) and its edit distance.

        Ties are broken by the lowest term index. Results are cached for a bounded number of words.
        """
        texts = words.to_numpy(zero_copy_only=False)
        results = np.fromiter(
            map(self._known.get, texts, repeat(-1)), np.int64, len(texts)
        )
        cache_misses = np.flatnonzero(
            (results < 0) & (pc.utf8_length(words).to_numpy() <= self._reach)
        )
        term_ids, edits = self._search(words.take(cache_misses))
        results[cache_misses] = (term_ids + 1) * (MAX_EDITS + 1) + edits
        if len(self._known) < _WORD_CACHE_SIZE:
            self._known.update(zip(texts[cache_misses], results[cache_misses].tolist()))
        term_ids, edits = np.divmod(results.clip(min=0), MAX_EDITS + 1)
        return term_ids - 1, edits

    def _search(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        best_terms = np.full(len(words), -1)
        edits = np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_WALK):
            word_ids, distances, term_ids = self._walk(
                words.slice(start, _WORDS_PER_WALK)
            )
            order = np.lexsort((term_ids, distances))
            matched, first = np.unique(word_ids[order], return_index=True)
            best_terms[start + matched], edits[start + matched] = (
                term_ids[order[first]],
                distances[order[first]],
            )
        return best_terms, edits

    def _walk(self, words: pa.Array) -> np.ndarray:
        """Return all matches as an array with three rows: word index, edit distance and term index.

        Bit i of ``states[e]`` is set if the path to a node matches a word's first i characters with at most e edits.
        A branch is pruned as soon as no bit is set.
        """
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        char_masks = self._occurrences(words, lengths)
        accept_masks = np.uint64(1) << lengths.astype(np.uint64)
        word_ids, nodes = np.arange(len(words)), np.zeros(len(words), np.int64)
        states = [
            np.full(len(words), (2 << edits) - 1, np.uint64)
            for edits in range(MAX_EDITS + 1)
        ]
        matches, depth = [], 0
        while len(word_ids):
            depth += 1
            fanout = self._first_child[nodes + 1] - self._first_child[nodes]
            word_ids, nodes = np.repeat(word_ids, fanout), np.repeat(
                self._first_child[nodes], fanout
            ) + positions_in_runs(fanout)
            match_masks = char_masks[word_ids, self._letters[nodes]]
            prev_states = [np.repeat(state, fanout) for state in states]
            states = [prev_states[0] << 1 & match_masks]
            for fewer_edits, same_edits in zip(prev_states, prev_states[1:]):
                states.append(
                    same_edits << 1 & match_masks
                    | fewer_edits
                    | (fewer_edits | states[-1]) << 1
                )

            active = np.flatnonzero(states[-1] & (accept_masks[word_ids] << 1) - 1)
            word_ids, nodes, states = (
                word_ids[active],
                nodes[active],
                [state[active] for state in states],
            )
            terminals = np.flatnonzero(self._terms[nodes] >= 0)
            distances = sum(
                state[terminals] & accept_masks[word_ids[terminals]] == 0
                for state in states
            )
            candidates = np.stack(
                [word_ids[terminals], distances, self._terms[nodes[terminals]]]
            )
            matches.append(
                candidates[
                    :,
                    distances
                    <= allowed_edits(np.minimum(lengths[word_ids[terminals]], depth)),
                ]
            )
        return np.concatenate(matches, axis=1)

    def _occurrences(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask per word and alphabet character, with bit i + 1 set if the character is at position i."""
        code_points = np.frombuffer(
            to_byte_buffers(words)[0].tobytes().decode().encode("utf-32-le"), np.int32
        )
        char_ids = np.searchsorted(self._alphabet, code_points).clip(
            max=len(self._alphabet) - 1
        )
        bits = (np.uint64(2) << positions_in_runs(lengths).astype(np.uint64)) * (
            self._alphabet[char_ids] == code_points
        )
        char_masks = np.zeros((len(words), len(self._alphabet)), np.uint64)
        np.add.at(
            char_masks.ravel(),
            np.repeat(np.arange(len(words)), lengths) * len(self._alphabet) + char_ids,
            bits,
        )
        return char_masks
