"""Vectorized fuzzy matching of words against a trie of terms, using bit-parallel Levenshtein automata.

A word's automaton has one state per (characters consumed, edit count) pair. The states for each
edit count are packed into an integer bitmask, so following a trie edge takes a few shifts.
A branch is pruned as soon as no state is active. An adjacent transposition counts as one edit.
Terms too long for 64 bits are kept out of the trie and matched by the same automata on Python integers.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence

import numpy as np

from sievehouse.llm.words import lengths_to_offsets, concat_ranges

SUFFIX_WILDCARD = "*"
MAX_TRIE_DEPTH = 32
MAX_EDITS = 2

# Minimum word lengths at which one and two edits, respectively, are accepted as a misspelling.
_EDIT_LENGTH_THRESHOLDS = (4, 8)

# Words that share a prefix of this length match the same trie terms.
_MAX_MATCH_PREFIX_LENGTH = MAX_TRIE_DEPTH + MAX_EDITS + 1

_PAIRS_PER_TRAVERSAL = 1 << 20

States = list[np.ndarray]


def get_allowed_edits(lengths: np.ndarray) -> np.ndarray:
    return np.searchsorted(_EDIT_LENGTH_THRESHOLDS, lengths, side="right")


class Lexicon:
    def __init__(self, terms: Iterable[str]) -> None:
        """Build the trie. Each term is a whole word, or a prefix such as ``idiot*`` that matches any suffix."""
        self.terms = list(terms)
        literals = {
            term_id: term.removesuffix(SUFFIX_WILDCARD)
            for term_id, term in enumerate(self.terms)
        }
        if not all(literals.values()):
            raise ValueError("a term has at least one letter")
        self._long = {
            term_id: literals.pop(term_id)
            for term_id in [*literals]
            if len(literals[term_id]) > MAX_TRIE_DEPTH
        }

        # Number nodes breadth-first, sorted within each level, so that a node's children are contiguous.
        prefixes = {
            "",
            *(
                literal[: end + 1]
                for literal in literals.values()
                for end in range(len(literal))
            ),
        }
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
            )
        }
        parent_ids = np.array(
            [node_ids[prefix[:-1]] for prefix in node_ids if prefix], np.int64
        )
        self._children = np.bincount(parent_ids, minlength=len(node_ids))
        self._first_child = lengths_to_offsets(self._children)[:-1] + 1
        edge_labels = [ord(prefix[-1]) if prefix else 0 for prefix in node_ids]
        self._alphabet, self._letter = np.unique(edge_labels, return_inverse=True)
        self._word_at, self._stem_at = np.full((2, len(node_ids)), -1)
        for term_id, literal in literals.items():
            (self._word_at if self.terms[term_id] == literal else self._stem_at)[
                node_ids[literal]
            ] = term_id

    def search(self, words: Sequence[str], allow_fuzzy: np.ndarray) -> np.ndarray:
        """Return all matches as a three-row array of word index, term ID and edit distance.

        Only words flagged in ``allow_fuzzy`` can match with edits, up to the limit that both the word
        length and the term length allow.
        """
        batch_size = max(
            1, _PAIRS_PER_TRAVERSAL // max(len(self.terms), len(self._alphabet), 256)
        )
        matches = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(words), batch_size):
            batch = np.array(
                words[start : start + batch_size], f"<U{_MAX_MATCH_PREFIX_LENGTH}"
            )
            matches += [
                match + [[start], [0], [0]]
                for match in self._walk(batch, allow_fuzzy[start : start + batch_size])
            ]
        return np.hstack(
            [
                *matches,
                np.array([*self._long_matches(words, allow_fuzzy)], np.int64)
                .reshape(-1, 3)
                .T,
            ]
        )

    def _long_matches(
        self, words: Sequence[str], allow_fuzzy: np.ndarray
    ) -> Iterable[tuple[int, int, int]]:
        min_length = min(map(len, self._long.values()), default=0) - MAX_EDITS
        for word_index, word in enumerate(words if self._long else ()):
            for term_id, literal in (
                self._long.items() if len(word) >= min_length else ()
            ):
                max_edits = MAX_EDITS * int(allow_fuzzy[word_index])
                distance = _edits(
                    word[: len(literal) + max_edits + 1],
                    literal,
                    max_edits,
                    self.terms[term_id] != literal,
                )
                if distance <= max_edits:
                    yield word_index, term_id, distance

    def _walk(self, words: np.ndarray, allow_fuzzy: np.ndarray) -> Iterable[np.ndarray]:
        lengths = np.strings.str_len(words)
        allowed_edits = get_allowed_edits(lengths) * allow_fuzzy
        final_bits = 1 << lengths
        char_masks = self._places_of_letters(words, lengths)
        for max_edits in range(MAX_EDITS + 1):
            word_indices = np.flatnonzero(allowed_edits == max_edits)
            node_ids, depth = np.zeros_like(word_indices), 0
            states = [
                np.full(len(word_indices), (2 << edits) - 1)
                for edits in range(max_edits + 1)
            ]
            transpositions = [np.zeros_like(word_indices)] * max_edits
            while len(word_indices):
                parents = np.repeat(
                    np.arange(len(word_indices)), self._children[node_ids]
                )
                word_indices, node_ids, depth = (
                    word_indices[parents],
                    concat_ranges(
                        self._first_child[node_ids], self._children[node_ids]
                    ),
                    depth + 1,
                )
                states, transpositions = _step(
                    _select_states(states, parents),
                    _select_states(transpositions, parents),
                    char_masks[word_indices, self._letter[node_ids]],
                )
                active = np.flatnonzero(states[-1] & 2 * final_bits[word_indices] - 1)
                word_indices, node_ids, states, transpositions = (
                    word_indices[active],
                    node_ids[active],
                    _select_states(states, active),
                    _select_states(transpositions, active),
                )
                for term_ids, accept_masks in (
                    (self._word_at, final_bits),
                    (self._stem_at, 2 * final_bits - 1),
                ):
                    terminals = np.flatnonzero(term_ids[node_ids] >= 0)
                    distances = sum(
                        (state[terminals] & accept_masks[word_indices[terminals]]) == 0
                        for state in states
                    )
                    matches = np.stack(
                        [
                            word_indices[terminals],
                            term_ids[node_ids[terminals]],
                            distances,
                        ]
                    )
                    yield matches[
                        :, distances <= min(max_edits, get_allowed_edits(depth))
                    ]

    def _places_of_letters(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return, per word and trie character, the bitmask of states reachable by matching that character."""
        code_points = words.view("<u4").reshape(len(words), _MAX_MATCH_PREFIX_LENGTH)
        word_indices = np.repeat(np.arange(len(words)), lengths)
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        alphabet_indices = np.zeros(self._alphabet[-1] + 2, np.int64)
        alphabet_indices[self._alphabet] = np.arange(len(self._alphabet))
        char_masks = np.zeros(len(words) * len(self._alphabet), np.int64)
        np.add.at(
            char_masks,
            word_indices * len(self._alphabet)
            + alphabet_indices.take(code_points[word_indices, positions], mode="clip"),
            2 << positions,
        )
        return char_masks.reshape(len(words), -1)


def _edits(word: str, term: str, max_edits: int, is_prefix: bool) -> int:
    """Return the edit distance between ``word`` and ``term``, capped at ``max_edits + 1``."""
    char_masks = defaultdict(int)
    final_bit = 1 << len(word)
    for position, char in enumerate(word):
        char_masks[char] |= 2 << position
    states, transpositions = [(2 << edits) - 1 for edits in range(max_edits + 1)], [
        0
    ] * max_edits
    for char in term:
        states, transpositions = _step(states, transpositions, char_masks[char])
        if not states[-1] & 2 * final_bit - 1:
            break
    return sum(
        not state & (2 * final_bit - 1 if is_prefix else final_bit) for state in states
    )


def _select_states(states: States, indices: np.ndarray) -> States:
    return [state[indices] for state in states]


def _step(
    states: States, transpositions: States, char_mask: np.ndarray
) -> tuple[States, States]:
    """Advance the automata by one term character, allowing a match, deletion, substitution or insertion.

    ``transpositions`` are pending states that skipped a character of the word. They stay active only
    if it is the next character of the term.
    """
    next_states = [states[0] << 1 & char_mask]
    for prev_level, state, transposition in zip(states, states[1:], transpositions):
        next_states.append(
            state << 1 & char_mask
            | transposition & char_mask << 1
            | prev_level
            | (prev_level | next_states[-1]) << 1
        )
    return next_states, [prev_level << 2 & char_mask for prev_level in states[:-1]]
