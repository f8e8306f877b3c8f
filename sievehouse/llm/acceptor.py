"""Minimal DFA over word lists, composed with a single-edit transducer to find similar word pairs.

States and arcs are array indices, and each step is vectorized over all states of a level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from sievehouse.llm.words import (
    build_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_LETTER_BITS = 21
_STATE_BITS = 31


class Acceptor:
    """Minimal deterministic automaton that accepts several word lists, each from its own initial state.

    It also acts as a perfect hash: a word's index is the index of its list's first word plus the sum of
    ``skipped`` along its path (Lucchesi and Kowaltowski, 1993). A state's arcs are contiguous and sorted by letter.
    """

    def __init__(
        self, code_points: np.ndarray, word_offsets: np.ndarray, first_words: np.ndarray
    ) -> None:
        """Build from words delimited by ``word_offsets``. Each list starts at one of ``first_words`` and must be sorted."""
        trie = _Trie(code_points, word_offsets, first_words)
        class_ids = trie.equivalence_classes()
        _, representatives = np.unique(class_ids, return_index=True)
        arcs = concat_ranges(
            trie.first_arc[representatives], trie.degree[representatives]
        )

        self.first_words = first_words
        self.initial = class_ids[: len(first_words)]
        self.final = trie.final[representatives]
        self.first_arc = lengths_to_offsets(trie.degree[representatives])
        self.letter = trie.letter[arcs]
        self.target = class_ids[trie.target[arcs]]
        source = offsets_to_row_indices(self.first_arc)
        cumulative_words = lengths_to_offsets(trie.words[trie.target[arcs]])
        self.skipped = (
            self.final[source]
            + cumulative_words[:-1]
            - cumulative_words[self.first_arc[source]]
        )
        self._labels = np.append(
            source << _LETTER_BITS | self.letter, np.iinfo(np.int64).max
        )

    def arcs_with(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Return the arc index for each (state, letter) pair, or -1 if there is no such arc."""
        labels = states << _LETTER_BITS | letters
        arcs = np.searchsorted(self._labels, labels)
        return np.where(self._labels[arcs] == labels, arcs, -1)


class _Trie:
    """Array-backed trie with states numbered in breadth-first order.

    For each state, ``words`` is the number of words in its subtree and ``height`` is the subtree's height in arcs.
    """

    def __init__(
        self, code_points: np.ndarray, word_offsets: np.ndarray, first_words: np.ndarray
    ) -> None:
        lengths = np.diff(word_offsets)
        word_states = offsets_to_row_indices(np.append(first_words, len(lengths)))
        levels, num_states = [], len(first_words)
        for depth in range(lengths.max()):
            active = np.flatnonzero(lengths > depth)
            labels = (
                word_states[active] << _LETTER_BITS
                | code_points[word_offsets[active] + depth]
            )
            labels, inverse = np.unique(labels, return_inverse=True)
            word_states[active], num_states = num_states + inverse, num_states + len(
                labels
            )
            levels.append(labels)
        self.source, self.letter = np.divmod(np.concatenate(levels), 1 << _LETTER_BITS)
        self.target = np.arange(len(first_words), num_states)
        self.degree = np.bincount(self.source, minlength=num_states)
        self.first_arc = lengths_to_offsets(self.degree)
        self.words = np.bincount(word_states, minlength=num_states)
        self.height = np.zeros(num_states, np.int64)
        self.final = self.words > 0
        for level in reversed(
            np.split(
                np.arange(len(self.source)),
                np.cumsum([len(level_labels) for level_labels in levels]),
            )
        ):
            np.add.at(self.words, self.source[level], self.words[self.target[level]])
            np.maximum.at(
                self.height, self.source[level], self.height[self.target[level]] + 1
            )

    def equivalence_classes(self) -> np.ndarray:
        """Return a class id per state, shared by states that accept the same suffixes (Revuz, 1992)."""
        classes = np.zeros(len(self.final), np.int64)
        num_classes = 1
        for height in range(1, self.height.max() + 1):
            states = np.flatnonzero(self.height == height)
            arcs = concat_ranges(self.first_arc[states], self.degree[states])
            labels = (
                classes[self.target[arcs]] << _LETTER_BITS | self.letter[arcs]
            ) << 1
            labels |= self.final[self.source[arcs]]
            signatures = build_binary_array(
                labels, labels.itemsize * lengths_to_offsets(self.degree[states])
            ).dictionary_encode()
            (
                classes[states],
                num_classes,
            ) = num_classes + signatures.indices.to_numpy(), num_classes + len(
                signatures.dictionary
            )
        return classes


class _Arcs(NamedTuple):
    """Arcs between consecutive layers of composed states, with their increments to the input and output word indices."""

    source: np.ndarray
    target: np.ndarray
    skipped_in: np.ndarray
    skipped_out: np.ndarray

    def taken(self, selector: np.ndarray) -> _Arcs:
        return _Arcs(*(column[selector] for column in self))


def find_one_edit_pairs(acceptor: Acceptor) -> np.ndarray:
    """Return a (2, n) array of word indices: the pairs within a list that differ by one substitution or insertion.

    The composition of acceptor, edit transducer and acceptor is built forward from the initial states, one
    output letter per layer. Dead ends are then pruned in a backward pass, so every traversed path yields a
    pair. Each pair appears once, with the shorter word first, or the lexicographically smaller one on a tie.
    """
    states, initial_indices = np.unique(
        _encode_composed_state(0, acceptor.initial, acceptor.initial),
        return_inverse=True,
    )
    accepting, layers = [], []
    while len(states):
        edit_states, input_states, output_states = _parts(states)
        accepting.append(
            (edit_states == 1)
            & acceptor.final[input_states]
            & acceptor.final[output_states]
        )
        arcs = _expand_arcs(acceptor, edit_states, input_states, output_states)
        states, targets = np.unique(arcs.target, return_inverse=True)
        layers.append(arcs._replace(target=targets))

    is_live = np.zeros(0, bool)
    for depth in reversed(range(len(layers))):
        arcs = layers[depth].taken(is_live[layers[depth].target])
        layers[depth], is_live = (
            arcs.taken(np.argsort(arcs.source)),
            accepting[depth].copy(),
        )
        is_live[arcs.source] = True

    states = initial_indices
    pairs = acceptor.first_words << 32 | acceptor.first_words
    accepted_pairs = []
    for is_accepting, arcs in zip(accepting, layers):
        accepted_pairs.append(pairs[is_accepting[states]])
        first_arc = lengths_to_offsets(
            np.bincount(arcs.source, minlength=len(is_accepting))
        )
        out_degrees = first_arc[states + 1] - first_arc[states]
        arcs = arcs.taken(concat_ranges(first_arc[states], out_degrees))
        states = arcs.target
        pairs = np.repeat(pairs, out_degrees) + (
            arcs.skipped_in << 32 | arcs.skipped_out
        )
    # Deduplicate: inserting a letter before or after an identical letter yields the same pair.
    return np.stack(np.divmod(np.unique(np.concatenate(accepted_pairs)), 1 << 32))


def _expand_arcs(
    acceptor: Acceptor,
    edit_states: np.ndarray,
    input_states: np.ndarray,
    output_states: np.ndarray,
) -> _Arcs:
    """Return the outgoing copy, insertion and substitution arcs of a layer of composed states.

    The transducer copies letters in both of its states, and one insertion or substitution moves it to the second.
    Deletions and substitutions by a smaller letter are omitted because they yield the same pairs, swapped.
    """
    degrees = acceptor.first_arc[output_states + 1] - acceptor.first_arc[output_states]
    sources = np.repeat(np.arange(len(output_states)), degrees)
    output_arcs = concat_ranges(acceptor.first_arc[output_states], degrees)

    def build_arcs(
        indices: np.ndarray,
        next_edit_state: np.ndarray | int,
        input_arcs: np.ndarray | None,
    ) -> _Arcs:
        source = sources[indices]
        output_arc = output_arcs[indices]
        if input_arcs is None:
            next_input_state = input_states[source]
            skipped = np.zeros_like(source)
        else:
            next_input_state = acceptor.target[input_arcs]
            skipped = acceptor.skipped[input_arcs]
        return _Arcs(
            source,
            _encode_composed_state(
                next_edit_state, next_input_state, acceptor.target[output_arc]
            ),
            skipped,
            acceptor.skipped[output_arc],
        )

    matching_arcs = acceptor.arcs_with(
        input_states[sources], acceptor.letter[output_arcs]
    )
    copyable = np.flatnonzero(matching_arcs >= 0)
    unedited = np.flatnonzero(edit_states[sources] == 0)
    first_arcs = acceptor.first_arc[input_states[sources[unedited]]]
    num_smaller = matching_arcs[unedited] - first_arcs
    copies = build_arcs(
        copyable, edit_states[sources[copyable]], matching_arcs[copyable]
    )
    insertions = build_arcs(unedited, 1, None)
    substitutions = build_arcs(
        np.repeat(unedited, num_smaller), 1, concat_ranges(first_arcs, num_smaller)
    )
    return _Arcs(*map(np.concatenate, zip(copies, insertions, substitutions)))


def _encode_composed_state(
    edit_states: np.ndarray | int, input_states: np.ndarray, output_states: np.ndarray
) -> np.ndarray:
    """Pack the transducer state and the acceptor's input and output states into one integer."""
    return (edit_states << _STATE_BITS | input_states) << _STATE_BITS | output_states


def _parts(states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    mask = (1 << _STATE_BITS) - 1
    return states >> 2 * _STATE_BITS, states >> _STATE_BITS & mask, states & mask
