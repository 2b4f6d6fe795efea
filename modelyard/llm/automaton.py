"""An Aho-Corasick automaton over the word n-grams of a set of texts, using about 30 bytes per word.

The patterns overlap, so the trie is stored implicitly. A state is a ``(position, depth)`` pair: the
n-gram of ``depth`` words whose first occurrence is at ``position``. Consuming the word that follows
that occurrence only increments the depth. All other transitions are stored in one sorted table, at
most one per position. The trie also contains the shorter suffixes of each text, so every state's
failure link points to its n-gram without the first word.

A state depends only on the last ``window`` words, so a scan splits its input into overlapping lanes
and advances all of them in each vectorised step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from modelyard.llm.texts import spread

# Word ids start at 1. This sentinel marks the end of a text or an out-of-vocabulary word.
GAP = 0
LANE_WORDS = 64


class Automaton(NamedTuple):
    """An implicit trie over ``words``, the concatenated texts, each terminated by ``GAP``.

    N-grams starting at position ``i`` are first occurrences if longer than ``forks[i]``; the rest
    also start at ``parents[i]``. ``branches`` holds the sorted transition keys and ``targets`` the
    positions they lead to.
    """

    window: int
    vocabulary_size: int
    words: np.ndarray
    forks: np.ndarray
    parents: np.ndarray
    branches: np.ndarray
    targets: np.ndarray

    def state_numbers(
        self, positions: np.ndarray, depths: np.ndarray | int
    ) -> np.ndarray:
        return positions.astype(np.int64) * (self.window + 1) + depths

    def branch_keys(
        self, positions: np.ndarray, depths: np.ndarray | int, words: np.ndarray
    ):
        return (
            self.state_numbers(positions, depths) * (self.vocabulary_size + 1) + words
        )

    def first_places(
        self, positions: np.ndarray, depths: np.ndarray | int
    ) -> np.ndarray:
        """Return the position of the first occurrence of each n-gram."""
        positions, depths = positions.copy(), np.broadcast_to(depths, positions.shape)
        pending = np.flatnonzero(depths <= self.forks[positions])
        while len(pending):
            positions[pending] = self.parents[positions[pending]]
            pending = pending[depths[pending] <= self.forks[positions[pending]]]
        return positions


def build_automaton(words: np.ndarray, bounds: np.ndarray, window: int) -> Automaton:
    """Build the trie breadth-first from word ids and text boundary offsets."""
    words = np.append(np.insert(words, bounds[1:], GAP), GAP).astype(np.int32)
    forks = np.full(len(words), window, np.int16)
    parents = np.zeros(len(words), np.int32)
    forks[0] = -1
    automaton = Automaton(window, int(words.max()), words, forks, parents, None, None)
    # A sentinel key larger than all others keeps every binary search in bounds.
    branches = [np.array([np.iinfo(np.int64).max])]
    targets = [np.zeros(1, np.int32)]

    # Positions whose n-grams up to the current depth all occur earlier, at their parents.
    active = np.arange(1, len(words), dtype=np.int32)
    for depth in range(window):
        active = active[words[active + depth] != GAP]
        diverging = active[words[active + depth] != words[parents[active] + depth]]
        keys = automaton.branch_keys(
            parents[diverging], depth, words[diverging + depth]
        )
        keys, first_indices, groups = np.unique(
            keys, return_index=True, return_inverse=True
        )
        new_targets = diverging[first_indices]
        parents[diverging] = np.where(
            diverging == new_targets[groups], parents[diverging], new_targets[groups]
        )
        forks[new_targets] = depth
        branches.append(keys)
        targets.append(new_targets)
        active = active[forks[active] == window]

    branches = np.concatenate(branches)
    targets = np.concatenate(targets)
    order = np.argsort(branches)
    return automaton._replace(branches=branches[order], targets=targets[order])


def get_window_patterns(
    automaton: Automaton, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and state number of each window; a shorter text is a single window."""
    word_counts = np.diff(bounds)
    lengths = np.minimum(word_counts, automaton.window)
    text_indices, offsets = spread(
        np.where(word_counts > 0, word_counts - lengths + 1, 0)
    )
    positions = automaton.first_places(
        bounds[text_indices] + text_indices + offsets, lengths[text_indices]
    )
    return text_indices, automaton.state_numbers(positions, lengths[text_indices])


def advance_states(
    automaton: Automaton,
    positions: np.ndarray,
    depths: np.ndarray,
    next_words: np.ndarray,
) -> None:
    """Advance each lane's state in place by one word, following failure links as needed."""
    positions[next_words == GAP] = depths[next_words == GAP] = 0
    lanes = np.flatnonzero(next_words)
    while len(lanes):
        position = positions[lanes]
        depth = depths[lanes]
        word = next_words[lanes]
        keys = automaton.branch_keys(position, depth, word)
        branch_indices = np.searchsorted(automaton.branches, keys)
        has_branch = automaton.branches[branch_indices] == keys
        failed = ~has_branch & (
            (automaton.words[position + depth] != word) | (depth == automaton.window)
        )
        position[has_branch] = automaton.targets[branch_indices[has_branch]]
        position[failed] = automaton.first_places(
            position[failed] + 1, depth[failed] - 1
        )
        positions[lanes], depths[lanes] = position, np.where(
            failed, depth - 1, depth + 1
        )
        lanes = lanes[failed]


def scan(
    automaton: Automaton, words: np.ndarray, lengths: list[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan the words once, yielding each length with its matches' last-word indices and states."""
    overlap = automaton.window - 1
    padded = np.pad(
        words, (overlap, LANE_WORDS - len(words) % LANE_WORDS), constant_values=GAP
    )
    lanes = sliding_window_view(padded, overlap + LANE_WORDS)[::LANE_WORDS]
    state = np.zeros((2, len(lanes)), np.int64)
    history = []
    for next_words in lanes.T:
        advance_states(automaton, *state, next_words)
        history.append(state.copy())
    positions, depths = np.stack(history[overlap:], axis=2).reshape(2, -1)

    for length in lengths:
        last_indices = np.flatnonzero(depths >= length)
        starts = automaton.first_places(
            positions[last_indices] + depths[last_indices] - length, length
        )
        yield length, last_indices, automaton.state_numbers(starts, length)
