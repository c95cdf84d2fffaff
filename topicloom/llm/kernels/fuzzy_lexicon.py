"""Fuzzy matching of words against a lexicon within a maximum edit distance (Schulz and Mihov 2002).

The Levenshtein automaton is intersected with the lexicon's trie: a state is the set of trie nodes
reachable from the input so far, each with its minimum edit count. The product automaton is determinized
lazily, so each transition is computed once and all words then advance by table lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from topicloom.llm.kernels.arrays import distinct, find_sorted
from topicloom.llm.kernels.words import code_points

STEM_MARK = "*"
# Letters required per allowed edit. Stems require more because they match any suffix.
LETTERS_PER_EDIT, STEM_LETTERS_PER_EDIT = 4, 7

_DEAD, _START, _UNKNOWN = 0, 1, -1


class FuzzyLexicon:
    """Fuzzy matcher for terms in priority order. A term ending in ``*`` is a stem and matches by prefix."""

    def __init__(self, terms: Sequence[str], max_edits: int) -> None:
        self._alphabet = distinct(
            np.array([ord(letter) for term in terms for letter in term], np.uint32)
        )
        self._children: list[dict[int, int]] = [{}]
        self._edits_below = [0]
        self._accepts: dict[int, tuple[int, int]] = {}
        self._any_ending: dict[int, int] = {}
        for term_idx, term in enumerate(terms):
            self._insert(term_idx, term, max_edits)

        self._states: list[dict[int, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._matches: list[tuple[int, int]] = []
        self._transitions = np.full((2, len(self._alphabet) + 1), _UNKNOWN, np.int32)
        for frontier in ([], [(0, 0)]):
            self._state(frontier)

    def match(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the closest term for each word (-1 if none matches) and its edit distance."""
        codepoints, bounds = code_points(words)
        state = np.full(len(words), _START)
        position = bounds[:-1].copy()
        active = np.flatnonzero(position < bounds[1:])
        while len(active):
            source = state[active]
            letter = find_sorted(self._alphabet, codepoints[position[active]])
            for pair in distinct(
                (source << 32 | letter)[self._transitions[source, letter] == _UNKNOWN]
            ).tolist():
                self._add_transition(pair >> 32, pair & 0xFFFFFFFF)
            state[active] = self._transitions[source, letter]
            position[active] += 1
            active = active[
                (state[active] != _DEAD) & (position[active] < bounds[active + 1])
            ]
        edits, term_idx = np.array(self._matches)[state].T
        return term_idx, edits

    def _insert(self, term_idx: int, term: str, max_edits: int) -> None:
        is_stem = term.endswith(STEM_MARK)
        edit_limit = min(
            max_edits,
            (
                (len(term) - 1) // STEM_LETTERS_PER_EDIT
                if is_stem
                else len(term) // LETTERS_PER_EDIT
            ),
        )
        path = [0]
        for letter in np.searchsorted(
            self._alphabet, list(map(ord, term.removesuffix(STEM_MARK)))
        ).tolist():
            if letter not in self._children[path[-1]]:
                self._children[path[-1]][letter] = self._new_node()
            path.append(self._children[path[-1]][letter])
        if is_stem:
            if path[-1] not in self._any_ending:
                wildcard_node = self._new_node()
                self._any_ending |= {
                    path[-1]: wildcard_node,
                    wildcard_node: wildcard_node,
                }
            path.append(self._any_ending[path[-1]])
        for node in path:
            self._edits_below[node] = max(self._edits_below[node], edit_limit)
        self._accepts.setdefault(path[-1], (term_idx, edit_limit))

    def _new_node(self) -> int:
        self._children.append({})
        self._edits_below.append(0)
        return len(self._children) - 1

    def _add_transition(self, source: int, letter: int) -> None:
        frontier = []
        for node, edits in self._states[source].items():
            if self._any_ending.get(node) == node:
                frontier.append((node, edits))
            if letter in self._children[node]:
                frontier.append((self._children[node][letter], edits))
            if edits < self._edits_below[node]:  # Insertion or substitution.
                frontier += [
                    (target, edits + 1)
                    for target in (node, *self._children[node].values())
                ]
        target = self._state(frontier)
        self._transitions[source, letter] = target

    def _state(self, frontier: list[tuple[int, int]]) -> int:
        """Get or create the state ID for the epsilon closure (deletions, wildcards) of ``(node, edits)`` pairs."""
        min_edits: dict[int, int] = {}
        while frontier:
            node, edits = frontier.pop()
            if edits < min_edits.get(node, self._edits_below[node] + 1):
                min_edits[node] = edits
                if node in self._any_ending:
                    frontier.append((self._any_ending[node], edits))
                if edits < self._edits_below[node]:
                    frontier += [
                        (child, edits + 1) for child in self._children[node].values()
                    ]

        state_id = self._numbers.setdefault(
            frozenset(min_edits.items()), len(self._states)
        )
        if state_id == len(self._states):
            accepting = [
                (edits, *self._accepts[node])
                for node, edits in min_edits.items()
                if node in self._accepts
            ]
            self._matches.append(
                min(
                    (
                        (edits, term_idx)
                        for edits, term_idx, edit_limit in accepting
                        if edits <= edit_limit
                    ),
                    default=(0, -1),
                )
            )
            self._states.append(min_edits)
            if state_id == len(self._transitions):
                self._transitions = np.vstack(
                    [self._transitions, np.full_like(self._transitions, _UNKNOWN)]
                )
        return state_id
