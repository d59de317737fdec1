"""A generalised suffix automaton that accepts every substring of a set of token sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions (Blumer et al., JACM 1987)."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for sequence_id, sequence in enumerate(sequences):
            for end, (_, state) in enumerate(self.matching_statistics(sequence), 1):
                while state:
                    self._ends[state].append((sequence_id, end))
                    state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest match ending at each token."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield length, state

    def occurrences(
        self, length: int, state: int, min_length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Find all occurrences of a match and of its suffixes with at least `min_length` tokens.

        Yields `(sequence id, exclusive end position, match length)` tuples.
        """
        seen: set[tuple[int, int]] = set()
        while state and length >= min_length:
            yield from (
                (*end_pos, length)
                for end_pos in self._ends[state]
                if end_pos not in seen
            )
            seen.update(self._ends[state])
            state = self._link[state]
            length = self._longest[state]

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, 0, self._longest[last] + 1)
        while last >= 0 and token not in self._moves[last]:
            self._moves[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of `state` plus `token`; clone if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._moves[target], self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(dict(transitions))
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
