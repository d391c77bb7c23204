"""A generalised suffix automaton (Blumer et al., 1987) that accepts every word-level substring of any template."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions in the templates. State 0 is the root."""

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for word in sequence:
                state = self._extend(state, word)

    def matching_statistics(self, words: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest template substring ending at each input word."""
        state = length = 0
        for word in words:
            while state and word not in self._moves[state]:
                state = self._links[state]
                length = self._lengths[state]
            if word in self._moves[state]:
                state = self._moves[state][word]
                length = length + 1
            yield state, length

    def suffixes(self, state: int) -> Iterator[tuple[int, int]]:
        """Yield each non-root state on the suffix-link path from ``state``, with its longest substring's length."""
        while state:
            yield state, self._lengths[state]
            state = self._links[state]

    def _extend(self, last: int, word: int) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._add_state({}, 0, self._lengths[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._links[last]
        if last >= 0:
            self._links[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        successor = self._moves[state][word]
        length = self._lengths[state] + 1
        if self._lengths[successor] == length:
            return successor
        clone = self._add_state(
            dict(self._moves[successor]), self._links[successor], length
        )
        self._links[successor] = clone
        while state >= 0 and self._moves[state].get(word) == successor:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
