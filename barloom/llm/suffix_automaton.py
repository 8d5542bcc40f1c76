"""A generalised suffix automaton: the minimal automaton that accepts every substring of several word sequences."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

_START, _NONE = 0, -1


class SuffixAutomaton:
    """A suffix automaton over words. Each state represents the substrings that share a set of end positions.

    Attributes:
        ends: the end positions of each state, as (sequence index, exclusive end index) pairs.
        completes: for each state, the indices of the sequences that are suffixes of its longest substring.
    """

    def __init__(self, sequences: Sequence[Sequence[bytes]]) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._link, self._longest = [_NONE], [0]
        for sequence in sequences:
            state = _START
            for word in sequence:
                state = self._extend(state, word)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for seq_id, sequence in enumerate(sequences):
            for end, _, state in self.matching_statistics(sequence):
                while state != _START:
                    self.ends[state].append((seq_id, end))
                    state = self._link[state]
        self.completes: list[list[int]] = [[] for _ in self._moves]
        for state in sorted(range(1, len(self._moves)), key=self._longest.__getitem__):
            exact_matches = [
                seq_id
                for seq_id, end in self.ends[state]
                if end == self._longest[state] == len(sequences[seq_id])
            ]
            self.completes[state] = exact_matches + self.completes[self._link[state]]

    def matching_statistics(
        self, words: Iterable[bytes], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Scan ``words`` and yield the end index, length and state of the longest match ending at each position."""
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        vocabulary = transitions[_START]
        state = _START
        length = 0
        for end, word in enumerate(words, start=1):
            if word not in vocabulary:
                state, length = _START, 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = max_lengths[state]
            state = transitions[state][word]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_target(last, word)
        new_state = self._add_state({}, _START, self._longest[last] + 1)
        state = last
        while state != _NONE and word not in self._moves[state]:
            self._moves[state][word] = new_state
            state = self._link[state]
        if state != _NONE:
            self._link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning a state if needed."""
        target = self._moves[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state != _NONE and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[bytes, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
