"""A generalized suffix automaton that indexes all substrings of multiple token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Match(NamedTuple):
    """A match of ``length`` tokens at ``start`` in the input and ``offset`` in an indexed sequence."""

    start: int
    length: int
    sequence: int
    offset: int


class SuffixAutomaton:
    """Suffix automaton following Blumer et al. (1985), with at most two states per token.

    A match must span at least ``min_length`` tokens or cover an entire shorter sequence.
    """

    def __init__(
        self, sequences: Sequence[Sequence[Hashable]], min_length: int
    ) -> None:
        self._next: list[dict] = [{}]
        self._link, self._length = [0], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                next_token = sequence[end] if end < len(sequence) else None
                prefixes.append(
                    (
                        state,
                        (sequence_id, end, next_token, min(min_length, len(sequence))),
                    )
                )

        # End positions (endpos sets) per state, stored only if the state can meet the minimum length.
        self._ends: list[list[tuple]] = [[] for _ in self._next]
        for state, occurrence in prefixes:
            while self._length[state] >= occurrence[-1]:
                self._ends[state].append(occurrence)
                state = self._link[state]
        self._shortest = min((occurrence[-1] for _, occurrence in prefixes), default=1)

    def matching_statistics(
        self, tokens: Iterable[Hashable]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) for the longest match ending at each token, if long enough."""
        transitions, state, length = self._next, 0, 0
        vocabulary = transitions[0]
        min_length = self._shortest
        for end, token in enumerate(tokens, 1):
            if token not in vocabulary:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = self._link[state]
                length = self._length[state]
            state = transitions[state][token]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def maximal_matches(self, tokens: Sequence[Hashable]) -> Iterator[Match]:
        """Yield all matches that meet the minimum length and cannot be extended at either end."""
        for end, length, state in self.matching_statistics(tokens):
            lookahead = tokens[end] if end < len(tokens) else ()
            seen = set()
            while length >= self._shortest:
                for occurrence in self._ends[state]:
                    sequence_id, sequence_end, next_token, min_length = occurrence
                    if (
                        next_token != lookahead
                        and length >= min_length
                        and occurrence not in seen
                    ):
                        seen.add(occurrence)
                        yield Match(
                            end - length, length, sequence_id, sequence_end - length
                        )
                state = self._link[state]
                length = self._length[state]

    def _extend(self, last_state: int, token: Hashable) -> int:
        if token in self._next[last_state]:
            return self._split(last_state, token)
        new_state = self._add({}, 0, self._length[last_state] + 1)
        state = last_state
        while token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if self._next[state][token] != new_state:
            self._link[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: Hashable) -> int:
        """Return the state whose longest string is ``state``'s plus ``token``, cloning if needed."""
        target = self._next[state][token]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add(
            dict(self._next[target]), self._link[target], self._length[state] + 1
        )
        self._link[target] = clone
        while self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add(self, transitions: dict, suffix_link: int, length: int) -> int:
        self._next.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._next) - 1
