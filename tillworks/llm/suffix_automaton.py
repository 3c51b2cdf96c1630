"""A generalised suffix automaton that accepts every substring of multiple token sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence

_ROOT = 0


class SuffixAutomaton:
    """Built online in linear time (Blumer et al., 1985), restarting at the root for each sequence.

    A state represents the substrings that share the same end positions. They are suffixes of each
    other, and the state's suffix link points to the state of the next shorter suffix.
    """

    def __init__(self, sequences: Sequence[Sequence[Hashable]]):
        self._next: list[dict] = [{}]
        self._link = [-1]
        self._longest = [0]
        prefixes = []
        for sequence_index, sequence in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, (sequence_index, end)))

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._link]
        for state, position in prefixes:
            while state != _ROOT:
                self._ends[state].append(position)
                state = self._link[state]

    def matching_statistics(
        self, tokens: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Find the longest indexed substring ending at each token, in one pass over `tokens`.

        Yields the number of tokens read, the match length and the match state, for matches of at
        least `min_length` tokens.
        """
        transitions = self._next
        links = self._link
        max_lengths = self._longest
        known_tokens = transitions[_ROOT]
        state = length = 0
        for end, token in enumerate(tokens, 1):
            if token not in known_tokens:
                state = length = 0
                continue
            while token not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            state = transitions[state][token]
            length += 1
            if length >= min_length:
                yield end, length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Map (sequence, end) to length for a match and its suffixes of at least `min_length`."""
        match_lengths: dict[tuple[int, int], int] = {}
        while length >= max(min_length, 1):
            match_lengths = dict.fromkeys(self._ends[state], length) | match_lengths
            state = self._link[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last: int, token: Hashable) -> int:
        if token in self._next[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        while last >= 0 and token not in self._next[last]:
            self._next[last][token] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, token)
        return new_state

    def _exact_successor(self, state: int, token: Hashable) -> int:
        """Return the state whose longest substring is `state`'s plus `token`, cloning if needed."""
        target = self._next[state][token]
        max_length = self._longest[state] + 1
        if self._longest[target] == max_length:
            return target
        clone = self._add_state(
            dict(self._next[target]), self._link[target], max_length
        )
        self._link[target] = clone
        while state >= 0 and self._next[state].get(token) == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(self, transitions: dict, link: int, max_length: int) -> int:
        self._next.append(transitions)
        self._link.append(link)
        self._longest.append(max_length)
        return len(self._link) - 1
