"""A generalised suffix automaton over word codes (Blumer et al., 1987)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """An automaton that matches every word n-gram of its items, using at most two states per word.

    Each item is a ``(name, words, width)`` tuple. A window is any ``width`` consecutive words of an item,
    and :meth:`windows` finds all occurrences of all windows in a stream of words.
    """

    def __init__(self, items: Sequence[tuple[str | None, list[int], int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.link = [-1]
        self.longest = [0]
        for _, words, _ in items:
            state = ROOT
            for word in words:
                state = self._extend(state, word)

        # state -> window width -> names of the items containing that window
        self.owners: dict[int, dict[int, set[str | None]]] = {}
        for name, words, width in items:
            self._mark_windows(name, words, width)
        self._nearest_marked = [ROOT] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.longest.__getitem__):
            self._nearest_marked[state] = (
                state
                if state in self.owners
                else self._nearest_marked[self.link[state]]
            )

    def _add_state(
        self, max_length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._split(state, word)
        new_state = self._add_state(self.longest[state] + 1, ROOT, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: int) -> int:
        """Return the state whose longest n-gram is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _mark_windows(self, name: str | None, words: list[int], width: int) -> None:
        state = ROOT
        for prefix_length, word in enumerate(words, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= width:
                state = self.link[state]
            if prefix_length >= width:
                self.owners.setdefault(state, {}).setdefault(width, set()).add(name)

    def windows(self, words: Iterable[int]) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(end, width, state, match_length)`` for each matching window in a stream.

        ``owners[state][width]`` holds the names of the items containing the window. ``match_length`` is the
        length of the longest n-gram from any item that ends at the same word.
        """
        transitions = self.moves
        suffix_links = self.link
        max_lengths = self.longest
        nearest_marked = self._nearest_marked
        state, match_length = ROOT, 0
        for end, word in enumerate(words, 1):
            while state != ROOT and word not in transitions[state]:
                state = suffix_links[state]
                match_length = max_lengths[state]
            if word in transitions[state]:
                state = transitions[state][word]
                match_length = match_length + 1
            marked_state = nearest_marked[state]
            while marked_state != ROOT:
                for width in self.owners[marked_state]:
                    if width <= match_length:
                        yield end, width, marked_state, match_length
                marked_state = nearest_marked[suffix_links[marked_state]]
