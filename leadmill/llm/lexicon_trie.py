"""Exact and fuzzy matching of words against lexicon terms."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from leadmill.llm.words import join_with_newlines, concat_ranges

STEM_MARK = "-"

_END, _FOREIGN = 0, 1
_WORD_BATCH_SIZE = 4096


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class LexiconTrie:
    """A trie of terms that is intersected with the Levenshtein automaton of each word.

    A state of a word's automaton is (position in the word, edit count). Pairing it with a trie node gives a
    state of the intersection, which accepts when the word is fully consumed at a terminal node. Only reachable
    states are generated, and transitions are vectorised over batches of thousands of words.

    An edit is an insertion, deletion, substitution or adjacent transposition. A term allows one edit per
    ``letters_per_edit`` letters, up to ``max_edits``. Terms and words must not contain newlines.

    A term that ends in ``STEM_MARK`` is a stem and matches any word with that exact prefix. Exact matches take
    precedence over stem matches, which take precedence over fuzzy matches.
    """

    def __init__(
        self, terms: Sequence[str], max_edits: int = 1, letters_per_edit: int = 5
    ):
        self.max_edits = max_edits
        alphabet = np.unique(_code_points("".join(terms)))
        self._symbol_of = np.full(
            max(alphabet.max(initial=0), ord("\n")) + 2, _FOREIGN, np.int32
        )
        self._symbol_of[alphabet] = np.arange(len(alphabet)) + 2
        self._symbol_of[ord("\n")] = _END

        edges: dict[tuple[int, int], int] = {}
        terminal_nodes = []
        for term in terms:
            node = 0
            for symbol in self._symbols(term.removesuffix(STEM_MARK)).tolist():
                node = edges.setdefault((node, symbol), len(edges) + 1)
            terminal_nodes.append(node)

        # The root is never a child, so 0 also serves as the sentinel for a missing edge.
        self._child = np.zeros((len(edges) + 1, len(alphabet) + 2), np.int32)
        for edge, child in edges.items():
            self._child[edge] = child
        self._children = self._child[self._child > 0]
        self._child_count = (self._child > 0).sum(axis=1)
        self._first_child = np.cumsum(self._child_count) - self._child_count
        self._term, self._stem, self._tolerance = np.full((3, len(self._child)), -1)
        for index, (term, node) in enumerate(zip(terms, terminal_nodes, strict=True)):
            if term.endswith(STEM_MARK):
                self._stem[node] = index
            else:
                self._term[node], self._tolerance[node] = (
                    index,
                    len(term) // letters_per_edit,
                )

    def _symbols(self, text: str) -> np.ndarray:
        return self._symbol_of.take(_code_points(text), mode="clip")

    def match(self, words: Sequence[str] | pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's closest term index (lowest on a tie, -1 if unmatched) and its edit distance."""
        words = pa.array(words, pa.large_string())
        terms = np.full(len(words), -1)
        edits = np.zeros(len(words), int)
        for start in range(0, len(words), _WORD_BATCH_SIZE):
            batch = slice(start, start + _WORD_BATCH_SIZE)
            self._match_into(words[batch], terms[batch], edits[batch])
        return terms, edits

    def _match_into(
        self, words: pa.Array, terms: np.ndarray, edits: np.ndarray
    ) -> None:
        symbols = self._symbols(join_with_newlines(words).decode() + "\n")
        word_ends = np.flatnonzero(symbols == _END)
        positions = np.concatenate([[0], word_ends[:-1] + 1])
        nodes = np.zeros(len(words), np.int32)

        def record_matches(
            match_positions: np.ndarray, term_indices: np.ndarray, num_edits: int
        ) -> None:
            best_terms = np.full(len(words), np.iinfo(np.int64).max)
            np.minimum.at(
                best_terms, np.searchsorted(word_ends, match_positions), term_indices
            )
            is_new_match = (terms < 0) & (best_terms < np.iinfo(np.int64).max)
            terms[is_new_match], edits[is_new_match] = (
                best_terms[is_new_match],
                num_edits,
            )

        for num_edits in range(self.max_edits + 1):
            if num_edits:
                positions, nodes = self._after_one_edit(symbols, positions, nodes)
            positions, nodes = self._after_right_letters(symbols, positions, nodes)
            final_states = np.flatnonzero(symbols[positions] == _END)
            final_states = final_states[
                self._tolerance[nodes[final_states]] >= num_edits
            ]
            record_matches(
                positions[final_states], self._term[nodes[final_states]], num_edits
            )
            if not num_edits:
                stem_states = np.flatnonzero(self._stem[nodes] >= 0)
                record_matches(
                    positions[stem_states], self._stem[nodes[stem_states]], num_edits
                )

    def _after_right_letters(
        self, symbols: np.ndarray, positions: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the given states and all states reachable from them without an edit."""
        all_positions, all_nodes = [positions], [nodes]
        while len(positions):
            children = self._child[nodes, symbols[positions]]
            active_states = np.flatnonzero(children)
            positions = positions[active_states] + 1
            nodes = children[active_states]
            all_positions.append(positions)
            all_nodes.append(nodes)
        return np.concatenate(all_positions), np.concatenate(all_nodes)

    def _after_one_edit(
        self, symbols: np.ndarray, positions: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        insert_positions = np.repeat(positions, self._child_count[nodes])
        children = self._children[
            concat_ranges(self._first_child[nodes], self._child_count[nodes])
        ]
        can_replace = symbols[insert_positions] != _END

        has_input = symbols[positions] != _END
        positions = positions[has_input]
        nodes = nodes[has_input]
        intermediate_nodes = self._child[nodes, symbols[positions + 1]]
        swap_nodes = self._child[intermediate_nodes, symbols[positions]]
        can_swap = (intermediate_nodes > 0) & (swap_nodes > 0)
        return (
            np.concatenate(
                [
                    insert_positions,
                    insert_positions[can_replace] + 1,
                    positions + 1,
                    positions[can_swap] + 2,
                ]
            ),
            np.concatenate(
                [children, children[can_replace], nodes, swap_nodes[can_swap]]
            ),
        )
