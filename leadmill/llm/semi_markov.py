"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

A labelling of a line is a set of disjoint, typed segments of bounded length. Its score is the sum of
the segments' feature weights, plus a transition weight for the types of each pair of adjacent segments;
tokens outside any segment contribute nothing. Dynamic programming sums over all labellings for training
and finds the best one for tagging, so boundaries and types are predicted jointly.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, pairwise
from typing import NamedTuple

import numpy as np

from leadmill.llm.pii_segments import (
    BLOCK_SLOTS,
    FEATURE_SLOTS,
    MAX_TOKENS,
    TokenisedLines,
)

Span = tuple[int, int, str]

_TOKEN_BATCH_SIZE = 5_000
_LINES_PER_STEP = 48
_LEARNING_RATE = 0.3
# Floating-point tolerance: upper bounds and scores sum their weights in different orders.
_ROUNDING = 1e-3


class _ViterbiPath(NamedTuple):
    """A labelling, stored as its last segment and a backpointer to the preceding path."""

    score: float
    first: int
    stop: int
    kind: int
    before: _ViterbiPath | None


def _sum_feature_weights(
    weights: np.ndarray, features: Sequence[np.ndarray]
) -> np.ndarray:
    total = weights.take(features[0], axis=0)
    for indices in features[1:]:
        total += weights.take(indices, axis=0)
    return total


@dataclass(frozen=True)
class SegmentTagger:
    """A tagger with feature weights ``weights[slot, kind]`` and transition weights ``adjacent[kind, next kind]``."""

    kinds: Sequence[str]
    weights: np.ndarray
    adjacent: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _sum_feature_weights(self.weights, features.T)

    @cached_property
    def _ceilings(self) -> np.ndarray:
        return self.weights.reshape(
            FEATURE_SLOTS // BLOCK_SLOTS, BLOCK_SLOTS, len(self.kinds)
        ).max(axis=1)

    def bounds(
        self, tokens: TokenisedLines, low: int, high: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the valid segment starts in ``[low, high)`` and a score upper bound for each start and kind."""
        first = np.flatnonzero(tokens.opens[low:high]) + low
        last = np.flatnonzero(tokens.closes[low : high + MAX_TOKENS]) + low
        closing_scores = _sum_feature_weights(self.weights, tokens.closing_slots(last))
        end_scores = np.full(
            (high - low + MAX_TOKENS, len(self.kinds)), -np.inf, self.weights.dtype
        )

        end_scores[last - low] = closing_scores + self.weights.take(
            tokens.inner_slots(last, False), axis=0
        )
        single_token_bounds = end_scores.take(
            first - low, axis=0
        ) + _sum_feature_weights(self._ceilings, tokens.span_blocks(first, False))

        end_scores[last - low] = closing_scores + self.weights.take(
            tokens.inner_slots(last, True), axis=0
        )
        width = 1
        while step := min(width, MAX_TOKENS - 1 - width):
            end_scores = np.maximum(end_scores[:-step], end_scores[step:])
            width = width + step
        multi_token_bounds = end_scores.take(
            first - low + 1, axis=0
        ) + _sum_feature_weights(self._ceilings, tokens.span_blocks(first, True))
        return first, _sum_feature_weights(
            self.weights, tokens.opening_slots(first)
        ) + np.maximum(single_token_bounds, multi_token_bounds)

    def tag(self, lines: Sequence[str]) -> Iterator[tuple[int, Span]]:
        """Yield the best labelling's segments as ``(line index, (start, end, kind))``, with code point offsets."""
        tokens = TokenisedLines(lines)
        # A segment scoring below this cannot improve a labelling, even with the best transition on both sides.
        min_score = -2 * float(self.adjacent.max(initial=0))
        is_candidate = np.zeros(len(tokens), bool)
        for offset in range(0, len(tokens), _TOKEN_BATCH_SIZE):
            first, upper_bounds = self.bounds(
                tokens, offset, offset + _TOKEN_BATCH_SIZE
            )
            is_candidate[first] = (upper_bounds > min_score - _ROUNDING).any(axis=1)
        candidate_starts = np.flatnonzero(is_candidate)
        candidates = []
        for offset in range(0, len(candidate_starts), _TOKEN_BATCH_SIZE):
            segments = tokens.segments(
                candidate_starts[offset : offset + _TOKEN_BATCH_SIZE]
            )
            scores = self.scores(segments.features)
            index, kind = np.nonzero(scores > min_score)
            columns = (
                segments.first[index],
                segments.stop[index],
                kind,
                scores[index, kind],
            )
            candidates += zip(*(column.tolist() for column in columns), strict=True)
        for first, stop, kind in viterbi_decode(candidates, self.adjacent.tolist()):
            yield int(tokens.line[first]), (
                int(tokens.start[first]),
                int(tokens.end[stop - 1]),
                self.kinds[kind],
            )


def viterbi_decode(
    segments: Sequence[tuple[int, int, int, float]], transitions: list[list[float]]
) -> list[tuple]:
    """Run semi-Markov Viterbi decoding on ``(first, stop, kind, score)`` segments sorted by ``first``.

    Returns the best path as ``(first, stop, kind)`` tuples.
    """
    best_path = _ViterbiPath(0.0, -1, -1, -1, None)
    paths_by_stop: dict[int, dict[int, _ViterbiPath]] = {}

    def pop_best_path(position: float) -> _ViterbiPath:
        completed = [
            path
            for stop in sorted(paths_by_stop)
            if stop < position
            for path in paths_by_stop.pop(stop).values()
        ]
        return max([best_path, *completed], key=lambda path: path.score)

    for first, stop, kind, score in segments:
        best_path = pop_best_path(first)
        predecessors = [
            (path.score + transitions[path.kind][kind], path)
            for path in paths_by_stop.get(first, {}).values()
        ]
        prefix_score, previous = max(
            [(best_path.score, best_path), *predecessors],
            key=lambda candidate: candidate[0],
        )
        best_by_kind = paths_by_stop.setdefault(stop, {})
        if kind not in best_by_kind or best_by_kind[kind].score < prefix_score + score:
            best_by_kind[kind] = _ViterbiPath(
                prefix_score + score, first, stop, kind, previous
            )

    decoded, path = [], pop_best_path(np.inf)
    while path.before is not None:
        decoded.append((path.first, path.stop, path.kind))
        path = path.before
    return decoded[::-1]


def compute_marginals(
    scores: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on ``scores[line, first, length - 1, kind]``, where invalid segments score -inf.

    Returns each segment's marginal probability and the expected transition count for each pair of kinds.
    """
    n_lines, n_tokens, max_length, n_kinds = scores.shape
    potentials = np.exp(scores)
    transition_potentials = np.exp(transitions)
    # Forward pass: total weight of the prefixes whose last token is outside any segment or ends one of a given kind.
    alpha_outside = np.ones((n_lines, n_tokens + 1))
    alpha_end = np.zeros((n_lines, n_tokens + max_length + 1, n_kinds))
    alpha_start = np.zeros((n_lines, n_tokens, n_kinds))
    for token in range(n_tokens):
        alpha_start[:, token] = (
            alpha_outside[:, token, None] + alpha_end[:, token] @ transition_potentials
        )
        alpha_end[:, token + 1 : token + 1 + max_length] += (
            alpha_start[:, token, None] * potentials[:, token]
        )
        alpha_outside[:, token + 1] = alpha_outside[:, token] + alpha_end[:, token].sum(
            axis=1
        )

    # Backward pass: total weight of the suffixes following an outside token, a segment end or a segment start.
    beta_outside = np.ones(n_lines)
    beta_end = np.ones_like(alpha_end)
    beta_start = np.zeros_like(alpha_start)
    for token in reversed(range(n_tokens)):
        potentials[:, token] *= beta_end[:, token + 1 : token + 1 + max_length]
        beta_start[:, token] = potentials[:, token].sum(axis=1)
        beta_end[:, token] = (
            beta_outside[:, None] + beta_start[:, token] @ transition_potentials.T
        )
        beta_outside = beta_outside + beta_start[:, token].sum(axis=1)

    normaliser = beta_outside[:, None, None]
    expected_transitions = (
        (alpha_end[:, :n_tokens] / normaliser).reshape(-1, n_kinds).T
        @ beta_start.reshape(-1, n_kinds)
        * transition_potentials
    )
    return potentials * (alpha_start / normaliser)[:, :, None], expected_transitions


class _MiniBatch:
    """A mini-batch of labelled lines, preprocessed for reuse across gradient steps."""

    def __init__(
        self, examples: Sequence[tuple[str, Sequence[Span]]], kinds: Sequence[str]
    ):
        tokens = TokenisedLines([text for text, _ in examples])
        segments = tokens.segments(np.flatnonzero(tokens.opens))
        first, stop = segments.first, segments.stop
        line = tokens.line[first]
        offset = first - first[np.searchsorted(line, line)]
        self.cells = (line, offset, stop - first - 1)
        self.shape = (
            len(examples),
            int((offset + stop - first).max(initial=1)),
            MAX_TOKENS,
            len(kinds),
        )
        is_used = np.bincount(segments.features.ravel(), minlength=1) > 0
        self.slots = np.flatnonzero(is_used).astype(np.int32)
        self.slot_of = (is_used.cumsum() - 1).astype(
            np.min_scalar_type(len(self.slots))
        )[segments.features]

        span_keys = zip(
            line.tolist(),
            tokens.start[first].tolist(),
            tokens.end[stop - 1].tolist(),
            strict=True,
        )
        index_by_span = {span_key: index for index, span_key in enumerate(span_keys)}
        gold_segments = sorted(
            (index_by_span[line_index, start, end], kinds.index(kind))
            for line_index, (_, spans) in enumerate(examples)
            for start, end, kind in spans
            if (line_index, start, end) in index_by_span
        )
        self.truth = np.zeros((len(first), len(kinds)))
        self.touching = np.zeros((len(kinds), len(kinds)))
        for index, kind in gold_segments:
            self.truth[index, kind] = 1
        for (index, kind), (next_index, next_kind) in pairwise(gold_segments):
            self.touching[kind, next_kind] += stop[index] == first[next_index]

    def gradients(self, tagger: SegmentTagger) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients for the weights in ``slots`` and the transition weights."""
        scores = np.full(self.shape, -np.inf)
        scores[self.cells] = tagger.scores(self.slots[self.slot_of])
        probabilities, expected_transitions = compute_marginals(scores, tagger.adjacent)
        errors = probabilities[self.cells] - self.truth
        index, kind = np.nonzero(np.abs(errors) > 1e-5)
        gradient = np.zeros((len(self.slots), errors.shape[1]))
        np.add.at(
            gradient, (self.slot_of[index], kind[:, None]), errors[index, kind, None]
        )
        return gradient, expected_transitions - self.touching


def train_tagger(
    examples: Sequence[tuple[str, Sequence[Span]]], epochs: int
) -> SegmentTagger:
    """Train a tagger by maximising the likelihood of labelled sentences with AdaGrad.

    A span is ignored if it is longer than ``MAX_TOKENS``, splits a word, or begins or ends with standalone punctuation.
    """
    kinds = sorted({kind for _, spans in examples for _, _, kind in spans})
    tagger = SegmentTagger(
        kinds,
        np.zeros((FEATURE_SLOTS, len(kinds)), np.float32),
        np.zeros((len(kinds), len(kinds))),
    )
    batches = (
        [_MiniBatch(chunk, kinds) for chunk in batched(examples, _LINES_PER_STEP)]
        if kinds
        else []
    )
    grad_sq_sum = np.full_like(tagger.weights, 0.1)
    transition_grad_sq_sum = np.full_like(tagger.adjacent, 10.0)
    for batch in batches * epochs:
        gradient, transition_gradient = batch.gradients(tagger)
        grad_sq_sum[batch.slots] += gradient**2
        transition_grad_sq_sum += transition_gradient**2
        tagger.weights[batch.slots] -= (
            _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[batch.slots])
        )
        tagger.adjacent[:] -= (
            _LEARNING_RATE * transition_gradient / np.sqrt(transition_grad_sq_sum)
        )
    return tagger
