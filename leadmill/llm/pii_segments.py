"""Candidate segment generation and feature extraction for the PII tagger.

A candidate is any sequence of up to ``MAX_TOKENS`` tokens that neither starts nor ends with stray punctuation.
Its features describe its start, its end, or the whole span. Whole-span features are hashed into a block of slots
determined by the start, so the block's maximum weight is an upper bound on them before the segment's end is known.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leadmill.llm.pii_patterns import is_card_number
from leadmill.llm.words import splitmix64

MAX_TOKENS = 16
BLOCK_SLOTS = 512
_BOUNDARY_SLOTS = 1 << 17
_SPAN_FEATURES, _BLOCKS_PER_FEATURE = 7, 128
FEATURE_SLOTS = _BOUNDARY_SLOTS + _SPAN_FEATURES * _BLOCKS_PER_FEATURE * BLOCK_SLOTS

# Common English, German, French and Spanish given names, and prefixes that introduce a name.
GIVEN_NAMES = (
    "Alice Anna Barbara Carlos Carmen Charles Daniel David Elizabeth Emily Emma George Hans Isabel James Javier "
    "Jean Jennifer Jessica John Jose Joseph Juan Julia Karen Klaus Laura Linda Lucia Lukas Maria Marie Mary "
    "Michael Monika Nicolas Olivia Patricia Paul Peter Pierre Richard Robert Sarah Sophie Susan Thomas William"
).split()
NAME_PREFIXES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Mme",
    "Sr",
    "Sra",
    "Dear",
    "name is",
    "Name:",
)

_SPACE, _LETTER, _SIGN = range(3)
_HEX = re.compile(r"[0-9a-fA-F]+")
_BOUNDARY_TOKEN = "\n"
_CONTEXT_TOKENS = 4
_PRIME = np.uint64(0x100000001B3)


def _shape(token: str) -> str:
    """Return a token's shape, including the length of numbers and codes. "at" and "dot" have their own shapes."""
    if token in ("at", "AT", "dot", "DOT"):
        return token.lower()
    if token.isascii() and token.isdigit():
        return f"9:{min(len(token), 20)}"
    if token.isalpha() and len(token) < 32:
        return (
            "a"
            if token.islower()
            else "G" if token in GIVEN_NAMES else "A" if token.istitle() else "U"
        )
    if len(token) == 1:
        return token
    length_bucket = (
        "short" if len(token) <= 4 else "medium" if len(token) < 16 else "long"
    )
    return f"{'h' if _HEX.fullmatch(token) else 'm'}:{length_bucket}"


def _token_attributes(token: str) -> tuple[int, ...]:
    """Return a token's word, shape and coarse class hashes, digit count, and whether it can start and end a segment."""
    shape = _shape(token)
    is_word = len(token) > 1 or token.isalnum()
    coarse_class = "9" if shape.startswith("9") else "w" if is_word else token
    word = shape if shape.startswith("9") else token.lower()
    hashes = [
        zlib.crc32(text.encode(errors="replace"))
        for text in (word, shape, coarse_class)
    ]
    return (
        *hashes,
        len(token) if coarse_class == "9" else 0,
        is_word or token in "+(",
        is_word,
    )


def _character_classes(code_points: np.ndarray) -> np.ndarray:
    classes = np.zeros(code_points.max() + 1, np.uint8)
    for code_point in np.flatnonzero(np.bincount(code_points)).tolist():
        char = chr(code_point)
        classes[code_point] = (
            _LETTER
            if char.isalnum() or char == "_"
            else _SPACE if char.isspace() else _SIGN
        )
    return classes.take(code_points)


def _tokenise(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Split text into words and single symbols. Return start offsets, end offsets, token ids and the vocabulary."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le", "replace"), np.uint32)
    classes = _character_classes(code_points)
    non_space = classes != _SPACE
    is_boundary = (classes[1:] != _LETTER) | (classes[:-1] != _LETTER)
    start = np.flatnonzero(is_boundary & non_space[1:])
    end = np.flatnonzero(is_boundary & non_space[:-1])
    offsets = np.concatenate([[0], np.cumsum(end - start)]) * code_points.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(code_points[non_space])]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(start), buffers
    ).dictionary_encode()
    vocabulary = " ".encode("utf-32-le").join(
        encoded.dictionary.to_numpy(zero_copy_only=False)
    )
    return (
        start,
        end,
        encoded.indices.to_numpy(),
        vocabulary.decode("utf-32-le").split(),
    )


def _hash_feature(values: np.ndarray, feature_id: int, n_buckets: int) -> np.ndarray:
    """Hash a feature's values into ``n_buckets`` buckets. ``n_buckets`` must be a power of two."""
    hashes = splitmix64(
        values.astype(np.uint64, copy=False) * _PRIME + np.uint64(feature_id)
    )
    return (hashes & np.uint64(n_buckets - 1)).view(np.int64)


@dataclass(frozen=True)
class Segments:
    """Candidate segments as half-open token ranges ``[first, stop)``, each with a row of feature slots."""

    first: np.ndarray
    stop: np.ndarray
    features: np.ndarray


class TokenisedLines:
    """Concatenated tokens from multiple lines, with boundary tokens padding each line."""

    def __init__(self, lines: Sequence[str]):
        self.lines = lines
        start, end, token_ids, vocabulary = _tokenise("\n".join(lines))
        offsets = np.cumsum([0, *(len(line) + 1 for line in lines)])
        line = np.repeat(
            np.arange(len(lines)), np.diff(np.searchsorted(start, offsets))
        )
        positions = np.arange(len(line)) + (line + 1) * _CONTEXT_TOKENS

        def pad(values: np.ndarray, fill_value: int) -> np.ndarray:
            padded = np.full(len(line) + (len(lines) + 1) * _CONTEXT_TOKENS, fill_value)
            padded[positions] = values
            return padded

        self.line = pad(line, -1)
        self.start = pad(start - offsets[line], 0)
        self.end = pad(end - offsets[line], 0)
        vocab_attributes = np.array(
            [_token_attributes(token) for token in (*vocabulary, _BOUNDARY_TOKEN)],
            np.uint64,
        )
        attributes = vocab_attributes.T.take(pad(token_ids, len(vocabulary)), axis=1)
        self._word, self._shape, self._broad, n_digits, can_start, can_end = attributes
        # Give consecutive repeats of a word a different shape, since they are unlikely to form a name.
        self._shape[1:] += (
            (self._word[1:] == self._word[:-1])
            & (n_digits[1:] == 0)
            & (can_end[1:] > 0)
        )
        self.opens = can_start > 0
        self.closes = can_end > 0
        self._glued = np.concatenate([[False], self.start[1:] == self.end[:-1]]).astype(
            np.uint64
        )
        self._digits, self._edges = (
            np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            for values in (n_digits, self.line < 0)
        )

    def __len__(self) -> int:
        return len(self.line)

    def segments(self, start_indices: np.ndarray) -> Segments:
        """Return all candidates starting at ``start_indices``, in that order. Each must index a valid start token."""
        first = np.repeat(start_indices, MAX_TOKENS)
        stop = first + np.arange(len(first)) % MAX_TOKENS + 1
        first = first[stop < len(self)]
        stop = stop[stop < len(self)]
        is_valid = (self._edges[stop] == self._edges[first]) & self.closes[stop - 1]
        first, stop = first[is_valid], stop[is_valid]
        is_multi_token = stop - first > 1
        features = zip(
            self.span_blocks(first, is_multi_token),
            self._span_values(first, stop),
            strict=True,
        )
        slots = [
            *self.opening_slots(first),
            *self.closing_slots(stop - 1),
            self.inner_slots(stop - 1, is_multi_token),
            *(
                block * BLOCK_SLOTS + _hash_feature(value, n, BLOCK_SLOTS)
                for n, (block, value) in enumerate(features)
            ),
        ]
        return Segments(first, stop, np.array(slots, np.int32).T)

    def opening_slots(self, first: np.ndarray) -> list[np.ndarray]:
        """Return the feature slots that depend only on a segment's start position."""
        word = self._word
        shape = self._shape
        attached = self._glued
        context = [word[first - lag] for lag in range(1, _CONTEXT_TOKENS + 1)]
        # Encode whether the boundary touches adjacent tokens, since an entity is rarely part of a longer code.
        boundary = (shape[first - 1] * _PRIME + attached[first]) * _PRIME + attached[
            first - 1
        ] * attached[first]
        values = [
            np.zeros(len(first)),
            shape[first],
            word[first],
            context[0],
            context[1] * _PRIME + context[0],
            boundary,
        ]
        # Also include the preceding words as position-independent bag-of-words features.
        context_slots = [
            (word_hash & np.uint64(_BOUNDARY_SLOTS - 1)).view(np.int64)
            for word_hash in context
        ]
        return [
            *(
                _hash_feature(value, n, _BOUNDARY_SLOTS)
                for n, value in enumerate(values)
            ),
            *context_slots,
        ]

    def closing_slots(self, last: np.ndarray) -> list[np.ndarray]:
        """Return the feature slots that depend only on a segment's end position."""
        word = self._word
        shape = self._shape
        attached = self._glued
        stop = last + 1
        boundary = (shape[stop] * _PRIME + attached[stop]) * _PRIME + attached[
            stop + 1
        ] * attached[stop] * self._broad[stop + 1]
        values = [shape[last], word[last], word[stop], boundary]
        return [
            _hash_feature(value, n, _BOUNDARY_SLOTS)
            for n, value in enumerate(values, 10)
        ]

    def inner_slots(
        self, last: np.ndarray, is_multi_token: np.ndarray | bool
    ) -> np.ndarray:
        """Return the feature slot for the second-to-last token. Single-token segments share a fixed slot."""
        return _hash_feature(self._word[last - 1] * is_multi_token, 20, _BOUNDARY_SLOTS)

    def span_blocks(
        self, first: np.ndarray, is_multi_token: np.ndarray | bool
    ) -> list[np.ndarray]:
        """Return the block index of each whole-span feature, for single- or multi-token segments."""
        coarse_hash, shape_hash = (
            classes[first] * _PRIME
            + (classes[first + 1] * np.uint64(2) + self._glued[first + 1])
            * is_multi_token
            for classes in (self._broad, self._shape)
        )
        length_bucket = np.broadcast_to(is_multi_token, first.shape)
        keys = [
            length_bucket,
            coarse_hash,
            shape_hash,
            shape_hash,
            coarse_hash,
            coarse_hash * _PRIME + self._word[first - 1],
            shape_hash,
        ]
        return [
            _BOUNDARY_SLOTS // BLOCK_SLOTS
            + n * _BLOCKS_PER_FEATURE
            + _hash_feature(key, n, _BLOCKS_PER_FEATURE)
            for n, key in enumerate(keys)
        ]

    def _span_values(self, first: np.ndarray, stop: np.ndarray) -> list[np.ndarray]:
        shape = self._shape
        n_digits = np.minimum(self._digits[stop] - self._digits[first], 40)
        length = stop - first
        coarse_hash = self._spanning(self._broad, first, stop)
        shape_hash = self._spanning(shape, first, stop)
        is_card = np.zeros(len(first), bool)
        for index in np.flatnonzero((n_digits >= 12) & (n_digits <= 19)).tolist():
            is_card[index] = is_card_number(self.text(first[index], stop[index]))
        return [
            length,
            coarse_hash,
            shape_hash,
            shape_hash + is_card.astype(np.uint64),
            n_digits * 2 + is_card,
            coarse_hash * _PRIME + self._word[first - 1],
            (shape[first] * _PRIME + shape[stop - 1]) * _PRIME
            + length.astype(np.uint64),
        ]

    def _spanning(
        self, classes: np.ndarray, first: np.ndarray, stop: np.ndarray
    ) -> np.ndarray:
        """Hash each segment's sequence of token classes, including where whitespace separates the tokens."""
        hashes = classes[first]
        active = np.arange(len(first))
        for offset in range(1, MAX_TOKENS):
            active = active[stop[active] - first[active] > offset]
            token_idx = first[active] + offset
            hashes[active] = (
                hashes[active] * _PRIME
                + classes[token_idx] * np.uint64(2)
                + self._glued[token_idx]
            )
        return hashes

    def text(self, first: int, stop: int) -> str:
        return self.lines[self.line[first]][self.start[first] : self.end[stop - 1]]
