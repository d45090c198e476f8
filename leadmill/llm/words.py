"""NumPy helpers for tokenisation, word n-grams and ranges over batches of texts. This code runs on executors."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")


class Words:
    """A tokenised batch of texts, stored in one contiguous buffer. Null texts have no words.

    Word ``w`` is ``data[starts[w]:ends[w]]`` and belongs to text ``owner[w]``. Text ``t`` starts at
    byte ``offsets[t]`` and contains the words from ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b"\n".join([*encoded, b""])
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        self._inside = np.frombuffer(self.data.translate(word_bytes), bool)
        self.starts, self.ends = find_true_runs(self._inside)
        self.bounds = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.bounds)
        self.owner = np.repeat(np.arange(len(encoded)), self.counts)

    def encode(self, lower: bool) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the codes and vocabulary. ``lower`` only affects A-Z."""
        word_data = np.frombuffer(self.data.lower() if lower else self.data, np.uint8)[
            self._inside
        ]
        offsets = np.concatenate([[0], np.cumsum(self.ends - self.starts)])
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(word_data)]
        encoded = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), buffers
        ).dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def hashes(self, lower: bool) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        codes, vocabulary = self.encode(lower)
        distinct_words = vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )[codes]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def without(self, text_idx: int, spans: Iterable[tuple[int, int]]) -> str:
        """Return one text with the given sorted, disjoint word spans and their trailing separators removed."""
        first_word = self.bounds[text_idx]
        position = self.offsets[text_idx]
        text_end = self.offsets[text_idx + 1] - 1
        segments = []
        for start, end in spans:
            segments.append(self.data[position : self.starts[first_word + start]])
            position = (
                self.starts[first_word + end]
                if end < self.counts[text_idx]
                else text_end
            )
        remainder = b"".join(segments) + self.data[position:text_end]
        return (remainder.rstrip() if position == text_end else remainder).decode(
            errors="replace"
        )


def join_with_newlines(words: pa.Array) -> bytes:
    """Join words with newlines without creating a Python object per word."""
    list_array = pa.ListArray.from_arrays(
        [0, len(words)], words.cast(pa.large_binary())
    )
    return pc.binary_join(list_array, pa.scalar(b"\n", pa.large_binary()))[0].as_py()


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end (exclusive) indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the indices where any key differs from its previous value, including index 0."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def sliding_window_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling; the halves passed to ``combine`` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def gram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return an order-sensitive hash for each n-gram of ``width`` word hashes."""
    return sliding_window_reduce(
        hashes, width, lambda left, right: splitmix64(left) + right
    )


def gram_codes(codes: np.ndarray, width: int) -> np.ndarray:
    """Return a compact code for each n-gram of ``width`` word codes. Codes match if and only if the n-grams do."""

    def encode_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            pa.array(left.astype(np.int64) << 32 | right)
            .dictionary_encode()
            .indices.to_numpy()
        )

    return sliding_window_reduce(codes, width, encode_pairs)
