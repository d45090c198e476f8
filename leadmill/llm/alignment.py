"""Line-level longest common subsequence (LCS) of two pages, computed in linear space (Hirschberg, 1975)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np


def aligned_positions(left: Sequence[Hashable], right: Sequence[Hashable]) -> set[int]:
    """Return the indices in ``left`` of one longest common subsequence with ``right``."""
    left_lines = set(left)
    line_ids: dict[Hashable, int] = {}
    right_ids = [
        line_ids.setdefault(line, len(line_ids)) for line in right if line in left_lines
    ]
    left_positions = [pos for pos, line in enumerate(left) if line in line_ids]
    return {
        left_positions[index]
        for index in _align(
            [line_ids[left[pos]] for pos in left_positions], right_ids, 0
        )
    }


def _align(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    prefix = 0
    suffix = 0
    min_length = min(len(left), len(right))
    while prefix < min_length and left[prefix] == right[prefix]:
        prefix += 1
    while prefix + suffix < min_length and left[-1 - suffix] == right[-1 - suffix]:
        suffix += 1
    yield from range(offset, offset + prefix)
    yield from range(offset + len(left) - suffix, offset + len(left))

    left = left[prefix : len(left) - suffix]
    right = right[prefix : len(right) - suffix]
    offset = offset + prefix
    if len(left) == 1 and left[0] in right:
        yield offset
    elif len(left) > 1 and right:
        mid = len(left) // 2
        split = int(
            np.argmax(
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        yield from _align(left[:mid], right[:split], offset)
        yield from _align(left[mid:], right[split:], offset + mid)


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with each prefix of ``right``."""
    right_ids = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for line_id in left:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_ids == line_id))
        )
    return lengths
