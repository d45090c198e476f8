"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalised_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        (text or "").translate(_ASCII_LOWERCASE_TABLE),
    )


def windows(words: Sequence, n: int) -> list[tuple]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def contamination(
    texts: Sequence, items: Sequence[tuple], n: int
) -> list[tuple[int, int, list[str]]]:
    """Return each text's word count, contaminated word count and matched benchmark item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := normalised_words(text):
            for ngram in windows(words, min(n, len(words))):
                ngram_index[ngram].add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for words in map(normalised_words, texts):
        matches = [
            (i, ngram)
            for size in sizes
            for i, ngram in enumerate(windows(words, size))
            if ngram in ngram_index
        ]
        matched_positions = {
            pos for start, ngram in matches for pos in range(start, start + len(ngram))
        }
        matched_ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in ngram_index[ngram]
            if item_id is not None
        }
        results.append((len(words), len(matched_positions), sorted(matched_ids)))
    return results


def shingles(text: str | None, n: int) -> frozenset:
    words = spaced_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    return frozenset(windows(words, min(n, len(words))) if words else ())


def find_connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged_edges:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels


def near_duplicates(texts: dict[int, str | None], n: int) -> dict[int, tuple[int, int]]:
    """Map each document ID to its shingle count and component ID, comparing all pairs that share a shingle."""
    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), count in overlaps.items()
        if 100 * count >= 80 * (len(sets[a]) + len(sets[b]) - count)
    ]
    return {
        doc_id: (len(sets[doc_id]), label)
        for doc_id, label in find_connected_components(list(texts), edges).items()
    }


def remove_repeated_ngrams(texts: Sequence, n: int) -> list[list[str]]:
    """Return each text's words that are not covered by any repeated n-gram."""
    tokenized_texts = [spaced_words(text) for text in texts]
    counts = Counter(ngram for words in tokenized_texts for ngram in windows(words, n))
    results = []
    for words in tokenized_texts:
        starts = [
            start for start, ngram in enumerate(windows(words, n)) if counts[ngram] > 1
        ]
        duplicate_positions = {
            pos for start in starts for pos in range(start, start + n)
        }
        results.append(
            [word for pos, word in enumerate(words) if pos not in duplicate_positions]
        )
    return results


def _digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def _is_valid_card_number(text: str) -> bool:
    luhn_terms = [
        digit * (1 + pos % 2) for pos, digit in enumerate(reversed(_digits(text)))
    ]
    return (
        12 <= len(luhn_terms) <= 19
        and sum(value - 9 * (value > 9) for value in luhn_terms) % 10 == 0
    )


_PII_PATTERNS = (
    ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    (
        "ip",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    ("card", r"[0-9]([\x20-]?[0-9])+", _is_valid_card_number),
    (
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(_digits(text)) <= 15,
    ),
)


def find_pii_spans(text: str | None) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), pii_type)
        for pii_type, pattern, is_valid in _PII_PATTERNS
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def common_subsequence_length(left: Sequence, right: Sequence) -> int:
    lcs_lengths = defaultdict(int)
    for i, left_item in enumerate(left):
        for j, right_item in enumerate(right):
            diagonal = lcs_lengths[i - 1, j - 1] + (left_item == right_item)
            lcs_lengths[i, j] = max(
                lcs_lengths[i - 1, j], lcs_lengths[i, j - 1], diagonal
            )
    return lcs_lengths[len(left) - 1, len(right) - 1]
