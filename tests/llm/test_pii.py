"""Tests for PII detection and masking. All names, addresses, numbers and keys are synthetic."""

import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.pii import (
    built_in_tagger,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
)
from leadmill.llm.pii_examples import generate_examples
from leadmill.llm.pii_patterns import find_pattern_spans
from leadmill.llm.pii_segments import TokenisedLines
from leadmill.llm.semi_markov import viterbi_decode, compute_marginals, train_tagger
from leadmill.session import create_local_df
from tests.llm import brute_force
from tests.llm.samples import collect_ordered_by_doc_id, numbered, table
from tests.samples import collect_sorted_tuples

TEXT_FRAGMENTS = [
    *"a_@.+- (é0",
    "1",
    "25",
    "256",
    "0000",
    "4111",
    "b.c",
    "1.2",
    "+1 555",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
@settings(deadline=None, database=None, max_examples=1000)
def test_linear_time_patterns_match_reference_patterns(text):
    assert sorted(
        find_pattern_spans(text), key=lambda span: span[0]
    ) == brute_force.find_pii_spans(text)


def enumerate_segmentations(start: int, num_tokens: int):
    """Yield every set of disjoint (first, stop, kind) segments, with two kinds and up to three tokens per segment."""
    if start == num_tokens:
        yield []
        return
    yield from enumerate_segmentations(start + 1, num_tokens)
    for stop in range(start + 1, min(start + 3, num_tokens) + 1):
        yield from (
            [(start, stop, kind), *rest]
            for kind in (0, 1)
            for rest in enumerate_segmentations(stop, num_tokens)
        )


@pytest.mark.parametrize("seed", range(5))
def test_marginals_and_viterbi_match_exhaustive_enumeration(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(5, 3, 2))
    transition_scores = rng.normal(size=(2, 2))
    scores[np.add.outer(range(5), range(3)) >= 5] = -np.inf

    def get_transitions(segmentation):
        return [
            (left[2], right[2])
            for left, right in pairwise(segmentation)
            if left[1] == right[0]
        ]

    def compute_weight(segmentation):
        segment_score = sum(
            scores[first, stop - first - 1, kind] for first, stop, kind in segmentation
        )
        return np.exp(
            segment_score
            + sum(transition_scores[pair] for pair in get_transitions(segmentation))
        )

    segmentations = list(enumerate_segmentations(0, 5))
    total_weight = sum(map(compute_weight, segmentations))
    expected_segments = np.zeros_like(scores)
    expected_pairs = np.zeros_like(transition_scores)
    for segmentation in segmentations:
        for first, stop, kind in segmentation:
            expected_segments[first, stop - first - 1, kind] += (
                compute_weight(segmentation) / total_weight
            )
        for pair in get_transitions(segmentation):
            expected_pairs[pair] += compute_weight(segmentation) / total_weight
    actual_segments, actual_pairs = compute_marginals(scores[None], transition_scores)
    np.testing.assert_allclose(actual_segments[0], expected_segments)
    np.testing.assert_allclose(actual_pairs, expected_pairs)
    candidates = [
        (first, first + size + 1, kind, score)
        for (first, size, kind), score in np.ndenumerate(scores)
    ]
    assert viterbi_decode(
        [segment for segment in candidates if segment[1] <= 5],
        transition_scores.tolist(),
    ) == max(segmentations, key=compute_weight)


def test_tagger_predicts_boundaries_and_kinds_on_held_out_sentences():
    examples = list(generate_examples(1500, seed=1))
    expected = {
        (line, span) for line, (_, spans) in enumerate(examples) for span in spans
    }
    predicted = set(built_in_tagger().tag([text for text, _ in examples]))
    assert len(expected & predicted) > 0.92 * max(len(expected), len(predicted))


def test_tagger_masks_pii_missed_by_patterns_without_false_positives(spark):
    masked_by_input = {
        "Please call (202) 555-0143 after lunch.": "Please call [PHONE] after lunch.",
        "Reach me: jane [at] example [dot] org today": "Reach me: [EMAIL] today",
        "Yesterday Maria Lopez moved to 42 Maple Street, it seems.": "Yesterday [PERSON] moved to [ADDRESS], it seems.",
        "Ask Dr. Okafor, born on 03/04/1975.": "Ask Dr. [PERSON], born on [BIRTH_DATE].",
        '🙂\nSSN 000-12-3456\napi_key = "0123456789abcdef0123456789abcdef"': (
            '🙂\nSSN [NATIONAL_ID]\napi_key = "[SECRET]"'
        ),
        "From 192.0.2.7 by a.b@example.com: 4111 1111 1111 1111": "From [IP] by [EMAIL]: [CARD]",
    }
    clean_texts = [
        "Version 2.0 came out in 2019 and cost $1,250.",
        "See page 12, updated 2024-03-04 at 10:30.",
        "CC BY-NC 4.0.",
    ]
    assert collect_ordered_by_doc_id(
        mask_personal_data(numbered(spark, [*masked_by_input, *clean_texts])), "text"
    ) == [*masked_by_input.values(), *clean_texts]


def test_keeps_overlapping_matches_and_handles_edge_case_rows(spark):
    long_text = (
        f"{'a' * 300_000} {'7' * 300_000} {'plain words ' * 20_000}é x@example.com"
    )
    documents_df = table(
        spark, [(1, "+4222222222222"), (2, None), (2, None), (None, ""), (3, long_text)]
    )
    pii_df = find_personal_data(documents_df.selectExpr("*", "0 AS personal_data"))
    assert collect_sorted_tuples(
        pii_df.selectExpr("doc_id", "filter(personal_data, span -> span.by_pattern)")
    ) == [
        (None, []),
        (1, [(0, 14, "phone", True), (1, 14, "card", True)]),
        *[(2, [])] * 2,
        (3, [(len(long_text) - 13, len(long_text), "email", True)]),
    ]
    assert collect_sorted_tuples(mask_personal_data(documents_df))[:4] == [
        (None, ""),
        (1, "[PHONE]"),
        (2, None),
        (2, None),
    ]
    assert find_personal_data(table(spark, [])).count() == 0


def test_tagger_learns_custom_entity_kind(spark):
    examples = [
        (f"badge B-{n} here", [(6, 11, "badge")]) if n % 2 else (f"room {n} here", None)
        for n in range(100, 600)
    ]
    schema = "text string, spans array<struct<start: int, end: int, kind: string>>"
    tagger = fit_tagger(create_local_df(spark, [*examples, (None, [])], schema))
    assert collect_ordered_by_doc_id(
        mask_personal_data(numbered(spark, ["show B-777 in room 777"]), tagger), "text"
    ) == ["show [BADGE] in room 777"]


def test_masks_out_of_vocabulary_names_and_passwords_without_digits(spark):
    masked_by_input = {
        "signed Kevin Miller": "signed [PERSON]",
        "a first line\nby Priya Sharma": "a first line\nby [PERSON]",
        "José García": "[PERSON]",
        "Dr. Özil": "Dr. [PERSON]",
        "password: CorrectHorseBatteryStaple": "password: [SECRET]",
    }
    clean_texts = [
        "Nothing here is personal. Really nothing.",
        "Released under the Apache License.",
    ]
    assert collect_ordered_by_doc_id(
        mask_personal_data(numbered(spark, [*masked_by_input, *clean_texts])), "text"
    ) == [*masked_by_input.values(), *clean_texts]


def test_tagger_learns_spans_of_lowercase_words():
    words = [
        prefix + suffix
        for prefix in ("ba", "ko", "mi", "tu")
        for suffix in ("ren", "lat", "vos", "dim")
    ]
    examples = [(f"alias {word} here", [(6, 11, "alias")]) for word in words]
    examples += [(f"plain {word} here", []) for word in words]
    tagger = train_tagger(examples * 20, epochs=3)
    assert list(tagger.tag(["plain zorro here", "alias zorro here"])) == [
        (1, (6, 11, "alias"))
    ]


def test_upper_bound_pruning_matches_exhaustive_scoring():
    tagger = built_in_tagger()
    lines = [text for text, _ in generate_examples(200, seed=2)]
    tokens = TokenisedLines(lines)
    starts, upper_bounds = tagger.bounds(tokens, 0, len(tokens))
    segments = tokens.segments(starts)
    scores = tagger.scores(segments.features)
    assert (
        scores <= upper_bounds[np.searchsorted(starts, segments.first)] + 1e-4
    ).all()
    candidates = [
        (segments.first[n], segments.stop[n], kind, float(score))
        for (n, kind), score in np.ndenumerate(scores)
    ]
    assert list(tagger.tag(lines)) == [
        (
            tokens.line[first],
            (tokens.start[first], tokens.end[stop - 1], tagger.kinds[kind]),
        )
        for first, stop, kind in viterbi_decode(candidates, tagger.adjacent.tolist())
    ]


@given(st.lists(st.text(max_size=12), max_size=4))
@settings(deadline=None, database=None)
def test_tokenises_into_words_and_single_symbols(lines):
    tokens = TokenisedLines(lines)
    actual = [
        span
        for span in zip(tokens.line, tokens.start, tokens.end, strict=True)
        if span[0] >= 0
    ]
    assert actual == [
        (n, *match.span())
        for n, line in enumerate(lines)
        for match in re.finditer(r"\w+|[^\w\s]", line)
    ]
