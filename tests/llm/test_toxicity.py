"""Tests for toxicity scoring. All insults and misspellings are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.lexicon_trie import LexiconTrie
from leadmill.llm.toxicity import fit_toxicity
from leadmill.session import create_local_df
from tests.llm.samples import collect_ordered_by_doc_id, numbered, table
from tests.samples import collect_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, toxic int"


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left + right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    subproblems = [(left[1:], right), (left, right[1:]), (left[1:], right[1:])]
    transpositions = (
        [(left[2:], right[2:])] if len(left) > 1 and left[:2] == right[1::-1] else []
    )
    return 1 + min(
        edit_distance(*suffixes) for suffixes in subproblems + transpositions
    )


@given(
    st.lists(st.text("abé", min_size=1, max_size=6), max_size=6, unique=True),
    st.lists(st.text("abéz", max_size=6), max_size=6),
    st.integers(0, 2),
)
@settings(deadline=None, database=None)
def test_trie_lookup_matches_brute_force_edit_distance(terms, words, max_edits):
    matches = zip(
        *LexiconTrie(terms, max_edits, letters_per_edit=2).match(words), strict=True
    )
    for word, (term_index, edits) in zip(words, matches, strict=True):
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        candidates = [
            (distance, index)
            for distance, index in distances
            if distance <= min(max_edits, len(terms[index]) // 2)
        ]
        assert (edits, term_index) == min(candidates, default=(0, -1))


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_toxicity(table(spark, []), create_local_df(spark, [], LABELS_SCHEMA))


def test_flags_misspelled_abuse_but_not_quoted_abuse(spark, untrained):
    abusive = [
        "You are an idiot.",
        "what a stupd mroon",
        "$tup1d***, a real B@STARD…",
        'Fine" you imbecile',
    ]
    benign = [
        'The sign read "you are an idiot" in red.',
        "He wrote that “stupid moron” is rude.",
        "The word idiot is Greek.",
    ]
    scored_rows = collect_ordered_by_doc_id(
        untrained.score(numbered(spark, abusive + benign)),
        "score",
        "n_terms",
        "n_misspelled",
        "n_quoted",
    )
    assert [score >= 0.7 for score, *_ in scored_rows] == [True] * 4 + [False] * 3
    assert [counts for _, *counts in scored_rows] == [
        [1, 0, 0],
        [2, 2, 0],
        [2, 0, 0],
        [1, 0, 0],
        [1, 0, 1],
        [2, 0, 2],
        [1, 0, 1],
    ]


def test_flags_abuse_in_long_documents(spark, untrained):
    filler = "plain words " * 2_000
    abusive = ["you are an idiot " * 500, f"{filler}you stupid moron {filler}"]
    benign = [filler, f'{filler}The sign read "you are an idiot" in red. {filler}']
    scores = collect_ordered_by_doc_id(
        untrained.score(numbered(spark, abusive + benign)), "score"
    )
    assert [score >= 0.7 for score in scores] == [True, True, False, False]


def test_scores_and_preserves_edge_case_rows(spark, untrained):
    long_text = "plain words " * 300_000 + "you moron"
    documents_df = table(
        spark,
        [
            (1, None),
            (2, ""),
            (None, "***"),
            (3, "you idiot"),
            (3, "you idiot"),
            (4, long_text),
        ],
    )
    scored_df = untrained.score(
        documents_df.selectExpr("*", "'old' AS Score", "1 AS toxic")
    )
    assert scored_df.columns == [
        "doc_id",
        "text",
        "toxic",
        "score",
        "n_terms",
        "n_misspelled",
        "n_quoted",
    ]
    assert collect_sorted_tuples(
        scored_df.filter("score BETWEEN 0 AND 1"), "doc_id", "n_terms"
    ) == [
        (None, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (3, 1),
        (4, 1),
    ]
    assert collect_sorted_tuples(untrained.drop_toxic(documents_df), "doc_id") == [
        (None,),
        (1,),
        (2,),
    ]
    assert untrained.score(table(spark, [])).count() == 0


def test_learns_terms_from_labels_and_allowlists_similar_benign_words(spark):
    rng = random.Random(1)
    insults = ["blorf", "snarkle", "grumpox", "zibbet"]
    benign_words = [
        "sparkle",
        *("".join(rng.choices("dehlmnu", k=4)) for _ in range(60)),
    ]
    texts = [
        " ".join(
            rng.choices(benign_words, k=40) + rng.sample(insults, 2 * (n % 5 == 0))
        )
        for n in range(900)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 0),
    ]
    documents_df = numbered(spark, [*texts, None, "grumpx and zibbbet"])
    model = fit_toxicity(
        documents_df, create_local_df(spark, labels, LABELS_SCHEMA), built_in=()
    )
    assert (model.lexicon.terms, model.lexicon.ordinary_words) == (
        sorted(insults),
        ["sparkle"],
    )
    held_out_predictions = [
        score >= 0.7
        for score in collect_ordered_by_doc_id(model.score(documents_df), "score")[600:]
    ]
    assert held_out_predictions == [n % 5 == 0 for n in range(600, 900)] + [False, True]


def test_stem_match_ranks_between_exact_and_fuzzy_matches():
    term_indices, edits = LexiconTrie(["blorf-", "blorfen"]).match(
        ["blorfen", "blorfes", "blorf", "blorgen", "blor", ""]
    )
    assert list(zip(term_indices, edits, strict=True)) == [
        (1, 0),
        (0, 0),
        (0, 0),
        (1, 1),
        (-1, 0),
        (-1, 0),
    ]


def make_random_words(rng: random.Random, count: int, word_length: int) -> list[str]:
    return ["".join(rng.choices("dehlmnu", k=word_length)) for _ in range(count)]


def test_groups_rare_variants_by_stem_and_allowlists_common_benign_variant(spark):
    rng = random.Random(2)
    benign_words = make_random_words(rng, 60, 4)
    texts = [" ".join(rng.choices(benign_words, k=40)) for _ in range(900)]
    for n in range(0, 900, 5):
        texts[n] += "".join(
            f" blorf{suffix}" for suffix in make_random_words(rng, 2, 6)
        )
    for n in range(1, 900, 25):
        texts[n] += " blorfish"
    documents_df = numbered(spark, texts)
    model = fit_toxicity(
        documents_df,
        create_local_df(
            spark, [(n, int(n % 5 == 0)) for n in range(600)], LABELS_SCHEMA
        ),
        built_in=(),
    )
    assert "blorf-" in model.lexicon.terms and model.lexicon.ordinary_words == [
        "blorfish"
    ]
    held_out_predictions = [
        score >= 0.7
        for score in collect_ordered_by_doc_id(model.score(documents_df), "score")[600:]
    ]
    assert held_out_predictions == [n % 5 == 0 for n in range(600, 900)]


def test_does_not_learn_terms_from_near_duplicates_of_one_toxic_text(spark):
    rng = random.Random(3)
    benign_words = make_random_words(rng, 60, 4)
    toxic_text = " ".join(make_random_words(rng, 80, 7))
    texts = [f"{toxic_text} {word}" for word in benign_words] + [
        " ".join(rng.choices(benign_words, k=40)) for _ in range(400)
    ]
    labels_df = create_local_df(
        spark, [(n, int(n < 60)) for n in range(460)], LABELS_SCHEMA
    )
    assert (
        fit_toxicity(numbered(spark, texts), labels_df, built_in=()).lexicon.terms == []
    )
