import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm.decontamination import MatchLimits, decontaminate, find_contamination
from leadmill.llm.suffix_automaton import SuffixAutomaton
from leadmill.llm.window_screen import WindowBloomFilter
from leadmill.session import create_local_df
from tests.llm import brute_force
from tests.llm.samples import collect_ordered_by_doc_id, numbered, prose, table
from tests.samples import collect_sorted_tuples

BENCHMARK_SCHEMA = "item_id bigint, text string"
token_id_lists = st.lists(st.integers(0, 2), min_size=1, max_size=12)


@given(
    st.lists(st.tuples(token_id_lists, st.integers(1, 5)), max_size=5), token_id_lists
)
@settings(deadline=None, database=None, max_examples=300)
def test_suffix_automaton_finds_all_matching_ngrams(item_specs, tokens):
    items = [
        (str(item_id), words, min(n, len(words)))
        for item_id, (words, n) in enumerate(item_specs)
    ]
    automaton = SuffixAutomaton(items)
    matches = {
        (end, item_id)
        for end, n, state, _ in automaton.windows(tokens)
        for item_id in automaton.owners[state][n]
    }
    assert matches == {
        (start + n, item_id)
        for item_id, words, n in items
        for start, ngram in enumerate(brute_force.windows(tokens, n))
        if ngram in brute_force.windows(words, n)
    }
    assert len(automaton.link) <= 2 * sum(len(words) for _, words, _ in items) + 1


@pytest.mark.parametrize("shard_bytes", [10**6, 150])
def test_contamination_matches_brute_force_for_any_shard_size(spark, shard_bytes):
    items = [
        (n, prose(n, length, 4))
        for n, length in enumerate([3, 5, 12, 12, 30, 30, 1, 2, 4, 6, 9][::-1])
        if length > 2
    ]
    items += [(20, None), (21, "?!"), (None, "Ünïcode, it's"), (2, "lone"), (2, "lone")]
    texts = [
        *(prose(100 + n, n, 5) for n in range(60)),
        None,
        "",
        "ÜNïCODE_IT S",
        "LONE",
        prose(7, 100_000, 6),
    ]
    result_df = find_contamination(
        numbered(spark, texts),
        create_local_df(spark, items, BENCHMARK_SCHEMA),
        MatchLimits(6, 1.0, shard_bytes),
    )
    assert collect_ordered_by_doc_id(
        result_df, "n_words", "n_hit", "item_ids"
    ) == brute_force.contamination(texts, items, 6)


def test_reports_match_that_reaches_item_coverage_threshold(spark):
    benchmark_df = create_local_df(spark, [(1, "a b c d e f g h")], BENCHMARK_SCHEMA)
    result_df = find_contamination(
        numbered(spark, ["x a b c x", "x b c d e f x"]),
        benchmark_df,
        MatchLimits(item_coverage=0.5),
    )
    assert collect_ordered_by_doc_id(result_df, "longest_match", "hit_spans") == [
        (0, []),
        (5, [(1, 6)]),
    ]


def test_removes_spans_iteratively_and_drops_heavily_contaminated_documents(spark):
    benchmark_df = create_local_df(spark, [(1, "one two three")], BENCHMARK_SCHEMA)
    rows = [
        (1, "Keep  this. One, two: THREE! And\nthis é."),
        (2, "a b c d e f one one two three two three"),
        (3, "x one two three"),
    ]
    rows += [(4, None), (4, None), (None, " one two ")]
    cleaned_df = decontaminate(
        table(spark, rows).selectExpr("*", "7 AS n_hit"), benchmark_df
    )
    assert collect_sorted_tuples(cleaned_df) == [
        (None, " one two ", 7),
        (1, "Keep  this. And\nthis é.", 7),
        (2, "a b c d e f", 7),
        *[(4, None, 7)] * 2,
    ]


@pytest.mark.parametrize(
    "limits", [MatchLimits(), MatchLimits(shard_bytes=30), MatchLimits(10, 1.0, 30, 8)]
)
def test_decontamination_is_independent_of_sharding(spark, limits):
    items = [(n, f"a{n} b{n} a{n + 1}") for n in range(6)]
    clean = "these words belong to no item at all and there are many of them"
    overlapping = " ".join(f"a{n} b{n}" for n in range(6)) + " a6"
    all_items_text = " x ".join(text for _, text in items)
    nested = [
        f"{clean} a{n} a{n + 2} b{n + 2} a{n + 3} b{n} a{n + 1}" for n in range(4)
    ]
    docs_df = numbered(
        spark, [f"{overlapping} {clean}", all_items_text, None, "", clean, *nested]
    )
    docs_df = docs_df.selectExpr("*", "7 AS document")
    result_df = decontaminate(
        docs_df,
        create_local_df(spark, items, BENCHMARK_SCHEMA),
        limits,
        max_coverage=0.7,
    )
    assert result_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(result_df) == [
        (0, clean, 7),
        (2, None, 7),
        (3, "", 7),
        *((n, clean, 7) for n in range(4, 9)),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    items = [prose(n, 1 + n % 40, 10**6) for n in range(200)]
    contaminated_texts = [
        f"{prose(-n, 5)} {' '.join(item.upper().split()[-10:])}."
        for n, item in enumerate(items)
    ]
    docs_df = numbered(
        spark,
        [*contaminated_texts, *(prose(n, 100) for n in range(1000, 1200)), None, ""],
    )
    bloom_filter = WindowBloomFilter.of_items(
        numbered(spark, [*items, "?!"]), MatchLimits().window, 1 << 16
    )
    clean_ids, candidate_ids = (
        collect_ordered_by_doc_id(df, "doc_id") for df in bloom_filter.split(docs_df)
    )
    assert candidate_ids[:200] == list(range(200)) and len(candidate_ids) < 220
    assert sorted(clean_ids + candidate_ids) == list(range(402))


def test_handles_empty_inputs_and_column_name_collisions(spark):
    empty_df = create_local_df(spark, [], BENCHMARK_SCHEMA)
    result_df = find_contamination(
        numbered(spark, ["a b"]).selectExpr("*", "'x' AS N_HIT", "1 AS item_id"),
        empty_df,
    )
    assert collect_sorted_tuples(
        result_df, "item_id", "n_words", "n_hit", "item_ids"
    ) == [(1, 2, 0, [])]
    assert (
        find_contamination(table(spark, []), empty_df).count()
        == decontaminate(table(spark, []), empty_df).count()
        == 0
    )
