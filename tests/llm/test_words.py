import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmill.llm import frames
from leadmill.llm.words import (
    ALPHANUMERIC,
    NON_SPACE,
    Words,
    gram_codes,
    gram_hashes,
    splitmix64,
)
from tests.llm import brute_force

texts = st.lists(
    st.none() | st.text("aAbÉé0_ \t\n\x0b\x1c\x00 🙂.", max_size=12), max_size=5
)


@given(texts)
@settings(deadline=None, database=None)
def test_tokenisation_matches_reference_regexes(input_texts):
    cases = [
        (NON_SPACE, False, brute_force.spaced_words),
        (ALPHANUMERIC, True, brute_force.normalised_words),
    ]
    for word_bytes, lowercase, tokenise in cases:
        words = Words(pa.array(input_texts, pa.string()), word_bytes)
        codes, vocabulary = words.encode(lowercase)
        assert [vocabulary[code].as_py().decode() for code in codes] == [
            w for text in input_texts for w in tokenise(text)
        ]
        assert words.counts.tolist() == [len(tokenise(text)) for text in input_texts]


@given(st.lists(st.integers(0, 1), max_size=60), st.integers(1, 11))
@settings(deadline=None, database=None)
def test_ngrams_map_one_to_one_to_codes_and_hashes(codes, ngram_size):
    ngrams = brute_force.windows(codes, ngram_size)
    values = np.array(codes, np.int32)
    for ngram_ids in (
        gram_codes(values, ngram_size).tolist(),
        gram_hashes(splitmix64(values), ngram_size).tolist(),
    ):
        assert (
            len(set(zip(ngrams, ngram_ids, strict=True)))
            == len(set(ngrams))
            == len(set(ngram_ids))
        )


@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 7))
@settings(deadline=None, database=None)
def test_rebatching_never_splits_groups(keys, batch_size):
    keys.sort()
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    groups = [
        batch["key"][group].to_pylist()
        for batch, group_slices in frames.rebatch_by_group(batches, "key")
        for group in group_slices
    ]
    assert groups == [[key] * keys.count(key) for key in sorted(set(keys))]


def test_text_slices_include_each_row_exactly_once(monkeypatch):
    monkeypatch.setattr(frames, "SLICE_BYTES", 10)
    values = ["abc", None, "x" * 50, "", "defg", "hijklmn", "o"]
    slices = [
        batch["text"].to_pylist()
        for batch in frames.text_slices([pa.record_batch({"text": values})])
    ]
    assert len(slices) > 2
    assert [value for chunk in slices for value in chunk] == values


@pytest.mark.usefixtures("eager_skew_handling")
def test_join_aggregate_uses_skew_join_for_hot_key(spark, capsys):
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", "IF(id % 3 = 0, id, 7) AS key"
    )
    joined_df = frames.join_aggregate(
        skewed_df, skewed_df.groupBy("key").count(), "key"
    )
    assert len(joined_df.collect()) == 30_000
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
