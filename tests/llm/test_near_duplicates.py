import random

import numpy as np
import pyarrow as pa
import pytest

from leadmill.llm import near_duplicates
from leadmill.llm.components import connected_components
from leadmill.llm.minhash import MinHash
from leadmill.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from leadmill.session import create_local_df
from tests.llm import brute_force
from tests.llm.samples import (
    collect_ordered_by_doc_id,
    replace_random_words,
    numbered,
    prose,
    table,
)
from tests.samples import collect_sorted_tuples


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("edits", [4, 25, 300])
def test_packed_signatures_estimate_similarity_without_bias(bits, edits):
    minhash = MinHash(bits=bits)
    originals = [prose(seed, 300) for seed in range(100)]
    copies = [
        replace_random_words(text, seed, edits) for seed, text in enumerate(originals)
    ]
    left, right = (
        minhash.pack(minhash.minima(minhash.shingle_sets(pa.array(texts), False)))
        for texts in (originals, copies)
    )
    shingle_pairs = [
        (brute_force.shingles(original, 5), brute_force.shingles(edited, 5))
        for original, edited in zip(originals, copies, strict=True)
    ]
    errors = minhash.estimate(left, right) - [
        len(a & b) / len(a | b) for a, b in shingle_pairs
    ]
    assert left.shape == (100, 4 * bits)
    assert abs(errors.mean()) < 0.02
    assert np.std(errors) < 0.08


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((200, leaf) for leaf in range(100, 140)),
    ]
    components_df = connected_components(
        create_local_df(
            spark, [(max(edge), min(edge)) for edge in edges], "node long, parent long"
        )
    )
    assert dict(collect_sorted_tuples(components_df)) == dict.fromkeys(
        range(1, 60), 0
    ) | dict.fromkeys([*range(101, 140), 200], 100)


@pytest.mark.parametrize("block", [1000, 3])
def test_groups_match_brute_force_for_any_block_size(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SIGNATURES", block)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block)
    chain_words = prose(1, 400).split()
    borderline_words = prose(4, 13).split()
    # Cover copies connected only through their original, a dense cluster, a chain,
    # and pairs at and just below the similarity threshold.
    texts = [replace_random_words(prose(2, 120), seed, 3) for seed in range(25)] + [
        prose(2, 120)
    ]
    texts += [
        replace_random_words(prose(3, 200), seed, 1 + seed % 6) for seed in range(30)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 90, 9)]
    texts += [
        " ".join(borderline_words),
        " ".join(borderline_words[:11]),
        " ".join(borderline_words[3:]),
    ]
    texts += [
        "Two  WORDS",
        "two\nwords",
        "two",
        "É",
        "é",
        "",
        " ",
        None,
        None,
        prose(5, 50_000),
        prose(5, 49_000),
    ]
    random.Random(0).shuffle(texts)
    groups_df = near_duplicate_groups(numbered(spark, texts), MinHash(shingle_words=4))
    expected = brute_force.near_duplicates(dict(enumerate(texts)), 4)
    assert collect_ordered_by_doc_id(
        groups_df, "n_shingles", "component_id", "kept"
    ) == [(*row, row[1] == doc_id) for doc_id, row in expected.items()]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    first, second, third = (prose(seed, 100) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, replace_random_words(first, 0, 1)),
        (5, second),
        (None, third),
        (8, None),
        (9, None),
    ]
    documents_df = table(spark, rows).selectExpr("*", "'kept' AS node", "0 AS identity")
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, third),
        *sorted([(5, first), (5, second)]),
        (8, None),
        (9, None),
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0
