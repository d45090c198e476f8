import math

import numpy as np
import pytest

from leadmill.llm import neighbours
from leadmill.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from leadmill.llm.neighbours import nearest_neighbours
from leadmill.session import create_local_df
from tests.samples import collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<float>"


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_probe_sequence_has_stable_prefix_and_covers_all_cells():
    hasher = CrossPolytopeHash(dimensions=3, cells=100, tables=2)
    vectors = np.random.default_rng(0).normal(size=(20, 3))
    cells = hasher.probe(vectors, hasher.cells_per_table)
    assert all(
        sorted(row.ravel()) == list(range(2 * hasher.cells_per_table)) for row in cells
    )
    for probes in (1, 7):
        np.testing.assert_array_equal(
            hasher.probe(vectors, probes), cells[:, :, :probes]
        )


@pytest.mark.parametrize("lengths_vary", [False, True])
def test_recall_against_brute_force_with_dense_cluster(
    spark, monkeypatch, lengths_vary
):
    monkeypatch.setattr(neighbours, "TILE_QUERIES", 20)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(4000, 24))
    vectors[:1300] = vectors[0] + 0.05 * rng.normal(size=(1300, 24))
    vectors *= rng.lognormal(0, 0.5 * lengths_vary, (4000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    vectors = vectors.astype(np.float32).astype(float)
    vectors_df = create_local_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        k=10,
        cell_size=32,
        sample_queries=64,
    )

    dot_products = vectors @ vectors.T
    np.fill_diagonal(dot_products, -np.inf)
    actual = collect_sorted_tuples(result.neighbours)
    exact_pairs = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 20)
        for vec_id in np.argsort(-dot_products[query_id])[:10]
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 4000, 20) for rank in range(1, 11)
    ]
    assert [score for *_, score in actual] == pytest.approx(
        [dot_products[query_id, vec_id] for query_id, _, vec_id, _ in actual], rel=1e-12
    )
    assert len(
        exact_pairs & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.9 * len(exact_pairs)
    assert result.probes < 60


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_rows = [
        (1, None),
        (2, []),
        (3, [0, 0]),
        (4, [1, None]),
        (5, [math.nan, 1]),
        (6, [math.inf, 1]),
        (None, [9, 9]),
    ]
    valid_rows = [
        (7, [2]),
        (7, [2]),
        (8, [-1, 0]),
        *((vec_id, [1, 1]) for vec_id in range(10, 60)),
    ]
    vectors_df = create_local_df(spark, invalid_rows + valid_rows, SCHEMA).selectExpr(
        "*", "0 AS norm", "0 AS score"
    )
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id < 8 OR vec_id IN (10, 59)"), k=3
    ).neighbours
    expected = {7: [10, 11, 12], 10: [7, 11, 12], 59: [7, 10, 11]}
    assert collect_sorted_tuples(neighbours_df) == [
        (query_id, rank, vec_id, 2)
        for query_id, ids in expected.items()
        for rank, vec_id in enumerate(ids, 1)
    ]


def test_outlier_query_still_returns_k_neighbours(spark):
    vectors_df = create_local_df(spark, [(i, [1, i / 1e5]) for i in range(300)], SCHEMA)
    queries_df = create_local_df(
        spark, [(1000 + i, [1, 0.0] if i else [-1, 0.0]) for i in range(100)], SCHEMA
    )
    result = nearest_neighbours(vectors_df, queries_df, k=5, cell_size=4)
    assert result.sampled_recall < 1
    assert result.neighbours.count() == 500


def test_handles_fewer_than_k_candidates_and_empty_input(spark):
    vectors_df = create_local_df(
        spark, [(0, [1, 0]), (1, [-1, 0]), (2, [0, 3])], SCHEMA
    )
    assert collect_sorted_tuples(
        nearest_neighbours(vectors_df, vectors_df.limit(1)).neighbours
    ) == [(0, 1, 2, 0), (0, 2, 1, -1)]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df).neighbours.count() == 0
    assert (
        nearest_neighbours(vectors_df.limit(0), vectors_df.limit(0)).neighbours.count()
        == 0
    )
