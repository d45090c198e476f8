"""Approximate nearest-neighbour search by inner product, using cross-polytope LSH.

Each vector is hashed to one cell (bucket) per table. A query probes its most promising cells, and the
retrieved candidates are reranked by exact inner product. The probe count is calibrated to the smallest
value that reaches the target recall against a brute-force search on a sample of queries.

Vectors with different norms are mapped onto a sphere with one extra dimension (Neyshabur and Srebro,
2015), where maximising the inner product is equivalent to minimising the angle.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.cross_polytope import CrossPolytopeHash
from leadmill.llm.frames import Batches, Columns, map_batches, rebatch_by_group
from leadmill.llm.words import concat_ranges, find_run_starts
from leadmill.session import materialise

# Target number of indexed vectors and queries that a task compares at once. Larger cells are split into tiles.
TILE_MEMBERS = 512
TILE_QUERIES = 1024
MAX_SPLIT_CELLS = 100_000

_VALUES_AT_ONCE = 2_000_000
_MATCHES_AT_ONCE = 500_000
_SHORTLISTS = "query_id long, vec_ids array<long>, scores array<double>"

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class SearchResult:
    """Neighbours (``query_id``, ``rank``, ``vec_id``, ``score``), probes per table and recall on the query sample."""

    neighbours: DataFrame
    probes: int
    sampled_recall: float


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    with_norm = df.select(
        F.col("vec_id").cast("long"), "embedding", F.sqrt(squared_norm).alias("norm")
    )
    return with_norm.filter(
        F.col("vec_id").isNotNull() & (F.col("norm") > 0) & (F.col("norm") < math.inf)
    )


def _to_matrix(embeddings: pa.Array, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    matrix = np.zeros((len(embeddings), dimensions))
    matrix[np.arange(dimensions) < embeddings.value_lengths().to_numpy()[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix


@dataclass(frozen=True)
class _LshIndex:
    hashing: CrossPolytopeHash
    dimensions: int
    largest_norm: float

    def homes(self, embeddings: pa.Array) -> np.ndarray:
        scaled = _to_matrix(embeddings, self.dimensions) / self.largest_norm
        extra_coordinate = np.sqrt(
            np.maximum(0, 1 - (scaled**2).sum(axis=1, keepdims=True))
        )
        return self.hashing.probe(np.hstack([scaled, extra_coordinate]), 1).reshape(
            len(scaled), -1
        )

    def visits(self, probes: int, embeddings: pa.Array) -> np.ndarray:
        queries = _to_matrix(embeddings, self.dimensions)
        normalised = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        return self.hashing.probe(normalised, probes).reshape(len(normalised), -1)


def _assign_cells(index: _LshIndex, df: DataFrame, probes: int | None) -> DataFrame:
    """Return one row per (vector, cell): the cells to probe if ``probes`` is set, otherwise the index cells."""
    compute_cells = partial(index.visits, probes) if probes else index.homes
    chunk_size = max(
        1,
        _VALUES_AT_ONCE
        // (8 * index.dimensions + index.hashing.tables * (probes or 1)),
    )

    def hash_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in (
                batch.slice(offset, chunk_size)
                for offset in range(0, len(batch), chunk_size)
            ):
                yield chunk["vec_id"], chunk["embedding"], list(
                    compute_cells(chunk["embedding"])
                )

    schema = f"vec_id long, embedding {df.schema['embedding'].dataType.simpleString()}, cells array<long>"
    hashed = materialise(
        map_batches(df.select("vec_id", "embedding"), hash_batches, schema),
        "hashed-vectors",
    )
    return hashed.select(
        F.explode("cells").alias("cell"),
        F.lit(bool(probes)).alias("asks"),
        "vec_id",
        "embedding",
    )


def _build_fallback_cell(corpus: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Build a cell of the highest-norm vectors that all queries probe, so those in empty regions still find ``k``."""
    top_by_norm = (
        corpus.orderBy(F.desc("norm"), "vec_id")
        .limit(k + 1)
        .withColumn("asks", F.lit(False))
    )
    entries = top_by_norm.unionByName(queries.withColumn("asks", F.lit(True)))
    return entries.selectExpr("-1L AS cell", "asks", "vec_id", "embedding")


def _find_best_matches(
    queries: pa.RecordBatch, corpus: pa.RecordBatch, dimensions: int, k: int
) -> Iterator[Matches]:
    """Yield the top ``k`` matches per query, including ties, one chunk of queries at a time.

    Candidates are selected by matrix multiplication. Its rounding depends on row position, so scores are
    then recomputed in dimension order, which gives a pair the same score in every batch.
    """
    corpus_ids = corpus["vec_id"].to_numpy()
    corpus_matrix = _to_matrix(corpus["embedding"], dimensions)
    top_n = min(len(corpus_ids), k + len(corpus_ids) - len(np.unique(corpus_ids)))
    tolerance = 1e-12 * np.linalg.norm(corpus_matrix, axis=1).max()
    chunk_size = max(1, _VALUES_AT_ONCE // max(len(corpus_ids), dimensions))
    for chunk in (
        queries.slice(offset, chunk_size)
        for offset in range(0, len(queries), chunk_size)
    ):
        query_ids = chunk["vec_id"].to_numpy()
        query_matrix = _to_matrix(chunk["embedding"], dimensions)
        not_self = query_ids[:, None] != corpus_ids
        estimates = np.where(not_self, query_matrix @ corpus_matrix.T, -np.inf)
        cutoff = np.partition(estimates, -top_n, axis=1)[
            :, -top_n
        ] - tolerance * np.linalg.norm(query_matrix, axis=1)
        query_idx, corpus_idx = np.nonzero(not_self & (estimates >= cutoff[:, None]))
        scores = np.zeros(len(query_idx))
        for query_column, corpus_column in zip(
            query_matrix.T.copy(), corpus_matrix.T.copy(), strict=True
        ):
            scores += query_column[query_idx] * corpus_column[corpus_idx]
        yield query_ids[query_idx], corpus_ids[corpus_idx], scores


def _select_top_k(matches: Iterable[Matches], k: int) -> tuple[Matches, np.ndarray]:
    """Return each query's top ``k`` matches in order, deduplicated by vector id, with zero-based ranks."""
    query_ids, vec_ids, scores = (
        np.concatenate(column) for column in zip(*matches, strict=True)
    )
    pair_order = np.lexsort((-scores, vec_ids, query_ids))
    distinct_idx = pair_order[
        find_run_starts(query_ids[pair_order], vec_ids[pair_order])
    ]
    order = distinct_idx[np.lexsort((-scores[distinct_idx], query_ids[distinct_idx]))]
    group_sizes = np.diff(find_run_starts(query_ids[order]), append=len(order))
    rank = concat_ranges(np.zeros_like(group_sizes), group_sizes)
    top_idx = order[rank < k]
    return (query_ids[top_idx], vec_ids[top_idx], scores[top_idx]), rank[rank < k]


def _combine_candidates(matches: Iterable[Matches], k: int) -> Iterator[Columns]:
    """Pre-aggregate a task's buffered matches into one row per query before the shuffle."""

    def combine(buffer: list[Matches]) -> Columns:
        (query_ids, vec_ids, scores), rank = _select_top_k(buffer, k)
        offsets = pa.array([*np.flatnonzero(rank == 0), len(rank)], pa.int32())
        return (
            query_ids[rank == 0],
            pa.ListArray.from_arrays(offsets, vec_ids),
            pa.ListArray.from_arrays(offsets, scores),
        )

    buffer, n_buffered = [], 0
    for chunk in matches:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered > _MATCHES_AT_ONCE:
            yield combine(buffer)
            buffer, n_buffered = [], 0
    if buffer:
        yield combine(buffer)


def _merge_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Merge each query's candidates in a streaming pass, carrying only the current query's top ``k`` across batches."""

    def merge(batches: Batches) -> Iterator[Columns]:
        pending: list[Matches] = []
        for batch in filter(len, batches):
            query_ids = np.repeat(
                batch["query_id"].to_numpy(),
                batch["vec_ids"].value_lengths().to_numpy(),
            )
            batch_matches = (
                query_ids,
                batch["vec_ids"].flatten().to_numpy(),
                batch["scores"].flatten().to_numpy(),
            )
            (query_ids, vec_ids, scores), rank = _select_top_k(
                [*pending, batch_matches], k
            )
            is_complete = query_ids < query_ids[-1]
            yield query_ids[is_complete], rank[is_complete] + 1, vec_ids[
                is_complete
            ], scores[is_complete]
            pending = [
                (query_ids[~is_complete], vec_ids[~is_complete], scores[~is_complete])
            ]
        for query_ids, vec_ids, scores in pending:
            yield query_ids, np.arange(len(query_ids)) + 1, vec_ids, scores

    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(
        by_query, merge, "query_id long, rank int, vec_id long, score double"
    )


def _collect_as_batch(df: DataFrame) -> pa.RecordBatch | None:
    return next(iter(df.toArrow().combine_chunks().to_batches()), None)


def _calibrate_probes(
    index: _LshIndex, corpus: DataFrame, sample: DataFrame, k: int, recall: float
) -> tuple[int, float]:
    """Return the smallest probe count that reaches ``recall`` on a bounded query sample, and the recall achieved."""
    queries = _collect_as_batch(sample.select("vec_id", "embedding"))
    if not queries:
        return 1, 1.0

    def search_exact(batches: Batches) -> Iterator[Columns]:
        results = (
            _find_best_matches(queries, batch, index.dimensions, k)
            for batch in batches
            if len(batch)
        )
        return _combine_candidates(
            (matches for result in results for matches in result), k
        )

    ground_truth = _merge_candidates(
        map_batches(corpus.select("vec_id", "embedding"), search_exact, _SHORTLISTS), k
    )
    neighbours = _collect_as_batch(
        corpus.join(F.broadcast(materialise(ground_truth, "true-neighbours")), "vec_id")
    )
    if not neighbours:
        return 1, 1.0
    true_cells = index.homes(neighbours["embedding"])
    query_ids = neighbours["query_id"].to_numpy()

    def compute_recall(probes: int) -> float:
        probed = dict(
            zip(
                queries["vec_id"].to_pylist(),
                index.visits(probes, queries["embedding"]),
                strict=True,
            )
        )
        hits = sum(
            np.isin(true_cells[query_ids == query], cells).any(axis=1).sum()
            for query, cells in probed.items()
        )
        return float(hits / len(true_cells))

    upper_bound = 1
    while compute_recall(upper_bound) < recall:
        upper_bound *= 2
    probes = bisect_left(
        range(upper_bound), recall, lo=upper_bound // 2 + 1, key=compute_recall
    )
    return probes, compute_recall(probes)


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign a ``tile`` partition key to each cell's indexed vectors and queries, salting skewed cells.

    Up to ``MAX_SPLIT_CELLS`` of the largest cells are split, with one tile per pair of vector and query partitions.
    Any remaining oversized cell holds at most ``1 / MAX_SPLIT_CELLS`` of all entries and is processed as one tile.
    """
    split_counts = entries.groupBy("cell").agg(
        F.expr(
            f"greatest(1, ceil(count_if(NOT asks) / {TILE_MEMBERS})) AS member_parts"
        ),
        F.expr(f"greatest(1, ceil(count_if(asks) / {TILE_QUERIES})) AS query_parts"),
    )
    n_tiles = F.col("member_parts") * F.col("query_parts")
    skewed_cells = materialise(
        split_counts.filter(n_tiles > 1)
        .orderBy(n_tiles.desc(), "cell")
        .limit(MAX_SPLIT_CELLS),
        "full-cells",
    )
    return (
        entries.join(F.broadcast(skewed_cells), "cell", "left")
        .fillna(1, ["member_parts", "query_parts"])
        .selectExpr(
            "*",
            "pmod(xxhash64(vec_id, cell), if(asks, query_parts, member_parts)) AS own",
            "explode(sequence(0, if(asks, member_parts, query_parts) - 1)) AS other",
        )
        .selectExpr(
            "xxhash64(cell, if(asks, own, other), if(asks, other, own)) AS tile",
            "asks",
            "vec_id",
            "embedding",
        )
    )


def _search_tiles(dimensions: int, k: int, batches: Batches) -> Iterator[Matches]:
    for batch, tiles in rebatch_by_group(batches, "tile"):
        for tile in tiles:
            query_start = tile.stop - batch["asks"][tile].true_count
            if query_start > tile.start:
                yield from _find_best_matches(
                    batch[query_start : tile.stop],
                    batch[tile.start : query_start],
                    dimensions,
                    k,
                )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    tables: int = 6,
    cell_size: int = 256,
    sample_queries: int = 256,
) -> SearchResult:
    """Find the top ``k`` vectors by inner product for each query. Both inputs need ``vec_id`` and ``embedding``.

    Scores are exact doubles, ties are broken by the smaller id, and self-matches are excluded by id. The index
    is not sampled; only the probe count is calibrated, on at most ``sample_queries`` queries.

    Rows with a null id are ignored, as are vectors that are null, zero, or contain a null or non-finite value.
    Shorter vectors are zero-padded. Rows that share an id are treated as one, using their highest score.
    Among identical vectors, only the ``k + 1`` smallest ids can appear in a result, so the rest are not indexed.
    """
    if not 0 < recall <= 1:
        raise ValueError("Recall must be above 0 and at most 1")
    ranked_vectors = _filter_valid_vectors(vectors).selectExpr(
        "*", "dense_rank() OVER (PARTITION BY embedding ORDER BY vec_id) AS copy"
    )
    corpus = materialise(
        ranked_vectors.filter(F.col("copy") <= k + 1).drop("copy"), "vectors"
    )
    queries = materialise(_filter_valid_vectors(queries), "query-vectors")
    max_dimensions = F.coalesce(F.max(F.size("embedding")), F.lit(1))
    n_vectors, max_norm, dimensions = corpus.agg(
        F.count("*"), F.max("norm"), max_dimensions
    ).first()
    dimensions = max(dimensions, queries.agg(max_dimensions).first()[0])
    hasher = CrossPolytopeHash(
        dimensions + 1, max(1, math.ceil(n_vectors / cell_size)), tables
    )
    index = _LshIndex(hasher, dimensions, max_norm or 1.0)

    sample = queries.orderBy(F.xxhash64("vec_id")).limit(sample_queries)
    probes, sampled_recall = _calibrate_probes(index, corpus, sample, k, recall)
    hashed = _assign_cells(index, corpus, None).unionByName(
        _assign_cells(index, queries, probes)
    )
    entries = _assign_tiles(
        hashed.unionByName(_build_fallback_cell(corpus, queries, k))
    )
    candidates = map_batches(
        entries.repartition("tile").sortWithinPartitions("tile", "asks"),
        lambda batches: _combine_candidates(_search_tiles(dimensions, k, batches), k),
        _SHORTLISTS,
    )
    return SearchResult(_merge_candidates(candidates, k), probes, sampled_recall)
