"""Near-duplicate detection with b-bit MinHash.

1. Compute MinHash signatures in a single pass. Texts with identical shingle sets collapse into one node.
2. Compare the packed signatures of nodes that share an LSH band key, and cluster the resulting candidate pairs.
3. Fetch text only for nodes in a candidate cluster, and verify candidate pairs on their full shingle sets.

No step materialises all pairs in a group or loads an entire large group into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.components import connect_within_groups, with_component
from leadmill.llm.frames import (
    Batches,
    Columns,
    join_aggregate,
    select_keyed_texts,
    map_batches,
    text_slices,
)
from leadmill.llm.minhash import MinHash
from leadmill.session import materialise

# Capacity of one comparison block: signatures for candidate generation, texts or shingles for verification.
BLOCK_SIGNATURES = 512
BLOCK_TEXTS = 64
BLOCK_SHINGLES = 500_000

_SKETCHES = "doc_id long, text_key long, n_shingles long, digest binary, signature binary, bands array<long>"


def _compute_signatures(minhash: MinHash, batches: Batches) -> Iterator[Columns]:
    for batch in text_slices(batches):
        shingle_sets = minhash.shingle_sets(batch["text"], exact=False)
        min_hashes = minhash.minima(shingle_sets)
        yield (
            batch["doc_id"],
            batch["text_key"],
            [len(shingles) for shingles in shingle_sets],
            [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
            [signature.tobytes() for signature in minhash.pack(min_hashes)],
            list(minhash.band_keys(min_hashes)),
        )


class _SignaturePredicate:
    """Match pairs whose estimated similarity is high enough that the true value could meet the threshold."""

    def __init__(self, minhash: MinHash, batch: pa.RecordBatch):
        self.minhash = minhash
        self._floor = minhash.lowest_plausible_estimate()
        self._signatures = np.frombuffer(
            b"".join(batch["signature"].to_pylist()), np.uint64
        ).reshape(len(batch), -1)

    def candidates(self, row: int, others: np.ndarray) -> list[int]:
        return others[
            self.minhash.estimate(self._signatures[row], self._signatures[others])
            >= self._floor
        ].tolist()

    def confirms(self, row: int, other: int) -> bool:
        return True


class _JaccardPredicate(_SignaturePredicate):
    """Verify candidate pairs using the exact Jaccard similarity of their shingle sets."""

    def __init__(self, minhash: MinHash, batch: pa.RecordBatch):
        super().__init__(minhash, batch)
        self._sets = minhash.shingle_sets(batch["text"], exact=True)

    def confirms(self, row: int, other: int) -> bool:
        return self.minhash.are_linked(self._sets[row], self._sets[other])


def _assign_duplicate_groups(documents: DataFrame, minhash: MinHash) -> DataFrame:
    texts = select_keyed_texts(documents)
    sketches = map_batches(texts, partial(_compute_signatures, minhash), _SKETCHES)
    sketches = materialise(
        sketches.withColumn("node", F.monotonically_increasing_id()), "sketches"
    )
    # Sort null ids last so that a group's representative has a non-null id whenever one exists.
    doc_key = "struct(doc_id IS NULL AS anonymous, doc_id, text_key)"
    sets = sketches.filter("n_shingles > 0").groupBy("digest")
    sets = materialise(
        sets.agg(F.expr("min(node) AS node"), F.expr(f"min({doc_key}) AS first")),
        "shingle-sets",
    )
    nodes = materialise(
        sketches.drop("digest").join(sets, "node", "left_semi"), "distinct-sketches"
    )

    buckets = nodes.select(
        F.explode("bands").alias("group"),
        "node",
        F.lit(1 / BLOCK_SIGNATURES).alias("load"),
    )
    candidate_edges = connect_within_groups(
        buckets,
        nodes.select("node", "signature"),
        partial(_SignaturePredicate, minhash),
    )

    clusters = candidate_edges.selectExpr(
        "parent AS `group`", "explode(array(node, parent)) AS node"
    ).distinct()
    candidate_nodes = clusters.join(nodes.drop("bands"), "node").withColumnsRenamed(
        {"doc_id": "id", "text_key": "key"}
    )
    candidates = texts.join(
        candidate_nodes, F.expr("doc_id <=> id AND text_key = key")
    ).dropDuplicates(["node"])
    candidates = materialise(
        candidates.select("group", "node", "n_shingles", "signature", "text"),
        "neighbourhoods",
    )
    load = F.greatest(
        F.lit(1 / BLOCK_TEXTS),
        F.least(F.col("n_shingles") / BLOCK_SHINGLES, F.lit(1.0)),
    )
    verified_edges = connect_within_groups(
        candidates.select("group", "node", load.alias("load")),
        candidates.select("node", "signature", "text"),
        partial(_JaccardPredicate, minhash),
    )

    sets = with_component(sets, verified_edges)
    representatives = sets.groupBy("component").agg(F.min("first").alias("leader"))
    representative_by_digest = join_aggregate(
        sets, representatives, "component"
    ).select("digest", "leader")
    return sketches.join(representative_by_digest, "digest", "left").selectExpr(
        "doc_id", "text_key", "n_shingles", f"coalesce(leader, {doc_key}) AS leader"
    )


def near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Text is split on ASCII whitespace, and A-Z is lowercased. ``component_id`` is the smallest id in the
    document's connected component, and ``kept`` is true when it equals ``doc_id``. Null, empty and blank
    texts have no shingles and never match. Duplicate input rows each produce an output row. A row with a
    null id can belong to a component; its ``component_id`` is null only if every id in the component is null.
    """
    return _assign_duplicate_groups(documents, minhash).selectExpr(
        "doc_id",
        "n_shingles",
        "leader.doc_id AS component_id",
        "doc_id <=> leader.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, from each group found by :func:`near_duplicate_groups`.

    Identical rows are deduplicated even if their text contains no words.
    """
    keys_to_keep = (
        _assign_duplicate_groups(documents, minhash)
        .selectExpr("leader.doc_id AS id", "leader.text_key AS key")
        .distinct()
    )
    keyed_docs = documents.select(F.struct("*").alias("document")).selectExpr(
        "struct(bigint(document.doc_id) AS id, xxhash64(document.text) AS key) AS identity",
        "document",
    )
    retained = keyed_docs.join(
        keys_to_keep.select(F.struct("id", "key").alias("identity")),
        "identity",
        "left_semi",
    )
    return retained.dropDuplicates(["identity"]).select("document.*")
