"""Connected components, from an edge list or from pairwise comparisons within groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.llm.frames import (
    Batches,
    Columns,
    join_aggregate,
    map_batches,
    rebatch_by_group,
)
from leadmill.session import materialise


class LinkPredicate(Protocol):
    """Decides which rows of one batch are linked."""

    def candidates(self, row: int, others: np.ndarray) -> Iterable[int]:
        """Return the rows in ``others`` that pass a cheap prefilter."""

    def confirms(self, row: int, other: int) -> bool:
        """Return whether a candidate pair passes the full comparison."""


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest node in its component, returned as ``parent``.

    Input links must have ``parent < node``. Component roots are omitted from the result. The algorithm
    alternates small-star and large-star steps (Kiveris et al., 2014), so the iteration count is logarithmic
    in the length of a chain. Neighbours of high-degree nodes are never collected: the minimum is
    pre-aggregated and then joined back.
    """
    links = materialise(links.distinct(), "links")
    while not _is_star_forest(links):
        small_stars = join_aggregate(links, _get_min_parents(links), "node").selectExpr(
            "if(parent = lowest, node, parent) AS node", "lowest AS parent"
        )
        grandparents = _get_min_parents(small_stars).withColumnRenamed("node", "parent")
        large_stars = join_aggregate(
            small_stars, grandparents, "parent", "left"
        ).selectExpr("node", "coalesce(lowest, parent) AS parent")
        links = materialise(large_stars.distinct(), "links")
    return links


def _get_min_parents(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("parent").alias("lowest"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one link."""
    endpoints = links.selectExpr("stack(2, node, 1, parent, 0) AS (node, has_parent)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("max(has_parent) = 1 AND count(*) > 1 AS inner"))
        .filter("inner")
        .isEmpty()
    )


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add a ``component`` column holding each node's parent, or the node itself if it has none."""
    return (
        nodes.join(components, "node", "left")
        .withColumn("component", F.coalesce("parent", "node"))
        .drop("parent")
    )


def connect_within_groups(
    members: DataFrame,
    payload: DataFrame,
    test_for: Callable[[pa.RecordBatch], LinkPredicate],
) -> DataFrame:
    """Compute connected components over the pairs within each group that satisfy a link predicate.

    ``members`` has ``group``, ``node`` and ``load``, the fraction of a block's capacity that the node uses.
    ``payload`` has ``node`` and the columns the predicate needs. The output format matches
    :func:`connected_components`.

    A task compares at most two blocks (one tile) at a time, skips pairs that are already connected, and emits
    only a spanning forest. Multi-block groups are first hash-partitioned into blocks twice with different salts,
    which connects large clusters of near-duplicates at linear cost. Nodes still outside the group's largest
    component (stragglers) are then compared with every block of the group, so no link is missed.
    """
    group_sizes = members.groupBy("group").agg(
        F.expr("count(*) AS size"), F.expr("ceil(sum(load)) AS blocks")
    )
    members = materialise(
        join_aggregate(members, group_sizes.filter("size > 1").drop("size"), "group"),
        "group-members",
    )
    initial_tiles = members.selectExpr(
        "*", "explode(sequence(1, least(blocks, 2))) AS deal"
    ).selectExpr(
        "xxhash64(`group`, deal, pmod(xxhash64(node, `group`, deal), blocks)) AS tile",
        "node",
        "node AS component",
        "true AS asks",
        "true AS answers",
    )
    components = connected_components(
        _find_links_in_tiles(initial_tiles, payload, test_for)
    )

    large_groups = members.filter("blocks > 1")
    if large_groups.isEmpty():
        return components
    straggler_tiles = _build_straggler_tiles(
        materialise(with_component(large_groups, components), "crowded-groups")
    )
    new_links = materialise(
        _find_links_in_tiles(straggler_tiles, payload, test_for), "links"
    )
    return (
        components
        if new_links.isEmpty()
        else connected_components(components.unionByName(new_links))
    )


def _build_straggler_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of nodes outside a group's largest component with every block of that group."""
    component_loads = members.groupBy("group", "component").agg(
        F.sum("load").alias("load")
    )
    block_layout = (
        component_loads.groupBy("group")
        .agg(
            F.expr("max(struct(load, component)) AS core"),
            F.expr("sum(load) AS load"),
            F.expr("count(*) AS parts"),
        )
        .filter("parts > 1")
        .selectExpr(
            "`group`",
            "core.component AS core",
            "ceil(load - core.load) AS loose",
            "ceil(core.load) AS settled",
        )
    )
    hash_sql = "xxhash64(node, `group`)"
    return (
        join_aggregate(members, block_layout, "group")
        .selectExpr(
            "*",
            f"if(component = core, loose + pmod({hash_sql}, settled), pmod({hash_sql}, loose)) AS block",
        )
        .selectExpr(
            "*",
            "explode(sequence(0, loose + if(component = core, 0, settled) - 1)) AS partner",
        )
        .selectExpr(
            "xxhash64(`group`, least(block, partner), greatest(block, partner)) AS tile",
            "node",
            "component",
            "block <= partner AS asks",
            "block >= partner AS answers",
        )
    )


def _find_links_in_tiles(
    tiles: DataFrame,
    payload: DataFrame,
    test_for: Callable[[pa.RecordBatch], LinkPredicate],
) -> DataFrame:
    rows = (
        tiles.join(payload, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return map_batches(
        rows, partial(_find_spanning_links, test_for), "node long, parent long"
    )


def _find_spanning_links(
    test_for: Callable[[pa.RecordBatch], LinkPredicate], batches: Batches
) -> Iterator[Columns]:
    for batch, tiles in rebatch_by_group(batches, "tile"):
        predicate = test_for(batch)
        initial_labels = batch["component"].to_numpy()
        labels = initial_labels.copy()
        is_query, is_target = (
            batch[role].to_numpy(zero_copy_only=False, writable=True)
            for role in ("asks", "answers")
        )
        for tile in tiles:
            tile_labels = labels[tile]
            for row in (np.flatnonzero(is_query[tile]) + tile.start).tolist():
                is_target[row] = False
                is_disconnected = tile_labels != labels[row]
                if not is_disconnected.any():
                    break
                for other in predicate.candidates(
                    row, np.flatnonzero(is_disconnected & is_target[tile]) + tile.start
                ):
                    if labels[other] != labels[row] and predicate.confirms(row, other):
                        tile_labels[tile_labels == max(labels[row], labels[other])] = (
                            min(labels[row], labels[other])
                        )
        yield initial_labels[labels != initial_labels], labels[labels != initial_labels]
