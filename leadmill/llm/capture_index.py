"""Merge sorted runs of captures from multiple archives into one index, ordered by URL key and timestamp.

Captures are range-partitioned by key into partitions of bounded size. Each task receives a sorted slice
of every run and performs a k-way merge with a loser tree, so no re-sorting is needed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from datetime import UTC, datetime
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from leadmill.llm.frames import Batches, create_literal_df, get_shuffle_partitions
from leadmill.llm.warc_records import escape_uri
from leadmill.session import materialise

CAPTURES_PER_RANGE = 200_000
_ROWS_AT_ONCE = 10_000

_URL = re.compile(
    r"(?:([a-z][a-z0-9+.-]*):)?//(?:[^/?#]*@)?([^/?#]*?)(?::([0-9]*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": "80", "https": "443"}


def url_key(url: str) -> str:
    """Canonicalize a URL into the SURT-style key used to index its captures, such as ``org,example)/a?x=1``.

    Ignores case, scheme, credentials, a leading ``www``, default ports, trailing slashes, query parameter
    order and the fragment. Input that is not a URL is only escaped and lowercased.
    """
    lowercase_url = escape_uri(url).lower()
    url_match = _URL.fullmatch(lowercase_url)
    if not url_match:
        return lowercase_url
    scheme, host, port, path, query = url_match.groups("")
    authority = ",".join(reversed(host.strip(".").removeprefix("www.").split(".")))
    if port and port != _DEFAULT_PORTS.get(scheme):
        authority += f":{port}"
    return f"{authority}){path.rstrip('/') or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def index_key(key: str, captured_at: datetime, archive: str, offset: int) -> str:
    """Build a sort key that orders captures by URL key, then timestamp.

    The archive name and record offset break ties, so one URL can span multiple partitions.
    """
    return f"{key} {captured_at.astimezone(UTC):%Y%m%d%H%M%S%f} {archive.rpartition('/')[2]} {offset:012d}"


def loser_tree_merge(
    keys: Sequence[str], run_boundaries: Sequence[int]
) -> Iterator[int]:
    """Merge the sorted runs in ``keys``, yielding indices in ascending key order. Earlier runs win ties.

    Each internal node of the tournament tree stores the run that lost its comparison. Replacing the winner
    replays only its leaf-to-root path, at one comparison per level.
    """
    cursors = list(run_boundaries[:-1])
    ends = run_boundaries[1:]
    num_runs = len(run_boundaries) - 1

    def peek(run: int) -> tuple[bool, str, int]:
        exhausted = cursors[run] == ends[run]
        return exhausted, "" if exhausted else keys[cursors[run]], run

    if not keys:
        return
    winners = [peek(0)] * num_runs + [peek(run) for run in range(num_runs)]
    losers = winners[:num_runs]
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1]
    for _ in keys:
        run = winner[2]
        yield cursors[run]
        cursors[run] += 1
        winner, node = peek(run), (num_runs + run) // 2
        while node:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
            node //= 2


def _merge_range(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge one range partition. A new run starts wherever the key decreases, so slices can arrive in any order."""
    non_empty_batches = [batch for batch in batches if len(batch)]
    if not non_empty_batches:
        return
    captures = pa.concat_batches(non_empty_batches)
    del non_empty_batches
    keys = captures["index_key"].to_pylist()
    urls = captures["url_key"].to_pylist()
    run_starts = [
        index
        for index, (prev_key, key) in enumerate(pairwise(keys), 1)
        if key < prev_key
    ]

    def iter_numbered_rows() -> Iterator[tuple[int, int, int]]:
        url, capture_number = None, 0
        for position, row_index in enumerate(
            loser_tree_merge(keys, [0, *run_starts, len(keys)])
        ):
            url, capture_number = urls[row_index], (
                capture_number + 1 if urls[row_index] == url else 1
            )
            yield row_index, position, capture_number

    for chunk in batched(iter_numbered_rows(), _ROWS_AT_ONCE):
        indices, positions, numbers = np.array(chunk).T
        yield captures.take(indices).append_column("position", positions).append_column(
            "capture_number", numbers
        )


def build_capture_index(runs: DataFrame) -> DataFrame:
    """Merge sorted runs of captures (with ``index_key`` and ``url_key``) into a globally ordered index.

    Adds a zero-based global ``position`` and a one-based ``capture_number`` per URL. All rows are kept,
    including duplicates. One summary row per partition is collected to the driver to compute the offsets
    that continue both sequences across partition boundaries.
    """
    spark = runs.sparkSession
    runs = materialise(runs.drop("position", "capture_number"), "capture-runs")
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(runs.count() / CAPTURES_PER_RANGE)
    )
    schema = (
        StructType([*runs.schema])
        .add("position", LongType())
        .add("capture_number", LongType())
    )
    merged = runs.repartitionByRange(num_partitions, "index_key").mapInArrow(
        _merge_range, schema
    )
    merged = materialise(
        merged.select(
            F.struct("*").alias("capture"), F.spark_partition_id().alias("range")
        ),
        "index",
    )

    last_capture = F.max(
        F.struct("capture.position", "capture.url_key", "capture.capture_number")
    )
    summaries = (
        merged.groupBy("range").agg(F.min("capture.url_key"), last_capture).collect()
    )
    offsets = []
    position = 0
    prev_url = None
    prev_count = 0
    for partition_id, first_url, (last_position, last_url, last_count) in sorted(
        summaries
    ):
        offsets.append(
            (
                partition_id,
                position,
                first_url,
                prev_count if first_url == prev_url else 0,
            )
        )
        position += last_position + 1
        prev_url, prev_count = last_url, last_count + (
            prev_count if last_url == prev_url else 0
        )
    offsets_df = create_literal_df(
        spark,
        offsets,
        "range int, rows_before long, first_url string, captures_before long",
    )
    capture = (
        F.col("capture")
        .withField("position", F.expr("capture.position + rows_before"))
        .withField(
            "capture_number",
            F.expr(
                "capture.capture_number + if(capture.url_key = first_url, captures_before, 0)"
            ),
        )
    )
    return (
        merged.join(F.broadcast(offsets_df), "range")
        .select(capture.alias("capture"))
        .select("capture.*")
    )
