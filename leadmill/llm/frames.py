"""DataFrame and Arrow utilities shared by the corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmill.llm.words import find_run_starts

SLICE_BYTES = 2 << 20
WORD_SPANS = "array<struct<start: int, end: int>>"

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[Sequence]


def constant(value: object, data_type: str) -> Column:
    """Convert nested lists and dictionaries to a single literal column of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame in the JVM from literal rows, such as configuration values."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(records, f"array<{struct.simpleString()}>"))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    rows: DataFrame, kernel: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``kernel`` to each partition's Arrow batches. It must yield columns in ``schema`` order."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for columns in kernel(batches):
            yield pa.RecordBatch.from_arrays(
                _to_arrow_arrays(columns, arrow_schema), schema=arrow_schema
            )

    return rows.mapInArrow(apply_kernel, schema)


def annotate(
    documents: DataFrame, kernel: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``kernel`` to size-bounded slices of whole documents."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    passthrough = [
        index
        for index, name in enumerate(documents.columns)
        if name.lower() not in added_schema.names
    ]
    output_schema = StructType(
        [documents.schema[index] for index in passthrough] + added_schema.fields
    )
    names = output_schema.names

    def apply_kernel(batches: Batches) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [
                    *part.select(passthrough).columns,
                    *_to_arrow_arrays(kernel(part), arrow_schema),
                ],
                names,
            )

    return documents.mapInArrow(apply_kernel, output_schema)


def _to_arrow_arrays(columns: Columns, arrow_schema: pa.Schema) -> list[pa.Array]:
    return [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]


def text_slices(batches: Batches, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``SLICE_BYTES`` of ``column`` to bound kernel memory."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, end in pairwise(
            [*find_run_starts(np.cumsum(sizes) // SLICE_BYTES), batch.num_rows]
        ):
            yield batch.slice(start, end - start)


def row_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices averaging ``SLICE_BYTES`` each."""
    for batch in batches:
        step = max(1, len(batch) * SLICE_BYTES // max(batch.nbytes, 1))
        yield from (batch.slice(start, step) for start in range(0, len(batch), step))


def rebatch_by_group(
    batches: Batches, key: str
) -> Iterator[tuple[pa.RecordBatch, list[slice]]]:
    """Rebatch rows sorted by an integer key so that no group spans batches. Yield each batch with its group slices.

    Each group is buffered in memory, so callers must bound its size.
    """

    def concat_and_index(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, list[slice]]:
        combined = pa.concat_batches(parts)
        offsets = [
            *find_run_starts(combined[key].to_numpy()).tolist(),
            combined.num_rows,
        ]
        return combined, [slice(start, end) for start, end in pairwise(offsets)]

    buffer: list[pa.RecordBatch] = []
    for batch in row_slices(batches):
        last_group_start = find_run_starts(batch[key].to_numpy())[-1]
        if last_group_start or (buffer and buffer[-1][key][0] != batch[key][0]):
            yield concat_and_index([*buffer, batch.slice(0, last_group_start)])
            buffer = []
        buffer.append(batch.slice(last_group_start))
    if buffer:
        yield concat_and_index(buffer)


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_key`` and ``text``. The key distinguishes rows with duplicate or null IDs."""
    return documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text"
    )


def join_to_documents(documents: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join columns that were computed per ``doc_id`` and ``text_key`` back to the documents.

    Duplicate texts have different IDs, so even a very large duplicate group does not skew the join.
    """
    added_columns = [
        name for name in annotations.columns if name not in ("doc_id", "text_key")
    ]
    join_condition = F.expr(
        "_document.doc_id <=> _fact.doc_id AND xxhash64(_document.text) = _fact.text_key"
    )
    joined = (
        documents.drop(*added_columns)
        .alias("_document")
        .join(annotations.alias("_fact"), join_condition, "left")
    )
    return joined.select("_document.*", *[f"_fact.{name}" for name in added_columns])


def join_aggregate(
    rows: DataFrame, aggregate_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join an aggregate back to rows whose join key may be heavily skewed.

    Adaptive query execution splits a skewed key only if both sides come directly from a shuffle. Coalescing
    discards the aggregate's known partitioning by that key, so Spark reshuffles or broadcasts it.
    """
    return rows.join(
        aggregate_df.coalesce(max(2, get_shuffle_partitions(rows.sparkSession))),
        key,
        how,
    )
