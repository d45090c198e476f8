"""Feature binning and bit packing for tree training, using a few bytes per row.

A split tests whether a numeric value is at most a threshold, or whether a category's one-hot slot is set. A few bits
per feature are enough to evaluate every candidate split. Several features are packed into each word, so a single
histogram over that word covers all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadmill.operators.encoding import FeatureSlots, vector_entries
from leadmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Match MLlib's trees: the maximum bins per numeric feature, and the sample size used to compute the thresholds.
_BINS = 32
_THRESHOLD_SAMPLE_ROWS = 10_000

_WORD_BITS = 12
_BATCHES_PER_BLOCK = 25


class BitField(NamedTuple):
    """The bit field storing a feature's bin index, from 0 to ``tests``. Categorical features have no ``thresholds``."""

    first_slot: int
    thresholds: list[float] | None
    tests: int
    word: int = 0
    shift: int = 0


class Tree(NamedTuple):
    """A decision tree with two sums per node, and a (field, test, first child, gain) split per internal node.

    Rows that pass the split test go to the first child; the rest go to the node at the next index.
    """

    nodes: list[tuple[float, float]]
    splits: dict[int, tuple[int, int, int, float]]


def thresholds(sample: np.ndarray, expected_rows: float) -> list[float]:
    """Return midpoints that divide the sample into bins of roughly equal weight.

    The weight of zero is ``expected_rows`` minus the number of nonzero values.
    """
    values, weights = np.unique(sample[sample != 0], return_counts=True)
    if round(zero_weight := expected_rows - weights.sum()) > 0:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        weights = np.insert(weights.astype(float), zero_index, zero_weight)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(values) <= _BINS:
        return midpoints
    bin_edges = []
    cum_weights = weights.cumsum()
    target = expected_rows / _BINS
    for midpoint, before, after in zip(
        midpoints, cum_weights[:-1], cum_weights[1:], strict=True
    ):
        if abs(before - target) < abs(after - target):
            bin_edges.append(midpoint)
            target += expected_rows / _BINS
    return bin_edges


def threshold_sample_fraction(row_count: int) -> float:
    """Return the fraction of rows to sample when computing thresholds."""
    return min(_THRESHOLD_SAMPLE_ROWS / row_count, 1.0)


def _sample_numeric_features(
    examples: DataFrame, row_count: int, num_slots: int, seed: int
) -> np.ndarray:
    """Return the first ``num_slots`` slots of the rows that MLlib samples to compute thresholds with this seed."""
    if row_count > _THRESHOLD_SAMPLE_ROWS:
        # Sample the JVM RDD to get the same rows as MLlib; DataFrame.sample would select different ones.
        spark = examples.sparkSession
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sampled_rdd = examples._jdf.javaRDD().sample(
            False, threshold_sample_fraction(row_count), sample_seed
        )
        examples = DataFrame(
            spark._jsparkSession.createDataFrame(sampled_rdd, examples._jdf.schema()),
            spark,
        )
    values = examples.select(
        F.slice(vector_to_array(F.col("features")), 1, num_slots)
    ).toArrow()[0]
    return values.combine_chunks().flatten().to_numpy().reshape(len(values), num_slots)


def fit_bit_fields(
    examples: DataFrame,
    row_count: int,
    features: Sequence[FeatureSlots],
    seed: int,
    expected_rows: float | None = None,
    word_bits: int = _WORD_BITS,
) -> list[BitField]:
    """Return one bit field per feature, in slot order, assigned to words by first-fit decreasing packing.

    ``expected_rows`` is the total weight of the sample. Its floating-point rounding can break a tie between thresholds.
    """
    expected_rows = expected_rows or min(row_count, _THRESHOLD_SAMPLE_ROWS)
    sample = _sample_numeric_features(
        examples, row_count, sum(not feature.categories for feature in features), seed
    )
    fields = []
    for feature in features:
        bin_edges = (
            None
            if feature.categories
            else thresholds(sample[:, feature.start], expected_rows)
        )
        fields.append(
            BitField(feature.start, bin_edges, feature.categories or len(bin_edges))
        )
    used_bits: dict[int, int] = {}
    for index, field in sorted(enumerate(fields), key=lambda entry: -entry[1].tests):
        bits = field.tests.bit_length()
        word = next(
            (word for word, used in used_bits.items() if used + bits <= word_bits),
            len(used_bits),
        )
        fields[index] = field._replace(word=word, shift=used_bits.setdefault(word, 0))
        used_bits[word] += bits
    return fields


def word_cardinalities(fields: Sequence[BitField]) -> list[int]:
    """Return the number of possible values for each word."""
    sizes = [1] * (1 + max((field.word for field in fields), default=0))
    for field in fields:
        sizes[field.word] <<= field.tests.bit_length()
    return sizes


def task_count(
    spark: SparkSession, row_count: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count that is a multiple of the cores used, with at most ``max_rows`` rows per task.

    Uses as many cores as can each receive ``min_rows`` rows, and always at least one.
    """
    cores = max(min(row_count // min_rows, spark.sparkContext.defaultParallelism), 1)
    return cores * math.ceil(row_count / (cores * max_rows))


def build_binned_blocks(
    examples: DataFrame,
    fields: Sequence[BitField],
    num_partitions: int,
    count_cols: Sequence[str] = (),
) -> RDD:
    """Bin the examples into (words, labels) blocks, distributed evenly across ``num_partitions`` partitions.

    The words have shape (words, rows), and labels are -1 or 1. Each column in ``count_cols`` must hold fixed-length
    arrays of counts below 256, and adds an array of shape (length, rows) to each block.
    """
    sizes = word_cardinalities(fields)
    word_dtype = np.min_scalar_type(max(sizes) - 1)
    first_slots = np.array([field.first_slot for field in fields], int)
    is_numeric = np.array([field.thresholds is not None for field in fields], bool)
    defaults = np.where(is_numeric, 0.0, [field.tests for field in fields])

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots, values = (
                batch[name].flatten().to_numpy() for name in ("slots", "values")
            )
            rows = batch["slots"].value_parent_indices().to_numpy()
            field_ids = np.searchsorted(first_slots, slots, "right") - 1
            feature_matrix = np.repeat(defaults[:, None], len(batch), axis=1)
            feature_matrix[field_ids, rows] = np.where(
                is_numeric[field_ids], values, slots - first_slots[field_ids]
            )
            words = np.zeros((len(sizes), len(batch)), word_dtype)
            for field, field_values in zip(fields, feature_matrix, strict=True):
                bin_ids = (
                    field_values
                    if field.thresholds is None
                    else np.searchsorted(field.thresholds, field_values)
                )
                words[field.word] |= bin_ids.astype(word_dtype) << field.shift
            counts = {
                name: batch[name].flatten().cast(pa.uint8()).to_numpy()
                for name in count_cols
            }
            chunk = {"words": words, "labels": batch["label"].to_numpy()}
            chunk |= {
                name: flat.reshape(len(batch), -1).T for name, flat in counts.items()
            }
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in chunk.items()}
            )

    def concat_chunks(chunks: Sequence[Row], name: str, dtype: np.dtype) -> np.ndarray:
        return np.hstack(
            [
                np.frombuffer(chunk[name], dtype).reshape(-1, len(chunk.labels))
                for chunk in chunks
            ]
        )

    def assemble_blocks(chunks: Iterable[Row]) -> Iterator[tuple[np.ndarray, ...]]:
        for block in batched(chunks, _BATCHES_PER_BLOCK):
            counts = [concat_chunks(block, name, np.uint8) for name in count_cols]
            yield concat_chunks(block, "words", word_dtype), concat_chunks(
                block, "labels", np.int8
            )[0], *counts

    entries_df = examples.select(
        F.expr("tinyint(2 * label - 1) AS label"),
        *vector_entries("features"),
        *count_cols,
    )
    schema = ", ".join(f"{name} binary" for name in ("words", "labels", *count_cols))
    return (
        entries_df.mapInArrow(encode_batches, schema)
        .repartition(num_partitions)
        .rdd.mapPartitions(assemble_blocks)
    )


def passing_bits(
    words: np.ndarray, fields: Sequence[BitField], index: int, test: int
) -> np.ndarray:
    """Return a packed bitmask of the rows that pass a split test on ``fields[index]``.

    A row passes if its value is at most the threshold at index ``test``, or equals the category at that index.
    """
    field = fields[index]
    masked = words[field.word] & (((1 << field.tests.bit_length()) - 1) << field.shift)
    return np.packbits(
        masked == test << field.shift
        if field.thresholds is None
        else masked <= test << field.shift
    )


def assign_leaves(
    tree: Tree,
    leaves: Sequence[int],
    get_split_mask: Callable[[int, int], np.ndarray],
    row_mask: np.ndarray,
) -> np.ndarray:
    """Return each row's 1-based index into ``leaves``, or 0 if it reaches none of them or ``row_mask`` excludes it.

    Rows traverse the tree as packed bitmasks, so a split costs only a few operations per hundred rows.
    """
    leaf_to_id = {leaf: leaf_id for leaf_id, leaf in enumerate(leaves, start=1)}
    stack = [(0, np.packbits(row_mask))]
    bit_planes = [np.zeros_like(stack[0][1]) for _ in range(len(leaves).bit_length())]
    while stack:
        node, node_mask = stack.pop()
        if node in tree.splits:
            field, test, child, _ = tree.splits[node]
            passing_mask = node_mask & get_split_mask(field, test)
            node_mask ^= passing_mask
            stack += [(child, passing_mask), (child + 1, node_mask)]
        elif node in leaf_to_id:
            for bit, plane in enumerate(bit_planes):
                if leaf_to_id[node] >> bit & 1:
                    plane |= node_mask
    leaf_ids = np.zeros(len(row_mask), np.min_scalar_type(len(leaves)))
    for plane in reversed(bit_planes):
        leaf_ids += leaf_ids
        leaf_ids += np.unpackbits(plane, count=len(row_mask))
    return leaf_ids


def sums_by_test(
    histograms: Sequence[np.ndarray], fields: Sequence[BitField]
) -> np.ndarray:
    """Convert per-word histograms, along the last axis, into sums over the rows that pass each split test.

    The tests are in slot order, followed by the total over all rows.
    """
    marginals, passing_sums = list(histograms), {}
    for field in sorted(fields, key=lambda field: -field.shift):
        by_bin = marginals[field.word].reshape(
            *marginals[field.word].shape[:-1], -1, 1 << field.shift
        )
        sums, marginals[field.word] = by_bin.sum(-1)[..., : field.tests], by_bin.sum(-2)
        passing_sums[field.first_slot] = (
            sums if field.thresholds is None else sums.cumsum(-1)
        )
    return np.concatenate(
        [*(passing_sums[field.first_slot] for field in fields), marginals[0]], axis=-1
    )
