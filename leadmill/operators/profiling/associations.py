"""Pairwise association measures between columns. Each pair uses only rows where both values are present."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, combinations, permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.sql import finite_or_null, quoted, text
from leadmill.operators.cells import column_name_at, text_cells
from leadmill.session import freeze, create_local_df

# Uncertainty coefficients below this are rounding noise.
SMALLEST_UNCERTAINTY = 1e-9

# Number of rows, or bytes of dictionary-encoded data, that a task buffers before counting value pairs.
_CHUNK_ROWS = 250_000
_CHUNK_BYTES = 16 << 20

# A dictionary-encoded column: its distinct values, including null, and each row's index into them.
_Encoded = tuple[pa.Array, np.ndarray]


def _add_missing_pairs(
    result_df: DataFrame, pairs: Iterable[tuple[str, str]]
) -> DataFrame:
    """Add column pairs that have no rows in common. The first two columns of ``result_df`` identify the pair."""
    first_key, second_key = result_df.columns[:2]
    all_pairs_df = create_local_df(
        result_df.sparkSession, pairs, f"{first_key} string, {second_key} string"
    )
    return all_pairs_df.join(result_df, [first_key, second_key], "left").fillna(
        0, ["pair_count"]
    )


def correlations(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every pair of numeric columns; null if either is constant."""
    pairs = list(combinations(sorted(columns), 2))
    stack_args = ", ".join(
        f"{index}, {quoted(a)}, {quoted(b)}" for index, (a, b) in enumerate(pairs)
    )
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    result_df = (
        rows.selectExpr(
            *[
                f"{finite_or_null(f'double({quoted(name)})')} AS {quoted(name)}"
                for name in columns
            ]
        )
        .selectExpr(f"stack({len(pairs)}, {stack_args}) AS (pair, a, b)")
        .dropna()
        .groupBy("pair")
        .agg(
            F.expr("count(*) AS pair_count"),
            F.expr(
                f"IF(min(a) < max(a) AND min(b) < max(b), {pearson}, NULL) AS pearson"
            ),
        )
        .selectExpr(
            f"{column_name_at([a for a, _ in pairs], 'pair')} AS column_a",
            f"{column_name_at([b for _, b in pairs], 'pair')} AS column_b",
            "pair_count",
            "IF(abs(pearson) > 1, sign(pearson), pearson) AS correlation",
        )
    )
    return _add_missing_pairs(result_df, pairs)


def joint_counts(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count value co-occurrences for every pair of column indexes.

    Exploding each row into hundreds of column pairs would make the aggregation too expensive. Instead, each
    task dictionary-encodes incoming batches and counts code pairs per chunk, and Spark sums the partial
    counts. A task holds only one chunk's codes and one column pair's counts, never the raw rows.
    """
    max_chunk_rows = _CHUNK_ROWS
    max_chunk_bytes = _CHUNK_BYTES
    group_cols = ["first_index", "second_index", "first_value", "second_value"]

    def encode(column: pa.Array) -> _Encoded:
        encoded = column.dictionary_encode(null_encoding="encode")
        return encoded.dictionary, encoded.indices.to_numpy().astype(
            np.min_scalar_type(len(encoded.dictionary))
        )

    def merge_encoded(encoded_batches: Sequence[_Encoded]) -> _Encoded:
        dictionaries, batch_codes = zip(*encoded_batches, strict=True)
        values, code_map = encode(pa.concat_arrays(dictionaries))
        offsets = accumulate(map(len, dictionaries), initial=0)
        return values, np.concatenate(
            [
                code_map[offset:][codes]
                for codes, offset in zip(batch_codes, offsets, strict=False)
            ]
        )

    def count_chunk(chunk: list[list[_Encoded]]) -> Iterator[pa.RecordBatch]:
        values, codes = zip(*map(merge_encoded, zip(*chunk, strict=True)), strict=True)
        for i, j in combinations(range(len(values)), 2):
            cardinality = max(len(values[j]), 1)
            pair_codes, counts = np.unique(
                codes[i].astype(np.int64) * cardinality + codes[j], return_counts=True
            )
            indexes = [np.full(len(pair_codes), index, np.int32) for index in (i, j)]
            pair_values = [
                values[i].take(pair_codes // cardinality),
                values[j].take(pair_codes % cardinality),
            ]
            yield pa.record_batch(
                [*indexes, *pair_values, counts], names=[*group_cols, "row_count"]
            ).drop_null()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, row_count, size_bytes = [], 0, 0
        for batch in batches:
            chunk.append([encode(column) for column in batch.columns])
            row_count += len(batch)
            size_bytes += sum(
                values.nbytes + codes.nbytes for values, codes in chunk[-1]
            )
            if row_count >= max_chunk_rows or size_bytes >= max_chunk_bytes:
                yield from count_chunk(chunk)
                chunk, row_count, size_bytes = [], 0, 0
        if chunk:
            yield from count_chunk(chunk)

    schema = "first_index int, second_index int, first_value string, second_value string, row_count bigint"
    return (
        rows.selectExpr(
            *[
                f"string({quoted(name)}) AS value_{index}"
                for index, name in enumerate(columns)
            ]
        )
        .mapInArrow(count_partition, schema)
        .groupBy(*group_cols)
        .agg(F.expr("sum(row_count) AS row_count"))
    )


def uncertainty_coefficients(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Theil's U for every ordered pair: the fraction of the target's entropy explained by the other."""
    pair_keys = ["first_index", "second_index"]
    table_filters = {
        "joint": "first_value IS NOT NULL AND second_value IS NOT NULL",
        "first": "second_value IS NULL",
        "second": "first_value IS NULL",
    }
    entropies_df = (
        joint_counts(rows, columns)
        .selectExpr(
            *pair_keys,
            "row_count",
            "stack(3, first_value, second_value, first_value, NULL, NULL, second_value)"
            " AS (first_value, second_value)",
        )
        .groupBy(*pair_keys, "first_value", "second_value")
        .agg(F.expr("sum(row_count) AS n"))
        .groupBy(*pair_keys)
        .agg(
            F.expr(f"sum(IF({table_filters['joint']}, n, 0)) AS pair_count"),
            *[
                F.expr(f"sum(IF({cond}, n * ln(n), 0)) AS {table}_sum")
                for table, cond in table_filters.items()
            ],
            *[
                F.expr(f"count_if({cond}) AS {table}_cells")
                for table, cond in table_filters.items()
            ],
        )
        .selectExpr(
            "*",
            *[
                f"ln(pair_count) - {table}_sum / pair_count AS {table}_entropy"
                for table in table_filters
            ],
        )
    )
    result_df = entropies_df.selectExpr(
        "pair_count",
        "first_entropy + second_entropy - joint_entropy AS information",
        """stack(2, first_index, second_index, first_entropy, first_cells,
                    second_index, first_index, second_entropy, second_cells)
           AS (target, given, entropy, target_values)""",
    ).selectExpr(
        f"{column_name_at(columns, 'target')} AS target_column",
        f"{column_name_at(columns, 'given')} AS given_column",
        "pair_count",
        f"""CASE WHEN target_values = 1 THEN 1D
                 WHEN information / entropy < {SMALLEST_UNCERTAINTY} THEN 0D
                 ELSE least(information / entropy, 1D) END AS uncertainty""",
    )
    return _add_missing_pairs(result_df, permutations(columns, 2))


def correlation_ratios(
    rows: DataFrame, categorical: Sequence[str], numeric: Sequence[str]
) -> DataFrame:
    """Compute the correlation ratio, sqrt(between-group / total variance), for each categorical-numeric pair."""
    aliases = {name: f"value_{index}" for index, name in enumerate(numeric)}
    numeric_exprs = [
        f"{finite_or_null(f'double({quoted(name)})')} AS {alias}"
        for name, alias in aliases.items()
    ]
    moments = ", ".join(
        f"""struct({text(name)} AS number_column, count({alias}) AS n, avg({alias}) AS mean,
                   var_pop({alias}) AS variance, min({alias}) AS low, max({alias}) AS high)"""
        for name, alias in aliases.items()
    )
    group_stats_df = freeze(
        text_cells(
            rows.selectExpr(*map(quoted, categorical), *numeric_exprs),
            categorical,
            list(aliases.values()),
        )
        .filter("text_value IS NOT NULL")
        .groupBy("column_index", "text_value")
        .agg(F.expr(f"array({moments}) AS moments"))
        .selectExpr(
            f"{column_name_at(categorical)} AS category_column", "inline(moments)"
        )
        .filter("n > 0")
    )
    pair_keys = ["category_column", "number_column"]
    overall_means_df = group_stats_df.groupBy(*pair_keys).agg(
        F.expr("sum(n * mean) / sum(n) AS overall_mean")
    )
    ss_between = "sum(n * pow(mean - overall_mean, 2))"
    ratio = f"sqrt(try_divide({ss_between}, {ss_between} + sum(n * variance)))"
    result_df = (
        group_stats_df.join(F.broadcast(overall_means_df), pair_keys)
        .groupBy(*pair_keys)
        .agg(
            F.expr("sum(n) AS pair_count"),
            F.expr(
                f"IF(count(*) > 1 AND min(low) < max(high), {ratio}, 0D) AS correlation_ratio"
            ),
        )
    )
    return _add_missing_pairs(result_df, product(categorical, numeric))
