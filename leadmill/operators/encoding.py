"""Missing value imputation and feature vector encoding.

All parameters are fitted on training data only. Vocabularies are stored as DataFrames, so a
high-cardinality column requires a join but never has to fit in a single process's memory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions.sql import (
    finite_or_null,
    is_one_of,
    number,
    quoted,
    text,
    without_codegen,
)
from leadmill.operators.cells import column_name_at, number_cells, text_cells
from leadmill.operators.lookup import CategoryLookup
from leadmill.operators.ordering import with_row_number
from leadmill.operators.shaping import with_expressions


def _category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    unpivoted_df = text_cells(df, columns).filter("text_value IS NOT NULL")
    return unpivoted_df.groupBy("column_index", "text_value").count()


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the mean of each column's finite values, or None if it has none."""
    means_df = df.selectExpr(
        *[f"avg({finite_or_null(f'double({quoted(name)})')})" for name in columns]
    )
    return dict(zip(columns, means_df.collect()[0], strict=True))


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return each string column's mode (the lowest value on a tie), or None if it has no non-null values."""
    mode_expr = F.expr("min(struct(-count, text_value)).text_value")
    modes = dict(
        _category_counts(df, columns).groupBy("column_index").agg(mode_expr).collect()
    )
    return {name: modes.get(index) for index, name in enumerate(columns)}


def _impute(
    df: DataFrame, values_and_fills: Mapping[str, tuple[str, str]]
) -> DataFrame:
    imputed_exprs = {
        name: f"coalesce({value}, {fill})"
        for name, (value, fill) in values_and_fills.items()
    }
    imputed_flags = [
        f"int({value} IS NULL AND {fill} IS NOT NULL)"
        for value, fill in values_and_fills.values()
    ]
    return with_expressions(
        df, {**imputed_exprs, "filled_count": " + ".join(imputed_flags)}
    )


def impute_numeric(df: DataFrame, means: Mapping[str, float | None]) -> DataFrame:
    """Impute missing numbers with the mean and add ``filled_count``. A mean of None nulls the whole column."""
    return _impute(
        df,
        {
            name: (
                "NULL" if mean is None else finite_or_null(f"double({quoted(name)})"),
                number(mean),
            )
            for name, mean in means.items()
        },
    )


def impute_categorical(df: DataFrame, modes: Mapping[str, str | None]) -> DataFrame:
    """Impute null strings with the mode and add ``filled_count``. A mode of None nulls the whole column."""
    return _impute(
        df,
        {
            name: ("NULL" if mode is None else quoted(name), text(mode))
            for name, mode in modes.items()
        },
    )


def fit_slot_layout(
    df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Fit the feature vector layout: ``position``, ``feature``, ``category``, ``fill_value``.

    Numeric columns come first, with one slot each, and are imputed with their mean. Each categorical
    column then gets one slot per value, in code point order, and is imputed with its mode. A column
    with no non-null values gets no slot.
    """
    means_df = (
        number_cells(df, numeric_cols)
        .filter("number_value IS NOT NULL")
        .groupBy("column_index")
        .agg(F.expr("avg(number_value) AS mean"))
    )
    categories_df = _category_counts(df, categorical_cols).selectExpr(
        f"column_index + {len(numeric_cols)} AS column_index",
        "text_value AS category",
        "count",
    )
    slots_df = with_row_number(
        means_df.unionByName(categories_df, allowMissingColumns=True),
        ["column_index", "category"],
        "position",
    )
    modes_df = slots_df.groupBy("column_index").agg(
        F.expr("min(struct(-count, position)).position AS position")
    )
    is_mode = is_one_of("position", [mode.position for mode in modes_df.collect()])
    return slots_df.selectExpr(
        "int(position) AS position",
        f"{column_name_at([*numeric_cols, *categorical_cols])} AS feature",
        "category",
        f"coalesce(mean, double({is_mode})) AS fill_value",
    )


def _with_unfused_columns(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Append many expensive columns, bypassing whole-stage codegen so the JVM can compile the projection."""
    columns = [
        f"{expr if index else without_codegen(expr)} AS {name}"
        for index, (name, expr) in enumerate(exprs.items())
    ]
    return df.selectExpr("*", *columns)


class FeatureSlots(NamedTuple):
    """The contiguous range of vector slots assigned to one feature."""

    feature: str
    start: int
    categories: int
    mean: float | None
    mode_position: int | None


class SlotEncoder:
    """Encodes rows using a fitted layout. ``input_exprs`` maps features to SQL that overrides their input column."""

    def __init__(
        self, layout_df: DataFrame, input_exprs: Mapping[str, str] | None = None
    ):
        features_df = layout_df.groupBy("feature").agg(
            F.expr("min(position)"),
            F.expr("count(category)"),
            F.expr("max(IF(category IS NULL, fill_value, NULL))"),
            F.expr("max(IF(category IS NOT NULL AND fill_value = 1, position, NULL))"),
        )
        self.features = sorted(
            (FeatureSlots(*spec) for spec in features_df.collect()),
            key=lambda spec: spec.start,
        )
        self._inputs = {
            spec.feature: quoted(spec.feature) for spec in self.features
        } | dict(input_exprs or {})
        self._numeric = [spec for spec in self.features if not spec.categories]
        self._categorical = [spec for spec in self.features if spec.categories]
        self._positions = CategoryLookup(
            layout_df.filter("category IS NOT NULL").selectExpr(
                "feature", "category", "position AS value"
            ),
            {spec.feature: spec.categories for spec in self._categorical},
        )

    def _find_positions(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Look up category positions, projecting each input to a column first so it is evaluated only once."""
        input_exprs = {
            f"_input_{spec.start}": self._inputs[spec.feature] for spec in self.features
        }
        category_exprs = {
            spec.feature: f"_input_{spec.start}" for spec in self._categorical
        }
        return self._positions.find(
            _with_unfused_columns(df, input_exprs), category_exprs
        )

    def _filled(self, df: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
        """Return ``df`` with helper columns, plus SQL for the imputed numeric values and one-hot positions."""
        df, positions = self._find_positions(df)
        values = [
            f"coalesce({finite_or_null(f'_input_{spec.start}')}, {number(spec.mean)})"
            for spec in self._numeric
        ]
        hot_positions = [
            f"IF(_input_{spec.start} IS NULL, {spec.mode_position}, {positions[spec.feature]})"
            for spec in self._categorical
        ]
        if leading_exprs := values or hot_positions:
            leading_exprs[0] = without_codegen(leading_exprs[0])
        return df, values, hot_positions

    def hot_indexes(
        self, df: DataFrame, columns: Sequence[str], key_cols: Sequence[str]
    ) -> DataFrame:
        """Return the one-hot width and active index for each row and column, without imputing nulls."""
        df, positions = self._find_positions(df)
        indicators = dict.fromkeys(columns, "0 AS width, int(NULL) AS hot_index")
        for spec in self._categorical:
            index = f"{positions[spec.feature]} - {spec.start}"
            indicators[spec.feature] = (
                f"{spec.categories} AS width, {index} AS hot_index"
            )
        structs = ", ".join(
            f"struct({text(name)} AS column_name, {indicators[name]})"
            for name in columns
        )
        return df.selectExpr(*key_cols, f"inline(array({structs}))")

    def nonzero_slots(self, df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
        """Return each row's nonzero vector entries in long format: key columns, ``position`` and ``slot_value``."""
        df, values, hot_positions = self._filled(df)
        slots = [
            (spec.start, value)
            for spec, value in zip(self._numeric, values, strict=True)
        ]
        slots += [(position, "1D") for position in hot_positions]
        structs = ", ".join(
            f"struct({index} AS position, {value} AS slot_value)"
            for index, value in slots
        )
        slots_expr = f"CAST(array({structs}) AS array<struct<position: int, slot_value: double>>) AS slots"
        # A plain inline() would make Spark build the array a second time, to check that it isn't empty.
        exploded_df = df.selectExpr(*key_cols, slots_expr).selectExpr(
            *key_cols, "inline_outer(slots)"
        )
        return exploded_df.filter("position IS NOT NULL AND slot_value != 0")

    def entries(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Return ``df`` with helper columns, plus array columns holding each vector's slot indices and values.

        An unseen category maps to slot -1.
        """
        df, values, hot_positions = self._filled(df)
        slots = [
            *(str(spec.start) for spec in self._numeric),
            *(f"coalesce({position}, -1)" for position in hot_positions),
        ]
        array_exprs = {
            "_slots": f"CAST(array({', '.join(slots)}) AS array<int>)",
            "_values": f"CAST(array({', '.join([*values, *['1D'] * len(hot_positions)])}) AS array<double>)",
        }
        return with_expressions(df, array_exprs), [F.col(name) for name in array_exprs]

    def vectors(self, df: DataFrame, output_col: str = "features") -> DataFrame:
        """Append each row's feature vector. An unseen category is encoded as all zeros."""
        original_cols = [quoted(name) for name in df.columns]
        df, values, hot_positions = self._filled(df)
        numeric_exprs = {
            f"_number_{spec.start}": value
            for spec, value in zip(self._numeric, values, strict=True)
        }
        # Unseen categories map to one extra code, which the one-hot encoder drops.
        codes = {
            f"_code_{spec.start}": (
                f"coalesce({position} - {spec.start}, {spec.categories})",
                spec.categories + 1,
            )
            for spec, position in zip(self._categorical, hot_positions, strict=True)
        }
        # Setting the cardinality in the column metadata saves MLlib a pass over the data.
        encoded_df = df.select(
            "*",
            *[F.expr(f"{value} AS {name}") for name, value in numeric_exprs.items()],
            *[
                F.expr(code).alias(
                    name,
                    metadata={"ml_attr": {"type": "nominal", "num_vals": cardinality}},
                )
                for name, (code, cardinality) in codes.items()
            ],
        )
        one_hot_cols = list(codes)
        if codes:
            one_hot_cols = [f"{name}_slots" for name in codes]
            encoded_df = (
                OneHotEncoder(inputCols=list(codes), outputCols=one_hot_cols)
                .fit(encoded_df)
                .transform(encoded_df)
            )
        assembler = VectorAssembler(
            inputCols=[*numeric_exprs, *one_hot_cols], outputCol=output_col
        )
        return assembler.transform(encoded_df).selectExpr(*original_cols, output_col)

    def entry_features(self) -> list[str]:
        """Return the source feature name for each element of the vectors produced by :meth:`vectors`."""
        return [
            spec.feature
            for spec in self.features
            for _ in range(max(spec.categories, 1))
        ]


def vector_entries(column: str) -> list[Column]:
    """Unpack a sparse or dense vector into arrays of indices (``slots``) and ``values``."""
    vector = F.unwrap_udt(column)
    indices = F.coalesce(
        vector["indices"], F.transform(vector["values"], lambda _, index: index)
    )
    return [indices.alias("slots"), vector["values"].alias("values")]


def find_unseen_values(
    train_df: DataFrame, new_df: DataFrame, columns: Sequence[str], batch_col: str
) -> DataFrame:
    """Return categories in ``new_df`` that are absent from ``train_df``, with their row and batch counts."""
    keys = ["column_index", "text_value"]
    batch_counts_df = (
        text_cells(new_df, columns, [batch_col])
        .filter("text_value IS NOT NULL")
        .groupBy(*keys, batch_col)
        .count()
    )
    return (
        batch_counts_df.groupBy(*keys)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"count({batch_col}) AS batch_count"),
        )
        .join(_category_counts(train_df, columns), keys, "left_anti")
        .selectExpr(
            f"{column_name_at(columns)} AS column_name",
            "text_value AS category",
            "row_count",
            "batch_count",
            f"row_count / {new_df.count()} AS row_share",
        )
    )
