"""A logistic regression model stored as a table of terms and scored with SQL expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadmill.columns import NUMERIC_FEATURES, STRING_FEATURES
from leadmill.functions.sql import finite_or_null, number, quoted, without_codegen
from leadmill.functions.statistics import logistic
from leadmill.models.preparation import read_metadata
from leadmill.operators.cleaning import NO_CLEANING, CleaningConfig
from leadmill.operators.lookup import CategoryLookup
from leadmill.operators.shaping import require_columns, with_expressions
from leadmill.sources.outputs import write_parquet
from leadmill.sources.storage import StoragePath

_TERM_SCHEMA = "feature string, category string, weight double, fill_value double"


@dataclass(frozen=True)
class LinearModel:
    """An intercept and a ``terms`` table with ``feature``, ``category``, ``weight`` and ``fill_value`` columns.

    A lead's margin is the intercept plus the sum of each term's weight times its input. If the
    cleaned value is missing, the input is the fill value. Otherwise, numeric features use the value
    itself, and categorical features use 1 if the value matches the term's category and 0 if not.
    """

    intercept: float
    terms: DataFrame
    cleaning: CleaningConfig = NO_CLEANING
    numeric: Sequence[str] = NUMERIC_FEATURES
    categorical: Sequence[str] = STRING_FEATURES

    kind = "logistic"

    @property
    def features(self) -> list[str]:
        return [*self.numeric, *self.categorical]

    @property
    def used_features(self) -> list[str]:
        """The features that have at least one term in the model."""
        return [name for name in self.features if name in self._per_feature]

    @cached_property
    def _per_feature(self) -> dict[str, Row]:
        totals_df = (
            self.terms.filter(F.col("feature").isin(self.features))
            .groupBy("feature")
            .agg(
                F.expr("sum(weight) AS slope"),
                F.expr("sum(weight * fill_value) AS when_missing"),
                F.expr("count(category) AS categories"),
            )
        )
        return {totals.feature: totals for totals in totals_df.collect()}

    @cached_property
    def _weights(self) -> CategoryLookup:
        weights_df = (
            self.terms.filter("category IS NOT NULL")
            .groupBy("feature", "category")
            .agg(F.expr("sum(weight) AS value"))
        )
        sizes = {
            name: totals.categories
            for name, totals in self._per_feature.items()
            if name in self.categorical
        }
        return CategoryLookup(weights_df, sizes)

    def contributions(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return ``df`` with any helper columns, and a SQL expression for each feature's contribution to the margin."""
        require_columns(df, self.features, "the model")
        inputs = {name: self.cleaning.expression(name) for name in self.features}
        df, weights = self._weights.find(
            df, {name: inputs[name] for name in self.categorical}
        )
        exprs = dict.fromkeys(self.features, "0D")
        for name, totals in self._per_feature.items():
            missing_expr = number(totals.when_missing)
            if name in self.categorical:
                exprs[name] = (
                    f"IF({inputs[name]} IS NULL, {missing_expr}, coalesce({weights[name]}, 0D))"
                )
            else:
                exprs[name] = (
                    f"coalesce({number(totals.slope)} * {finite_or_null(inputs[name])}, {missing_expr})"
                )
        return df, exprs

    def score(self, df: DataFrame) -> DataFrame:
        """Append ``margin``, ``probability`` and ``prediction`` to a batch or streaming DataFrame of raw leads."""
        enriched_df, contribution_exprs = self.contributions(df)
        margin_expr = " + ".join(
            [without_codegen(number(self.intercept)), *contribution_exprs.values()]
        )
        passthrough_cols = [quoted(name) for name in df.columns if name != "margin"]
        margin_df = enriched_df.selectExpr(
            *passthrough_cols, f"{margin_expr} AS margin"
        )
        return with_expressions(
            margin_df,
            {"probability": logistic("margin"), "prediction": "int(margin > 0)"},
        )

    def save(self, path: str) -> None:
        """Write the terms, followed by ``model.json``, which marks the save as complete."""
        write_parquet(
            self.terms.select("feature", "category", "weight", "fill_value"),
            f"{path}/terms",
        )
        StoragePath(self.terms.sparkSession, f"{path}/model.json").write_json(
            {
                "kind": self.kind,
                "intercept": self.intercept,
                "cleaning": asdict(self.cleaning),
                "numeric": self.numeric,
                "categorical": self.categorical,
            }
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        metadata = read_metadata(spark, f"{path}/model.json")
        terms = spark.read.schema(_TERM_SCHEMA).parquet(f"{path}/terms")
        return cls(
            metadata["intercept"],
            terms,
            CleaningConfig(**metadata["cleaning"]),
            metadata["numeric"],
            metadata["categorical"],
        )
