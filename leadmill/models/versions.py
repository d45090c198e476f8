"""Versioned logistic regression models over raw lead values, stored in two tables.

``versions`` has one row per published version, with ``version_id``, ``published_at`` and ``intercept``.
``terms`` has the terms of every version, keyed by ``version_id``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leadmill.columns import FEATURES, LABEL_COLUMN, NUMERIC_FEATURES, STRING_FEATURES
from leadmill.errors import SourceError
from leadmill.functions.sql import finite_or_null, round_score, text, without_codegen
from leadmill.functions.statistics import logistic
from leadmill.models.linear import LinearModel
from leadmill.operators.lookup import CategoryLookup
from leadmill.operators.metrics import evaluate
from leadmill.operators.shaping import filter_labeled

# Maximum number of versions scored per scan of the leads; bounds the size of the inlined weights.
VERSIONS_PER_SCAN = 16


def get_latest_version(
    versions: DataFrame, terms: DataFrame
) -> tuple[int, LinearModel]:
    """Return the id and model of the most recently published version."""
    latest = (
        versions.orderBy(F.desc("published_at"), F.desc("version_id"))
        .select("version_id", "intercept")
        .first()
    )
    if latest is None:
        raise SourceError("No model has been published")
    return latest.version_id, LinearModel(
        latest.intercept, terms.filter(F.col("version_id") == latest.version_id)
    )


def _margins(df: DataFrame, versions: Sequence[Row], terms: DataFrame) -> DataFrame:
    """Return each lead's label and margin for every version in a batch.

    Each category is looked up once per lead, returning an array with one weight per version.
    """

    def sum_by_version(value: str) -> str:
        sum_exprs = (
            f"sum(IF(version_id = {version.version_id}, {value}, 0D))"
            for version in versions
        )
        return f"array({', '.join(sum_exprs)})"

    def index_by_version(values: Sequence[float], data_type: str = "double") -> str:
        return f"from_json({text(json.dumps(list(values)))}, 'array<{data_type}>')[version]"

    ids = [version.version_id for version in versions]
    terms = terms.filter(
        F.col("version_id").isin(ids) & F.col("feature").isin(*FEATURES)
    )
    feature_stats_df = terms.groupBy("feature").agg(
        F.expr(f"{sum_by_version('weight')} AS slopes"),
        F.expr(f"{sum_by_version('weight * fill_value')} AS when_missing"),
        F.expr("count(DISTINCT category) AS categories"),
    )
    feature_stats = sorted(feature_stats_df.collect())
    cardinalities = {
        row.feature: row.categories
        for row in feature_stats
        if row.feature in STRING_FEATURES
    }
    terms_by_category = terms.filter("category IS NOT NULL").groupBy(
        "feature", "category"
    )
    lookup = CategoryLookup(
        terms_by_category.agg(F.expr(f"{sum_by_version('weight')} AS value")),
        cardinalities,
    )
    df, weight_exprs = lookup.find(df, {name: name for name in cardinalities})

    input_exprs = [f"{finite_or_null(name)} AS {name}" for name in NUMERIC_FEATURES]
    margin_terms = [index_by_version([version.intercept for version in versions])]
    for name, slopes, null_contributions, _ in feature_stats:
        if name in cardinalities:
            fill_expr = (
                f"from_json({text(json.dumps(null_contributions))}, 'array<double>')"
            )
            input_exprs.append(
                f"IF({name} IS NULL, {fill_expr}, {weight_exprs[name]}) AS {name}"
            )
            margin_terms.append(f"coalesce(get({name}, version), 0D)")
        else:
            margin_terms.append(
                f"coalesce({index_by_version(slopes)} * {name}, {index_by_version(null_contributions)})"
            )
    return (
        df.selectExpr(f"{without_codegen(LABEL_COLUMN)} AS label", *input_exprs)
        .selectExpr("*", f"explode(sequence(0, {len(versions) - 1})) AS version")
        .selectExpr(
            f"{index_by_version(ids, 'bigint')} AS version_id",
            "label",
            f"{' + '.join(margin_terms)} AS margin",
        )
    )


def backtest(df: DataFrame, versions: DataFrame, terms: DataFrame) -> DataFrame:
    """Evaluate every version on the labeled rows, flagging the latest version and the one with the best AUC."""
    version_rows = versions.select("version_id", "intercept").collect()
    if not version_rows:
        raise SourceError("No model has been published")
    margin_dfs = [
        _margins(filter_labeled(df), batch, terms)
        for batch in batched(version_rows, VERSIONS_PER_SCAN)
    ]
    scored_df = reduce(DataFrame.unionByName, margin_dfs).selectExpr(
        "version_id",
        "label",
        "int(margin > 0) AS prediction",
        f"{round_score(logistic('margin'))} AS probability",
    )
    return versions.join(
        evaluate(scored_df, ["version_id"]), "version_id", "left"
    ).selectExpr(
        "version_id",
        "coalesce(valid_rows, 0) AS labeled_count",
        "accuracy",
        "coalesce(f1_score, 0D) AS f1_score",
        "auc",
        "row_number() OVER (ORDER BY published_at DESC, version_id DESC) = 1 AS is_latest",
        "auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC, published_at, version_id) = 1 AS is_best",
    )
