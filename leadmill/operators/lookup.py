"""Lookup of fitted values, such as weights or vector positions, for categorical features."""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmill.functions.sql import is_one_of, text

# Spark scans map literals linearly, so a join is faster for features with more categories than this.
INLINE_CATEGORIES = 500

# Each feature's categories are bucketed by byte length into this many maps to shorten the scan.
_MAPS = 16


class CategoryLookup:
    """A lookup table of ``feature``, ``category`` and ``value``, optimized for use on large DataFrames.

    ``cardinalities`` gives each feature's category count. Features with at most ``INLINE_CATEGORIES``
    are inlined as map literals, avoiding a join or shuffle. Categories of larger features are never
    collected to the driver: they are joined, and adaptive query execution splits skewed partitions.
    """

    def __init__(self, entries_df: DataFrame, cardinalities: Mapping[str, int]):
        self._entries = entries_df
        self._joined = {
            feature
            for feature, cardinality in cardinalities.items()
            if cardinality > INLINE_CATEGORIES
        }
        self._maps = {
            feature: [{} for _ in range(_MAPS)]
            for feature in cardinalities
            if feature not in self._joined
        }
        for feature, category, value in entries_df.filter(
            is_one_of("feature", self._maps)
        ).collect():
            self._maps[feature][len(category.encode()) % _MAPS][category] = value

    def find(
        self, df: DataFrame, category_exprs: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Look up each feature's category, given as a SQL expression over ``df``.

        Returns ``df`` with any helper columns added, and a SQL expression for each feature's value,
        which is null for a null or unknown category.
        """
        map_type = (
            f"map<string, {self._entries.schema['value'].dataType.simpleString()}>"
        )
        value_exprs = {}
        for index, (feature, category_expr) in enumerate(category_exprs.items()):
            if feature in self._joined:
                lookup_df = self._entries.filter(
                    f"feature = {text(feature)}"
                ).selectExpr(
                    f"category AS _category_{index}", f"value AS _value_{index}"
                )
                df = df.join(
                    lookup_df, F.expr(f"{category_expr} = _category_{index}"), "left"
                )
                value_exprs[feature] = f"_value_{index}"
            else:
                maps_expr = f"from_json({text(json.dumps(self._maps.get(feature, [])))}, 'array<{map_type}>')"
                value_exprs[feature] = (
                    f"get({maps_expr}, octet_length({category_expr}) & {_MAPS - 1})[{category_expr}]"
                )
        return df, value_exprs
