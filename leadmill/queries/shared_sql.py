"""DuckDB SQL fragments shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from leadmill.columns import NUMERIC_COLUMN_TYPES

LABELED_LEADS = "(SELECT * FROM leads WHERE converted IN (0, 1))"
IS_CSV = "ends_with(object_key, '.csv')"


def render_for_columns(
    template: str, columns: Iterable[str], separator: str = ", "
) -> str:
    """Render the template once per column, replacing ``@`` with the column name, and join the results."""
    return separator.join(template.replace("@", name) for name in columns)


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr} END"


def cells(
    table: str, columns: Iterable[str], id_columns: str = "NULL::BIGINT AS file_id"
) -> str:
    """Build SQL that unpivots columns into ``column_name``, ``txt`` (strings) and ``num`` (finite numbers)."""
    selects = (
        (
            f"SELECT {id_columns}, '{name}' AS column_name, NULL::VARCHAR AS txt, ({finite_or_null(name)})::DOUBLE AS num FROM {table}"
            if name in NUMERIC_COLUMN_TYPES
            else f"SELECT {id_columns}, '{name}' AS column_name, {name} AS txt, NULL::DOUBLE AS num FROM {table}"
        )
        for name in columns
    )
    return f"({' UNION ALL '.join(selects)})"


def build_date_spine(table: str) -> str:
    date_series = "generate_series(min(run_date), max(run_date), INTERVAL 1 DAY)"
    return f"(SELECT unnest({date_series})::DATE AS run_date FROM {table})"


def build_classifier_metrics_sql(predictions_sql: str, group_key: str) -> str:
    """Build SQL for confusion matrix counts, accuracy, F1 and rank-sum (Mann-Whitney) AUC per group."""
    return f"""(
        SELECT *, (tp + tn) / valid_rows AS accuracy,
               coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score,
               (rank_sum - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS auc
        FROM (SELECT {group_key}, count(*) AS valid_rows,
                     count(*) FILTER (label = 0 AND prediction = 0) AS tn,
                     count(*) FILTER (label = 0 AND prediction = 1) AS fp,
                     count(*) FILTER (label = 1 AND prediction = 0) AS fn,
                     count(*) FILTER (label = 1 AND prediction = 1) AS tp,
                     sum(mean_rank) FILTER (label = 1) AS rank_sum
              FROM (SELECT *, rank() OVER (PARTITION BY {group_key} ORDER BY probability)
                              + (count(*) OVER (PARTITION BY {group_key}, probability) - 1) / 2 AS mean_rank
                    FROM {predictions_sql})
              GROUP BY ALL))"""
