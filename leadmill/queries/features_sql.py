"""DuckDB reference SQL for the feature queries."""

from leadmill.columns import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    INDEX_COLUMNS,
    NUMERIC_FEATURES,
    STRING_FEATURES,
)
from leadmill.queries.cleaning_sql import cleaned_features
from leadmill.queries.shared_sql import (
    LABELED_LEADS,
    cells,
    render_for_columns,
    finite_or_null,
)

_NUMERIC_COLUMNS = (*FLAG_COLUMNS, *INDEX_COLUMNS, *NUMERIC_FEATURES)
_MEAN = f"(SELECT avg({finite_or_null('@')}) FROM {LABELED_LEADS})"
_MODE = f"(SELECT @ FROM {LABELED_LEADS} WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"


def _impute_sql(columns: tuple[str, ...], value_expr: str, fill_expr: str) -> str:
    return f"""
    SELECT row_id, {render_for_columns(f"CASE WHEN {fill_expr} IS NOT NULL THEN coalesce({value_expr}, {fill_expr}) END AS @", columns)},
           {render_for_columns(f"({value_expr} IS NULL AND {fill_expr} IS NOT NULL)::INT", columns, " + ")} AS filled_count
    FROM upload_leads"""


IMPUTE_MEAN = _impute_sql(NUMERIC_FEATURES, finite_or_null("@"), _MEAN)

IMPUTE_MODE = _impute_sql(CATEGORICAL_COLUMNS, "@", _MODE)

ONE_HOT = f"""
WITH vocabulary AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY txt)::INT - 1 AS hot_index
    FROM (SELECT DISTINCT column_name, txt FROM {cells(LABELED_LEADS, CATEGORICAL_COLUMNS)} WHERE txt IS NOT NULL))
SELECT row_id, column_name, coalesce(width, 0)::INT AS width, hot_index
FROM {cells("upload_leads", CATEGORICAL_COLUMNS, "row_id")}
LEFT JOIN vocabulary USING (column_name, txt)
LEFT JOIN (SELECT column_name, count(*) AS width FROM vocabulary GROUP BY ALL) USING (column_name)"""

_NUMBER_SLOT = """
    SELECT '@' AS feature, NULL::VARCHAR AS category, avg(@) AS fill_value FROM training HAVING count(@) > 0"""
_CATEGORY_SLOTS = """
    SELECT '@', @, (row_number() OVER (ORDER BY count(*) DESC, @) = 1)::DOUBLE
    FROM training WHERE @ IS NOT NULL GROUP BY @"""

FEATURE_LAYOUT = f"""
WITH training AS (SELECT {cleaned_features(LABELED_LEADS)} FROM {LABELED_LEADS})
SELECT row_number() OVER (
           ORDER BY list_position([{render_for_columns("'@'", (*_NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS))}], feature), category
       )::INT - 1 AS position, *
FROM ({render_for_columns(_NUMBER_SLOT, _NUMERIC_COLUMNS, " UNION ALL ")} UNION ALL {render_for_columns(_CATEGORY_SLOTS, CATEGORICAL_COLUMNS, " UNION ALL ")})"""

ASSEMBLE_FEATURES = f"""
WITH cleaned AS (SELECT row_id, {cleaned_features(LABELED_LEADS)} FROM upload_leads),
inputs(row_id, feature, num, txt) AS (
    {render_for_columns("SELECT row_id, '@', @::DOUBLE, NULL::VARCHAR FROM cleaned", _NUMERIC_COLUMNS, " UNION ALL ")} UNION ALL
    {render_for_columns("SELECT row_id, '@', NULL, @ FROM cleaned", CATEGORICAL_COLUMNS, " UNION ALL ")})
SELECT row_id, position, coalesce(num, (txt = category)::DOUBLE, fill_value) AS slot_value
FROM inputs JOIN ({FEATURE_LAYOUT}) USING (feature)
WHERE slot_value != 0"""

UNSEEN_CATEGORIES = f"""
SELECT column_name, txt AS category, count(*) AS row_count, count(DISTINCT upload_id) AS upload_count,
       count(*) / (SELECT count(*) FROM upload_leads) AS row_share
FROM {cells("upload_leads", STRING_FEATURES, "upload_id")}
ANTI JOIN {cells(LABELED_LEADS, STRING_FEATURES)} USING (column_name, txt)
WHERE txt IS NOT NULL GROUP BY column_name, txt"""
