"""DuckDB reference SQL for the profiling queries."""

from itertools import combinations

from leadmill.columns import (
    FEATURES,
    LABEL_COLUMN,
    LEAD_COLUMNS,
    NUMERIC_FEATURES,
    STRING_FEATURES,
)
from leadmill.queries.shared_sql import cells, render_for_columns, finite_or_null

_CATEGORICAL_COLUMNS = (*STRING_FEATURES, LABEL_COLUMN)
_NUMBERED_CTE = (
    "numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_key FROM leads)"
)
_CATEGORY_CELLS = f"""(
    SELECT row_key, column_name, coalesce(txt, num::VARCHAR) AS txt
    FROM {cells("numbered", _CATEGORICAL_COLUMNS, "row_key")})"""
_COMPLETENESS = "count(txt) + count(num) AS present_count, count(*) - present_count AS missing_count"
_DISTINCT_COUNT = "count(DISTINCT txt) + count(DISTINCT num) AS distinct_count"


def histogram_sql(numeric_cells: str, agg_exprs: str) -> str:
    """Build SQL for ten equal-width bins per column, returning each bin's edges and ``agg_exprs``."""
    return f"""(
    WITH ranged AS (
        SELECT *, min(num) OVER (PARTITION BY column_name) AS lo, max(num) OVER (PARTITION BY column_name) AS hi,
               CASE WHEN hi = lo THEN 0 ELSE least(9, floor((10 * (num - lo)) / (hi - lo))) END::INT AS bin
        FROM {numeric_cells} WHERE num IS NOT NULL)
    SELECT column_name, bin, lo + bin * (hi - lo) / 10 AS lower_edge, lo + (bin + 1) * (hi - lo) / 10 AS upper_edge,
           {agg_exprs}
    FROM (SELECT *, unnest(range(10))::INT AS bin FROM (SELECT DISTINCT column_name, lo, hi FROM ranged))
    LEFT JOIN ranged USING (column_name, lo, hi, bin) GROUP BY column_name, lo, hi, bin)"""


PROFILE_REPORT = f"""
WITH lead_cells AS (SELECT * FROM {cells("leads", LEAD_COLUMNS)})
SELECT column_name,
       CASE WHEN distinct_count <= 2 THEN 'boolean' WHEN mean IS NOT NULL AND distinct_count > 10 THEN 'numeric'
            WHEN mean IS NULL AND distinct_count > 100 THEN 'text' ELSE 'categorical' END AS kind,
       present_count, missing_count, distinct_count, top_value, top_count,
       CASE WHEN column_name IN {NUMERIC_FEATURES} THEN mean END AS mean_value
FROM (SELECT column_name, {_COMPLETENESS}, {_DISTINCT_COUNT}, avg(num) AS mean FROM lead_cells GROUP BY column_name)
LEFT JOIN (SELECT column_name, txt AS top_value, count(*) AS top_count FROM lead_cells WHERE txt IS NOT NULL
           GROUP BY column_name, txt
           QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, txt) = 1) USING (column_name)"""

PROFILE_OVERVIEW = f"""
SELECT max(present_count + missing_count) AS row_count, count(*)::INT AS column_count,
       max(present_count + missing_count) - (
           SELECT count(*)
           FROM (SELECT DISTINCT * EXCLUDE (file_id) REPLACE ({render_for_columns(finite_or_null("@") + " AS @", NUMERIC_FEATURES)}) FROM leads)
       ) AS duplicate_rows,
       sum(missing_count)::BIGINT AS missing_cells,
       {render_for_columns("(count(*) FILTER (kind = '@'))::INT AS @_columns", ("boolean", "categorical", "numeric", "text"))}
FROM ({PROFILE_REPORT})"""

PROFILE_BY_BATCH = f"""
SELECT file_id, column_name, {_COMPLETENESS}, missing_count / count(*) AS missing_share, {_DISTINCT_COUNT}
FROM {cells("leads", LEAD_COLUMNS, "file_id")} GROUP BY file_id, column_name"""

PROFILE_VALUES = f"""
SELECT column_name, list_name,
       row_number() OVER (PARTITION BY column_name, list_name ORDER BY
           CASE list_name WHEN 'frequent' THEN -row_count WHEN 'smallest' THEN num ELSE -num END, txt, num
       )::INT AS value_rank,
       txt AS text_value, num AS number_value, row_count, value_share
FROM (SELECT *, unnest(CASE WHEN num IS NULL THEN ['frequent']
                            ELSE ['frequent', 'smallest', 'largest'] END) AS list_name
      FROM (SELECT column_name, txt, num, count(*) AS row_count,
                   count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS value_share
            FROM {cells("leads", ("prospect_id", *FEATURES, "notes"))}
            WHERE txt IS NOT NULL OR num IS NOT NULL GROUP BY column_name, txt, num))
QUALIFY value_rank <= 10"""

PROFILE_NUMERIC = f"""
SELECT column_name, count(num) AS present_count, count(*) FILTER (num = 0) AS zero_count,
       min(num) AS min_value, max(num) AS max_value, max_value - min_value AS value_range,
       sum(num) AS sum_value, avg(num) AS mean_value, var_samp(num) AS variance, stddev_samp(num) AS stddev,
       {render_for_columns("quantile_cont(num, 0.@) AS p@", ("05", "25", "50", "75", "95"))}, p75 - p25 AS iqr,
       CASE WHEN value_range > 0 THEN skewness(num) END AS skewness,
       CASE WHEN value_range > 0 THEN kurtosis(num) END AS kurtosis
FROM {cells("leads", NUMERIC_FEATURES)} GROUP BY column_name"""

PROFILE_HISTOGRAM = f"""
SELECT *, row_count / sum(row_count) OVER (PARTITION BY column_name) AS bin_share
FROM {histogram_sql(cells("leads", NUMERIC_FEATURES), "count(num) AS row_count")}"""

PROFILE_CORRELATION = " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM leads WHERE isfinite({a}::DOUBLE) AND isfinite({b}::DOUBLE)"""
    for a, b in combinations(sorted(NUMERIC_FEATURES), 2)
)

PROFILE_UNCERTAINTY = f"""
WITH {_NUMBERED_CTE},
joint AS (
    SELECT t.column_name AS target_column, g.column_name AS given_column, t.txt AS target, g.txt AS given,
           (count(*) FILTER (t.txt IS NOT NULL AND g.txt IS NOT NULL)) AS n
    FROM {_CATEGORY_CELLS} t JOIN {_CATEGORY_CELLS} g ON t.row_key = g.row_key AND t.column_name != g.column_name
    GROUP BY 1, 2, 3, 4),
margins AS (
    SELECT *, sum(n) OVER (PARTITION BY target_column, given_column) AS total,
           sum(n) OVER (PARTITION BY target_column, given_column, target) AS of_target,
           sum(n) OVER (PARTITION BY target_column, given_column, given) AS of_given
    FROM joint)
SELECT target_column, given_column, pair_count,
       CASE WHEN entropy = 0 THEN 1 WHEN information / entropy < 1e-9 THEN 0
            ELSE information / entropy END AS uncertainty
FROM (SELECT target_column, given_column, sum(n)::BIGINT AS pair_count,
             sum(CASE WHEN n > 0 THEN n * ln(n * total / (of_target * of_given)) END) AS information,
             sum(CASE WHEN n > 0 THEN n * ln(total / of_target) END) AS entropy
      FROM margins GROUP BY ALL)"""

PROFILE_CORRELATION_RATIO = f"""
WITH {_NUMBERED_CTE},
pairs AS (
    SELECT c.column_name AS category_column, m.column_name AS number_column, c.txt,
           CASE WHEN c.txt IS NOT NULL THEN m.num END AS num
    FROM {_CATEGORY_CELLS} c JOIN {cells("numbered", NUMERIC_FEATURES, "row_key")} m USING (row_key))
SELECT category_column, number_column, pair_count,
       CASE WHEN pair_count = 0 THEN NULL WHEN count(group_mean) = 1 OR NOT varies THEN 0
            ELSE sqrt(sum(size * (group_mean - mean) ** 2) / (variance * pair_count)) END AS correlation_ratio
FROM (SELECT category_column, number_column, txt, count(num) AS size, avg(num) AS group_mean FROM pairs GROUP BY ALL)
JOIN (SELECT category_column, number_column, count(num) AS pair_count, avg(num) AS mean, var_pop(num) AS variance,
             min(num) < max(num) AS varies
      FROM pairs GROUP BY ALL) USING (category_column, number_column)
GROUP BY category_column, number_column, pair_count, variance, varies"""
