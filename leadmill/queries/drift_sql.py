"""DuckDB reference SQL for the drift queries.

These follow the textbook definitions: the full baseline distribution is joined to every batch.
"""

from collections.abc import Sequence

from leadmill.columns import FEATURES, LABEL_COLUMN, NUMERIC_FEATURES, STRING_FEATURES
from leadmill.queries.ingestion_sql import LATEST_FILE_PER_DATE
from leadmill.queries.profiling_sql import histogram_sql
from leadmill.queries.scoring_sql import scored
from leadmill.queries.shared_sql import build_date_spine, cells

_SIZE_COLUMNS = "file_id, column_name, baseline_count, current_count"


def _reported_p_value(p_value: str) -> str:
    return f"CASE WHEN {p_value} < 1e-12 THEN 0 ELSE {p_value} END"


def _upper_gamma(a: str, x: str) -> str:
    """Build SQL for the regularized upper incomplete gamma function, using a series or continued fraction."""
    return f"""CASE WHEN {x} = 0 THEN 1
        WHEN {x} < {a} + 1 THEN 1 - list_sum(list_transform(
            range(500), lambda k: exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))))
        WHEN {x} > 0 THEN exp({a} * ln({x}) - {x} - lgamma({a})) / ({x} + 1 - {a} - list_reduce(
            range(300, 0, -1)::DOUBLE[], lambda rest, k: k * (k - {a}) / ({x} + 2 * k + 1 - {a} - rest), 0::DOUBLE))
        END"""


def _statistics(baseline_cells: str, current_cells: str) -> str:
    """Build SQL for the drift test statistics and p-values per ``file_id`` and ``column_name``."""
    return f"""(
    WITH current_cells AS MATERIALIZED (SELECT * FROM {current_cells}),
    grid AS (SELECT file_id, column_name, count(*) AS current_rows FROM current_cells GROUP BY ALL),
    paired AS (
        SELECT file_id, column_name, txt, num, sum(b)::DOUBLE AS b, sum(c)::DOUBLE AS c
        FROM (SELECT file_id, column_name, txt, num, b, 0 AS c FROM grid
              JOIN (SELECT column_name, txt, num, count(*) AS b FROM {baseline_cells} GROUP BY ALL) USING (column_name)
              UNION ALL SELECT file_id, column_name, txt, num, 0, 1 FROM current_cells)
        WHERE txt IS NOT NULL OR num IS NOT NULL GROUP BY ALL),
    curves AS (
        SELECT *, nullif(sum(b) OVER whole, 0) AS n, nullif(sum(c) OVER whole, 0) AS m, b / n AS p, c / m AS q,
               abs(sum(b) OVER rising / n - sum(c) OVER rising / m) AS gap, lead(num) OVER rising - num AS width,
               sum(b * num) OVER whole / n AS mean
        FROM paired
        WINDOW whole AS (PARTITION BY file_id, column_name), rising AS (whole ORDER BY num, txt)),
    sums AS (
        SELECT file_id, column_name, max(n) AS n, max(m) AS m, count(*) AS distinct_values, count(num) AS numbers,
               max(gap) AS ks, coalesce(sum(gap * width), 0 * max(gap)) AS distance,
               distance / greatest(0.001, sqrt(sum(p * (num - mean) ** 2))) AS wasserstein,
               sqrt(abs(sum(CASE WHEN p = 0 THEN 0 ELSE p * ln(2 * p / (p + q)) END
                            + CASE WHEN q = 0 THEN 0 ELSE q * ln(2 * q / (p + q)) END)) / 2) AS jensen_shannon,
               CASE WHEN min(b) > 0 THEN sum((c - p * m) ** 2 / nullif(p * m, 0)) END AS chi_square,
               last(p ORDER BY num, txt) AS baseline_share, last(q ORDER BY num, txt) AS current_share,
               last((b + c) / (n + m) ORDER BY num, txt) AS pooled,
               max(mean) AS baseline_mean, sum(q * num) AS current_mean
        FROM curves GROUP BY file_id, column_name),
    tests AS (
        SELECT *, coalesce(n, 0)::BIGINT AS baseline_count, coalesce(m, 0)::BIGINT AS current_count,
               CASE WHEN n * m > 0 THEN distinct_values - 1 END::INT AS degrees,
               CASE degrees WHEN 0 THEN 0
                    WHEN 1 THEN (baseline_share - current_share) / sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
               END AS z_score,
               2 * ks * ks * n * m / (n + m) AS exponent
        FROM grid LEFT JOIN sums USING (file_id, column_name)),
    tails AS (
        SELECT *, CASE WHEN exponent < 1e-4 THEN 1 ELSE 2 * list_sum(list_transform(
                      range(1, 1000), lambda k: (-1) ** (k - 1) * exp(-k * k * exponent))) END AS ks_tail,
               CASE WHEN degrees IS NOT NULL THEN coalesce({_upper_gamma("(degrees / 2)", "(chi_square / 2)")}, 0)
               END AS chi_square_tail,
               {_upper_gamma("0.5", "(z_score * z_score / 2)")} AS z_tail
        FROM tests)
    SELECT *, {_reported_p_value("ks_tail")} AS ks_p, {_reported_p_value("chi_square_tail")} AS chi_square_p,
           {_reported_p_value("z_tail")} AS z_p
    FROM tails)"""


def _batch_statistics(
    columns: Sequence[str], table: str = "leads", baseline: str = "baseline_leads"
) -> str:
    return _statistics(cells(baseline, columns), cells(table, columns, "file_id"))


def _report(table: str, baseline: str = "baseline_leads") -> str:
    return f"""(
    SELECT file_id, current_rows, column_name, CASE WHEN numbers > 5 THEN 'numeric' ELSE 'categorical' END AS kind,
           baseline_count, current_count,
           CASE WHEN baseline_count = 0 OR current_count = 0 THEN NULL
                WHEN baseline_count > 1000 AND kind = 'numeric' THEN 'wasserstein'
                WHEN baseline_count > 1000 THEN 'jensen_shannon'
                WHEN kind = 'numeric' THEN 'ks' WHEN distinct_values > 2 THEN 'chi_square' ELSE 'z_test' END AS test,
           CASE test WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon
                     WHEN 'ks' THEN ks_p WHEN 'chi_square' THEN chi_square_p WHEN 'z_test' THEN z_p END AS score,
           CASE WHEN test IS NULL THEN NULL WHEN baseline_count > 1000 THEN 0.1 ELSE 0.05 END::DOUBLE AS threshold,
           CASE WHEN baseline_count > 1000 THEN score >= 0.1 WHEN test = 'ks' THEN score <= 0.05
                ELSE score < 0.05 END AS drifted
    FROM {_batch_statistics((*FEATURES, LABEL_COLUMN), table, baseline)})"""


def batch_verdicts(table: str, baseline: str = "baseline_leads") -> str:
    """Build SQL for the dataset-level drift result of each ``file_id`` in ``table``."""
    return f"""(
    SELECT file_id, current_rows, count(score)::INT AS scored_columns,
           (count(*) FILTER (drifted))::INT AS drifted_count,
           scored_columns > 0 AND 2 * drifted_count >= scored_columns AS drift_detected,
           coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (drifted), '') AS drifted_columns
    FROM {_report(table, baseline)} GROUP BY file_id, current_rows)"""


_SINGLE_BATCH_LEADS = "(SELECT * REPLACE (0 AS file_id) FROM leads)"
_LOW_CARDINALITY_STATS = _batch_statistics(
    (*STRING_FEATURES, "contact_attempts", LABEL_COLUMN)
)

DRIFT_REPORT = (
    f"SELECT * EXCLUDE (file_id, current_rows) FROM {_report(_SINGLE_BATCH_LEADS)}"
)

DATASET_DRIFT = f"SELECT * EXCLUDE (file_id) FROM {batch_verdicts(_SINGLE_BATCH_LEADS)}"

DRIFT_BY_BATCH = f"SELECT * FROM {batch_verdicts('leads')}"

DAILY_DRIFT_CHECK = f"""
SELECT run_date, CASE WHEN file_id IS NULL THEN 'error' ELSE 'ok' END AS status, file_id,
       coalesce(drift_detected, false) AS drift_detected, * EXCLUDE (run_date, file_id, drift_detected)
FROM {build_date_spine("archive_files")} LEFT JOIN (
    SELECT run_date, file_id, drift_detected, (SELECT count(*) FROM baseline_leads) AS reference_rows,
           coalesce(current_rows, 0) AS current_rows, 31 AS columns_analyzed,
           coalesce(scored_columns, 0) AS scored_columns, coalesce(drifted_count, 0) AS drifted_count,
           coalesce(drifted_columns, '') AS drifted_columns
    FROM {LATEST_FILE_PER_DATE} LEFT JOIN {batch_verdicts("leads")} USING (file_id)) USING (run_date)"""

DRIFT_KS = f"SELECT {_SIZE_COLUMNS}, ks AS statistic, ks_p AS p_value, ks_p <= 0.05 AS drifted FROM {_batch_statistics(NUMERIC_FEATURES)}"

DRIFT_WASSERSTEIN = f"""
SELECT {_SIZE_COLUMNS}, distance, wasserstein AS score, score >= 0.1 AS drifted FROM {_batch_statistics(NUMERIC_FEATURES)}"""

DRIFT_JENSEN_SHANNON = f"SELECT {_SIZE_COLUMNS}, jensen_shannon AS score, score >= 0.1 AS drifted FROM {_LOW_CARDINALITY_STATS}"

DRIFT_CHI_SQUARE = f"""
SELECT {_SIZE_COLUMNS}, degrees, chi_square AS statistic, chi_square_p AS p_value, p_value < 0.05 AS drifted
FROM {_LOW_CARDINALITY_STATS}"""

DRIFT_Z_TEST = f"""
SELECT {_SIZE_COLUMNS}, baseline_share, current_share, z_score, z_p AS p_value, z_p < 0.05 AS drifted
FROM {_batch_statistics((*FEATURES, LABEL_COLUMN))} WHERE degrees <= 1"""

_SCORE_CELL = "'probability' AS column_name, NULL::VARCHAR AS txt, probability AS num"
_BASELINE_SCORES = f"(SELECT {_SCORE_CELL} FROM {scored('baseline_leads')})"
_BATCH_SCORES = f"(SELECT file_id, {_SCORE_CELL} FROM {scored('leads')})"

PREDICTION_DRIFT = f"""
SELECT file_id, current_rows, baseline_mean, current_mean, wasserstein AS score, score >= 0.1 AS drifted
FROM {_statistics(_BASELINE_SCORES, _BATCH_SCORES)}"""

_SHARES = """
    baseline_count / nullif(sum(baseline_count) OVER (PARTITION BY column_name), 0) AS baseline_share,
    current_count / nullif(sum(current_count) OVER (PARTITION BY column_name), 0) AS current_share"""
_COUNTS = "count(*) FILTER (side = 0) AS baseline_count, count(*) FILTER (side = 1) AS current_count"


def _union_sides(columns: Sequence[str]) -> str:
    return f"({cells('baseline_leads', columns, '0 AS side')} UNION ALL {cells('leads', columns, '1 AS side')})"


DRIFT_HISTOGRAMS = (
    f"SELECT *, {_SHARES} FROM {histogram_sql(_union_sides(NUMERIC_FEATURES), _COUNTS)}"
)

DRIFT_VALUE_SHARES = f"""
SELECT *, {_SHARES}
FROM (SELECT column_name, txt AS category, {_COUNTS} FROM {_union_sides(STRING_FEATURES)}
      WHERE txt IS NOT NULL GROUP BY column_name, txt)"""

_COMPARED_COLUMNS = (*FEATURES, LABEL_COLUMN)

BATCH_DRIFT_REPORTS = f"""
WITH tests AS MATERIALIZED (SELECT file_id, column_name, kind, test, score, drifted FROM {_report("leads")}),
sides AS MATERIALIZED (
    SELECT *, min(num) OVER whole AS lo, max(num) OVER whole AS hi
    FROM (SELECT * FROM tests JOIN {cells("baseline_leads", _COMPARED_COLUMNS, "0 AS side")} USING (column_name)
          UNION ALL BY NAME
          SELECT * FROM tests JOIN {cells("leads", _COMPARED_COLUMNS, "file_id, 1 AS side")} USING (file_id, column_name))
    WHERE txt IS NOT NULL OR num IS NOT NULL WINDOW whole AS (PARTITION BY file_id, column_name)),
categories AS (
    SELECT file_id, column_name, txt AS category, num AS lower_edge, num AS upper_edge, {_COUNTS},
           row_number() OVER (PARTITION BY file_id, column_name ORDER BY num, txt) - 1 AS bin
    FROM sides WHERE kind = 'categorical' GROUP BY file_id, column_name, txt, num),
ranges AS (
    SELECT file_id, column_name, bin, lo + bin * (hi - lo) / 10 AS lower_edge,
           lo + (bin + 1) * (hi - lo) / 10 AS upper_edge, {_COUNTS}
    FROM (SELECT *, unnest(range(10)) AS bin
          FROM (SELECT DISTINCT file_id, column_name, lo, hi FROM sides WHERE kind = 'numeric'))
    LEFT JOIN (SELECT file_id, column_name, side, least(9, floor(10 * (num - lo) / (hi - lo))) AS bin
               FROM sides WHERE kind = 'numeric') USING (file_id, column_name, bin)
    GROUP BY file_id, column_name, bin, lo, hi)
SELECT file_id, column_name, bin::INT AS bin, kind, test, score, drifted, category, lower_edge, upper_edge,
       baseline_count, current_count
FROM (SELECT * FROM categories UNION ALL BY NAME SELECT * FROM ranges) JOIN tests USING (file_id, column_name)"""
