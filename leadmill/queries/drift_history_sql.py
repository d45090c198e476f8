"""DuckDB SQL reference implementations of the drift history queries."""

from leadmill.queries.shared_sql import build_date_spine

_LATEST_WRITES = """(
    SELECT run_date, CASE WHEN json_type(try_cast(json_text AS JSON)) = 'OBJECT' THEN json_text END AS record
    FROM drift_flags QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY written_at DESC, write_id DESC) = 1)"""

DRIFT_FLAG_RECORDS = f"""
SELECT run_date,
       CASE WHEN record IS NULL THEN 'unreadable' WHEN (record ->> 'error') IS NOT NULL THEN 'error'
            ELSE 'summary' END AS status,
       (record ->> 'drift_detected')::BOOLEAN AS drift_detected, record ->> 'current_data' AS current_data,
       (record ->> 'columns_analyzed')::INT AS columns_analyzed, (record ->> 'current_rows')::BIGINT AS current_rows,
       record ->> 'error' AS error
FROM {_LATEST_WRITES}"""

RETRAIN_DECISIONS = f"""
SELECT run_date, CASE WHEN drift_detected THEN 'retrain' ELSE 'skip' END AS decision,
       CASE WHEN status IS NULL THEN 'missing' WHEN drift_detected THEN 'drift'
            WHEN status = 'summary' THEN 'no_drift' ELSE status END AS reason
FROM {build_date_spine("drift_flags")} LEFT JOIN ({DRIFT_FLAG_RECORDS}) USING (run_date)"""

DRIFTED_COLUMN_HISTORY = f"""
SELECT entry.key AS column_name, count(*) AS days_checked,
       count(*) FILTER ((entry.value ->> 'drifted') = 'true') AS days_drifted,
       max((entry.value ->> 'score')::DOUBLE) AS max_score,
       max(run_date) FILTER ((entry.value ->> 'drifted') = 'true') AS last_drift_date
FROM (SELECT run_date, unnest(map_entries((record -> 'column_drifts')::MAP(VARCHAR, JSON))) AS entry FROM {_LATEST_WRITES})
GROUP BY ALL"""
