"""DuckDB reference SQL for the ingestion queries."""

from leadmill.columns import (
    ID_COLUMNS,
    LEAD_COLUMNS,
    LEAD_TYPES,
    NUMERIC_FEATURES,
    STRING_FEATURES,
)
from leadmill.queries.shared_sql import (
    IS_CSV,
    build_date_spine,
    render_for_columns,
    finite_or_null,
)

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _columns_of_type(*data_types: str) -> list[str]:
    return [name for name, data_type in LEAD_TYPES.items() if data_type in data_types]


def _split_csv_sql(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line} || ',', '({_CSV_FIELD_PATTERN},)*') THEN list_transform(
        regexp_extract_all({line} || ',', '{_CSV_FIELD_PATTERN},', 1),
        lambda f: CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END) END"""


STANDARDIZE_NAMES = rf"""
WITH headers AS (
    SELECT file_id, {_split_csv_sql("header")} AS fields
    FROM (SELECT file_id, regexp_replace(header_line, '^\x{{FEFF}}', '') AS header FROM incoming_files WHERE {IS_CSV})
    WHERE header != ''),
names AS (
    SELECT *, replace(lower(regexp_replace(raw_name, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')), ' ', '_') AS clean_name
    FROM (SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS raw_name FROM headers))
SELECT *, count(*) OVER (PARTITION BY file_id, clean_name) > 1 AS collides,
       clean_name IN ({render_for_columns("'@'", LEAD_COLUMNS)}) AS is_known
FROM names"""

# Shared CTEs: columns of files with valid headers, split lines, field values and per-line validation results.
LANDED_CTES = rf"""
usable_columns AS (
    SELECT file_id, position, clean_name AS column_name FROM ({STANDARDIZE_NAMES})
    QUALIFY NOT bool_or(collides) OVER (PARTITION BY file_id)),
split_lines AS (
    SELECT *, {_split_csv_sql("line_text")} AS fields,
           CASE WHEN fields IS NULL THEN 'bad_quotes' WHEN len(fields) > width THEN 'too_many_fields' END AS fault
    FROM incoming_lines JOIN (SELECT file_id, count(*) AS width FROM usable_columns GROUP BY ALL) USING (file_id)
    WHERE line_text != ''),
line_values AS (
    SELECT * FROM (SELECT file_id, line_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS field
                   FROM split_lines WHERE fault IS NULL)
    JOIN usable_columns USING (file_id, position)
    WHERE field NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan')),
mistyped AS (
    SELECT line_id FROM line_values
    WHERE (column_name IN ({render_for_columns("'@'", _columns_of_type("bigint", "int"))})
           AND NOT regexp_full_match(field, '[+-]?[0-9]{{1,18}}(\.0+)?'))
       OR (column_name IN ({render_for_columns("'@'", _columns_of_type("double"))})
           AND NOT regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
       OR (column_name = 'converted' AND try_cast(field AS DOUBLE) NOT IN (0, 1))),
checked_lines AS (
    SELECT file_id, line_id, line_text,
           coalesce(fault, CASE WHEN line_id IN (SELECT line_id FROM mistyped) THEN 'bad_number' END) AS reason
    FROM split_lines)"""

CSV_REJECTS = f"WITH {LANDED_CTES} SELECT file_id, line_text, reason FROM checked_lines WHERE reason IS NOT NULL"

DISCOVER_SCHEMA = rf"""
WITH {LANDED_CTES},
typed AS (
    SELECT file_id, position, column_name, count(field) AS present_count,
           CASE WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
                WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS data_type
    FROM usable_columns LEFT JOIN line_values USING (file_id, position, column_name) GROUP BY ALL)
SELECT file_id, position::INT AS position, column_name, data_type,
       CASE WHEN column_name IN ('prospect_id', 'lead_number') THEN 'identifier'
            WHEN column_name = 'converted' THEN 'label'
            WHEN data_type = 'string' THEN 'categorical' ELSE 'numeric' END AS role,
       present_count
FROM typed"""

LATEST_FILE_PER_DATE = f"""(
    SELECT * FROM archive_files WHERE {IS_CSV}
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY modified_at DESC, object_key) = 1)"""

LATEST_BATCH_SCAN = f"""
SELECT run_date, object_key, file_id, lead_number, lead_source, converted
FROM leads JOIN {LATEST_FILE_PER_DATE} USING (file_id)"""

LATEST_BATCH_FALLBACK = f"""
WITH chosen AS (
    SELECT run_date, file_id AS own_id,
           CASE WHEN run_date IN (SELECT run_date FROM archive_files) THEN file_id
                ELSE (SELECT file_id FROM archive_files WHERE {IS_CSV} ORDER BY modified_at DESC, object_key LIMIT 1)
           END AS chosen_id
    FROM {build_date_spine("archive_files")} LEFT JOIN {LATEST_FILE_PER_DATE} USING (run_date))
SELECT chosen.run_date,
       CASE WHEN own_id IS NOT NULL THEN 'own' WHEN chosen_id IS NOT NULL THEN 'fallback' ELSE 'error' END AS outcome,
       chosen_id AS file_id, object_key, row_count, labeled_count
FROM chosen LEFT JOIN (
    SELECT file_id, object_key, count(leads.file_id) AS row_count,
           count(*) FILTER (converted IN (0, 1)) AS labeled_count
    FROM archive_files LEFT JOIN leads USING (file_id) GROUP BY ALL) ON file_id = chosen_id"""

ARCHIVE_BATCHES = """
SELECT file_id, run_date, count(*) AS row_count, count(DISTINCT lead_number) AS lead_count,
       count(*) FILTER (converted = 1) AS converted_count
FROM leads JOIN archive_files USING (file_id) GROUP BY ALL"""

MERGE_RESENT_LEADS = """
SELECT lead_number, file_id, run_date, max(converted) AS converted
FROM leads JOIN archive_files USING (file_id) WHERE lead_number IS NOT NULL
GROUP BY lead_number, file_id, run_date, modified_at, object_key
QUALIFY row_number() OVER (PARTITION BY lead_number ORDER BY modified_at DESC, object_key) = 1"""

EXPORT_WAREHOUSE_CSV = f"""
SELECT * REPLACE ({render_for_columns("nullif(@, '') AS @", _columns_of_type("string"))},
                  {render_for_columns("CASE WHEN NOT isnan(@) THEN @ END AS @", _columns_of_type("double"))})
FROM leads"""

_SHARED_COLUMNS = f"{render_for_columns('@', (*ID_COLUMNS, *STRING_FEATURES))}, {render_for_columns(finite_or_null('@') + ' AS @', NUMERIC_FEATURES)}"

ALIGN_COLUMNS = f"""
SELECT 'baseline' AS side, {_SHARED_COLUMNS} FROM baseline_leads UNION ALL SELECT 'current', {_SHARED_COLUMNS} FROM upload_leads"""
