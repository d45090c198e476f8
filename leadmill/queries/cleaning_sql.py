"""DuckDB SQL reference implementations of the cleaning queries."""

from leadmill.columns import (
    ACTIVITY_COLUMNS,
    FLAG_COLUMNS,
    INDEX_COLUMNS,
    NUMERIC_FEATURES,
    STRING_FEATURES,
)
from leadmill.queries.shared_sql import (
    LABELED_LEADS,
    render_for_columns,
    finite_or_null,
)

_ENCODED_FLAGS = render_for_columns(
    "CASE WHEN @ = 'Yes' THEN 1 ELSE 0 END AS @", FLAG_COLUMNS
)
_FINITE_MEASURES = render_for_columns(f"{finite_or_null('@')} AS @", NUMERIC_FEATURES)

_DECODED_GRADE = """CASE split_part(@, '.', 1) WHEN '01' THEN 3 WHEN '02' THEN 2 WHEN '03' THEN 1
    ELSE try_cast(regexp_extract(split_part(@, '.', 1), '^[0-9]{1,15}$') AS DOUBLE) END"""

_RECODED_SOURCE = """CASE WHEN lead_source IN ('google', 'Pay per Click Ads') THEN 'Google'
    WHEN lead_source = 'Live Chat' THEN 'Olark Chat'
    WHEN lead_source = 'bing' THEN 'Organic Search'
    WHEN contains(lower(lead_source), 'blog') THEN 'Referral Sites' ELSE lead_source END"""

_RECODED_ACTIVITY = """CASE WHEN @ IN ('Email Received', 'SMS Sent') THEN 'SMS/Email Sent'
    WHEN @ IN ('Email Marked Spam', 'Email Bounced', 'Unsubscribed') THEN 'Not interested in email'
    WHEN @ = 'Resubscribed to emails' THEN 'Email Opened'
    WHEN @ IN ('Visited Booth in Tradeshow', 'View in browser link Clicked') THEN 'Page Visited on Website'
    ELSE @ END AS @"""

_RECODED_FORM_ANSWERS = """
    CASE WHEN country NOT IN ('Unknown', 'Asia/Pacific Region') THEN country END AS country,
    CASE WHEN specialization IN ('E-COMMERCE', 'E-Business') THEN 'E-commerce'
         WHEN specialization = 'Banking, Investment And Insurance' THEN 'Finance Management'
         WHEN specialization = 'Media and Advertising' THEN 'Marketing Management'
         WHEN specialization = 'Select' THEN 'Not Provided' ELSE specialization END AS specialization,
    CASE WHEN how_did_you_hear_about_x_education = 'Select' THEN 'Not Provided'
         WHEN how_did_you_hear_about_x_education IN ('SMS', 'Email') THEN 'SMS/Email'
         ELSE how_did_you_hear_about_x_education END AS how_did_you_hear_about_x_education,
    CASE WHEN what_matters_most_to_you_in_choosing_a_course IN ('Flexibility & Convenience', 'Other')
         THEN 'Better Career Prospects'
         ELSE what_matters_most_to_you_in_choosing_a_course END AS what_matters_most_to_you_in_choosing_a_course,
    CASE WHEN lead_profile = 'Select' THEN 'Not Assigned' ELSE lead_profile END AS lead_profile,
    CASE WHEN city = 'Select' THEN 'Not Provided' ELSE city END AS city"""


def _top_sources(table: str) -> str:
    return f"""(SELECT source, count(*) AS lead_count FROM (SELECT {_RECODED_SOURCE} AS source FROM {table})
        WHERE source IS NOT NULL GROUP BY source ORDER BY lead_count DESC, source LIMIT 8)"""


def _grouped_source(reference_table: str) -> str:
    return f"CASE WHEN {_RECODED_SOURCE} IN (SELECT source FROM {_top_sources(reference_table)}) THEN {_RECODED_SOURCE} ELSE 'Other' END"


def cleaned_features(reference_table: str) -> str:
    """Build the SELECT list for the thirty cleaned features, keeping the top lead sources of ``reference_table``."""
    return f"""{_ENCODED_FLAGS}, {render_for_columns(f"{_DECODED_GRADE} AS @", INDEX_COLUMNS)}, {_grouped_source(reference_table)} AS lead_source,
        {render_for_columns(_RECODED_ACTIVITY, ACTIVITY_COLUMNS)}, {_RECODED_FORM_ANSWERS}, {_FINITE_MEASURES}"""


ENCODE_FLAGS = f"SELECT lead_number, file_id, {_ENCODED_FLAGS} FROM leads"

DECODE_ORDINALS = f"""
SELECT lead_number, file_id, {render_for_columns(f"{_DECODED_GRADE} AS @", INDEX_COLUMNS)},
       {render_for_columns(f"(@ IS NOT NULL AND {_DECODED_GRADE} IS NULL)", INDEX_COLUMNS, " OR ")} AS unreadable
FROM leads"""

RECODE_ACTIVITIES = f"SELECT lead_number, file_id, {render_for_columns(_RECODED_ACTIVITY, ACTIVITY_COLUMNS)} FROM leads"

RECODE_FORM_ANSWERS = f"SELECT lead_number, file_id, {_RECODED_FORM_ANSWERS} FROM leads"

TOP_LEAD_SOURCES = f"""
SELECT row_number() OVER (ORDER BY lead_count DESC, source)::INT AS source_rank, source AS lead_source, lead_count
FROM {_top_sources("leads")}"""

GROUP_LEAD_SOURCES = f"""
SELECT lead_number, file_id, lead_source AS raw_source, {_grouped_source("leads")} AS lead_source FROM leads"""

CLEAN_FULL = f"SELECT {cleaned_features('leads')}, notes, converted, file_id FROM leads"

CLEAN_BASIC = f"SELECT * EXCLUDE (lead_number, prospect_id) REPLACE ({_ENCODED_FLAGS}, {_FINITE_MEASURES}) FROM {LABELED_LEADS}"

CLEAN_UPLOADS_FITTED = f"SELECT row_id, {cleaned_features('leads')} FROM upload_leads"

_COLUMN_AUDIT_TEMPLATE = """
SELECT '@' AS column_name,
       count(*) FILTER (raw_@ IS NOT NULL AND @ IS NULL) AS nulled_count,
       count(*) FILTER (raw_@ IS NULL AND @ IS NOT NULL) AS filled_count,
       CASE WHEN typeof(any_value(@)) = 'VARCHAR' THEN count(*) FILTER (raw_@ != @::VARCHAR) END AS changed_count,
       count(DISTINCT raw_@) AS distinct_before, count(DISTINCT @) AS distinct_after
FROM compared"""

CLEANING_AUDIT = f"""
WITH compared AS (SELECT {render_for_columns("@ AS raw_@", STRING_FEATURES)}, {cleaned_features("leads")} FROM leads)
{render_for_columns(_COLUMN_AUDIT_TEMPLATE, STRING_FEATURES, " UNION ALL ")}"""

CONVERSION_BY_SOURCE = f"""
SELECT lead_source, count(*) AS lead_count, sum(converted)::BIGINT AS converted_count,
       avg(converted) AS conversion_rate
FROM (SELECT {_grouped_source("leads")} AS lead_source, converted FROM {LABELED_LEADS}) GROUP BY ALL"""
