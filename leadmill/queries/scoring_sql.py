"""Reference DuckDB SQL for the expected results of the scoring queries."""

from leadmill.columns import FEATURES
from leadmill.queries.shared_sql import (
    LABELED_LEADS,
    cells,
    build_classifier_metrics_sql,
)

_LATEST_VERSION = (
    "(SELECT * FROM model_versions ORDER BY published_at DESC, version_id DESC LIMIT 1)"
)


def _tier(probability: str) -> str:
    return f"CASE WHEN {probability} >= 0.7 THEN 'High' WHEN {probability} >= 0.4 THEN 'Medium' ELSE 'Low' END"


def _contributions(table: str, key: str, versions: str = _LATEST_VERSION) -> str:
    """Build SQL for each feature's contribution to the margin, per row and model version."""
    return f"""(
        SELECT {key}, version_id, column_name AS feature,
               CASE WHEN txt IS NOT NULL THEN coalesce(weight, 0) ELSE coalesce(num * slope, when_missing) END AS part
        FROM {cells(table, FEATURES, key)}
        JOIN (SELECT version_id, feature AS column_name, sum(weight) AS slope, sum(weight * fill_value) AS when_missing
              FROM model_terms SEMI JOIN {versions} USING (version_id) GROUP BY ALL) USING (column_name)
        LEFT JOIN (SELECT version_id, feature AS column_name, category AS txt, sum(weight) AS weight
                   FROM model_terms GROUP BY ALL) USING (version_id, column_name, txt))"""


def scored(table: str, versions: str = _LATEST_VERSION) -> str:
    """Build SQL that adds ``version_id``, ``margin``, ``probability`` and ``prediction`` to a table's rows."""
    return f"""(
        WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_key FROM {table})
        SELECT numbered.*, version_id, intercept + total AS margin, 1 / (1 + exp(-margin)) AS probability,
               (margin > 0)::INT AS prediction
        FROM numbered
        JOIN (SELECT row_key, version_id, sum(part) AS total
              FROM {_contributions("numbered", "row_key", versions)} GROUP BY ALL) USING (row_key)
        JOIN {versions} USING (version_id))"""


def _metrics_sql(scored_sql: str, group_key: str) -> str:
    predictions_sql = f"(SELECT {group_key}, converted AS label, prediction, round(probability, 9) AS probability FROM {scored_sql})"
    return build_classifier_metrics_sql(predictions_sql, group_key)


_SCORED_UPLOADS = scored("upload_leads")

SCORE_UPLOADS = f"SELECT row_id, upload_id, prospect_id, lead_number, city, country, prediction FROM {_SCORED_UPLOADS}"

SCORE_PROBABILITY = f"SELECT row_id, lead_number, version_id, margin, probability FROM {_SCORED_UPLOADS}"

SCORE_TIERS = f"SELECT row_id, upload_id, lead_number, prospect_id, {_tier('probability')} AS tier FROM {_SCORED_UPLOADS}"

TOP_LEADS_PER_CITY = f"""
SELECT row_id, city,
       row_number() OVER (PARTITION BY city ORDER BY round(probability, 9) DESC, row_id)::INT AS city_rank,
       lead_number, probability
FROM {_SCORED_UPLOADS} QUALIFY city_rank <= 20"""

_ATTRIBUTIONS = f"""(
    SELECT row_id, feature, coalesce(part - usual, 0) AS attribution
    FROM (SELECT row_id, unnest({list(FEATURES)}) AS feature FROM upload_leads)
    LEFT JOIN {_contributions("upload_leads", "row_id")} USING (row_id, feature)
    LEFT JOIN (SELECT feature, avg(part) AS usual FROM {_contributions("baseline_leads", "lead_number")} GROUP BY ALL)
    USING (feature))"""

EXPLAIN_FEATURES = f"""
SELECT *, row_number() OVER (ORDER BY round(mean_abs_attribution, 9) DESC, feature)::INT AS feature_rank
FROM (SELECT feature, avg(abs(attribution)) AS mean_abs_attribution, avg(attribution) AS mean_attribution
      FROM {_ATTRIBUTIONS} GROUP BY ALL)"""

EXPLAIN_LEADS = f"""
SELECT row_id,
       row_number() OVER (PARTITION BY row_id ORDER BY round(abs(attribution), 9) DESC, feature)::INT AS reason_rank,
       feature, attribution, (SELECT avg(margin) FROM {scored("baseline_leads")}) AS base_value
FROM {_ATTRIBUTIONS} QUALIFY reason_rank <= 3"""

PROSPECT_SCORES = f"""
SELECT prospect_id, count(*) AS row_count, count(DISTINCT lead_number) AS lead_count,
       max(probability) AS best_probability,
       min(lead_number) FILTER (round(probability, 9) = round(highest, 9)) AS best_lead_number,
       {_tier("max(probability)")} AS tier
FROM (SELECT *, max(probability) OVER (PARTITION BY prospect_id) AS highest FROM {scored("leads")})
WHERE prospect_id IS NOT NULL GROUP BY prospect_id"""

TIER_CONVERSION = f"""
SELECT tier, count(converted) AS lead_count, count(*) FILTER (converted = 1) AS converted_count,
       avg(converted) AS conversion_rate, avg(probability) AS mean_probability
FROM (SELECT unnest(['High', 'Medium', 'Low']) AS tier)
LEFT JOIN (SELECT *, {_tier("probability")} AS tier FROM {scored(LABELED_LEADS)}) USING (tier) GROUP BY tier"""

MODEL_BACKTEST = f"""
SELECT version_id, coalesce(valid_rows, 0) AS labeled_count, accuracy, coalesce(f1_score, 0) AS f1_score, auc,
       version_id = (SELECT version_id FROM {_LATEST_VERSION}) AS is_latest,
       auc IS NOT NULL AND row_number() OVER (ORDER BY auc DESC NULLS LAST, published_at, version_id) = 1 AS is_best
FROM model_versions LEFT JOIN {_metrics_sql(scored(LABELED_LEADS, "model_versions"), "version_id")} USING (version_id)"""

PERFORMANCE_BY_BATCH = f"""
SELECT file_id, row_count, predicted_share, coalesce(valid_rows, 0) AS labeled_count, accuracy, f1_score, auc
FROM (SELECT file_id, count(*) AS row_count, avg(prediction) AS predicted_share FROM {scored("leads")} GROUP BY ALL)
LEFT JOIN {_metrics_sql(scored(LABELED_LEADS), "file_id")} USING (file_id)"""
