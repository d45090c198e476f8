"""Reference DuckDB SQL for the expected results of the run and registry queries."""


def _build_latest_metric_sql(metric_names: str) -> str:
    return f"""first(metric_value ORDER BY logged_at DESC, metric_value DESC)
        FILTER (metric IN ({metric_names}) AND isfinite(metric_value))"""


COMPARE_RUNS = f"""
SELECT * EXCLUDE (started_at),
       auc IS NOT NULL
       AND row_number() OVER (PARTITION BY experiment ORDER BY auc DESC NULLS LAST, started_at, run_id) = 1 AS is_best
FROM (SELECT experiment, run_id, min(model_name) AS model_name, {_build_latest_metric_sql("'accuracy'")} AS accuracy,
             {_build_latest_metric_sql("'f1_score'")} AS f1_score, {_build_latest_metric_sql("'auc', 'roc_auc'")} AS auc,
             min(logged_at) AS started_at
      FROM run_metrics GROUP BY experiment, run_id)"""

PUBLISH_MODELS = """
SELECT training_date, version_id, model_path, metrics.accuracy, metrics.f1_score, metrics.auc,
       coalesce(triggered_by, 'manual') AS triggered_by,
       (SELECT count(*) FROM model_terms WHERE model_terms.version_id = model_versions.version_id) AS term_count,
       row_number() OVER (ORDER BY published_at DESC, version_id DESC) = 1 AS is_latest
FROM model_versions
QUALIFY row_number() OVER (PARTITION BY training_date ORDER BY published_at DESC, version_id DESC) = 1"""
