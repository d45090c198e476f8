"""DuckDB reference SQL for the evaluation queries."""

from leadmill.queries.shared_sql import build_classifier_metrics_sql

# Filter NaN explicitly: Parquet min/max statistics ignore it, so DuckDB may optimize away the range predicate.
_VALID_SCORES = """(
    SELECT * FROM holdout_scores
    WHERE label IN (0, 1) AND prediction IN (0, 1) AND probability BETWEEN 0 AND 1 AND NOT isnan(probability))"""
_F1 = "coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score"

EVALUATE_MODELS = f"""
SELECT model_name, coalesce(valid_rows, 0) AS valid_rows, all_rows - coalesce(valid_rows, 0) AS skipped_rows,
       coalesce(tn, 0) AS tn, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tp, 0) AS tp,
       accuracy, coalesce(f1_score, 0) AS f1_score, auc
FROM (SELECT model_name, count(*) AS all_rows FROM holdout_scores GROUP BY ALL)
LEFT JOIN {build_classifier_metrics_sql(_VALID_SCORES, "model_name")} USING (model_name)"""

CONFUSION_MATRIX = f"""
SELECT model_name, actual, predicted, count(*) FILTER (label = actual AND prediction = predicted) AS row_count
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted FROM {_VALID_SCORES})
GROUP BY model_name, actual, predicted"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, entry, precision_score, recall_score, {_F1}, support, hits
    FROM (SELECT model_name, class::VARCHAR AS entry,
                 count(*) FILTER (label = class AND prediction = class) AS hits,
                 count(*) FILTER (label = class) AS support,
                 coalesce(hits / nullif(count(*) FILTER (prediction = class), 0), 0) AS precision_score,
                 coalesce(hits / nullif(support, 0), 0) AS recall_score
          FROM (SELECT *, unnest([0, 1]) AS class FROM {_VALID_SCORES}) GROUP BY model_name, class))
SELECT * EXCLUDE (hits) FROM classes
UNION ALL
SELECT model_name, 'accuracy', NULL, NULL, sum(hits) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'macro avg', avg(precision_score), avg(recall_score), avg(f1_score), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', sum(precision_score * support) / sum(support),
       sum(recall_score * support) / sum(support), sum(f1_score * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name"""

LOG_LOSS = f"""
SELECT model_name, count(*) AS valid_rows, avg(-ln(greatest(q, 1e-15))) AS log_loss,
       count(*) FILTER (q < 1e-15) AS clipped_rows
FROM (SELECT *, CASE WHEN label = 1 THEN probability ELSE 1 - probability END AS q FROM {_VALID_SCORES}) GROUP BY ALL"""

ROC_CURVE = f"""
SELECT model_name, row_number() OVER down AS point, probability AS threshold,
       (sum(positives) OVER down)::BIGINT AS tp, (sum(negatives) OVER down)::BIGINT AS fp,
       sum(positives) OVER down / nullif(sum(positives) OVER (PARTITION BY model_name), 0) AS tpr,
       sum(negatives) OVER down / nullif(sum(negatives) OVER (PARTITION BY model_name), 0) AS fpr
FROM (SELECT model_name, probability, sum(label) AS positives, sum(1 - label) AS negatives FROM {_VALID_SCORES} GROUP BY ALL)
WINDOW down AS (PARTITION BY model_name ORDER BY probability DESC)"""

THRESHOLD_SWEEP = f"""
SELECT * EXCLUDE (accuracy), {_F1}, accuracy
FROM (SELECT model_name, cutoff_percent, count(*) FILTER (selected) AS selected_count,
             count(*) FILTER (selected AND label = 1) AS tp,
             coalesce(tp / nullif(selected_count, 0), 0) AS precision_score,
             coalesce(tp / nullif(sum(label), 0), 0) AS recall_score,
             avg((selected = (label = 1))::INT) AS accuracy
      FROM (SELECT *, probability >= cutoff_percent / 100 AS selected
            FROM (SELECT *, unnest(range(5, 100, 5))::INT AS cutoff_percent FROM {_VALID_SCORES}))
      GROUP BY model_name, cutoff_percent)"""
