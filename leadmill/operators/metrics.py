"""Binary classification metrics, computed for many models or batches at once.

Every function takes rows with a ``label``, a ``prediction`` and a ``probability`` of class 1, and
the columns to group ``by``. A row is valid if its label and prediction are each 0 or 1 and its
probability is in [0, 1]; invalid rows are excluded from all metrics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadmill.functions import statistics
from leadmill.functions.sql import number, ratio_or_zero
from leadmill.operators.ordering import SLICE, with_range_slices, with_running_totals

IS_VALID = "(label IN (0, 1) AND prediction IN (0, 1) AND probability >= 0 AND probability <= 1)"

# Maps each confusion matrix cell to its (label, prediction).
_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def _confusion_count_exprs() -> list[Column]:
    return [
        F.expr(
            f"count_if({IS_VALID} AND label = {label} AND prediction = {prediction}) AS {cell}"
        )
        for cell, (label, prediction) in _CELLS.items()
    ]


def _confusion_counts(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return scored_df.filter(IS_VALID).groupBy(*by).agg(*_confusion_count_exprs())


def _preceding_sum_sql(value: str, group_cols: Sequence[str], order_by: str) -> str:
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"coalesce(double(sum({value}) OVER ({partition_clause} ORDER BY {order_by} {frame})), 0D)"


def evaluate(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute row counts, confusion counts, accuracy, positive-class F1 and the exact ROC AUC.

    The AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    Pairs are never materialized: rows are counted per distinct score, then concordant pairs are
    summed within each range slice of the scores, and across slices using the slice totals.
    """
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}")
        for name in ("row_count", "predicted_count", *_CELLS)
    ]
    per_score_df = scored_df.groupBy(
        *by, F.expr(f"IF({IS_VALID}, probability, NULL) AS score")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(prediction = 1) AS predicted_count"),
        *_confusion_count_exprs(),
    )
    preceding_negatives = _preceding_sum_sql("tn + fp", [*by, SLICE], "score")
    per_slice_df = (
        with_range_slices(per_score_df, [*by, "score"])
        .selectExpr("*", f"(fn + tp) * ({preceding_negatives} + (tn + fp) / 2) AS wins")
        .groupBy(*by, SLICE)
        .agg(*sum_exprs, F.expr("sum(wins) AS wins"))
    )
    return (
        per_slice_df.selectExpr(
            "*",
            f"(fn + tp) * {_preceding_sum_sql('tn + fp', by, SLICE)} AS wins_across",
        )
        .groupBy(*by)
        .agg(*sum_exprs, F.expr("sum(wins + wins_across) AS wins"))
        .selectExpr(
            *by,
            "row_count",
            "predicted_count",
            "tn + fp + fn + tp AS valid_rows",
            *_CELLS,
            "try_divide(tp + tn, tn + fp + fn + tp) AS accuracy",
            f"{ratio_or_zero('2 * tp', '2 * tp + fp + fn')} AS f1_score",
            "try_divide(wins, double(fn + tp) * (tn + fp)) AS auc",
        )
    )


def confusion_matrix(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the four confusion matrix cells by ``actual`` and ``predicted`` class, including zero counts."""
    stack_args = ", ".join(
        f"{label}, {prediction}, {cell}" for cell, (label, prediction) in _CELLS.items()
    )
    counts_df = _confusion_counts(scored_df, by)
    return counts_df.selectExpr(
        *by, f"stack(4, {stack_args}) AS (actual, predicted, row_count)"
    )


def classification_report(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute per-class precision, recall, F1 and support, plus accuracy and macro and weighted averages."""
    return report_from_counts(_confusion_counts(scored_df, by), by)


def report_from_counts(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build a classification report from confusion counts, such as those returned by :func:`evaluate`."""

    def class_metric_exprs(tp: str, fp: str, fn: str) -> list[str]:
        return [
            ratio_or_zero(tp, f"{tp} + {fp}"),
            ratio_or_zero(tp, f"{tp} + {fn}"),
            ratio_or_zero(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        ]

    total = "(tn + fp + fn + tp)"
    negative_metrics = class_metric_exprs("tn", "fn", "fp")
    positive_metrics = class_metric_exprs("tp", "fp", "fn")
    metric_pairs = list(zip(negative_metrics, positive_metrics, strict=True))
    weighted_metrics = [
        ratio_or_zero(f"{neg} * (tn + fp) + {pos} * (fn + tp)", total)
        for neg, pos in metric_pairs
    ]
    entries = {
        "0": [*negative_metrics, "tn + fp"],
        "1": [*positive_metrics, "fn + tp"],
        "accuracy": [
            "double(NULL)",
            "double(NULL)",
            ratio_or_zero("tp + tn", total),
            total,
        ],
        "macro avg": [*[f"({neg} + {pos}) / 2" for neg, pos in metric_pairs], total],
        "weighted avg": [*weighted_metrics, total],
    }
    stack_args = ", ".join(
        f"'{entry}', {', '.join(values)}" for entry, values in entries.items()
    )
    return counts_df.selectExpr(
        *by,
        f"stack({len(entries)}, {stack_args}) AS (entry, precision_score, recall_score, f1_score, support)",
    )


def log_loss(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean negative log-likelihood and the number of rows clipped to keep it finite."""
    likelihood = statistics.likelihood("label", "probability")
    return (
        scored_df.filter(IS_VALID)
        .groupBy(*by)
        .agg(
            F.expr("count(*) AS valid_rows"),
            F.expr(f"avg({statistics.log_loss('label', 'probability')}) AS log_loss"),
            F.expr(
                f"count_if({likelihood} < {statistics.MIN_LIKELIHOOD}) AS clipped_rows"
            ),
        )
    )


def roc_curve(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve, with one ``point`` per distinct score, numbered in descending score order."""
    per_score_df = (
        scored_df.filter(IS_VALID)
        .groupBy(*by, "probability")
        .agg(
            F.expr("count_if(label = 1) AS positives"),
            F.expr("count_if(label = 0) AS negatives"),
        )
        .selectExpr("*", "-probability AS descent", "1L AS points")
    )
    return with_running_totals(
        per_score_df, by, "descent", ["points", "positives", "negatives"]
    ).selectExpr(
        *by,
        "points_upto AS point",
        "probability AS threshold",
        "positives_upto AS tp",
        "negatives_upto AS fp",
        "try_divide(positives_upto, positives_total) AS tpr",
        "try_divide(negatives_upto, negatives_total) AS fpr",
    )


def threshold_sweep(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    percents: Sequence[int] = range(5, 100, 5),
) -> DataFrame:
    """Compute precision, recall, F1 and accuracy per threshold, treating scores at or above it as positive."""
    percents = sorted(percents)
    bucket_expr = " + ".join(
        f"int(probability >= {number(percent / 100)})" for percent in percents
    )
    buckets_df = (
        scored_df.filter(IS_VALID)
        .groupBy(*by, "label", F.expr(f"{bucket_expr} AS cutoffs_reached"))
        .count()
    )
    cutoffs_expr = f"posexplode(array({', '.join(map(str, percents))})) AS (cutoff_index, cutoff_percent)"
    return (
        buckets_df.selectExpr("*", cutoffs_expr)
        .selectExpr("*", "cutoff_index < cutoffs_reached AS selected")
        .groupBy(*by, "cutoff_percent")
        .agg(
            F.expr("sum(IF(selected, count, 0)) AS selected_count"),
            F.expr("sum(IF(selected AND label = 1, count, 0)) AS tp"),
            F.expr("sum(IF(label = 1, count, 0)) AS positives"),
            F.expr(
                "sum(IF(selected = (label = 1), count, 0)) / sum(count) AS accuracy"
            ),
        )
        .selectExpr(
            *by,
            "cutoff_percent",
            "selected_count",
            "tp",
            f"{ratio_or_zero('tp', 'selected_count')} AS precision_score",
            f"{ratio_or_zero('tp', 'positives')} AS recall_score",
            f"{ratio_or_zero('2 * tp', 'selected_count + positives')} AS f1_score",
            "accuracy",
        )
    )


def approximate_auc(
    scored_df: DataFrame, by: Sequence[str] = (), num_quantiles: int = 2000
) -> DataFrame:
    """Estimate the ROC AUC in one pass, shuffling a quantile sketch per class instead of the scores.

    Each class is approximated by evenly spaced quantiles of its scores. Quantiles adapt to the
    distribution, so the error stays under ``1.5 / num_quantiles`` even for tightly clustered scores.
    """
    quantile_levels = f"array({', '.join(f'{(i + 0.5) / num_quantiles!r}D' for i in range(num_quantiles))})"
    sketches_df = (
        scored_df.filter(IS_VALID)
        .groupBy(*by, "label")
        .agg(
            F.expr("count(*) AS class_size"),
            F.expr(
                f"percentile_approx(probability, {quantile_levels}, {5 * num_quantiles}) AS scores"
            ),
        )
    )
    per_score_df = (
        sketches_df.selectExpr(*by, "label", "class_size", "explode(scores) AS score")
        .groupBy(*by, "score")
        .agg(
            F.expr("count_if(label = 1) AS ones"),
            F.expr("count_if(label = 0) AS zeros"),
            F.expr("max(IF(label = 1, class_size, 0)) AS positives"),
            F.expr("max(IF(label = 0, class_size, 0)) AS negatives"),
        )
    )
    return (
        per_score_df.selectExpr(
            "*",
            f"ones * ({_preceding_sum_sql('zeros', by, 'score')} + zeros / 2) AS wins",
        )
        .groupBy(*by)
        .agg(
            F.expr("max(positives) AS positives"),
            F.expr("max(negatives) AS negatives"),
            F.expr("try_divide(sum(wins), sum(ones) * sum(zeros)) AS auc"),
        )
    )
