"""Drift detection with a rolling baseline: a drifted batch becomes the baseline for later batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leadmill.operators.cells import value_counts
from leadmill.operators.drift.report import DriftMonitor, compare_counts, verdicts
from leadmill.session import create_local_df, make_scratch_path

# Number of upcoming batches compared with the active baseline in one job.
LOOK_AHEAD = 32

# Maximum number of earlier batches, each a likely future baseline, that an upcoming batch is also compared with.
LOOK_BACK = 2

_VERDICT_TYPES = "step int, baseline_step int, scored_columns int, drifted_count int, drift_detected boolean"


def _compare_pairs(
    monitor: DriftMonitor, counts: DataFrame, pairs: set[tuple[int, int]]
) -> list[Row]:
    """Collect the drift verdict for each ``(step, baseline_step)`` pair."""
    pairs_df = F.broadcast(
        create_local_df(counts.sparkSession, pairs, "step int, baseline_step int")
    )
    steps, baseline_steps = (list(set(side)) for side in zip(*pairs, strict=True))
    baselines = counts.filter(F.col("step").isin(baseline_steps)).withColumnRenamed(
        "step", "baseline_step"
    )
    current = counts.filter(F.col("step").isin(steps)).join(pairs_df, "step")
    report_df = compare_counts(
        baselines,
        current,
        monitor.numeric,
        ["step"],
        ["baseline_step", "column_name"],
        monitor.rules,
    )
    verdicts_df = verdicts(report_df, ["step", "baseline_step"], monitor.rules)
    return verdicts_df.select(
        "step", "baseline_step", "scored_columns", "drifted_count", "drift_detected"
    ).collect()


def _speculative_pairs(
    upcoming_steps: range, active_baseline: int, cached_verdicts: Iterable[Row]
) -> set[tuple[int, int]]:
    """Return the ``(step, baseline_step)`` pairs that the upcoming steps are likely to need.

    A batch that has drifted from any baseline is likely to become a baseline itself. So is the
    next batch, which may revert to the previous distribution.
    """
    likely_baselines = {
        verdict.step + offset
        for verdict in cached_verdicts
        if verdict.drift_detected
        for offset in (0, 1)
    }
    pairs = set()
    for step in upcoming_steps:
        candidates = [
            prior_step
            for prior_step in range(upcoming_steps.start, step)
            if prior_step in likely_baselines
        ]
        pairs |= {
            (step, baseline) for baseline in (active_baseline, *candidates[-LOOK_BACK:])
        }
    return pairs


def detect_rolling_drift(
    monitor: DriftMonitor, batches: DataFrame, last_step: int
) -> DataFrame:
    """Compare each batch, from ``step`` 1 to ``last_step``, with the baseline active at that step.

    ``baseline_step`` identifies that baseline, and is 0 for the monitor's initial baseline.

    Each verdict depends on the previous ones. To avoid one job per batch, value counts are computed
    once and each job speculatively runs the comparisons that upcoming steps are likely to need.
    Another job runs only on a cache miss.
    """
    spark = batches.sparkSession
    counts_path = make_scratch_path(spark, "rolling-counts")
    counts = value_counts(batches, monitor.columns, ["step"]).unionByName(
        monitor.baseline_counts.withColumn("step", F.lit(0))
    )
    counts.write.partitionBy("step").parquet(counts_path)
    counts = spark.read.schema(counts.schema).parquet(counts_path)

    cache: dict[tuple[int, int], Row] = {}
    results = []
    active_baseline = 0
    for step in range(1, last_step + 1):
        if (step, active_baseline) not in cache:
            upcoming_steps = range(step, min(step + LOOK_AHEAD, last_step + 1))
            new_verdicts = _compare_pairs(
                monitor,
                counts,
                _speculative_pairs(upcoming_steps, active_baseline, cache.values())
                - cache.keys(),
            )
            cache.update(
                {
                    (verdict.step, verdict.baseline_step): verdict
                    for verdict in new_verdicts
                }
            )
        results.append(cache[step, active_baseline])
        if results[-1].drift_detected:
            active_baseline = step
    return create_local_df(spark, results, _VERDICT_TYPES)
