"""Tests for exactly-once processing across stream restarts and micro-batch replays."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from leadmill.models.linear import LinearModel
from leadmill.models.registry import ModelRegistry
from leadmill.session import create_local_df
from leadmill.streaming.drift import DriftStream, RetrainingStream
from leadmill.streaming.scoring import ScoringStream
from tests.samples import (
    make_leads_df,
    make_listing_df,
    make_leads,
    collect_sorted_tuples,
    make_uploads_df,
    write_text,
)


def run_and_fail_before_commit(
    monkeypatch, stream, method_name: str, *start_args: str | None
) -> None:
    """Fail a micro-batch after its writes complete so that it is replayed on restart."""
    original_method = getattr(stream, method_name)

    def process_then_fail(*batch_args):
        original_method(*batch_args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        patch.setattr(stream, method_name, process_then_fail)
        stream.start(*start_args).awaitTermination()


def test_drift_stream_writes_one_record_per_batch(spark, tmp_path, monkeypatch):
    paths = str(tmp_path / "arrivals"), str(tmp_path / "progress")
    stream = DriftStream(
        spark, make_leads_df(spark, make_leads(1500, 99)), str(tmp_path / "output")
    )
    make_leads_df(
        spark, make_leads(400, 1) + make_leads(100, 2, shifted=True)
    ).write.parquet(f"{paths[0]}/first")
    run_and_fail_before_commit(monkeypatch, stream, "_receive", *paths)
    make_leads_df(spark, make_leads(300, 3)).write.parquet(f"{paths[0]}/second")
    stream.start(*paths).awaitTermination()

    drift_results = collect_sorted_tuples(
        stream.store.verdicts(), "file_id", "current_rows", "drift_detected"
    )
    assert drift_results == [(1, 400, False), (2, 100, True), (3, 300, False)]
    assert stream.leads.read().count() == 800


def test_retraining_stream_publishes_one_model_per_drifted_batch(
    spark, tmp_path, monkeypatch
):
    paths = str(tmp_path / "arrivals"), str(tmp_path / "progress")
    listing_df = make_listing_df(
        spark,
        (2, 1, "a.csv", 6),
        (1, 2, "a.csv", 6),
        (3, 3, "a.txt", 6),
        (4, 4, "a.csv", 6),
    )
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    stream = RetrainingStream(
        spark,
        make_leads_df(spark, make_leads(1500, 99)),
        listing_df,
        registry,
        str(tmp_path / "out"),
    )
    make_leads_df(
        spark, make_leads(200, 1, shifted=True) + make_leads(400, 2)
    ).write.parquet(f"{paths[0]}/first")
    run_and_fail_before_commit(monkeypatch, stream, "_receive", *paths)
    published_version = registry.latest()
    late_leads = make_leads(50, 3, shifted=True) + make_leads(
        100, 4, shifted=True, converted=1
    )
    make_leads_df(spark, late_leads).write.parquet(f"{paths[0]}/second")
    stream.start(*paths).awaitTermination()

    assert collect_sorted_tuples(
        stream.actions.read(),
        "step",
        "file_id",
        "action",
        "train_rows",
        "model_file_id",
    ) == [
        (1, 2, "skipped", None, None),
        (2, 1, "retrained", 160, 1),
        (3, 4, "untrainable", None, 1),
    ]
    assert registry.latest() == published_version


def test_unlisted_batch_is_deferred_until_its_listing_row_arrives(spark, tmp_path):
    paths = (str(tmp_path / "arrivals"), str(tmp_path / "progress"))
    listing_path = str(tmp_path / "listing")
    make_listing_df(spark, (9, 1, "other.csv", 6)).write.parquet(listing_path)
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    stream = RetrainingStream(
        spark,
        make_leads_df(spark, make_leads(1500, 99)),
        listing_path,
        registry,
        str(tmp_path / "out"),
    )
    make_leads_df(spark, make_leads(400, 2)).write.parquet(f"{paths[0]}/first")
    stream.start(*paths).awaitTermination()
    assert stream.actions.read().count() == 0

    make_listing_df(spark, (2, 2, "a.csv", 6)).write.mode("append").parquet(
        listing_path
    )
    for _ in range(2):
        stream.start(*paths).awaitTermination()
    assert collect_sorted_tuples(
        stream.actions.read(), "step", "file_id", "action"
    ) == [(1, 2, "skipped")]


def test_scoring_stream_matches_batch_scoring_across_restarts(spark, tmp_path):
    terms = [("time_on_site", None, 0.005, 500.0), ("city", "a", 1.0, 0.25)]
    schema = "feature string, category string, weight double, fill_value double"
    model = LinearModel(-2.5, create_local_df(spark, terms, schema))
    paths = str(tmp_path / "arrivals"), str(tmp_path / "progress")
    stream = ScoringStream(spark, model, str(tmp_path / "scores"))
    upload_dfs = [
        make_uploads_df(spark, make_leads(30, upload_id)) for upload_id in (1, 2)
    ]
    for index, upload_df in enumerate(upload_dfs):
        upload_df.write.parquet(f"{paths[0]}/{index}")
        stream.start(*paths).awaitTermination()
    stream.start(*paths).awaitTermination()

    scores_df = stream.scores.read()
    expected_df = model.score(upload_dfs[0].unionByName(upload_dfs[1]))
    assert collect_sorted_tuples(
        scores_df, "row_id", "probability"
    ) == collect_sorted_tuples(expected_df, "row_id", "probability")
    assert set(collect_sorted_tuples(scores_df, "tier")) == {
        ("High",),
        ("Medium",),
        ("Low",),
    }
