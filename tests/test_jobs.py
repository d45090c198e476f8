"""Tests for the jobs that process archived batches and for the CLI."""

import json
from datetime import date

import pytest

from leadmill import cli
from leadmill.plans import archiving
from leadmill.plans.backtesting import replay_retraining
from leadmill.session import create_local_df
from leadmill.sources import snapshots
from leadmill.sources.snapshots import SnapshotTable
from tests.samples import (
    make_leads_df,
    make_listing_df,
    make_leads,
    collect_sorted_tuples,
    write_lead_csv,
)


def march_date(day: int) -> date:
    return date(2025, 3, day)


@pytest.fixture(scope="module")
def listing(spark):
    """Return a file listing that covers several edge cases.

    Day 1 has tied timestamps, day 2 has no files, day 3 has no CSV files, and day 5 has a single-class file.
    """
    files = [
        (1, 1, "b.csv", 6),
        (2, 1, "a.csv", 6),
        (3, 3, "notes.txt", 6),
        (4, 4, "web.csv", 6),
    ]
    return make_listing_df(spark, *files, (5, 5, "web.csv", 6), (6, 5, "web.CSV", 9))


@pytest.fixture(scope="module")
def leads(spark):
    stable_leads = make_leads(10, 1) + make_leads(400, 2)
    return make_leads_df(
        spark,
        stable_leads
        + make_leads(500, 4, shifted=True)
        + make_leads(30, 5, converted=0),
    )


@pytest.fixture(scope="module")
def baseline(spark):
    return make_leads_df(spark, make_leads(1500, 99))


def test_rearchiving_a_date_overwrites_only_its_batches(
    spark, leads, listing, tmp_path
):
    archive = archiving.batch_archive(spark, str(tmp_path))
    archiving.archive_listed_batches(leads, listing, archive)
    archiving.archive_listed_batches(
        make_leads_df(spark, make_leads(3, 2) + make_leads(3, 5)),
        listing,
        archive,
        march_date(5),
    )
    assert collect_sorted_tuples(
        archiving.summarize_archive(archive), "file_id", "row_count"
    ) == [(1, 10), (2, 400), (4, 500), (5, 3)]


def test_upsert_is_order_independent_and_atomic(spark, listing, tmp_path):
    updates = [
        (7, 1, 1),
        (7, 2, None),
        (8, 2, 1),
        (8, 4, None),
        (8, 4, 0),
        (9, 1, 0),
        (None, 4, 1),
        (9, 77, 1),
    ]
    updates_df = make_leads_df(
        spark,
        [
            dict(zip(("lead_number", "file_id", "converted"), row, strict=True))
            for row in updates
        ],
    )
    for days in ((1, 4), (4, 1, 4)):
        target_table = SnapshotTable(spark, str(tmp_path / f"order-{len(days)}"))
        for day in days:
            archiving.upsert_batches(updates_df, listing, target_table, march_date(day))
        assert collect_sorted_tuples(
            target_table.read(), "lead_number", "file_id", "converted"
        ) == [(7, 2, None), (8, 4, 0), (9, 1, 0)]
    with pytest.raises(Exception, match="stopped"):
        archiving.upsert_batches(
            updates_df.filter("raise_error('stopped') IS NULL"), listing, target_table
        )
    assert target_table.read().count() == 3


def test_upsert_writes_only_deltas_until_compaction(
    spark, leads, listing, tmp_path, monkeypatch
):
    monkeypatch.setattr(snapshots, "MAX_DELTAS", 1)
    target_table = SnapshotTable(spark, str(tmp_path))
    row_counts = []
    for day in (1, 5, 5):
        archiving.upsert_batches(leads, listing, target_table, march_date(day))
        folders = json.loads((tmp_path / "current.json").read_text())["folders"]
        row_counts.append(
            [spark.read.parquet(str(tmp_path / folder)).count() for folder in folders]
        )
    assert row_counts == [[410], [410, 30], [440]]


def test_replay_evaluates_each_batch_with_previously_trained_model(
    spark, baseline, listing
):
    batches = (
        make_leads(400, 2)
        + make_leads(300, 1, shifted=True)
        + make_leads(200, 4, shifted=True, converted=None)
    )
    result_df = replay_retraining(
        baseline,
        make_leads_df(spark, batches + make_leads(300, 5, shifted=True)),
        listing,
    )
    assert collect_sorted_tuples(
        result_df, "step", "file_id", "model_file_id", "train_rows", "labeled_count"
    ) == [
        (1, 2, None, 1200, 400),
        (2, 1, None, 1200, 300),
        (3, 4, 1, 240, 0),
        (4, 5, 1, 240, 300),
    ]
    first, _, unlabeled, last = result_df.orderBy("step").collect()
    assert first.served_auc == first.initial_auc > 0.8
    assert (unlabeled.served_accuracy, unlabeled.initial_auc) == (None, None)
    assert last.served_accuracy > last.initial_accuracy + 0.1


def test_cli_runs_end_to_end_from_landing_to_scoring(spark, tmp_path, capsys):
    def run_cli(command: str) -> int:
        return cli.main(command.replace("@", f"{tmp_path}/").split())

    write_lead_csv(tmp_path / "incoming" / "web.csv", make_leads(200))
    write_lead_csv(tmp_path / "upload.csv", make_leads(25, 2))
    assert run_cli("score --input @upload.csv --registry @models --output @scores") == 1
    assert "No model has been published" in capsys.readouterr().err

    assert (
        run_cli("load --landing @incoming --warehouse @warehouse --run-date 2025-04-01")
        == 0
    )
    assert (
        run_cli(
            "check-drift --baseline @upload.csv --batches @warehouse --output @drift --run-date 2025-04-01"
        )
        == 0
    )
    assert run_cli("retrain --batches @warehouse --registry @models") == 0
    assert run_cli("score --input @upload.csv --registry @models --output @scores") == 0
    assert (
        run_cli(
            "train-own-columns --input @incoming/web.csv --registry @models --leave-out city country"
        )
        == 0
    )
    assert (
        run_cli("score-csv --input @upload.csv --registry @models --output @answers")
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "answers" / "answers"))
        .filter("outcome = 'scored'")
        .count()
        == 25
    )
    assert run_cli("merge --batches @warehouse --output @current") == 0
    assert run_cli("clean --input @warehouse/leads --output @clean.csv") == 0
    assert spark.read.parquet(str(tmp_path / "scores")).count() == 25
    assert spark.read.csv(str(tmp_path / "clean.csv"), header=True).count() == 200
