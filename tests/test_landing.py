"""Tests for reading and loading CSV files from disk. The data is synthetic, and some is intentionally malformed."""

import os
from datetime import date

import numpy as np
import pytest

from leadmill import session
from leadmill.models.linear import LinearModel
from leadmill.operators import parsing
from leadmill.plans import exports
from leadmill.plans.own_columns import train_per_file
from leadmill.plans.scoring import score_csv_files
from leadmill.sources import landing
from tests.brute_force import fit_logistic_newton, l2_regularized_log_loss
from tests.samples import collect_sorted_tuples, write_text

HEADER = "Lead Number,City,Deal Value,Converted"
RUN_DATE = date(2025, 4, 1)


def parse_landing(spark, landing_dir):
    return parsing.parse_lines(landing.read_landing(spark, str(landing_dir)))


@pytest.fixture
def incoming(tmp_path):
    landing_dir = tmp_path / "incoming"
    write_text(landing_dir / "web.csv", f"{HEADER}\n1,Pune,2.5,1\n2,Agra,x,0\n")
    write_text(
        landing_dir / "partner" / "web.csv",
        '\ufeff" CONVERTED ",Search,Fax,lead number\r\n0,Yes,7,3\r\n,,,4',
    )
    write_text(landing_dir / "50% off + more.csv", f"{HEADER}\n")
    write_text(landing_dir / "twice.csv", "City,city \nPune,Agra\n")
    write_text(landing_dir / "empty.csv", "")
    write_text(landing_dir / "manual.CSV", f"{HEADER}\n9,Goa,1,1\n")
    return landing_dir


def test_each_line_is_loaded_or_rejected_with_first_error(spark, tmp_path):
    long_note = 'say ""hi"", ' * 5000
    valid_lines = {
        '1,"Pune, ""old"" town",1e3,1': (1, 'Pune, "old" town', 1000.0, 1),
        '"2.00", back\\slash ,"NA",+0.0': (2, " back\\slash ", None, 0),
        "3": (3, None, None, None),
        f'4,"{long_note}"': (4, long_note.replace('""', '"'), None, None),
        "999999999999999999.0,na,,": (999999999999999999, "na", None, None),
    }
    rejected_lines = {
        '5,Pu"ne,1,1,extra': "bad_quotes",
        '5,"Pune': "bad_quotes",
        '5,"Pune" ,1,1': "bad_quotes",
        "x,Pune,1,1,": "too_many_fields",
        " 5,Pune,1,1": "bad_number",
        "5.5,Pune,1,1": "bad_number",
        "5,Pune,.5,1": "bad_number",
        "5,Pune,inf,1": "bad_number",
        "5,Pune,1,2": "bad_number",
        "5,Pune,1,4294967297": "bad_number",
        "1234567890123456789": "bad_number",
        " ": "bad_number",
        HEADER: "bad_number",
    }
    write_text(
        tmp_path / "a.csv", "\n".join([HEADER, *valid_lines, "", *rejected_lines])
    )
    parsed_df = parse_landing(spark, tmp_path)
    assert collect_sorted_tuples(
        parsing.get_valid_leads(parsed_df),
        "lead_number",
        "city",
        "deal_value",
        "converted",
    ) == list(valid_lines.values())
    assert collect_sorted_tuples(
        parsing.get_rejected_lines(parsed_df), "line_text", "reason"
    ) == sorted(rejected_lines.items())


def test_large_file_is_split_into_partitions_and_round_trips_through_archive(
    spark, tmp_path, configure
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    lines = [HEADER if n % 100 == 0 else f"{n},Pune,1,0" for n in range(400)]
    write_text(tmp_path / "in" / "big.csv", "\n".join(lines))
    landing_data = landing.read_landing(spark, str(tmp_path / "in"))
    assert landing_data.raw.rdd.getNumPartitions() > 4
    landing.write_objects(landing_data.files, landing_data.raw, str(tmp_path / "copy"))

    for landing_dir in (tmp_path / "in", tmp_path / "copy" / "in"):
        parsed_df = parse_landing(spark, landing_dir)
        assert collect_sorted_tuples(
            parsed_df.filter("reason IS NULL"), "lead_number", "line_id"
        ) == [(n, n + 1) for n in range(400) if n % 100]
        assert (
            collect_sorted_tuples(parsing.get_rejected_lines(parsed_df), "line_text")
            == [(HEADER,)] * 3
        )
    assert [path.name for path in (tmp_path / "copy").iterdir()] == ["in"]


def test_derived_plans_avoid_text_rescan_and_raw_plan_avoids_shuffle(
    spark, incoming, capsys
):
    landing_data = landing.read_landing(spark, str(incoming))
    for derived_df in (
        parsing.parse_lines(landing_data),
        parsing.catalog(landing_data),
        landing_data.files,
    ):
        derived_df.explain()
    plans = capsys.readouterr().out
    assert "FileScan text" not in plans
    assert "regexp_extract_all" not in plans
    landing_data.raw.explain()
    assert "partitioning" not in capsys.readouterr().out


def test_each_uploaded_line_gets_prediction_or_rejection_reason(spark, tmp_path):
    terms = [("deal_value", None, 1.0, 0.0), ("budget", None, 1.0, 0.0)]
    schema = "feature string, category string, weight double, fill_value double"
    model = LinearModel(
        -5.0,
        session.create_local_df(spark, terms, schema),
        numeric=["deal_value", "budget"],
    )
    write_text(
        tmp_path / "in" / "a.csv",
        'Budget,Deal Value,City\n3,3,Pune\n1,1,"Ag\n\n1,1,Goa,x\nlots,1\n,4,Agra\n',
    )
    write_text(tmp_path / "in" / "b.csv", "Deal Value\n9\n")
    write_text(tmp_path / "in" / "c.csv", "City,city\n\nPune,Agra\n")
    result = score_csv_files(spark, str(tmp_path / "in"), model, str(tmp_path / "out"))
    assert collect_sorted_tuples(
        result.answers.join(result.files, "file_id"),
        "object_key",
        "line_number",
        "outcome",
        "prediction",
    ) == [
        ("in/a.csv", 2, "scored", 1),
        ("in/a.csv", 3, "bad_quotes", None),
        ("in/a.csv", 5, "too_many_fields", None),
        ("in/a.csv", 6, "bad_number", None),
        ("in/a.csv", 7, "scored", 0),
        ("in/b.csv", 2, "missing_feature", None),
        ("in/c.csv", 3, "bad_header", None),
    ]
    assert collect_sorted_tuples(
        result.files, "object_key", "missing_features", "rejected_lines"
    ) == [
        ("in/a.csv", [], 3),
        ("in/b.csv", ["budget"], 1),
        ("in/c.csv", None, 1),
    ]


def test_train_per_file_infers_features_from_file_columns(spark, tmp_path):
    lines = [
        "1,Yes,2,7,1",
        "2,no,NA,x,0",
        "3,No,4,x,1",
        "4,,6,,0",
        "5,Yes,text in an unlabeled row,y,",
    ]
    write_text(
        tmp_path / "in" / "a.csv",
        "\n".join(["Lead Number,Search,Budget (k.),Reason,Converted", *lines]),
    )
    write_text(tmp_path / "in" / "one_class.csv", "City,Converted\nPune,1\nAgra,1\n")
    terms = collect_sorted_tuples(
        train_per_file(spark, str(tmp_path / "in"), str(tmp_path / "out")).drop(
            "file_id"
        )
    )
    assert [term[:4] for term in terms] == [
        (-1, "intercept", None, None),
        (0, "budget_(k.)", None, 4.0),
        (1, "reason", "7", 0.0),
        (2, "reason", "x", 1.0),
        (3, "search", None, 0.25),
    ]
    x = np.array(
        [[1, 2, 1, 0, 1], [1, 4, 0, 1, 0], [1, 4, 0, 1, 0], [1, 6, 0, 1, 0]], float
    )
    y = np.array([1, 0, 1, 0])
    weights = np.array([term[4] for term in terms])
    assert l2_regularized_log_loss(x, y, weights) == pytest.approx(
        l2_regularized_log_loss(x, y, fit_logistic_newton(x, y)), rel=1e-3
    )


def test_file_with_all_null_features_fits_intercept_only_model(spark, tmp_path):
    write_text(tmp_path / "in" / "a.csv", "City,Converted\n" + ",1\n" * 2 + ",0\n" * 4)
    weights_df = train_per_file(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert collect_sorted_tuples(weights_df, "feature", "weight") == [
        ("intercept", pytest.approx(np.log(2 / 4)))
    ]


def test_exported_features_and_labels_align_and_missing_flag_columns_stay_null(
    spark, incoming, tmp_path
):
    datasets = exports.export_training_sets(
        spark, str(incoming), str(tmp_path / "x"), str(tmp_path / "y")
    )
    assert (datasets.features_shape, datasets.labels_shape) == ((2, 33), (2, 3))
    joined_df = datasets.features.join(datasets.labels, list(exports.ROW_KEY))
    assert collect_sorted_tuples(joined_df, "converted", "search", "city") == [
        (0, 1, None),
        (1, None, "Pune"),
    ]
