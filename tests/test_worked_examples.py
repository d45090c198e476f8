"""Compare query results on small synthetic tables against hand-calculated values."""

import json
import math
from datetime import date, datetime

import pytest
from pytest import approx

from leadmill.columns import LEAD_TYPES
from leadmill.queries import (
    cleaning,
    drift,
    drift_history,
    evaluation,
    features,
    ingestion,
    scoring,
)
from leadmill.session import create_local_df
from tests.samples import make_leads_df, collect_sorted_tuples, make_uploads_df

# The latest model predicts probabilities 1/4, 1/2 and 3/4 for 0, 1 and 2 visits. A missing count is imputed as 1.
LEAD_FIELDS = "file_id lead_number prospect_id total_visits time_on_site city country last_activity converted".split()
LEADS = [
    (1, 1, "p", 0, 10.0, "Pune", "Unknown", "SMS Sent", 0),
    (1, 2, "p", 2, 30.0, "Pune", "unknown", "sms sent", 1),
    (1, 3, "p", 2, 20.0, "Select", "India", "Unsubscribed", 0),
    (1, 4, "q", None, math.nan, None, None, None, 1),
    (2, 5, None, 0, 20.0, "Agra", "India", "Email Received", None),
]
BASELINE_FIELDS = ("total_visits", "time_on_site", "city")
BASELINE = [(0, 0.0, "Pune"), (0, 10.0, "Pune"), (0, 10.0, "Goa"), (2, math.inf, None)]
UPLOAD_FIELDS = ("file_id", "lead_number", "total_visits", "city")
UPLOADS = [
    (1, 11, 0, "Agra"),
    (1, 12, 2, "Agra"),
    (2, 13, 2, "Agra"),
    (2, 14, 1, None),
    (2, 15, 0, ""),
]
SCORES = [
    (1, 1, 0.9),
    (1, 1, 0.5),
    (1, 0, 0.3),
    (0, 1, 0.5),
    (0, 1, 0.6),
    (None, 1, 0.5),
    (0, 0, math.nan),
]


def make_drift_record(**scores: float | None) -> str:
    column_drifts = {
        name: {"score": score, "drifted": score and score >= 0.1}
        for name, score in scores.items()
    }
    return json.dumps({"drifted_columns": list(scores), "column_drifts": column_drifts})


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    def rows_to_dicts(fields, rows):
        return [dict(zip(fields, row, strict=True)) for row in rows]

    earlier_ts = datetime(2025, 1, 1)
    later_ts = datetime(2025, 1, 2)
    slope = math.log(3)
    drift_flags = [
        (1, earlier_ts.date(), earlier_ts, make_drift_record(city=0.9)),
        (2, earlier_ts.date(), earlier_ts, make_drift_record(city=0.3, search=None)),
        (3, later_ts.date(), later_ts, make_drift_record(city=0.05)),
    ]
    tables = {
        "leads": make_leads_df(spark, rows_to_dicts(LEAD_FIELDS, LEADS)),
        "baseline_leads": make_leads_df(
            spark, rows_to_dicts(BASELINE_FIELDS, BASELINE), LEAD_TYPES
        ).drop("notes"),
        "upload_leads": make_uploads_df(spark, rows_to_dicts(UPLOAD_FIELDS, UPLOADS)),
        "holdout_scores": create_local_df(
            spark,
            [("m", *row) for row in SCORES],
            "model_name string, label double, prediction double, probability double",
        ),
        "model_versions": create_local_df(
            spark,
            [(1, later_ts, -slope), (2, earlier_ts, -1.0)],
            "version_id bigint, published_at timestamp_ntz, intercept double",
        ),
        "model_terms": create_local_df(
            spark,
            [
                (1, "total_visits", None, slope, 1.0),
                (2, "total_visits", None, 0.0, 0.0),
            ],
            "version_id bigint, feature string, category string, weight double, fill_value double",
        ),
        "drift_flags": create_local_df(
            spark,
            drift_flags,
            "write_id bigint, run_date date, written_at timestamp_ntz, json_text string",
        ),
    }
    dataset_dir = tmp_path_factory.mktemp("worked")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{dataset_dir}/{name}.parquet")
    return lambda query, where="true", *columns: collect_sorted_tuples(
        query(spark, str(dataset_dir)).filter(where), *columns
    )


def about(*rows: tuple) -> list:
    return [approx(row) for row in rows]


def test_confusion_matrix(run):
    assert run(evaluation.confusion_matrix) == [
        ("m", 0, 0, 0),
        ("m", 0, 1, 2),
        ("m", 1, 0, 1),
        ("m", 1, 1, 2),
    ]


def test_classification_report(run):
    assert run(evaluation.classification_report) == about(
        ("m", "0", 0, 0, 0, 2),
        ("m", "1", 1 / 2, 2 / 3, 4 / 7, 3),
        ("m", "accuracy", None, None, 2 / 5, 5),
        ("m", "macro avg", 1 / 4, 1 / 3, 2 / 7, 5),
        ("m", "weighted avg", 3 / 10, 2 / 5, 12 / 35, 5),
    )


def test_threshold_sweep_includes_scores_equal_to_cutoff(run):
    assert run(evaluation.threshold_sweep, "cutoff_percent IN (50, 55, 95)") == about(
        ("m", 50, 4, 2, 1 / 2, 2 / 3, 4 / 7, 2 / 5),
        ("m", 55, 2, 1, 1 / 2, 1 / 3, 2 / 5, 2 / 5),
        ("m", 95, 0, 0, 0, 0, 0, 2 / 5),
    )


def test_recoding_uses_exact_case_sensitive_matching(run):
    activities = [
        value
        for _, value in run(
            cleaning.recode_activities, "true", "lead_number", "last_activity"
        )
    ]
    assert activities == [
        "SMS/Email Sent",
        "sms sent",
        "Not interested in email",
        None,
        "SMS/Email Sent",
    ]
    assert run(
        cleaning.recode_form_answers, "file_id = 1", "lead_number", "country", "city"
    ) == [
        (1, None, "Pune"),
        (2, "unknown", "Pune"),
        (3, "India", "Not Provided"),
        (4, None, None),
    ]


def test_cleaning_audit(run):
    assert run(
        cleaning.cleaning_audit, "column_name IN ('country', 'last_activity', 'search')"
    ) == [
        ("country", 1, 0, 0, 3, 2),
        ("last_activity", 0, 0, 3, 4, 3),
        ("search", 0, 5, None, 0, 1),
    ]


def test_align_columns_replaces_non_finite_values_with_null(run):
    assert run(
        ingestion.align_columns,
        "total_visits = 2",
        "side",
        "lead_number",
        "time_on_site",
    ) == [
        ("baseline", None, None),
        ("current", 12, None),
        ("current", 13, None),
    ]


def test_unseen_categories_include_unlabeled_lead_values_and_empty_strings(run):
    assert run(features.unseen_categories) == about(
        ("city", "", 1, 1, 1 / 5), ("city", "Agra", 3, 2, 3 / 5)
    )


def test_top_leads_per_city_breaks_ties_by_row_id_and_keeps_null_city(run):
    assert run(scoring.top_leads_per_city) == about(
        (11, "Agra", 3, 11, 1 / 4),
        (12, "Agra", 1, 12, 3 / 4),
        (13, "Agra", 2, 13, 3 / 4),
        (14, None, 1, 14, 1 / 2),
        (15, "", 1, 15, 1 / 4),
    )


def test_prospect_scores(run):
    assert run(scoring.prospect_scores) == about(
        ("p", 3, 3, 3 / 4, 2, "High"), ("q", 1, 1, 1 / 2, 4, "Medium")
    )


def test_tier_conversion(run):
    expected = about(
        ("High", 2, 1, 1 / 2, 3 / 4),
        ("Low", 1, 0, 0, 1 / 4),
        ("Medium", 1, 1, 1, 1 / 2),
    )
    assert run(scoring.tier_conversion) == expected


def test_model_backtest_auc_gives_half_credit_to_tied_pairs(run):
    expected = about(
        (1, 4, 1 / 2, 1 / 2, 2.5 / 4, True, True), (2, 4, 1 / 2, 0, 1 / 2, False, False)
    )
    assert run(scoring.model_backtest) == expected


def test_performance_by_batch(run):
    expected = about(
        (1, 4, 1 / 2, 4, 1 / 2, 1 / 2, 2.5 / 4), (2, 1, 0, 0, None, None, None)
    )
    assert run(scoring.performance_by_batch) == expected


def test_prediction_drift(run):
    stddev = math.sqrt(3) / 8
    assert run(drift.prediction_drift) == about(
        (1, 4, 3 / 8, 9 / 16, 3 / 16 / stddev, True),
        (2, 1, 3 / 8, 1 / 4, 1 / 8 / stddev, True),
    )


def test_kolmogorov_smirnov_statistic_and_p_value(run):
    # At 10 the empirical CDF is 1 for the baseline and 1/3 for the file, so the exponent is 2 * (4/9) * (9/6).
    p_value = 2 * (math.exp(-4 / 3) - math.exp(-16 / 3) + math.exp(-12))
    actual = run(drift.drift_ks, "file_id = 1 AND column_name = 'time_on_site'")
    assert actual == about((1, "time_on_site", 3, 3, 2 / 3, p_value, False))


def test_drift_histograms_assign_maximum_to_last_bin(run):
    assert run(
        drift.drift_histograms,
        "column_name = 'time_on_site' AND bin IN (0, 1, 3, 6, 9)",
    ) == about(
        ("time_on_site", 0, 0, 3, 1, 0, 1 / 3, 0),
        ("time_on_site", 1, 3, 6, 0, 0, 0, 0),
        ("time_on_site", 3, 9, 12, 2, 1, 2 / 3, 1 / 4),
        ("time_on_site", 6, 18, 21, 0, 2, 0, 1 / 2),
        ("time_on_site", 9, 27, 30, 0, 1, 0, 1 / 4),
    )


def test_drift_value_shares(run):
    assert run(
        drift.drift_value_shares, "column_name = 'city' OR category = 'India'"
    ) == about(
        ("city", "Agra", 0, 1, 0, 1 / 4),
        ("city", "Goa", 1, 0, 1 / 3, 0),
        ("city", "Pune", 2, 2, 2 / 3, 1 / 2),
        ("city", "Select", 0, 1, 0, 1 / 4),
        ("country", "India", 0, 2, None, 1 / 2),
    )


def test_drifted_column_history_breaks_timestamp_ties_by_latest_write(run):
    expected = [("city", 2, 1, 0.3, date(2025, 1, 1)), ("search", 1, 0, None, None)]
    assert run(drift_history.drifted_column_history) == expected
