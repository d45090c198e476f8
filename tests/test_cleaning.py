import pytest
from pyspark.errors import PySparkException

from leadmill.columns import BATCH_TYPES, FLAG_COLUMNS, RETRAINING_FLAG_COLUMNS
from leadmill.errors import SchemaError
from leadmill.functions.sql import number, text
from leadmill.operators import cleaning, shaping
from tests.comparing import assert_same_rows
from tests.samples import (
    make_single_column_df,
    make_leads_df,
    make_leads,
    collect_sorted_tuples,
    collect_column,
)


def test_sql_literals_round_trip_exactly(spark):
    strings = [
        "it's",
        "back\\slash\\",
        "${env:HOME}",
        "line\nbreak",
        "100%_",
        "\\u0041",
        "🙂",
        "",
    ]
    numbers = [0.1, -1e-300, 1.7976931348623157e308, float("-inf")]
    row = spark.range(1).selectExpr(*map(text, strings), *map(number, numbers)).first()
    assert list(row) == [*strings, *numbers]


def test_standardize_names_lowercases_and_trims_but_keeps_punctuation(spark):
    df = (
        spark.range(1)
        .selectExpr("1", "2", "3")
        .toDF(" Lead Source\t", "Campaign  Code", "Budget (est.)")
    )
    assert shaping.standardize_names(df).columns == [
        "lead_source",
        "campaign__code",
        "budget_(est.)",
    ]
    with pytest.raises(SchemaError, match="city"):
        shaping.standardize_names(df.toDF("City", "CITY ", "other"))


def test_encode_flags_maps_only_exact_yes_to_one(spark):
    df = make_single_column_df(
        spark, "search string", "Yes", "No", "yes", "Yes ", "", None
    )
    assert collect_column(cleaning.encode_flags(df), "search") == [1, 0, 0, 0, 0, 0]


def test_decode_grades_returns_scores_and_flags_invalid_values(spark):
    valid_grades = {
        "01.High": 3,
        "02": 2,
        "03.Low.v2": 1,
        "04.Dormant": 4,
        "1.High": 1,
        None: None,
    }
    invalid_grades = ["High", ".Low", "", " 01.High", "01\n", "1" * 16, "٣"]
    decoded_df = cleaning.decode_grades(
        make_single_column_df(spark, "grade string", *valid_grades, *invalid_grades),
        ["grade"],
    )
    assert [tuple(row) for row in decoded_df.collect()] == [
        *[(score, False) for score in valid_grades.values()],
        *[(None, True)] * len(invalid_grades),
    ]


def test_strict_decoding_raises_on_invalid_grade(spark):
    valid_df = cleaning.decode_grades(
        make_single_column_df(spark, "grade string", "01.High", None),
        ["grade"],
        strict=True,
    )
    assert collect_column(valid_df, "grade") == [3, None]
    with pytest.raises(PySparkException, match="Unreadable grade in grade: High"):
        cleaning.decode_grades(
            make_single_column_df(spark, "grade string", "High"), ["grade"], strict=True
        ).collect()


def test_lead_sources_are_recoded_by_exact_match_and_keyword(spark):
    df = make_single_column_df(
        spark, "lead_source string", "google", "GOOGLE", "My BLOG", None
    )
    assert collect_column(cleaning.recode_categories(df), "lead_source") == [
        "Google",
        "GOOGLE",
        "Referral Sites",
        None,
    ]


def test_recode_applies_custom_mapping(spark):
    df = make_single_column_df(spark, "`size.cm` string", "S", "?", "L", None)
    recoded_df = cleaning.recode(df, {"size.cm": {"S": "small", "?": None}})
    assert collect_column(recoded_df, "size.cm") == ["small", None, "L", None]


def test_rare_and_null_sources_map_to_other_with_ties_broken_by_value(spark):
    df = make_single_column_df(
        spark, "lead_source string", "z", "z", "c", "b", None, None, None
    )
    cleaned_df = cleaning.fit_cleaning_config(df, count=2).apply(df)
    assert collect_column(cleaned_df, "lead_source") == [
        "z",
        "z",
        "Other",
        "b",
        "Other",
        "Other",
        "Other",
    ]


def test_all_null_source_column_maps_to_other(spark):
    df = make_single_column_df(spark, "lead_source string", None)
    assert collect_column(
        cleaning.fit_cleaning_config(df).apply(df), "lead_source"
    ) == ["Other"]


def test_clean_full_accepts_raw_names_and_raises_on_missing_columns(spark):
    leads_df = make_leads_df(spark, make_leads(50))
    raw_df = leads_df.toDF(
        *[name.replace("_", " ").title() for name in leads_df.columns]
    )
    assert_same_rows(cleaning.clean_full(raw_df), cleaning.clean_full(leads_df))
    with pytest.raises(SchemaError, match="prospect_id, city"):
        cleaning.clean_full(leads_df.drop("prospect_id", "city"))


def test_clean_basic_ignores_missing_columns_and_drops_unlabeled_rows(spark):
    leads_df = make_leads_df(spark, make_leads(4) + make_leads(3, converted=None)).drop(
        "prospect_id", "search"
    )
    cleaned_df = cleaning.clean_basic(leads_df, RETRAINING_FLAG_COLUMNS)
    numeric_cols, categorical_cols = shaping.split_columns_by_type(cleaned_df)
    assert collect_sorted_tuples(shaping.table_shape(cleaned_df)) == [
        (4, len(BATCH_TYPES) - 3)
    ]
    assert set(RETRAINING_FLAG_COLUMNS) - {"search"} <= set(numeric_cols)
    assert set(FLAG_COLUMNS) - set(RETRAINING_FLAG_COLUMNS) <= set(categorical_cols)
    with pytest.raises(SchemaError, match="prospect_id"):
        shaping.drop_identifiers(leads_df, strict=True)
