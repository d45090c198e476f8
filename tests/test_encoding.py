import math

import pytest

from leadmill.operators import encoding, lookup
from leadmill.session import create_local_df
from tests.samples import make_single_column_df, collect_sorted_tuples

SCHEMA = "id int, visits int, nothing double, city string, blank string"
TRAINING_ROWS = [
    (0, 1, None, "b", None),
    (1, 2, math.nan, "a", None),
    (2, None, None, "b", None),
    (3, None, None, "a", None),
    (4, None, None, "", None),
    (5, None, None, None, None),
]
INFERENCE_ROWS = [
    (0, 7, 1.0, "b", "x"),
    (1, None, None, None, None),
    (2, 0, None, "unseen", None),
    (3, 3, None, "", None),
]


def test_mean_imputation_does_not_round_integer_columns(spark):
    means = encoding.column_means(
        create_local_df(spark, TRAINING_ROWS, SCHEMA), ["visits", "nothing"]
    )
    imputed_df = encoding.impute_numeric(
        create_local_df(spark, INFERENCE_ROWS, SCHEMA), means
    )
    assert collect_sorted_tuples(imputed_df, "id", "visits", "nothing", "filled_count")[
        :2
    ] == [(0, 7.0, None, 0), (1, 1.5, None, 1)]


def test_mode_imputation_breaks_ties_by_lowest_value(spark):
    modes = encoding.column_modes(
        create_local_df(spark, TRAINING_ROWS, SCHEMA), ["city", "blank"]
    )
    imputed_df = encoding.impute_categorical(
        create_local_df(spark, INFERENCE_ROWS, SCHEMA), modes
    )
    assert collect_sorted_tuples(imputed_df, "id", "city", "blank", "filled_count")[
        :3
    ] == [
        (0, "b", None, 0),
        (1, "a", None, 1),
        (2, "unseen", None, 0),
    ]


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(
    "inline_limit", [lookup.INLINE_CATEGORIES, 0], ids=["inlined", "joined"]
)
def test_feature_vectors_match_slot_layout(spark, monkeypatch, inline_limit):
    monkeypatch.setattr(lookup, "INLINE_CATEGORIES", inline_limit)
    layout_df = encoding.fit_slot_layout(
        create_local_df(spark, TRAINING_ROWS, SCHEMA),
        ["visits", "nothing"],
        ["city", "blank"],
    )
    assert collect_sorted_tuples(layout_df) == [
        (0, "visits", None, 1.5),
        (1, "city", "", 0),
        (2, "city", "a", 1),
        (3, "city", "b", 0),
    ]

    encoder = encoding.SlotEncoder(layout_df)
    inference_df = create_local_df(spark, INFERENCE_ROWS, SCHEMA)
    expected = [[7, 0, 0, 1], [1.5, 0, 1, 0], [0, 0, 0, 0], [3, 1, 0, 0]]
    vectors_df = encoder.vectors(inference_df)
    assert vectors_df.columns == [*inference_df.columns, "features"]
    assert [
        row.features.toArray().tolist() for row in vectors_df.orderBy("id").collect()
    ] == expected
    assert encoder.entry_features() == ["visits", "city", "city", "city"]
    assert collect_sorted_tuples(encoder.nonzero_slots(inference_df, ["id"])) == [
        (row_id, position, value)
        for row_id, vector in enumerate(expected)
        for position, value in enumerate(vector)
        if value
    ]


@pytest.mark.usefixtures("many_slices")
def test_high_cardinality_vocabulary_is_not_truncated(spark):
    df = spark.range(60_000).selectExpr(
        "int(id) AS id", "lpad(string(id), 6, '0') AS code"
    )
    encoded_df = encoding.SlotEncoder(
        encoding.fit_slot_layout(df, [], ["code"])
    ).hot_indexes(df, ["code"], ["id"])
    assert encoded_df.filter("width = 60000 AND hot_index = id").count() == 60_000


def test_categories_are_ordered_by_code_point(spark):
    values = ["🙂", "～", "é", "e\u0301", "a", "B", " "]
    layout_df = encoding.fit_slot_layout(
        make_single_column_df(spark, "city string", *values), [], ["city"]
    )
    assert [
        category
        for _, category in collect_sorted_tuples(layout_df, "position", "category")
    ] == sorted(values)
