"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import DataFrame

from leadmill import session
from leadmill.models.linear import LinearModel
from leadmill.models.training import split_leads
from leadmill.queries import cleaning, drift, features, ingestion, scoring
from tests.samples import make_leads_df, make_leads


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        result_df: DataFrame = query(spark, str(data_dir / "sf0.001"))
        result_df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        cleaning.group_lead_sources,
        features.assemble_features,
        scoring.score_tiers,
        scoring.explain_leads,
    ],
)
def test_row_level_queries_avoid_shuffles_joins_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|Join|Python", plan_of(query))


def test_label_filter_is_pushed_down_and_columns_are_pruned(plan_of):
    plan = plan_of(cleaning.conversion_by_source)
    assert "PushedFilters: [In(converted, [0,1])]" in plan
    assert "ReadSchema: struct<lead_source:string,converted:int>" in plan


def test_top_leads_per_city_applies_partial_limit_before_shuffle(plan_of):
    assert re.search(
        r"row_number\(\), 20, Partial", plan_of(scoring.top_leads_per_city)
    )


def test_join_with_small_file_listing_does_not_shuffle_leads(plan_of, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "hashpartitioning" not in plan_of(ingestion.latest_batch_scan)


@pytest.mark.parametrize(
    "query", [ingestion.latest_batch_scan, ingestion.latest_batch_fallback]
)
def test_file_id_filter_is_pushed_down(plan_of, query):
    assert re.search(r"PushedFilters: \[.*In\(file_id", plan_of(query))


def test_drift_ks_does_not_partition_by_column_name_alone(plan_of):
    assert not re.search(
        r"hashpartitioning\(column_name#\d+, \d+\), REPARTITION",
        plan := plan_of(drift.drift_ks),
    )
    assert not re.search(r"windowspecdefinition\(column_name#\d+, specified", plan)


@pytest.mark.usefixtures("eager_skew_handling")
def test_category_and_file_joins_handle_skew_when_table_is_too_large_to_broadcast(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(session, "SMALL_TABLE_ROWS", 10)
    skewed_df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS lead_number",
        "IF(id % 3 = 0, id % 600, 7) AS file_id",
        "string(file_id) AS city",
    )
    terms_df = spark.range(600).selectExpr(
        "'city' feature", "string(id) category", "1D weight", "0D fill_value"
    )
    model = LinearModel(0.0, session.freeze(terms_df), numeric=[], categorical=["city"])
    listing_df = session.broadcast_if_small(
        session.localize_or_checkpoint(spark.range(600).selectExpr("id + 0 AS file_id"))
    )
    for joined_df in (model.score(skewed_df), skewed_df.join(listing_df, "file_id")):
        assert len(joined_df.collect()) == 30_000
        joined_df.explain()
        assert "skew=true" in capsys.readouterr().out


def test_training_split_scan_prunes_unused_columns(spark, capsys):
    split_leads(make_leads_df(spark, make_leads(50))).train.select("city").explain(
        "formatted"
    )
    assert "ReadSchema: struct<city:string,_bucket:bigint>" in capsys.readouterr().out
