import re
from collections import Counter

import pytest

from leadmill.llm import mixing
from leadmill.llm.mixing import (
    Mixture,
    mix_sources,
    pfair_period,
    compute_temperature_mixture,
)
from leadmill.session import create_local_df
from tests.samples import collect_sorted_tuples

SCHEMA = "doc_id bigint, text string, source string"


def corpus(spark, **source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return create_local_df(
        spark,
        [(doc_id, "text", source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


@pytest.mark.parametrize(
    "quotas", [[1], [10, *[1] * 10], [7, 5, 3, 2], [97, 2, 1], [1, 1, 13, 13, 40]]
)
def test_pfair_period_matches_reference_scheduler(spark, quotas):
    period = sum(quotas)
    allocated = Counter()
    expected = []
    for slot in range(period):
        eligible_tasks = [
            task
            for task, quota in enumerate(quotas)
            if allocated[task] * period // quota <= slot
        ]
        task = min(
            eligible_tasks,
            key=lambda task: -(-(allocated[task] + 1) * period // quotas[task]),
        )
        expected.append((slot, task, allocated[task]))
        allocated[task] += 1
    assert (
        collect_sorted_tuples(pfair_period(spark, quotas), "slot", "lane", "turn")
        == expected
    )


def test_every_prefix_is_within_one_block_of_target_weights_and_no_document_is_dropped(
    spark,
):
    weights = {"hot": 0.5, "a": 0.2, "b": 0.1, "c": 0.1, "d": 0.1}
    docs_df = corpus(spark, hot=400, a=31, b=7, c=90, d=1)
    mixed_rows = (
        mix_sources(docs_df, Mixture(weights), block_documents=3)
        .orderBy("position")
        .collect()
    )
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert sorted(row.doc_id for row in mixed_rows if row.epoch == 0) == list(
        range(529)
    )
    counts = Counter()
    for row in mixed_rows:
        counts[row.source] += 1
        assert row.release <= row.slot < row.deadline
        assert row.target_weight == weights[row.source]
        assert all(
            abs(counts[source] - weight * (row.position + 1)) < 3
            for source, weight in weights.items()
        )


def test_order_depends_on_seed_but_not_partitioning(spark, configure):
    docs_df = corpus(spark, a=50, b=20)
    mixture = Mixture({"a": 2, "b": 1})
    baseline = collect_sorted_tuples(mix_sources(docs_df, mixture))
    configure("spark.sql.shuffle.partitions", "13")
    assert (
        collect_sorted_tuples(mix_sources(docs_df.repartition(5), mixture))
        == baseline
        != collect_sorted_tuples(mix_sources(docs_df, mixture, seed=1))
    )


def test_over_budget_and_unweighted_documents_have_null_position(spark):
    mixed_df = mix_sources(
        corpus(spark, a=10, b=10, c=2),
        Mixture({"a": 3, "b": 1, "absent": 5}),
        1,
        slots=8,
    )
    counts_df = mixed_df.groupBy("source").agg({"position": "count", "doc_id": "count"})
    assert collect_sorted_tuples(
        counts_df, "source", "count(position)", "count(doc_id)"
    ) == [("a", 6, 10), ("b", 2, 10), ("c", 0, 2)]


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    df = create_local_df(
        spark,
        [(1, None, None), (1, None, None), (None, "", "a"), (None, "x" * 10**6, "a")],
        SCHEMA,
    )
    mixed_df = mix_sources(
        df.selectExpr("*", "'kept' AS lane", "'old' AS slot"),
        compute_temperature_mixture(df),
        1,
    )
    assert collect_sorted_tuples(mixed_df, "slot", "source", "lane") == [
        (0, "a", "kept"),
        (1, None, "kept"),
        (2, "a", "kept"),
        (3, None, "kept"),
    ]
    assert (
        mix_sources(df.limit(0), compute_temperature_mixture(df.limit(0))).count() == 0
    )
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1})


def test_pools_sources_with_weight_below_resolution(spark, monkeypatch):
    monkeypatch.setattr(mixing, "RESOLUTION", 10)
    docs_df = corpus(spark, big=80, middle=17, a=1, b=2)
    mixture = compute_temperature_mixture(docs_df, exponent=1)
    assert mixture == Mixture({"big": 80}, 20)
    assert sorted(
        collect_sorted_tuples(mix_sources(docs_df, mixture, 1), "doc_id", "epoch")
    ) == [(n, 0) for n in range(100)]


def test_plan_has_no_python_udfs_or_single_partition_exchange(spark, capsys):
    mix_sources(corpus(spark, a=5, b=5), Mixture({"a": 1, "b": 1})).explain()
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition|ExistingRDD", capsys.readouterr().out
    )
