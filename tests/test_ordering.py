import random

import pytest
from pyspark.sql import functions as F
from leadmill.operators.ordering import SLICE, with_row_number, with_running_totals
from leadmill.session import create_local_df
from tests.samples import collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_slices")


def test_running_totals_match_brute_force_with_skewed_group_and_ties(spark):
    rng = random.Random(1)
    data = [
        (rng.choice("aaaaab"), rng.randrange(40), rng.randrange(1, 9))
        for _ in range(300)
    ]
    rows = with_running_totals(
        create_local_df(spark, data, "g string, x int, w bigint"), ["g"], "x", ["w"]
    ).collect()
    assert len({row[SLICE] for row in rows if row.g == "a"}) > 2
    assert len(rows) == len(data)
    for row in rows:
        group = [(x, w) for g, x, w in data if g == row.g]
        assert row.w_upto == sum(w for x, w in group if x <= row.x)
        assert row.w_total == sum(w for _, w in group)


def test_row_number_distributes_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 900, numPartitions=9).selectExpr(
        "IF(id % 10 = 0, id, 455) AS x"
    )
    numbered_df = with_row_number(df, ["x"], "n")
    assert collect_sorted_tuples(numbered_df, "n", "x") == list(
        enumerate(sorted(row.x for row in df.collect()))
    )
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 450
    )
