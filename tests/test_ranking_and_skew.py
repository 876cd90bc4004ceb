import random
import re
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candlemill.operators import skew
from candlemill.operators.ranking import (
    get_latest_n_per_series,
    add_row_numbers,
    rank_newest_first,
)
from candlemill.operators.series import plan_series_split
from candlemill.operators.skew import LookupTable, broadcast_if_small, salted_join
from tests.support import (
    simulate_large_data,
    assert_same_rows,
    at,
    frame,
    get_physical_plan,
    values,
)


def test_add_row_numbers_orders_globally_across_partitions(spark):
    names = [None, "", "Z", "a", "é", "￿", "😀", *(f"S{i}" for i in range(500))]
    df = frame(spark, "name string", zip(random.Random(0).sample(names, len(names))))
    with simulate_large_data(spark):
        numbered_df = add_row_numbers(df, [F.asc_nulls_last("name")], "n")
    assert values(numbered_df, "n", "name") == list(
        enumerate([*sorted(names[1:]), None], 1)
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1
    assert values(add_row_numbers(df.limit(0), ["name"], "n")) == []


def test_add_row_numbers_spreads_ties_across_partitions(spark):
    df = spark.range(3000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1500) AS value"
    )
    with simulate_large_data(spark):
        numbered_df = add_row_numbers(df, ["value"], "n")
    assert values(numbered_df, "n", "value") == list(enumerate(values(df, "value"), 1))
    assert (
        max(values(numbered_df.groupBy(F.spark_partition_id()).count(), "count")) < 1000
    )


@pytest.mark.parametrize("limited", [False, True])
def test_split_series_ranking_matches_single_window(spark, limited):
    rng = random.Random(3)
    events = [
        (
            key,
            at("1969-12-20") + timedelta(hours=rng.randrange(600), seconds=i),
            i,
            depth,
        )
        for i in range(900)
        for key, depth in [
            rng.choice([("hot", 120), ("hot", 120), ("warm", 1), (f"k{i % 40}", 5)])
        ]
    ]
    df = frame(spark, "key string, ts timestamp_ntz, id long, depth int", events)
    split = plan_series_split(df, ["key"], part_rows=50)
    expected_df = df.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy("key").orderBy(F.desc("ts"), F.desc("id"))
        ),
    )
    ranked_df = rank_newest_first(
        df, ["key"], limit=F.col("depth") if limited else None, split=split
    )
    assert split.needed
    assert_same_rows(
        ranked_df, expected_df.filter("rank <= depth") if limited else expected_df
    )


@pytest.mark.parametrize("limit", [3, 1_500])
def test_get_latest_n_per_series_handles_small_and_large_limits(spark, limit):
    df = spark.range(60_000).selectExpr(
        "id", "'A' AS key", "TIMESTAMP_NTZ'2025-01-01' + INTERVAL 1 MINUTE * id AS ts"
    )
    assert values(get_latest_n_per_series(df, ["key"], limit), "rank", "id") == [
        (n, 60_000 - n) for n in range(1, limit + 1)
    ]


def test_salted_join_matches_plain_join_and_spreads_hot_key(spark):
    left_df = spark.range(3_000).selectExpr("id", "IF(id % 3 = 0, id, -1) AS key")
    right_df = frame(
        spark,
        "key long, answer int",
        [(key, n) for key in (-1, 0, 3, 4) for n in range(10)],
    )
    with simulate_large_data(spark):
        joined_df = salted_join(left_df, right_df, ["key"], ["id"], rows_per_salt=50)
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 20_000 / 3
        )


def test_broadcast_if_small_respects_size_limit(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 1_000)
    df = spark.range(10)
    with simulate_large_data(spark):
        assert "Broadcast" in get_physical_plan(df.join(broadcast_if_small(df), "id"))
        for large_df in (
            spark.range(100),
            df.selectExpr("id", "array(repeat('x', 100)) AS texts"),
        ):
            assert "Broadcast" not in get_physical_plan(
                df.join(broadcast_if_small(large_df), "id")
            )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_is_salted(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    df = spark.range(27_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN -2 ELSE nullif(id, 5) END AS key"
    )
    lookup_df = frame(spark, "key long", [(-1,), (2,), (4,)])
    with simulate_large_data(spark):
        joined_df = LookupTable(lookup_df, ["key"]).join(df, how, ["id"])
        # Only the bounded list of hot keys is broadcast, and no shuffle partitions by the unsalted join key.
        plan = get_physical_plan(joined_df)
        assert plan.count("BroadcastExchange") == plan.count("TakeOrderedAndProject")
        assert not re.search(r"hashpartitioning\(key#\w+, \d+\)", plan)
        assert_same_rows(joined_df, df.join(lookup_df, "key", how))
        assert (
            max(values(joined_df.groupBy(F.spark_partition_id()).count(), "count"))
            < 6_000
        )
