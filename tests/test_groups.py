import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SMALL_TASK_SETTINGS,
    row_multiset,
    create_df,
    get_max_task_shuffle_rows,
    physical_plan,
    rows,
    settings,
)
from tillbook.operators.allocation import allocate
from tillbook.operators.asof import as_of_join
from tillbook.operators.groups import LargeGroups, SmallGroups, split_by_group_size
from tillbook.operators.joins import join_null_safe, join_salted, lookup_salted
from tillbook.operators.ranking import top_n, top_n_per_group

CALCULATIONS = {
    "totals": lambda groups, df: groups.totals(df, result=F.sum("v")),
    "rank": lambda groups, df: groups.rank(
        df, [F.desc_nulls_last("v"), "id"], "result"
    ),
    "running_totals": lambda groups, df: groups.running_totals(
        df, ["id"], result=F.col("v")
    ),
    "carry_forward": lambda groups, df: groups.carry_forward(
        df, ["id"], result=F.col("v")
    ),
    "lag": lambda groups, df: groups.lag(df, "id", result=F.struct("v")),
    "lead": lambda groups, df: groups.lead(df, "id", result=F.struct("v")),
    "median": lambda groups, df: groups.median(
        df.fillna({"v": 0.0}), "v", ["id"], "result"
    ),
}
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture(autouse=True)
def tiny_tasks(spark):
    with settings(spark, SMALL_TASK_SETTINGS):
        yield


def make_skewed_df(spark):
    """Return a DataFrame with 90% of its rows in group 0."""
    return spark.range(40_000, numPartitions=8).withColumn(
        "g", F.expr("IF(id % 10 = 1, id, 0)")
    )


@pytest.mark.parametrize("calculation", CALCULATIONS)
@pytest.mark.parametrize("filled", [0.02, 0.9])
def test_large_groups_match_window_functions(spark, calculation, filled):
    rng = random.Random(3)
    values = [rng.randint(-9, 9) if rng.random() < filled else None for _ in range(300)]
    records = [
        (i, rng.choice([None, 1, 1, 1, 1, 2, i]), value)
        for i, value in enumerate(values)
    ]
    rng.shuffle(records)
    df = create_df(spark, "id int, g int, v double", *records)
    calculate = CALCULATIONS[calculation]
    assert rows(calculate(LargeGroups("g"), df)) == rows(
        calculate(SmallGroups("g"), df)
    )


def test_rank_distributes_skewed_group_across_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        ranked_df = (
            LargeGroups("g").rank(make_skewed_df(spark), ["id"], "rank").filter("g = 0")
        )
        partition_stats = (
            ranked_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("rank"))
            .collect()
        )
    assert max(stats[1] for stats in partition_stats) < 36_000 / 2
    assert max(stats[2] for stats in partition_stats) == 36_000


def test_totals_join_splits_skewed_group(spark):
    with settings(
        spark, AGGRESSIVE_SKEW_JOIN_SETTINGS | {"spark.sql.shuffle.partitions": "16"}
    ):
        totals_df = LargeGroups("g").totals(make_skewed_df(spark), size=F.count("*"))
        assert 0 < get_max_task_shuffle_rows(spark, totals_df.collect) < 36_000 / 2
        assert max(row.size for row in totals_df.collect()) == 36_000


def test_split_by_group_size_preserves_all_rows(spark):
    df = create_df(spark, "g int", *[[None]] * 3, *[[1]] * 3, [2], [2])
    small_df, large_df = split_by_group_size(df, ["g"])
    assert (rows(small_df), rows(large_df)) == ({(2,): 2}, {(None,): 3, (1,): 3})
    assert split_by_group_size(small_df, ["g"])[1] is None


def test_top_n_applies_limit_before_shuffle(spark):
    assert "TakeOrderedAndProject" in physical_plan(
        top_n(make_skewed_df(spark), "g", 5, "id")
    )
    plan = physical_plan(top_n_per_group(make_skewed_df(spark), ["g"], "id", 5, "id"))
    assert "WindowGroupLimit" in plan.split("Exchange")[1]


@pytest.mark.parametrize("max_broadcast_rows", [0, 10])
def test_salted_lookup_matches_left_join(spark, max_broadcast_rows):
    df = create_df(
        spark, "id int, g int", *((i, [1, 1, 2, None][i % 4]) for i in range(100))
    )
    lookup_df = create_df(spark, "g int, name string", (1, "one"), (None, "none"))
    joined_df = lookup_salted(df, lookup_df, ["g"], "id", max_broadcast_rows)
    assert rows(joined_df) == rows(df.join(lookup_df, "g", "left"))


def test_as_of_join_selects_latest_state_at_or_before_event(spark):
    events = create_df(
        spark, "id int, k int, t int", (1, 1, 9), (2, 1, 10), (3, 1, 25), (4, None, 99)
    )
    states = [
        (7, 1, 10, "low id"),
        (8, 1, 10, "high id"),
        (5, 1, 20, None),
        (9, None, 0, "no key"),
    ]
    states = create_df(spark, "id int, k int, t int, v string", *states)
    joined_df = as_of_join(events, states, ["k"], "t", "id")
    assert rows(joined_df, "id", "state.id", "state.v") == row_multiset(
        (1, None, None), (2, 8, "high id"), (3, 5, None), (4, None, None)
    )


@pytest.mark.parametrize(
    ("amount", "weights", "shares"),
    [
        ("1.00", ["1", "1", "1"], ["0.34", "0.33", "0.33"]),
        ("-0.05", ["1", "3", "3"], ["-0.01", "-0.02", "-0.02"]),
        ("0.00", ["5"], ["0.00"]),
        (
            "9999999999999999.99",
            ["9999999999999999.98", "0.01"],
            ["9999999999999999.98", "0.01"],
        ),
    ],
)
def test_allocated_shares_sum_exactly_to_amount(spark, amount, weights, shares):
    schema = "g int, id int, amount decimal(22,2), weight decimal(28,2)"
    df = create_df(
        spark, schema, *((0, i, amount, weight) for i, weight in enumerate(weights))
    )
    allocated_df = allocate(df, SmallGroups("g"), "amount", "weight", "id", "share")
    assert rows(allocated_df, "id", "share") == row_multiset(*enumerate(shares))
    assert sum(map(Decimal, shares)) == Decimal(amount)


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how, null_safe):
    join_key = F.expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 50 END")
    df = spark.range(3600).select(join_key.alias("k"), "id")
    lookup_df = create_df(
        spark, "k int, v string", (0, "a"), (0, "b"), (1, "c"), (None, "d"), (99, "e")
    )
    expected_df = (
        join_null_safe(df, lookup_df, ["k"], how)
        if null_safe
        else df.join(lookup_df, "k", how)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert rows(
            join_salted(df, lookup_df, ["k"], F.col("id"), how, null_safe)
        ) == rows(expected_df)
