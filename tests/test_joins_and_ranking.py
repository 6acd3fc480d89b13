"""Test that salted joins and partitioned running totals match their unoptimized equivalents."""

import collections
import random

import pytest
from pyspark.sql import functions as F

from starsift.functions.columns import parse_sort_keys
from starsift.operators import joins, ranking
from starsift.operators.split import Split
from starsift.sources import sizing
from tests.support import assert_same_rows, get_physical_plan, rows_of


@pytest.fixture(scope="module")
def left(frame):
    keys = (
        ["both"] * 9
        + ["left"] * 7
        + ["only left"] * 5
        + [None] * 5
        + ["right", "ghost", "calm"]
    )
    return frame(
        [(key, index % 2) for index, key in enumerate(keys)], "key string, a int"
    )


@pytest.fixture(scope="module")
def right(frame):
    keys = (
        ["both"] * 6
        + ["right"] * 7
        + ["only right"] * 5
        + [None] * 4
        + ["left", "calm"]
    )
    return frame(
        [(key, index % 3) for index, key in enumerate(keys)], "key string, b int"
    )


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_salting_both_sides_matches_unsalted_join_even_with_absent_hot_keys(
    left, right, how
):
    left_hot = {"both": 3, "left": 4, "only left": 2, "only right": 2, None: 3}
    right_hot = {"both": 2, "right": 5, "only right": 3, "ghost": 4, None: 2}
    salted = joins.salted_join(left, right, "key", how, left_hot, right_hot)
    assert_same_rows(salted, left.join(right, "key", how).toArrow())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_table_lookup_salts_instead_of_broadcasting(left, right, at_scale, how):
    lookup_df = right.groupBy("key").count()
    result = joins.lookup(left, lookup_df, "key", how)
    assert "SortMergeJoin" in get_physical_plan(
        result
    ) and "_left_salt" in get_physical_plan(result)
    assert_same_rows(result, left.join(lookup_df, "key", how).toArrow())


def test_lookup_broadcasts_small_table_unless_broadcast_is_disabled(
    left, right, configure
):
    lookup_df = right.groupBy("key").count()
    assert "BroadcastHashJoin" in get_physical_plan(
        joins.lookup(left, lookup_df, "key")
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert "Broadcast" not in get_physical_plan(joins.lookup(left, lookup_df, "key"))


@pytest.mark.parametrize(("keep", "how"), [(True, "semi"), (False, "anti")])
def test_filter_by_keys_broadcasts_small_key_set_from_large_input(
    left, right, configure, keep, how
):
    configure(
        {sizing.SMALL_INPUT_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "0"}
    )
    result = joins.filter_by_keys(left, right.select("key").distinct(), "key", keep)
    assert "BroadcastHashJoin" in get_physical_plan(result)
    assert_same_rows(result, left.join(right, "key", how).toArrow())


def test_hot_key_is_spread_across_partitions(spark, at_scale, configure):
    configure({joins.HOT_KEY_SETTING: "1000"})
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(60_000, numPartitions=24).select(key)
    lookup_df = spark.range(60_000).toDF("key")
    assert list(joins.hot_keys(skewed_df, "key")) == [0]
    for salted in (
        joins.lookup(skewed_df, lookup_df, "key"),
        joins.salted_repartition(skewed_df, "key"),
    ):
        partition_sizes = [
            count
            for _, count in rows_of(salted.groupBy(F.spark_partition_id()).count())
        ]
        assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 12_000


def test_salted_join_rejects_unsafe_join_type(left, right):
    with pytest.raises(ValueError, match="anti"):
        joins.salted_join(left, right, "key", "anti", right_hot={"right": 2})


def test_running_totals_accumulate_across_partitions(frame, at_scale):
    rng = random.Random(1)
    rows = [(rng.choice("aaab"), index, rng.randint(0, 9)) for index in range(300)]
    df = frame(rng.sample(rows, len(rows)), "part string, place int, n long")
    result = ranking.running_totals(
        df, parse_sort_keys("-place"), {"seen": F.col("n")}, ["part"]
    )

    group_totals, expected = collections.Counter(), []
    for group_key, position, n in reversed(rows):
        group_totals[group_key] += n
        expected.append((group_key, position, n, group_totals[group_key]))
    assert_same_rows(result, [(*row, group_totals[row[0]]) for row in expected])


def test_ranks_put_nulls_last_in_both_directions(frame):
    df = frame([(None,), (2,), (1,)], "n int")
    assert_same_rows(
        ranking.with_rank(df, parse_sort_keys("n")), [(1, 1), (2, 2), (None, 3)]
    )
    assert_same_rows(ranking.top_k(df, parse_sort_keys("-n"), 2), [(1, 2), (2, 1)])


def test_top_k_ranks_all_rows_when_k_exceeds_row_count(frame, at_scale):
    df = frame([(n,) for n in range(8)], "n int")
    assert_same_rows(
        ranking.top_k(df, parse_sort_keys("n"), 10), [(n + 1, n) for n in range(8)]
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(sizing.collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3"):
        sizing.collect_at_most(spark.range(4), 3, "rows")


def test_input_of_unknown_size_is_not_small(spark, frame):
    assert sizing.is_small(frame([(1,)], "n int"))
    assert not sizing.is_small(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "n int")
    )


def test_splits_are_disjoint_complete_and_independent_of_partitioning(frame):
    df = frame(
        [(f"r{n}",) for n in range(1000)] + [(None,), ("r1",)], "review_id string"
    )
    split = Split(seed=7, train_share=0.7)
    train, test = map(rows_of, split.train_test(df))
    assert_same_rows(train + test, df)
    assert not set(train) & set(test) and 650 < len(train) < 750
    assert_same_rows(split.train_test(df.repartition(5))[0], train)
    assert_same_rows(sum(map(rows_of, split.fit_validation(df)), []), train)
    assert set(rows_of(Split(seed=8, train_share=0.7).train_test(df)[0])) != set(train)
    with pytest.raises(ValueError, match="percentage"):
        Split(train_share=0.805)
