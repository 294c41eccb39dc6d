"""Tests comparing the skew-safe operators with brute-force results when one hot key has a third of the rows."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    lit,
    repeat,
    spark_partition_id,
    struct,
    when,
)

from ordertide.operators.components import connected_components
from ordertide.operators.frequent import find_frequent_values, hot_keys
from ordertide.operators.joins import fits_broadcast, lookup, prefilter, salted_join
from ordertide.operators.keyed import (
    first_per_key,
    first_per_new_key,
    last_per_key,
    exclude_known_keys,
)
from ordertide.operators.ordered import number_changes, running
from tests.builders import make_df, values

SKEWED_SCHEMA = "key string, position long, value long"


@pytest.fixture(scope="module")
def skewed():
    rng = random.Random(3)
    keys = ["hot"] * 12 + ["warm"] * 4 + [None] * 3 + [f"k{i}" for i in range(17)]
    positions = rng.sample(range(999), 600)
    return [
        (rng.choice(keys), position, rng.choice([1, 1, 1, 2, -3]))
        for position in positions
    ]


def sort_and_group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keyed_operators_preserve_full_rows_and_match_null_keys(spark):
    df = make_df(
        spark,
        SKEWED_SCHEMA,
        [("a", 2, 5), ("a", 1, None), (None, 4, 7), (None, 3, 8), ("b", 5, 9)],
    )
    assert values(first_per_key(df, ["key"], ["position"])) == [
        (None, 3, 8),
        ("a", 1, None),
        ("b", 5, 9),
    ]
    assert values(last_per_key(df, ["key"], ["position"])) == [
        (None, 4, 7),
        ("a", 2, 5),
        ("b", 5, 9),
    ]

    known_keys_df = make_df(spark, "key string", [(None,), ("b",), ("b",), ("c",)])
    assert values(first_per_new_key(df, known_keys_df, ["key"], ["position"])) == [
        ("a", 1, None)
    ]
    assert values(exclude_known_keys(df, known_keys_df, ["key"]), "position") == [1, 2]
    assert values(prefilter(df, known_keys_df), "position") == [3, 4, 5]


def test_running_aggregates_accumulate_across_partitions_of_a_key(
    big_data_spark, skewed
):
    value = col("value")
    result_df = running(
        make_df(big_data_spark, SKEWED_SCHEMA, skewed),
        ["key"],
        ["position"],
        sums={"total": value},
        minima={"least": value * col("position")},
        maxima={"most": value},
    )
    expected = []
    for group in sort_and_group_by_key(skewed):
        group_values = [row[2] for row in group]
        products = [row[1] * row[2] for row in group]
        expected += zip(
            *zip(*group),
            accumulate(group_values),
            accumulate(products, min),
            accumulate(group_values, max),
        )
    assert values(result_df) == expected


def test_global_ranking_avoids_single_partition(big_data_spark, skewed):
    ranked_df = running(
        make_df(big_data_spark, SKEWED_SCHEMA, skewed),
        [],
        [desc("position")],
        sums={"rank": lit(1)},
    )
    assert values(ranked_df, "rank", "position") == list(
        enumerate(sorted((row[1] for row in skewed), reverse=True), 1)
    )
    assert "SinglePartition" not in get_physical_plan(ranked_df)


@pytest.mark.parametrize("min_hot_rows", [1, 100, 10_000])
def test_change_numbering_is_independent_of_hot_key_threshold(
    big_data_spark, skewed, min_hot_rows
):
    df = make_df(big_data_spark, SKEWED_SCHEMA, skewed)
    expected = []
    for group in sort_and_group_by_key(skewed):
        group_values = [row[2] for row in group]
        change_counts = accumulate(
            (previous != current for previous, current in pairwise(group_values)),
            initial=0,
        )
        expected += zip(*zip(*group), [None, *group_values], change_counts)
    assert (
        values(
            number_changes(
                df, ["key"], ["position"], "value", min_hot_rows=min_hot_rows
            )
        )
        == expected
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(big_data_spark, skewed, how):
    df = make_df(big_data_spark, SKEWED_SCHEMA, skewed)
    lookup_df = make_df(
        big_data_spark,
        "key string, name string",
        [("hot", "H"), ("k1", None), (None, "N"), ("other", "O")],
    )
    assert values(salted_join(df, lookup_df, ["key"], how)) == values(
        df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(big_data_spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    df = big_data_spark.range(30_000).select("id", key)
    joined_df = lookup(df, big_data_spark.range(30_000).toDF("key"), ["key"], "inner")
    partition_sizes = values(joined_df.groupBy(spark_partition_id()).count(), "count")
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 8


def test_table_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    small_df = session.range(10).withColumn("text", lit("x"))
    assert fits_broadcast(small_df)
    assert not fits_broadcast(small_df.withColumn("text", repeat("text", 1000)))
    assert not fits_broadcast(small_df.withColumn("text", struct(repeat("text", 1000))))
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup(session.range(1000), small_df, ["id"])
    )


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    value = (
        when(col("id") % 10 == 0, -1).when(col("id") % 50 == 1, -2).otherwise(col("id"))
    )
    estimates = dict(
        values(
            find_frequent_values(spark.range(50_000), {"id": value}, 0.015),
            "value",
            "approx_count",
        )
    )
    assert estimates == {
        -1: pytest.approx(5000, abs=250),
        -2: pytest.approx(1000, abs=250),
    }


def test_uniformly_distributed_keys_are_not_hot(big_data_spark):
    assert hot_keys(big_data_spark.range(5000), ["id"]) == {}


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    chain_edges = list(pairwise(range(40)))
    star_edges = [(100, leaf) for leaf in range(101, 160)]
    cycle_edges = [(200, 201), (201, 202), (202, 200), (201, 200), (300, 300)]
    component_by_node = dict(
        values(
            connected_components(
                make_df(
                    spark,
                    "node long, other long",
                    chain_edges + star_edges + cycle_edges,
                )
            )
        )
    )
    assert set(component_by_node) == {*range(40), *range(100, 160), 200, 201, 202}
    assert sorted(Counter(component_by_node.values()).values()) == [3, 40, 60]
    assert all(
        node // 100 == component // 100 for node, component in component_by_node.items()
    )
