"""Test the skew-aware operators against pure Python reference implementations."""

from bisect import bisect
from collections import Counter
from itertools import groupby
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from feedweir.operators import pruning, skew
from feedweir.operators.components import find_connected_components
from feedweir.operators.ordering import SkewAwareWindow, number_rows
from feedweir.operators.skew import HOT_KEY_SETTING, build_hot_key_filter, salted_join
from tests.helpers import collect_multiset, create_df, settings, collect_tuples

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
WINDOW_SPILL_CONF = {
    "spark.sql.windowExec.buffer.in.memory.threshold": "2",
    "spark.sql.windowExec.buffer.spill.threshold": "10",
}


def generate_skewed_sequences(seed):
    """Generate rows for two hot keys (one null) and a few small keys, with long runs of null values."""
    rng = Random(seed)
    rows_per_key = {"hot": 120, None: 60, "a": 1, "b": 2, "c": 3}
    rows = [
        (key, position, rng.choice([None, -1, 1, 2]) if position % 90 < 20 else None)
        for key, row_count in rows_per_key.items()
        for position in range(row_count)
    ]
    return rng.sample(rows, len(rows))


def compute_reference_scan(rows):
    for key in {key for key, _, _ in rows}:
        values = [
            value for _, value in sorted(row[1:] for row in rows if row[0] == key)
        ]
        for position, value in enumerate(values):
            preceding = [v for v in values[:position] if v is not None]
            following = [v for v in values[position + 1 :] if v is not None]
            running_values = preceding + [value] * (value is not None)
            neighbours = preceding[-1] if preceding else None, (
                following[0] if following else None
            )
            run_number = len(list(groupby(values[: position + 1])))
            yield key, position, *neighbours, sum(running_values), max(
                running_values, default=None
            ), run_number


def get_max_partition_fraction(df):
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize(
    "changed",
    [
        pytest.param({}, id="sliced"),
        pytest.param({HOT_KEY_SETTING: "1000"}, id="whole"),
        pytest.param(WINDOW_SPILL_CONF, id="sliced and spilled"),
    ],
)
def test_skew_aware_window_matches_reference_scan(spark, hot_keys, changed):
    rows = generate_skewed_sequences(1)
    value_col = col("value")
    duplicated_df = create_df(
        spark, "key string, place int, value long", rows + rows[:40]
    )
    with settings(spark, changed):
        result_df = (
            SkewAwareWindow.of(duplicated_df, ["key"], ["place"], distinct=True)
            .with_previous("before", value_col)
            .with_next("after", value_col)
            .with_running_total("total", value_col)
            .with_running_max("highest", value_col)
            .with_stretches(["value"])
            .rows()
        )
    columns = ["key", "place", "before", "after", "total", "highest", "stretch_no"]
    assert collect_multiset(result_df, *columns) == Counter(
        compute_reference_scan(rows)
    )


def test_global_descending_window_is_distributed_across_partitions(spark, hot_keys):
    window = SkewAwareWindow.of(spark.range(400), [], [desc("id")])
    result_df = window.with_running_total("rank", lit(1)).rows()
    assert dict(collect_tuples(result_df)) == {n: 400 - n for n in range(400)}
    assert get_max_partition_fraction(result_df) < 0.4


def test_row_numbers_are_consecutive_and_independent_of_partitioning(spark, hot_keys):
    names = [None, "", "B", "a", "～", "🌱", *map(str, range(200))]
    expected = dict(zip([None, *sorted(names[1:])], range(2**40 + 1, 2**41)))
    for num_partitions in (1, 7):
        df = create_df(spark, "name string", [(name,) for name in names]).repartition(
            num_partitions
        )
        numbered_df = number_rows(df, ["name"], "number", after=2**40)
        assert dict(collect_tuples(numbered_df)) == expected
        assert get_max_partition_fraction(numbered_df) < 0.4


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(300_000).selectExpr("if(id % 3 = 0, -1, id) AS key", "id")
    with settings(spark, {HOT_KEY_SETTING: "10000"}):
        assert collect_tuples(
            df.where(build_hot_key_filter(df, ["key"])).select("key").distinct()
        ) == [(-1,)]
        assert build_hot_key_filter(df, ["id"]) is None


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, hot_keys, how):
    keys = [1] * 50 + [2] * 30 + [None] * 20 + [3, 4, 5]
    skewed_df = create_df(spark, "key long, n int", list(zip(keys, range(200))))
    lookup_df = create_df(
        spark, "key int, label string", list(zip([1, 1, 3, None, 9], "abcde"))
    )
    assert collect_multiset(
        salted_join(skewed_df, lookup_df, ["key"], how)
    ) == collect_multiset(skewed_df.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, hot_keys):
    skewed_df = spark.range(2000).selectExpr("id div 1900 AS key", "id")
    lookup_df = spark.range(2).toDF("key")
    with settings(spark, NO_BROADCAST_CONF):
        assert get_max_partition_fraction(skewed_df.join(lookup_df, "key")) > 0.9
        assert (
            get_max_partition_fraction(salted_join(skewed_df, lookup_df, ["key"])) < 0.5
        )


def test_salted_join_rejects_outer_join_on_replicated_side(spark):
    with pytest.raises(ValueError):
        salted_join(spark.range(1), spark.range(1), ["id"], "full_outer")


@pytest.mark.parametrize(
    "batch, kept",
    [([], []), ([-1, None, 7, 7], [-1, 7]), ([1, 3, 5, 5], [1, 2, 3, 4, 5])],
)
def test_pruning_filter_uses_exact_values_or_falls_back_to_range(
    spark, monkeypatch, batch, kept
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 3)
    prune = pruning.build_pruning_filter(
        create_df(spark, "id long", [(n,) for n in batch]), "id"
    )
    assert [row.id for row in prune(spark.range(-9, 9)).collect()] == kept


@pytest.mark.parametrize("starts", [[], [0], [-(2**63), -2, 0, 1, 2**63 - 1]])
def test_range_index_matches_bisect(spark, starts):
    indexed_df = spark.range(-4, 4).select(pruning.range_index(starts, col("id")))
    assert [index for (index,) in indexed_df.collect()] == [
        bisect(starts, n) for n in range(-4, 4)
    ]


def test_connected_components_of_chain_star_and_cycle(spark, hot_keys):
    chain = Random(2).sample(range(-20, 100), 120)
    components = [chain, [150, *range(200, 240), 101], [300, 301, 302]]
    edges = list(zip(chain, chain[1:])) + [(150, n) for n in components[1]]
    edges += [(300, 301), (301, 302), (302, 300), (301, 300), (400, 400), (401, None)]
    roots_df = find_connected_components(
        create_df(spark, "a long, b long", edges), "a", "b"
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_multiset(roots_df) == Counter(expected)
