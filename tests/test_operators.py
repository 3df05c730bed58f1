"""Test the generic operators against plain Python reference results, with and without hot keys."""

import statistics
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from pawledger.operators.components import connected_components
from pawledger.operators.dedup import deduplicate_keep_first, last_per_key
from pawledger.operators.joins import HOT_KEY_ROWS_SETTING, find_hot_keys, join_lookup
from pawledger.operators.ordered import scan_in_order
from pawledger.operators.ranking import (
    lower_percentile,
    median,
    top_k_per_group,
    with_positions,
    with_positions_in_slices,
)
from pawledger.sources.tables import literal_table
from tests.building import values
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def skewed_rows():
    rng = Random(1)
    keys = [rng.choice(["hot", None, str(rng.randrange(50))]) for _ in range(600)]
    return [(key, position, rng.randrange(-5, 9)) for position, key in enumerate(keys)]


@pytest.fixture
def skewed(spark, skewed_rows, set_option):
    set_option(HOT_KEY_ROWS_SETTING, 50)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    return literal_table(
        spark,
        Random(2).sample(skewed_rows, 600),
        "key string, position int, amount int",
    )


def group_by_key(rows):
    return {
        key: [row for row in rows if row[0] == key] for key in {row[0] for row in rows}
    }


def test_deduplication_keeps_first_or_last_row_per_key(skewed, skewed_rows):
    groups = group_by_key(skewed_rows).values()
    deduplicated_df = deduplicate_keep_first(skewed, "KEY", ["position"])
    assert_same_rows(
        deduplicated_df.collect(), [(*group[0], len(group) - 1) for group in groups]
    )
    assert_same_rows(
        last_per_key(skewed, ["key"], ["position"]).collect(),
        [group[-1] for group in groups],
    )


def test_deduplication_is_noop_when_key_column_is_missing(skewed):
    assert deduplicate_keep_first(skewed, "desertionno", ["position"]) is skewed


def test_hot_keys_include_null(skewed):
    assert values(find_hot_keys(skewed, ["key"])) == [(None,), ("hot",)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join(spark, skewed, skewed_rows, how):
    names = {None: "none", "1": "one", "unused": "never"}
    lookup_df = literal_table(spark, list(names.items()), "key string, name string")
    expected = [
        (*row, names.get(row[0]))
        for row in skewed_rows
        if how == "left" or row[0] in names
    ]
    assert_same_rows(join_lookup(skewed, lookup_df, ["key"], how).collect(), expected)


def test_lookup_join_keeps_hot_key_spread_across_partitions(spark, skewed):
    joined_df = join_lookup(
        skewed, literal_table(spark, [("hot",)], "key string"), ["key"]
    )
    assert (
        joined_df.select(spark_partition_id()).distinct().count()
        >= skewed.rdd.getNumPartitions()
    )


def test_lag_lead_and_running_sum_span_hot_key_partitions(skewed, skewed_rows):
    def add_window_columns(df, scan):
        return scan.running_sum(
            scan.neighbours(df, col("amount")), "total", col("amount")
        )

    expected = []
    for group in group_by_key(skewed_rows).values():
        amounts = [row[2] for row in group]
        window_values = zip([None, *amounts], [*amounts[1:], None], accumulate(amounts))
        expected += [row + extra for row, extra in zip(group, window_values)]
    actual = (
        scan_in_order(skewed, ["key"], ["position"], add_window_columns)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:-1] for row in actual], expected)
    assert len({row.task for row in actual if row.key == "hot"}) > 1


def test_top_k_per_group(skewed, skewed_rows):
    expected = [
        (*row, rank)
        for group in group_by_key(skewed_rows).values()
        for rank, row in enumerate(group[:2], start=1)
    ]
    assert_same_rows(
        top_k_per_group(skewed, ["key"], ["position"], 2).collect(), expected
    )


@pytest.mark.parametrize("place", [with_positions, with_positions_in_slices])
def test_histogram_percentiles_are_exact(skewed, skewed_rows, place):
    histogram_df = place(
        skewed.groupBy("key", "amount").count(), ["key"], "amount", "count"
    )
    actual_df = histogram_df.groupBy("key").agg(
        median("amount"), lower_percentile("amount", 90)
    )
    amounts_by_key = {
        key: sorted(row[2] for row in group)
        for key, group in group_by_key(skewed_rows).items()
    }
    expected = [
        (key, float(statistics.median(a)), a[(9 * len(a) - 1) // 10])
        for key, a in amounts_by_key.items()
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(3)
    chain = list(pairwise(range(200)))
    star = [(1_500, leaf) for leaf in range(1_000, 2_000) if leaf != 1_500]
    random_edges = [tuple(rng.sample(range(3_000, 3_300), 2)) for _ in range(160)]
    components: dict[int, set[int]] = {}
    for a, b in chain + star + random_edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    edges_df = literal_table(
        spark,
        [*chain, *star, *random_edges, *chain[:5], (-1, -1), (-2, None)],
        "a int, b int",
    )
    expected = [
        (node, min(component), len(component)) for node, component in components.items()
    ]
    assert_same_rows(
        connected_components(edges_df)
        .select("node", "component", "component_size")
        .collect(),
        expected,
    )
