"""Test the generic operators against plain Python, using data spread across multiple partitions."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from routerisk.operators.components import connected_components
from routerisk.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    attach,
    checkpoint_and_check_size,
)
from routerisk.operators.ordering import running_totals, with_position, with_previous
from routerisk.operators.quantiles import exact_quantiles
from routerisk.sources.tables import create_local_dataframe
from tests.support import assert_same_rows, session_settings


@pytest.fixture(scope="module")
def events() -> list[tuple]:
    rng = random.Random(3)
    return [
        (rng.choice("hhhhhabcde"), seq, rng.randrange(5))
        for seq in rng.sample(range(600), 600)
    ]


@pytest.fixture
def event_table(spark, events):
    return create_local_dataframe(
        spark, events, {"key": "string", "turn": "bigint", "n": "bigint"}
    )


def test_positions_follow_sort_order_across_partitions(
    events, event_table, as_if_large
):
    expected = [
        (*row, position)
        for position, row in enumerate(
            sorted(events, key=lambda row: (-row[2], row[1]))
        )
    ]
    assert_same_rows(with_position(event_table, [F.desc("n"), "turn"]), expected)


def test_running_totals_carry_across_partitions(events, event_table, as_if_large):
    def cumulative_sum(key, max_seq):
        return sum(
            n for event_key, seq, n in events if event_key == key and seq <= max_seq
        )

    expected = [
        (key, seq, n, cumulative_sum(key, seq), cumulative_sum(key, 600))
        for key, seq, n in events
    ]
    assert_same_rows(running_totals(event_table, ["key"], ["turn"], "n"), expected)


def test_previous_values_carry_across_partitions(events, event_table, as_if_large):
    previous_by_key, expected = {}, []
    for key, seq, n in sorted(events):
        expected.append((key, seq, n, previous_by_key.get(key)))
        previous_by_key[key] = n
    assert_same_rows(
        with_previous(event_table, ["key"], ["turn"], "n", "before"), expected
    )


def test_quantiles_are_exact_for_ties_clusters_and_single_row_groups(
    spark, as_if_large
):
    rng = random.Random(5)
    groups = {
        "spread": [
            rng.lognormvariate(0, 9) * rng.choice([-1, 1, 1]) for _ in range(801)
        ],
        "one bucket": [1e6 + rng.random() for _ in range(500)],
        "ties": [0.1] * 5 + [0.4] * 3 + [0.9] * 2,
        "alone": [-7.0],
    }
    df = create_local_dataframe(
        spark,
        [(g, x) for g, values in groups.items() for x in values],
        {"g": "string", "x": "double"},
    )
    quantiles = {"lowest": 0.0, "median": 0.5, "q85": 0.85, "highest": 1.0}
    expected = [
        (g, len(values), *np.quantile(values, list(quantiles.values())).tolist())
        for g, values in groups.items()
    ]
    assert_same_rows(
        exact_quantiles(df, "g", "x", quantiles), expected, tolerance=1e-13
    )


def test_table_is_broadcast_only_below_size_limit(spark):
    df = spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    assert checkpoint_and_check_size(df)[1]
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: 5000}):
        assert not checkpoint_and_check_size(df)[1]
        assert checkpoint_and_check_size(df.select("id"))[1]


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_large_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, as_if_large, hot_key
):
    skewed_df = spark.range(6000, numPartitions=24).selectExpr(
        f"IF(id % 4 > 0, {hot_key}, id) AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    joined_rows = (
        attach(skewed_df, lookup_df, ["key"])
        .select("key", "value", F.spark_partition_id())
        .collect()
    )
    expected = [
        (key, -key if key is not None and key < 3000 else None)
        for (key,) in skewed_df.collect()
    ]
    assert_same_rows([row[:2] for row in joined_rows], expected)
    assert max(Counter(row[2] for row in joined_rows).values()) < 3000


def test_connected_components_of_long_chain_star_and_pair(spark):
    node_ids = random.Random(9).sample(range(1000), 200)
    chain = [(f"c{a}", f"c{b}") for a, b in zip(node_ids, node_ids[1:])]
    edges = [
        *chain,
        *(("s", f"s{n}") for n in range(50)),
        ("p1", "p2"),
        ("p2", "p1"),
        ("loop", "loop"),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_dataframe(spark, edges, {"a": "string", "b": "string"})
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(len, nodes_by_component.values())) == [2, 51, 200]
    assert all(
        {node[0] for node in nodes} == {component[0]}
        for component, nodes in nodes_by_component.items()
    )
