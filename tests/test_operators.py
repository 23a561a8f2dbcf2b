"""Tests for ordering, graph, column and constraint operators, using brute-force references where available."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from feedloom.operators import columns, constraints, graphs, ordering
from feedloom.operators.frames import split_into_ranges
from feedloom.operators.keyed import join_aggregate
from tests.support import make_df, get_executed_plan, rows


@pytest.fixture
def skewed(set_conf):
    """Return rows skewed toward one group. Disable AQE coalescing so the small input still spans several partitions."""
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(1)
    groups = ["hot"] * 12 + list("abcxyz")
    return [
        (rng.choice(groups), time, rng.choice([None, time]))
        for time in rng.sample(range(5000), 600)
    ]


def group_records(records):
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: -record[1]):
        groups[record[0]].append(record)
    return groups.values()


def test_skewed_group_is_split_across_partitions(skewed):
    partitioned_df = ordering._range_partition_and_sort(
        make_df("g string, time int, v int", skewed), ["g"], ["time"]
    )
    assert max(Counter(rows(partitioned_df, "_block")).values()) < len(skewed) / 4


def test_row_numbers_continue_across_partitions(skewed):
    numbered_df = ordering.with_row_number(
        make_df("g string, time int, v int", skewed), "n", ["g"], [F.desc("time")]
    )
    expected = {
        record[1]: number
        for group in group_records(skewed)
        for number, record in enumerate(group, 1)
    }
    assert rows(numbered_df, "time", "n") == sorted(expected.items())


def test_lag_crosses_partition_boundaries(skewed):
    input_df = make_df("g string, time int, v int", skewed)
    lagged_df = ordering.with_lag(
        input_df, "before", F.col("v"), ["g"], [F.desc("time")]
    )
    expected = {
        record[1]: previous
        for group in group_records(skewed)
        for record, previous in zip(group, [None, *(row[2] for row in group)])
    }
    assert rows(lagged_df, "time", "before") == sorted(expected.items())


def test_join_aggregate_uses_skew_join_when_too_large_to_broadcast(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "8k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    input_df = spark.range(30_000, numPartitions=8).selectExpr(
        "id", "IF(id < 20000, 0, id) AS key"
    )
    joined_df = join_aggregate(input_df, input_df.groupBy("key").count(), ["key"])
    assert Counter(row["count"] for row in joined_df.collect()) == {
        20_000: 20_000,
        1: 10_000,
    }
    assert "skew=true" in get_executed_plan(joined_df)


def test_split_into_ranges_preserves_all_rows_in_order():
    numbers = [(n // 3,) for n in range(90)]
    parts = [
        rows(part)
        for part in split_into_ranges(make_df("n bigint", numbers), F.col("n"), 3)
    ]
    assert sum(parts, []) == numbers
    assert all(parts)


def test_find_roots_matches_naive_parent_traversal():
    rng = random.Random(2)
    parents = {node: rng.choice([None, -1, *range(0, 200, 2)]) for node in range(200)}
    parents |= {node: node - 1 for node in range(1001, 1300)} | {
        2000: 2000,
        2001: 2002,
        2002: 2001,
        2003: 2002,
    }

    expected = []
    for node in sorted(parents):
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if len(path) <= len(parents):
            expected.append((node, parents[path[-1]], path[-1], len(path)))
    assert (
        rows(graphs.find_roots(make_df("node int, parent int", list(parents.items()))))
        == expected
    )


@pytest.mark.parametrize("extra_edges", [0, 25])
def test_find_reachable_nodes_matches_breadth_first_search(extra_edges):
    rng = random.Random(3)
    edges = {
        (rng.randrange(max(node - 4, 0), node), node)
        for node in range(1, 120)
        if node != 100
    }
    edges |= {(rng.randrange(120), rng.randrange(120)) for _ in range(extra_edges)} | {
        (200, 201),
        (201, 200),
        (30, 0),
    }
    seeds = {0, 60, 999}

    depths, frontier = {}, seeds
    for depth in range(1, len(edges)):
        frontier = {
            child
            for parent, child in edges
            if parent in frontier and child not in depths
        }
        depths |= dict.fromkeys(frontier, depth)
    reachable_df = graphs.find_reachable_nodes(
        make_df("parent int, node int", list(edges)),
        make_df("node int", [(seed,) for seed in seeds]),
    )
    assert rows(reachable_df) == sorted(depths.items())


def test_connected_components_match_naive_union_find():
    rng = random.Random(4)
    path = rng.sample(range(100), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(400, 440)),
        (700, 701),
        (701, 700),
    ]

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    expected = sorted((node, min(component)) for node, component in components.items())
    assert rows(graphs.connected_components(make_df("a int, b int", edges))) == expected


def test_page_rank_matches_power_iteration():
    rng = random.Random(5)
    weights = {
        (rng.choice([0, 0, rng.randrange(20)]), rng.randrange(5, 40)): rng.randint(1, 4)
        for _ in range(80)
    }
    nodes = {node for edge in weights for node in edge}
    out_weights = {
        node: sum(weight for (source, _), weight in weights.items() if source == node)
        for node in nodes
    }

    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}

    edges_df = make_df(
        "source int, target int, weight bigint",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks_df = graphs.page_rank(edges_df, iterations=4, damping=0.85, edges_per_slot=5)
    assert dict(rows(ranks_df, "node", "rank")) == pytest.approx(ranks, rel=1e-12)


def test_page_rank_does_not_broadcast_ranks(writes):
    edges_df = make_df(
        "source int, target int, weight bigint",
        [(node, (node * 3 + 1) % 20, 1) for node in range(20)],
    )
    ranks_df = graphs.page_rank(edges_df, iterations=2, damping=0.85)
    assert not any(
        "Broadcast" in plan
        for plan in [
            get_executed_plan(ranks_df),
            *(write_plan for write_plan, _ in writes),
        ]
    )


def test_columns_are_resolved_in_priority_order():
    specs = [
        columns.ColumnSpec("id", ("missing", "b", "a"), "string"),
        columns.ColumnSpec("count", ("a",), "int", default=0),
        columns.ColumnSpec("url", ("url",), "string", optional=True),
    ]
    assert rows(
        columns.resolve_columns(make_df("a int, b int", [(None, 2)]), specs)
    ) == [("2", 0, None)]


@pytest.mark.parametrize("name", ["a b", "a;drop", "1a", "", "a\n", "a..b", "`a`"])
def test_names_must_be_plain_identifiers(spark, name):
    with pytest.raises(ValueError, match="plain identifier"):
        columns.read_catalog_table(spark, name)
    with pytest.raises(ValueError, match="plain identifier"):
        columns.ColumnSpec("id", (name,), "string").resolve([name])


def test_constraints_count_violating_rows_not_distinct_keys():
    input_df = make_df("k int", [(1,), (1,), (1,), (2,), (None,)])
    violation_counts = {
        "check": constraints.check(input_df, F.col("k") > 1),
        "foreign": constraints.count_foreign_key_violations(
            input_df, ["k"], make_df("k int", [(1,), (1,)])
        ),
        "holds": constraints.check(input_df, F.col("k") > 0),
        "unique": constraints.unique(input_df, ["k"]),
    }
    expected = [
        ("check", 3, False),
        ("foreign", 1, False),
        ("holds", 0, True),
        ("unique", 2, False),
    ]
    assert rows(constraints.summarize_violations(violation_counts)) == expected
