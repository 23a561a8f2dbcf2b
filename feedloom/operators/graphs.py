"""Graph algorithms implemented as joins over edge lists.

Nodes may be of any orderable type. Adjacency lists are never collected into a single row, so a
high-degree node is only a skewed join key, which adaptive query execution (AQE) splits. Each iteration is
materialized to the shared scratch directory, which truncates the lineage and tolerates executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.frames import (
    cached,
    materialize,
    materialize_and_measure,
    union_all,
)
from feedloom.operators.keyed import join_aggregate

# With three pointer jumps between materializations, each pass multiplies the path length by four.
_JUMPS_PER_PASS = 3
_BUCKETS_PER_TASK = 2


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unfinished path with the known path from its end node."""
    # Finished paths share a few roots, so join them on their own node instead to avoid skew.
    keyed_paths = paths.selectExpr("*", "IF(finished, node, top) AS probe")
    is_complete = "finished OR onward IS NULL"
    return keyed_paths.join(known_paths, "probe", "left").selectExpr(
        "node",
        f"IF({is_complete}, top, onward.top) AS top",
        f"IF({is_complete}, branch, onward.branch) AS branch",
        f"IF({is_complete}, depth, depth + onward.depth) AS depth",
        f"{is_complete} OR onward.finished AS finished",
    )


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Find each node's root by following parent links (`node`, `parent`; one row per node).

    Returns `node`; `top`, the root (the first ancestor with no link of its own, possibly null); `branch`, the
    last node before the root; and `depth`, the number of links followed. Nodes whose path leads into a cycle
    have no root and are omitted. Pointer jumping keeps the number of passes logarithmic in the depth.
    """
    paths = parent_links.selectExpr(
        "node",
        "parent AS top",
        "node AS branch",
        "1L AS depth",
        "parent IS NULL AS finished",
    )
    finished_paths = []
    while True:
        known_paths = union_all([paths, *finished_paths]).selectExpr(
            "node AS probe", "struct(top, branch, depth, finished) AS onward"
        )
        for _ in range(_JUMPS_PER_PASS):
            paths = _extend_paths(paths, known_paths)
        paths, counts = materialize_and_measure(
            paths, all=F.count("*"), finished=F.count_if("finished")
        )
        finished_paths.append(paths.filter("finished"))
        # Every pass finishes at least the shortest remaining acyclic path. If none finished, only cycles remain.
        if counts["finished"] in (0, counts["all"]):
            return union_all(finished_paths).drop("finished")
        paths = paths.filter("NOT finished")


def _compute_shortest_distances(
    initial_distances: DataFrame, edges: DataFrame
) -> DataFrame:
    """Compute shortest distances (`node`, `depth`) from the initial ones over (`parent`, `node`, `length`) edges."""
    frontier = initial_distances
    distances = initial_distances.limit(0)
    while True:
        candidates = edges.join(
            frontier.withColumnRenamed("node", "parent"), "parent"
        ).selectExpr(
            "node", "depth + length AS depth", "CAST(NULL AS bigint) AS before"
        )
        min_distances = (
            candidates.unionByName(
                distances.selectExpr("node", "depth", "depth AS before")
            )
            .groupBy("node")
            .agg(F.min("depth").alias("depth"), F.min("before").alias("before"))
            .selectExpr("node", "depth", "depth IS DISTINCT FROM before AS improved")
        )
        distances, counts = materialize_and_measure(
            min_distances, improved=F.count_if("improved")
        )
        if not counts["improved"]:
            return initial_distances.unionByName(distances.drop("improved"))
        frontier = distances.filter("improved")


def find_reachable_nodes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Find the nodes reachable from the seeds over distinct (`parent`, `node`) edges, with their minimum depth.

    Returns `node` and `depth`; a seed is included only if an edge leads back to it. Breadth-first search
    would need one pass per level. Threads are nearly trees, so `find_roots` collapses chains of single-parent
    nodes onto their nearest non-chain ancestor, and only the few nodes with multiple parents are searched.
    """
    flagged_edges = join_aggregate(
        edges,
        seeds.distinct().selectExpr("node AS parent", "true AS seeded"),
        ["parent"],
        "left",
    )
    nodes, counts = materialize_and_measure(
        flagged_edges.groupBy("node").agg(
            F.min("parent").alias("parent"),
            F.when(F.bool_or("seeded"), "first")
            .when(F.count("*") == 1, "chain")
            .otherwise("junction")
            .alias("role"),
        ),
        junctions=F.count_if(F.col("role") == "junction"),
    )
    chains = find_roots(nodes.filter("role = 'chain'")).selectExpr(
        "node", "top", "depth AS below_top"
    )
    root_depths = nodes.filter("role = 'first'").selectExpr("node", "1L AS depth")
    if counts["junctions"]:
        contracted_edges = (
            edges.join(nodes.filter("role = 'junction'"), "node", "left_semi")
            .join(chains.withColumnRenamed("node", "parent"), "parent", "left")
            .selectExpr(
                "coalesce(top, parent) AS parent",
                "node",
                "coalesce(below_top, 0) + 1 AS length",
            )
        )
        root_depths = _compute_shortest_distances(
            root_depths, materialize(contracted_edges)
        )
    reachable_chains = chains.join(root_depths.withColumnRenamed("node", "top"), "top")
    return root_depths.unionByName(
        reachable_chains.selectExpr("node", "depth + below_top AS depth")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected (`a`, `b`) edges with its `component`, the smallest node connected to it.

    Each node with a smaller neighbour points to the smallest one, and each resulting tree is contracted to
    its root. This repeats until no edges remain, which takes a logarithmic number of contractions.
    """

    def normalize_edges(raw_edges: DataFrame) -> tuple[DataFrame, int]:
        canonical_edges = (
            raw_edges.filter("a != b")
            .selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
            .distinct()
        )
        materialized_edges, counts = materialize_and_measure(
            canonical_edges, edges=F.count("*")
        )
        return materialized_edges, counts["edges"]

    remaining_edges, edge_count = normalize_edges(edges)
    parent_links = [remaining_edges.limit(0).selectExpr("a AS node", "b AS parent")]
    while edge_count:
        trees = find_roots(
            materialize(
                remaining_edges.groupBy(F.col("a").alias("node")).agg(
                    F.min("b").alias("parent")
                )
            )
        )
        parent_links.append(trees.selectExpr("node", "top AS parent"))
        for endpoint in ("a", "b"):
            roots = trees.selectExpr(f"node AS {endpoint}", "top")
            remaining_edges = (
                remaining_edges.join(roots, endpoint, "left")
                .withColumn(endpoint, F.coalesce("top", endpoint))
                .drop("top")
            )
        remaining_edges, edge_count = normalize_edges(remaining_edges)
    members = find_roots(union_all(parent_links)).selectExpr("node", "top AS component")
    return members.unionByName(
        members.selectExpr("component AS node", "component").distinct()
    )


def _compute_transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute the `share` of a node's rank sent to each `target`, salting high-degree nodes' edges by `slot`."""
    out_edges = edges.join(
        nodes.withColumnRenamed("node", "source").hint("merge"), "source"
    ).selectExpr(
        "source AS node",
        "pmod(xxhash64(target), slots) AS slot",
        "target",
        "weight / weight_out AS share",
        "0L AS slots",
    )
    # A zero-weight self-loop carries every node and its slot count into the next iteration.
    return out_edges.unionByName(
        nodes.selectExpr("node", "0L AS slot", "node AS target", "0D AS share", "slots")
    )


def page_rank(
    edges: DataFrame, iterations: int, damping: float, edges_per_slot: int = 100_000
) -> DataFrame:
    """Compute weighted PageRank over distinct (`source`, `target`, `weight`) edges.

    Returns `node`, `weight_out`, `weight_in` and `rank`. Ranks are initialized uniformly and sum to 1; the
    rank of a dangling node (no outgoing edges) is distributed evenly across all nodes. Edges are partitioned
    once, with salting to handle skew, so each iteration shuffles only the ranks. Ranks are not broadcast,
    because that would route all of them through the driver on every iteration.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, NULL, target, NULL, weight) AS (node, sent, received)"
    )
    nodes, counts = materialize_and_measure(
        endpoints.groupBy("node").agg(
            F.expr("coalesce(sum(sent), 0) AS weight_out"),
            F.expr("coalesce(sum(received), 0) AS weight_in"),
            F.expr("count(sent) AS edges_out"),
            F.expr(f"count(sent) DIV {edges_per_slot} + 1 AS slots"),
        ),
        nodes=F.count("*"),
        edges=F.sum("edges_out"),
    )
    num_nodes = max(counts["nodes"], 1)
    num_partitions = (counts["edges"] or 0) // (_BUCKETS_PER_TASK * edges_per_slot) + 1
    ranks = nodes.select("node", "slots", F.lit(1 / num_nodes).alias("rank"))
    salted_key = ["node", "slot"]
    with cached(
        materialize(_compute_transition_probabilities(edges, nodes))
        .repartition(num_partitions, *salted_key)
        .sortWithinPartitions(salted_key)
    ) as transitions:
        for _ in range(iterations):
            salted_ranks = ranks.selectExpr(
                "node", "explode(sequence(0, slots - 1)) AS slot", "rank"
            )
            contributions = transitions.join(salted_ranks.hint("merge"), salted_key)
            inflows, totals = materialize_and_measure(
                contributions.groupBy("target").agg(
                    F.expr("sum(share * rank) AS inflow"), F.expr("max(slots) AS slots")
                ),
                flowed=F.sum("inflow"),
            )
            # Redistribute the rank lost to dangling nodes and damping evenly across all nodes.
            base_rank = (1 - damping * (totals["flowed"] or 0)) / num_nodes
            ranks = inflows.selectExpr(
                "target AS node",
                "slots",
                f"{base_rank!r}D + {damping!r}D * inflow AS rank",
            )
    return nodes.join(ranks.hint("merge"), "node").select(
        "node", "weight_out", "weight_in", "rank"
    )
