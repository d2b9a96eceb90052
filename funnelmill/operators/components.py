"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.operators.frames import create_local_df
from funnelmill.operators.joins import skew_join
from funnelmill.storage.scratch import pin, pinning_steps


def _pick_random_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest seeded hash among itself and its neighbours."""
    neighbours = edges.selectExpr("a AS node", "b AS other").union(
        edges.select("b", "a")
    )
    node_rank, neighbour_rank = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "other")
    )
    return neighbours.groupBy("node").agg(
        F.min(F.least(node_rank, neighbour_rank))["id"].alias("leader")
    )


def _pick_star_centers(edges: DataFrame) -> DataFrame:
    """Map each node to its smallest out-neighbour, or to itself if it has no outgoing edges."""
    out_neighbours = edges.selectExpr("a AS node", "b").union(
        edges.selectExpr("b", "NULL")
    )
    return out_neighbours.groupBy("node").agg(
        F.coalesce(F.min("b"), "node").alias("leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    for endpoint in ("a", "b"):
        joined = skew_join(
            edges, representatives.withColumnRenamed("node", endpoint), endpoint
        )
        edges = joined.drop(endpoint).withColumnRenamed("leader", endpoint)
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _run_union_find(edges: DataFrame) -> DataFrame:
    """Find each node's representative with union-find on the driver. The graph must be small."""
    parents = {}

    def find_root(node):
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for a, b in edges.collect():
        parents[find_root(a)] = find_root(b)
    schema = edges.toDF("node", "leader").schema
    return create_local_df(
        edges.sparkSession, [(node, find_root(node)) for node in parents], schema
    )


def connected_components(
    edges: DataFrame, finish_below: int = 20_000, stars: bool = False
) -> DataFrame:
    """Label each `node` with its `component`, identified by one of that component's nodes.

    Each iteration merges nodes into their neighbours, shrinking the graph by a constant factor.
    Even a long chain needs only logarithmically many iterations on progressively smaller tables,
    and a high-degree node's edges are only combined through partial aggregation.

    Args:
        edges: The undirected edges (`a`, `b`) of the graph.
        finish_below: Edge count below which to finish in memory on the driver, since overhead
            would dominate further iterations. With 0, no edges are collected to the driver.
        stars: Whether the edges mostly point from a leaf `a` to a hub `b`. If so, the first
            iteration contracts along them, which saves iterations without changing the components.
    """
    mappings: list[DataFrame] = []
    with pinning_steps() as pin_step:
        remaining_edges = pin_step(edges.select("a", "b"))
        while not mappings or remaining_edges.count() >= max(finish_below, 1):
            use_star_centers = stars and not mappings
            mappings.append(
                pin(
                    _pick_star_centers(remaining_edges)
                    if use_star_centers
                    else _pick_random_representatives(remaining_edges, len(mappings))
                )
            )
            remaining_edges = pin_step(_contract_edges(remaining_edges, mappings[-1]))
        labels = _run_union_find(remaining_edges) if finish_below else mappings.pop()

    for mapping in reversed(mappings):
        final_labels = labels.selectExpr("node AS leader", "leader AS final")
        labels = skew_join(mapping, final_labels, "leader", "left").select(
            "node", F.coalesce("final", "leader").alias("leader")
        )
    return labels.withColumnRenamed("leader", "component")
