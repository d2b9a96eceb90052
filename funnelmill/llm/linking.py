"""Link counts and near-duplicate clusters computed from cells of candidate items."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.frames import explode_parts, num_parts, materialize, with_row_ids
from funnelmill.operators.components import connected_components
from funnelmill.operators.joins import skew_join

# Takes a cell and two blocks of its members; returns a mask of the pairs linked in that cell.
Comparison = Callable[[pa.Scalar, pa.StructArray, pa.StructArray], np.ndarray]

# An edge list, as parallel arrays of endpoint indices.
Links = tuple[np.ndarray, np.ndarray]


def with_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` to `nodes`: the smallest `first_id` in each node's connected component."""
    labels = connected_components(edges, finish_below=0, stars=True)
    labelled = nodes.join(labels, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node"))
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(labelled, component_ids, "component").drop("component")


def _find_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given edges `src` to `dst`."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def to_star_edges(
    nodes: np.ndarray, copies: np.ndarray, links: Iterable[Links]
) -> np.ndarray:
    """Collapse links into (node, link count, root) rows, so tasks emit star edges, not every pair."""
    degrees = np.zeros(len(nodes))
    roots = np.arange(len(nodes))
    for src, dst in links:
        degrees += np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        roots = _find_roots(len(nodes), roots[src], roots[dst])[roots]
    return np.column_stack([nodes, degrees.astype(np.int64), nodes[roots]])[degrees > 0]


def _link_tile(tile: pa.StructScalar, compare: Comparison) -> np.ndarray:
    members = tile["members"].values
    nodes, copies, blocks = (
        members.field(name).to_numpy() for name in ("node", "copies", "block")
    )
    left, right = (
        np.flatnonzero(blocks == tile[side].as_py()) for side in ("low", "high")
    )
    if not len(left) or not len(right):
        return np.empty((0, 3), np.int64)
    is_linked = compare(tile["cell"], members.take(left), members.take(right))
    src, dst = np.nonzero(
        np.triu(is_linked, 1) if tile["low"] == tile["high"] else is_linked
    )
    return to_star_edges(nodes, copies, [(left[src], right[dst])])


def _build_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Build one row per pair of blocks in a cell, so that no task holds more than two blocks."""
    block_counts = (
        assignments.groupBy("cell")
        .count()
        .filter("count > 1")
        .select("cell", num_parts(F.col("count"), block_rows).alias("blocks"))
    )
    payload_cols = [
        name for name in assignments.columns if name not in ("cell", "node")
    ]
    return (
        skew_join(assignments, block_counts, "cell")
        .withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("other", explode_parts("blocks"))
        .groupBy(
            "cell",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
        )
        .agg(
            F.sort_array(
                F.collect_list(F.struct("node", "block", *payload_cols))
            ).alias("members")
        )
    )


def link_in_cells(
    df: DataFrame,
    identity: Column,
    place: Callable[[DataFrame], DataFrame],
    compare: Comparison,
    block_rows: int,
) -> DataFrame:
    """Add `n_links` (the number of other rows each row links to) and `component_id` to `df`.

    Exact duplicates link to each other and are collapsed into a single node before comparison.

    Args:
        df: Rows with `id` and `item`. Rows with a null `item` are never linked.
        identity: Compact deduplication key, equal if and only if the items are equal.
        place: Expands each (`node`, `copies`, `item`) row to one row per `cell` it is compared in.
        compare: Pairwise comparison. Must link a pair in only one of the cells they share.
        block_rows: Approximate number of cell members per block.
    """
    link_tile = partial(_link_tile, compare=compare)
    return link_in_tiles(
        df, identity, lambda nodes: _build_tiles(place(nodes), block_rows), link_tile
    )


def link_in_tiles(
    df: DataFrame,
    identity: Column,
    tiles_of: Callable[[DataFrame], DataFrame],
    link_tile: Callable[[pa.StructScalar], np.ndarray],
) -> DataFrame:
    """Like `link_in_cells`, but with a custom partitioning of the comparisons into tiles.

    Args:
        df: Rows with `id` and `item`. Rows with a null `item` are never linked.
        identity: Compact deduplication key, equal if and only if the items are equal.
        tiles_of: Converts (`node`, `copies`, `item`) rows into one row per tile.
        link_tile: Returns a tile's links in `to_star_edges` format. Must link a pair in only one tile.
    """
    keyed = df.withColumn("identity", F.when(F.col("item").isNotNull(), identity))
    deduplicated = (
        keyed.filter("identity IS NOT NULL")
        .groupBy("identity")
        .agg(
            F.count("*").alias("copies"),
            F.min("id").alias("first_id"),
            F.first("item").alias("item"),
        )
    )
    nodes = with_row_ids(deduplicated, "node")

    def link_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = np.concatenate(
                [link_tile(tile) for tile in batch.to_struct_array()]
            )
            yield pa.record_batch(list(edges.T), ["a", "gained", "b"])

    tiles = tiles_of(nodes.select("node", "copies", "item"))
    star_edges = materialize(
        tiles.mapInArrow(link_batches, "a long, gained long, b long")
    )
    link_counts = star_edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("gained").alias("gained")
    )
    node_results = (
        with_component_ids(nodes.drop("item"), star_edges.filter("a != b"))
        .join(link_counts, "node", "left")
        .selectExpr(
            "identity", "component_id", "copies - 1 + coalesce(gained, 0) AS n_links"
        )
    )
    return skew_join(
        keyed, node_results, "identity", "left", spread_nulls_by="id"
    ).select(
        *df.columns,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
