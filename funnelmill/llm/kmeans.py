"""Hierarchical spherical k-means partitioning, where the number of cells scales with the data."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.frames import (
    explode_parts,
    num_parts,
    bind_group_function,
    materialize,
)
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.joins import skew_join

_ASSIGN_BATCH_ROWS = 4096
_CELL_SPLIT_FACTOR = 8
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CellConfig:
    """Settings for partitioning vectors into cells.

    Attributes:
        rows: Target vectors per centroid. A cell with over eight times as many is split again.
        fan_out: Maximum number of centroids per split.
        sample_rows: Maximum vectors sampled per cell to fit centroids. All vectors are assigned.
        iterations: Number of iterations of Lloyd's algorithm.
    """

    rows: int = 256
    fan_out: int = 256
    sample_rows: int = 16_384
    iterations: int = 10


def normalize_vectors(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix of L2-normalized rows. Vectors must be non-zero and of equal dimension."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, k: int, iterations: int) -> np.ndarray:
    """Fit up to `k` unit centroids to `points`, which must be unit vectors in random order."""
    centroids = points[:k].copy()
    for _ in range(iterations):
        nearest = (points @ centroids.T).argmax(axis=1)
        sums = np.column_stack(
            [np.bincount(nearest, coords, len(centroids)) for coords in points.T]
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _fit_centroids(sample: pa.Table, cells: CellConfig, threshold: float) -> pa.Table:
    points = normalize_vectors(
        sample.sort_by("draw")["item"][: cells.sample_rows].combine_chunks()
    )
    k = min(math.ceil(sample["size"][0].as_py() / cells.rows), cells.fan_out)
    centroids = spherical_kmeans(points.astype(np.float32), k, cells.iterations)
    # Drop near-duplicate centroids. They would split a group of near-duplicate vectors, which
    # would then all be replicated to each other's cells.
    centroids = centroids[~np.triu(centroids @ centroids.T >= threshold, 1).any(axis=0)]
    return sample.select(["cell", "parts"])[:1].append_column(
        "centroids", [[centroids.tobytes()]]
    )


def _assign_to_children(
    members: pa.Table, centroid_table: pa.Table, threshold: float, guests: bool
) -> pa.Table:
    """Assign each member to its nearest `child` cell, and optionally replicate it to nearby ones.

    With `guests`, replicas (`is_guest`) are added wherever a similar pair could otherwise be missed.
    Two similar primary members of different children lie on opposite sides of the hyperplane
    bisecting their centroids, so one is within half the threshold angle of it and is replicated to
    the other's cell. Nothing is replicated to reach an existing replica, so a replica must itself
    be copied across every such hyperplane within the full threshold angle.
    """
    assignments = members.select(["node", "cell", "size"])
    if not len(members):
        assignments = assignments.append_column("child", pa.array([], pa.int64()))
        return assignments.append_column("is_guest", members["is_guest"])
    points = normalize_vectors(members["item"].combine_chunks())
    centroids = np.frombuffer(centroid_table["centroids"][0].as_py(), np.float32)
    centroids = centroids.astype(np.float64).reshape(-1, points.shape[1])
    sq_norms = (centroids**2).sum(axis=1)
    distances = np.sqrt(
        np.maximum(sq_norms[:, None] + sq_norms - 2 * centroids @ centroids.T, 0)
    )
    cosines = points @ centroids.T
    nearest = cosines.argmax(axis=1)
    cosine_gaps = cosines.max(axis=1, keepdims=True) - cosines
    was_replica = members["is_guest"].to_numpy()
    angle = math.acos(np.clip(threshold, -1, 1))
    margins = np.sin(np.where(was_replica, min(angle, math.pi / 2), angle / 2))
    rows, children = np.arange(len(points)), nearest
    if guests:
        rows, children = np.nonzero(
            cosine_gaps <= margins[:, None] * distances[nearest] + _ROUNDING_TOLERANCE
        )
    assignments = assignments.take(rows).append_column("child", pa.array(children))
    return assignments.append_column(
        "is_guest", pa.array(was_replica[rows] | (children != nearest[rows]))
    )


def _split_cells(
    members: DataFrame, cells: CellConfig, threshold: float, guests: bool
) -> DataFrame:
    """Fit centroids for each cell and return one row per member and assigned `child` cell."""
    centroids = (
        members.filter("NOT is_guest")
        .withColumn("draw", F.xxhash64("cell", "item"))
        .filter(F.pmod("draw", "size") < cells.sample_rows)
        .groupBy("cell")
        .applyInArrow(
            bind_group_function(_fit_centroids, cells, threshold),
            "cell long, parts int, centroids binary",
        )
        .withColumn("part", explode_parts("parts"))
    )
    salted = members.withColumn("part", F.pmod(F.hash("node"), "parts"))
    cogrouped = salted.groupBy("cell", "part").cogroup(
        centroids.groupBy("cell", "part")
    )
    return cogrouped.applyInArrow(
        lambda left, right: _assign_to_children(left, right, threshold, guests),
        "node long, cell long, size long, child long, is_guest boolean",
    )


def assign_cells(
    vectors: DataFrame, cells: CellConfig, threshold: float, guests: bool = True
) -> DataFrame:
    """Assign each node's `item` vector to cells, returning (`node`, `cell`, `is_guest`) rows.

    Each vector has exactly one primary cell and may be replicated (`is_guest`) to any number of
    others. If two vectors have a cosine similarity of at least `threshold`, at least one is assigned
    to the other's primary cell. The replica count can grow quadratically with the number of vectors;
    with `guests=False`, only primary assignments are returned.

    Vectors of the same dimension start in the same cell. A cell with too many primary members is
    split again unless it holds most of its parent's, meaning they are too close to separate.
    """
    members = vectors.selectExpr(
        "node",
        "bigint(size(item)) AS cell",
        "false AS is_guest",
        "bigint(NULL) AS parent_size",
    )
    size = F.col("size")
    parent_size = F.col("parent_size")
    needs_split = parent_size.isNull() | (size > _CELL_SPLIT_FACTOR * cells.rows) & (
        size < 0.75 * parent_size
    )
    leaves = []
    while True:
        cell_sizes = members.groupBy("cell", "parent_size").agg(
            F.count_if(~F.col("is_guest")).alias("size"),
            num_parts(F.count("*"), _ASSIGN_BATCH_ROWS).alias("parts"),
        )
        cells_to_split = materialize(cell_sizes.filter(needs_split).drop("parent_size"))
        members = members.drop("parent_size")
        if cells_to_split.isEmpty():
            return union_by_name([*leaves, members])
        leaves.append(skew_join(members, cells_to_split, "cell", "left_anti"))
        to_reassign = skew_join(members, cells_to_split, "cell").join(
            vectors.select("node", "item"), "node"
        )
        members = materialize(
            _split_cells(to_reassign, cells, threshold, guests).selectExpr(
                "node",
                "xxhash64(cell, child) AS cell",
                "is_guest",
                "size AS parent_size",
            )
        )
