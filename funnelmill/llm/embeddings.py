"""Semantic deduplication by cosine similarity of embeddings (Abbas et al., SemDeDup, 2023)."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.arrays import run_start_mask
from funnelmill.llm.frames import num_parts, materialize
from funnelmill.llm.kmeans import CellConfig, assign_cells, normalize_vectors
from funnelmill.llm.linking import Links, link_in_tiles, to_star_edges
from funnelmill.operators.joins import skew_join

# Target bundle size in blocks and in vector components; the smaller limit applies.
_BUNDLE_BLOCKS = 16
_BUNDLE_COMPONENTS = 1 << 21

# Bounds are computed in single precision, so widen them by a margin well above the rounding error.
_TOLERANCE = 1e-3


def _bundle_pairs(
    nodes: DataFrame, cells: CellConfig, threshold: float, block_rows: int
) -> DataFrame:
    """Return all pairs of cell bundles. Bundles are materialized once and paired on read."""
    home_cells = assign_cells(nodes, cells, threshold, guests=False).select(
        "node", "cell"
    )
    block_counts = home_cells.groupBy("cell").agg(
        num_parts(F.count("*"), block_rows).alias("blocks")
    )
    block_id = F.xxhash64("cell", F.pmod(F.hash("node"), "blocks")).alias("block")
    node_blocks = skew_join(home_cells, block_counts, "cell").select("node", block_id)

    with_length = nodes.withColumn("length", F.size("item"))
    row_count = F.count("*")
    n_bundles = F.greatest(
        num_parts(row_count, _BUNDLE_BLOCKS * block_rows),
        num_parts(row_count * F.col("length"), _BUNDLE_COMPONENTS),
    )
    members = F.sort_array(F.collect_list(F.struct("block", "node", "copies", "item")))
    bundles = materialize(
        with_length.join(node_blocks, "node")
        .join(
            F.broadcast(with_length.groupBy("length").agg(n_bundles.alias("bundles"))),
            "length",
        )
        .withColumn("bundle", F.pmod("block", "bundles"))
        .repartition("length", "bundle")
        .groupBy("length", "bundle")
        .agg(members.alias("members"))
    )
    other_bundles = bundles.toDF("other_length", "other_bundle", "others").hint(
        "shuffle_replicate_nl"
    )
    return bundles.join(
        other_bundles, F.expr("length = other_length AND bundle <= other_bundle")
    )


class _Bundle:
    """The unit vectors of a bundle, grouped into blocks that each belong to a single cell."""

    def __init__(self, members: pa.StructArray):
        is_start = run_start_mask(members.field("block").to_numpy())
        self.block = np.cumsum(is_start) - 1
        self.offsets = np.append(np.flatnonzero(is_start), len(members))
        self.points = normalize_vectors(members.field("item"))
        self.rough = self.points.astype(np.float32)
        sums = np.array(
            [block.sum(axis=0) for block in np.split(self.rough, self.offsets[1:-1])]
        )
        self.centroids = sums / np.maximum(
            np.linalg.norm(sums, axis=1, keepdims=True), _TOLERANCE
        )
        self.at_home = np.einsum("ij,ij->i", self.rough, self.centroids[self.block])
        # Dot products of (leading components, tail norm) are upper bounds on cosine similarity.
        head, tail = np.hsplit(self.rough, [3 * self.rough.shape[1] // 8])
        self.outlines = np.column_stack(
            [head, np.sqrt(np.einsum("ij,ij->i", tail, tail))]
        )

    def guests_from(self, other: "_Bundle", threshold: float) -> np.ndarray:
        """Return a (block, vector) mask of the vectors in `other` that must probe each block.

        Two matching vectors are at most the threshold's chord length apart. At least one is thus
        across, or within half a chord of, the hyperplane midway between their block centroids.
        """
        half_chord = math.sqrt(max(1 - threshold, 0) / 2)
        distances = np.array(
            [
                np.linalg.norm(other.centroids - centroid, axis=1)
                for centroid in self.centroids
            ]
        )
        margins = other.at_home - self.centroids @ other.rough.T
        return margins <= np.repeat(
            half_chord * distances + _TOLERANCE, np.diff(other.offsets), axis=1
        )

    def links_with(
        self, other: "_Bundle", probe_mask: np.ndarray, threshold: float
    ) -> Iterator[Links]:
        """Yield index pairs of block members and probes from `other` that meet the threshold."""
        for start, end, is_probe in zip(self.offsets, self.offsets[1:], probe_mask):
            probes = np.flatnonzero(is_probe)
            batch_size = max(1, _BUNDLE_COMPONENTS // 2 // (end - start))
            for batch_start in range(0, len(probes), batch_size):
                candidates = probes[batch_start : batch_start + batch_size]
                upper_bounds = self.outlines[start:end] @ other.outlines[candidates].T
                candidates = candidates[
                    upper_bounds.max(axis=0) >= threshold - _TOLERANCE
                ]
                a, b = np.nonzero(
                    self.points[start:end] @ other.points[candidates].T >= threshold
                )
                if len(a):
                    yield start + a, candidates[b]


def _links_within(bundle: _Bundle, threshold: float) -> Iterator[Links]:
    """Yield links within a bundle, keeping a pair found twice only in the lower index's block."""
    probe_mask = bundle.guests_from(bundle, threshold)
    for a, b in bundle.links_with(bundle, probe_mask, threshold):
        keep_mask = (a < b) | (a > b) & ~probe_mask[bundle.block[b], a]
        yield a[keep_mask], b[keep_mask]


def _links_between(left: _Bundle, right: _Bundle, threshold: float) -> Iterator[Links]:
    """Yield links across bundles. `left` is indexed first and emits pairs found by both sides."""
    left_probe_mask = left.guests_from(right, threshold)
    for a, b in left.links_with(right, left_probe_mask, threshold):
        yield a, len(left.points) + b
    for b, a in right.links_with(left, right.guests_from(left, threshold), threshold):
        keep_mask = ~left_probe_mask[left.block[a], b]
        yield a[keep_mask], len(left.points) + b[keep_mask]


def _link_bundles(pair: pa.StructScalar, threshold: float) -> np.ndarray:
    if pair["bundle"] == pair["other_bundle"]:
        sides, find_links = [pair["members"].values], _links_within
    else:
        sides, find_links = [
            pair["members"].values,
            pair["others"].values,
        ], _links_between
    nodes, copies = (
        np.concatenate([side.field(name).to_numpy() for side in sides])
        for name in ("node", "copies")
    )
    return to_star_edges(nodes, copies, find_links(*map(_Bundle, sides), threshold))


def dedupe_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    cells: CellConfig = CellConfig(),
    block_rows: int = 1024,
) -> DataFrame:
    """Link vectors with cosine similarity >= `threshold` and keep one per connected component.

    Spherical k-means assigns each vector a home cell. The vector also probes every other cell whose
    boundary is close enough to allow a match. Cells are compared block by block using
    double-precision matrix products, so there are no false positives or false negatives; the cells
    only affect performance. Probes are computed inside the comparison task, so disk usage is linear
    in the input size.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked directly),
    `component_id` (the smallest id in the component) and `kept` (whether `vec_id` is that id).
    Null, empty and zero vectors, and those with a null or non-finite element, are never linked.
    Vectors of different lengths are not linked to each other. Duplicate rows are linked like any
    identical vectors and get the same result. A row with a null id can be linked but is never kept.
    Other columns are ignored, and empty input produces empty output.

    Args:
        vectors: DataFrame with `vec_id` and `embedding` columns.
        threshold: Minimum cosine similarity for a link; must be below 1.
        cells: Configuration of the k-means cells.
        block_rows: Approximate number of vectors on one side of a matrix product.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("embedding", lambda value: value != 0)
    item = F.when(is_valid, F.col("embedding")).alias("item")
    linked = link_in_tiles(
        vectors.select(F.col("vec_id").alias("id"), item),
        identity=F.array(F.xxhash64("item"), F.xxhash64(F.lit(1), "item")),
        tiles_of=partial(
            _bundle_pairs, cells=cells, threshold=threshold, block_rows=block_rows
        ),
        link_tile=partial(_link_bundles, threshold=threshold),
    )
    return linked.selectExpr(
        "id AS vec_id",
        "n_links",
        "component_id",
        "coalesce(id = component_id, false) AS kept",
    )
