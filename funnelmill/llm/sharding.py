"""Partition rows into shards of nearly equal byte size without splitting groups."""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.llm.frames import num_parts, materialize, with_row_ids
from funnelmill.operators.frames import union_by_name
from funnelmill.operators.joins import skew_join

_SIZE_CLASS_RATIO = 256
_ROWS_PER_NUMBERING_PART = 50_000


def largest_differencing(sizes: Sequence[int], loads: Sequence[int]) -> np.ndarray:
    """Return each item's shard using the Karmarkar-Karp method, given the current shard loads.

    Each item starts as its own partial partition, and `loads` forms one more. The two with the
    largest spread are merged, pairing the largest subset of one with the smallest of the other,
    until one remains. A partial partition stores its non-empty subsets as (sum, representative
    item), in descending order of sum.
    """
    num_shards, num_items = len(loads), len(sizes)
    parent = list(range(num_items + num_shards))

    def make_entry(subsets: list[tuple[int, int]]) -> tuple:
        subsets.sort(reverse=True)
        min_sum = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_sum - subsets[0][0], subsets[0][1], subsets

    heap = [make_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        make_entry([(load, num_items + shard) for shard, load in enumerate(loads)])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        first = heapq.heappop(heap)[2]
        second = heapq.heappop(heap)[2]
        overlap = max(len(first) + len(second) - num_shards, 0)
        merged = first[: len(first) - overlap] + second[: len(second) - overlap]
        for (a, a_item), (b, b_item) in zip(
            first[len(first) - overlap :], reversed(second)
        ):
            parent[min(a_item, b_item)] = max(a_item, b_item)
            merged.append((a + b, max(a_item, b_item)))
        heapq.heappush(heap, make_entry(merged))

    for item in reversed(range(num_items)):
        parent[item] = parent[parent[item]]
    return np.array(parent[:num_items], np.int32) - num_items


def _place(pooled: DataFrame, loads: list[int], unassigned_bytes: int) -> DataFrame:
    """Assign groups to shards, with each pool correcting its share of the imbalance in `loads`."""
    excess = [load - min(loads) for load in loads]

    def partition_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("size", "ascending"), ("draw", "ascending")])
        sizes = pool["size"].to_pylist()
        fraction = sum(sizes) / max(unassigned_bytes, 1)
        shard_ids = largest_differencing(
            sizes, [round(load * fraction) for load in excess]
        )
        return pool.select(["group", "size", "rows"]).append_column(
            "shard", pa.array(shard_ids)
        )

    schema = pooled.select("group", "size", "rows").schema.add("shard", "integer")
    return materialize(pooled.groupBy("pool").applyInArrow(partition_pool, schema))


def _assign_pools(groups: DataFrame, pool_groups: int) -> DataFrame:
    """Bucket similarly sized groups into pools so that no single group dominates its pool."""
    size_class = F.floor(F.log(float(_SIZE_CLASS_RATIO), F.greatest("size", F.lit(1))))
    binned = groups.withColumn("size_class", size_class)
    pools = binned.groupBy("size_class").agg(
        num_parts(F.count("*"), pool_groups).alias("pools")
    )
    # Safe to broadcast: 64-bit sizes span at most eight size classes.
    return binned.join(F.broadcast(pools), "size_class").select(
        *groups.columns, F.xxhash64("size_class", F.pmod("draw", "pools")).alias("pool")
    )


def _shard_groups(groups: DataFrame, num_shards: int, pool_groups: int) -> DataFrame:
    """Assign the largest groups, then the bulk in parallel, then the smallest to balance loads."""
    sort_key = F.struct("size", "draw")

    def get_cutoff(order: Column, agg_func) -> Column:
        cutoff = groups.orderBy(order).limit(pool_groups).agg(
            agg_func(sort_key)
        ).first()[0] or (0, 0)
        size, tiebreaker = (F.lit(value).cast("long") for value in cutoff)
        return F.struct(size.alias("size"), tiebreaker.alias("draw"))

    is_large = sort_key >= get_cutoff(sort_key.desc(), F.min)
    is_small = ~is_large & (sort_key <= get_cutoff(sort_key.asc(), F.max))
    phases = (
        groups.filter(is_large).withColumn("pool", F.lit("largest")),
        _assign_pools(groups.filter(~is_large & ~is_small), pool_groups),
        groups.filter(is_small).withColumn("pool", F.lit("smallest")),
    )
    loads, assignments = [0] * num_shards, []
    for pooled in phases:
        assignments.append(
            _place(pooled, loads, pooled.agg(F.sum("size")).first()[0] or 0)
        )
        added_bytes = dict(assignments[-1].groupBy("shard").sum("size").collect())
        loads = [load + added_bytes.get(shard, 0) for shard, load in enumerate(loads)]
    return union_by_name(assignments)


def _with_slots(rows: DataFrame, max_shard_rows: int) -> DataFrame:
    """Number each shard's rows by sub-partition, since a whole shard is too large for one task."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_per_shard = max(
        math.ceil(max_shard_rows / _ROWS_PER_NUMBERING_PART), shuffle_partitions
    )
    rows = materialize(
        rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts_per_shard)))
    )
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("part"))
    offsets = (
        rows.groupBy("shard", "part")
        .count()
        .select("shard", "part", (running_count - F.col("count")).alias("first"))
    )
    row_number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("row"))
    return rows.join(offsets, ["shard", "part"]).withColumn(
        "slot", F.col("first") + row_number - 1
    )


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    pool_groups: int = 8192,
) -> DataFrame:
    """Assign each row a `shard` in [0, num_shards) and a contiguous, zero-based `slot` within it.

    Sizes are aggregated per group before any shuffle, so groups can be arbitrarily skewed. A group
    larger than the average shard gets its own shard, and the other groups are balanced across the
    rest. Every row is assigned, including duplicates. Existing `shard` and `slot` columns are
    replaced, and empty input produces empty output.

    Args:
        rows: The DataFrame to shard. All its columns are shuffled twice, so keep it narrow.
        num_shards: The number of shards.
        size: The row size in bytes; null counts as 0.
        group: The grouping key. Rows with the same key, including null, go to the same shard.
        pool_groups: The approximate number of groups one task partitions at a time. Keep it well
            above `num_shards`.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    payload = F.struct(
        *(rows[f"`{name}`"] for name in rows.drop("shard", "slot").columns)
    )
    size = F.coalesce(size, F.lit(0)).cast("long")
    sized = with_row_ids(
        rows.select(payload.alias("kept"), group.alias("group"), size.alias("size")),
        "row",
    )
    groups = sized.groupBy("group").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    assignments = _shard_groups(
        materialize(groups.withColumn("draw", F.xxhash64("group"))),
        num_shards,
        pool_groups,
    )
    counts = assignments.groupBy("shard").agg(F.sum("rows").alias("rows"))
    sharded = skew_join(
        sized, assignments.select("group", "shard"), "group", nulls_match=True
    )
    numbered = _with_slots(
        sharded.drop("group", "size"), counts.agg(F.max("rows")).first()[0] or 0
    )
    return numbered.select("kept.*", "shard", "slot")
