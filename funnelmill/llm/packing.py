"""Packing pieces of documents into as few fixed-length sequences as possible."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelmill.llm.frames import (
    explode_parts,
    bind_group_function,
    materialize,
    with_row_ids,
)
from funnelmill.llm.genetic import Island

_POPULATION_SCHEMA = (
    "pool long, island long, sizes array<int>, packings binary, cost double"
)


@dataclass(frozen=True)
class EvolutionConfig:
    """How hard the genetic algorithm works.

    Attributes:
        pool_pieces: About how many pieces are packed together. Each pool may waste one sequence.
        islands: The populations per pool; each evolves in a group of its own.
        epochs: The number of shuffles. Between two, each island sends its best to the next island.
        population: The packings that an island keeps.
        children: The packings that an island breeds per epoch.
        seed: Fixes the random choices.
    """

    pool_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    population: int = 4
    children: int = 12
    seed: int = 0


def _gene_dtype(pieces: int) -> np.dtype:
    return np.min_scalar_type(pieces)


def _evolve_island(
    arrivals: pa.Table, capacity: int, plan: EvolutionConfig, epoch: int
) -> pa.Table:
    """Evolve one island. Its population stays, and a copy of its best moves along the ring."""
    pool = arrivals["pool"][0].as_py()
    number = arrivals["island"][0].as_py()
    sizes = arrivals["sizes"][0].values.to_numpy()
    island = Island(
        sizes, capacity, np.random.default_rng([plan.seed, pool, number, epoch])
    )
    arrived = b"".join(sorted(arrivals["packings"].to_pylist()))
    genes = np.frombuffer(arrived, _gene_dtype(len(sizes)))
    packings = list(genes.astype(np.int64).reshape(-1, len(sizes)))
    packings = island.evolve(
        packings or island.founders(plan.population), plan.population, plan.children
    )
    stored = np.array(packings, genes.dtype)
    return pa.table(
        {
            "pool": [pool, pool],
            "island": [number, (number + 1) % plan.islands],
            "sizes": [sizes, sizes],
            "packings": [stored.tobytes(), stored[0].tobytes()],
            "cost": [island.cost(packings[0])] * 2,
        }
    )


def _select_best_packing(populations: pa.Table) -> pa.Table:
    best = populations.sort_by([("cost", "ascending"), ("packings", "ascending")])
    count = len(best["sizes"][0])
    bins = np.frombuffer(best["packings"][0].as_py(), _gene_dtype(count), count)
    return pa.table({"pool": best["pool"][:1], "bins": [bins.astype(np.int32)]})


def _optimize_packings(
    pools: DataFrame, capacity: int, plan: EvolutionConfig
) -> DataFrame:
    """For each `pool`, the `bins` of its members."""
    populations = pools.select(
        "pool",
        explode_parts(F.lit(plan.islands)).alias("island"),
        F.col("members.length").cast("array<int>").alias("sizes"),
        F.lit(b"").alias("packings"),
    )
    for epoch in range(plan.epochs):
        evolve = bind_group_function(_evolve_island, capacity, plan, epoch)
        populations = populations.groupBy("pool", "island").applyInArrow(
            evolve, _POPULATION_SCHEMA
        )
    return populations.groupBy("pool").applyInArrow(
        _select_best_packing, "pool long, bins array<int>"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, plan: EvolutionConfig = EvolutionConfig()
) -> DataFrame:
    """`pieces` with the `sequence_id` of each and its `offset` there, gapless from 0.

    Pieces are dealt at random into pools of bounded size, so copies and large sources spread like
    any other rows. Each pool is packed by a grouping genetic algorithm, on islands that see only
    the lengths. The result is never worse than best-fit decreasing on the same pools.

    Every row is placed once, repeated rows and nulls in other columns included; a null `length`
    counts as 0. A length outside 0 to `capacity` raises `ValueError`. Columns with the names of
    the new ones are replaced, and no rows give no rows.
    """
    rows = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece"),
        F.coalesce("length", F.lit(0)).cast("long").alias("length"),
    )
    rows = with_row_ids(rows, "row")
    is_short = F.col("length") < capacity
    short, misfits = rows.agg(
        F.count_if(is_short), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if misfits:
        raise ValueError(f"{misfits} pieces don't fit a sequence of {capacity} tokens")

    pool = F.pmod(F.xxhash64("row"), F.lit(max(math.ceil(short / plan.pool_pieces), 1)))
    members = F.sort_array(F.collect_list(F.struct("length", "row")), asc=False)
    pools = materialize(
        rows.filter(is_short).groupBy(pool.alias("pool")).agg(members.alias("members"))
    )

    in_bin = Window.partitionBy("pool", "bins").orderBy(F.desc("members"))
    seats = (
        pools.join(_optimize_packings(pools, capacity, plan), "pool")
        .select("pool", F.inline(F.arrays_zip("members", "bins")))
        .select(
            "members.row",
            F.first("members.row").over(in_bin).alias("sequence_id"),
            (F.sum("members.length").over(in_bin) - F.col("members.length")).alias(
                "offset"
            ),
        )
    )
    return rows.join(seats, "row", "left").select(
        "piece.*",
        F.coalesce("sequence_id", "row").alias("sequence_id"),
        F.coalesce("offset", F.lit(0)).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """One row per sequence: its `length` and `ids`, and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    joined = F.aggregate(
        "pieces.ids", F.lit(b""), lambda before, ids: F.concat(before, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            joined.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
