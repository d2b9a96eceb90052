"""Tests that the largest differencing method balances shards without splitting groups."""

import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from funnelmill.llm.queries import document_shards
from funnelmill.llm.sharding import assign_shards, largest_differencing
from funnelmill.operators.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, make_edge_case_rows, with_conflicting_columns


def compute_total_loads(sizes, loads) -> list[int]:
    added_loads = np.bincount(largest_differencing(sizes, loads), sizes, len(loads))
    return sorted(map(int, added_loads + loads))


def get_shard_loads(assignments, key: str) -> list[int]:
    """Return sorted shard sizes in bytes, asserting contiguous slots and one shard per group."""
    rows_by_shard = defaultdict(list)
    shard_by_key = {}
    for row in assignments:
        rows_by_shard[row.shard].append(row)
        assert shard_by_key.setdefault(row[key], row.shard) == row.shard
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return sorted(sum(row.size or 0 for row in rows) for rows in rows_by_shard.values())


def collect_shard_assignments(spark, rows, num_shards: int, **options) -> list:
    df = with_conflicting_columns(create_local_df(spark, rows, "key long, size long"))
    df = df.withColumn("slot", F.lit("old"))
    return assign_shards(
        df, num_shards, F.col("size"), F.col("key"), **options
    ).collect()


def test_differencing_beats_greedy_assignment_on_textbook_cases():
    assert compute_total_loads([8, 7, 6, 5, 4], [0, 0]) == [14, 16]
    assert compute_total_loads([5, 5, 5, 4, 4, 3, 3, 1], [0, 0, 0]) == [9, 10, 11]
    assert compute_total_loads([3, 2, 1], [0, 6]) == [6, 6]


@given(st.integers(0, 40), st.integers(1, 6), st.integers(0, 999))
def test_loads_match_reference_differencing(num_items, num_shards, seed):
    sizes = random.Random(seed).sample(range(10**12), num_items)
    tuples = [[0] * num_shards] + [[0] * (num_shards - 1) + [size] for size in sizes]
    while len(tuples) > 1:
        *tuples, second, first = sorted(tuples, key=lambda sums: sums[-1] - sums[0])
        tuples.append(sorted(map(sum, zip(first, reversed(second)))))
    assert compute_total_loads(sizes, [0] * num_shards) == tuples[0]


def test_multiple_pools_balance_skewed_groups_and_isolate_oversized_group(spark):
    rng = random.Random(0)
    rows = [(key, int(rng.lognormvariate(6, 1))) for key in range(3000)]
    rows += [(None, 700)] * 1500 + [(-1, 1000)] * 200 + [(-2, None), (-3, 0)]
    assignments = collect_shard_assignments(spark, rows, 8, pool_groups=300)
    assert_same_rows([row[:2] for row in assignments], rows)
    *others, largest = get_shard_loads(assignments, "key")
    assert largest == 700 * 1500 and len(others) == 7 and others[-1] - others[0] <= 20
    assert {row.group for row in assignments} == {"clash"}


def test_empty_input_returns_no_rows(spark):
    assert collect_shard_assignments(spark, [], 3) == []


def test_document_shards_computes_sizes_and_colocates_duplicates(
    spark, sample_texts, tmp_path
):
    rows = [*sample_texts.items(), *make_edge_case_rows(10**6)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assignments = document_shards(spark, str(tmp_path)).collect()
    payloads = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(i, len(text) + 16, zlib.crc32(text), "bytes") for i, text in payloads]
    assert_same_rows([row[:4] for row in assignments], expected)
    loads = get_shard_loads(assignments, "text_crc32")
    assert len(loads) == 40 and loads[-3] < 1.002 * loads[0]
