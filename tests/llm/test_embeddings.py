"""Tests that embedding deduplication counts each similar pair once, with no false positives."""

import numpy as np
import pytest

from funnelmill.llm.embeddings import dedupe_embeddings
from funnelmill.llm.kmeans import CellConfig, assign_cells
from funnelmill.llm.queries import embedding_duplicates
from funnelmill.operators.frames import create_local_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import brute_force_components, with_conflicting_columns
from tests.measuring import work_of


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "vec_id long, embedding array<double>")
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_links_pairs_just_above_threshold_but_not_below(spark):
    rng = np.random.default_rng(0)
    vectors = unit(rng.normal(size=(1500, 64)))
    orthogonal = rng.normal(size=(1500, 64))
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    cosines = np.where(np.arange(1500) < 1000, 0.950001, 0.949999)[:, None]
    neighbors = 3 * (cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal)
    rows = list(enumerate(np.vstack([vectors, neighbors]).tolist()))
    actual = dedupe_embeddings(
        make_embeddings_df(spark, rows), cells=CellConfig(rows=16)
    ).collect()
    duplicates = [row for row in actual if not row.kept]
    assert len(actual) == 3000 and len(duplicates) == 1000
    assert all(row.component_id == row.vec_id - 1500 < 1000 for row in duplicates)
    assert sum(row.n_links for row in actual) == 2 * len(duplicates)


def test_cluster_of_near_and_exact_duplicates_matches_brute_force_across_blocks(spark):
    rng = np.random.default_rng(1)
    cluster = np.ones(16) + rng.normal(0, 0.21, (150, 16))
    vectors = np.vstack([cluster, cluster[[0] * 200], rng.normal(size=(100, 16))])
    ids = rng.permutation(len(vectors)).tolist()
    cosines = unit(vectors) @ unit(vectors).T
    expected = brute_force_components(ids, lambda a, b: cosines[a, b] >= 0.95)
    cells = CellConfig(rows=64, fan_out=4)
    result_df = dedupe_embeddings(
        make_embeddings_df(spark, zip(ids, vectors.tolist())),
        0.95,
        cells,
        block_rows=40,
    )
    assert_same_rows(
        result_df,
        [(i, n, min_id, i == min_id) for i, (n, min_id) in zip(ids, expected)],
    )


def assert_all_links_are_counted(
    spark, vectors: np.ndarray, threshold: float, cells: CellConfig
):
    result_df = dedupe_embeddings(
        make_embeddings_df(spark, enumerate(vectors.tolist())), threshold, cells
    )
    link_counts = (unit(vectors) @ unit(vectors).T >= threshold).sum(axis=1) - 1
    assert dict(result_df["vec_id", "n_links"].collect()) == dict(
        enumerate(link_counts.tolist())
    )


@pytest.mark.parametrize("noise", [0.1, 0.25])
def test_cluster_much_larger_than_cell_size_keeps_all_links(spark, noise):
    rng = np.random.default_rng(3)
    vectors = np.vstack(
        [1 + rng.normal(0, noise, (800, 64)), rng.normal(size=(800, 64))]
    )
    assert_all_links_are_counted(spark, vectors, 0.95, CellConfig(rows=16))


@pytest.mark.parametrize("threshold", [0.95, 0.7])
def test_links_across_multilevel_cell_boundaries_are_counted_once(spark, threshold):
    vectors = np.random.default_rng(4).normal(size=(2000, 5))
    assert_all_links_are_counted(
        spark, vectors, threshold, CellConfig(rows=8, fan_out=12)
    )


@pytest.mark.parametrize("threshold", [0.95, -0.2])
def test_links_across_many_blocks_are_counted_once(spark, threshold):
    vectors = np.random.default_rng(5).normal(size=(600, 6))
    cosines = unit(vectors) @ unit(vectors).T
    ids = list(range(600))
    expected = brute_force_components(ids, lambda a, b: cosines[a, b] >= threshold)
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    result_df = dedupe_embeddings(
        embeddings_df, threshold, CellConfig(rows=8), block_rows=8
    )
    assert_same_rows(
        result_df,
        [(i, n, min_id, i == min_id) for i, (n, min_id) in zip(ids, expected)],
    )


def test_uniform_vectors_are_not_shuffled_to_every_probed_cell(spark):
    vectors = np.random.default_rng(6).normal(size=(4000, 64))
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    with work_of(spark) as metrics:
        assert (
            dedupe_embeddings(embeddings_df, cells=CellConfig(rows=16))
            .filter("kept")
            .count()
            == 4000
        )
    assert vectors.nbytes < metrics.shuffled_bytes < 10 * vectors.nbytes


def test_oversized_cells_are_split_recursively(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 8)).tolist()
    nodes_df = create_local_df(
        spark, enumerate(vectors), "node long, item array<double>"
    )
    cells_df = assign_cells(
        nodes_df, CellConfig(rows=16, fan_out=6, sample_rows=300), 0.95
    )
    sizes = [
        size
        for _, size in cells_df.filter("NOT is_guest").groupBy("cell").count().collect()
    ]
    assert sum(sizes) == 2000 and max(sizes) <= 128


def test_invalid_vectors_are_unlinked_and_null_or_duplicate_ids_are_handled(spark):
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ] * 2
    linked = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e290]),
        (None, [1e-300, 0.0]),
    ]
    isolated = [
        (22, [1.0, 0.0, 0.0]),
        (23, [-1.0, 0.0]),
        (24, [1.0] * 5000),
        (None, None),
    ]
    assert_same_rows(
        dedupe_embeddings(
            make_embeddings_df(spark, [*enumerate(invalid), *linked, *isolated])
        ),
        [(i, 0, i, True) for i in [*range(12), 22, 23, 24]]
        + [
            (20, 3, 20, True),
            (20, 3, 20, True),
            (21, 3, 20, False),
            (None, 3, 20, False),
        ]
        + [(None, 0, None, False)],
    )


def test_empty_input_returns_no_rows(spark):
    assert dedupe_embeddings(make_embeddings_df(spark, [])).collect() == []


def test_sample_link_counts_match_brute_force(spark, sample):
    rows = spark.read.parquet(f"{sample}/embeddings.parquet").collect()
    vectors = unit(np.array([row.embedding for row in rows]))
    link_counts = dict(
        zip((row.vec_id for row in rows), (vectors @ vectors.T >= 0.95).sum(axis=1) - 1)
    )
    assert (
        dict(embedding_duplicates(spark, sample)["vec_id", "n_links"].collect())
        == link_counts
    )
