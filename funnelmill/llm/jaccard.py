"""An exact self-join of documents on the Jaccard similarity of their word shingles.

The inverted index is partitioned into *cells* of bounded size, each built and searched in one task.

1. Identical sets are deduplicated into one node. Sets with too many unshared shingles to meet the
   threshold are pruned.
2. Two similar sets must share one of their rarest shingles, their *prefix*. Sets are assigned to
   cells by the *anchor* of their prefix: the most central set among those that share it.
3. Each cell is queried by its own members and by its anchor. This connects a cluster of near
   duplicates with work linear in its size, regardless of how many cells it spans.
4. Sets that share a prefix shingle but are not yet connected probe each other's cells.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelmill.llm.arrays import mix64, run_indices
from funnelmill.llm.divide_skip import InvertedLists
from funnelmill.llm.frames import (
    explode_parts,
    num_parts,
    bind_group_function,
    materialize,
    with_row_ids,
)
from funnelmill.llm.linking import with_component_ids
from funnelmill.llm.shingles import shingle_profiles
from funnelmill.operators.dedupe import keep_first
from funnelmill.operators.joins import skew_join

# Every query scans all members of its cell, so limit the row count as well as the token count.
_CELL_ROWS = 512


class _SearchOptions(NamedTuple):
    """The `jaccard_components` options that control the search."""

    threshold: Fraction
    cell_tokens: int
    count_links: bool


def _parity_bitmaps(sets: list[np.ndarray], counts: np.ndarray) -> np.ndarray:
    """Build bitmaps whose Hamming distance lower-bounds that of the sets (Sandes et al., 2020)."""
    words = int(counts.mean()) // 32 + 1
    bits = mix64(np.concatenate(sets).view(np.uint64)) % np.uint64(words * 64)
    bitmaps = np.zeros(len(sets) * words, np.uint64)
    word_indices = run_indices(counts) * words + (bits >> 6).astype(np.int64)
    np.bitwise_xor.at(bitmaps, word_indices, np.uint64(1) << (bits & 63))
    return bitmaps.reshape(-1, words)


def _search_cell(rows: pa.Table, search: _SearchOptions) -> pa.Table:
    """Match each query against the cell's members. Connected rows get the same `joined` label."""
    rows = rows.sort_by([("is_member", "ascending"), ("node", "ascending")])
    sets = [tokens.values.to_numpy() for tokens in rows["tokens"]]
    counts = np.array([len(tokens) for tokens in sets])
    links = np.zeros(len(sets), np.int64)
    nodes, sizes, copies = (
        rows[name].to_numpy() for name in ("node", "n_shingles", "copies")
    )
    labels = rows["label"].to_numpy().copy()
    # Unless links are being counted, a query skips members it is already connected to.
    groups = nodes if search.count_links else labels
    members = slice(np.count_nonzero(~rows["is_member"].to_numpy()), None)
    if sets[members]:
        index = InvertedLists(sets[members])
        bitmaps = _parity_bitmaps(sets, counts)
        overlap_ratio = search.threshold / (1 + search.threshold)
        for query in np.flatnonzero(rows["is_query"].to_numpy()):
            is_candidate = groups[members] != groups[query]
            if not is_candidate.any():
                continue
            min_overlap = -(
                -(sizes[members] + sizes[query])
                * overlap_ratio.numerator
                // overlap_ratio.denominator
            )
            hamming = np.bitwise_count(bitmaps[members] ^ bitmaps[query]).sum(
                axis=1, dtype=int
            )
            is_candidate &= counts[members] + counts[query] - hamming >= 2 * min_overlap
            for match_id in index.search(sets[query], min_overlap, is_candidate):
                links[query] += copies[members][match_id]
                # Use the first row's label, so an anchor's group has the same label in every cell.
                merge_mask = (labels == labels[query]) | (
                    labels == labels[members][match_id]
                )
                labels[merge_mask] = labels[merge_mask.argmax()]
                is_candidate &= groups[members] != groups[query]
    result = rows.select(["cell", "node", "is_member", "label"])
    return result.append_column("joined", pa.array(labels)).append_column(
        "links", pa.array(links)
    )


def _search_cells(
    assignments: DataFrame, sets: DataFrame, search: _SearchOptions
) -> DataFrame:
    """Run one search per (`cell`, `batch`) group of `assignments`."""
    return materialize(
        skew_join(
            assignments, sets.select("node", "n_shingles", "copies", "tokens"), "node"
        )
        .groupBy("cell", "batch")
        .applyInArrow(
            bind_group_function(_search_cell, search),
            "cell long, node long, is_member boolean, label long, joined long, links long",
        )
    )


def _build_cell_assignments(
    members: DataFrame, probes: DataFrame, members_query: bool
) -> DataFrame:
    columns = "cell", "batch", "node", "label"
    member_rows = members.select(*columns, F.lit(True), F.lit(members_query))
    probe_rows = probes.select(*columns, F.lit(False), F.lit(True))
    return member_rows.union(probe_rows).toDF(*columns, "is_member", "is_query")


def _prefix_length(ratio: Fraction) -> Column:
    """Return the prefix length that guarantees a shared token when `ratio` of a set overlaps."""
    overlap = f"(n_shingles * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    return F.expr(f"int(size(tokens) - {overlap} + 1)")


def _prefix_postings(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each node's prefix tokens that could yield a link, with `holders` count and `anchor`.

    The overlap of two similar sets covers a larger fraction of the smaller one, so their first
    common token falls in an even shorter prefix of that set, flagged by `is_core`.
    """
    postings = sets.select(
        "node",
        F.size("tokens").alias("weight"),
        _prefix_length(2 * threshold / (1 + threshold)).alias("core"),
        (F.col("n_shingles") - F.size("tokens")).alias("own"),
        F.posexplode(F.slice("tokens", 1, _prefix_length(threshold))).alias(
            "place", "token"
        ),
    ).withColumn("is_core", F.col("place") < F.col("core"))
    token_rank = F.when(F.col("is_core"), F.col("own") + F.col("place"))
    # The most central set has the fewest shingles rarer than the token. Break ties by hash.
    centrality = F.shiftleft(token_rank, 32) + F.hash("node")
    token_stats = (
        postings.groupBy("token")
        .agg(
            F.count("*").alias("holders"), F.min_by("node", centrality).alias("anchor")
        )
        .filter("holders > 1 AND anchor IS NOT NULL")
    )
    return materialize(
        skew_join(
            postings.select("token", "node", "weight", "is_core"), token_stats, "token"
        )
    )


def _assign_batches(
    rows: DataFrame, key: str, cell_tokens: int
) -> tuple[DataFrame, DataFrame]:
    """Split each key's rows into bounded batches. Return the rows and all (key, `batch`) pairs."""
    min_batches = num_parts(F.sum("weight"), cell_tokens), num_parts(
        F.count("*"), _CELL_ROWS
    )
    counts = rows.groupBy(key).agg(F.greatest(*min_batches).alias("batches"))
    batched = skew_join(rows, counts, key).withColumn(
        "batch", F.pmod(F.hash("node"), "batches")
    )
    return batched, counts.select(key, explode_parts("batches").alias("batch"))


def _assign_home_cells(postings: DataFrame, cell_tokens: int) -> DataFrame:
    """Assign each node to a cell by the anchor of its most frequent prefix token."""
    frequency_key = F.shiftleft("holders", 24) + F.pmod(
        F.hash("anchor"), F.lit(1 << 24)
    )
    node_anchors = postings.groupBy("node", "weight").agg(
        F.max_by("anchor", frequency_key).alias("anchor")
    )
    members, anchors = _assign_batches(materialize(node_anchors), "anchor", cell_tokens)
    cell_cols = {
        "cell": F.xxhash64("anchor", "batch"),
        "batch": F.lit(0),
        "label": F.col("node"),
    }
    probes = anchors.withColumn("node", F.col("anchor"))
    return _build_cell_assignments(
        members.withColumns(cell_cols),
        probes.withColumns(cell_cols),
        members_query=True,
    )


def _cross_group_postings(cell_postings: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the postings that could link groups that are not yet connected.

    At least one endpoint of such a link is outside the largest group containing the shared token.
    Only those nodes need to probe other cells, which avoids shuffling large near-duplicate groups.
    """
    cross_group_tokens = materialize(
        groups.groupBy("token", "label")
        .agg(
            F.sum("holders").alias("size"),
            F.min("cell").alias("a"),
            F.max("cell").alias("b"),
        )
        .groupBy("token")
        .agg(
            F.max_by("label", "size").alias("largest"),
            ((F.count("*") > 1) & (F.min("a") != F.max("b"))).alias("is_disputed"),
        )
        .filter("is_disputed")
    )
    return skew_join(cell_postings, cross_group_tokens, "token").filter(
        "label != largest"
    )


def _assign_probe_cells(
    postings: DataFrame, home_cells: DataFrame, search: _SearchOptions
) -> DataFrame:
    """Assign nodes as probes, once per cell, to other cells that share one of their prefix tokens."""
    cell_postings = postings.select("token", "node", "weight", "is_core").join(
        home_cells, "node"
    )
    groups = materialize(
        cell_postings.groupBy("token", "cell", "label").agg(
            F.count("*").alias("holders"), F.bool_or("is_core").alias("has_core")
        )
    )
    token_cells = groups.groupBy("token", F.col("cell").alias("there")).agg(
        F.when(F.count("*") == 1, F.min("label")).alias("sole_label"),
        F.bool_or("has_core").alias("has_core"),
    )
    if search.count_links:
        candidates = skew_join(cell_postings, token_cells, "token")
    else:
        candidates = skew_join(
            _cross_group_postings(cell_postings, groups), token_cells, "token"
        )
        candidates = candidates.filter("NOT sole_label <=> label")
    probes = (
        candidates.filter("there != cell AND (is_core OR has_core)")
        .select(F.col("there").alias("cell"), "node", "label", "weight")
        .distinct()
    )
    batched_probes, batches = _assign_batches(
        materialize(probes), "cell", search.cell_tokens
    )
    return _build_cell_assignments(
        home_cells.join(batches, "cell"), batched_probes, members_query=False
    )


def _resolve_components(candidates: DataFrame, search: _SearchOptions) -> DataFrame:
    """Return the `component_id` for each `digest`, plus `n_links` if links are being counted."""
    deduped = keep_first(candidates, ["digest"], [F.asc_nulls_last("doc_id")])
    if search.count_links:
        copy_counts = candidates.groupBy("digest").agg(F.count("*").alias("copies"))
        deduped = deduped.join(copy_counts, "digest")
    else:
        deduped = deduped.withColumn("copies", F.lit(1))
    sets = with_row_ids(deduped.withColumnRenamed("doc_id", "first_id"), "node")

    postings = _prefix_postings(sets, search.threshold)
    home_results = _search_cells(
        _assign_home_cells(postings, search.cell_tokens), sets, search
    )
    members = home_results.filter("is_member")
    home_cells = members.select("node", "cell", F.col("joined").alias("label"))
    probe_results = _search_cells(
        _assign_probe_cells(postings, home_cells, search), sets, search
    )

    edges = (
        home_results.union(probe_results)
        .selectExpr("label AS a", "joined AS b")
        .filter("a != b")
    )
    components = with_component_ids(
        sets.select("node", "digest", "first_id", "copies"), edges
    )
    if not search.count_links:
        return components.select("digest", "component_id")
    link_counts = (
        members.union(probe_results).groupBy("node").agg(F.sum("links").alias("links"))
    )
    return components.join(link_counts, "node", "left").selectExpr(
        "digest", "component_id", "copies - 1 + coalesce(links, 0) AS n_links"
    )


def jaccard_components(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    cell_tokens: int = 500_000,
    count_links: bool = False,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest connected id).

    Text is split on ASCII whitespace and A-Z is lowercased. A document's shingles are its distinct
    n-grams of `words` words, or the whole word sequence if it is shorter. Two documents are linked
    if their Jaccard similarity is at least `threshold`, checked with integer arithmetic. No link is
    missed, and the only approximation is that shingles are compared by a hash of at least 48 bits.

    Null, empty and blank texts have no shingles and are never linked. Texts are never truncated.
    Rows are not matched by id: duplicate rows are linked like any identical texts, and null ids
    sort last. Other columns are ignored, and empty input produces empty output.

    Args:
        docs: DataFrame with `doc_id` and `text` columns.
        words: Number of words per shingle.
        threshold: Minimum Jaccard similarity for a link, in (0, 1].
        cell_tokens: Approximate number of shingles that one task indexes, and that it queries.
        count_links: Whether to add `n_links`, the number of other rows linked directly. This finds
            every link between distinct sets, whereas components need only one link per member.
        block_bytes: Bytes of text whose shingles a task counts at a time; see `lookups`.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "need at least one word per shingle, and a threshold in (0, 1]"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    profiles = materialize(shingle_profiles(docs, words, min_similarity, block_bytes))
    search = _SearchOptions(min_similarity, cell_tokens, count_links)
    components = _resolve_components(profiles.filter("tokens IS NOT NULL"), search)
    link_cols = ["coalesce(n_links, 0) AS n_links"] if count_links else []
    return skew_join(profiles, components, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        *link_cols,
    )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest `doc_id` in each connected component.

    All columns are preserved, and rows without words are always kept. Exact duplicate rows form a
    component like any other. Rows that share an id are each compared by their own text, and null
    ids sort last. `options` are passed to `jaccard_components`.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        "doc_id",
        F.xxhash64("doc_id", "text").alias("row_key"),
        "text",
    )
    # Use a hash of id and text as the key: it is never null and distinguishes rows sharing an id.
    components = jaccard_components(
        rows.selectExpr("row_key AS doc_id", "text"), **options
    )
    key_counts = (
        components.groupBy(components.columns)
        .count()
        .withColumnRenamed("doc_id", "row_key")
    )
    labeled = skew_join(rows.select("row_key", "doc_id"), key_counts, "row_key")
    representatives = materialize(
        keep_first(labeled, ["component_id"], [F.asc_nulls_last("doc_id"), "row_key"])
    )

    def filter_by_keys(keys: DataFrame) -> DataFrame:
        return skew_join(rows.select("doc", "row_key"), keys, "row_key", "left_semi")

    has_duplicates = F.expr("count > 1 AND n_shingles > 0")
    deduped = filter_by_keys(representatives.filter(~has_duplicates))
    if not representatives.filter(has_duplicates).isEmpty():
        duplicates = filter_by_keys(representatives.filter(has_duplicates))
        deduped = deduped.union(
            keep_first(duplicates, ["row_key"], [F.xxhash64(F.to_json("doc"))])
        )
    return deduped.select("doc.*")
