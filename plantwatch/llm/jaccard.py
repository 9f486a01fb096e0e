"""Exact Jaccard similarity self-join on word shingles, using a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A times its transpose holds all pairwise overlaps.
Bounds derived from the set sizes determine which blocks of that product can contain an edge:

1. Prefix filtering: a set of n shingles shares at least ceil(threshold * n) with any match, so two
   matching sets overlap within the n - ceil(threshold * n) + 1 rarest shingles of each. Documents
   whose rarest shingles are all unique are pruned, and boilerplate generates no candidates.
2. Identical sets are deduplicated to one row of A.
3. Each rare shingle's anchor is the smallest id of any document containing it. Rows that share an
   anchor form a block, and large blocks are split into tiles of bounded size.
4. Each task multiplies two tiles, discards pairs below the minimum overlap for their sizes, and
   returns one row per document: its edge count and a document from the same component.

Pairs are never materialized. Counting the edges in a large cluster of near-duplicates multiplies
every pair of its tiles, each in its own task. Deduplication only needs the components, so it first
compares adjacent tiles in a ring, then compares only the unconnected documents with all tiles.
"""

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.overlaps import count_overlaps, compute_shingle_sets
from plantwatch.llm.tally import (
    Block,
    KeyCounts,
    estimate_words,
    key_bits,
    with_corpus_counts,
)
from plantwatch.llm.texts import (
    long_id,
    lengths_to_offsets,
    run_indices,
    positions_in_runs,
    sanitize_text,
)
from plantwatch.operators.components import connected_components
from plantwatch.operators.keyed import join_skewed, broadcast_if_small, sum_columns
from plantwatch.storage.scratch import materialize, materialize_with_metrics

TILE_DOCUMENTS = 1024
TILE_SHINGLES = 400_000

# Truncated hashes only rank and group shingles, so a collision just adds a candidate pair.
_SPARE_KEY_BITS = 8
_SHINGLE_SETS_SCHEMA = (
    "doc_id long, n_shingles long, set_high long, set_low long, rarest array<long>"
)
_FINGERPRINT_COLUMNS = ["set_high", "set_low"]
# Tiles to compare with a document's own tile. Connected documents' tiles follow the `loose` ones.
_ALL_TILES = "sequence(0, IF(tile < loose, tiles, loose) - 1)"
_ADJACENT_TILES = (
    "array_distinct(array(pmod(tile - 1, tiles), tile, pmod(tile + 1, tiles)))"
)


class _SimilarityConfig(NamedTuple):
    width: int
    threshold: Fraction


def find_similar_components(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Find connected components of documents with a shingle Jaccard similarity >= `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the smallest id in the component) and
    `n_links` (the number of directly linked documents, including exact duplicates).

    Null or blank text has no shingles and no links. The threshold is inclusive. Rows with a null
    id are dropped, and rows that share an id are deduplicated to the one with the greatest text.
    Other columns are ignored. Shingles are identified by 64-bit hashes.
    """
    docs_with_id = docs.select(long_id(), sanitize_text()).filter("doc_id IS NOT NULL")
    return _compute_components(
        _deduplicate_by_id(docs_with_id), width, threshold, _find_all_edges
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component, preserving all columns.

    Rows with a null id or no words are kept. At most one row is kept per non-null id.
    """
    docs = _deduplicate_by_id(docs)
    docs_with_id = docs.select(long_id(), sanitize_text()).filter("doc_id IS NOT NULL")
    components = _compute_components(
        docs_with_id, width, threshold, _find_spanning_edges
    )
    duplicates = components.filter("doc_id <> component_id").select("doc_id")
    duplicates = broadcast_if_small(*materialize_with_metrics(duplicates, "count(*)"))
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "left_anti")


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the greatest text per id. Text is shuffled only if duplicate ids exist."""
    if (
        docs.filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return docs
    max_row = F.max_by(
        F.struct("*"), F.struct(sanitize_text(), F.to_json(F.struct("*")))
    )
    deduplicated = (
        docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(max_row.alias("row"))
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _compute_components(
    docs: DataFrame, width: int, threshold: float, find_edges: Callable
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be at least 1, and the threshold above 0 and at most 1"
        )
    rule = _SimilarityConfig(width, Fraction(threshold).limit_denominator(1_000_000))
    shingle_sets = materialize(_summarize_shingle_sets(docs, rule))
    distinct_sets = shingle_sets.filter("n_shingles > 0").groupBy(*_FINGERPRINT_COLUMNS)
    distinct_sets = materialize(
        distinct_sets.agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    )

    representatives = shingle_sets.join(
        distinct_sets.selectExpr("node AS doc_id", "copies"), "doc_id"
    )
    edges = find_edges(docs, _assign_candidate_blocks(representatives), rule)
    linked_nodes = (
        edges.groupBy("node")
        .agg(*sum_columns("links"))
        .join(_label_components(edges), "node")
    )

    matched_sets = distinct_sets.join(linked_nodes, "node", "left").filter(
        "copies > 1 OR links > 0"
    )
    return join_skewed(
        shingle_sets.drop("rarest"), matched_sets, _FINGERPRINT_COLUMNS, "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(label, node, doc_id) AS component_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
    )


def _summarize_shingle_sets(docs: DataFrame, rule: _SimilarityConfig) -> DataFrame:
    """Return each document's shingle count, set fingerprint and non-unique prefix shingles."""
    n_words = estimate_words(docs)
    count_fn = partial(_count_shingles, rule, key_bits(n_words, _SPARE_KEY_BITS))
    return with_corpus_counts(
        docs,
        count_fn,
        partial(_select_rarest_shingles, rule),
        _SHINGLE_SETS_SCHEMA,
        n_words,
    )


def _count_shingles(rule: _SimilarityConfig, bits: int, batch: pa.RecordBatch) -> Block:
    shingle_sets = compute_shingle_sets(batch["text"], rule.width)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    fingerprints = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    )
    keys = np.concatenate(shingle_sets) >> np.uint64(64 - bits)
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    postings = [np.diff(keys, prepend=np.uint64(0)), run_indices(sizes)[sort_order]]
    key_counts = KeyCounts(*np.unique(keys, return_counts=True), bits)
    return Block(
        [key_counts], [batch["doc_id"].to_numpy(), sizes, fingerprints, *postings]
    )


def _select_rarest_shingles(
    rule: _SimilarityConfig, parked: list[np.ndarray], totals: list[np.ndarray]
) -> pa.Table:
    ids, sizes, fingerprints, key_deltas, doc_indices = parked
    keys = np.cumsum(key_deltas)
    run_ids = np.cumsum(key_deltas != 0)
    doc_freqs = totals[0][run_ids - run_ids[:1]]
    min_overlap = -(-sizes * rule.threshold.numerator // rule.threshold.denominator)
    shared_counts = np.bincount(doc_indices[doc_freqs > 1], minlength=len(ids))
    prefix_lengths = np.clip(shared_counts - min_overlap + 1, 0, shared_counts)
    entries = np.flatnonzero((doc_freqs > 1) & (prefix_lengths > 0)[doc_indices])
    entries = entries[np.lexsort((doc_freqs[entries], doc_indices[entries]))]
    entries = entries[
        positions_in_runs(shared_counts * (prefix_lengths > 0))
        < prefix_lengths[doc_indices[entries]]
    ]
    return pa.table(
        {
            "doc_id": ids,
            "n_shingles": sizes,
            "set_high": fingerprints[0::2],
            "set_low": fingerprints[1::2],
            "rarest": pa.ListArray.from_arrays(
                lengths_to_offsets(prefix_lengths).astype(np.int32), keys[entries]
            ),
        }
    )


def _assign_candidate_blocks(representatives: DataFrame) -> DataFrame:
    """Return one row per candidate document and block, where `anchor` is the blocking key."""
    postings = representatives.selectExpr(
        "doc_id", "n_shingles", "copies", "explode(rarest) AS shingle"
    )
    id_ranges = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("anchor"), F.max("doc_id")
    )
    anchors = id_ranges.filter("anchor < `max(doc_id)`").select("shingle", "anchor")
    members = join_skewed(postings, anchors, ["shingle"]).drop("shingle").distinct()
    return materialize(members.withColumn("connected", F.lit(False)))


def _label_components(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.filter("node <> other").selectExpr("other a", "node b")
    )


def _find_all_edges(
    docs: DataFrame, members: DataFrame, rule: _SimilarityConfig
) -> DataFrame:
    return _compare_tile_pairs(docs, members, rule, _ALL_TILES)


def _find_spanning_edges(
    docs: DataFrame, members: DataFrame, rule: _SimilarityConfig
) -> DataFrame:
    """Find enough edges to produce the same connected components as the full graph."""
    edges = _compare_tile_pairs(docs, members, rule, _ADJACENT_TILES)
    # In a ring of up to three tiles, every pair has already been compared.
    large_blocks = _count_tiles(members).filter("tiles > 3").select("anchor")
    if large_blocks.isEmpty():
        return edges
    large_block_members = join_skewed(members, large_blocks, ["anchor"], "left_semi")
    labelled = materialize(
        large_block_members.join(
            _label_components(edges).toDF("doc_id", "label"), "doc_id", "left"
        )
    )
    component_sizes = labelled.groupBy("anchor", "label").agg(
        F.count("label").alias("size")
    )
    largest_components = component_sizes.groupBy("anchor").agg(
        F.expr("max(struct(size, label)).label AS largest")
    )
    is_connected = F.expr("coalesce(label = largest, false)")
    flagged_members = join_skewed(labelled, largest_components, ["anchor"]).withColumn(
        "connected", is_connected
    )
    return edges.union(_find_all_edges(docs, materialize(flagged_members), rule))


def _count_tiles(members: DataFrame) -> DataFrame:
    """Count each block's total tiles (`tiles`) and its tiles of unconnected documents (`loose`)."""
    load_expr = (
        f"least(greatest(n_shingles / {TILE_SHINGLES}, 1 / {TILE_DOCUMENTS}), 1)"
    )
    unconnected, connected = (
        f"ceil(sum(IF(connected = {flag}, {load_expr}, 0)))" for flag in (False, True)
    )
    counts = [
        F.expr(f"{unconnected} AS loose"),
        F.expr(f"{unconnected} + {connected} AS tiles"),
    ]
    return members.groupBy("anchor").agg(*counts).filter("loose > 0")


def _compare_tile_pairs(
    docs: DataFrame, members: DataFrame, rule: _SimilarityConfig, partners_expr: str
) -> DataFrame:
    """Pair each member's tile with those in `partners_expr`, replicate its text, and find edges."""
    hash_expr = "xxhash64(doc_id)"
    tile_expr = f"IF(connected, loose + pmod({hash_expr}, tiles - loose), pmod({hash_expr}, loose)) AS tile"
    blocks = F.collect_list(
        F.struct("anchor", F.expr(tile_expr), "loose", "tiles")
    ).alias("blocks")
    with_tile_counts = join_skewed(
        members, materialize(_count_tiles(members)), ["anchor"]
    )
    doc_blocks = with_tile_counts.groupBy("doc_id", "copies").agg(blocks)
    doc_blocks = broadcast_if_small(
        *materialize_with_metrics(doc_blocks, "2 * sum(size(blocks))")
    )

    doc_columns = ["doc_id", "text", "copies"]
    tiled_docs = docs.join(doc_blocks, "doc_id").selectExpr(
        *doc_columns, "blocks", "inline(blocks)"
    )
    earlier_anchors = "filter(blocks.anchor, other -> other < anchor) AS earlier"
    replicated = tiled_docs.selectExpr(
        *doc_columns,
        "anchor",
        "tile",
        earlier_anchors,
        f"explode({partners_expr}) partner",
    )
    pair_keys = {
        "low": F.least("tile", "partner"),
        "high": F.greatest("tile", "partner"),
    }
    tile_pairs = (
        replicated.withColumns(pair_keys)
        .drop("partner")
        .groupBy("anchor", "low", "high")
    )
    edges = tile_pairs.applyInArrow(
        lambda rows: _find_tile_edges(rule, rows), "node long, other long, links long"
    )
    return materialize(edges)


def _find_tile_edges(rule: _SimilarityConfig, rows: pa.Table) -> pa.Table:
    """Find edges between two tiles or within one. Each pair is counted only in its first block."""
    rows = rows.sort_by("doc_id")
    ids, copy_counts, tile_ids = (
        rows[name].to_numpy() for name in ("doc_id", "copies", "tile")
    )
    adjacency = np.triu(count_overlaps(list(rows["earlier"].to_numpy())) == 0, 1)
    if rows["low"][0] != rows["high"][0]:
        adjacency &= tile_ids[:, None] != tile_ids
    if adjacency.any():
        shingle_sets = compute_shingle_sets(rows["text"].combine_chunks(), rule.width)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        numerator, denominator = rule.threshold.as_integer_ratio()
        for row, overlap in enumerate(count_overlaps(shingle_sets)):
            adjacency[row] &= overlap * np.int64(
                numerator + denominator
            ) >= numerator * (sizes[row] + sizes)
    adjacency |= adjacency.T
    degrees = np.array([copy_counts[neighbours].sum() for neighbours in adjacency])
    edges = pa.table(
        {"node": ids, "other": ids[_find_component_roots(adjacency)], "links": degrees}
    )
    return edges.filter(degrees > 0)


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's component, given a symmetric adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
