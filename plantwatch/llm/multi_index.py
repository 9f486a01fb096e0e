"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Each vector is assigned to the cell given by the centroids nearest to its two halves. A query
probes cells, nearest first, until it has scanned a given fraction of all entries, and these
candidates are reranked by exact inner product. The scan fraction is calibrated at build time by an
exact search for held-out queries. It shrinks as a table of clustered vectors grows, and stays
large for unclustered vectors.

Cells are stored in shards of bounded size, and a large cell is split across several shards.
Queries are routed to the shards in blocks; entries are shuffled at most once per search.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.codebooks import Codebooks, fit_codebooks, scan_fraction_for_recall
from plantwatch.llm.texts import (
    long_id,
    lengths_to_offsets,
    run_indices,
    positions_in_runs,
)
from plantwatch.operators.keyed import get_top_n_per_key
from plantwatch.storage.scratch import materialize

SAMPLE_VALUES = 2_000_000
SHARD_VALUES = 500_000
MAX_CENTROIDS = 512
QUERIES_PER_BLOCK = 128

_ENTRIES_PER_CELL = 32
_CALIBRATION_QUERIES = 100
_ROUNDING_TOLERANCE = 1e-12
_SHARDS_SCHEMA = "shard long, ids array<long>, filed array<long>, entries array<double>"
_PROBES_SCHEMA = "shard long, query_ids array<long>, queries array<double>, askers array<int>, cells array<long>"


class MultiIndex(NamedTuple):
    """Sharded index entries and their query routing metadata. Only `shards` grows with the data.

    Entries are logically ordered by cell: `cell_starts` holds the start offset of each cell, and
    every `shard_size` consecutive positions form a shard.
    """

    shards: DataFrame
    books: Codebooks
    cell_starts: np.ndarray
    shard_size: int
    share: float


def build_index(
    vectors: DataFrame, neighbours: int = 20, recall: float = 0.96
) -> MultiIndex:
    """Index each `embedding` by `vec_id`, targeting the given `recall` at k = `neighbours`.

    Centroids are fitted on the distinct vectors of a hash-based sample of about `SAMPLE_VALUES`
    values in total. Rows with a null id are dropped, as are vectors that are null, empty, all zero
    or contain a null or non-finite value. Shorter vectors are zero-padded. Other columns are
    ignored.
    """
    valid_df = _filter_valid_vectors(vectors)
    num_vectors, max_dim = valid_df.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    width = 2 * ceil((max_dim or 1) / 2)
    sample_df = valid_df.orderBy(F.xxhash64("vec_id"), "embedding").limit(
        SAMPLE_VALUES // width + 1
    )
    codebooks, holdout = _fit_with_holdout(sample_df.toArrow(), width, num_vectors)

    @F.arrow_udf("long")
    def assign_cell(embeddings: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells_of(_to_matrix(embeddings, width)))

    assigned_df = materialize(valid_df.withColumn("cell", assign_cell("embedding")))
    cells, cell_sizes = (
        column.to_numpy()
        for column in assigned_df.groupBy("cell").count().toArrow().columns
    )
    starts = lengths_to_offsets(
        np.bincount(cells, cell_sizes, codebooks.cells).astype(np.int64)
    )
    shard_size = SHARD_VALUES // width + 1

    @F.arrow_udf("long")
    def assign_shard(cells: pa.Array, id_hashes: pa.Array) -> pa.Array:
        start = starts[cells.to_numpy()]
        end = starts[cells.to_numpy() + 1]
        return pa.array((start + id_hashes.to_numpy() % (end - start)) // shard_size)

    sharded_df = assigned_df.withColumn(
        "shard", assign_shard("cell", F.xxhash64("vec_id"))
    )
    shards = materialize(
        sharded_df.groupBy("shard").applyInArrow(_pack_shard, _SHARDS_SCHEMA)
    )
    index = MultiIndex(shards, codebooks, starts, shard_size, share=1.0)
    return (
        _calibrate_index(index, assigned_df, holdout, neighbours, recall)
        if len(holdout)
        else index
    )


def search(
    index: MultiIndex,
    queries: DataFrame,
    neighbours: int = 20,
    share: float | None = None,
) -> DataFrame:
    """Return each query's nearest entries: `query_id`, 1-based `rank`, `vec_id` and exact `score`.

    `queries` follows the same input rules as the indexed rows, and entries with the query's own id
    are excluded. Ties are broken by the smaller id. Rows with duplicate ids count as one entry or
    query and keep their highest score. `share` overrides the calibrated scan fraction; at 1 the
    search is exact.
    """
    num_entries = index.cell_starts[-1]
    min_candidates = max(
        neighbours + 1, ceil((index.share if share is None else share) * num_entries)
    )
    route_fn = partial(
        _route_queries, index.books, index.cell_starts, index.shard_size, min_candidates
    )
    probes_df = _filter_valid_vectors(queries).mapInArrow(route_fn, _PROBES_SCHEMA)
    joined_df = probes_df.join(index.shards.hint("merge"), "shard")
    candidates_df = joined_df.mapInArrow(
        partial(_rerank, neighbours), "query_id long, vec_id long, score double"
    )
    candidates_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    top_k_df = get_top_n_per_key(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], neighbours
    )
    return top_k_df.selectExpr("query_id", "place AS rank", "vec_id", "score")


def measure_recall(
    index: MultiIndex, queries: DataFrame, neighbours: int = 20
) -> float:
    """Return the fraction of exact neighbours that `search` finds, or 1 if there are none."""
    approx_df = search(index, queries, neighbours).selectExpr(
        "query_id", "vec_id", "1 AS found"
    )
    exact_df = search(index, queries, neighbours, share=1).join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return exact_df.selectExpr("coalesce(avg(coalesce(found, 0)), 1)").first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(long_id("vec_id"), F.col("embedding").cast("array<double>"))
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    return df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :width]


def _fit_with_holdout(
    sample: pa.Table, width: int, num_vectors: int
) -> tuple[Codebooks, pa.Table]:
    """Return the fitted codebooks and the rows held out as calibration queries.

    With too few distinct vectors, falls back to a single cell and an empty holdout set.
    """
    matrix = _to_matrix(sample["embedding"].combine_chunks(), width)
    distinct_idx = np.random.default_rng(0).permutation(
        np.unique(matrix, axis=0, return_index=True)[1]
    )
    if len(distinct_idx) <= 2 * _CALIBRATION_QUERIES:
        return fit_codebooks(np.zeros((1, width)), 1), sample[:0]
    holdout_idx, train_idx = np.split(distinct_idx, [_CALIBRATION_QUERIES])
    num_centroids = min(MAX_CENTROIDS, isqrt(num_vectors // _ENTRIES_PER_CELL) + 1)
    return fit_codebooks(matrix[train_idx], num_centroids), sample.take(holdout_idx)


def _calibrate_index(
    exact_index: MultiIndex,
    filed: DataFrame,
    holdout: pa.Table,
    neighbours: int,
    recall: float,
) -> MultiIndex:
    """Choose the distance metric that reaches `recall` on `holdout` at the lowest scan fraction."""
    ground_truth_df = search(
        exact_index, filed.sparkSession.createDataFrame(holdout).coalesce(1), neighbours
    )
    matches = filed.join(F.broadcast(ground_truth_df), "vec_id").groupBy(
        "query_id", "vec_id"
    )
    matches = matches.agg(F.min("cell").alias("cell")).toArrow()
    query_ids = matches["query_id"].to_numpy()
    cells = matches["cell"].to_numpy()
    neighbour_cells = [
        cells[query_ids == query_id] for query_id in holdout["vec_id"].to_pylist()
    ]
    queries = _to_matrix(
        holdout["embedding"].combine_chunks(), exact_index.books.dimensions
    )
    cell_sizes = np.diff(exact_index.cell_starts)
    options = [
        exact_index.books._replace(euclidean=euclidean) for euclidean in (False, True)
    ]
    fractions = [
        scan_fraction_for_recall(
            codebooks, cell_sizes, queries, neighbour_cells, recall
        )
        for codebooks in options
    ]
    return exact_index._replace(
        books=options[np.argmin(fractions)], share=min(fractions)
    )


def _single_row_batch(**columns: int | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({name: [value] for name, value in columns.items()})


def _pack_shard(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("cell", "ascending"), ("vec_id", "ascending")])
    entries = _to_matrix(
        rows["embedding"].combine_chunks(), _max_embedding_dim(rows)
    ).ravel()
    ids = rows["vec_id"].to_numpy()
    entry_cells = rows["cell"].to_numpy()
    return pa.table(
        _single_row_batch(
            shard=rows["shard"][0].as_py(), ids=ids, filed=entry_cells, entries=entries
        )
    )


def _max_embedding_dim(rows: pa.Table) -> int:
    return pc.max(pc.list_value_length(rows["embedding"])).as_py()


def _route_queries(
    books: Codebooks,
    starts: np.ndarray,
    shard_size: int,
    wanted: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query block and shard, with its queries and (query, cell) probe pairs."""
    cell_sizes = np.diff(starts).tolist()
    for batch in batches:
        for offset in range(0, len(batch), QUERIES_PER_BLOCK):
            block = batch.slice(offset, QUERIES_PER_BLOCK)
            ids, queries = block["vec_id"].to_numpy(), _to_matrix(
                block["embedding"], books.dimensions
            )
            probes = [
                _select_probe_cells(books.traverse(query), cell_sizes, wanted)
                for query in queries
            ]
            query_idx = run_indices(np.array([len(p) for p in probes]))
            cells = np.concatenate(probes)
            first_shard = starts[cells] // shard_size
            shards_per_cell = (starts[cells + 1] - 1) // shard_size - first_shard + 1
            probe_idx = run_indices(shards_per_cell)
            probe_shards = first_shard[probe_idx] + positions_in_runs(shards_per_cell)
            shard_ids, counts = np.unique(probe_shards, return_counts=True)
            probe_idx = probe_idx[np.lexsort((cells[probe_idx], probe_shards))]
            for shard_id, shard_probe_idx in zip(
                shard_ids.tolist(), np.split(probe_idx, np.cumsum(counts))
            ):
                routed_idx, local_query_idx = np.unique(
                    query_idx[shard_probe_idx], return_inverse=True
                )
                yield _single_row_batch(
                    shard=shard_id,
                    query_ids=ids[routed_idx],
                    queries=queries[routed_idx].ravel(),
                    askers=local_query_idx.astype(np.int32),
                    cells=cells[shard_probe_idx],
                )


def _select_probe_cells(
    cells: Iterator[int], cell_sizes: list[int], wanted: int
) -> np.ndarray:
    probe_cells = []
    for cell in cells:
        if cell_sizes[cell]:
            probe_cells.append(cell)
            wanted -= cell_sizes[cell]
            if wanted <= 0:
                break
    return np.array(probe_cells, np.int64)


def _rerank(
    neighbours: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.drop_columns("shard").to_struct_array():
            arrays = {name: value.values.to_numpy() for name, value in row.items()}
            yield _rerank_block(neighbours, **arrays)


def _rerank_block(
    neighbours: int,
    query_ids: np.ndarray,
    queries: np.ndarray,
    askers: np.ndarray,
    cells: np.ndarray,
    ids: np.ndarray,
    filed: np.ndarray,
    entries: np.ndarray,
) -> pa.RecordBatch:
    entries = entries.reshape(len(ids), -1)
    queries = queries.reshape(len(query_ids), -1)[:, : entries.shape[1]]
    scores = np.full((len(queries), len(entries)), -np.inf)
    probe_cells, probe_offsets = np.unique(cells, return_index=True)
    cell_starts = np.searchsorted(filed, probe_cells)
    cell_ends = np.searchsorted(filed, probe_cells, side="right")
    for query_idx, start, end in zip(
        np.split(askers, probe_offsets[1:]), cell_starts, cell_ends, strict=True
    ):
        scores[query_idx, start:end] = queries[query_idx] @ entries[start:end].T
    scores[query_ids[:, None] == ids] = -np.inf

    # A matrix product may round identical vectors differently, so rescore the top candidates.
    top_k = min(len(ids), neighbours + len(ids) - len(np.unique(ids)))
    tolerance = (
        _ROUNDING_TOLERANCE * np.abs(queries).sum(axis=1) * np.abs(entries).max()
    )
    thresholds = np.partition(scores, -top_k, axis=1)[:, -top_k] - tolerance
    neighbour_ids, exact_scores = [], []
    for query, query_scores, threshold in zip(queries, scores, thresholds, strict=True):
        candidates = np.flatnonzero(
            (query_scores >= threshold) & (query_scores > -np.inf)
        )
        products = (entries[candidates] * query).sum(axis=1)
        top_idx = np.lexsort((ids[candidates], -products))[:top_k]
        neighbour_ids.append(ids[candidates[top_idx]])
        exact_scores.append(products[top_idx])
    return pa.record_batch(
        {
            "query_id": np.repeat(
                query_ids, [len(matches) for matches in neighbour_ids]
            ),
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(exact_scores),
        }
    )
