"""Compute shingle sets and count their pairwise overlaps with a sparse incidence matrix product."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from plantwatch.llm.texts import (
    iter_chunks,
    extend_hash,
    lengths_to_offsets,
    run_indices,
    positions_in_runs,
    split_words,
)

_SPARSE_COLUMN_ENTRIES = 8
_DENSE_SLAB_CELLS = 2 << 20


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each ASCII-lowercased text's distinct `width`-word shingles as sorted 64-bit hashes.

    A text with fewer than `width` words has one shingle of all its words, or none if it has no
    words.
    """
    return [
        shingles
        for chunk in iter_chunks(texts)
        for shingles in _shingle_chunk(texts[chunk], width)
    ]


def _shingle_chunk(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad before each text so that shingles never cross text boundaries.
    positions = np.arange(len(words.codes)) + (run_indices(words.counts) + 1) * (
        width - 1
    )
    padded = np.zeros(len(words.codes) + len(texts) * (width - 1), np.uint64)
    padded[positions] = words.hashes()[words.codes]
    hashes = padded
    for offset in range(1, width):
        hashes = extend_hash(hashes[:-1], padded[offset:])
    ends = (np.cumsum(words.counts + width - 1) - (width - 1)).tolist()
    sizes = np.maximum(words.counts - width + 1, words.counts > 0).tolist()
    return [
        _distinct(hashes[end - size : end])
        for end, size in zip(ends, sizes, strict=True)
    ]


def count_overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Return the pairwise intersection sizes of `sets` as a strictly upper triangular matrix.

    Multiplies the incidence matrix by its transpose. Sparse columns are accumulated pair by pair.
    The remaining columns, typically shared by near-duplicates, are multiplied as dense blocks.
    """
    num_sets = len(sets)
    shingles = np.concatenate(sets)
    sort_order = np.argsort(shingles, kind="stable")
    shingles = shingles[sort_order]
    row_idx = run_indices(np.array([len(s) for s in sets]))[sort_order]
    column_counts = np.diff(
        np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1], True])
    )
    overlaps = np.zeros((num_sets, num_sets), np.int32)
    if not len(shingles):
        return overlaps

    is_dense = np.repeat(column_counts > _SPARSE_COLUMN_ENTRIES, column_counts)
    positions = np.where(is_dense, 0, positions_in_runs(column_counts))
    for lag in range(1, positions.max() + 1):
        entry_idx = np.flatnonzero(positions >= lag)
        np.add.at(
            overlaps.ravel(),
            row_idx[entry_idx - lag] * num_sets + row_idx[entry_idx],
            np.int32(1),
        )

    column_counts = column_counts[column_counts > _SPARSE_COLUMN_ENTRIES]
    row_idx = row_idx[is_dense]
    offsets = lengths_to_offsets(column_counts)
    block_width = max(1, _DENSE_SLAB_CELLS // num_sets)
    for start in range(0, len(column_counts), block_width):
        block_counts = column_counts[start : start + block_width]
        block = np.zeros((num_sets, len(block_counts)), np.float32)
        block[
            row_idx[offsets[start] : offsets[start + len(block_counts)]],
            run_indices(block_counts),
        ] = 1
        overlaps += np.triu(block @ block.T, 1).astype(np.int32)
    return overlaps


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first_occurrence = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_first_occurrence[1:])
    return values[is_first_occurrence]
