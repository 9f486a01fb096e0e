"""The executor-side step of `operators.paths`: traversing parent links within a chunk of rows."""

import sys
from collections.abc import Iterator, Mapping
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

_NO_PARENT = -1
_TRAVERSAL_BATCH_SIZE = 5_000

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def walk_pieces(
    batches: Iterator[pa.RecordBatch],
    *,
    arrays: Mapping[str, str],
    batches_per_piece: int,
) -> Iterator[pa.RecordBatch]:
    """Traverse upstream from every device for as long as the parent links stay within its chunk.

    `arrays` maps each new array column to the source column collected along the path. A row is
    `unfinished` if its `stop_id` may refer to a device in another chunk.
    """
    for chunk in map(pa.concat_batches, batched(batches, batches_per_piece)):
        upstream_ids = chunk["upstream_device_id"]
        parent_idx = (
            pc.index_in(upstream_ids, chunk["id"], skip_nulls=True)
            .fill_null(_NO_PARENT)
            .to_numpy()
        )
        cycle_mask = _compute_cycle_mask(parent_idx)
        for batch_start in range(0, len(chunk), _TRAVERSAL_BATCH_SIZE):
            batch = chunk.slice(batch_start, _TRAVERSAL_BATCH_SIZE)
            start_idx = batch_start + np.arange(len(batch))
            offsets, visited = _traverse(start_idx, parent_idx, cycle_mask)
            last_idx = visited[offsets[1:] - 1]
            for array_col, source_col in arrays.items():
                path_values = pa.ListArray.from_arrays(
                    offsets, chunk[source_col].take(visited)
                )
                batch = batch.append_column(array_col, path_values)
            stop_id = upstream_ids.take(last_idx)
            yield (
                batch.append_column("stop_id", stop_id)
                .append_column(
                    "unfinished",
                    pc.and_(stop_id.is_valid(), parent_idx[last_idx] == _NO_PARENT),
                )
                .append_column("opens_piece", pa.array(start_idx == 0))
            )


def _compute_cycle_mask(parent_idx: np.ndarray) -> np.ndarray:
    """Mark the devices on cycles using pointer jumping.

    Only devices on a cycle can be reached after more hops than there are rows.
    """
    ancestor_idx = np.append(parent_idx, _NO_PARENT)
    for _ in range(len(parent_idx).bit_length()):
        ancestor_idx = ancestor_idx[ancestor_idx]
    cycle_mask = np.zeros(len(parent_idx), bool)
    cycle_mask[ancestor_idx[ancestor_idx != _NO_PARENT]] = True
    return cycle_mask


def _traverse(
    start_idx: np.ndarray, parent_idx: np.ndarray, cycle_mask: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the upstream path from each start row, as list offsets and flattened row indices.

    A path ends at a row with no parent, or just before revisiting the row where it entered a cycle.
    """
    active_ids = np.arange(len(start_idx))
    current_idx = start_idx
    cycle_entry = np.full(len(start_idx), _NO_PARENT)
    path_ids, visited = [], []
    while len(active_ids):
        path_ids.append(active_ids)
        visited.append(current_idx)
        cycle_entry = np.where(
            (cycle_entry == _NO_PARENT) & cycle_mask[current_idx],
            current_idx,
            cycle_entry,
        )
        current_idx = parent_idx[current_idx]
        is_active = (current_idx != _NO_PARENT) & (current_idx != cycle_entry)
        active_ids = active_ids[is_active]
        current_idx = current_idx[is_active]
        cycle_entry = cycle_entry[is_active]
    path_ids = np.concatenate(path_ids)
    visited = np.concatenate(visited)
    offsets = np.append(0, np.cumsum(np.bincount(path_ids)))
    return offsets, visited[np.argsort(path_ids, kind="stable")]
