"""Look up corpus-wide n-gram counts for each block of documents.

The full n-gram table grows with the corpus, so it is neither broadcast nor collected. Each block
sends its distinct keys and pre-aggregated counts to range-partitioned shards. A shard sums the
counts and responds in request order. A key that occurs in every document therefore costs one entry
per block, and the second shuffle carries no keys at all. Entries with the same destination are
batched into one row using delta and varint encoding.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.texts import (
    iter_chunks,
    from_byte_buffer,
    lengths_to_offsets,
    to_byte_buffer,
)
from plantwatch.operators.projection import compute_once

BLOCK_BYTES = 7 << 20
KEYS_PER_SHARD = 1_000_000

_BYTES_PER_WORD = 6
# `part` numbers the count tables from 0 up, and a block's state (`parked`) arrays from -1 down.
_MESSAGES_SCHEMA = (
    "block long, part int, shard long, entries long, keys binary, counts binary"
)


class KeyCounts(NamedTuple):
    """A block's sorted, distinct `keys`, uniformly distributed over `bits` bits, with counts."""

    keys: np.ndarray
    counts: np.ndarray
    bits: int


class Block(NamedTuple):
    """A block's count tables, and the integer state arrays it needs once the totals arrive."""

    tables: Sequence[KeyCounts]
    parked: Sequence[np.ndarray]


def estimate_words(docs: DataFrame) -> int:
    """Estimate the total word count from the byte length of the texts."""
    return (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // _BYTES_PER_WORD


def key_bits(keys: int, spare_bits: int) -> int:
    """Return the hash width for a collision rate of 1 in `2 ** spare_bits` among `keys` keys."""
    return min(64, max(32, keys.bit_length() + spare_bits))


def with_corpus_counts(
    docs: DataFrame,
    count_fn: Callable[[pa.RecordBatch], Block],
    finalize_fn: Callable[..., pa.Table],
    schema: str,
    expected_keys: int,
    *,
    census: bool = False,
) -> DataFrame:
    """Run `count_fn`, then `finalize_fn(parked, totals)`, on each block to produce `schema` rows.

    `docs` must have a non-null `text` column. `totals` holds the corpus-wide count for each key of
    each table, and the `parked` state arrays are restored as int64. `expected_keys`, an estimate of
    one table's length summed over all blocks, only sets the number of shards. Partitions are sorted
    first so that a retried task produces the same blocks.

    If `census` is set, `finalize_fn` also receives the first table's total count and its number of
    keys with a nonzero count.
    """
    num_shards = expected_keys // KEYS_PER_SHARD + 1
    block_bytes = BLOCK_BYTES

    def serialize_block(block_id: int, block: Block) -> Iterator[pa.RecordBatch]:
        for part, table in enumerate(block.tables):
            yield _build_count_requests(block_id, part, table, num_shards)
        for index, values in enumerate(block.parked, start=1):
            yield _build_message_batch(
                block_id,
                -index,
                [block_id],
                [len(values)],
                [None],
                [_compress_ints(values)],
            )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in iter_chunks(batch["text"], block_bytes)
        )
        for block_id, chunk in enumerate(
            chunks, start=TaskContext.get().partitionId() << 32
        ):
            yield from serialize_block(block_id, count_fn(chunk))
            # Workers are reused across tasks, and Arrow's allocator holds on to freed memory.
            pa.default_memory_pool().release_unused()

    def finalize_block(state: pa.Table, responses: pa.Table) -> pa.Table:
        state, responses = state.sort_by([("part", "descending")]), responses.sort_by(
            "shard"
        )
        parts = sorted(pc.unique(responses["part"]).to_pylist())
        tables = [
            responses.filter(pc.field("part") == part)["counts"] for part in parts
        ]
        totals = [_decode(table.combine_chunks()).view(np.int64) for table in tables]
        arrays = [_decompress_ints(data.as_py()) for data in state["counts"]]
        return finalize_fn(arrays, totals, *state["census"][0].as_py())

    messages = docs.sortWithinPartitions(*docs.columns).mapInArrow(
        count_partition, _MESSAGES_SCHEMA
    )
    # All branches reuse this shuffle, which also holds the state arrays until the responses arrive.
    messages = compute_once(
        messages.repartition("shard"), "is_parked", F.col("part") < 0
    )
    requests = messages.filter("NOT is_parked").drop("is_parked").groupBy("shard")
    summary = F.array().cast("array<long>")
    if census:
        shard_stats = requests.applyInArrow(_summarize_shard, "total long, used long")
        summary = shard_stats.select(F.array(F.sum("total"), F.sum("used"))).scalar()
    state = messages.filter("is_parked").withColumn("census", summary).groupBy("shard")
    responses = requests.applyInArrow(_build_count_responses, _MESSAGES_SCHEMA).groupBy(
        "block"
    )
    return state.cogroup(responses).applyInArrow(finalize_block, schema)


def _build_count_requests(
    block: int, part: int, table: KeyCounts, num_shards: int
) -> pa.RecordBatch:
    """Build one request per shard that owns any of the keys. Each table has its own shards."""
    if not len(table.keys):
        return _build_message_batch(
            block, part, [part * num_shards + block % num_shards], [0], [b""], [b""]
        )
    shard_ids = (
        (table.keys >> np.uint64(table.bits - 32)) * np.uint64(num_shards)
    ) >> np.uint64(32)
    starts = np.flatnonzero(np.r_[True, shard_ids[1:] != shard_ids[:-1]])
    bounds = np.r_[starts, len(shard_ids)]
    deltas = np.diff(table.keys, prepend=np.uint64(0))
    deltas[starts] = table.keys[starts]
    keys = _encode(deltas, bounds)
    counts = _encode(table.counts, bounds)
    return _build_message_batch(
        block,
        part,
        part * num_shards + shard_ids[starts],
        np.diff(bounds),
        keys,
        counts,
    )


def _sum_counts_by_key(questions: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's total per distinct key, and each request entry's index into the totals."""
    entries = questions["entries"].to_numpy()
    prefix_sums = np.cumulative_sum(
        _decode(questions["keys"].combine_chunks()), include_initial=True
    )
    keys = prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(entries)[:-1]], entries
    )
    _, key_indices = np.unique(keys, return_inverse=True)
    return (
        np.bincount(key_indices, _decode(questions["counts"].combine_chunks())),
        key_indices,
    )


def _build_count_responses(questions: pa.Table) -> pa.Table:
    totals, key_indices = _sum_counts_by_key(questions)
    counts = _encode(
        totals[key_indices], lengths_to_offsets(questions["entries"].to_numpy())
    )
    responses = questions.drop_columns(["keys", "counts"]).append_column(
        "counts", counts
    )
    return responses.append_column("keys", pa.nulls(len(responses), pa.binary()))


def _summarize_shard(questions: pa.Table) -> pa.Table:
    totals = (
        _sum_counts_by_key(questions)[0]
        if questions["part"][0].as_py() == 0
        else np.zeros(0)
    )
    return pa.table(
        {"total": [int(totals.sum())], "used": [int(np.count_nonzero(totals))]}
    )


def _build_message_batch(
    block: int, part: int, shard_ids, entries, keys, counts
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "block": np.full(len(shard_ids), block, np.int64),
            "part": np.full(len(shard_ids), part, np.int32),
            "shard": np.asarray(shard_ids, np.int64),
            "entries": np.asarray(entries, np.int64),
            "keys": pa.array(keys, pa.binary()),
            "counts": pa.array(counts, pa.binary()),
        }
    )


def _encode(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode each slice into one binary: 7 bits per byte, and a set high bit ends a value."""
    values = values.astype(np.uint64)
    sizes = np.ones(len(values), np.uint8)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= np.uint64(1 << shift)
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    position = offsets[:-1]
    while len(values):
        data[position] = values.astype(np.uint8) & 127
        pending = np.flatnonzero(values > 127)
        values = values[pending] >> np.uint64(7)
        position = position[pending] + 1
    data[offsets[1:] - 1] |= 128
    return from_byte_buffer(data, offsets[bounds])


def _decode(runs: pa.Array) -> np.ndarray:
    data, _ = to_byte_buffer(runs)
    ends = np.flatnonzero(data > 127)
    sizes = np.diff(ends, prepend=-1)
    values = (data[ends] & 127).astype(np.uint64)
    for offset in range(1, sizes.max(initial=0)):
        pending = np.flatnonzero(sizes > offset)
        values[pending] = values[pending] << np.uint64(7) | data[ends[pending] - offset]
    return values


def _compress_ints(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, so unused high bytes compress away."""
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8).T
    return zstandard.compress(planes.tobytes(), 1)


def _decompress_ints(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(8, -1)
    return planes.T.copy().view("<i8").ravel()
