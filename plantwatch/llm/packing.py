"""Pack tokenized documents into training sequences using online bounded-space best-fit packing.

`split_into_pieces` tokenizes the documents, `pack` assigns each piece a sequence and offset, and
`assemble_sequences` concatenates the pieces of each sequence. Token ids are stored as binary, in
little-endian uint32 format.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plantwatch.llm.texts import (
    iter_chunks,
    from_byte_buffer,
    long_id,
    lengths_to_offsets,
    run_indices,
    positions_in_runs,
    to_byte_buffer,
    sanitize_text,
)
from plantwatch.llm.tokenizer import Encoder, read_tokenizer

SEQUENCE_TOKENS = 2048
OPEN_BINS = 4096

_ID_BYTES = 4
_PIECES_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids binary, draw long"
)


class BestFitPacker:
    """An online best-fit bin packer that keeps at most `open_bins` bins open.

    `_spaces` is a bitmask in which bit n is set while some open bin has exactly n tokens of free
    space. The best fit for an item is the lowest set bit at or above its length, and the fullest
    bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, open_bins: int):
        self._capacity = capacity
        self._most_open = open_bins
        self._bins: dict[int, list[int]] = defaultdict(list)
        self._spaces = self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset in it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"{length} tokens do not make a piece of 1 to {self._capacity}"
            )
        if self._spaces >> length:
            bin_id, free = self._take(length)
        else:
            bin_id, free = self._started, self._capacity
            self._started += 1
        if free > length:
            if self._open == self._most_open:
                self._take(0)
            self._bins[free - length].append(bin_id)
            self._spaces |= 1 << (free - length)
            self._open += 1
        return bin_id, self._capacity - free

    def _take(self, min_free: int) -> tuple[int, int]:
        """Pop the fullest bin with at least `min_free` space and return its id and free space."""
        fit_mask = self._spaces >> min_free
        free = min_free + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins[free].pop()
        if not self._bins[free]:
            self._spaces ^= 1 << free
        self._open -= 1
        return bin_id, free


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split only documents over `capacity` tokens.

    Returns `doc_id`, `piece` (zero-based), `start`, `length`, `ids` and `draw`, a deterministic
    shuffle key for `pack`. A null or empty text yields one piece containing only `eos_id`.
    Duplicate rows each yield their own pieces, null ids are preserved, and other columns are
    ignored.
    """
    if capacity < 1:
        raise ValueError(f"the capacity must be at least 1, not {capacity}")
    spec = read_tokenizer(tokenizer_file)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen_counts = None, Counter()
        for batch in batches:
            encoder = encoder or Encoder(spec)
            for rows in iter_chunks(batch["text"]):
                pieces = _pieces(batch[rows], encoder, capacity, eos_id)
                yield pieces.append_column(
                    "draw", _compute_shuffle_keys(pieces, seen_counts)
                )

    return docs.select(long_id(), sanitize_text()).mapInArrow(
        encode_batches, _PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame,
    documents: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in that sequence, and drop `draw`.

    Pieces are bucketed into lanes by the pseudorandom `draw`. Each lane has its own packer, which
    places pieces in `draw` order without lookahead. `documents`, the approximate document count,
    sizes the lanes so that a packer rarely has to close a bin early. The result is independent of
    row order. Other columns are preserved, but any existing `sequence_id` or `offset` is replaced.
    """
    if open_bins < 1:
        raise ValueError(f"at least one bin must be open, not {open_bins}")
    num_lanes = documents // (2 * open_bins) + 1
    pieces = pieces.drop("sequence_id", "offset")
    lane = F.pmod("draw", F.lit(num_lanes)).alias("lane")
    partitioned = pieces.select(lane, F.struct("*").alias("piece")).repartition("lane")
    ordered = partitioned.sortWithinPartitions("lane", "piece.draw")

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, packer = None, None
        for batch in batches:
            lane_ids = batch["lane"].to_numpy()
            lengths = batch["piece"].field("length").to_numpy()
            placements = np.empty((len(batch), 2), np.int64)
            for row, (lane_id, length) in enumerate(
                zip(lane_ids.tolist(), lengths.tolist())
            ):
                if lane_id != current_lane:
                    current_lane = lane_id
                    packer = BestFitPacker(capacity, open_bins)
                placements[row] = packer.place(length)
            columns = [
                batch["piece"],
                placements[:, 0] * num_lanes + lane_ids,
                placements[:, 1],
            ]
            yield pa.record_batch(columns, ["piece", "sequence_id", "offset"])

    schema = (
        StructType([ordered.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        ordered.mapInArrow(pack_batches, schema)
        .select("piece.*", "sequence_id", "offset")
        .drop("draw")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `ids` and its pieces' ordered `doc_ids` and `offsets`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(parts)
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _pieces(
    docs: pa.RecordBatch, encoder: Encoder, capacity: int, eos_id: int
) -> pa.RecordBatch:
    segments = encoder.segments(docs["text"])
    data, bounds = to_byte_buffer(segments.ids)
    bounds = bounds[segments.offsets] // _ID_BYTES
    ids = np.insert(data.view("<u4"), bounds[1:], eos_id)
    doc_lengths = np.diff(bounds) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = run_indices(piece_counts)
    piece_indices = positions_in_runs(piece_counts)
    lengths = np.minimum(doc_lengths[doc_indices] - piece_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": lengths,
            "ids": from_byte_buffer(ids, _ID_BYTES * lengths_to_offsets(lengths)),
        }
    )


def _compute_shuffle_keys(pieces: pa.RecordBatch, seen_counts: Counter) -> pa.Array:
    """Hash each piece, seeded by its occurrence count so that duplicates get different keys."""
    shuffle_keys = []
    for doc_id, start, ids in zip(
        *pieces.select(["doc_id", "start", "ids"]).to_pydict().values()
    ):
        digest = xxhash.xxh3_64_digest(f"{doc_id} {start} ".encode() + ids)
        seen_counts[digest] += 1
        shuffle_keys.append(
            xxhash.xxh3_64_intdigest(digest, seed=seen_counts[digest]) >> 1
        )
    return pa.array(shuffle_keys, pa.int64())
