"""Word-level text utilities for Spark columns and for Arrow/NumPy arrays inside a task.

A word is a sequence of characters other than ASCII whitespace. A null text has no words.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2 << 20

_ROW_OVERHEAD_BYTES = 32


def sanitize_text(name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with '' and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def long_id(name: str = "doc_id") -> Column:
    """Cast the named ID column to long."""
    return F.col(name).cast("long").alias(name)


def word_count(text: Column) -> Column:
    """Count the words in a non-null text column."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def iter_chunks(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of similar byte size, so working memory does not depend on batch size."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    end_offsets = np.cumsum(sizes)
    total_bytes = int(sizes.sum())
    target_offsets = np.linspace(0, total_bytes, -(-total_bytes // target_bytes) + 1)
    boundaries = np.unique(np.searchsorted(end_offsets, target_offsets, side="right"))
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


class Words(NamedTuple):
    """Flattened, dictionary-encoded words: `codes` index `vocabulary`, `counts` are per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, deterministic across tasks."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )


def split_words(texts: pa.Array) -> Words:
    """Split texts into words without allocating a Python object per word."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def extend_hash(sequence_hash: np.ndarray, word_hash: np.ndarray) -> np.ndarray:
    """Return the hash of each word sequence after appending one word (SplitMix64 finaliser)."""
    mixed = sequence_hash * np.uint64(0x9E3779B97F4A7C15) + word_hash
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def run_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the lengths of consecutive runs."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given the run lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with `data`; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
