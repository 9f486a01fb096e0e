"""Incremental token counts that are updated after edits without re-encoding whole documents.

Each document has a segment tree. A leaf is a text span aligned to pre-token boundaries, and every
node stores the character and token counts of its subtree. An edit locates the affected leaves by
descending the character sums, re-encodes only those, and propagates the deltas to the root.
The trees are plain columns, so they can be persisted with the documents and updated later.
"""

from collections.abc import Iterator
from itertools import batched, zip_longest

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.texts import iter_chunks, long_id, lengths_to_offsets, sanitize_text
from plantwatch.llm.tokenizer import SEGMENT_BOUNDARY, Encoder, read_tokenizer

SEGMENTS_PER_LEAF = 16
EDITS_TYPE = "array<struct<start: long, length: long, replacement: string>>"

_TREES_SCHEMA = (
    "doc_id long, text string, n_tokens long, char_sums array<int>, token_sums array<int>,"
    " encoded_chars long"
)


class SegmentTree:
    """Character and token sums in heap layout: the root is 1, node n has children 2n and 2n + 1."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def over(cls, leaf_chars: list[int], leaf_tokens: list[int]) -> "SegmentTree":
        """Build a tree from per-leaf counts, padding with empty leaves to a power of two."""
        return cls(_build_sum_tree(leaf_chars), _build_sum_tree(leaf_tokens))

    def find(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf at or nearest character `position`."""
        node = 1
        start = 0
        position = min(max(position, 0), self.chars[1] - 1)
        while 2 * node < len(self.chars):
            node *= 2
            if position >= start + self.chars[node]:
                node, start = node + 1, start + self.chars[node]
        return node, start

    def replace(
        self, first: int, last: int, chars: list[int], tokens: list[int]
    ) -> None:
        """Replace leaves `first` through `last`, rebuilding the tree if the new ones do not fit."""
        for sums, values in ((self.chars, chars), (self.tokens, tokens)):
            if len(values) > last - first + 1:
                leaves = sums[len(sums) // 2 : first] + values + sums[last + 1 :]
                if sums is self.chars:
                    non_empty = [count > 0 for count in leaves]
                sums[:] = _build_sum_tree(
                    [leaf for leaf, keep in zip(leaves, non_empty) if keep]
                )
                continue
            for node, value in zip_longest(range(first, last + 1), values, fillvalue=0):
                delta = value - sums[node]
                while node:
                    sums[node] += delta
                    node //= 2


def build_trees(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return `doc_id`, `text`, `n_tokens`, the segment tree and `encoded_chars` for each document.

    A null text is treated as empty and has 0 tokens. Duplicate rows each get a tree, null IDs are
    passed through, and other columns are ignored.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)

    def build_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            encoder = encoder or Encoder(tokenizer_json)
            trees = list(_build_segment_trees(batch["text"], encoder))
            yield _rows(
                batch["doc_id"], batch["text"], trees, [tree.chars[1] for tree in trees]
            )

    return docs.select(long_id(), sanitize_text()).mapInArrow(
        build_partition, _TREES_SCHEMA
    )


def apply_edits(trees: DataFrame, edits: Column, tokenizer_file: str) -> DataFrame:
    """Apply each document's `edits` to the output of `build_trees` and append `tokens_added`.

    `edits` is an array of (`start`, `length`, `replacement`), in zero-based code points. Edits are
    applied in order, each to the result of the previous one. Spans are clamped to the text. Null
    edits and edits with a null start are skipped; a null length or replacement is treated as empty.
    `encoded_chars` is the number of characters re-encoded. The tokenizer must be the one the trees
    were built with.
    """
    tokenizer_json = read_tokenizer(tokenizer_file)

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            encoder = encoder or Encoder(tokenizer_json)
            columns = batch.select(["text", "char_sums", "token_sums", "edits"])
            rows = zip(
                *(column.to_numpy(zero_copy_only=False) for column in columns),
                strict=True,
            )
            edited = _rows(
                batch["doc_id"],
                *zip(*(_apply_document_edits(*row, encoder) for row in rows)),
            )
            tokens_added = pc.subtract(edited["n_tokens"], batch["n_tokens"])
            yield edited.append_column("tokens_added", tokens_added)

    def normalize_edit(edit: Column) -> Column:
        length = F.greatest(edit["length"], F.lit(0)).alias("length")
        return F.struct(
            edit["start"], length, F.concat_ws("", edit["replacement"]).alias("new")
        )

    valid_edits = F.filter(
        edits.cast(EDITS_TYPE), lambda edit: edit["start"].isNotNull()
    )
    normalized = F.coalesce(F.transform(valid_edits, normalize_edit), F.array()).alias(
        "edits"
    )
    input_df = trees.select(
        "doc_id", "text", "n_tokens", "char_sums", "token_sums", normalized
    )
    return input_df.mapInArrow(update_partition, f"{_TREES_SCHEMA}, tokens_added long")


def _build_sum_tree(leaves: list[int]) -> list[int]:
    width = 1 << max(0, len(leaves) - 1).bit_length()
    sums = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        sums[node] = sums[2 * node] + sums[2 * node + 1]
    return sums


def _build_segment_trees(texts: pa.Array, encoder: Encoder) -> Iterator[SegmentTree]:
    segments = encoder.segments(texts)
    chars = lengths_to_offsets(pc.utf8_length(segments.texts).to_numpy())
    tokens = lengths_to_offsets(pc.binary_length(segments.ids).to_numpy() // 4)
    for start, stop in zip(
        segments.offsets[:-1].tolist(), segments.offsets[1:].tolist()
    ):
        bounds = np.array([*range(start, stop, SEGMENTS_PER_LEAF), stop])
        yield SegmentTree.over(
            np.diff(chars[bounds]).tolist(), np.diff(tokens[bounds]).tolist()
        )


def _apply_document_edits(
    text: str,
    char_sums: np.ndarray,
    token_sums: np.ndarray,
    edits: np.ndarray,
    encoder: Encoder,
) -> tuple[str, SegmentTree, int]:
    tree = SegmentTree(char_sums.tolist(), token_sums.tolist())
    encoded_chars = 0
    for edit in edits:
        start = min(max(edit["start"], 0), len(text))
        stop = min(max(edit["start"] + edit["length"], 0), len(text))
        # Include one unedited character on each side so the region's ends remain valid boundaries.
        (first_leaf, region_start), (last_leaf, region_end) = tree.find(
            start - 1
        ), tree.find(stop)
        region_end += tree.chars[last_leaf]
        region = text[region_start:start] + edit["new"] + text[stop:region_end]
        text = text[:region_start] + region + text[region_end:]
        segments = SEGMENT_BOUNDARY.split(region)
        leaves = ["".join(group) for group in batched(segments, 2 * SEGMENTS_PER_LEAF)]
        token_counts = [len(encoder.ids(leaf)) for leaf in leaves]
        tree.replace(
            first_leaf, last_leaf, [len(leaf) for leaf in leaves], token_counts
        )
        encoded_chars += len(region)
    return text, tree, encoded_chars


def _rows(doc_ids: pa.Array, texts, trees, encoded_chars) -> pa.RecordBatch:
    sums_type = pa.list_(pa.int32())
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": pa.array(texts, pa.string()),
            "n_tokens": pa.array([tree.tokens[1] for tree in trees], pa.int64()),
            "char_sums": pa.array([tree.chars for tree in trees], sums_type),
            "token_sums": pa.array([tree.tokens for tree in trees], sums_type),
            "encoded_chars": pa.array(encoded_chars, pa.int64()),
        }
    )
