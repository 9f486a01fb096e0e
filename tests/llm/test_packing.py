"""Tests for sequence packing against a naive best-fit loop, and for lossless token round trips."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from plantwatch.llm import tokenizer
from plantwatch.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    split_into_pieces,
    pack,
)
from plantwatch.llm.texts import to_byte_buffer
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import make_df

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20)), st.integers(1, 4))
def test_bitset_packer_matches_linear_search_of_open_bins(lengths, max_open_bins):
    packer, free_capacities, used_by_bin = (
        BestFitPacker(20, max_open_bins),
        [],
        Counter(),
    )
    for length in lengths:
        best_fit = min(
            (capacity for capacity in free_capacities if capacity >= length), default=20
        )
        if best_fit < 20:
            free_capacities.remove(best_fit)
        if best_fit > length:
            free_capacities = [
                *sorted(free_capacities)[len(free_capacities) == max_open_bins :],
                best_fit - length,
            ]
        bin_id, offset = packer.place(length)
        assert offset == 20 - best_fit == used_by_bin[bin_id]
        used_by_bin[bin_id] += length


@pytest.mark.parametrize("file", [WORDS, BYTES])
def test_segmented_encoding_matches_full_text_encoding(file, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHE_BYTES", 20_000)
    encoder = tokenizer.Encoder(tokenizer.read_tokenizer(file))
    rng = random.Random(3)
    fragments = [*" \n\t\r  　\x1c\x85aZ9.,!?'sé́Σ漢", "  ", "'ll", "<|endoftext|>"]
    for _ in range(4):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)
        ]
        segments = encoder.segments(pa.array(texts))
        for text, (start, stop) in zip(texts, pairwise(segments.offsets), strict=True):
            assert to_byte_buffer(segments.ids[start:stop])[0].view(
                "<u4"
            ).tolist() == encoder.ids(text)


def test_rejects_tokenizer_that_crosses_segment_boundaries(tmp_path):
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer.read_tokenizer(BYTES))
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    prefix_space_tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="across the ends of words"):
        tokenizer.read_tokenizer(str(tmp_path / "prefixing.json"))


def test_sequences_contain_every_input_token_exactly_once(spark):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(rng, rng.choice([2, 5, 9, 14, 300])) for _ in range(150)),
    ]
    rows = [*enumerate(texts), (12, texts[12]), (12, texts[12]), (None, "nameless")]
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows])
    pieces = split_into_pieces(
        with_conflicting_columns(docs, "piece", "ids"), WORDS, capacity=64
    ).checkpoint()
    packed = pack(
        with_conflicting_columns(pieces, "lane", "offset"),
        len(rows),
        capacity=64,
        open_bins=32,
    )

    encoder = tokenizer.Encoder(tokenizer.read_tokenizer(WORDS))
    expected = Counter()
    for doc_id, text in rows:
        token_ids = [*encoder.ids(text or ""), 0]
        expected.update(
            (doc_id, *token_ids[start : start + 64])
            for start in range(0, len(token_ids), 64)
        )
    sequences = assemble_sequences(packed).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(token_ids) <= 64 and sequence.offsets[0] == 0
        spans = zip(sequence.doc_ids, pairwise([*sequence.offsets, len(token_ids)]))
        actual.update(
            (doc_id, *token_ids[start:stop]) for doc_id, (start, stop) in spans
        )
    assert actual == expected
    assert (
        len(sequences)
        <= 1.02 * sum(len(piece) - 1 for piece in expected.elements()) / 64
    )
    assert packed.filter("start <> 64 * piece OR 4 * length <> length(ids)").isEmpty()
    repacked = pack(pieces.repartition(3), len(rows), capacity=64, open_bins=32)
    assert to_sorted_rows(repacked) == to_sorted_rows(packed.drop("lane"))


def test_packs_in_draw_order_and_evicts_fullest_bin_first(spark):
    pieces = make_df(
        spark, "draw long, length long", list(enumerate([7, 8, 6, 2, 4]))[::-1]
    )
    packed = pack(pieces, documents=1, capacity=10, open_bins=2)
    # The 6-token piece opens a third bin, evicting the 8-token bin before the 2-token piece can fill it.
    assert to_sorted_rows(packed) == [
        (2, 0, 7),
        (4, 2, 6),
        (6, 2, 0),
        (7, 0, 0),
        (8, 1, 0),
    ]


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack(split_into_pieces(make_documents(spark, []), WORDS), 0)
        ).collect()
        == []
    )
