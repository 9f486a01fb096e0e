"""Tests for incremental token counts against a full re-encoding of the edited texts."""

import random

import pytest
from pyspark.sql import functions as F

from plantwatch.llm.token_counts import EDITS_TYPE, apply_edits, build_trees
from plantwatch.llm.tokenizer import Encoder, read_tokenizer
from tests.compare import to_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.samples import make_df

BYTE_BPE_FILE = "byte_bpe_50k.json"


def generate_random_edits(rng: random.Random, text: str) -> tuple[list[tuple], str]:
    """Return random edits, including boundary and out-of-range positions, and the edited text."""
    edits = []
    for _ in range(rng.randrange(12)):
        start = rng.choice(
            [0, len(text), len(text) + 3, *rng.choices(range(len(text) + 1), k=6)]
        )
        length = rng.choice([0, 1, 1, 2, 7, 300])
        replacement = rng.choice(
            ["", "", " ", "\n\n", "'s", ".", "x", "́", "😀 ", prose(rng, 120)]
        )
        edits.append((start, length, replacement))
        text = text[:start] + replacement + text[start + length :]
    return edits, text


@pytest.mark.parametrize("file", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_trees_remain_exact_after_two_rounds_of_edits(spark, file):
    rng = random.Random(5)
    encoder = Encoder(read_tokenizer(file))
    input_texts = [
        *EDGE_CASE_TEXTS * 3,
        *(prose(rng, rng.choice([3, 40, 400])) for _ in range(60)),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, input_texts), "n_tokens", "char_sums"
    ).coalesce(1)
    trees, texts = build_trees(docs, file), [text or "" for text in input_texts]
    for _ in range(2):
        previous_counts = [len(encoder.ids(text)) for text in texts]
        edits, texts = zip(*(generate_random_edits(rng, text) for text in texts))
        edits_df = make_df(spark, f"doc_id long, edits {EDITS_TYPE}", enumerate(edits))
        trees = apply_edits(
            trees.join(edits_df, "doc_id"), F.col("edits"), file
        ).checkpoint()
        for row in trees.collect():
            assert row.text == texts[row.doc_id]
            assert row.n_tokens == len(encoder.ids(row.text))
            assert row.n_tokens - row.tokens_added == previous_counts[row.doc_id]
            assert row.char_sums[1] == len(row.text)
            for sums in (row.char_sums, row.token_sums):
                assert sums[1 : len(sums) // 2] == [
                    left + right for left, right in zip(sums[2::2], sums[3::2])
                ]


def test_edit_in_long_text_reencodes_only_nearby_characters(spark):
    text = prose(random.Random(6), 100_000)
    edit = F.array(F.struct(F.lit(300_000), F.lit(4), F.lit("changed")))
    (row,) = apply_edits(
        build_trees(make_documents(spark, [text]), BYTE_BPE_FILE), edit, BYTE_BPE_FILE
    ).collect()
    assert row.n_tokens == len(Encoder(read_tokenizer(BYTE_BPE_FILE)).ids(row.text))
    assert 0 < row.encoded_chars < 300


def test_handles_null_edits_and_duplicate_rows(spark):
    docs = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, "one two", None, None, None)] * 2
    ).coalesce(1)
    trees = build_trees(docs, BYTE_BPE_FILE).checkpoint()
    malformed_edits = F.expr(
        "array(NULL, (NULL, 1, 'x'), (0, NULL, 'a '), (5, 4, NULL), (-9, -1, '>'))"
    )
    columns = ("doc_id", "text", "n_tokens")
    assert (
        to_sorted_rows(
            apply_edits(trees, malformed_edits, BYTE_BPE_FILE).select(*columns)
        )
        == [(None, ">a one", 3)] * 2
    )
    unedited = apply_edits(trees, F.lit(None), BYTE_BPE_FILE)
    assert to_sorted_rows(unedited.select(*columns)) == [(None, "one two", 2)] * 2
    assert (
        apply_edits(
            build_trees(docs.limit(0), BYTE_BPE_FILE), malformed_edits, BYTE_BPE_FILE
        ).collect()
        == []
    )
