"""Segment-level tokenization with a cache that avoids re-encoding repeated words.

A segment ends where a space or line feed follows a non-whitespace character, or a punctuation mark
follows an ASCII letter. Pre-tokens of byte-level and word-level BPE never span such a boundary, so
the token IDs of a text are the concatenated IDs of its segments.
"""

import os
import re
import string
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from plantwatch.llm.texts import from_byte_buffer, lengths_to_offsets, to_byte_buffer

PUNCTUATION = "!#$%&*,.:;?"
SEGMENT_BOUNDARY = re.compile(rf"(?<=\S)(?=[ \n])|(?<=[A-Za-z])(?=[{PUNCTUATION}])")
CACHE_BYTES = 24 << 20

_SEGMENTS_PER_CALL = 128
_PROBE_TEXT = "It's  a test,\n\n of 12 cuts \nin one text... "
_ALL_BYTES = np.arange(256)
_IS_LETTER = np.isin(_ALL_BYTES, list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(_ALL_BYTES, list(PUNCTUATION.encode()))


def read_tokenizer(path: str) -> str:
    """Read and validate a `tokenizers` JSON file; relative paths resolve against `$TOKENIZER_DIR`.

    The returned JSON is shipped with the job, so executors do not need access to the file.
    """
    tokenizer_json = Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(
        encoding="utf-8"
    )
    if not Encoder(tokenizer_json).respects_segments():
        raise ValueError(f"the tokenizer {path} forms tokens across the ends of words")
    return tokenizer_json


class Segments(NamedTuple):
    """Text segments, their token IDs (little-endian uint32) and each text's first segment index."""

    texts: pa.Array
    ids: pa.Array
    offsets: np.ndarray


class Encoder:
    """A per-task tokenizer with a bounded cache of encoded segments."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()

    def ids(self, text: str) -> list[int]:
        """Return the token IDs of one text, without adding special tokens."""
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def respects_segments(self) -> bool:
        """Check that segmentation preserves the token IDs of a probe text and all added tokens."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        text = _PROBE_TEXT + " ".join(token.content for token in added_tokens)
        return self.ids(text) == list(
            chain(*map(self.ids, SEGMENT_BOUNDARY.split(text)))
        )

    def segments(self, texts: pa.Array) -> Segments:
        """Split texts into segments and encode them. `texts` must not contain nulls."""
        data, text_offsets = to_byte_buffer(texts)
        boundaries = _segment_boundary_mask(data)
        boundaries[text_offsets] = True
        boundaries = np.flatnonzero(boundaries)
        segments = from_byte_buffer(data, boundaries).view(pa.string())
        if self._known.nbytes + self._known_ids.nbytes > CACHE_BYTES:
            self._forget()
        # Cached segments go first so they keep their dictionary indices; new ones are appended.
        n_cached = len(self._known)
        dict_encoded = pa.concat_arrays([self._known, segments]).dictionary_encode()
        self._known = dict_encoded.dictionary
        misses = batched(
            self._known[n_cached:].to_numpy(zero_copy_only=False), _SEGMENTS_PER_CALL
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *map(self._encode, misses)]
        )
        ids = self._known_ids.take(dict_encoded.indices[n_cached:])
        return Segments(segments, ids, np.searchsorted(boundaries, text_offsets))

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array(
            [], pa.binary()
        )

    def _encode(self, segments: tuple[str, ...]) -> pa.Array:
        encoding = self._tokenizer.encode(
            segments, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4")
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(segments)
        )
        return from_byte_buffer(ids, ids.itemsize * lengths_to_offsets(lengths))


def _segment_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 byte offsets at which a segment may end."""
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & (data[:-1] > 0x20)
    # Non-ASCII whitespace starts with these lead bytes. Skipping a boundary is always safe.
    mask[2:] &= data[:-1] != 0xC2
    mask[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
    mask[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    return mask
