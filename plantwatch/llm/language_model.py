"""Score texts with an n-gram model of the corpus, represented as a weighted backoff automaton.

Every n-gram of the training texts is an arc, and every lower-order n-gram is also a state. A word
is predicted from a history h as

    P(w | h) = (count(h w) + prior(h) * P(w | h without its first word)) / (count(h) + prior(h))

down to add-one unigrams, where all out-of-vocabulary words share one extra entry. This is
Witten-Bell smoothing, with the number of distinct successors of h estimated by Heaps' law instead
of counted: prior(h) = smoothing * count(h) ** 0.75. As a result, no task has to see all arcs of a
frequent state. A word without an arc takes the state's failure arc, with weight
prior(h) / (count(h) + prior(h)).

The full automaton is never materialized. Each block of documents fetches the counts for the part
reachable from its texts and traverses it in a single left-to-right pass.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from plantwatch.llm.tally import (
    Block,
    KeyCounts,
    estimate_words,
    key_bits,
    with_corpus_counts,
)
from plantwatch.llm.texts import (
    extend_hash,
    long_id,
    lengths_to_offsets,
    positions_in_runs,
    split_words,
    sanitize_text,
)

HEAPS_EXPONENT = 0.75

_END, _END_HASH = 0, 0x2545F4914F6CDD1D
_ROOT = 0
_LANE_TOKENS = 128
_SPARE_KEY_BITS = 18
_SCORES_SCHEMA = (
    "doc_id long, trained_on boolean, n_tokens long, n_known long, train_tokens long,"
    " unigram_score double, score double"
)


def score_texts(
    docs: DataFrame, training: Column, order: int = 3, smoothing: float = 5.0
) -> DataFrame:
    """Train on the rows where `training` is true, and score the `text` of every row.

    A text's tokens are its ASCII-lowercased words plus one end token. Returns one row per input
    row: `doc_id`, `trained_on`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`,
    and the log10 probabilities `unigram_score` and `score`.

    A null text is treated as empty and has only its end token; a null `training` is treated as
    false; null ids are preserved. Duplicate rows are counted and scored separately. Without
    training rows, all scores are 0. Other columns are ignored. Words are identified by 64-bit
    hashes, and longer n-grams by hashes with a collision rate of about one in 250,000.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("the order must be at least 1 and the smoothing positive")
    input_df = docs.select(
        long_id(), training.eqNullSafe(True).alias("trained_on"), sanitize_text()
    )
    estimated_words = estimate_words(input_df)
    model = _ModelConfig(order, smoothing, key_bits(estimated_words, _SPARE_KEY_BITS))
    count_fn = partial(_count_block, model)
    score_fn = partial(_score_block, model)
    return with_corpus_counts(
        input_df, count_fn, score_fn, _SCORES_SCHEMA, estimated_words, census=True
    )


class _ModelConfig(NamedTuple):
    order: int
    smoothing: float
    bits: int


class _TokenStream(NamedTuple):
    """The concatenated tokens of a batch of texts, as indices into `hashes`."""

    hashes: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray


class _Automaton(NamedTuple):
    """Arcs sorted by `state * labels + token`, and one failure arc per state."""

    labels: int
    arcs: np.ndarray
    arc_target: np.ndarray
    arc_weight: np.ndarray
    failure_target: np.ndarray
    failure_weight: np.ndarray

    def traverse(self, tokens: np.ndarray, context_size: int) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        A state depends only on the last `context_size` tokens, so the stream is split into lanes
        that are processed in lockstep, each after a warm-up of that many tokens.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        padded = np.pad(tokens, (context_size, _LANE_TOKENS), constant_values=_END)
        states = np.full(len(lane_starts), _ROOT, np.int64)
        step_weights = [
            self._step(states, padded[lane_starts + i])
            for i in range(context_size + _LANE_TOKENS)
        ]
        return np.column_stack(step_weights[context_size:]).ravel()[: len(tokens)]

    def _step(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one token each and return the transition weights.

        Backoff always terminates because the root has an arc for every token.
        """
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arc_keys = states[pending] * self.labels + tokens[pending]
            arc_idx = np.searchsorted(self.arcs, arc_keys).clip(max=len(self.arcs) - 1)
            has_arc = self.arcs[arc_idx] == arc_keys
            matched = pending[has_arc]
            arc_idx = arc_idx[has_arc]
            pending = pending[~has_arc]
            weights[matched] += self.arc_weight[arc_idx]
            states[matched] = self.arc_target[arc_idx]
            weights[pending] += self.failure_weight[states[pending]]
            states[pending] = self.failure_target[states[pending]]
        return weights


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[_TokenStream, np.ndarray]:
    words = split_words(pc.ascii_lower(batch["text"]))
    tokens = np.insert(words.codes + 1, np.cumsum(words.counts), _END)
    stream = _TokenStream(
        np.insert(words.hashes(), _END, _END_HASH), tokens, words.counts + 1
    )
    return stream, batch["trained_on"].to_numpy(zero_copy_only=False)


def _iter_ngrams(
    stream: _TokenStream, model: _ModelConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the distinct keys, end positions and key indices of the n-grams for each n >= 2.

    The end token before a text serves as its start token; no n-gram extends back past it.
    """
    positions = positions_in_runs(stream.lengths)
    token_hashes = hashes = stream.hashes[stream.tokens]
    for length in range(2, model.order + 1):
        hashes = extend_hash(np.roll(hashes, 1), token_hashes)
        ends = np.flatnonzero(positions >= length - 2)
        keys, key_idx = np.unique(
            hashes[ends] >> np.uint64(64 - model.bits), return_inverse=True
        )
        yield keys, ends, key_idx


def _count_block(model: _ModelConfig, batch: pa.RecordBatch) -> Block:
    stream, trained_on = _tokenize_batch(batch)
    train_mask = np.repeat(trained_on, stream.lengths)
    sort_order = np.argsort(stream.hashes, kind="stable")
    counts = np.bincount(stream.tokens, train_mask)
    tables = [KeyCounts(stream.hashes[sort_order], counts[sort_order], 64)]
    for keys, ends, key_idx in _iter_ngrams(stream, model):
        tables.append(
            KeyCounts(keys, np.bincount(key_idx, train_mask[ends]), model.bits)
        )
    ids = batch["doc_id"]
    null_id_mask = ids.is_null().to_numpy(zero_copy_only=False)
    return Block(
        tables, [*stream, ids.fill_null(0).to_numpy(), null_id_mask, trained_on]
    )


def _score_block(
    model: _ModelConfig,
    parked: list[np.ndarray],
    totals: list[np.ndarray],
    train_tokens: int,
    vocabulary: int,
) -> pa.Table:
    hashes, tokens, lengths, ids, null_id_mask, trained_on = parked
    stream = _TokenStream(hashes.view(np.uint64), tokens, lengths)
    counts = np.empty_like(totals[0])
    counts[np.argsort(stream.hashes, kind="stable")] = totals[0]
    unigram_probs = (counts + 1) / (train_tokens + vocabulary + 1)
    automaton = _build_automaton(model, stream, unigram_probs, [counts, *totals[1:]])
    sum_per_text = partial(np.add.reduceat, indices=lengths_to_offsets(lengths)[:-1])
    return pa.table(
        {
            "doc_id": pa.array(ids, mask=null_id_mask > 0),
            "trained_on": trained_on > 0,
            "n_tokens": lengths,
            "n_known": sum_per_text(np.sign(counts)[tokens]),
            "train_tokens": np.full(len(ids), train_tokens, np.int64),
            "unigram_score": sum_per_text(np.log10(unigram_probs)[tokens]),
            "score": sum_per_text(automaton.traverse(tokens, model.order - 1)),
        }
    )


def _build_automaton(
    model: _ModelConfig,
    stream: _TokenStream,
    unigram_probs: np.ndarray,
    counts: list[np.ndarray],
) -> _Automaton:
    """Build the automaton for a token stream.

    Assigns ids to the root and the n-grams, shortest first, then adds arcs for all unigrams and
    for the longer n-grams seen in training.
    """
    num_labels = len(unigram_probs)
    offsets = 1 + lengths_to_offsets(np.array([len(part) for part in counts]))
    flat_counts = np.concatenate([[0], *counts])
    num_states = offsets[-2]
    prior = model.smoothing * np.maximum(flat_counts[:num_states], 1) ** HEAPS_EXPONENT
    history, suffix, label = np.full((3, len(flat_counts)), _ROOT, np.int32)
    probs = np.ones(len(flat_counts))
    label[1 : offsets[1]], probs[1 : offsets[1]] = np.arange(num_labels), unigram_probs

    ngram_ending_at = stream.tokens + 1
    for offset, (keys, ends, key_idx) in zip(offsets[1:], _iter_ngrams(stream, model)):
        ngram_ids = key_idx + offset
        ngrams = slice(offset, offset + len(keys))
        history[ngram_ids], suffix[ngram_ids] = (
            ngram_ending_at[ends - 1],
            ngram_ending_at[ends],
        )
        label[ngram_ids], ngram_ending_at[ends] = stream.tokens[ends], ngram_ids
        weight = prior[history[ngrams]]
        smoothed = flat_counts[ngrams] + weight * probs[suffix[ngrams]]
        probs[ngrams] = smoothed / (flat_counts[history[ngrams]] + weight)

    ngrams = np.r_[
        1 : offsets[1], offsets[1] + np.flatnonzero(flat_counts[offsets[1] :])
    ]
    arcs = history[ngrams].astype(np.int64) * num_labels + label[ngrams]
    ngrams = ngrams[np.argsort(arcs)]
    arcs.sort()
    targets = np.where(ngrams < num_states, ngrams, suffix[ngrams]).astype(np.int32)
    targets[label[ngrams] == _END] = targets[_END]
    failure_weights = np.log10(prior / (flat_counts[:num_states] + prior))
    return _Automaton(
        num_labels,
        arcs,
        targets,
        np.log10(probs[ngrams]),
        suffix[:num_states],
        failure_weights,
    )
