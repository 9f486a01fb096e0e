"""Toxicity scoring with a weighted lexicon, and fitting that lexicon to labelled documents."""

import heapq
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from plantwatch.llm.lexicon import (
    PREFIX_MARK,
    THRESHOLD,
    Lexicon,
    Matcher,
    density,
    normalize_texts,
    density_to_score,
)
from plantwatch.llm.texts import (
    CHUNK_BYTES,
    iter_chunks,
    run_indices,
    split_words,
    sanitize_text,
)
from plantwatch.operators.keyed import can_broadcast, row_size_sql, sum_columns
from plantwatch.storage.scratch import materialize_with_metrics, materialize_as_parquet

MAX_LABELLED = 50_000
CANDIDATES_PER_PASS = 2_000
STEM_LENGTHS = range(3, 9)

_MIN_TOXIC_TEXTS = 3
_MIN_PRECISION = 0.6
# In training, a toxic text is fully explained at this density; a term must reach the minimum gain.
_EXPLAINED_DENSITY = 1.5
_MIN_GAIN = 2.0
_FALSE_POSITIVE_COST = 0.5
_SEED_TEXTS = 3
_MAX_TASK_BYTES = 8 * CHUNK_BYTES


def toxicity_score(lexicon: Lexicon = Lexicon(), column: str = "text") -> Column:
    """Score a text column for toxicity, from 0 to 1; null, empty or unmatched texts score 0."""

    @F.arrow_udf("double")
    def toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for densities in _compute_densities(lexicon, batches):
            yield pa.array(density_to_score(densities, lexicon.limit))

    return toxicity(sanitize_text(column))


def drop_toxic(docs: DataFrame, lexicon: Lexicon = Lexicon()) -> DataFrame:
    """Keep rows whose `text` scores below `THRESHOLD`, unchanged, including duplicates and nulls."""
    return docs.filter(toxicity_score(lexicon) < THRESHOLD)


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed: Lexicon = Lexicon(),
    max_labelled: int = MAX_LABELLED,
) -> Lexicon:
    """Extend and reweight the `seed` lexicon using `labels` (`doc_id`, `toxic`: 0 or 1).

    Fits on at most `max_labelled` documents, sampled by ID hash. Candidates are words and stems
    that occur mostly in toxic texts. They are selected greedily by marginal gain: how much they
    explain of the toxic texts left unexplained by earlier terms. This excludes the incidental words
    of a toxic text, even if it has many duplicates. A stem is evaluated separately from the whole
    word with the same spelling, since a harmless word can be a prefix of abusive compounds. The
    density threshold (`limit`) is chosen to minimize classification errors.

    Null IDs and labels are skipped, a document with conflicting labels is toxic, and one text is
    kept per ID. Identical texts are deduplicated per label. Returns `seed` unless the sample has
    both a toxic and a clean text.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
    sampled_labels = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    )
    sample = _deduplicate_texts(
        docs.select("doc_id", sanitize_text()).join(sampled_labels, "doc_id")
    )
    if sample.select("toxic").distinct().count() < 2:
        return seed
    fitted = seed._replace(weights=_select_terms(sample, seed))
    return fitted._replace(limit=_find_best_threshold(sample, fitted))


def _deduplicate_texts(labelled: DataFrame) -> DataFrame:
    """Keep the max `text` per ID, then deduplicate per label, with the minimum ID hash as `key`.

    Rows are materialized as is, and duplicates are detected by ID and by a hash of the text.
    The hash only selects candidates for comparison, so a collision never merges distinct texts.
    """
    metrics = Observation()
    digest = F.xxhash64("text", "toxic").alias("digest")
    labelled = labelled.observe(
        metrics, F.expr("coalesce(sum(octet_length(text)), 0) AS bytes")
    )
    df = materialize_as_parquet(labelled.select("*", digest), "labelled")
    # A large corpus produces many tiny files; coalesce so that map-side aggregation is effective.
    total_bytes = metrics.get["bytes"]
    cores = df.sparkSession.sparkContext.defaultParallelism
    task_bytes = min(max(total_bytes // cores + 1, CHUNK_BYTES), _MAX_TASK_BYTES)
    df = df.coalesce(total_bytes // task_bytes + 1)

    def deduplicate_by_id(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("doc_id", "toxic")
            .agg(F.max("text").alias("text"))
            .select("*", digest)
        )

    def deduplicate_by_text(df: DataFrame) -> DataFrame:
        return df.groupBy("digest", "text", "toxic").agg(F.min("key").alias("key"))

    df = _merge_duplicates(df, "doc_id", deduplicate_by_id)
    df = df.withColumn("key", F.xxhash64("doc_id")).drop("doc_id")
    return _merge_duplicates(df, "digest", deduplicate_by_text).drop("digest")


def _merge_duplicates(
    df: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `merge` only to the rows of a materialized DataFrame that have a duplicate `key`.

    Duplicate keys cannot outnumber the sampled IDs, so the broadcast does not grow with the corpus.
    """
    dup_keys = df.groupBy(key).count().filter("count > 1").select(key)
    dup_keys, dup_count = materialize_with_metrics(dup_keys, "count(*)")
    if not dup_count:
        return df
    merged = materialize_as_parquet(
        merge(df.join(F.broadcast(dup_keys), key, "left_semi")), "merged"
    )
    return df.join(F.broadcast(dup_keys), key, "left_anti").unionByName(merged)


def _compute_densities(
    lexicon: Lexicon, batches: Iterator[pa.Array]
) -> Iterator[np.ndarray]:
    matcher = Matcher(list(lexicon.weights), lexicon.exceptions)
    weights = list(lexicon.weights.values())
    for texts in batches:
        densities = (
            density(matcher.weight(text, weights), words)
            for text, words in normalize_texts(texts)
        )
        yield np.fromiter(densities, np.float64, len(texts))


def _select_terms(sample: DataFrame, seed: Lexicon) -> dict[str, float]:
    """Select terms until no candidate has enough gain, keeping only one pass's hits in memory.

    If a pass selects a new term, the candidates are re-ranked by the remaining unexplained density.
    Otherwise the next pass takes the next page of the same ranking, until it is exhausted. Terms
    selected earlier are re-evaluated in every pass, so a better one can still replace them.
    """
    selected = dict(seed.weights)
    unexplained = {}
    offset = 0
    while True:
        candidates = _find_candidate_terms(sample, unexplained, offset)
        terms = list(dict.fromkeys([*selected, *candidates]))
        weights, residuals = _greedy_set_cover(
            _compute_term_hits(sample, terms, seed), terms, seed.weights
        )
        is_last_page = len(candidates) < CANDIDATES_PER_PASS
        fits_in_one_pass = is_last_page and not offset and not unexplained
        if weights.keys() - selected.keys() and not fits_in_one_pass:
            selected = selected | weights
            unexplained = residuals
            offset = 0
        elif is_last_page:
            return weights
        else:
            offset += len(candidates)


def _find_candidate_terms(
    sample: DataFrame, unexplained: Mapping[int, float], offset: int
) -> list[str]:
    """Return one page of candidate terms, ranked by potential gain and starting at `offset`.

    Toxic texts are counted first because they alone prune most terms. If the remaining terms are
    small enough to broadcast, the clean-text counts are filtered to them before the shuffle.
    """
    schema = "term string, texts long, toxic long, total long, fresh long"
    totals = sum_columns("texts", "toxic", "total", "fresh")
    toxic_counts = sample.filter("toxic").mapInArrow(
        partial(_count_terms, unexplained), schema
    )
    candidates = (
        toxic_counts.groupBy("term").agg(*totals).filter(f"texts >= {_MIN_TOXIC_TEXTS}")
    )
    # Learned weights never exceed 1, so a term's `fresh` evidence gives an upper bound on its gain.
    candidates = candidates.filter(
        F.col("fresh") * _EXPLAINED_DENSITY >= 1000 * _MIN_GAIN
    )
    candidates, size_bytes = materialize_with_metrics(
        candidates, f"sum({row_size_sql(['term'])})"
    )
    count_clean = partial(_count_terms, {})
    if can_broadcast(size_bytes):
        count_clean = partial(
            _count_selected_terms, candidates.select("term").toArrow()["term"]
        )
    clean_counts = sample.filter("NOT toxic").mapInArrow(count_clean, schema)
    counts = candidates.union(clean_counts).groupBy("term").agg(*totals)
    eligible = counts.filter(f"texts > 0 AND toxic >= {_MIN_PRECISION} * total")
    ranked = eligible.orderBy(F.expr("fresh * pow(toxic / total, 3)").desc(), "term")
    return [row.term for row in ranked.offset(offset).take(CANDIDATES_PER_PASS)]


def _evidence_weights(densities: np.ndarray) -> np.ndarray:
    """Convert densities to evidence weights capped at 1, discounting rare uses in long texts."""
    return np.minimum(densities / _EXPLAINED_DENSITY, 1)


def _count_terms(
    unexplained: Mapping[int, float], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count toxic `texts` and sum `toxic` and `total` evidence per word and stem in each chunk.

    `fresh` is the toxic evidence capped by each text's `unexplained` density (uncapped by default).
    Evidence is stored as integer thousandths, so the result does not depend on summation order.
    """
    for batch in (
        batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
    ):
        words = split_words(
            pa.array([text for text, _ in normalize_texts(batch["text"])])
        )
        toxic = batch["toxic"].to_numpy(zero_copy_only=False)
        word_rows = run_indices(words.counts)
        word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        residuals = [
            unexplained.get(key, _EXPLAINED_DENSITY) for key in batch["key"].to_pylist()
        ]
        evidence_caps = np.ceil(1000 * _evidence_weights(np.array(residuals))) * toxic
        for stem_length in (0, *STEM_LENGTHS):
            stems = pc.utf8_slice_codeunits(words.vocabulary, 0, stem_length)
            stems = pc.binary_join_element_wise(stems, "", PREFIX_MARK)
            terms = (stems if stem_length else words.vocabulary).dictionary_encode()
            pairs = (
                terms.indices.to_numpy().astype(np.int64)[words.codes] * len(batch)
                + word_rows
            )
            pairs, frequencies = np.unique(
                pairs[word_lengths > stem_length], return_counts=True
            )
            term_idx, row_idx = np.divmod(pairs, len(batch))
            evidence = np.ceil(
                1000 * _evidence_weights(density(frequencies, words.counts[row_idx]))
            )
            stats = {
                "texts": toxic[row_idx],
                "toxic": evidence * toxic[row_idx],
                "total": evidence,
            }
            stats["fresh"] = np.minimum(evidence, evidence_caps[row_idx])
            counts = {
                name: np.bincount(term_idx, values, len(terms.dictionary)).astype(
                    np.int64
                )
                for name, values in stats.items()
            }
            yield pa.record_batch({"term": terms.dictionary, **counts}).filter(
                counts["total"] > 0
            )


def _count_selected_terms(
    terms: pa.ChunkedArray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Filter `_count_terms` output to `terms`, once per chunk because each lookup rehashes them."""
    for chunk_counts in batched(_count_terms({}, batches), 1 + len(STEM_LENGTHS)):
        counts = pa.concat_batches(chunk_counts)
        yield counts.filter(pc.is_in(counts["term"], terms))


def _compute_term_hits(
    sample: DataFrame, terms: Sequence[str], seed: Lexicon
) -> pa.Table:
    """Return the unweighted density of each term in each sampled text that it matches."""

    @F.arrow_udf("map<int, double>")
    def term_densities(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(terms, seed.exceptions)
        for texts in batches:
            densities = []
            for text, words in normalize_texts(texts):
                counts = Counter(term for _, term in matcher.matches(text))
                densities.append(
                    [(term, density(count, words)) for term, count in counts.items()]
                )
            yield pa.array(densities, pa.map_(pa.int32(), pa.float64()))

    exploded = F.explode(term_densities.asNondeterministic()("text")).alias(
        "term", "density"
    )
    hits = sample.select(F.col("key").alias("text"), "toxic", exploded).toArrow()
    return hits.sort_by([("term", "ascending"), ("text", "ascending")])


def _greedy_set_cover(
    hits: pa.Table, terms: Sequence[str], seed_weights: Mapping[str, float]
) -> tuple[dict[str, float], dict[int, float]]:
    """Run lazy greedy set cover on the toxic texts. Gains only fall, so stale ones are upper bounds.

    Returns the selected weights and the remaining unexplained density of each text with a hit.
    """
    toxic = hits["toxic"].to_numpy()
    densities = hits["density"].to_numpy()
    text_keys, text_idx = np.unique(hits["text"].to_numpy(), return_inverse=True)
    bounds = np.searchsorted(hits["term"].to_numpy(), np.arange(len(terms) + 1))
    term_rows = {
        term: slice(bounds[index], bounds[index + 1])
        for index, term in enumerate(terms)
    }
    unexplained = np.full(len(text_keys), _EXPLAINED_DENSITY)
    selected = {}

    def compute_weight(term: str) -> float:
        evidence = _evidence_weights(densities[term_rows[term]])
        toxic_sum = evidence[toxic[term_rows[term]]].sum()
        total = evidence.sum()
        if term in seed_weights:
            return float(
                seed_weights[term] * (toxic_sum + _SEED_TEXTS) / (total + _SEED_TEXTS)
            )
        return float(toxic_sum / (total + 1))

    def compute_gain(term: str) -> float:
        weighted = compute_weight(term) * densities[term_rows[term]]
        explained = np.minimum(
            weighted, unexplained[text_idx[term_rows[term]]].clip(min=0)
        )
        return np.where(
            toxic[term_rows[term]], explained, -_FALSE_POSITIVE_COST * weighted
        ).sum()

    def select_term(term: str) -> None:
        selected[term] = compute_weight(term)
        unexplained[text_idx[term_rows[term]]] -= (
            selected[term] * densities[term_rows[term]]
        )

    for term in seed_weights:
        select_term(term)
    # Break ties by specificity: whole words before stems, longer stems before shorter ones.
    heap = [
        (-compute_gain(t), t.endswith(PREFIX_MARK), -len(t), t)
        for t in terms
        if t not in seed_weights
    ]
    heapq.heapify(heap)
    while heap and -heap[0][0] >= _MIN_GAIN:
        cached_priority, *tie_breakers, term = heapq.heappop(heap)
        if (priority := -compute_gain(term)) > cached_priority:
            heapq.heappush(heap, (priority, *tie_breakers, term))
        else:
            select_term(term)
    return selected, dict(
        zip(text_keys.tolist(), unexplained.clip(min=0).tolist(), strict=True)
    )


def _find_best_threshold(sample: DataFrame, lexicon: Lexicon) -> float:
    """Return the midpoint between adjacent densities that minimizes classification errors."""

    @F.arrow_udf("double")
    def text_density(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(pa.array, _compute_densities(lexicon, batches))

    scored = sample.select("toxic", text_density("text").alias("density")).toArrow()
    densities, indices = np.unique(
        np.r_[scored["density"].to_numpy(), 0], return_inverse=True
    )
    if len(densities) == 1:
        return lexicon.limit
    error_deltas = np.bincount(
        indices, np.r_[np.where(scored["toxic"].to_numpy(), 1, -1), 0]
    )
    best_idx = np.cumsum(error_deltas)[:-1].argmin()
    return float(densities[best_idx : best_idx + 2].mean())
