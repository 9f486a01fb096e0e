"""Language identification using a nearest-centroid classifier on character n-gram vectors.

Each text is encoded as a unit TF-IDF vector of hashed n-grams, with log-scaled term frequency.
Each language has several centroids, fitted by spherical k-means, because a language can have
several scripts or registers. Texts that are far from every centroid are rejected.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.texts import iter_chunks, lengths_to_offsets, sanitize_text
from plantwatch.operators.keyed import get_top_n_per_key
from plantwatch.storage.scratch import materialize, materialize_with_metrics

UNDETERMINED = "und"
GRAM_LENGTHS = (2, 3, 4)
DIMENSION_BITS = 16
MAX_LANGUAGES = 300

_DIMENSIONS = 1 << DIMENSION_BITS
_KMEANS_ITERATIONS = 8
_OVERSAMPLE_MARGIN = 50
_MIN_CLUSTER_TEXTS = 25
_OUTLIER_CLUSTER_FRACTION = 0.2
_SIMILAR_SCRIPT_RATIO = 0.3
# Tolerance for the cosine similarity that a one- or two-word text can lose by chance.
_BASELINE_COSINE = 0.05
_CLUSTERS_SCHEMA = "lang string, texts long, centroid array<float>, saturation double"


class LanguageModel(NamedTuple):
    """Unit `centroids` stored as columns, their languages and saturations, and the `idf` weights.

    Saturation corrects for short texts covering few of a language's n-grams. A text with n distinct
    n-grams has a cosine similarity of about sqrt(n / (n + saturation)) to its centroid.
    """

    languages: list[str]
    centroids: np.ndarray
    saturation: np.ndarray
    idf: np.ndarray


def fit_language_model(
    docs: DataFrame, centroids_per_language: int = 4, texts_per_language: int = 1500
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to `texts_per_language` distinct texts by hash.

    Rows with a null `lang` or no letters are skipped, and duplicates count once. Raises ValueError
    for more than `MAX_LANGUAGES` languages, which bounds the sample and model size.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitize_text()).filter(
        "lang IS NOT NULL"
    )
    labelled = labelled.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    sampled_hashes, n_texts = materialize_with_metrics(
        _sample_hashes_per_language(labelled, texts_per_language), "count(*)"
    )
    sample = labelled.join(F.broadcast(sampled_hashes), ["lang", "draw"]).groupBy(
        "lang", "draw"
    )
    sample = materialize(sample.agg(F.max("text").alias("text")))

    doc_freqs = sample.mapInArrow(
        _count_document_frequencies, "gram long, texts long"
    ).groupBy("gram")
    ngrams, counts = (
        column.to_numpy() for column in doc_freqs.sum("texts").toArrow().columns
    )
    idf = 1 + np.log(
        (1 + n_texts) / (1 + np.bincount(ngrams, counts, _DIMENSIONS)), dtype=np.float32
    )

    def fit_clusters(rows: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(rows.sort_by("draw"), idf, centroids_per_language)

    return _build_model(
        sample.groupBy("lang").applyInArrow(fit_clusters, _CLUSTERS_SCHEMA).toArrow(),
        idf,
    )


def detect_language(
    model: LanguageModel, column: str = "text", min_fit: float = 0.5
) -> Column:
    """Return a struct column with the nearest `lang`, its cosine `score` and a `rejected` flag.

    A text is rejected if it scores below `min_fit` times the expected score for its length. Text
    that is null or has no letters is rejected as `und` with score 0, as is all text if the model
    has no languages. Ties go to the language that sorts first.
    """

    @F.arrow_udf("lang string, score double, rejected boolean")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        result_type = pa.struct(
            {"lang": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
        )
        for texts in batches:
            vectors = _compute_tfidf_vectors(texts, model.idf)
            yield pa.array(
                [_predict_language(model, *vector, min_fit) for vector in vectors],
                result_type,
            )

    return language(sanitize_text(column))


def drop_unidentified(
    docs: DataFrame, model: LanguageModel, min_fit: float = 0.5
) -> DataFrame:
    """Drop rows whose `text` is rejected. The rest are unchanged, duplicates and nulls included."""
    return docs.filter(~detect_language(model, min_fit=min_fit)["rejected"])


def _sample_hashes_per_language(labelled: DataFrame, max_samples: int) -> DataFrame:
    """Return up to `max_samples` distinct `draw` hashes per `lang`.

    Hashes are uniformly distributed, so a language's text count gives a cutoff for its lowest ones.
    Only about twice the requested number reach a task, however many texts the language has.
    """
    hashes = materialize(labelled.select("lang", "draw").distinct())
    text_counts, n_languages = materialize_with_metrics(
        hashes.groupBy("lang").count(), "count(*)"
    )
    if n_languages > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values; at most {MAX_LANGUAGES} can be learned"
        )
    is_below_cutoff = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= 2 * max_samples + _OVERSAMPLE_MARGIN
    candidates = hashes.join(F.broadcast(text_counts), "lang").filter(is_below_cutoff)
    return get_top_n_per_key(candidates, ["lang"], ["draw"], max_samples).select(
        "lang", "draw"
    )


def _predict_language(
    model: LanguageModel, ngrams: np.ndarray, weights: np.ndarray, min_fit: float
) -> tuple[str, float, bool]:
    if not len(ngrams) or not model.languages:
        return UNDETERMINED, 0.0, True
    cosines = weights @ model.centroids.take(ngrams, axis=0)
    best = cosines.argmax()
    expected_cosine = (len(ngrams) / (len(ngrams) + model.saturation[best])) ** 0.5
    rejected = (
        cosines[best] == 0
        or cosines[best] < min_fit * expected_cosine - _BASELINE_COSINE
    )
    return model.languages[best], min(1.0, float(cosines[best])), bool(rejected)


def _encode_letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase code points and text offsets, with 0 for non-letters and text boundaries."""
    lowercased = pc.if_else(
        pc.match_substring_regex(texts, r"\pL"), pc.utf8_lower(texts), ""
    )
    joined = f" {' '.join(lowercased.to_numpy(zero_copy_only=False))} "
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    lookup = np.zeros(code_points.max() + 1, np.uint32)
    lookup[code_points] = 1
    for code_point in np.flatnonzero(lookup).tolist():
        lookup[code_point] = (
            code_point if regex.match(r"[\pL\pM]", chr(code_point)) else 0
        )
    return lookup[code_points], lengths_to_offsets(
        pc.utf8_length(lowercased).to_numpy() + 1
    )


def _count_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's hashed n-grams and their counts.

    An n-gram may start or end on a word boundary but never crosses one.
    """
    for rows in iter_chunks(texts):
        code_points, offsets = _encode_letters(texts[rows])
        size = len(code_points)
        max_length = max(GRAM_LENGTHS)
        padded = np.pad(code_points, (0, max_length))
        hashes, columns = code_points + np.uint32(1), []
        within_word = np.ones(size, bool)
        for length in range(2, max_length + 1):
            last_chars = padded[length - 1 : length - 1 + size]
            hashes = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(
                0x85EBCA6B
            ) + last_chars
            hashes *= np.uint32(0x9E3779B1)
            if length in GRAM_LENGTHS:
                valid = within_word if length > 2 else (code_points | last_chars) > 0
                buckets = (hashes >> np.uint32(32 - DIMENSION_BITS)) + np.uint32(1)
                columns.append(buckets * valid)
            within_word = within_word & (last_chars > 0)
        for start, stop in pairwise(offsets.tolist()):
            buckets = np.concatenate([column[start:stop] for column in columns])
            buckets.sort()
            run_offsets = np.flatnonzero(
                np.diff(buckets, prepend=np.uint32(0), append=np.uint32(0))
            )
            yield buckets[run_offsets[:-1]].astype(np.intp) - 1, np.diff(run_offsets)


def _compute_tfidf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for ngrams, counts in _count_ngrams(texts):
        weights = (1 + np.log(counts, dtype=np.float32)) * idf[ngrams]
        yield ngrams, weights / np.sqrt(weights @ weights)


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    doc_freqs = np.zeros(_DIMENSIONS, np.int64)
    for batch in batches:
        for ngrams, _ in _count_ngrams(batch["text"]):
            doc_freqs[ngrams] += 1
    yield pa.record_batch(
        {"gram": np.flatnonzero(doc_freqs), "texts": doc_freqs[doc_freqs > 0]}
    )


def _fit_spherical_kmeans(
    rows: pa.Table, idf: np.ndarray, max_clusters: int
) -> pa.Table:
    """Fit spherical k-means on one language's sample, reassigning texts in undersized clusters."""
    vectors = list(_compute_tfidf_vectors(rows["text"].combine_chunks(), idf))
    assignments = np.arange(len(vectors)) % max(
        1, min(max_clusters, len(vectors) // _MIN_CLUSTER_TEXTS)
    )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sizes = np.bincount(assignments)
        sums = np.zeros((len(cluster_sizes), _DIMENSIONS), np.float32)
        for (ngrams, weights), cluster in zip(vectors, assignments, strict=True):
            sums[cluster][ngrams] += weights
        centroids = _normalize_rows(
            sums[cluster_sizes >= min(_MIN_CLUSTER_TEXTS, cluster_sizes.max())]
        )
        centroids_t = centroids.T.copy()
        cosines = np.array(
            [weights @ centroids_t.take(ngrams, axis=0) for ngrams, weights in vectors]
        )
        assignments = cosines.argmax(axis=1)
    ngram_counts = np.array([len(ngrams) for ngrams, _ in vectors])
    # Estimate saturation over all texts in a similar script, so that a cluster of near-duplicates
    # does not set its own rejection threshold.
    best_cosines = np.minimum.outer(cosines.max(axis=1), cosines.max(axis=0))
    is_similar_script = cosines >= _SIMILAR_SCRIPT_RATIO * best_cosines
    implied_saturation = ngram_counts[:, None] * (1 / cosines.clip(1e-3, 1) ** 2 - 1)
    saturation = np.nanmedian(
        np.where(is_similar_script, implied_saturation, np.nan), axis=0
    )
    return pa.table(
        {
            "lang": pa.repeat(rows["lang"][0], len(centroids)),
            "texts": np.bincount(assignments, minlength=len(centroids)),
            "centroid": list(centroids),
            "saturation": saturation,
        }
    )


def _build_model(clusters: pa.Table, idf: np.ndarray) -> LanguageModel:
    """Build the model, dropping small clusters closer to another language as mislabelled."""
    clusters = clusters.sort_by([("lang", "ascending"), ("saturation", "ascending")])
    languages = clusters["lang"].to_numpy()
    cluster_sizes = clusters["texts"].to_numpy()
    centroids = (
        pc.list_flatten(clusters["centroid"]).to_numpy().reshape(-1, _DIMENSIONS)
    )
    same_lang_weights = ((languages[:, None] == languages) * cluster_sizes).astype(
        np.float32
    )
    cosines = centroids @ _normalize_rows(same_lang_weights @ centroids).T
    matches_label = (cosines * (same_lang_weights == 0)).max(
        axis=1, initial=0
    ) <= cosines.diagonal()
    keep_mask = matches_label | (
        cluster_sizes >= _OUTLIER_CLUSTER_FRACTION * same_lang_weights.sum(axis=1)
    )
    saturation = clusters["saturation"].to_numpy()[keep_mask]
    return LanguageModel(
        languages[keep_mask].tolist(), centroids[keep_mask].T.copy(), saturation, idf
    )


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(min=1e-12)
