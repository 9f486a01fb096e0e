"""Queries that run the corpus operators with production settings on tables in a data directory."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.extraction import extract_main_text
from plantwatch.llm.jaccard import find_similar_components
from plantwatch.llm.language_id import detect_language, fit_language_model
from plantwatch.llm.language_model import score_texts
from plantwatch.llm.lexicon import THRESHOLD
from plantwatch.llm.mixing import Mixer
from plantwatch.llm.multi_index import build_index, search
from plantwatch.llm.packing import split_into_pieces, pack
from plantwatch.llm.quality import evaluate_quality
from plantwatch.llm.texts import sanitize_text, word_count
from plantwatch.llm.toxicity import fit_lexicon, toxicity_score
from plantwatch.operators.keyed import join_skewed

PACKING_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)
EPOCHS = 1.5
MAX_REPEATS = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `pages` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site-wide boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "has_template")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels to evaluate the lexicon."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _fold(1, of=3)
    lexicon = fit_lexicon(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = docs.select("doc_id", held_out, toxicity_score(lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    return mix_by_source(read_corpus_table(spark, data_dir))


def mix_by_source(docs: DataFrame) -> DataFrame:
    """Sample `EPOCHS` times the total words, cycling `SOURCE_WEIGHTS` over the sorted sources."""
    mixer = Mixer(docs, word_count(sanitize_text()), F.array("source"))
    sizes = mixer.source_sizes()
    targets = mixer.targets(
        dict(zip(sizes, cycle(SOURCE_WEIGHTS))), EPOCHS, MAX_REPEATS
    )
    sources = docs.sparkSession.createDataFrame(
        [([source], size, targets[source]) for source, size in sizes.items()],
        "sources array<string>, source_size long, target double",
    )
    mixed = join_skewed(
        mixer.select(targets, MAX_REPEATS), F.broadcast(sources), ["sources"]
    )
    return mixed.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 approximate nearest neighbours by inner product for every twentieth vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search(build_index(vectors, 20), vectors.filter("vec_id % 20 = 0"), 20)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each text's log10 probability under a trigram model and a unigram baseline.

    A seventh of the documents is held out of training to evaluate the model.
    """
    scored = score_texts(read_corpus_table(spark, data_dir), training=~_fold(2, of=7))
    return scored.selectExpr(
        "doc_id",
        "NOT trained_on AS held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "unigram_score AS base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict document languages, holding out a quarter of the rows to evaluate the centroids."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _fold(2, of=4)
    prediction = detect_language(fit_language_model(docs.filter(~held_out))).alias(
        "found"
    )
    return docs.select("doc_id", held_out, prediction).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.rejected"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents as `kept` if they pass the length, repetition and per-group outlier checks."""
    base_failed = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
    return evaluate_quality(read_corpus_table(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        f"{base_failed} AS base_failed",
        f"passed AND NOT ({base_failed}) AS kept",
        "array_join(out_of_limits, ',') AS out_of_limits",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    docs = read_corpus_table(spark, data_dir)
    pieces = split_into_pieces(docs, PACKING_TOKENIZER).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack(pieces.drop("ids"), docs.count())


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents with 4-word shingle Jaccard similarity >= 0.85."""
    return find_similar_components(
        read_corpus_table(spark, data_dir), width=4, threshold=0.85
    )


def _fold(fold_index: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold_index).alias(
        "held_out"
    )
