"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Every stage except the last returns unmodified rows of `documents`.
"""

from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.llm.jaccard import drop_near_duplicates
from plantwatch.llm.language_id import drop_unidentified, fit_language_model
from plantwatch.llm.mixing import Mixer
from plantwatch.llm.packing import split_into_pieces, pack
from plantwatch.llm.queries import (
    EPOCHS,
    MAX_REPEATS,
    PACKING_TOKENIZER,
    SOURCE_WEIGHTS,
    read_corpus_table,
)
from plantwatch.llm.texts import sanitize_text, word_count
from plantwatch.llm.toxicity import drop_toxic, fit_lexicon
from plantwatch.storage.scratch import materialize_as_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on the `labels` table. Null texts are kept."""
    return drop_toxic(
        docs, fit_lexicon(docs, read_corpus_table(spark, sf_dir, "labels"))
    )


def remove_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in `lang`."""
    return drop_unidentified(docs, fit_language_model(docs))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, so that each appears zero, one or two times."""
    mixer = Mixer(docs, word_count(sanitize_text()), F.array("source"))
    weights = dict(zip(mixer.source_sizes(), cycle(SOURCE_WEIGHTS)))
    return mixer.mix(mixer.targets(weights, EPOCHS, MAX_REPEATS), MAX_REPEATS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each piece's token ids and sequence position. Repeats are packed separately."""
    pieces = split_into_pieces(docs, PACKING_TOKENIZER).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack(pieces, docs.count())


STAGES = [
    ("toxicity", remove_toxic),
    ("language_id", remove_unidentified),
    ("near_duplicates", remove_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs
