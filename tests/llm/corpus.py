"""Helpers for building small test corpora. All texts, languages and addresses are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  Two\twords\n",
    "no break em\u0085next \x1cunit\x00nul   　\n x",
    "ÀÉİ ẞß ǅ é 😀😀 漢字かな",
    "it's <|endoftext|> we'll 12345 a.b,c!!  ?'s",
    "x" * 3000,
]
SYLLABLES = {
    "ka": "ka ki ku ko ma mi mu na ni ra ri ru".split(),
    "st": "st sch tr en er ung ich cht ei au ber ge".split(),
    "zh": "жа ши до ро вы ле ну ст пр ко ть ый".split(),
}


def words_of(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    """Lowercase only the ASCII letters A to Z."""
    return (text or "").encode().lower().decode()


def prose(rng: random.Random, num_words: int, lang: str = "ka") -> str:
    """Generate a text of `num_words` random words in one of the synthetic languages."""
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(
    spark: SparkSession, rows: Iterable[str | None | tuple]
) -> DataFrame:
    """Build a documents DataFrame with IDs from 0. Each row is a text or (text, lang, source)."""
    normalized_rows = [
        row if isinstance(row, tuple) else (row, "ka", "web") for row in rows
    ]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, *row, len(row[0] or ""))
            for doc_id, row in enumerate(normalized_rows)
        ],
    )


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add dummy columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("clash") for name in column_names})
