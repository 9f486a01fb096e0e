"""Quality filters with adaptive limits per language and source. Everything runs in the JVM.

German words are longer than English ones, and a code forum has more symbols than a newspaper, so
no fixed threshold suits every group. Each signal is instead compared with the quartiles of the
document's own group, computed with Spark's mergeable quantile sketches. The limits lie well
outside the interquartile range (IQR), so a group without outliers loses no documents.
"""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantwatch.llm.texts import WORD_PATTERN, sanitize_text
from plantwatch.operators.keyed import join_skewed, broadcast_if_small
from plantwatch.storage.scratch import materialize, materialize_with_metrics

GROUP_COLUMNS = ("lang", "source")
SKETCH_ACCURACY = 1000


class Signal(NamedTuple):
    """A SQL expression over the columns of `compute_text_metrics`, with its outlier settings.

    `least_spread` is a floor on the IQR, needed for signals with little variation, such as one
    that is 0 in most documents.
    """

    value: str
    least_spread: float
    low_is_bad: bool = False


SIGNALS = {
    "word_length": Signal("try_divide(word_chars, n_words)", 0.5, low_is_bad=True),
    "symbols": Signal("try_divide(n_symbols, n_words)", 0.03),
    "capitals": Signal("try_divide(n_capitals, word_chars)", 0.06),
    "repeated_lines": Signal("try_divide(n_dup_lines, n_lines)", 0.15),
    "repeated_words": Signal("try_divide(n_repeat_words, n_words)", 0.1),
}


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Compute text metrics for each input row, keeping `doc_id`, `lang` and `source`.

    The metrics are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_capitals`,
    `n_lines` (lines with a word), `n_dup_lines` (duplicates of an earlier line) and
    `n_repeat_words` (words in any trigram that occurs more than once in the text). All are 0 for
    a null or empty text.
    """
    texts = docs.select("doc_id", *GROUP_COLUMNS, sanitize_text())
    tokenized = texts.select(
        "doc_id",
        *GROUP_COLUMNS,
        F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
        _count_matching_chars("[#*$%&|<>]").alias("n_symbols"),
        _count_matching_chars(r"\p{Lu}").alias("n_capitals"),
    )
    with_trigrams = _with_repeated_trigrams(tokenized)
    coverage_sql = (
        "transform(starts, (start, at) -> least(start - get(starts, at - 1), 3))"
    )
    return with_trigrams.selectExpr(
        "doc_id",
        *GROUP_COLUMNS,
        "bigint(size(words)) AS n_words",
        "bigint(length(concat_ws('', words))) AS word_chars",
        "n_symbols",
        "n_capitals",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(lines) - size(array_distinct(lines))) AS n_dup_lines",
        f"aggregate({coverage_sql}, 0L, (total, fresh) -> total + fresh) AS n_repeat_words",
    )


def compute_adaptive_limits(
    metrics: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Compute the `limits` (`low`, `high`) of each signal per `lang` and `source`.

    The limits lie `iqr_multiplier` times the IQR beyond the quartiles. A group with fewer than
    `min_documents` texts containing words falls back to its language's limits, then to the global
    limits. A null language or source is treated as a regular group.
    """
    bounds = [
        _iqr_bounds(signal, iqr_multiplier).alias(name)
        for name, signal in signals.items()
    ]
    rollup = metrics.filter("n_words > 0").rollup(*GROUP_COLUMNS)
    rollup = materialize(
        rollup.agg(
            F.grouping_id().alias("level"),
            (F.count("*") >= min_documents).alias("enough"),
            F.struct(*bounds).alias("limits"),
        )
    )
    lang_limits = rollup.filter("level = 1 AND enough").selectExpr(
        "lang", "limits AS of_language"
    )
    global_limits = rollup.filter("level = 3").select("limits").scalar()
    limits = F.coalesce(
        F.when(F.col("enough"), F.col("limits")), "of_language", global_limits
    )
    groups = join_skewed(rollup.filter("level = 0"), lang_limits, ["lang"], "left")
    return groups.select(*GROUP_COLUMNS, limits.alias("limits"))


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
    min_documents: int = 30,
) -> DataFrame:
    """Return the `compute_text_metrics` columns, `out_of_limits` (signal names) and `passed`.

    A text without words never passes, and limits are inclusive. Duplicate rows are counted and
    evaluated separately, null ids are preserved, and other columns are ignored.
    """
    metrics = materialize(compute_text_metrics(docs))
    limits = compute_adaptive_limits(metrics, signals, iqr_multiplier, min_documents)
    limits = broadcast_if_small(
        *materialize_with_metrics(limits, f"count(*) * {len(signals)}")
    )
    violation_sql = (
        "IF({1} NOT BETWEEN limits.{0}.low AND limits.{0}.high, '{0}', NULL)".format
    )
    violations = [
        F.expr(violation_sql(name, signal.value)) for name, signal in signals.items()
    ]
    result = join_skewed(metrics, limits, GROUP_COLUMNS, "left")
    result = result.withColumn(
        "out_of_limits", F.array_compact(F.array(*violations))
    ).drop("limits")
    return result.withColumn(
        "passed", F.expr("n_words > 0 AND size(out_of_limits) = 0")
    )


def _with_repeated_trigrams(texts: DataFrame) -> DataFrame:
    """Add `starts`, the sorted start positions of the trigrams that repeat in `words`.

    Sorting makes equal trigrams adjacent in O(n log n) time for a text of any length. The sort keys
    are longs that pack a hash and a position; only trigrams sharing a hash are compared as text.
    """
    trigram_sql = "words[{0}], words[{0} + 1], words[{0} + 2]".format
    start_sql = "int(key & 4294967295)"
    column_exprs = {
        "keys": f"""sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)),
            (word, at) -> shiftleft(xxhash64({trigram_sql("at")}), 32) | at))""",
        "runs": f"""sort_array(transform(
            filter(keys, (key, at) -> shiftright(key ^ get(keys, at - 1), 32) = 0
                                   OR shiftright(key ^ get(keys, at + 1), 32) = 0),
            key -> named_struct('hash', shiftright(key, 32), 'run', concat_ws(' ', {trigram_sql(start_sql)}),
                                'start', {start_sql})))""",
        "starts": """sort_array(filter(runs,
            (own, at) -> own.run IN (get(runs, at - 1).run, get(runs, at + 1).run)).start)""",
    }
    for name, expr in column_exprs.items():
        texts = texts.withColumn(name, F.expr(expr))
    return texts


def _count_matching_chars(pattern: str) -> Column:
    stripped = F.regexp_replace("text", f"{pattern}+", "")
    return (F.length("text") - F.length(stripped)).cast("long")


def _iqr_bounds(signal: Signal, iqr_multiplier: float) -> Column:
    quartiles = F.percentile_approx(F.expr(signal.value), [0.25, 0.75], SKETCH_ACCURACY)
    margin = iqr_multiplier * F.greatest(
        quartiles[1] - quartiles[0], F.lit(signal.least_spread)
    )
    low = quartiles[0] - margin if signal.low_is_bad else F.lit(float("-inf"))
    return F.struct(low.alias("low"), (quartiles[1] + margin).alias("high"))
