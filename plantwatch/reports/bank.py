"""Notebook tutorial: parse a bank account file and run two parameterized SQL queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantwatch.functions.text import null_if_empty, to_number
from plantwatch.operators.projection import compute_once

DEFAULT_MAX_AGE = 30
# Options shown in the notebook form; the first is the default.
MARITAL_STATUSES = ("single", "divorced", "married")

_AGES_BELOW_SQL = """
    SELECT max_age, age, value
    FROM (SELECT age, count(*) AS value FROM bank WHERE age < :highest GROUP BY age)
    LATERAL VIEW explode(:max_ages) AS max_age
    WHERE age < max_age
    ORDER BY max_age, age
"""
_AGES_BY_MARITAL_SQL = """
    SELECT marital, age, count(*) AS value
    FROM bank
    WHERE array_contains(:statuses, marital)
    GROUP BY marital, age
    ORDER BY marital, age
"""


def parse_bank_lines(lines: DataFrame) -> DataFrame:
    """Split each `raw_line` on every ';' and classify its `kind` as account, header or bad."""
    split_df = compute_once(lines, "fields", F.split("raw_line", ";"))
    unquoted = [f"replace(get(fields, {index}), '\"')" for index in range(6)]
    typed_df = split_df.withColumns(
        {
            "age": to_number("get(fields, 0)", "int"),
            "job": null_if_empty(F.expr(unquoted[1])),
            "marital": null_if_empty(F.expr(unquoted[2])),
            "education": null_if_empty(F.expr(unquoted[3])),
            "balance": to_number(unquoted[5], "int"),
        }
    )
    kind = F.expr(
        "CASE WHEN age IS NOT NULL AND balance IS NOT NULL THEN 'account'"
        " WHEN get(fields, 0) = '\"age\"' THEN 'header' ELSE 'bad' END"
    )
    return typed_df.withColumn("kind", kind).drop("fields")


def get_bank_accounts(parsed_df: DataFrame) -> DataFrame:
    """Filter parsed lines to account records."""
    return parsed_df.filter("kind = 'account'").drop("raw_line", "kind")


def count_ages_below(spark: SparkSession, *max_ages: int) -> DataFrame:
    """Count accounts in the `bank` view by age below each limit (default: `DEFAULT_MAX_AGE`)."""
    limits = max_ages or (DEFAULT_MAX_AGE,)
    for limit in limits:
        if isinstance(limit, bool) or not isinstance(limit, int):
            raise ValueError(f"max_age must be an integer, not {limit!r}")
    parameters = {"highest": max(limits), "max_ages": F.lit(sorted(set(limits)))}
    return spark.sql(_AGES_BELOW_SQL, args=parameters)


def count_ages_by_marital(spark: SparkSession, *statuses: str) -> DataFrame:
    """Count accounts in the `bank` view by age for each given marital status (default: single)."""
    selected_statuses = statuses or MARITAL_STATUSES[:1]
    for status in selected_statuses:
        if status not in MARITAL_STATUSES:
            raise ValueError(
                f"marital must be one of {MARITAL_STATUSES}, not {status!r}"
            )
    return spark.sql(
        _AGES_BY_MARITAL_SQL, args={"statuses": F.lit(list(selected_statuses))}
    )
