"""Reference DuckDB SQL for the queries in `plans.bank`."""

from plantwatch.plans.inputs_sql import parse_int_sql, statement

_BANK_CTES = (
    f"""bank AS (
        SELECT line_no, {parse_int_sql("written[1]")} AS age, nullif(bare[2], '') AS job,
            nullif(bare[3], '') AS marital, nullif(bare[4], '') AS education,
            {parse_int_sql("bare[6]")} AS balance
        FROM (SELECT line_no, string_split(raw_line, ';') AS written,
            string_split(replace(raw_line, '"', ''), ';') AS bare FROM bank_lines)
        WHERE age IS NOT NULL AND balance IS NOT NULL)""",
)

ACCOUNTS = statement("FROM bank", _BANK_CTES)

AGES_BELOW = statement(
    """
    SELECT 30 AS max_age, age, count(*) AS value FROM bank WHERE age < 30 GROUP BY age
    UNION ALL SELECT 35, age, count(*) FROM bank WHERE age < 35 GROUP BY age
    """,
    _BANK_CTES,
)

AGES_BY_MARITAL = statement(
    """
    SELECT marital, age, count(*) AS value FROM bank
    WHERE marital IN ('single', 'divorced', 'married') GROUP BY ALL
    """,
    _BANK_CTES,
)
