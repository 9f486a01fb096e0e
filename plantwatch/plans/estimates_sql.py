"""Reference DuckDB SQL for the queries in `plans.estimates` that have exact results."""

from plantwatch.plans.inputs_sql import SNR_HISTORY_CTES, statement

SNR_TRENDS = statement(
    """
    SELECT equip_addr, count(*) AS readings,
        regr_intercept(snr, x) + regr_slope(snr, x) * max(x) AS current_snr,
        regr_intercept(snr, x) + regr_slope(snr, x) * (max(x) + 7) AS projected_snr
    FROM (SELECT *, date_diff('second', TIMESTAMP '2024-01-01', poll_time) / 86400 AS x
        FROM history)
    WHERE x >= 0 GROUP BY equip_addr HAVING count(*) >= 5
    """,
    SNR_HISTORY_CTES,
)
