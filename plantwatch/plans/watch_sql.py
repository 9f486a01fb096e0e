"""DuckDB SQL for the results of `plans.watch`, excluding approximate results."""

from plantwatch.plans.inputs_sql import (
    MESSAGE_CTES,
    BATCH_START_EXPR,
    latest_per_key_sql,
    statement,
)

BATCH_PREVIEWS = statement(
    f"""
    SELECT {BATCH_START_EXPR} AS batch_start,
        (row_number() OVER (PARTITION BY {BATCH_START_EXPR} ORDER BY msg_offset))::INTEGER AS place,
        msg_offset, equip_addr, hse_id, equip_stats_snr_val, inhome_wiring_flag, mer_flag
    FROM message_readings QUALIFY place <= 10
    """,
    MESSAGE_CTES,
)

SLIDING_WINDOWS = statement(
    """
    SELECT time_bucket(INTERVAL 2 SECOND, received_at) - to_seconds(back) AS window_start, node,
        count(*) AS readings, sum(mer_flag)::BIGINT AS red_readings, min(snr) AS min_snr
    FROM (SELECT *, unnest([0, 2, 4, 6, 8]) AS back FROM message_readings) GROUP BY ALL
    """,
    MESSAGE_CTES,
)

MINUTE_HEALTH = statement(
    """
    SELECT node, date_trunc('minute', poll_time) AS poll_minute,
        count(*) FILTER (NOT late) AS readings,
        count(*) FILTER (NOT late AND snr < 32) AS red_readings,
        count(*) FILTER (late) AS late_readings
    FROM (SELECT *, received_at > poll_time + INTERVAL 600 SECOND AS late FROM message_readings)
    WHERE poll_time IS NOT NULL GROUP BY ALL
    """,
    MESSAGE_CTES,
)

SILENT_MODEMS = statement(
    f"""
    SELECT equip_addr, received_at AS last_seen_at, hse_id, node, mer_flag
    FROM {latest_per_key_sql("message_readings", "equip_addr", "(received_at, msg_offset)")}
    WHERE received_at + INTERVAL 600 SECOND < (SELECT max(received_at) FROM message_parsed)
    """,
    MESSAGE_CTES,
)
