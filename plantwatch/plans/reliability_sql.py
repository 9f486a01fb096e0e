"""DuckDB SQL for the results of `plans.reliability`."""

from plantwatch.plans.inputs_sql import (
    CYCLE_CTES,
    MESSAGE_CTES,
    POLL_CTES,
    RECORD_CTES,
    latest_per_key_sql,
    statement,
)
from plantwatch.plans.monitoring_sql import DEVICE_ALERTS

OUTAGES = statement(
    """
    WITH feed AS (
        SELECT equip_addr, hse_id, floor(epoch(received_at)) AS heard
        FROM (FROM message_readings UNION ALL BY NAME FROM record_readings)
        WHERE hse_id IS NOT NULL),
    last_heard AS (
        FROM feed
        QUALIFY row_number() OVER (PARTITION BY equip_addr ORDER BY heard DESC, hse_id DESC) = 1),
    suspects AS (
        SELECT device_id, count(DISTINCT hse_id) AS houses, count(*) AS modems,
            count(*) FILTER (heard < (SELECT max(heard) FROM feed) - 600) AS silent
        FROM (SELECT DISTINCT at_id AS device_id, house_id AS hse_id
            FROM devices JOIN walk USING (id))
        JOIN last_heard USING (hse_id) WHERE device_id NOT IN (FROM looped)
        GROUP BY device_id HAVING houses >= 3),
    quiet AS (FROM suspects WHERE 10 * silent >= 9 * modems),
    stacked AS (
        FROM walk WHERE hops > 0 AND id IN (SELECT device_id FROM quiet)
            AND at_id IN (SELECT device_id FROM quiet))
    SELECT device_id, device_type, houses, modems, silent,
        (SELECT count(*) FROM stacked WHERE at_id = device_id) AS suspects_below
    FROM quiet JOIN devices ON id = device_id WHERE device_id NOT IN (SELECT id FROM stacked)
    """,
    RECORD_CTES,
    MESSAGE_CTES,
    CYCLE_CTES,
)

FLAPPING = """
    SELECT id, count(*) AS writes, count(*) FILTER (is_red <> was_red) AS flips,
        arg_max(is_red, write_no) AS ends_red
    FROM (
        SELECT *, lag(is_red) OVER (PARTITION BY id ORDER BY write_no) AS was_red
        FROM (SELECT DISTINCT split_part(device_key, '_', 1) AS id, write_no, mer_flag = 1 AS is_red
            FROM flag_writes WHERE mer_flag IS NOT NULL)
        WHERE id <> '')
    GROUP BY id HAVING flips >= 3
"""

TIME_IN_RED = f"""
    SELECT device_id, topology_level, count(*) AS alerts,
        coalesce(sum(date_diff('second', batch_start, cleared_at)), 0)::BIGINT AS seconds_red,
        max(batch_start) FILTER (cleared_at IS NULL) AS red_since
    FROM (
        SELECT *, lead(batch_start)
            OVER (PARTITION BY device_id, topology_level ORDER BY batch_start) AS cleared_at
        FROM ({DEVICE_ALERTS}))
    WHERE alert = 'raised' GROUP BY ALL
"""

HEALTH_BY_MODEL = statement(
    f"""
    SELECT nullif(f[15], '') AS model_name, count(*) AS modems, sum(mer_flag)::BIGINT AS red,
        sum(node_share) AS expected_red
    FROM (SELECT *, avg(mer_flag) OVER (PARTITION BY node) AS node_share
        FROM {latest_per_key_sql("poll_readings", "equip_addr", "poll_no")})
    GROUP BY ALL
    """,
    POLL_CTES,
)
