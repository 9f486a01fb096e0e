"""Reference DuckDB SQL for the queries in `plans.counters`, applying the rules step by step."""

from plantwatch.plans.inputs_sql import (
    DEVICE_CTES,
    HEALTH_FLAG_EXPR,
    MESSAGE_MODEM_CTES,
    MESSAGE_CTES,
    BATCH_START_EXPR,
    TRAVERSAL_CTES,
    latest_per_key_sql,
    statement,
)


def _house_steps_sql(order: str) -> str:
    return f"""(
        SELECT msg_offset, slot, hse_id, equip_addr,
            (sum(IF(flag_before IS NULL, 1, 0)) OVER house)::BIGINT AS modems,
            (sum(CASE WHEN place = 1 THEN mer_flag WHEN flag_before IS NULL THEN 0
                ELSE mer_flag - flag_before END) OVER house)::BIGINT AS red
        FROM (
            SELECT *, row_number() OVER (PARTITION BY hse_id ORDER BY {order}) AS place,
                lag(mer_flag) OVER (PARTITION BY hse_id, equip_addr ORDER BY {order}) AS flag_before
            FROM (SELECT *, {BATCH_START_EXPR} AS slot FROM message_readings)
            WHERE hse_id IN (SELECT house_id FROM devices))
        WINDOW house AS (PARTITION BY hse_id ORDER BY {order}))"""


_STEP_CTES = (*MESSAGE_CTES, *DEVICE_CTES, f"steps AS {_house_steps_sql('msg_offset')}")
_FINAL_STEP = latest_per_key_sql("steps", "hse_id", "msg_offset")

_REPORT_CTES = (
    *MESSAGE_CTES,
    *TRAVERSAL_CTES,
    f"""homes AS (
        SELECT house_id AS hse_id, id AS household_id, at_id AS device_id
        FROM {latest_per_key_sql("devices WHERE house_id IS NOT NULL", "house_id", "line_no")}
        LEFT JOIN (FROM walk WHERE hops = 1) USING (id))""",
    f"""house_reports AS (
        SELECT *, (2 * red >= modems)::INTEGER AS flag
        FROM {latest_per_key_sql(_house_steps_sql("slot, msg_offset"), "hse_id, slot", "msg_offset")})""",
    """feeder_reports AS (
        SELECT *, (2 * red >= modems)::INTEGER AS flag FROM (
            SELECT DISTINCT device_id, slot,
                (sum(IF(flag_before IS NULL, r.modems, 0)) OVER feeder)::BIGINT AS modems,
                (sum(coalesce(flag - flag_before, r.red)) OVER feeder)::BIGINT AS red
            FROM (SELECT *, lag(flag) OVER (PARTITION BY hse_id ORDER BY slot) AS flag_before
                FROM house_reports) r
            JOIN homes USING (hse_id) WHERE device_id IS NOT NULL
            WINDOW feeder AS (PARTITION BY device_id ORDER BY slot)))""",
)

SECOND_LEVEL_CTES = (
    *_REPORT_CTES,
    """second_level AS (
        SELECT device_id, arg_min(modems, slot) AS modems,
            arg_min(red, slot) + arg_max(flag, slot) - arg_min(flag, slot) AS red
        FROM feeder_reports GROUP BY device_id)""",
)

HOUSE_COUNTERS = statement(
    f"""
    SELECT hse_id, modems, red, {HEALTH_FLAG_EXPR} AS mer_flag, equip_addr AS last_equip_addr
    FROM {_FINAL_STEP}
    """,
    _STEP_CTES,
)

FEEDER_COUNTERS = statement(
    f"""
    SELECT device_id, modems, red, {HEALTH_FLAG_EXPR} AS mer_flag
    FROM {latest_per_key_sql("feeder_reports", "device_id", "slot")}
    """,
    _REPORT_CTES,
)

SECOND_LEVEL_COUNTERS = statement(
    f"SELECT *, {HEALTH_FLAG_EXPR} AS mer_flag, 2 AS topology_level FROM second_level",
    SECOND_LEVEL_CTES,
)

COUNTER_CHANGES = statement(
    f"SELECT msg_offset, hse_id, equip_addr, modems, red, {HEALTH_FLAG_EXPR} AS mer_flag FROM steps",
    _STEP_CTES,
)

COUNTER_DRIFT = statement(
    f"""
    SELECT hse_id, h.modems, h.red AS exact_red, s.red AS incremental_red,
        (2 * h.red >= h.modems)::FLOAT AS exact_flag,
        (2 * s.red >= s.modems)::FLOAT AS incremental_flag
    FROM {_FINAL_STEP} s JOIN message_houses h USING (hse_id) WHERE exact_flag <> incremental_flag
    """,
    _STEP_CTES,
    MESSAGE_MODEM_CTES,
)
