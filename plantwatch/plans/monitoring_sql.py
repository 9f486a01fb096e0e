"""DuckDB SQL for the results of `plans.monitoring`."""

from plantwatch.plans.counters_sql import SECOND_LEVEL_CTES
from plantwatch.plans.ingest_sql import PUBLISHED_MESSAGES
from plantwatch.plans.inputs_sql import (
    HEALTH_FLAG_EXPR,
    LINE_TRAVERSAL_CTES,
    LINK_CTES,
    LOOKUP_CTES,
    MESSAGE_MODEM_CTES,
    MESSAGE_CTES,
    POLL_MODEM_CTES,
    BATCH_START_EXPR,
    UPDATED_TRAVERSAL_CTES,
    build_house_modem_ctes,
    latest_per_key_sql,
    build_links_cte,
    build_readings_ctes,
    statement,
)


def _level_state_sql(links: str, modems: str) -> str:
    return f"""(
        SELECT *, {HEALTH_FLAG_EXPR} AS mer_flag FROM (
            SELECT device_id, topology_level, count(*) AS modems, sum(mer_flag)::BIGINT AS red
            FROM {links} JOIN {modems} USING (hse_id) GROUP BY ALL))"""


def _highest_level_sql(modems: str) -> str:
    return latest_per_key_sql(
        _level_state_sql("links", modems), "device_id", "topology_level"
    )


def _overview_sql(stage: str, predicate: str) -> str:
    readings = f"message_readings WHERE {predicate}"
    modems = latest_per_key_sql(
        f"{readings} AND hse_id IS NOT NULL", "hse_id, equip_addr", "msg_offset"
    )
    return f"""
        SELECT '{stage}' AS stage, table_name, group_name, count(*) AS entries,
            count(mer_flag) AS rated, count(*) FILTER (mer_flag = 1) AS red
        FROM (
            SELECT 'lookup' AS table_name, device_type AS group_name, mer_flag
            FROM devices LEFT JOIN {_highest_level_sql(modems)} ON device_id = id
            UNION ALL
            SELECT 'household', node, mer_flag
            FROM {latest_per_key_sql(readings, "equip_addr", "msg_offset")})
        GROUP BY ALL"""


_SNAPSHOT_CTES = (
    *MESSAGE_CTES,
    *LINK_CTES,
    f"batches AS (SELECT DISTINCT {BATCH_START_EXPR} AS batch_start FROM message_parsed)",
    f"""snapshots AS (
        SELECT batch_start, device_id, topology_level, count(*) AS modems, sum(flag)::BIGINT AS red
        FROM (SELECT batch_start, hse_id, equip_addr, arg_max(mer_flag, msg_offset) AS flag
            FROM batches JOIN message_readings ON {BATCH_START_EXPR} <= batch_start GROUP BY ALL)
        JOIN links USING (hse_id) GROUP BY ALL)""",
)

MONITORED_LOOKUP = statement(
    f"""
    SELECT id, device_type, house_id, mer_flag, topology_level
    FROM devices LEFT JOIN {_highest_level_sql("message_modems")} ON device_id = id
    """,
    MESSAGE_MODEM_CTES,
    LINK_CTES,
)

LEGACY_LOOKUP = statement(
    f"""
    WITH houses AS (FROM {latest_per_key_sql("house_reports", "hse_id", "slot")} JOIN homes USING (hse_id)),
    writes AS (
        SELECT household_id AS id, flag::FLOAT AS mer_flag, 0 AS topology_level FROM houses
        UNION ALL
        SELECT household_id, f.flag, 1
        FROM {latest_per_key_sql("feeder_reports", "device_id", "slot")} f
        JOIN {latest_per_key_sql("houses", "device_id", "(slot, msg_offset)")} USING (device_id)
        UNION ALL
        SELECT device_id, {HEALTH_FLAG_EXPR}, 2 FROM second_level)
    SELECT id, device_type, house_id, mer_flag, topology_level
    FROM devices LEFT JOIN {latest_per_key_sql("writes", "id", "topology_level")} USING (id)
    """,
    SECOND_LEVEL_CTES,
)

LEVEL_STATE = statement(
    f"FROM {_level_state_sql('links', 'message_modems')}", MESSAGE_MODEM_CTES, LINK_CTES
)

LEVEL_STATE_AFTER_UPDATES = statement(
    f"FROM {_level_state_sql('updated_links', 'message_modems')}",
    MESSAGE_MODEM_CTES,
    (
        *UPDATED_TRAVERSAL_CTES,
        build_links_cte("updated_links", "updated", "updated_walk"),
    ),
)

_MAP_LINKS_CTE = """map_links AS (
    SELECT DISTINCT house_id AS hse_id, at_id AS device_id, hops AS topology_level
    FROM lines JOIN line_walk USING (line_no) WHERE at_id IS NOT NULL AND hops <= 2)"""

LEVEL_STATE_BY_HOUSEHOLD_MAP = statement(
    f"FROM {_level_state_sql('map_links', 'message_modems')}",
    MESSAGE_MODEM_CTES,
    (*LINE_TRAVERSAL_CTES, _MAP_LINKS_CTE),
)

RED_DEVICES_AFTER_REPLAY = statement(
    f"""
    SELECT id, device_type, latitude, longitude, house_id, node_path, s.topology_level
    FROM lookup JOIN {_highest_level_sql("replay_modems")} s ON device_id = id WHERE s.mer_flag = 1
    """,
    build_readings_ctes(
        "replay",
        f"SELECT poll_no, string_split(msg_value, '|') AS f FROM ({PUBLISHED_MESSAGES})",
    ),
    build_house_modem_ctes("replay", "poll_no"),
    LINK_CTES,
    LOOKUP_CTES,
)

BOOTSTRAPPED_HOUSES = statement(
    f"""
    SELECT hse_id, modems, red, {HEALTH_FLAG_EXPR} AS mer_flag, initial_flag
    FROM (SELECT hse_id, count(*) AS modems, sum(coalesce(m.mer_flag, p.mer_flag))::BIGINT AS red
        FROM poll_modems p FULL JOIN message_modems m USING (hse_id, equip_addr) GROUP BY ALL)
    LEFT JOIN (SELECT hse_id, {HEALTH_FLAG_EXPR} AS initial_flag FROM poll_houses) USING (hse_id)
    """,
    POLL_MODEM_CTES,
    MESSAGE_MODEM_CTES,
)

HOUSE_SESSIONS = statement(
    f"""
    WITH gaps AS (
        SELECT *, received_at > INTERVAL 60 SECOND
            + lag(received_at) OVER (PARTITION BY hse_id ORDER BY received_at) AS expired
        FROM message_readings WHERE hse_id IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (expired) OVER (PARTITION BY hse_id ORDER BY received_at) AS spell
        FROM gaps),
    marked AS (
        SELECT *, msg_offset = max(msg_offset)
            OVER (PARTITION BY hse_id, spell, equip_addr) AS is_last
        FROM numbered)
    SELECT *, {HEALTH_FLAG_EXPR} AS mer_flag FROM (
        SELECT hse_id, min(received_at) AS first_at, max(received_at) AS last_at,
            count(*) AS readings,
            count(DISTINCT equip_addr) AS modems, count(*) FILTER (is_last AND snr < 32) AS red
        FROM marked GROUP BY hse_id, spell)
    """,
    MESSAGE_CTES,
)

FLAG_TRANSITIONS = statement(
    """
    SELECT msg_offset, hse_id, equip_addr, received_at, mer_flag,
        lag(msg_offset) OVER modem AS previous_offset
    FROM message_readings WHERE hse_id IS NOT NULL
    WINDOW modem AS (PARTITION BY hse_id, equip_addr ORDER BY msg_offset)
    QUALIFY mer_flag <> lag(mer_flag) OVER modem
    """,
    MESSAGE_CTES,
)

SNAPSHOT_TOTALS = statement(
    """
    SELECT batch_start, topology_level, count(device_id) AS devices,
        count(*) FILTER (2 * red >= modems) AS red_devices
    FROM (SELECT batch_start, unnest([0, 1, 2]) AS topology_level FROM batches)
    LEFT JOIN snapshots USING (batch_start, topology_level) GROUP BY ALL
    """,
    _SNAPSHOT_CTES,
)

DEVICE_ALERTS = statement(
    """
    SELECT device_id, topology_level, batch_start,
        IF(2 * red >= modems, 'raised', 'cleared') AS alert, modems, red
    FROM snapshots WHERE topology_level > 0
    QUALIFY (2 * red >= modems) <> lag(2 * red >= modems, 1, false)
        OVER (PARTITION BY device_id, topology_level ORDER BY batch_start)
    """,
    _SNAPSHOT_CTES,
)

STATE_PREVIEWS = statement(
    f"""
    SELECT batch_start, topology_level,
        row_number() OVER (PARTITION BY batch_start, topology_level ORDER BY device_id)::INT
            AS place,
        device_id, modems, red, {HEALTH_FLAG_EXPR} AS mer_flag
    FROM snapshots QUALIFY place <= 10
    """,
    _SNAPSHOT_CTES,
)

_STAGE_FILTERS = {
    "start": "false",
    "midway": "received_at < '2024-03-05'",
    "end": "true",
}

OVERVIEWS_BY_STAGE = statement(
    " UNION ALL ".join(_overview_sql(*stage) for stage in _STAGE_FILTERS.items()),
    MESSAGE_CTES,
    LINK_CTES,
)
