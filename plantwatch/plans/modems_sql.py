"""DuckDB SQL equivalents of the queries in `plans.modems`."""

from plantwatch.plans.inputs_sql import (
    DEVICE_CTES,
    HOUSEHOLD_INFO_CTES,
    POLL_CTES,
    SNR_HISTORY_CTES,
    latest_per_key_sql,
    statement,
)

REPORTING_SHARE = statement(
    """
    SELECT node_number, count(DISTINCT house_id) AS houses,
        count(DISTINCT hse_id) AS reporting_houses,
        reporting_houses / houses AS coverage
    FROM devices LEFT JOIN (SELECT DISTINCT hse_id FROM poll_readings) ON hse_id = house_id
    WHERE house_id IS NOT NULL GROUP BY node_number
    """,
    POLL_CTES,
    DEVICE_CTES,
)

UNKNOWN_HOUSES = statement(
    """
    SELECT hse_id, count(*) AS readings, count(DISTINCT equip_addr) AS modems,
        sum(mer_flag)::BIGINT AS red_readings, arg_max_null(node, poll_no) AS last_node
    FROM poll_readings ANTI JOIN devices ON house_id = hse_id GROUP BY hse_id
    """,
    POLL_CTES,
    DEVICE_CTES,
)

MISPLACED_MODEMS = statement(
    f"""
    SELECT equip_addr, hse_id, node,
        string_agg(DISTINCT node_number, '|' ORDER BY node_number) AS mapped_nodes
    FROM {latest_per_key_sql("poll_readings", "equip_addr", "poll_no")} JOIN devices ON house_id = hse_id
    WHERE node IS NOT NULL AND node_number IS NOT NULL
    GROUP BY ALL HAVING NOT bool_or(ends_with(node_number, node))
    """,
    POLL_CTES,
    DEVICE_CTES,
)

_LATEST_READINGS = latest_per_key_sql(
    "message_readings WHERE poll_time IS NOT NULL",
    "equip_addr",
    "(poll_time, msg_offset)",
)
STALE_ROWS = statement(
    f"""
    SELECT equip_addr, s.msg_offset AS stored_offset, n.msg_offset AS newest_offset,
        date_diff('second', s.poll_time, n.poll_time) AS seconds_behind,
        s.mer_flag <> n.mer_flag AS flag_differs
    FROM household_info s JOIN {_LATEST_READINGS} n USING (equip_addr) WHERE s.poll_time < n.poll_time
    """,
    HOUSEHOLD_INFO_CTES,
)

HOUSE_ASSIGNMENT_HISTORY = statement(
    """
    WITH runs AS (
        SELECT *, row_number() OVER (PARTITION BY equip_addr ORDER BY poll_time, poll_no) AS place,
            place - row_number()
                OVER (PARTITION BY equip_addr, hse_id ORDER BY poll_time, poll_no) AS run
        FROM poll_readings WHERE poll_time IS NOT NULL AND hse_id IS NOT NULL)
    SELECT equip_addr, (row_number() OVER modem)::INTEGER AS stay_no, hse_id,
        min(poll_time) AS valid_from, lead(min(poll_time)) OVER modem AS valid_to,
        count(*) AS readings
    FROM runs GROUP BY equip_addr, hse_id, run
    WINDOW modem AS (PARTITION BY equip_addr ORDER BY min(place))
    QUALIFY count(*) OVER (PARTITION BY equip_addr) > 1
    """,
    POLL_CTES,
)

RED_EPISODES = statement(
    """
    WITH runs AS (
        SELECT *, lead(poll_time) OVER modem AS next_time, row_number() OVER modem
            - row_number() OVER (PARTITION BY equip_addr, mer_flag ORDER BY poll_time) AS run
        FROM history WINDOW modem AS (PARTITION BY equip_addr ORDER BY poll_time))
    SELECT equip_addr, min(poll_time) AS started_at,
        arg_max_null(next_time, poll_time) AS recovered_at,
        date_diff('second', started_at, recovered_at) AS seconds_red, count(*) AS readings,
        min(snr) AS min_snr
    FROM runs WHERE snr < 32 GROUP BY equip_addr, run
    """,
    SNR_HISTORY_CTES,
)

DAILY_NODE_HEALTH = statement(
    """
    WITH days AS (
        SELECT node, poll_time::DATE AS poll_day, count(*) AS readings,
            count(DISTINCT equip_addr) AS modems, sum(mer_flag)::BIGINT AS red_readings,
            sum(inhome_wiring_flag)::BIGINT AS bad_wiring_readings, avg(snr::DOUBLE) AS mean_snr,
            avg(mer_flag) AS red_share
        FROM poll_readings WHERE poll_time IS NOT NULL GROUP BY ALL)
    SELECT d.*, p.red_share AS previous_red_share
    FROM days d LEFT JOIN days p ON p.node IS NOT DISTINCT FROM d.node
        AND p.poll_day = d.poll_day - 1
    """,
    POLL_CTES,
)

WORST_MODEMS = statement(
    """
    SELECT node, (row_number() OVER (PARTITION BY node
            ORDER BY red_readings / readings DESC, readings DESC, equip_addr))::INTEGER AS place,
        equip_addr, readings, red_readings, min_snr
    FROM (SELECT node, equip_addr, count(*) AS readings, sum(mer_flag)::BIGINT AS red_readings,
        min(snr) AS min_snr FROM poll_readings WHERE node IS NOT NULL GROUP BY ALL)
    WHERE readings >= 5 AND red_readings > 0 QUALIFY place <= 10
    """,
    POLL_CTES,
)

HOUSE_ID_SUGGESTIONS = statement(
    rf"""
    SELECT hse_id, min(house_id) AS suggested_house_id, readings, modems
    FROM ({UNKNOWN_HOUSES}) JOIN devices
        ON regexp_replace(hse_id, '^[\x00-\x20]*0*|[\x00-\x20]+$', '', 'g')
            = regexp_replace(house_id, '^[\x00-\x20]*0*|[\x00-\x20]+$', '', 'g')
    GROUP BY ALL HAVING count(DISTINCT house_id) = 1
    """,
    DEVICE_CTES,
)
