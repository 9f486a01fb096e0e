"""DuckDB SQL helpers and common table expressions (CTEs) shared by the other `_sql` modules.

Each CTE group is a tuple of CTE definitions in dependency order.
"""

from plantwatch.schemas import DEVICE_FIELDS, READING_COLUMNS, RECORD_FIELDS

READING_SELECT_LIST = ", ".join(READING_COLUMNS)
HEALTH_FLAG_EXPR = "CAST(2 * red >= modems AS FLOAT)"
BATCH_START_EXPR = "time_bucket(INTERVAL 10 SECOND, received_at)"


def statement(body: str, *cte_groups: tuple[str, ...]) -> str:
    """Build a complete query from `body` and the deduplicated CTEs in `cte_groups`."""
    ctes = dict.fromkeys(cte for group in cte_groups for cte in group)
    return f"WITH RECURSIVE {', '.join(ctes)} SELECT * FROM ({body})"


def parse_int_sql(expr: str) -> str:
    """Build SQL that parses a string as a 32-bit integer, or null if invalid."""
    return f"IF(regexp_full_match({expr}, '[+-]?[0-9]+'), TRY_CAST({expr} AS INTEGER), NULL)"


def number(expr: str, sql_type: str) -> str:
    """Build SQL that parses a string as a finite FLOAT or DOUBLE, or null if invalid."""
    pattern = (
        r"^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$"
    )
    cast_expr = f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS {sql_type})"
    return f"IF(isfinite({cast_expr}), {cast_expr}, NULL)"


def build_readings_ctes(prefix: str, source_query: str) -> tuple[str, ...]:
    """Build the `<prefix>_parsed` and `<prefix>_readings` CTEs.

    `source_query` must return the raw fields in a list column named `f`.
    """
    parsed_cte = f"""{prefix}_parsed AS (
        SELECT *, nullif(f[1], '') AS equip_addr, nullif(f[3], '') AS acct_nbr,
            nullif(f[7], '') AS hse_id, nullif(f[9], '') AS node, nullif(f[14], '') AS serl_nbr,
            {number("f[10]", "FLOAT")} AS equip_stats_snr_val,
            {number("f[20]", "FLOAT")} AS cm_icfr,
            {parse_int_sql("f[21]")} AS ripples,
            {number("f[22]", "FLOAT")} AS upstrm_chnl_bandwidth,
            {number("f[23]", "FLOAT")} AS pre_eq_tap_9,
            {number("f[24]", "FLOAT")} AS pre_eq_tap_10,
            IF(regexp_full_match(
                    f[13], '\\d\\d-[A-Za-z]{{3}}-\\d\\d ([01]\\d|2[0-3]):[0-5]\\d:[0-5]\\d'),
                try_strptime(f[13][:7] || '20' || f[13][8:], '%d-%b-%Y %H:%M:%S'), NULL)
                AS poll_time,
            CASE WHEN equip_stats_snr_val IS NULL THEN 9 WHEN cm_icfr IS NULL THEN 19
                WHEN ripples IS NULL THEN 20 WHEN upstrm_chnl_bandwidth IS NULL THEN 21
                WHEN pre_eq_tap_9 IS NULL THEN 22
                WHEN pre_eq_tap_10 IS NULL THEN 23 END AS first_bad,
            equip_addr IS NOT NULL AND first_bad IS NULL AS valid
        FROM ({source_query}))"""
    readings_cte = f"""{prefix}_readings AS (
        SELECT *, equip_stats_snr_val AS snr, CAST(equip_stats_snr_val < 32 AS INTEGER) AS mer_flag,
            CAST(cm_icfr >= 4 AND ripples <= 2 AND pre_eq_tap_9 >= -10 AND pre_eq_tap_10 >= -15
                AS INTEGER) AS inhome_wiring_flag
        FROM {prefix}_parsed WHERE valid)"""
    return parsed_cte, readings_cte


def latest_per_key_sql(source: str, keys: str, order: str) -> str:
    """Build a subquery that selects the row with the highest `order` value for each key."""
    row_number_expr = f"row_number() OVER (PARTITION BY {keys} ORDER BY {order} DESC)"
    return f"(FROM {source} QUALIFY {row_number_expr} = 1)"


def clean_lines_sql(table: str) -> str:
    """Build a topology subquery that nulls empty fields and parses `lat` and `lon` as doubles."""
    select_list = ", ".join(f"nullif({name}, '') AS {name}" for name in DEVICE_FIELDS)
    return f"""(
        SELECT line_no, {select_list},
            {number("latitude", "DOUBLE")} AS lat, {number("longitude", "DOUBLE")} AS lon,
            coalesce(abs(lat) <= 90 AND abs(lon) <= 180 AND (lat <> 0 OR lon <> 0), false)
                AS located
        FROM {table})"""


def build_traversal_cte(name: str, anchor_source: str, devices_table: str) -> str:
    """Build a recursive CTE that traverses upstream from each row of `anchor_source`.

    The CTE has one row per anchor row and device on its path. Hop 0 is the anchor row itself.
    """
    return f"""{name}(line_no, id, hops, at_id, next_id, path) AS (
        SELECT line_no, id, 0, id, upstream_device_id, []::VARCHAR[] FROM {anchor_source}
        UNION ALL
        SELECT w.line_no, w.id, w.hops + 1, d.id, d.upstream_device_id, list_append(w.path, d.id)
        FROM {name} w JOIN {devices_table} d ON d.id = w.next_id
        WHERE d.id IS DISTINCT FROM w.id AND NOT list_contains(w.path, d.id))"""


def build_links_cte(name: str, devices_table: str, paths_table: str) -> str:
    """Build a CTE that maps each house to its devices at topology levels 0 to 2."""
    return f"""{name} AS (
        SELECT DISTINCT house_id AS hse_id, at_id AS device_id, hops AS topology_level
        FROM {devices_table} JOIN {paths_table} USING (id) WHERE house_id IS NOT NULL AND hops <= 2)"""


def build_lookup_cte(name: str, devices_table: str, paths_table: str) -> str:
    """Build the lookup table CTE by joining devices to their upstream paths and `flags`."""
    return f"""{name} AS (
        SELECT id, device_type, gnis_id, lat AS latitude, lon AS longitude, house_id, node_number,
            upstream_device_id, node_path, mer_flag, topology_level
        FROM {devices_table}
        JOIN (SELECT id, coalesce(string_agg(at_id, '|' ORDER BY hops) FILTER (hops > 0), '')
            AS node_path FROM {paths_table} GROUP BY id) USING (id)
        FULL JOIN flags USING (id))"""


def build_house_modem_ctes(prefix: str, order: str) -> tuple[str, ...]:
    """Build the `<prefix>_modems` and `<prefix>_houses` CTEs.

    The first holds the latest reading per (house, modem) pair; the second, modem counts per house.
    """
    modems_sql = latest_per_key_sql(
        f"{prefix}_readings WHERE hse_id IS NOT NULL", "hse_id, equip_addr", order
    )
    houses_cte = f"""{prefix}_houses AS (
        SELECT hse_id, count(*) AS modems, sum(mer_flag)::BIGINT AS red,
            sum(inhome_wiring_flag)::BIGINT AS bad_wiring
        FROM {prefix}_modems GROUP BY hse_id)"""
    return f"{prefix}_modems AS {modems_sql}", houses_cte


POLL_CTES = build_readings_ctes(
    "poll", f"SELECT poll_no, [{', '.join(RECORD_FIELDS)}] AS f FROM modem_polls"
)
MESSAGE_CTES = build_readings_ctes(
    "message",
    """SELECT msg_offset, make_timestamp(epoch_us(received_at)) AS received_at, msg_value,
        string_split(msg_value, '|') AS f FROM telemetry_messages""",
)
RECORD_CTES = build_readings_ctes(
    "record",
    """SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at),
        string_split(msg_value, '|') AS f FROM topic_records""",
)
POLL_MODEM_CTES = (*POLL_CTES, *build_house_modem_ctes("poll", "poll_no"))
MESSAGE_MODEM_CTES = (*MESSAGE_CTES, *build_house_modem_ctes("message", "msg_offset"))
HOUSEHOLD_INFO_CTES = (
    *MESSAGE_CTES,
    f"household_info AS {latest_per_key_sql('message_readings', 'equip_addr', 'msg_offset')}",
)
SNR_HISTORY_CTES = (
    *POLL_CTES,
    "history AS "
    + latest_per_key_sql(
        "poll_readings WHERE poll_time IS NOT NULL", "equip_addr, poll_time", "poll_no"
    ),
)

LINE_CTES = (f"lines AS {clean_lines_sql('topology_rows')}",)
DEVICE_CTES = (
    *LINE_CTES,
    f"devices AS {latest_per_key_sql('lines WHERE id IS NOT NULL', 'id', 'line_no')}",
)
TRAVERSAL_CTES = (*DEVICE_CTES, build_traversal_cte("walk", "devices", "devices"))
LINK_CTES = (*TRAVERSAL_CTES, build_links_cte("links", "devices", "walk"))
CYCLE_CTES = (*TRAVERSAL_CTES, "looped AS (SELECT id FROM walk WHERE next_id = id)")
LINE_TRAVERSAL_CTES = (
    *LINE_CTES,
    f"first_devices AS {latest_per_key_sql('lines WHERE id IS NOT NULL', 'id', '-line_no')}",
    build_traversal_cte(
        "line_walk", "lines WHERE house_id IS NOT NULL", "first_devices"
    ),
)
UPDATED_TRAVERSAL_CTES = (
    *DEVICE_CTES,
    f"update_lines AS {clean_lines_sql('topology_updates')}",
    f"updates AS {latest_per_key_sql('update_lines WHERE id IS NOT NULL', 'id', 'line_no')}",
    "updated AS (SELECT * FROM (FROM updates UNION ALL FROM devices ANTI JOIN updates USING (id)))",
    build_traversal_cte("updated_walk", "updated", "updated"),
)

_FLAG_WRITES_WITH_ID = (
    "(SELECT *, split_part(device_key, '_', 1) AS id FROM flag_writes) WHERE id <> ''"
)
FLAG_CTES = (f"flags AS {latest_per_key_sql(_FLAG_WRITES_WITH_ID, 'id', 'write_no')}",)
LOOKUP_CTES = (
    *TRAVERSAL_CTES,
    *FLAG_CTES,
    build_lookup_cte("lookup", "devices", "walk"),
)
