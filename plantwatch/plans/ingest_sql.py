"""DuckDB SQL equivalents of the queries in `plans.ingest`."""

from plantwatch.plans.inputs_sql import (
    HOUSEHOLD_INFO_CTES,
    LINE_TRAVERSAL_CTES,
    MESSAGE_CTES,
    POLL_CTES,
    READING_SELECT_LIST,
    RECORD_CTES,
    BATCH_START_EXPR,
    latest_per_key_sql,
    build_readings_ctes,
    statement,
)
from plantwatch.schemas import RECORD_FIELDS

_MESSAGE_EXPR = " || '|' || ".join(f"coalesce({name}, '')" for name in RECORD_FIELDS)
PUBLISHED_MESSAGES = f"SELECT poll_no, {_MESSAGE_EXPR} AS msg_value FROM modem_polls"

ENRICHED_READINGS = statement(
    f"SELECT msg_offset, {READING_SELECT_LIST}, poll_time FROM message_readings",
    MESSAGE_CTES,
)

QUARANTINED_MESSAGES = statement(
    """
    SELECT msg_offset, msg_value, IF(msg_value <> '', len(f), 0)::INTEGER AS field_count,
        CASE WHEN field_count = 0 THEN 'empty_line' WHEN field_count < 24 THEN 'too_few_fields'
            WHEN equip_addr IS NULL THEN 'no_equip_addr' ELSE 'bad_number' END AS reason,
        IF(reason = 'bad_number', first_bad, NULL) AS bad_position
    FROM message_parsed WHERE NOT valid
    """,
    MESSAGE_CTES,
)

BATCH_OUTCOMES = statement(
    f"""
    SELECT {BATCH_START_EXPR} AS batch_start, count(*) AS messages,
        count(*) FILTER (NOT valid) AS invalid_messages,
        min(msg_offset) FILTER (NOT valid) AS first_invalid_offset, bool_and(valid) AS accepted
    FROM message_parsed GROUP BY ALL
    """,
    MESSAGE_CTES,
)

FIRST_DELIVERIES = statement(
    """
    SELECT msg_offset, equip_addr, poll_time, hse_id, equip_stats_snr_val, mer_flag
    FROM message_readings
    QUALIFY poll_time IS NULL
        OR msg_offset = min(msg_offset) OVER (PARTITION BY equip_addr, poll_time)
    """,
    MESSAGE_CTES,
)

HOUSEHOLD_TABLE = statement(
    f"SELECT {READING_SELECT_LIST} FROM household_info", HOUSEHOLD_INFO_CTES
)

MAPPED_READINGS = statement(
    """
    SELECT msg_offset, l.line_no, equip_addr, hse_id, mer_flag, l.id AS household_id,
        one.at_id AS first_upstream_id, two.at_id AS second_upstream_id
    FROM message_readings JOIN lines l ON house_id = hse_id
    LEFT JOIN line_walk one ON one.line_no = l.line_no AND one.hops = 1
    LEFT JOIN line_walk two ON two.line_no = l.line_no AND two.hops = 2
    """,
    MESSAGE_CTES,
    LINE_TRAVERSAL_CTES,
)

PACKET_READINGS = statement(
    f"SELECT packet_id, line_index, {READING_SELECT_LIST} FROM packet_readings",
    build_readings_ctes(
        "packet",
        r"""
        SELECT packet_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS line_index,
            string_split(regexp_replace(unnest(pieces), '\r$', ''), '|') AS f
        FROM (SELECT DISTINCT packet_id, string_split(TRY(decode(payload)), chr(10)) AS pieces
            FROM port_packets)
        """,
    ),
)

MERGED_HOUSEHOLD_TABLE = statement(
    f"""
    WITH backfill AS {latest_per_key_sql("poll_readings", "equip_addr", "poll_no")}
    SELECT {READING_SELECT_LIST},
        IF(equip_addr IN (SELECT equip_addr FROM backfill), 'updated', 'inserted') AS action
    FROM household_info
    UNION ALL
    SELECT {READING_SELECT_LIST}, 'kept' FROM backfill ANTI JOIN household_info USING (equip_addr)
    """,
    POLL_CTES,
    HOUSEHOLD_INFO_CTES,
)

ARCHIVE_MANIFEST = statement(
    """
    SELECT poll_time::DATE AS poll_day, count(*) AS readings, count(DISTINCT equip_addr) AS modems,
        sum(mer_flag)::BIGINT AS red_readings,
        sum(inhome_wiring_flag)::BIGINT AS bad_wiring_readings,
        min(poll_no) AS first_poll_no, max(poll_no) AS last_poll_no
    FROM poll_readings GROUP BY ALL
    """,
    POLL_CTES,
)

LAST_READINGS_OF_PARTITIONS = statement(
    """
    SELECT equip_addr, topic, partition_no, partition_offset, received_at, hse_id,
        equip_stats_snr_val, inhome_wiring_flag, mer_flag
    FROM (FROM record_readings QUALIFY 1 = row_number() OVER (
        PARTITION BY equip_addr, topic, partition_no ORDER BY partition_offset DESC, record_no))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY equip_addr ORDER BY received_at DESC, topic DESC, partition_no DESC)
    """,
    RECORD_CTES,
)

PARTITION_AUDIT = statement(
    """
    WITH firsts AS (
        SELECT *, count(*) OVER message - 1 AS repeats FROM record_parsed
        WINDOW message AS (PARTITION BY topic, partition_no, partition_offset)
        QUALIFY record_no = min(record_no) OVER message),
    compared AS (
        SELECT *, partition_offset - lag(partition_offset) OVER w > 1 AS after_gap,
            received_at < max(received_at) OVER w AS is_early
        FROM firsts WINDOW w AS (PARTITION BY topic, partition_no ORDER BY partition_offset))
    SELECT topic, partition_no, min(partition_offset) AS first_offset,
        max(partition_offset) AS last_offset, count(*) AS messages,
        sum(repeats)::BIGINT AS redelivered, count(*) FILTER (after_gap) AS gaps,
        count(*) FILTER (NOT valid) AS invalid_messages, count(*) FILTER (is_early) AS out_of_order
    FROM compared GROUP BY ALL
    """,
    RECORD_CTES,
)
