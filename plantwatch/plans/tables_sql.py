"""DuckDB SQL for the results of `plans.tables`."""

from plantwatch.plans.inputs_sql import (
    HEALTH_FLAG_EXPR,
    LOOKUP_CTES,
    POLL_MODEM_CTES,
    UPDATED_TRAVERSAL_CTES,
    TRAVERSAL_CTES,
    latest_per_key_sql,
    build_lookup_cte,
    statement,
)

LOADED_LOOKUP = statement(
    "SELECT * REPLACE (NULL::FLOAT AS mer_flag, NULL::INTEGER AS topology_level)"
    " FROM lookup WHERE node_path IS NOT NULL",
    LOOKUP_CTES,
)

FLAGGED_LOOKUP = statement("FROM lookup", LOOKUP_CTES)

RELOADED_LOOKUP = statement(
    """
    SELECT reloaded.*, reloaded.node_path IS DISTINCT FROM lookup.node_path AS path_changed
    FROM reloaded LEFT JOIN lookup USING (id)
    """,
    LOOKUP_CTES,
    (*UPDATED_TRAVERSAL_CTES, build_lookup_cte("reloaded", "updated", "updated_walk")),
)

LOOKUP_AS_TEXT = statement(
    r"""
    SELECT regexp_replace(coalesce(COLUMNS(*)::VARCHAR, ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
    FROM lookup
    """,
    LOOKUP_CTES,
)

TOPOLOGY_FLAGS = statement(
    f"""
    SELECT hse_id AS device_of_interest, {HEALTH_FLAG_EXPR} AS mer_flag,
        f.id || '_' || coalesce(f.device_type, '') AS next_device_of_interest, 0 AS topology_level
    FROM poll_houses JOIN {latest_per_key_sql("devices", "house_id", "line_no")} h ON h.house_id = hse_id
    LEFT JOIN walk w ON w.id = h.id AND hops = 1 LEFT JOIN devices f ON f.id = at_id
    WHERE length(hse_id) <= 30 AND coalesce(length(next_device_of_interest), 0) <= 30
    """,
    POLL_MODEM_CTES,
    TRAVERSAL_CTES,
)
