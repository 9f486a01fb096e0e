"""Reference DuckDB SQL for the queries in `plans.dashboard`."""

from plantwatch.plans.inputs_sql import (
    HOUSEHOLD_INFO_CTES,
    LOOKUP_CTES,
    READING_SELECT_LIST,
    TRAVERSAL_CTES,
    statement,
)

_REQUESTED_IDS = "(SELECT device_id FROM device_requests)"
_COLOUR_EXPR = "IF(mer_flag = 1, 'red', 'green') AS colour"

RELATIVES = statement(
    f"""
    SELECT selected_id, relation, hops, id, device_type, gnis_id, latitude, longitude, house_id,
        node_number, node_path, mer_flag, {_COLOUR_EXPR}
    FROM (SELECT id AS selected_id, 'self' AS relation, 0 AS hops, id FROM lookup
        UNION ALL SELECT id, 'ancestor', hops, at_id FROM walk WHERE hops > 0
        UNION ALL SELECT at_id, 'descendant', hops, id FROM walk WHERE hops > 0)
    JOIN lookup USING (id) WHERE selected_id IN {_REQUESTED_IDS}
    """,
    LOOKUP_CTES,
)

ANSWERED_REQUESTS = statement(
    """
    SELECT request_id, id IS NOT NULL AS found, lookup.*
    FROM device_requests LEFT JOIN lookup ON id = device_id
    """,
    LOOKUP_CTES,
)

CHILDREN = statement(
    f"""
    SELECT id, upstream_device_id, device_type, house_id, mer_flag, {_COLOUR_EXPR}
    FROM lookup WHERE upstream_device_id IN {_REQUESTED_IDS}
    """,
    LOOKUP_CTES,
)

ROUTES_TO_ROOT = statement(
    f"""
    SELECT w.id AS selected_id, hops AS step, p.id, lat AS latitude, lon AS longitude
    FROM walk w JOIN devices p ON p.id = at_id WHERE w.id IN {_REQUESTED_IDS}
    """,
    TRAVERSAL_CTES,
)

ROUTES_FROM_BELOW = statement(
    f"""
    SELECT r.at_id AS selected_id, r.id AS descendant_id, w.hops AS step, p.id,
        lat AS latitude, lon AS longitude
    FROM (FROM walk WHERE hops > 0 AND at_id IN {_REQUESTED_IDS}
        QUALIFY row_number() OVER (PARTITION BY at_id ORDER BY id) <= 300) r
    JOIN walk w ON w.id = r.id AND w.hops <= r.hops JOIN devices p ON p.id = w.at_id
    """,
    TRAVERSAL_CTES,
)

SUBTREE_EDGES = statement(
    f"""
    SELECT at_id AS selected_id, c.id AS child_id, p.id AS parent_id, c.lat AS child_latitude,
        c.lon AS child_longitude, p.lat AS parent_latitude, p.lon AS parent_longitude
    FROM walk w JOIN devices c ON c.id = w.id JOIN devices p ON p.id = w.path[1]
    WHERE at_id IN {_REQUESTED_IDS}
    """,
    TRAVERSAL_CTES,
)

FIRST_FLAGGED = statement(
    """
    SELECT id, device_type, latitude, longitude, house_id, mer_flag
    FROM lookup WHERE mer_flag = 1 ORDER BY id LIMIT 10
    """,
    LOOKUP_CTES,
)

TYPE_SHARES = statement(
    """
    SELECT device_type, count(*) AS devices, count(*) / (SELECT count(*) FROM lookup) AS share
    FROM lookup GROUP BY device_type
    """,
    LOOKUP_CTES,
)

MODEMS_PER_NODE = statement(
    """
    SELECT node, count(*) AS modems, sum(mer_flag)::BIGINT AS red,
        sum(inhome_wiring_flag)::BIGINT AS bad_wiring
    FROM household_info GROUP BY node
    """,
    HOUSEHOLD_INFO_CTES,
)

HOUSEHOLD_PAGE = statement(
    f"SELECT {READING_SELECT_LIST} FROM household_info ORDER BY equip_addr LIMIT 100",
    HOUSEHOLD_INFO_CTES,
)

MAP_LINES = statement(
    f"""
    SELECT selected_id, start_id, dashed, list(id ORDER BY step) AS point_ids,
        list(latitude ORDER BY step) AS latitudes, list(longitude ORDER BY step) AS longitudes,
        list(colour ORDER BY step) AS colours
    FROM (
        SELECT id AS selected_id, id AS start_id, true AS dashed, 0 AS step, id FROM lookup
        UNION ALL SELECT id, id, true, hops, at_id FROM walk WHERE hops > 0
        UNION ALL SELECT above.at_id, id, false, own.hops, own.at_id
        FROM walk above JOIN walk own USING (id) WHERE above.hops > 0 AND own.hops <= 1)
    JOIN (SELECT *, {_COLOUR_EXPR} FROM lookup) USING (id)
    WHERE selected_id IN {_REQUESTED_IDS} GROUP BY ALL
    """,
    LOOKUP_CTES,
)
