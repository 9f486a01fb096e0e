"""DuckDB SQL for the results of `plans.topology`."""

from plantwatch.plans.inputs_sql import (
    DEVICE_CTES,
    FLAG_CTES,
    LINE_TRAVERSAL_CTES,
    CYCLE_CTES,
    UPDATED_TRAVERSAL_CTES,
    TRAVERSAL_CTES,
    statement,
)
from plantwatch.schemas import DEVICE_FIELDS, HOUSEHOLD_MAP_FIELDS


def _fill_nulls_sql(columns: tuple[str, ...]) -> str:
    return ", ".join(f"coalesce({name}, '') AS {name}" for name in columns)


def distance_metres_sql(lat_1: str, lon_1: str, lat_2: str, lon_2: str) -> str:
    """Build a SQL expression for the great-circle distance in metres between two points."""
    haversine = f"""sin(radians({lat_2} - {lat_1}) / 2) ^ 2
        + cos(radians({lat_1})) * cos(radians({lat_2})) * sin(radians({lon_2} - {lon_1}) / 2) ^ 2"""
    return f"2 * 6371000 * asin(least(sqrt({haversine}), 1))"


DEVICE_PATHS = statement(
    f"""
    SELECT {_fill_nulls_sql((*DEVICE_FIELDS, "node_path"))}
    FROM devices LEFT JOIN (SELECT id, string_agg(at_id, '|' ORDER BY hops) AS node_path
        FROM walk WHERE hops > 0 GROUP BY id) USING (id)
    """,
    TRAVERSAL_CTES,
)

HOUSEHOLD_MAP = statement(
    f"""
    SELECT line_no, {_fill_nulls_sql(HOUSEHOLD_MAP_FIELDS)}
    FROM lines LEFT JOIN (
        SELECT w.line_no,
            string_agg(d.id || '_' || coalesce(device_type, ''), '|' ORDER BY hops) AS upstream_path
        FROM line_walk w JOIN first_devices d ON d.id = at_id WHERE hops > 0 GROUP BY ALL
    ) USING (line_no)
    WHERE lines.house_id IS NOT NULL
    """,
    LINE_TRAVERSAL_CTES,
)

HOUSEHOLD_LEVELS = statement(
    """
    SELECT h.id AS household_id, hops AS topology_level, h.house_id, d.id AS device_id,
        d.device_type
    FROM devices h JOIN walk USING (id) JOIN devices d ON d.id = at_id WHERE h.house_id IS NOT NULL
    """,
    TRAVERSAL_CTES,
)

SUBTREE_SIZES = statement(
    """
    SELECT top.id, depth, count(*) FILTER (hops = 1) AS children, count(hops) AS descendants,
        count(house_id) AS households, count(DISTINCT house_id) AS houses,
        coalesce(max(hops), 0) AS height
    FROM (SELECT id, max(hops) AS depth FROM walk GROUP BY id) top
    LEFT JOIN (FROM walk JOIN devices USING (id) WHERE hops > 0) ON at_id = top.id GROUP BY ALL
    """,
    TRAVERSAL_CTES,
)

_SAME_FIELDS = " AND ".join(
    f"l.{name} IS NOT DISTINCT FROM d.{name}" for name in DEVICE_FIELDS
)
TOPOLOGY_ISSUES = statement(
    f"""
    SELECT line_no, 'no_id' AS issue, id FROM lines WHERE id IS NULL
    UNION ALL SELECT l.line_no, IF({_SAME_FIELDS}, 'repeated_line', 'conflicting_line'), id
        FROM lines l JOIN devices d USING (id) WHERE l.line_no < d.line_no
    UNION ALL SELECT line_no, 'dangling_upstream', id FROM devices
        WHERE upstream_device_id NOT IN (SELECT id FROM devices)
    UNION ALL SELECT line_no, 'own_upstream', id FROM devices WHERE upstream_device_id = id
    UNION ALL SELECT line_no, 'unconnected_household', id FROM devices
        WHERE house_id IS NOT NULL AND upstream_device_id IS NULL
    UNION ALL SELECT line_no, 'shared_house', id FROM devices d
        WHERE EXISTS (FROM devices o WHERE o.house_id = d.house_id AND o.id <> d.id)
    UNION ALL SELECT line_no, 'not_located', id FROM devices WHERE NOT located
    """,
    DEVICE_CTES,
)

CYCLES = statement(
    """
    SELECT id, min(at_id) AS loop_id, count(*)::INTEGER AS loop_length, min(hops) AS hops_to_loop
    FROM walk WHERE at_id IN (FROM looped) GROUP BY id
    """,
    CYCLE_CTES,
)

PLANT_TREES = statement(
    """
    SELECT r.id AS root_id, r.device_type AS root_type,
        r.device_type IS DISTINCT FROM 'optical_node' AS detached, count(*) AS devices,
        count(d.house_id) AS households,
        count(*) FILTER (d.device_type = 'amplifier') AS amplifiers,
        max(hops) AS max_depth,
        min(d.lat) FILTER (d.located) AS min_latitude,
        max(d.lat) FILTER (d.located) AS max_latitude,
        min(d.lon) FILTER (d.located) AS min_longitude,
        max(d.lon) FILTER (d.located) AS max_longitude
    FROM devices d JOIN walk USING (id) JOIN devices r ON r.id = at_id
    WHERE NOT EXISTS (FROM devices u WHERE u.id = r.upstream_device_id) GROUP BY ALL
    """,
    TRAVERSAL_CTES,
)

ROUTE_LENGTHS = statement(
    f"""
    SELECT id, arg_max(at_id, hops) AS end_id, count(*)::INTEGER AS points,
        sum({distance_metres_sql("lat", "lon", "next_lat", "next_lon")}) AS route_metres
    FROM (
        SELECT w.id, hops, at_id, p.lat, p.lon, lead(p.lat, 1, p.lat) OVER route AS next_lat,
            lead(p.lon, 1, p.lon) OVER route AS next_lon
        FROM walk w JOIN devices s ON s.id = w.id JOIN devices p ON p.id = at_id
        WHERE s.located AND p.located WINDOW route AS (PARTITION BY w.id ORDER BY hops))
    GROUP BY id
    """,
    TRAVERSAL_CTES,
)

HOUSEHOLDS_BELOW_FLAGGED = statement(
    """
    SELECT id AS household_id, house_id, count(*)::INTEGER AS flagged_above,
        arg_min(at_id, hops) AS nearest_id, min(hops) AS nearest_hops,
        arg_max(at_id, hops) AS topmost_id
    FROM devices JOIN walk USING (id)
    WHERE house_id IS NOT NULL AND hops > 0 AND at_id IN (SELECT id FROM flags WHERE mer_flag = 1)
    GROUP BY ALL
    """,
    TRAVERSAL_CTES,
    FLAG_CTES,
)

FIELD_CHANGES = statement(
    " UNION ALL ".join(f"""
        SELECT u.id, d.id IS NULL AS is_new, '{name}' AS field, d.{name} AS old_value,
            u.{name} AS new_value
        FROM updates u LEFT JOIN devices d ON d.id = u.id WHERE d.{name} IS DISTINCT FROM u.{name}
        """ for name in DEVICE_FIELDS),
    UPDATED_TRAVERSAL_CTES,
)
