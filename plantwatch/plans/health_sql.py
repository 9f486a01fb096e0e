"""DuckDB SQL equivalents of the queries in `plans.health`."""

from plantwatch.plans.inputs_sql import (
    DEVICE_CTES,
    HEALTH_FLAG_EXPR,
    LINK_CTES,
    CYCLE_CTES,
    POLL_MODEM_CTES,
    POLL_CTES,
    TRAVERSAL_CTES,
    statement,
)
from plantwatch.plans.topology_sql import distance_metres_sql

_TREE_CTES = (
    *POLL_MODEM_CTES,
    *TRAVERSAL_CTES,
    """tree AS (
        SELECT device_id, count(DISTINCT hse_id) AS houses, count(*) AS modems,
            sum(mer_flag)::BIGINT AS red, sum(inhome_wiring_flag)::BIGINT AS bad_wiring
        FROM (SELECT DISTINCT at_id AS device_id, house_id AS hse_id
            FROM devices JOIN walk USING (id))
        JOIN poll_modems USING (hse_id) GROUP BY ALL)""",
)

HOUSE_HEALTH = statement(
    f"""
    SELECT hse_id, modems, red, {HEALTH_FLAG_EXPR} AS mer_flag
    FROM poll_houses WHERE hse_id IN (SELECT house_id FROM devices)
    """,
    POLL_MODEM_CTES,
    DEVICE_CTES,
)

UPSTREAM_HEALTH = statement(
    f"""
    SELECT *, {HEALTH_FLAG_EXPR} AS mer_flag FROM (
        SELECT device_id, topology_level, device_type, count(DISTINCT hse_id) AS houses,
            count(*) AS modems, sum(mer_flag)::BIGINT AS red
        FROM links JOIN poll_modems USING (hse_id) JOIN devices ON id = device_id
        WHERE topology_level > 0 GROUP BY ALL)
    """,
    POLL_MODEM_CTES,
    LINK_CTES,
)

TREE_HEALTH = statement(
    f"SELECT *, {HEALTH_FLAG_EXPR} AS mer_flag FROM tree", _TREE_CTES
)

HEALTH_BY_VOTE = statement(
    """
    SELECT id AS device_id, voters, red_voters, (2 * red_voters >= voters)::FLOAT AS mer_flag
    FROM votes WHERE voters > 0
    """,
    POLL_MODEM_CTES,
    CYCLE_CTES,
    (
        """forest AS (
            SELECT id, upstream_device_id, depth, (hse_id IS NOT NULL)::BIGINT AS own,
                coalesce(2 * red >= modems, false)::BIGINT AS own_red
            FROM devices JOIN (SELECT id, max(hops) AS depth FROM walk GROUP BY id) USING (id)
            LEFT JOIN poll_houses ON hse_id = house_id WHERE id NOT IN (FROM looped))""",
        """votes(id, parent, depth, voters, red_voters) AS (
            FROM forest WHERE depth = (SELECT max(depth) FROM forest)
            UNION ALL
            SELECT f.id, f.upstream_device_id, f.depth, own + count(v.id),
                own_red + count(*) FILTER (2 * v.red_voters >= v.voters)
            FROM forest f LEFT JOIN votes v ON v.parent = f.id AND v.voters > 0
            WHERE f.depth = (
                SELECT max(depth) FROM forest WHERE depth < (SELECT min(depth) FROM votes))
            GROUP BY f.id, f.upstream_device_id, f.depth, own, own_red)""",
    ),
)

ROOT_CAUSES = statement(
    """
    WITH suspects AS (
        FROM tree WHERE houses >= 3 AND 2 * red >= modems AND device_id NOT IN (FROM looped)),
    stacked AS (
        FROM walk WHERE hops > 0 AND id IN (SELECT device_id FROM suspects)
            AND at_id IN (SELECT device_id FROM suspects))
    SELECT device_id, device_type, houses, modems, red,
        (SELECT count(*) FROM stacked WHERE at_id = device_id) AS suspects_below
    FROM suspects JOIN devices ON id = device_id WHERE device_id NOT IN (SELECT id FROM stacked)
    """,
    _TREE_CTES,
    CYCLE_CTES,
)

HOUSE_TRIAGE = statement(
    """
    SELECT household_id, house_id, feeder_id, neighbour_modems, neighbour_red,
        CASE WHEN red > 0 AND neighbour_modems > 0 AND 2 * neighbour_red >= neighbour_modems
            THEN 'plant'
            WHEN bad_wiring > 0 THEN 'wiring' WHEN red > 0 THEN 'modem' ELSE 'none' END AS cause
    FROM (
        SELECT d.id AS household_id, house_id, at_id AS feeder_id, red, bad_wiring,
            count(n.equip_addr) AS neighbour_modems, count(*) FILTER (n.snr < 32) AS neighbour_red
        FROM devices d JOIN poll_houses h ON h.hse_id = house_id
        LEFT JOIN walk w ON w.id = d.id AND hops = 1
        LEFT JOIN (FROM links JOIN poll_modems USING (hse_id) WHERE topology_level = 1) n
            ON n.device_id = at_id AND n.hse_id <> house_id
        GROUP BY ALL)
    """,
    POLL_MODEM_CTES,
    LINK_CTES,
)

THRESHOLD_SWEEP = statement(
    """
    SELECT snr_limit::INTEGER AS snr_limit, red_percent, topology_level,
        count(device_id) AS devices,
        count(*) FILTER (100 * len(list_filter(snrs, lambda snr: snr < snr_limit))
            >= red_percent * len(snrs)) AS red_devices
    FROM (SELECT *, unnest([0, 1, 2]) AS topology_level FROM (
        SELECT *, unnest([25, 50, 75]) AS red_percent FROM range(28, 37) limits(snr_limit)))
    LEFT JOIN (SELECT device_id, topology_level, list(snr) AS snrs
        FROM links JOIN poll_modems USING (hse_id) GROUP BY ALL) USING (topology_level)
    GROUP BY ALL
    """,
    POLL_MODEM_CTES,
    LINK_CTES,
)

DAILY_FEEDER_HEALTH = statement(
    f"""
    WITH heard AS (
        SELECT *, poll_time::DATE AS heard_on FROM poll_readings JOIN links USING (hse_id)
        WHERE topology_level = 1 AND poll_time IS NOT NULL),
    standing AS (
        SELECT device_id, poll_day, mer_flag
        FROM (SELECT DISTINCT device_id, heard_on AS poll_day FROM heard)
        JOIN heard USING (device_id)
        WHERE heard_on <= poll_day
        QUALIFY row_number() OVER (PARTITION BY device_id, poll_day, hse_id, equip_addr
            ORDER BY poll_time DESC, poll_no DESC) = 1)
    SELECT *, {HEALTH_FLAG_EXPR} AS mer_flag FROM (
        SELECT device_id, poll_day, count(*) AS modems, sum(mer_flag)::BIGINT AS red
        FROM standing GROUP BY ALL)
    """,
    POLL_CTES,
    LINK_CTES,
)

HEALTH_BY_CASCADE = statement(
    """
    WITH cascades AS (
        SELECT h.id, h.house_id AS hse_id,
            (count(*) FILTER (hops > 0 AND d.device_type = 'amplifier'))::INTEGER AS amplifiers
        FROM devices h JOIN walk USING (id) JOIN devices d ON d.id = at_id
        WHERE h.house_id IS NOT NULL GROUP BY ALL)
    FROM (SELECT amplifiers, count(*) AS households FROM cascades GROUP BY ALL)
    JOIN (SELECT amplifiers, count(snr) AS modems, count(*) FILTER (snr < 32) AS red,
            avg(snr::DOUBLE) AS mean_snr
        FROM (SELECT DISTINCT amplifiers, hse_id FROM cascades) LEFT JOIN poll_modems USING (hse_id)
        GROUP BY ALL) USING (amplifiers)
    """,
    POLL_MODEM_CTES,
    TRAVERSAL_CTES,
)

WORSE_THAN_PEERS = statement(
    """
    SELECT device_id AS feeder_id, hse_id, equip_addr, snr,
        median(snr::DOUBLE) OVER feeder AS median_snr, count(*) OVER feeder AS peers
    FROM links JOIN poll_modems USING (hse_id) WHERE topology_level = 1
    WINDOW feeder AS (PARTITION BY device_id) QUALIFY peers >= 3 AND median_snr - snr::DOUBLE >= 3
    """,
    POLL_MODEM_CTES,
    LINK_CTES,
)

HEALTH_GRID = statement(
    """
    SELECT cells_per_degree, floor(lat * cells_per_degree)::INTEGER AS cell_y,
        floor(lon * cells_per_degree)::INTEGER AS cell_x, count(*) AS households,
        count(hse_id) AS reporting_households, count(*) FILTER (2 * red >= modems) AS red_households
    FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM devices)
    LEFT JOIN poll_houses ON hse_id = house_id WHERE located AND house_id IS NOT NULL GROUP BY ALL
    """,
    POLL_MODEM_CTES,
    DEVICE_CTES,
)

TROUBLE_SPOTS = statement(
    """
    SELECT id AS household_id, min(other) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY id
    """,
    POLL_MODEM_CTES,
    DEVICE_CTES,
    (
        """spots AS (
            FROM devices JOIN poll_houses ON hse_id = house_id
            WHERE located AND 2 * red >= modems)""",
        f"""near AS (
            SELECT a.id AS a_id, b.id AS b_id
            FROM spots a JOIN spots b ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001
            WHERE {distance_metres_sql("a.lat", "a.lon", "b.lat", "b.lon")} <= 100)""",
        """reach(id, other) AS (
            SELECT id, id FROM spots UNION SELECT id, b_id FROM reach JOIN near ON a_id = other)""",
    ),
)
