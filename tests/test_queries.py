"""Tests that compare every exact query with its reference SQL in DuckDB."""

import pytest

from plantwatch.plans import (
    bank,
    bank_sql,
    counters,
    counters_sql,
    dashboard,
    dashboard_sql,
    estimates,
    estimates_sql,
    health,
    health_sql,
    ingest,
    ingest_sql,
    modems,
    modems_sql,
    monitoring,
    monitoring_sql,
    reliability,
    reliability_sql,
    tables,
    tables_sql,
    topology,
    topology_sql,
    watch,
    watch_sql,
)
from plantwatch.plans.catalog import QUERIES
from tests.compare import assert_results_equal, run_sql

REFERENCE_SQL = {
    monitoring.network_health_stream: monitoring_sql.MONITORED_LOOKUP,
    monitoring.network_health_stream_legacy: monitoring_sql.LEGACY_LOOKUP,
    monitoring.health_state_restart: monitoring_sql.LEVEL_STATE,
    monitoring.topology_refresh_stream: monitoring_sql.LEVEL_STATE_AFTER_UPDATES,
    monitoring.household_map_health_stream: monitoring_sql.LEVEL_STATE_BY_HOUSEHOLD_MAP,
    monitoring.live_dashboard_stream: monitoring_sql.OVERVIEWS_BY_STAGE,
    monitoring.export_replay_health: monitoring_sql.RED_DEVICES_AFTER_REPLAY,
    monitoring.house_state_bootstrap: monitoring_sql.BOOTSTRAPPED_HOUSES,
    monitoring.house_state_timeout: monitoring_sql.HOUSE_SESSIONS,
    monitoring.modem_flag_transitions: monitoring_sql.FLAG_TRANSITIONS,
    monitoring.state_snapshot_totals: monitoring_sql.SNAPSHOT_TOTALS,
    monitoring.state_preview_stream: monitoring_sql.STATE_PREVIEWS,
    monitoring.device_alerts_stream: monitoring_sql.DEVICE_ALERTS,
    counters.house_state_incremental: counters_sql.HOUSE_COUNTERS,
    counters.upstream_state_incremental: counters_sql.FEEDER_COUNTERS,
    counters.second_level_state_incremental: counters_sql.SECOND_LEVEL_COUNTERS,
    counters.house_state_changes: counters_sql.COUNTER_CHANGES,
    counters.rollup_mode_drift: counters_sql.COUNTER_DRIFT,
    ingest.telemetry_publish: ingest_sql.PUBLISHED_MESSAGES,
    ingest.telemetry_enrich: ingest_sql.ENRICHED_READINGS,
    ingest.telemetry_quarantine: ingest_sql.QUARANTINED_MESSAGES,
    ingest.telemetry_batch_gate: ingest_sql.BATCH_OUTCOMES,
    ingest.reading_dedup_stream: ingest_sql.FIRST_DELIVERIES,
    ingest.household_info_stream: ingest_sql.HOUSEHOLD_TABLE,
    ingest.topic_ingest_stream: ingest_sql.LAST_READINGS_OF_PARTITIONS,
    ingest.topic_offset_audit: ingest_sql.PARTITION_AUDIT,
    ingest.readings_topology_join: ingest_sql.MAPPED_READINGS,
    ingest.packet_stream_ingest: ingest_sql.PACKET_READINGS,
    ingest.household_info_merge: ingest_sql.MERGED_HOUSEHOLD_TABLE,
    ingest.readings_archive: ingest_sql.ARCHIVE_MANIFEST,
    watch.batch_preview_stream: watch_sql.BATCH_PREVIEWS,
    watch.node_sliding_window_stream: watch_sql.SLIDING_WINDOWS,
    watch.node_minute_health_stream: watch_sql.MINUTE_HEALTH,
    watch.silent_modems_stream: watch_sql.SILENT_MODEMS,
    topology.device_paths_export: topology_sql.DEVICE_PATHS,
    topology.household_topology_map: topology_sql.HOUSEHOLD_MAP,
    topology.household_levels: topology_sql.HOUSEHOLD_LEVELS,
    topology.subtree_sizes: topology_sql.SUBTREE_SIZES,
    topology.topology_audit: topology_sql.TOPOLOGY_ISSUES,
    topology.topology_changes: topology_sql.FIELD_CHANGES,
    topology.topology_loops: topology_sql.CYCLES,
    topology.plant_trees: topology_sql.PLANT_TREES,
    topology.route_lengths: topology_sql.ROUTE_LENGTHS,
    topology.flagged_device_impact: topology_sql.HOUSEHOLDS_BELOW_FLAGGED,
    tables.lookup_table_load: tables_sql.LOADED_LOOKUP,
    tables.lookup_flag_upsert: tables_sql.FLAGGED_LOOKUP,
    tables.lookup_topology_reload: tables_sql.RELOADED_LOOKUP,
    tables.lookup_text_scan: tables_sql.LOOKUP_AS_TEXT,
    tables.topology_flags_save: tables_sql.TOPOLOGY_FLAGS,
    dashboard.device_explorer: dashboard_sql.RELATIVES,
    dashboard.device_point_lookup: dashboard_sql.ANSWERED_REQUESTS,
    dashboard.device_children: dashboard_sql.CHILDREN,
    dashboard.route_to_root: dashboard_sql.ROUTES_TO_ROOT,
    dashboard.routes_from_descendants: dashboard_sql.ROUTES_FROM_BELOW,
    dashboard.subtree_map_edges: dashboard_sql.SUBTREE_EDGES,
    dashboard.stored_device_map: dashboard_sql.MAP_LINES,
    dashboard.flagged_devices: dashboard_sql.FIRST_FLAGGED,
    dashboard.device_type_counts: dashboard_sql.TYPE_SHARES,
    dashboard.node_modem_counts: dashboard_sql.MODEMS_PER_NODE,
    dashboard.household_info_page: dashboard_sql.HOUSEHOLD_PAGE,
    health.house_health: health_sql.HOUSE_HEALTH,
    health.upstream_health: health_sql.UPSTREAM_HEALTH,
    health.health_rollup_full_tree: health_sql.TREE_HEALTH,
    health.health_rollup_by_children: health_sql.HEALTH_BY_VOTE,
    health.fault_root_causes: health_sql.ROOT_CAUSES,
    health.house_triage: health_sql.HOUSE_TRIAGE,
    health.threshold_sweep: health_sql.THRESHOLD_SWEEP,
    health.device_daily_health: health_sql.DAILY_FEEDER_HEALTH,
    health.amplifier_cascade: health_sql.HEALTH_BY_CASCADE,
    health.modem_peer_comparison: health_sql.WORSE_THAN_PEERS,
    health.health_map_grid: health_sql.HEALTH_GRID,
    health.red_household_clusters: health_sql.TROUBLE_SPOTS,
    modems.telemetry_coverage: modems_sql.REPORTING_SHARE,
    modems.unmapped_houses: modems_sql.UNKNOWN_HOUSES,
    modems.house_id_repairs: modems_sql.HOUSE_ID_SUGGESTIONS,
    modems.node_mismatches: modems_sql.MISPLACED_MODEMS,
    modems.stale_overwrites: modems_sql.STALE_ROWS,
    modems.modem_moves: modems_sql.HOUSE_ASSIGNMENT_HISTORY,
    modems.modem_red_episodes: modems_sql.RED_EPISODES,
    modems.node_daily_health: modems_sql.DAILY_NODE_HEALTH,
    modems.worst_modems_per_node: modems_sql.WORST_MODEMS,
    reliability.outage_root_causes: reliability_sql.OUTAGES,
    reliability.flapping_devices: reliability_sql.FLAPPING,
    reliability.device_red_time: reliability_sql.TIME_IN_RED,
    reliability.equipment_model_health: reliability_sql.HEALTH_BY_MODEL,
    estimates.modem_snr_trend: estimates_sql.SNR_TRENDS,
    bank.bank_file_load: bank_sql.ACCOUNTS,
    bank.bank_ages_below: bank_sql.AGES_BELOW,
    bank.bank_ages_by_marital: bank_sql.AGES_BY_MARITAL,
}
# These are checked against their error bounds in test_estimates and test_models instead.
APPROXIMATE_QUERIES = (
    watch.chatty_sources_approx,
    estimates.node_distinct_modems_approx,
    estimates.signal_quantiles_approx,
    estimates.affected_accounts_approx,
    estimates.expected_snr_model,
    estimates.next_reading_red_forecast,
    estimates.impairment_clusters,
)


def test_all_catalog_queries_are_covered():
    assert set(QUERIES.values()) == {*REFERENCE_SQL, *APPROXIMATE_QUERIES}


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dirs, ahead, request, query, data):
    def run_query_and_reference(query, data):
        actual = query(spark.newSession(), data_dirs[data]).toArrow()
        return actual, run_sql(data_dirs[data], REFERENCE_SQL[query])

    actual, expected = ahead(request.node, run_query_and_reference)
    assert_results_equal(actual, expected)
    assert actual.num_rows or data != "awkward"


@pytest.mark.parametrize("query", APPROXIMATE_QUERIES)
def test_approximate_query_returns_no_rows_for_empty_input(spark, data_dirs, query):
    assert query(spark, data_dirs["empty"]).collect() == []
