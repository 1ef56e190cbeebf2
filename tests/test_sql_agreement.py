"""Every batch job whose result SQL can state returns exactly the rows of that
SQL, run by DuckDB over the same Parquet tables: on the small scale and on
the table copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from civicflow.plans import energy, incidents, ingest, streams, telemetry
from tests.compare import assert_same, duck

CASES = {
    "ward_energy_summary": (energy.ward_energy_summary, energy.WARD_ENERGY_SUMMARY_SQL),
    "tumbling_window": (energy.tumbling_window, energy.TUMBLING_WINDOW_SQL),
    "write_ward_summary": (energy.write_ward_summary, energy.WARD_ENERGY_SUMMARY_SQL),
    "ward_daily_energy": (energy.ward_daily_energy, energy.WARD_DAILY_ENERGY_SQL),
    "ward_peak_window": (energy.ward_peak_window, energy.WARD_PEAK_WINDOW_SQL),
    "ward_energy_anomalies": (energy.ward_energy_anomalies, energy.WARD_ENERGY_ANOMALIES_SQL),
    "meter_daily_consumption": (energy.meter_daily_consumption, energy.METER_DAILY_CONSUMPTION_SQL),
    "top_meters_per_ward": (energy.top_meters_per_ward, energy.TOP_METERS_PER_WARD_SQL),
    "ward_meter_counts": (energy.ward_meter_counts, energy.WARD_METER_COUNTS_SQL),
    "dedup_meter_readings": (energy.dedup_meter_readings, energy.DEDUP_METER_READINGS_SQL),
    "summary_changelog_compaction": (
        energy.summary_changelog_compaction, energy.SUMMARY_CHANGELOG_COMPACTION_SQL),
    "ward_summary_roundtrip": (energy.ward_summary_roundtrip, energy.WARD_SUMMARY_ROUNDTRIP_SQL),
    "ward_meter_coverage": (energy.ward_meter_coverage, energy.WARD_METER_COVERAGE_SQL),
    "bunching_layovers": (incidents.bunching_layovers, incidents.BUNCHING_LAYOVERS_SQL),
    "incident_episodes": (incidents.incident_episodes, incidents.INCIDENT_EPISODES_SQL),
    "latest_summary_daily": (energy.latest_summary_daily, energy.LATEST_SUMMARY_DAILY_SQL),
    "fill_defaults": (incidents.fill_defaults, incidents.FILL_DEFAULTS_SQL),
    "complete_fixes": (incidents.complete_fixes, incidents.COMPLETE_FIXES_SQL),
    "aqi_emergency": (incidents.aqi_emergency, incidents.AQI_EMERGENCY_SQL),
    "aqi_emergency_validated": (incidents.aqi_emergency_validated, incidents.AQI_EMERGENCY_VALIDATED_SQL),
    "wait_streak": (incidents.wait_streak, incidents.WAIT_STREAK_SQL),
    "traffic_gridlock": (incidents.traffic_gridlock, incidents.TRAFFIC_GRIDLOCK_SQL),
    "gridlock_episodes": (incidents.gridlock_episodes, incidents.GRIDLOCK_EPISODES_SQL),
    "junction_gridlock_daily": (incidents.junction_gridlock_daily, incidents.JUNCTION_GRIDLOCK_DAILY_SQL),
    "sensor_outage_runs": (incidents.sensor_outage_runs, incidents.SENSOR_OUTAGE_RUNS_SQL),
    "latest_positions": (incidents.latest_positions, incidents.LATEST_POSITIONS_SQL),
    "with_distance": (incidents.with_distance, incidents.WITH_DISTANCE_SQL),
    "bus_bunching": (incidents.bus_bunching, incidents.BUS_BUNCHING_SQL),
    "bunching_pair_summary": (incidents.bunching_pair_summary, incidents.BUNCHING_PAIR_SUMMARY_SQL),
    "zone_air_hourly": (telemetry.zone_air_hourly, telemetry.ZONE_AIR_HOURLY_SQL),
    "junction_hourly_load": (telemetry.junction_hourly_load, telemetry.JUNCTION_HOURLY_LOAD_SQL),
    "route_hourly_load": (telemetry.route_hourly_load, telemetry.ROUTE_HOURLY_LOAD_SQL),
    "feed_arrival_lag": (telemetry.feed_arrival_lag, telemetry.FEED_ARRIVAL_LAG_SQL),
    "dispatch_topics": (ingest.dispatch_topics, ingest.DISPATCH_TOPICS_SQL),
    "validate_air_quality": (ingest.validate_air_quality, ingest.VALIDATE_AIR_QUALITY_SQL),
    "validate_bus_gps": (ingest.validate_bus_gps, ingest.VALIDATE_BUS_GPS_SQL),
    "duplicate_deliveries": (ingest.duplicate_deliveries, ingest.DUPLICATE_DELIVERIES_SQL),
    "watermark_late_data": (streams.watermark_late_data, streams.WATERMARK_LATE_DATA_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, base_dir, name):
    job, sql = CASES[name]
    want = duck(base_dir).execute(sql).to_arrow_table()
    got = job(spark, base_dir)
    assert_same(got, want, list(want.column_names))
