"""Physical plans: no job pairs rows without a key, scans read only the
columns a job needs with its filters pushed down, and aggregations combine
map-side before the shuffle."""

from __future__ import annotations

import re

import pytest

from civicflow.plans import energy, incidents, ingest, telemetry

BATCH_JOBS = {
    "ward_energy_summary": energy.ward_energy_summary,
    "ward_daily_energy": energy.ward_daily_energy,
    "ward_peak_window": energy.ward_peak_window,
    "ward_energy_anomalies": energy.ward_energy_anomalies,
    "top_meters_per_ward": energy.top_meters_per_ward,
    "dedup_meter_readings": energy.dedup_meter_readings,
    "latest_summary_daily": energy.latest_summary_daily,
    "traffic_gridlock": incidents.traffic_gridlock,
    "gridlock_episodes": incidents.gridlock_episodes,
    "junction_gridlock_daily": incidents.junction_gridlock_daily,
    "sensor_outage_runs": incidents.sensor_outage_runs,
    "latest_positions": incidents.latest_positions,
    "with_distance": incidents.with_distance,
    "bus_bunching": incidents.bus_bunching,
    "bunching_pair_summary": incidents.bunching_pair_summary,
    "zone_air_hourly": telemetry.zone_air_hourly,
    "junction_hourly_load": telemetry.junction_hourly_load,
    "route_hourly_load": telemetry.route_hourly_load,
    "feed_arrival_lag": telemetry.feed_arrival_lag,
    "route_records": ingest.route_records,
    "duplicate_deliveries": ingest.duplicate_deliveries,
    "dlq_reason_counts": ingest.dlq_reason_counts,
    "feed_volume_hourly": ingest.feed_volume_hourly,
}


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_keyless_pairing(spark, small_dir, capsys, name):
    plan = _plan(BATCH_JOBS[name](spark, small_dir), capsys)
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_summary_scan_is_pruned_and_aggregation_partial(spark, small_dir, capsys):
    plan = _plan(energy.ward_energy_summary(spark, small_dir), capsys)
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert {c.split(":")[0] for c in schema.split(",")} == {
        "ward_id", "kwh_reading", "voltage", "power_factor", "event_time",
    }
    assert "PushedFilters: [IsNotNull(event_time)]" in plan
    assert plan.count("HashAggregate") >= 2


def test_emergency_filter_reaches_the_scan(spark, small_dir, capsys):
    plan = _plan(incidents.aqi_emergency(spark, small_dir), capsys)
    assert "GreaterThan(aqi,300.0)" in plan


def test_topic_filter_reaches_the_scan(spark, small_dir, capsys):
    plan = _plan(ingest.dispatch_topics(spark, small_dir), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*In\(topic", plan)
