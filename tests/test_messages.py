"""Raw inbound messages run through the jobs. All messages are made up."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from civicflow.plans import streams

START = datetime(2025, 3, 1, 8, 0)


def _meter(minute, **fields):
    return json.dumps({"meter_id": "M1", "timestamp": f"2025-03-01T08:{minute:02d}:00Z", **fields})


def test_ward_summary_from_raw_messages(spark):
    first = _meter(1, ward_id="W1", kwh_reading=1.5, voltage=230, power_factor=0.9)
    values = [
        first,
        first,  # delivered twice: counts twice
        _meter(2, ward_id="", kwh_reading=4.0, voltage=231, power_factor=0.8),
        _meter(3, kwh_reading=8.0, voltage="high", power_factor=0.7),  # no ward, voltage of the wrong type
        _meter(16, ward_id="W1", kwh_reading=2.0, voltage=229, power_factor=1.0),
        first + " x",
        '{"ward_id": "W1", "kwh_reading": 99',
        '{"ward_id": "W1", "kwh_reading": 99, "timestamp": "08:15:00"}',
        None,
    ]
    rows = [(i, "smart_meters", v, START + timedelta(minutes=20, seconds=i)) for i, v in enumerate(values)]
    rows.append((99, "air_quality", first, START))
    messages = spark.createDataFrame(rows, "record_id long, topic string, value string, received_at timestamp")
    got = {
        (r.ward_id, r.window_start[11:16]): (r.total_kwh_consumed, round(r.avg_power_factor, 6), r.peak_voltage)
        for r in streams.ward_summary_of_messages(messages, slices=2).collect()
    }
    assert got == {
        ("W1", "08:00"): (3.0, 0.9, 230),
        ("", "08:00"): (4.0, 0.8, 231),
        (None, "08:00"): (8.0, 0.7, None),
        ("W1", "08:15"): (2.0, 1.0, 229),
    }


def test_incidents_from_raw_messages(spark):
    air = {"sensor_id": "A1", "zone": None, "timestamp": "2025-03-01T08:00:00Z"}
    signal = {"junction_id": "J1", "zone": "Z1", "avg_wait_sec": 200, "timestamp": "2025-03-01T08:00:00Z"}
    bus = {"route_id": "R1", "lon": 77.0, "speed_kmh": 5, "occupancy_pct": 1, "timestamp": "2025-03-01T08:00:00Z"}
    records = [
        ("air_quality", {**air, "aqi": 350, "extra": [1, None]}),  # 0: fires, keeps its unknown field
        ("air_quality", {**air, "aqi": 900}),  # 1: out of range
        ("traffic_signals", signal),
        ("traffic_signals", signal),
        ("traffic_signals", '{"junction_id": "J1", "avg_wait_sec": 1'),  # 4: cut off, doesn't end the streak
        ("traffic_signals", signal),  # 5: third long wait
        ("bus_gps", {**bus, "bus_id": "B1", "lat": 13.0}),
        ("bus_gps", {**bus, "bus_id": "B1", "lat": 15.0}),  # 7: outside the city, leaves B1 where it was
        ("bus_gps", {**bus, "bus_id": "B2", "lat": 13.001}),  # 8: 111 m from B1
    ]
    rows = [(i, t, v if isinstance(v, str) else json.dumps(v), START + timedelta(seconds=i)) for i, (t, v) in enumerate(records)]
    messages = spark.createDataFrame(rows, "record_id long, topic string, value string, received_at timestamp")
    alerts, rejects = streams.alerts_of_messages(messages, slices=3)
    got = {r.record_id: r for r in alerts.collect()}
    assert {i: (r.incident_type, r.entity_id, r.msg_key) for i, r in got.items()} == {
        0: ("AQI_EMERGENCY", "A1", "A1"),
        5: ("TRAFFIC_GRIDLOCK", "J1", "J1"),
        8: ("BUS_BUNCHING", "B2_B1", "B2_B1"),
    }
    published = {i: json.loads(r.value) for i, r in got.items()}
    assert published[0]["payload"] == records[0][1] and published[5]["payload"] == signal
    assert set(published[8]["payload"]) == {"bus_1", "bus_2", "route_id", "distance_meters"}
    assert all(set(v) == {"incident_type", "entity_id", "zone", "description", "payload", "timestamp"} for v in published.values())
    assert {r.record_id for r in rejects.collect()} == {1, 4, 7}
