"""Hourly and daily feed rollups over the stored decoded feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicflow.operators import telemetry as T
from civicflow.sources.tables import read_table

# Feed name of each decoded table, as used on the message bus.
FEED_TABLES = {
    "smart_meters": "meter_readings",
    "air_quality": "air_readings",
    "traffic_signals": "signal_readings",
    "bus_gps": "bus_fixes",
}


def zone_air_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly air-quality means per zone over validated readings."""
    return T.zone_air_hourly(read_table(spark, base_dir, "air_readings"))


ZONE_AIR_HOURLY_SQL = """
SELECT zone, date_trunc('hour', event_time) AS hour, count(*) AS readings,
       avg(aqi) AS avg_aqi, max(aqi) AS max_aqi, avg(pm25) AS avg_pm25,
       avg(pm10) AS avg_pm10, avg(no2) AS avg_no2
FROM air_readings
WHERE aqi IS NOT NULL AND NOT isnan(aqi) AND aqi >= 0 AND aqi <= 500
  AND event_time IS NOT NULL AND zone IS NOT NULL
GROUP BY ALL
"""


def junction_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly readings, vehicles, mean wait and high waits per junction."""
    return T.junction_hourly_load(read_table(spark, base_dir, "signal_readings"))


JUNCTION_HOURLY_LOAD_SQL = """
SELECT junction_id, date_trunc('hour', event_time) AS hour, count(*) AS readings,
       CAST(sum(vehicle_count) AS BIGINT) AS vehicles, avg(avg_wait_sec) AS avg_wait_sec,
       count(*) FILTER (WHERE avg_wait_sec > 180 AND NOT isnan(avg_wait_sec)) AS high_waits
FROM signal_readings WHERE event_time IS NOT NULL GROUP BY ALL
"""


def route_hourly_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly fixes, buses, mean speed and occupancy per route."""
    return T.route_hourly_load(read_table(spark, base_dir, "bus_fixes"))


ROUTE_HOURLY_LOAD_SQL = """
SELECT route_id, date_trunc('hour', event_time) AS hour, count(*) AS fixes,
       count(DISTINCT bus_id) AS buses, avg(speed_kmh) AS avg_speed_kmh,
       avg(occupancy_pct) AS avg_occupancy_pct
FROM bus_fixes
WHERE lat BETWEEN 12.0 AND 14.0 AND lon BETWEEN 76.0 AND 78.0
  AND route_id IS NOT NULL AND route_id <> '' AND bus_id IS NOT NULL AND bus_id <> ''
  AND event_time IS NOT NULL
GROUP BY ALL
"""


def junction_wait_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 95th-percentile wait per junction and day."""
    return T.junction_wait_quantiles(read_table(spark, base_dir, "signal_readings"))


def feed_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Late arrivals beyond the 45-minute allowance per feed and day."""
    feeds = {feed: read_table(spark, base_dir, t) for feed, t in FEED_TABLES.items()}
    return T.feed_arrival_lag(feeds)


FEED_ARRIVAL_LAG_SQL = """
WITH r AS (
  SELECT 'smart_meters' AS feed, event_time, arrived_at FROM meter_readings
  UNION ALL SELECT 'air_quality', event_time, arrived_at FROM air_readings
  UNION ALL SELECT 'traffic_signals', event_time, arrived_at FROM signal_readings
  UNION ALL SELECT 'bus_gps', event_time, arrived_at FROM bus_fixes),
l AS (
  SELECT feed, CAST(event_time AS DATE) AS day,
         (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS lag
  FROM r WHERE event_time IS NOT NULL)
SELECT feed, day, count(*) AS readings, count(*) FILTER (WHERE lag > 2700) AS late_rows,
       max(lag) AS max_lag_sec
FROM l GROUP BY ALL
"""
