"""Incident jobs over the stored air, signal and bus feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import incidents as I
from civicflow.session import new_run_dir
from civicflow.sources.sinks import publish_messages, read_messages
from civicflow.sources.tables import read_table


def _air(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "air_readings")


def _signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "signal_readings")


def _fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bus_fixes")


# Shared SQL pieces: readings that pass validation, and AQI as short text.
VALID_FIXES_SQL = """
SELECT * FROM bus_fixes
WHERE lat BETWEEN 12.0 AND 14.0 AND lon BETWEEN 76.0 AND 78.0
  AND route_id IS NOT NULL AND route_id <> '' AND bus_id IS NOT NULL AND bus_id <> ''
"""

_AQI_TEXT_SQL = (
    "CASE WHEN aqi = floor(aqi) THEN CAST(CAST(aqi AS BIGINT) AS VARCHAR) "
    "ELSE CAST(aqi AS VARCHAR) END"
)


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Signal readings with the detector defaults for absent zone and wait."""
    return I.fill_defaults(_signals(spark, base_dir)).select("seq", "junction_id", "zone", "avg_wait_sec")


FILL_DEFAULTS_SQL = """
SELECT seq, junction_id, coalesce(zone, 'Zone-Core') AS zone,
       coalesce(avg_wait_sec, 0.0) AS avg_wait_sec
FROM signal_readings
"""


def complete_fixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bus fixes with route, bus and both coordinates present."""
    return I.complete_fixes(_fixes(spark, base_dir)).select(
        "seq", "bus_id", "route_id", "lat", "lon", "arrived_at"
    )


COMPLETE_FIXES_SQL = """
SELECT seq, bus_id, route_id, lat, lon, arrived_at FROM bus_fixes
WHERE route_id IS NOT NULL AND route_id <> '' AND bus_id IS NOT NULL AND bus_id <> ''
  AND lat IS NOT NULL AND lon IS NOT NULL
"""


def _aqi_rows(df: DataFrame) -> DataFrame:
    return df.select("seq", "entity_id", F.col("inc_zone").alias("zone"), "aqi", "description")


def aqi_emergency(spark: SparkSession, base_dir: str) -> DataFrame:
    """AQI emergencies over every stored air reading, unvalidated."""
    return _aqi_rows(I.aqi_emergency(_air(spark, base_dir)))


AQI_EMERGENCY_SQL = f"""
SELECT seq, sensor_id AS entity_id, coalesce(zone, 'UNKNOWN') AS zone, aqi,
       'Hazardous AQI breach detected: ' || {_AQI_TEXT_SQL} || ' (Threshold > 300)' AS description
FROM air_readings WHERE aqi > 300 AND NOT isnan(aqi)
"""


def aqi_emergency_validated(spark: SparkSession, base_dir: str) -> DataFrame:
    """AQI emergencies from validated air readings only."""
    return _aqi_rows(I.aqi_emergency(_air(spark, base_dir), validated=True))


AQI_EMERGENCY_VALIDATED_SQL = AQI_EMERGENCY_SQL.replace(
    "WHERE aqi > 300 AND NOT isnan(aqi)", "WHERE aqi > 300 AND aqi <= 500 AND NOT isnan(aqi)"
)


def wait_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each signal reading with its junction's current high-wait streak."""
    return I.wait_streak(_signals(spark, base_dir)).select("seq", "junction_id", "avg_wait_sec", "streak")


_STREAK_SQL = """
WITH s AS (
  SELECT *, coalesce(avg_wait_sec > 180 AND NOT isnan(avg_wait_sec), false) AS hi
  FROM signal_readings),
g AS (
  SELECT *, sum(CASE WHEN hi THEN 0 ELSE 1 END) OVER (
           PARTITION BY junction_id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS grp
  FROM s),
t AS (
  SELECT *, CAST(CASE WHEN hi THEN sum(CASE WHEN hi THEN 1 ELSE 0 END) OVER (
           PARTITION BY junction_id, grp ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING)
         ELSE 0 END AS INTEGER) AS streak
  FROM g)
"""

WAIT_STREAK_SQL = _STREAK_SQL + "SELECT seq, junction_id, avg_wait_sec, streak FROM t"


def traffic_gridlock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gridlock incidents: readings extending a run of three or more."""
    return I.traffic_gridlock(_signals(spark, base_dir)).select(
        "seq", "entity_id", F.col("inc_zone").alias("zone"), "streak", "description"
    )


TRAFFIC_GRIDLOCK_SQL = _STREAK_SQL + """
SELECT seq, junction_id AS entity_id, coalesce(zone, 'Zone-Core') AS zone, streak,
       'Junction ' || coalesce(junction_id, 'None') || ' gridlock: wait time > 180s for '
       || CAST(streak AS VARCHAR) || ' consecutive cycles' AS description
FROM t WHERE streak >= 3
"""


def gridlock_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per gridlock episode (run of three or more high waits)."""
    return I.gridlock_episodes(_signals(spark, base_dir))


GRIDLOCK_EPISODES_SQL = _STREAK_SQL + """
SELECT junction_id, arg_min(seq, streak) AS first_seq, arg_max(seq, streak) AS last_seq,
       CAST(max(streak) AS INTEGER) AS cycles, CAST(max(streak) - 2 AS INTEGER) AS incidents
FROM t WHERE hi GROUP BY junction_id, grp HAVING max(streak) >= 3
"""


def junction_gridlock_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily congestion per junction: high waits, gridlocks, longest streak."""
    return I.junction_gridlock_daily(_signals(spark, base_dir))


JUNCTION_GRIDLOCK_DAILY_SQL = _STREAK_SQL + """
SELECT junction_id, CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) AS day,
       count(*) AS readings, count(*) FILTER (WHERE streak > 0) AS high_waits,
       count(*) FILTER (WHERE streak >= 3) AS gridlock_incidents,
       CAST(max(streak) AS INTEGER) AS longest_streak,
       count(*) FILTER (WHERE streak > 0) / count(*) AS high_wait_share
FROM t GROUP BY ALL
"""


def sensor_outage_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive missing-AQI readings per sensor."""
    return I.sensor_outage_runs(_air(spark, base_dir))


SENSOR_OUTAGE_RUNS_SQL = """
WITH g AS (
  SELECT *, sum(CASE WHEN aqi IS NULL THEN 0 ELSE 1 END) OVER (
           PARTITION BY sensor_id ORDER BY arrived_at, seq ROWS UNBOUNDED PRECEDING) AS grp
  FROM air_readings)
SELECT sensor_id, arg_min(seq, (arrived_at, seq)) AS first_seq, arg_max(seq, (arrived_at, seq)) AS last_seq,
       CAST(count(*) AS INTEGER) AS readings,
       arg_min(event_time, (arrived_at, seq)) AS started, arg_max(event_time, (arrived_at, seq)) AS ended
FROM g WHERE aqi IS NULL GROUP BY sensor_id, grp
"""


def latest_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Last valid position per route and bus."""
    return I.latest_positions(_fixes(spark, base_dir))


LATEST_POSITIONS_SQL = f"""
WITH v AS ({VALID_FIXES_SQL})
SELECT route_id, bus_id, arg_max(lat, (arrived_at, seq)) AS lat,
       arg_max(lon, (arrived_at, seq)) AS lon, arg_max(seq, (arrived_at, seq)) AS seq
FROM v GROUP BY route_id, bus_id
"""


def with_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance of each valid fix from the same bus's previous fix."""
    return I.with_distance(_fixes(spark, base_dir))


_HAVERSINE_SQL = """
  6371000.0 * 2 * atan2(sqrt(least(a, 1.0)), sqrt(1 - least(a, 1.0)))
"""

WITH_DISTANCE_SQL = f"""
WITH v AS ({VALID_FIXES_SQL}),
p AS (
  SELECT seq, lat, lon,
         lag(seq) OVER w AS prev_seq, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
  FROM v WINDOW w AS (PARTITION BY route_id, bus_id ORDER BY arrived_at, seq)),
h AS (
  SELECT *, pow(sin(radians(lat - plat) / 2), 2)
            + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2) AS a
  FROM p WHERE prev_seq IS NOT NULL)
SELECT seq, prev_seq, {_HAVERSINE_SQL} AS distance_m FROM h
"""


def _bunching(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.bus_bunching(_fixes(spark, base_dir))


def bus_bunching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bus-bunching incidents: fixes within 200 m of another bus's latest position."""
    return _bunching(spark, base_dir).select(
        "seq", "route_id", "bus_id", "other_bus_id", "entity_id", "zone", "distance_m", "description"
    )


_BUNCHING_PAIRS_SQL = f"""
WITH v AS ({VALID_FIXES_SQL}),
c AS (
  SELECT f.seq, f.route_id, f.bus_id, g.bus_id AS other_bus_id, f.arrived_at,
         f.lat, f.lon, g.lat AS glat, g.lon AS glon,
         row_number() OVER (PARTITION BY f.seq, g.bus_id ORDER BY g.arrived_at DESC, g.seq DESC) AS rn
  FROM v f JOIN v g ON f.route_id = g.route_id AND g.bus_id <> f.bus_id
   AND (g.arrived_at < f.arrived_at OR (g.arrived_at = f.arrived_at AND g.seq < f.seq))),
h AS (
  SELECT *, pow(sin(radians(glat - lat) / 2), 2)
            + cos(radians(lat)) * cos(radians(glat)) * pow(sin(radians(glon - lon) / 2), 2) AS a
  FROM c WHERE rn = 1),
pairs AS (SELECT seq, route_id, bus_id, other_bus_id, arrived_at, {_HAVERSINE_SQL} AS distance_m FROM h)
"""

BUS_BUNCHING_SQL = _BUNCHING_PAIRS_SQL + """
SELECT seq, route_id, bus_id, other_bus_id, bus_id || '_' || other_bus_id AS entity_id,
       'Route-' || route_id AS zone, distance_m,
       'Bus bunching on route ' || route_id || ': ' || bus_id || ' & ' || other_bus_id || ' are '
       || CAST(round(distance_m, 1) AS VARCHAR) || 'm apart' AS description
FROM pairs WHERE distance_m <= 200.0
"""


def bunching_pair_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bunching incidents summarised per route and ordered bus pair."""
    return I.bunching_pair_summary(_fixes(spark, base_dir))


BUNCHING_PAIR_SUMMARY_SQL = _BUNCHING_PAIRS_SQL + """
SELECT route_id, bus_id, other_bus_id, count(*) AS incidents, min(distance_m) AS min_distance_m,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM pairs WHERE distance_m <= 200.0 GROUP BY ALL
"""


def bunching_layovers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each bunching incident is two buses waiting at a planned layover."""
    return I.bunching_layovers(_fixes(spark, base_dir), read_table(spark, base_dir, "layover_sites"))


def _near_site_sql(lat: str, lon: str) -> str:
    half_chord = f"pow(sin(radians(s.lat - {lat}) / 2), 2) + cos(radians({lat})) * cos(radians(s.lat)) * pow(sin(radians(s.lon - {lon}) / 2), 2)"
    return f"6371000.0 * 2 * asin(sqrt(least({half_chord}, 1.0))) <= s.radius_m"


BUNCHING_LAYOVERS_SQL = _BUNCHING_PAIRS_SQL + f"""
SELECT seq, route_id, bus_id, other_bus_id,
       EXISTS (SELECT 1 FROM layover_sites s WHERE s.route_id = h.route_id
               AND {_near_site_sql("h.lat", "h.lon")} AND {_near_site_sql("h.glat", "h.glon")}) AS at_layover
FROM h WHERE {_HAVERSINE_SQL} <= 200.0
"""


def bunching_convoys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Convoys of buses chained by bunching, per route and hour."""
    return I.bunching_convoys(_fixes(spark, base_dir))


def _incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return I.detect_incidents(_air(spark, base_dir), _signals(spark, base_dir), _fixes(spark, base_dir))


def incident_engine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the three detectors over the validated feeds, publishes the
    merged feed keyed by entity, and returns the published incidents."""
    incidents = _incidents(spark, base_dir).select(*I.INCIDENT_COLUMNS)
    out = new_run_dir(spark, "incident-feed")
    publish_messages(I.incident_messages(incidents), "incidents", path=out)
    return incidents_from_feed(spark, out)


def incidents_from_feed(spark: SparkSession, path: str) -> DataFrame:
    """Reads the incident feed written by the file transport back as rows."""
    return incidents_from_messages(read_messages(spark, path, "incidents"))


def incidents_from_messages(msgs: DataFrame, *beside: str) -> DataFrame:
    """Incident rows from incident-feed messages (key, JSON value), with the
    columns ``beside`` the message as they are."""
    fields = "incident_type STRING, entity_id STRING, zone STRING, description STRING, source_seq BIGINT, detected_at STRING"
    # Parsed in a step of its own; otherwise each field would parse the message anew.
    parsed = msgs.select(F.from_json("value", fields).alias("rec"), F.get_json_object("value", "$.payload").alias("payload"), *beside)
    return parsed.select(
        "rec.incident_type",
        "rec.entity_id",
        "rec.zone",
        "rec.description",
        "rec.source_seq",
        "payload",
        F.col("rec.detected_at").try_cast("timestamp").alias("detected_at"),
        *beside,
    )


def incident_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per type, zone and arrival day of the triggering reading."""
    return I.incident_daily_counts(_incidents(spark, base_dir))


def incident_episodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incidents of each zone folded into episodes, one alert per event."""
    out = new_run_dir(spark, "incident-cells")
    I.incident_cells(_incidents(spark, base_dir)).write.parquet(out)
    return I.incident_episodes(spark.read.parquet(out))


INCIDENT_EPISODES_SQL = f"""
WITH a AS ({AQI_EMERGENCY_VALIDATED_SQL}), g AS ({TRAFFIC_GRIDLOCK_SQL}), b AS ({BUS_BUNCHING_SQL}),
i AS (
  SELECT 'AQI_EMERGENCY' AS incident_type, a.entity_id, a.zone, seq, r.arrived_at FROM a JOIN air_readings r USING (seq)
  UNION ALL
  SELECT 'TRAFFIC_GRIDLOCK', g.entity_id, g.zone, seq, r.arrived_at FROM g JOIN signal_readings r USING (seq)
  UNION ALL
  SELECT 'BUS_BUNCHING', b.entity_id, b.zone, seq, r.arrived_at FROM b JOIN bus_fixes r USING (seq)),
n AS (
  SELECT *, CASE WHEN arrived_at <= lag(arrived_at) OVER w + INTERVAL 15 MINUTE THEN 0 ELSE 1 END AS begins
  FROM i WINDOW w AS (PARTITION BY incident_type, zone ORDER BY arrived_at, seq)),
e AS (
  SELECT *, sum(begins) OVER (PARTITION BY incident_type, zone ORDER BY arrived_at, seq
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode
  FROM n)
SELECT incident_type, zone, min(arrived_at) AS started_at, max(arrived_at) AS last_at,
       arg_min(seq, (arrived_at, seq)) AS first_seq, count(*) AS incidents, count(DISTINCT entity_id) AS entities
FROM e GROUP BY incident_type, zone, episode
"""
