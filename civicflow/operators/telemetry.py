"""Hourly and daily rollups of the decoded feeds.

All are plain grouped aggregates (algebraic or sketch-based), so Spark combines
them map-side and a hot junction, route or zone reaches the shuffle as one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.operators.incidents import WAIT_THRESHOLD_S, high_wait, valid_air, valid_fixes

LATENESS = "45 minutes"
LATENESS_S = 45 * 60


def zone_air_hourly(air: DataFrame) -> DataFrame:
    """Hourly air-quality means per zone over validated readings (NaN AQI
    skipped); zones are compared as written."""
    src = valid_air(air).where(
        F.col("event_time").isNotNull() & F.col("zone").isNotNull() & ~F.isnan("aqi")
    )
    return src.groupBy("zone", F.date_trunc("hour", "event_time").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("aqi").alias("avg_aqi"),
        F.max("aqi").alias("max_aqi"),
        F.avg("pm25").alias("avg_pm25"),
        F.avg("pm10").alias("avg_pm10"),
        F.avg("no2").alias("avg_no2"),
    )


def junction_hourly_load(signals: DataFrame, wait_s: float = WAIT_THRESHOLD_S) -> DataFrame:
    """Readings, vehicles, mean wait and high-wait count per junction-hour."""
    return (
        signals.where(F.col("event_time").isNotNull())
        .groupBy("junction_id", F.date_trunc("hour", "event_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.sum("vehicle_count").cast("long").alias("vehicles"),
            F.avg("avg_wait_sec").alias("avg_wait_sec"),
            F.count(F.when(high_wait(wait_s), 1)).alias("high_waits"),
        )
    )


def route_hourly_load(fixes: DataFrame) -> DataFrame:
    """Fixes, reporting buses, mean speed and occupancy per route-hour."""
    return (
        valid_fixes(fixes)
        .where(F.col("event_time").isNotNull())
        .groupBy("route_id", F.date_trunc("hour", "event_time").alias("hour"))
        .agg(
            F.count(F.lit(1)).alias("fixes"),
            F.countDistinct("bus_id").alias("buses"),
            F.avg("speed_kmh").alias("avg_speed_kmh"),
            F.avg("occupancy_pct").alias("avg_occupancy_pct"),
        )
    )


def junction_wait_quantiles(signals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 95th-percentile wait per junction and day (rank error at
    most n / ``accuracy``), with the exact reading count."""
    w = F.col("avg_wait_sec")
    return (
        signals.where(F.col("event_time").isNotNull() & w.isNotNull() & ~F.isnan(w))
        .groupBy("junction_id", F.to_date("event_time").alias("day"))
        .agg(
            F.percentile_approx("avg_wait_sec", 0.95, accuracy).alias("p95_wait_sec"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def feed_arrival_lag(feeds: dict[str, DataFrame], allowance_s: int = LATENESS_S) -> DataFrame:
    """Per feed and event day: readings, readings arriving more than the
    lateness allowance after their event time, and the largest lag (s)."""
    parts = []
    for feed, df in feeds.items():
        lag = (F.unix_micros("arrived_at") - F.unix_micros("event_time")) / F.lit(1e6)
        parts.append(
            df.where(F.col("event_time").isNotNull()).select(
                F.lit(feed).alias("feed"), F.to_date("event_time").alias("day"), lag.alias("lag")
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("feed", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("lag") > allowance_s, 1)).alias("late_rows"),
        F.max("lag").alias("max_lag_sec"),
    )
