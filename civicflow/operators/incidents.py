"""Incident detection: air-quality emergencies, traffic gridlock, bus bunching.

Each detector is a DataFrame job over one decoded feed, in each key's arrival
order (``arrived_at`` then ``seq``). Detections are projected onto one incident
record (type, entity, zone, description, payload) and merged with UNION ALL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicflow.functions.geo import EARTH_RADIUS_M, haversine_m
from civicflow.functions.text import id_text, number_text
from civicflow.operators.components import components
from civicflow.operators.ingest import LAT_RANGE, LON_RANGE, air_reasons, gps_reasons
from civicflow.operators.ordered import consecutive_runs, neighbour_in_order

AQI_THRESHOLD = 300.0
WAIT_THRESHOLD_S = 180.0
GRIDLOCK_CYCLES = 3
BUNCHING_MAX_M = 200.0

# Defaults the detectors apply to absent fields.
AIR_ZONE_DEFAULT = "UNKNOWN"
SIGNAL_ZONE_DEFAULT = "Zone-Core"
SIGNAL_WAIT_DEFAULT = 0.0

AQI_EMERGENCY = "AQI_EMERGENCY"
TRAFFIC_GRIDLOCK = "TRAFFIC_GRIDLOCK"
BUS_BUNCHING = "BUS_BUNCHING"

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


# ---------------------------------------------------------------- stateless


def fill_defaults(signals: DataFrame) -> DataFrame:
    """Missing signal zone becomes ``Zone-Core`` and a missing wait 0.0;
    present values (empty or padded text included) are kept."""
    return signals.withColumn(
        "zone", F.coalesce(F.col("zone"), F.lit(SIGNAL_ZONE_DEFAULT))
    ).withColumn("avg_wait_sec", F.coalesce(F.col("avg_wait_sec"), F.lit(SIGNAL_WAIT_DEFAULT)))


def complete_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes with a non-empty route and bus id and both coordinates."""
    def present(c: str) -> Column:
        return F.col(c).isNotNull() & (F.col(c) != "")

    return fixes.where(
        present("route_id") & present("bus_id") & F.col("lat").isNotNull() & F.col("lon").isNotNull()
    )


def valid_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes that pass GPS validation and the completeness filter."""
    ok = F.size(gps_reasons(F.col("lat"), F.col("lon"))) == 0
    return complete_fixes(fixes.where(ok))


def valid_air(air: DataFrame) -> DataFrame:
    """Air readings that pass validation (AQI present and within [0, 500])."""
    return air.where(F.size(air_reasons(F.col("aqi"))) == 0)


def _iso(ts: Column) -> Column:
    return F.date_format(ts, ISO_FORMAT)


def aqi_emergency(air: DataFrame, threshold: float = AQI_THRESHOLD, validated: bool = False) -> DataFrame:
    """One emergency per reading with AQI strictly above ``threshold`` (NaN
    and null never fire). With ``validated`` only readings that pass the
    ingestion rules can fire, as the live engine sees them."""
    src = valid_air(air) if validated else air
    fires = F.col("aqi") > F.lit(threshold)
    return src.where(fires & ~F.isnan("aqi")).select(
        "*",
        F.col("sensor_id").alias("entity_id"),
        F.coalesce(F.col("zone"), F.lit(AIR_ZONE_DEFAULT)).alias("inc_zone"),
        F.format_string(
            "Hazardous AQI breach detected: %s (Threshold > %s)",
            number_text(F.col("aqi")),
            number_text(F.lit(threshold)),
        ).alias("description"),
    )


# ----------------------------------------------------------------- gridlock


def high_wait(wait_s: float = WAIT_THRESHOLD_S) -> Column:
    """A wait strictly above ``wait_s``; null and NaN are not high."""
    w = F.col("avg_wait_sec")
    return F.coalesce((w > F.lit(wait_s)) & ~F.isnan(w), F.lit(False))


def wait_streak(signals: DataFrame, wait_s: float = WAIT_THRESHOLD_S) -> DataFrame:
    """Adds ``streak``: consecutive high waits at the junction ending at this
    reading, and ``run_first_seq``: the seq that opened the run. Null ids
    share one counter. Any other reading resets the count to 0."""
    runs = consecutive_runs(signals, ["junction_id"], high_wait(wait_s))
    return runs.withColumnRenamed("run_len", "streak")


def traffic_gridlock(
    signals: DataFrame, wait_s: float = WAIT_THRESHOLD_S, cycles: int = GRIDLOCK_CYCLES
) -> DataFrame:
    """One gridlock per reading whose streak is ``cycles`` or more (firing
    does not reset the streak, so a run of five fires three times)."""
    return gridlock_fields(wait_streak(signals, wait_s).where(F.col("streak") >= cycles), wait_s)


def gridlock_fields(fired: DataFrame, wait_s: float = WAIT_THRESHOLD_S) -> DataFrame:
    """Incident fields of readings that fired: entity, zone with the
    detector default, and the description with the streak."""
    return fired.select(
        "*",
        F.col("junction_id").alias("entity_id"),
        F.coalesce(F.col("zone"), F.lit(SIGNAL_ZONE_DEFAULT)).alias("inc_zone"),
        F.format_string(
            "Junction %s gridlock: wait time > %ss for %s consecutive cycles",
            id_text(F.col("junction_id")),
            number_text(F.lit(wait_s)),
            F.col("streak").cast("string"),
        ).alias("description"),
    )


def gridlock_episodes(
    signals: DataFrame, wait_s: float = WAIT_THRESHOLD_S, cycles: int = GRIDLOCK_CYCLES
) -> DataFrame:
    """Each run of ``cycles`` or more consecutive high waits as one row:
    first and last seq, length, and the incidents it raised."""
    runs = wait_streak(signals, wait_s).where(F.col("streak") > 0)
    last = F.max(F.struct("arrived_at", "seq")).getField("seq")
    return (
        runs.groupBy("junction_id", "run_first_seq")
        .agg(last.alias("last_seq"), F.max("streak").alias("cycles"))
        .where(F.col("cycles") >= cycles)
        .select(
            "junction_id",
            F.col("run_first_seq").alias("first_seq"),
            "last_seq",
            F.col("cycles").cast("int").alias("cycles"),
            (F.col("cycles") - (cycles - 1)).cast("int").alias("incidents"),
        )
    )


def junction_gridlock_daily(
    signals: DataFrame, wait_s: float = WAIT_THRESHOLD_S, cycles: int = GRIDLOCK_CYCLES
) -> DataFrame:
    """Per junction and UTC day of arrival: readings, high waits, gridlock
    incidents raised, the longest streak reached that day (a run carried
    over from the previous day keeps counting) and the high-wait share."""
    s = wait_streak(signals, wait_s)
    return s.groupBy("junction_id", F.to_date("arrived_at").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count(F.when(F.col("streak") > 0, True)).alias("high_waits"),
        F.count(F.when(F.col("streak") >= cycles, True)).alias("gridlock_incidents"),
        F.max("streak").cast("int").alias("longest_streak"),
    ).withColumn("high_wait_share", F.col("high_waits") / F.col("readings"))


def sensor_outage_runs(air: DataFrame) -> DataFrame:
    """Runs of consecutive readings with a missing AQI per sensor (NaN is a
    value, not an outage): first and last seq, length, and the event times
    of the first and last reading."""
    runs = consecutive_runs(air, ["sensor_id"], F.col("aqi").isNull()).where(F.col("run_len") > 0)
    first = F.min(F.struct("arrived_at", "seq", "event_time"))
    last = F.max(F.struct("arrived_at", "seq", "event_time"))
    return runs.groupBy("sensor_id", "run_first_seq").agg(
        first.alias("f"), last.alias("l"), F.count(F.lit(1)).alias("n")
    ).select(
        "sensor_id",
        F.col("f.seq").alias("first_seq"),
        F.col("l.seq").alias("last_seq"),
        F.col("n").cast("int").alias("readings"),
        F.col("f.event_time").alias("started"),
        F.col("l.event_time").alias("ended"),
    )


# ---------------------------------------------------------------- positions


def latest_positions(fixes: DataFrame) -> DataFrame:
    """The last valid, complete fix to arrive per (route, bus); a max over
    (arrived_at, seq) combines map-side, so a busy route never gathers."""
    last = F.max(F.struct("arrived_at", "seq", "lat", "lon")).alias("p")
    return valid_fixes(fixes).groupBy("route_id", "bus_id").agg(last).select(
        "route_id", "bus_id", F.col("p.lat").alias("lat"), F.col("p.lon").alias("lon"),
        F.col("p.seq").alias("seq"),
    )


def with_distance(fixes: DataFrame) -> DataFrame:
    """Each valid fix with the haversine distance (m) from the same bus's
    previous fix on its route; first fixes have no row."""
    v = valid_fixes(fixes).select("seq", "route_id", "bus_id", "lat", "lon", "arrived_at")
    prev = neighbour_in_order(v, ["route_id", "bus_id"], ["seq", "lat", "lon"], "prev")
    return prev.where(F.col("prev_seq").isNotNull()).select(
        "seq",
        "prev_seq",
        haversine_m(F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")).alias("distance_m"),
    )


# ----------------------------------------------------------------- bunching


def cell_degrees(max_m: float, lat_box: tuple[float, float]) -> tuple[float, float]:
    """Grid cell size in degrees, at least ``max_m`` wide everywhere in the
    latitude box (10% margin), so any pair within ``max_m`` lies in the same
    or an adjacent cell."""
    m_per_deg = EARTH_RADIUS_M * math.pi / 180.0
    worst_cos = math.cos(math.radians(max(abs(lat_box[0]), abs(lat_box[1]))))
    return 1.1 * max_m / m_per_deg, 1.1 * max_m / (m_per_deg * worst_cos)


def cell(degrees: Column, reach: float) -> Column:
    """The grid cell of a coordinate, four times as wide as ``reach`` degrees."""
    return F.floor(degrees / F.lit(4 * reach)).cast("int")


def cells_within(degrees: Column, reach: float) -> Column:
    """Every cell with a place at most ``reach`` away: one, or two near an edge."""
    return F.sequence(cell(degrees - reach, reach), cell(degrees + reach, reach))


def _before(a_ts: Column, a_seq: Column, b_ts: Column, b_seq: Column) -> Column:
    return (a_ts < b_ts) | ((a_ts == b_ts) & (a_seq < b_seq))


def bunching_pairs(
    fixes: DataFrame,
    max_m: float = BUNCHING_MAX_M,
    fixes_per_bus_bucket: int = 4,
    lat_box: tuple[float, float] = LAT_RANGE,
) -> DataFrame:
    """Every (fix, other bus) pair within ``max_m`` metres, where the other
    bus's position is its latest fix on the route before this one.

    Each fix of a bus is that bus's position on the route until its next fix,
    so the "latest earlier fix of every other bus" is an interval join: fix f
    meets fix g of another bus when g came before f and g's successor (if any)
    came after f. To avoid pairing every fix with every bus of its route, the
    join is keyed by route, a time bucket of arrival, and a grid cell:

    - buckets are sized per route to hold about ``fixes_per_bus_bucket`` fixes
      per bus, and each g is repeated over the buckets its interval spans
      (a bus that stops reporting spans the rest of the route's buckets);
    - cells are four times as wide as ``max_m``, and g is repeated into every
      cell within that distance of it (2.25 on average), so every pair within
      range meets.

    Total join input stays linear in the number of fixes.
    """
    v = valid_fixes(fixes).select("seq", "route_id", "bus_id", "lat", "lon", "arrived_at")
    reach_lat, reach_lon = cell_degrees(max_m, lat_box)
    us = F.unix_micros(F.col("arrived_at"))
    stats = v.groupBy("route_id").agg(
        F.min(us).alias("lo"),
        F.max(us).alias("hi"),
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("bus_id").alias("buses"),
    ).select(
        "route_id", "lo", "hi",
        F.ceil(F.col("n") / (F.col("buses") * F.lit(float(fixes_per_bus_bucket)))).alias("nb"),
    )

    def bucket(u: Column) -> Column:
        span = (F.col("hi") - F.col("lo") + F.lit(1)).cast("double")
        return F.floor((u - F.col("lo")).cast("double") * F.col("nb") / span).cast("long")

    nxt = neighbour_in_order(v, ["route_id", "bus_id"], ["arrived_at", "seq"], "next").join(
        stats, "route_id"
    )
    b0 = bucket(us)
    b1 = F.when(F.col("next_arrived_at").isNull(), F.col("nb") - 1).otherwise(
        bucket(F.unix_micros(F.col("next_arrived_at")))
    )
    held = (
        nxt.select(
            "route_id",
            F.col("bus_id").alias("other_bus_id"),
            F.col("seq").alias("g_seq"),
            F.col("arrived_at").alias("g_at"),
            F.col("lat").alias("g_lat"),
            F.col("lon").alias("g_lon"),
            F.col("next_arrived_at").alias("n_at"),
            F.col("next_seq").alias("n_seq"),
            F.explode(F.sequence(b0, b1)).alias("bucket"),
        )
        .select("*", F.explode(cells_within(F.col("g_lat"), reach_lat)).alias("cy"))
        .select("*", F.explode(cells_within(F.col("g_lon"), reach_lon)).alias("cx"))
    )
    probe = v.join(stats, "route_id").select(
        "seq", "route_id", "bus_id", "lat", "lon", "arrived_at",
        bucket(us).alias("bucket"), cell(F.col("lat"), reach_lat).alias("cy"), cell(F.col("lon"), reach_lon).alias("cx"),
    )
    current = _before(F.col("g_at"), F.col("g_seq"), F.col("arrived_at"), F.col("seq")) & (
        F.col("n_at").isNull()
        | _before(F.col("arrived_at"), F.col("seq"), F.col("n_at"), F.col("n_seq"))
    )
    pairs = probe.join(held, ["route_id", "bucket", "cy", "cx"]).where(
        (F.col("bus_id") != F.col("other_bus_id")) & current
    )
    dist = haversine_m(F.col("lat"), F.col("lon"), F.col("g_lat"), F.col("g_lon"))
    return pairs.select(
        "seq", "route_id", "bus_id", "other_bus_id", "arrived_at", dist.alias("distance_m"),
        "lat", "lon", F.col("g_lat").alias("other_lat"), F.col("g_lon").alias("other_lon"),
    ).where(F.col("distance_m") <= F.lit(max_m))


def bunching_incidents(pairs: DataFrame) -> DataFrame:
    """Incident fields of bunching pairs: entity ``{bus}_{other}``, zone
    ``Route-{route}``, distance rounded to one decimal in the text."""
    d = F.round(F.col("distance_m"), 1)
    return pairs.select(
        "*",
        F.concat_ws("_", "bus_id", "other_bus_id").alias("entity_id"),
        F.concat(F.lit("Route-"), F.col("route_id")).alias("zone"),
        F.format_string(
            "Bus bunching on route %s: %s & %s are %sm apart",
            F.col("route_id"), F.col("bus_id"), F.col("other_bus_id"), d.cast("string"),
        ).alias("description"),
    )


def bus_bunching(fixes: DataFrame, max_m: float = BUNCHING_MAX_M) -> DataFrame:
    return bunching_incidents(bunching_pairs(fixes, max_m))


def bunching_pair_summary(fixes: DataFrame, max_m: float = BUNCHING_MAX_M) -> DataFrame:
    """Bunching incidents per route and ordered bus pair."""
    return bunching_pairs(fixes, max_m).groupBy("route_id", "bus_id", "other_bus_id").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.min("distance_m").alias("min_distance_m"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    )


def bunching_layovers(fixes: DataFrame, sites: DataFrame, max_m: float = BUNCHING_MAX_M) -> DataFrame:
    """Every bunching incident with ``at_layover``: whether one site of the
    route holds both buses within its own radius.

    The sites of a route travel as one list, so repeated and overlapping sites add
    no rows, and no incident is multiplied by the sites it is compared with. A site
    without a route, a position or a radius holds nothing."""
    by_route = (
        sites.where("route_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND radius_m IS NOT NULL")
        .groupBy("route_id")
        .agg(F.collect_set(F.struct("lat", "lon", "radius_m")).alias("sites"))  # a few places a route
    )

    def holds_both(site: Column) -> Column:
        within = lambda lat, lon: haversine_m(F.col(lat), F.col(lon), site["lat"], site["lon"]) <= site["radius_m"]
        return within("lat", "lon") & within("other_lat", "other_lon")

    return (
        bunching_pairs(fixes, max_m)
        .join(by_route, "route_id", "left")
        .select("seq", "route_id", "bus_id", "other_bus_id", F.coalesce(F.exists("sites", holds_both), F.lit(False)).alias("at_layover"))
    )


def bunching_convoys(fixes: DataFrame, max_m: float = BUNCHING_MAX_M) -> DataFrame:
    """Buses chained by bunching incidents within one route and arrival hour.

    Incidents are reduced to distinct undirected bus pairs per route and hour,
    then grouped into connected components with joins keyed by (route, hour,
    bus), so a busy route-hour is spread over many tasks."""
    pairs = bunching_pairs(fixes, max_m)
    edges = pairs.select(
        "route_id",
        F.date_trunc("hour", "arrived_at").alias("hour"),
        F.least("bus_id", "other_bus_id").alias("a"),
        F.greatest("bus_id", "other_bus_id").alias("b"),
    ).distinct()
    return components(edges, ["route_id", "hour"]).select(
        "route_id",
        "hour",
        F.col("node").alias("bus_id"),
        F.col("component").alias("convoy_id"),
        "size",
    )


# ------------------------------------------------------------ incident feed


def incident_envelope(df: DataFrame, kind: str, payload: Column) -> DataFrame:
    """Projects a detector's output to the common incident record."""
    return df.select(
        F.lit(kind).alias("incident_type"),
        "entity_id",
        F.col("inc_zone").alias("zone") if "inc_zone" in df.columns else F.col("zone"),
        "description",
        F.col("seq").alias("source_seq"),
        payload.alias("payload"),
        F.col("arrived_at").alias("source_arrived_at"),
    )


_JSON_NULLS = {"ignoreNullFields": "false"}


def air_payload() -> Column:
    return F.to_json(
        F.struct("sensor_id", "zone", "pm25", "pm10", "no2", "aqi", _iso(F.col("event_time")).alias("timestamp")),
        _JSON_NULLS,
    )


def signal_payload() -> Column:
    return F.to_json(
        F.struct(
            "junction_id", "zone", "vehicle_count", "avg_wait_sec", "signal_phase",
            _iso(F.col("event_time")).alias("timestamp"),
        ),
        _JSON_NULLS,
    )


def bunching_payload() -> Column:
    return F.to_json(
        F.struct(
            F.col("bus_id").alias("bus_1"),
            F.col("other_bus_id").alias("bus_2"),
            "route_id",
            F.round(F.col("distance_m"), 1).alias("distance_meters"),
        ),
        _JSON_NULLS,
    )


def detect_incidents(
    air: DataFrame, signals: DataFrame, fixes: DataFrame, now: Column | None = None
) -> DataFrame:
    """The merged incident feed (UNION ALL of the three detectors) over
    validated feeds. ``source_arrived_at`` is the arrival of the reading that
    raised each incident; ``detected_at`` is wall clock unless ``now`` given."""
    aqi = incident_envelope(aqi_emergency(air, validated=True), AQI_EMERGENCY, air_payload())
    grid = incident_envelope(traffic_gridlock(signals), TRAFFIC_GRIDLOCK, signal_payload())
    bunch = incident_envelope(bus_bunching(fixes), BUS_BUNCHING, bunching_payload())
    detected = now if now is not None else F.current_timestamp()
    return aqi.unionByName(grid).unionByName(bunch).withColumn("detected_at", detected)


INCIDENT_COLUMNS = (
    "incident_type", "entity_id", "zone", "description", "source_seq", "payload", "detected_at",
)


def incident_messages(incidents: DataFrame) -> DataFrame:
    """Incidents as bus messages keyed by entity, the record as JSON value."""
    rest = F.to_json(
        F.struct(
            "incident_type", "entity_id", "zone", "description", "source_seq",
            _iso(F.col("detected_at")).alias("detected_at"),
        ),
        _JSON_NULLS,
    )
    # The payload is already JSON object text: splice it in as an object.
    value = F.concat(F.lit('{"payload":'), F.col("payload"), F.lit(","), rest.substr(F.lit(2), F.length(rest)))
    return incidents.select(F.col("entity_id").alias("msg_key"), value.alias("value"))


def alert_messages(incidents: DataFrame) -> DataFrame:
    """Incidents raised by raw messages, ready to publish: ``record_id`` of the
    message, the incident's fields, ``msg_key`` (the entity, or ``None`` as text)
    and ``value``, a JSON object with the payload nested and nulls kept."""
    head = F.to_json(
        F.struct("incident_type", "entity_id", "zone", "description", _iso(F.current_timestamp()).alias("timestamp")),
        _JSON_NULLS,
    )
    return incidents.select(
        F.col("source_seq").alias("record_id"),
        "incident_type", "entity_id", "zone", "description",
        F.coalesce("entity_id", F.lit("None")).alias("msg_key"),
        # The payload is already JSON object text: splice it in as an object.
        F.concat(F.lit('{"payload":'), F.col("payload"), F.lit(","), head.substr(F.lit(2), F.length(head))).alias("value"),
    )


EPISODE_GAP = "15 minutes"


def incident_cells(incidents: DataFrame, gap: str = EPISODE_GAP) -> DataFrame:
    """Incidents added up per type, zone, entity and stretch of time of length
    ``gap``: ``n``, the ``first`` (time and seq) and the time of the ``last``."""
    cell = F.window("source_arrived_at", gap).start.alias("cell")
    return incidents.groupBy("incident_type", "zone", cell, "entity_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct(F.col("source_arrived_at").alias("at"), F.col("source_seq").alias("seq"))).alias("first"),
        F.max("source_arrived_at").alias("last"),
    )


def incident_episodes(cells: DataFrame, gap: str = EPISODE_GAP) -> DataFrame:
    """Incidents of one type and zone, each at most ``gap`` after the one
    before, as one episode.

    Two incidents in one stretch of time of that length are never further apart,
    so whole stretches (see :func:`incident_cells`) belong to one episode, and only
    these are put in order. A zone thus holds a row per stretch of time, whatever
    number of incidents it has. Its entities are counted per episode afterwards,
    spread by entity."""
    place = ["incident_type", "zone", "cell"]
    order = Window.partitionBy("incident_type", "zone").orderBy("cell")
    stretches = cells.groupBy(*place).agg(F.min("first").alias("first"), F.max("last").alias("last"))
    new = F.lag("last").over(order).isNull() | (F.col("first.at") > F.lag("last").over(order) + F.expr(f"INTERVAL {gap}"))
    begun = (
        stretches.withColumn("begins", F.when(new, F.col("first.at")))
        .select(*place, F.last("begins", ignorenulls=True).over(order).alias("started_at"))
        .alias("b")
    )
    same = [F.col(f"c.{c}").eqNullSafe(F.col(f"b.{c}")) for c in place]
    return (
        cells.alias("c")
        .join(begun, same)
        .select("c.*", "b.started_at")
        .groupBy("incident_type", "zone", "started_at")
        .agg(
            F.max("last").alias("last_at"),
            F.min("first").getField("seq").alias("first_seq"),
            F.sum("n").alias("incidents"),
            F.countDistinct("entity_id").alias("entities"),
        )
    )


def incident_daily_counts(incidents: DataFrame) -> DataFrame:
    """Incidents and distinct entities per type, zone and arrival day of the
    reading that raised them."""
    return incidents.groupBy(
        "incident_type", "zone", F.to_date("source_arrived_at").alias("day")
    ).agg(F.count(F.lit(1)).alias("incidents"), F.countDistinct("entity_id").alias("entities"))
