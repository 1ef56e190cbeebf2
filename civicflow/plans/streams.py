"""Streaming jobs run over the stored tables.

Each job replays its table through the live Structured Streaming job in
arrival-ordered slices (see :mod:`civicflow.streaming.replay`); every slice
ends with a stop and the next starts by resuming from the checkpoint. The
functions return what the jobs wrote, read back from their sinks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.operators import energy as E
from civicflow.operators import incidents as I
from civicflow.operators import ingest as G
from civicflow.plans.incidents import incidents_from_messages
from civicflow.session import new_run_dir
from civicflow.sources.tables import read_table
from civicflow.streaming import detectors as DT
from civicflow.streaming import feeds as FD
from civicflow.streaming import summary as SM
from civicflow.streaming.lateness import lateness_status
from civicflow.streaming.replay import TableReplay, run_replay, run_with_cuts
from civicflow.streaming.sinks import current_table, latest_by_key, start_append, start_revisions, start_upserts

SUMMARY_SLICES = 4
# The summary keeps a row per ward window, not per reading, so its slices can be
# large. Each slice writes a file for every ward and day that it touches.
SUMMARY_SLICE_ROWS = 20_000_000
RESTART_SLICES = 8
RESTARTED_RUNS = 5
METER_TOPIC = "smart_meters"


def watermark_late_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the 45-minute lateness allowance of the live summary keeps,
    drops, or may go either way on each timed meter reading."""
    return lateness_status(read_table(spark, base_dir, "meter_readings")).select("seq", "status")


# Arrival slots are numbered in order; A and B are running maxima of event
# time over earlier slots, as epoch microseconds.
_LATENESS_SQL = """
WITH slots AS (
  SELECT epoch_us(arrived_at) // 10000000 AS slot, max(epoch_us(event_time)) AS mx
  FROM meter_readings GROUP BY 1),
marks AS (
  SELECT slot,
         max(mx) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a,
         max(mx) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS b
  FROM slots),
r AS (
  SELECT m.*, (epoch_us(event_time) // 900000000) * 900000000 + 900000000 AS w_end, k.a, k.b
  FROM meter_readings m JOIN marks k ON epoch_us(m.arrived_at) // 10000000 = k.slot
  WHERE m.event_time IS NOT NULL)
SELECT *, CASE WHEN a IS NULL OR w_end > a - 2700000000 THEN 'kept'
               WHEN b IS NOT NULL AND w_end <= b - 2700000000 THEN 'dropped'
               ELSE 'open' END AS status
FROM r
"""

WATERMARK_LATE_DATA_SQL = "SELECT seq, status FROM (" + _LATENESS_SQL + ")"

WARD_ENERGY_STREAM_SQL = """
WITH s AS (""" + _LATENESS_SQL + """),
k AS (SELECT *, make_timestamp(w_end - 900000000) AS ws FROM s WHERE status <> 'dropped')
SELECT ward_id, strftime(ws, '%Y-%m-%d') AS date,
       strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
       sum(kwh_reading) AS total_kwh_consumed, avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage
FROM k GROUP BY ward_id, ws
"""


def _staged(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """``df`` stored below ``path``. Its timestamps are written as a type with
    statistics, unlike Spark's default, so that a slice of it is read alone."""
    kind = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(kind)
    spark.conf.set(kind, "TIMESTAMP_MICROS")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(kind, before)
    return spark.read.parquet(path)


def run_ward_summary(spark: SparkSession, base_dir: str, slices: int = SUMMARY_SLICES) -> str:
    """Replays the meter readings through the live summary job and returns
    the run folder (``summary`` changelog, ``feed`` messages, ``checkpoint``).

    The live job triggers every 10 seconds, and its lateness cut-off moves
    with each trigger. A replay in fewer, larger batches moves it less often,
    so it would admit readings the live job drops; the rows the live job
    drops are therefore decided first from their arrival slots, and only the
    others are replayed. A coarser replay never drops a row the live job
    keeps."""
    run = new_run_dir(spark, "ward-summary-stream")
    meters = read_table(spark, base_dir, "meter_readings")
    admitted = lateness_status(meters).where(F.col("status") != "dropped").drop("status")
    replay = TableReplay(spark, _staged(spark, admitted, f"{run}/admitted"), f"{run}/source", slices=slices, slice_rows=SUMMARY_SLICE_ROWS)
    run_replay(
        replay,
        [
            lambda: SM.start_ward_summary(
                replay.stream(),
                f"{run}/summary",
                f"{run}/feed",
                f"{run}/checkpoint",
                trigger={"availableNow": True},
            )
        ],
    )
    return run


def ward_energy_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest revision of every ward window the live summary stored."""
    run = run_ward_summary(spark, base_dir)
    return SM.current_summary(spark, f"{run}/summary").drop("batch_id")


def backfilled_summary(spark: SparkSession, base_dir: str) -> tuple[str, DataFrame]:
    """Runs the live summary, merges the windows that it has incomplete into
    the summary it stored, and returns that table's folder and these windows."""
    run = run_ward_summary(spark, base_dir)
    judged = lateness_status(read_table(spark, base_dir, "meter_readings"))
    corrections = _staged(spark, E.late_corrections(judged), f"{run}/corrections")
    SM.merge_corrections(spark, f"{run}/summary", corrections)
    return f"{run}/summary", corrections


def ward_summary_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complete totals of every ward window that readings came too late for, as
    merged into the stored live summary."""
    return backfilled_summary(spark, base_dir)[1]


WARD_SUMMARY_BACKFILL_SQL = """
WITH s AS (""" + _LATENESS_SQL + """),
k AS (SELECT *, make_timestamp(w_end - 900000000) AS ws FROM s)
SELECT ward_id, strftime(ws, '%Y-%m-%d') AS date,
       strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
       count(*) FILTER (WHERE status = 'dropped') AS missed_readings,
       sum(kwh_reading) FILTER (WHERE status = 'dropped') AS missed_kwh,
       sum(kwh_reading) AS total_kwh_consumed, avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage
FROM k GROUP BY ward_id, ws HAVING count(*) FILTER (WHERE status = 'dropped') > 0
"""


def ward_summary_of_messages(messages: DataFrame, slices: int = SUMMARY_SLICES) -> DataFrame:
    """The live ward summary fed with raw messages: the latest revision of
    every ward window it stored.

    The stream reads JSON text and decodes it on its way into the summary.
    Records without a readable time, such as malformed text, are left out.
    What arrives too late for the live job is decided first, as in
    :func:`run_ward_summary`."""
    spark = messages.sparkSession
    run = new_run_dir(spark, "message-summary-stream")
    timed = G.readings(messages, METER_TOPIC).where(F.col("event_time").isNotNull())
    admitted = lateness_status(timed).where(F.col("status") != "dropped").select(
        F.col("seq").alias("record_id"),
        F.lit(METER_TOPIC).alias("topic"),
        F.col("raw").alias("value"),
        F.col("arrived_at").alias("received_at"),
    )
    replay = TableReplay(spark, _staged(spark, admitted, f"{run}/admitted"), f"{run}/source", "received_at", slices, SUMMARY_SLICE_ROWS)
    run_replay(replay, [lambda: SM.start_ward_summary(
        G.readings(replay.stream(), METER_TOPIC), f"{run}/summary", f"{run}/feed", f"{run}/checkpoint", trigger=_NOW)])
    return SM.current_summary(spark, f"{run}/summary").drop("batch_id")


def messages_to_ward_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per ward and window, live from the raw inbound messages."""
    return ward_summary_of_messages(read_table(spark, base_dir, "feed_messages"))


def ward_energy_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live summary stopped and resumed from its checkpoint after every
    one of eight slices; the latest revisions across all runs."""
    run = run_ward_summary(spark, base_dir, slices=RESTART_SLICES)
    return SM.current_summary(spark, f"{run}/summary").drop("batch_id")


def stream_summary_retry_safe(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest stored revision per ward window with the batch that wrote it."""
    run = run_ward_summary(spark, base_dir)
    return SM.current_summary(spark, f"{run}/summary")


def summary_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every revision the live summary emitted: per micro-batch, the new
    running totals of the ward windows that batch changed."""
    run = run_ward_summary(spark, base_dir)
    return SM.stored_revisions(spark, f"{run}/summary")


# ------------------------------------------------------------- live feeds

FEED_SLICES = 4
_NOW = {"availableNow": True}


def _replay(spark: SparkSession, base_dir: str, table: str, run: str, order_col: str = "arrived_at",
            slices: int = FEED_SLICES) -> TableReplay:
    return TableReplay(spark, read_table(spark, base_dir, table), f"{run}/source-{table}", order_col, slices)


def scan_topic(spark: SparkSession, base_dir: str, topic: str = "smart_meters") -> DataFrame:
    """One topic of the inbound record stream, read as a stream from the
    first stored record and written to a file sink; returns what it wrote."""
    run = new_run_dir(spark, "scan-topic")
    src = _replay(spark, base_dir, "feed_messages", run, "received_at")
    run_replay(src, [lambda: start_append(
        FD.topic_stream(src.stream(), topic), f"{run}/out", f"{run}/checkpoint", _NOW)])
    return spark.read.parquet(f"{run}/out").select("record_id", "value", "received_at")


def stream_ingest_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continuous ingestion: every inbound record validated, keyed and
    written to its own feed or the dead-letter feed; returns the routing of
    every record as read back from the feeds."""
    run = new_run_dir(spark, "stream-route")
    src = _replay(spark, base_dir, "feed_messages", run, "received_at")
    run_replay(src, [lambda: start_append(
        FD.route_stream(src.stream()), f"{run}/feeds", f"{run}/checkpoint", _NOW,
        partition_by=("destination",))])
    return G.read_routed(spark, f"{run}/feeds").select(
        "record_id", "topic", "destination", "msg_key", "error_reasons")


def stream_dlq_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running dead-letter counts per original topic and reason, as the
    latest revision of each count after the whole stream."""
    run = new_run_dir(spark, "stream-dlq-counts")
    src = _replay(spark, base_dir, "feed_messages", run, "received_at")
    run_replay(src, [lambda: start_revisions(
        FD.dlq_counts_stream(src.stream()), f"{run}/counts", f"{run}/checkpoint", _NOW)])
    return latest_by_key(spark, f"{run}/counts", ["original_topic", "reason"]).select(
        "original_topic", "reason", "rejects")


def stream_latest_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each bus's last known position per route, in a table that every batch of
    the live fix stream updates."""
    run = new_run_dir(spark, "stream-positions")
    src = _replay(spark, base_dir, "bus_fixes", run)
    bus, order = ["route_id", "bus_id"], ["arrived_at", "seq"]
    run_replay(src, [lambda: start_upserts(
        I.valid_fixes(src.stream()).select(*bus, *order, "lat", "lon"), f"{run}/positions", f"{run}/checkpoint", bus, order, _NOW)])
    return current_table(spark, f"{run}/positions").select(*bus, "lat", "lon", "seq")


SUBSCRIBERS = ("HIGH_PRIORITY", "STANDARD_PRIORITY")


def priority_fan_out(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every traffic-signal reading delivered to both subscriber groups. The
    high-priority group takes all new records per batch; the standard group
    reads one file per batch, so it trails. Both run on while new records
    arrive, so neither waits for the other,
    and each resumes from its own checkpoint."""
    run = new_run_dir(spark, "fan-out")
    src = _replay(spark, base_dir, "signal_readings", run)
    pace = {"HIGH_PRIORITY": None, "STANDARD_PRIORITY": 1}

    def start_all():
        subs = {
            name: (src.stream(pace[name]), f"{run}/out-{name.lower()}", f"{run}/checkpoint-{name.lower()}", {"processingTime": "0 seconds"})
            for name in SUBSCRIBERS
        }
        return FD.fan_out(subs, ("seq", "junction_id", "avg_wait_sec"))

    src.deliver_next()
    queries = start_all()
    try:
        while src.deliver_next():
            pass
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    return _merged(spark, [f"{run}/out-{name.lower()}" for name in SUBSCRIBERS]).select("subscriber", "seq", "junction_id", "avg_wait_sec")


# ----------------------------------------------------------- live incidents


def stream_aqi_emergency(spark: SparkSession, base_dir: str) -> DataFrame:
    """AQI emergencies from validated readings on the live air stream."""
    run = new_run_dir(spark, "stream-aqi")
    src = _replay(spark, base_dir, "air_readings", run)
    run_replay(src, [lambda: start_append(
        I.aqi_emergency(src.stream(), validated=True).select(
            "seq", "entity_id", F.col("inc_zone").alias("zone"), "aqi", "description"),
        f"{run}/out", f"{run}/checkpoint", _NOW)])
    return spark.read.parquet(f"{run}/out")


def stream_gridlock(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gridlock incidents from the live signal stream, the junction streaks
    carried in checkpointed state across batches and restarts."""
    run = new_run_dir(spark, "stream-gridlock")
    src = _replay(spark, base_dir, "signal_readings", run)
    run_replay(src, [lambda: start_append(
        DT.gridlock_stream(src.stream()).select(
            "seq", "entity_id", F.col("inc_zone").alias("zone"), "streak", "description"),
        f"{run}/out", f"{run}/checkpoint", _NOW)])
    return spark.read.parquet(f"{run}/out")


def stream_bunching(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bunching incidents from the live fix stream, each route's latest bus
    positions carried in checkpointed state across batches and restarts."""
    run = new_run_dir(spark, "stream-bunching")
    src = _replay(spark, base_dir, "bus_fixes", run)
    run_replay(src, [lambda: start_append(
        DT.bunching_stream(src.stream()).select(
            "seq", "route_id", "bus_id", "other_bus_id", "entity_id", "zone", "distance_m", "description"),
        f"{run}/out", f"{run}/checkpoint", _NOW)])
    return spark.read.parquet(f"{run}/out")


def _live_incidents(stream: DataFrame, table: str) -> DataFrame:
    """The incidents that one feed's detector raises, as messages keyed by entity."""
    if table == "air_readings":
        found = I.incident_envelope(I.aqi_emergency(stream, validated=True), I.AQI_EMERGENCY, I.air_payload())
    elif table == "signal_readings":
        found = I.incident_envelope(DT.gridlock_stream(stream), I.TRAFFIC_GRIDLOCK, I.signal_payload())
    else:
        found = I.incident_envelope(DT.bunching_stream(stream), I.BUS_BUNCHING, I.bunching_payload())
    messages = I.incident_messages(found.withColumn("detected_at", F.current_timestamp()))
    return messages.select(F.lit("incidents").alias("topic"), F.col("msg_key").alias("key"), "value")


INCIDENT_FEEDS = ("air_readings", "signal_readings", "bus_fixes")


def incident_engine_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """The incident engine on live feeds: one query per detector, each
    publishing incidents keyed by entity to the incident feed; returns the
    merged feed read back."""
    run = new_run_dir(spark, "stream-incidents")
    for table in INCIDENT_FEEDS:
        src = _replay(spark, base_dir, table, run)
        run_replay(src, [lambda: start_append(
            _live_incidents(src.stream(), table), f"{run}/feed/{table}", f"{run}/checkpoint-{table}", _NOW)])
    return incidents_from_messages(_merged(spark, [f"{run}/feed/{table}" for table in INCIDENT_FEEDS]))


def incident_engine_restart(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live incident engine over five runs, two of them stopped in the
    middle of a micro-batch; ``run`` names the one that delivered an incident.

    The next run does such a batch again from the checkpointed streaks and
    positions. The feed lists a batch's files only once all are written, so no
    incident is lost or published twice."""
    folder = new_run_dir(spark, "restarted-incidents")
    for table in INCIDENT_FEEDS:
        src = _replay(spark, base_dir, table, folder, slices=RESTARTED_RUNS)
        run_with_cuts(src, lambda run: start_append(
            _live_incidents(src.stream(), table).withColumn("run", F.lit(run)),
            f"{folder}/feed/{table}", f"{folder}/checkpoint-{table}", _NOW))
    return incidents_from_messages(_merged(spark, [f"{folder}/feed/{table}" for table in INCIDENT_FEEDS]), "run")


def alerts_of_messages(messages: DataFrame, slices: int = FEED_SLICES) -> tuple[DataFrame, DataFrame]:
    """The incident engine fed with raw messages: the alerts it published, and
    the records it rejected.

    One query per detector decodes and validates the messages of its topic,
    with its streaks or bus positions in checkpointed state; one more writes
    rejects to the dead-letter feed. A rejected record leaves no state."""
    spark = messages.sparkSession
    run = new_run_dir(spark, "message-incidents")
    replay = TableReplay(spark, messages, f"{run}/source", "received_at", slices)
    raw = F.col("raw")
    detectors = {
        "air_quality": lambda s: I.incident_envelope(I.aqi_emergency(s, validated=True), I.AQI_EMERGENCY, raw),
        "traffic_signals": lambda s: I.incident_envelope(DT.gridlock_stream(s), I.TRAFFIC_GRIDLOCK, raw),
        "bus_gps": lambda s: I.incident_envelope(DT.bunching_stream(s), I.BUS_BUNCHING, I.bunching_payload()),
    }

    def publish(topic: str):
        alerts = I.alert_messages(detectors[topic](G.readings(replay.stream(), topic)))
        return start_append(alerts, f"{run}/alerts/{topic}", f"{run}/checkpoint-{topic}", _NOW)

    def reject():
        rejects = G.dead_letters(G.route_records(replay.stream()))
        frame = rejects.select("record_id", "msg_key", "error_reasons", G.dlq_message_value(rejects).alias("value"))
        return start_append(frame, f"{run}/dead-letters", f"{run}/checkpoint-dead-letters", _NOW)

    run_replay(replay, [*(lambda t=t: publish(t) for t in detectors), reject])
    alerts = spark.read.parquet(*(f"{run}/alerts/{t}" for t in detectors))
    return alerts, spark.read.parquet(f"{run}/dead-letters")


def messages_to_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Published alerts of the incident engine, live from the raw inbound messages."""
    alerts, _ = alerts_of_messages(read_table(spark, base_dir, "feed_messages"))
    return alerts


def _merged(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The rows of several file sinks; each has its own list of complete files."""
    return reduce(DataFrame.unionByName, [spark.read.parquet(p) for p in paths])
