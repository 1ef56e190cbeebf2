"""Ward energy jobs over the stored meter readings and summary changelog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow import schemas as S
from civicflow.operators import energy as E
from civicflow.session import new_run_dir
from civicflow.sources.sinks import (
    publish_messages,
    read_messages,
    read_partitioned,
    write_partitioned,
)
from civicflow.sources.tables import read_table


def _meters(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "meter_readings")


def ward_energy_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per ward and 15-minute window over all stored readings."""
    return E.ward_energy_summary(_meters(spark, base_dir))


WARD_ENERGY_SUMMARY_SQL = """
WITH m AS (
  SELECT ward_id, kwh_reading, power_factor, voltage,
         make_timestamp((epoch_us(event_time) // 900000000) * 900000000) AS ws
  FROM meter_readings WHERE event_time IS NOT NULL)
SELECT ward_id, strftime(ws, '%Y-%m-%d') AS date,
       strftime(ws, '%Y-%m-%d %H:%M:%S') AS window_start,
       strftime(ws + INTERVAL 15 MINUTE, '%Y-%m-%d %H:%M:%S') AS window_end,
       sum(kwh_reading) AS total_kwh_consumed,
       avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage
FROM m GROUP BY ward_id, ws
"""


def tumbling_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each timed meter reading with its epoch-aligned 15-minute window."""
    return E.tumbling_window(_meters(spark, base_dir)).select(
        "seq",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
    )


TUMBLING_WINDOW_SQL = """
SELECT seq,
       make_timestamp((epoch_us(event_time) // 900000000) * 900000000) AS window_start,
       make_timestamp((epoch_us(event_time) // 900000000) * 900000000 + 900000000) AS window_end
FROM meter_readings WHERE event_time IS NOT NULL
"""


def ward_daily_energy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per ward, mean power factor over readings, windows used."""
    return E.ward_daily_energy(_meters(spark, base_dir))


WARD_DAILY_ENERGY_SQL = """
SELECT ward_id, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day,
       sum(kwh_reading) AS total_kwh, avg(power_factor) AS avg_power_factor,
       max(voltage) AS peak_voltage,
       CAST(count(DISTINCT epoch_us(event_time) // 900000000) AS INTEGER) AS windows
FROM meter_readings WHERE event_time IS NOT NULL
GROUP BY ALL
"""


def ward_peak_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per ward and day, the 15-minute window with the highest energy use."""
    return E.ward_peak_window(_meters(spark, base_dir))


WARD_PEAK_WINDOW_SQL = """
WITH w AS (
  SELECT ward_id, make_timestamp((epoch_us(event_time) // 900000000) * 900000000) AS window_start,
         sum(kwh_reading) AS total_kwh_consumed
  FROM meter_readings WHERE event_time IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ward_id, CAST(window_start AS DATE)
                               ORDER BY total_kwh_consumed DESC, window_start) AS rn
  FROM w WHERE total_kwh_consumed IS NOT NULL)
SELECT ward_id, CAST(window_start AS DATE) AS day, window_start, total_kwh_consumed
FROM r WHERE rn = 1
"""


def ward_energy_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ward windows using far more energy than the ward usually does."""
    return E.ward_energy_anomalies(_meters(spark, base_dir))


WARD_ENERGY_ANOMALIES_SQL = """
WITH m AS (
  SELECT ward_id, kwh_reading,
         make_timestamp((epoch_us(event_time) // 900000000) * 900000000) AS window_start
  FROM meter_readings WHERE event_time IS NOT NULL),
w AS (
  SELECT ward_id, window_start, sum(kwh_reading) AS total_kwh_consumed
  FROM m GROUP BY ward_id, window_start HAVING sum(kwh_reading) IS NOT NULL),
s AS (
  SELECT *, avg(total_kwh_consumed) OVER (PARTITION BY ward_id) AS ward_mean_kwh,
         stddev_samp(total_kwh_consumed) OVER (PARTITION BY ward_id) AS ward_stddev_kwh
  FROM w)
SELECT *, (total_kwh_consumed - ward_mean_kwh) / ward_stddev_kwh AS z_score
FROM s WHERE ward_stddev_kwh > 0 AND (total_kwh_consumed - ward_mean_kwh) / ward_stddev_kwh > 3
"""


def meter_daily_consumption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Energy per meter and day."""
    return E.meter_daily_consumption(_meters(spark, base_dir))


METER_DAILY_CONSUMPTION_SQL = """
SELECT meter_id, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day,
       sum(kwh_reading) AS kwh, count(*) AS readings,
       CAST(count(DISTINCT ward_id) AS INTEGER) AS wards
FROM meter_readings WHERE event_time IS NOT NULL GROUP BY ALL
"""


def top_meters_per_ward(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten meters using the most energy in each ward."""
    return E.top_meters_per_ward(_meters(spark, base_dir), 10)


TOP_METERS_PER_WARD_SQL = """
WITH p AS (
  SELECT ward_id, meter_id, sum(kwh_reading) AS kwh FROM meter_readings
  WHERE ward_id IS NOT NULL AND meter_id IS NOT NULL GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY ward_id ORDER BY kwh DESC, meter_id) AS rank
  FROM p WHERE kwh IS NOT NULL)
SELECT ward_id, CAST(rank AS INTEGER) AS rank, meter_id, kwh FROM r WHERE rank <= 10
"""


def ward_meter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct reporting meters per ward and 15-minute window."""
    return E.ward_meter_counts(_meters(spark, base_dir))


WARD_METER_COUNTS_SQL = """
SELECT ward_id, make_timestamp((epoch_us(event_time) // 900000000) * 900000000) AS window_start,
       count(DISTINCT meter_id) AS meters, count(*) AS readings
FROM meter_readings WHERE event_time IS NOT NULL GROUP BY ALL
"""


def approx_ward_meter_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct reporting meters per ward and day."""
    return E.approx_ward_meter_counts(_meters(spark, base_dir))


def ward_kwh_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of per-reading kWh."""
    return E.ward_kwh_quantiles(_meters(spark, base_dir))


def dedup_meter_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meter readings with repeated deliveries removed (first copy kept)."""
    return E.dedup_meter_readings(_meters(spark, base_dir))


DEDUP_METER_READINGS_SQL = """
SELECT min(seq) AS seq, meter_id, ward_id, kwh_reading, voltage, power_factor, event_time,
       arg_min(arrived_at, seq) AS arrived_at
FROM meter_readings
GROUP BY meter_id, ward_id, kwh_reading, voltage, power_factor, event_time
"""


def _revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "summary_revisions")


def upsert_latest(
    spark: SparkSession, current_path: str | None, revisions: DataFrame, out_path: str
) -> DataFrame:
    """Merges revisions into the current summary table and writes the new
    version to ``out_path``. The merge keeps the highest batch_id per ward
    window, so merging the same or a replayed changelog again changes
    nothing. Each version is written to a new location, never over the one
    being read."""
    merged = revisions.select(*S.REVISION_SCHEMA.fieldNames())
    if current_path is not None:
        merged = merged.unionByName(spark.read.schema(S.REVISION_SCHEMA).parquet(current_path))
    E.latest_revisions(merged).write.mode("errorifexists").parquet(out_path)
    return spark.read.schema(S.REVISION_SCHEMA).parquet(out_path)


def summary_changelog_compaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current summary table: the latest revision of each ward window,
    merged from the appended changelog into a new table version."""
    out = new_run_dir(spark, "summary-current")
    return upsert_latest(spark, None, _revisions(spark, base_dir), out)


SUMMARY_CHANGELOG_COMPACTION_SQL = """
SELECT DISTINCT ON (ward_id, window_start)
       ward_id, date, window_start, window_end, total_kwh_consumed,
       avg_power_factor, peak_voltage, batch_id
FROM summary_revisions ORDER BY ward_id, window_start, batch_id DESC
"""


def ward_summary_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored summary revision published as a keyed JSON message and
    decoded from the feed again, as a subscriber sees it."""
    out = new_run_dir(spark, "revision-feed")
    publish_messages(E.summary_messages(_revisions(spark, base_dir), S.REVISION_SCHEMA.fieldNames()), "ward_energy_summary", path=out)
    return E.decoded_summaries(read_messages(spark, out, "ward_energy_summary"))


WARD_SUMMARY_ROUNDTRIP_SQL = """
SELECT ward_id AS msg_key, ward_id, date, window_start, window_end, total_kwh_consumed,
       avg_power_factor, peak_voltage, batch_id
FROM summary_revisions
"""


def ward_meter_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Meters installed in each ward and day against meters that report."""
    return E.ward_meter_coverage(_meters(spark, base_dir), read_table(spark, base_dir, "meter_installs"))


WARD_METER_COVERAGE_SQL = """
WITH r AS (
  SELECT DISTINCT ward_id, meter_id, CAST(make_timestamp(epoch_us(event_time)) AS DATE) AS day
  FROM meter_readings WHERE event_time IS NOT NULL),
i AS (
  SELECT DISTINCT m.ward_id, m.meter_id, d.day
  FROM meter_installs m JOIN (SELECT DISTINCT day FROM r) d
    ON m.installed_on <= d.day AND (m.removed_on IS NULL OR m.removed_on >= d.day)
  WHERE m.ward_id IS NOT NULL AND m.meter_id IS NOT NULL)
SELECT ward_id, day, count(i.meter_id) AS installed, count(r.meter_id) AS reporting,
       count(*) FILTER (WHERE r.meter_id IS NULL) AS silent,
       count(*) FILTER (WHERE i.meter_id IS NULL) AS unregistered
FROM i FULL JOIN (SELECT * FROM r WHERE ward_id IS NOT NULL AND meter_id IS NOT NULL) r
  USING (ward_id, meter_id, day)
GROUP BY ward_id, day
"""


def latest_summary_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily ward totals counting only each window's latest revision."""
    return E.daily_from_latest(E.latest_revisions(_revisions(spark, base_dir)))


LATEST_SUMMARY_DAILY_SQL = """
WITH cur AS (""" + SUMMARY_CHANGELOG_COMPACTION_SQL + """)
SELECT ward_id, date, sum(total_kwh_consumed) AS total_kwh, max(peak_voltage) AS peak_voltage,
       count(*) AS windows
FROM cur GROUP BY ward_id, date
"""


def write_ward_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Appends the ward summary to files partitioned by ward then date and
    returns what reading the location back gives."""
    out = new_run_dir(spark, "ward-summary")
    write_partitioned(ward_energy_summary(spark, base_dir), out, ("ward_id", "date"))
    return read_partitioned(spark, out, S.SUMMARY_SCHEMA)


def publish_ward_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publishes the ward summary to the summary feed, keyed by ward, and
    returns the published messages as read back from the feed."""
    out = new_run_dir(spark, "summary-feed")
    messages = E.summary_messages(ward_energy_summary(spark, base_dir))
    publish_messages(messages, "ward_energy_summary", path=out)
    return read_messages(spark, out, "ward_energy_summary").select(
        F.col("key").alias("msg_key"), "value"
    )
