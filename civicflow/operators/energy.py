"""Ward energy analytics over smart-meter readings.

The 15-minute ward summary is the central table: per ward and epoch-aligned
window, the energy used (sum of per-reading kWh, negatives included), the
unweighted mean power factor and the peak voltage. Readings with no event time
join no window. Every aggregate here is algebraic or sketch-based, so Spark
combines it map-side before the shuffle, and hot wards or chatty meters are
reduced to one partial row per task before they move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow import schemas as S
from civicflow.functions.timefmt import window_labels

WINDOW_WIDTH = "15 minutes"


def tumbling_window(meters: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Adds ``window`` (start inclusive, end exclusive, epoch-aligned, UTC);
    rows with a null event time are dropped, as no window can hold them."""
    return meters.where(F.col("event_time").isNotNull()).withColumn(
        "window", F.window("event_time", width)
    )


def window_totals(meters: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """Per (ward_id, window): kWh sum, power-factor sum and count, peak
    voltage and row count. The mergeable partial behind every ward rollup."""
    return (
        tumbling_window(meters, width)
        .groupBy("ward_id", "window")
        .agg(
            F.sum("kwh_reading").alias("total_kwh_consumed"),
            F.sum("power_factor").alias("pf_sum"),
            F.count("power_factor").alias("pf_n"),
            F.max("voltage").alias("peak_voltage"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def summary_columns(totals: DataFrame) -> DataFrame:
    """Labels a totals frame as the published summary record."""
    return totals.select(
        "ward_id",
        *window_labels(F.col("window")),
        F.col("total_kwh_consumed").cast("double").alias("total_kwh_consumed"),
        (F.col("pf_sum") / F.col("pf_n")).alias("avg_power_factor"),
        F.col("peak_voltage").cast("int").alias("peak_voltage"),
    )


def ward_energy_summary(meters: DataFrame, width: str = WINDOW_WIDTH) -> DataFrame:
    """The ward summary: one row per (ward_id, window) with readings."""
    return summary_columns(window_totals(meters, width))


def ward_daily_energy(meters: DataFrame) -> DataFrame:
    """Daily ward energy rolled up from the window totals: the mean power
    factor is over readings (sum / count), and ``windows`` counts windows
    with readings, so the second aggregate only sees one row per window."""
    totals = window_totals(meters)
    return (
        totals.groupBy("ward_id", F.to_date(F.col("window.start")).alias("day"))
        .agg(
            F.sum("total_kwh_consumed").alias("total_kwh"),
            (F.sum("pf_sum") / F.sum("pf_n")).alias("avg_power_factor"),
            F.max("peak_voltage").alias("peak_voltage"),
            F.count(F.lit(1)).cast("int").alias("windows"),
        )
    )


def ward_peak_window(meters: DataFrame) -> DataFrame:
    """Per ward and day, the window with the largest total; ties go to the
    earliest start. A max over (total, -start) is a plain aggregate, so no
    sort of the day's windows is needed."""
    totals = window_totals(meters).where(F.col("total_kwh_consumed").isNotNull())
    best = F.max(
        F.struct(
            F.col("total_kwh_consumed").alias("t"),
            (-F.unix_micros(F.col("window.start"))).alias("neg_start"),
            F.col("window.start").alias("start"),
        )
    )
    return (
        totals.groupBy("ward_id", F.to_date(F.col("window.start")).alias("day"))
        .agg(best.alias("b"))
        .select(
            "ward_id",
            "day",
            F.col("b.start").alias("window_start"),
            F.col("b.t").alias("total_kwh_consumed"),
        )
    )


ANOMALY_Z = 3.0


def ward_energy_anomalies(meters: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """15-minute windows whose total kWh lies more than ``z`` sample standard
    deviations above their ward's mean window total over the whole period.

    The ward statistics are taken over the window totals, not the readings,
    so a ward holds one row per window with readings (bounded by the period,
    never by the reading volume) when the statistics are attached."""
    totals = window_totals(meters).where(
        F.col("total_kwh_consumed").isNotNull() & ~F.isnan("total_kwh_consumed")
    )
    ward = Window.partitionBy("ward_id")
    scored = totals.select(
        "ward_id",
        F.col("window.start").alias("window_start"),
        "total_kwh_consumed",
        F.avg("total_kwh_consumed").over(ward).alias("ward_mean_kwh"),
        F.stddev_samp("total_kwh_consumed").over(ward).alias("ward_stddev_kwh"),
    ).withColumn(
        "z_score",
        (F.col("total_kwh_consumed") - F.col("ward_mean_kwh")) / F.col("ward_stddev_kwh"),
    )
    return scored.where((F.col("ward_stddev_kwh") > 0) & (F.col("z_score") > F.lit(z)))


def meter_daily_consumption(meters: DataFrame) -> DataFrame:
    """Energy per meter and UTC day of event time, with the number of
    distinct wards the meter reported under."""
    return (
        meters.where(F.col("event_time").isNotNull())
        .groupBy("meter_id", F.to_date("event_time").alias("day"))
        .agg(
            F.sum("kwh_reading").alias("kwh"),
            F.count(F.lit(1)).alias("readings"),
            F.countDistinct("ward_id").cast("int").alias("wards"),
        )
    )


def top_meters_per_ward(meters: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` meters with the most energy per ward (ties by meter id).

    The ranking window runs over one row per (ward, meter) after the
    aggregate, so its partitions are bounded by meters per ward, not by
    readings."""
    per_meter = (
        meters.where(F.col("ward_id").isNotNull() & F.col("meter_id").isNotNull())
        .groupBy("ward_id", "meter_id")
        .agg(F.sum("kwh_reading").alias("kwh"))
        .where(F.col("kwh").isNotNull())
    )
    w = Window.partitionBy("ward_id").orderBy(F.col("kwh").desc(), F.col("meter_id"))
    return (
        per_meter.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("ward_id", F.col("rank").cast("int").alias("rank"), "meter_id", "kwh")
    )


def ward_meter_counts(meters: DataFrame) -> DataFrame:
    """Exact distinct reporting meters and readings per ward and window."""
    return (
        tumbling_window(meters)
        .groupBy("ward_id", F.col("window.start").alias("window_start"))
        .agg(
            F.countDistinct("meter_id").alias("meters"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def approx_ward_meter_counts(meters: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct reporting meters per ward and day from a HyperLogLog++
    sketch (relative error ``rsd``; small counts are near exact), with the
    exact reading count. Sketches merge map-side, so no meter id is shuffled."""
    return (
        meters.where(F.col("event_time").isNotNull() & F.col("meter_id").isNotNull())
        .groupBy("ward_id", F.to_date("event_time").alias("day"))
        .agg(
            F.approx_count_distinct("meter_id", rsd).alias("meters"),
            F.count(F.lit(1)).alias("readings"),
        )
    )


def ward_kwh_quantiles(meters: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of per-reading kWh per ward
    and day (rank error at most n / ``accuracy``), plus the exact count."""
    q = F.percentile_approx("kwh_reading", [0.5, 0.95], accuracy)
    return (
        meters.where(F.col("event_time").isNotNull() & F.col("kwh_reading").isNotNull())
        .groupBy("ward_id", F.to_date("event_time").alias("day"))
        .agg(q.alias("q"), F.count(F.lit(1)).alias("readings"))
        .select(
            "ward_id",
            "day",
            F.col("q")[0].alias("p50_kwh"),
            F.col("q")[1].alias("p95_kwh"),
            "readings",
        )
    )


READING_IDENTITY = ("meter_id", "ward_id", "kwh_reading", "voltage", "power_factor", "event_time")


def dedup_meter_readings(meters: DataFrame) -> DataFrame:
    """Drops repeated deliveries of one reading, keeping the first delivered
    copy (smallest ``seq``). Copies agree on every reading field, nulls
    equal. A min over (seq, arrived_at) is an aggregate, so repeats collapse
    map-side and a chatty meter never gathers in one sort."""
    first = F.min(F.struct("seq", "arrived_at")).alias("first")
    return (
        meters.groupBy(*READING_IDENTITY)
        .agg(first)
        .select(
            F.col("first.seq").alias("seq"),
            *READING_IDENTITY,
            F.col("first.arrived_at").alias("arrived_at"),
        )
    )


SUMMARY_VALUE_FIELDS = (
    "date", "window_end", "total_kwh_consumed", "avg_power_factor", "peak_voltage",
)


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The current summary: per (ward_id, window_start) the revision with the
    highest batch_id. Rows sharing a batch id for a window are copies of one
    retried write, so the max over (batch_id, fields) is deterministic and
    replaying any batch leaves the result unchanged."""
    latest = F.max(F.struct("batch_id", *SUMMARY_VALUE_FIELDS)).alias("r")
    return (
        revisions.groupBy("ward_id", "window_start")
        .agg(latest)
        .select(
            "ward_id",
            F.col("r.date").alias("date"),
            "window_start",
            F.col("r.window_end").alias("window_end"),
            F.col("r.total_kwh_consumed").alias("total_kwh_consumed"),
            F.col("r.avg_power_factor").alias("avg_power_factor"),
            F.col("r.peak_voltage").alias("peak_voltage"),
            F.col("r.batch_id").alias("batch_id"),
        )
    )


def daily_from_latest(current: DataFrame) -> DataFrame:
    """Daily ward totals from the current (latest-revision) summary."""
    return current.groupBy("ward_id", "date").agg(
        F.sum("total_kwh_consumed").alias("total_kwh"),
        F.max("peak_voltage").alias("peak_voltage"),
        F.count(F.lit(1)).alias("windows"),
    )


def summary_messages(summary: DataFrame, fields: Sequence[str] = tuple(S.SUMMARY_SCHEMA.fieldNames())) -> DataFrame:
    """The summary as bus messages: key ward_id, value a JSON object of the
    record's ``fields`` with null fields left out."""
    return summary.select(
        F.col("ward_id").alias("msg_key"),
        F.to_json(F.struct(*fields)).alias("value"),
    )


def decoded_summaries(messages: DataFrame) -> DataFrame:
    """Summary revisions from messages (``key``, JSON ``value``), with the key
    as ``msg_key``. Numbers come back exactly; NaN and infinities travel as text."""
    record = F.from_json("value", S.REVISION_SCHEMA)
    return messages.select(F.col("key").alias("msg_key"), record.alias("r")).select("msg_key", "r.*")


def late_corrections(meters: DataFrame) -> DataFrame:
    """Complete totals of the ward windows that readings came too late for.

    ``meters`` carries the ``status`` of each reading. One aggregation gives both
    the summary over all of a window's readings and what the dropped ones hold:
    ``missed_readings`` and ``missed_kwh``."""
    dropped = F.col("status") == "dropped"
    totals = (
        tumbling_window(meters)
        .groupBy("ward_id", "window")
        .agg(
            F.sum("kwh_reading").alias("total_kwh_consumed"),
            F.sum("power_factor").alias("pf_sum"),
            F.count("power_factor").alias("pf_n"),
            F.max("voltage").alias("peak_voltage"),
            F.count(F.when(dropped, 1)).alias("missed_readings"),
            F.sum(F.when(dropped, F.col("kwh_reading"))).alias("missed_kwh"),
        )
        .where("missed_readings > 0")
    )
    return totals.select(
        "ward_id",
        *window_labels(F.col("window")),
        "missed_readings",
        "missed_kwh",
        "total_kwh_consumed",
        (F.col("pf_sum") / F.col("pf_n")).alias("avg_power_factor"),
        F.col("peak_voltage").cast("int").alias("peak_voltage"),
    )


def ward_meter_coverage(meters: DataFrame, installs: DataFrame) -> DataFrame:
    """Per ward and UTC day with readings anywhere: meters ``installed`` and
    ``reporting`` there, those installed but ``silent`` and those reporting but
    ``unregistered``.

    Installs are spelled out over the days they last, within the period of the
    readings. Each side then says once per ward, day and meter that it is there, and
    one aggregation matches both, so no ward is gathered anywhere."""
    timed = meters.where("event_time IS NOT NULL").select("ward_id", "meter_id", F.to_date("event_time").alias("day"))
    days = timed.select("day").distinct()
    period = days.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    named = "ward_id IS NOT NULL AND meter_id IS NOT NULL"
    first, last = F.greatest("installed_on", "lo"), F.least(F.coalesce("removed_on", "hi"), "hi")
    installed = (
        installs.where(named + " AND installed_on IS NOT NULL")
        .join(F.broadcast(period))  # one row
        .where(first <= last)
        .select("ward_id", "meter_id", F.explode(F.sequence(first, last)).alias("day"))
        .join(days, "day")
    )
    side = lambda df, i, r: df.select("ward_id", "day", "meter_id", F.lit(i).alias("i"), F.lit(r).alias("r"))
    meters_by_day = (
        side(installed, 1, 0)
        .unionByName(side(timed.where(named), 0, 1))
        .groupBy("ward_id", "day", "meter_id")
        .agg(F.max("i").alias("i"), F.max("r").alias("r"))
    )
    count = lambda condition, name: F.count(F.when(F.expr(condition), 1)).alias(name)
    return meters_by_day.groupBy("ward_id", "day").agg(
        count("i = 1", "installed"), count("r = 1", "reporting"), count("r = 0", "silent"), count("i = 0", "unregistered")
    )
