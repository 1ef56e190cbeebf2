"""Ingestion: decode, key, validate and route inbound feed records.

Every inbound record goes to exactly one place: its own topic when clean, or
the dead-letter queue (``dlq``) with its reasons. The rules run on parsed JSON
fields, with an explicit null treated the same as an absent field. All of it
is one narrow projection over the message frame (no shuffle), so it runs the
same on a stored table and on a live stream.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from civicflow import schemas as S
from civicflow.functions.timefmt import parse_iso_instant

# Validation limits: AQI range and the city's coordinate box, all inclusive.
AQI_MIN, AQI_MAX = 0.0, 500.0
LAT_RANGE = (12.0, 14.0)
LON_RANGE = (76.0, 78.0)

# Fields the router needs, read as text: a string-typed field accepts any JSON
# token, and numbers keep their JSON form.
_ROUTING_FIELDS = ("route_id", "sensor_id", "ward_id", "junction_id", "aqi", "lat", "lon", "timestamp")
_ROUTING_SCHEMA = StructType([StructField(n, StringType(), True) for n in _ROUTING_FIELDS])
_END_MARK = "_end"


def _empty_reasons() -> Column:
    return F.array().cast(S.REASONS_TYPE)


def _reason(name: str) -> Column:
    return F.array(F.lit(name))


def parse_envelope(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Adds ``j`` (the routing fields as text) and ``is_object``.

    ``is_object`` is false when the value is not a JSON object: truncated or
    invalid text, text after the object, an empty string, or a JSON array,
    string, number or null.
    """
    return _parsed(messages, _ROUTING_SCHEMA, value_col)


def _parsed(messages: DataFrame, schema: StructType, value_col: str = "value") -> DataFrame:
    """Adds ``j``, the value's fields by ``schema``, and ``is_object``.

    A JSON parser stops at the end of an object and ignores what follows. So
    the value is parsed as the first of two elements of an array, and the second
    holds the value's own hash. Anything but one whole object breaks the array,
    changes the number of elements or ends the array before the hash.
    """
    value = F.col(value_col)
    digest = F.xxhash64(value).cast("string")
    both = F.concat(F.lit("["), value, F.lit(f',{{"{_END_MARK}":"'), digest, F.lit('"}]'))
    marked = StructType([*schema.fields, StructField(_END_MARK, StringType(), True)])
    whole = (F.size("_both") == 2) & F.get("_both", F.lit(0)).isNotNull() & (F.get("_both", F.lit(1))[_END_MARK] == digest)
    return (
        messages.withColumn("_both", F.from_json(both, ArrayType(marked), {"allowSingleQuotes": "false"}))
        .withColumn("is_object", F.coalesce(whole, F.lit(False)))
        .withColumn("j", F.when(F.col("is_object"), F.get("_both", F.lit(0))))
        .drop("_both")
    )


def key_expr(topic: Column, j: Column, is_object: Column) -> Column:
    """Message key: the topic's key field as text, else ``UNKNOWN``."""
    expr = None
    for t, field in S.TOPIC_KEY_FIELD.items():
        cond = topic == t
        expr = F.when(cond, j[field]) if expr is None else expr.when(cond, j[field])
    return F.when(is_object, F.coalesce(expr, F.lit(S.UNKNOWN_KEY))).otherwise(
        F.lit(S.UNKNOWN_KEY)
    )


def air_reasons(aqi: Column, aqi_max: float = AQI_MAX) -> Column:
    """[MISSING_AQI_VALUE] for null, [AQI_OUT_OF_BOUNDS] outside [0, ``aqi_max``].

    NaN passes: Spark orders NaN above every number, so it is excluded
    explicitly from the range test."""
    out_of_bounds = ~F.isnan(aqi) & ((aqi < AQI_MIN) | (aqi > aqi_max))
    return (
        F.when(aqi.isNull(), _reason(S.MISSING_AQI_VALUE))
        .when(out_of_bounds, _reason(S.AQI_OUT_OF_BOUNDS))
        .otherwise(_empty_reasons())
    )


def gps_reasons(lat: Column, lon: Column) -> Column:
    """[MALFORMED_GEOSPATIAL_COORDINATES] for a missing coordinate or a point
    outside the city box (bounds inclusive)."""
    inside = lat.between(*LAT_RANGE) & lon.between(*LON_RANGE)
    ok = F.coalesce(inside, F.lit(False))
    return F.when(ok, _empty_reasons()).otherwise(
        _reason(S.MALFORMED_GEOSPATIAL_COORDINATES)
    )


def validate_air_quality(air: DataFrame, aqi_col: str = "aqi") -> DataFrame:
    """Adds ``error_reasons`` to decoded air-quality readings."""
    return air.withColumn("error_reasons", air_reasons(F.col(aqi_col)))


def validate_bus_gps(fixes: DataFrame) -> DataFrame:
    """Adds ``error_reasons`` to decoded bus fixes."""
    return fixes.withColumn("error_reasons", gps_reasons(F.col("lat"), F.col("lon")))


def reasons_expr(topic: Column, j: Column, is_object: Column, aqi_max: float = AQI_MAX) -> Column:
    """At most one reason per record, by its topic's rules."""
    aqi = F.btrim(j["aqi"], F.lit('"')).try_cast("double")  # NaN is kept as text in quotes
    lat = j["lat"].try_cast("double")
    lon = j["lon"].try_cast("double")
    return (
        F.when(~is_object, _reason(S.MALFORMED_JSON))
        .when(topic == "air_quality", air_reasons(aqi, aqi_max))
        .when(topic == "bus_gps", gps_reasons(lat, lon))
        .otherwise(_empty_reasons())
    )


def route_records(messages: DataFrame, aqi_max: float = AQI_MAX) -> DataFrame:
    """Validates, keys and routes every record in one pass. Air-quality readings
    pass up to ``aqi_max``.

    Adds ``msg_key``, ``error_reasons``, ``destination`` (the topic, or ``dlq``
    when a reason applies), ``is_valid`` and ``event_time`` (from the value's
    ``timestamp``). Keeps every input column, so clean records can be
    forwarded unchanged.
    """
    env = parse_envelope(messages)
    topic, j, is_obj = F.col("topic"), F.col("j"), F.col("is_object")
    reasons = reasons_expr(topic, j, is_obj, aqi_max)
    return (
        env.withColumn("msg_key", key_expr(topic, j, is_obj))
        .withColumn("error_reasons", reasons)
        .withColumn("is_valid", F.size("error_reasons") == 0)
        .withColumn(
            "destination",
            F.when(F.col("is_valid"), topic).otherwise(F.lit(S.DLQ_TOPIC)),
        )
        .withColumn(
            "event_time",
            F.when(is_obj, parse_iso_instant(j["timestamp"])),
        )
        .drop("j")
    )


def partition_key(messages: DataFrame) -> DataFrame:
    """Adds ``msg_key``: the key field of the record's topic, as text."""
    env = parse_envelope(messages)
    return env.withColumn(
        "msg_key", key_expr(F.col("topic"), F.col("j"), F.col("is_object"))
    ).drop("j", "is_object")


def with_event_time(messages: DataFrame) -> DataFrame:
    """Adds ``event_time`` parsed from the value's ISO-8601 ``timestamp``."""
    env = parse_envelope(messages)
    return env.withColumn(
        "event_time",
        F.when(F.col("is_object"), parse_iso_instant(F.col("j.timestamp"))),
    ).drop("j", "is_object")


def dead_letters(routed: DataFrame, now: Column | None = None) -> DataFrame:
    """The dead-letter records of a routed frame.

    Each reject keeps its message key and wraps its original topic, its
    payload (the inbound value unchanged, so every field, null and unknown
    field survives; malformed text stays as it came), its reasons and the
    failure time (wall clock unless ``now`` is given).
    """
    failed_at = now if now is not None else F.current_timestamp()
    return routed.where(~F.col("is_valid")).select(
        "record_id",
        F.col("topic").alias("original_topic"),
        "msg_key",
        F.col("value").alias("payload"),
        "error_reasons",
        failed_at.alias("failed_at"),
    )


def dlq_message_value(dlq: DataFrame) -> Column:
    """The dead-letter message as JSON text.

    The payload is nested as an object when it is one: its raw text is
    spliced in, so its bytes and null fields survive (``to_json`` would quote
    it). A malformed payload is written as a JSON string.
    """
    malformed = F.array_contains("error_reasons", S.MALFORMED_JSON)
    # to_json(named_struct('p', x)) is {"p":"..."}; the slice keeps "...".
    as_string = F.expr(
        "substr(to_json(named_struct('p', payload)), 6, "
        "length(to_json(named_struct('p', payload))) - 6)"
    )
    payload_json = F.when(malformed, as_string).otherwise(F.col("payload"))
    rest = F.to_json(
        F.struct(
            "original_topic",
            "error_reasons",
            F.date_format("failed_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx").alias("failed_at"),
        ),
        {"ignoreNullFields": "false"},
    )
    return F.concat(
        F.lit('{"payload":'), payload_json, F.lit(","), rest.substr(F.lit(2), F.length(rest))
    )


def malformed_json(messages: DataFrame) -> DataFrame:
    """Records whose value is not a JSON object, of any topic."""
    env = parse_envelope(messages)
    return env.where(~F.col("is_object")).drop("j", "is_object")


def dispatch_topics(
    messages: DataFrame,
    topics: Iterable[str] = ("air_quality", "traffic_signals", "bus_gps"),
) -> DataFrame:
    """Records of the subscribed topics, each tagged with its feed. The topic
    list is a literal set, so a Parquet or Kafka scan can prune on it."""
    topics = list(topics)
    return messages.where(F.col("topic").isin(topics)).withColumn("feed", F.col("topic"))


def decode_messages(messages: DataFrame, topic: str) -> DataFrame:
    """Flat typed columns of one topic's JSON records, plus ``raw``.

    Fields that are absent, null or of the wrong JSON type are null while the
    rest of the row survives; a value that is not an object gives all nulls.
    """
    schema = S.FEED_SCHEMAS[topic]
    return _parsed(messages.where(F.col("topic") == topic), schema).select(
        "record_id",
        *[F.col("j")[f.name].alias(f.name) for f in schema.fields],
        F.col("value").alias("raw"),
    )


def readings(messages: DataFrame, topic: str) -> DataFrame:
    """One topic's records in the shape of its stored readings, so that the
    detectors and the ward summary take a raw message stream as they take a
    table: ``seq`` is the record id, ``arrived_at`` the time of receipt and
    ``event_time`` the record's own time. ``raw`` is the message as it came.
    Text that is not a JSON object is no reading and is left out.
    """
    schema = S.FEED_SCHEMAS[topic]
    return _parsed(messages.where(F.col("topic") == topic), schema).where("is_object").select(
        F.col("record_id").alias("seq"),
        *[F.col("j")[f.name].alias(f.name) for f in schema.fields if f.name != "timestamp"],
        parse_iso_instant(F.col("j.timestamp")).alias("event_time"),
        F.col("received_at").alias("arrived_at"),
        F.col("value").alias("raw"),
    )


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Records that repeat an earlier record byte for byte (topic and value).

    The grouping aggregate combines map-side, and only groups with more than
    one member survive it (a small fraction under at-least-once delivery).
    Those are joined back on a 64-bit fingerprint, with the text compared
    again, so a fingerprint collision can never pair two different records
    and the join key stays fixed-size. Adaptive execution broadcasts the
    repeated groups when they turn out small.
    """
    repeated = (
        messages.groupBy("topic", "value")
        .agg(F.min("record_id").alias("first_record_id"), F.count("*").alias("n"))
        .where(F.col("n") > 1)
        .select(
            F.xxhash64("topic", "value").alias("fp"),
            F.col("topic").alias("r_topic"),
            F.col("value").alias("r_value"),
            "first_record_id",
        )
    )
    keyed = messages.select(
        "record_id", "topic", "value", F.xxhash64("topic", "value").alias("fp")
    )
    joined = keyed.join(repeated, "fp").where(
        (F.col("topic") == F.col("r_topic")) & (F.col("value") == F.col("r_value"))
    )
    return joined.where(F.col("record_id") > F.col("first_record_id")).select(
        "record_id", "first_record_id", "topic"
    )


def publish_routed(routed: DataFrame, path: str) -> None:
    """Writes every routed record to its destination feed in one pass: clean
    records unchanged to their own topic, rejects to the dead-letter topic,
    each keyed by its message key. The file transport keeps one folder per
    destination (``destination=<topic>``); the record id, topic and reasons
    travel along so the routing can be audited."""
    routed_frame(routed).write.mode("append").partitionBy("destination").parquet(path)


def routed_frame(routed: DataFrame) -> DataFrame:
    """The message frame of routed records: clean ones carry their value
    unchanged, rejects the dead-letter envelope; works on streams too."""
    wrapped = routed.select(
        "*",
        F.col("topic").alias("original_topic"),
        F.col("value").alias("payload"),
        F.current_timestamp().alias("failed_at"),
    )
    value = F.when(F.col("is_valid"), F.col("value")).otherwise(dlq_message_value(wrapped))
    return wrapped.select(
        "record_id",
        "topic",
        F.col("msg_key").alias("key"),
        value.alias("value"),
        "error_reasons",
        "destination",
    )


def read_routed(spark, path: str) -> DataFrame:
    """Reads back the routed feeds written by :func:`publish_routed`."""
    schema = (
        "record_id BIGINT, topic STRING, key STRING, value STRING, "
        "error_reasons ARRAY<STRING>, destination STRING"
    )
    return spark.read.schema(schema).parquet(path).withColumnRenamed("key", "msg_key")


# What the envelope holds behind the payload; only the payload's end can be mistaken for it.
_ENVELOPE = r'(?s)^\{"payload":(.*),"original_topic":.*?,"error_reasons":\[.*?\],"failed_at":"[^"]*"\}$'


def dead_letter_payload(value: Column) -> Column:
    """The inbound value that a dead-letter message wraps, as it came: the text
    of the nested object, or the string that a malformed value is kept as."""
    nested = F.regexp_extract(value, _ENVELOPE, 1)
    text = F.from_json(F.concat(F.lit('{"p":'), nested, F.lit("}")), "p STRING")["p"]
    return F.when(nested.startswith('"'), text).otherwise(nested)


def replay_dead_letters(spark: SparkSession, feeds: str, replayed: str, aqi_max: float = AQI_MAX) -> DataFrame:
    """Judges the dead letters of the feeds below ``feeds`` again, with another
    upper AQI limit, and publishes those that pass now to their own feeds.

    Recovered records go below ``replayed``, one folder per feed as in
    :func:`publish_routed`, with their payload unchanged and under their old key.
    That table is also the ledger of what has been sent: a record in it is not sent
    again, however often the replay runs. Publishing and noting it is one commit, so
    no crash falls between them.

    Returns one row per dead letter: ``record_id``, ``original_topic``,
    ``msg_key``, ``destination`` (its feed, or ``dlq``) and ``error_reasons``.
    """
    letters = read_routed(spark, feeds).where(F.col("destination") == S.DLQ_TOPIC)
    inbound = letters.select("record_id", "topic", F.col("msg_key").alias("old_key"), dead_letter_payload(F.col("value")).alias("value"))
    judged = route_records(inbound, aqi_max).withColumn("msg_key", F.col("old_key"))
    passed = judged.where("is_valid")
    # The ledger is only there after a first replay.
    routed_frame(passed.limit(0)).write.mode("append").partitionBy("destination").parquet(replayed)
    sent = read_routed(spark, replayed).select("record_id")
    publish_routed(passed.join(sent, "record_id", "left_anti"), replayed)
    return judged.select("record_id", F.col("topic").alias("original_topic"), "msg_key", "destination", "error_reasons")


def dlq_reason_counts(routed: DataFrame, by_day: bool = False) -> DataFrame:
    """Rejects per original topic and reason (and arrival day)."""
    keys = [F.col("topic").alias("original_topic"), F.col("error_reasons")[0].alias("reason")]
    if by_day:
        keys.append(F.to_date("received_at").alias("day"))
    return routed.where(~F.col("is_valid")).groupBy(*keys).agg(F.count(F.lit(1)).alias("rejects"))
