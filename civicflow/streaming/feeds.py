"""Live inbound feeds: topic scans, continuous validation and routing,
dead-letter counts and subscriber fan-out.

Every function here maps a streaming DataFrame to a streaming DataFrame (or
starts queries on one) with the same operators the batch jobs use, so a
stored table and a live feed give the same answers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicflow.operators import ingest as G
from civicflow.streaming.sinks import start_append


def record_id(topic: Column, partition: Column, offset: Column) -> Column:
    """One number for a record's place in Kafka; see :func:`kafka_stream`."""
    return F.shiftleft(F.pmod(F.xxhash64(topic), F.lit(1 << 12)), 51) + F.shiftleft(partition.cast("long"), 40) + offset


def kafka_stream(
    spark: SparkSession,
    topics: str,
    servers: str,
    starting: str = "latest",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Records of ``topics`` (comma-separated) from Kafka as the inbound
    frame ``(record_id, topic, value, received_at)``.

    The record id names topic, partition and offset in one number, so it doesn't
    repeat over partitions and topics, and it rises with the offset within a
    partition: a 12-bit hash of the topic, 11 bits for the partition, 40 for the
    offset."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting)
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        record_id(F.col("topic"), F.col("partition"), F.col("offset")).alias("record_id"),
        "topic",
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("received_at"),
    )


def topic_stream(messages: DataFrame, topic: str) -> DataFrame:
    """The records of one topic, unchanged (exact topic match)."""
    return messages.where(F.col("topic") == F.lit(topic)).select("record_id", "value", "received_at")


def route_stream(messages: DataFrame) -> DataFrame:
    """Validated, keyed and routed records as the outbound message frame."""
    return G.routed_frame(G.route_records(messages))


def dlq_counts_stream(messages: DataFrame) -> DataFrame:
    """Running reject counts per original topic and reason."""
    return G.dlq_reason_counts(G.route_records(messages))


def fan_out(
    subscribers: Mapping[str, tuple[DataFrame, str, str, dict[str, object]]],
    columns: tuple[str, ...],
) -> list[StreamingQuery]:
    """Gives every subscriber every record of its feed. Like a consumer
    group, each subscriber reads the feed itself and is its own query with
    its own checkpoint (its progress), source limits and trigger (its pace),
    so a slow or restarting subscriber never holds back another.
    ``subscribers`` maps a name to (feed stream, output path, checkpoint,
    trigger)."""
    queries = []
    for name, (stream, path, checkpoint, trigger) in subscribers.items():
        tagged = stream.select(F.lit(name).alias("subscriber"), *columns)
        queries.append(start_append(tagged, path, checkpoint, trigger, name=f"fan-out-{name.lower()}"))
    return queries
