"""Streaming reports over the change topic.

Each micro-batch appends its valid events without keeping any stream state, and
republished copies are resolved when the events are read: an event may arrive
any time after it happened, and the result does not depend on how the topic
was split into micro-batches.  Aggregates of whole partitions run in update
mode into an epoch changelog (see ``sinks``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import epoch_ms_of
from tidemark.streaming import events as ev

LATE_MS = 600_000
EVENT_TIME = "event_time"


def valid_events(messages: DataFrame) -> DataFrame:
    """Valid events with payload identity and publishing delay."""
    parsed = ev.parse(messages)
    rows = parsed.where("valid").select(
        "partition_no", "log_offset", "published_at",
        F.col("image.id").alias("id"), F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"),
        ev.payload_key().alias("_pkey"),
    )
    return rows.withColumn("delay_ms", epoch_ms_of("published_at") - F.col("ts_ms"))


def first_deliveries(events: DataFrame) -> DataFrame:
    """Per distinct payload, the copy with the earliest publish time, then partition and offset."""
    order = F.struct("published_at", "partition_no", "log_offset")
    kept = F.min_by(F.struct("partition_no", "log_offset", "published_at", "id", "op", "ts_ms", "delay_ms"), order)
    return events.groupBy("_pkey").agg(kept.alias("k")).select("k.*")


def window_counts(deliveries: DataFrame, width: str = "30 minutes", max_delay_ms: int = LATE_MS) -> DataFrame:
    """First deliveries per event-time window and op, late ones left out."""
    on_time = deliveries.where(F.col("delay_ms") <= F.lit(max_delay_ms)).withColumn(EVENT_TIME, F.timestamp_millis("ts_ms"))
    g = on_time.groupBy(F.window(EVENT_TIME, width), "op").agg(F.count(F.lit(1)).alias("events"))
    return g.select(F.col("window.start").alias("window_start"), "op", "events")


def partition_health(messages: DataFrame) -> DataFrame:
    """Per topic partition: messages, tombstones, malformed payloads, last offset, worst delay."""
    p = ev.parse(messages)
    delay = F.when(F.col("valid"), epoch_ms_of("published_at") - F.col("env.ts_ms"))
    return p.groupBy("partition_no").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("payload").isNull()).alias("tombstones"),
        F.count_if(F.col("payload").isNotNull() & ~F.col("valid")).alias("malformed"),
        F.max("log_offset").alias("last_offset"),
        F.max(delay).alias("max_delay_ms"),
    )


#: Events published later than this after they happened are left out of the matches.
LATEST_MS = 3_600_000
#: A creation and a deletion match up to this far apart.
QUICK_MS = 86_400_000
#: How far apart in event time the topic's partitions may be read.
DISORDER = "7 days"


def quick_deletes(messages: DataFrame) -> DataFrame:
    """``id, created_ms, deleted_ms, store_id, cashier_id``: creations joined with deletions of the same id within a day.

    A creation is kept as state until no deletion within a day of it can still
    arrive, a deletion until its creation can't.
    """
    events = ev.parse(messages).where("valid").where(
        F.unix_millis("published_at") - F.col("env.ts_ms") <= LATEST_MS).withColumn("happened", F.timestamp_millis("env.ts_ms"))

    def side(op: str, name: str, *more: str) -> DataFrame:
        return events.where(F.col("env.op") == op).select(
            F.col("image.id").alias(f"{name}_id"), F.col("env.ts_ms").alias(f"{name}_ms"), F.col("happened").alias(f"{name}_at"),
            *[F.col(f"image.{c}").alias(c) for c in more]).withWatermark(f"{name}_at", DISORDER)

    span = F.expr(f"deleted_id = created_id and deleted_at >= created_at and deleted_at <= created_at + interval {QUICK_MS // 1000} seconds")
    return side("c", "created", "store_id", "cashier_id").join(side("d", "deleted"), span).select(
        F.col("created_id").alias("id"), "created_ms", "deleted_ms", "store_id", "cashier_id")
