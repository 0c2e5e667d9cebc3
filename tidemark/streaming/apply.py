"""Applying the change stream to the replica.

Events are appended per micro-batch to a stream log (deletes as tombstone
rows) and the replica is resolved from the initial load plus that log: per id,
the row with the greatest version, then ``ts_ms``, the loaded row ranking
lowest and a delete winning remaining ties; ids whose winner is a tombstone are absent.  No stream state is kept:
republished events and replays collapse in the resolution, so arrival order,
duplicates and restarts do not change the result.

Per-store totals are maintained by retraction: for the ids a micro-batch
touches, the old live rows are subtracted and the new ones added, giving a
per-store delta for that micro-batch.  Sums are kept as decimals so that
retractions cancel exactly.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.incremental import conform
from tidemark.operators.state import latest_state, top_per_key
from tidemark.spec import BATCH_COL, VISITS
from tidemark.streaming import events as ev
from tidemark.sources.attempts import latest_per_partition, new_attempt_path
from tidemark.streaming.sinks import EPOCH, latest_per_key, read_epochs, write_epoch

VERSION = "_version"
DELETED = "_deleted"
POINTS_DECIMAL = "decimal(38,10)"

EVENT_LOG_SCHEMA = T.StructType(
    list(VISITS.schema.fields)
    + [T.StructField(VERSION, T.LongType()), T.StructField("ts_ms", T.LongType()),
       T.StructField(DELETED, T.BooleanType()), T.StructField("partition_no", T.IntegerType()),
       T.StructField("log_offset", T.LongType())]
)
DELTA_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()), T.StructField("d_visits", T.LongType()),
    T.StructField("d_points", T.DecimalType(38, 10)), T.StructField("d_points_n", T.LongType()),
])


def initial_load(log: DataFrame) -> DataFrame:
    """The state the stream starts from: run 1 of the log, latest version per id."""
    return latest_state(log.where(F.col(BATCH_COL) == 1)).drop(BATCH_COL)


def _as_log_rows(typed: DataFrame, extra: list[str] = ()) -> DataFrame:
    typed = ev.event_version(typed).withColumn(DELETED, F.col("op") == "d")
    return conform(typed, extra=[VERSION, "ts_ms", DELETED, "partition_no", "log_offset", *extra])


def event_rows(messages: DataFrame) -> DataFrame:
    """Valid events of a micro-batch as stream-log rows (tombstones for deletes)."""
    return _as_log_rows(ev.typed_events(ev.parse(messages)))


KIND = "_kind"


def message_rows(messages: DataFrame) -> DataFrame:
    """Every non-tombstone message of a micro-batch, parsed once and tagged by kind.

    Valid events become stream-log rows (kind ``event``); malformed payloads
    keep their raw text (kind ``malformed``).  Written partitioned by kind,
    both land in one write job per micro-batch.
    """
    parsed = ev.parse(messages).where(F.col("payload").isNotNull())
    typed = parsed.select(
        *[F.col(f"image.{c}").alias(c) for c in ev.IMAGE_COLUMNS if c != "channel"],
        "partition_no", "log_offset", F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"),
        F.when(F.col("valid"), F.lit("event")).otherwise(F.lit("malformed")).alias(KIND),
        F.when(~F.col("valid"), F.col("payload")).alias("payload"),
    )
    return _as_log_rows(typed, extra=[KIND, "payload"])


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """Stream-log rows of every applied micro-batch, with their epoch."""
    return _read_kind(spark, root, "event", EVENT_LOG_SCHEMA)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Malformed payloads of every applied micro-batch, with their offsets and epoch."""
    schema = T.StructType([T.StructField("partition_no", T.IntegerType()), T.StructField("log_offset", T.LongType()),
                           T.StructField("payload", T.StringType())])
    return _read_kind(spark, root, "malformed", schema)


def _read_kind(spark: SparkSession, root: str, kind: str, schema: T.StructType) -> DataFrame:
    rows = read_epochs(spark, root, T.StructType(list(schema.fields) + [T.StructField(KIND, T.StringType())]))
    return rows.where(F.col(KIND) == kind).drop(KIND)


def _candidates(df: DataFrame) -> DataFrame:
    """Rows competing for the current state: loaded rows rank below events."""
    if VERSION in df.columns:
        return df.select(*VISITS.columns, VERSION, "ts_ms", DELETED)
    return df.select(*VISITS.columns, F.col("updated_at").alias(VERSION),
                     F.lit(None).cast("bigint").alias("ts_ms"), F.lit(False).alias(DELETED))


def latest_images(base: DataFrame, event_log: DataFrame) -> DataFrame:
    """Per id, the winning image by version, then ts_ms, then deletes first; tombstones included."""
    both = _candidates(base).unionByName(_candidates(event_log))
    return top_per_key(both, "id", [F.col(VERSION).desc(), F.col("ts_ms").desc_nulls_last(), F.col(DELETED).desc()])


def resolve(initial: DataFrame, event_log: DataFrame) -> DataFrame:
    """The replica after the events: one row per id whose latest is not a delete."""
    return latest_images(initial, event_log).where(~F.col(DELETED)).select(*VISITS.columns)


BASES = "bases"
UPTO = "upto"


def stream_base(spark: SparkSession, root: str, initial: DataFrame) -> tuple[DataFrame, int]:
    """The newest compacted base of a stream log and the last epoch it covers.

    Without a compaction yet, the initial load is the base and covers no epoch.
    """
    bases = latest_per_partition(spark, posixpath.join(root, BASES), UPTO)
    if not bases:
        return initial, -1
    upto = max(bases)
    return spark.read.parquet(bases[upto]), upto


def compact_stream(spark: SparkSession, root: str, initial: DataFrame, log_root: str, upto_epoch: int) -> None:
    """Fold the stream log up to ``upto_epoch`` into a new base.

    Tombstones stay in the base, so a late event older than a delete cannot
    bring the row back.  Later readers take this base plus the epochs after it.
    """
    base, covered = stream_base(spark, root, initial)
    if upto_epoch <= covered:
        return
    events = read_events(spark, log_root).where((F.col(EPOCH) > covered) & (F.col(EPOCH) <= upto_epoch))
    folded = latest_images(base, events.drop(EPOCH))
    folded.write.parquet(new_attempt_path(posixpath.join(root, BASES, f"{UPTO}={int(upto_epoch)}")))


def current_replica(spark: SparkSession, root: str, initial: DataFrame, log_root: str) -> DataFrame:
    """The stream-applied replica: newest base plus every later epoch."""
    base, covered = stream_base(spark, root, initial)
    events = read_events(spark, log_root).where(F.col(EPOCH) > covered).drop(EPOCH)
    return resolve(base, events)


def _store_terms(rows: DataFrame, sign: int) -> DataFrame:
    live = rows.where(F.col("is_deleted") == 0)
    p = F.col("points").cast(POINTS_DECIMAL)
    return live.select("store_id", F.lit(sign).cast("bigint").alias("d_visits"),
                       (p * F.lit(sign)).cast(POINTS_DECIMAL).alias("d_points"),
                       F.when(p.isNotNull(), F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("d_points_n"))


def store_delta(initial: DataFrame, prior_log: DataFrame, batch_events: DataFrame) -> DataFrame:
    """Per-store change of (visits, points) caused by one micro-batch of events."""
    touched = batch_events.select("id").distinct()
    init_t = _candidates(initial).join(touched, "id", "left_semi")
    prior_t = prior_log.join(touched, "id", "left_semi")
    old = resolve(init_t, prior_t)
    new = resolve(init_t, prior_t.unionByName(batch_events))
    terms = _store_terms(new, 1).unionByName(_store_terms(old, -1))
    return terms.groupBy("store_id").agg(
        F.sum("d_visits").alias("d_visits"), F.sum("d_points").cast(POINTS_DECIMAL).alias("d_points"),
        F.sum("d_points_n").alias("d_points_n"))


def store_totals(initial: DataFrame, deltas: DataFrame) -> DataFrame:
    """Per-store visits and points: the initial load's totals plus every delta."""
    base = _store_terms(initial, 1)
    allv = base.unionByName(deltas.select(*[f.name for f in DELTA_SCHEMA.fields]))
    g = allv.groupBy("store_id").agg(F.sum("d_visits").alias("visits"), F.sum("d_points").alias("p"),
                                     F.sum("d_points_n").alias("n"))
    return g.where(F.col("visits") > 0).select(
        "store_id", F.col("visits").cast("bigint"),
        F.when(F.col("n") > 0, F.col("p").cast("double")).alias("total_points"))


def store_sums(state: DataFrame) -> DataFrame:
    """The totals of a resolved state per store, in the columns of a delta."""
    return _store_terms(state, 1).groupBy("store_id").agg(
        F.sum("d_visits").alias("d_visits"), F.sum("d_points").cast(POINTS_DECIMAL).alias("d_points"), F.sum("d_points_n").alias("d_points_n"))


def emit_totals(spark: SparkSession, totals_root: str, delta: DataFrame, epoch_id: int) -> None:
    """Write the new totals of the stores that a micro-batch changed: their last ones plus its delta."""
    before = read_epochs(spark, totals_root, DELTA_SCHEMA).where(F.col(EPOCH) < epoch_id)
    touched = latest_per_key(before.join(delta.select("store_id"), "store_id", "left_semi"), ["store_id"])
    both = touched.select(DELTA_SCHEMA.names).union(delta.select(DELTA_SCHEMA.names)).groupBy("store_id")
    write_epoch(both.agg(*[F.sum(c).cast(DELTA_SCHEMA[c].dataType).alias(c) for c in DELTA_SCHEMA.names[1:]]), totals_root, epoch_id)


def current_totals(spark: SparkSession, totals_root: str) -> DataFrame:
    """Visits and points per store as of the last finished micro-batch; readable while the stream runs."""
    last = latest_per_key(read_epochs(spark, totals_root, DELTA_SCHEMA), ["store_id"])
    return last.where("d_visits > 0").select("store_id", F.col("d_visits").alias("visits"),
                                             F.when(F.col("d_points_n") > 0, F.col("d_points").cast("double")).alias("total_points"))


class StreamApplier:
    """``foreachBatch`` target: appends each micro-batch's events and quarantined
    payloads in one write, and optionally its per-store deltas and the new
    totals of the stores it changed.

    With ``root``, the old state of touched ids is read from the newest
    compacted base and the epochs after it, not from the whole stream log.
    """

    def __init__(self, spark: SparkSession, initial: DataFrame, log_root: str, delta_root: str | None = None,
                 root: str | None = None, totals_root: str | None = None):
        self.spark, self.initial, self.totals_root = spark, initial, totals_root
        self.log_root, self.delta_root, self.root = log_root, delta_root, root

    def __call__(self, messages: DataFrame, epoch_id: int) -> None:
        rows = message_rows(messages)
        if self.delta_root is None:
            write_epoch(rows, self.log_root, epoch_id, partition_by=KIND)
            return
        rows = rows.persist()
        try:
            batch = rows.where(F.col(KIND) == "event").drop(KIND, "payload")
            base, covered = (stream_base(self.spark, self.root, self.initial) if self.root
                             else (self.initial, -1))
            prior = read_events(self.spark, self.log_root).where(
                (F.col(EPOCH) > covered) & (F.col(EPOCH) < epoch_id)).drop(EPOCH)
            write_epoch(store_delta(base, prior, batch), self.delta_root, epoch_id)
            if self.totals_root is not None:
                delta = read_epochs(self.spark, self.delta_root, DELTA_SCHEMA).where(F.col(EPOCH) == epoch_id)
                emit_totals(self.spark, self.totals_root, delta, epoch_id)
            write_epoch(rows, self.log_root, epoch_id, partition_by=KIND)
        finally:
            rows.unpersist()
