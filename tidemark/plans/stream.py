"""Streaming jobs over the dataset's change topic (``visit_changes``).

Each job reads the topic as a stream with a declared schema, processes all
available messages with a checkpoint under the shared root, and returns its
final result, resolved from the micro-batch outputs it wrote.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.plans.common import visit_log, visits
from tidemark.session import fresh_path
from tidemark.sources.attempts import latest_per_partition
from tidemark.sources.tables import read_table, stream_path
from tidemark.spec import VISITS
from tidemark.streaming import apply as ap
from tidemark.streaming import events as ev
from tidemark.streaming import losses
from tidemark.streaming import reports as rp
from tidemark.streaming.sinks import EPOCH, epoch_writer, latest_per_key, read_epochs, run_to_end, write_epoch

TOPIC = "visit_changes"
#: Folder of the totals per store, under the folder of a stream.
STORE_TOTALS = "store_totals"


def read_topic(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The dataset's change topic as a stream, with the declared message schema."""
    reader = spark.readStream.schema(ev.MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(stream_path(folder, TOPIC))


def _run_changelog(spark: SparkSession, stream: DataFrame, root: str, schema) -> DataFrame:
    """Run an update-mode aggregate stream into an epoch changelog and read it back."""
    sink = posixpath.join(root, "changelog")
    run_to_end(stream.writeStream.outputMode("update").foreachBatch(epoch_writer(sink)),
               posixpath.join(root, "checkpoint"))
    return read_epochs(spark, sink, schema)


def apply_stream(spark: SparkSession, messages: DataFrame, log: DataFrame, root: str,
                 with_store_deltas: bool = False) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Run the change stream into a stream log under ``root``.

    Returns (initial state, stream log, per-store deltas or None).  When
    micro-batches need the initial state (store deltas), it is materialised
    once so they never re-resolve the log; otherwise it is resolved only by
    the final read.
    """
    initial = ap.initial_load(log)
    if with_store_deltas:
        init_path = posixpath.join(root, "initial")
        initial.write.mode("ignore").parquet(init_path)
        initial = spark.read.parquet(init_path)
    log_root = posixpath.join(root, "messages")
    d_root = posixpath.join(root, "store_deltas") if with_store_deltas else None
    totals = posixpath.join(root, STORE_TOTALS) if with_store_deltas else None
    if totals and not latest_per_partition(spark, totals, EPOCH):
        write_epoch(ap.store_sums(initial), totals, -1)
    applier = ap.StreamApplier(spark, initial, log_root, d_root, root, totals)
    run_to_end(messages.writeStream.foreachBatch(applier), posixpath.join(root, "checkpoint"))
    events = ap.read_events(spark, log_root).drop("_epoch")
    deltas = read_epochs(spark, d_root, ap.DELTA_SCHEMA).drop("_epoch") if d_root else None
    return initial, events, deltas


def stream_sync_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The replica after applying the change stream to the initial load."""
    root = fresh_path(spark, "stream_sync")
    initial, _, _ = apply_stream(spark, read_topic(spark, folder), visit_log(spark, folder), root)
    return ap.current_replica(spark, root, initial, posixpath.join(root, "messages"))


def stream_store_points(spark: SparkSession, folder: str) -> DataFrame:
    """Per-store live visits and points over the stream-applied replica, kept up to date by every micro-batch."""
    root = fresh_path(spark, "stream_store_points")
    apply_stream(spark, read_topic(spark, folder), visit_log(spark, folder), root, True)
    return ap.current_totals(spark, posixpath.join(root, STORE_TOTALS))


def stream_batch_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Ids where the stream-applied replica and the source snapshot disagree."""
    state = stream_sync_changes(spark, folder).select("id", F.col("updated_at").alias("stream_version"))
    src = visits(spark, folder).select("id", F.coalesce("updated_at", F.lit(0)).alias("source_version"))
    j = state.join(src, "id", "full_outer")
    issue = (F.when(F.col("stream_version").isNull(), F.lit("missing_in_stream"))
             .when(F.col("source_version").isNull(), F.lit("extra_in_stream"))
             .when(F.col("stream_version") != F.col("source_version"), F.lit("version_differs")))
    return j.select("id", issue.alias("issue"), "stream_version", "source_version").where(F.col("issue").isNotNull())


def stream_restart_equivalence(spark: SparkSession, folder: str, parts: int = 4) -> DataFrame:
    """Apply the change stream without a stop and with one; per id both versions and whether the rows agree.

    The topic is dealt over ``parts`` files by publishing time, one for each
    micro-batch.  The second run stops after its first micro-batch and is
    started again from its checkpoint.  A difference raises an error.
    """
    topic = fresh_path(spark, "topic")
    read_table(spark, folder, TOPIC).repartitionByRange(parts, "published_at", "log_offset").write.parquet(topic)
    initial = ap.initial_load(visit_log(spark, folder))

    def run(root: str, most: float = float("inf")) -> DataFrame:
        messages = spark.readStream.schema(ev.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(topic)
        applier = ap.StreamApplier(spark, initial, posixpath.join(root, "messages"))

        def apply(rows: DataFrame, epoch: int) -> None:
            if epoch >= most:
                raise InterruptedError("stopped with messages left")
            applier(rows, epoch)

        run_to_end(messages.writeStream.foreachBatch(apply), posixpath.join(root, "checkpoint"))
        return ap.current_replica(spark, root, initial, posixpath.join(root, "messages"))

    whole = run(fresh_path(spark, "whole_run"))
    stopped = fresh_path(spark, "stopped_run")
    try:
        run(stopped, most=1)
    except StreamingQueryException as stop:
        if "stopped with messages left" not in str(stop):
            raise
    row = F.struct(*VISITS.columns)
    a = whole.select("id", F.col("updated_at").alias("version"), row.alias("a"))
    b = run(stopped).select("id", F.col("updated_at").alias("restarted_version"), row.alias("b"))
    path = fresh_path(spark, "compared_runs")
    a.join(b, "id", "full_outer").select("id", "version", "restarted_version", F.col("a").eqNullSafe(F.col("b")).alias("same")).write.parquet(path)
    compared = spark.read.parquet(path)
    if not compared.where("not same").isEmpty():
        raise RuntimeError(f"the restarted stream differs from the uninterrupted one, see {path}")
    return compared


def parse_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Typed change rows of every valid message; malformed payloads are quarantined.

    Each micro-batch is parsed once and written in one job, tagged by kind:
    typed rows for valid events and the raw text (with offsets) for malformed
    payloads; tombstones are dropped.
    """
    root = fresh_path(spark, "parsed_changes")
    out_root = posixpath.join(root, "messages")

    def split(messages: DataFrame, epoch_id: int) -> None:
        write_epoch(ev.tagged(ev.parse(messages)), out_root, epoch_id, partition_by=ev.KIND)

    run_to_end(read_topic(spark, folder).writeStream.foreachBatch(split), posixpath.join(root, "checkpoint"))
    typed_schema = ev.typed_events(ev.parse(spark.createDataFrame([], ev.MESSAGE_SCHEMA))).schema
    tagged_schema = typed_schema.add(ev.KIND, "string")
    rows = read_epochs(spark, out_root, tagged_schema)
    return rows.where(F.col(ev.KIND) == "event").drop(ev.KIND, "_epoch")


def deliveries(spark: SparkSession, messages: DataFrame, root: str | None = None) -> DataFrame:
    """Each distinct valid payload of a topic stream once, as its earliest delivery.

    Micro-batches only append, so no state is held and no event is ever too
    late; a stopped stream resumes from its checkpoint under ``root``.
    """
    root = root or fresh_path(spark, "stream_events")
    sink = posixpath.join(root, "events")
    run_to_end(rp.valid_events(messages).writeStream.foreachBatch(epoch_writer(sink)), posixpath.join(root, "checkpoint"))
    schema = rp.valid_events(spark.createDataFrame([], ev.MESSAGE_SCHEMA)).schema
    return rp.first_deliveries(read_epochs(spark, sink, schema))


def stream_dedup_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid payload once, as its earliest delivery."""
    return deliveries(spark, read_topic(spark, folder)).select("partition_no", "log_offset", "published_at", "id", "op", "ts_ms")


def stream_late_events(spark: SparkSession, folder: str, late_ms: int = rp.LATE_MS) -> DataFrame:
    """Kept events published more than ``late_ms`` after they happened."""
    d = deliveries(spark, read_topic(spark, folder)).where(F.col("delay_ms") > F.lit(late_ms))
    return d.select("partition_no", "log_offset", "id", "op", "ts_ms", "delay_ms")


def stream_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Inserts, updates and deletes per 30-minute event-time window, late events left out."""
    return rp.window_counts(deliveries(spark, read_topic(spark, folder)))


def stream_partition_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: messages, tombstones, malformed, last offset, worst delay."""
    root = fresh_path(spark, "stream_partitions")
    stream = rp.partition_health(read_topic(spark, folder))
    schema = rp.partition_health(spark.createDataFrame([], ev.MESSAGE_SCHEMA)).schema
    return latest_per_key(_run_changelog(spark, stream, root, schema), ["partition_no"])



def quarantined_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed change payloads with their partition and offset, for triage."""
    root = fresh_path(spark, "quarantine")
    q_root = posixpath.join(root, "quarantine")

    def keep_malformed(messages: DataFrame, epoch_id: int) -> None:
        write_epoch(ev.malformed(ev.parse(messages)), q_root, epoch_id)

    run_to_end(read_topic(spark, folder).writeStream.foreachBatch(keep_malformed), posixpath.join(root, "checkpoint"))
    schema = ev.malformed(ev.parse(spark.createDataFrame([], ev.MESSAGE_SCHEMA))).schema
    return read_epochs(spark, q_root, schema).drop("_epoch")


def lost_topic_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Changes lost from the topic, as ranges of offsets, with the time span to repair from the source."""
    return losses.lost_ranges(read_table(spark, folder, TOPIC))


def quick_deletes(messages: DataFrame, root: str) -> DataFrame:
    """Visits deleted within a day of their creation, matched while the stream runs.

    Matches are written per micro-batch under ``root``, where a stopped stream
    resumes; events that were published again match once in the result.
    """
    sink = posixpath.join(root, "matches")
    matches = rp.quick_deletes(messages)
    run_to_end(matches.writeStream.foreachBatch(epoch_writer(sink)), posixpath.join(root, "checkpoint"))
    found = read_epochs(messages.sparkSession, sink, matches.schema)
    return found.groupBy("id", "created_ms", "deleted_ms").agg(F.min(F.struct("store_id", "cashier_id")).alias("at")).select(
        "id", "created_ms", "deleted_ms", "at.*")


def stream_quick_deletes(spark: SparkSession, folder: str) -> DataFrame:
    """Visits deleted at the source within a day of their creation."""
    return quick_deletes(read_topic(spark, folder), fresh_path(spark, "quick_deletes"))
