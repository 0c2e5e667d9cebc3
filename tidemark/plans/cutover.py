"""Moving the replica from scheduled syncs to the change stream.

For a while both feed the replica.  Each change then arrives twice, and the
later version wins whichever way it came, so neither the order of arrival nor a
restart matters.  Before the syncs end, the visits on which the two ways
disagree are listed: what the stream missed would otherwise be lost with them.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.state import latest_state
from tidemark.plans.common import visit_log
from tidemark.plans.stream import read_topic
from tidemark.session import fresh_path
from tidemark.sources.attempts import new_attempt_path
from tidemark.spec import BATCH_COL
from tidemark.streaming import apply as ap
from tidemark.streaming.sinks import EPOCH, read_epochs, run_to_end, write_epoch

EVENTS = "events"
DISAGREEMENTS = "disagreements"


def follow_changes(messages: DataFrame, root: str, since_ms: int) -> DataFrame:
    """The events from ``since_ms`` on that the topic stream has brought so far.

    The stream's log and checkpoint lie under ``root``: a further call goes on
    where the last one stopped, or was stopped.
    """
    log_root = posixpath.join(root, EVENTS)

    def keep(rows: DataFrame, epoch_id: int) -> None:
        write_epoch(ap.event_rows(rows).where(F.col("ts_ms") >= since_ms), log_root, epoch_id)

    run_to_end(messages.writeStream.foreachBatch(keep), posixpath.join(root, "checkpoint"))
    return read_epochs(messages.sparkSession, log_root, ap.EVENT_LOG_SCHEMA).drop(EPOCH)


def disagreements(streamed: DataFrame, synced: DataFrame) -> DataFrame:
    """``id, issue, stream_version, sync_version`` of the visits that two states hold in different versions, or only one holds."""
    a = streamed.select("id", F.col("updated_at").alias("stream_version"), F.lit(True).alias("in_stream"))
    b = synced.select("id", F.col("updated_at").alias("sync_version"), F.lit(True).alias("in_sync"))
    issue = (F.when(F.col("in_stream").isNull(), F.lit("missing_in_stream")).when(F.col("in_sync").isNull(), F.lit("missing_in_sync"))
             .when(~F.col("stream_version").eqNullSafe(F.col("sync_version")), F.lit("version_differs")))
    return a.join(b, "id", "full_outer").select("id", issue.alias("issue"), "stream_version", "sync_version").where("issue is not null")


def run_side_by_side(messages: DataFrame, log: DataFrame, root: str, start_batch: int, last_batch: int) -> DataFrame:
    """The replica fed by the syncs up to ``last_batch`` and by the stream from the mark of ``start_batch`` on.

    The stream may repeat what the syncs up to ``start_batch`` brought, but
    leaves no gap: it takes every event from their high-water mark on.  What
    the two ways disagree on is written to ``disagreements`` under ``root``.
    Events that arrive during that comparison are then taken from the
    checkpoint, as after any stop.
    """
    before, synced = log.where(F.col(BATCH_COL) <= start_batch), log.where(F.col(BATCH_COL) <= last_batch)
    since = before.agg(F.coalesce(F.max("updated_at"), F.lit(0))).first()[0]
    events = follow_changes(messages, root, since)
    found = disagreements(ap.resolve(latest_state(before), events), latest_state(synced, columns=[]))
    found.write.parquet(new_attempt_path(posixpath.join(root, DISAGREEMENTS, f"{BATCH_COL}={int(last_batch)}")))
    return ap.resolve(latest_state(synced), follow_changes(messages, root, since))


def switch_sync_to_stream(spark: SparkSession, folder: str, start_batch: int = 240, last_batch: int = 288) -> DataFrame:
    """The replica after the move from 30-minute syncs to the change stream, both running from one run to another."""
    return run_side_by_side(read_topic(spark, folder), visit_log(spark, folder), fresh_path(spark, "cutover"), start_batch, last_batch)
