"""Idempotent micro-batch sinks and their readers.

Each micro-batch is written to a new attempt folder under ``_epoch=<id>``;
readers take the newest finished attempt per epoch, so a batch replayed after
a restart (same epoch id, from the checkpoint) replaces its earlier attempt
instead of adding to it, and nothing is deleted.  A changelog of updated
aggregates is resolved by keeping, per key, the row of the greatest epoch.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators.state import top_per_key
from tidemark.sources.attempts import latest_per_partition, new_attempt_path, path_exists

EPOCH = "_epoch"


def epoch_path(root: str, epoch_id: int) -> str:
    """The folder of one micro-batch under a sink root."""
    return posixpath.join(root, f"{EPOCH}={int(epoch_id)}")


def write_epoch(df: DataFrame, root: str, epoch_id: int, partition_by: str | None = None) -> None:
    """Write a micro-batch as a new attempt of its epoch folder."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(partition_by)
    w.parquet(new_attempt_path(epoch_path(root, epoch_id)))


def epoch_writer(root: str):
    """A ``foreachBatch`` function writing each micro-batch to its epoch folder."""
    def write(df: DataFrame, epoch_id: int) -> None:
        write_epoch(df, root, epoch_id)
    return write


def read_epochs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All micro-batch outputs under ``root`` with their epoch; empty if none yet."""
    attempts = latest_per_partition(spark, root, EPOCH)
    if not attempts:
        cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields]
        return spark.range(0).select(*cols, F.lit(None).cast("bigint").alias(EPOCH))
    df = spark.read.option("basePath", root).parquet(*[p for _, p in sorted(attempts.items())])
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], F.col(EPOCH).cast("bigint"))


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Resolve a changelog of updated rows to the last value of every key."""
    return top_per_key(changelog, keys, [F.col(EPOCH).desc()]).drop(EPOCH)


def run_to_end(query_writer, checkpoint: str) -> None:
    """Start a streaming write that processes everything available, then stops.

    The checkpoint records committed offsets and state, so calling this again
    with the same checkpoint resumes where the previous run stopped.
    """
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
