"""Offsets that a topic lost: absent or unreadable messages, as ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.streaming.events import parse

#: Offsets of one topic partition that one task handles together.
SPAN = 1_000_000


def lost_ranges(messages: DataFrame, span: int = SPAN) -> DataFrame:
    """Unbroken runs of lost offsets per topic partition, with the messages' times around them.

    Offsets are cut into spans, so a busy topic partition is shared by many
    tasks.  Losses between two readable messages of one span are found there;
    those across spans from one summary row per span.
    """
    readable = F.col("payload").isNull() | F.col("valid")
    cells = ["partition_no", "_span"]
    offsets = (parse(messages).select("partition_no", F.floor(F.col("log_offset") / F.lit(span)).cast("bigint").alias("_span"),
                                      "log_offset", "published_at", readable.alias("ok"))
               .repartition(*cells).groupBy(*cells, "log_offset").agg(F.max("ok").alias("ok"), F.min("published_at").alias("published_at")))
    order = Window.partitionBy(*cells).orderBy("log_offset")
    bad = F.count_if(~F.col("ok"))
    counted = offsets.withColumn("bad", bad.over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    at = F.struct(F.col("log_offset").alias("offset"), F.col("published_at").alias("time"), "bad")
    readable_at = counted.where("ok").select(*cells, at.alias("next"))
    inside = readable_at.withColumn("last", F.lag("next").over(Window.partitionBy(*cells).orderBy("next.offset")))

    known = F.when(F.col("ok"), at)
    spans = counted.groupBy(*cells).agg(F.min(known).alias("next"), F.max(known).alias("last"), bad.alias("bad"),
                                        F.min("log_offset").alias("least"), F.max("log_offset").alias("greatest"))
    # A message before the first offset and one after the last close the ranges at a partition's ends.
    edge = lambda offset: F.struct(offset.alias("offset"), F.lit(None).cast("timestamp").alias("time"), F.lit(0).cast("bigint").alias("bad"))
    ends = spans.groupBy("partition_no").agg(F.min("_span").alias("a"), F.max("_span").alias("b"), F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    columns = [*cells, "next", "last", "bad"]
    spans = (spans.select(*columns)
             .union(ends.select("partition_no", F.col("a") - 1, edge(F.col("least") - 1), edge(F.col("least") - 1), F.lit(0)))
             .union(ends.select("partition_no", F.col("b") + 1, edge(F.col("greatest") + 1), edge(F.col("greatest") + 1), F.lit(0))))
    rows = Window.partitionBy("partition_no").orderBy("_span")
    total = F.coalesce(F.sum("bad").over(rows.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    whole = lambda c: F.col(c).withField("bad", F.col(f"{c}.bad") + F.col("_before"))
    across = spans.withColumn("_before", total).where("next is not null").select(
        "partition_no", "_span", whole("next").alias("next"), whole("last").alias("last"))
    across = across.withColumn("last", F.lag("last").over(rows))
    first, end = F.col("last.offset") + 1, F.col("next.offset") - 1
    unreadable = F.col("next.bad") - F.col("last.bad")
    return inside.select("partition_no", "last", "next").union(across.select("partition_no", "last", "next")).where(end >= first).select(
        "partition_no", first.alias("first_offset"), end.alias("last_offset"), (end - first + 1 - unreadable).alias("absent"),
        unreadable.alias("unreadable"), F.col("last.time").alias("published_after"), F.col("next.time").alias("published_before"))
