"""The full history of every visit, from the initial load and the change events.

The sync log holds only the versions that a run happened to see.  The change
events also hold those in between and the hard deletes, so both together tell
which version was valid at any instant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions import utc_day
from tidemark.operators.incremental import conform
from tidemark.spec import BATCH_COL, VISITS
from tidemark.streaming import events as ev

MONEY = "decimal(38,10)"


def timeline(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Every version of every visit, deletes included, with ``valid_from``, ``valid_to`` and ``deleted``.

    A loaded row (the newest of the log's first batch) starts at its version, an
    event when it happened; events without a time are left out.  Of versions
    that start together, a delete counts before an event and an event before a
    loaded row.  ``valid_to`` is the start of the id's next version, or NULL.

    All windows group by id alone, so everything is shuffled once.
    """
    loaded = log.where(F.col(BATCH_COL) == 1).select(
        *VISITS.columns, F.col("updated_at").alias("valid_from"), F.lit(2).alias("rank"), F.lit(None).cast("bigint").alias("log_offset"))
    typed = ev.typed_events(ev.parse(messages)).where("ts_ms is not null")
    happened = conform(typed.withColumn("rank", F.when(F.col("op") == "d", 0).otherwise(1)), extra=["ts_ms", "rank", "log_offset"])
    rows = loaded.unionByName(happened.withColumnRenamed("ts_ms", "valid_from"))
    by_id = Window.partitionBy("id")
    newest = F.max(F.when(F.col("rank") == 2, F.col("valid_from"))).over(by_id)
    order = by_id.orderBy("valid_from", "rank", "log_offset", F.xxhash64("store_id", "remaining", "is_deleted"))
    counted = (rows.withColumn("newest", newest).where("rank < 2 or valid_from = newest")
               .withColumn("before", F.lag("valid_from").over(order)).where("not (before <=> valid_from)"))
    return counted.select(*VISITS.columns, "valid_from", F.lead("valid_from").over(by_id.orderBy("valid_from")).alias("valid_to"),
                          (F.col("rank") == 0).alias("deleted"))


def points_ledger(versions: DataFrame, first: int, last: int) -> DataFrame:
    """``store_id, day, opening, added, used, closing`` from a :func:`timeline`, for the UTC days of two instants and all between.

    A visit's balance is what remains of its points while it is not deleted.
    Each change of it is a rise or a fall in a store; a visit that moves falls
    in one store and rises in the other.  Movements are summed per store and
    day before they are added up, so a busy store is one short series.
    """
    held = F.when(~F.col("deleted") & (F.col("is_deleted") == 0), F.coalesce("remaining", F.lit(0.0))).otherwise(0.0)
    state = F.struct("store_id", held.cast(MONEY).alias("held"))
    steps = versions.select("id", "valid_from", state.alias("now")).withColumn(
        "was", F.lag("now").over(Window.partitionBy("id").orderBy("valid_from")))
    stays = F.col("was.store_id").eqNullSafe(F.col("now.store_id"))
    change = F.col("now.held") - F.when(stays, F.col("was.held")).otherwise(0)
    moves = steps.select("valid_from", F.explode(F.array(
        F.struct(F.col("now.store_id").alias("store_id"), change.cast(MONEY).alias("change")),
        F.struct(F.col("was.store_id").alias("store_id"), F.when(~stays, -F.col("was.held")).cast(MONEY).alias("change")))).alias("m"))
    from_day, to_day = (utc_day(F.lit(t).cast("bigint")) for t in (first, last))
    day = F.greatest(utc_day("valid_from"), F.date_sub(from_day, 1))  # all earlier movements make up the first opening
    daily = (moves.where("m.change is not null").select(F.col("m.store_id").alias("store_id"), day.alias("day"), "m.change")
             .groupBy("store_id", "day").agg(F.sum(F.greatest("change", F.lit(0))).alias("added"),
                                             F.sum(F.greatest(-F.col("change"), F.lit(0))).alias("used")))
    grid = daily.select("store_id").distinct().select(
        "store_id", F.explode(F.sequence(F.date_sub(from_day, 1), to_day)).alias("day"))
    full = grid.join(daily, ["store_id", "day"], "left").fillna(0, ["added", "used"])
    closing = F.sum(F.col("added") - F.col("used")).over(Window.partitionBy("store_id").orderBy("day"))
    return (full.withColumn("closing", closing).where(F.col("day") >= from_day)
            .select("store_id", "day", (F.col("closing") - F.col("added") + F.col("used")).cast("double").alias("opening"),
                    F.col("added").cast("double").alias("added"), F.col("used").cast("double").alias("used"),
                    F.col("closing").cast("double").alias("closing")))
