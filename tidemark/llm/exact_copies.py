"""Exact copies, found by merging sorted runs of text digests in a tree.

Every partition holds one run: its distinct digests in order, each with the best
document seen and a count.  In each round, neighbouring runs are exchanged and
merged, ``2 ** FAN_IN_BITS`` at a time, until one run is left.  Equal texts are
therefore reduced to one entry per run before they travel, and no task gathers
all copies of a text, however many there are.  The result goes back down the
same way: to the first merged runs, and from there to the documents.

Runs are Spark partitions of a sort-based aggregate, so they spill to disk and
a lost executor costs only its own part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: ASCII white space: texts that differ only in it are equal.
WHITE = " \t\n\x0b\f\r"
#: Runs merged at once, as a power of two.
FAN_IN_BITS = 5
#: ``monotonically_increasing_id`` holds the partition number above this many bits.
ROW_BITS = 33


def merged(runs: DataFrame) -> DataFrame:
    """Neighbouring runs merged: per digest the best document of all, and the number of documents.

    Entries meet only if all 256 bits of their digests agree.
    """
    return runs.groupBy(F.shiftright("run", FAN_IN_BITS).alias("run"), "digest").agg(
        F.min("best").alias("best"), F.sum("n").alias("n"))


def exact_copies(documents: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``documents(doc_id, text)``.

    Texts are compared without their ASCII white space.  Of equal texts the one
    with the most characters stays, then the one with the smallest ``doc_id``
    (null last), then the first row, so exactly one row of a group is kept even
    if a ``doc_id`` is repeated or null.  A null text counts as empty, and all
    empty texts are equal.  Other columns are ignored; no rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.length(text).alias("length"),
        F.unhex(F.sha2(F.translate(text, WHITE, ""), 256)).alias("digest")), "digests")
    last = rows.agg(F.max("row")).first()[0] or 0
    run = F.shiftright("row", ROW_BITS)
    best = F.struct((-F.col("length")).alias("length"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = stored(merged(rows.select(run.alias("run"), "digest", best.alias("best"), F.lit(1).alias("n"))), "runs")
    groups, left = first, (last >> ROW_BITS) >> FAN_IN_BITS
    while left:
        groups, left = merged(groups), left >> FAN_IN_BITS
    several = groups.where("n > 1").select("digest", "best", "n")
    if groups is not first:
        several = first.select("run", "digest").join(several, "digest")
    else:
        several = several.withColumn("run", F.lit(0).cast("long"))
    found = (rows.withColumn("run", F.shiftright(run, FAN_IN_BITS)).join(several, ["run", "digest"], "left"))
    alone = F.col("n").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(F.col("best.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("best.row") == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
