"""Mixing sources to target weights by Sainte-Lague apportionment.

The mix consists of blocks of equally many words.  Blocks go one by one to the
source with the highest quotient target / (2 * blocks so far + 1), so every
stretch of the sequence is close to the targets; cut into shards, it gives
each shard an integer quota of blocks from each source.  Each source is cut into
such blocks, too, and its quotas are filled with them in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

#: Blocks of a mix.
BLOCKS = 10_000
#: Stretches of the seeded order of a source whose words are summed apart.
STRETCHES = 4096


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """``source, rank, source_size, target`` for ``sizes(source, source_size)``.

    Sources take the weights in turn, by code point, null last, and share the
    sum of all sizes.  A target stops at ``most`` times its source's size; what
    it leaves goes to the other sources by weight, until none is above.
    Filling sources in order of size per weight finds that level in one pass.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    fill = Window.orderBy("full_at", "rank")
    everything = Window.partitionBy()
    ranked = (sizes.withColumn("rank", F.row_number().over(by_name))
              .withColumn("weight", F.get(cycle, F.pmod(F.col("rank") - 1, F.lit(len(weights)))))
              .withColumn("room", (F.col("source_size") * most).cast("double"))
              .withColumn("full_at", F.col("room") / F.col("weight")))
    level = ((F.sum("source_size").over(everything) - F.sum("room").over(fill) + F.col("room"))
             / (F.sum("weight").over(everything) - F.sum("weight").over(fill) + F.col("weight")))
    return (ranked.withColumn("level", level).withColumn("full", F.col("full_at") <= F.col("level"))
            .withColumn("shared", F.min(F.when(~F.col("full"), F.struct("full_at", "rank", "level"))).over(everything))
            .select("source", "rank", "source_size",
                    F.when(F.col("full"), F.col("room")).otherwise(F.col("weight") * F.col("shared.level")).alias("target")))


def quotas(wanted: DataFrame, blocks: int = BLOCKS, shards: int = 1) -> DataFrame:
    """``shard, rank, blocks`` for ``wanted(rank, target)``: each shard's blocks from each source.

    The k-th block of a source has the quotient target / (2k + 1); the highest
    quotients of all sources get the blocks.  No source can get more of them than
    its share of ``blocks + sources / 2``, rounded, so no more are ranked.
    """
    total, count = F.sum("target").over(Window.partitionBy()), F.count("*").over(Window.partitionBy())
    most = F.floor(F.col("target") / total * (blocks + count / 2) + 0.5).cast("int")
    quotients = (wanted.where("target > 0").withColumn("most", most)
                 .select("rank", "target", F.explode(F.sequence(F.lit(0), "most")).alias("k"))
                 .select("rank", (F.col("target") / (2 * F.col("k") + 1)).alias("quotient")))
    order = F.row_number().over(Window.orderBy(F.desc("quotient"), "rank")) - 1
    return (quotients.withColumn("at", order).where(F.col("at") < blocks)
            .groupBy(F.floor(F.col("at") * shards / blocks).cast("int").alias("shard"), "rank")
            .agg(F.count("*").alias("blocks")))


def picked(wanted: DataFrame, width: int, shares: DataFrame, seed: int, shards: int) -> DataFrame:
    """``rank, block`` and, for each shard s, what it and the ones before it take of the block.

    ``turns_s`` is how often they take it whole, ``held_s`` how many of its first
    words they take once more, and ``before_s`` what they take of the source's
    earlier blocks.  A source's blocks go to the shards in a seeded order, by
    quota, and from the first again when all are taken.  The last shard ends with
    a part of a block, at the source's target; it also gets a source too small
    for a quota.  A source's last block, which may be short, ends the order.
    """
    quota = lambda s: F.coalesce(F.aggregate(F.map_values(F.map_filter("quotas", lambda shard, _: shard <= s)),
                                             F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0))
    whole = F.round("target").cast("long")
    cut = [F.least(quota(s) * width, whole) for s in range(shards - 1)] + [whole]
    blocks = (wanted.where("source_size > 0").join(shares, "rank", "left")
              .select("rank", "source_size", *[c.alias(f"cut_{s}") for s, c in enumerate(cut)],
                      F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("source_size") - 1) / width))).alias("block"))
              .withColumn("words", F.least(F.lit(width), F.col("source_size") - F.col("block") * width)))
    order = Window.partitionBy("rank").orderBy(F.col("words") < width, F.xxhash64(F.lit(seed), "rank", "block"), "block")
    ahead = (F.row_number().over(order) - 1) * F.lit(width).cast("long")
    earlier = Window.partitionBy("rank").orderBy("block")
    placed = blocks.withColumn("ahead", ahead)
    for s in range(shards):
        turns, rest = F.floor(F.col(f"cut_{s}") / F.col("source_size")), F.col(f"cut_{s}") % F.col("source_size")
        held = F.least(F.greatest(rest - F.col("ahead"), F.lit(0)), F.col("words"))
        placed = placed.withColumn(f"turns_{s}", turns).withColumn(f"held_{s}", held)
    taken = lambda s: F.col(f"turns_{s}") * F.col("words") + F.col(f"held_{s}")
    return placed.select("rank", "block", *[c for s in range(shards) for c in (
        F.col(f"turns_{s}"), F.col(f"held_{s}"), (F.sum(taken(s)).over(earlier) - taken(s)).alias(f"before_{s}"))])


def mixed(documents: DataFrame, seed: int = 0, weights: tuple[int, ...] = (1, 2, 3), most: int = 3,
          blocks: int = BLOCKS, shards: int = 1) -> DataFrame:
    """``doc_id, source, size, source_size, target, taken, by_shard`` for every row of ``documents(doc_id, text, source)``.

    ``size`` counts the text's words (0 if null), ``target`` is what the mix wants
    from the document's source, and ``taken`` the words that the mix takes from the
    document, repeats counted; ``by_shard`` lists them for each shard of the mix.
    A source's documents stand in a seeded order, which is cut into blocks of
    equally many words; the quotas say how many of them each shard takes.  Every
    source gives its target, rounded to a word, and no document more than
    ``most`` times its size.  The same rows and seed give the same mix.

    Places in the order are sums over stretches of it, so a source with a large
    share of all documents is spread over many tasks.  Only one row per source
    and one per block meet in a single task.  What a document gives is the
    difference between what is taken before its end and before its start, so long
    documents need no row per block.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = stored(documents.select("doc_id", "source", words.alias("size"))
                  .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "source", "size"))
                  .withColumn("stretch", F.pmod(F.shiftrightunsigned("order", 52), F.lit(STRETCHES)).cast("int")), "sizes")
    wanted = stored(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most), "targets")
    total = wanted.agg(F.sum("source_size")).first()[0] or 0
    width = max(1, -(-total // blocks))
    shares = quotas(wanted, max(1, total // width), shards).groupBy("rank").agg(
        F.map_from_entries(F.collect_list(F.struct("shard", "blocks"))).alias("quotas"))
    picks = stored(picked(wanted, width, shares, seed, shards), "blocks")

    before = (rows.groupBy("source", "stretch").agg(F.sum("size").alias("words"))
              .withColumn("before", F.sum("words").over(Window.partitionBy("source").orderBy("stretch")) - F.col("words")))
    w, b = wanted.alias("w"), before.alias("b")
    plan = b.join(w, F.col("b.source").eqNullSafe(F.col("w.source"))).select("b.source", "stretch", "before", "rank", "source_size", "target").alias("p")
    place = F.sum("size").over(Window.partitionBy("source", "stretch").orderBy("order", "doc_id")
                               .rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    start = F.col("place") + F.col("before")
    end = start + F.col("size")
    placed = (rows.withColumn("place", place).alias("r")
              .join(plan, F.col("r.source").eqNullSafe(F.col("p.source")) & (F.col("r.stretch") == F.col("p.stretch")))
              .select("doc_id", "r.source", "size", "source_size", "target", "rank", start.alias("start"), end.alias("end"),
                      F.floor(start / width).alias("first"), F.floor((end - 1) / width).alias("last")))
    for side in ("first", "last"):
        side_picks = picks.select([F.col(c).alias(f"{side}_{c}") for c in picks.columns])
        placed = placed.join(side_picks, (F.col("rank") == F.col(f"{side}_rank")) & (F.col(side) == F.col(f"{side}_block")), "left")

    def upto(side: str, at: str, s: int) -> Column:
        """Words that the shards up to ``s`` take of the source's words before a place."""
        inside = F.col(at) - F.col(side) * width
        return F.col(f"{side}_before_{s}") + F.col(f"{side}_turns_{s}") * inside + F.least(inside, F.col(f"{side}_held_{s}"))

    given = [F.when(F.col("size") > 0, upto("last", "end", s) - upto("first", "start", s)).otherwise(F.lit(0)).cast("long") for s in range(shards)]
    return placed.select("doc_id", "source", "size", "source_size", "target", given[-1].alias("taken"),
                         F.array(given[0], *[b - a for a, b in zip(given, given[1:])]).alias("by_shard"))
