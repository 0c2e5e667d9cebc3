"""Chat formatting as a prefix tree.

Conversations that begin with the same turns share them: each distinct run of
first turns is one node, written once.  The nodes of a tree stand in depth-first
order, so a model can be trained on the whole tree at once, with positions
that count along each conversation and attention limited to a node's ancestors.
Lengths and positions count characters.

A turn is written ``<|im_start|>role\\ntext<|im_end|>\\n``.  In roles and texts, a
backslash goes between ``<`` and ``|``, and one more where some stand already, so no
text can imitate a control string and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|nl|>"
RANGES = "array<struct<start: long, end: long>>"


def escaped(text: Column) -> Column:
    """The text without any control string, reversibly."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that was escaped."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _turns(conversations: DataFrame) -> DataFrame:
    """Every turn with its depth, template text, position, and a key of all turns up to it."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit(START), F.replace(escaped(role), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = conversations.select(
        "conv_id", F.row_number().over(order).alias("depth"), F.xxhash64(role, F.lit(0), text).alias("turn_key"),
        F.concat(head, escaped(text), F.lit(END + "\n")).alias("formatted"), F.length(head).alias("text_at"),
        F.length(escaped(text)).alias("text_chars"), (role == "assistant").alias("learnt"), "turn", "role", "text")
    part = [F.sum(F.shiftrightunsigned(F.xxhash64("depth", "turn_key", F.lit(k)), 20)).over(so_far) for k in (1, 2)]
    return turns.select("conv_id", "depth", "turn_key", "formatted", "text_at", "text_chars", "learnt",
                        F.length("formatted").cast("long").alias("chars"),
                        (F.sum(F.length("formatted")).over(so_far) - F.length("formatted")).alias("position"),
                        F.struct(part[0].alias("a"), part[1].alias("b")).alias("node"))


def _merged(ranges: Column) -> Column:
    """Ranges in order, with neighbours that touch joined."""
    def add(out: Column, r: Column) -> Column:
        last = F.element_at(out, -1)
        return F.when((F.size(out) > 0) & (F.get(out, F.size(out) - 1)["end"] == r["start"]), F.concat(
            F.slice(out, F.lit(1), F.size(out) - 1), F.array(F.struct(last["start"].alias("start"), r["end"].alias("end"))))
        ).otherwise(F.array_append(out, r))
    return F.aggregate(ranges, F.array().cast(RANGES), add)


def chat_tree(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of all prefix trees, and the way of each conversation through them.

    Nodes: ``tree, node, start, chars, position, formatted, text_at, text_chars,
    learnt, attends``.  ``tree`` is the key of the first turn.  Sorted by ``start``, the
    ``formatted`` texts of a tree are its training sequence; ``position`` is the
    position id of a node's first character, ``attends`` the ranges of the sequence
    that hold its ancestors, and ``learnt`` says whether its text (``text_chars``
    characters from ``text_at``) is learnt, as texts of the role ``assistant`` are.

    Conversations: ``conv_id, depth, node``, one row per turn.

    Turns stand by ``turn``, null last, then role and text; repeated rows are turns of
    their own.  Null roles and texts count as empty.  Rows with a null conv_id
    form one conversation.  Siblings are ordered by a hash of their turns, and
    places are summed within stretches of that order before they are added up,
    so a first turn that very many conversations share is spread over tasks.
    """
    turns = stored(_turns(conversations), "turns")
    ways = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", "turn_key", "chars"))).alias("way")).select(
        "conv_id", F.transform("way", lambda t: t["turn_key"]).alias("path"), F.transform("way", lambda t: t["chars"]).alias("sizes"))
    ways = ways.withColumn("tree", F.get("path", F.lit(0))).withColumn(
        "stretch", F.shiftright(F.coalesce(F.get("path", F.lit(1)), F.lit(-2**63)), 52))
    order = Window.partitionBy("tree", "stretch").orderBy("path", "conv_id")
    first = F.min("stretch").over(Window.partitionBy("tree"))
    stretches = ways.groupBy("tree", "stretch").agg(F.count("*").alias("n")).select("tree", "stretch", (F.col("stretch") == first).alias("opens"))
    before = F.lag("path").over(order)
    same = F.aggregate(F.sequence(F.lit(0), F.size("path") - 1), F.lit(0), lambda n, k: F.when(
        (n == k) & (F.get("path", k) == F.get("before", k)), n + 1).otherwise(n))
    owned = (ways.withColumn("before", before).join(stretches, ["tree", "stretch"])
             .withColumn("shared", F.when(F.col("before").isNotNull(), same).otherwise(F.when(F.col("opens"), 0).otherwise(1)))
             .withColumn("own", F.aggregate(F.slice("sizes", F.col("shared") + 1, F.size("sizes")), F.lit(0).cast("long"), lambda s, x: s + x))
             .select("conv_id", "tree", "stretch", "path", "shared", "own"))
    offsets = owned.groupBy("tree", "stretch").agg(F.sum("own").alias("all")).select(
        "tree", "stretch", (F.sum("all").over(Window.partitionBy("tree").orderBy("stretch")) - F.col("all")).alias("offset"))
    place = F.sum("own").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("own")
    placed = stored(owned.withColumn("place", place).join(offsets, ["tree", "stretch"])
                    .select("conv_id", "tree", "shared", (F.col("offset") + F.col("place")).alias("at")), "places")
    steps = turns.join(placed, turns.conv_id.eqNullSafe(placed.conv_id)).drop(placed.conv_id)
    skipped = F.coalesce(F.max(F.when(F.col("depth") <= F.col("shared"), F.col("position") + F.col("chars"))).over(
        Window.partitionBy("conv_id")), F.lit(0))
    written = (steps.withColumn("skipped", skipped).where(F.col("depth") > F.col("shared"))
               .withColumn("start", F.col("at") + F.col("position") - F.col("skipped")))
    starts = written.select("tree", "node", "start", F.col("start") + F.col("chars"))
    return _attended(written, starts.toDF("tree", "node", "from", "to"), steps), steps.select("conv_id", "depth", "node")


def _attended(written: DataFrame, starts: DataFrame, steps: DataFrame) -> DataFrame:
    """Written nodes with the merged ranges of their ancestors."""
    borrowed = (steps.where((F.col("depth") <= F.col("shared"))).select("conv_id", "depth", "tree", "node")
                .join(written.select("conv_id").distinct(), "conv_id", "left_semi").join(starts, ["tree", "node"])
                .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "from", "to"))).alias("found"))
                .select(F.col("conv_id").alias("reader"), _merged(F.transform("found", lambda r: F.struct(
                    r["from"].alias("start"), r["to"].alias("end")))).alias("ranges")))
    own = F.when(F.col("start") > F.col("at"), F.array(F.struct(F.col("at").alias("start"), F.col("start").alias("end")))).otherwise(
        F.array().cast(RANGES))
    return written.join(borrowed, F.col("conv_id").eqNullSafe(F.col("reader")), "left").select(
        "tree", "node", "start", "chars", "position", "formatted", "text_at", "text_chars", "learnt",
        _merged(F.concat(F.coalesce("ranges", F.array().cast(RANGES)), own)).alias("attends"))


def read_back(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """``conv_id, turns, formatted, learnt`` as the tree holds them.

    ``turns`` are the roles and texts parsed from the template text, and
    ``learnt`` joins the texts under the loss mask, all without escapes.
    """
    masked = F.when(F.col("learnt"), F.expr("substring(formatted, text_at + 1, text_chars)")).otherwise("")
    found = (ways.join(nodes.select("node", "formatted", masked.alias("mask")), "node")
             .groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("depth", "formatted", "mask"))).alias("way"))
             .select("conv_id", F.array_join(F.transform("way", lambda t: t["formatted"]), "").alias("formatted"),
                     F.array_join(F.transform("way", lambda t: unescaped(t["mask"])), "").alias("learnt")))
    written = F.slice(F.split("formatted", r"<\|im_end\|>\n"), F.lit(1), F.size(F.split("formatted", r"<\|im_end\|>\n")) - 1)
    role = lambda t: F.substring_index(F.substring(t, F.lit(len(START) + 1), F.length(t)), "\n", 1)
    return found.select("conv_id", F.transform(written, lambda t: F.struct(
        unescaped(F.replace(role(t), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescaped(F.substring(t, F.length(role(t)) + len(START) + 2, F.length(t))).alias("text"))).alias("turns"), "formatted", "learnt")
