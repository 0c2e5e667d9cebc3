"""Collocations: phrases of two to five words that occur together more often than their parts suggest.

Words become 64-bit ids once.  Then phrases of each length are counted in
counting quotient filters, one set per task, which are merged slice by slice.  A
phrase can be frequent only if both phrases that it holds with one word less
are, so a bitmap of fixed size tells the next pass which places to skip; where
it says yes by chance, a phrase is merely counted for nothing.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm import phrase_filters as pf
from tidemark.llm.common import short_batches, stored, utf8

#: Longest phrase, in words.
LONGEST = 5
#: Least occurrences of a candidate.
LEAST = 100
#: Phrases reported per language.
REPORTED = 2000
#: Language of texts without one.
UNKNOWN = "und"

#: Lower-case letters, one mark for all that ends a piece, and blanks between words.
FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\f\r\t", b"abcdefghijklmnopqrstuvwxyz......... ")
#: Bytes of a text split into words at once.
BLOCK = 1 << 20
#: Word ids stored together.
TOGETHER = 1 << 16
#: Words that a task remembers.
REMEMBERED = 1 << 18
#: Entries that a task holds before it passes them on.
HELD = 1 << 18
#: 32-bit places of phrases that a task holds before it passes them on.
HELD_PLACES = 1 << 20
#: Entries of all shards that one slice holds on average at most.
SLICE = 1 << 20
#: Places of the bitmap of frequent phrases, as a power of two (4 MB).
BITMAP_BITS = 25

ENCODED = pa.schema([("lang", pa.string()), ("ids", pa.binary()), ("n", pa.int64()),
                     ("word_ids", pa.list_(pa.int64())), ("words", pa.list_(pa.string()))])
FILTERS = pa.schema([("lang", pa.string()), ("slice", pa.int64()), ("fill", pa.binary()), ("rest", pa.binary()), ("counts", pa.binary())])
COUNTED = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.int64())), ("n", pa.int64()), ("place", pa.int64())])


def ddl(schema: pa.Schema) -> str:
    """A schema of plain columns as Spark writes it."""
    names = {pa.string(): "string", pa.binary(): "binary", pa.int64(): "long",
             pa.list_(pa.int64()): "array<long>", pa.list_(pa.string()): "array<string>"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


class Ids(dict):
    """The id of each word, hashed when it is first met."""

    def __init__(self, seed: int):
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word, self.seed)
        return found


def word_ids(text: bytes, ids: Ids, block: int) -> Iterator[np.ndarray]:
    """The ids of a text's words, block by block; 0 stands between pieces and after the text."""
    ids[b"."] = 0
    folded = text.translate(FOLD)
    start = 0
    while start < len(folded):
        cuts = [c for c in (folded.find(b" ", start + block), folded.find(b".", start + block)) if c >= 0]
        end = min(cuts, default=len(folded))
        words = folded[start:end].replace(b".", b" . ").split()
        yield np.fromiter(map(ids.__getitem__, words), np.uint64, len(words))
        start = end
    yield np.zeros(1, np.uint64)


def _encode(seed: int, block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, known, held, size = Ids(seed), 1, {}, 0

        def written() -> Iterator[pa.RecordBatch]:
            """What is held, per language, and the words met since the last time."""
            rows = []
            for lang, parts in held.items():
                whole = np.concatenate(parts)
                rows.append({"lang": lang, "ids": whole.tobytes(), "n": int(np.count_nonzero(whole))})
            new = [(w, i) for w, i in itertools.islice(ids.items(), known, None)]
            rows.append({"word_ids": np.array([i for _, i in new], np.uint64).view(np.int64), "words": [w.decode() for w, _ in new]})
            yield pa.RecordBatch.from_pylist(rows, ENCODED)

        ids[b"."] = 0
        for rows in batches:
            for lang, text in zip(rows.column(0).to_pylist(), utf8(rows.column(1))):
                for part in word_ids(text or b"", ids, block):
                    held.setdefault(lang, []).append(part)
                    size += len(part)
                    if size >= TOGETHER and not part[-1:].any():
                        yield from written()
                        held, size = {}, 0
                        if len(ids) > REMEMBERED:
                            ids = Ids(seed)
                            ids[b"."] = 0
                        known = len(ids)
        if size:
            yield from written()
    return run


def encoded(documents: DataFrame, seed: int) -> DataFrame:
    """The words of all documents as ids per language, and the words behind the ids, stored."""
    texts = documents.select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").where("text <> ''")
    return stored(short_batches(texts).mapInArrow(_encode(seed, BLOCK), ddl(ENCODED)), "word_ids")


def places(entries: np.ndarray, lang: str, bits: int = BITMAP_BITS) -> np.ndarray:
    """Where a bitmap of ``2 ** bits`` places marks phrases of a language, given in permuted form."""
    return ((entries[0] ^ np.uint64(xxhash.xxh64_intdigest(lang))) * pf.MIX) >> np.uint64(64 - bits)


def windows(ids: np.ndarray, k: int) -> np.ndarray:
    """All runs of ``k`` ids, as a (k, n) view."""
    return np.lib.stride_tricks.sliding_window_view(ids, k).T if len(ids) >= k else np.zeros((k, 0), np.uint64)


def phrases_of(ids: np.ndarray, lang: str, k: int, frequent: np.ndarray | None) -> np.ndarray:
    """The phrases of ``k`` words, permuted, whose parts with one word less may all be frequent."""
    gaps = np.concatenate(([0], np.cumsum(ids == 0)))
    inside = gaps[k:] == gaps[:-k] if len(ids) >= k else np.zeros(0, bool)
    if frequent is not None and len(inside):
        at = places(pf.permuted(windows(ids, k - 1)), lang)
        likely = is_marked(frequent, at)
        inside &= likely[1:] & likely[:-1]
    return pf.permuted(windows(ids, k)[:, inside])


def _total(k: int, bits: int, frequent):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(frequent.value, np.uint8)
        held, counts, parts, waiting = np.zeros(0, np.uint32), np.zeros(0, np.int64), [], 0

        def compact() -> tuple[np.ndarray, np.ndarray]:
            """What is held, with what is waiting."""
            more = np.concatenate([np.zeros(0, np.uint32), *parts])
            return pf.totals(np.concatenate((held, more)), np.concatenate((counts, np.ones(len(more), np.int64))))

        def written() -> Iterator[pa.RecordBatch]:
            if len(held):
                rows = pf.packed_totals(held, counts, bits)
                yield pa.RecordBatch.from_pydict({"lang": [UNKNOWN] * len(rows["slice"]), **rows}, FILTERS)

        for rows in batches:
            for lang, ids in zip(rows.column(0).to_pylist(), rows.column(1)):
                found = phrases_of(np.frombuffer(ids.as_buffer(), np.uint64), lang, k, bitmap)
                parts.append(places(found, lang, 32).astype(np.uint32))
                waiting += len(parts[-1])
                if waiting > HELD_PLACES // 2:
                    held, counts = compact()
                    parts, waiting = [], 0
                    if len(held) > HELD_PLACES:
                        yield from written()
                        held, counts = held[:0], counts[:0]
        held, counts = compact()
        yield from written()
    return run


def _reached(bits: int, least: int):
    def run(shards: pa.Table) -> pa.Table:
        parts = [pf.unpacked_totals(bits, r["slice"], r["fill"], r["rest"], r["counts"]) for r in shards.to_pylist()]
        found, counts = pf.totals(*(np.concatenate(column) for column in zip(*parts)))
        return pa.table({"place": (found[counts >= least] >> np.uint32(32 - BITMAP_BITS)).astype(np.int64)})
    return run


def likely_phrases(texts: DataFrame, k: int, bits: int, likely, least: int):
    """A bitmap that holds every phrase of ``k`` words that occurs ``least`` times, and few others."""
    bits = min(bits, 16)
    totals = texts.select("lang", "ids").mapInArrow(_total(k, bits, likely), ddl(FILTERS))
    return marked(totals.groupBy("slice").applyInArrow(_reached(bits, least), "place long"))


def _count(k: int, bits: int, frequent, whole):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = None if frequent is None else np.frombuffer(frequent.value, np.uint8)
        held: dict[str, list] = {}

        def compact() -> int:
            """Add up equal entries; returns how many are left."""
            for lang, parts in held.items():
                held[lang] = [pf.combined(np.concatenate([e for e, _ in parts], axis=1), np.concatenate([c for _, c in parts]))]
            return sum(len(c) for ((_, c),) in held.values())

        def written() -> Iterator[pa.RecordBatch]:
            for lang, ((entries, counts),) in held.items():
                if len(counts):
                    rows = pf.packed(entries, counts, bits)
                    yield pa.RecordBatch.from_pydict({"lang": [lang] * len(rows["slice"]), **rows}, FILTERS)

        waiting = 0
        for rows in batches:
            for lang, ids in zip(rows.column(0).to_pylist(), rows.column(1)):
                found = phrases_of(np.frombuffer(ids.as_buffer(), np.uint64), lang, k, bitmap)
                if whole is not None:
                    found = found[:, is_marked(np.frombuffer(whole.value, np.uint8), places(found, lang))]
                held.setdefault(lang, []).append((found, np.ones(found.shape[1], np.int64)))
                waiting += found.shape[1]
                if waiting > HELD // 2:
                    waiting = 0
                    if compact() > HELD:
                        yield from written()
                        held = {}
        compact()
        yield from written()
    return run


def _merge(k: int, bits: int, least: int):
    def run(shards: pa.Table) -> pa.Table:
        lang = shards["lang"][0].as_py()
        parts = [pf.unpacked(k, bits, r["slice"], r["fill"], r["rest"], r["counts"]) for r in shards.to_pylist()]
        entries, counts = pf.combined(np.concatenate([e for e, _ in parts], axis=1), np.concatenate([c for _, c in parts]))
        entries, counts = entries[:, counts >= least], counts[counts >= least]
        words = pa.array(np.ascontiguousarray(pf.restored(entries).T).view(np.int64).ravel())
        return pa.table([pa.array([lang] * len(counts), pa.string()),
                         pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * k), words),
                         pa.array(counts), pa.array(places(entries, lang).astype(np.int64))], schema=COUNTED)
    return run


def marked(places_of: DataFrame):
    """A bitmap of fixed size with the places in ``places_of(place)``, sent to all tasks."""
    bitmap = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    pages = places_of.groupBy(F.shiftright("place", 15).alias("page")).agg(F.bitmap_construct_agg(F.col("place").bitwiseAND(32767)).alias("bits"))
    for page, held in pages.toLocalIterator():
        bitmap[page << 12:(page + 1) << 12] = np.frombuffer(held, np.uint8)
    return places_of.sparkSession.sparkContext.broadcast(bitmap.tobytes())


def is_marked(bitmap: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a bitmap holds each place."""
    return (bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 != 0


def frequent_phrases(texts: DataFrame, k: int, bits: int, shorter: DataFrame | None, least: int) -> DataFrame:
    """``lang, words, n, place`` of the phrases of ``k`` words that occur ``least`` times, stored.

    ``shorter`` holds those of ``k - 1`` words.
    """
    likely = None if shorter is None else marked(shorter.select("place"))
    whole = None if shorter is None else likely_phrases(texts, k, bits, likely, least)
    filters = texts.select("lang", "ids").mapInArrow(_count(k, bits, likely, whole), ddl(FILTERS))
    return stored(filters.groupBy("lang", "slice").applyInArrow(_merge(k, bits, least), ddl(COUNTED)), f"phrases_{k}")


def _likely(rows: pa.RecordBatch, bitmap: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """The ids and words of a batch whose ids a bitmap holds."""
    ids, words = rows.column(0).flatten(), rows.column(1).flatten()
    held = pa.array(is_marked(bitmap, ids.to_numpy().view(np.uint64) >> np.uint64(64 - BITMAP_BITS)))
    return ids.filter(held), words.filter(held)


def _check(marks, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, words = _likely(rows, np.frombuffer(marks.value, np.uint8))
            second = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in utf8(words)), np.uint64, len(words))
            pairs = pf.combined(pf.permuted(np.array([ids.to_numpy().view(np.uint64), second])), np.ones(len(ids), np.int64))
            if len(ids):
                found = pf.packed(*pairs, bits)
                yield pa.RecordBatch.from_pydict({"lang": [UNKNOWN] * len(found["slice"]), **found}, FILTERS)
    return run


def _name(marks):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield pa.RecordBatch.from_arrays(list(_likely(rows, np.frombuffer(marks.value, np.uint8))), names=["id", "word"])
    return run


def id_places(ids: DataFrame) -> DataFrame:
    """The places in a bitmap of ``ids(id)``."""
    return ids.select(F.shiftrightunsigned("id", 64 - BITMAP_BITS).alias("place"))


def ids_are_unique(texts: DataFrame, frequent: DataFrame, bits: int) -> bool:
    """Whether no frequent word shares its id with another word.

    Each word's id is paired with a second hash; the pairs travel in filters, and an id may have one only.
    """
    marks = marked(id_places(frequent.select(F.col("words")[0].alias("id"))))
    pairs = (texts.where("words is not null").select("word_ids", "words").mapInArrow(_check(marks, bits), ddl(FILTERS))
             .groupBy("lang", "slice").applyInArrow(_merge(2, bits, 1), ddl(COUNTED)))
    return pairs.groupBy(F.col("words")[0].alias("id")).count().where("count > 1 or id = 0").isEmpty()


def vocabulary(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, word`` for each of ``ids(id)``, and for a few others."""
    words = texts.where("words is not null").select("word_ids", "words")
    return words.mapInArrow(_name(marked(id_places(ids))), "id long, word string").groupBy("id").agg(F.min("word").alias("word"))


def scored(phrases: DataFrame, sizes: DataFrame) -> DataFrame:
    """``lang, words, a, l, r, n, score`` of the candidates that no longer one covers, cut where they score lowest."""
    counts = phrases.select("lang", "words", F.col("n").alias("a"))
    several = counts.where("size(words) > 1")
    covered = (several.where("size(words) > 2")
               .select("lang", F.explode(F.expr("array(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1))")).alias("words"), "a")
               .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    kept = several.join(covered, ["lang", "words"], "left").where("longer is null or longer < a").drop("longer")
    cuts = kept.select("*", F.explode(F.expr("sequence(1, size(words) - 1)")).alias("k")).select(
        "lang", "words", "a", "k", F.expr("slice(words, 1, k)").alias("head"), F.expr("slice(words, k + 1, size(words))").alias("rest"))
    part = lambda name, count: counts.select("lang", F.col("words").alias(name), F.col("a").alias(count))
    cuts = cuts.join(part("head", "l"), ["lang", "head"]).join(part("rest", "r"), ["lang", "rest"]).join(sizes, "lang")
    # Thirty-eight digits hold the products of counts up to ten trillion words.
    wide = lambda c: F.col(c).cast("decimal(38,0)")
    cuts = cuts.withColumn("top", F.lit(1000).cast("decimal(38,0)") * wide("a") * wide("n")).withColumn("bottom", wide("l") * wide("r"))
    cuts = cuts.withColumn("score", F.expr("top div bottom"))
    lowest = cuts.groupBy("lang", "words").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut"))
    return lowest.select("lang", "words", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score")


def collocations(documents: DataFrame, least: int = LEAST, reported: int = REPORTED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of ``documents(text, lang)`` that score highest per language.

    A phrase of 2 to 5 words within a piece of text occurs ``a >= least`` times;
    its score is 1000 times how much more often that is than its two parts
    (``l`` and ``r`` occurrences among ``n`` words) would meet by chance, at the
    cut where that is least.  Phrases that occur only inside a longer one are
    left out.  All counts are exact, over whole texts of any length.  A null
    text counts as empty, a null language as ``und``; repeated rows count each
    time, other columns are ignored, and no words give no rows.
    """
    for seed in itertools.count():
        texts = encoded(documents, seed)
        spoken = texts.where("lang is not null")
        total = spoken.agg(F.sum("n")).first()[0] or 0
        bits = max(5, (total // SLICE).bit_length())
        levels = [frequent_phrases(spoken, 1, bits, None, least)]
        if ids_are_unique(texts, levels[0], bits):
            break
    for k in range(2, LONGEST + 1):
        levels.append(frequent_phrases(spoken, k, bits, levels[-1], least))
    phrases = levels[0]
    for more in levels[1:]:
        phrases = phrases.union(more)
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    top = (scored(phrases, spoken.groupBy("lang").agg(F.sum("n").alias("n")))
           .withColumn("rank", F.rank().over(best)).where(F.col("rank") <= reported))
    top = stored(top.drop("rank"), "best_phrases")
    known = vocabulary(texts, top.select(F.explode("words").alias("id")))
    named = (top.select("lang", "words", F.posexplode("words").alias("at", "id")).join(known, "id")
             .groupBy("lang", "words").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("named"))
             .select("lang", "words", F.array_join("named.word", " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (top.join(named, ["lang", "words"]).withColumn("rank", F.row_number().over(order).cast("long"))
            .where(F.col("rank") <= reported).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
