"""Benchmark decontamination by Wu-Manber multi-pattern search over words.

The patterns are the windows of consecutive words of the benchmark items.  A
shift table over pairs of adjacent words tells how far the search may jump,
the last pair selects a bucket of windows, and a direct comparison confirms
each occurrence.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import batch, beside, short_batches, stored, utf8, with_first

#: Bytes of benchmark windows held by one search pass; more windows take more passes.
PASS_BYTES = 32 << 20

#: Upper-case ASCII letters become lower-case, all other ASCII but digits and letters a blank.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()

#: The same words as a pattern over text in either case.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

WINDOWS = pa.schema([("window", pa.binary()), ("item_id", pa.int64())])
HITS = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()),
                  ("item_ids", pa.list_(pa.int64())),
                  ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])
HITS_DDL = "n_words long, n_hit long, item_ids array<long>, spans array<struct<start: long, end: long>>"


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return (text or b"").translate(WORD_BYTES).split()


class Patterns:
    """Word windows of one length, searched together (Wu-Manber).

    ``shift`` holds, for each pair of adjacent words in a window, the smallest
    distance of the pair from a window's end; any other pair lets the search
    jump over a whole window but one word.  Windows of one word use single words.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], set[int]], length: int):
        self.length, self.block = length, min(2, length)
        self.shift: dict = {}
        self.buckets: dict = defaultdict(list)
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                pair = window[end - self.block:end]
                self.shift[pair] = min(self.shift.get(pair, length), length - end)
            self.buckets[window[-self.block:]].append((window, items))

    def find(self, text: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start and items of every window that occurs in the text."""
        length, block, far = self.length, self.block, self.length - self.block + 1
        end, shift = length, self.shift.get
        while end <= len(text):
            pair = tuple(text[end - block:end])
            step = shift(pair, far)
            if not step:
                for window, items in self.buckets[pair]:
                    if tuple(text[end - length:end]) == window:
                        yield end - length, items
                step = 1
            end += step


def _windows(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            out = []
            for item_id, text in zip(rows.column(0).to_pylist(), utf8(rows.column(1))):
                item = words(text)
                for k in range(max(len(item) - length, 0) + 1 if item else 0):
                    out.append((b" ".join(item[k:k + length]), item_id))
            yield batch(WINDOWS, zip(*out) if out else [[], []])
    return run


def _search(patterns, only_hits: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
        for window, item_id in patterns.value:
            window = tuple(window.split())
            by_length[len(window)][window].add(item_id)
        searches = [Patterns(w, n) for n, w in sorted(by_length.items())]
        for rows in batches:
            out, kept = [], []
            for text in utf8(rows.column(1)):
                document, found, items = words(text), [], set()
                for search in searches:
                    for start, held in search.find(document):
                        found.append((start, start + search.length))
                        items |= held
                kept.append(bool(found) or not only_hits)
                if kept[-1]:
                    out.append(hit(len(document), found, sorted(items)))
            if out:
                yield with_first(rows.filter(pa.array(kept)), dict(zip(HITS.names, zip(*out))), HITS)
    return run


def hit(length: int, found: list[tuple[int, int]], items: list[int]) -> tuple:
    """A row of ``HITS`` for a document of ``length`` words."""
    spans = merged(found)
    return length, sum(b - a for a, b in spans), items, [{"start": a, "end": b} for a, b in spans]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of word spans as disjoint spans in order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def contamination(documents: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, spans`` for every row of ``documents(doc_id, text)``.

    A window is ``window`` consecutive words of an item of ``items(item_id,
    text)``; a shorter item is one window.  ``n_hit`` counts the document's words
    that lie in an occurrence of any window, ``spans`` are their word positions
    (end exclusive), and ``item_ids`` the items with an occurring window.

    The windows are sent to every executor only in parts of at most about
    ``PASS_BYTES``; a larger benchmark takes several passes over the documents,
    whose hits are merged.  ``doc_id`` is handed on and may have any type.  Null texts have no words; items without words or
    without an item_id match nothing.  Rows are returned as often as they come.
    """
    documents = short_batches(documents.select("doc_id", "text"))
    windows = stored(items.select(F.col("item_id").cast("long").alias("item_id"), "text").where("item_id is not null")
                     .mapInArrow(_windows(window), "window binary, item_id long").distinct(), "windows")
    held = windows.agg(F.coalesce(F.sum(F.length("window") + 100), F.lit(0))).first()[0]
    passes = held // PASS_BYTES + 1
    send = documents.sparkSession.sparkContext.broadcast
    parts = [send([tuple(r) for r in windows.where(F.pmod(F.xxhash64("window", "item_id"), F.lit(passes)) == k).collect()])
             for k in range(passes)]
    if passes == 1:
        return documents.mapInArrow(_search(parts[0], False), beside(documents, HITS_DDL))
    return _several_passes(documents, parts)


def _several_passes(documents: DataFrame, parts: list) -> DataFrame:
    """Hits of each part of the windows, merged for every distinct text and joined to its rows."""
    keyed = documents.withColumn("key", F.xxhash64("text"))
    texts = keyed.select("key", "text")
    found = reduce(DataFrame.union, [texts.mapInArrow(_search(part, True), beside(texts, HITS_DDL)) for part in parts])
    hits = found.groupBy("key", "n_words").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
        F.flatten(F.collect_list("spans")).alias("spans"))
    hits = hits.mapInArrow(_union, beside(hits, HITS_DDL))
    return (keyed.select("doc_id", "key", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
            .join(hits, ["key", "n_words"], "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
                    F.coalesce("spans", F.array().cast("array<struct<start: long, end: long>>")).alias("spans")))


def _union(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        out = [hit(row["n_words"], [(s["start"], s["end"]) for s in row["spans"]], row["item_ids"]) for row in rows.to_pylist()]
        if out:
            yield with_first(rows, dict(zip(HITS.names, zip(*out))), HITS)
