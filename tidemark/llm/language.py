"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to five bytes, with the counts
of the bytes that followed them.  A byte costs the negative logarithm of its
probability in the longest context that has seen it, plus the price of the
escapes from the longer ones that have not.  The counts are frozen after
learning, and the language under which a text codes shortest is its prediction.

With frozen counts, a byte's cost is a sum of two parts: one depends on the
longest known run of bytes that ends with it, the other on the run that ends
before it.  So the trees of all languages are merged into one, each place of a
text is looked up in it once, and a text's code length is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tidemark.llm.common import batch, beside, short_batches, stored, with_first

#: Bytes of the longest run that is counted: a context of five and what follows it.
LONGEST = 6
#: Characters learnt per language; of languages with more, a sample of about this size.
LEARNT = 1 << 22
#: A language is learnt if it has at least one in so many of all labelled characters.
RAREST = 1000
#: Runs of all languages in the merged tree, and table entries for all runs and languages.
RUNS, ENTRIES = 1 << 17, 1 << 26
#: Bytes counted at once, and bytes looked up at once.
PIECE, LOOKED_UP = 1 << 20, 1 << 16
#: Bytes that stand between texts; no run holds them.
GAP = b"\0" * (LONGEST - 1)
#: Prediction for texts without a letter.
UNDETERMINED = "und"

COUNTS = pa.schema([("lang", pa.string()), ("run", pa.int64()), ("seen", pa.int64())])
PREDICTED = pa.schema([("lang_pred", pa.string()), ("score", pa.float64())])


class Model(NamedTuple):
    """The merged context tree.

    A run is a place in ``costs``; run 0 is the empty one, and the last stands for
    gaps.  While a run may still grow to the left it has a number below ``inner``,
    which rises with its length; a run found is ``inner`` plus its place.
    """
    names: list[str]
    inner: int
    #: What a growing run becomes with each of 256 bytes to its left; the last row keeps those found.
    grown: np.ndarray
    #: Where a place stands after its last two bytes.
    pairs: np.ndarray
    #: Per language, what a run adds to a text's code length, and what of it falls to the byte after it.
    costs: np.ndarray
    escapes: np.ndarray


def plain_bytes(text: str) -> bytes:
    """The bytes of a text whose contexts count."""
    return text.lower().encode("utf-8", "replace").replace(b"\0", b" ")


def runs_ending(data: np.ndarray) -> np.ndarray:
    """The last ``LONGEST`` bytes at each place after a gap, the latest byte in the highest place."""
    runs = np.zeros(len(data) - len(GAP), np.uint64)
    for back in range(LONGEST):
        runs |= data[len(GAP) - back:len(data) - back].astype(np.uint64) << np.uint64(56 - 8 * back)
    return runs


def totals(runs: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs and their counts."""
    order = np.argsort(runs)
    runs = runs[order]
    starts = np.flatnonzero(np.concatenate(([True], runs[1:] != runs[:-1]))) if len(runs) else order
    return runs[starts], np.add.reduceat(seen[order], starts) if len(runs) else seen


def of_all_lengths(runs: np.ndarray, seen: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Counts of the runs of each length, with the length in the lowest byte, from those of the longest."""
    for length in range(LONGEST, 0, -1):
        unused = np.uint64(64 - 8 * length)
        whole = runs >> unused & np.uint64(255) != 0  # others reach into the gap before a text
        short, count = totals(runs[whole] >> unused, seen[whole])
        yield short << unused | np.uint64(length), count


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: dict[str, list[bytes]] = {}
    held: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def add(lang: str) -> None:
        data = GAP + GAP.join(waiting.pop(lang))
        for start in range(0, len(data) - len(GAP), PIECE):
            runs = np.sort(runs_ending(np.frombuffer(data[start:start + PIECE + len(GAP)], np.uint8)))
            runs = runs[runs >> np.uint64(56) != 0]
            old, seen = held.get(lang, (np.zeros(0, np.uint64), np.zeros(0, np.int64)))
            held[lang] = totals(np.concatenate([old, runs]), np.concatenate([seen, np.ones(len(runs), np.int64)]))

    sizes: dict[str, int] = {}
    for rows in batches:
        for lang, text in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
            waiting.setdefault(lang, []).append(plain_bytes(text))
            sizes[lang] = sizes.get(lang, 0) + len(text)
            if sizes[lang] >= PIECE:
                add(lang)
                sizes[lang] = 0
    for lang in list(waiting):
        add(lang)
    for lang, found in held.items():
        for runs, seen in of_all_lengths(*found):
            yield batch(COUNTS, ([lang] * len(runs), runs.view(np.int64), seen))


def merged(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> Model:
    """The model of languages with the given runs and counts.

    With a run, all runs within it must be there, at least as often.  A context
    seen n times, with d distinct known bytes after it, gives a byte seen k times
    the probability k / (n + d), and what is left to the escape.  The empty
    context counts the known bytes; below it, all 256 are equally likely.
    """
    names = sorted(counts)
    runs = np.unique(np.concatenate([np.zeros(1, np.uint64), *(r for r, _ in counts.values())]))
    length = (runs & np.uint64(255)).astype(np.int64)
    unused = (64 - 8 * length).astype(np.uint64)
    # A run without its first byte, and without its last.
    tail = np.where(length > 1, (runs >> (unused + np.uint64(8)) % np.uint64(64)) << (unused + np.uint64(8)) % np.uint64(64), 0)
    head = np.where(length > 1, (runs >> np.uint64(8) << np.uint64(16)), 0)
    shorter = np.maximum(length - 1, 0).astype(np.uint64)
    tail, head = np.searchsorted(runs, tail | shorter), np.searchsorted(runs, head | shorter)
    levels = [np.flatnonzero(length == k) for k in range(1, LONGEST + 1)]

    costs, escapes = np.zeros((2, len(names), len(runs) + 1), np.float32)
    for k, name in enumerate(names):
        seen = np.zeros(len(runs))
        seen[np.searchsorted(runs, counts[name][0])] = counts[name][1]
        seen[0] = seen[levels[0]].sum()
        known = np.flatnonzero(seen[1:]) + 1
        followed = np.bincount(head[known], seen[known], len(runs))
        distinct = np.bincount(head[known], minlength=len(runs))
        space = np.maximum(seen + distinct, 1)
        escape = np.where(distinct > 0, -np.log2(np.where(distinct > 0, seen - followed + distinct, 1) / space), 0)
        own = np.full(len(runs), 8.0)
        for level in levels:
            escape[level] += escape[tail[level]]
            with_own = level[seen[level] > 0]
            own[level] = own[tail[level]]
            own[with_own] = -np.log2(seen[with_own] / space[head[with_own]]) - escape[head[with_own]]
        costs[k, :-1], escapes[k, :-1] = own + escape, escape

    # Growing runs by length, so that a step never leads to a lower number.
    growing = np.unique(tail)
    growing = growing[np.argsort(length[growing], kind="stable")]
    inner = len(growing)
    number = np.arange(inner, inner + len(runs), dtype=np.int32)
    number[growing] = np.arange(inner)
    left = (runs >> unused % np.uint64(64) & np.uint64(255)).astype(np.int64)
    grown = np.zeros((inner + 1, 256), np.int32)
    grown[:inner] = growing[:, None] + inner
    grown[number[tail[1:]], left[1:]] = number[1:]
    grown[0, 0] = inner + len(runs)
    last, before = np.arange(1 << 16) & 255, np.arange(1 << 16) >> 8
    pairs = grow(grown.ravel(), inner, grown[0, last], before)
    return Model(names, inner, grown.ravel(), pairs, costs, escapes)


def grow(grown: np.ndarray, inner: int, runs: np.ndarray, left: np.ndarray) -> np.ndarray:
    """The runs after one more byte to the left; those found stay."""
    return np.maximum(runs, grown.take((np.minimum(runs, inner) << 8) + left))


def longest_runs(model: Model, data: np.ndarray) -> np.ndarray:
    """The longest known run that ends at each place after the first gap."""
    data = data.astype(np.int32)
    left = lambda back: data[len(GAP) - back:len(data) - back]
    found = model.pairs.take((left(1) << 8) + left(0))
    for back in range(2, LONGEST):
        found = grow(model.grown, model.inner, found, left(back))
    return found - model.inner


def code_lengths(model: Model, texts: list[bytes]) -> np.ndarray:
    """Bits that each text takes under each language, as (texts, languages)."""
    data = np.frombuffer(GAP + b"".join(t + GAP for t in texts), np.uint8)
    ends = np.cumsum([len(t) + len(GAP) for t in texts])
    starts = np.concatenate(([0], ends[:-1]))
    bits = np.zeros((len(texts), len(model.names)))
    for start in range(0, int(ends[-1]), LOOKED_UP):
        runs = longest_runs(model, data[start:start + LOOKED_UP + len(GAP)])
        lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(starts, start + len(runs))
        cuts = np.maximum(starts[lo:hi] - start, 0)
        last = ends[lo:hi] - len(GAP) - 1 - start
        closed = np.flatnonzero((last >= 0) & (last < len(runs)))
        for k in range(len(model.names)):
            bits[lo:hi, k] += np.add.reduceat(model.costs[k][runs], cuts, dtype=np.float64)
            bits[lo + closed, k] += model.escapes[k][0] - model.escapes[k][runs[last[closed]]]
    return bits


def learn(labelled: DataFrame, learnt: int = LEARNT) -> Model:
    """The context trees of the languages in ``labelled(lang, text)``.

    Rows without a language or a text are ignored.  Of a language with more than
    ``learnt`` characters, rows are drawn by a hash of all their plain columns, so
    that about as many remain.  A tree keeps its language's most frequent runs;
    the fewer, the more languages there are, so the model takes at most some
    hundred megabytes.  Languages with less than a thousandth of all characters are
    not learnt.
    """
    labelled = labelled.where("lang is not null and text <> ''")
    sizes = stored(labelled.groupBy("lang").agg(F.sum(F.length("text").cast("long")).alias("size")), "languages")
    total = sizes.agg(F.sum("size")).first()[0]
    if not total:
        return Model([], 0, *np.zeros((4, 0)))
    share = {r.lang: min(1.0, learnt / r.size) for r in sizes.where(F.col("size") >= total / RAREST).collect()}
    shares = labelled.sparkSession.createDataFrame(list(share.items()), "known string, share double")
    plain = [F.col(f"`{f.name}`") for f in labelled.schema if isinstance(f.dataType, AtomicType)]
    drawn = F.pmod(F.xxhash64(*plain), F.lit(1 << 30)) < F.col("share") * (1 << 30)
    texts = labelled.join(F.broadcast(shares), F.col("lang") == F.col("known")).where(drawn).select("lang", "text")
    sums = stored(short_batches(texts).mapInArrow(_count, "lang string, run long, seen long")
                  .groupBy("lang", "run").agg(F.sum("seen").alias("seen")), "byte_runs")
    most = min(RUNS, ENTRIES // len(share)) // len(share)
    least: dict[str, int] = {}
    for lang, found in sums.groupBy("lang", "seen").count().toPandas().groupby("lang"):
        found = found.sort_values("seen", ascending=False)
        fits = found["seen"][found["count"].cumsum() <= most]
        least[lang] = int(fits.min()) if len(fits) else int(found["seen"].max()) + 1
    kept = labelled.sparkSession.createDataFrame(list(least.items()), "known string, least long")
    rows = sums.join(F.broadcast(kept), F.col("lang") == F.col("known")).where("seen >= least").select("lang", "run", "seen").toPandas()
    return merged({str(lang): (found["run"].to_numpy().view(np.uint64), found["seen"].to_numpy()) for lang, found in rows.groupby("lang")})


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for rows in batches:
            best, score = [UNDETERMINED] * len(rows), [0.0] * len(rows)
            waiting, held, size = [], [], 0
            for k, text in enumerate(rows.column(1).to_pylist()):
                if known.names and text and any(map(str.isalpha, text)):
                    waiting.append(k)
                    held.append(plain_bytes(text))
                    size += len(text)
                if waiting and (size >= PIECE or k == len(rows) - 1):
                    bits = code_lengths(known, held)
                    low = bits.argmin(axis=1)
                    for j, name, p in zip(waiting, low, 1 / np.exp2(bits.min(axis=1, keepdims=True) - bits).sum(axis=1)):
                        best[j], score[j] = known.names[name], float(p)
                    waiting, held, size = [], [], 0
            yield with_first(rows, {"lang_pred": best, "score": score}, PREDICTED)
    return run


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents(doc_id, text)``.

    ``score`` is the probability of the predicted language, given the code
    lengths of the whole text under all learned languages.  ``doc_id`` is handed on
    and may have any type.  Texts that are null or
    have no letter get ``und`` and 0, as does every text when nothing was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    documents = short_batches(documents.select("doc_id", "text"))
    return documents.mapInArrow(_predict(shared), beside(documents, "lang_pred string, score double"))


def fold(parts: int) -> Column:
    """A document's fold, from a checksum of its doc_id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts
