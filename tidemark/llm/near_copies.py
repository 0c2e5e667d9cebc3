"""Near-duplicate documents by min-max hashing.

Each document is the set of its distinct word shingles.  One hash function
gives two signature values, its minimum and its maximum over the set, so half
as many evaluations fill a signature of the same length.  Documents that agree
on a whole band of values become candidates; candidates are then compared on
their full sets, so a reported link is never an estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import batch, linked_groups, shingles, short_batches, stored, utf8
from tidemark.llm.graph import components

#: Hash functions of a signature; each gives a minimum and a maximum.
HASHES = 128
#: Share of pairs at the threshold that may agree on no band.
MISSED = 1 / 20_000
#: Documents of one tile of a large candidate group.
TILE = 800
#: Shingles compared at once within a tile pair.
COLUMNS = 4096

SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                    ("bands", pa.list_(pa.int64()))])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def signature(items: np.ndarray, hashes: int = HASHES) -> np.ndarray:
    """Minimum and maximum of every hash function over a non-empty set of 64-bit items."""
    rng = np.random.default_rng(20_011)
    factor = rng.integers(0, 2**32, hashes, dtype=np.uint32)[:, None] | np.uint32(1)
    shift = rng.integers(0, 2**32, hashes, dtype=np.uint32)[:, None]
    low = np.full(hashes, 2**32 - 1, np.uint32)
    high = np.zeros(hashes, np.uint32)
    items = (items >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(items), 8192):
        values = items[k:k + 8192] * factor + shift
        low = np.minimum(low, values.min(axis=1))
        high = np.maximum(high, values.max(axis=1))
    return np.concatenate([low, high])


def layout(percent: int) -> tuple[int, int]:
    """Bands, and values of one, for a threshold: the widest bands that miss few enough pairs.

    32 bands of 8 miss a pair of similarity 0.85 once in 26,000 times, 43 bands
    of 6 one of similarity 0.80 once in 480,000 times.
    """
    for band in range(HASHES // 8, 1, -1):
        count = -(-2 * HASHES // band)
        if (1 - (percent / 100) ** band) ** count <= MISSED:
            return count, band
    return 2 * HASHES, 1


def band_keys(items: np.ndarray, percent: int = 85) -> np.ndarray:
    """One key for each band of the set's signature; keys of different bands differ."""
    count, band = layout(percent)
    bands = signature(items, -(-count * band // 2))[:count * band].reshape(count, band)
    return np.array([xxhash.xxh64_intdigest(row.tobytes(), seed=k) for k, row in enumerate(bands)],
                    np.uint64).view(np.int64)


def _sign(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids, out = rows.column(0).to_pylist(), []
            for doc_id, text in zip(ids, utf8(rows.column(1))):
                items = shingles((text or b"").lower().split(), width)
                if doc_id is None:
                    out.append((None, len(items), b"", None))
                elif not len(items):
                    out.append((doc_id, 0, doc_id.to_bytes(8, "big", signed=True), None))
                else:
                    out.append((doc_id, len(items), xxhash.xxh128_digest(items.tobytes()), band_keys(items, percent)))
            yield batch(SIGNED, zip(*out)) if out else batch(SIGNED, [[]] * 4)
    return run


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The size of the intersection of every two sets, as products of indicator columns."""
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    rank = np.cumsum(holders > 1) - 1
    both = holders[column] > 1
    row, column = row[both], rank[column[both]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        lo, hi = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        holds[row[lo:hi], column[lo:hi] - start] = 1
        shared += holds @ holds.T
    return shared


def _compare(width: int, percent: int):
    def run(rows: pa.Table) -> pa.Table:
        ids = rows.column("id").to_numpy()
        sets = [shingles((t or b"").lower().split(), width) for t in utf8(rows.column("text").combine_chunks())]
        size = np.array([len(s) for s in sets], np.float64)
        shared = shared_counts(sets)
        links = 100 * shared >= percent * (size[:, None] + size - shared)
        np.fill_diagonal(links, False)
        a, b = [np.array([], np.int64)], [np.array([], np.int64)]
        for group in linked_groups(links):
            members = np.sort(ids[group])
            a.append(np.full(len(members) - 1, members[0]))
            b.append(members[1:])
        return pa.table([np.concatenate(a), np.concatenate(b)], schema=LINKS)
    return run


def near_copies(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents(doc_id, text)``.

    Documents are linked when their sets of ``width``-word shingles (white-space
    separated words, A-Z lower-cased; the whole sequence if shorter) share at
    least ``percent`` per cent of their union.  ``component_id`` is the smallest
    doc_id reachable over links, and ``kept`` marks the document that has it.

    Exact copies are reduced to one representative first.  Band agreement then
    joins representatives to candidate groups, whose members are compared on
    their full sets within tiles of bounded size; a tile pair returns a spanning
    forest instead of its links, so a group of n near copies gives about n rows.

    Texts that are null or hold no word have an empty set and are linked with
    nothing.  Rows without a doc_id are kept and have no component.  Repeated
    rows give repeated results; other columns are ignored.
    """
    documents = short_batches(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    signed = stored(documents.mapInArrow(
        _sign(width, percent), "doc_id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    first = signed.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    bands = (signed.join(first, (signed.set_key == first.set_key) & (signed.doc_id == first.first_id), "left_semi")
             .select(F.col("doc_id").alias("id"), F.explode("bands").alias("band")))
    shared = bands.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    near = bands.join(shared, "band").where("id > low").select(F.col("id").alias("a"), F.col("low").alias("b"))
    groups = stored(components(near), "candidate-groups")
    links = _links(documents, groups, width, percent)
    linked = components(links)
    return (signed.drop("bands").join(first, "set_key")
            .join(linked, F.col("first_id") == F.col("id"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def _links(documents: DataFrame, groups: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between the members of each candidate group, reduced to spanning forests.

    A group of several tiles is compared by pairs of tiles, which also cover the
    pairs within a tile; a group of one tile is compared once.  Texts are always
    joined by sorting, so memory and shuffles follow the input at every size.
    """
    tiles = groups.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    placed = groups.join(tiles, "component").select(
        "id", "component", "tiles", F.pmod(F.xxhash64("id"), "tiles").cast("int").alias("tile"))
    return (documents.join(placed.hint("merge"), F.col("doc_id") == F.col("id"))
            .select("id", "text", "component", "tiles", "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
            .where("tiles = 1 or other <> tile")
            .select("id", "text", "component", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"))
            .groupBy("component", "i", "j").applyInArrow(_compare(width, percent), "a long, b long"))
