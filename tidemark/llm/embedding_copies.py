"""Near-duplicate embeddings by int8 tile products with error bounds.

Vectors of one label are compared tile by tile.  A product of vectors rounded
to 8 bits differs from the true cosine by no more than a bound known for each
vector, so only pairs that may reach the threshold are computed in double
precision, and none that does is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import linked_groups, stored
from tidemark.llm.graph import components

#: Vectors of one tile.
TILE = 1500
#: Pairs recomputed in double precision at once.
PAIRS = 1 << 16
#: Room for rounding in the products of unit vectors, far above what doubles need.
SLACK = 1e-9

FOUND = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("low", pa.int64())])


def quantised(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, scales and exact error lengths of unit row vectors."""
    scale = np.abs(unit).max(axis=1) / 127
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(unit - codes * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Boolean matrix of the pairs whose cosine in double precision reaches the threshold.

    With u = su*qu + eu, the product u.v differs from su*sv*(qu.qv) by
    eu.v + (u - eu).ev, at most |eu| + (1 + |eu|) * |ev| for unit vectors.
    """
    sizes = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1)
    (a, sa, ea), (b, sb, eb) = quantised(left / sizes[0][:, None]), quantised(right / sizes[1][:, None])
    rough = np.zeros((len(left), len(right)))
    for k in range(0, left.shape[1], 1024):  # sums of 1,024 products of 8-bit values are exact in 32-bit floats
        rough += a[:, k:k + 1024].astype(np.float32) @ b[:, k:k + 1024].astype(np.float32).T
    rough *= sa[:, None] * sb
    rough += ea[:, None] + (1 + ea[:, None]) * eb + SLACK
    i, j = np.nonzero(rough >= threshold)
    links = np.zeros(rough.shape, bool)
    for k in range(0, len(i), PAIRS):
        x, y = i[k:k + PAIRS], j[k:k + PAIRS]
        links[x, y] = np.einsum("ij,ij->i", left[x], right[y]) / (sizes[0][x] * sizes[1][y]) >= threshold
    return links


def _compare(threshold: float):
    def run(rows: pa.Table) -> pa.Table:
        ids, tile = rows.column("vec_id").to_numpy(), rows.column("tile").to_numpy()
        vectors = np.array(rows.column("embedding").combine_chunks().flatten(), np.float64).reshape(len(ids), -1)
        first = tile == tile.min()
        if first.all():
            links = linked_pairs(vectors, vectors, threshold)
            links |= links.T
        else:
            order = np.argsort(~first, kind="stable")
            ids, vectors, n = ids[order], vectors[order], int(first.sum())
            links = np.zeros((len(ids), len(ids)), bool)
            links[:n, n:] = linked_pairs(vectors[:n], vectors[n:], threshold)
            links |= links.T
        links &= ids[:, None] != ids
        low = np.zeros(len(ids), np.int64)
        for group in linked_groups(links):
            low[group] = ids[group].min()
        count = links.sum(axis=1)
        found = count > 0
        return pa.table([ids[found], count[found], low[found]], schema=FOUND)
    return run


def embedding_copies(embeddings: DataFrame, threshold: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``embeddings(vec_id, embedding, label)``.

    Two vectors are linked when their labels are equal and their cosine is at
    least ``threshold``.  ``n_links`` counts a vector's links, ``component_id`` is
    the smallest vec_id reachable over links, and ``kept`` marks the vector that
    has it.  A label of any size is split into tiles of about ``TILE`` vectors and
    compared by pairs of tiles; each pair returns counts and a spanning forest,
    never its links.

    Vectors that are null, empty, zero or hold null or non-finite components,
    and those without a label, link with nothing; so do vectors of different
    length.  Rows without a vec_id are kept and have no component.  Equal rows
    count as one vector.
    """
    embeddings = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", "label")
    sound = ("vec_id is not null and label is not null and size(embedding) > 0"
             " and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
             " and exists(embedding, x -> x <> 0)")
    vectors = (embeddings.where(F.expr(sound))
               .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label",
                       F.size("embedding").alias("length")).distinct())
    tiles = vectors.groupBy("label", "length").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    pairs = (vectors.join(tiles, ["label", "length"])
             .withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("vec_id", "embedding", "label", "length", "tile",
                     F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j")))
    found = stored(pairs.groupBy("label", "length", "i", "j").applyInArrow(
        _compare(threshold), "vec_id long, links long, low long"), "embedding-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    linked = components(found.select(F.col("vec_id").alias("a"), F.col("low").alias("b")))
    return (embeddings.select("vec_id").join(links, "vec_id", "left")
            .join(linked, F.col("vec_id") == F.col("id"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
