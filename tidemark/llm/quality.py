"""Text quality by a regularised quadratic discriminant.

Documents become a few transformed statistics.  Each class has a mean and a
covariance, shrunk towards a sphere; a document's score comes from the
difference of its log densities, by Mahalanobis distances over Cholesky
factors that are computed once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import batch, short_batches

#: Statistics of a document, in order.
FEATURES = ("log_words", "word_length", "upper", "digits", "symbols", "bars", "lines", "stops",
            "distinct", "top_word", "repeats", "entropy")
#: Weight of the sphere in a class covariance.
SHRINKAGE = 0.05

MEASURED = pa.schema([("doc_id", pa.int64()), ("stats", pa.list_(pa.float64()))])
SCORED = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def _share(part: float, whole: float) -> float:
    """The log odds of a share, finite for none and all."""
    return float(np.log((part + 0.5) / (whole - part + 0.5)))


def statistics(text: bytes) -> list[float]:
    """The transformed statistics of a UTF-8 text; an empty one has them too."""
    size = len(text)
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    upper, lower = int(seen[65:91].sum()), int(seen[97:123].sum())
    words = text.split()
    number, counts = len(words), Counter(words)
    shares = seen[seen > 0] / max(size, 1)
    plain = upper + lower + int(seen[48:58].sum() + seen[128:].sum() + seen[[9, 10, 13, 32, 44, 46]].sum())
    return [float(np.log1p(number)), float(np.log1p(size / max(number, 1))), _share(upper, upper + lower),
            _share(int(seen[48:58].sum()), size), _share(size - plain, size), _share(int(seen[124]), size),
            _share(int(seen[10]), size), _share(int(seen[46]), size), _share(len(counts), number),
            _share(max(counts.values(), default=0), number),
            _share(sum(map(bytes.__eq__, words, words[1:])), number), float(-(shares * np.log2(shares)).sum())]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        texts = rows.column(1).cast(pa.binary()).to_pylist()
        yield batch(MEASURED, (rows.column(0), [statistics(t or b"") for t in texts]))


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id, stats`` for every row of ``documents(doc_id, text)``; a null text counts as empty."""
    return short_batches(documents.select(F.col("doc_id").cast("long"), "text")).mapInArrow(_measure, "doc_id long, stats array<double>")


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for rows in batches:
        label = rows.column(0).to_numpy()
        x = np.array(rows.column(1).flatten()).reshape(len(label), -1)
        x = np.hstack([np.ones((len(x), 1)), x])
        for k in np.unique(label):
            sums[int(k)] = sums.get(int(k), 0) + x[label == k].T @ x[label == k]
    for k, total in sums.items():
        yield pa.RecordBatch.from_pydict({"label": [k] * total.size, "cell": np.arange(total.size, dtype=np.int32),
                                          "total": total.ravel()},
                                         schema=pa.schema([("label", pa.int32()), ("cell", pa.int32()), ("total", pa.float64())]))


class Discriminant:
    """Class means, shrunk covariances' Cholesky factors and log determinants, and the log odds of the classes."""

    def __init__(self, moments: dict[int, np.ndarray], shrinkage: float):
        count = {k: m[0, 0] for k, m in moments.items()}
        self.odds = float(np.log((count.get(1, 0) + 0.5) / (count.get(0, 0) + 0.5)))
        self.classes = []
        if min(count.get(0, 0), count.get(1, 0)) < 2:
            return  # nothing to tell apart: the share of the classes decides
        pooled = sum(moments.values())
        centre = pooled[0, 1:] / pooled[0, 0]
        self.centre, self.scale = centre, np.sqrt(np.maximum(np.diag(pooled)[1:] / pooled[0, 0] - centre**2, 1e-9))
        for k in (0, 1):
            mean = moments[k][0, 1:] / count[k]
            spread = (moments[k][1:, 1:] / count[k] - np.outer(mean, mean)) / np.outer(self.scale, self.scale)
            sphere = np.eye(len(mean)) * max(np.trace(spread) / len(mean), 1e-6)
            factor = np.linalg.cholesky((1 - shrinkage) * spread + shrinkage * sphere)
            self.classes.append(((mean - centre) / self.scale, np.linalg.inv(factor), 2 * np.log(np.diag(factor)).sum()))

    def score(self, stats: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row of statistics."""
        gain = np.full(len(stats), self.odds)
        if self.classes:
            x = (stats - self.centre) / self.scale
            for sign, (mean, inverse, size) in zip((-1, 1), self.classes):
                gain -= sign * 0.5 * ((((x - mean) @ inverse.T) ** 2).sum(axis=1) + size)
        return 1 / (1 + np.exp(-np.clip(gain, -700, 700)))


def fit(measured: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """The discriminant of ``labels(doc_id, label)``, 0 or 1, over the statistics of their documents.

    All labelled rows count; other labels and nulls are ignored.  Tasks send
    sums of products, a few hundred numbers in all.
    """
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
    sums = (measured.join(known, "doc_id").select("label", "stats").mapInArrow(_moments, "label int, cell int, total double")
            .groupBy("label", "cell").agg(F.sum("total").alias("total")).orderBy("label", "cell").toPandas())
    side = len(FEATURES) + 1
    return Discriminant({int(k): g["total"].to_numpy().reshape(side, side) for k, g in sums.groupby("label")}, shrinkage)


def score(measured: DataFrame, model: Discriminant) -> DataFrame:
    """``doc_id, score`` for every row of ``measured``: the probability that the label is 1."""
    shared = measured.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            stats = np.array(rows.column(1).flatten()).reshape(rows.num_rows, -1)
            yield batch(SCORED, (rows.column(0), shared.value.score(stats)))

    return measured.select("doc_id", "stats").mapInArrow(run, "doc_id long, score double")
