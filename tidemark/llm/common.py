"""Helpers shared by the corpus operators: Arrow batches, word lists, stored tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidemark.session import fresh_path

#: Odd 64-bit multipliers that combine and mix hashes.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xC2B2AE3D27D4EB4F)
#: Texts sent to Python at once.
BATCH_ROWS = 500


def stored(df: DataFrame, label: str, rows_per_file: int = 0) -> DataFrame:
    """The rows written as Parquet to shared storage and read back.

    Later steps then survive the loss of the executors that computed them, and
    do not compute them again.  Readers and writers hold up to some thousand rows
    of a file at once; ``rows_per_file`` bounds them where single rows are large.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def short_batches(df: DataFrame) -> DataFrame:
    """The rows, with at most ``BATCH_ROWS`` of them sent to Python at once.

    A batch of long texts takes memory in the JVM and in Python, several times
    over.  The session's setting is changed only where it is Spark's default.
    """
    conf = df.sparkSession.conf
    if conf.get("spark.sql.execution.arrow.maxRecordsPerBatch") == "10000":
        conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return df


def utf8(column: pa.Array) -> list[bytes | None]:
    """The column's texts as UTF-8 bytes, without decoding them."""
    return column.cast(pa.binary()).to_pylist()


def beside(documents: DataFrame, columns: str) -> StructType:
    """The schema of the first column of ``documents``, whatever its type, and of more columns."""
    return StructType([documents.schema[0], *StructType.fromDDL(columns)])


def with_first(rows: pa.RecordBatch, columns: dict[str, Iterable], schema: pa.Schema) -> pa.RecordBatch:
    """The first column of ``rows`` and more columns of as many values."""
    return pa.RecordBatch.from_arrays(
        [rows.column(0), *(pa.array(v, type=schema.field(k).type) for k, v in columns.items())],
        names=[rows.schema.names[0], *columns])


def batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """A record batch of the given columns (lists, NumPy or Arrow arrays)."""
    return pa.RecordBatch.from_arrays([
        c if isinstance(c, pa.Array) else pa.array(c, type=f.type)
        for c, f in zip(columns, schema, strict=True)], schema=schema)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def shingles(words: list[bytes], width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words (of all words together if fewer)."""
    hashes = word_hashes(words)
    width = min(width, len(words))
    if not width:
        return hashes
    runs = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        runs = (runs + hashes[k:len(words) - width + 1 + k]) * MIX_B + MIX_A
    runs ^= runs >> np.uint64(29)
    runs *= MIX_A
    return np.unique(runs ^ (runs >> np.uint64(32)))


def linked_groups(links: np.ndarray) -> Iterator[np.ndarray]:
    """The connected groups of two and more rows in a symmetric boolean matrix."""
    free = links.any(axis=1)
    for start in np.flatnonzero(free):
        if not free[start]:
            continue
        group = np.zeros(len(links), bool)
        group[start] = True
        frontier = np.array([start])
        while len(frontier):
            reached = links[frontier].any(axis=0) & ~group
            group |= reached
            frontier = np.flatnonzero(reached)
        free &= ~group
        yield np.flatnonzero(group)
