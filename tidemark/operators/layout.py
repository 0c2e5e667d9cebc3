"""Laying a table out by several columns at once, so that a lookup by any of them opens few files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits by which each column is sliced.
BITS = 5
#: Rows from which the slices' bounds are estimated; the table's content does not depend on them.
SAMPLED = 50_000


def slice_bounds(rows: DataFrame, columns: list[str]) -> dict[str, list]:
    """For each column, values that cut a sample of the rows into ``2 ** BITS`` slices of about equal size."""
    total = rows.count()
    sample = rows.select(*columns).sample(min(1.0, SAMPLED / max(total, 1)), seed=7).limit(2 * SAMPLED).collect()
    bounds = {}
    for c in columns:
        values = sorted(r[c] for r in sample if r[c] is not None)
        cuts = {values[len(values) * k >> BITS] for k in range(1, 1 << BITS)} if values else set()
        bounds[c] = sorted(cuts)
    return bounds


def slice_number(column: str, cuts: list) -> Column:
    """The number of bounds at or below the column's value; NULL lies in the first slice."""
    if not cuts:
        return F.lit(0)
    return F.coalesce(F.size(F.filter(F.array(*[F.lit(v) for v in cuts]), lambda v: v <= F.col(column))), F.lit(0))


def interleaved(numbers: list[str]) -> Column:
    """A place on the curve that visits neighbouring slices of all columns together: the numbers' bits in turn."""
    bits = [F.shiftleft(F.shiftright(n, k).bitwiseAND(1), k * len(numbers) + at) for at, n in enumerate(numbers) for k in range(BITS)]
    return reduce(lambda a, b: a + b, bits)


def write_clustered(rows: DataFrame, path: str, columns: list[str], files: int) -> dict[str, list]:
    """Write rows along the curve over ``columns`` in about ``files`` files; returns the slices' bounds.

    The columns themselves settle the order within a place, so a place that
    holds very many rows is split over several files.
    """
    bounds = slice_bounds(rows, columns)
    numbers = {f"_slice_{c}": slice_number(c, cuts) for c, cuts in bounds.items()}
    order = ["_place", *columns]
    placed = rows.withColumns(numbers).withColumn("_place", interleaved(list(numbers))).drop(*numbers)
    placed.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_place").write.parquet(path)
    return bounds


def opened_share(stored: DataFrame, lookups: dict[str, list[tuple]]) -> dict[str, float]:
    """The mean share of files whose least and greatest value leave room for each lookup's range ``(low, high)``."""
    files = stored.groupBy(F.input_file_name()).agg(*[f(c).alias(f"{f.__name__}_{c}") for c in lookups for f in (F.min, F.max)])
    opened = [F.count_if((F.col(f"min_{c}") <= high) & (F.col(f"max_{c}") >= low)).alias(f"{c}_{k}")
              for c, ranges in lookups.items() for k, (low, high) in enumerate(ranges)]
    row = files.agg(F.count(F.lit(1)).alias("files"), *opened).first()
    return {c: sum(row[f"{c}_{k}"] for k in range(len(ranges))) / max(1, len(ranges) * row["files"]) for c, ranges in lookups.items()}
