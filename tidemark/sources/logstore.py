"""The version log on storage: Parquet folders per sync run and creation month.

Layout: ``<root>/_batch=<n>/_attempt=<id>/created_month=<yyyymm>/part-*.parquet``.
Every run writes one new attempt of its ``_batch``; readers take the newest
finished attempt per batch, so a rerun replaces an earlier attempt and a
retried run never applies its rows twice (see ``attempts``).  Within a month,
files are sorted by key; a hot month is split over several files by adaptive
rebalancing rather than written by one task.

A compacted or purged log is a **base**, ``<root>/_base=<n>/_attempt=<id>/...``, that
stands for all batches up to ``n``.  Readers take the newest base and the later
batches, so upkeep leaves a log that syncs and checks go on using, and the
number of folders to read stays small.

Syncs with a mark store also note beside the log which batch was committed last
(an empty folder ``<root>/_committed=<n>``).  Upkeep folds no later batch into a
base, so a sync that stopped before its commit can be resumed after it.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions import month_key
from tidemark.operators.state import latest_state
from tidemark.sources.attempts import latest_attempt, latest_per_partition, list_dirs, make_dir, new_attempt_path
from tidemark.spec import BATCH_COL, MONTH_COL, TableSpec, VISITS


BASE = "_base"
COMMITTED = "_committed"


def with_month(df: DataFrame, spec: TableSpec = VISITS) -> DataFrame:
    """Add the UTC creation month (197001 for NULL) used for partitioning."""
    return df.withColumn(MONTH_COL, month_key(spec.month_source))


def _clustered(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Group rows by month for writing, each file sorted by key.

    ``REBALANCE`` shuffles on the month and lets adaptive execution split a
    month that is too large across several tasks and merge small ones, so a
    hot month neither lands on one task nor scatters into tiny files.
    """
    return df.hint("rebalance", MONTH_COL).sortWithinPartitions(MONTH_COL, spec.key)


def batch_path(root: str, batch: int) -> str:
    """The folder of one batch under a log root."""
    return posixpath.join(root, f"{BATCH_COL}={int(batch)}")


def write_batch(delta: DataFrame, root: str, batch: int, spec: TableSpec = VISITS,
                max_rows_per_file: int | None = None) -> str:
    """Write one sync run's rows as a new attempt of ``batch``; return its folder.

    The newest finished attempt is the batch's content, so a rerun replaces a
    previous attempt without deleting it.
    """
    out = _clustered(with_month(delta.drop(BATCH_COL), spec), spec)
    w = out.write.mode("errorifexists").partitionBy(MONTH_COL)
    if max_rows_per_file:
        w = w.option("maxRecordsPerFile", int(max_rows_per_file))
    path = new_attempt_path(batch_path(root, batch))
    w.parquet(path)
    return path


def _empty(spark: SparkSession, spec: TableSpec, with_month_col: bool) -> DataFrame:
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    cols.append(F.lit(None).cast("bigint").alias(BATCH_COL))
    if with_month_col:
        cols.append(F.lit(None).cast("int").alias(MONTH_COL))
    return spark.range(0).select(*cols)


def write_base(df: DataFrame, root: str, upto: int, spec: TableSpec = VISITS) -> str:
    """Write rows that replace all batches up to ``upto``; they keep their own batch numbers.  Returns their folder."""
    path = new_attempt_path(posixpath.join(root, f"{BASE}={int(upto)}"))
    write_month_partitioned(df, path, spec, "errorifexists")
    return path


def last_batch(spark: SparkSession, root: str) -> int:
    """The newest batch that a stored log holds or that its base stands for; 0 for a new log."""
    return max([0, *latest_per_partition(spark, root, BATCH_COL), *latest_per_partition(spark, root, BASE)])


def _numbers(spark: SparkSession, root: str, column: str) -> list[int]:
    return [int(name.split("=", 1)[1]) for name, _ in list_dirs(spark, root) if name.startswith(f"{column}=")]


def noted_commit(spark: SparkSession, root: str) -> int | None:
    """The last committed batch noted beside the log, or None if its syncs keep no marks."""
    return max(_numbers(spark, root, COMMITTED), default=None)


def note_commit(spark: SparkSession, root: str, batch: int) -> None:
    """Note beside the log that all batches up to ``batch`` are committed."""
    make_dir(spark, posixpath.join(root, f"{COMMITTED}={int(batch)}"))


def next_batch(spark: SparkSession, root: str, committed: int) -> int:
    """The number of the batch that follows ``committed``, above every base so that none hides it."""
    return max([committed, *latest_per_partition(spark, root, BASE)]) + 1


def read_log(spark: SparkSession, root: str, spec: TableSpec = VISITS, committed_batch: int | None = None,
             with_month_col: bool = False) -> DataFrame:
    """Read a stored log in the spec's column order; optionally only committed runs.

    Each batch after the newest base contributes its newest finished attempt;
    batches and bases above ``committed_batch`` are not read at all.  A folder
    that holds something else than a log raises an error.
    """
    limit = float("inf") if committed_batch is None else int(committed_batch)
    bases = {n: p for n, p in latest_per_partition(spark, root, BASE).items() if n <= limit}
    covered = max(bases, default=0)
    later = [p for b, p in sorted(latest_per_partition(spark, root, BATCH_COL).items()) if covered < b <= limit]
    if not bases and not later:
        names = [name for name, _ in list_dirs(spark, root)]
        if names and not any(name.startswith((f"{BATCH_COL}=", f"{BASE}=", f"{COMMITTED}=")) for name in names):
            raise ValueError(f"{root} holds no version log")
        return _empty(spark, spec, with_month_col)
    schema = _empty(spark, spec, True).schema
    reader = spark.read.schema(schema)
    parts = [reader.parquet(bases[covered])] if bases else []
    parts += [reader.option("basePath", root).parquet(*later)] if later else []
    df = parts[0] if len(parts) == 1 else parts[0].select(schema.names).unionByName(parts[1].select(schema.names))
    return df.select(*[c for c in schema.names if with_month_col or c != MONTH_COL])


def read_batch(spark: SparkSession, root: str, batch: int) -> DataFrame | None:
    """The newest finished attempt of one batch (with its month column), or None."""
    path = latest_attempt(spark, batch_path(root, batch))
    return None if path is None else spark.read.parquet(path)


def write_month_partitioned(df: DataFrame, path: str, spec: TableSpec = VISITS, mode: str = "append") -> None:
    """Write rows (any batches) partitioned by creation month, key-sorted per month.

    The table is created if absent; by default rows are appended to it.
    """
    out = _clustered(with_month(df, spec), spec)
    out.write.mode(mode).partitionBy(MONTH_COL).parquet(path)


def read_month_partitioned(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read a month-partitioned table with its month column."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c) for c in columns], F.col(MONTH_COL).cast("int"))


def insert_rows(spark: SparkSession, rows: list[tuple], schema, path: str, mode: str = "append") -> None:
    """Insert literal rows by column into a Parquet table (created if absent)."""
    spark.createDataFrame(rows, schema).write.mode(mode).parquet(path)


def compact(spark: SparkSession, log_root: str, out_root: str, spec: TableSpec = VISITS,
            committed_batch: int | None = None) -> DataFrame:
    """Rewrite a stored log, keeping each key's winning version, as the base of the log at ``out_root``.

    ``out_root`` may be a new folder or ``log_root`` itself; nothing is deleted.
    Batches above ``committed_batch`` (by default the commit noted beside the
    log) are left out of the base, so an open sync can still be resumed.
    """
    noted = noted_commit(spark, log_root)
    committed_batch = noted if committed_batch is None else int(committed_batch)
    upto = last_batch(spark, log_root) if committed_batch is None else committed_batch
    write_base(latest_state(read_log(spark, log_root, spec, committed_batch), spec), out_root, upto, spec)
    if noted is not None:
        note_commit(spark, out_root, upto)
    return read_log(spark, out_root, spec)
