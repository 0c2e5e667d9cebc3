"""JDBC sources and sinks.

Reads fetch in blocks (``fetchsize``) and writes insert in batches
(``batchsize``), 5,000 rows by default.  A filter given as a Column is pushed
down by Spark into the remote ``WHERE`` clause; the mark itself is better read
with :func:`scan_query` so the database computes the aggregate.  A table read
is one partition unless split by :func:`scan_parallel`, whose first and last
ranges also take NULLs and out-of-bounds values, so no row is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

BLOCK_ROWS = 5000


def _reader(spark: SparkSession, url: str, options: dict | None):
    r = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return r


def scan_query(spark: SparkSession, url: str, sql: str, options: dict | None = None) -> DataFrame:
    """Run ``sql`` in the remote database and read its result."""
    return _reader(spark, url, options).option("query", sql).load()


def scan_table(spark: SparkSession, url: str, table: str, where: Column | None = None,
               fetchsize: int = BLOCK_ROWS, options: dict | None = None) -> DataFrame:
    """All columns of ``table``, filtered at the source when ``where`` is given."""
    df = _reader(spark, url, options).option("dbtable", table).option("fetchsize", int(fetchsize)).load()
    return df if where is None else df.where(where)


def scan_parallel(spark: SparkSession, url: str, table: str, column: str, lo: int, hi: int, ranges: int,
                  fetchsize: int = BLOCK_ROWS, options: dict | None = None) -> DataFrame:
    """Read ``table`` in ``ranges`` parallel range queries of a numeric column."""
    return (_reader(spark, url, options).option("dbtable", table).option("fetchsize", int(fetchsize))
            .option("partitionColumn", column).option("lowerBound", int(lo)).option("upperBound", int(hi))
            .option("numPartitions", int(ranges)).load())


def append(df: DataFrame, url: str, table: str, batchsize: int = BLOCK_ROWS, options: dict | None = None,
           max_connections: int | None = None) -> None:
    """Append rows in insert batches; never upserts (the target keeps versions)."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", int(batchsize))
    if max_connections:
        w = w.option("numPartitions", int(max_connections))
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.mode("append").save()


def jdbc_mark(spark: SparkSession, url: str, table: str, version: str, options: dict | None = None) -> int:
    """The target's mark computed by the target database itself (0 if empty)."""
    sql = f'SELECT coalesce(max("{version}"), 0) AS watermark FROM {table}'
    row = scan_query(spark, url, sql, options).first()
    return 0 if row is None or row[0] is None else int(row[0])
