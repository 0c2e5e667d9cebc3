"""Reading the named tables of a dataset folder.

A dataset folder holds one Parquet table per name (``<folder>/<name>.parquet``,
a file or a folder).  Only the columns a query uses are read: Spark prunes the
scan to the projection and pushes filters into the Parquet reader.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    """Path of a named table in a dataset folder."""
    return posixpath.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A named table of a dataset folder."""
    return spark.read.parquet(table_path(folder, name))


def stream_path(folder: str, name: str) -> str:
    """A path the file stream source accepts for the table.

    The streaming file source lists folders or glob patterns, not single
    files, so the table's own name is given as a one-file pattern.
    """
    path = table_path(folder, name)
    return path[:-1] + "[" + path[-1] + "]"
