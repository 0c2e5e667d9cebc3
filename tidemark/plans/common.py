"""Shared loading and data-derived default parameters of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.state import latest_state, live_rows
from tidemark.sources.tables import read_table


def visit_log(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset's replicated version log."""
    return read_table(spark, folder, "visit_log")


def visits(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset's source table."""
    return read_table(spark, folder, "visits")


def current(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """The current state; with ``columns``, only those columns are read and resolved."""
    return latest_state(visit_log(spark, folder), columns=columns)


def live(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Current rows that are not soft-deleted (filtered after resolution)."""
    cols = None if columns is None else list(dict.fromkeys(list(columns) + ["is_deleted"]))
    return live_rows(current(spark, folder, cols))


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]


def max_of(df: DataFrame, col: str) -> int | None:
    """Greatest value of a column as a Python int (None for no rows)."""
    v = scalar(df.agg(F.max(col)))
    return None if v is None else int(v)
