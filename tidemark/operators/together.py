"""Syncing a table together with the rows that depend on it."""

from __future__ import annotations

import logging
import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators.marks import commit_mark
from tidemark.sources.attempts import finish_attempt, latest_attempt, new_attempt_path
from tidemark.sources.logstore import batch_path

log = logging.getLogger("tidemark.sync")


@dataclass(frozen=True)
class Dependency:
    """A table, its key and version column, and the column by which another table's rows belong to it."""
    name: str
    key: str
    version: str
    child_key: str


def sync_together(parents: DataFrame, children: DataFrame, of: Dependency, mark: int, batch: int, root: str, marks: str) -> None:
    """Copy the parents from ``mark`` up to the greatest version as of now, and all their children, as one batch.

    The children are those of the parents as written, so a parent that appears
    meanwhile brings none of its own.  Both tables become visible by one file
    that is created last, and the mark is committed after it: if either table
    fails, readers find neither and the mark stays.
    """
    spark = parents.sparkSession
    cut_off = parents.agg(F.max(of.version)).first()[0]
    path = new_attempt_path(batch_path(root, batch))
    copied = parents.where(F.col(of.version).between(mark, mark - 1 if cut_off is None else cut_off))
    copied.write.parquet(posixpath.join(path, "parents"))
    keys = spark.read.schema(copied.schema).parquet(posixpath.join(path, "parents")).select(F.col(of.key).alias(of.child_key))
    children.join(keys, of.child_key, "left_semi").write.parquet(posixpath.join(path, "children"))
    finish_attempt(spark, path)
    commit_mark(spark, marks, of.name, mark if cut_off is None else max(mark, cut_off), batch)
    log.info("synced %s with dependent rows up to %s as batch %d", of.name, cut_off, batch)


def read_together(spark: SparkSession, root: str, batch: int) -> tuple[DataFrame, DataFrame] | None:
    """The parents and children of a batch, or None if it is not complete."""
    path = latest_attempt(spark, batch_path(root, batch))
    return None if path is None else tuple(spark.read.parquet(posixpath.join(path, part)) for part in ("parents", "children"))
