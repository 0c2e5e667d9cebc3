"""Write-once attempt folders: replacing data without deleting any.

A batch (or stream epoch) is written to a new folder
``<parent>/_attempt=<time>-<id>`` and never overwritten.  Readers take, per
parent, the newest attempt that finished (it holds ``_SUCCESS``), so a rerun
replaces an earlier attempt logically, a crashed attempt is ignored, and no
file is ever removed.  Superseded attempts can be cleared by an operator.
"""

from __future__ import annotations

import posixpath
import time
import uuid

from pyspark.sql import SparkSession

ATTEMPT = "_attempt"


def new_attempt_path(parent: str) -> str:
    """A new, time-ordered attempt folder under ``parent``."""
    stamp = f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    return posixpath.join(parent, f"{ATTEMPT}={stamp}")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the sub-folders of ``path``; empty if it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [(st.getPath().getName(), st.getPath().toString()) for st in fs.listStatus(p) if st.isDirectory()]


def make_dir(spark: SparkSession, path: str) -> None:
    """Create a folder, and those above it, if it is absent."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def finish_attempt(spark: SparkSession, path: str) -> None:
    """Mark an attempt folder as finished, which makes all tables under it visible at once."""
    fs, p = _fs(spark, posixpath.join(path, "_SUCCESS"))
    fs.create(p, True).close()


def latest_attempt(spark: SparkSession, parent: str) -> str | None:
    """The newest finished attempt under ``parent``, or None."""
    done = []
    for name, full in list_dirs(spark, parent):
        if name.startswith(f"{ATTEMPT}="):
            fs, p = _fs(spark, posixpath.join(full, "_SUCCESS"))
            if fs.exists(p):
                done.append((name, full))
    return max(done)[1] if done else None


def latest_per_partition(spark: SparkSession, root: str, column: str) -> dict[int, str]:
    """For each ``<column>=<n>`` folder under ``root``, its newest finished attempt.

    One glob lists every finished attempt (its ``_SUCCESS`` marker) at once,
    rather than one listing per partition, which matters on object stores
    with thousands of runs.
    """
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(posixpath.join(root, f"{column}=*", f"{ATTEMPT}=*", "_SUCCESS"))
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(pattern) or []
    best: dict[int, tuple[str, str]] = {}
    for st in found:
        attempt = st.getPath().getParent()
        part = attempt.getParent().getName()
        if not part.startswith(f"{column}="):
            continue
        key = int(part.split("=", 1)[1])
        cand = (attempt.getName(), attempt.toString())
        if key not in best or cand > best[key]:
            best[key] = cand
    return {k: v[1] for k, v in best.items()}


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete an attempt folder that the calling job itself wrote in this run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)
