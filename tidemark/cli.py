"""Command line: ``python -m tidemark sync``, ``verify`` and ``compact``.

Settings come from the environment:

- ``TIDEMARK_SOURCE``: Parquet path of the source table (sync).
- ``TIDEMARK_LOG``: folder of the stored version log (sync, verify).
- ``TIDEMARK_MARKS``: folder of the mark store (optional).  With it, sync
  takes the committed mark and batch from the store, replaces an uncommitted
  batch on rerun and commits the new mark after the data; verify reads only
  committed batches.  Without it, the mark is the greatest version in the log.
- ``TIDEMARK_LOOKBACK_MS``: lower the mark by this many ms (sync, default 0).
- ``TIDEMARK_COMPACT_TO``: folder for the compacted log (compact), a new one or
  the log's own; nothing is deleted.

``sync`` logs the mark and the number of rows written; ``verify`` prints the
verification reports.  Both exit non-zero on failure, ``verify`` also when
current rows differ from distinct ids.
"""

from __future__ import annotations

import logging
import os
import sys

from tidemark.operators.marks import committed_mark, read_marks
from tidemark.operators.sync import committed_log, resume_once, sync_once
from tidemark.operators.verification import print_reports
from tidemark.session import build_session
from tidemark.sources.attempts import path_exists
from tidemark.sources.logstore import compact, read_log
from tidemark.spec import VISITS

log = logging.getLogger("tidemark")


def _log_or_none(spark, root: str):
    return read_log(spark, root) if path_exists(spark, root) else None


def run_sync(spark, env=os.environ) -> int:
    """One sync run of the Parquet source into the stored log; returns the exit code."""
    src = spark.read.parquet(env["TIDEMARK_SOURCE"])
    root = env["TIDEMARK_LOG"]
    lookback = int(env.get("TIDEMARK_LOOKBACK_MS", "0"))
    if env.get("TIDEMARK_MARKS"):
        result = resume_once(src, root, env["TIDEMARK_MARKS"], lookback_ms=lookback)
    else:
        result = sync_once(src, _log_or_none(spark, root), root, lookback_ms=lookback)
    log.info("mark %d; batch %d; %d rows written; mark after %d", result.mark_before, result.batch,
             result.rows_written, result.mark_after)
    return 0


def run_verify(spark, env=os.environ) -> int:
    """Print the verification reports of a stored log; exit code 1 when the invariant fails."""
    lg = (committed_log(spark, env["TIDEMARK_LOG"], env["TIDEMARK_MARKS"]) if env.get("TIDEMARK_MARKS")
          else read_log(spark, env["TIDEMARK_LOG"]))
    return 0 if print_reports(lg)["passed"] else 1


def run_compact(spark, env=os.environ) -> int:
    """Write the log's winning version of every key as the base of a log that sync and verify can go on with."""
    committed = committed_mark(read_marks(spark, env["TIDEMARK_MARKS"]), VISITS.name)[1] if env.get("TIDEMARK_MARKS") else None
    out = env["TIDEMARK_COMPACT_TO"]
    compact(spark, env["TIDEMARK_LOG"], out, committed_batch=committed)
    log.info("compacted %s into %s", env["TIDEMARK_LOG"], out)
    return 0


COMMANDS = {"sync": run_sync, "verify": run_verify, "compact": run_compact}


def main(argv: list[str] | None = None) -> int:
    """Entry point of ``python -m tidemark``; returns the process exit code."""
    argv = sys.argv[1:] if argv is None else argv
    logging.basicConfig(level=logging.INFO, format="%(asctime)s [%(levelname)s] %(message)s")
    if not argv or argv[0] not in COMMANDS:
        print("usage: python -m tidemark {sync|verify|compact}", file=sys.stderr)
        return 2
    spark = build_session(app_name=f"tidemark-{argv[0]}")
    try:
        return COMMANDS[argv[0]](spark)
    except Exception as exc:
        log.error("%s failed: %s", argv[0], exc)
        return 1
    finally:
        spark.stop()
