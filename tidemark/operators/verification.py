"""The verification reports of a version log, printed together with the verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row

from tidemark.operators import reports
from tidemark.operators.state import latest_state
from tidemark.session import fresh_path


def print_reports(log: DataFrame) -> Row:
    """Print every verification report; return the summary, whose ``passed`` says whether the log is sound.

    The ids stored more than once can be very many: they are written as a table
    whose place is printed.
    """
    spark = log.sparkSession
    for title, df in [
        ("Row counts", reports.log_counts(log, latest_state(log, columns=[]))),
        ("Earliest visits", reports.earliest_visits(latest_state(log, columns=reports.EARLIEST_COLUMNS))),
        ("Points by phone", reports.points_by_phone(latest_state(log, columns=["phone_number", "points"]))),
    ]:
        print(f"--- {title} ---")
        df.show(20, truncate=False)
    repeated = fresh_path(spark, "repeated_ids")
    reports.duplicate_versions(log).write.parquet(repeated)
    print(f"--- Ids stored more than once --- {spark.read.parquet(repeated).count()}, all listed in {repeated}")
    summary = reports.verification_summary(log, latest_state(log, columns=[])).first()
    print("--- Summary --- " + " ".join(f"{k}={v}" for k, v in summary.asDict().items()))
    return summary
