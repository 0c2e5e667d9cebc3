"""Column expressions shared by the operators (all JVM built-ins)."""

from tidemark.functions.columns import (
    DAY_MS,
    epoch_ms_of,
    month_key,
    phone_issue,
    row_checksum,
    utc_day,
)

__all__ = ["DAY_MS", "epoch_ms_of", "month_key", "phone_issue", "row_checksum", "utc_day"]
