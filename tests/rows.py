"""Small visit rows built by the tests (identifiers are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import types as T

from tidemark.spec import VISITS_SCHEMA

SOURCE_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in VISITS_SCHEMA.fields]
    + [T.StructField("channel", T.StringType(), True)]
)
LOG_SCHEMA = T.StructType(list(VISITS_SCHEMA.fields) + [T.StructField("_batch", T.LongType(), False)])

DEFAULTS = {
    "phone_number": "0500000001", "seen": None, "state": 2, "points": 10.0, "receipt": 10.5,
    "countryCode": "+966", "remaining": 10.0, "customer_id": "c1", "branch_id": "b1", "store_id": "s1",
    "cashier_id": "k1", "created_at": 100, "updated_at": 100, "expired": None, "expires_at": None,
    "order_id": None, "is_deleted": 0, "is_fraud": 0, "sync_mechanism": "messaging_queue",
    "is_bulk_points": None, "channel": None, "_batch": 1,
}


def _row(schema: T.StructType, values: dict) -> tuple:
    merged = {**DEFAULTS, **values}
    return tuple(merged[f.name] for f in schema.fields)


def source(spark, rows: list[dict]):
    return spark.createDataFrame([_row(SOURCE_SCHEMA, r) for r in rows], SOURCE_SCHEMA)


def log(spark, rows: list[dict]):
    return spark.createDataFrame([_row(LOG_SCHEMA, r) for r in rows], LOG_SCHEMA)
