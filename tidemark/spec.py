"""Table specs: the one description that parameterises every operator.

A spec names the key, the version column, the fallback column used when the
version is NULL, the target schema with its defaults, the month column derived
for partitioning, and the soft-delete flag.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

BATCH_COL = "_batch"
MONTH_COL = "created_month"


@dataclass(frozen=True)
class TableSpec:
    """Key, version, fallback, target schema, defaults, month source and delete flag of a table."""
    name: str
    key: str
    version: str
    schema: T.StructType
    fallback: str | None = None
    defaults: dict = field(default_factory=dict)
    month_source: str | None = None
    delete_flag: str | None = None

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def log_columns(self) -> list[str]:
        return self.columns + [BATCH_COL]

    def widened(self, fields: list[T.StructField]) -> TableSpec:
        """The spec of the same table after it adopted further columns, at the end."""
        return replace(self, schema=T.StructType([*self.schema.fields, *fields]))


# The replicated visit table: target column order and types.
VISITS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType(), False),
        T.StructField("phone_number", T.StringType()),
        T.StructField("seen", T.IntegerType()),
        T.StructField("state", T.IntegerType()),
        T.StructField("points", T.DoubleType()),
        T.StructField("receipt", T.DoubleType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("remaining", T.DoubleType()),
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("branch_id", T.StringType(), False),
        T.StructField("store_id", T.StringType(), False),
        T.StructField("cashier_id", T.StringType(), False),
        T.StructField("created_at", T.LongType()),
        T.StructField("updated_at", T.LongType(), False),
        T.StructField("expired", T.IntegerType()),
        T.StructField("expires_at", T.LongType()),
        T.StructField("order_id", T.StringType()),
        T.StructField("is_deleted", T.ShortType(), False),
        T.StructField("is_fraud", T.ShortType(), False),
        T.StructField("sync_mechanism", T.StringType()),
        T.StructField("is_bulk_points", T.StringType()),
    ]
)

VISITS = TableSpec(
    name="visits",
    key="id",
    version="updated_at",
    schema=VISITS_SCHEMA,
    fallback="created_at",
    # Target defaults for NOT NULL columns: a NULL source value is stored as 0.
    defaults={"updated_at": 0, "is_deleted": 0, "is_fraud": 0},
    month_source="created_at",
    delete_flag="is_deleted",
)

# Columns that must never be NULL in the source, per its DDL.
VISITS_NOT_NULL = ["id", "customer_id", "branch_id", "store_id", "cashier_id", "is_deleted", "is_fraud"]
