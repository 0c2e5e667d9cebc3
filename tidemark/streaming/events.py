"""Change events: the envelope schema, parsing, validity and quarantine.

A message's payload is a JSON envelope ``{"before", "after", "source", "op",
"ts_ms"}``.  It is parsed once with a declared schema (no inference); a
payload that is not valid JSON fills the corrupt-record column.  A valid event
has op ``c``, ``u`` or ``d`` and the image it needs: ``after`` for inserts and
updates, ``before`` for deletes.  Tombstones (NULL payload) are neither valid
nor malformed; every other invalid payload is malformed and quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.spec import VISITS_SCHEMA

# Source row image: the source columns by name, including the newer channel.
IMAGE_SCHEMA = T.StructType(
    [T.StructField(f.name, f.dataType, True) for f in VISITS_SCHEMA.fields]
    + [T.StructField("channel", T.StringType(), True)]
)
IMAGE_COLUMNS = [f.name for f in IMAGE_SCHEMA.fields]

CORRUPT = "_corrupt"
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("before", IMAGE_SCHEMA),
    T.StructField("after", IMAGE_SCHEMA),
    T.StructField("source", T.StructType([
        T.StructField("db", T.StringType()), T.StructField("table", T.StringType()),
        T.StructField("txId", T.LongType()), T.StructField("lsn", T.LongType()),
    ])),
    T.StructField("op", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField(CORRUPT, T.StringType()),
])

# Raw topic messages as stored.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("log_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

# Strict JSON: no single-quoted strings and no NaN/Infinity literals, which the
# reader would otherwise accept; anything else unparseable fills CORRUPT.
def from_kafka(records: DataFrame) -> DataFrame:
    """Kafka source records as topic messages (``MESSAGE_SCHEMA`` columns).

    ``spark.readStream.format("kafka")`` yields binary ``key`` and ``value``;
    a NULL value is a tombstone and stays NULL.  The record timestamp is the
    publish time.
    """
    return records.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition_no"),
        F.col("offset").cast("bigint").alias("log_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("payload"),
        F.col("timestamp").cast("timestamp").alias("published_at"),
    )


_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse(messages: DataFrame) -> DataFrame:
    """Messages with ``env`` (the parsed envelope), ``image`` and ``valid`` columns.

    Works on batch and streaming frames alike; all of it is JVM expressions.
    """
    env = F.from_json(F.col("payload"), ENVELOPE_SCHEMA, _JSON_OPTIONS)
    # The parser stops after the first object; as the only element of an array, a payload must end there.
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")), "array<struct<op: string>>", _STRICT)) == 1
    e = messages.withColumn("env", env)
    op = F.col("env.op")
    image = F.when(op == "d", F.col("env.before")).otherwise(F.col("env.after"))
    valid = (
        F.col("payload").isNotNull()
        & F.col("env").isNotNull()
        & F.col(f"env.{CORRUPT}").isNull()
        & alone
        & op.isin("c", "u", "d")
        & image.isNotNull()
    )
    return e.withColumn("image", image).withColumn("valid", F.coalesce(valid, F.lit(False)))


def typed_events(parsed: DataFrame) -> DataFrame:
    """Valid events as typed rows: the image's fields plus offsets, op and ts_ms."""
    rows = parsed.where("valid")
    return rows.select(
        *[F.col(f"image.{c}").alias(c) for c in IMAGE_COLUMNS if c != "channel"],
        "partition_no", "log_offset", "published_at",
        F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"),
        F.col("image.channel").alias("channel"),
    )


KIND = "_kind"


def tagged(parsed: DataFrame) -> DataFrame:
    """Valid events as typed rows and malformed payloads with their raw text,
    in one frame tagged by kind (``event`` or ``malformed``); tombstones dropped."""
    rows = parsed.where(F.col("payload").isNotNull())
    typed = [F.col(f"image.{c}").alias(c) for c in IMAGE_COLUMNS if c != "channel"]
    return rows.select(
        *typed, "partition_no", "log_offset", "published_at",
        F.col("env.op").alias("op"), F.col("env.ts_ms").alias("ts_ms"), F.col("image.channel").alias("channel"),
        F.when(F.col("valid"), F.lit("event")).otherwise(F.lit("malformed")).alias(KIND),
        F.when(~F.col("valid"), F.col("payload")).alias("payload"),
    )


def malformed(parsed: DataFrame) -> DataFrame:
    """Non-NULL payloads that are not valid envelopes, with their offsets."""
    return parsed.where(F.col("payload").isNotNull() & ~F.col("valid")).select(
        "partition_no", "log_offset", "payload")


def event_version(events: DataFrame) -> DataFrame:
    """Version of an event: image version (NULL as 0) for c/u, ts_ms for deletes."""
    v = F.when(F.col("op") == "d", F.col("ts_ms")).otherwise(F.coalesce(F.col("updated_at"), F.lit(0).cast("bigint")))
    return events.withColumn("_version", v)


def payload_key(col: str = "payload"):
    """Identity of a payload text for deduplication (SHA-256 of the exact text)."""
    return F.sha2(F.col(col), 256)
