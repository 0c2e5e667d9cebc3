"""The change stream resumed from its checkpoint equals one uninterrupted run."""

import os
import posixpath
import shutil
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tidemark.plans import reference_sql
from tidemark.streaming import apply as ap
from tidemark.streaming import events as ev


def _split_topic(spark, folder, parts):
    """Copy the topic into ``parts`` files ordered by publish time."""
    topic = spark.read.parquet(os.path.join(folder, "visit_changes.parquet"))
    root = tempfile.mkdtemp(prefix="tidemark-topic-")
    ranked = topic.withColumn("_part", F.ntile(parts).over(Window.orderBy("published_at", "partition_no", "log_offset")))
    dirs = []
    for i in range(1, parts + 1):
        d = posixpath.join(root, f"part{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(d)
        dirs.append(d)
    return root, dirs


def test_replayed_batch_applies_nothing_twice(spark, sf001):
    log = spark.read.parquet(os.path.join(sf001, "visit_log.parquet"))
    msgs = spark.read.parquet(os.path.join(sf001, "visit_changes.parquet"))
    root = tempfile.mkdtemp(prefix="tidemark-stream-")
    init_path = posixpath.join(root, "initial")
    ap.initial_load(log).write.parquet(init_path)
    initial = spark.read.parquet(init_path)
    applier = ap.StreamApplier(spark, initial, posixpath.join(root, "messages"))
    applier(msgs, 0)
    applier(msgs, 0)
    events = ap.read_events(spark, posixpath.join(root, "messages"))
    assert events.count() == ev.typed_events(ev.parse(msgs)).count()
    quarantined = ap.read_quarantine(spark, posixpath.join(root, "messages"))
    assert quarantined.count() == ev.malformed(ev.parse(msgs)).count()


def test_delete_then_late_update_keeps_the_delete(spark):
    # Made-up change events for the test.
    rows_ = [
        ("t", 0, 1, "a", '{"before":null,"after":{"id":"a","updated_at":10,"store_id":"s","customer_id":"c","branch_id":"b","cashier_id":"k","is_deleted":0,"is_fraud":0},"op":"c","ts_ms":10}'),
        ("t", 0, 2, "a", '{"before":{"id":"a","updated_at":10,"store_id":"s","customer_id":"c","branch_id":"b","cashier_id":"k","is_deleted":0,"is_fraud":0},"after":null,"op":"d","ts_ms":30}'),
        ("t", 0, 3, "a", None),
        ("t", 0, 4, "a", '{"before":null,"after":{"id":"a","updated_at":20,"store_id":"s","customer_id":"c","branch_id":"b","cashier_id":"k","is_deleted":0,"is_fraud":0},"op":"u","ts_ms":20}'),
        ("t", 0, 5, "b", '{"before":null,"after":{"id":"b","updated_at":5'),
    ]
    import datetime as dt
    msgs = spark.createDataFrame([r + (dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc),) for r in rows_], ev.MESSAGE_SCHEMA)
    events = ap.event_rows(msgs)
    empty_initial = events.select(*[c for c in events.columns if c in ap.VISITS.columns]).where("false")
    assert ap.resolve(empty_initial, events).count() == 0
    assert ev.malformed(ev.parse(msgs)).count() == 1


def test_stream_reports_resume_from_their_checkpoint(spark, sf001):
    from tidemark.plans.stream import deliveries
    from tidemark.streaming.reports import window_counts
    _, dirs = _split_topic(spark, sf001, 3)
    landing = tempfile.mkdtemp(prefix="tidemark-landing-")
    root = tempfile.mkdtemp(prefix="tidemark-counts-")
    for i, d in enumerate(dirs):
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(d, name), os.path.join(landing, f"{i}-{name}"))
        topic = spark.readStream.schema(ev.MESSAGE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        result = window_counts(deliveries(spark, topic, root))
    assert_same_rows(result, reference_sql("stream_change_counts"), sf001)


def test_lenient_json_is_quarantined(spark):
    import datetime as dt
    # Made-up change messages for the test.
    payloads = [
        "{'op':'c','after':{'id':'a','updated_at':1},'ts_ms':1}",
        '{"op":"c","after":{"id":"b","points":NaN,"updated_at":1},"ts_ms":1}',
        '{"op":"c","after":{"id":"c","updated_at":1},"ts_ms":1}',
        '{"op":"x","after":{"id":"d"},"ts_ms":1}',
        '{"op":"d","before":null,"after":{"id":"e"},"ts_ms":1}',
    ]
    when = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    msgs = spark.createDataFrame([("t", 0, i, "k", p, when) for i, p in enumerate(payloads)], ev.MESSAGE_SCHEMA)
    parsed = ev.parse(msgs)
    assert [r["id"] for r in ev.typed_events(parsed).collect()] == ["c"]
    assert sorted(r["log_offset"] for r in ev.malformed(parsed).collect()) == [0, 1, 3, 4]


def test_kafka_records_map_to_topic_messages(spark):
    import datetime as dt
    # Made-up Kafka records for the test.
    when = dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)
    records = spark.createDataFrame(
        [(b"v1", b'{"op":"c","after":{"id":"v1","updated_at":3},"ts_ms":3}', "visits", 2, 10, when, 0),
         (b"v1", None, "visits", 2, 11, when, 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int")
    msgs = ev.from_kafka(records)
    assert msgs.schema == ev.MESSAGE_SCHEMA
    parsed = ev.parse(msgs)
    assert [r["id"] for r in ev.typed_events(parsed).collect()] == ["v1"]
    assert ev.malformed(parsed).count() == 0


def test_topic_stored_as_a_folder_of_part_files(spark, sf001):
    from tidemark.plans import stream
    folder = tempfile.mkdtemp(prefix="tidemark-folder-")
    spark.read.parquet(os.path.join(sf001, "visit_changes.parquet")).repartition(3).write.parquet(
        os.path.join(folder, "visit_changes.parquet"))
    assert_same_rows(stream.stream_partition_lag(spark, folder), reference_sql("stream_partition_lag"), sf001)
