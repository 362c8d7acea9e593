"""Streaming behaviour: restarts, late rows, flushing and failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shoptrail.plans import streams
from shoptrail.schemas import SILVER_SCHEMA
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.streaming.bronze import ingest_bronze, replay_topic
from shoptrail.streaming.runner import (
    DRAIN, drain, start_foreach_batch,
)
from tests import bruteforce as bf
from tests.util import py_rows, rows

OUT = ["event_id", "ip_address", "user_id", "action", "timestamp", "page_url", "session_id",
       "kafka_ingestion_timestamp", "kafka_offset", "timestamp_ms", "kafka_partition"]
T0 = dt.datetime(2024, 1, 1)


def test_bronze_resumes_after_stop_without_loss_or_duplicates(spark, sf001, tmp_path):
    topic = spark.read.parquet(f"{sf001}/topic_records.parquet")
    src = str(tmp_path / "topic")
    topic.where("partition < 4").write.parquet(f"{src}/part=a")
    table = KeyedTable(log_path=str(tmp_path / "log"), snapshot_path=f"{sf001}/bronze_events.parquet")
    chk = str(tmp_path / "chk")
    drain(ingest_bronze(spark, src, table, str(tmp_path / "q"), chk, trigger=DRAIN))
    topic.where("partition >= 4").write.parquet(f"{src}/part=b")
    drain(ingest_bronze(spark, src, table, str(tmp_path / "q"), chk, trigger=DRAIN))
    assert rows(table.read(spark), OUT) == py_rows(bf.upsert(sf001).values(), OUT)
    # The restart read only the new files, so the log holds each record once.
    assert table._log(spark).count() <= topic.count()


def test_failed_batch_stops_the_query(spark, sf001, tmp_path):
    def broken(batch, batch_id):
        raise ValueError("sink unavailable")

    stream = spark.readStream.schema(spark.read.parquet(f"{sf001}/topic_records.parquet").schema).parquet(
        f"{sf001}/topic_records.parque[t]"
    )
    q = start_foreach_batch(stream, broken, str(tmp_path / "chk"), DRAIN)
    with pytest.raises(Exception):
        drain(q)


def _events(spark, rows_):
    # Made-up events for the test: one user, times in seconds after T0.
    data = [
        (eid, "10.0.0.1", "u1", action, None, "/home", "s1", T0 + dt.timedelta(seconds=sec), sec, 1000 * sec, 0,
         T0 + dt.timedelta(seconds=sec), (T0 + dt.timedelta(seconds=sec)).date(), "Utopia", "Capital")
        for eid, sec, action in rows_
    ]
    return spark.createDataFrame(data, SILVER_SCHEMA)


def test_silver_stream_from_topic_is_silver_of_first_arrivals(spark, sf001):
    from shoptrail.operators.ingest import accepted_records
    from shoptrail.operators.upsert import latest_per_key
    from shoptrail.plans.layers import Tables, silver_split

    t = Tables(spark, sf001)
    acc = accepted_records(t.topic_records)
    first = latest_per_key(acc, "event_id", [F.col("kafka_ingestion_timestamp"), F.col("kafka_partition"), F.col("kafka_offset")])
    want = silver_split(first, t.geo_ranges)[0]
    assert rows(streams.silver_stream_from_topic(spark, sf001)) == rows(want)


def test_silver_stream_equals_batch_silver(spark, sf001):
    from shoptrail.plans import silver

    assert rows(streams.silver_enriched_events(spark, sf001)) == rows(silver.silver_enriched_events(spark, sf001))


def test_publish_round_trip(spark, sf001):
    from shoptrail.plans import silver

    msgs = streams.publish_silver_to_gold_topic(spark, sf001).collect()
    expected = silver.silver_enriched_events(spark, sf001).collect()
    assert len(msgs) == len(expected)
    assert {m.topic for m in msgs} == {"clickstream_gold_events"}
    import json

    by_id = {r.event_id: r for r in expected}
    for m in msgs:
        assert m.key is None
        obj = json.loads(bytes(m.value).decode("utf-8"))
        r = by_id[obj["event_id"]]
        assert obj["event_ts"] == r.event_ts.strftime("%Y-%m-%dT%H:%M:%S+00:00")
        assert obj["event_date"] == r.event_date.isoformat()
        for f in ["ip_address", "user_id", "action", "timestamp", "page_url", "session_id", "country", "city"]:
            assert obj[f] == r[f]


@pytest.mark.parametrize("policy", ["event_time", "arrival"])
def test_compaction_keeps_what_a_running_stream_adds(spark, tmp_path, policy):
    from shoptrail.schemas import BRONZE_SCHEMA

    def version(event_id, action, offset):  # Made-up event versions.
        arrived = T0 + dt.timedelta(seconds=offset)
        return spark.createDataFrame([(event_id, None, "u", action, None, None, "s", arrived, offset, 1000 * offset, 0)], BRONZE_SCHEMA)

    table = KeyedTable(log_path=str(tmp_path / "log"), policy=policy)
    table.append(version("c", "purchase", 6), "run0", 0)
    table.append(version("e", "view", 7), "run0", 1)
    for i, row in enumerate([version("a", "view", 1), version("b", "view", 2), version("c", "view", 3)]):
        table.append(row, "run1", i)
    compacted = table.compact(spark, str(tmp_path / "snapshot"))
    table.append(version("a", "support", 4), "run1", 3)
    table.append(version("d", "view", 5), "run2", 0)
    got = sorted((r.event_id, r.action) for r in compacted.read(spark).collect())
    assert got == [("a", "support"), ("b", "view"), ("c", "purchase"), ("d", "view"), ("e", "view")]
    assert compacted._log(spark).count() == 4
    again = compacted.compact(spark, str(tmp_path / "snapshot2"))
    assert again._log(spark).count() == 3 and again.read(spark).count() == 5


@pytest.mark.parametrize("policy", ["event_time", "arrival"])
def test_replay_adds_only_what_the_table_lacks(spark, sf001, tmp_path, policy):
    topic = f"{sf001}/topic_records.parquet"
    table = KeyedTable(f"{tmp_path}/log", f"{sf001}/bronze_events.parquet", policy=policy)
    drain(ingest_bronze(spark, topic, table, f"{tmp_path}/bad", f"{tmp_path}/first", DRAIN, run_id="first"))
    before = rows(table.read(spark), OUT)
    drain(replay_topic(spark, topic, table, f"{tmp_path}/bad", f"{tmp_path}/second", DRAIN))
    log = table._batches(spark)
    assert log.where("run = 'first'").count() > 0 and log.where("run <> 'first'").count() == 0
    assert rows(table.read(spark), OUT) == before
    # A table that lacks the first run's rows gets them from a replay.
    bare = KeyedTable(f"{tmp_path}/other_log", f"{sf001}/bronze_events.parquet", policy=policy)
    drain(replay_topic(spark, topic, bare, f"{tmp_path}/bad", f"{tmp_path}/third", DRAIN))
    assert rows(bare.read(spark), OUT) == before


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark, tmp_path, monkeypatch):
    from shoptrail.sources import tables

    keys = ["a", "b", "b", None, None, "c", ""]
    spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int").write.parquet(f"{tmp_path}/t")
    found = lambda: [sorted(r.i for r in part.collect()) for part in tables.split_repeated(spark.read.parquet(f"{tmp_path}/t"), "k")]
    assert found() == [[0, 5, 6], [1, 2, 3, 4]]
    alone, _ = tables.split_repeated(spark.read.parquet(f"{tmp_path}/t"), "k")
    assert "hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(tables, "FEW_KEYS", 1)
    assert found() == [[], list(range(7))]
