"""Bronze jobs against plain-Python models of the same rules."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.ingest import accepted_records
from shoptrail.operators.upsert import merge_by_key, merge_with_changes
from shoptrail.plans import audits, bronze, streams
from shoptrail.plans.layers import Tables
from shoptrail.sources.keyed_table import KeyedTable
from tests import bruteforce as bf
from tests.util import py_rows, rows

EPOCH = dt.datetime(1970, 1, 1)
OUT = ["event_id", "ip_address", "user_id", "action", "timestamp", "page_url", "session_id",
       "kafka_ingestion_timestamp", "kafka_offset", "timestamp_ms", "kafka_partition"]


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_parse_and_version_match_python(spark, tables):
    want = bf.records(tables)
    cols = bf.FIELDS + ["malformed", "kafka_offset", "kafka_partition"]
    assert rows(bronze.parse_event_payloads(spark, tables), cols) == py_rows(want, cols)
    cols = ["kafka_partition", "kafka_offset", "timestamp", "timestamp_ms"]
    assert rows(bronze.event_version_millis(spark, tables), cols) == py_rows(want, cols)


def test_quarantine_and_accepted_partition_the_records(spark, tables):
    want = [r for r in bf.records(tables) if r["reject_reason"]]
    cols = ["kafka_partition", "kafka_offset", "reject_reason"]
    assert rows(bronze.bronze_quarantine(spark, tables), cols) == py_rows(want, cols)


def test_upsert_stream_matches_python_merge(spark, tables):
    want = bf.upsert(tables).values()
    got = streams.bronze_upsert_stream(spark, tables)
    assert rows(got, OUT) == py_rows(want, OUT)


def test_batch_upsert_equals_stream(spark, sf001):
    assert rows(bronze.bronze_upsert_batch(spark, sf001), OUT) == rows(streams.bronze_upsert_stream(spark, sf001), OUT)


def test_compaction_keeps_the_current_rows(spark, sf001):
    want = bf.upsert(sf001).values()
    assert rows(streams.bronze_compaction(spark, sf001), OUT) == py_rows(want, OUT)


def test_replay_adds_no_duplicates(spark, sf001):
    want = bf.upsert(sf001).values()
    assert rows(streams.bronze_replay_from_earliest(spark, sf001), OUT) == py_rows(want, OUT)


def test_arrival_policy_matches_python(spark, tables):
    want = bf.upsert(tables, policy="arrival").values()
    assert rows(streams.merge_arrival_policy(spark, tables), OUT) == py_rows(want, OUT)


def test_change_feed_matches_python(spark, tables):
    stored_ids = {r["event_id"] for r in bf.stored(tables)}
    want = []
    for e, r in bf.upsert(tables).items():
        if r["_origin"] == "record":
            want.append({**r, "change": "update" if e in stored_ids else "insert"})
    cols = ["event_id", "change", "action", "timestamp_ms", "kafka_partition", "kafka_offset"]
    assert rows(bronze.bronze_change_feed(spark, tables), cols) == py_rows(want, cols)


def test_latest_version_per_event(spark, tables):
    acc = [r for r in bf.records(tables) if r["reject_reason"] is None]
    best, counts = {}, Counter()
    for r in acc:
        counts[r["event_id"]] += 1
        if r["event_id"] not in best or bf.event_time_key(r) > bf.event_time_key(best[r["event_id"]]):
            best[r["event_id"]] = r
    want = [{**r, "versions": counts[e]} for e, r in best.items()]
    cols = ["event_id", "action", "timestamp_ms", "kafka_partition", "kafka_offset", "versions"]
    assert rows(bronze.latest_version_per_event(spark, tables), cols) == py_rows(want, cols)


def test_correction_audit(spark, tables):
    acc = [r for r in bf.records(tables) if r["reject_reason"] is None]
    versions = {}
    for r in bf.stored(tables) + acc:
        versions.setdefault(r["event_id"], []).append(r)
    final = bf.upsert(tables)
    want = []
    for e, vs in versions.items():
        distinct = {tuple(v[f] for f in bf.FIELDS) for v in vs}
        if len(distinct) >= 2:
            first = min(vs, key=bf.event_time_key)
            want.append({"event_id": e, "versions": len(distinct), "first_action": first["action"],
                         "final_action": final[e]["action"]})
    cols = ["event_id", "versions", "first_action", "final_action"]
    assert rows(audits.correction_audit(spark, tables), cols) == py_rows(want, cols)


def test_redelivery_audit(spark, tables):
    recs = sorted(bf.load(tables, "topic_records"), key=lambda r: (r["partition"], r["offset"]))
    seen, per = set(), {}
    for r in recs:
        p = per.setdefault(r["partition"], {"kafka_partition": r["partition"], "records": 0, "null_values": 0,
                                            "repeats": 0, "first_offset": r["offset"], "last_offset": r["offset"]})
        p["records"] += 1
        p["last_offset"] = max(p["last_offset"], r["offset"])
        p["first_offset"] = min(p["first_offset"], r["offset"])
        if r["value"] is None:
            p["null_values"] += 1
        elif r["value"] in seen:
            p["repeats"] += 1
        else:
            seen.add(r["value"])
    cols = ["kafka_partition", "records", "null_values", "repeats", "first_offset", "last_offset"]
    assert rows(audits.redelivery_audit(spark, tables), cols) == py_rows(per.values(), cols)


def test_ingestion_lag_and_throughput(spark, tables):
    recs = bf.records(tables)
    lag = {}
    for r in recs:
        if r["reject_reason"]:
            continue
        t = r["kafka_ingestion_timestamp"]
        hour = t.replace(minute=0, second=0, microsecond=0)
        d = (t - EPOCH) // dt.timedelta(milliseconds=1) - r["timestamp_ms"]
        h = lag.setdefault(hour, {"record_hour": hour, "records": 0, "late_records": 0, "max_lag_ms": d, "negative_lag_records": 0})
        h["records"] += 1
        h["late_records"] += d > 3_600_000
        h["negative_lag_records"] += d < 0
        h["max_lag_ms"] = max(h["max_lag_ms"], d)
    cols = ["record_hour", "records", "late_records", "max_lag_ms", "negative_lag_records"]
    assert rows(audits.ingestion_lag_by_hour(spark, tables), cols) == py_rows(lag.values(), cols)
    per = {}
    for r in recs:
        t = r["kafka_ingestion_timestamp"]
        key = (r["kafka_partition"], t.replace(second=0, microsecond=0))
        m = per.setdefault(key, {"kafka_partition": key[0], "minute_start": key[1], "records": 0, "malformed": 0,
                                 "min_offset": r["kafka_offset"], "max_offset": r["kafka_offset"]})
        m["records"] += 1
        m["malformed"] += r["malformed"]
        m["min_offset"] = min(m["min_offset"], r["kafka_offset"])
        m["max_offset"] = max(m["max_offset"], r["kafka_offset"])
    cols = ["kafka_partition", "minute_start", "records", "malformed", "min_offset", "max_offset"]
    assert rows(audits.partition_throughput_per_minute(spark, tables), cols) == py_rows(per.values(), cols)


def test_encode_round_trip(spark, tables):
    enc = bronze.encode_events_json(spark, tables).collect()
    stored = {r["event_id"]: r for r in bf.stored(tables)}
    assert len(enc) == len(stored)
    for r in enc:
        assert r.key is None
        parsed = bf.parse(r.value)
        assert parsed is not None
        assert parsed == {f: stored[r.event_id][f] for f in bf.FIELDS}


def test_topic_offset_range(spark, tables):
    recs = bf.load(tables, "topic_records")
    first = {}
    for r in recs:
        first[r["partition"]] = min(first.get(r["partition"], r["offset"]), r["offset"])
    want = [{"kafka_partition": r["partition"], "kafka_offset": r["offset"]} for r in recs
            if first[r["partition"]] + 100 <= r["offset"] < first[r["partition"]] + 1100]
    cols = ["kafka_partition", "kafka_offset"]
    got = bronze.topic_offset_range_read(spark, tables)
    assert rows(got, cols) == py_rows(want, cols)
    assert rows(got) == rows(bronze.topic_offset_range_read(spark, tables))


def test_schema_aligned_events(spark, tables):
    got = bronze.schema_aligned_events(spark, tables)
    assert got.columns == OUT + bf.EVOLVED
    acc = [r for r in bf.records(tables, bf.FIELDS + bf.EVOLVED) if r["reject_reason"] is None]
    want = [dict(r, referrer=None, device=None, app_version=None) for r in bf.stored(tables)] + acc
    assert rows(got) == py_rows(want, got.columns)


def test_schema_clash_is_an_error(spark):
    from shoptrail.operators.evolution import align_schema

    old = spark.createDataFrame([("a", 1)], "event_id string, n int")
    new = spark.createDataFrame([("b", "x")], "event_id string, n string")
    with pytest.raises(TypeError):
        align_schema(old, new)


def test_raw_landing_keeps_every_record(spark, tables):
    got = streams.raw_payload_landing(spark, tables)
    want = [{"value": r["value"], "kafka_ingestion_timestamp": bf.utc(r["timestamp"]), "kafka_partition": r["partition"],
             "kafka_offset": r["offset"], "ingest_date": bf.utc(r["timestamp"]).date()} for r in bf.load(tables, "topic_records")]
    cols = ["value", "kafka_ingestion_timestamp", "kafka_partition", "kafka_offset", "ingest_date"]
    assert rows(got, cols) == py_rows(want, cols)


def test_dedupe_keeps_first_arrival(spark, tables):
    acc = [r for r in bf.records(tables) if r["reject_reason"] is None]
    first = {}
    for r in acc:
        k = (r["kafka_ingestion_timestamp"], r["kafka_partition"], r["kafka_offset"])
        if r["event_id"] not in first or k < first[r["event_id"]][0]:
            first[r["event_id"]] = (k, r)
    cols = ["event_id", "action", "timestamp_ms", "kafka_partition", "kafka_offset"]
    got = streams.stream_event_dedupe(spark, tables)
    assert rows(got, cols) == py_rows([r for _, r in first.values()], cols)


def _sorted_before_shuffle(df) -> bool:
    """Whether any rows are sorted on their way from the files into a shuffle."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    below = plan[plan.rindex("Exchange"):] if "Exchange" in plan else plan
    return "WindowGroupLimit" in below or "SortAggregate" in below


def test_whole_rows_are_dealt_by_key_before_they_are_sorted(spark, sf001):
    t = Tables(spark, sf001)
    records = accepted_records(t.topic_records)
    for merged in (merge_by_key(t.bronze_events, records), merge_with_changes(t.bronze_events, records)):
        assert not _sorted_before_shuffle(merged)


def test_a_table_compacted_after_its_streams_ended_is_read_without_a_shuffle(spark, sf001, tmp_path):
    bronze = Tables(spark, sf001).bronze_events
    table = KeyedTable(log_path=str(tmp_path / "log"))
    table.append(bronze, "a", 0)
    compacted = table.compact(spark, str(tmp_path / "snapshot"), stopped=True)
    assert "Exchange" not in compacted.read(spark)._jdf.queryExecution().executedPlan().toString()
    assert rows(compacted.read(spark)) == rows(bronze)
    later = bronze.limit(1).withColumns({"timestamp_ms": F.lit(1 << 50), "action": F.lit("later")})
    compacted.append(later, "a", 1)
    assert compacted.read(spark).where("action = 'later'").count() == 1 and compacted.read(spark).count() == bronze.count()
