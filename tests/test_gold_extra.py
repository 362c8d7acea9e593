"""Warehouse loads, approximate metrics, device conversion and the end-to-end run."""

import datetime as dt
import math
from collections import Counter

from pyspark.sql import functions as F

from shoptrail.operators.metrics import conversion_rate
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.plans import gold, pipeline, warehouse
from shoptrail.plans.bronze import bronze_upsert_batch
from shoptrail.plans.layers import Tables, silver_split
from tests import bruteforce as bf
from tests.util import rows

KEY = ["metric_date", "country"]
FIGS = ["sessions", "converted_sessions", "total_duration_s"]


def _daily(spark, bronze, ranges):
    s = summarize_sessions(silver_split(bronze, ranges)[0])
    return {
        (r.metric_date, r.country): (r.sessions, r.converted_sessions, r.total_duration_s)
        for r in warehouse.daily_country_metrics(s).collect()
    }


def test_warehouse_merge_replaces_by_key_and_is_repeatable(spark, sf001):
    t = Tables(spark, sf001)
    stored = {(r.metric_date, r.country): r for r in t.warehouse_country_daily.collect()}
    new = _daily(spark, t.bronze_events, t.geo_ranges)
    got = {(r.metric_date, r.country): r for r in warehouse.warehouse_daily_country_merge(spark, sf001).collect()}
    assert set(got) == set(stored) | set(new)
    for k, r in got.items():
        if k in new:
            assert (r.sessions, r.converted_sessions, r.total_duration_s) == new[k]
        else:
            assert r == stored[k]
    again = {(r.metric_date, r.country): tuple(r[c] for c in FIGS) for r in warehouse.warehouse_daily_country_merge(spark, sf001).collect()}
    assert again == {k: tuple(r[c] for c in FIGS) for k, r in got.items()}


def test_late_repair_replaces_only_affected_dates(spark, sf001):
    t = Tables(spark, sf001)
    stored = {(r.metric_date, r.country): r for r in t.warehouse_country_daily.collect()}
    new_bronze = bronze_upsert_batch(spark, sf001)
    fresh = _daily(spark, new_bronze, t.geo_ranges)
    got = {(r.metric_date, r.country): r for r in warehouse.gold_late_repair(spark, sf001).collect()}
    kept_dates = {k[0] for k, r in got.items() if k in stored and r == stored[k]}
    replaced_dates = {k[0] for k in got} - kept_dates
    for k, r in got.items():
        if k[0] in replaced_dates:
            assert (r.sessions, r.converted_sessions, r.total_duration_s) == fresh[k]
    for k, r in stored.items():
        if k[0] not in replaced_dates:
            assert got[k] == r
    # Every recomputed date is whole: all its fresh rows are present.
    for k in fresh:
        if k[0] in replaced_dates:
            assert k in got


def test_daily_active_users_estimate_within_five_percent(spark, sf001):
    t = Tables(spark, sf001)
    silver = silver_split(t.bronze_events, t.geo_ranges)[0]
    exact = {(r.event_date, r.country): (r.events, r.users) for r in
             silver.groupBy("event_date", "country").agg(F.count("*").alias("events"), F.count_distinct("user_id").alias("users")).collect()}
    got = gold.daily_active_users_approx(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        events, users = exact[(r.event_date, r.country)]
        assert r.events == events
        assert abs(r.users_estimate - users) <= 0.05 * users


def test_duration_percentiles_within_rank_tolerance(spark, sf001):
    sessions = gold.gold_declared_sessions(spark, sf001).collect()
    by_country = {}
    for s in sessions:
        by_country.setdefault(s.country, []).append(s.duration_s)
    for r in gold.session_duration_percentiles_approx(spark, sf001).collect():
        vals = sorted(by_country[r.country])
        n = len(vals)
        assert r.sessions == n
        for q, got in [(0.5, r.p50_s), (0.9, r.p90_s), (0.99, r.p99_s)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_live_active_users_estimate(spark, sf001):
    from shoptrail.plans import streams

    t = Tables(spark, sf001)
    silver = silver_split(t.bronze_events, t.geo_ranges)[0]
    w = F.window("event_ts", "5 minutes")
    exact = {r.s: (r.events, r.users) for r in silver.groupBy(w.start.alias("s")).agg(
        F.count("*").alias("events"), F.count_distinct("user_id").alias("users")).collect()}
    got = streams.live_active_users_approx_stream(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        events, users = exact[r.window_start]
        assert r.events == events and r.window_end - r.window_start == dt.timedelta(minutes=5)
        assert abs(r.active_users_estimate - users) <= 0.05 * users


def test_conversion_by_device(spark, sf001):
    win = bf.upsert(sf001)
    device = {}
    for r in bf.records(sf001, bf.FIELDS + bf.EVOLVED):
        if r["reject_reason"] is None:
            device[(r["event_id"], r["kafka_partition"], r["kafka_offset"])] = r["device"]
    t = Tables(spark, sf001)
    silver = silver_split(bronze_upsert_batch(spark, sf001), t.geo_ranges)[0].collect()
    sessions = {}
    for e in silver:
        w = win[e.event_id]
        d = device.get((e.event_id, w["kafka_partition"], w["kafka_offset"])) if w["_origin"] == "record" else None
        key = (e.user_id, e.session_id)
        cur = sessions.get(key)
        first = (e.event_ts, e.event_id)
        if cur is None or first < cur[0]:
            sessions[key] = (first, d, cur[2] if cur else False)
        if e.action == "purchase":
            f, dv, _ = sessions[key]
            sessions[key] = (f, dv, True)
    want = Counter()
    conv = Counter()
    for _, d, c in sessions.values():
        want[d or "none"] += 1
        conv[d or "none"] += c
    got = {r.device: (r.sessions, r.converted_sessions) for r in pipeline.conversion_by_device(spark, sf001).collect()}
    assert got == {d: (want[d], conv[d]) for d in want}


def test_end_to_end_equals_layered_composition(spark, sf001):
    t = Tables(spark, sf001)
    silver = silver_split(bronze_upsert_batch(spark, sf001), t.geo_ranges)[0]
    want = conversion_rate(summarize_sessions(silver), ["country"])
    assert rows(pipeline.end_to_end_country_metrics(spark, sf001)) == rows(want)


def test_stored_silver_is_read_only_when_asked_for(spark, sf001, tmp_path):
    import os

    from shoptrail.plans import silver
    from shoptrail.plans.layers import silver_events

    tables = tmp_path / "tables"
    tables.mkdir()
    for name in ["bronze_events", "geo_ranges"]:
        os.symlink(os.path.join(sf001, f"{name}.parquet"), tables / f"{name}.parquet")
    silver.silver_enriched_events(spark, sf001).limit(5).write.partitionBy("event_date").parquet(str(tables / "silver_events.parquet"))
    t = Tables(spark, str(tables))
    assert silver_events(t, stored=True).count() == 5
    assert rows(silver_events(t)) == rows(silver.silver_enriched_events(spark, sf001))
