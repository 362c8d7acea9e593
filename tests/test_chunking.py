"""Chunked ordered operations give the same answer for any chunk width."""

import pytest

from shoptrail.operators import metrics
from shoptrail.operators.sequences import gap_sessions, previous_in_group
from shoptrail.plans.layers import Tables, silver_events
from tests.util import rows

WIDTHS = [60, 3600, 10**9]
# A tiny row target marks every busy user as hot, exercising the narrowed chunks.
HOT = {"chunk_seconds": 3600, "target_rows": 3}


@pytest.fixture(scope="module")
def silver(spark, data_root):
    import os

    df = silver_events(Tables(spark, os.path.join(data_root, "sf0.01"))).cache()
    yield df
    df.unpersist()


def test_funnel_reach_is_independent_of_chunk_width(silver):
    results = [rows(metrics.funnel_reach(silver, chunk_seconds=w)) for w in WIDTHS]
    results.append(rows(metrics.funnel_reach(silver, **HOT)))
    assert results[0] == results[1] == results[2] == results[3]


def test_gap_sessions_are_independent_of_chunk_width(silver):
    cols = ["event_id", "session_seq"]
    results = [rows(gap_sessions(silver, ["user_id"], "event_ts", "event_id", 1800, chunk_seconds=w), cols) for w in WIDTHS]
    results.append(rows(gap_sessions(silver, ["user_id"], "event_ts", "event_id", 1800, **HOT), cols))
    assert results[0] == results[1] == results[2] == results[3]


def test_previous_row_is_independent_of_chunk_width(silver):
    cols = ["event_id", "prev_action", "prev_page_url"]
    results = [
        rows(previous_in_group(silver, ["user_id", "session_id"], "event_ts", "event_id", ["action", "page_url"], chunk_seconds=w), cols)
        for w in WIDTHS
    ]
    results.append(rows(previous_in_group(silver, ["user_id", "session_id"], "event_ts", "event_id", ["action", "page_url"], **HOT), cols))
    assert results[0] == results[1] == results[2] == results[3]


def test_hot_groups_get_narrower_chunks(silver):
    from pyspark.sql import functions as F

    from shoptrail.operators.sequences import with_chunks

    chunked = with_chunks(silver, ["user_id"], "event_ts", 3600, target_rows=3)
    per = chunked.groupBy("user_id", "_chunk").count().agg(F.max("count")).first()[0]
    default = with_chunks(silver, ["user_id"], "event_ts", 3600).groupBy("user_id", "_chunk").count().agg(F.max("count")).first()[0]
    assert per < default


def test_bursts_are_cut_where_they_reach_the_target(spark):
    from pyspark.sql import functions as F

    from shoptrail.operators.sequences import with_chunks

    # Made-up events: one a day for a year, and an hour with one each second, but 50 at once in one of them.
    quiet = spark.range(365).select((F.col("id") * 86_400).alias("s"))
    busy = spark.range(3_600).select((F.col("id") + 100 * 86_400 + 7_200).alias("s")).unionByName(spark.range(49).select(F.lit(100 * 86_400 + 7_300).cast("long").alias("s")))
    events = quiet.unionByName(busy).select(F.timestamp_seconds("s").alias("ts"), F.when(F.col("s") < 0, "u").alias("user"))
    chunked = with_chunks(events, ["user"], "ts", 3600, target_rows=100)
    per = {r["_chunk"]: (r.n, r.first, r.last) for r in chunked.groupBy("_chunk").agg(F.count("ts").alias("n"), F.min("ts").alias("first"), F.max("ts").alias("last")).collect()}
    assert chunked.count() == 365 + 3_600 + 49 and chunked.columns == ["ts", "user", "_chunk"]
    assert max(n for n, _, _ in per.values()) <= 150 and 365 + 36 <= len(per) <= 365 + 40
    spans = [per[c][1:] for c in sorted(per)]
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def test_inferred_summary_is_independent_of_chunk_width(silver):
    from shoptrail.operators.sessions import INFERRED_COLUMNS, inferred_sessions

    results = [rows(inferred_sessions(silver, chunk_seconds=w).select(*INFERRED_COLUMNS)) for w in WIDTHS]
    results.append(rows(inferred_sessions(silver, **HOT).select(*INFERRED_COLUMNS)))
    assert results[0] == results[1] == results[2] == results[3]


def test_page_transitions_are_independent_of_chunk_width(silver):
    results = [rows(metrics.page_transitions(silver, chunk_seconds=w)) for w in WIDTHS]
    results.append(rows(metrics.page_transitions(silver, **HOT)))
    assert results[0] == results[1] == results[2] == results[3]


def test_inferred_sessions_read_their_events_once(spark, sf001):
    from shoptrail.operators.sessions import inferred_sessions

    events = Tables(spark, sf001).bronze_events.selectExpr("user_id", "event_id", "action", "page_url AS country", "timestamp_millis(timestamp_ms) AS event_ts")
    plan = inferred_sessions(events)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_inferred_sessions_split_only_above_the_gap(spark):
    from shoptrail.operators.sessions import inferred_sessions

    # Made-up events, in milliseconds: exactly 30 minutes apart is still one session, a millisecond more is not.
    gap, start = 1_800_000, 1_704_067_199_999
    rows_of = {
        "exact": [start, start + gap, start + 2 * gap], "above": [start, start + gap + 1, start + 2 * gap + 1],
        "old": [-gap - 1, -1, gap], None: [5, 6], "untimed": [None, None, 7],
    }
    data = [(u, f"{u}{i}", "view", "x", ms) for u, times in rows_of.items() for i, ms in enumerate(times)]
    events = spark.createDataFrame(data, "user_id string, event_id string, action string, country string, ms long").selectExpr("*", "timestamp_millis(ms) AS event_ts")
    found = {}
    for r in inferred_sessions(events).orderBy("session_seq").collect():
        found.setdefault(r.user_id, []).append(r.events)
    assert found == {"exact": [3], "above": [1, 2], "old": [2, 1], None: [2], "untimed": [2, 1]}
