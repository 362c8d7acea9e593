"""Erased visitors stay away from every later batch, replay and compaction."""

import datetime as dt

from pyspark.sql import functions as F

from shoptrail.schemas import BRONZE_SCHEMA
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.streaming.erasure import find_visitors, visitor_events

T0 = dt.datetime(2024, 1, 1)


def event(event_id, user, action, ms, offset=0):
    return (event_id, None, user, action, None, None, "s", T0, offset, ms, 0)


def test_erased_events_never_return(spark, tmp_path):
    # Made-up events; white space around a user id belongs to the same visitor.
    stored = [event("a", " u1 ", "view", 1), event("b", "u1", " SUPPORT", 5), event("c", "u1", "view", None), event("d", "u2", "support", 1),
              event("e", "u2", None, 1), event("f", None, "support", 9), event("g", " ", "support", 9), event("h", "U1", "view", 9)]
    table = KeyedTable(f"{tmp_path}/log")
    table.append(spark.createDataFrame(stored, BRONZE_SCHEMA), "r", 0)
    bronze = table.read(spark)
    visitors = find_visitors(bronze, F.col("action") == "support")
    assert [r.user_id for r in visitors.collect()] == ["u1"]
    table = table.erase(spark, visitor_events(bronze, visitors), f"{tmp_path}/erased", f"{tmp_path}/one")
    ids = lambda t: sorted(r.event_id for r in t.read(spark).collect())
    assert ids(table) == ["d", "e", "f", "g", "h"]
    # Another version of an erased event is dropped, whoever it names; others are stored.
    table.append(spark.createDataFrame([event("a", "u9", "view", 99, 1), event("i", "u1", "view", 3)], BRONZE_SCHEMA), "r", 0)
    assert ids(table) == ["d", "e", "f", "g", "h", "i"]
    table = table.erase(spark, spark.createDataFrame([("i",), ("i",), ("none",)], "event_id string"), f"{tmp_path}/erased", f"{tmp_path}/two")
    table.append(spark.createDataFrame([event(e, None, "view", 999, 1) for e in "abci"], BRONZE_SCHEMA), "s", 0)
    assert ids(table) == ids(table.compact(spark, f"{tmp_path}/three")) == ["d", "e", "f", "g", "h"]


def test_erased_keys_are_never_news(spark, tmp_path):
    # Made-up events.
    frame = lambda *events: spark.createDataFrame(list(events), BRONZE_SCHEMA)
    table = KeyedTable(f"{tmp_path}/log")
    table.append(frame(event("a", "u1", "view", 5), event("b", "u2", "view", 5), event("c", "u2", "view", None)), "r", 0)
    table = table.erase(spark, spark.createDataFrame([("a",)], "event_id string"), f"{tmp_path}/erased", f"{tmp_path}/new")
    arrived = frame(event("a", "u9", "view", 99, 1), event("b", "u2", "view", 5), event("b", "u2", "view", 4, 9), event("c", "u2", "view", 1), event("d", "u3", "view", 1))
    assert sorted(r.event_id for r in table.news(arrived).collect()) == ["c", "d"]


def test_compaction_finds_the_last_batches_without_reading_rows(spark, tmp_path):
    # Made-up events; the last batch of one run is empty, and a run's name may hold any characters.
    table = KeyedTable(f"{tmp_path}/log")
    for run, batch, events in [("a b%", 9, [event("a", "u1", "view", 1)]), ("a b%", 10, []), ("c", 0, [event("b", "u1", "view", 1)])]:
        table.append(spark.createDataFrame(events, BRONZE_SCHEMA), run, batch)
    compacted = table.compact(spark, f"{tmp_path}/new", stopped=True)
    assert compacted.log_from == {"a b%": 11, "c": 1}
    assert compacted._log(spark).isEmpty() and sorted(r.event_id for r in compacted.read(spark).collect()) == ["a", "b"]
