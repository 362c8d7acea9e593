"""The gold topic's stream: restarts, repeated messages and small micro-batches change no figure."""

import datetime as dt

from pyspark.sql import functions as F

from shoptrail.operators.sessions import inferred_sessions, merge_session_pieces, session_pieces
from shoptrail.plans import streams
from shoptrail.plans.layers import Tables
from shoptrail.plans.silver import silver_enriched_events
from shoptrail.plans.warehouse import stage_warehouse
from shoptrail.session import new_work_dir
from tests.util import rows

FIGURES = ["metric_date", "country", "sessions", "converted_sessions", "total_duration_s"]
SESSION = ["user_id", "session_start", "session_end", "duration_s", "converted", "country"]


def test_figures_do_not_depend_on_batches_restarts_or_repeats(spark, sf001, tmp_path):
    want = rows(streams.gold_topic_warehouse_load(spark, sf001), FIGURES)
    messages = streams.publish_silver_to_gold_topic(spark, sf001).withColumn("deal", F.pmod(F.hash("value"), F.lit(6)))
    messages.persist()
    topic, work = f"{tmp_path}/topic", new_work_dir(spark, "test")
    warehouse = stage_warehouse(Tables(spark, sf001), work)
    for deal in range(6):  # out of time order, with every message of the first files once more
        again = F.col("deal") == (deal - 3 if deal > 2 else -1)
        messages.where((F.col("deal") == deal) | again).drop("deal").coalesce(1).write.mode("append").parquet(topic)
        if deal in (1, 5):
            loaded = streams.load_gold_topic(spark, topic, work, warehouse, max_files_per_trigger=1)
    assert rows(loaded, FIGURES) == want
    assert rows(streams.load_gold_topic(spark, topic, work, warehouse), FIGURES) == want
    newest = spark.read.parquet(f"{work}/sessions/v00000003")
    assert rows(newest, SESSION) == rows(inferred_sessions(silver_enriched_events(spark, sf001)), SESSION)


def test_pieces_merge_across_gaps_and_overlaps(spark):
    start = dt.datetime(2024, 1, 1)
    # Made-up events: minutes after the start. Exactly 30 minutes apart is one session.
    events = [(f"e{m}", "u", "purchase" if m == 200 else "view", start + dt.timedelta(minutes=m), f"c{m}") for m in (0, 29, 30, 60, 91, 200)]
    frame = spark.createDataFrame(events, "event_id string, user_id string, action string, event_ts timestamp, country string")
    parts = [frame.where(F.col("event_id").isin(*ids)) for ids in (["e0", "e60", "e200"], ["e30", "e60"], ["e29", "e91"])]
    pieces = session_pieces(parts[0]).unionByName(session_pieces(parts[1])).unionByName(session_pieces(parts[2]))
    got = [((r.session_start - start).seconds // 60, r.duration_s // 60, r.converted, r.country) for r in merge_session_pieces(pieces).collect()]
    assert sorted(got) == [(0, 60, False, "c0"), (91, 0, False, "c91"), (200, 0, True, "c200")]
