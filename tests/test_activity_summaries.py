"""Activity of sliding windows and days, merged from stored one-minute summaries."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F
from shoptrail.plans import streams
from shoptrail.plans.layers import Tables, silver_events

NOON = dt.datetime(2024, 5, 10, 12)


def at(minute, second=0):
    return NOON + dt.timedelta(minutes=minute, seconds=second)


def test_live_activity_equals_direct_counts(spark, sf001):
    events, users = defaultdict(int), defaultdict(set)
    for r in silver_events(Tables(spark, sf001)).select(F.date_trunc("minute", "event_ts").alias("m"), "country", "user_id").collect():
        for back in range(10):
            for country in (r.country, None):
                key = r.m - dt.timedelta(minutes=back), country
                events[key] += 1
                users[key].add(r.user_id)
    found = streams.live_activity_by_country(spark, sf001).collect()
    assert {(r.window_start, r.country): r.events for r in found} == events
    for r in found:
        exact = len(users[r.window_start, r.country])
        assert abs(r.active_users_estimate - exact) <= 0.05 * exact and r.window_end - r.window_start == dt.timedelta(minutes=10)
