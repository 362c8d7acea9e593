"""Gold metrics over a few made-up visits, with results worked out by hand."""

import datetime as dt

import pytest

from shoptrail.operators import metrics
from shoptrail.operators.sessions import summarize_sessions
from tests.util import rows

DAY = dt.datetime(2024, 5, 10)
# user, session, seconds after midnight, action, page, country
VISITS = [
    # Buys after adding to the cart; the first purchase is before any cart and does not count for the funnel.
    ("ann", "s1", 0, "purchase", "/payment", "Chile"),
    ("ann", "s1", 10, "view", "/home?a=1", "Chile"),
    ("ann", "s1", 20, "add_to_cart", "/cart", "Peru"),
    ("ann", "s1", 50, "purchase", "/payment", "Peru"),
    # Adds to the cart and leaves; comes back two days later only to look.
    ("bob", "s1", 60, "view", "/home", "Peru"),
    ("bob", "s1", 60, "add_to_cart", "/cart", "Peru"),
    ("bob", "s2", 2 * 86400, "view", "/home", "Peru"),
    # Adds to the cart before the first view: the view is reached, the cart is not.
    ("cat", "s1", 100, "add_to_cart", "/cart", "Chile"),
    ("cat", "s1", 200, "view", "/home", "Chile"),
    ("cat", "s1", 300, "view", "/home?b=2", "Chile"),
]


@pytest.fixture(scope="module")
def events(spark):
    made = []
    for i, (user, session, seconds, action, page, country) in enumerate(VISITS):
        at = DAY + dt.timedelta(seconds=seconds)
        made.append((f"e{i:02}", user, session, at, at.date(), action, page, country))
    return spark.createDataFrame(
        made, "event_id string, user_id string, session_id string, event_ts timestamp, event_date date, action string, page_url string, country string"
    ).cache()


def test_funnel(events):
    reach = metrics.funnel_reach(events)
    assert set(rows(metrics.funnel_counts(reach))) == {(1, "view", 4), (2, "add_to_cart", 2), (3, "purchase", 1)}
    assert set(rows(metrics.funnel_counts(reach, ["country"]))) == {
        ("Chile", 1, "view", 2), ("Chile", 2, "add_to_cart", 1), ("Chile", 3, "purchase", 1),
        ("Peru", 1, "view", 2), ("Peru", 2, "add_to_cart", 1), ("Peru", 3, "purchase", 0),
    }


def test_session_metrics(events):
    sessions = summarize_sessions(events)
    assert set(rows(metrics.session_duration(sessions, ["country"]))) == {("Chile", 2, 250, 125.0, 50, 200), ("Peru", 2, 0, 0.0, 0, 0)}
    assert set(rows(metrics.conversion_rate(sessions, ["country"]))) == {("Chile", 2, 1, 0.5, 250, 125.0), ("Peru", 2, 0, 0.0, 0, 0.0)}
    assert set(rows(metrics.cart_abandonment(sessions, ["country"]))) == {("Chile", 2, 1, 0.5), ("Peru", 1, 1, 1.0)}
    bounces = sessions.withColumn("bounced", sessions.events == 1)
    assert set(rows(metrics.flag_rate(bounces, ["country"], "bounced", "bounces", "rate"))) == {("Chile", 2, 0, 0.0), ("Peru", 2, 1, 0.5)}
    assert set(rows(metrics.length_histogram(sessions))) == {(1, 1, 1, 0), (2, 3, 2, 0), (4, 7, 1, 1)}


def test_page_transitions(events):
    assert set(rows(metrics.page_transitions(events))) == {
        ("/payment", "/home", 1, 1), ("/home", "/cart", 2, 2), ("/cart", "/payment", 1, 1), ("/cart", "/home", 1, 1), ("/home", "/home", 1, 1),
    }


def test_retention(events):
    first = DAY.date()
    assert set(rows(metrics.cohort_retention(events))) == {(first, 0, 3, 3), (first, 2, 3, 1)}


def test_traffic_rollup(events):
    assert set(rows(metrics.traffic_rollup(events, ["country", "action"]))) == {
        (0, "Chile", "purchase", 1, 1, 1), (0, "Chile", "view", 3, 2, 2), (0, "Chile", "add_to_cart", 1, 1, 1),
        (0, "Peru", "purchase", 1, 1, 1), (0, "Peru", "view", 2, 1, 2), (0, "Peru", "add_to_cart", 2, 2, 2),
        (1, "Chile", None, 5, 2, 2), (1, "Peru", None, 5, 2, 3), (2, None, None, 10, 3, 4),
    }


def test_open_sessions(events):
    opened = {r.minute_start: r.open_sessions for r in metrics.open_sessions_per_minute(summarize_sessions(events)).collect()}
    # Minutes 0 to 5: ann; bob and cat; then cat alone until the sixth minute begins.
    assert [opened[DAY + dt.timedelta(minutes=m)] for m in range(7)] == [1, 2, 1, 1, 1, 1, 0]
    assert len(opened) == 2 * 1440 + 1 and opened[DAY + dt.timedelta(days=2)] == 1
