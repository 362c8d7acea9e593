"""Column functions on small hand-built rows, odd ones included."""

from pyspark.sql import functions as F

from shoptrail.functions import epoch_millis_from_iso, ipv4_number
from shoptrail.operators.cleanse import cast_events, validate_events
from shoptrail.operators.geo import enrich_geo
from shoptrail.operators.ingest import parse_events

PAYLOADS = [
    # (payload bytes, malformed, event_id, action)
    (b'{"event_id":"a","action":"view","extra":1}', False, "a", "view"),
    (b'{}', False, None, None),
    (b'{"event_id":12345,"Action":"view"}', False, "12345", None),
    (b'{"event_id":{"k":1}}', False, '{"k":1}', None),
    (b'{"event_id":null}', False, None, None),
    (b'{"event_id":"caf\\u00e9 \xf0\x9f\x9b\x92"}', False, "café \U0001f6d2", None),
    (b'', True, None, None),
    (None, True, None, None),
    (b'null', True, None, None),
    (b'[{"event_id":"a"}]', True, None, None),
    (b'{"event_id":"a"', True, None, None),
    (b'\xff\xfe{"event_id":"a"}', True, None, None),
    (b"{'event_id':'a'}", True, None, None),
    (b'{"event_id":"a"} trailing', True, None, None),
    (b'{"event_id":"a"}{"event_id":"b"}', True, None, None),
    (b'{"event_id":"a"},{"event_id":"b"}', True, None, None),
    (b'{"event_id":"a"} junk}', True, None, None),
    (b' \n{"event_id":"a"}\r\n ', False, "a", None),
    (b'  ', True, None, None),
]


def test_parse_edge_cases(spark):
    rows = [(p, i, 0) for i, (p, *_rest) in enumerate(PAYLOADS)]
    df = spark.createDataFrame(rows, "value binary, offset long, partition int").withColumn(
        "timestamp", F.current_timestamp()
    )
    from shoptrail.operators.ingest import decode_envelope

    got = {r.kafka_offset: r for r in parse_events(decode_envelope(df)).collect()}
    for i, (_, malformed, event_id, action) in enumerate(PAYLOADS):
        assert (got[i].malformed, got[i].event_id, got[i].action) == (malformed, event_id, action), PAYLOADS[i]


TIMES = [
    ("2024-01-01T00:00:00+00:00", 1704067200000),
    ("2024-01-01T00:00:00Z", 1704067200000),
    ("2024-01-01T05:30:00+05:30", 1704067200000),
    ("2023-12-31T19:00:00-05:00", 1704067200000),
    ("2024-01-01T00:00:00.250+00:00", None),
    ("2024-01-01T00:00:00", None),
    ("2024-02-30T00:00:00Z", None),
    ("2024-01-01T24:00:00Z", None),
    ("2024-01-01T00:00:00z", None),
    (" 2024-01-01T00:00:00Z", None),
    ("2024-01-01T00:00:00Z\n", None),
    ("1704067200", None),
    ("01/01/2024 00:00", None),
    ("soon", None),
    ("", None),
    (None, None),
]


def test_version_millis_edge_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TIMES)], "i int, t string")
    got = {r.i: r.ms for r in df.select("i", epoch_millis_from_iso(F.col("t")).alias("ms")).collect()}
    assert [got[i] for i in range(len(TIMES))] == [ms for _, ms in TIMES]


ADDRESSES = [
    ("10.0.0.0", 167772160),
    (" 10.0.63.255\t", 167788543),
    ("255.255.255.255", 4294967295),
    ("0.0.0.0", 0),
    ("999.1.1.1", None),
    ("10.0.0.256", None),
    ("10.0.0", None),
    ("1.2.3.4.5", None),
    ("1.2.3.x", None),
    ("2001:db8::1", None),
    ("", None),
    (None, None),
]


def test_ipv4_numbers(spark):
    df = spark.createDataFrame([(i, a) for i, (a, _) in enumerate(ADDRESSES)], "i int, a string")
    got = {r.i: r.n for r in df.select("i", ipv4_number(F.col("a")).alias("n")).collect()}
    assert [got[i] for i in range(len(ADDRESSES))] == [n for _, n in ADDRESSES]


def test_geo_lookup_never_drops_or_multiplies(spark):
    # Made-up location ranges for the test; the second spans several /16 blocks.
    ranges = spark.createDataFrame(
        [(167772160, 167788543, "Land", "Alpha"), (167788544, 168034303, None, "Beta"), (3232235520, 3232235775, "Other", None)],
        "ip_start long, ip_end long, country string, city string",
    )
    events = spark.createDataFrame(
        [("e1", "10.0.0.0"), ("e2", "10.0.64.0"), ("e3", "10.3.200.1"), ("e4", "10.25.0.1"), ("e5", "::1"),
         ("e6", None), ("e7", "192.168.0.7"), ("e7b", "192.168.0.7")],
        "event_id string, ip_address string",
    )
    got = {r.event_id: (r.country, r.city) for r in enrich_geo(events, ranges).collect()}
    assert enrich_geo(events, ranges).count() == events.count()
    assert got == {
        "e1": ("Land", "Alpha"), "e2": ("unknown", "Beta"), "e3": ("unknown", "Beta"), "e4": ("unknown", "unknown"),
        "e5": ("unknown", "unknown"), "e6": ("unknown", "unknown"), "e7": ("Other", "unknown"), "e7b": ("Other", "unknown"),
    }
    # Without the broadcast the same rows come out of a shuffled join.
    assert {r.event_id: (r.country, r.city) for r in enrich_geo(events, ranges, max_broadcast_rows=0).collect()} == got


def test_cleansing_and_rules(spark):
    rows = [
        ("e1", " u1 ", "  VIEW ", "s1", 1000),
        ("e2", "u2", "teleport", "s2", 1000),
        ("e3", "u3", "view", " \t ", 1000),
        ("e4", None, "view", "s4", 1000),
        ("e5", "u5", "purchase", "s5", None),
        (" ", "u6", "view", "s6", 1000),
        ("e7", "u7", "", "s7", 1000),
    ]
    df = spark.createDataFrame(
        [(e, None, u, a, None, None, s, None, 1, ms, 0) for e, u, a, s, ms in rows],
        "event_id string, ip_address string, user_id string, action string, timestamp string, page_url string, "
        "session_id string, kafka_ingestion_timestamp timestamp, kafka_offset long, timestamp_ms long, kafka_partition int",
    )
    got = validate_events(cast_events(df)).select("user_id", "action", "session_id", "reject_reason").collect()
    assert [tuple(r) for r in got] == [
        ("u1", "view", "s1", None),
        ("u2", "teleport", "s2", "unknown_action"),
        ("u3", "view", None, "missing_session_id"),
        (None, "view", "s4", "missing_user_id"),
        ("u5", "purchase", "s5", "bad_timestamp"),
        ("u6", "view", "s6", "missing_event_id"),
        ("u7", None, "s7", "unknown_action"),
    ]
