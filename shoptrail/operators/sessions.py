"""Sessions: declared by the producer, or inferred from inactivity gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoptrail.operators.sequences import DEFAULT_CHUNK_SECONDS, DEFAULT_TARGET_ROWS, gap_session_segments, gap_sessions

DECLARED_KEY = ["user_id", "session_id"]
DEFAULT_GAP_SECONDS = 30 * 60


def _first_by_time(col: str) -> Column:
    """Value of ``col`` on the first event by (event_ts, event_id)."""
    return F.min_by(F.col(col), F.struct(F.col("event_ts"), F.col("event_id")))


def whole_seconds(end: Column, start: Column) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("bigint")


def _last_by_time(col: str) -> Column:
    """Value of ``col`` on the last event by (event_ts, event_id)."""
    return F.max_by(F.col(col), F.struct(F.col("event_ts"), F.col("event_id")))


def session_measures(extra_first=(), extra_last=()) -> list[Column]:
    """Aggregates describing one session. All are partial aggregates, so a
    hot session is combined on the map side before the shuffle."""
    measures = [
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.bool_or(F.col("action") == "purchase").alias("converted"),
        _first_by_time("country").alias("country"),
        F.bool_or(F.col("action") == "add_to_cart").alias("has_cart"),
        F.bool_or(F.col("action") == "support").alias("has_support"),
        F.min(F.when(F.col("action") == "purchase", F.col("event_ts"))).alias("first_purchase_ts"),
    ]
    measures += [_first_by_time(c).alias(c) for c in extra_first]
    measures += [_last_by_time(c).alias(f"last_{c}") for c in extra_last]
    return measures


def _finish(sessions: DataFrame) -> DataFrame:
    return sessions.withColumn("duration_s", whole_seconds(F.col("session_end"), F.col("session_start")))


def summarize_sessions(events: DataFrame, by=None, extra_first=(), extra_last=()) -> DataFrame:
    """One row per session: start, end, duration (whole seconds, 0 for one
    event), events, converted, country of the first event, plus flags used by
    the metrics (cart add, support contact, first purchase time)."""
    by = list(by or DECLARED_KEY)
    return _finish(events.groupBy(*by).agg(*session_measures(extra_first, extra_last)))


SESSION_COLUMNS = [
    "user_id",
    "session_id",
    "session_start",
    "session_end",
    "duration_s",
    "events",
    "converted",
    "country",
]
INFERRED_COLUMNS = ["user_id", "session_start", "session_end", "duration_s", "events", "converted", "country"]


def declared_sessions(events: DataFrame) -> DataFrame:
    """Producer-declared sessions, keyed by (user_id, session_id) compared exactly."""
    return summarize_sessions(events).select(*SESSION_COLUMNS)


def assign_sessions(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Label each event with its user's inactivity session number ``session_seq``.

    A session starts at a user's first event and wherever the gap to the
    previous event, in (event_ts, event_id) order, exceeds ``gap_seconds``.
    """
    return gap_sessions(events, ["user_id"], "event_ts", "event_id", gap_seconds, "session_seq", chunk_seconds)


def inferred_sessions(
    events: DataFrame,
    gap_seconds: int = DEFAULT_GAP_SECONDS,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """One row per inactivity session with the same measures as declared sessions.

    Built from time slots no longer than the gap, merged where sessions go on, so the events are
    read once and never ordered or joined row by row. Slots are at most ``chunk_seconds`` wide.
    ``target_rows`` is taken as by the other chunked operations and changes nothing: rows are added
    up before they are dealt, so no slot gets too full.
    """
    seg_measures = [
        F.count(F.lit(1)).alias("_events"),
        F.bool_or(F.col("action") == "purchase").alias("_converted"),
        _first_by_time("country").alias("_country"),
        F.bool_or(F.col("action") == "add_to_cart").alias("_has_cart"),
        F.bool_or(F.col("action") == "support").alias("_has_support"),
        F.min(F.when(F.col("action") == "purchase", F.col("event_ts"))).alias("_first_purchase_ts"),
    ]
    segs = gap_session_segments(events, ["user_id"], "event_ts", "event_id", gap_seconds, seg_measures, chunk_seconds)
    sessions = segs.groupBy("user_id", "session_seq").agg(
        F.min("_seg_start").alias("session_start"),
        F.max("_seg_end").alias("session_end"),
        F.sum("_events").cast("bigint").alias("events"),
        F.bool_or("_converted").alias("converted"),
        F.min_by(F.col("_country"), F.col("_seg_first")).alias("country"),
        F.bool_or("_has_cart").alias("has_cart"),
        F.bool_or("_has_support").alias("has_support"),
        F.min("_first_purchase_ts").alias("first_purchase_ts"),
    )
    return _finish(sessions)


def session_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Sessions that only one of two tables holds, with ``change`` 'removed' or 'added'; those equal in all columns are left out."""
    side = lambda sessions, n: sessions.select(*INFERRED_COLUMNS, F.lit(n).alias("_side"))
    net = side(before, -1).unionByName(side(after, 1)).groupBy(*INFERRED_COLUMNS).agg(F.sum("_side").alias("_net"))
    return net.where(F.col("_net") != 0).select(*INFERRED_COLUMNS, F.when(F.col("_net") < 0, "removed").otherwise("added").alias("change"))


PIECE_COLUMNS = "user_id string, session_start timestamp, session_end timestamp, converted boolean, country string, first_event struct<event_ts: timestamp, event_id: string>"


def session_pieces(events: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """What some of the events tell of their users' inactivity sessions.

    ``merge_session_pieces`` gives the sessions from pieces of any division of the events, in any
    order. Events that are in several pieces change nothing.
    """
    measures = [F.bool_or(F.col("action") == "purchase").alias("_converted"), _first_by_time("country").alias("_country")]
    found = gap_session_segments(events, ["user_id"], "event_ts", "event_id", gap_seconds, measures)
    return found.groupBy("user_id", "session_seq").agg(
        F.min("_seg_start").alias("session_start"), F.max("_seg_end").alias("session_end"),
        F.bool_or("_converted").alias("converted"), F.min_by("_country", "_seg_first").alias("country"),
        F.min("_seg_first").alias("first_event"),
    ).drop("session_seq")


def merge_session_pieces(pieces: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row for each inactivity session; a new one starts where all earlier pieces ended more than ``gap_seconds`` ago.

    A user has at most one piece for each gap of time in each division of the events, however many
    events there are, so a user's pieces fit one task.
    """
    earlier = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    until = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("session_start") - F.unix_micros(until)
    opens = F.when(until.isNull() | (gap > gap_seconds * 1_000_000), 1).otherwise(0)
    numbered = pieces.withColumn("_opens", opens).withColumn("_session", F.sum("_opens").over(earlier))
    merged = numbered.groupBy("user_id", "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.bool_or("converted").alias("converted"), F.min_by("country", "first_event").alias("country"),
    )
    return _finish(merged.drop("_session"))
