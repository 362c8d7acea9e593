"""Silver cleansing and validation of stored events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoptrail.functions.text import clean_string
from shoptrail.functions.time import millis_to_timestamp
from shoptrail.schemas import ACTIONS, PAYLOAD_FIELDS


def cast_events(events: DataFrame, fields=None) -> DataFrame:
    """Trim payload strings (blank -> NULL), lower-case ``action``, and add
    ``event_ts`` (the instant of ``timestamp_ms``) and its UTC ``event_date``.

    Kafka columns and ``timestamp_ms`` pass through unchanged.
    """
    fields = fields or PAYLOAD_FIELDS
    out = events
    for f in fields:
        cleaned = clean_string(F.col(f))
        if f == "action":
            cleaned = F.lower(cleaned)
        out = out.withColumn(f, cleaned)
    out = out.withColumn("event_ts", millis_to_timestamp(F.col("timestamp_ms")))
    return out.withColumn("event_date", F.to_date(F.col("event_ts")))


# Silver rules in the order they are checked: (reason, failing condition).
def default_rules() -> list[tuple[str, Column]]:
    return [
        ("missing_event_id", F.col("event_id").isNull()),
        ("bad_timestamp", F.col("timestamp_ms").isNull()),
        ("missing_user_id", F.col("user_id").isNull()),
        ("missing_session_id", F.col("session_id").isNull()),
        ("unknown_action", F.col("action").isNull() | ~F.col("action").isin(*ACTIONS)),
    ]


def validate_events(events: DataFrame, rules=None) -> DataFrame:
    """Add ``reject_reason``: the first rule a cleansed row fails, else NULL.

    Rules are ``(reason, condition)`` pairs; callers may pass their own.
    """
    rules = rules if rules is not None else default_rules()
    reason = None
    for name, failing in rules:
        reason = F.when(failing, F.lit(name)) if reason is None else reason.when(failing, F.lit(name))
    return events.withColumn("reject_reason", reason if reason is not None else F.lit(None).cast("string"))
