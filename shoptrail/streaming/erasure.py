"""Erasing visitors: who is meant, and which events are theirs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoptrail.functions.text import clean_string
from shoptrail.operators.upsert import oldest_if_null


def _tidied(bronze: DataFrame) -> DataFrame:
    """Stored rows with the visitor and the action as silver reads them; the event's id stays as stored."""
    return bronze.select("event_id", "timestamp_ms", clean_string(F.col("user_id")).alias("user_id"), F.lower(clean_string(F.col("action"))).alias("action"))


def find_visitors(bronze: DataFrame, last_event: Column) -> DataFrame:
    """``user_id`` of the visitors whose latest stored event meets the condition. Events without a user are nobody's."""
    latest = F.max_by(F.struct("action", "event_id", "timestamp_ms"), F.struct(oldest_if_null(F.col("timestamp_ms")), "event_id"))
    events = _tidied(bronze).where(F.col("user_id").isNotNull())
    return events.groupBy("user_id").agg(latest.alias("latest")).select("user_id", "latest.*").where(last_event).select("user_id")


def visitor_events(bronze: DataFrame, visitors: DataFrame) -> DataFrame:
    """Ids of all stored events of these visitors, valid or not."""
    return _tidied(bronze).join(visitors, "user_id", "left_semi").select("event_id")
