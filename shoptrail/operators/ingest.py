"""Bronze ingestion: topic records -> envelopes -> parsed, versioned events."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, functions as F

from shoptrail.functions.payload import decode_payload, encode_payload, is_malformed, parse_payload
from shoptrail.functions.time import epoch_millis_from_iso
from shoptrail.schemas import BRONZE_COLUMNS, PAYLOAD_FIELDS

ENVELOPE_COLUMNS = ["json_data", "kafka_ingestion_timestamp", "kafka_offset", "kafka_partition"]
RECORD_META = ["kafka_ingestion_timestamp", "kafka_offset", "kafka_partition"]

# Bronze rejection reasons, in the order they are checked.
BRONZE_REASONS = ["malformed_json", "missing_event_id", "bad_timestamp"]


def decode_envelope(records: DataFrame) -> DataFrame:
    """Payload text, record time, offset and partition of each topic record.

    The record time is the producer's timestamp carried by the record, not
    the time Spark read it. Key, topic and timestamp type are dropped.
    """
    return records.select(
        decode_payload(F.col("value")).alias("json_data"),
        F.col("timestamp").alias("kafka_ingestion_timestamp"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("partition").cast("int").alias("kafka_partition"),
    )


def parse_payloads(envelopes: DataFrame, fields=None) -> DataFrame:
    """Parse each payload permissively into a ``data`` struct of string fields
    and flag ``malformed``, keeping the record metadata.

    A malformed payload (NULL, empty, bad UTF-8, not one JSON object) gets a
    NULL struct; ``{}`` is well formed with every field NULL.
    """
    fields = fields or PAYLOAD_FIELDS
    parsed = envelopes.withColumn("_data", parse_payload(F.col("json_data"), fields))
    bad = is_malformed(F.col("json_data"), F.col("_data"))
    return parsed.select(
        F.when(~bad, F.struct(*[F.get("_data", F.lit(0))[f].alias(f) for f in fields])).alias("data"),
        bad.alias("malformed"),
        *RECORD_META,
    )


def flatten_events(parsed: DataFrame, fields=None) -> DataFrame:
    """Lift the parsed struct's fields to top-level columns."""
    fields = fields or PAYLOAD_FIELDS
    return parsed.select(*[F.col("data")[f].alias(f) for f in fields], "malformed", *RECORD_META)


def parse_events(envelopes: DataFrame, fields=None) -> DataFrame:
    """Parse and flatten: the payload fields as columns, ``malformed`` and the record metadata.

    The rows are counted between this step and the next ones. Without the count, the optimiser
    would move filters on parsed fields below the parser and parse each payload again for them.
    """
    parsed = flatten_events(parse_payloads(envelopes, fields), fields)
    return parsed.observe(f"parsed_records_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("records"))


def with_version(events: DataFrame, column: str = "timestamp") -> DataFrame:
    """Add ``timestamp_ms``, the event-time version, keeping the original string."""
    return events.withColumn("timestamp_ms", epoch_millis_from_iso(F.col(column)))


def bronze_reject_reason(events: DataFrame) -> DataFrame:
    """The first bronze rule a parsed record fails, or NULL when it may enter bronze."""
    reason = (
        F.when(F.col("malformed"), F.lit("malformed_json"))
        .when(F.col("event_id").isNull(), F.lit("missing_event_id"))
        .when(F.col("timestamp_ms").isNull(), F.lit("bad_timestamp"))
    )
    return events.withColumn("reject_reason", reason)


def parse_topic_records(records: DataFrame, fields=None) -> DataFrame:
    """Envelope -> parse -> version -> bronze reason, in one projection."""
    return bronze_reject_reason(with_version(parse_events(decode_envelope(records), fields)))


def accepted_records(records: DataFrame, fields=None) -> DataFrame:
    """Records that may enter bronze, in bronze column order (plus any extra fields)."""
    fields = fields or PAYLOAD_FIELDS
    extra = [f for f in fields if f not in PAYLOAD_FIELDS]
    return (
        parse_topic_records(records, fields)
        .where(F.col("reject_reason").isNull())
        .select(*BRONZE_COLUMNS, *extra)
    )


def bronze_quarantine(records: DataFrame) -> DataFrame:
    """Records that cannot enter bronze, with the first reason each fails."""
    return (
        parse_topic_records(records)
        .where(F.col("reject_reason").isNotNull())
        .select("kafka_partition", "kafka_offset", "reject_reason")
    )


def encode_events(events: DataFrame, key: str | None = None, fields=None, keep=()) -> DataFrame:
    """Events back as wire messages: ``key`` (the named column's text as
    bytes, or NULL) and ``value``, a UTF-8 JSON object of the payload fields
    with NULL written as JSON null, after any ``keep`` columns. The inverse
    of decoding and parsing."""
    fields = fields or PAYLOAD_FIELDS
    key_col = F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")
    return events.select(*keep, key_col.alias("key"), encode_payload([F.col(f) for f in fields]).alias("value"))
