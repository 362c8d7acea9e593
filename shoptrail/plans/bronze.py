"""Bronze jobs in batch: decoding, parsing, versioning, rejects, upsert results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptrail.operators.evolution import align_schema
from shoptrail.operators.ingest import (
    accepted_records,
    bronze_quarantine as _bronze_quarantine,
    encode_events,
    decode_envelope as _decode_envelope,
    parse_events,
    parse_topic_records,
)
from shoptrail.operators.upsert import extend_history, merge_with_changes, version_history, version_key
from shoptrail.plans.layers import Tables
from shoptrail.schemas import BRONZE_COLUMNS, EVOLVED_FIELDS, PAYLOAD_FIELDS
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import written
from shoptrail.sources.topic import read_topic_range
from shoptrail.sources.warehouse import write_version


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records as envelopes: payload text, record time, offset, partition."""
    return _decode_envelope(Tables(spark, tables_dir).topic_records)


def parse_event_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's payload parsed into the seven fields, with ``malformed``."""
    return parse_events(_decode_envelope(Tables(spark, tables_dir).topic_records))


def event_version_millis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's event-time version in epoch milliseconds, beside its string."""
    parsed = parse_topic_records(Tables(spark, tables_dir).topic_records)
    return parsed.select("kafka_partition", "kafka_offset", "timestamp", "timestamp_ms")


def bronze_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the records that cannot enter bronze, with the first reason each fails, to the quarantine table."""
    rejects = _bronze_quarantine(Tables(spark, tables_dir).topic_records)
    return written(rejects, f"{new_work_dir(spark, 'bronze_quarantine')}/quarantine")


def latest_version_per_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest accepted record per event_id and how many accepted records it had."""
    acc = accepted_records(Tables(spark, tables_dir).topic_records)
    winner = F.struct("action", "timestamp_ms", "kafka_partition", "kafka_offset")
    per_event = acc.groupBy("event_id").agg(
        F.max_by(winner, version_key()).alias("_win"), F.count(F.lit(1)).alias("versions")
    )
    return per_event.select("event_id", "_win.*", "versions")


def bronze_upsert_batch(spark: SparkSession, tables_dir: str, policy: str = "event_time") -> DataFrame:
    """The bronze table after one batch upsert of all retained records."""
    t = Tables(spark, tables_dir)
    changes = merge_with_changes(t.bronze_events, accepted_records(t.topic_records), policy=policy)
    return changes.select(*BRONZE_COLUMNS)


def bronze_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event_id the upsert inserted or updated, with the new row's key fields."""
    t = Tables(spark, tables_dir)
    changes = merge_with_changes(t.bronze_events, accepted_records(t.topic_records))
    return changes.where(F.col("change").isNotNull()).select(
        "event_id", "change", "action", "timestamp_ms", "kafka_partition", "kafka_offset"
    )


def encode_events_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events back as wire messages (NULL key, JSON value)."""
    return encode_events(Tables(spark, tables_dir).bronze_events, keep=["event_id"])


def topic_offset_range_read(spark: SparkSession, tables_dir: str, skip: int = 100, length: int = 1000) -> DataFrame:
    """Per partition, offsets [first + skip, first + skip + length) of the topic."""
    t = Tables(spark, tables_dir)
    bounds = t.topic_records.groupBy("partition").agg((F.min("offset") + skip).alias("start_offset"))
    bounds = bounds.withColumn("end_offset", F.col("start_offset") + length)
    path = f"{tables_dir.rstrip('/')}/topic_records.parquet"
    rows = read_topic_range(spark, path, bounds)
    return rows.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ingestion_timestamp"),
        "value",
    )


def bronze_version_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that was ever an event's bronze row, with the time it was valid.

    The stored rows begin the history table; the topic's records then extend it as its next version.
    """
    t = Tables(spark, tables_dir)
    path = f"{new_work_dir(spark, 'version_history')}/history"
    begun = write_version(version_history(t.bronze_events.select(*BRONZE_COLUMNS)), path)
    return write_version(extend_history(begun, accepted_records(t.topic_records)), path)


def schema_aligned_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events and accepted records under the evolved payload schema."""
    t = Tables(spark, tables_dir)
    new = accepted_records(t.topic_records, PAYLOAD_FIELDS + EVOLVED_FIELDS)
    return align_schema(t.bronze_events, new)


# DuckDB reference SQL over the stored tables (registered as views by name).
_ISO_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})"
_FIELDS = ["event_id", "ip_address", "user_id", "action", "timestamp", "page_url", "session_id"]
_EVOLVED = ["referrer", "device", "app_version"]
BRONZE_SELECT_SQL = '''event_id, ip_address, user_id, action, "timestamp", page_url, session_id,
  kafka_ingestion_timestamp, kafka_offset, timestamp_ms, kafka_partition'''


def _field(name: str) -> str:
    return f"""CASE WHEN ok THEN json_extract_string(txt, '$."{name}"') END AS "{name}\""""


# Records decoded, parsed (strict JSON objects only), versioned and given their bronze reason.
RECORDS_CTE_SQL = f"""
decoded AS (
  SELECT "partition" AS kafka_partition, "offset" AS kafka_offset, "timestamp" AS kafka_ingestion_timestamp,
         value, try(decode(value)) AS txt
  FROM topic_records
),
checked_json AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS ok FROM decoded
),
parsed AS (
  SELECT kafka_partition, kafka_offset, kafka_ingestion_timestamp, value, NOT ok AS malformed,
         {", ".join(_field(f) for f in _FIELDS + _EVOLVED)}
  FROM checked_json
),
versioned AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce("timestamp", ''), '{_ISO_RE}')
      THEN epoch_ms(try_strptime(replace("timestamp", 'Z', '+00:00'), '%Y-%m-%dT%H:%M:%S%z')) END AS timestamp_ms
  FROM parsed
),
records AS (
  SELECT *,
    CASE WHEN malformed THEN 'malformed_json' WHEN event_id IS NULL THEN 'missing_event_id'
         WHEN timestamp_ms IS NULL THEN 'bad_timestamp' END AS reject_reason
  FROM versioned
),
accepted AS (SELECT * FROM records WHERE reject_reason IS NULL)
"""


def upsert_cte_sql(order: str = "coalesce(timestamp_ms, -9223372036854775808) DESC, kafka_partition DESC, kafka_offset DESC",
                   extra: str = "") -> str:
    """Stored rows plus accepted records, one winner per event_id under ``order`` (WITH parts)."""
    stored_extra = "".join(f", CAST(NULL AS VARCHAR) AS {c}" for c in extra.split(",") if c.strip())
    record_extra = "".join(f", {c}" for c in extra.split(",") if c.strip())
    return RECORDS_CTE_SQL + f""",
competing AS (
  SELECT {BRONZE_SELECT_SQL}{stored_extra}, 0 AS origin FROM bronze_events
  UNION ALL
  SELECT {BRONZE_SELECT_SQL}{record_extra}, 1 AS origin FROM accepted
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY {order}) AS rn,
         min(origin) OVER (PARTITION BY event_id) AS lowest_origin
  FROM competing
),
upserted AS (SELECT * FROM ranked WHERE rn = 1)
"""


PARSE_EVENT_PAYLOADS_SQL = "WITH " + RECORDS_CTE_SQL + """
SELECT event_id, ip_address, user_id, action, "timestamp", page_url, session_id, malformed,
       kafka_ingestion_timestamp, kafka_offset, kafka_partition FROM records"""

EVENT_VERSION_MILLIS_SQL = "WITH " + RECORDS_CTE_SQL + """
SELECT kafka_partition, kafka_offset, "timestamp", timestamp_ms FROM records"""

BRONZE_QUARANTINE_SQL = "WITH " + RECORDS_CTE_SQL + """
SELECT kafka_partition, kafka_offset, reject_reason FROM records WHERE reject_reason IS NOT NULL"""

LATEST_VERSION_PER_EVENT_SQL = "WITH " + RECORDS_CTE_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY timestamp_ms DESC, kafka_partition DESC, kafka_offset DESC) AS rn,
         count(*) OVER (PARTITION BY event_id) AS versions
  FROM accepted
)
SELECT event_id, action, timestamp_ms, kafka_partition, kafka_offset, versions FROM ranked WHERE rn = 1"""

BRONZE_UPSERT_SQL = "WITH " + upsert_cte_sql() + f"SELECT {BRONZE_SELECT_SQL} FROM upserted"

MERGE_ARRIVAL_POLICY_SQL = "WITH " + upsert_cte_sql(
    "origin DESC, kafka_ingestion_timestamp DESC, kafka_partition DESC, kafka_offset DESC"
) + f"SELECT {BRONZE_SELECT_SQL} FROM upserted"

BRONZE_CHANGE_FEED_SQL = "WITH " + upsert_cte_sql() + """
SELECT event_id, CASE WHEN lowest_origin = 0 THEN 'update' ELSE 'insert' END AS change,
       action, timestamp_ms, kafka_partition, kafka_offset
FROM upserted WHERE origin = 1"""

TOPIC_OFFSET_RANGE_READ_SQL = """
WITH firsts AS (SELECT "partition", min("offset") + 100 AS lo FROM topic_records GROUP BY 1)
SELECT t."partition" AS kafka_partition, t."offset" AS kafka_offset, t."timestamp" AS kafka_ingestion_timestamp, t.value
FROM topic_records t JOIN firsts f USING ("partition")
WHERE t."offset" >= f.lo AND t."offset" < f.lo + 1000"""

SCHEMA_ALIGNED_EVENTS_SQL = "WITH " + RECORDS_CTE_SQL + f"""
SELECT {BRONZE_SELECT_SQL}, CAST(NULL AS VARCHAR) AS referrer, CAST(NULL AS VARCHAR) AS device, CAST(NULL AS VARCHAR) AS app_version
FROM bronze_events
UNION ALL
SELECT {BRONZE_SELECT_SQL}, referrer, device, app_version FROM accepted"""

STREAM_EVENT_DEDUPE_SQL = "WITH " + RECORDS_CTE_SQL + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_ingestion_timestamp, kafka_partition, kafka_offset) AS rn
  FROM accepted
)
SELECT event_id, action, timestamp_ms, kafka_partition, kafka_offset FROM ranked WHERE rn = 1"""

RAW_PAYLOAD_LANDING_SQL = """
SELECT value, "timestamp" AS kafka_ingestion_timestamp, "partition" AS kafka_partition, "offset" AS kafka_offset,
       CAST("timestamp" AS DATE) AS ingest_date
FROM topic_records"""
