"""Audit jobs over the topic and the layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptrail.operators import audits
from shoptrail.operators.evolution import payload_field_types
from shoptrail.operators.ingest import accepted_records, parse_topic_records
from shoptrail.plans.layers import Tables, silver_events, silver_split
from shoptrail.plans import bronze as bronze_sql
from shoptrail.plans.silver import SILVER_CTE_SQL as _SILVER_CTE_SQL, silver_cte_sql


def redelivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.redelivery_audit(Tables(spark, tables_dir).topic_records)


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields and value types that the topic's payloads carry, declared or not, with their count and first and last record time."""
    return payload_field_types(Tables(spark, tables_dir).topic_records)


def correction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return audits.correction_audit(accepted_records(t.topic_records), t.bronze_events)


def ingestion_lag_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.ingestion_lag_by_hour(Tables(spark, tables_dir).topic_records)


def watermark_late_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of record time, accepted records a 10-minute watermark would drop."""
    return audits.watermark_late_rows(accepted_records(Tables(spark, tables_dir).topic_records))


def partition_throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.partition_throughput(Tables(spark, tables_dir).topic_records)


def geo_unmatched_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.unmatched_addresses(silver_events(Tables(spark, tables_dir)))


def quarantine_reason_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily rejects per layer: bronze by record date, silver by the stored row's record date."""
    t = Tables(spark, tables_dir)
    bronze_rejects = parse_topic_records(t.topic_records).where(F.col("reject_reason").isNotNull())
    silver_rejects = silver_split(t.bronze_events, t.geo_ranges)[1]
    return audits.quarantine_daily(bronze_rejects, silver_rejects)


# DuckDB reference SQL over the stored tables (registered as views by name).

GEO_UNMATCHED_ADDRESSES_SQL = _SILVER_CTE_SQL + """
SELECT a.ip_address, count(*) AS events, count(DISTINCT a.user_id) AS users, bool_or(a.ip_number IS NOT NULL) AS valid_ipv4
FROM located a WHERE a.reject_reason IS NULL AND a.country = 'unknown' GROUP BY a.ip_address"""

_RECORDS = "WITH " + bronze_sql.RECORDS_CTE_SQL

REDELIVERY_AUDIT_SQL = """
WITH ranked AS (
  SELECT "partition", "offset", value,
         CASE WHEN value IS NULL THEN NULL ELSE row_number() OVER (PARTITION BY value ORDER BY "partition", "offset") END AS rn
  FROM topic_records
)
SELECT "partition" AS kafka_partition, count(*) AS records, CAST(count_if(value IS NULL) AS BIGINT) AS null_values,
       CAST(count_if(rn > 1) AS BIGINT) AS repeats, min("offset") AS first_offset, max("offset") AS last_offset
FROM ranked GROUP BY 1"""

CORRECTION_AUDIT_SQL = "WITH " + bronze_sql.upsert_cte_sql() + """,
versions AS (
  SELECT event_id, count(DISTINCT struct_pack(a := event_id, b := ip_address, c := user_id, d := action, e := "timestamp",
                                              f := page_url, g := session_id)) AS versions,
         arg_min_null(action, struct_pack(t := coalesce(timestamp_ms, -9223372036854775808), p := kafka_partition, o := kafka_offset)) AS first_action
  FROM competing GROUP BY event_id
)
SELECT v.event_id, v.versions, v.first_action, u.action AS final_action
FROM versions v JOIN upserted u USING (event_id) WHERE v.versions >= 2"""

INGESTION_LAG_BY_HOUR_SQL = _RECORDS + """,
lagged AS (SELECT kafka_ingestion_timestamp, epoch_us(kafka_ingestion_timestamp) // 1000 - timestamp_ms AS lag_ms FROM accepted)
SELECT date_trunc('hour', kafka_ingestion_timestamp) AS record_hour, count(*) AS records,
       CAST(count_if(lag_ms > 3600000) AS BIGINT) AS late_records, max(lag_ms) AS max_lag_ms,
       CAST(count_if(lag_ms < 0) AS BIGINT) AS negative_lag_records
FROM lagged GROUP BY 1"""

PARTITION_THROUGHPUT_PER_MINUTE_SQL = _RECORDS + """
SELECT kafka_partition, date_trunc('minute', kafka_ingestion_timestamp) AS minute_start, count(*) AS records,
       CAST(count_if(malformed) AS BIGINT) AS malformed, min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset
FROM records GROUP BY 1, 2"""

QUARANTINE_REASON_DAILY_SQL = _RECORDS + ", " + silver_cte_sql() + """
SELECT 'bronze' AS layer, CAST(kafka_ingestion_timestamp AS DATE) AS day, reject_reason, count(*) AS rejected
FROM records WHERE reject_reason IS NOT NULL GROUP BY 1, 2, 3
UNION ALL
SELECT 'silver', CAST(kafka_ingestion_timestamp AS DATE), reject_reason, count(*)
FROM checked WHERE reject_reason IS NOT NULL GROUP BY 1, 2, 3"""

WATERMARK_LATE_ROWS_SQL = _RECORDS + """,
ordered AS (
  SELECT kafka_ingestion_timestamp, timestamp_ms,
         max(timestamp_ms) OVER (ORDER BY kafka_ingestion_timestamp, kafka_partition, kafka_offset
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM accepted
)
SELECT date_trunc('hour', kafka_ingestion_timestamp) AS record_hour, count(*) AS records,
       CAST(count_if(coalesce(timestamp_ms < seen - 600000, false)) AS BIGINT) AS late_records,
       count_if(coalesce(timestamp_ms < seen - 600000, false)) / count(*) AS late_share
FROM ordered GROUP BY 1"""
