"""Silver jobs in batch: cleansing, validation, geo enrichment, rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptrail.operators.cleanse import cast_events, validate_events
from shoptrail.operators.geo import enrich_geo
from shoptrail.plans.layers import Tables, silver_split
from shoptrail.schemas import BRONZE_COLUMNS
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import written


def cast_clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events trimmed, blanks as NULL, action lower-cased, with event time and date."""
    bronze = Tables(spark, tables_dir).bronze_events
    return cast_events(bronze).select(*BRONZE_COLUMNS, "event_ts", "event_date")


def validate_event_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first data-quality rule each cleansed stored event fails, or NULL."""
    bronze = Tables(spark, tables_dir).bronze_events
    return validate_events(cast_events(bronze)).select("event_id", "reject_reason")


def geo_enrich_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and city of each stored event's address."""
    t = Tables(spark, tables_dir)
    return enrich_geo(t.bronze_events, t.geo_ranges).select("event_id", "ip_address", "ip_number", "country", "city")


def silver_enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed, valid, geo-enriched events of the stored bronze table."""
    t = Tables(spark, tables_dir)
    return silver_split(t.bronze_events, t.geo_ranges)[0]


def silver_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the bronze rows that silver validation rejects to the quarantine table."""
    t = Tables(spark, tables_dir)
    checked = validate_events(cast_events(t.bronze_events))
    rejects = checked.where(F.col("reject_reason").isNotNull()).select(
        "event_id", "kafka_partition", "kafka_offset", "reject_reason"
    )
    return written(rejects, f"{new_work_dir(spark, 'silver_quarantine')}/quarantine")


# DuckDB reference SQL over the stored tables (registered as views by name).
# Silver rows as a WITH prefix: cleansed, validated, geo-enriched bronze rows.
_WS = "(' ' || chr(9) || chr(13) || chr(10))"


def silver_cte_sql(source: str = "bronze_events", extra: str = "") -> str:
    """Silver rows of ``source`` as WITH-clause parts (no leading WITH), ending in ``silver``."""
    return f"""
cleaned AS (
  SELECT
    nullif(trim(event_id, {_WS}), '') AS event_id,
    nullif(trim(ip_address, {_WS}), '') AS ip_address,
    nullif(trim(user_id, {_WS}), '') AS user_id,
    lower(nullif(trim(action, {_WS}), '')) AS action,
    nullif(trim("timestamp", {_WS}), '') AS "timestamp",
    nullif(trim(page_url, {_WS}), '') AS page_url,
    nullif(trim(session_id, {_WS}), '') AS session_id,
    kafka_ingestion_timestamp, kafka_offset, timestamp_ms, kafka_partition,
    make_timestamp(timestamp_ms * 1000) AS event_ts,
    CAST(make_timestamp(timestamp_ms * 1000) AS DATE) AS event_date
  {extra}
  FROM {source}
),
checked AS (
  SELECT *,
    CASE
      WHEN event_id IS NULL THEN 'missing_event_id'
      WHEN timestamp_ms IS NULL THEN 'bad_timestamp'
      WHEN user_id IS NULL THEN 'missing_user_id'
      WHEN session_id IS NULL THEN 'missing_session_id'
      WHEN action IS NULL OR action NOT IN ('view', 'add_to_cart', 'purchase', 'support') THEN 'unknown_action'
    END AS reject_reason
  FROM cleaned
),
addressed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(ip_address, ''), '([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})')
          AND CAST(split_part(ip_address, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(ip_address, '.', 2) AS BIGINT) <= 255
          AND CAST(split_part(ip_address, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(ip_address, '.', 4) AS BIGINT) <= 255
      THEN CAST(split_part(ip_address, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(ip_address, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(ip_address, '.', 3) AS BIGINT) * 256 + CAST(split_part(ip_address, '.', 4) AS BIGINT)
    END AS ip_number
  FROM checked
),
located AS (
  SELECT a.*, coalesce(g.country, 'unknown') AS country, coalesce(g.city, 'unknown') AS city
  FROM addressed a LEFT JOIN geo_ranges g ON a.ip_number BETWEEN g.ip_start AND g.ip_end
),
silver AS (
  SELECT event_id, ip_address, user_id, action, "timestamp", page_url, session_id,
         kafka_ingestion_timestamp, kafka_offset, timestamp_ms, kafka_partition,
         event_ts, event_date, country, city {extra}
  FROM located WHERE reject_reason IS NULL
)
"""


SILVER_CTE_SQL = "WITH " + silver_cte_sql()

SILVER_ENRICHED_EVENTS_SQL = SILVER_CTE_SQL + "SELECT * FROM silver"

SILVER_QUARANTINE_SQL = SILVER_CTE_SQL + """
SELECT event_id, kafka_partition, kafka_offset, reject_reason FROM checked WHERE reject_reason IS NOT NULL"""

VALIDATE_EVENT_RULES_SQL = SILVER_CTE_SQL + "SELECT event_id, reject_reason FROM checked"

CAST_CLEAN_EVENTS_SQL = SILVER_CTE_SQL + "SELECT * FROM cleaned"

GEO_ENRICH_EVENTS_SQL = f"""
WITH trimmed AS (SELECT event_id, ip_address, trim(ip_address, {_WS}) AS t FROM bronze_events),
numbered AS (
  SELECT event_id, ip_address,
    CASE WHEN regexp_full_match(coalesce(t, ''), '([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})\\.([0-9]{{1,3}})')
          AND CAST(split_part(t, '.', 1) AS BIGINT) <= 255 AND CAST(split_part(t, '.', 2) AS BIGINT) <= 255
          AND CAST(split_part(t, '.', 3) AS BIGINT) <= 255 AND CAST(split_part(t, '.', 4) AS BIGINT) <= 255
      THEN CAST(split_part(t, '.', 1) AS BIGINT) * 16777216 + CAST(split_part(t, '.', 2) AS BIGINT) * 65536
         + CAST(split_part(t, '.', 3) AS BIGINT) * 256 + CAST(split_part(t, '.', 4) AS BIGINT)
    END AS ip_number
  FROM trimmed
)
SELECT n.event_id, n.ip_address, n.ip_number, coalesce(g.country, 'unknown') AS country, coalesce(g.city, 'unknown') AS city
FROM numbered n LEFT JOIN geo_ranges g ON n.ip_number BETWEEN g.ip_start AND g.ip_end
"""
