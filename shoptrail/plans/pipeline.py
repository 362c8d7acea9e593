"""The whole medallion flow as one batch job, and metrics that need the
evolved payload fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptrail.operators import activity
from shoptrail.operators.cleanse import cast_events, validate_events
from shoptrail.operators.ingest import accepted_records, bronze_quarantine, parse_topic_records
from shoptrail.operators.metrics import conversion_rate, ratio
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.operators.upsert import merge_by_key
from shoptrail.plans.bronze import upsert_cte_sql
from shoptrail.plans.layers import Tables, silver_split, upserted_bronze
from shoptrail.plans.silver import silver_cte_sql
from shoptrail.schemas import BRONZE_COLUMNS, EVOLVED_FIELDS, PAYLOAD_FIELDS, SILVER_SCHEMA
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import written


def end_to_end_country_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic records -> bronze -> silver -> declared sessions -> per-country metrics.

    Each layer is written below the run's folder and read back, so a failure
    downstream restarts from the last written layer instead of the topic:
    bronze table and quarantine, silver by event_date and its quarantine,
    sessions, then the country metrics.
    """
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "end_to_end")
    records = t.topic_records
    merge_by_key(t.bronze_events, accepted_records(records)).write.parquet(f"{work}/bronze")
    bronze_quarantine(records).write.parquet(f"{work}/quarantine/bronze")
    bronze = spark.read.parquet(f"{work}/bronze")
    kept, rejects = silver_split(bronze, t.geo_ranges)
    kept.write.partitionBy("event_date").parquet(f"{work}/silver")
    rejects.write.parquet(f"{work}/quarantine/silver")
    silver = spark.read.schema(SILVER_SCHEMA).parquet(f"{work}/silver")
    summarize_sessions(silver).write.parquet(f"{work}/sessions")
    sessions = spark.read.parquet(f"{work}/sessions")
    return conversion_rate(sessions, ["country"])


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users active in the last day, week and four weeks per country, for every day, from stored daily summaries."""
    t = Tables(spark, tables_dir)
    sketches = activity.daily_user_sketches(silver_split(upserted_bronze(t), t.geo_ranges)[0])
    return activity.rolling_active_users(written(sketches, f"{new_work_dir(spark, 'rolling_users')}/daily"))


def record_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What became of each topic record: rejected, replaced or kept, and which daily figure its session counts in.

    ``outcome`` is 'bronze_rejected', 'superseded' (another version of the event is the stored one),
    'silver_rejected' or 'silver'; ``winner_partition`` and ``winner_offset`` name the record behind
    the stored version.
    """
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "lineage")
    parsed = written(parse_topic_records(t.topic_records).select(*BRONZE_COLUMNS, "reject_reason"), f"{work}/records")
    accepted, rejected = parsed.where(F.col("reject_reason").isNull()), parsed.where(F.col("reject_reason").isNotNull())
    # Cleansing may change an event's id; the stored one leads back to the records.
    bronze = written(merge_by_key(t.bronze_events, accepted), f"{work}/bronze").withColumn("stored_id", F.col("event_id"))
    needed = ["stored_id", "kafka_partition", "kafka_offset", "event_id", "user_id", "session_id", "action", "event_ts", "country"]
    silver = written(silver_split(bronze, t.geo_ranges, extra=["stored_id"])[0].select(*needed), f"{work}/silver")
    sessions = summarize_sessions(silver).select("user_id", "session_id", F.to_date("session_start").alias("metric_date"), F.col("country").alias("session_country"))

    winner = ["stored_id", F.col("kafka_partition").alias("winner_partition"), F.col("kafka_offset").alias("winner_offset")]
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    kept = silver.join(sessions, ["user_id", "session_id"]).select(*winner, none("string", "reason"), "metric_date", F.col("session_country").alias("country"))
    failed = validate_events(cast_events(bronze)).where(F.col("reject_reason").isNotNull())
    fates = kept.unionByName(failed.select(*winner, F.col("reject_reason").alias("reason"), none("date", "metric_date"), none("string", "country")))

    own = (F.col("kafka_partition") == F.col("winner_partition")) & (F.col("kafka_offset") == F.col("winner_offset"))
    outcome = F.when(~own, "superseded").when(F.col("reason").isNotNull(), "silver_rejected").otherwise("silver")
    place = ["kafka_partition", "kafka_offset", "event_id"]
    traced = accepted.join(fates, F.col("event_id") == F.col("stored_id")).select(
        *place, outcome.alias("outcome"), F.when(own, F.col("reason")).alias("reason"),
        "winner_partition", "winner_offset", *[F.when(own, F.col(c)).alias(c) for c in ("metric_date", "country")],
    )
    stopped = rejected.select(
        *place, F.lit("bronze_rejected").alias("outcome"), F.col("reject_reason").alias("reason"),
        none("int", "winner_partition"), none("long", "winner_offset"), none("date", "metric_date"), none("string", "country"),
    )
    return traced.unionByName(stopped)


def conversion_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion by the device of each session's first event (newer app only; else 'none')."""
    t = Tables(spark, tables_dir)
    columns = BRONZE_COLUMNS + EVOLVED_FIELDS
    stored = t.bronze_events.select(*BRONZE_COLUMNS, *[F.lit(None).cast("string").alias(f) for f in EVOLVED_FIELDS])
    incoming = accepted_records(t.topic_records, PAYLOAD_FIELDS + EVOLVED_FIELDS)
    bronze = merge_by_key(stored, incoming, columns=columns)
    silver = silver_split(bronze, t.geo_ranges, extra=["device"])[0]
    sessions = summarize_sessions(silver, extra_first=["device"]).withColumn(
        "device", F.coalesce(F.col("device"), F.lit("none"))
    )
    agg = sessions.groupBy("device").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("converted")).alias("converted_sessions")
    )
    return agg.select("device", "sessions", "converted_sessions", ratio(F.col("converted_sessions"), F.col("sessions")).alias("conversion_rate"))


# DuckDB reference SQL over the stored tables (registered as views by name).
END_TO_END_COUNTRY_METRICS_SQL = "WITH " + upsert_cte_sql() + ", " + silver_cte_sql("upserted") + """,
sessions AS (
  SELECT user_id, session_id, CAST(epoch(max(event_ts)) - epoch(min(event_ts)) AS BIGINT) AS duration_s,
         bool_or(action = 'purchase') AS converted, arg_min(country, struct_pack(t := event_ts, i := event_id)) AS country
  FROM silver GROUP BY user_id, session_id
)
SELECT country, count(*) AS sessions, CAST(count_if(converted) AS BIGINT) AS converted_sessions,
       count_if(converted) / count(*) AS conversion_rate, CAST(sum(duration_s) AS BIGINT) AS total_duration_s,
       sum(duration_s) / count(*) AS avg_duration_s
FROM sessions GROUP BY country"""

RECORD_LINEAGE_SQL = "WITH " + upsert_cte_sql() + """,
stored AS (SELECT *, event_id AS stored_id FROM upserted),""" + silver_cte_sql("stored", ", stored_id, origin") + """,
sessions AS (
  SELECT user_id, session_id, CAST(min(event_ts) AS DATE) AS metric_date, arg_min(country, struct_pack(t := event_ts, i := event_id)) AS country
  FROM silver GROUP BY user_id, session_id
),
fates AS (
  SELECT c.stored_id, c.kafka_partition, c.kafka_offset, c.origin, c.reject_reason, s.metric_date, s.country
  FROM checked c LEFT JOIN sessions s ON c.reject_reason IS NULL AND s.user_id = c.user_id AND s.session_id = c.session_id
),
traced AS (
  SELECT r.*, f.kafka_partition AS winner_partition, f.kafka_offset AS winner_offset, f.reject_reason AS silver_reason, f.metric_date, f.country,
         f.origin = 1 AND f.kafka_partition = r.kafka_partition AND f.kafka_offset = r.kafka_offset AS own
  FROM records r LEFT JOIN fates f ON r.reject_reason IS NULL AND f.stored_id = r.event_id
)
SELECT kafka_partition, kafka_offset, event_id,
  CASE WHEN reject_reason IS NOT NULL THEN 'bronze_rejected' WHEN NOT own THEN 'superseded'
       WHEN silver_reason IS NOT NULL THEN 'silver_rejected' ELSE 'silver' END AS outcome,
  CASE WHEN reject_reason IS NOT NULL THEN reject_reason WHEN own THEN silver_reason END AS reason,
  winner_partition, winner_offset, CASE WHEN own THEN metric_date END AS metric_date, CASE WHEN own THEN country END AS country
FROM traced"""

CONVERSION_BY_DEVICE_SQL = "WITH " + upsert_cte_sql(extra="device") + ", " + silver_cte_sql("upserted", ", device") + """,
sessions AS (
  SELECT coalesce(arg_min_null(device, struct_pack(t := event_ts, i := event_id)), 'none') AS device,
         bool_or(action = 'purchase') AS converted
  FROM silver GROUP BY user_id, session_id
)
SELECT device, count(*) AS sessions, CAST(count_if(converted) AS BIGINT) AS converted_sessions,
       count_if(converted) / count(*) AS conversion_rate
FROM sessions GROUP BY device"""
