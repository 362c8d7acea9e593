"""Audits of the topic and the layers: redeliveries, corrections, lag,
throughput, unmatched addresses and rejects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from shoptrail.functions.ip import is_ipv4
from shoptrail.operators.ingest import parse_topic_records
from shoptrail.operators.metrics import ratio
from shoptrail.schemas import BRONZE_COLUMNS, PAYLOAD_FIELDS, UNKNOWN

_MIN_LONG = -(2**63)


def redelivery_audit(records: DataFrame) -> DataFrame:
    """Per partition: records, NULL payloads, repeats of a payload first seen
    at a smaller (partition, offset) anywhere in the topic, offset bounds.

    Repeats are counted without joining back: each distinct payload has one
    first occurrence, so repeats in a partition are its non-NULL records
    minus the first occurrences located there. Both steps are partial
    aggregates, so a payload resent many times is combined map-side.
    """
    per_part = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count("value").alias("_non_null"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    firsts = (
        records.where(F.col("value").isNotNull())
        .groupBy(F.sha2("value", 256))  # digests, so payloads of kilobytes are not shuffled
        .agg(F.min(F.struct("partition", "offset")).alias("_first"))
        .groupBy(F.col("_first.partition").alias("partition"))
        .agg(F.count(F.lit(1)).alias("_firsts"))
    )
    out = per_part.join(firsts, "partition", "left")
    return out.select(
        F.col("partition").alias("kafka_partition"),
        "records",
        "null_values",
        (F.col("_non_null") - F.coalesce(F.col("_firsts"), F.lit(0))).alias("repeats"),
        "first_offset",
        "last_offset",
    )


def correction_audit(accepted: DataFrame, stored: DataFrame) -> DataFrame:
    """Events seen in two or more distinct payload versions (stored row plus
    accepted records), with the earliest version's action and the action of
    the row that wins the upsert."""
    versions = stored.select(*BRONZE_COLUMNS).unionByName(accepted.select(*BRONZE_COLUMNS))
    order = F.struct(
        F.coalesce(F.col("timestamp_ms"), F.lit(_MIN_LONG)), F.col("kafka_partition"), F.col("kafka_offset")
    )
    # The upsert winner is the greatest version under the same order, so one
    # aggregation gives the first and the final action.
    # A payload's JSON leaves NULL fields out, so its digest keeps them apart from empty ones.
    payload = F.sha2(F.to_json(F.struct(*PAYLOAD_FIELDS), {"ignoreNullFields": "true"}), 256)
    v = versions.withColumn("_payload", payload).groupBy("event_id").agg(
        F.count_distinct("_payload").alias("versions"),
        F.min_by(F.col("action"), order).alias("first_action"),
        F.max_by(F.col("action"), order).alias("final_action"),
    )
    return v.where(F.col("versions") >= 2).select("event_id", "versions", "first_action", "final_action")


def ingestion_lag_by_hour(records: DataFrame, late_ms: int = 3_600_000) -> DataFrame:
    """Delay from event time to record time for accepted records, per UTC hour of record time."""
    acc = parse_topic_records(records).where(F.col("reject_reason").isNull())
    lag = F.unix_millis(F.col("kafka_ingestion_timestamp")) - F.col("timestamp_ms")
    acc = acc.withColumn("lag_ms", lag)
    return acc.groupBy(F.date_trunc("hour", F.col("kafka_ingestion_timestamp")).alias("record_hour")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_ms") > late_ms).alias("late_records"),
        F.max("lag_ms").alias("max_lag_ms"),
        F.count_if(F.col("lag_ms") < 0).alias("negative_lag_records"),
    )


def watermark_late_rows(accepted: DataFrame, lateness_ms: int = 600_000, block_seconds: int = 1) -> DataFrame:
    """Accepted records an event-time watermark would drop, per UTC hour of record time.

    Records are taken in record order (record time, partition, offset). A
    record is late when its event time is more than ``lateness_ms`` behind
    the largest event time among the records before it: the watermark a
    stream would hold if it advanced after every record. Micro-batches
    advance it less often, so this is an upper bound on what a stream drops.

    The running maximum is computed in three levels: over hours of record
    time, over blocks of ``block_seconds`` inside each hour, and over the
    records of each block. Only the hours are ordered in one task.
    """
    a = accepted.withColumn(
        "_block", F.floor(F.unix_seconds("kafka_ingestion_timestamp") / F.lit(block_seconds)).cast("bigint")
    )
    hour = F.floor(F.col("_block") * block_seconds / 3600)
    blocks = a.groupBy("_block").agg(F.max("timestamp_ms").alias("_block_max")).withColumn("_hour", hour)
    before = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = blocks.groupBy("_hour").agg(F.max("_block_max").alias("_hour_max")).select("_hour", F.max("_hour_max").over(before).alias("_hours_before"))
    earlier = Window.partitionBy("_hour").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    prior = F.greatest(F.max("_block_max").over(earlier), "_hours_before")
    blocks = blocks.join(hours, "_hour").select("_block", prior.alias("_prior_max"))
    inside = Window.partitionBy("_block").orderBy("kafka_ingestion_timestamp", "kafka_partition", "kafka_offset")
    a = a.withColumn("_local_max", F.max("timestamp_ms").over(inside.rowsBetween(Window.unboundedPreceding, -1)))
    a = a.join(blocks, "_block", "left")
    seen = F.greatest(F.col("_local_max"), F.col("_prior_max"))
    a = a.withColumn("_late", F.coalesce(F.col("timestamp_ms") < seen - F.lit(lateness_ms), F.lit(False)))
    agg = a.groupBy(F.date_trunc("hour", "kafka_ingestion_timestamp").alias("record_hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_late").alias("late_records")
    )
    return agg.select("record_hour", "records", "late_records", ratio(F.col("late_records"), F.col("records")).alias("late_share"))


def partition_throughput(records: DataFrame) -> DataFrame:
    """Records, malformed payloads and offset span per partition and minute of record time."""
    parsed = parse_topic_records(records)
    return parsed.groupBy(
        "kafka_partition", F.date_trunc("minute", F.col("kafka_ingestion_timestamp")).alias("minute_start")
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("malformed")).alias("malformed"),
        F.min("kafka_offset").alias("min_offset"),
        F.max("kafka_offset").alias("max_offset"),
    )


def unmatched_addresses(silver: DataFrame) -> DataFrame:
    """Addresses whose events got no location, to maintain the ranges."""
    u = silver.where(F.col("country") == UNKNOWN)
    return u.groupBy("ip_address").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
    ).withColumn("valid_ipv4", is_ipv4(F.col("ip_address")))


def quarantine_daily(bronze_rejects: DataFrame, silver_rejects: DataFrame) -> DataFrame:
    """Rejected rows per layer, UTC day and reason. Inputs carry
    ``kafka_ingestion_timestamp`` and ``reject_reason``."""
    rows = bronze_rejects.select(F.lit("bronze").alias("layer"), "kafka_ingestion_timestamp", "reject_reason").unionByName(
        silver_rejects.select(F.lit("silver").alias("layer"), "kafka_ingestion_timestamp", "reject_reason")
    )
    return rows.groupBy("layer", F.to_date("kafka_ingestion_timestamp").alias("day"), "reject_reason").agg(
        F.count(F.lit(1)).alias("rejected")
    )
