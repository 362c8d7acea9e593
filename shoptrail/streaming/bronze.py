"""Streaming bronze: topic -> parsed, versioned events -> keyed table, plus
the raw payload log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from shoptrail.operators.ingest import parse_topic_records
from shoptrail.operators.upsert import POLICIES, latest_per_key
from shoptrail.schemas import BRONZE_COLUMNS
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.sources.topic import read_topic
from shoptrail.streaming.runner import run_id_for, start_file_sink, start_foreach_batch


def bronze_batch_writer(table: KeyedTable, quarantine_path: str, run_id: str, only_news: bool = False):
    """The per-micro-batch upsert: parse, reject to quarantine, reduce the
    batch to one row per key, append it to the table's log. With ``only_news``
    rows that would change nothing in the table are left out first; this reads
    the keys of the whole table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_topic_records(batch).persist()
        try:
            rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
                "kafka_partition", "kafka_offset", "kafka_ingestion_timestamp", "reject_reason"
            )
            rejects.write.mode("overwrite").parquet(f"{quarantine_path}/run={run_id}/batch={batch_id}")
            accepted = parsed.where(F.col("reject_reason").isNull()).select(*BRONZE_COLUMNS)
            if only_news:
                accepted = table.news(accepted)
            order = POLICIES[table.policy]()
            if table.policy == "arrival":
                accepted = accepted.withColumn("_origin", F.lit(1))
            winners = latest_per_key(accepted, table.key, order)
            table.append(winners, run_id, batch_id)
        finally:
            parsed.unpersist()

    return write


def ingest_bronze(
    spark: SparkSession,
    source,
    table: KeyedTable,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    run_id: str | None = None,
    start: str = "earliest",
    max_records_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
    only_news: bool = False,
) -> StreamingQuery:
    """Start the bronze ingestion stream.

    Offsets are checkpointed, so a restart with the same checkpoint resumes
    with no loss; a new checkpoint replays the retained topic from
    ``start`` into the same table without adding visible duplicates.
    """
    run_id = run_id or run_id_for(checkpoint)
    stream = read_topic(
        spark, source, start=start,
        max_records_per_trigger=max_records_per_trigger, max_files_per_trigger=max_files_per_trigger,
    )
    return start_foreach_batch(stream, bronze_batch_writer(table, quarantine_path, run_id, only_news), checkpoint, trigger)


def land_raw(
    spark: SparkSession,
    source,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append every record untouched, with record time, partition and offset,
    to a raw log partitioned by ingest date. The file sink's commit log
    makes restarts and retries add no second row per (partition, offset)."""
    stream = read_topic(spark, source, max_files_per_trigger=max_files_per_trigger)
    rows = stream.select(
        "value",
        F.col("timestamp").alias("kafka_ingestion_timestamp"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.to_date("timestamp").alias("ingest_date"),
    )
    return start_file_sink(rows, path, checkpoint, trigger, partition_by=["ingest_date"])


def replay_topic(
    spark: SparkSession,
    source,
    table: KeyedTable,
    quarantine_path: str,
    new_checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Reprocess every retained record, from the earliest offset, into an existing table.

    A new checkpoint gives fresh progress and, through it, a new run id that
    keeps the earlier runs' log folders, so nothing is deleted. Most records are in the table
    already; only what is new or newer is added to its log.
    """
    return ingest_bronze(spark, source, table, quarantine_path, new_checkpoint, trigger=trigger, start="earliest", only_news=True)


def raw_log_records(raw: DataFrame) -> DataFrame:
    """Raw-log rows in the topic record layout that the bronze writer reads."""
    return raw.select(
        "value",
        F.col("kafka_ingestion_timestamp").alias("timestamp"),
        F.col("kafka_partition").alias("partition"),
        F.col("kafka_offset").alias("offset"),
    )


def rebuild_from_raw_log(
    spark: SparkSession,
    raw_path: str,
    table: KeyedTable,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
    run_id: str | None = None,
) -> StreamingQuery:
    """Re-ingest bronze from the raw payload log, for when the topic no longer
    retains the records. The log is read as a stream of its new files and
    goes through the same per-batch upsert as the topic."""
    schema = T.StructType(
        [
            T.StructField("value", T.BinaryType()),
            T.StructField("kafka_ingestion_timestamp", T.TimestampType()),
            T.StructField("kafka_partition", T.IntegerType()),
            T.StructField("kafka_offset", T.LongType()),
            T.StructField("ingest_date", T.DateType()),
        ]
    )
    raw = spark.readStream.schema(schema).parquet(raw_path)
    run_id = run_id or run_id_for(checkpoint)
    return start_foreach_batch(
        raw_log_records(raw), bronze_batch_writer(table, quarantine_path, run_id), checkpoint, trigger
    )
