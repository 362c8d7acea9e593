"""Streaming jobs run over the stored tables.

Each job writes below a fresh folder under ``spark.checkpoint.dir``, drains
its input with an ``availableNow`` trigger (production runs pass a
processing-time trigger instead), and returns what it wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptrail.operators.activity import merge_summaries
from shoptrail.operators.ingest import accepted_records, parse_topic_records
from shoptrail.plans.bronze import BRONZE_SELECT_SQL, RECORDS_CTE_SQL, upsert_cte_sql
from shoptrail.operators.sessions import PIECE_COLUMNS, merge_session_pieces, summarize_sessions
from shoptrail.plans.layers import Tables, silver_events, silver_split
from shoptrail.plans.silver import silver_cte_sql
from shoptrail.plans.warehouse import reload_daily, stage_warehouse
from shoptrail.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from shoptrail.session import new_work_dir, use_utc
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.sources.tables import read_silver_stream, read_table_stream, table_path, written
from shoptrail.sources.topic import read_topic, read_topic_range
from shoptrail.sources.warehouse import write_version
from shoptrail.streaming import gold as gold_streams
from shoptrail.streaming.bronze import ingest_bronze, land_raw, rebuild_from_raw_log, replay_topic
from shoptrail.streaming.runner import (
    DRAIN,
    LateRowCounter,
    drain,
    run_id_for,
    start_file_sink,
    with_control,
    write_end_marker,
)
from shoptrail.streaming.erasure import find_visitors, visitor_events
from shoptrail.streaming.silver import decode_gold_messages, gold_messages, publish_events, silver_batch_writer, silver_changes, silver_stream, silver_versions


log = logging.getLogger(__name__)
GOLD_MESSAGE_SCHEMA = "key binary, value binary, topic string"


def _bronze_table(tables_dir: str, work: str, policy: str = "event_time") -> KeyedTable:
    return KeyedTable(log_path=f"{work}/bronze_log", snapshot_path=table_path(tables_dir, "bronze_events"), policy=policy)


def _ingest(spark, tables_dir, table, work, checkpoint, run_id=None):
    q = ingest_bronze(
        spark, table_path(tables_dir, "topic_records"), table, f"{work}/bronze_quarantine",
        checkpoint, trigger=DRAIN, run_id=run_id,
    )
    drain(q)


def bronze_upsert_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream every topic record into the keyed bronze table over the stored rows."""
    use_utc(spark)
    work = new_work_dir(spark, "bronze_upsert")
    table = _bronze_table(tables_dir, work)
    _ingest(spark, tables_dir, table, work, f"{work}/_checkpoints/bronze")
    return table.read(spark)


def merge_arrival_policy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the bronze stream, but the most recently arrived record wins."""
    use_utc(spark)
    work = new_work_dir(spark, "bronze_arrival")
    table = _bronze_table(tables_dir, work, policy="arrival")
    _ingest(spark, tables_dir, table, work, f"{work}/_checkpoints/bronze")
    return table.read(spark)


def bronze_replay_from_earliest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest, then replay the whole retained topic under a new checkpoint into the same table."""
    use_utc(spark)
    work = new_work_dir(spark, "bronze_replay")
    table = _bronze_table(tables_dir, work)
    _ingest(spark, tables_dir, table, work, f"{work}/_checkpoints/first")
    source = table_path(tables_dir, "topic_records")
    drain(replay_topic(spark, source, table, f"{work}/bronze_quarantine", f"{work}/_checkpoints/replay", DRAIN))
    return table.read(spark)


def bronze_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest the topic into the keyed bronze table, then compact it.

    The keyed table reads "latest row per key" over its snapshot and every
    appended batch, so its read cost grows with the log. Compaction writes
    the current rows as a new snapshot (one job, to a new folder) and
    returns them; readers switch to the new snapshot and read only the
    log's later batches.
    """
    use_utc(spark)
    work = new_work_dir(spark, "bronze_compaction")
    table = _bronze_table(tables_dir, work)
    _ingest(spark, tables_dir, table, work, f"{work}/_checkpoints/bronze")
    compacted = table.compact(spark, f"{work}/bronze_snapshot", stopped=True)
    return compacted.read(spark)


def bronze_rebuild_from_raw_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the topic in the raw log, then rebuild the keyed bronze table from
    that log alone (as after the topic's retention has passed)."""
    use_utc(spark)
    work = new_work_dir(spark, "bronze_rebuild")
    raw = f"{work}/raw"
    drain(land_raw(spark, table_path(tables_dir, "topic_records"), raw, f"{work}/_checkpoints/raw", DRAIN))
    table = _bronze_table(tables_dir, work)
    drain(rebuild_from_raw_log(spark, raw, table, f"{work}/bronze_quarantine", f"{work}/_checkpoints/rebuild", DRAIN))
    return table.read(spark)


def raw_payload_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every record untouched in the raw log partitioned by ingest date."""
    use_utc(spark)
    work = new_work_dir(spark, "raw_landing")
    drain(land_raw(spark, table_path(tables_dir, "topic_records"), f"{work}/raw", f"{work}/_checkpoints/raw", DRAIN))
    return spark.read.parquet(f"{work}/raw").select(
        "value", "kafka_ingestion_timestamp", "kafka_partition", "kafka_offset", "ingest_date"
    )


def _stream_silver_from_bronze(spark: SparkSession, tables_dir: str, work: str) -> str:
    t = Tables(spark, tables_dir)
    bronze = read_table_stream(spark, table_path(tables_dir, "bronze_events"), t.bronze_events.schema)
    silver_path, quarantine_path = f"{work}/silver", f"{work}/silver_quarantine"
    drain(silver_stream(bronze, t.geo_ranges, silver_path, quarantine_path, f"{work}/_checkpoints/silver", DRAIN))
    return silver_path


def silver_enriched_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bronze table's rows into the silver table (by event_date) and its quarantine."""
    use_utc(spark)
    work = new_work_dir(spark, "silver")
    path = _stream_silver_from_bronze(spark, tables_dir, work)
    return spark.read.schema(SILVER_SCHEMA).parquet(path).select(*SILVER_COLUMNS)


def silver_late_correction_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver that follows the bronze table: current rows, and those that corrections retract.

    The stored bronze rows become the first silver table. Topic records then change the bronze
    table, whose changes stream on into silver. Readers get the latest version of each event,
    by event_date, and beside it the earlier row that it replaced or invalidated.
    """
    use_utc(spark)
    work = new_work_dir(spark, "silver_corrections")
    silver_path = _stream_silver_from_bronze(spark, tables_dir, work)
    quarantine_path = f"{work}/silver_quarantine"
    table = _bronze_table(tables_dir, work)
    _ingest(spark, tables_dir, table, work, f"{work}/_checkpoints/bronze")
    ranges = Tables(spark, tables_dir).geo_ranges
    drain(silver_stream(table.read_changes_stream(spark), ranges, silver_path, quarantine_path, f"{work}/_checkpoints/corrections", DRAIN))
    changes = silver_changes(silver_versions(spark, silver_path, quarantine_path), run_id_for(f"{work}/_checkpoints/silver"))
    return written(changes, f"{work}/silver_changes", ["status", "event_date"])


def _silver_table(spark: SparkSession, tables_dir: str, work: str) -> str:
    """Write the silver rows (stored, or derived from stored bronze) for the gold streams to read."""
    path = f"{work}/silver"
    silver_events(Tables(spark, tables_dir)).write.mode("errorifexists").partitionBy("event_date").parquet(path)
    return path


def _run_event_time_stream(spark, work, silver_path, build, name):
    """Drain a complete silver table through ``build``, then close its last windows.

    The first run takes all data, in however many micro-batches. Only then is
    the end marker written; the second run reads it and emits what is open.
    """
    control = f"{work}/control"
    write_end_marker(spark, control, SILVER_SCHEMA, "event_ts", at=None)
    out, chk = f"{work}/{name}", f"{work}/_checkpoints/{name}"
    counter = LateRowCounter()
    spark.streams.addListener(counter)
    try:
        for last in (False, True):
            if last:
                write_end_marker(spark, control, SILVER_SCHEMA, "event_ts")
            events = with_control(spark, read_silver_stream(spark, silver_path), control, SILVER_SCHEMA)
            query = drain(start_file_sink(build(events), out, chk, DRAIN))
            log.info("%s: %d rows dropped by the watermark as too late", name, counter.record(query, spark, f"{work}/late_rows"))
    finally:
        spark.streams.removeListener(counter)
    return spark.read.parquet(out)


def gold_session_window_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user 30-minute inactivity sessions from the silver stream, 10 minutes lateness."""
    use_utc(spark)
    work = new_work_dir(spark, "session_stream")
    silver = _silver_table(spark, tables_dir, work)
    return _run_event_time_stream(spark, work, silver, lambda e: gold_streams.session_windows(e, "30 minutes", "10 minutes"), "sessions")


def live_metrics_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, purchases and exact active users per one-minute window of the silver stream."""
    use_utc(spark)
    work = new_work_dir(spark, "live_tumbling")
    silver = _silver_table(spark, tables_dir, work)
    return _run_event_time_stream(spark, work, silver, lambda e: gold_streams.live_metrics(e, "1 minute"), "metrics")


def live_metrics_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same measures per ten-minute window sliding every minute."""
    use_utc(spark)
    work = new_work_dir(spark, "live_sliding")
    silver = _silver_table(spark, tables_dir, work)
    return _run_event_time_stream(spark, work, silver, lambda e: gold_streams.live_metrics(e, "10 minutes", "1 minute"), "metrics")


def live_active_users_approx_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and approximate distinct users per five-minute window of the silver stream."""
    use_utc(spark)
    work = new_work_dir(spark, "live_users")
    silver = _silver_table(spark, tables_dir, work)
    return _run_event_time_stream(spark, work, silver, lambda e: gold_streams.live_active_users_approx(e, "5 minutes"), "users")


def live_activity_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, purchases and estimated users per country, and in all, for ten-minute windows sliding every minute.

    The silver stream is stored as one-minute summaries; dashboards merge ten of them for a window.
    """
    use_utc(spark)
    work = new_work_dir(spark, "live_activity")
    silver = _silver_table(spark, tables_dir, work)
    minutes = _run_event_time_stream(spark, work, silver, gold_streams.activity_summaries, "minutes")
    return merge_summaries(minutes, "10 minutes", "1 minute")


def _start_new_events(accepted: DataFrame, topic: str, write_batch, checkpoint: str):
    """Hand the first arrival of each event to ``write_batch``, remembering ids and positions for ``DEDUPE_RETENTION``."""
    spark = accepted.sparkSession

    def read_rows(positions: DataFrame) -> DataFrame:
        offset = F.col("kafka_offset")
        bounds = positions.groupBy(F.col("kafka_partition").alias("partition")).agg(F.min(offset).alias("start_offset"), (F.max(offset) + 1).alias("end_offset"))
        place = ["kafka_partition", "kafka_offset"]
        return accepted_records(read_topic_range(spark, topic, bounds)).join(positions.select(*place), place, "left_semi").select(*BRONZE_COLUMNS)

    return gold_streams.start_first_arrivals(
        accepted, write_batch, checkpoint, DRAIN, retention=gold_streams.DEDUPE_RETENTION, read_rows=read_rows
    )


def stream_event_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of each event_id in the accepted record stream."""
    use_utc(spark)
    work = new_work_dir(spark, "dedupe")
    out = f"{work}/first"

    def write(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    topic = table_path(tables_dir, "topic_records")
    drain(_start_new_events(accepted_records(read_topic(spark, topic)), topic, write, f"{work}/_checkpoints/dedupe"))
    return spark.read.parquet(out).select("event_id", "action", "timestamp_ms", "kafka_partition", "kafka_offset")


def silver_stream_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic stream -> bronze rules -> first arrival -> silver rules and geo, continuously."""
    use_utc(spark)
    work = new_work_dir(spark, "silver_from_topic")
    t = Tables(spark, tables_dir)
    topic = table_path(tables_dir, "topic_records")
    parsed = parse_topic_records(read_topic(spark, topic))
    rejects = parsed.where(F.col("reject_reason").isNotNull()).select(
        "kafka_partition", "kafka_offset", "kafka_ingestion_timestamp", "reject_reason"
    )
    drain(start_file_sink(rejects, f"{work}/bronze_quarantine", f"{work}/_checkpoints/rejects", DRAIN))
    accepted = parsed.where(F.col("reject_reason").isNull()).select(*BRONZE_COLUMNS)
    silver_path = f"{work}/silver"
    checkpoint = f"{work}/_checkpoints/silver"
    write_silver = silver_batch_writer(t.geo_ranges, silver_path, f"{work}/silver_quarantine", run_id_for(checkpoint))
    drain(_start_new_events(accepted, topic, write_silver, checkpoint))
    return spark.read.schema(SILVER_SCHEMA).parquet(silver_path).select(*SILVER_COLUMNS)


def _publish_gold(spark: SparkSession, tables_dir: str, work: str) -> str:
    silver = _silver_table(spark, tables_dir, work)
    messages = gold_messages(read_silver_stream(spark, silver))
    out = f"{work}/gold_topic"
    drain(publish_events(messages, out, f"{work}/_checkpoints/publish", DRAIN))
    return out


def publish_silver_to_gold_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver rows as JSON messages to the gold topic (a Parquet stand-in offline)."""
    use_utc(spark)
    return spark.read.parquet(_publish_gold(spark, tables_dir, new_work_dir(spark, "publish_gold"))).select("key", "value", "topic")


def load_gold_topic(spark: SparkSession, topic: str, work: str, warehouse: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take what is new in the gold topic and load all daily figures of its inactivity sessions.

    Called again with the same ``work`` folder, the stream goes on where it stopped. The sessions
    are a new version of the table ``sessions`` there, in which each session stands once; readers of
    it and of the warehouse see a version when it is complete. Since sessions merge from pieces,
    neither repeated messages nor the borders of micro-batches change a figure.
    """
    messages = read_table_stream(spark, topic, GOLD_MESSAGE_SCHEMA, max_files_per_trigger)
    pieces = f"{work}/session_pieces"
    drain(gold_streams.start_session_pieces(decode_gold_messages(messages), pieces, f"{work}/_checkpoints/gold_topic", DRAIN))
    sessions = write_version(merge_session_pieces(spark.read.schema(PIECE_COLUMNS).parquet(pieces)), f"{work}/sessions")
    return reload_daily(sessions, warehouse, f"{work}/warehouse_loads")


def gold_topic_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish silver to the gold topic, then stream that topic into sessions and load them into the warehouse by day and country."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "gold_topic_load")
    return load_gold_topic(spark, _publish_gold(spark, tables_dir, work), work, stage_warehouse(t, work))


def visitor_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erase visitors from the bronze, silver and session tables, then replay the topic, which brings nothing back.

    Visitors whose last event asked for support stand in for those who ask to be forgotten.
    """
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "visitor_erasure")
    table = _bronze_table(tables_dir, work)
    _ingest(spark, tables_dir, table, work, f"{work}/_checkpoints/first")
    table = table.compact(spark, f"{work}/bronze_before", stopped=True)
    bronze = table.read(spark)
    silver = write_version(silver_split(bronze, t.geo_ranges)[0], f"{work}/silver")
    sessions = write_version(summarize_sessions(silver), f"{work}/sessions")

    visitors = written(find_visitors(bronze, F.col("action") == "support"), f"{work}/requests")
    table = table.erase(spark, visitor_events(bronze, visitors), f"{work}/erased_events", f"{work}/bronze_after")
    write_version(silver.join(visitors, "user_id", "left_anti"), f"{work}/silver")
    write_version(sessions.join(visitors, "user_id", "left_anti"), f"{work}/sessions")

    drain(replay_topic(spark, table_path(tables_dir, "topic_records"), table, f"{work}/bronze_quarantine", f"{work}/_checkpoints/replay", DRAIN))
    return table.read(spark)


# DuckDB reference SQL over the stored tables (registered as views by name).
VISITOR_ERASURE_SQL = "WITH " + upsert_cte_sql() + f""",
named AS (
  SELECT *, nullif(trim(user_id, ' ' || chr(9) || chr(13) || chr(10)), '') AS visitor, lower(trim(action, ' ' || chr(9) || chr(13) || chr(10))) AS did
  FROM upserted
),
last AS (
  SELECT visitor, arg_max_null(did, struct_pack(t := coalesce(timestamp_ms, -9223372036854775808), i := event_id)) AS did
  FROM named WHERE visitor IS NOT NULL GROUP BY visitor
)
SELECT {BRONZE_SELECT_SQL} FROM named WHERE visitor IS NULL OR visitor NOT IN (SELECT visitor FROM last WHERE did = 'support')"""

SILVER_STREAM_FROM_TOPIC_SQL = "WITH " + RECORDS_CTE_SQL + """,
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY kafka_ingestion_timestamp, kafka_partition, kafka_offset) AS rn
    FROM accepted
  ) WHERE rn = 1
), """ + silver_cte_sql("firsts") + "SELECT * FROM silver"

_SILVER_ROW = """event_id, ip_address, user_id, action, "timestamp", page_url, session_id, kafka_ingestion_timestamp,
  kafka_offset, timestamp_ms, kafka_partition, event_ts, event_date, country, city"""

# The silver rules hold for each version by itself, so both states of the table come from one silver of all versions.
SILVER_LATE_CORRECTION_STREAM_SQL = "WITH " + upsert_cte_sql() + """,
stored AS (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY coalesce(timestamp_ms, -9223372036854775808) DESC,
    kafka_partition DESC, kafka_offset DESC) AS stored_rn
  FROM bronze_events
),
states AS (
  SELECT * EXCLUDE (rn, lowest_origin, origin), 'current' AS state FROM upserted
  UNION ALL
  SELECT * EXCLUDE (stored_rn), 'before' AS state FROM stored WHERE stored_rn = 1
),""" + silver_cte_sql("states", ", state") + f"""
SELECT {_SILVER_ROW}, 'current' AS status FROM silver WHERE state = 'current'
UNION ALL
SELECT *, 'retracted' AS status FROM (
  SELECT {_SILVER_ROW} FROM silver WHERE state = 'before'
  EXCEPT
  SELECT {_SILVER_ROW} FROM silver WHERE state = 'current'
)"""
