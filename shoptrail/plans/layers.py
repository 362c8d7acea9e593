"""Builders shared by the jobs: the bronze, silver and session layers as
batch plans over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptrail.operators.cleanse import cast_events, validate_events
from shoptrail.operators.geo import enrich_geo
from shoptrail.operators.ingest import accepted_records
from shoptrail.operators.sessions import summarize_sessions
from shoptrail.operators.upsert import merge_by_key
from shoptrail.schemas import BRONZE_COLUMNS, SILVER_COLUMNS, SILVER_SCHEMA
from shoptrail.session import use_utc
from shoptrail.sources.tables import read_table, table_path


class Tables:
    """The stored tables below one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = use_utc(spark)
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)


def silver_split(bronze: DataFrame, ranges: DataFrame, extra=()) -> tuple[DataFrame, DataFrame]:
    """Cleanse and validate bronze rows; return (enriched kept rows, rejects).

    Kept rows carry the silver columns (plus ``extra``); rejects carry
    event_id, version, partition, offset, record time and reason.
    """
    checked = validate_events(cast_events(bronze))
    kept = checked.where(F.col("reject_reason").isNull())
    kept = enrich_geo(kept, ranges).select(*SILVER_COLUMNS, *extra)
    rejects = checked.where(F.col("reject_reason").isNotNull()).select(
        "event_id", "timestamp_ms", "kafka_partition", "kafka_offset", "kafka_ingestion_timestamp", "reject_reason"
    )
    return kept, rejects


def silver_events(t: Tables, stored: bool = False) -> DataFrame:
    """Silver rows computed from stored bronze or, with ``stored``, as the silver job wrote them beside it."""
    if stored:
        return t.spark.read.schema(SILVER_SCHEMA).parquet(table_path(t.dir, "silver_events")).select(*SILVER_COLUMNS)
    return silver_split(t.bronze_events, t.geo_ranges)[0]


def upserted_bronze(t: Tables, policy: str = "event_time") -> DataFrame:
    """The bronze table after upserting every accepted topic record onto the stored rows."""
    return merge_by_key(t.bronze_events, accepted_records(t.topic_records), policy=policy).select(*BRONZE_COLUMNS)


def declared(t: Tables) -> DataFrame:
    """Declared sessions (with metric flags) over silver of the stored bronze table."""
    return summarize_sessions(silver_events(t))
