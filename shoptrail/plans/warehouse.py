"""Warehouse jobs: daily per-country loads, late repairs and totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptrail.operators.metrics import ratio
from shoptrail.operators.cleanse import cast_events
from shoptrail.operators.sessions import INFERRED_COLUMNS, inferred_sessions, session_changes, summarize_sessions
from shoptrail.operators.upsert import merge_with_changes
from shoptrail.operators.ingest import accepted_records
from shoptrail.plans.layers import Tables, declared, silver_split
from shoptrail.schemas import BRONZE_COLUMNS
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import written
from shoptrail.sources.warehouse import WAREHOUSE_COLUMNS, has_version, merge_daily, read_version, read_warehouse, write_partitions, write_version


def daily_country_metrics(sessions: DataFrame) -> DataFrame:
    """Sessions, converted sessions and summed duration per (UTC start date, country)."""
    return (
        sessions.groupBy(F.to_date("session_start").alias("metric_date"), "country")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("converted")).alias("converted_sessions"),
            F.sum("duration_s").alias("total_duration_s"),
        )
        .withColumn("loaded_at", F.current_timestamp())
    )


def stage_warehouse(t: Tables, work: str) -> str:
    """The warehouse as it stands: the stored table as the first version."""
    path = f"{work}/warehouse"
    write_partitions(t.warehouse_country_daily, path)
    return path


def reload_daily(sessions: DataFrame, warehouse: str, work: str) -> DataFrame:
    """Put the daily figures of ``sessions`` into the warehouse in place of what earlier loads with the same ``work`` folder put there.

    Sessions that have grown or joined since may leave a day or country without any; its row then
    becomes again what it was before the first load. All other rows stay as they are.
    """
    spark, keys = sessions.sparkSession, ["metric_date", "country"]
    stored = read_warehouse(spark, warehouse)
    before = read_version(spark, f"{work}/before") if has_version(spark, f"{work}/before") else write_version(stored, f"{work}/before")
    daily = write_version(daily_country_metrics(sessions), f"{work}/daily")
    loaded = spark.read.parquet(f"{work}/daily/v*").select(*keys).distinct()
    restored = before.join(loaded, keys, "left_semi").join(daily, keys, "left_anti")
    rows = [r.select(*WAREHOUSE_COLUMNS) for r in (stored.join(loaded, keys, "left_anti"), restored, daily)]
    write_partitions(reduce(DataFrame.unionByName, rows), warehouse, whole_table=True)
    return read_warehouse(spark, warehouse)


def warehouse_daily_country_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge daily per-country metrics of the declared sessions into the warehouse."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "warehouse_merge")
    path = stage_warehouse(t, work)
    new_rows = written(daily_country_metrics(declared(t)), f"{work}/daily")  # read several times below
    write_partitions(merge_daily(read_warehouse(spark, path), new_rows), path)
    return read_warehouse(spark, path)


def warehouse_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time totals and rates per country from the warehouse's daily rows."""
    w = Tables(spark, tables_dir).warehouse_country_daily
    agg = w.groupBy("country").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("sessions").alias("sessions"),
        F.sum("converted_sessions").alias("converted_sessions"),
        F.sum("total_duration_s").alias("total_duration_s"),
    )
    return agg.select(
        "country", "days", "sessions", "converted_sessions", "total_duration_s",
        ratio(F.col("converted_sessions"), F.col("sessions")).alias("conversion_rate"),
        ratio(F.col("total_duration_s"), F.col("sessions")).alias("avg_duration_s"),
    )


def inferred_session_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace those stored inactivity sessions that late and corrected events change; returns what was removed and added.

    Only users with a changed event, before or after the change, have their sessions computed anew.
    The repaired table is one new version; sessions of all other users are taken over as stored.
    """
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "session_repair")
    old_silver = silver_split(t.bronze_events, t.geo_ranges)[0]
    stored = write_version(inferred_sessions(old_silver).select(*INFERRED_COLUMNS), f"{work}/sessions")

    merged = written(merge_with_changes(t.bronze_events, accepted_records(t.topic_records)), f"{work}/bronze")
    changed = merged.where(F.col("change").isNotNull())
    # Which users an event belongs to is what cleansing makes of its user id, whether or not the event is valid.
    users = lambda events: cast_events(events).select("user_id")
    replaced = t.bronze_events.join(changed.select("event_id"), "event_id", "left_semi")
    affected = written(users(changed).unionByName(users(replaced)).distinct(), f"{work}/affected_users")

    events = cast_events(merged).join(affected, "user_id", "left_semi").select(*BRONZE_COLUMNS)
    after = inferred_sessions(silver_split(events, t.geo_ranges)[0])
    before = stored.join(affected, "user_id", "left_semi")
    changes = written(session_changes(before, after), f"{work}/changes")
    gone, new = (changes.where(F.col("change") == kind) for kind in ("removed", "added"))
    kept = stored.join(gone.select("user_id", "session_start"), ["user_id", "session_start"], "left_anti")
    write_version(kept.select(*INFERRED_COLUMNS).unionByName(new.select(*INFERRED_COLUMNS)), f"{work}/sessions")
    return changes


def gold_late_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute the warehouse dates touched by late and corrected events.

    A date is affected when a declared session starting on it contains a
    changed event (in the new bronze table) or contained a replaced row (in
    the old one). Affected dates are recomputed from the new bronze table
    and replaced whole; all other dates stay as loaded.
    """
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "late_repair")
    path = stage_warehouse(t, work)
    merged = merge_with_changes(t.bronze_events, accepted_records(t.topic_records)).persist()
    new_bronze = merged.select(*BRONZE_COLUMNS)
    changed = merged.where(F.col("change").isNotNull()).select("event_id", "change")
    replaced = changed.where(F.col("change") == "update").select("event_id")

    new_silver = silver_split(new_bronze, t.geo_ranges)[0]
    old_silver = silver_split(t.bronze_events, t.geo_ranges)[0]
    new_sessions = written(summarize_sessions(new_silver), f"{work}/new_sessions")  # read twice below
    old_sessions = summarize_sessions(old_silver)

    def dates_of(silver: DataFrame, sessions: DataFrame, ids: DataFrame) -> DataFrame:
        keys = silver.join(ids, "event_id", "left_semi").select("user_id", "session_id").distinct()
        return sessions.join(keys, ["user_id", "session_id"], "left_semi").select(
            F.to_date("session_start").alias("metric_date")
        )

    affected = written(dates_of(new_silver, new_sessions, changed.select("event_id")).unionByName(
        dates_of(old_silver, old_sessions, replaced)
    ).distinct(), f"{work}/affected_dates")
    new_rows = daily_country_metrics(new_sessions).join(affected, "metric_date", "left_semi")
    stored = read_warehouse(spark, path)
    repaired = stored.join(affected, "metric_date", "left_anti").unionByName(new_rows.select(*WAREHOUSE_COLUMNS))
    write_partitions(repaired, path, whole_table=True)
    merged.unpersist()
    return read_warehouse(spark, path)


# DuckDB reference SQL over the stored tables (registered as views by name).
WAREHOUSE_COUNTRY_TOTALS_SQL = """
SELECT country, count(*) AS days, CAST(sum(sessions) AS BIGINT) AS sessions,
       CAST(sum(converted_sessions) AS BIGINT) AS converted_sessions, CAST(sum(total_duration_s) AS BIGINT) AS total_duration_s,
       CASE WHEN sum(sessions) = 0 THEN NULL ELSE sum(converted_sessions) / sum(sessions) END AS conversion_rate,
       CASE WHEN sum(sessions) = 0 THEN NULL ELSE sum(total_duration_s) / sum(sessions) END AS avg_duration_s
FROM warehouse_country_daily GROUP BY country"""
