"""Keyed tables: keep the latest version of each key.

A keyed table is read as "latest row per key" over its stored rows and any
rows appended since. Retried or replayed batches only add rows that this
reduction collapses, so upserting the same records twice equals upserting
them once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoptrail.schemas import BRONZE_COLUMNS

# Origin ranks: rows already stored in the table versus records arriving now.
STORED, INCOMING = 0, 1
_MIN_LONG = -(2**63)


def oldest_if_null(version: Column) -> Column:
    """A NULL version ranks below all others."""
    return F.coalesce(version, F.lit(_MIN_LONG))


def event_time_order() -> list[Column]:
    """Highest (timestamp_ms, kafka_partition, kafka_offset) wins; a NULL version ranks lowest."""
    return [
        F.coalesce(F.col("timestamp_ms"), F.lit(_MIN_LONG)).desc(),
        F.col("kafka_partition").desc(),
        F.col("kafka_offset").desc(),
    ]


def arrival_order() -> list[Column]:
    """Any arriving record beats the stored row; among records the latest record time wins."""
    return [
        F.col("_origin").desc(),
        F.col("kafka_ingestion_timestamp").desc(),
        F.col("kafka_partition").desc(),
        F.col("kafka_offset").desc(),
    ]


POLICIES = {"event_time": event_time_order, "arrival": arrival_order}


def version_key(policy: str = "event_time") -> Column:
    """The policy's order as one comparable value: the greatest key wins."""
    if policy == "event_time":
        return F.struct(
            F.coalesce(F.col("timestamp_ms"), F.lit(_MIN_LONG)), F.col("kafka_partition"), F.col("kafka_offset")
        )
    return F.struct(F.col("_origin"), F.col("kafka_ingestion_timestamp"), F.col("kafka_partition"), F.col("kafka_offset"))


def latest_per_key(df: DataFrame, key, order: list[Column]) -> DataFrame:
    """Among rows sharing ``key``, keep the first by ``order``.

    The rows are dealt by key before anything sorts them. Spark would otherwise
    sort each input split whole to drop copies before the shuffle, and large
    splits of wide rows then spill.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.repartition(*keys).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_by_key(
    current: DataFrame,
    incoming: DataFrame,
    key: str = "event_id",
    policy: str = "event_time",
    columns=None,
) -> DataFrame:
    """Upsert ``incoming`` rows onto ``current``: insert new keys, replace a
    matched row whole when the incoming row wins under ``policy``, keep the rest.

    Equivalent to a full outer join plus a choice of side, written as a
    union and a per-key reduction so it shuffles once.
    """
    columns = list(columns or BRONZE_COLUMNS)
    union = current.select(*columns).withColumn("_origin", F.lit(STORED)).unionByName(
        incoming.select(*columns).withColumn("_origin", F.lit(INCOMING))
    )
    return latest_per_key(union, key, POLICIES[policy]()).drop("_origin")


def version_history(versions: DataFrame, key: str = "event_id") -> DataFrame:
    """The versions that ever were their key's current row, with ``valid_from`` and ``valid_to`` (NULL: still current).

    Versions arrive in record order; one becomes current if it ranks above all before it.
    """
    arrival = Window.partitionBy(key).orderBy("kafka_ingestion_timestamp", "kafka_partition", "kafka_offset")
    best = F.max("_version").over(arrival.rowsBetween(Window.unboundedPreceding, -1))
    ranked = versions.withColumn("_version", version_key()).withColumn("_best", best)
    current = ranked.where(F.col("_best").isNull() | (F.col("_version") > F.col("_best"))).drop("_version", "_best")
    start = F.col("kafka_ingestion_timestamp")
    return current.withColumn("valid_from", start).withColumn("valid_to", F.lead(start).over(arrival))


def extend_history(history: DataFrame, arrived: DataFrame, key: str = "event_id") -> DataFrame:
    """The history after later versions have arrived: replaced versions are closed, closed ones stay as they are."""
    closed, still = history.where(F.col("valid_to").isNotNull()), history.where(F.col("valid_to").isNull())
    again = version_history(still.drop("valid_from", "valid_to").unionByName(arrived), key)
    return closed.unionByName(again)


def merge_with_changes(
    current: DataFrame,
    incoming: DataFrame,
    key: str = "event_id",
    policy: str = "event_time",
    columns=None,
) -> DataFrame:
    """Like ``merge_by_key`` but also tags each key's outcome in ``change``:
    'insert' (new key), 'update' (an incoming row replaced the stored one) or
    NULL (stored row kept)."""
    columns = list(columns or BRONZE_COLUMNS)
    union = current.select(*columns).withColumn("_origin", F.lit(STORED)).unionByName(
        incoming.select(*columns).withColumn("_origin", F.lit(INCOMING))
    )
    # One aggregation per key: the winning row (greatest under the policy's
    # order) and whether a stored row took part. Rows are dealt by key first, since
    # aggregating whole rows sorts them, and large input splits would spill.
    order = version_key(policy)
    row = F.struct(*[F.col(c) for c in columns], F.col("_origin"))
    agg = union.repartition(key).groupBy(key).agg(F.max_by(row, order).alias("_win"), F.min("_origin").alias("_lowest"))
    change = F.when(F.col("_win._origin") == STORED, F.lit(None).cast("string")).when(
        F.col("_lowest") == STORED, F.lit("update")
    ).otherwise(F.lit("insert"))
    return agg.select(*[F.col("_win")[c].alias(c) for c in columns], change.alias("change"))
