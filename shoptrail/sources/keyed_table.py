"""A keyed table on plain Parquet: a stored snapshot plus an append-only log.

Readers see one row per key: the latest version over the snapshot and the
log. Writers only append, so a micro-batch never rewrites the table; a
retried batch overwrites its own log folder, and a replay under a new run
adds rows that the read-side reduction collapses. ``compact`` writes the
finished part of the table to a new snapshot folder when the log has grown;
writers go on appending to the same log meanwhile.

Use a table format (Hudi, Delta, Iceberg) where atomic multi-writer commits
are needed; ``upsert_table`` writes to one when its connector is installed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from shoptrail.operators.upsert import INCOMING, POLICIES, STORED, latest_per_key, version_key
from shoptrail.schemas import BRONZE_COLUMNS, BRONZE_SCHEMA
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import COMPRESSION, split_repeated, written


@dataclass
class KeyedTable:
    log_path: str
    snapshot_path: str | None = None
    key: str = "event_id"
    policy: str = "event_time"
    columns: tuple = tuple(BRONZE_COLUMNS)
    #: For each run, the log batch from which on the snapshot lacks rows.
    log_from: dict = field(default_factory=dict)
    #: Whether the snapshot has one row per key, so that it needs no reduction of its own.
    compacted: bool = False
    #: Folder of the keys that were erased and must not come back.
    erased_path: str | None = None

    def batch_path(self, run_id: str, batch_id: int) -> str:
        return f"{self.log_path}/run={run_id}/batch={batch_id}"

    def append(self, rows: DataFrame, run_id: str, batch_id: int) -> None:
        """Write one batch's rows, but none with an erased key; a retry of the same batch replaces them."""
        self._without_erased(rows).select(*self.columns).write.mode("overwrite").parquet(self.batch_path(run_id, batch_id), compression=COMPRESSION)

    def _without_erased(self, rows: DataFrame) -> DataFrame:
        if not self.erased_path:
            return rows
        return rows.join(self._erased(rows.sparkSession), self.key, "left_anti")

    def _erased(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(T.StructType([T.StructField(self.key, T.StringType())])).parquet(self.erased_path)

    def news(self, rows: DataFrame) -> DataFrame:
        """Those of ``rows`` whose key has a version among them that the table doesn't hold and that outranks all it holds.

        Only keys and versions are dealt to find them. Erased keys are never news.
        """
        spark, version = rows.sparkSession, version_key(self.policy)
        ranked = lambda df, held: df.select(self.key, F.struct(F.lit(False).alias("erased"), version.alias("version"), F.lit(held).alias("held")).alias("rank"))
        ranks = ranked(self.rows(spark), True).unionByName(ranked(rows.withColumn("_origin", F.lit(INCOMING)), False))
        if self.erased_path:
            none = F.lit(None).cast(ranks.schema["rank"].dataType["version"].dataType)
            ranks = ranks.unionByName(self._erased(spark).select(self.key, F.struct(F.lit(True).alias("erased"), none.alias("version"), F.lit(True).alias("held")).alias("rank")))
        best = ranks.repartition(self.key).groupBy(self.key).agg(F.max("rank").alias("rank"))
        # Written first, so that Spark knows their size: few of them are sent to the rows instead of dealing the rows.
        keys = written(best.where(~F.col("rank.held")).select(self.key), f"{new_work_dir(spark, 'news')}/keys")
        return rows.join(keys, self.key, "left_semi")

    def _batches(self, spark: SparkSession) -> DataFrame:
        schema = T.StructType([*BRONZE_SCHEMA.fields, T.StructField("run", T.StringType()), T.StructField("batch", T.LongType())])
        return spark.read.schema(schema).parquet(self.log_path)

    def _last_batches(self, spark: SparkSession) -> dict[str, int]:
        """The last written batch of each run, from the names of the log's files; no row is read."""
        found: dict[str, int] = {}
        for path in self._batches(spark).inputFiles():
            run, batch = re.search(r"/run=([^/]+)/batch=(\d+)/[^/]+$", path).groups()
            run = unquote(unquote(run))  # escaped as a URL, and before that as Spark escapes folder names
            found[run] = max(int(batch), found.get(run, 0))
        return found

    def _log(self, spark: SparkSession) -> DataFrame:
        try:
            log = self._batches(spark)
            for run, first in self.log_from.items():
                log = log.where((F.col("run") != run) | (F.col("batch") >= first))
            return log.select(*self.columns)
        except Exception as exc:  # an empty table has no log folder yet
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return spark.createDataFrame([], BRONZE_SCHEMA).select(*self.columns)
            raise

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every stored version with its origin rank, before reduction."""
        log = self._log(spark).withColumn("_origin", F.lit(INCOMING))
        if not self.snapshot_path:
            return log
        snap = spark.read.parquet(self.snapshot_path)
        if "_origin" not in snap.columns:  # a compacted snapshot says which rows came from the log
            snap = snap.withColumn("_origin", F.lit(STORED))
        return snap.select(*self.columns, "_origin").unionByName(log)

    def _latest(self, spark: SparkSession) -> DataFrame:
        if self.compacted and self._log(spark).isEmpty():
            return self.rows(spark)
        alone, repeated = split_repeated(self.rows(spark), self.key)
        return alone.unionByName(latest_per_key(repeated, self.key, POLICIES[self.policy]()))

    def read(self, spark: SparkSession) -> DataFrame:
        """The table's current rows: one per key, the latest under the table's policy."""
        return self._latest(spark).select(*self.columns)

    def read_changes_stream(self, spark: SparkSession) -> DataFrame:
        """Rows appended to the log as a stream, for the next layer to read incrementally."""
        return spark.readStream.schema(BRONZE_SCHEMA).parquet(self.log_path).select(*self.columns)

    def compact(self, spark: SparkSession, new_snapshot_path: str, stopped: bool = False) -> "KeyedTable":
        """Write the current rows as a new snapshot; returns the table that reads it.

        The returned table reads each run's log from its last batch on. That batch may still be
        written or retried; reading its rows twice changes nothing. With ``stopped``, all streams
        have ended and none will retry a batch, so the table reads only later batches.
        """
        last = self._last_batches(spark)
        self._latest(spark).write.mode("errorifexists").parquet(new_snapshot_path, compression=COMPRESSION)
        log_from = {**self.log_from, **{run: batch + stopped for run, batch in last.items()}}
        return replace(self, snapshot_path=new_snapshot_path, log_from=log_from, compacted=True)

    def erase(self, spark: SparkSession, keys: DataFrame, erased_path: str, new_path: str) -> "KeyedTable":
        """Erase rows for good; returns the table without them.

        The keys are added to the folder ``erased_path``, and the returned table leaves them out of
        every later batch, so that no redelivery or replay brings them back. Its other rows become a
        new snapshot with a new log below ``new_path``. Streams have to be stopped first and started
        again with the returned table. The old snapshot and log still hold the erased rows until
        their owner removes them.
        """
        if self.erased_path not in (None, erased_path):
            raise ValueError(f"erased keys are kept in {self.erased_path}")
        keys.select(self.key).distinct().write.mode("append").parquet(erased_path)
        known = replace(self, erased_path=erased_path)
        known._without_erased(self._latest(spark)).write.mode("errorifexists").parquet(f"{new_path}/snapshot", compression=COMPRESSION)
        return replace(known, snapshot_path=f"{new_path}/snapshot", log_path=f"{new_path}/log", log_from={}, compacted=True)


def upsert_table(df: DataFrame, path: str, key: str, version: str, options: dict | None = None) -> None:
    """Upsert into a Hudi table where the connector is installed.

    Record key, precombine field, table type and retention settings pass
    through ``options``; copy-on-write by default.
    """
    opts = {
        "hoodie.datasource.write.recordkey.field": key,
        "hoodie.datasource.write.precombine.field": version,
        "hoodie.datasource.write.operation": "upsert",
        "hoodie.datasource.write.table.type": "COPY_ON_WRITE",
        **(options or {}),
    }
    df.write.format("hudi").options(**opts).mode("append").save(path)
