"""Stored tables: one Parquet dataset per table below a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptrail.schemas import BRONZE_SCHEMA, SILVER_SCHEMA
from shoptrail.session import new_work_dir

#: Ids and addresses take up most of an event; this packs them tighter than Parquet's default.
COMPRESSION = "zstd"
#: Up to so many repeated keys are sent to every task.
FEW_KEYS = 2_000_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table folder's new files as a stream, for the next layer to read incrementally."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(spark, path))


def read_bronze_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return read_table_stream(spark, path, BRONZE_SCHEMA, **kw)


def read_silver_stream(spark: SparkSession, path: str, **kw) -> DataFrame:
    return read_table_stream(spark, path, SILVER_SCHEMA, **kw)


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts for a dataset.

    The file source reads folders. A dataset stored as a single file is
    given as a one-file glob (its last character in brackets), which
    matches exactly that file.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and not fs.getFileStatus(hpath).isDirectory():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def written(df: DataFrame, path: str, partition_by=()) -> DataFrame:
    """Write a table and return what it holds, read back."""
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Stored rows whose key stands only once, and all others, which have to be dealt by key to be compared.

    Only hashes of the keys are shuffled to tell them apart; a row whose hash meets that of another
    key counts as repeated. Where too many keys repeat to send them to every task, all rows do.
    """
    place = F.xxhash64(key)
    counts = rows.groupBy(place.alias("_place")).count()
    repeated = written(counts.where("count > 1").select("_place"), f"{new_work_dir(rows.sparkSession, 'repeated_keys')}/keys")
    if repeated.count() > FEW_KEYS:
        return rows.where(F.lit(False)), rows
    placed, few = rows.withColumn("_place", place), F.broadcast(repeated)
    return placed.join(few, "_place", "left_anti").drop("_place"), placed.join(few, "_place", "left_semi").drop("_place")
