"""Reading corpus tables and storing intermediate results where every executor sees them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.session import new_work_dir

#: A word is a run of characters other than ASCII white space.
SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def store(df: DataFrame, job: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    Later steps then start from files that survive lost executors.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold(doc_id: Column, folds: int) -> Column:
    """Stable fold of a document: crc32 of its id's text, modulo ``folds``; ids that are null go to fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds, F.lit(0))


def count_words(text: Column) -> Column:
    """Number of words; null counts as an empty text."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.size(F.array_remove(F.split(spaced, " "), "")).cast("long")


def add_group_value(
    rows: DataFrame, key: str, combine: Callable[[str], Column], value: str, name: str, row_id: str, parts: int = 64
) -> DataFrame:
    """Add ``name``: ``combine`` (``F.min``, ``F.sum``, ...) of ``value`` over all rows with the same ``key``.

    Null is a key like others. Each key's rows are dealt over ``parts`` by a hash of ``row_id``, and
    the combined value is joined back to each part, so that no task gets all rows of a frequent key.
    ``rows`` are read twice.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(row_id), F.lit(parts)))
    each = dealt.groupBy(F.col(key).alias("_key"), "_part").agg(combine(value).alias("_value"))
    whole = each.groupBy("_key").agg(combine("_value").alias(name), F.collect_list("_part").alias("_parts"))
    found = whole.select("_key", name, F.explode("_parts").alias("_of"))
    joined = dealt.join(found, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_part") == F.col("_of")))
    return joined.select(*rows.columns, name)
