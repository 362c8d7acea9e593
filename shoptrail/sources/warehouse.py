"""The warehouse table of gold metrics.

Offline the warehouse is a folder of complete versions in Parquet: the table
is small, so each load writes all of it anew, and readers take the newest
version that has its success marker. A load is thus atomic. A SQL
warehouse is loaded the same way: the rows go to a staging table over JDBC
and one MERGE statement applies them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from shoptrail.sources.tables import COMPRESSION

WAREHOUSE_COLUMNS = ["metric_date", "country", "sessions", "converted_sessions", "total_duration_s", "loaded_at"]


def _versions(spark: SparkSession, path: str) -> dict[int, bool]:
    """Version numbers below the warehouse folder, and whether each was written to its end."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [s.getPath() for s in fs.listStatus(folder)] if fs.exists(folder) else []
    numbered = {int(f.getName()[1:]): f for f in found if re.fullmatch(r"v\d+", f.getName())}
    return {n: fs.exists(hadoop.Path(f, "_SUCCESS")) for n, f in numbered.items()}


def write_version(df: DataFrame, path: str) -> DataFrame:
    """Write the next version of a whole table and return what it holds; readers see it once it is complete."""
    df.write.mode("errorifexists").parquet(f"{path}/v{max(_versions(df.sparkSession, path), default=0) + 1:08d}", compression=COMPRESSION)
    return read_version(df.sparkSession, path)


def has_version(spark: SparkSession, path: str) -> bool:
    return any(_versions(spark, path).values())


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a table."""
    newest = max(n for n, complete in _versions(spark, path).items() if complete)
    return spark.read.parquet(f"{path}/v{newest:08d}")


def write_partitions(df: DataFrame, path: str, whole_table: bool = False) -> None:
    """Replace the dates present in ``df`` by writing the table's next version.

    With ``whole_table`` the table becomes exactly ``df`` (dates absent from
    ``df`` disappear). Readers keep the previous version until the new one is
    complete, so a load that fails midway changes nothing for them.
    """
    spark, rows = df.sparkSession, df.select(*WAREHOUSE_COLUMNS)
    versions = _versions(spark, path)
    if any(versions.values()) and not whole_table:
        both = read_warehouse(spark, path).withColumn("_new", F.lit(False)).unionByName(rows.withColumn("_new", F.lit(True)))
        replaced = F.bool_or("_new").over(Window.partitionBy("metric_date"))
        rows = both.withColumn("_replaced", replaced).where(F.col("_new") | ~F.col("_replaced")).select(*WAREHOUSE_COLUMNS)
    write_version(rows, path)


def read_warehouse(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version."""
    return read_version(spark, path).select(*WAREHOUSE_COLUMNS)


def merge_daily(stored: DataFrame, new_rows: DataFrame, keys=("metric_date", "country")) -> DataFrame:
    """Rows of the dates touched by ``new_rows`` after merging on ``keys``:
    a new row replaces the stored row with its key whole, other stored rows
    of those dates stay as they were (``loaded_at`` included)."""
    keys = list(keys)
    dates = new_rows.select("metric_date").distinct()
    touched = stored.join(dates, "metric_date", "left_semi")
    kept = touched.join(new_rows.select(*keys), keys, "left_anti")
    return kept.select(*WAREHOUSE_COLUMNS).unionByName(new_rows.select(*WAREHOUSE_COLUMNS))


def write_metrics_jdbc(df: DataFrame, url: str, table: str, keys, properties: dict | None = None, key_length: int = 256) -> None:
    """Load rows into a SQL warehouse table, safe to repeat.

    Rows land in ``<table>_staging`` (replaced each load), then a single
    MERGE on ``keys`` updates matched rows and inserts new ones. String keys
    are declared VARCHAR(``key_length``) so every database can index them;
    other strings keep the database's own unbounded type.
    """
    props = dict(properties or {})
    staging = f"{table}_staging"
    string_cols = [f.name for f in df.schema.fields if f.name in keys and f.dataType.simpleString() == "string"]
    writer = df.write.mode("overwrite").option("truncate", "false")
    if string_cols:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{c} VARCHAR({key_length})" for c in string_cols))
    writer.jdbc(url, staging, properties=props)
    cols = df.columns
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    merge = (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )
    jvm = df.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, str(v))
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.createStatement().executeUpdate(merge)
    finally:
        conn.close()
