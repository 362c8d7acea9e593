"""Loads of the warehouse table are complete versions."""

import pytest
from pyspark.sql import functions as F

from shoptrail.sources.warehouse import read_warehouse, write_partitions

SCHEMA = "metric_date date, country string, sessions long, converted_sessions long, total_duration_s long, loaded_at timestamp"


def load(spark, *rows):
    text = spark.createDataFrame([(d, c, n, 0, 0) for d, c, n in rows], "d string, country string, sessions long, converted_sessions long, total_duration_s long")
    return text.select(F.to_date("d").alias("metric_date"), "country", "sessions", "converted_sessions", "total_duration_s", F.current_timestamp().alias("loaded_at"))


def stored(spark, path):
    return sorted((str(r.metric_date), r.country, r.sessions) for r in read_warehouse(spark, path).collect())


def test_a_load_replaces_its_dates_and_a_failed_one_nothing(spark, tmp_path):
    path = str(tmp_path / "warehouse")
    write_partitions(load(spark, ("2024-05-01", "A", 1), ("2024-05-01", "B", 2), ("2024-05-02", "A", 3)), path)
    write_partitions(load(spark, ("2024-05-01", "A", 9)), path)
    expected = [("2024-05-01", "A", 9), ("2024-05-02", "A", 3)]
    assert stored(spark, path) == expected
    broken = load(spark, ("2024-05-02", "A", 5)).withColumn("sessions", F.raise_error(F.lit("stopped midway")).cast("long"))
    with pytest.raises(Exception, match="stopped midway"):
        write_partitions(broken, path)
    assert stored(spark, path) == expected
    write_partitions(load(spark, ("2024-05-03", "C", 4)), path, whole_table=True)
    assert stored(spark, path) == [("2024-05-03", "C", 4)]


def test_late_repair_works_out_sessions_and_dates_once(spark, sf001):
    from shoptrail.plans.warehouse import gold_late_repair
    from shoptrail.session import checkpoint_root

    repaired = gold_late_repair(spark, sf001)
    stored = lambda name: spark.read.parquet(f"{checkpoint_root(spark)}/shoptrail/late_repair-*/{name}")
    assert stored("new_sessions").count() > 0
    assert stored("affected_dates").join(repaired, "metric_date").count() > 0
