"""Properties: encoding then parsing is the identity, and bronze results do
not depend on how the topic is cut into micro-batches."""

import json

from hypothesis import HealthCheck, given, settings, strategies as st

from shoptrail.functions.payload import encode_payload
from shoptrail.operators.ingest import decode_envelope, parse_events
from shoptrail.schemas import PAYLOAD_FIELDS
from shoptrail.sources.keyed_table import KeyedTable
from shoptrail.streaming.bronze import ingest_bronze
from shoptrail.streaming.runner import DRAIN, drain
from tests import bruteforce as bf
from tests.util import py_rows, rows

# Any text except lone surrogates, which UTF-8 cannot carry.
TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=30))
EVENT = st.tuples(*[TEXT for _ in PAYLOAD_FIELDS])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(EVENT, min_size=1, max_size=20))
def test_encode_then_parse_is_identity(spark, events):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(events, ", ".join(f"{f} string" for f in PAYLOAD_FIELDS))
    msgs = df.select(
        encode_payload([F.col(f) for f in PAYLOAD_FIELDS]).alias("value"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit(0).alias("partition"),
        F.current_timestamp().alias("timestamp"),
    )
    parsed = parse_events(decode_envelope(msgs))
    assert parsed.where("malformed").count() == 0
    assert rows(parsed, PAYLOAD_FIELDS) == rows(df, PAYLOAD_FIELDS)
    for m in msgs.collect():
        assert set(json.loads(bytes(m.value).decode("utf-8"))) == set(PAYLOAD_FIELDS)


OUT = bf.BRONZE


def test_bronze_is_independent_of_batch_boundaries(spark, sf001, tmp_path):
    topic = spark.read.parquet(f"{sf001}/topic_records.parquet")
    src = str(tmp_path / "topic")
    # Eight files, one per topic partition, read one file per micro-batch.
    topic.repartition(8, "partition").write.parquet(src)
    table = KeyedTable(log_path=str(tmp_path / "log"), snapshot_path=f"{sf001}/bronze_events.parquet")
    q = ingest_bronze(spark, src, table, str(tmp_path / "q"), str(tmp_path / "chk"), trigger=DRAIN, max_files_per_trigger=1)
    drain(q)
    assert len(q.recentProgress) > 1
    assert rows(table.read(spark), OUT) == py_rows(bf.upsert(sf001).values(), OUT)


def test_upserting_twice_equals_once(spark, sf001, tmp_path):
    table = KeyedTable(log_path=str(tmp_path / "log"), snapshot_path=f"{sf001}/bronze_events.parquet")
    src = f"{sf001}/topic_records.parquet"
    drain(ingest_bronze(spark, src, table, str(tmp_path / "q"), str(tmp_path / "c1"), trigger=DRAIN))
    once = rows(table.read(spark), OUT)
    drain(ingest_bronze(spark, src, table, str(tmp_path / "q"), str(tmp_path / "c2"), trigger=DRAIN))
    assert rows(table.read(spark), OUT) == once
