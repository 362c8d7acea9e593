"""The inventory of payload fields against a direct reading of every payload."""

import datetime as dt
import json

from shoptrail.operators.evolution import payload_field_types
from shoptrail.operators.ingest import accepted_records, parse_topic_records
from shoptrail.plans.audits import payload_schema_drift
from shoptrail.schemas import TOPIC_RECORD_SCHEMA
from tests import bruteforce as bf
from tests.util import norm

KINDS = {str: "string", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def test_fields_match_python(spark, odd, sf001):
    for tables in (odd, sf001):
        want = {}
        for r in bf.load(tables, "topic_records"):
            if bf.parse(r["value"]) is not None:
                for name, value in json.loads(r["value"]).items():
                    want.setdefault((name, KINDS.get(type(value), "number"), name in bf.FIELDS), []).append(bf.utc(r["timestamp"]))
        got = {(r.field, r.value_type, r.declared): (r.records, norm(r.first_seen), norm(r.last_seen)) for r in payload_schema_drift(spark, tables).collect()}
        assert got == {k: (len(v), min(v), max(v)) for k, v in want.items()}


def records(spark, *payloads):
    # Made-up payloads.
    rows = [(None, bytearray(p.encode()), "t", 0, i, dt.datetime(2024, 1, 1), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_all_types_and_odd_names(spark):
    odd = '{"a":1.50,"a":"again","b":"1","c":null,"d":{"x":1,"x":2},"e":[],"f":false,"g":1e400,"\\u0041 ":-7,"":"","event_id":0}'
    got = {r.field: (r.value_type, r.declared) for r in payload_field_types(records(spark, odd, "{}", "[1]", "{", "null")).collect()}
    assert got == {"a": ("number", False), "b": ("string", False), "c": ("null", False), "d": ("object", False), "e": ("array", False),
                   "f": ("boolean", False), "g": ("number", False), "A ": ("number", False), "": ("string", False), "event_id": ("number", True)}


def test_text_cannot_pass_for_the_end_of_a_payload(spark):
    forged = '{"event_id":"a"},{"_end_of_payload":"1"}] junk'
    assert [r.malformed for r in parse_topic_records(records(spark, forged, '{"event_id":"a"}')).collect()] == [True, False]


def test_payloads_are_parsed_once(spark, sf001):
    plan = accepted_records(spark.read.parquet(f"{sf001}/topic_records.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
