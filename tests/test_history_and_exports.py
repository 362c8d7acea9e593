"""Version history, campaign credits and the export for analysts against direct versions."""

import hashlib
import hmac
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shoptrail.operators.campaigns import attribute_purchases, campaign_of
from shoptrail.operators.pseudonyms import keyed_digest
from shoptrail.plans import bronze, gold
from shoptrail.plans.silver import silver_enriched_events
from tests import bruteforce as bf
from tests.util import py_rows, rows


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_history_keeps_every_version_that_was_current(spark, tables):
    versions = defaultdict(list)
    for r in bf.stored(tables) + [r for r in bf.records(tables) if r["reject_reason"] is None]:
        versions[r["event_id"]].append({c: r[c] for c in bf.BRONZE})
    want = []
    for found in versions.values():
        current = None
        for r in sorted(found, key=lambda r: (r["kafka_ingestion_timestamp"], r["kafka_partition"], r["kafka_offset"])):
            if current is None or bf.event_time_key(r) > bf.event_time_key(current):
                if current is not None:
                    current["valid_to"] = r["kafka_ingestion_timestamp"]
                current = {**r, "valid_from": r["kafka_ingestion_timestamp"], "valid_to": None}
                want.append(current)
    got = bronze.bronze_version_history(spark, tables)
    assert got.columns == [*bf.BRONZE, "valid_from", "valid_to"]
    assert rows(got) == py_rows(want, got.columns)
    assert rows(got.where("valid_to is null"), bf.BRONZE) == py_rows(bf.upsert(tables).values(), bf.BRONZE)


def campaign(url):
    if url is None or "?" not in url:
        return None
    parts = [p for p in url.split("?", 1)[1].split("#")[0].split("&") if p.startswith("utm_source=")]
    return parts[0][11:] or None if parts else None


def test_purchases_go_to_the_last_campaign(spark, tables):
    silver = silver_enriched_events(spark, tables).collect()
    last, want = {}, defaultdict(lambda: [0, set(), 0, set()])
    for r in sorted(silver, key=lambda r: (r.event_ts, r.event_id)):
        name = campaign(r.page_url)
        if name:
            last[r.user_id] = name
            want[name][0] += 1
            want[name][1].add(r.user_id)
        if r.action == "purchase":
            want[last.get(r.user_id)][2] += 1
            want[last.get(r.user_id)][3].add(r.user_id)
    want = {name: (a, len(b), c, len(d)) for name, (a, b, c, d) in want.items()}
    assert len(want) > 1
    assert {r.campaign: tuple(r)[1:] for r in gold.campaign_attribution(spark, tables).collect()} == want
    narrow = attribute_purchases(silver_enriched_events(spark, tables), chunk_seconds=60)
    assert {r.campaign: tuple(r)[1:] for r in narrow.collect()} == want


def test_campaigns_in_addresses(spark):
    urls = ["/a?utm_source=x%20y&utm_source=z", "/a?b=1&utm_source=X#utm_source=q", "/a?UTM_source=x", "/a#?utm_source=x", "/a?utm_source=&utm_source=z",
            "/a?x?utm_source=a&utm_source=b", "/utm_source=x", None, "", "/a?utm_source=a=b?c"]
    got = [r.c for r in spark.createDataFrame([(u,) for u in urls], "u string").select(campaign_of(F.col("u")).alias("c")).collect()]
    assert got == [campaign(u) for u in urls]


def test_export_has_no_ids_and_stable_pseudonyms(spark, tables):
    key = b"made up for this test"
    first, again, other = (gold.pseudonymous_event_export(spark, tables, k).collect() for k in (key, key, b"another"))
    names = lambda found: {r.event_id: (r.visitor, r.session) for r in found}
    silver = {r.event_id: r for r in silver_enriched_events(spark, tables).collect()}
    assert len(first) == len(silver) and names(first) == names(again)
    assert not {n for pair in names(first).values() for n in pair} & {n for pair in names(other).values() for n in pair}
    assert len({r.visitor for r in first}) == len({r.user_id for r in silver.values()})
    assert len({r.session for r in first}) == len({(r.user_id, r.session_id) for r in silver.values()})
    for r in first:
        s = silver[r.event_id]
        assert (r.event_ts, r.action, r.country) == (s.event_ts, s.action, s.country)
        assert r.page == (None if s.page_url is None else s.page_url.split("?")[0].split("#")[0])
    digest = spark.range(1).select(keyed_digest(F.lit("é"), key)).first()[0]
    assert digest == hmac.new(key, "é".encode(), hashlib.sha256).hexdigest()


def test_lineage_stores_only_the_silver_columns_it_reads(spark, sf001):
    from shoptrail.plans.pipeline import record_lineage
    from shoptrail.session import checkpoint_root

    assert record_lineage(spark, sf001).where("outcome = 'silver'").count() > 0
    columns = spark.read.parquet(f"{checkpoint_root(spark)}/shoptrail/lineage-*/silver").columns
    assert "stored_id" in columns and not {"ip_address", "page_url", "city"} & set(columns)
