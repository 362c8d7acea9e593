"""Plan shapes: no Python in batch jobs, no nested-loop geo join, pruned scans."""

import pytest

from shoptrail.plans import audits, bronze, gold, silver


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    gold.gold_country_conversion, gold.purchase_funnel, gold.inferred_session_summary,
    gold.page_transition_counts, gold.concurrent_sessions_per_minute, silver.geo_enrich_events,
    bronze.bronze_change_feed, audits.correction_audit, audits.redelivery_audit,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_batch_jobs_run_without_python(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for node in ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "PythonUDF"]:
        assert node not in plan


def test_geo_lookup_is_an_equi_join(spark, sf001):
    plan = _plan(silver.geo_enrich_events(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_latest_per_key_limits_before_shuffle(spark, sf001):
    from shoptrail.operators.ingest import accepted_records
    from shoptrail.operators.upsert import merge_by_key
    from shoptrail.plans.layers import Tables

    t = Tables(spark, sf001)
    plan = _plan(merge_by_key(t.bronze_events, accepted_records(t.topic_records)))
    assert "WindowGroupLimit" in plan


def test_change_tags_need_one_shuffle(spark, sf001):
    plan = _plan(bronze.bronze_change_feed(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    df = gold.hourly_active_users(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "bronze_events" in line and "ReadSchema" in line]
    assert scan and "page_url" not in scan[0]
