"""Each job against its DuckDB reference SQL, on the sf0.01 tables and on
the copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from shoptrail.plans import audits, bronze, gold, pipeline, silver, streams, warehouse
from shoptrail.plans.reference_sql import REFERENCE_SQL
from tests.compare import diff, duckdb_rows, spark_rows

JOBS = {
    "silver_enriched_events": silver.silver_enriched_events,
    "silver_quarantine": silver.silver_quarantine,
    "validate_event_rules": silver.validate_event_rules,
    "cast_clean_events": silver.cast_clean_events,
    "geo_enrich_events": silver.geo_enrich_events,
    "gold_declared_sessions": gold.gold_declared_sessions,
    "gold_country_conversion": gold.gold_country_conversion,
    "session_duration_by_country": gold.session_duration_by_country,
    "session_duration_by_day": gold.session_duration_by_day,
    "conversion_rate_by_day": gold.conversion_rate_by_day,
    "cart_abandonment_rate": gold.cart_abandonment_rate,
    "support_contact_rate": gold.support_contact_rate,
    "time_to_first_purchase": gold.time_to_first_purchase,
    "session_length_histogram": gold.session_length_histogram,
    "concurrent_sessions_per_minute": gold.concurrent_sessions_per_minute,
    "traffic_rollup_geo": gold.traffic_rollup_geo,
    "traffic_rollup_page_action": gold.traffic_rollup_page_action,
    "hourly_active_users": gold.hourly_active_users,
    "user_activity_profile": gold.user_activity_profile,
    "user_multi_country": gold.user_multi_country,
    "top_users_by_events": gold.top_users_by_events,
    "cohort_retention_daily": gold.cohort_retention_daily,
    "page_transition_counts": gold.page_transition_counts,
    "purchase_funnel": gold.purchase_funnel,
    "purchase_funnel_by_country": gold.purchase_funnel_by_country,
    "inferred_session_labels": gold.inferred_session_labels,
    "inferred_session_summary": gold.inferred_session_summary,
    "gold_session_window_stream": streams.gold_session_window_stream,
    "declared_vs_inferred_sessions": gold.declared_vs_inferred_sessions,
    "session_entry_exit_pages": gold.session_entry_exit_pages,
    "live_metrics_tumbling": streams.live_metrics_tumbling,
    "live_metrics_sliding": streams.live_metrics_sliding,
    "geo_unmatched_addresses": audits.geo_unmatched_addresses,
    "warehouse_country_totals": warehouse.warehouse_country_totals,
    "parse_event_payloads": bronze.parse_event_payloads,
    "event_version_millis": bronze.event_version_millis,
    "bronze_quarantine": bronze.bronze_quarantine,
    "latest_version_per_event": bronze.latest_version_per_event,
    "bronze_upsert_stream": streams.bronze_upsert_stream,
    "bronze_replay_from_earliest": streams.bronze_replay_from_earliest,
    "bronze_compaction": streams.bronze_compaction,
    "bronze_rebuild_from_raw_log": streams.bronze_rebuild_from_raw_log,
    "merge_arrival_policy": streams.merge_arrival_policy,
    "bronze_change_feed": bronze.bronze_change_feed,
    "topic_offset_range_read": bronze.topic_offset_range_read,
    "schema_aligned_events": bronze.schema_aligned_events,
    "stream_event_dedupe": streams.stream_event_dedupe,
    "raw_payload_landing": streams.raw_payload_landing,
    "redelivery_audit": audits.redelivery_audit,
    "correction_audit": audits.correction_audit,
    "ingestion_lag_by_hour": audits.ingestion_lag_by_hour,
    "partition_throughput_per_minute": audits.partition_throughput_per_minute,
    "quarantine_reason_daily": audits.quarantine_reason_daily,
    "end_to_end_country_metrics": pipeline.end_to_end_country_metrics,
    "record_lineage": pipeline.record_lineage,
    "visitor_erasure": streams.visitor_erasure,
    "conversion_by_device": pipeline.conversion_by_device,
    "silver_stream_from_topic": streams.silver_stream_from_topic,
    "silver_late_correction_stream": streams.silver_late_correction_stream,
    "session_bounce_rate": gold.session_bounce_rate,
    "watermark_late_rows": audits.watermark_late_rows,
}


def test_every_reference_has_a_job():
    assert set(REFERENCE_SQL) == set(JOBS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, data_root, name, scale):
    tables_dir = os.path.join(data_root, scale)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    got = JOBS[name](spark, tables_dir)
    want = duckdb_rows(REFERENCE_SQL[name], tables_dir, got.columns)
    have = spark_rows(got)
    assert have == want, diff(have, want)
