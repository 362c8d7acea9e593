"""Index of the DuckDB reference SQL kept beside each job, by job name.

Each statement runs over the stored tables registered as DuckDB views
under their table names and states exactly what the job returns.
"""

from shoptrail.plans import audits, bronze, gold, pipeline, silver, streams, warehouse

REFERENCE_SQL = {
    "silver_enriched_events": silver.SILVER_ENRICHED_EVENTS_SQL,
    "silver_quarantine": silver.SILVER_QUARANTINE_SQL,
    "validate_event_rules": silver.VALIDATE_EVENT_RULES_SQL,
    "cast_clean_events": silver.CAST_CLEAN_EVENTS_SQL,
    "geo_enrich_events": silver.GEO_ENRICH_EVENTS_SQL,
    "gold_declared_sessions": gold.GOLD_DECLARED_SESSIONS_SQL,
    "gold_country_conversion": gold.GOLD_COUNTRY_CONVERSION_SQL,
    "session_duration_by_country": gold.SESSION_DURATION_BY_COUNTRY_SQL,
    "session_duration_by_day": gold.SESSION_DURATION_BY_DAY_SQL,
    "conversion_rate_by_day": gold.CONVERSION_RATE_BY_DAY_SQL,
    "cart_abandonment_rate": gold.CART_ABANDONMENT_RATE_SQL,
    "support_contact_rate": gold.SUPPORT_CONTACT_RATE_SQL,
    "time_to_first_purchase": gold.TIME_TO_FIRST_PURCHASE_SQL,
    "session_length_histogram": gold.SESSION_LENGTH_HISTOGRAM_SQL,
    "concurrent_sessions_per_minute": gold.CONCURRENT_SESSIONS_PER_MINUTE_SQL,
    "traffic_rollup_geo": gold.TRAFFIC_ROLLUP_GEO_SQL,
    "traffic_rollup_page_action": gold.TRAFFIC_ROLLUP_PAGE_ACTION_SQL,
    "hourly_active_users": gold.HOURLY_ACTIVE_USERS_SQL,
    "user_activity_profile": gold.USER_ACTIVITY_PROFILE_SQL,
    "user_multi_country": gold.USER_MULTI_COUNTRY_SQL,
    "top_users_by_events": gold.TOP_USERS_BY_EVENTS_SQL,
    "cohort_retention_daily": gold.COHORT_RETENTION_DAILY_SQL,
    "page_transition_counts": gold.PAGE_TRANSITION_COUNTS_SQL,
    "purchase_funnel": gold.PURCHASE_FUNNEL_SQL,
    "purchase_funnel_by_country": gold.PURCHASE_FUNNEL_BY_COUNTRY_SQL,
    "inferred_session_labels": gold.INFERRED_SESSION_LABELS_SQL,
    "inferred_session_summary": gold.INFERRED_SESSION_SUMMARY_SQL,
    "gold_session_window_stream": gold.INFERRED_SESSION_SUMMARY_SQL,
    "declared_vs_inferred_sessions": gold.DECLARED_VS_INFERRED_SESSIONS_SQL,
    "session_entry_exit_pages": gold.SESSION_ENTRY_EXIT_PAGES_SQL,
    "live_metrics_tumbling": gold.LIVE_METRICS_TUMBLING_SQL,
    "live_metrics_sliding": gold.LIVE_METRICS_SLIDING_SQL,
    "geo_unmatched_addresses": audits.GEO_UNMATCHED_ADDRESSES_SQL,
    "warehouse_country_totals": warehouse.WAREHOUSE_COUNTRY_TOTALS_SQL,
    "parse_event_payloads": bronze.PARSE_EVENT_PAYLOADS_SQL,
    "event_version_millis": bronze.EVENT_VERSION_MILLIS_SQL,
    "bronze_quarantine": bronze.BRONZE_QUARANTINE_SQL,
    "latest_version_per_event": bronze.LATEST_VERSION_PER_EVENT_SQL,
    "bronze_upsert_stream": bronze.BRONZE_UPSERT_SQL,
    "bronze_replay_from_earliest": bronze.BRONZE_UPSERT_SQL,
    "bronze_compaction": bronze.BRONZE_UPSERT_SQL,
    "bronze_rebuild_from_raw_log": bronze.BRONZE_UPSERT_SQL,
    "merge_arrival_policy": bronze.MERGE_ARRIVAL_POLICY_SQL,
    "bronze_change_feed": bronze.BRONZE_CHANGE_FEED_SQL,
    "topic_offset_range_read": bronze.TOPIC_OFFSET_RANGE_READ_SQL,
    "schema_aligned_events": bronze.SCHEMA_ALIGNED_EVENTS_SQL,
    "stream_event_dedupe": bronze.STREAM_EVENT_DEDUPE_SQL,
    "raw_payload_landing": bronze.RAW_PAYLOAD_LANDING_SQL,
    "redelivery_audit": audits.REDELIVERY_AUDIT_SQL,
    "correction_audit": audits.CORRECTION_AUDIT_SQL,
    "ingestion_lag_by_hour": audits.INGESTION_LAG_BY_HOUR_SQL,
    "partition_throughput_per_minute": audits.PARTITION_THROUGHPUT_PER_MINUTE_SQL,
    "quarantine_reason_daily": audits.QUARANTINE_REASON_DAILY_SQL,
    "end_to_end_country_metrics": pipeline.END_TO_END_COUNTRY_METRICS_SQL,
    "record_lineage": pipeline.RECORD_LINEAGE_SQL,
    "visitor_erasure": streams.VISITOR_ERASURE_SQL,
    "conversion_by_device": pipeline.CONVERSION_BY_DEVICE_SQL,
    "silver_stream_from_topic": streams.SILVER_STREAM_FROM_TOPIC_SQL,
    "silver_late_correction_stream": streams.SILVER_LATE_CORRECTION_STREAM_SQL,
    "session_bounce_rate": gold.SESSION_BOUNCE_RATE_SQL,
    "watermark_late_rows": audits.WATERMARK_LATE_ROWS_SQL,
}
