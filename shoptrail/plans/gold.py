"""Gold jobs in batch: sessions and the business metrics built on them."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, functions as F

from shoptrail.functions.text import page_path
from shoptrail.operators import activity, metrics
from shoptrail.operators.campaigns import attribute_purchases
from shoptrail.operators.pseudonyms import pseudonymous_events
from shoptrail.operators.sessions import (
    INFERRED_COLUMNS,
    SESSION_COLUMNS,
    assign_sessions,
    inferred_sessions,
)
from shoptrail.plans.layers import Tables, declared, silver_events
from shoptrail.plans.silver import SILVER_CTE_SQL
from shoptrail.session import new_work_dir
from shoptrail.sources.tables import written


def gold_declared_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sessions table: one row per declared session of the silver events."""
    sessions = declared(Tables(spark, tables_dir)).select(*SESSION_COLUMNS)
    return written(sessions, f"{new_work_dir(spark, 'sessions')}/sessions")


def gold_country_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion rate and mean session duration per country: the flagship dashboard query."""
    return metrics.conversion_rate(declared(Tables(spark, tables_dir)), ["country"])


def session_duration_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.session_duration(declared(Tables(spark, tables_dir)), ["country"])


def session_duration_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = declared(Tables(spark, tables_dir)).withColumn("session_date", F.to_date("session_start"))
    return metrics.session_duration(s, ["session_date"])


def conversion_rate_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = declared(Tables(spark, tables_dir)).withColumn("session_date", F.to_date("session_start"))
    return metrics.conversion_rate(s, ["session_date", "country"]).select(
        "session_date", "country", "sessions", "converted_sessions", "conversion_rate"
    )


def session_duration_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.duration_percentiles(declared(Tables(spark, tables_dir)), ["country"])


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Declared sessions reaching view, then add to cart, then purchase, in order."""
    reach = metrics.funnel_reach(silver_events(Tables(spark, tables_dir)))
    return metrics.funnel_counts(reach)


def purchase_funnel_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered funnel per session country (that of the session's first event)."""
    reach = metrics.funnel_reach(silver_events(Tables(spark, tables_dir)))
    return metrics.funnel_counts(reach, by=["country"])


def cart_abandonment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cart_abandonment(declared(Tables(spark, tables_dir)), ["country"])


def support_contact_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.flag_rate(declared(Tables(spark, tables_dir)), ["country"], "has_support", "support_sessions", "support_rate")


def time_to_first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = declared(Tables(spark, tables_dir)).where(F.col("converted"))
    secs = F.floor((F.unix_micros("first_purchase_ts") - F.unix_micros("session_start")) / 1_000_000).cast("bigint")
    return s.select("user_id", "session_id", "country", "first_purchase_ts", secs.alias("seconds_to_purchase"))


def session_bounce_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of declared sessions with a single event (bounces), per country."""
    s = declared(Tables(spark, tables_dir)).withColumn("bounced", F.col("events") == 1)
    return metrics.flag_rate(s, ["country"], "bounced", "bounced_sessions", "bounce_rate")


def session_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.length_histogram(declared(Tables(spark, tables_dir)))


def concurrent_sessions_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.open_sessions_per_minute(declared(Tables(spark, tables_dir)))


def traffic_rollup_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.traffic_rollup(silver_events(Tables(spark, tables_dir)), ["country", "city"])


def traffic_rollup_page_action(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_events(Tables(spark, tables_dir))
    return metrics.traffic_rollup(silver, [page_path(F.col("page_url")), F.col("action")], ["page", "action"])


def inferred_session_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_events(Tables(spark, tables_dir))
    return assign_sessions(silver).select("event_id", "user_id", "event_ts", "session_seq")


def inferred_session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inferred_sessions(silver_events(Tables(spark, tables_dir))).select(*INFERRED_COLUMNS)


def hourly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_activity(silver_events(Tables(spark, tables_dir)))


def daily_active_users_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_active_users_approx(silver_events(Tables(spark, tables_dir)))


def top_users_by_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.top_users(silver_events(Tables(spark, tables_dir)), 10)


def user_activity_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_profile(silver_events(Tables(spark, tables_dir)))


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases credited to the campaign that last brought their buyer to the shop."""
    return attribute_purchases(silver_events(Tables(spark, tables_dir)))


def pseudonymous_event_export(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """Write silver events for outside analysts, with visitors and sessions under pseudonyms.

    Without a ``secret``, a random one makes pseudonyms that no later export repeats.
    """
    events = pseudonymous_events(silver_events(Tables(spark, tables_dir)), secret or secrets.token_bytes(32))
    return written(events, f"{new_work_dir(spark, 'event_export')}/events")


def user_multi_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.multi_country_users(silver_events(Tables(spark, tables_dir)))


def cohort_retention_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.cohort_retention(silver_events(Tables(spark, tables_dir)))


def page_transition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.page_transitions(silver_events(Tables(spark, tables_dir)))


def session_entry_exit_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing and exit pages of declared sessions, with the exit rate per page."""
    return metrics.entry_exit_pages(silver_events(Tables(spark, tables_dir)))


def declared_vs_inferred_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.declared_vs_inferred(silver_events(Tables(spark, tables_dir)))


# DuckDB reference SQL over the stored tables (registered as views by name).

SESSIONS_CTE_SQL = SILVER_CTE_SQL + """,
sessions AS (
  SELECT user_id, session_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
         CAST(epoch(max(event_ts)) - epoch(min(event_ts)) AS BIGINT) AS duration_s,
         count(*) AS events, bool_or(action = 'purchase') AS converted,
         arg_min(country, struct_pack(t := event_ts, i := event_id)) AS country,
         bool_or(action = 'add_to_cart') AS has_cart, bool_or(action = 'support') AS has_support,
         min(CASE WHEN action = 'purchase' THEN event_ts END) AS first_purchase_ts
  FROM silver GROUP BY user_id, session_id
)
"""

GOLD_DECLARED_SESSIONS_SQL = SESSIONS_CTE_SQL + """
SELECT user_id, session_id, session_start, session_end, duration_s, events, converted, country FROM sessions"""

GOLD_COUNTRY_CONVERSION_SQL = SESSIONS_CTE_SQL + """
SELECT country, count(*) AS sessions, CAST(count_if(converted) AS BIGINT) AS converted_sessions,
       count_if(converted) / count(*) AS conversion_rate, CAST(sum(duration_s) AS BIGINT) AS total_duration_s,
       sum(duration_s) / count(*) AS avg_duration_s
FROM sessions GROUP BY country"""

SESSION_DURATION_BY_COUNTRY_SQL = SESSIONS_CTE_SQL + """
SELECT country, count(*) AS sessions, CAST(sum(duration_s) AS BIGINT) AS total_duration_s,
       sum(duration_s) / count(*) AS avg_duration_s, min(duration_s) AS min_duration_s, max(duration_s) AS max_duration_s
FROM sessions GROUP BY country"""

SESSION_DURATION_BY_DAY_SQL = SESSIONS_CTE_SQL + """
SELECT CAST(session_start AS DATE) AS session_date, count(*) AS sessions, CAST(sum(duration_s) AS BIGINT) AS total_duration_s,
       sum(duration_s) / count(*) AS avg_duration_s, min(duration_s) AS min_duration_s, max(duration_s) AS max_duration_s
FROM sessions GROUP BY 1"""

CONVERSION_RATE_BY_DAY_SQL = SESSIONS_CTE_SQL + """
SELECT CAST(session_start AS DATE) AS session_date, country, count(*) AS sessions,
       CAST(count_if(converted) AS BIGINT) AS converted_sessions, count_if(converted) / count(*) AS conversion_rate
FROM sessions GROUP BY 1, 2"""

CART_ABANDONMENT_RATE_SQL = SESSIONS_CTE_SQL + """
SELECT country, count(*) AS cart_sessions, CAST(count_if(NOT converted) AS BIGINT) AS abandoned_sessions,
       count_if(NOT converted) / count(*) AS abandonment_rate
FROM sessions WHERE has_cart GROUP BY country"""

SUPPORT_CONTACT_RATE_SQL = SESSIONS_CTE_SQL + """
SELECT country, count(*) AS sessions, CAST(count_if(has_support) AS BIGINT) AS support_sessions,
       count_if(has_support) / count(*) AS support_rate
FROM sessions GROUP BY country"""

TIME_TO_FIRST_PURCHASE_SQL = SESSIONS_CTE_SQL + """
SELECT user_id, session_id, country, first_purchase_ts,
       CAST(epoch(first_purchase_ts) - epoch(session_start) AS BIGINT) AS seconds_to_purchase
FROM sessions WHERE converted"""

SESSION_LENGTH_HISTOGRAM_SQL = SESSIONS_CTE_SQL + """,
b AS (SELECT CAST(pow(2, floor(log2(events))) AS BIGINT) AS lo, events, converted FROM sessions),
fixed AS (SELECT CASE WHEN lo * 2 <= events THEN lo * 2 WHEN lo > events THEN lo // 2 ELSE lo END AS bucket_low, converted FROM b)
SELECT bucket_low, bucket_low * 2 - 1 AS bucket_high, count(*) AS sessions, CAST(count_if(converted) AS BIGINT) AS converted_sessions
FROM fixed GROUP BY bucket_low"""

CONCURRENT_SESSIONS_PER_MINUTE_SQL = SESSIONS_CTE_SQL + """,
bounds AS (SELECT date_trunc('minute', min(session_start)) AS lo, date_trunc('minute', max(session_end)) AS hi FROM sessions),
minutes AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute_start FROM bounds)
SELECT m.minute_start, count(s.user_id) AS open_sessions
FROM minutes m LEFT JOIN sessions s
  ON s.session_start < m.minute_start + INTERVAL 1 MINUTE AND s.session_end >= m.minute_start
GROUP BY m.minute_start"""

_ROLLUP_SQL = """
SELECT CAST(grouping({a}) + grouping({b}) AS INTEGER) AS level, {a}, {b}, count(*) AS events,
       count(DISTINCT user_id) AS users, count(DISTINCT struct_pack(u := user_id, s := session_id)) AS sessions
FROM {src} GROUP BY ROLLUP ({a}, {b})"""

TRAFFIC_ROLLUP_GEO_SQL = SILVER_CTE_SQL + _ROLLUP_SQL.format(a="country", b="city", src="silver")

TRAFFIC_ROLLUP_PAGE_ACTION_SQL = SILVER_CTE_SQL + """,
paged AS (SELECT split_part(page_url, '?', 1) AS page, * FROM silver)""" + _ROLLUP_SQL.format(a="page", b="action", src="paged")

HOURLY_ACTIVE_USERS_SQL = SILVER_CTE_SQL + """
SELECT date_trunc('hour', event_ts) AS event_hour, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT struct_pack(u := user_id, s := session_id)) AS sessions, CAST(count_if(action = 'purchase') AS BIGINT) AS purchases
FROM silver GROUP BY 1"""

USER_ACTIVITY_PROFILE_SQL = SILVER_CTE_SQL + """
SELECT user_id, min(event_ts) AS first_seen, max(event_ts) AS last_seen, count(*) AS events,
       count(DISTINCT session_id) AS sessions, CAST(count_if(action = 'purchase') AS BIGINT) AS purchases,
       count(DISTINCT country) AS countries, arg_max(country, struct_pack(t := event_ts, i := event_id)) AS last_country
FROM silver GROUP BY user_id"""

USER_MULTI_COUNTRY_SQL = SILVER_CTE_SQL + """
SELECT user_id, count(DISTINCT country) AS countries, count(DISTINCT ip_address) AS addresses, count(*) AS events
FROM silver GROUP BY user_id HAVING count(DISTINCT country) >= 2"""

TOP_USERS_BY_EVENTS_SQL = SILVER_CTE_SQL + """,
per_user AS (
  SELECT user_id, count(*) AS events, count(DISTINCT session_id) AS sessions, CAST(count_if(action = 'purchase') AS BIGINT) AS purchases
  FROM silver GROUP BY user_id
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, user_id) AS INTEGER) AS rank, user_id, events, sessions, purchases
FROM per_user ORDER BY events DESC, user_id LIMIT 10"""

COHORT_RETENTION_DAILY_SQL = SILVER_CTE_SQL + """,
active AS (SELECT DISTINCT user_id, event_date FROM silver),
cohort AS (SELECT user_id, min(event_date) AS cohort_date FROM active GROUP BY user_id),
sizes AS (SELECT cohort_date, count(*) AS cohort_users FROM cohort GROUP BY cohort_date)
SELECT c.cohort_date, CAST(a.event_date - c.cohort_date AS INTEGER) AS day_offset, s.cohort_users, count(*) AS active_users
FROM active a JOIN cohort c USING (user_id) JOIN sizes s USING (cohort_date)
GROUP BY 1, 2, 3"""

PAGE_TRANSITION_COUNTS_SQL = SILVER_CTE_SQL + """,
ordered AS (
  SELECT user_id, session_id, split_part(page_url, '?', 1) AS page,
         lag(split_part(page_url, '?', 1)) OVER w AS prev_page, row_number() OVER w AS rn
  FROM silver WINDOW w AS (PARTITION BY user_id, session_id ORDER BY event_ts, event_id)
)
SELECT prev_page AS from_page, page AS to_page, count(*) AS transitions,
       count(DISTINCT struct_pack(u := user_id, s := session_id)) AS sessions
FROM ordered WHERE rn > 1 GROUP BY 1, 2"""

_FUNNEL_CTE_SQL = SESSIONS_CTE_SQL + """,
t1 AS (SELECT user_id, session_id, min(event_ts) AS t1 FROM silver WHERE action = 'view' GROUP BY 1, 2),
t2 AS (SELECT s.user_id, s.session_id, min(s.event_ts) AS t2 FROM silver s JOIN t1 USING (user_id, session_id)
       WHERE s.action = 'add_to_cart' AND s.event_ts >= t1.t1 GROUP BY 1, 2),
t3 AS (SELECT s.user_id, s.session_id, min(s.event_ts) AS t3 FROM silver s JOIN t2 USING (user_id, session_id)
       WHERE s.action = 'purchase' AND s.event_ts >= t2.t2 GROUP BY 1, 2),
reach AS (
  SELECT x.country, count(t1.t1) AS n1, count(t2.t2) AS n2, count(t3.t3) AS n3
  FROM sessions x LEFT JOIN t1 USING (user_id, session_id) LEFT JOIN t2 USING (user_id, session_id)
       LEFT JOIN t3 USING (user_id, session_id)
  GROUP BY x.country
)
"""

PURCHASE_FUNNEL_SQL = _FUNNEL_CTE_SQL + """
SELECT 1 AS step, 'view' AS action, CAST(coalesce(sum(n1), 0) AS BIGINT) AS sessions FROM reach
UNION ALL SELECT 2, 'add_to_cart', CAST(coalesce(sum(n2), 0) AS BIGINT) FROM reach
UNION ALL SELECT 3, 'purchase', CAST(coalesce(sum(n3), 0) AS BIGINT) FROM reach"""

PURCHASE_FUNNEL_BY_COUNTRY_SQL = _FUNNEL_CTE_SQL + """
SELECT country, 1 AS step, 'view' AS action, n1 AS sessions FROM reach
UNION ALL SELECT country, 2, 'add_to_cart', n2 FROM reach
UNION ALL SELECT country, 3, 'purchase', n3 FROM reach"""

INFERRED_LABELS_CTE_SQL = SILVER_CTE_SQL + """,
lagged AS (
  SELECT *, lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS prev_ts FROM silver
),
labelled AS (
  SELECT *, CAST(sum(CASE WHEN prev_ts IS NULL OR epoch_us(event_ts) - epoch_us(prev_ts) > 1800000000 THEN 1 ELSE 0 END)
           OVER (PARTITION BY user_id ORDER BY event_ts, event_id ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session_seq
  FROM lagged
),
inferred AS (
  SELECT user_id, session_seq, min(event_ts) AS session_start, max(event_ts) AS session_end,
         CAST(epoch(max(event_ts)) - epoch(min(event_ts)) AS BIGINT) AS duration_s, count(*) AS events,
         bool_or(action = 'purchase') AS converted, arg_min(country, struct_pack(t := event_ts, i := event_id)) AS country
  FROM labelled GROUP BY user_id, session_seq
)
"""

INFERRED_SESSION_LABELS_SQL = INFERRED_LABELS_CTE_SQL + "SELECT event_id, user_id, event_ts, session_seq FROM labelled"

INFERRED_SESSION_SUMMARY_SQL = INFERRED_LABELS_CTE_SQL + """
SELECT user_id, session_start, session_end, duration_s, events, converted, country FROM inferred"""

INFERRED_DAILY_SQL = INFERRED_LABELS_CTE_SQL + """
SELECT CAST(session_start AS DATE) AS metric_date, country, count(*) AS sessions,
       CAST(count_if(converted) AS BIGINT) AS converted_sessions, CAST(sum(duration_s) AS BIGINT) AS total_duration_s
FROM inferred GROUP BY 1, 2"""

DECLARED_VS_INFERRED_SESSIONS_SQL = INFERRED_LABELS_CTE_SQL + """,
declared AS (
  SELECT user_id, session_id, CAST(epoch(max(event_ts)) - epoch(min(event_ts)) AS BIGINT) AS duration_s
  FROM silver GROUP BY 1, 2
),
d AS (SELECT user_id, count(*) AS declared_sessions, max(duration_s) AS longest_declared_s FROM declared GROUP BY 1),
i AS (SELECT user_id, count(*) AS events, CAST(max(session_seq) AS BIGINT) AS inferred_sessions FROM labelled GROUP BY 1)
SELECT user_id, events, declared_sessions, inferred_sessions, longest_declared_s FROM i JOIN d USING (user_id)"""

LIVE_METRICS_TUMBLING_SQL = SILVER_CTE_SQL + """
SELECT date_trunc('minute', event_ts) AS window_start, date_trunc('minute', event_ts) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS events, CAST(count_if(action = 'purchase') AS BIGINT) AS purchases, count(DISTINCT user_id) AS active_users
FROM silver GROUP BY 1, 2"""

LIVE_METRICS_SLIDING_SQL = SILVER_CTE_SQL + """,
spread AS (
  SELECT date_trunc('minute', event_ts) - to_minutes(k) AS window_start, user_id, action
  FROM silver, range(0, 10) r(k)
)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, count(*) AS events,
       CAST(count_if(action = 'purchase') AS BIGINT) AS purchases, count(DISTINCT user_id) AS active_users
FROM spread GROUP BY 1, 2"""

SESSION_ENTRY_EXIT_PAGES_SQL = SILVER_CTE_SQL + """,
paged AS (SELECT split_part(page_url, '?', 1) AS page, * FROM silver),
ends AS (
  SELECT arg_min_null(page, struct_pack(t := event_ts, i := event_id)) AS entry_page,
         arg_max_null(page, struct_pack(t := event_ts, i := event_id)) AS exit_page
  FROM paged GROUP BY user_id, session_id
),
visits AS (SELECT page, count(DISTINCT struct_pack(u := user_id, s := session_id)) AS sessions FROM paged GROUP BY page),
entries AS (SELECT entry_page AS page, count(*) AS n FROM ends GROUP BY 1),
exits AS (SELECT exit_page AS page, count(*) AS n FROM ends GROUP BY 1)
SELECT v.page, v.sessions, coalesce(en.n, 0) AS entry_sessions, coalesce(ex.n, 0) AS exit_sessions,
       coalesce(ex.n, 0) / v.sessions AS exit_rate
FROM visits v LEFT JOIN entries en ON en.page IS NOT DISTINCT FROM v.page
     LEFT JOIN exits ex ON ex.page IS NOT DISTINCT FROM v.page"""

SESSION_BOUNCE_RATE_SQL = SESSIONS_CTE_SQL + """
SELECT country, count(*) AS sessions, CAST(count_if(events = 1) AS BIGINT) AS bounced_sessions,
       count_if(events = 1) / count(*) AS bounce_rate
FROM sessions GROUP BY country"""
