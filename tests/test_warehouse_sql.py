"""Warehouse loads against DuckDB, comparing every column but the load time."""

import duckdb
import pytest

from shoptrail.plans import streams, warehouse
from shoptrail.plans.bronze import BRONZE_CHANGE_FEED_SQL, BRONZE_UPSERT_SQL
from shoptrail.plans.gold import INFERRED_DAILY_SQL
from shoptrail.plans.silver import silver_cte_sql
from tests.compare import TABLES, _canon

KEY_FIGS = ["metric_date", "country", "sessions", "converted_sessions", "total_duration_s"]


def _con(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _daily_sql(source: str) -> str:
    return "WITH " + silver_cte_sql(source) + """,
sessions AS (
  SELECT user_id, session_id, min(event_ts) AS session_start,
         CAST(epoch(max(event_ts)) - epoch(min(event_ts)) AS BIGINT) AS duration_s,
         bool_or(action = 'purchase') AS converted, arg_min(country, struct_pack(t := event_ts, i := event_id)) AS country
  FROM silver GROUP BY 1, 2
)
SELECT CAST(session_start AS DATE) AS metric_date, country, count(*) AS sessions,
       CAST(count_if(converted) AS BIGINT) AS converted_sessions, CAST(sum(duration_s) AS BIGINT) AS total_duration_s
FROM sessions GROUP BY 1, 2"""


def _session_dates_sql(source: str, ids: str) -> str:
    return "WITH " + silver_cte_sql(source) + f""",
touched AS (SELECT DISTINCT user_id, session_id FROM silver WHERE event_id IN (SELECT event_id FROM {ids}))
SELECT DISTINCT CAST(min(s.event_ts) AS DATE) AS metric_date
FROM silver s JOIN touched USING (user_id, session_id) GROUP BY s.user_id, s.session_id"""


def _result(df):
    return {tuple(_canon(r[c], 6) for c in KEY_FIGS[:2]): (tuple(r[c] for c in KEY_FIGS[2:]), r["loaded_at"]) for r in df.collect()}


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job, daily_sql",
    [(warehouse.warehouse_daily_country_merge, _daily_sql("bronze_events")), (streams.gold_topic_warehouse_load, INFERRED_DAILY_SQL)],
)
def test_merge_matches_duckdb(spark, tables, job, daily_sql):
    con = _con(tables)
    new = {(r[0].isoformat(), r[1]): tuple(r[2:]) for r in con.execute(daily_sql).fetchall()}
    stored = {(r[0].isoformat(), r[1]): (tuple(r[2:5]), r[5]) for r in con.execute(
        "SELECT metric_date, country, sessions, converted_sessions, total_duration_s, loaded_at FROM warehouse_country_daily").fetchall()}
    got = _result(job(spark, tables))
    assert set(got) == set(new) | set(stored)
    for k, (figs, loaded) in got.items():
        if k in new:
            assert figs == new[k]
        else:
            assert figs == stored[k][0] and _canon(loaded, 6) == _canon(stored[k][1], 6)


def test_late_repair_matches_duckdb(spark, tables):
    con = _con(tables)
    con.execute(f"CREATE VIEW new_bronze AS {BRONZE_UPSERT_SQL}")
    con.execute(f"CREATE VIEW changes AS {BRONZE_CHANGE_FEED_SQL}")
    con.execute("CREATE VIEW replaced AS SELECT event_id FROM changes WHERE change = 'update'")
    affected = {r[0].isoformat() for r in con.execute(_session_dates_sql("new_bronze", "changes")).fetchall()}
    affected |= {r[0].isoformat() for r in con.execute(_session_dates_sql("bronze_events", "replaced")).fetchall()}
    fresh = {(r[0].isoformat(), r[1]): tuple(r[2:]) for r in con.execute(_daily_sql("new_bronze")).fetchall()}
    stored = {(r[0].isoformat(), r[1]): (tuple(r[2:5]), r[5]) for r in con.execute(
        "SELECT metric_date, country, sessions, converted_sessions, total_duration_s, loaded_at FROM warehouse_country_daily").fetchall()}
    want_keys = {k for k in stored if k[0] not in affected} | {k for k in fresh if k[0] in affected}
    got = _result(warehouse.gold_late_repair(spark, tables))
    assert set(got) == want_keys
    for k, (figs, loaded) in got.items():
        if k[0] in affected:
            assert figs == fresh[k]
        else:
            assert figs == stored[k][0] and _canon(loaded, 6) == _canon(stored[k][1], 6)
