"""Repaired sessions and rolling user counts against DuckDB over the whole tables."""

import datetime as dt

import duckdb
import pytest

from shoptrail.plans import pipeline, warehouse
from shoptrail.plans.bronze import BRONZE_UPSERT_SQL
from shoptrail.plans.gold import INFERRED_SESSION_SUMMARY_SQL
from shoptrail.plans.silver import SILVER_ENRICHED_EVENTS_SQL
from tests.compare import TABLES, spark_rows, rows_of


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def run(tables_dir, sql, upserted):
    """Rows of ``sql`` over the stored events or, if ``upserted``, over those that the topic leaves."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    if upserted:
        con.execute(f"CREATE TABLE new_bronze AS {BRONZE_UPSERT_SQL}")
        con.execute("CREATE OR REPLACE VIEW bronze_events AS SELECT * FROM new_bronze")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def test_repair_gives_exactly_the_difference(spark, tables):
    got = warehouse.inferred_session_repair(spark, tables)
    columns = got.columns[:-1]
    before, after = (rows_of(run(tables, INFERRED_SESSION_SUMMARY_SQL, new), columns) for new in (False, True))
    changes = spark_rows(got)
    assert {k[:-1] for k in changes if k[-1] == "removed"} == set(before) - set(after)
    assert {k[:-1] for k in changes if k[-1] == "added"} == set(after) - set(before) and max(changes.values()) == 1


def test_rolling_users_are_close_to_exact_counts(spark, tables):
    seen = {(r["event_date"], c, r["user_id"]) for r in run(tables, SILVER_ENRICHED_EVENTS_SQL, True) for c in (r["country"], None)}
    last, want = max(d for d, _, _ in seen), {}
    for day, country, user in seen:
        for age in range(28):
            if day + dt.timedelta(age) <= last:
                users = want.setdefault((day + dt.timedelta(age), country), {1: set(), 7: set(), 28: set()})
                for n in users:
                    if age < n:
                        users[n].add(user)
    got = {(r.metric_date, r.country): {1: r.users_1d, 7: r.users_7d, 28: r.users_28d} for r in pipeline.rolling_active_users(spark, tables).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k][n] - len(want[k][n])) <= 0.05 * len(want[k][n]) for k in want for n in want[k])
