"""Gold metrics over sessions and silver events.

Counts and sums are always returned beside a rate, so results can be
re-aggregated; a rate with a zero denominator is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shoptrail.functions.text import page_path
from shoptrail.operators.sequences import (
    DEFAULT_CHUNK_SECONDS,
    DEFAULT_TARGET_ROWS,
    running_total,
    with_chunks,
)
from shoptrail.operators.sessions import DECLARED_KEY, summarize_sessions

FUNNEL_STEPS = ["view", "add_to_cart", "purchase"]


def ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def conversion_rate(sessions: DataFrame, by) -> DataFrame:
    """Converted sessions / all sessions per group, with total and mean duration."""
    agg = sessions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("converted")).alias("converted_sessions"),
        F.sum("duration_s").alias("total_duration_s"),
    )
    return agg.select(
        *by,
        "sessions",
        "converted_sessions",
        ratio(F.col("converted_sessions"), F.col("sessions")).alias("conversion_rate"),
        "total_duration_s",
        ratio(F.col("total_duration_s"), F.col("sessions")).alias("avg_duration_s"),
    )


def session_duration(sessions: DataFrame, by) -> DataFrame:
    """Count, total, mean, shortest and longest session duration per group."""
    agg = sessions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("duration_s").alias("total_duration_s"),
        F.min("duration_s").alias("min_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
    )
    return agg.select(
        *by,
        "sessions",
        "total_duration_s",
        ratio(F.col("total_duration_s"), F.col("sessions")).alias("avg_duration_s"),
        "min_duration_s",
        "max_duration_s",
    )


def duration_percentiles(sessions: DataFrame, by, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate duration quantiles per group with bounded memory per group.

    ``percentile_approx`` keeps a fixed-size summary per group, so a hot
    country costs no more memory than a small one; its rank error is at most
    count / ``accuracy``.
    """
    names = [f"p{int(round(q * 100))}_s" for q in quantiles]
    agg = sessions.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("duration_s", list(quantiles), accuracy).alias("_q"),
    )
    return agg.select(*by, "sessions", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def flag_rate(sessions: DataFrame, by, flag: str, count_name: str, rate_name: str) -> DataFrame:
    """Sessions, sessions with ``flag`` set, and their share, per group."""
    agg = sessions.groupBy(*by).agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col(flag)).alias(count_name))
    return agg.select(*by, "sessions", count_name, ratio(F.col(count_name), F.col("sessions")).alias(rate_name))


def cart_abandonment(sessions: DataFrame, by) -> DataFrame:
    """Of sessions with a cart add, the share with no purchase at all."""
    carts = sessions.where(F.col("has_cart"))
    agg = carts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("cart_sessions"), F.count_if(~F.col("converted")).alias("abandoned_sessions")
    )
    return agg.select(
        *by,
        "cart_sessions",
        "abandoned_sessions",
        ratio(F.col("abandoned_sessions"), F.col("cart_sessions")).alias("abandonment_rate"),
    )


def funnel_reach(
    events: DataFrame,
    steps=None,
    key=None,
    carry=("country",),
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """For each session, the time it reached each of three ordered steps
    (NULL if never), plus ``carry`` columns of its first event.

    Step k is reached at the earliest event of its action at or after step
    k-1's time. The events are read once: inside each (session, event-time
    chunk) a window finds, for every step a session may already have reached
    before the chunk, the earliest times of the following steps; a small
    fold over the chunk summaries (one row per session and chunk) then
    chains the chunks in time order. No session is ever ordered as a whole,
    so one very long session costs no more than its chunks.
    """
    steps = list(steps or FUNNEL_STEPS)
    if len(steps) != 3:
        raise ValueError("funnel_reach takes exactly three ordered steps")
    key = list(key or DECLARED_KEY)
    a1, a2, a3 = steps
    ts, act = F.col("event_ts"), F.col("action")
    e = with_chunks(events, key, "event_ts", chunk_seconds, target_rows)
    part = Window.partitionBy(*key, "_chunk")
    e = e.withColumn("_v", F.min(F.when(act == a1, ts)).over(part)).withColumn(
        "_a", F.min(F.when(act == a2, ts)).over(part)
    )
    e = e.withColumn("_a_after_v", F.min(F.when((act == a2) & (ts >= F.col("_v")), ts)).over(part))
    order = F.struct("event_ts", "event_id")
    chunks = e.groupBy(*key, "_chunk").agg(
        F.min(F.when(act == a1, ts)).alias("f01"),
        F.min(F.when((act == a2) & (ts >= F.col("_v")), ts)).alias("f02"),
        F.min(F.when((act == a3) & (ts >= F.col("_a_after_v")), ts)).alias("f03"),
        F.min(F.when(act == a2, ts)).alias("f12"),
        F.min(F.when((act == a3) & (ts >= F.col("_a")), ts)).alias("f13"),
        F.min(F.when(act == a3, ts)).alias("f23"),
        *[F.min_by(F.col(c), order).alias(f"_first_{c}") for c in carry],
    )
    chunk = F.col("_chunk")
    # One window pass over the chunk summaries (rows per session = chunks it spans):
    # c1 is the chunk where step 1 is reached, c2 the later chunk reaching step 2.
    per_session = Window.partitionBy(*key)
    c = chunks.withColumn("_c1", F.min(F.when(F.col("f01").isNotNull(), chunk)).over(per_session))
    c = c.withColumn("_c2", F.min(F.when((chunk > F.col("_c1")) & F.col("f12").isNotNull(), chunk)).over(per_session))
    r = c.groupBy(*key).agg(
        *[F.min_by(F.col(f"_first_{col}"), chunk).alias(col) for col in carry],
        F.max(F.when(chunk == F.col("_c1"), F.col("f01"))).alias("step1_ts"),
        F.max(F.when(chunk == F.col("_c1"), F.col("f02"))).alias("_t2_same"),
        F.max(F.when(chunk == F.col("_c1"), F.col("f03"))).alias("_t3_same"),
        F.min(F.when(chunk > F.col("_c1"), F.col("f23"))).alias("_t3_after_c1"),
        F.max(F.when(chunk == F.col("_c2"), F.col("f12"))).alias("_t2_later"),
        F.max(F.when(chunk == F.col("_c2"), F.col("f13"))).alias("_t3_at_c2"),
        F.min(F.when(chunk > F.col("_c2"), F.col("f23"))).alias("_t3_after_c2"),
    )
    same = F.col("_t2_same").isNotNull()
    step2 = F.when(F.col("step1_ts").isNull(), F.lit(None)).when(same, F.col("_t2_same")).otherwise(F.col("_t2_later"))
    step3 = F.when(step2.isNull(), F.lit(None)).when(
        same, F.coalesce(F.col("_t3_same"), F.col("_t3_after_c1"))
    ).otherwise(F.coalesce(F.col("_t3_at_c2"), F.col("_t3_after_c2")))
    return r.select(
        *key, *carry, "step1_ts", step2.cast("timestamp").alias("step2_ts"), step3.cast("timestamp").alias("step3_ts")
    )


def funnel_counts(reach: DataFrame, by=(), steps=None) -> DataFrame:
    """Sessions reaching each step per group; every (group, step) appears, zeros included."""
    steps = steps or FUNNEL_STEPS
    by = list(by)
    counts = reach.groupBy(*by).agg(
        *[F.count(F.col(f"step{i}_ts")).alias(f"_n{i}") for i in range(1, len(steps) + 1)]
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(i).alias("step"), F.lit(a).alias("action"), F.col(f"_n{i}").alias("sessions"))
                for i, a in enumerate(steps, start=1)
            ]
        )
    ).alias("_s")
    return counts.select(*by, stacked).select(
        *by, "_s.step", "_s.action", F.col("_s.sessions").cast("bigint").alias("sessions")
    )


def traffic_rollup(events: DataFrame, dims, names=None) -> DataFrame:
    """Events, distinct users and distinct sessions by ``dims`` with subtotals
    down the hierarchy and a grand total; ``level`` counts the rolled-up dims."""
    names = list(names or dims)
    cols = [d if isinstance(d, Column) else F.col(d) for d in dims]
    e = events.select(*[c.alias(n) for c, n in zip(cols, names)], "user_id", "session_id")
    level = sum((F.grouping(n) for n in names), F.lit(0))
    agg = e.rollup(*names).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("user_id").alias("users"),
        F.count_distinct(F.struct("user_id", "session_id")).alias("sessions"),
        level.cast("int").alias("level"),
    )
    return agg.select("level", *names, "events", "users", "sessions")


def length_histogram(sessions: DataFrame) -> DataFrame:
    """Sessions by event count in doubling buckets [2^k, 2^(k+1) - 1]."""
    # log2 may land a hair off at exact powers of two; correct by one step either way.
    guess = F.expr("shiftleft(1L, cast(floor(log2(events)) as int))")
    low = F.when(guess * 2 <= F.col("events"), guess * 2).when(guess > F.col("events"), guess / 2).otherwise(guess)
    low = low.cast("bigint")
    b = sessions.withColumn("bucket_low", low)
    agg = b.groupBy("bucket_low").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("converted")).alias("converted_sessions")
    )
    return agg.select("bucket_low", (F.col("bucket_low") * 2 - 1).alias("bucket_high"), "sessions", "converted_sessions")


def open_sessions_per_minute(sessions: DataFrame, block_minutes: int = 1440) -> DataFrame:
    """Sessions open in each whole UTC minute between the first start and the last end.

    A session is +1 from its start minute and -1 after its end minute; the
    per-minute deltas are summed over a dense minute grid with a two-level
    running total. The grid is generated from the deltas' first and last
    minute inside the plan, so nothing returns to the driver; its size is
    the number of minutes spanned. Work grows with sessions plus minutes
    spanned, never with session length times sessions.
    """
    start_min = F.floor(F.unix_seconds("session_start") / 60).cast("bigint")
    end_min = F.floor(F.unix_seconds("session_end") / 60).cast("bigint")
    deltas = sessions.select(F.explode(F.array(
        F.struct(start_min.alias("m"), F.lit(1).alias("d")),
        F.struct((end_min + 1).alias("m"), F.lit(-1).alias("d")),
    )).alias("x")).groupBy(F.col("x.m").alias("m")).agg(F.sum("x.d").alias("delta"))
    # The last delta minute is one past the last end, so the grid stops before it.
    # Days first, then their minutes: a stray date far away makes no single huge array.
    day = F.lit(24 * 60)
    days = deltas.agg(F.min("m").alias("lo"), F.max("m").alias("hi")).select(
        "lo", "hi", F.explode(F.sequence(F.floor(F.col("lo") / day), F.floor((F.col("hi") - 1) / day))).alias("day")
    )
    grid = days.repartition("day").select(
        F.explode(F.sequence(F.greatest("lo", F.col("day") * day), F.least(F.col("hi") - 1, F.col("day") * day + day - 1))).alias("m")
    )
    g = grid.join(deltas, "m", "left").fillna(0, ["delta"])
    g = running_total(g, "m", "delta", "open_sessions", block_minutes)
    return g.select(F.timestamp_seconds(F.col("m") * 60).alias("minute_start"), "open_sessions")


def cohort_retention(events: DataFrame) -> DataFrame:
    """Users first seen on a day (cohort) and how many are active d days later."""
    active = events.select("user_id", "event_date").distinct()
    cohort = active.groupBy("user_id").agg(F.min("event_date").alias("cohort_date"))
    a = active.join(cohort, "user_id").withColumn(
        "day_offset", F.datediff(F.col("event_date"), F.col("cohort_date")).cast("int")
    )
    counts = a.groupBy("cohort_date", "day_offset").agg(F.count(F.lit(1)).alias("active_users"))
    sizes = cohort.groupBy("cohort_date").agg(F.count(F.lit(1)).alias("cohort_users"))
    return counts.join(sizes, "cohort_date").select("cohort_date", "day_offset", "cohort_users", "active_users")


def page_transitions(
    events: DataFrame,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """(from_page, to_page) counts between consecutive events of a declared
    session in (event_ts, event_id) order, with the sessions showing each.

    Transitions inside a (session, chunk) come from a window ``lag``; the one
    transition across each chunk border comes from the chunk summaries (first
    and last page per chunk). No row is joined back, and the shuffle under the
    window is shared by both branches.
    """
    key = list(DECLARED_KEY)
    e = events.withColumn("page", page_path(F.col("page_url")))
    d = with_chunks(e, key, "event_ts", chunk_seconds, target_rows)
    w = Window.partitionBy(*key, "_chunk").orderBy("event_ts", "event_id")
    d = d.withColumn("_prev", F.lag(F.struct("page")).over(w))
    inside = d.where(F.col("_prev").isNotNull()).select(
        *key, F.col("_prev.page").alias("from_page"), F.col("page").alias("to_page")
    )
    order = F.struct("event_ts", "event_id")
    chunks = d.groupBy(*key, "_chunk").agg(
        F.min_by(F.col("page"), order).alias("_first_page"), F.max_by(F.col("page"), order).alias("_last_page")
    )
    before = F.lag(F.struct(F.col("_last_page").alias("page"))).over(Window.partitionBy(*key).orderBy("_chunk"))
    borders = chunks.withColumn("_before", before).where(F.col("_before").isNotNull()).select(
        *key, F.col("_before.page").alias("from_page"), F.col("_first_page").alias("to_page")
    )
    return inside.unionByName(borders).groupBy("from_page", "to_page").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct(F.struct(*key)).alias("sessions"),
    )


def entry_exit_pages(events: DataFrame) -> DataFrame:
    """Per page: sessions visiting it, sessions entering and leaving on it, and the exit rate.

    Entry and exit pages come from the session summary (first and last event
    by (event_ts, event_id)), so no session is ordered as a whole.
    """
    e = events.withColumn("page", page_path(F.col("page_url")))
    sessions = summarize_sessions(e, extra_first=["page"], extra_last=["page"])
    entries = sessions.groupBy(F.col("page").alias("_entry_page")).agg(F.count(F.lit(1)).alias("entry_sessions"))
    exits = sessions.groupBy(F.col("last_page").alias("_exit_page")).agg(F.count(F.lit(1)).alias("exit_sessions"))
    visits = e.groupBy("page").agg(F.count_distinct(F.struct("user_id", "session_id")).alias("sessions"))
    # A missing URL is a page of its own, so NULL keys must match.
    out = visits.join(entries, visits.page.eqNullSafe(entries._entry_page), "left").join(
        exits, visits.page.eqNullSafe(exits._exit_page), "left"
    )
    return out.select(
        "page",
        "sessions",
        F.coalesce(F.col("entry_sessions"), F.lit(0)).alias("entry_sessions"),
        F.coalesce(F.col("exit_sessions"), F.lit(0)).alias("exit_sessions"),
        ratio(F.coalesce(F.col("exit_sessions"), F.lit(0)), F.col("sessions")).alias("exit_rate"),
    )


def top_users(events: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` users with most events (ties by user_id), a report of hot keys."""
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(F.col("action") == "purchase").alias("purchases"),
    )
    top = per_user.orderBy(F.col("events").desc(), F.col("user_id").asc()).limit(n)
    w = Window.orderBy(F.col("events").desc(), F.col("user_id").asc())
    return top.select(F.row_number().over(w).alias("rank"), "user_id", "events", "sessions", "purchases")
