"""Ordered operations within a group that survive a hot group.

A window partitioned only by a user or session sends every row of that key
to one task; one automated client can hold a large share of all rows. Here
each group is first cut into event-time chunks (an hour by default, cut further
where a group would overfill one, see ``with_chunks``). Rows are ordered
inside ``(group, chunk)``, and a small per-chunk summary (one row per group
and chunk, bounded by the time span rather than the data volume) carries
what crosses chunk borders: the previous chunk's last row, or counts of
earlier session starts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

DEFAULT_CHUNK_SECONDS = 3600
# A (group, chunk) task should hold at most about this many rows.
DEFAULT_TARGET_ROWS = 1_000_000
# More pieces than any chunk has seconds, so that numbers of pieces keep the order of their chunks.
MOST_PIECES = 1 << 31


def with_chunks(
    df: DataFrame,
    keys,
    ts: str,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add ``_chunk``, a time chunk number that increases with ``ts`` within each group.

    Chunks are ``chunk_seconds`` wide. Where a group puts more than ``target_rows`` rows in one (one
    automated client can hold a large share of all rows, and even a quiet one has bursts), that chunk
    is cut where its row count reaches the target, from a histogram of its rows by second. Rows of
    one second stay together. Each chunk that is cut holds more than ``target_rows`` rows, so there
    are at most rows / ``target_rows`` of them and twice as many cuts; that bounded table is
    broadcast, and no row is shuffled to find its chunk.
    """
    keys = [*keys, "_chunk"]
    us = F.unix_micros(F.col(ts))
    second = F.floor(us / 1_000_000)
    d = df.withColumn("_chunk", F.floor(us / (int(chunk_seconds) * 1_000_000)).cast("bigint"))
    full = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > target_rows)
    by_second = _null_safe_join(d, F.broadcast(full), keys, "inner").groupBy(*keys, second.alias("_second")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*keys).orderBy("_second").rowsBetween(Window.unboundedPreceding, -1)
    pieces = by_second.withColumn("_piece", F.floor(F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) / target_rows))
    cuts = pieces.groupBy(*keys, "_piece").agg(F.min("_second").alias("_cut")).groupBy(*keys).agg(F.collect_list("_cut").alias("_cuts"))
    d = _null_safe_join(d, F.broadcast(cuts), keys)
    piece = F.coalesce(F.size(F.filter("_cuts", lambda cut: cut <= second)), F.lit(0))
    return d.withColumn("_chunk", F.col("_chunk") * MOST_PIECES + F.when(F.col("_cuts").isNull(), 0).otherwise(piece)).drop("_cuts")


def _null_safe_join(left: DataFrame, right: DataFrame, cols, how: str = "left") -> DataFrame:
    """Join on ``cols`` treating NULL keys as equal (still an equi-join)."""
    lhs, rhs = left.alias("_lhs"), right.alias("_rhs")
    cond = reduce(lambda a, b: a & b, [F.col(f"_lhs.{c}").eqNullSafe(F.col(f"_rhs.{c}")) for c in cols])
    right_only = [c for c in right.columns if c not in cols]
    return lhs.join(rhs, cond, how).select(
        *[F.col(f"_lhs.{c}") for c in left.columns], *[F.col(f"_rhs.{c}") for c in right_only]
    )


def previous_in_group(
    df: DataFrame,
    keys,
    ts: str,
    tie: str,
    values,
    prefix: str = "prev_",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value on the previous row of
    the same group ordered by ``(ts, tie)``; NULL on the group's first row."""
    keys = list(keys)
    values = list(values)
    order = F.struct(F.col(ts), F.col(tie))
    d = with_chunks(df, keys, ts, chunk_seconds, target_rows)
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts, tie)
    d = d.withColumn("_prev_local", F.lag(F.struct(*values)).over(w))
    summary = d.groupBy(*keys, "_chunk").agg(F.max_by(F.struct(*values), order).alias("_last"))
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    summary = summary.select(*keys, "_chunk", F.lag("_last").over(ws).alias("_prev_chunk"))
    d = _null_safe_join(d, summary, keys + ["_chunk"])
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_chunk"))
    for v in values:
        d = d.withColumn(prefix + v, prev[v])
    return d.drop("_chunk", "_prev_local", "_prev_chunk")


def last_known(df: DataFrame, keys, ts: str, tie: str, value: str, out: str, chunk_seconds: int = DEFAULT_CHUNK_SECONDS, target_rows: int = DEFAULT_TARGET_ROWS) -> DataFrame:
    """Add ``out``: the latest non-NULL ``value`` of the row's group up to and including the row, ordered by ``(ts, tie)``."""
    keys = list(keys)
    d = with_chunks(df, keys, ts, chunk_seconds, target_rows)
    so_far = Window.partitionBy(*keys, "_chunk").orderBy(ts, tie).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn(out, F.last(value, ignorenulls=True).over(so_far))
    latest = F.max_by(value, F.struct(ts, tie)).alias("_latest")
    known = d.where(F.col(value).isNotNull()).groupBy(*keys, "_chunk").agg(latest)
    chunks = _null_safe_join(d.select(*keys, "_chunk").distinct(), known, [*keys, "_chunk"])
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = chunks.select(*keys, "_chunk", F.last("_latest", ignorenulls=True).over(earlier).alias("_before")).where(F.col("_before").isNotNull())
    return _null_safe_join(d, before, [*keys, "_chunk"]).withColumn(out, F.coalesce(out, "_before")).drop("_chunk", "_before")


def gap_sessions(
    df: DataFrame,
    keys,
    ts: str,
    tie: str,
    gap_seconds: int,
    out: str = "session_seq",
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
    target_rows: int = DEFAULT_TARGET_ROWS,
) -> DataFrame:
    """Number inactivity sessions 1, 2, ... per group in ``(ts, tie)`` order.

    A new session starts at a group's first row and wherever the gap to the
    previous row is strictly greater than ``gap_seconds``; rows with equal
    times are never split.
    """
    keys = list(keys)
    gap_us = F.lit(int(gap_seconds) * 1_000_000)
    d = with_chunks(df, keys, ts, chunk_seconds, target_rows).withColumn("_us", F.unix_micros(F.col(ts)))
    w = Window.partitionBy(*keys, "_chunk").orderBy(ts, tie)
    prev_us = F.lag("_us").over(w)
    d = d.withColumn("_break", F.when(prev_us.isNotNull() & ((F.col("_us") - prev_us) > gap_us), 1).otherwise(0))
    d = d.withColumn("_local", F.sum("_break").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = d.groupBy(*keys, "_chunk").agg(
        F.min("_us").alias("_first_us"), F.max("_us").alias("_last_us"), F.sum("_break").alias("_inner")
    )
    ws = Window.partitionBy(*keys).orderBy("_chunk")
    prev_last = F.lag("_last_us").over(ws)
    summary = summary.withColumn(
        "_opens", F.when(prev_last.isNull() | ((F.col("_first_us") - prev_last) > gap_us), 1).otherwise(0)
    )
    summary = summary.withColumn(
        "_before",
        F.coalesce(
            F.sum(F.col("_opens") + F.col("_inner")).over(ws.rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select(*keys, "_chunk", "_opens", "_before")
    d = _null_safe_join(d, summary, keys + ["_chunk"])
    d = d.withColumn(out, (F.col("_before") + F.col("_opens") + F.col("_local")).cast("int"))
    return d.drop("_chunk", "_us", "_break", "_local", "_opens", "_before")


def running_total(
    df: DataFrame, order: str, value: str, out: str, block_size: int
) -> DataFrame:
    """Running sum of ``value`` ordered by the integer column ``order``,
    computed in two levels (per block, then within blocks) so no single task
    sees every row."""
    d = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)).cast("bigint"))
    blocks = d.groupBy("_block").agg(F.sum(value).alias("_block_sum"))
    wb = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.coalesce(F.sum("_block_sum").over(wb), F.lit(0)).alias("_offset"))
    d = d.join(blocks, "_block", "left")
    w = Window.partitionBy("_block").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return d.withColumn(out, (F.col("_offset") + F.sum(value).over(w)).cast("bigint")).drop("_block", "_offset")


def gap_session_segments(
    df: DataFrame,
    keys,
    ts: str,
    tie: str,
    gap_seconds: int,
    measures,
    chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
) -> DataFrame:
    """Inactivity-session pieces from a single pass over the rows.

    Time is cut into slots that span at most ``gap_seconds`` (or ``chunk_seconds``, if that is
    less), so the rows that a group has in one slot always belong to the same session and
    ``measures`` (aggregate columns) can summarise them unordered. Each input split adds up its
    own rows first, so a hot group costs no task more than its slots. A window over the slots of a
    group, ordered in time, marks where a session starts (the first slot, or a gap larger than
    ``gap_seconds`` to the previous slot's last row) and numbers the sessions in ``session_seq``.
    Callers merge the segments of a session with a second aggregation. Segments carry
    ``_seg_start``/``_seg_end`` (first and last time) and ``_seg_first`` (the first row's
    ``(ts, tie)``).
    """
    keys = list(keys)
    gap_us = int(gap_seconds) * 1_000_000
    us = F.unix_micros(F.col(ts))
    # Rows exactly one gap apart still share a session, hence the extra microsecond.
    slot = us - F.pmod(us, F.lit(min(gap_us + 1, int(chunk_seconds) * 1_000_000)))
    segs = df.groupBy(*keys, slot.alias("_slot")).agg(
        F.min(ts).alias("_seg_start"),
        F.max(ts).alias("_seg_end"),
        F.min(F.struct(F.col(ts), F.col(tie))).alias("_seg_first"),
        *measures,
    )
    ws = Window.partitionBy(*keys).orderBy("_slot")
    gap = F.unix_micros("_seg_start") - F.unix_micros(F.lag("_seg_end").over(ws))
    segs = segs.withColumn("_opens", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
    segs = segs.withColumn(
        "session_seq", F.sum("_opens").over(ws.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return segs.drop("_slot", "_opens")
