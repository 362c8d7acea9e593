"""IPv4 range lookup: add country and city to events.

Spark has no range join; a bare BETWEEN becomes a nested-loop join. Each
location range is therefore cut into the /16 blocks it touches, which gives
an equality key (the address's top 16 bits) plus a BETWEEN check on the
matching block. Ranges never overlap, so at most one range matches and the
left join neither drops nor multiplies events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shoptrail.functions.ip import ipv4_number
from shoptrail.schemas import UNKNOWN

# Broadcast the exploded ranges only below this many rows (checked by count).
DEFAULT_MAX_BROADCAST_ROWS = 2_000_000


def range_blocks(ranges: DataFrame) -> DataFrame:
    """One row per (range, /16 block it covers)."""
    return ranges.select(
        F.explode(
            F.sequence(F.shiftright(F.col("ip_start"), 16), F.shiftright(F.col("ip_end"), 16))
        ).alias("_block"),
        F.col("ip_start").alias("_ip_start"),
        F.col("ip_end").alias("_ip_end"),
        F.col("country").alias("_country"),
        F.col("city").alias("_city"),
    )


def enrich_geo(
    events: DataFrame,
    ranges: DataFrame,
    address_col: str = "ip_address",
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left range lookup adding ``ip_number``, ``country`` and ``city``.

    A missing, malformed, IPv6 or unmatched address, or a range with a NULL
    name, gives 'unknown'. The blocks table is broadcast when its row count is
    within ``max_broadcast_rows``; otherwise both sides shuffle on the block
    key and adaptive execution splits a hot block.
    """
    blocks = range_blocks(ranges)
    if blocks.count() <= max_broadcast_rows:
        blocks = F.broadcast(blocks)
    ev = events.withColumn("ip_number", ipv4_number(F.col(address_col))).withColumn(
        "_ev_block", F.shiftright(F.col("ip_number"), 16)
    )
    cond = (
        (F.col("_ev_block") == F.col("_block"))
        & (F.col("ip_number") >= F.col("_ip_start"))
        & (F.col("ip_number") <= F.col("_ip_end"))
    )
    joined = ev.join(blocks, cond, "left")
    return joined.withColumn("country", F.coalesce(F.col("_country"), F.lit(UNKNOWN))).withColumn(
        "city", F.coalesce(F.col("_city"), F.lit(UNKNOWN))
    ).drop("_ev_block", "_block", "_ip_start", "_ip_end", "_country", "_city")
