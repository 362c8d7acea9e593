"""Which marketing campaign brought a buyer to the shop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from shoptrail.operators.sequences import DEFAULT_CHUNK_SECONDS, last_known

SOURCE_FIELD = "utm_source="


def campaign_of(page_url: Column) -> Column:
    """The first ``utm_source`` in an address's query string as sent; NULL if there is none or it is empty."""
    query = F.regexp_extract(page_url, r"\A[^?]*\?([^#]*)", 1)
    named = F.get(F.filter(F.split(query, "&"), lambda part: part.startswith(SOURCE_FIELD)), F.lit(0))
    return F.nullif(F.substring(named, F.lit(len(SOURCE_FIELD) + 1), F.length(named)), F.lit(""))


def attribute_purchases(silver: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Per campaign: its events, their users, and the purchases and buyers credited to it.

    A purchase goes to the campaign that its user last came by, however long before. Purchases of
    users who never came by one before have a row without a campaign.
    """
    events = silver.select("user_id", "event_id", "event_ts", "action", campaign_of(F.col("page_url")).alias("campaign"))
    came = events.where(F.col("campaign").isNotNull()).groupBy("campaign").agg(F.count(F.lit(1)).alias("touches"), F.count_distinct("user_id").alias("visitors"))
    # Other events neither name a campaign nor need one.
    needed = events.where(F.col("campaign").isNotNull() | (F.col("action") == "purchase"))
    credited = last_known(needed, ["user_id"], "event_ts", "event_id", "campaign", "credited", chunk_seconds).where(F.col("action") == "purchase")
    bought = credited.groupBy(F.col("credited").alias("campaign")).agg(F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("purchasers"))
    both = came.unionByName(bought, allowMissingColumns=True)
    return both.groupBy("campaign").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("touches", "visitors", "purchases", "purchasers")])
