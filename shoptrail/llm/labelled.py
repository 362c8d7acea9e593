"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.tables import store


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, text: str, doc_id: str, most: int) -> DataFrame:
    """``text, label`` of about ``most`` labelled documents at most, chosen by a hash of their ids.

    An id with several labels has the largest. Null ids and null labels are left out.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull())
    share = most / max(most, known.count())
    chosen = (
        known.where(F.pmod(F.xxhash64(F.lit("sample"), doc_id), F.lit(1 << 30)) < share * (1 << 30))
        .groupBy(F.col(doc_id).alias("_id")).agg(F.max(label).cast("double").alias("_label"))
    )
    # The sample's size is bounded, so it can go to every executor.
    joined = docs.join(F.broadcast(chosen), docs[doc_id] == F.col("_id"))
    return store(joined.select(F.coalesce(docs[text], F.lit("")).alias("text"), F.col("_label").alias("label")), "labelled")
