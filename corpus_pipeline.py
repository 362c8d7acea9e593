"""The corpus pipeline: from raw documents to token ids.

Five stages, each working on all that the one before it kept. Every stage's result is written
to the shared checkpoint folder and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoptrail.llm import stages
from shoptrail.llm.tables import read_table, store

STAGES = [
    ("quality rules", stages.apply_quality_rules),
    ("near duplicates", stages.drop_near_duplicates),
    ("secrets", stages.mask_found_secrets),
    ("source mix", stages.repeat_by_source),
    ("token ids", stages.encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
