"""Stages of the corpus pipeline: each takes the documents that are left and returns them in the same columns.

The last one adds ``ids``. No stage reads other tables; ``tables`` names their folder for stages that do.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.bpe import bpe_functions
from shoptrail.llm.line_rules import clean_documents
from shoptrail.llm.mixing import mix_sources
from shoptrail.llm.near_duplicates import drop_duplicates
from shoptrail.llm.secrets import mask_secrets
from shoptrail.session import new_work_dir


def _recount(docs: DataFrame) -> DataFrame:
    """Bring the stored text length in line with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def apply_quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return _recount(clean_documents(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return drop_duplicates(docs)


def mask_found_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Replace secrets inside the texts by a mask."""
    return _recount(mask_secrets(docs, new_work_dir(spark, "secret-ledger")))


def repeat_by_source(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep, drop or repeat each document as often as the mix takes its words.

    The mix may take a part of a document; whole documents then stand for their parts, rounded
    up or down by a hash so that each source's words come near its target.
    """
    taken = mix_sources(docs, keep=docs.columns)
    rounded = F.floor(F.col("taken") / F.greatest("size", F.lit(1)) + F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) / float(1 << 20))
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), rounded.cast("int")))).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add the token ids of every text."""
    encode, _ = bpe_functions(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return docs.withColumn("ids", encode("text"))
