"""Jobs over the corpus tables: each applies one operator to its whole table."""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from shoptrail.llm.backoff import score_texts
from shoptrail.llm.bpe import bpe_functions
from shoptrail.llm.inner_products import top_products
from shoptrail.llm.languages import language_function, learn_profiles
from shoptrail.llm.line_rules import check_documents
from shoptrail.llm.near_duplicates import find_duplicates
from shoptrail.llm.secrets import RULES, scan_documents
from shoptrail.llm.site_quality import score_quality
from shoptrail.llm.tables import add_group_value, fold, read_table, store
from shoptrail.llm.toxicity import score_toxicity
from shoptrail.llm.vector_codes import compress_vectors
from shoptrail.llm.warc import assemble_captures, capture_id_of, read_archives, write_archives
from shoptrail.session import new_work_dir


@F.arrow_udf(StringType())
def _ids_sha256(rows: pa.Array) -> pa.Array:
    return pa.array([hashlib.sha256(r.values.to_numpy(zero_copy_only=False).astype("<u4").tobytes()).hexdigest() for r in rows], pa.string())


def bpe_round_trip(spark: SparkSession, tables: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text show whether both are right."""
    encode, decode = bpe_functions(spark, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = read_table(spark, tables, "documents").select("doc_id", encode("text").alias("ids"))
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _ids_sha256("ids").alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def line_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition figures of every document and whether it passes the quality rules."""
    checked = check_documents(read_table(spark, tables, "documents"), keep=["doc_id"])
    return checked.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds passwords, access keys and other secrets, starting from an empty ledger."""
    found = scan_documents(read_table(spark, tables, "documents"), new_work_dir(spark, "secret-ledger"), keep=["doc_id"])
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda x: F.concat_ws(":", F.get(kinds, x["place"]), x["start"], x["end"])), ","
    )
    count = lambda place: F.size(F.filter("findings", lambda x: x["place"] == place)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("findings", lambda x: x["place"] < 3)), 256).alias("base_sha256"),
        written(F.col("findings")).alias("spans"),
    )


def text_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Log10 probability of every document under a model of four fifths of them, beside that from single words."""
    docs = read_table(spark, tables, "documents").withColumn("train", fold(F.col("doc_id"), 5) != 1)
    scored = score_texts(docs, "train")
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates of every document, named by the smallest id in it."""
    return find_duplicates(read_table(spark, tables, "documents"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five rows with the largest inner product for every fiftieth embedding, exactly, on components in steps of 1/256."""
    vectors = read_table(spark, tables, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(x.cast("double") * 256).cast("double"))).alias("steps")
    )
    found = top_products(vectors, F.col("vec_id") % 50 == 0, 5, "steps", "vec_id")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("score").cast("long").alias("score"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How toxic every document is, learned from four fifths of the labelled ones."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    score = score_toxicity(docs, labels.where(fold(F.col("doc_id"), 5) != 0))
    scored = docs.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = read_table(spark, tables, "documents")
    held_out = fold(F.col("doc_id"), 3) == 1
    identify = language_function(spark, learn_profiles(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), identify("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document from its form and from grades of its source and of its language there; learned from four fifths of the labels."""
    docs, labels = read_table(spark, tables, "documents"), read_table(spark, tables, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    scored = score_quality(docs, labels.where(~held_out), "source", "lang", keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "text_score", "host_rate", "path_rate", "score", (F.col("score") >= 0.5).alias("kept"))


def site_page_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How good each page that mentions the shop is, from its text and from graders' judgements of pages on the same site.

    ``host`` is in lower case, without user and port; ``path`` is the page's first path segment. Both
    are null unless the address begins with http:// or https://.
    """
    start = r"\A(?i:https?)://"
    on_web = F.col("url").rlike(start)
    host = F.regexp_replace(F.regexp_replace(F.regexp_extract("url", start + "([^/?#]*)", 1), r"\A(?s:.*)@", ""), r":[0-9]+\z", "")
    path = F.regexp_extract("url", start + "[^/?#]*(/[^/?#]*)", 1)
    pages = read_table(spark, tables, "site_documents").select(
        "doc_id", "text", F.when(on_web, F.lower(host)).alias("host"), F.when(on_web, F.when(path == "", "/").otherwise(path)).alias("path")
    )
    scored = score_quality(pages, read_table(spark, tables, "site_labels"), "host", "path", keep=["doc_id", "host", "path"])
    return scored.select("doc_id", "host", "path", F.col("score").alias("quality"))


def page_captures(spark: SparkSession, tables: str) -> DataFrame:
    """Write every page into web archives, read them back and return what the archives say of each page."""
    archives = new_work_dir(spark, "archives")
    pages = read_table(spark, tables, "pages")
    write_archives(
        pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload"), F.create_map(F.lit("page-id"), F.col("page_id").cast("string")).alias("details")),
        archives,
    )
    # A revisit holds no payload, but its header says how long the payload was and what its digest is.
    revisit = F.col("type") == "revisit"
    records = read_archives(spark, archives).select(
        "record_id", "type", "url", "date", "concurrent_to", "refers_to", "fields",
        F.when(revisit, F.col("fields")["content-length"].cast("long")).otherwise(F.octet_length("payload")).alias("payload_bytes"),
        F.when(revisit, F.regexp_replace("digest", "^sha256:", "")).otherwise(F.sha2("payload", 256)).alias("payload_digest"),
    )
    captures = assemble_captures(store(records, "archive-records"))
    return captures.select(
        F.get("metadata", F.lit(0))["fields"]["page-id"].cast("long").alias("page_id"),
        "response.payload_bytes", "response.payload_digest", F.col("response.type").alias("record_type"),
        capture_id_of(F.col("response.refers_to")).cast("long").alias("refers_to"),
        "url",
    )


def vector_codes(spark: SparkSession, tables: str) -> DataFrame:
    """Eight-part codes of all embeddings in steps of 1/4096, and how much each code and each label loses."""
    rows = read_table(spark, tables, "embeddings").select("vec_id", "label", "embedding")
    coded, books = compress_vectors(rows, "embedding", "vec_id", scale=4096)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    summed = add_group_value(store(coded, "vector-codes"), "label", F.sum, "error", "label_error", "vec_id")
    return summed.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
