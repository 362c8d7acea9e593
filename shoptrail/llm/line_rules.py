"""Quality rules: repetition inside a document, and lines that a host repeats across documents.

A line that stands in many different documents of one host is boilerplate: navigation,
licence text, a page footer. Such lines are removed, and a document that consists mostly of
them is rejected. Copies of one document don't make its lines boilerplate: documents with the
same set of lines count once.

A null text counts as empty. Documents whose host is null form a host of their own. A
document without words fails the basic rules. Equal rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.tables import SPACES, store

#: A document has at least so many words, at most this share of them in repeated three-word windows.
LEAST_WORDS, MOST_REPEATED = 50, 0.5
#: A line is boilerplate in more than this share of a host's documents, and in more than so many of them.
LINE_SHARE, LINE_DOCUMENTS = 0.05, 20
#: A line of at least so many words is also boilerplate in more than so many documents, however large the host.
LONG_LINE, MANY_DOCUMENTS = 6, 1_000
#: A document is depleted if less than this share of its words is left.
LEAST_LEFT = 0.3
SYMBOLS = "#*$%&|<>"


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def split_words(text: Column) -> Column:
    return F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found at least twice."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        same = lambda all_, i, h: F.coalesce(F.get(all_, i)["h"] == h, F.lit(False))
        twice = _once(placed, lambda p: F.filter(p, lambda x, i: same(p, i - 1, x["h"]) | same(p, i + 1, x["h"])))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["at"])),
            F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
            lambda so_far, at: F.struct(at.alias("last"), (so_far["n"] + F.least(F.lit(3), at - so_far["last"])).alias("n")),
            lambda done: done["n"],
        )

    windows = _once(
        words,
        lambda w: F.transform(
            F.slice(w, F.lit(1), F.greatest(F.size(w) - 2, F.lit(0))),
            lambda first, i: F.xxhash64(first, F.get(w, i + 1), F.get(w, i + 2)),
        ),
    )
    return _once(windows, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(F.lit(0)))


def line_hash(line: Column) -> Column:
    """Hash of a line without regard to case and to the amount of white space."""
    return F.xxhash64(F.regexp_replace(F.trim(F.lower(F.translate(line, SPACES, " " * len(SPACES)))), " +", " "))


def _lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)


def measure(docs: DataFrame, text: str, host: str, keep: list[str]) -> DataFrame:
    """Figures of each document and its line hashes; ``host_id`` and ``content`` tell equal documents of a host."""
    whole = F.coalesce(F.col(text), F.lit(""))
    read = docs.select(
        *keep,
        F.xxhash64(host).alias("host_id"),
        F.md5(whole).alias("content"),
        split_words(whole).alias("words"),
        _lines(whole).alias("kept_lines"),
        F.length(F.translate(whole, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    return read.select(
        *keep, "host_id", "content", "word_chars", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        (F.size("kept_lines") - F.size(F.array_distinct("kept_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.transform("kept_lines", lambda x: F.struct(line_hash(x).alias("hash"), F.size(split_words(x)).alias("words"))).alias("lines"),
    ).withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")))


def boilerplate(measured: DataFrame) -> DataFrame:
    """``host_id, hash`` of the lines above the limits."""
    # Lines with the same hash have the same number of words.
    own = measured.select("host_id", F.array_sort(F.array_distinct("lines")).alias("lines")).select("host_id", "lines", F.xxhash64("lines").alias("document"))
    hosts = own.groupBy("host_id").agg(F.count_distinct("document").alias("documents"))
    lines = (
        own.select("host_id", "document", F.inline("lines"))
        .groupBy("host_id", "hash", "words").agg(F.count_distinct("document").alias("found"))
        .where(F.col("found") > LINE_DOCUMENTS)
    )
    often = (F.col("found") > LINE_SHARE * F.col("documents")) | ((F.col("words") >= LONG_LINE) & (F.col("found") > MANY_DOCUMENTS))
    return lines.join(hosts, "host_id").where(often).select("host_id", "hash")


def judge(measured: DataFrame) -> DataFrame:
    """Add ``removed``, the hashes of a document's boilerplate lines, and the verdict ``kept``.

    ``measured`` must be a stored table, as it is read more than once.
    """
    found = (
        measured.select("host_id", "content", F.explode("lines").alias("line"))
        .select("host_id", "content", "line.hash", "line.words")
        .groupBy("host_id", "content", "hash").agg(F.max("words").alias("words"), F.count(F.lit(1)).alias("times"))
        .join(boilerplate(measured), ["host_id", "hash"])
        .groupBy("host_id", "content")
        .agg(F.collect_list("hash").alias("removed"))
    )
    gone = F.aggregate(
        F.filter("lines", lambda x: F.array_contains("removed", x["hash"])), F.lit(0), lambda n, x: n + x["words"]
    )
    left = F.when(F.col("removed").isNull(), F.col("n_words")).otherwise(F.col("n_words") - gone)
    return measured.join(found, ["host_id", "content"], "left").withColumn(
        "kept", ~F.col("base_failed") & (left >= LEAST_LEFT * F.col("n_words"))
    )


def check_documents(docs: DataFrame, text: str = "text", host: str = "source", keep: list[str] | None = None) -> DataFrame:
    """Figures and verdict of each row of ``docs``, beside its ``keep`` columns."""
    return judge(store(measure(docs, text, host, keep or []), "line-rules"))


def clean_documents(docs: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that pass, without their boilerplate lines and otherwise unchanged."""
    verdicts = (
        check_documents(docs, text, host).where("kept")
        .groupBy("host_id", "content").agg(F.first("removed").alias("removed"))
        .select(F.col("host_id").alias("_host"), F.col("content").alias("_content"), F.col("removed").alias("_removed"))
    )
    here = (F.xxhash64(docs[host]) == F.col("_host")) & (F.md5(F.coalesce(docs[text], F.lit(""))) == F.col("_content"))
    rest = F.filter(F.split(docs[text], "\n"), lambda line: ~F.array_contains("_removed", line_hash(line)))
    cleaned = F.when(F.col("_removed").isNull(), docs[text]).otherwise(F.array_join(rest, "\n"))
    return docs.join(verdicts, here).select(*(cleaned.alias(c) if c == text else docs[c] for c in docs.columns))
