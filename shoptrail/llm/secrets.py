"""Secret scans with a ledger of the contents that were scanned before.

Every version of every document is addressed by the SHA-256 of its text. A ledger stores which
rules, by name and version, have been run over which content and what they found. A scan runs
only the pairs of content and rule that the ledger lacks, adds them, and joins the findings
back to every document with that content.

Offsets count code points; the end is exclusive. A null text counts as empty and has no findings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    kind: str
    version: int
    pattern: str
    #: The group whose length counts (0: the whole match), and the least length.
    group: int
    least: int

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


#: Between the lines of a key: white space, also escaped, and what quotes or joins them in code and mails.
_GAP = r"""(?:\\[nr]|[\s"',>#*])*+(?:\+\s*+["'])?+"""
#: A key block from its first line to its last; without a last line, to the end of the base64 text.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    rf"(?:{_GAP}(?:Proc-Type|DEK-Info):\x20?[A-Za-z0-9,-]++)*+"
    rf"(?:{_GAP}[A-Za-z0-9+/]{{16,}}+={{0,2}}+)*+"
    rf"(?:{_GAP}[A-Za-z0-9+/]*+={{0,2}}+{_GAP}-----END [A-Z ]{{0,20}}PRIVATE KEY-----"
    r"|(?<=[A-Za-z0-9+/])(?:\\n|\r?\n)[A-Za-z0-9+/]{1,15}+={0,2}+(?![^\s\\\"']))?+"
)
RULES = (
    Rule("assign", 1, r"""(?:(?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", 1, r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", 2, PRIVATE_KEY, 0, 1),
)
LEDGER = "blob string, rules array<string>, findings array<struct<start:int,place:int,end:int,rule:string>>"


def content_address(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def find_spans(text: Column, rule: Rule, place: int) -> Column:
    """Leftmost non-overlapping matches: their offsets follow from the lengths of matches and gaps."""
    pattern = F.lit(rule.pattern)
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda gap: F.length(gap)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda m: F.length(m)).alias("long"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda m: F.length(m)).alias("counted"),
    )
    nothing = F.expr("cast(array() as array<struct<start:int,place:int,end:int,rule:string>>)")

    def add(so_far: Column, piece: Column) -> Column:
        start = so_far["at"] + piece["gap"]
        end = start + F.coalesce(piece["long"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.label).alias("rule"))
        found = F.when(piece["counted"] >= rule.least, F.concat(so_far["spans"], F.array(span))).otherwise(so_far["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    spans = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), add, lambda done: done["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(nothing)


def update_ledger(docs: DataFrame, ledger: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger lacks, add it to the ledger's folder, and return ``blob, findings`` under these rules."""
    spark: SparkSession = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    labels = F.array(*(F.lit(r.label) for r in rules))
    known = (
        spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
        .groupBy("blob").agg(F.collect_set("rule").alias("known"))
    )
    contents = docs.select(content_address(F.col(text)).alias("blob"), F.coalesce(F.col(text), F.lit("")).alias("content"))
    unseen = (
        contents.dropDuplicates(["blob"]).join(known, "blob", "left")
        .withColumn("rules", F.array_except(labels, F.coalesce("known", F.expr("cast(array() as array<string>)"))))
        .where(F.size("rules") > 0)
    )
    found = [
        F.when(F.array_contains("rules", r.label), find_spans(F.col("content"), r, i)) for i, r in enumerate(rules)
    ]
    scanned = unseen.select("blob", "rules", F.flatten(F.array_compact(F.array(*found))).alias("findings"))
    scanned.write.mode("append").parquet(ledger)
    current = F.filter("findings", lambda x: F.array_contains(labels, x["rule"]))
    return (
        spark.read.schema(LEDGER).parquet(ledger).select("blob", current.alias("findings")).where(F.size("findings") > 0)
        .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("findings"))).alias("findings"))
    )


def scan_documents(docs: DataFrame, ledger: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``findings`` of each row of ``docs``, beside its ``keep`` columns: an array of start, end and rule."""
    found = update_ledger(docs, ledger, text)
    paths = docs.select(*(keep or []), content_address(F.col(text)).alias("blob"))
    return paths.join(found, "blob", "left").withColumn("findings", F.coalesce("findings", F.expr("cast(array() as array<struct<start:int,place:int,end:int,rule:string>>)"))).drop("blob")


def mask_secrets(docs: DataFrame, ledger: str, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every finding replaced by ``mask`` and otherwise unchanged."""
    found = update_ledger(docs, ledger, text).select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings"))

    def cut(so_far: Column, span: Column) -> Column:
        # Findings come by their start; one that lies inside an earlier one adds nothing.
        fresh = span["start"] >= so_far["at"]
        gap = F.substring(docs[text], so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(
            F.greatest(so_far["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(so_far["out"], gap, F.lit(mask))).otherwise(so_far["out"]).alias("out"),
        )

    masked = F.aggregate(
        "_findings", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), cut,
        lambda done: F.concat(done["out"], F.substring(docs[text], done["at"] + 1, F.length(docs[text]))),
    )
    result = F.when(F.col("_findings").isNull(), docs[text]).otherwise(masked)
    joined = docs.join(found, content_address(docs[text]) == F.col("_blob"), "left")
    return joined.select(*(result.alias(c) if c == text else docs[c] for c in docs.columns))
