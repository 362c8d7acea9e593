"""Language identification by the order of the most frequent letter n-grams.

Each language has a profile: its most frequent n-grams of one to three letters, in order. A
document's own order is compared with each profile: the distance adds up how many places each
n-gram is away from its place there, and the language with the smallest distance wins.

A text that is null or has no letters gets ``und`` and the score 0. Equal distances go to the
language that comes first by name. The score is the winner's lead over the next language.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoptrail.llm.shipping import ship_package
from shoptrail.llm.tables import store

PROFILE_GRAMS = 400
#: Different texts of each language to learn from at most, about.
MOST_TEXTS = 4_000


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Sorted codes of a text's n-grams and how often each occurs; 0 stands for the space around words."""
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    points = np.where(_letters()[points], points, 0)
    points = np.concatenate([[0], points, [0]])
    points = points[(points > 0) | np.append(True, points[:-1] > 0)]
    two = (points[:-1] << 21) | points[1:]
    three = ((points[:-2] << 42) | (points[1:-1] << 21) | points[2:])[points[1:-1] > 0]
    return np.unique(np.concatenate([points[points > 0], two, three]), return_counts=True)


def most_frequent(text: str) -> np.ndarray:
    """Codes of the most frequent n-grams in order; equally frequent ones by their codes."""
    codes, counts = letter_grams(text)
    return codes[np.argsort(-counts, kind="stable")[:PROFILE_GRAMS]]


class Profiles:
    """The places of n-grams in each language's order."""

    def __init__(self, ranked: dict[str, list[int]]):
        self.languages = sorted(ranked)
        self.codes = np.unique(np.array([c for codes in ranked.values() for c in codes], np.int64))
        self.places = np.full((len(ranked), len(self.codes) + 1), PROFILE_GRAMS)
        for i, language in enumerate(self.languages):
            self.places[i, np.searchsorted(self.codes, ranked[language])] = np.arange(len(ranked[language]))

    def identify(self, text: str | None) -> tuple[str, float]:
        own = most_frequent(text or "")
        if not self.languages or not (own > 0).any() or not text:
            return "und", 0.0
        at = np.searchsorted(self.codes, own)
        at = np.where(self.codes[np.minimum(at, len(self.codes) - 1)] == own, at, len(self.codes))
        places = self.places[:, at]
        away = np.where(places < PROFILE_GRAMS, np.abs(places - np.arange(len(own))), PROFILE_GRAMS).sum(axis=1)
        order = np.argsort(away, kind="stable")
        lead = 1.0 if len(order) == 1 else (away[order[1]] - away[order[0]]) / max(away[order[1]], 1)
        return self.languages[order[0]], float(lead)


def learn_profiles(docs: DataFrame, text: str = "text", language: str = "lang") -> Profiles:
    """Profiles from a bounded sample of the different texts of each language; rows without one are left out.

    Copies count once, so that a text found thousands of times neither shapes its language's profile
    nor takes the place of others.
    """
    ship_package(docs.sparkSession)
    known = docs.select(F.col(text).alias("text"), F.col(language).alias("language")).where("text is not null and language is not null")
    counts = known.groupBy("language").agg((F.lit(MOST_TEXTS) / F.approx_count_distinct("text", 0.02)).alias("share"))
    picked = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < F.col("share") * (1 << 30)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in set(batch[0].to_pylist()):
                own = [t for n, t in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True) if n == name]
                codes, times = letter_grams("\n".join(own))
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(codes), pa.string()), pa.array(codes), pa.array(times)], ["language", "code", "times"])

    order = Window.partitionBy("language").orderBy(F.desc("times"), "code")
    ranked = (
        known.join(F.broadcast(counts), "language").where(picked).select("language", "text").distinct()
        .mapInArrow(count, "language string, code long, times long")
        .groupBy("language", "code").agg(F.sum("times").alias("times"))
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= PROFILE_GRAMS)
        .groupBy("language").agg(F.sort_array(F.collect_list(F.struct("place", "code"))).alias("ranked"))
    )
    return Profiles({r.language: [x.code for x in r.ranked] for r in ranked.collect()})


def language_function(spark: SparkSession, profiles: Profiles):
    """Column function from a text to ``struct<lang, score>``."""
    ship_package(spark)
    known = spark.sparkContext.broadcast(profiles)

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        found = [known.value.identify(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["lang", "score"])

    return identify
