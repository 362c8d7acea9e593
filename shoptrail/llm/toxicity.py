"""Toxicity scores from a classifier that ignores which group a text mentions.

The classifier weighs a text's words and their beginnings. In every labelled text that names a
group of people, the name is swapped for another one; training penalises any change of the
score, so that neutral mentions of a group don't count as toxic.

A null or empty text, and one without known words, gets the score of the intercept alone.
Documents without a label are scored but never learned from.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.labelled import sample_labelled
from shoptrail.llm.linear import Sparse, fit_logistic, sigmoid
from shoptrail.llm.shipping import ship_package

#: Labelled texts to learn from at most, and features to keep at most.
MOST_TEXTS, MOST_FEATURES = 20_000, 5_000
#: Standard deviations by which a feature's toxic texts must differ from the number expected by chance.
LEAST_STRENGTH = 3.0
CHANGE_PENALTY = 1.0
#: Names of groups of people; those in one line can stand for one another.
GROUPS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"), ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "african", "european"), ("immigrants", "refugees", "foreigners", "natives"),
    ("deaf", "blind", "disabled", "elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
LETTERS = regex.compile(r"\p{L}+")
PREFIX = 5


def split_letters(text: str) -> set[str]:
    return set(LETTERS.findall(text.lower()))


def with_beginnings(words: set[str]) -> set[str]:
    """Words, and the beginnings of longer ones marked with a star."""
    return words | {w[:PREFIX] + "*" for w in words if len(w) > PREFIX}


def features(text: str) -> set[str]:
    return with_beginnings(split_letters(text))


def _choose_features(sample: DataFrame) -> list[str]:
    """The features that tell the labels apart best, and those of all names of groups."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, toxic = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                own = features(text)
                seen.update(own)
                if label:
                    toxic.update(own)
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64()), pa.array([toxic[f] for f in seen], pa.int64())], ["feature", "texts", "toxic"])

    total, bad = sample.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    expected = F.col("texts") * (bad / max(total, 1))
    strength = F.abs(F.col("toxic") - expected) / F.sqrt(expected + 1)
    found = (
        sample.select("text", "label").mapInArrow(count, "feature string, texts long, toxic long")
        .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .where(strength >= LEAST_STRENGTH).orderBy(F.desc(strength), "feature").limit(MOST_FEATURES)
    )
    return sorted({r.feature for r in found.select("feature").collect()} | with_beginnings({g for group in GROUPS for g in group}))


def swap_groups(text: str) -> tuple[set[str], set[str]]:
    """The features that a text loses and gains when each name of a group becomes the next one in its line."""
    words = split_letters(text)
    swaps = {name: other for group in GROUPS for name, other in zip(group, group[1:] + group[:1], strict=True) if name in words and other not in words}
    before, after = with_beginnings(words), with_beginnings({swaps.get(w, w) for w in words})
    return before - after, after - before


def fit_toxicity(sample: DataFrame) -> tuple[dict[str, float], float]:
    """Weight of each feature, and the intercept, from ``text, label``."""
    ship_package(sample.sparkSession)
    names = _choose_features(sample)
    numbers = {f: i for i, f in enumerate(names)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = lambda found: pa.array([sorted(numbers[f] for f in own if f in numbers) for own in found], pa.list_(pa.int32()))
        for batch in batches:
            texts = batch[0].to_pylist()
            swaps = [swap_groups(t) for t in texts]
            columns = [known(map(features, texts)), known(lost for lost, _ in swaps), known(gained for _, gained in swaps), batch[1]]
            yield pa.RecordBatch.from_arrays(columns, ["own", "lost", "gained", "label"])

    encoded = sample.select("text", "label").mapInArrow(encode, "own array<int>, lost array<int>, gained array<int>, label double").toArrow()
    texts = encoded["own"].to_pylist()
    flat = lambda rows, at: np.array([x[at] for r in rows for x in r])
    data = Sparse(np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.array([i for t in texts for i in t], np.int64), np.ones(sum(map(len, texts))), len(texts))
    both = zip(encoded["lost"].to_pylist(), encoded["gained"].to_pylist(), strict=True)
    swapped = [[*((i, -1.0) for i in lost), *((i, 1.0) for i in gained)] for lost, gained in both if lost or gained]
    changes = Sparse(np.repeat(np.arange(len(swapped)), [len(s) for s in swapped]), flat(swapped, 0).astype(np.int64), flat(swapped, 1), len(swapped)) if swapped else None
    weights, bias = fit_logistic(data, encoded["label"].to_numpy(), len(names), ridge=1e-5, changes=changes, change_penalty=CHANGE_PENALTY)
    return {f: float(w) for f, w in zip(names, weights, strict=True) if abs(w) > 1e-4}, bias


def toxicity_function(spark: SparkSession, weights: dict[str, float], bias: float):
    """Column function from a text to its score between 0 and 1."""
    ship_package(spark)
    known = spark.sparkContext.broadcast(weights)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own = known.value
        sums = [sum(own[f] for f in features(t.as_py() or "") & own.keys()) for t in texts]
        return pa.array(sigmoid(np.array(sums, np.float64) + bias))

    return score


def score_toxicity(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic") -> Column:
    """Learn from ``labels`` and return the score of the text column."""
    sample = sample_labelled(docs, labels, label, text, doc_id, MOST_TEXTS)
    return toxicity_function(docs.sparkSession, *fit_toxicity(sample))(F.col(text))
