"""Quality scores that combine a document's text with what graders think of its site.

A classifier of the text's form gives each document a probability of being good. Graded documents
also tell how good their host is, and their section of it (a path). These rates are estimated level
by level: a host's rate starts from that of all documents, a section's from what the host's other
sections say. Each estimate weighs its own documents by how much sites differ beyond chance, so a site
with few graded documents stays near the general rate and a large one speaks for itself. A
document's score adds the evidence of its text to its section's rate.

A null text counts as empty. Rows without a host, or without a path, form a group of their own.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.labelled import sample_labelled
from shoptrail.llm.linear import Sparse, fit_logistic, sigmoid
from shoptrail.llm.shipping import ship_package
from shoptrail.llm.tables import store

MOST_TEXTS = 20_000
FORMS = 8


def text_form(text: str) -> list[float]:
    """Figures between about 0 and 1 on how a text is built, not on what it says."""
    words = text.split()
    n = max(len(words), 1)
    counts = Counter(words)
    lettered = sum(c for w, c in counts.items() if w[0].isalpha())
    plain = sum(c for w, c in counts.items() if w[-1].isalnum() or w[-1] in ".,;:!?\"')")
    again = sum(map(str.__eq__, words, words[1:]))
    return [
        1 - lettered / n, 1 - plain / n, again / n, len(counts) / n, max(counts.values(), default=0) / n,
        min(len(text) / n / 20, 2.0), min(np.log1p(n) / 10, 2.0), float(n < 30),
    ]


class Spread(NamedTuple):
    """The mean grade and the variances of single grades, of sections within hosts and of hosts."""

    mean: float
    within: float
    paths: float
    hosts: float


def estimate_spread(paths: DataFrame) -> Spread:
    """From ``host, n, good`` of each section: how far hosts and sections differ beyond what chance explains.

    Each level's sum of squares less its share of the variance below it, never less than none.
    """
    hosts = paths.groupBy("host").agg(
        F.sum("n").alias("n"), F.sum("good").alias("good"), F.count(F.lit(1)).alias("paths"), F.sum(F.col("n") * F.col("n")).alias("n2"),
        F.sum(F.col("good") * F.col("good") / F.col("n")).alias("explained"),
    )
    host = F.col("good") * F.col("good") / F.col("n")
    columns = ["n", "good", "paths", "n2", "explained"]
    row = hosts.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("double").alias(c) for c in columns], F.count(F.lit(1)).alias("hosts"), F.sum(host).alias("by_host"),
        F.sum(F.col("n2") / F.col("n")).alias("shared"), F.sum(F.col("n") * F.col("n")).cast("double").alias("host_n2"),
    ).first()
    if not row.n:
        return Spread(0.5, 0.25, 0.0, 0.0)
    mean = (row.good + 1) / (row.n + 2)
    within = (row.good - row.explained) / (row.n - row.paths) if row.n > row.paths else 0.0
    within = max(within, mean * (1 - mean) / 10)  # a few sites that agree by chance don't make grades certain
    ratio = lambda above, below: max(above / below, 0.0) if below > 0 else 0.0
    between_paths = ratio(row.explained - row.by_host - (row.paths - row.hosts) * within, row.n - row.shared)
    rest = (row.hosts - 1) * within + between_paths * (row.shared - row.n2 / row.n)
    between_hosts = ratio(row.by_host - row.good**2 / row.n - rest, row.n - row.host_n2 / row.n)
    return Spread(mean, within, between_paths, between_hosts)


def _host_estimate(n: Column, n2: Column, good: Column, spread: Spread) -> tuple[Column, Column]:
    """A host's rate from ``n`` graded documents (``n2``: the sum of its sections' squared sizes), and the variance that remains."""
    noise = spread.within / n + spread.paths * n2 / (n * n)
    trust = F.when(n > 0, spread.hosts / (spread.hosts + noise)).otherwise(0.0)
    return F.when(n > 0, trust * good / n).otherwise(0.0) + (1 - trust) * spread.mean, spread.hosts * (1 - trust)


def site_rates(graded: DataFrame) -> tuple[DataFrame, DataFrame, float]:
    """Rates of hosts (``host, host_rate``), of their sections (``host, path, path_rate``) and of all, from ``host, path, grade``.

    A section starts from what its host's other sections say, so that no grade counts twice.
    """
    paths = store(graded.groupBy("host", "path").agg(F.count(F.lit(1)).alias("n"), F.sum("grade").alias("good")), "site-paths")
    spread = estimate_spread(paths)
    sums = [F.sum("n").alias("host_n"), F.sum(F.col("n") * F.col("n")).alias("host_n2"), F.sum("good").alias("host_good")]
    hosts = paths.groupBy(F.col("host").alias("of")).agg(*sums)
    n, good = F.col("n"), F.col("good")
    start, variance = _host_estimate(F.col("host_n") - n, F.col("host_n2") - n * n, F.col("host_good") - good, spread)
    variance = variance + spread.paths
    own = variance / (variance + spread.within / n)
    sections = paths.join(hosts, F.col("host").eqNullSafe(F.col("of"))).select("host", "path", (own * good / n + (1 - own) * start).alias("path_rate"))
    whole = hosts.select(F.col("of").alias("host"), _host_estimate(F.col("host_n"), F.col("host_n2"), F.col("host_good"), spread)[0].alias("host_rate"))
    return whole, sections, spread.mean


def _logit(p: Column) -> Column:
    inside = F.least(F.greatest(p, F.lit(0.01)), F.lit(0.99))
    return F.log(inside / (1 - inside))


def score_quality(
    docs: DataFrame, labels: DataFrame, host: str, path: str, text: str = "text", doc_id: str = "doc_id", label: str = "quality", keep: list[str] | None = None
) -> DataFrame:
    """``text_score, host_rate, path_rate, score`` of every row of ``docs``, beside its ``keep`` columns; 1 is good.

    Rows with equal text, host and path get equal scores. Of several labels for an id, the largest counts.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("array<double>")
    def forms(texts: pa.Array) -> pa.Array:
        return pa.array([text_form(t.as_py() or "") for t in texts], pa.list_(pa.float64()))

    sample = sample_labelled(docs, labels, label, text, doc_id, MOST_TEXTS).select(forms("text").alias("forms"), "label").toArrow()
    matrix = np.array(sample["forms"].to_pylist(), np.float64).reshape(-1, FORMS)
    rows, columns = np.indices(matrix.shape)
    weights, bias = fit_logistic(Sparse(rows.ravel(), columns.ravel(), matrix.ravel(), len(matrix)), sample["label"].to_numpy(), FORMS, ridge=1e-5, rounds=1500)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        found = np.array([text_form(t.as_py() or "") for t in texts]).reshape(-1, FORMS)
        return pa.array(np.clip(sigmoid(found @ weights + bias), 1e-4, 1 - 1e-4))

    site = [F.col(host).alias("host"), F.col(path).alias("path")]
    grades = labels.where(F.col(label).isNotNull()).groupBy(F.col(doc_id).alias("graded")).agg(F.max(label).cast("double").alias("grade"))
    hosts, paths, mean = site_rates(docs.select(F.col(doc_id).alias("id"), *site).join(grades, F.col("id") == F.col("graded")))
    kept = F.struct(*[F.col(c) for c in keep or []], F.lit(0).alias("_"))
    scored = docs.select(kept.alias("kept"), *site, judge(text).alias("text_score")).alias("d")
    same = lambda side, *names: reduce(Column.__and__, (F.col(f"d.{n}").eqNullSafe(F.col(f"{side}.{n}")) for n in names))
    joined = scored.join(paths.alias("p"), same("p", "host", "path"), "left").join(hosts.alias("h"), same("h", "host"), "left")
    host_rate = F.coalesce("host_rate", F.lit(mean))
    path_rate = F.coalesce("path_rate", host_rate)  # a section without grades is as good as its host
    odds = _logit(F.col("text_score")) + _logit(path_rate) - _logit(F.lit(mean))
    return joined.select(
        *(F.col("kept")[c].alias(c) for c in keep or []), "text_score", host_rate.alias("host_rate"), path_rate.alias("path_rate"), (1 / (1 + F.exp(-odds))).alias("score")
    )
