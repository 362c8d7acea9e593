"""Language-model scores from a weighted backoff automaton.

The states are the word histories seen in training. An arc reads a word and carries the
smoothed log10 probability of the n-gram; a failure arc drops the oldest word of the history
and carries its backoff weight. One pass over a text from left to right follows the arcs.

An n-gram's probability mixes its count with the next shorter n-gram's probability:
``p(w | h) = (c(h w) + m * p(w | h')) / (c(h) + m)``, down to ``(c(w) + 0.5) / (N + 0.5 (V + 1))``.
So the probabilities of all words after a history, with one unknown word, add up to 1.

Counts cover the whole training part and are never held in one place: each chunk of documents
gets the counts of its own n-grams, and with them the part of the automaton that its texts reach.

A null text counts as empty: it scores the end of the text alone. With no training document,
every token is unknown. Rows with the same id are scored each by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shoptrail.llm.chunks import (
    BUCKET_GRAMS, CHUNK_TOKENS, Vocabulary, add_up, binary_texts, by_bucket, each_row, extend_hashes, pack, pack_by_bucket, split_text, unpack,
)
from shoptrail.llm.shipping import ship_package
from shoptrail.llm.tables import store

#: Longest n-gram, and the weight m of the shorter history.
ORDER, PRIOR = 3, 200.0
#: Log10 probabilities are below 0.
NO_ARC = 1.0
#: Stands before and after every text; no word can contain it.
END = b"\n"


class Grams(NamedTuple):
    """The distinct n-grams of one length in a chunk."""

    hashes: np.ndarray
    #: A position at which each ends, and the n-gram that ends at each position of the chunk (-1: none).
    example: np.ndarray
    at: np.ndarray


def chunk_grams(words: np.ndarray, hashes: np.ndarray, order: int) -> list[Grams]:
    """The n-grams of each length. ``words`` are texts as numbers, each with an end (0) before and after it."""
    begins = np.flatnonzero(words == 0)[::2]
    place = np.arange(len(words)) - np.repeat(begins, np.diff(begins, append=len(words)))
    single = current = hashes[words]
    found = []
    for n in range(1, order + 1):
        if n > 1:
            current = np.concatenate([current[:1], extend_hashes(current[:-1], single[1:])])
        valid = np.flatnonzero(place >= n - 1)
        distinct, example, inverse = np.unique(current[valid], return_index=True, return_inverse=True)
        at = np.full(len(words), -1)
        at[valid] = inverse
        found.append(Grams(distinct, valid[example], at))
    return found


class Automaton:
    """The part of the model that one chunk's texts can reach.

    A state is a history of words seen in training. Which n-gram ends at each position is known, so the
    arc that reads a word there after a history of each length is at hand and needs no search.
    """

    def __init__(self, grams: list[Grams], counts: list[np.ndarray], tokens: int, distinct: int, prior: float):
        p = (counts[0] + 0.5) / (tokens + 0.5 * (distinct + 1))
        #: For each length of history and each position: the weight of the arc that reads the word there, if there is one,
        self.arcs = [np.log10(p)[grams[0].at]]
        #: and that of the failure arc from the history of one word more that ends there.
        self.back = []
        for n in range(1, len(grams)):
            end = grams[n].example
            shorter, history = grams[n - 1].at[end], grams[n - 1].at[end - 1]
            p = (counts[n] + prior * p[shorter]) / (counts[n - 1][history] + prior)
            self.arcs.append(np.append(np.where(counts[n] > 0, np.log10(p), NO_ARC), NO_ARC)[grams[n].at])
            self.back.append(np.append(np.log10(prior / (counts[n - 1] + prior)), 0.0)[grams[n - 1].at])

    def score(self, first: int, last: int) -> float:
        """Log10 probability of the words after a text's beginning, at ``first``, up to its end, at ``last``."""
        arcs = [a[first + 1 : last + 1].tolist() for a in self.arcs]
        back = [b[first:last].tolist() for b in self.back]
        longest = len(back)
        total, length = 0.0, min(1, longest)
        for i in range(last - first):
            while (weight := arcs[length][i]) == NO_ARC:
                length -= 1
                total += back[length][i]
            total += weight
            if length < longest:
                length += 1
        return total


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of documents as numbers: id, train, text come in."""
    part, made = TaskContext.get().partitionId(), 0
    vocabulary, words, rows = Vocabulary({END: 0}), [], []

    def chunk() -> pa.RecordBatch:
        numbers = np.concatenate(words)
        columns = [[f"{part}:{made}"], [len(numbers)], [[r[0] for r in rows]], [[r[1] for r in rows]], [pack(numbers)], [pack(vocabulary.hashes())]]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.list_(ids), pa.list_(pa.bool_()), pa.binary(), pa.binary()), strict=True)],
            ["chunk", "size", "ids", "train", "words", "hashes"],
        )

    size = 0
    for batch in batches:
        ids = batch.schema.types[0]
        for key, train, text in zip(batch[0].to_pylist(), batch[1].to_pylist(), binary_texts(batch[2]), strict=True):
            own = [0, *map(vocabulary.__getitem__, split_text(text)), 0]
            words.append(np.array(own, np.int32))
            rows.append((key, bool(train)))
            size += len(own)
            if size >= CHUNK_TOKENS:
                yield chunk()
                vocabulary, words, rows, size, made = Vocabulary({END: 0}), [], [], 0, made + 1
    if rows:
        yield chunk()


def _texts(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text's first and last end stand."""
    ends = np.flatnonzero(words == 0)
    return ends[::2], ends[1::2]


def score_texts(
    docs: DataFrame, train: str, text: str = "text", doc_id: str = "doc_id", order: int = ORDER, prior: float = PRIOR
) -> DataFrame:
    """Score every row of ``docs`` by a model of the rows in which the column ``train`` is true.

    Returns ``doc_id, train, n_tokens, n_known, train_tokens, base_score, score``; the base score uses single words alone.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema[doc_id].dataType.simpleString()
    id_type = to_arrow_type(docs.schema[doc_id].dataType)
    chunks = store(
        docs.select(doc_id, train, text).mapInArrow(
            _gather, f"chunk string, size long, ids array<{kind}>, train array<boolean>, words binary, hashes binary"
        ),
        "backoff-chunks",
    )
    size = chunks.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    buckets = 1 + size // BUCKET_GRAMS

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            words = unpack(row["words"]).astype(np.int64)
            first, last = _texts(words)
            counted = np.repeat(np.array(row["train"]), last - first + 1)
            counted[first] = False
            for n, grams in enumerate(chunk_grams(words, unpack(row["hashes"]), order)):
                own = np.bincount(grams.at[counted & (grams.at >= 0)], minlength=len(grams.hashes))
                sent = [(n * buckets + x.bucket, row["chunk"], x.grams, x.counts) for x in pack_by_bucket(grams.hashes, own, buckets, 8 if n == 0 else 16)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[i] for x in sent], t) for i, t in enumerate((pa.int64(), pa.string(), pa.binary(), pa.binary()))],
                    ["bucket", "chunk", "grams", "counts"],
                )

    def total(table: pa.Table) -> pa.Table:
        _, totals, places, lengths = add_up(table["grams"].to_pylist(), table["counts"].to_pylist())
        replies = [pack(x) for x in np.split(totals[places], np.cumsum(lengths)[:-1])]
        none = [0] * (len(replies) - 1)
        return pa.table({
            "bucket": table["bucket"], "chunk": table["chunk"], "totals": pa.array(replies, pa.binary()),
            "tokens": pa.array([int(totals.sum()), *none], pa.int64()), "distinct": pa.array([int((totals > 0).sum()), *none], pa.int64()),
        })

    replies = store(
        chunks.select("chunk", "train", "words", "hashes").mapInArrow(send, "bucket long, chunk string, grams binary, counts binary")
        .groupBy("bucket").applyInArrow(total, "bucket long, chunk string, totals binary, tokens long, distinct long"),
        "backoff-counts",
    )
    tokens, distinct = replies.where(F.col("bucket") < buckets).agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct"))
    ).first()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in each_row(batches):
            words = unpack(row["words"]).astype(np.int64)
            grams = chunk_grams(words, unpack(row["hashes"]), order)
            own = {x["bucket"]: x["totals"] for x in row["replies"]}
            counts = []
            for n, g in enumerate(grams):
                counts.append(np.zeros(len(g.hashes), np.int64))
                here = [unpack(own[b]) for b in range(n * buckets, (n + 1) * buckets) if b in own]
                counts[n][by_bucket(g.hashes, buckets)[0]] = np.concatenate(here) if here else 0
            model = Automaton(grams, counts, tokens, distinct, prior)
            first, last = _texts(words)
            known = np.concatenate([[0], np.cumsum(counts[0][grams[0].at] > 0)])
            single = model.arcs[0].copy()
            single[first] = 0.0
            base = np.add.reduceat(single, first)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["ids"], id_type),
                    pa.array(row["train"], pa.bool_()), pa.array(last - first), pa.array(known[last + 1] - known[first + 1]),
                    pa.array(np.full(len(first), tokens)), pa.array(base),
                    pa.array([model.score(i, j) for i, j in zip(first.tolist(), last.tolist(), strict=True)], pa.float64()),
                ],
                ["doc_id", "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
            )

    own = replies.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "totals")).alias("replies"))
    return chunks.drop("size").join(own, "chunk").mapInArrow(
        score, f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )
