"""Near-duplicate documents by weighted MinHash.

A text becomes its five-word shingles, weighted by how often they stand in it and by how rare
they are in the corpus. Improved consistent weighted sampling draws samples from each text that
agree between two texts with a probability equal to their weighted Jaccard similarity. Texts that
agree in a whole band of samples are candidates, and the similarity itself decides.

Inside a band's group, every text is first compared with three others: the group's first, its last
and its most central text. The links that hold are joined into classes, which settles most groups.
Where a group still has several classes, every text is then compared with all texts of the other
classes. Large groups are cut into blocks for that, and each pair of blocks is a task of its own.

Pages of one template share bands by the thousand without being copies. Where so many comparisons are
due, only texts that share a shingle among their rarest ones meet. Two texts can't reach the threshold
unless they share one within the rarest fifth of their weights, in any order of shingles that holds for
all texts; with the most frequent ones last, a template's shingles bring no two pages together.

Equal texts are one text from the start. A text of fewer than five words is one shingle. A text
without words, or null, is alone in its class. Case and the amount of white space don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.chunks import (
    BUCKET_GRAMS, CHUNK_TOKENS, add_up, binary_texts, extend_hashes, pack, pack_by_bucket, pack_sorted, split_text, unpack, unpack_sorted,
)
from shoptrail.llm.components import connect
from shoptrail.llm.shipping import ship_package
from shoptrail.llm.tables import store

SHINGLE_WORDS, SIMILARITY = 5, 0.8
#: Two texts of similarity 0.8 share a band with a probability of 1 - (1 - 0.8 ** 3) ** 12 = 0.9998.
BANDS, BAND_ROWS = 12, 3
#: A shingle counts as common from this share of all documents. There are at most as many common
#: shingles as an average document has, divided by this share, however large the corpus.
COMMON_SHARE = 0.001
#: A shingle's weight is 1 and this much of its inverse document frequency. More would break up large
#: groups of near copies, whose shared shingles are common just because the group is large.
RARITY_WEIGHT = 0.15
#: Added to every shingle's share of documents, so that a weight falls only for what much of the corpus has.
SHARE_PRIOR = 0.05
SKETCHED_AT_ONCE = 60_000
#: Total weight of the texts in a block, about, and what each text adds to its own weight there.
BLOCK_WEIGHT, TEXT_WEIGHT = 400_000, 400
#: Comparisons for each text of a band group from which on only texts with a common rare shingle meet.
MANY_PARTNERS = 300
#: Cells in which shingles' document counts are added up; they only decide the order of shingles.
COUNT_CELLS = 1 << 22
#: From so many possible pairs on, a matrix product rules out most of them; it takes so many shingles at once.
MANY_PAIRS, SHINGLES_AT_ONCE = 100, 4096


class WordHashes(dict):
    """Hashes of the words seen so far."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingles(text: bytes | None, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of a text's shingles and how often each occurs."""
    words = split_text(text)
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    joined = single[: max(1, len(single) - SHINGLE_WORDS + 1)]
    for n in range(1, min(SHINGLE_WORDS, len(single))):
        joined = extend_hashes(joined, single[n : n + len(joined)])
    return np.unique(joined, return_counts=True)


class Weights:
    """Weights of shingles; only the common ones need a table."""

    def __init__(self, common: np.ndarray, shares: np.ndarray, counts: np.ndarray | None = None, buckets: int = 1):
        order = np.argsort(common)
        self.common, self.shares = common[order], shares[order]
        self.counts, self.buckets = np.zeros(1, np.int32) if counts is None else counts, buckets

    def rarest(self, grams: np.ndarray, times: np.ndarray) -> np.ndarray:
        """The rarest of a text's shingles, as many as have more than the part of its weight that a similar text may lack.

        ``grams`` with their low byte. Their order is that of their cells' counts, then of their hashes.
        """
        short = grams >> np.uint64(8)
        order = np.lexsort((short, self.counts[count_cell(short, (grams % np.uint64(self.buckets)).astype(np.int64), self.buckets)]))
        weight = np.cumsum(self(short, times)[order])
        return short[order[: np.searchsorted(weight, (1 - SIMILARITY + 1e-6) * weight[-1], side="right") + 1]]

    def __call__(self, grams: np.ndarray, times: np.ndarray) -> np.ndarray:
        """``grams`` without their low byte."""
        share = np.zeros(len(grams))
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, grams), len(self.common) - 1)
            share = np.where(self.common[at] == grams, self.shares[at], 0.0)
        return (1 + np.log(times)) * (1 + RARITY_WEIGHT * np.log((1 + SHARE_PRIOR) / (share + SHARE_PRIOR)))


def _gamma_table() -> np.ndarray:
    """Quantiles of the gamma distribution of shape 2 at the middles of 65,536 equal steps."""
    x = np.concatenate([np.geomspace(1e-4, 0.1, 20_000), np.linspace(0.1, 30, 200_000)[1:]])
    return np.interp((np.arange(65536) + 0.5) / 65536, 1 - np.exp(-x) * (1 + x), x)


class Sampler:
    """Consistent weighted samples; the random numbers come from the shingles' hashes."""

    def __init__(self, samples: int):
        self.rates = _gamma_table()
        self.costs = np.log(self.rates)
        self.seeds = np.fromiter((xxhash.xxh3_64_intdigest(b"sample", k) for k in range(samples)), np.uint64, samples)

    def __call__(self, grams: np.ndarray, weights: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """One column of samples for each text; the texts' shingles follow one another from ``begins`` on."""
        logs, low = np.log(weights), np.uint64(0xFFFF)
        found = np.empty((len(self.seeds), len(begins)))
        # Most of the time would go into new arrays, so all samples use the same ones.
        mixed, part = np.empty((2, len(grams)), np.uint64)
        rate, shift, cost = np.empty((3, len(grams)))
        place = part.view(np.int64)
        for k, seed in enumerate(self.seeds):
            np.bitwise_xor(grams, seed, out=mixed)
            mixed *= np.uint64(0x9E3779B97F4A7C15)
            mixed ^= np.right_shift(mixed, np.uint64(32), out=part)
            mixed *= np.uint64(0xD6E8FEB86659FD93)
            np.right_shift(mixed, np.uint64(48), out=part)
            np.take(self.rates, place, out=rate, mode="clip")
            np.right_shift(mixed, np.uint64(32), out=part)
            np.multiply(np.bitwise_and(part, low, out=part).view(np.int64), 1 / 65536, out=shift)
            np.right_shift(mixed, np.uint64(16), out=part)
            np.bitwise_and(part, low, out=part)
            np.take(self.costs, place, out=cost, mode="clip")
            # cost - rate * (step + 1), where step = floor(logs / rate + shift) - shift
            step = np.divide(logs, rate, out=mixed.view(np.float64))
            step += shift
            np.floor(step, out=step)
            step -= shift
            step += 1
            step *= rate
            cost -= step
            found[k] = np.minimum.reduceat(cost, begins)
        return found.view(np.uint64)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One row of band hashes for each text."""
    bands = []
    for b in range(BANDS):
        key = np.full(samples.shape[1], b, np.uint64)
        for row in samples[b * BAND_ROWS : (b + 1) * BAND_ROWS]:
            key = extend_hashes(key, row)
        bands.append(key.view(np.int64))
    return np.array(bands).T


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Similarity of two texts given as sorted shingles and their weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum()
    return float(shared / (a[1].sum() + b[1].sum() - shared))


def content_key(text: Column) -> Column:
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def count_cell(short: np.ndarray, bucket: np.ndarray | int, buckets: int) -> np.ndarray:
    """The cell of each shingle; each bucket has cells of its own, so that its task adds them up alone."""
    own = max(1, COUNT_CELLS // buckets)
    return (bucket * own + (short % np.uint64(own)).astype(np.int64)) % COUNT_CELLS


def shingle_weights(docs: DataFrame, text: str) -> Weights:
    """Document shares of the common shingles and counts for the order of all, from all documents."""
    count, size = docs.agg(F.count(text), F.coalesce(F.sum(F.length(text)), F.lit(0))).first()
    buckets = 1 + size // (6 * BUCKET_GRAMS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, held, size = WordHashes(), [], 0

        def packed() -> pa.RecordBatch:
            sent = list(pack_by_bucket(*np.unique(np.concatenate(held), return_counts=True), buckets))
            return pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in sent], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary()))], ["bucket", "grams", "counts"]
            )

        for batch in batches:
            for t in binary_texts(batch[0]):
                own = shingles(t, hashes)[0]
                if len(own):
                    held.append(own)
                    size += len(own)
                if size >= CHUNK_TOKENS:
                    yield packed()
                    held, size = [], 0
        if held:
            yield packed()

    def total(table: pa.Table) -> pa.Table:
        distinct, totals, _, _ = add_up(table["grams"].to_pylist(), table["counts"].to_pylist())
        common = totals >= max(2, COMMON_SHARE * count)
        own = np.arange(max(1, COUNT_CELLS // buckets), dtype=np.uint64)
        counts = np.bincount((distinct % np.uint64(len(own))).astype(np.int64), totals, len(own)).astype(np.int64)
        first = count_cell(own[:1], table["bucket"][0].as_py(), buckets)[0]
        return pa.table({"grams": [pack_sorted(distinct[common])], "documents": [pack(totals[common])], "first_cell": [first], "counts": [pack(counts)]})

    found = (
        docs.select(text).mapInArrow(send, "bucket long, grams binary, counts binary")
        .groupBy("bucket").applyInArrow(total, "grams binary, documents binary, first_cell long, counts binary")
    )
    common, shares, counts = [np.empty(0, np.uint64)], [np.empty(0)], np.zeros(COUNT_CELLS, np.int64)
    for row in found.toArrow().to_pylist():  # common shingles and cells are bounded in number
        common.append(unpack_sorted(row["grams"]))
        shares.append(unpack(row["documents"]) / max(count, 1))
        own = unpack(row["counts"]).astype(np.int64)
        counts[row["first_cell"] : row["first_cell"] + len(own)] += own
    return Weights(np.concatenate(common), np.concatenate(shares), np.minimum(counts, 2**31 - 1).astype(np.int32), buckets)


def sketch(docs: DataFrame, text: str, weights) -> DataFrame:
    """``content, bands, total`` of every row that has words; ``total`` is the weight of all its shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, sampler, weigh = WordHashes(), Sampler(BANDS * BAND_ROWS), weights.value
        keys, held, size = [], [], 0

        def sketched() -> pa.RecordBatch:
            grams = np.concatenate([g for g, _ in held])
            weight = weigh(grams >> np.uint64(8), np.concatenate([t for _, t in held]))
            begins = np.cumsum([0, *(len(g) for g, _ in held[:-1])])
            bands = band_keys(sampler(grams, weight, begins))
            columns = [pa.array(keys, pa.binary()), pa.array(list(bands), pa.list_(pa.int64())), pa.array(np.add.reduceat(weight, begins))]
            return pa.RecordBatch.from_arrays(columns, ["content", "bands", "total"])

        for batch in batches:
            for key, t in zip(batch[0].to_pylist(), binary_texts(batch[1]), strict=True):
                own = shingles(t, hashes)
                if len(own[0]):
                    keys.append(key)
                    held.append(own)
                    size += len(own[0])
                if size >= SKETCHED_AT_ONCE:
                    yield sketched()
                    keys, held, size = [], [], 0
        if held:
            yield sketched()

    return docs.select(content_key(F.col(text)), text).mapInArrow(run, "content binary, bands array<long>, total double")


def band_groups(sketches: DataFrame) -> DataFrame:
    """``band, content, total, first, last, size`` of the texts that share a band."""
    banded = sketches.select("content", "total", F.explode("bands").alias("band"))
    ends = banded.groupBy("band").agg(F.min("content").alias("first"), F.max("content").alias("last"), F.count(F.lit(1)).alias("size"))
    return banded.join(ends.where("first < last"), "band")


def candidates(groups: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of different texts: each with the first, the last and the central text of every band group it is in.

    The text whose groups are the largest is central: an original that was copied with many
    different changes shares more bands with the copies than they share with one another.
    """
    central = (
        groups.groupBy("content").agg(F.sum("size").alias("met"), F.collect_list("band").alias("bands"))
        .select("content", "met", F.explode("bands").alias("band"))
        .groupBy("band").agg(F.max(F.struct("met", "content"))["content"].alias("central"))
    )
    met = groups.join(central, "band").select("content", F.explode(F.array("first", "last", "central")).alias("other")).where("content != other")
    return met.select(F.least("content", "other").alias("a"), F.greatest("content", "other").alias("b")).distinct()


def meeting_groups(groups: DataFrame, classes: DataFrame, vectors: DataFrame) -> DataFrame:
    """``band, content, total, class`` of the texts that have to meet those of other classes in their group.

    ``classes`` has ``node, label``. Groups with very many pairs of different classes give way to
    groups of texts with a common rare shingle. Of those with the same members, one is enough.
    """
    named = groups.join(classes.select(F.col("node").alias("content"), "label"), "content", "left").select(
        "band", "content", "total", F.coalesce("label", "content").alias("class")
    )
    sizes = named.groupBy("band", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("band").agg(
        F.sum("n").alias("size"), F.sum(F.col("n") * F.col("n")).alias("inside"), F.count(F.lit(1)).alias("classes")
    ).where("classes > 1")
    partners = (F.col("size") - F.col("inside") / F.col("size")) / 2
    met = store(named.join(sizes.select("band", (partners > MANY_PARTNERS).alias("many")), "band"), "groups-to-compare")
    texts = met.where("many").select("content", "total", "class").distinct()
    rare = texts.hint("merge").join(vectors.select("content", "rarest"), "content").select("content", "total", "class", F.explode("rarest").alias("band"))
    shared = rare.groupBy("band").agg(
        F.min("class").alias("low"), F.max("class").alias("high"), F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("content").cast("decimal(38, 0)")).alias("members")
    )
    one = shared.where("low < high").groupBy("members", "n").agg(F.min("band").alias("band")).select("band")
    return met.where("not many").select("band", "content", "total", "class").unionByName(rare.join(one.hint("merge"), "band").select("band", "content", "total", "class"))


def blocks_to_compare(named: DataFrame) -> DataFrame:
    """``band, low, high, content, class``: the texts of each two blocks, for every group in ``named``.

    A class that fills a block has blocks of its own, which never meet one another; the others share
    blocks. Any two texts of different classes meet in a task.
    """
    shared = F.lit(b"")
    layout = (
        named.groupBy("band", "class").agg(F.sum(F.col("total") + TEXT_WEIGHT).alias("weight"))
        .groupBy("band", F.when(F.col("weight") < BLOCK_WEIGHT, shared).otherwise(F.col("class")).alias("owner"))
        .agg(F.ceil(F.sum("weight") / BLOCK_WEIGHT).cast("int").alias("parts"), F.count(F.lit(1)).alias("classes"))
        .groupBy("band").agg(F.sum("classes").alias("classes"), F.collect_list(F.struct("owner", "parts")).alias("owners"))
        .where("classes > 1").select("band", "owners")
    )
    own = F.coalesce(F.get(F.filter("owners", lambda x: x["owner"] == F.col("class")), F.lit(0)), F.get(F.filter("owners", lambda x: x["owner"] == shared), F.lit(0)))
    block = lambda owner, part: F.xxhash64(owner, part.cast("int"))
    others = F.filter("owners", lambda x: (x["owner"] == shared) | (x["owner"] != F.col("own.owner")))
    met = F.flatten(F.transform(others, lambda x: F.transform(F.sequence(F.lit(0), x["parts"] - 1), lambda part: block(x["owner"], part))))
    return (
        named.join(layout, "band").withColumn("own", own)
        .select("band", "content", "class", block(F.col("own.owner"), F.pmod(F.xxhash64("content"), F.col("own.parts"))).alias("block"), F.explode(met).alias("other"))
        .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "content", "class")
    )


def may_be_similar(vectors: list[tuple[np.ndarray, np.ndarray]], totals: np.ndarray) -> np.ndarray:
    """Whether each two texts can reach the threshold: the smaller of two weights is at most the root of their product."""
    lengths = [len(g) for g, _ in vectors]
    grams, places, times = np.unique(np.concatenate([g for g, _ in vectors]), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(times > 1)
    rank = np.full(len(grams), -1)
    rank[shared] = np.arange(len(shared))
    at = rank[places]
    order = np.argsort(at, kind="stable")
    order = order[np.searchsorted(at[order], 0):]
    at, rows = at[order], np.repeat(np.arange(len(vectors)), lengths)[order]
    roots = np.sqrt(np.concatenate([w for _, w in vectors])[order]).astype(np.float32)
    most = np.zeros((len(vectors), len(vectors)), np.float32)
    for begin in range(0, len(shared), SHINGLES_AT_ONCE):
        i, j = np.searchsorted(at, (begin, begin + SHINGLES_AT_ONCE))
        part = np.zeros((len(vectors), SHINGLES_AT_ONCE), np.float32)
        part[rows[i:j], at[i:j] - begin] = roots[i:j]
        most += part @ part.T
    return most >= (SIMILARITY / (1 + SIMILARITY) - 1e-3) * (totals[:, None] + totals)


def link_classes(vectors: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs of texts that join all ``classes`` which any similar pair joins."""
    totals = np.array([w.sum() for _, w in vectors])
    possible = (classes[:, None] != classes) & (np.minimum(totals[:, None], totals) >= (SIMILARITY - 1e-6) * np.maximum(totals[:, None], totals))
    if possible.sum() > 2 * MANY_PAIRS:
        possible &= may_be_similar(vectors, totals)
    links, joined = [], classes.copy()
    for i in range(len(vectors)):
        for j in np.flatnonzero(possible[i, :i]):
            if joined[i] != joined[j] and weighted_jaccard(vectors[i], vectors[j]) >= SIMILARITY:
                links.append((i, int(j)))
                joined[joined == joined[j]] = joined[i]
    return links


def shingle_vectors(docs: DataFrame, text: str, groups: DataFrame, weights) -> DataFrame:
    """``content, grams, times`` of every text in a band group, and the ``rarest`` shingles of those in large ones."""
    needed = groups.groupBy("content").agg((F.max("size") > 2 * MANY_PARTNERS).alias("large"))

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            own = [shingles(t, hashes) for t in binary_texts(batch[1])]
            rarest = [weights.value.rarest(*o).view(np.int64) if large else None for o, large in zip(own, batch[2].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch[0], pa.array([pack_sorted(g >> np.uint64(8)) for g, _ in own], pa.binary()), pa.array([pack(t) for _, t in own], pa.binary()),
                 pa.array(rarest, pa.list_(pa.int64()))],
                ["content", "grams", "times", "rarest"],
            )

    # The candidates grow with the corpus: never send them to every executor, at any size.
    texts = docs.select(content_key(F.col(text)).alias("content"), text).join(needed.hint("merge"), "content")
    return store(texts.mapInArrow(vectors, "content binary, grams binary, times binary, rarest array<long>").dropDuplicates(["content"]), "shingle-vectors")


def verify(pairs: DataFrame, vectors: DataFrame, weights) -> DataFrame:
    """The pairs whose weighted Jaccard similarity reaches the threshold."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = weights.value

        def vector(grams: bytes, times: bytes) -> tuple[np.ndarray, np.ndarray]:
            found = unpack_sorted(grams)
            return found, weigh(found, unpack(times))

        for batch in batches:
            same = [weighted_jaccard(vector(r["grams_a"], r["times_a"]), vector(r["grams_b"], r["times_b"])) >= SIMILARITY for r in batch.to_pylist()]
            yield batch.select(["a", "b"]).filter(pa.array(same, pa.bool_()))

    side = lambda name: vectors.select(F.col("content").alias(name), F.col("grams").alias(f"grams_{name}"), F.col("times").alias(f"times_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a binary, b binary")


def links_between(groups: DataFrame, classes: DataFrame, vectors: DataFrame, weights) -> DataFrame:
    """Pairs ``a, b`` of similar texts that join all classes with similar texts in a common band group."""

    def compare(table: pa.Table) -> pa.Table:
        numbers = table["class"].combine_chunks().dictionary_encode().indices.to_numpy()
        links = []
        if len(numbers) and numbers.max() > 0:
            weigh, texts = weights.value, []
            for grams, times in zip(table["grams"], table["times"], strict=True):
                found = unpack_sorted(grams.as_py())
                texts.append((found, weigh(found, unpack(times.as_py()))))
            links = link_classes(texts, numbers)
        return pa.table({name: table["content"].take(pa.array([x[k] for x in links], pa.int64())) for k, name in enumerate("ab")})

    # Texts that wait for their comparison grow with the corpus, too.
    texts = blocks_to_compare(meeting_groups(groups, classes, vectors)).hint("merge").join(vectors.drop("rarest"), "content")
    return texts.groupBy("band", "low", "high").applyInArrow(compare, "a binary, b binary")


def text_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``content, class`` of every text that is similar to a different one; a class is named by one of its texts."""
    ship_package(docs.sparkSession)
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs, text))
    sketches = store(sketch(docs, text, weights).groupBy("content").agg(F.first("bands").alias("bands"), F.first("total").alias("total")), "sketches")
    groups = store(band_groups(sketches), "band-groups")
    vectors = shingle_vectors(docs, text, groups, weights)
    links = store(verify(candidates(groups), vectors, weights), "similar-texts")
    more = links_between(groups, connect(links), vectors, weights)
    return connect(links.union(more)).select(F.col("node").alias("content"), F.col("label").alias("class"))


def find_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, class_id, copies`` of every row: the smallest id in its class, and the class's number of rows."""
    wordless = F.coalesce(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(True))
    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = store(named.select("doc_id", content_key(F.col("text")).alias("content"), wordless.alias("wordless")), "documents")
    classes = text_classes(docs, text)
    classed = rows.where("not wordless").join(classes, "content", "left").select("doc_id", F.coalesce("class", "content").alias("class"))
    sizes = classed.groupBy("class").agg(F.min("doc_id").alias("class_id"), F.count(F.lit(1)).alias("copies"))
    alone = rows.where("wordless").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(1).cast("long").alias("copies"))
    return classed.join(sizes, "class").select("doc_id", "class_id", "copies").union(alone)


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of each class, that with the smallest id; of the texts without words, one row for each different text."""
    classes = text_classes(docs, text)
    ids = docs.select(content_key(docs[text]).alias("content"), docs[doc_id].alias("id"))
    kept = (
        ids.groupBy("content").agg(F.min("id").alias("id")).join(classes, "content", "left")
        .groupBy(F.coalesce("class", "content")).agg(F.min(F.struct(F.col("id").isNull(), "id", "content")).alias("first"))
        .select(F.col("first.content").alias("_content"), F.col("first.id").alias("_id"))
    )
    rows = docs.join(kept, content_key(docs[text]) == F.col("_content")).where(docs[doc_id].eqNullSafe(F.col("_id")))
    return rows.dropDuplicates(["_content"]).select(*(docs[c] for c in docs.columns))
