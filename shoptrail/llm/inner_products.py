"""Exact search for the largest inner products.

Vectors are grouped by length, the longest first, and split into blocks. The best products with
one block of long vectors give each query a lower bound, and so each block a least cosine that a
useful vector must have there. Above 1, the query skips the block. A high cosine confines the
coordinates, which then rule vectors out (coordinate pruning); a low one only asks for a least
length (length pruning). The products of what is left are computed in full and compared.

A query's bound also says how long a vector must be to matter. Queries that reach equally far down
the lengths share a block, and only blocks of vectors within reach are joined to it; of hopeless
pairs of blocks not even the numbers are made. Rows never meet in pairs outside such a block.
Each pair of blocks is a group of its own, so a task holds one pair at a time, however many it gets.
Vectors that are null or empty or hold null or non-finite numbers take no part. A query meets only vectors
with as many components as it has. Equal products rank by the smaller id. Rows may repeat an id;
a query never finds its own id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.llm.shipping import ship_package
from shoptrail.llm.tables import store

#: Vectors in a block, queries in a block, and groups of lengths for each doubling.
BLOCK_VECTORS, BLOCK_QUERIES, LENGTH_STEPS = 4096, 4096, 8
#: Queries multiplied with a block at once.
QUERIES_AT_ONCE = 512
#: From this least cosine on, coordinates rule out more vectors than they cost.
COORDINATE_COSINE = 0.8
SLACK = 1e-9


def usable(vector: Column) -> Column:
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf)
    return vector.isNotNull() & (F.size(vector) > 0) & ~F.exists(vector, bad)


def _rows(values: list, width: int) -> np.ndarray:
    return np.frombuffer(values, np.float64).reshape(-1, width)


def best_products(
    queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query that finds any: its place, and the ids and products of its best vectors at or above its bound.

    The vectors come by falling length.
    """
    lengths, asked = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        least = np.where(bounds > 0, bounds / (asked * lengths[0]) - SLACK, -1.0)
    units = vectors / np.where(lengths > 0, lengths, 1)[:, None]

    def best(q: int, at: np.ndarray, products: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
        good = (products >= bounds[q]) & (ids[at] != query_ids[q])
        at, products = at[good], products[good]
        first = np.lexsort((ids[at], -products))[:k]
        return q, ids[at[first]], products[first]

    for q in np.flatnonzero((least >= COORDINATE_COSINE) & (least <= 1)):
        unit, cosine = queries[q] / asked[q], least[q]
        left = np.arange(len(vectors))
        for c in np.argsort(-np.abs(unit))[:3]:
            spread = math.sqrt(max(0.0, (1 - cosine**2) * (1 - unit[c] ** 2))) + SLACK
            left = left[np.abs(units[left, c] - unit[c] * cosine) <= spread] if unit[c] * cosine <= cosine and abs(unit[c]) < cosine else left
        yield best(q, left, vectors[left] @ queries[q])
    rest = np.flatnonzero(least < COORDINATE_COSINE)
    if len(rest):
        with np.errstate(divide="ignore", invalid="ignore"):
            shortest = np.where(bounds[rest] > 0, bounds[rest] / asked[rest] * (1 - SLACK), 0.0).min()
        enough = np.searchsorted(-lengths, -shortest, side="right")
        products = queries[rest] @ vectors[:enough].T
        for q, own in zip(rest, products, strict=True):
            at = np.flatnonzero(own >= bounds[q])
            yield best(q, at, own[at])


def _search(
    queries: np.ndarray, query_ids: np.ndarray, bounds: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``best_products`` for a few queries at a time, since each takes a number for every vector."""
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        for q, found, products in best_products(queries[part], query_ids[part], bounds[part], vectors, ids, k):
            yield start + q, found, products


def blocks_within_reach(reach: Column, levels: Column) -> Column:
    """How many of the first blocks hold all vectors at least ``reach`` long.

    ``levels`` lists ``level`` and ``end``, the number of blocks up to and including it.
    """
    longest = lambda level: F.pow(F.lit(2.0), (level + 1) / LENGTH_STEPS) * (1 + SLACK)
    return F.array_max(F.transform(F.filter(levels, lambda x: longest(x["level"]) >= reach), lambda x: x["end"]))


def _pack_queries(table: pa.Table) -> pa.Table:
    matrix = np.stack([np.asarray(v, np.float64) for v in table["vector"].to_numpy()])
    return pa.table({
        "width": table["width"][:1], "blocks": table["blocks"][:1], "query_block": table["query_block"][:1], "query_ids": pa.array([table["id"].to_numpy()], pa.list_(pa.int64())),
        "queries": pa.array([matrix.tobytes()], pa.binary()), "bounds": pa.array([table["bound"].to_numpy().tobytes()], pa.binary()),
    })


def _pack(table: pa.Table) -> pa.Table:
    """One block from its rows, by falling length."""
    matrix = np.stack([np.asarray(v, np.float64) for v in table["vector"].to_numpy()])
    order = np.argsort(-np.linalg.norm(matrix, axis=1), kind="stable")
    return pa.table({
        "width": table["width"][:1], "block": table["block"][:1],
        "ids": pa.array([table["id"].to_numpy()[order]], pa.list_(pa.int64())), "vectors": pa.array([matrix[order].tobytes()], pa.binary()),
    })


def top_products(vectors: DataFrame, is_query: Column, k: int, vector: str = "vector", vector_id: str = "id") -> DataFrame:
    """``query_id, rank, id, score``: for each query row, the ``k`` other rows with the largest inner products (all, if fewer)."""
    ship_package(vectors.sparkSession)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    chosen = vectors.select(F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query"))
    rows = store(
        chosen.where(usable(F.col("vector")) & F.col("id").isNotNull())
        .withColumn("width", F.size("vector"))
        .withColumn("level", F.coalesce(F.floor(F.log2(square) / 2 * LENGTH_STEPS), F.lit(-1 << 20))),
        "vectors",
    )
    # Lengths lie within the range of a double, so there are few levels.
    levels = rows.groupBy("width", "level").agg(F.count(F.lit(1)).alias("n"), F.count_if("query").alias("asked"))
    by_length = Window.partitionBy("width").orderBy(F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    parts = F.ceil(F.col("n") / BLOCK_VECTORS)
    levels = store(levels.withColumn("parts", parts).withColumn("before", F.coalesce(F.sum("parts").over(by_length), F.lit(0))), "lengths")
    totals = levels.groupBy("width").agg(
        F.collect_list(F.struct("level", (F.col("before") + F.col("parts")).alias("end"))).alias("levels"),
        F.ceil(F.sum("asked") / BLOCK_QUERIES).alias("query_blocks"),
    )
    packed = "width int, block long, ids array<long>, vectors binary"
    spread = lambda n: F.pmod(F.xxhash64("id"), n)
    blocks = store(
        rows.join(levels, ["width", "level"]).select("width", (F.col("before") + spread(F.col("parts"))).alias("block"), "id", "vector")
        .groupBy("width", "block").applyInArrow(_pack, packed),
        "vector-blocks",
    )
    asked = (
        rows.where("query").join(totals, "width").select("width", spread(F.col("query_blocks")).alias("block"), "id", "vector")
        .groupBy("width", "block").applyInArrow(_pack, packed)
        .select("width", "block", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    )

    def bound(pair: pa.Table) -> pa.Table:
        row = pair.to_pylist()[0]
        ids, queries = np.array(row["query_ids"]), _rows(row["queries"], row["width"])
        bounds = np.full(len(ids), -math.inf)
        if row["ids"]:
            for q, _, products in _search(queries, ids, bounds.copy(), _rows(row["vectors"], row["width"]), np.array(row["ids"]), k):
                if len(products) == k:
                    bounds[q] = products[-1]
        with np.errstate(divide="ignore", invalid="ignore"):
            reach = np.nan_to_num(np.where(bounds > 0, bounds / np.linalg.norm(queries, axis=1), 0.0))
        return pa.table({
            "width": pa.array(np.full(len(ids), row["width"], np.int32)), "id": ids, "vector": pa.array(list(queries), pa.list_(pa.float64())), "bound": bounds, "reach": reach,
        })

    longest = blocks.groupBy("width").agg(F.min_by(F.struct("ids", "vectors"), "block").alias("b")).select("width", "b.*")
    bounded = asked.join(longest, "width", "left").groupBy("width", "block").applyInArrow(bound, "width int, id long, vector array<double>, bound double, reach double")
    bounded = store(
        bounded.join(totals.select("width", "levels"), "width")
        .select("width", "id", "vector", "bound", blocks_within_reach(F.col("reach"), F.col("levels")).alias("blocks")),
        "query-bounds",
    )
    sizes = store(bounded.groupBy("width", "blocks").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("query_blocks")), "query-blocks")
    bounded = (
        bounded.join(sizes, ["width", "blocks"]).withColumn("query_block", spread(F.col("query_blocks"))).drop("query_blocks")
        .groupBy("width", "blocks", "query_block").applyInArrow(_pack_queries, "width int, blocks long, query_block long, query_ids array<long>, queries binary, bounds binary")
    )

    def search(asked: pa.Table, block: pa.Table) -> pa.Table:
        asked, block = asked.to_pylist()[0], block.to_pylist()[0]
        ids, width = np.array(asked["query_ids"]), block["width"]
        found = list(_search(_rows(asked["queries"], width), ids, np.frombuffer(asked["bounds"]), _rows(block["vectors"], width), np.array(block["ids"]), k))
        gather = lambda parts, kind: np.concatenate([np.empty(0, kind), *parts])
        return pa.table({
            "query_id": np.repeat(ids[[f[0] for f in found]] if found else ids[:0], [len(f[1]) for f in found]),
            "id": gather((f[1] for f in found), np.int64), "score": gather((f[2] for f in found), np.float64),
        })

    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    pairs = sizes.withColumn("query_block", each(F.col("query_blocks"))).withColumn("block", each(F.col("blocks"))).drop("query_blocks")
    pair = ["width", "block", "blocks", "query_block"]
    meeting = bounded.withColumn("block", each(F.col("blocks")))
    found = meeting.groupBy(*pair).cogroup(blocks.join(pairs, ["width", "block"]).groupBy(*pair)).applyInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
