"""Compress vectors to short codes: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks are learned by repeated assignment and averaging in exact integer arithmetic, so results
don't depend on how rows are dealt over tasks. Vectors are packed once: each task sorts the parts of
its vectors along a Hilbert curve and cuts them into flat blocks, each with the smallest and largest
component values and the sum of its rows. In each round, distances from these boxes to the entries
leave a shortlist for each block. A block with one entry on its list is assigned whole, by its sum;
the rows of other blocks are compared with the listed entries only.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.shipping import ship_package
from shoptrail.llm.tables import store

#: Rows of a block, and components that a task packs at once.
BLOCK_ROWS, PACKED_COMPONENTS = 128, 1_500_000
#: Bits of each component that the order along the Hilbert curve goes by.
HILBERT_BITS = 4
#: Integers stay below this size, so that squared errors fit a long; below the second one, floats hold them exactly, too.
LIMIT, FLOAT_LIMIT = 1 << 27, 1 << 20


class Blocks(NamedTuple):
    """One part of some vectors in Hilbert order: where each row stood, the rows, and each block's box and sum."""

    place: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def hilbert_order(rows: np.ndarray, bits: int = HILBERT_BITS) -> np.ndarray:
    """Order of points along a Hilbert curve through the box that holds them (Skilling's transform)."""
    low = rows.min(axis=0)
    span = np.maximum(rows.max(axis=0) - low, 1)
    axes = ((rows - low) * ((1 << bits) - 1) // span).T.copy()
    for bit in (1 << np.arange(bits - 1, 0, -1)).tolist():
        for i, axis in enumerate(axes):
            swap = np.where(axis & bit, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(axis & bit, bit - 1, swap)
            if i:
                axis ^= swap
    for i in range(1, len(axes)):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for bit in (1 << np.arange(bits - 1, 0, -1)).tolist():
        flips ^= np.where(axes[-1] & bit, bit - 1, 0)
    axes ^= flips
    # The highest bits of all axes come first, then the next ones.
    planes = [(axis >> bit) & 1 for bit in range(bits - 1, -1, -1) for axis in axes]
    keys = np.packbits(np.array(planes, np.uint8), axis=0)
    return np.lexsort(keys[::-1])


def pack_blocks(rows: np.ndarray) -> Blocks:
    place = hilbert_order(rows)
    rows = rows[place]
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    return Blocks(
        place.astype(np.int32), rows.astype(np.int32),
        np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts), np.add.reduceat(rows, starts),
    )


def shortlist(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box and entry, whether the entry may be the nearest one of some point in the box, ties included."""
    below, above = low[:, None] - entries, entries - high[:, None]
    nearest = (np.maximum(np.maximum(below, above), 0) ** 2).sum(axis=2)
    farthest = (np.maximum(np.abs(entries - low[:, None]), np.abs(high[:, None] - entries)) ** 2).sum(axis=2)
    return nearest <= farthest.min(axis=1, keepdims=True)


def distances(rows: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances between integer points."""
    small = max(np.abs(rows).max(), np.abs(entries).max()) < FLOAT_LIMIT and rows.shape[1] < 1000
    if not small:
        return ((rows[:, None].astype(np.int64) - entries) ** 2).sum(axis=2)
    rows, entries = rows.astype(np.float64), entries.astype(np.float64)
    return ((rows**2).sum(axis=1)[:, None] - 2 * rows @ entries.T + (entries**2).sum(axis=1)).astype(np.int64)


def add_up_entries(blocks: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many rows are nearest to each entry, and their sums."""
    counts, totals = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    listed = shortlist(blocks.low, blocks.high, entries)
    sizes = np.minimum(BLOCK_ROWS, len(blocks.rows) - BLOCK_ROWS * np.arange(len(listed)))
    whole = listed.sum(axis=1) == 1
    only = listed[whole].argmax(axis=1)
    np.add.at(counts, only, sizes[whole])
    np.add.at(totals, only, blocks.total[whole])
    for b in np.flatnonzero(~whole):
        rows, near = blocks.rows[b * BLOCK_ROWS : (b + 1) * BLOCK_ROWS], np.flatnonzero(listed[b])
        chosen = near[distances(rows, entries[near]).argmin(axis=1)]
        np.add.at(counts, chosen, 1)
        np.add.at(totals, chosen, rows)
    return counts, totals


def assign_rows(blocks: Blocks, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row and the squared distance to it, in the rows' first order."""
    chosen, error = np.empty(len(blocks.rows), np.uint8), np.empty(len(blocks.rows), np.int64)
    for b, listed in enumerate(shortlist(blocks.low, blocks.high, entries)):
        span, near = slice(b * BLOCK_ROWS, (b + 1) * BLOCK_ROWS), np.flatnonzero(listed)
        apart = distances(blocks.rows[span], entries[near])
        best = apart.argmin(axis=1)
        chosen[blocks.place[span]] = near[best]
        error[blocks.place[span]] = np.take_along_axis(apart, best[:, None], axis=1)[:, 0]
    return chosen, error


def _packed(vectors: DataFrame, size: int, parts: int) -> DataFrame:
    """Vectors packed by the thousand: ``kept``, the other columns' rows in Arrow's stream format, and ``parts``, their blocks."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) * size >= PACKED_COMPONENTS:
                yield packed(held)
                held = []
        if any(b.num_rows for b in held):
            yield packed(held)

    def packed(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        flat = np.concatenate([c.flatten().to_numpy() for c in table["steps"].chunks])
        blocks = [tuple(pack_blocks(part)) for part in np.split(flat.reshape(-1, size), parts, axis=1)]
        kept, sink = table.drop_columns(["steps"]), pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, kept.schema) as out:
            out.write_table(kept)
        return pa.RecordBatch.from_pydict({"kept": [sink.getvalue().to_pybytes()], "parts": [pickle.dumps(blocks)]})

    return vectors.mapInArrow(pack, "kept binary, parts binary")


def _each_packed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, list[Blocks]]]:
    for batch in batches:
        for kept, parts in zip(*batch.columns, strict=True):
            yield kept.as_py(), [Blocks(*b) for b in pickle.loads(parts.as_py())]


def _improve(packed: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: each entry becomes the average, rounded down, of the parts nearest to it; unused entries stay."""
    parts, entries, width = books.shape
    sums = [f"sum_{i}" for i in range(width)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros((parts, entries), np.int64), np.zeros(books.shape, np.int64)
        for _, blocks in _each_packed(batches):
            for part in range(parts):
                found = add_up_entries(blocks[part], books[part])
                counts[part] += found[0]
                totals[part] += found[1]
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *totals[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["part", "entry", "rows", *sums])

    found = packed.mapInArrow(count, ", ".join(f"{c} long" for c in ["part", "entry", "rows", *sums]))
    better = books.copy()
    # One row for each entry of the codebooks.
    for row in found.groupBy("part", "entry").agg(F.sum("rows"), *map(F.sum, sums)).collect():
        better[row[0], row[1]] = [total // row[2] for total in row[3:]]
    return better


def _steps(vector: Column, scale: int) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def compress_vectors(
    rows: DataFrame, vector: str, row_id: str, scale: int, parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, np.ndarray]:
    """``rows`` with ``code`` and ``error`` in place of ``vector``, and the codebooks (parts x entries x components).

    Components become whole multiples of 1 / ``scale``, rounded down. Codebooks start as the parts of
    the rows with the smallest ids. ``code`` has two hexadecimal digits for each part, ``error`` is the
    squared distance between a vector and what its code stands for, in those units.

    Left out are vectors that are null or empty, hold null or non-finite components or such beyond
    ``LIMIT`` units, or that differ in length from the first usable one, whose length ``parts`` has to
    divide. Rows with null ids come last at the start. At most 256 entries fit a code.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) * scale < LIMIT - 1))
    fits = (F.size(vector) > 0) & (F.size(vector) % parts == 0) & F.coalesce(usable, F.lit(False))
    others = [c for c in rows.columns if c != vector]
    whole = rows.where(fits).select(*others, _steps(F.col(vector), scale).alias("steps"))
    nulls_last = [F.col(row_id).asc_nulls_last(), F.col("steps")]
    size = whole.orderBy(*nulls_last).select(F.size("steps")).first()
    size = size[0] if size else parts
    whole = whole.where(F.size("steps") == size)
    first = [r.steps for r in whole.orderBy(*nulls_last).select("steps").limit(entries).collect()]
    books = np.array(first, np.int64).reshape(-1, parts, size // parts).swapaxes(0, 1).copy()

    ship_package(rows.sparkSession)
    packed = store(_packed(whole, size, parts), "packed-vectors")
    for _ in range(rounds if first else 0):
        books = _improve(packed, books)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kept, blocks in _each_packed(batches):
            found = [assign_rows(b, book) for b, book in zip(blocks, books, strict=True)]
            digits = np.stack([chosen for chosen, _ in found], axis=1).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            table = pa.ipc.open_stream(kept).read_all()
            table = table.append_column("code", pa.array(codes)).append_column("error", pa.array(sum(e for _, e in found)))
            yield from table.combine_chunks().to_batches()

    schema = whole.select(*others, F.lit("").alias("code"), F.lit(0).cast("long").alias("error")).schema
    return packed.mapInArrow(assign, schema), books
