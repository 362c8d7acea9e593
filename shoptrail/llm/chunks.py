"""Counting n-grams of a large corpus by hash, packed into arrays.

Documents are gathered into chunks, each with a small vocabulary of its own. A chunk sends its
distinct n-gram hashes, sorted and packed, to buckets; each bucket adds them up over all
chunks. So a frequent n-gram costs one entry for each chunk, not one row for each occurrence.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

#: Tokens gathered in a chunk, and n-grams expected in a bucket.
CHUNK_TOKENS, BUCKET_GRAMS = 700_000, 4_000_000


class Vocabulary(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number

    def hashes(self) -> np.ndarray:
        return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in self), np.uint64, len(self))


def split_text(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case; null has none."""
    return text.lower().split() if text else []


def pack(values: np.ndarray) -> bytes:
    """Non-negative integers, compressed byte plane by byte plane."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(8, -1).T).view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data), dtype=np.uint64)


def extend_hashes(earlier: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of n-grams from those of their first n - 1 words and of their last."""
    mixed = earlier * np.uint64(0x9E3779B97F4A7C15) + word
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


class Packed(NamedTuple):
    bucket: int
    grams: bytes
    counts: bytes


def by_bucket(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order that puts sorted hashes together by bucket, and where each bucket begins."""
    bucket = (hashes % np.uint64(buckets)).astype(np.int64)
    return np.argsort(bucket, kind="stable"), np.searchsorted(np.sort(bucket), np.arange(buckets + 1))


def pack_by_bucket(hashes: np.ndarray, counts: np.ndarray, buckets: int, unsent_bits: int = 8) -> Iterator[Packed]:
    """One entry for each bucket that has any of these sorted hashes.

    The lowest bits aren't sent. The bucket stands in for 8 of them; with 16 unsent, one n-gram in
    some 70 million is taken for another one of its bucket.
    """
    order, begins = by_bucket(hashes, buckets)
    for b, (i, j) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
        if i < j:
            at = order[i:j]
            yield Packed(b, pack_sorted(hashes[at] >> np.uint64(unsent_bits)), pack(counts[at]))


def add_up(grams: Iterable[bytes], counts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Distinct hashes of one bucket, their totals, where each entry's hashes stand among them, and the entries' lengths."""
    parts = [unpack_sorted(g) for g in grams]
    distinct, places = np.unique(np.concatenate(parts), return_inverse=True)
    own = np.concatenate([unpack(c) for c in counts]).astype(np.float64)
    totals = np.bincount(places, weights=own, minlength=len(distinct)).astype(np.int64)
    return distinct, totals, places, [len(p) for p in parts]


def each_row(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows of batches, each converted only when its turn comes."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def binary_texts(column: pa.Array) -> list[bytes | None]:
    return column.cast(pa.large_binary()).to_pylist()
