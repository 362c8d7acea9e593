"""Byte-level BPE: encode texts to token ids and decode them again.

Encoding splits a text into short pieces and merges each piece's byte symbols in rank
order. The candidate merges wait in a priority queue; the symbols form a doubly linked
list, so a merge touches only its neighbours, and queue entries whose symbols have since
changed are skipped. Decoding joins the vocabulary's byte strings.

A null text encodes like an empty one, to no ids. Letters that Unicode added after the
tokenizer's own tables were made may be split differently.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shoptrail.llm.shipping import ship_package

PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Pieces remembered per Python worker, and the longest piece worth remembering.
CACHED_PIECES, CACHED_LENGTH = 400_000, 48


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = itertools.count(0x100)
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Codec(dict):
    """Encoder and decoder of one vocabulary; as a dict, the ids of the pieces seen so far."""

    def __init__(self, spec: str):
        super().__init__()
        parsed = json.loads(spec)
        symbols = byte_symbols()
        vocab = parsed["model"]["vocab"]
        to_byte = {s: b for b, s in enumerate(symbols)}
        self.byte_ids = [vocab[s] for s in symbols]
        self.strings = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        self.merges = {}
        for rank, pair in enumerate(parsed["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocab[a], vocab[b]] = rank, vocab[a + b]
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.strings |= {i: text.encode() for text, i in self.special.items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, longest_first)) + ")") if self.special else None

    def __missing__(self, piece: str) -> list[int]:
        ids = self.merge(piece.encode("utf-8", "replace"))
        if len(piece) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        ids = [self.byte_ids[b] for b in piece]
        end = len(ids)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        waiting: list[tuple[int, int, int]] = []

        def offer(at: int) -> None:
            found = self.merges.get((ids[at], ids[after[at]]))
            if found:
                heapq.heappush(waiting, (found[0], at, found[1]))

        for at in range(end - 1):
            offer(at)
        while waiting:
            rank, at, merged = heapq.heappop(waiting)
            gone = after[at]
            if ids[at] < 0 or gone >= end or self.merges.get((ids[at], ids[gone])) != (rank, merged):
                continue  # stale: one of the two symbols was merged meanwhile
            ids[at], ids[gone], after[at] = merged, -1, after[gone]
            if after[at] < end:
                before[after[at]] = at
                offer(at)
            if before[at] >= 0:
                offer(before[at])
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> array:
        ids = array("i")
        for part in self.special_pattern.split(text) if self.special_pattern else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.extend(itertools.chain.from_iterable(map(self.__getitem__, PIECES.findall(part))))
        return ids

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    """One codec for each Python worker, so that tasks share the remembered pieces."""
    return Codec(spec)


def _lists(rows: list[array]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    values = np.concatenate([np.frombuffer(r, dtype=np.int32) for r in rows]) if len(offsets) > 1 else []
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int32()))


def bpe_functions(
    spark: SparkSession, tokenizer_file: str
) -> tuple[Callable[[Column], Column], Callable[[Column], Column]]:
    """``(encode, decode)`` as column functions: text to array<int> and back.

    The tokenizer file is read once, by the driver, and sent to the executors.
    """
    ship_package(spark)
    spec = spark.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        own = codec(spec.value)
        return _lists([own.encode(t.as_py() or "") for t in texts])

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        own = codec(spec.value)
        return pa.array([own.decode(r.values.to_numpy(zero_copy_only=False).tolist()) if r.is_valid else "" for r in rows], pa.string())

    # Not to be repeated by the optimiser where several columns use the ids.
    return encode.asNondeterministic(), decode
