"""Group spelling variants: link words that differ by one letter to their most frequent neighbour.

A word pair is near if one inserted, deleted or replaced code point turns one into the other. Such
a pair is equal outside one half of the shorter word, so words are dealt into lists by what stands
outside either half. Each list is sorted and scanned once for each of its words: the edit matrix
keeps a band of three cells in each row, rows of a prefix shared with the previous word are used
again, and once a prefix is more than one edit away, all words that begin with it are skipped.
"""

from __future__ import annotations

import itertools
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptrail.llm.chunks import binary_texts
from shoptrail.llm.shipping import ship_package
from shoptrail.llm.tables import store

#: Runs of A-Z, a-z and U+00C0 to U+00FF in UTF-8 whose ASCII letters are in lower case.
RUNS = re.compile(rb"(?:[a-z]+|(?:\xc3[\x80-\xbf])+)+")
#: Code points and occurrences of a word that counts, and how much more frequent a word's form has to be.
LEAST_LENGTH, LEAST_COUNT, FORM_RATIO = 6, 5, 5
#: Words that a task counts before it hands them on, words in a list before it is split further, and words that a task searches.
HELD_WORDS, LIST_WORDS, TASK_WORDS = 400_000, 50_000, 60_000
LAST = chr(0x10FFFF)


def count_words(texts: DataFrame) -> DataFrame:
    """``word, n`` of the only column's letter runs, with A-Z in lower case; null texts have none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for text in binary_texts(batch.column(0)):
                seen.update(RUNS.findall((text or b"").lower()))
                if len(seen) > HELD_WORDS:
                    yield _table(seen)
                    seen.clear()
        yield _table(seen)

    ship_package(texts.sparkSession)
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _table(seen: Counter[bytes]) -> pa.RecordBatch:
    long = [(w, n) for w, n in seen.items() if len(w) >= LEAST_LENGTH]
    words, counts = zip(*long, strict=True) if long else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(words, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64())], ["word", "n"])


def common_prefix(a: str, b: str, begin: int = 0) -> int:
    at, end = begin, min(len(a), len(b))
    while at < end and a[at] == b[at]:
        at += 1
    return at


def scan(words: list[str], query: str) -> Iterator[int]:
    """Places in the sorted list ``words`` of those exactly one edit away from ``query``.

    ``rows[d]`` holds the distances between a word's first ``d`` code points and the first ``d - 1``,
    ``d`` and ``d + 1`` of the query. Distances from 2 on need not be exact.
    """
    size, padded = len(query), query + "\0\0\0"  # the padding matches nothing and only adds columns that aren't read
    rows, last, at = [(9, 0, 1)], "", 0
    while at < len(words):
        word = words[at]
        del rows[common_prefix(word, last[: len(rows) - 1]) + 1 :]
        last = word
        for depth in range(len(rows), len(word) + 1):
            before, same, after = rows[-1]
            letter = word[depth - 1]
            left = min(before + (depth < 2 or letter != padded[depth - 2]), same + 1)
            middle = min(same + (letter != padded[depth - 1]), after + 1, left + 1)
            right = min(after + (letter != padded[depth]), middle + 1)
            if min(left, middle, right) > 1 or depth > size + 1:
                at = bisect_left(words, word[:depth] + LAST, at + 1)
                break
            rows.append((left, middle, right))
        else:
            place = size - len(word) + 1
            if 0 <= place <= 2 and rows[-1][place] == 1:
                yield at
            at += 1


def near_pairs(words: list[str], shorter: int, begin: int, end: int) -> Iterator[tuple[int, int]]:
    """Near pairs in a sorted list whose shorter word has ``shorter`` code points and whose first difference lies in ``begin`` to ``end``.

    That difference places each pair in exactly one list.
    """
    for i, query in enumerate(words):
        if len(query) == shorter:
            for j in scan(words, query):
                if (len(words[j]) > shorter or j > i) and begin <= min(common_prefix(query, words[j]), shorter - 1) < end:
                    yield i, j


def _lists(word: Column, holes: Column) -> Column:
    """Each hole (``shorter, begin, end``) with the parts of the word outside it."""
    outside = lambda h: F.struct(
        h["shorter"].alias("shorter"), h["begin"].alias("begin"), h["end"].alias("end"),
        F.substring(word, F.lit(1), h["begin"]).alias("left"),
        F.substring(word, F.length(word) - h["shorter"] + h["end"] + 1, h["shorter"] - h["end"]).alias("right"),
    )
    return F.transform(holes, outside)


def _hole(shorter: Column, begin: Column, end: Column) -> Column:
    return F.struct(shorter.alias("shorter"), begin.alias("begin"), end.alias("end"))


def find_near_words(words: DataFrame, list_words: int = LIST_WORDS) -> DataFrame:
    """``word, n, near, near_n``: every near pair of the distinct ``words`` (``word, n``), once in each direction.

    A list of more than ``list_words`` words is split by the place of the differing letter itself,
    which leaves few words in each list however many there are.
    """
    halves = []
    for longer in (0, 1):  # a word may be the shorter or the longer one of a pair
        size = F.length("word") - longer
        middle = F.floor(size / 2).cast("int")
        halves += [_hole(size, F.lit(0), middle), _hole(size, middle, size)]
    dealt = store(words.select("word", "n", F.explode(_lists(F.col("word"), F.array(*halves))).alias("list")), "word-lists")
    # At most 4 * words / list_words lists are that long.
    long = dealt.groupBy("list").count().where(F.col("count") > list_words).select("list", F.lit(True).alias("is_long"))
    places = F.transform(F.sequence(F.col("list.begin"), F.col("list.end") - 1), lambda i: _hole(F.col("list.shorter"), i, i + 1))
    finer = F.when(F.col("is_long"), _lists(F.col("word"), places)).otherwise(F.array("list"))
    final = dealt.join(F.broadcast(long), "list", "left").select("word", "n", F.explode(finer).alias("list"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        found: list[tuple[str, int, str, int]] = []
        for (shorter, begin, end, _, _), group in itertools.groupby(rows, key=lambda r: r[:5]):
            texts, counts = zip(*(r[5:] for r in group), strict=True)
            for i, j in near_pairs(list(texts), shorter, begin, end) if len(texts) > 1 else ():
                found += [(texts[i], counts[i], texts[j], counts[j]), (texts[j], counts[j], texts[i], counts[i])]
            if len(found) > 20_000:
                yield _pairs(found)
                found = []
        yield _pairs(found)

    ship_package(words.sparkSession)
    flat = final.select("list.*", "word", "n")
    keys = flat.columns[:5]
    tasks = dealt.count() // TASK_WORDS + 1
    return flat.repartition(tasks, *keys).sortWithinPartitions(*keys, "word").mapInArrow(search, "word string, n long, near string, near_n long")


def _pairs(found: list[tuple[str, int, str, int]]) -> pa.RecordBatch:
    columns = zip(*found, strict=True) if found else ((),) * 4
    types = [pa.string(), pa.int64(), pa.string(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["word", "n", "near", "near_n"])


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``word, form``: the last word that the forms lead to.

    Each round doubles the steps taken. A form is at least ``FORM_RATIO`` times as frequent as its
    word, so there are no circles and few rounds.
    """
    roots = store(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        step = store(step, "word-roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def group_spellings(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each frequent word in ``docs``.

    Words are letter runs of at least ``LEAST_LENGTH`` code points and ``LEAST_COUNT`` occurrences. A
    word's ``form`` is its near word of largest count (ties: the first in code-point order), if that
    count is ``FORM_RATIO`` times its own or more; ``root`` follows forms to the last. Null and empty
    texts have no words.
    """
    counted = count_words(docs.select(text)).where((F.col("n") >= LEAST_COUNT) & (F.length("word") >= LEAST_LENGTH))
    words = store(counted, "words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = find_near_words(words).groupBy("word", "n").agg(F.count("near").alias("n_near"), best.alias("best"))
    frequent = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    near = store(
        near.select("word", "n_near", F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.rank")).alias("form_n")),
        "near-words",
    )
    roots = follow_forms(near.where(F.col("form").isNotNull()))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
