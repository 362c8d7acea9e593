"""Vector codes against a direct version with Python's whole numbers. All vectors are made up."""

import hashlib
import itertools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from shoptrail.llm.queries import vector_codes
from shoptrail.llm.vector_codes import hilbert_order


def expected(rows):
    """``rows`` are (id, vector, label)."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], lab) for i, v, lab in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // 8
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    books, near = [], []
    for p in range(8):
        parts = [v[p * width : (p + 1) * width] for _, v, _ in kept]
        book = parts[:16]
        for last in [False] * 6 + [True]:
            chosen = [min(range(len(book)), key=lambda e: (apart(part, book[e]), e)) for part in parts]
            if not last:
                groups = defaultdict(list)
                for part, e in zip(parts, chosen):
                    groups[e].append(part)
                book = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if groups[e] else old for e, old in enumerate(book)]
        books.append(book)
        near.append([(e, apart(part, book[e])) for part, e in zip(parts, chosen)])
    errors = [sum(n[i][1] for n in near) for i in range(len(kept))]
    of_label = Counter()
    for (_, _, label), error in zip(kept, errors):
        of_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{n[k][0]:02x}" for n in near), errors[k], of_label[lab], digest) for k, (i, _, lab) in enumerate(kept)}


def check(spark, tmp_path, rows):
    frame = spark.createDataFrame([(i, v, lab, "x") for i, v, lab in rows], "vec_id long, embedding array<double>, label int, code string")
    frame.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = vector_codes(spark, str(tmp_path)).collect()
    assert len({r.vec_id for r in got}) == len(got)
    assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in got} == expected(rows)


def test_codes_equal_a_direct_version(spark, tmp_path):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(700, 24)) * draw.choice([0.01, 0.2, 1], size=(700, 1))).tolist()
    vectors[5] = vectors[3]
    vectors[100:300] = [vectors[3]] * 200
    bad = [None, [], [None] * 24, [float("nan")] * 24, [1.0] * 23 + [float("-inf")]]
    rows = [(900 - i, v, [None, 1, 2][i % 3]) for i, v in enumerate([*vectors, *bad])]
    check(spark, tmp_path / "a", rows)
    # Far more rows in tight clusters than in a block, so that whole blocks go to one entry.
    centres = draw.normal(size=(5, 16)) * 20
    check(spark, tmp_path / "b", [(i, (centres[i % 5] + draw.normal(size=16) / 1000).tolist(), 1) for i in range(1500)])
    check(spark, tmp_path / "c", [(i, [x * 300.0 for x in v[:8]], 1) for i, v in enumerate(vectors[:9])])


def test_stored_embeddings(spark, odd):
    rows = [(r.vec_id, r.embedding, r.label) for r in spark.read.parquet(f"{odd}/embeddings.parquet").collect()]
    got = {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in vector_codes(spark, odd).collect()}
    assert got == expected(rows)


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "vec_id long, embedding array<double>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert vector_codes(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("axes", [2, 3])
def test_hilbert_order_visits_neighbours(axes):
    cells = np.array(list(itertools.product(range(8), repeat=axes)))
    walk = cells[hilbert_order(cells, bits=3)]
    assert (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()
