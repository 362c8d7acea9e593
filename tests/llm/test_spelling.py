"""Spelling variants against all pairs of words. Words and texts are made up for the tests."""

import random
from collections import Counter

import pytest

from shoptrail.llm.spelling import find_near_words, follow_forms, group_spellings, scan
from tests.llm.util import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(seed, words, letters="abé", least=6):
    """Words of few letters, so that many are near each other."""
    draw = random.Random(seed)
    made = {"".join(draw.choice(letters) for _ in range(draw.randrange(least, 10))) for _ in range(words)}
    return sorted(made | {"a" * n for n in (6, 7, 8, 300, 301)})


def test_scan_finds_exactly_the_words_one_edit_away():
    words = sorted({*variants(1, 400, least=1), "b"})
    for query in words:
        assert [words[i] for i in scan(words, query)] == [w for w in words if one_edit(w, query)]


@pytest.mark.parametrize("list_words", [50_000, 3])
def test_near_words_equal_brute_force(spark, list_words):
    words = variants(2, 350)
    frame = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = Counter((r.word, r.near, r.n, r.near_n) for r in find_near_words(frame, list_words).collect())
    assert got == Counter((a, b, i, j) for i, a in enumerate(words) for j, b in enumerate(words) if one_edit(a, b))


def expected(counts):
    form = {}
    for word, n in counts.items():
        near = sorted((-m, w) for w, m in counts.items() if one_edit(word, w))
        form[word] = (len(near), near[0][1] if near and -near[0][0] >= 5 * n else None)
    out = {}
    for word, n in counts.items():
        root = word
        while form[root][1]:
            root = form[root][1]
        out[word] = (form[word][1], root, n, form[word][0], counts.get(form[word][1]))
    return out


def test_spellings_of_documents(spark):
    draw = random.Random(3)
    counts = {w: draw.choice([4, 5, 5, 25, 26, 125, 700]) for w in variants(4, 120)} | {"short": 50, "éééééé": 5, "Éééééé": 25}
    tokens = [w for w, n in counts.items() for _ in range(n)]
    draw.shuffle(tokens)
    texts = [draw.choice(" 1_\n.").join(w.upper() if w.isascii() else w for w in tokens[i : i + 90]) for i in range(0, len(tokens), 90)]
    got = group_spellings(documents(spark, [None, "", " 12 ", *texts]))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {r.word: tuple(r)[1:] for r in got.collect()} == expected({w: n for w, n in counts.items() if n >= 5 and len(w) >= 6})
    assert group_spellings(documents(spark, [])).count() == 0


def test_forms_are_followed_to_the_last(spark):
    chain = spark.createDataFrame([(str(i), str(i + 1)) for i in range(11)] + [("x", "3")], "word string, form string")
    assert {r.word: r.root for r in follow_forms(chain).collect()} == {**{str(i): "11" for i in range(11)}, "x": "11"}
