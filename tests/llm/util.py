"""Rows that tests of corpus operators build. All texts, credentials included, are made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, content string, label int, row long"
WORDS = "river stone market window garden letter silver morning travel butter engine yellow paper circle ocean winter".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(60)) for _ in range(words))


def documents(spark, texts, source="a"):
    """Rows with clashing extra columns; ``texts`` are texts or (id, text, source) tuples."""
    rows = [t if isinstance(t, tuple) else (i, t, source) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", s, None, "x", 7, 1) for i, t, s in rows], SCHEMA)
