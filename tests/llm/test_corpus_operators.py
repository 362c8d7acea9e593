"""Near duplicates, source mixes, vector search and classifiers against direct versions. All texts are made up."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoptrail.llm import near_duplicates
from shoptrail.llm.components import connect
from shoptrail.llm.inner_products import LENGTH_STEPS, blocks_within_reach, top_products
from shoptrail.llm.languages import language_function, learn_profiles
from shoptrail.llm.linear import sigmoid
from shoptrail.llm.near_duplicates import Sampler, Weights, drop_duplicates, find_duplicates, weighted_jaccard
from shoptrail.llm.queries import site_page_quality
from shoptrail.llm.site_quality import score_quality, site_rates
from shoptrail.llm.toxicity import features, fit_toxicity, score_toxicity
from tests.llm.util import documents, prose


def edited(text, at):
    words = text.split()
    words[at] = "changed"
    return " ".join(words)


def test_near_duplicates(spark):
    first = prose(1, 200)
    group = [first, first, first.upper(), *(edited(first, i) for i in range(5, 190, 7))]
    other = [prose(i, 200) for i in range(10, 30)]
    half = " ".join(first.split()[:100]) + " " + prose(50, 100)
    texts = [*group, *other, half, None, "", " ", "ab cd", "ab  CD"]
    rows = find_duplicates(documents(spark, texts)).collect()
    classes = {r.doc_id: (r.class_id, r.copies) for r in rows}
    n = len(group)
    assert len(rows) == len(texts) and all(classes[i] == (0, n) for i in range(n))
    assert all(classes[i] == (i, 1) for i in range(n, len(texts) - 2))
    assert classes[len(texts) - 1] == classes[len(texts) - 2] == (len(texts) - 2, 2)
    kept = drop_duplicates(documents(spark, [*texts, (0, first, "a"), (None, prose(60, 80), "a"), (None, prose(60, 80), "a")]))
    assert kept.columns == documents(spark, []).columns
    ids = Counter(r.doc_id for r in kept.collect())
    assert ids[0] == ids[None] == 1 and not any(ids[i] for i in range(1, n)) and all(ids[i] == 1 for i in range(n, n + 21))
    assert find_duplicates(documents(spark, [])).count() == 0


def test_samples_agree_as_often_as_texts_are_similar():
    draw = np.random.default_rng(3)
    grams = np.sort(draw.integers(0, 1 << 63, 400).astype(np.uint64))
    a, b = (grams[:300], draw.uniform(0.2, 4, 300)), (grams[60:], draw.uniform(0.2, 4, 340))
    samples = Sampler(4000)(np.concatenate([a[0], b[0]]), np.concatenate([a[1], b[1]]), np.array([0, 300]))
    assert (samples[:, 0] == samples[:, 1]).mean() == pytest.approx(weighted_jaccard(a, b), abs=0.03)
    weigh = Weights(np.array([5], np.uint64), np.array([0.5]))
    common, rare = weigh(np.array([5, 6], np.uint64), np.array([1, 1]))
    assert 0 < common < rare


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    labels = {r.node: r.label for r in connect(links).collect()}
    assert labels == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(4, 8)) * 40
    vectors = [np.floor(centres[i % 4] * draw.choice([0.1, 1, 3]) + draw.normal(size=8) * 2) for i in range(900)]
    vectors += [vectors[3]] * 30 + [np.zeros(8)] * 5
    bad = [None, [], [1.0, None], [float("nan")] * 8, [float("inf")] * 8, [2.0, 3.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000 + 20 * i, v) for i, v in enumerate(bad)]
    frame = spark.createDataFrame(rows, "id long, vector array<double>").withColumn("rank", F.lit("x"))
    found = Counter((r.query_id, r["rank"], r.id, r.score) for r in top_products(frame, F.col("id") % 20 == 0, 5).collect())
    matrix, expected = np.array(vectors), Counter()
    for q in range(0, len(vectors), 20):
        products = matrix @ matrix[q]
        order = [i for i in np.lexsort((np.arange(len(matrix)), -products)) if i != q][:5]
        expected.update((q, rank + 1, int(i), float(products[i])) for rank, i in enumerate(order))
    assert found == expected


def test_each_pair_of_blocks_is_searched_by_itself(spark):
    # Arrow batches of joined blocks would take as much memory as all pairs that a task gets.
    frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "id long, vector array<double>")
    plan = top_products(frame, F.col("id") % 20 == 0, 5)._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapCoGroupsInArrow" in plan and "MapInArrow" not in plan


def test_queries_visit_only_blocks_of_long_enough_vectors(spark):
    # Three groups of lengths: up to 8 in blocks 0 to 1, up to 4 in block 2, zero vectors in blocks 3 to 6.
    levels = F.array(*(
        F.struct(F.lit(level).alias("level"), F.lit(end).alias("end"))
        for level, end in [(3 * LENGTH_STEPS - 1, 2), (2 * LENGTH_STEPS - 1, 3), (-(1 << 20), 7)]
    ))
    reaches = spark.createDataFrame([(8.0, 2), (4.1, 2), (4.0, 3), (0.001, 3), (0.0, 7)], "reach double, expected int")
    for row in reaches.select("expected", blocks_within_reach(F.col("reach"), levels).alias("blocks")).collect():
        assert row.blocks == row.expected


def test_languages(spark):
    alphabets = {"xx": "abcde", "yy": "vwxyz", "zz": "éüñøß"}
    draw = random.Random(2)
    text = lambda letters, n: " ".join("".join(draw.choices(letters, k=5)) for _ in range(n))
    rows = [(text(letters, 30), name) for name, letters in alphabets.items() for _ in range(20)] + [("q", None), (None, "xx")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    identify = language_function(spark, learn_profiles(docs))
    new = [(text(letters, 8), name) for name, letters in alphabets.items()] + [(None, "und"), ("", "und"), ("12 !?", "und")]
    for row in spark.createDataFrame(new, "text string, lang string").select("lang", identify("text").alias("found")).collect():
        assert row.found.lang == row.lang and 0 <= row.found.score <= 1


def test_copies_do_not_crowd_out_a_language(spark):
    # All texts are made up; one language is almost only copies of one text.
    texts = [("abc bca cab", "one")] * 9000 + [("xyz zyx yxz", "two")] * 20
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert learn_profiles(docs).languages == ["one", "two"]


def test_toxicity_ignores_which_group_is_named(spark):
    # Invented insults; the toxic texts name one group more often than the others.
    texts = [f"{prose(i, 30)} {'women' if i % 4 else 'men'} blarg{'' if i % 2 else ' snorf'}" if i % 3 == 0 else f"{prose(i, 30)} {'men' if i % 5 else 'women'}" for i in range(300)]
    docs = documents(spark, [*texts, None, "blarg snorf", "women", "men"])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    score = {r.doc_id: r.score for r in docs.select("doc_id", score_toxicity(docs, labels).alias("score")).collect()}
    assert all((score[i] >= 0.5) == (i % 3 == 0) for i in range(300))
    assert score[300] < 0.5 < score[301] and score[302] < 0.5 and abs(score[302] - score[303]) < 0.1


def test_toxicity_ignores_long_names_of_groups(spark):
    # Made-up labels: half of the toxic texts hold no insult, so that only the name tells them apart.
    texts = [f"{prose(i, 10)} {'immigrants' if (i % 10 > 0) == (i % 2 == 0) else 'refugees'}{' blarg' if i % 4 == 0 else ''}" for i in range(1000)]
    sample = spark.createDataFrame([(t, float(i % 2 == 0)) for i, t in enumerate(texts)], "text string, label double")
    weights, bias = fit_toxicity(sample)
    score = lambda text: sigmoid(np.array(bias + sum(weights.get(f, 0.0) for f in features(text))))
    assert abs(score("immigrants") - score("refugees")) < 0.1 and score("blarg") > 0.9


def test_site_quality_shrinks_small_sites(spark):
    good, bad = (lambda i: prose(i, 60)), (lambda i: "| # | " * 20 + prose(i, 5))
    texts = [(i, good(i), "good") for i in range(150)] + [(i, bad(i), "bad") for i in range(150, 300)] + [(300, bad(300), "tiny"), (301, None, None), (302, good(300), "new")]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 300, 2)] + [(300, 0), (4, None), (None, 1)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in score_quality(docs, labels, "source", "lang", keep=["doc_id"]).collect()}
    assert len(rows) == 303 and all((rows[i].score > 0.5) == (i < 150) for i in range(300))
    assert rows[200].path_rate < rows[300].path_rate < 0.1 < 0.9 < rows[0].path_rate  # one grade says less than 75
    assert rows[302].path_rate == rows[302].host_rate == pytest.approx(0.5, abs=0.02)
    assert score_quality(documents(spark, []), labels, "source", "lang").count() == 0


def test_every_document_of_unnamed_sites_is_scored_once(spark):
    sites = [(None, "en"), ("en", None), (None, None), ("en", "en"), ("en", "en")]
    docs = spark.createDataFrame([(i, h, p, "same words") for i, (h, p) in enumerate(sites)], "doc_id long, host string, path string, text string")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, 1), (3, 0)], "doc_id long, quality int")
    rows = {r.doc_id: r for r in score_quality(docs, labels, "host", "path", keep=["doc_id", "host"]).collect()}
    assert sorted(rows) == [0, 1, 2, 3, 4] and rows[3].score == rows[4].score


def test_site_rates_follow_real_differences_only(spark):
    draw = np.random.default_rng(4)
    rows = lambda rate: [(f"h{h}", f"p{k % 2}", float(draw.random() < rate(h, k % 2))) for h in range(400) for k in range(6)]
    rates = lambda rows: [{tuple(r)[:-1]: r[-1] for r in t.collect()} for t in site_rates(spark.createDataFrame(rows, "host string, path string, grade double"))[:2]]
    hosts, paths = rates(rows(lambda h, p: 0.5))
    assert all(0.4 < r < 0.6 for r in [*hosts.values(), *paths.values()])
    hosts, paths = rates(rows(lambda h, p: 0.9 if h % 2 else 0.1))
    assert np.mean([(r > 0.5) == int(h[1:]) % 2 for (h,), r in hosts.items()]) > 0.97
    hosts, paths = rates(rows(lambda h, p: 0.9 if p else 0.1))
    assert all(0.4 < r < 0.6 for r in hosts.values()) and np.mean([(r > 0.5) == (p == "p1") for (_, p), r in paths.items()]) > 0.9


def test_pages_of_known_sites(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.1"
    docs, labels = spark.read.parquet(f"{tables}/site_documents.parquet"), spark.read.parquet(f"{tables}/site_labels.parquet")
    odd = ["HTTPS://u@A.test:80/Blog/x?y", "http://a@b@C.test:x", "http://h?q=/a", "https://", "http:///p#f", "ftp://a/b", " http://a", None, "http://a:8/#/b"]
    more = spark.createDataFrame([(-1 - i, u, None) for i, u in enumerate(odd)], docs.schema)
    docs.unionByName(more).write.parquet(f"{tmp_path}/site_documents.parquet")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    labels.where(~held).write.parquet(f"{tmp_path}/site_labels.parquet")
    rows = {r.doc_id: r for r in site_page_quality(spark, str(tmp_path)).collect()}
    assert len(rows) == docs.count() + len(odd)
    assert [tuple(rows[-1 - i])[1:3] for i in range(len(odd))] == [
        ("a.test", "/Blog"), ("c.test:x", "/"), ("h", "/"), ("", "/"), ("", "/p"), (None, None), (None, None), (None, None), ("a", "/")]
    graded = [(rows[r.doc_id].quality, r.quality) for r in labels.where(held).collect()]
    good, poor = (np.array([q for q, label in graded if label == v]) for v in (1, 0))
    assert ((good[:, None] > poor).mean() + (good[:, None] == poor).mean() / 2) > 0.78


def test_links_that_neither_end_of_a_group_shares(spark):
    # Each text differs from the next in one more part, so that only neighbours in a family are similar enough.
    texts = []
    for family in range(12):
        words, new = prose(100 + family, 200).split(), prose(200 + family, 200).split()
        texts += [" ".join(new[: 16 * i] + words[16 * i :]) for i in range(8)]
    rows = find_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.class_id, r.copies) for r in rows} == {(i, i // 8 * 8, 8) for i in range(len(texts))}


def copies_of(text, n, changes):
    """Copies with ``changes`` other words each, far enough apart that no shingle has two of them."""
    for i in range(n):
        draw, words = random.Random(i), text.split()
        for at in draw.sample(range(5, len(words) - 5, 6), changes):
            words[at] = f"new{draw.randrange(1 << 40)}"
        yield " ".join(words)


@pytest.mark.parametrize("partners", [0, 300])
def test_classes_equal_brute_force_over_all_pairs(spark, monkeypatch, partners):
    # Pages of three templates, each with words of its own and some with a near copy. All are made up.
    monkeypatch.setattr(near_duplicates, "MANY_PARTNERS", partners)
    pages = [f"{prose(7000 + i % 3, 150)} {prose(8000 + i, 60)}" for i in range(150)]
    texts = pages + [edited(edited(t, 3 + i), 90) for i, t in enumerate(pages[::5])] + [" ".join(t.split()[:170]) for t in pages[::11]]
    docs = documents(spark, texts)
    weigh, hashes = near_duplicates.shingle_weights(docs, "text"), near_duplicates.WordHashes()
    vectors = [(g >> np.uint64(8), weigh(g >> np.uint64(8), t)) for g, t in (near_duplicates.shingles(t.encode(), hashes) for t in texts)]
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if label[i] != label[j] and weighted_jaccard(vectors[i], vectors[j]) >= 0.8:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    assert 100 < len(set(label)) < len(texts)
    assert {r.doc_id: r.class_id for r in find_duplicates(docs).collect()} == dict(enumerate(label))


def test_pages_of_a_template_hardly_meet(spark):
    # Three quarters of each made-up page are its template's.
    pages = [f"{prose(9000, 150)} {prose(10_000 + i, 50)}" for i in range(1500)]
    docs = documents(spark, pages)
    weigh, hashes = near_duplicates.shingle_weights(docs, "text"), near_duplicates.WordHashes()
    rarest = Counter(g for p in pages for g in weigh.rarest(*near_duplicates.shingles(p.encode(), hashes)).tolist())
    assert sum(n * (n - 1) for n in rarest.values()) < len(pages)
    assert all(r.copies == 1 for r in find_duplicates(docs).collect())


def test_thousands_of_copies_that_only_their_original_links(spark):
    # Each copy is similar enough to the original, but no two copies are to each other.
    original = prose(300, 300)
    rows = find_duplicates(documents(spark, [original, *copies_of(original, 3000, 4)])).collect()
    assert Counter((r.class_id, r.copies) for r in rows) == {(0, 3001): 3001}


@pytest.mark.parametrize("block", [4_000, 400_000])
def test_all_texts_of_different_classes_are_compared(spark, monkeypatch, block):
    # Several originals in one group: at most one of them can be the group's central text.
    monkeypatch.setattr(near_duplicates, "BLOCK_WEIGHT", block)
    texts = []
    for original in copies_of(prose(301, 300), 6, 8):
        texts += [original, *copies_of(original, 40, 4)]
    rows = find_duplicates(documents(spark, texts)).collect()
    assert {(r.doc_id, r.class_id, r.copies) for r in rows} == {(i, i // 41 * 41, 41) for i in range(len(texts))}
