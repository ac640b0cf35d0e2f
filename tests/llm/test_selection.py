"""Address filters, hard negatives and target sampling against brute force, on small made-up inputs."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewlens.llm import hard_negatives, target_sampling, url_filters

RULES = [
    url_filters.UrlRule("com", "/", "allow"),
    url_filters.UrlRule("shop.com", "/en/", "block"),
    url_filters.UrlRule("www.shop.com", "/en/", "allow"),
]


def test_longest_fitting_rule_decides(spark):
    # Made-up addresses.
    cases = {
        "http://a.com/x?q=/en/": ("a.com", "/x", "com/", "allow"),
        "https://M.Shop.COM/en/1#top": ("m.shop.com", "/en/1", "shop.com/en/", "block"),
        "https://b.www.shop.com/en/": ("b.www.shop.com", "/en/", "www.shop.com/en/", "allow"),
        "http://myshop.com/en/": ("myshop.com", "/en/", "com/", "allow"),
        "http://shop.com": ("shop.com", "", None, "block"),
        "http://ÀB.com\n/p\nq": ("Àb.com\n", "/p\nq", None, "block"),
        "shop.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    pages = spark.createDataFrame([(u, "old") for u in cases for _ in range(2)], "url string, host string")
    judged = url_filters.judge_urls(pages, RULES, url_filters.UrlModel(None, None, blocked=True)).collect()
    assert len(judged) == 2 * len(cases)
    for r in judged:
        assert (r.host, r.path, r.rule, r.verdict) == cases[r.url]
    assert url_filters.judge_urls(pages.limit(0), RULES, url_filters.UrlModel(None, None)).count() == 0


def test_trees_know_unseen_addresses_by_their_form(spark):
    rng = random.Random(3)

    def address(bad: bool) -> str:  # made-up addresses: bad ones have many digits and parameters
        name = "".join(rng.choices("0123456789" if bad else "abcdefgh", k=8))
        return f"http://{name}.org/{name}" + "?a=1&b=2" * (bad and rng.random() < 0.8)

    rows = [(address(k % 2 == 1), k % 2 == 1) for k in range(600)]
    labelled = spark.createDataFrame([*rows[:400], (None, True), ("http://x.org/", None)], "url string, blocked boolean")
    model = url_filters.learn(labelled)
    judged = url_filters.judge_urls(spark.createDataFrame(rows[400:], labelled.schema).withColumn("features", F.lit(1)), [], model)
    assert judged.filter((F.col("verdict") == "block") == F.col("blocked")).count() > 190
    assert "features" in judged.columns and "prediction" not in judged.columns
    assert url_filters.learn(labelled.limit(0)) == url_filters.UrlModel(None, None, False)
    assert url_filters.learn(labelled.filter("blocked")).blocked


def _brute_negatives(rows, anchors):
    rows = [r for r in rows if None not in r and all(x is not None and math.isfinite(x) for x in r[2])]
    whole = [[math.floor(256 * x) for x in r[2]] for r in rows]
    found = []
    for a, anchor in enumerate(rows):
        if anchor[0] not in anchors:
            continue
        scores = [sum(x * y for x, y in zip(v, whole[a])) for v in whole]
        order = sorted(range(len(rows)), key=lambda j: (-scores[j], rows[j][0]))
        for p in [j for j in order if rows[j][1] == anchor[1] and j != a][:5]:
            near = [j for j in order if rows[j][1] != anchor[1] and 30 * scores[p] <= 100 * scores[j] <= 90 * scores[p]]
            found += [(anchor[0], rows[p][0], k, rows[j][0], scores[p], scores[j]) for k, j in enumerate(near[:10], 1)]
    return sorted(found)


@pytest.mark.parametrize("split", [False, True])
def test_hard_negatives_are_those_of_brute_force(spark, monkeypatch, split):
    if split:  # several groups and blocks
        monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 10)
        monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(4, 6))
    rows = [(i, int(i % 4), (centres[i % 4] + rng.normal(size=6) * 0.8).round(1).tolist()) for i in range(300)]
    rows += [(300 + i, 1, rows[5][2]) for i in range(30)]  # a group of copies, so that scores tie
    rows += [(400, None, [1.0] * 6), (401, 1, None), (402, 1, [1.0, None] * 3), (403, 2, [float("nan")] * 6)]
    rows += [(404, 2, [float("inf")] * 6), (None, 2, [1.0] * 6), (405, 0, [0.0] * 6), (406, 0, [])]
    frame = spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")
    mined = hard_negatives.mine_hard_negatives(frame, F.col("vec_id") % 15 == 0)
    anchors = {i for i in range(407) if i % 15 == 0}
    full = [(i, label, (v or []) + [0.0] * (6 - len(v or [])) if v is not None else None) for i, label, v in rows]
    assert sorted(map(tuple, mined.collect())) == _brute_negatives(full, anchors)
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.lit(True)).count() == 0


def test_walk_ends_where_the_bound_certifies_it():
    rng = np.random.default_rng(2)
    near = np.array([10.0, 0, 0]) + rng.normal(size=(3000, 3)) * 0.1
    far = np.array([0.0, 10, 0]) + rng.normal(size=(9000, 3)) * 0.1
    vectors = hard_negatives.Vectors(np.vstack([far, near]), np.linalg.norm(np.vstack([far, near]), axis=1))
    anchors = hard_negatives.Vectors(near[:20], np.linalg.norm(near[:20], axis=1))
    seen = []

    def allowed(anchor, places):
        seen.extend(places)
        return np.ones(len(places), bool)

    lists = [[hard_negatives.Shortlist(5, float("-inf"), float("inf"))] for _ in range(20)]
    hard_negatives.search(anchors, vectors, allowed, lists, np.arange(12000))
    scores = anchors.rows @ vectors.rows.T
    for found, row in zip(lists, scores):
        assert found[0].ids.tolist() == np.lexsort((np.arange(12000), -row))[:5].tolist()
    assert len(set(seen)) < 6000


def _features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), Counter(crc32(r.encode()) % 10000 for r in runs)


TEXTS = ["", None, "One", "one TWO", "a b c d a b c", "Éa-É b c\tD9 ...", "same words " * 40, "x " * 3000 + "end", "中文 z"]


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_features_of_whole_texts(monkeypatch, piece):
    monkeypatch.setattr(target_sampling, "_PIECE_BYTES", piece)
    for text in TEXTS:
        counts, words = target_sampling.bucket_counts(None if text is None else text.encode())
        assert (words, {b: int(counts[b]) for b in np.flatnonzero(counts)}) == _features(text)


def test_sums_over_bit_planes_are_exact():
    rng = np.random.default_rng(4)
    gains = rng.integers(-20000, 20000, 10000)
    planes = target_sampling.bit_planes(gains, 20)
    for top in (1, 2, 1000, 10**9):
        counts = rng.integers(0, top, 10000)
        assert target_sampling.sliced_sum(counts, planes) == int((counts * gains).sum())


def test_documents_are_drawn_by_weight(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices("alpha beta gamma delta epsilon".split(), k=rng.randint(15, 60)))) for i in range(200)]
    rows += [(1000 + i, t) for i, t in enumerate(TEXTS)] + [(7, rows[7][1]), (None, rows[3][1])]
    target = ["alpha beta gamma alpha", "alpha beta gamma", None]
    documents = spark.createDataFrame([(*r, "old", 1) for r in rows], "doc_id bigint, text string, weight string, range int")
    gains = target_sampling.bucket_gains(
        target_sampling.corpus_counts(documents),
        target_sampling.corpus_counts(spark.createDataFrame([(t,) for t in target], "text string")),
    )
    drawn = target_sampling.draw(target_sampling.importance_weights(documents, gains).drop("text"), percent=10).collect()

    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus.update(_features(text)[1])
    for text in target:
        wanted.update(_features(text)[1])
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10000) / ((corpus[b] + 1) * (t + 10000)))) for b in range(10000)]
    expected = []
    for doc_id, text in rows:
        words, found = _features(text)
        weight = sum(gain[b] * n for b, n in found.items())
        score = None
        if doc_id is not None:
            h = int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        expected.append((doc_id, found.total(), weight, score, words))
    usable = sorted((-r[3], r[0]) for r in expected if r[4] >= 20 and r[0] is not None)
    first = [(doc_id, -score, k) for k, (score, doc_id) in enumerate(usable[: len(usable) // 10], 1)]
    assert sorted((r.doc_id, r.score, r["rank"]) for r in drawn if r["rank"] is not None) == sorted(first)
    key = lambda r: [(x is None, x or 0) for x in r]
    assert sorted(((r.doc_id, r.n_features, r.weight, r.score) for r in drawn), key=key) == sorted((r[:4] for r in expected), key=key)
    assert target_sampling.draw(target_sampling.importance_weights(documents.limit(0), gains).drop("text")).count() == 0
