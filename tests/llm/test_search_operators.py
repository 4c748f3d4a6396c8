"""Searches and whitening against brute force, on small invented tables with odd rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from diamondlake.llm import lexical_search, product_search, whitening

VECTORS = "vec_id long, embedding array<float>, score string"
ODD_VECTORS = [None, [], [float("nan")] * 8, [None] * 8, [float("inf")] + [0.0] * 7, [1.0, 2.0]]


def codes(vector, scale):
    return [math.floor(scale * x) for x in vector]


@pytest.fixture
def many_partitions(spark):
    """Shuffles keep all their partitions, as they do on large tables."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("size", [1 << 19, 200])
def test_largest_products_match_brute_force(spark, many_partitions, monkeypatch, size):
    monkeypatch.setattr(product_search, "SHARD_COMPONENTS", size)  # so that there are several shards
    monkeypatch.setattr(product_search, "QUERY_BLOCK", size // 10)
    monkeypatch.setattr(product_search, "TASK_SHARDS", 4)
    generator = np.random.default_rng(0)
    vectors = generator.normal(size=(240, 8)).astype(np.float32)
    vectors[100:180] = vectors[7]  # many equal vectors, so that scores tie
    vectors[200] = 0
    rows = [(k, vector.tolist(), "x") for k, vector in enumerate(vectors)]
    odd = [(900 + k, vector, "x") for k, vector in enumerate(ODD_VECTORS)]
    df = spark.createDataFrame([*rows, *odd, *rows[:30], (None, [1.0] * 8, "x")], VECTORS)
    queries = df.where("vec_id % 20 = 0 or vec_id >= 900")
    found = {}
    for row in product_search.largest_products(queries, df, k=12).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row["rank"], row.vec_id, row.score))
    whole = np.array([codes(vector.tolist(), 64) for vector in vectors])
    expected = {}
    for query in range(0, 240, 20):
        scores = whole @ whole[query]
        order = [k for k in np.lexsort((np.arange(240), -scores)) if k != query][:12]
        expected[query] = [(rank, k, scores[k]) for rank, k in enumerate(order, 1)]
    assert found == expected
    few = df.where("vec_id < 3")
    assert product_search.largest_products(few, few).count() == 6
    assert product_search.largest_products(df.limit(0), df).count() == 0
    assert product_search.largest_products(df.limit(0), df.limit(0)).count() == 0


def test_leading_components_match_a_dense_solver():
    generator = np.random.default_rng(3)
    turned = np.linalg.qr(generator.normal(size=(9, 9)))[0]
    for values in (np.arange(1.0, 10), [5, 5, 5, 5, 5, 1, 1, 1, 0], [1e6, 3, 3 - 1e-12, 3, 2, 1, 0, 0, 0], [7] * 9):
        for basis in (turned, np.eye(9)):
            matrix = basis * np.array(values, float) @ basis.T
            found, vectors = whitening.leading_components(matrix, 5)
            assert found == pytest.approx(sorted(map(float, values), reverse=True)[:5], rel=1e-9)
            assert vectors.T @ vectors == pytest.approx(np.eye(5), abs=1e-9)
            assert matrix @ vectors == pytest.approx(vectors * found, abs=1e-9 * max(values))


def test_whitening_matches_a_dense_solver(spark, many_partitions):
    generator = np.random.default_rng(1)
    vectors = (generator.normal(size=(90, 8)) * np.arange(8, 0, -1)).astype(np.float32)
    rows = [(k, vector.tolist(), "x") for k, vector in enumerate(vectors)]
    odd = [(900 + k, vector, "x") for k, vector in enumerate(ODD_VECTORS)]
    copies = [(100 + k, rows[4][1], "x") for k in range(50)]  # count once in the fit
    df = spark.createDataFrame([*rows, *odd, *copies, rows[5]], VECTORS)
    found = whitening.whiten(df).collect()
    assert len(found) == 4 * (90 + 50 + 1)
    x = np.array([codes(vector.tolist(), 256) for vector in vectors])
    covariance = np.cov(x.T, bias=True)
    values, basis = np.linalg.eigh(covariance)
    signs = {}
    for row in found:
        own = x[row.vec_id if row.vec_id < 90 else 4]
        at = -row.component
        expected = (own - x.mean(axis=0)) @ basis[:, at] / math.sqrt(values[at])
        signs.setdefault(at, np.sign(expected * row.whitened))
        assert row.whitened * signs[at] == pytest.approx(expected, abs=1e-9)
        assert row.explained == pytest.approx(values[at] / values.sum(), rel=1e-9)
        assert row.deviation == int(((90 * own - x.sum(axis=0)) ** 2).sum())
        assert row.n == 90 and row.identity_error < 1e-9
    assert whitening.whiten(df.limit(0)).count() == 0
    assert whitening.whiten(df.where("vec_id = 4 or vec_id between 100 and 150")).count() == 0
    plane = spark.createDataFrame([(k, [float(k), float(k * k), 1.0], "x") for k in range(5)], VECTORS)
    assert whitening.whiten(plane).count() == 10  # two directions in which the vectors vary


@pytest.mark.parametrize("size", [1, 7, 64, 1 << 20])
def test_terms_do_not_depend_on_how_a_text_is_cut(monkeypatch, size):
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", size)
    for text in ("", "a", " ", "One, two-THREE é1\n\n", "x" * 200 + " y", "ab " * 50, " end" + "z" * 70):
        found = [term for piece in lexical_search.terms(text.encode()) for term in piece]
        assert found == re.sub("[ ,\n-]+", " ", text).lower().encode().split()


def brute_search(texts, items, k):
    """Every document scored for every item, straight from the formula."""
    pattern = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")

    def split(text):
        upper = {ord(c): ord(c) + 32 for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}
        return [word.translate(upper) for word in pattern.findall(text or "")]

    documents = {k: Counter(split(text)) for k, text in texts if split(text)}
    total, size = sum(sum(d.values()) for d in documents.values()), len(documents)
    held = Counter(term for document in documents.values() for term in document)
    found = {}
    for item, text in items:
        scored = []
        for at, document in documents.items():
            m = 50 + 50 * sum(document.values()) * size // total
            score = sum(
                math.floor(1000 * math.log((2 * size + 2) / (2 * held[t] + 1)))
                * (1_000_000_000 * document[t] // (1000 * document[t] + 20 * m))
                for t in set(split(text)) if document[t]
            )
            if score > 0:
                scored.append((-score, at))
        found[item] = [(rank, at, -score) for rank, (score, at) in enumerate(sorted(scored)[:k], 1)]
    return {item: rows for item, rows in found.items() if rows}


@pytest.mark.parametrize("size", [16 << 20, 3000])
def test_lexical_search_matches_brute_force(spark, many_partitions, scratch, monkeypatch, size):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", size)  # so that there are several shards
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", size // 500)
    generator = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    weights = [1 / (k + 1) for k in range(300)]
    texts = [" ".join(generator.choices(words, weights, k=generator.randrange(1, 60))) for _ in range(400)]
    texts += [None, "", "?!", "É é W1,w1\x00W2-İstanbul", "w3 " * 70_000, "w250 " * 300 + "w4", "x" * 5000, *[texts[0]] * 60]
    items = [(k, " ".join(generator.choices(words, k=8))) for k in range(25)]
    items += [(30, "w1 w1 W2 é"), (31, None), (32, ""), (33, "unseen"), (34, texts[0]), (35, "x" * 5000), (36, "w3 w250")]
    documents = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, term string")
    asked = spark.createDataFrame([*items, (30, "w1 w1 W2 é"), (None, "w1")], "item_id long, text string")
    lexical_search.index_documents(documents, f"{scratch}/index")
    found = {}
    for row in lexical_search.search(spark, f"{scratch}/index", asked, k=20).orderBy("item_id", "rank").collect():
        found.setdefault(row.item_id, []).append((row["rank"], row.doc_id, row.score))
    assert found == brute_search(enumerate(texts), items, 20)
    assert lexical_search.search(spark, f"{scratch}/index", asked.limit(0)).count() == 0
    lexical_search.index_documents(documents.limit(0), f"{scratch}/none")
    assert lexical_search.search(spark, f"{scratch}/none", asked).count() == 0
