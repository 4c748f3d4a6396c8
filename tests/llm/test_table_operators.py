"""Vectors, addresses, archives and graphs, on small invented tables."""

import numpy as np

from diamondlake.llm import fixity, nearest, url_filter
from diamondlake.llm.components import connected_components


def test_nearest_matches_brute_force(spark):
    generator = np.random.default_rng(0)
    vectors = generator.normal(size=(300, 8)).round(1)
    vectors[10] = vectors[20] = vectors[30]
    rows = [(k, vector.tolist()) for k, vector in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8),
           (905, [float("inf")] * 8), (906, [1.0, 2.0]), (None, [1.0] * 8), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    queries = df.where("vec_id % 10 = 0 or vec_id > 899")
    for block in (4096, 7):
        found = nearest.nearest_neighbours(queries, df, k=5, query_block=block).collect()
        assert {r.query_id for r in found} == set(range(0, 300, 10))
        for query in range(0, 300, 10):
            gaps = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
            order = [k for k in np.lexsort((np.arange(300), gaps)) if k != query][:5]
            own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
            assert [(r.rank, r.vec_id) for r in own] == list(enumerate(order, 1))
            assert np.allclose([r.score for r in own], gaps[order], rtol=1e-14)
    assert nearest.nearest_neighbours(queries.limit(0), df).count() == 0


def test_repeated_rows_take_no_place_of_other_neighbours(spark):
    near = [(1, [1.0, 0.1])] * 20 + [(1, [1.0, 0.3]), (2, [1.0, 0.5]), (2, [1.0, 0.2])]
    far = [(k, [1.0, float(k)]) for k in range(3, 9)]
    for rows in (near + far, far + near[::-1]):
        df = spark.createDataFrame([(0, [1.0, 0.0]), *rows], "vec_id long, embedding array<double>").coalesce(1)
        found = nearest.nearest_neighbours(df.where("vec_id = 0"), df, k=4).orderBy("rank").collect()
        assert [(r.vec_id, round(r.score, 9)) for r in found] == [(1, 0.1), (2, 0.2), (3, 3.0), (4, 4.0)]


def test_urls_follow_the_longest_rule_and_the_models(spark):
    rules = [("allow", "org/"), ("block", "shop.org/ads/"), ("block", "bad.com/")]
    urls = ["http://Shop.ORG/ads/1?q#f", "https://a.shop.org/news", "http://notshop.org/ads/", "http://bad.com",
            "http://x.bad.com/a", None, "no scheme", "://", "http://h?x=/y", "http://bad.co/ads/12",
            "http://site7.net/news/12"]
    urls += [f"http://site{k}.org/news/{k}" for k in range(40)] + [f"http://bad.com/ads/{k}" for k in range(40)]
    df = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: r for r in url_filter.judge_urls(df, rules).collect()}
    assert len(found) == len(urls)
    assert [(found[k].host, found[k].path, found[k].rule) for k in range(9)] == [
        ("shop.org", "/ads/1", "shop.org/ads/"), ("a.shop.org", "/news", "org/"), ("notshop.org", "/ads/", "org/"),
        ("bad.com", "", None), ("x.bad.com", "/a", "bad.com/"), ("", "", None), ("", "", None), ("", "", None),
        ("h", "", None),
    ]
    assert [found[k].verdict for k in (0, 1, 4, 9, 10)] == ["block", "allow", "block", "block", "allow"]
    assert url_filter.judge_urls(df.limit(0), rules).count() == 0


def test_damage_is_located(spark):
    # Made-up records; the replica is deliberately corrupted for the test.
    records = [(f"f{k % 3}", 1000 * k, f"record {k}", "x") for k in range(300)]
    damaged = {5: "changed", 77: "missing", 299: "changed"}
    replica = [
        (a, at, "damaged" if damaged.get(k) else text, x)
        for k, (a, at, text, x) in enumerate(records) if damaged.get(k) != "missing"
    ] + [("f9", 7, None, "x"), (None, 1, "y", "x"), records[0]]
    schema = "archive string, offset long, record string, digest string"
    trees = [fixity.hash_tree(spark.createDataFrame(rows, schema), range_bytes=4096, fanout=4)
             for rows in (records, replica)]
    found = {(r.archive, r.offset): r.damage for r in fixity.find_damage(*trees).collect()}
    assert found == {(f"f{k % 3}", 1000 * k): v for k, v in damaged.items()} | {("f9", 7): "added"}
    assert fixity.find_damage(trees[0], trees[0]).count() == 0
    empty = fixity.hash_tree(spark.createDataFrame([], schema))
    assert fixity.find_damage(empty, empty).count() == 0


def test_components_of_a_long_path(spark):
    edges = [(k, k + 1) for k in range(1, 60)] + [(100, 200), (200, 100), (5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {r.node: r.component for r in found} == {**{k: 1 for k in range(2, 61)}, 200: 100}
