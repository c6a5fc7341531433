import numpy as np

from waveplan.llm.url_filter import ALLOW, BLOCK, Rule, judge_pages, spread

PAGES = "page_id long, url string, html string, host string, source string"


def test_rules_and_parts_of_urls(spark):
    pages = spark.createDataFrame([(i, url, None, "x", "x") for i, url in enumerate([
        "http://A.Net/x?y", "https://www.example.net/en/1#top", "http://example.com/de/", "http://example.com/de", "http://b.org/fr/1",
        "http://bnet/x", "no scheme", None, "ftp://c.net", "http://x.net?u=http://y.org/fr/", "://d.net/"])], PAGES)
    rows = [tuple(r)[1:] for r in sorted(judge_pages(pages).collect())]
    assert rows == [
        ("a.net", "/x", "net/", BLOCK), ("www.example.net", "/en/1", "example.net/en/", ALLOW),
        ("example.com", "/de/", "example.com/de/", BLOCK), ("example.com", "/de", None, ALLOW), ("b.org", "/fr/1", "org/fr/", ALLOW),
        ("bnet", "/x", None, ALLOW), ("", "", None, ALLOW), ("", "", None, ALLOW), ("c.net", "", None, ALLOW),
        ("x.net", "", None, ALLOW), ("d.net", "/", "net/", BLOCK)]
    assert judge_pages(pages.limit(0)).count() == 0


def test_hosts_that_link_to_blocked_ones_are_blocked(spark):
    def links(*hosts):
        return " ".join(f'<a href="http://{h}/">x</a>' for h in hosts)

    pages = spark.createDataFrame([
        (1, "http://bad.com/", links("good.org"), "", ""), (2, "http://friend.com/", links("bad.com"), "", ""),
        (3, "http://good.org/", links("shop.com"), "", ""), (4, "http://shop.com/", links("good.org"), "", ""),
        (5, "http://alone.com/", None, "", "")], PAGES)
    rules = (Rule("bad.com", "/", BLOCK), Rule("good.org", "/", ALLOW))
    assert {r["host"]: r["verdict"] for r in judge_pages(pages, rules).collect()} == {
        "bad.com": BLOCK, "friend.com": BLOCK, "good.org": ALLOW, "shop.com": ALLOW, "alone.com": ALLOW}


def test_scores_equal_matrix_products(spark):
    rng = np.random.default_rng(3)
    weights = rng.integers(0, 3, (6, 6)) * (1 - np.eye(6, dtype=int))
    links = spark.createDataFrame([(str(i), str(j), int(weights[i, j])) for i in range(6) for j in range(6) if weights[i, j]],
                                  "source string, target string, weight long")
    seeds = spark.createDataFrame([(ALLOW, "0", 1.0), (BLOCK, "5", 1.0)], "kind string, host string, score double")
    found = {(r["kind"], int(r["host"])): r["score"] for r in spread(links, seeds).collect()}
    for kind, start, matrix in ((ALLOW, 0, weights), (BLOCK, 5, weights.T)):
        shares = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        seed = np.eye(6)[start] * 0.4
        score = seed
        for _ in range(100):
            score = seed + 0.6 * score @ shares
        assert np.allclose([found.get((kind, i), 0) for i in range(6)], score, rtol=1e-3)


def test_distance_from_a_blocked_host_makes_no_difference(spark):
    chain = [(i, f"http://h{i}.com/", f'<a href="http://h{i - 1}.com/">x</a>' if i else "", "", "") for i in range(16)]
    found = judge_pages(spark.createDataFrame(chain, PAGES), (Rule("h0.com", "/", BLOCK),)).collect()
    assert len(found) == 16 and {r["verdict"] for r in found} == {BLOCK}
