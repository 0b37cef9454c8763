"""Nearest neighbours, connected components and URL verdicts against brute force."""

from __future__ import annotations

import random
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.sql import functions as F

from ashmap.llm import jobs, nearest, url_reputation
from ashmap.functions.components import connected_components
from ashmap.llm.url_reputation import Rule


def test_recall_against_all_distances(spark):
    r = np.random.default_rng(4)
    x = (r.normal(size=(40, 32))[r.integers(0, 40, 3000)] + r.normal(size=(3000, 32)) * 0.8).astype(np.float32)
    x[7] = x[300]
    odd = [(5000, None), (5001, [0.0] * 32), (5002, [float("nan")] * 32), (5003, [1.0, None] * 16), (5004, [float("inf")] * 32), (5005, [1.0]), (5006, [])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "id long, vector array<float>").repartition(3)
    found = nearest.search(table, table.where("id % 50 = 0")).collect()
    by = {}
    for row in found:
        by.setdefault(row["query_id"], []).append((row["rank"], row["vec_id"], row["score"]))
    assert sorted(by) == list(range(0, 3000, 50))
    hits, exact = 0, x.astype(np.float64)
    for q, own in by.items():
        own.sort()
        distance = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        assert [k for k, _, _ in own] == list(range(1, 11)) and q not in [v for _, v, _ in own]
        assert [s for _, _, s in own] == [distance[v] for _, v, _ in own] == sorted(s for _, _, s in own)
        distance[q] = np.inf
        hits += len({v for _, v, _ in own} & set(np.lexsort((np.arange(3000), distance))[:10].tolist()))
    assert hits / (10 * len(by)) >= 0.9


def test_close_neighbours_end_the_search_early(spark):
    r = np.random.default_rng(8)
    x = (r.normal(size=(20, 32))[np.arange(3000) % 20] + r.normal(size=(3000, 32)) * 0.02).tolist()
    table = spark.createDataFrame(list(enumerate(x)), "id long, vector array<double>")
    found = nearest.search(table, table.where("id < 100")).collect()
    assert len(found) == 1000 and all(row["vec_id"] % 20 == row["query_id"] % 20 for row in found)
    assert max(row["compared"] for row in found) < 600


def test_recall_counts_what_the_search_finds(spark):
    r = np.random.default_rng(9)
    x = r.normal(size=(400, 16)) + 0.5
    x[5] = 3 * x[6]
    odd = [(900, None), (901, [0.0] * 16), (902, [1.0, 2.0]), (903, [2.0, 1.0]), (904, [5.0]), (None, [1.0] * 16)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "id long, vector array<double>").repartition(3)
    found = {row["id"]: row for row in nearest.recall(table).collect()}
    assert sorted(found) == [*range(400), 902, 903, 904]
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    similar = unit @ unit.T
    np.fill_diagonal(similar, -1)
    for i in range(400):
        assert found[i]["true_count"] == 10 and found[i]["found"] <= 10
        assert found[i]["tenth_similarity"] == pytest.approx(np.sort(similar[i])[-10])
    assert np.mean([found[i]["recall"] for i in range(400)]) >= 0.9
    assert found[902]["tenth_similarity"] == pytest.approx(0.8) and (found[902]["true_count"], found[902]["found"]) == (1, 0)
    assert found[904]["true_count"] == 0 and found[904]["recall"] is None


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [float(i % 2), 1.0]) for i in range(5)], "id long, vector array<float>")
    found = [(r["vec_id"], r["score"]) for r in nearest.search(table, table.where("id = 0")).orderBy("rank").collect()]
    assert found == [(2, 0.0), (4, 0.0), (1, 1.0), (3, 1.0)]
    assert nearest.search(table.where("false"), table).count() == 0


def test_components_of_chains_and_stars(spark):
    r, links = random.Random(6), [(k, k + 1) for k in range(100, 160)] + [(500, k) for k in range(501, 600)] + [(3, 3)]
    links += [(r.randrange(1000, 1300), r.randrange(1000, 1300)) for _ in range(150)]
    parent = {n: n for link in links for n in link}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        parent[b] = a
    found = {row["node"]: row["root"] for row in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: root(n) for n in parent if any(n in link and link[0] != link[1] for link in links)}


def test_rules_and_reputation(spark):
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"), Rule("block", "net", "/es/")]
    urls = ["http://WWW.example.com/en/1?x=/es/", "https://a.example.com/en/2", "https://example.com/de", "http://notexample.com/en/", "http://com",
            "http://x.net/es/#a", "http://x.net/ES/", "nothing", None, "", "http://bad.org/1", "http://new.bad.org/1", "http://few.org/", "http://good.org?/a://b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit("clash"))
    outcomes = [("bad.org", 1, 15), ("bad.org", 1, 25), ("few.org", 1, 1), ("good.org", None, 9)] + [(f"site{k}.org", 0, 40) for k in range(5)]
    found = {r["page_id"]: r for r in url_reputation.judge(pages, rules, spark.createDataFrame(outcomes, "host string, bad int, pages long")).collect()}
    assert len(found) == len(urls)
    for i, url in enumerate(urls):
        parts = urlsplit(url) if url and "://" in url else None
        host, path = (parts.netloc.lower(), parts.path) if parts else ("", "")
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
        rule = max(fits, key=lambda r: len(r.name), default=None)
        assert (found[i]["host"], found[i]["path"], found[i]["rule"]) == (host, path, rule and rule.name)
        if rule:
            assert found[i]["verdict"] == rule.verdict
    assert [found[i]["verdict"] for i in (7, 8, 10, 11, 12, 13)] == ["allow", "allow", "block", "block", "allow", "allow"]
    bare = url_reputation.judge(pages, [], spark.createDataFrame([], "host string, bad int, pages long"))
    assert {r["verdict"] for r in bare.collect()} == {"allow"}


def test_pages_have_the_outcome_of_their_whole_text(spark):
    # Pages and labels are made up for the test; all documents begin with the same long line.
    line = "One heading that every document has, longer than any title & its sixty characters"
    texts = [f"{line}\nbody {k} <{k}>\n\nend" for k in range(4)] + [f"{line}\nbody 0 <0>\nend", " \n", None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(0, None, 1), (1, 1, None), (2, 0, 1), (4, 0, 0), (5, 1, 0), (6, 1, 0)], "doc_id long, toxic int, quality int")

    def page(text, end="</article><footer>f</footer>"):
        body = "".join(f"<p>{x}</p>" for x in text.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;").split("\n"))
        return f"<title>{line[:60]}</title><p>ad</p><article><h1>{line[:60]}</h1>{body}{end}"

    html = [page(texts[0]), page(texts[1]), page(texts[1], ""), page(texts[2]), page(texts[3]), page(""), "no article", None]
    pages = spark.createDataFrame([(f"http://h{k}.org/", x) for k, x in enumerate(html)], "url string, html string")
    found = {r["host"]: (r["bad"], r["pages"]) for r in jobs.page_outcomes(pages, documents, labels).collect()}
    assert found == {"h0.org": (0.5, 1), "h1.org": (1, 1), "h2.org": (1, 1), "h3.org": (0, 1)}


def test_sites_under_a_country_suffix_have_their_own_reputation(spark):
    suffixes = ["com.cn", "co.kr", "com.mx", "gov.uk", "gob.mx", "co.uk"]
    hosts = spark.createDataFrame([(f"a.site.{s}",) for s in [*suffixes, "de", "com"]], "host string")
    found = {r["host"]: (r["domain"], r["suffix"]) for r in hosts.select("host", *[
        c.alias(k) for k, c in url_reputation.site_levels(F.col("host")).items()]).collect()}
    assert found == {f"a.site.{s}": (f"site.{s}", s) for s in [*suffixes, "de", "com"]}


def test_addresses_ports_and_empty_hosts(spark):
    hosts = ["10.1.2.3", "99.7.2.3:80", "bad.org:8080", "me:x@www.bad.org.", "[::1]:80", "a.co.uk:1", ""]
    table = spark.createDataFrame([(h,) for h in hosts], "host string")
    levels = table.select("host", *[c.alias(k) for k, c in url_reputation.site_levels(F.col("host")).items()])
    assert [(r["domain"], r["suffix"]) for r in levels.collect()] == [
        ("10.1.2.3", "10.1.2.3"), ("99.7.2.3", "99.7.2.3"), ("bad.org", "org"), ("bad.org", "org"), ("[::1]", "[::1]"), ("a.co.uk", "co.uk"), ("", "")]
    outcomes = spark.createDataFrame([("10.1.2.3", 1, 50), ("", 1, 900), ("bad.org", 1, 60), *[(f"s{k}.net", 0, 50) for k in range(9)]], "host string, bad int, pages long")
    urls = ["http://99.7.2.3/", "no host", "http://bad.org:8080/", "http://10.1.2.3:5/", "http://s1.net/"]
    found = url_reputation.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), [], outcomes).collect()
    assert [r["verdict"] for r in sorted(found, key=lambda r: r["page_id"])] == ["allow", "allow", "block", "block", "allow"]


def test_posteriors_equal_a_plain_computation(spark):
    counts = {"a.x.org": (9, 10), "b.x.org": (1, 4), "y.org": (0, 7), "z.net": (3, 3), "w.net": (0, 30)}
    rows = [(h, int(k == 0), n) for h, (bad, pages) in counts.items() for k, n in enumerate((bad, pages - bad)) if n]
    found = {(r["level"], r["name"]): r for r in url_reputation.reputations(spark.createDataFrame(rows, "host string, bad int, pages long")).collect()}
    up = {"": (sum(b for b, _ in counts.values()), sum(n for _, n in counts.values()), 0.5, 0.5)}
    place = {"suffix": lambda h: (h.split(".")[-1], ""), "domain": lambda h: (".".join(h.split(".")[-2:]), h.split(".")[-1]),
             "host": lambda h: (h, ".".join(h.split(".")[-2:]))}
    for level, names in place.items():
        own = {}
        for host, (bad, pages) in counts.items():
            name, above = names(host)
            b, n, _ = own.get(name, (0, 0, above))
            own[name] = (b + bad, n + pages, above)
        rate = {k: (up[a][0] - b + up[a][2]) / (up[a][1] - n + up[a][2] + up[a][3]) for k, (b, n, a) in own.items()}
        some = {k: v for k, v in own.items() if v[1] > 1}
        excess = sum((b - n * rate[k]) ** 2 - n * rate[k] * (1 - rate[k]) for k, (b, n, _) in some.items())
        weight = 1 / min(0.5, max(0.001, excess / sum(n * (n - 1) * rate[k] * (1 - rate[k]) for k, (b, n, _) in some.items()))) - 1
        for k, (b, n, _) in own.items():
            alpha, beta = b + weight * rate[k], n - b + weight * (1 - rate[k])
            mean = alpha / (alpha + beta)
            assert found[level, k]["bad_rate"] == pytest.approx(mean)
            assert found[level, k]["lower_bound"] == pytest.approx(mean - 1.645 * (mean * (1 - mean) / (alpha + beta + 1)) ** 0.5)
        up = {k: (b, n, weight * rate[k], weight * (1 - rate[k])) for k, (b, n, _) in own.items()}
