"""Archives, URL verdicts and vector search against plain versions, on small rows made up here."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopledger.llm import url_filter, vector_tree, warc

# Deliberately misleading text: a payload that looks like a record.
FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


@pytest.mark.parametrize("split", ["64", "100000"])
def test_archive_round_trip(spark, tmp_path, split):
    pages = ["a" * 120, "a" * 120, None, warc.MAGIC, "x" + FAKE * 2 + "y", FAKE, "é\r\n\r\n" + warc.MAGIC + "\r\n\r\n", "x" + FAKE * 2 + "y", "end", warc.MAGIC * 3, "short", "short"]
    rows = [(i, "http://a/\r\nb" if i else None, t, "x") for i, t in enumerate(pages)]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, digest string")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    try:
        warc.write(docs.repartition(2), str(tmp_path / "a"))
        got = {r["page_id"]: r for r in warc.read(spark, str(tmp_path / "a")).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted(got) == list(range(len(pages)))
    for i, text in enumerate(pages):
        data = (text or "").encode()
        first = pages.index(text) if len(data) >= 100 else i
        r = got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if first == i else ("revisit", first))


def test_archive_without_pages(spark, tmp_path):
    warc.write(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "a"))
    assert warc.read(spark, str(tmp_path / "a")).count() == 0


def test_urls(spark):
    html = "<p>free bets for casino fans, win big in the casino win free</p>"
    urls = {
        "http://WWW.Example.com/en/1?x=/fr/": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com?en": ("example.com", "", None, "allow"),
        "http://x.net/es/5#a": ("x.net", "/es/5", "net/es/", "block"),
        "http://casinofans.org/de": ("casinofans.org", "/de", None, "block"),
        "http://bigfans.org/de": ("bigfans.org", "/de", None, "allow"),
        "no host": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(i, u, html, "x") for i, u in enumerate(urls)] + [(100 + i, f"http://bigfans.org/{i}", None, "x") for i in range(30)] + [(200 + i, f"http://casinofans.org/{i}", "", "x") for i in range(5)]
    got = {r["page_id"]: r for r in url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).select("page_id", F.col("filter.*")).collect()}
    assert len(got) == len(rows)
    for i, want in enumerate(urls.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == want
    assert url_filter.best_split("freebets", {"free": 5, "bets": 2, "freeb": 1}, 100) == ["free", "bets"]
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_urls_of_hosts_without_letters(spark):
    urls = ["http://185.0.2.1/casino/poker", "http://例え.中国/casino/poker", "http://185.0.2.1/garden/trees", "http://185.0.2.1/7"]
    urls += [f"http://casino{i}.org/casino/poker" for i in range(20)] + [f"http://garden{i}.org/garden/trees" for i in range(20)]
    pages = spark.createDataFrame([(i, u, "casino garden") for i, u in enumerate(urls)], "page_id long, url string, html string")
    got = {r["page_id"]: r for r in url_filter.judge(pages).select("page_id", "filter.*").collect()}
    assert [got[i]["verdict"] for i in range(4)] == ["block", "block", "allow", "allow"]
    assert got[0]["score"] > 0 > got[2]["score"] and got[3]["score"] is None


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(1500, 8)) + 3 * rng.normal(size=(6, 8))[rng.integers(0, 6, 1500)]
    x[200:400] = x[0]  # one vector that many rows share
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7, [float("inf")] + [1.0] * 7, [1.0]]
    rows += [(5000 + i, v, "x") for i, v in enumerate(odd)] + [(None, [1.0] * 8, "x"), rows[3]]
    got = vector_tree.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>, leaf string"), F.col("vec_id") % 50 == 0, leaf_size=40, chunk=64).collect()
    unit, found = x / np.linalg.norm(x, axis=1, keepdims=True), {}
    for r in got:
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(found) == list(range(0, 1500, 50))
    hits = 0
    for i, ranked in found.items():
        near = np.round(unit @ unit[i], 12)
        near[i] = -2
        best = np.lexsort((np.arange(1500), -near))[:5].tolist()
        hits += len({v for v, _ in ranked.values()} & set(best))
        assert sorted(ranked) == [1, 2, 3, 4, 5]
        assert all(s == pytest.approx(near[v]) for v, s in ranked.values())
    assert hits >= 0.9 * 5 * len(found)
    assert [found[0][k][0] for k in range(1, 6)] == [200, 201, 202, 203, 204]


def test_few_vectors(spark):
    ddl = "vec_id long, embedding array<float>"
    got = vector_tree.nearest(spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, [0.0, 1.0])], ddl), F.col("vec_id") == 0).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(got, key=lambda r: r["rank"])] == [(1, 1), (2, 2)]
    assert vector_tree.nearest(spark.createDataFrame([], ddl), F.col("vec_id") == 0).count() == 0


def test_random_payloads(spark, tmp_path):
    rng = random.Random(9)
    pages = [(i, "u", "".join(rng.choices([warc.MAGIC, "\r\n\r\n", "Content-Length: 3", "WARC/", "é", "ab"], k=rng.randint(0, 12)))) for i in range(80)]
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string"), str(tmp_path / "a"))
    got = {r["page_id"]: r["payload_digest"] for r in warc.read(spark, str(tmp_path / "a")).collect()}
    assert got == {i: hashlib.sha256(t.encode()).hexdigest() for i, _, t in pages}
