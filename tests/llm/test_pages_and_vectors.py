"""Archives, addresses, components and vector search against plain Python."""

import hashlib
import random

import numpy as np
import pytest

from barworks.llm import archives, components, neighbours, urls


def test_components_of_chains_stars_and_loops(spark):
    draw = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(20, 60)] + [(3, 3), (None, 4), (61, 62), (62, 61)]
    draw.shuffle(edges)
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(20, 60))} | {61: 61, 62: 61}
    assert components.connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").count() == 0


def test_aliases_inherit_and_allow_outranks_block(spark):
    link = '<link rel="canonical" href="{}">'.format
    table = [
        (1, "https://Shop.com/de/a?x=1#y", None),  # blocked by rule
        (2, "http://mirror.net/a", link("https://Shop.com/de/a?x=1#y")),
        (3, "https://www.mirror.net/a/?utm_source=feed", ""),  # another spelling of 2
        (4, "https://x.org/p", None),  # allowed by rule
        (5, "https://both.net/p", link("https://x.org/p")),
        (6, "https://both.net/p#top", link("https://Shop.com/de/a?x=1#y")),
        (7, "https://alone.net/", None), (8, None, None), (9, "no address", ""), (9, "no address", ""),
        (10, "https://example.org/en/12", None), (11, "https://notexample.org/en/12", None), (12, "https://old.net/", None),
    ]
    pages = spark.createDataFrame([(*r, "x") for r in table], "page_id long, url string, html string, component string")
    moved = spark.createDataFrame([("https://old.net/", "https://example.org/en/1")], "src string, dst string")
    rules = tuple(r for r in urls.RULES)
    got = {r["page_id"]: (r["rule"], r["verdict"], r["inherited"]) for r in urls.judge_pages(pages, rules, moved).collect()}
    assert got[1] == ("com/de/", "block", False) and got[4] == ("org/", "allow", False)
    # 5 and 6 tie the blocked and the allowed page together, so all their aliases are allowed
    assert got[2] == got[3] == got[5] == got[6] == (None, "allow", True)
    assert got[7] == got[8] == got[9] == (None, "allow", False)
    assert got[10] == ("example.org/en/1", "block", False) and got[11] == ("org/", "allow", False)
    assert got[12] == (None, "block", True)  # its target is blocked, though not crawled
    apart = urls.judge_pages(pages.where("page_id in (1, 2, 3)"), rules).collect()
    assert {r["page_id"]: r["verdict"] for r in apart} == {1: "block", 2: "block", 3: "block"}
    assert urls.judge_pages(pages.limit(0)).count() == 0
    parts = pages.where("page_id = 1").select(urls.host_of(pages.url), urls.path_of(pages.url)).first()
    assert tuple(parts) == ("shop.com", "/de/a")


def test_aliases_that_were_not_crawled_decide_too(spark):
    table = [
        (1, "https://a.net/", '<link rel="canonical" href="https://shop.com/de/a">'),
        (2, "https://b.net/", '<meta http-equiv="refresh" content="0; url=https://shop.com/de/b">'),
        (3, "https://c.net/", None),  # the rule asks for the closing slash of its target
        (4, "https://d.net/", None), (5, "https://e.net/", None),
    ]
    moved = [
        ("https://b.net/", "https://shop.com/fr/b"), ("https://c.net/", "https://example.org/es/"),
        ("https://shop.com/de/d", "https://d.net/"), ("https://e.net/", "https://f.net/"), (None, "https://shop.com/de/e"),
    ]
    pages = spark.createDataFrame(table, "page_id long, url string, html string")
    found = urls.judge_pages(pages, redirects=spark.createDataFrame(moved, "src string, dst string")).collect()
    got = {r["page_id"]: (r["verdict"], r["inherited"]) for r in found}
    assert got == {1: ("block", True), 2: ("allow", True), 3: ("block", True), 4: ("block", True), 5: ("allow", False)}


def arc(version: int, name: str, records: list) -> bytes:
    """A small ARC file; the records are made up."""
    names = {1: "URL IP-address Archive-date Content-type Archive-length",
             2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    head = f"{version} 0 test\n{names}\n\n".encode()
    out = f"filedesc://{name} 0.0.0.0 19990102030405 text/plain {len(head)}\n".encode() + head
    for url, date, body in records:
        middle = "200 - - 0 f " if version == 2 else ""
        out += f"{url} 127.0.0.1 {date} text/html {middle}{len(body)}\n".encode() + body + b"\n"
    return out


def test_archives_convert_and_read_back(spark):
    def http(page: int, payload: bytes) -> bytes:
        return f"HTTP/1.0 200 OK\r\nPage: {page}\r\n\r\n".encode() + payload

    one = arc(1, "a", [("http://a/x y", "19961104142103", http(9, b"same\n\nbytes")), ("http://a/2", "1997", http(2, b""))])
    two = arc(2, "b", [("http://b/1", "20010203040506", http(3, b"same\n\nbytes")), ("dns:b", "20010203040506", b"plain"), ("http://b/3", "2001", http(4, b""))])
    cut = arc(1, "c", [("http://c/1", "20010203040506", http(5, b"whole")), ("http://c/2", "20010203040506", http(6, b"cut off"))])[:-4]
    table = spark.createDataFrame([("a", one), ("b", two), ("c", cut), ("d", b""), ("e", None)], "path string, content binary")
    files = archives.convert_archives(table, order_header="Page")
    assert sorted(r["records"] for r in files.collect()) == [0, 0, 1, 2, 3]
    got = {r["url"]: r for r in archives.read_warc(files).collect()}
    assert got["http://a/x y"]["date"] == "1996-11-04T14:21:03Z" and got["http://a/2"]["date"] == "1997-01-01T00:00:00Z"
    assert got["http://a/x y"]["type"] == "revisit" and got["http://a/x y"]["refers_to"] == got["http://b/1"]["record_id"]
    assert got["http://b/3"]["refers_to"] == got["http://a/2"]["record_id"] and got["dns:b"]["type"] == "response"
    assert got["http://a/x y"]["payload_bytes"] == 11
    assert got["http://a/x y"]["digest"] == archives.payload_digest(b"same\n\nbytes") == got["http://b/1"]["digest"]
    assert hashlib.sha1(b"").hexdigest() == "da39a3ee5e6b4b0d3255bfef95601890afd80709" and archives.payload_digest(b"") == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


@pytest.mark.parametrize("pivots, block_rows", [(1, 1000), (8, 7), (500, 1000)])
def test_top_k_equals_brute_force(spark, pivots, block_rows):
    draw = np.random.default_rng(5)
    x = draw.integers(-9, 9, size=(120, 6)).astype(float)
    x[40:80] = x[40]  # a common vector gives many ties
    table = [(i, v.tolist()) for i, v in enumerate(x)] + [(None, [1.0] * 6), (900, None), (901, [1.0, None]), (902, [float("nan")] * 6)]
    vectors = spark.createDataFrame(table, "vec_id long, vector array<double>")
    found = neighbours.top_k(vectors, vectors.where("vec_id % 10 = 0"), 5, pivots, block_rows)
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in found.collect()}
    every = [(i, v) for i, v in enumerate(x)] + [(None, np.ones(6))]
    for q in range(0, 120, 10):
        best = sorted((-int(v @ x[q]), i is None, i) for i, v in every if i != q)[:5]
        assert [got[q, r + 1] for r in range(5)] == [(i, -s) for s, _, i in best]
    assert neighbours.top_k(vectors.limit(0), vectors.limit(0), 5).count() == 0
