"""Archive conversion and URL filtering on small made-up archives and pages."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cardsieve.llm import archives, hosts
from cardsieve.plans.runs import new_run_dir

V1 = b"1 0 me\nURL IP-address Archive-date Content-type Archive-length\n"
V2 = b"2 0 me\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n"


def arc(block, *records):
    head = b"filedesc://x.arc 0.0.0.0 20010203040506 text/plain %d\n%s\n" % (len(block), block)
    middle = b" 200 - - 0 x.arc" if block is V2 else b""
    return head + b"".join(b"http://h/%d 10.0.0.1 20010203040506 text/html%s %d\n%s\n" % (i, middle, len(r), r) for i, r in enumerate(records))


def test_archives_survive_the_round_trip(spark):
    page = b"HTTP/1.0 200 OK\r\n\r\n"
    rows = [
        ("a.arc", arc(V1, page + b"same", page + b"WARC/1.1\r\n\r\nhttp://h/0 x\n", page), 1),
        ("b.arc", arc(V2, page + b"same", b"\xff\x00plain"), 2),
        ("c.arc", b"", 3), (None, b"x", 4), ("d.arc", None, 5),
    ]
    files = spark.createDataFrame(rows, "path string, content binary, sequence long")
    folder = new_run_dir(spark, "warc-test")
    archives.write_warc(archives.with_revisits(files), folder)
    found = sorted(tuple(r) for r in archives.read_warc(spark, folder).select("record_id", "record_type", "payload_bytes", "payload_digest", "refers_to").collect())
    assert [(i.split(":")[2], kind, size, digest) for i, kind, size, digest, _ in found] == [
        ("a.arc", kind, len(body), archives.payload_digest(body))
        for kind, body in sorted([("revisit", b"same"), ("response", b"WARC/1.1\r\n\r\nhttp://h/0 x\n"), ("response", b"")], key=lambda x: [b"same", b"WARC/1.1\r\n\r\nhttp://h/0 x\n", b""].index(x[1]))
    ] + [("b.arc", "response", 4, archives.payload_digest(b"same")), ("b.arc", "resource", 7, archives.payload_digest(b"\xff\x00plain"))]
    assert [r[4] for r in found if r[1] == "revisit"] == [found[3][0]]


@pytest.mark.parametrize("content", [b"no header\n", arc(V1, b"text")[:-3], arc(b"9 0 me\n", b"text")])
def test_broken_archives_are_named(content):
    with pytest.raises(ValueError, match="x.arc"):
        list(archives.arc_records("x.arc", content))


@pytest.mark.parametrize("block", [V1, V2])
def test_records_without_url_are_converted(block):
    content = arc(block, b"one", b"two").replace(b"http://h/0 ", b" ")
    assert [(r[1], r[7]) for r in archives.arc_records("x.arc", content)] == [("", b"one"), ("http://h/1", b"two")]


def test_rules_and_links_decide(spark):
    link = '<a href="http://{}/x">x</a>'.format
    pages = [
        (1, "http://A.org/p?q", link("good.net")), (2, "https://sub.example.org/es/1#f", ""), (3, "http://x.com/de/1", ""),
        (4, "http://good.net", ""), (5, "http://bad.net/1", link("x.com") * 3), (6, None, None), (7, "no url", ""), (8, "http://alone.net/", None),
        (8, "http://alone.net/", None), (9, "http://notexample.org/es/1", ""),
    ]
    found = hosts.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert found.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert sorted(map(tuple, found.collect())) == [
        (1, "a.org", "/p", "org/", "allow"), (2, "sub.example.org", "/es/1", "example.org/es/", "block"), (3, "x.com", "/de/1", "com/de/", "block"),
        (4, "good.net", "", None, "allow"), (5, "bad.net", "/1", None, "block"), (6, "", "", None, "allow"), (7, "", "", None, "allow"),
        (8, "alone.net", "/", None, "allow"), (8, "alone.net", "/", None, "allow"), (9, "notexample.org", "/es/1", "org/", "allow"),
    ]
    assert hosts.judged_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_weights_match_pagerank(spark):
    """Weights as the solution of PageRank's equations, on random links and a chain of 30 hosts."""
    rng = random.Random(8)
    links = {(rng.randrange(30), rng.randrange(30)): rng.randrange(1, 5) for _ in range(70)} | {(i, i + 1): 1 for i in range(40, 70)}
    seeds = {0: 3.0, 5: 1.0, 40: 2.0}
    moves = np.zeros((71, 71))
    for (source, target), n in links.items():
        moves[target, source] = n / sum(m for (s, _), m in links.items() if s == source)
    start = np.array([seeds.get(i, 0.0) for i in range(71)])
    exact = np.linalg.solve(np.eye(71) - hosts.DAMPING * moves, (1 - hosts.DAMPING) * start)
    rows = [(kind, str(s), str(t), n) for kind in ("a", "b") for (s, t), n in links.items()]
    found = hosts.spread(
        spark.createDataFrame(rows, "kind string, source string, target string, n long"),
        spark.createDataFrame([("a", str(h), w) for h, w in seeds.items()] + [("b", "40", 1.0)], "kind string, host string, weight double"),
    ).collect()
    weights = {int(r["host"]): r["weight"] for r in found if r["kind"] == "a"}
    assert weights.keys() == {i for i in range(71) if exact[i] > 0} and 70 in weights
    assert sum(abs(weights[i] - exact[i]) for i in weights) < hosts.TOLERANCE * sum(seeds.values())
    assert {int(r["host"]) for r in found if r["kind"] == "b"} == set(range(40, 71))


def test_distant_hosts_are_judged(spark):
    """A host twenty links before a blocked one is blocked too."""
    pages = [(i, f"http://h{i}.net/", f'<a href="http://h{i + 1}.net/">x</a>') for i in range(19)]
    pages += [(19, "http://h19.net/", '<a href="http://x.com/">x</a>'), (20, "http://x.com/de/1", None), (21, "http://other.net/", "")]
    found = hosts.judged_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    assert {r["page_id"]: r["verdict"] for r in found.collect()} == {i: "allow" if i == 21 else "block" for i in range(22)}
