"""Verdicts on pages by rules and links, and PageRank against plain matrix powers."""

from __future__ import annotations

import random
import time

import numpy as np

from leadledger.llm.url_filters import host_edges, judge_pages, page_ranks

PAGES = "page_id long, url string, html string, host string"


def test_ranks_equal_plain_personalised_page_rank(spark):
    draw, damping, count = random.Random(4), 0.5, 25
    links = np.zeros((count, count))
    for _ in range(70):
        a, b = draw.sample(range(count - 3), 2)
        links[a, b] += draw.randint(1, 5)
    starts = {"trust": np.array([draw.choice([0, 0, 1, 0.5]) for _ in range(count)]),
              "distrust": np.array([draw.choice([0, 0, 0, 1.0]) for _ in range(count)])}
    seeds = spark.createDataFrame([(f"h{i}", float(starts["trust"][i]), float(starts["distrust"][i])) for i in range(count)],
                                  "host string, trust double, distrust double")
    edges = spark.createDataFrame([(f"h{a}", f"h{b}", int(links[a, b])) for a, b in zip(*links.nonzero())],
                                  "source string, target string, links long")
    found = {(r.way, int(r.host[1:])): (r.seeded, r.ordinary)
             for r in page_ranks(seeds, edges, damping, tolerance=1e-5).collect()}
    for way, graph in (("trust", links), ("distrust", links.T)):
        steps = graph / np.maximum(graph.sum(axis=1, keepdims=True), 1)
        walk = (1 - damping) * np.linalg.inv(np.eye(count) - damping * steps)
        plain = np.stack([starts[way] @ walk, np.ones(count) @ walk], axis=1)
        assert np.allclose([found[way, i] for i in range(count)], plain, atol=1e-4)


def test_urls_follow_the_longest_rule_then_links(spark):
    link = '<a class="x" href="http://bad.net/1">'
    pages = spark.createDataFrame([
        (1, "HTTP://A.Example.NET/en/x?y", None, ""), (2, "http://bad.net/1", "", ""), (3, "http://farm.com/#a", link, ""),
        (4, "http://fine.com", "<p>", ""), (5, None, link, ""), (6, "no address", None, "")], PAGES)
    rows = judge_pages(pages, ["example.net/en/"], ["net/"]).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows} == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("bad.net", "/1", "net/", "block"),
        3: ("farm.com", "/", None, "block"), 4: ("fine.com", "", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def test_a_link_from_a_trusted_hub_does_not_clear_a_bad_host(spark):
    to = lambda *hosts: "".join(f"<a href='//{h}/'>" for h in hosts)
    sites = [f"site{i}.com" for i in range(300)]
    pages = [(1, "http://hub.org/", to(*sites, "spam.com")), (2, "http://bad.net/", None), (3, "http://spam.com/", to("bad.net")),
             (4, "http://large.com/", to(*sites, "bad.net"))]
    pages += [(10 + i, f"http://farm{i}.com/", to("bad.net") * 9) for i in range(20)]
    rows = judge_pages(spark.createDataFrame([(*p, "") for p in pages], PAGES), ["org/"], ["net/"]).collect()
    blocked = {r.host for r in rows if r.verdict == "block"}
    assert blocked == {"bad.net", "spam.com", *(f"farm{i}.com" for i in range(20))}


def test_links_of_broken_pages_are_found_in_linear_time(spark):
    html = ("<a " * 350_000 + "href=" + " " * 100_000 + "x" + '<a\nid=1 HREF = "https://One.com/x"><a href=//two.com?q>'
            "<a href='/own'><a href='http://own.com/1'>")
    pages = spark.createDataFrame([(1, "http://own.com", html, "")], PAGES).persist()
    pages.count()
    started = time.monotonic()
    assert sorted(map(tuple, host_edges(pages).collect())) == [("own.com", "one.com", 1), ("own.com", "two.com", 1)]
    assert time.monotonic() - started < 20
