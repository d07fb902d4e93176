"""Allowing and blocking web pages by host rules, and by links between hosts where no rule speaks.

Trust is personalised PageRank: a walk starts at hosts whose pages are allowed and follows links.
Distrust is the same on reversed links from hosts whose pages are blocked. Both are divided by the
ordinary PageRank of the host, which makes them shares from 0 to 1 whatever its size. What a host's
own links lead to then decides how far it is distrusted.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadledger.llm.tables import settle

ALLOW, BLOCK = "allow", "block"
# An address with or without a scheme in the tag of a link; a new tag ends an unclosed one.
_LINK = r"(?i)<a\s[^<>]*?href\s*+=\s*+[\"']?\s*+((?:https?:)?//[^\s\"'<>]++)"
_SALTS = 16  # parts of a host's pages that are joined apart
_STORED_ROUNDS = 4


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    return F.coalesce(_lower_ascii(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (``host/path``) that fits, else null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(set(rules), key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        fits = F.when(((host == name) | host.endswith("." + name)) & path.startswith(slash + rest),
                      F.lit(rule)).otherwise(fits)
    return fits


def host_edges(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Links between different hosts: ``source``, ``target`` and the number of ``links``."""
    links = pages.select(url_host(F.col(url_col)).alias("source"),
                         F.explode(F.regexp_extract_all(html_col, F.lit(_LINK), 1)).alias("href"))
    target = url_host(F.concat(F.lit(":"), F.regexp_extract("href", "//.*", 0)))
    return (links.select("source", target.alias("target"))
            .where("source != target and source != '' and target != ''")
            .groupBy("source", "target").agg(F.count(F.lit(1)).alias("links")))


def page_ranks(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-2,
               max_rounds: int = 100) -> DataFrame:
    """``host``, ``way``, ``seeded`` and ``ordinary``: PageRank on links and on reversed links.

    ``way`` is ``trust`` (along links) or ``distrust`` (against them). ``seeded`` is personalised PageRank
    with the host's own trust or distrust in ``seeds`` as start, ``ordinary`` has a start of 1 everywhere; divided
    by the sum of the starts, each is a probability. A walk goes on with the chance ``damping``, follows a
    link in proportion to how often it is set, and ends where there is none. Every few rounds the ranks
    are stored in the shared checkpoint folder; rounds end when none has moved by more than ``tolerance``
    of the host's ordinary rank since.
    """
    ways = F.explode(F.array(
        F.struct(F.lit("trust").alias("way"), F.col("source").alias("giver"), F.col("target").alias("taker")),
        F.struct(F.lit("distrust").alias("way"), F.col("target").alias("giver"), F.col("source").alias("taker"))))
    flows = edges.select("links", ways.alias("e")).select("e.*", "links")
    given = flows.groupBy("way", "giver").agg(F.sum("links").alias("all_links"))
    flows = settle(flows.join(given, ["way", "giver"]).select(
        "way", F.col("giver").alias("host"), "taker", (F.col("links") / F.col("all_links")).alias("share")))
    starts = settle(
        seeds.select("host", F.expr("stack(2, 'trust', trust, 'distrust', distrust) as (way, start)"))
        .union(flows.select("taker", "way", F.lit(0.0))).union(flows.select("host", "way", F.lit(0.0)))
        .groupBy("way", "host").agg(F.max("start").alias("start")))
    rest = 1 - damping
    stored = ranks = starts.select("way", "host", (rest * F.col("start")).alias("seeded"), F.lit(rest).alias("ordinary"))
    for round_ in range(1, 1 + (max_rounds if not flows.isEmpty() else 0)):
        received = flows.join(ranks, ["way", "host"]).groupBy("way", F.col("taker").alias("host")).agg(
            F.sum(F.col("share") * F.col("seeded")).alias("seeded"), F.sum(F.col("share") * F.col("ordinary")).alias("ordinary"))
        more = lambda name: damping * F.coalesce(f"r.{name}", F.lit(0.0))
        ranks = starts.join(received.alias("r"), ["way", "host"], "left").select(
            "way", "host", (rest * F.col("start") + more("seeded")).alias("seeded"), (rest + more("ordinary")).alias("ordinary"))
        if round_ % _STORED_ROUNDS == 0:
            before, stored = stored, settle(ranks)
            ranks = stored
            moved = stored.alias("a").join(before.alias("b"), ["way", "host"]).agg(F.max(F.greatest(*[
                F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) for c in ("seeded", "ordinary")]) / F.col("a.ordinary")))
            if moved.first()[0] <= tolerance:
                break
    return ranks


def host_scores(seeds: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-2) -> DataFrame:
    """``host``, ``trust`` and ``distrust``, from 0 to 1.

    Trust is the share of the host's PageRank that comes from trusted hosts; a host with many links gives
    little through each. Distrust is the host's own, and for the rest, damped, the mean over its links of the
    like share of their targets on reversed links. So one bad link among many counts little, and
    linking to nothing but blocked hosts counts much, however many others do so.
    """
    edges = settle(edges)
    ranks = settle(page_ranks(seeds, edges, damping, tolerance))
    share = F.col("seeded") / F.col("ordinary")
    bad = ranks.where("way = 'distrust'").select(F.col("host").alias("target"), share.alias("share"))
    linked = edges.join(bad, "target").groupBy(F.col("source").alias("host")).agg(
        (F.sum(F.col("links") * F.col("share")) / F.sum("links")).alias("linked"))
    own = F.coalesce("distrust", F.lit(0.0))
    return (ranks.where("way = 'trust'").select("host", share.alias("rank_share")).join(seeds, "host", "left")
            .join(linked, "host", "left").select(
                "host", F.col("rank_share").alias("trust"),
                (own + (1 - own) * damping * F.coalesce("linked", F.lit(0.0))).alias("distrust")))


def judge_pages(pages: DataFrame, allowed: Sequence[str], blocked: Sequence[str], margin: float = 0.5,
                id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Verdict on every page: ``id_col``, host, path, rule, verdict, trust and distrust.

    The longest fitting rule decides. Without one, a page is blocked if its host's distrust
    exceeds its trust by more than ``margin`` (see :func:`host_scores`). A host's seeds are the shares of its
    pages that rules allow and block. Pages whose url is null or has no ``://`` have empty host and path
    and are allowed; null html has no links. Repeated rows stay; an empty table gives an empty
    one; other columns are not read. The rules are a list kept by people: they become one
    expression, so keep them to some thousands.
    """
    url = F.col(url_col)
    host, path = url_host(url), url_path(url)
    parts = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), [*allowed, *blocked]))
    by_rule = F.when(F.col("rule").isin(list(allowed)), ALLOW).when(F.col("rule").isNotNull(), BLOCK)
    share = lambda verdict: F.avg(F.when(by_rule == verdict, 1.0).otherwise(0.0))
    seeds = settle(parts.where("host != ''").groupBy("host").agg(
        share(ALLOW).alias("trust"), share(BLOCK).alias("distrust")))
    scores = host_scores(seeds, host_edges(pages, url_col, html_col)).withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    salted = parts.withColumn("salt", F.pmod(F.xxhash64(id_col, "path"), F.lit(_SALTS)).cast("int"))
    by_host = F.when(F.col("distrust") - F.col("trust") > margin, BLOCK).otherwise(ALLOW)
    return salted.join(scores, ["host", "salt"], "left").select(
        id_col, "host", "path", "rule", F.coalesce(by_rule, by_host).alias("verdict"), "trust", "distrust")
