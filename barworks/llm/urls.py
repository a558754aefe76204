"""Allow and block decisions for page addresses, shared by all aliases of a page.

Rules name a host and a path.  A page that no rule names takes the decision of
the pages it is an alias of: redirects, canonical links and the usual spellings
of one address (scheme, ``www.`` or ``m.`` host, tracking query, fragment, closing
slash) tie addresses together, and the connected components of those ties share
their rules' decisions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barworks.llm.components import connected_components
from barworks.session import shared_dir
from barworks.sources.tables import read_table

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_CANONICAL = r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""
_TRACKING = r"(?i)[?&](utm_[a-z]+|ref|gclid|fbclid)=[^&#]*"


class Rule(NamedTuple):
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def host_of(url: Column) -> Column:
    """The part after the first ``://``, A-Z in lower case; empty without one."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """The part between the host and the query or fragment; empty without a host."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def rule_of(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """(rule, verdict) of the longest fitting rule, null when none fits."""
    found = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))
    ]
    return F.coalesce(*found)


def standard_address(url: Column) -> Column:
    """The address that the usual spellings of ``url`` redirect to."""
    host = F.regexp_replace(host_of(url), r"^(www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(/index)?(\.html?)?/?$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(\?[^#]*)", 1), _TRACKING, "")
    return F.when(host != "", F.concat(F.lit("https://"), host, path, F.regexp_replace(query, "^&", "?")))


def linked_address(url: Column, html: Column) -> Column:
    """Targets of the page's canonical link and refresh redirect, as full addresses."""
    def target(tag: str, attribute: str) -> Column:
        link = F.regexp_replace(F.regexp_extract(F.regexp_extract(html, tag, 0), attribute, 1), "&amp;", "&")
        site = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
        return (
            F.when(link == "", None)
            .when(link.contains("://"), link)
            .when(link.startswith("//"), F.concat(F.lit("https:"), link))
            .when(link.startswith("/"), F.concat(site, link))
            .otherwise(F.concat(F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:[^?#]*/)?)", 1), link))
        )

    return F.array(
        target(_CANONICAL, r"""(?i)\bhref\s*=\s*["']?([^"'\s>]+)"""),
        target(_REFRESH, r"""(?i)\burl\s*=\s*["']?([^"'\s>]+)"""),
    )


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict, inherited) for each row of ``pages``.

    ``pages`` has page_id, url and html; ``redirects`` may add known (src, dst)
    addresses.  A fitting rule decides.  Otherwise the page inherits: if a
    rule allows any alias the page is allowed, else if a rule blocks any alias
    it is blocked, else it is allowed.  Link targets and both ends of a redirect
    are aliases whether or not they are in ``pages``.  ``inherited`` says whether
    an alias decided.  A null url has empty parts, no rule and no alias, and is allowed;
    repeated rows each get their row; other columns are ignored.
    """
    shared_dir(pages.sparkSession)
    url = F.col("url")
    # written once, so that the html is not searched again for each use
    linked = pages.select("url", F.explode(linked_address(url, F.col("html"))).alias("other")).where("other is not null").checkpoint()
    edges = pages.select("url", standard_address(url).alias("other")).unionAll(linked)
    # a link target is an address like any other, so it leads on to its own standard form
    targets = edges.select(F.col("other").alias("url"), standard_address(F.col("other")).alias("other"))
    edges = edges.unionAll(targets)
    mentioned = linked.select(F.col("other").alias("url"))
    if redirects is not None:
        known = redirects.select(F.col("src").alias("url"), F.col("dst").alias("other"))
        ends = redirects.select(F.explode(F.array("src", "dst")).alias("url"))
        edges = edges.unionAll(known).unionAll(ends.select("url", standard_address(url)))
        mentioned = mentioned.unionAll(ends)
    alias = connected_components(edges, "url", "other").select(F.col("node").alias("url"), "component")

    judged = pages.select("page_id", "url", host_of(url).alias("host"), path_of(url).alias("path"))
    judged = judged.withColumn("found", rule_of(F.col("host"), F.col("path"), rules))
    judged = judged.join(alias, "url", "left")
    # a standard form that nobody uses is no page: it may lack the closing slash that a rule asks for
    others = mentioned.distinct().join(alias, "url").select("component", rule_of(host_of(url), path_of(url), rules).alias("found"))
    # one decision per group of aliases: allow outranks block
    shared = (
        judged.select("component", "found").unionAll(others)
        .where("found is not null and component is not null")
        .groupBy("component")
        .agg(F.max(F.col("found.verdict") == "allow").alias("allowed"))
    )
    inherited = F.col("found").isNull() & F.col("allowed").isNotNull()
    return judged.join(shared, "component", "left").select(
        "page_id",
        "host",
        "path",
        "found.rule",
        F.coalesce("found.verdict", F.when(~F.col("allowed"), "block"), F.lit("allow")).alias("verdict"),
        inherited.alias("inherited"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every crawled page."""
    return judge_pages(read_table(spark, data_dir, "pages"))
