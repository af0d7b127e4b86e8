"""Allow and block URLs by host and path rules, carried over redirects and canonical links."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def settled_url(url: Column) -> Column:
    """The address to which a site usually redirects variants of a URL.

    That is the https page of the main host (without ``www.`` or ``m.``), without
    fragment, index page or closing slash.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"/(index\.html?)?$", "")
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)?", 1)
    return F.when(url_host(url) != "", F.concat(F.lit("https://"), host, path, query))


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``url, target``: the canonical link and the redirect that a page declares, and its settled address.

    Only absolute addresses count; a page without any gives no row.
    """
    tag = r"(?is)<link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)[^>]*\bhref\s*=\s*[\"']?([^\"'\s>]+)"
    refresh = r"(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)[^>]*\burl\s*=\s*[\"']?([^\"'\s>]+)"
    html = F.col(html_col)
    targets = F.array(F.regexp_extract(html, tag, 1), F.regexp_extract(html, refresh, 1), settled_url(F.col(url_col)))
    links = pages.select(F.col(url_col).alias("url"), F.explode(targets).alias("target"))
    return links.where(F.col("url").isNotNull() & F.col("target").contains("://") & (F.col("target") != F.col("url")))


def judge_urls(urls: DataFrame, rules: DataFrame, links: DataFrame, url_col: str = "url") -> DataFrame:
    """``url, host, path, rule, verdict`` for every distinct URL.

    ``rules`` holds ``rule, verdict``: a rule is a host and a path such as
    ``example.com/en/``, and fits its host and all subdomains where the path starts
    with the rule's; the longest one wins, and of equally long ones an allow.
    ``links`` holds ``url, target``.  URLs joined by links are one page under several
    addresses.  A URL without a rule is allowed if a rule allows any of its aliases,
    else blocked if one blocks any, else allowed.

    Null URLs, and those without ``://``, have an empty host and path, no rule, and
    are allowed.
    """
    known = urls.select(F.col(url_col).alias("url")).unionByName(links.select("url")).unionByName(links.select(F.col("target").alias("url"))).distinct()
    parts = known.select("url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    rules = rules.select(
        "rule", F.col("verdict").alias("ruled"), F.regexp_extract("rule", "^[^/]*", 0).alias("suffix"), F.regexp_extract("rule", "^[^/]*(.*)$", 1).alias("start")
    )
    fitting = parts.where("host <> ''").withColumn("suffix", F.explode(suffixes)).join(rules, "suffix").where(F.col("path").startswith(F.col("start")))
    best = F.max_by(F.struct("rule", "ruled"), F.struct(F.length("rule"), F.col("ruled") == "allow", "rule")).alias("best")
    decided = fitting.groupBy("url").agg(best).select("url", "best.rule", "best.ruled")

    ids = links.select(F.xxhash64("url").alias("a"), F.xxhash64("target").alias("b"))
    groups = connected_components(ids)
    members = decided.join(groups, F.xxhash64("url") == F.col("node"))
    carried = members.groupBy("component").agg(F.bool_or(F.col("ruled") == "allow").alias("allowed"))
    carried = groups.join(carried, "component").select("node", F.when(F.col("allowed"), "allow").otherwise("block").alias("carried"))

    found = parts.join(decided, "url", "left").join(carried, F.xxhash64("url") == F.col("node"), "left")
    found = found.select("url", "host", "path", "rule", F.coalesce("ruled", "carried", F.lit("allow")).alias("verdict"))
    return urls.select(F.col(url_col).alias("_asked")).distinct().join(found, F.col("_asked").eqNullSafe(F.col("url"))).drop("_asked")
