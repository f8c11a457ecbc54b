"""URL filters that follow redirects.

Rules allow or block a host with its subdomains, from a path on. A URL that no rule fits takes the verdict of its
aliases: the URLs that redirect to it or name it as their canonical link, and those that it names. Aliases are
connected components, so a block reaches over chains of redirects of any length.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timebill.llm.components import connected_components
from timebill.session import Stash

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """Fits ``host`` and all its subdomains if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next / ? # or the end, A-Z in lower case; else empty."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_key(url: Column) -> Column:
    """One key for the spellings of a URL that always name the same page; null without a host.

    Fragments, the case of scheme and host, and a missing / after the host make no difference. All else does: whether
    ``www.`` or a last slash matters is up to the site, which says so by a redirect or a canonical link.
    """
    scheme = F.lower(F.regexp_extract(url, r"(?s)^(.*?)://", 1))
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    path = F.when(path_of(url) == "", F.lit("/")).otherwise(path_of(url))
    return F.when(host_of(url) != "", F.concat(scheme, F.lit("://"), host_of(url), path, query))


#: Comments and scripts, so that tags inside them are passed over, and the tags that may name a page's address.
TAGS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<(?:link|meta)\b[^<>]*>"
ATTRIBUTE = re.compile(r"""([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
REFRESH = re.compile(r"""[\d.\s]*[;,]?\s*(?:url\s*=\s*)?["']?([^"']*)""", re.IGNORECASE)


def declared_target(page: str, tag: str) -> str | None:
    """The absolute URL that a canonical link or refresh tag of ``page`` names; None if it names no web address."""
    found: dict[str, str] = {}
    for name, *values in ATTRIBUTE.findall(tag):
        found.setdefault(name.lower(), html.unescape("".join(values)).strip())
    target = ""
    if "canonical" in found.get("rel", "").lower().split():
        target = found.get("href", "")
    elif found.get("http-equiv", "").lower() == "refresh":
        target = REFRESH.match(found.get("content", "")).group(1).strip()
    try:
        address = urljoin(page, target) if target else ""
    except ValueError:  # a malformed host
        return None
    return address if "://" in address else None


def declared_links(pages: DataFrame) -> DataFrame:
    """(source, target): the canonical link and the refresh target that each page's html names, if any.

    Relative targets are resolved against the page's url.
    """
    tags = F.filter(F.regexp_extract_all("html", F.lit(TAGS), F.lit(0)),
                    lambda tag: tag.rlike(r"(?is)^<(link|meta)\b.*(canonical|refresh)"))

    def resolve(sources: pd.Series, tags: pd.Series) -> pd.Series:
        return pd.Series([declared_target(*pair) for pair in zip(sources, tags, strict=True)], dtype=object)

    target = F.pandas_udf(resolve, "string")
    named = pages.where("url is not null and html is not null").select("url", F.explode(tags).alias("tag"))
    return named.select(F.col("url").alias("source"), target("url", "tag").alias("target")).where("target is not null")


def _ruling(rules: list[UrlRule]) -> Column:
    """rule and verdict of the longest rule that fits the columns host and path; null without one."""
    ruling = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: (-len(rule.name), rule.name), reverse=True):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        ruling = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(ruling)
    return ruling


def judge_urls(pages: DataFrame, rules: list[UrlRule], links: DataFrame, stash: Stash) -> DataFrame:
    """page_id, host, path, rule and verdict of every page's url.

    The longest rule that fits decides. Without one, a url is blocked if one of its aliases is blocked by a rule and
    none is allowed by one; all others are allowed. Aliases are what ``links`` (columns source and target, both urls)
    connects, over any number of steps, whether or not they are among the pages. A null url or one without :// has
    an empty host and path, no aliases and is allowed unless a rule fits.
    """
    def ruled(urls: DataFrame, *keep: str) -> DataFrame:
        url = F.col("url")
        return urls.select(*keep, host_of(url).alias("host"), path_of(url).alias("path"), F.when(
            page_key(url).isNotNull(), F.xxhash64(page_key(url))).alias("node")).select("*", _ruling(rules).alias("own")).select(
            *keep, "host", "path", "node", "own.*")

    judged, links = stash(ruled(pages, "page_id"), "judged"), stash(links.select("source", "target"), "links")
    ends = links.select(F.explode(F.array("source", "target")).alias("url"))
    edges = links.select(*(F.when(page_key(F.col(end)).isNotNull(), F.xxhash64(page_key(F.col(end)))).alias(name)
                           for end, name in (("source", "a"), ("target", "b"))))
    groups = connected_components(edges, stash)
    # Only aliases can pass a verdict on. Each speaks once, so a page that very many link to weighs no more than another.
    spoken = ruled(ends).where("verdict is not null and node is not null").select("node", "verdict").distinct()
    blocked = spoken.join(groups, "node").groupBy("component").agg(
        F.max(F.col("verdict") == BLOCK).alias("blocked"), F.max(F.col("verdict") == ALLOW).alias("allowed")).where(
        "blocked and not allowed")
    inherited = groups.join(blocked, "component", "left_semi").select("node", F.lit(BLOCK).alias("inherited"))
    return judged.join(inherited, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", "inherited", F.lit(ALLOW)).alias("verdict"))
