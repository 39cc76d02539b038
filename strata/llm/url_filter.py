"""URL allow and block rules that follow redirects.

A page is judged by the longest rule that fits its address. Pages that no rule fits take part in
redirect equivalence: addresses joined by redirects, canonical links and mere spelling make up one
component, found by distributed connected components, and a block on any of them reaches all, unless
one is explicitly allowed. Everything is built-in Spark expressions, joins and aggregates.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.components import connected_components

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""

_TRACING = r"^(?i)(?:utm_\w+|gclid|fbclid|msclkid)(?:=|$)|^$"


class UrlRule(NamedTuple):
    """Fits urls of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, in lower case (A to Z
    only); empty without a url or ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """Struct ``(verdict, rule)`` of the longest rule that fits, or null. The rules become one
    expression, so they are meant to be hundreds, not millions."""
    out = F.lit(None).cast("struct<verdict:string,rule:string>")
    for r in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.verdict).alias("verdict"), F.lit(str(r)).alias("rule"))).otherwise(out)
    return out


def address(url: Column) -> Column:
    """A url without its scheme and fragment: what names a page to a server."""
    return F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def plain_address(url: Column) -> Column:
    """The address without closing slash, ``.html`` and the query's parameters that only trace
    where a visitor came from, which lead to the same page."""
    query = F.split(F.regexp_extract(url, r"(?s)^.*?://[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(F.filter(query, lambda p: ~p.rlike(_TRACING)), "&")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), r"(?:/|\.html?)$", ""), F.when(query != "", F.concat(F.lit("?"), query)).otherwise(""))


def resolved(target: Column, url: Column) -> Column:
    """The whole url that a link on the page ``url`` leads to; null if it leads to no page."""
    host, path = F.concat(F.lit("http://"), host_of(url)), path_of(url)
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)^/(.*/)?", 1))
    own = F.when(target.startswith("/"), target).when(target.startswith("?"), F.concat(path, target)).otherwise(F.concat(folder, target))
    own_path = F.regexp_replace(F.regexp_extract(own, r"(?s)^[^?#]*", 0), r"(/\.\.?)$", "$1/")
    up = lambda kept: F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1)))
    step = lambda kept, part: F.when(part == "..", up(kept)).when(part == ".", kept).otherwise(F.concat(kept, F.array(part)))
    straight = F.array_join(F.aggregate(F.split(own_path, "/"), F.array().cast("array<string>"), step), "/")
    relative = F.concat(host, straight, F.regexp_extract(own, r"(?s)^[^?#]*(.*)$", 1))
    return (
        F.when((target == "") | target.startswith("#"), None)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), F.when(target.contains("://"), target))
        .otherwise(relative)
    )


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links ``(a, b)`` between addresses: a page and its plain spelling, the target of its
    canonical link and that of an immediate refresh. A target counts by its full address, which
    rules may fit, and by its plain spelling."""
    targets = [resolved(F.replace(F.regexp_extract(html, x, 1), F.lit("&amp;"), F.lit("&")), F.col(url)) for x in (_CANONICAL, _REFRESH)]
    ends = F.array(plain_address(F.col(url)), *(F.when(t.isNotNull(), f(t)) for t in targets for f in (address, plain_address)))
    links = pages.where(F.col(url).contains("://")).select(address(F.col(url)).alias("a"), F.explode(ends).alias("b"))
    return links.where("a <> b")


def judge_urls(pages: DataFrame, links: DataFrame, rules: list[UrlRule], id: str = "page_id", url: str = "url") -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict``.

    The verdict is that of the longest rule that fits. Without one, it is that of the addresses
    that ``links`` joins the page to: allow if a rule allows one of them, else block if a rule
    blocks one, else allow. A null url, or one without ``://``, has an empty host and path."""
    page = pages.select(F.col(id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), address(F.col(url)).alias("node"))
    page = page.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules))
    member = connected_components(links)
    as_url = F.concat(F.lit("http://"), F.col("node"))
    ruled = member.withColumn("fit", fitting_rule(host_of(as_url), path_of(as_url), rules)).where("fit IS NOT NULL")
    groups = ruled.groupBy("component").agg(F.min("fit.verdict").alias("shared"))  # allow comes before block
    shared = member.join(groups, "component").select("node", "shared")
    return page.join(shared, "node", "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", "shared", F.lit("allow")).alias("verdict")
    )
