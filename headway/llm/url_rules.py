"""Allow and block decisions for crawled pages, carried over to their aliases.

Rules name a host with a path. A page without a rule of its own takes the
decision of the pages it redirects to, or is redirected from, or shares a
canonical address with: one blocked address blocks its aliases, unless the
same group of addresses holds an explicitly allowed one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^(.*?)://([^/?#]*)([^?#]*)"
LINK_TAG = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH_TAG = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"
HREF = r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"
REFRESH_URL = r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"
ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z][A-Za-z0-9]*(?:;|(?![A-Za-z0-9=]))))")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*:")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 3), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct (rule, verdict), or NULL.

    ``rules`` are (verdict, host and path) such as ("block", "net/"). A rule
    fits its host and all subdomains where the path starts with the rule's.
    Of equally long rules, an allowing one wins.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[0] == "allow")):
        at, slash, rest = rule.partition("/")
        fits = ((host == at) | host.endswith("." + at)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def address(url: Column) -> Column:
    """A URL as a graph node: scheme and host in lower case, an empty path as ``/``, no fragment."""
    scheme = F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER)
    path = F.when(url_path(url) == "", F.lit("/")).otherwise(url_path(url))
    query = F.regexp_extract(url, r"(?s)^[^?#]*(\?[^#]*)", 1)
    return F.when(url.contains("://"), F.concat(scheme, F.lit("://"), url_host(url), path, query))


def decoded(value: str) -> str:
    """An HTML attribute's value without entities; ``&copy=1`` is a parameter, not a sign."""
    return ENTITY.sub(lambda m: html5.get(m[1], m[0]) if m[1] else unescape(m[0]), value)


def resolved(page: str, target: str) -> str | None:
    """The full address of a link's target on a page, or None if it has none."""
    target = decoded(target)
    if SCHEME.match(target):
        return target
    try:
        return urljoin(page, target)
    except ValueError:  # such as an open bracket in the host
        return None


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        full = [resolved(p, t) for p, t in zip(batch.column("page").to_pylist(), batch.column("target").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("page"), pa.array(full, pa.string())], names=["page", "target"])


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (a, b) from each page to its canonical address and to the target of its redirect.

    HTML entities in targets are decoded, and relative targets resolved
    against the page's address.
    """
    page, body = F.col(url), F.col(html)
    targets = F.array(F.regexp_extract(F.regexp_extract(body, LINK_TAG, 0), HREF, 1),
                      F.regexp_extract(F.regexp_extract(body, REFRESH_TAG, 0), REFRESH_URL, 1))
    found = pages.select(page.alias("page"), F.explode(targets).alias("target")).where("target <> '' and page is not null")
    full = found.mapInArrow(_resolve, "page string, target string")
    return full.select(address(F.col("page")).alias("a"), address(F.col("target")).alias("b")).where("a <> b")


def judge_pages(pages: DataFrame, links: DataFrame, rules: Sequence[tuple[str, str]],
                key: str = "page_id", url: str = "url") -> DataFrame:
    """The rule and verdict of every page.

    Returns one row per input row: the key, ``host``, ``path``, ``rule`` (the
    longest that fits, else NULL) and ``verdict``: the rule's; without a rule
    ``block`` when ``links`` (a, b; see ``page_links``) connect the address
    with a blocked one and with no allowed one; else ``allow``. A page without
    a URL has empty host and path and is allowed. Addresses that occur only
    in ``links`` count too.
    """
    components = connected_components(links)
    at = F.col("node")
    judged = components.withColumn("own", matching_rule(url_host(at), url_path(at), rules)["verdict"])
    groups = judged.groupBy("component").agg(F.max(F.col("own") == "allow").alias("allowed"), F.max(F.col("own") == "block").alias("blocked"))
    blocked = groups.where("blocked and not coalesce(allowed, false)").select("component")
    aliases = components.join(blocked, "component", "left_semi").select("node", F.lit("block").alias("inherited"))

    page = F.col("page")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("page"))
    rows = rows.select("key", url_host(page).alias("host"), url_path(page).alias("path"),
                       F.coalesce(address(page), F.concat(F.lit("no address "), F.xxhash64("key").cast("string"))).alias("node"))
    rows = rows.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).join(aliases, "node", "left")
    verdict = F.coalesce(F.col("found.verdict"), F.col("inherited"), F.lit("allow"))
    return rows.select(F.col("key").alias(key), "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
