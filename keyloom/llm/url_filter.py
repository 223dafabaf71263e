"""URL filtering with rules on hosts and paths, carried over to aliases of a page.

A page is often reachable under several addresses: with and without ``www.``,
with tracking parameters, through a redirect, or under the address its
canonical link names.  A rule that matches one address decides for all of them.
Everything here is DataFrame work; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyloom.llm.components import connected_components, join_by_hash

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """The path from its slash up to the query or fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def alias_key(url: Column) -> Column:
    """One spelling for addresses that servers send to the same page.

    Leaves out the scheme, default port, a leading ``www.`` or ``m.``, the
    fragment, tracking parameters, ``index.html``, ``.html`` and closing
    slashes.  Null for a null URL or one without ``://``.
    """
    host = F.regexp_replace(host_of(url), r"^(?:www\d?|m)\.(?=.*\.)|:(?:80|443)$", "")
    path = F.regexp_replace(path_of(url), r"(?:/index)?\.html?$|/++$", "")
    query = F.regexp_replace(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1),
                             r"(?:^|&)(?:utm_[a-z]+|ref|gclid|fbclid)=[^&]*", "")
    key = F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), F.ltrim(query, F.lit("&")))).otherwise(""))
    return F.when(F.instr(url, "://") > 0, key)


def _target(url: Column, href: Column) -> Column:
    """An absolute address for a link found on the page ``url``."""
    scheme, site = F.regexp_extract(url, r"(?s)^(.*?)://", 1), F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*(?:/[^?#]*/|/)?)", 1)
    return (F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
            .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
            .when(href.startswith("/"), F.concat(site, href))
            .otherwise(F.concat(F.rtrim(folder, F.lit("/")), F.lit("/"), href)))


def alias_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Edges (src, dst) from each page to its canonical address and its refresh target.

    Both ends are full addresses; the target need not be a page of the table.
    Pages with a null URL or HTML, or without such a tag, give none.
    """
    tags = F.regexp_extract_all(F.col(html), F.lit(r"(?i)<(?:link|meta)\s[^<>]*+>"), F.lit(0))
    tag = F.col("tag")
    href = (F.when(tag.rlike(r"(?i)\srel\s*=\s*[\"']?canonical\b"),
                   F.regexp_extract(tag, r"(?i)\shref\s*=\s*[\"']?([^\"'\s>]+)", 1))
            .when(tag.rlike(r"(?i)\shttp-equiv\s*=\s*[\"']?refresh\b"),
                  F.regexp_extract(tag, r"(?i)url\s*=\s*['\"]?([^\"'\s>]+)", 1)))
    links = (pages.select(F.col(url).alias("url"), F.explode(tags).alias("tag"))
             .select("url", href.alias("href")).where("href != ''"))
    return (links.select(F.col("url").alias("src"), _target(F.col("url"), F.col("href")).alias("dst"))
            .where(alias_key(F.col("src")) != alias_key(F.col("dst"))))


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null if none does.

    A rule (verdict, host, path) fits its host and all subdomains if the path
    starts with its path.  Of equally long rules the first listed wins.  The
    list becomes part of the query plan, so it is meant for hundreds of rules.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, on, below in sorted(reversed(rules), key=lambda r: len(r[1] + r[2])):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(below)
        found = F.when(fits, F.struct(F.lit(on + below).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def judge_urls(urls: DataFrame, rules: list[tuple[str, str, str]], links: DataFrame | None = None,
               url: str = "url") -> DataFrame:
    """Adds host, path, rule and verdict (allow or block) to each row.

    A rule that fits the address itself decides.  For the others, ``links``
    (src, dst addresses, such as redirects and canonical links) and equal alias
    keys tie addresses into groups: a group with an allowed member is allowed,
    else one with a blocked member is blocked, else it is allowed.  Both ends of
    a link are members, also if ``urls`` doesn't have them.  Null URLs
    and URLs without ``://`` have empty host and path and are allowed.  Repeated
    rows get the same verdict; columns of the same names are replaced.
    """
    address = F.col(f"`{url}`")
    judged = (urls.withColumns({"host": host_of(address), "path": path_of(address), "_alias": alias_key(address)})
              .withColumn("_own", matching_rule(F.col("host"), F.col("path"), rules)))
    keyed = judged.select("_alias", F.col("_own.verdict").alias("v"))
    if links is not None:
        ends = links.select(F.explode(F.array("src", "dst")).alias("end"))
        keyed = keyed.unionByName(ends.select(alias_key(F.col("end")).alias("_alias"),
                                              matching_rule(host_of(F.col("end")), path_of(F.col("end")), rules)["verdict"].alias("v")))
    keyed = keyed.where("v is not null and _alias is not null")
    by_alias = keyed.groupBy("_alias").agg(F.max(F.col("v") == "allow").alias("allow"), F.max(F.col("v") == "block").alias("block"))
    if links is not None:
        edges = links.select(alias_key(F.col("src")).alias("src"), alias_key(F.col("dst")).alias("dst"))
        groups = connected_components(edges).select(F.col("node").alias("_alias"), F.col("component").alias("_group"))
        # Each alias outside the links is a group of its own and keeps its verdict.
        in_group = join_by_hash(by_alias, groups, ["_alias"])
        of_group = in_group.groupBy("_group").agg(F.max("allow").alias("allow"), F.max("block").alias("block"))
        spread = join_by_hash(groups, of_group, ["_group"]).select("_alias", "allow", "block")
        by_alias = by_alias.unionByName(spread).groupBy("_alias").agg(F.max("allow").alias("allow"), F.max("block").alias("block"))
    decided = by_alias.select("_alias", F.when(F.col("block") & ~F.col("allow"), "block").otherwise("allow").alias("_shared"))
    return (join_by_hash(judged, decided, ["_alias"], "left")
            .withColumns({"rule": F.col("_own.rule"),
                          "verdict": F.coalesce(F.col("_own.verdict"), F.col("_shared"), F.lit("allow"))})
            .drop("_alias", "_own", "_shared"))
