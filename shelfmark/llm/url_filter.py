"""Allow or block web addresses by rules, and their aliases with them.

A rule names a host and the start of a path; it fits that host and its
subdomains, and the longest fitting rule decides. An address without a rule
takes its verdict from its aliases: addresses that redirects and canonical links
connect are one page. If any alias is allowed by a rule, so is the address;
otherwise one blocked alias blocks it; without either it is allowed.

Edge cases: a NULL address, or one without ``://``, has an empty host and path
and fits no rule; links from or to NULL are ignored; repeated rows are judged
alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.components import connected_components
from shelfmark.sources.marcxml import parse_once

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def without_dots(path: Column) -> Column:
    """An absolute path with its ``.`` and ``..`` segments followed."""
    parts = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    kept = F.aggregate(F.slice(parts, 2, F.size(parts)), F.array().cast("array<string>"), lambda done, x: F.when(x == ".", done).when(
        x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(x))))
    return F.concat(F.lit("/"), F.array_join(kept, "/"))


def resolve(base: Column, target: Column) -> Column:
    """The address that ``target`` means on a page at ``base``; NULL if it is relative and ``base`` has no host, or if it is no page's."""
    def start(pattern: str, of: Column = base) -> Column:
        return F.regexp_extract(of, pattern, 0)

    path = start(r"^[^?#]*", target)
    folder = F.coalesce(F.nullif(start("^.*/", path_of(base)), F.lit("")), F.lit("/"))
    whole = F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:") | (host_of(base) == ""), F.lit(None))
            .when(target.startswith("//"), F.concat(start("^[^:]*:"), target))
            .when(target.startswith("#"), F.concat(start("^[^#]*"), target))
            .when(target.startswith("?"), F.concat(start("^[^?#]*"), target))
            .otherwise(F.concat(start("^[^:]*://[^/?#]*"), without_dots(whole), F.regexp_extract(target, r"^[^?#]*(.*)", 1))))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(a, b): each page's address and the one it names as canonical or refreshes to.

    Relative targets are resolved against the page's address, or its ``base`` element if it has one.
    """
    canonical = F.regexp_extract(html, r"""(?is)<link\b(?=[^>]*\brel=["']?canonical\b)[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    refresh = F.regexp_extract(html, r"""(?is)<meta\b(?=[^>]*\bhttp-equiv=["']?refresh\b)[^>]*\burl=["']?([^"'\s>]+)""", 1)
    declared = F.regexp_extract("html", r"""(?is)<base\b[^>]*\bhref=["']?([^"'\s>]+)""", 1)
    links = pages.select(F.col(url).alias("a"), F.col(html).alias("html"), F.explode(F.array(canonical, refresh)).alias("b")).where("b <> ''")
    # Each part is worked out once, by parse_once, however often an address is taken apart.
    based = parse_once(links, declared, "declared").drop("html")
    based = parse_once(based, F.when(F.col("declared") != "", resolve(F.col("a"), F.col("declared"))), "base")
    based = parse_once(based, F.coalesce("base", "a"), "start")
    return based.select("a", resolve(F.col("start"), F.col("b")).alias("b")).where("b is not null")


def fit_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """(url, rule, verdict) for each distinct address that a rule (host, path, verdict) fits."""
    labels = F.split("host", r"\.")
    ends = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    keys = urls.select("url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).where("host <> ''").select(
        "url", "path", F.explode(ends).alias("end"))
    fits = keys.join(rules.toDF("rule_host", "rule_path", "verdict"), F.col("end") == F.col("rule_host")).where(
        F.col("path").startswith(F.col("rule_path")))
    rule = F.concat("rule_host", "rule_path")
    best = F.max(F.struct(F.length(rule).alias("size"), rule.alias("rule"), F.col("verdict").alias("verdict")))
    return fits.groupBy("url").agg(best.alias("best")).select("url", "best.rule", "best.verdict")


def judge(pages: DataFrame, rules: DataFrame, links: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict) for every row; ``links`` (a, b) connect aliases."""
    links = links.toDF("a", "b").where("a is not null and b is not null")
    urls = pages.select(F.col(url).alias("url")).where("url is not null").unionByName(
        links.select(F.explode(F.array("a", "b")).alias("url"))).distinct()
    ruled = fit_rules(urls, rules)
    groups = connected_components(links).withColumnRenamed("node", "url")
    # Allowed beats blocked within a group of aliases, as "allow" sorts before "block".
    by_group = groups.join(ruled, "url").groupBy("label").agg(F.min("verdict").alias("alias_verdict"))
    # Dealing the verdicts out anew leaves a plain shuffle on both sides of the join, so that a very large group can be split.
    aliases = groups.join(by_group.repartition("alias_verdict", "label"), "label").select("url", "alias_verdict")
    verdicts = ruled.join(aliases, "url", "full").select(
        F.col("url").alias("_url"), "rule", F.coalesce("verdict", "alias_verdict").alias("verdict"))
    rows = pages.select(F.col(key), F.col(url).alias("_own"))
    return rows.join(verdicts, F.col("_own") == F.col("_url"), "left").select(
        key, host_of(F.col("_own")).alias("host"), path_of(F.col("_own")).alias("path"), "rule",
        F.coalesce("verdict", F.lit("allow")).alias("verdict"))
