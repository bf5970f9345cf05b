"""Block and allow rules for URLs, carried over to other addresses of the same page.

Redirects and canonical links tie addresses together. A page that no rule names takes
over the decision made for any address tied to it, through any number of steps; an
explicit allow anywhere among them outweighs a block.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.components import connected_components
from ledgerhouse.llm.staging import hint_if_small, stage


class Rule(NamedTuple):
    """Holds for ``host`` and all its subdomains, where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"


_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, number sign or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _CAPITALS, _SMALL)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark, number sign or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """A URL without scheme, fragment and closing slash, its host in lower case; null without a host."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""), query))


def resolve(target: Column, url: Column) -> Column:
    """The full URL of a link to ``target`` on the page ``url``, its path without ``.`` and ``..``."""
    root = F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.concat(root, F.regexp_replace(path_of(url), r"[^/]*$", ""))
    full = (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.\-]*:"), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, r"(?s)^(.*?:)//", 1), target))
        .when(target.startswith("/"), F.concat(root, target))
        .when(target.startswith("?"), F.concat(root, path_of(url), target))
        .when(target.startswith("#"), F.concat(F.regexp_extract(url, r"^[^#]*", 0), target))
        .otherwise(F.concat(folder, F.when(folder == root, "/").otherwise(""), target))
    )
    steps = F.split(F.regexp_replace(path_of(full), r"(/\.\.?)$", "$1/"), "/", -1)
    walk = lambda done, x: (
        F.when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1)))).when(x == ".", done).otherwise(F.concat(done, F.array(x)))
    )
    path = F.array_join(F.aggregate(steps, F.array().cast("array<string>"), walk), "/")
    ends = [F.regexp_extract(full, pattern, 1) for pattern in (r"(?s)^(.*?://[^/?#]*)", r"(?s)^[^?#]*(.*)$")]
    return F.when(path_of(full).rlike(r"/\.\.?(/|$)"), F.concat(ends[0], path, ends[1])).otherwise(full)


def page_links(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Canonical links and refresh redirects that pages declare: ``url`` and ``target``, both full URLs."""
    url, html = F.col(url_col), F.col(html_col)
    found = F.array(
        F.regexp_extract(F.regexp_extract(html, _CANONICAL, 0), r"(?i)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1),
        F.regexp_extract(F.regexp_extract(html, _REFRESH, 0), r"(?i)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1),
    )
    links = pages.select(url.alias("url"), F.explode(found).alias("target")).where("target <> ''")
    return links.withColumn("target", resolve(F.col("target"), F.col("url")))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each URL that has one: ``url``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Each URL looks its host and all parent
    domains up, so the time doesn't depend on the number of rules.
    """
    names = F.split("h", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(names)), lambda i: F.array_join(F.slice(names, i, F.size(names)), "."))
    looked = urls.select("url", path_of(F.col("url")).alias("p"), host_of(F.col("url")).alias("h")).where("h <> ''")
    fits = looked.select("url", "p", F.explode(parents).alias("host")).join(rules, "host").where(F.startswith("p", "path"))
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule), F.length("host"), rule.alias("rule"), F.col("verdict").alias("verdict")))
    return fits.groupBy("url").agg(best.alias("b")).select("url", "b.rule", "b.verdict")


def judge_urls(
    pages: DataFrame, rules: list[Rule], links: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per page: its id, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rule`` is the longest fitting rule, whose verdict counts. Without one, the page
    follows the addresses that ``links`` (``url``, ``target``) tie it to: allow if any of
    them is explicitly allowed, else block if any is blocked, else ``default``. A null URL
    or one without ``://`` has an empty host and path, no rule and the default verdict.
    Repeated rows are judged alike.
    """
    spark = pages.sparkSession
    table = spark.createDataFrame([(r.host, r.path, r.verdict) for r in rules], "host string, path string, verdict string")
    urls = pages.select(F.col(url_col).alias("url")).unionByName(links.select("url")).unionByName(links.select(F.col("target").alias("url")))
    ruled = stage(match_rules(urls.where("url is not null").distinct(), F.broadcast(table)), "ruled")

    ties = stage(links.select(address(F.col("url")).alias("a"), address(F.col("target")).alias("b")), "ties")
    groups = stage(connected_components(ties), "aliases")
    named = ruled.select(address(F.col("url")).alias("node"), "verdict").join(groups, "node", "left")
    decided = named.groupBy(F.coalesce("component", "node").alias("component")).agg(
        F.when(F.bool_or(F.col("verdict") == "allow"), "allow").otherwise("block").alias("passed_on")
    )
    # every address that is tied to others, or has a rule itself, with what it passes on
    aliases = groups.join(decided, "component").select("node", "passed_on")
    alone = ruled.select(address(F.col("url")).alias("node")).distinct().join(groups, "node", "left_anti")
    aliases = stage(aliases.unionByName(alone.join(decided, F.col("node") == F.col("component")).select("node", "passed_on")), "passed")

    url = F.col("page_url")
    judged = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("page_url")).withColumn("node", address(url))
    return (
        judged.join(hint_if_small(ruled, 200), url == F.col("url"), "left")
        .join(hint_if_small(aliases, 200), "node", "left")
        .select(
            F.col("page").alias(id_col), host_of(url).alias("host"), path_of(url).alias("path"), "rule",
            F.coalesce("verdict", "passed_on", F.lit(default)).alias("verdict"),
        )
    )
