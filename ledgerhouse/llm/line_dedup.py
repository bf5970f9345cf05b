"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhouse.llm.staging import fresh, hint_if_small, stage

#: A line on more than this share of a site's pages, and on at least so many of them, is boilerplate.
RATIO = 0.05
LEAST_PAGES = 3


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _pairs(line: Column) -> Column:
    words = F.split(F.trim(line), r"\s+")
    return F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.xxhash64(a, b))


def _by_site(lines: DataFrame, totals: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """``host`` and ``lines`` from counted lines, those on enough pages of their site."""
    common = lines.where(F.col("pages") >= least_pages).join(totals, F.col("host").eqNullSafe(F.col("site")))
    return common.where(F.col("pages") > F.col("total") * ratio).groupBy("host").agg(F.collect_list("line").alias("lines"))


def _with_site(pages: DataFrame, sites: DataFrame, column: str) -> DataFrame:
    """Join the array ``column`` that ``sites``, a staged table, has for each host."""
    size = sites.agg(F.sum(F.size(column))).first()[0] or 0
    sites = hint_if_small(sites.select(F.col("host").alias("site"), column), 40 + 8 * size // max(1, sites.count()))
    return pages.join(sites, F.col("host").eqNullSafe(F.col("site"))).drop("site")


def boilerplate_lines(
    pages: DataFrame, host_col: str = "source", text_col: str = "text", ratio: float = RATIO, least_pages: int = LEAST_PAGES
) -> DataFrame:
    """The boilerplate of each site: ``host`` and ``lines``, hashes of the trimmed lines.

    A line counts once for each different text around the lines that pages share. Copies of a
    page have no such text, nor have those with changed words: at least half of the word pairs
    in their other lines stand in shared lines too. So copies don't turn a page into boilerplate.
    Blank lines are never boilerplate. Pages without a host are taken as one site. A site has at
    most (lines of a page on average) / ``ratio`` such lines, whatever its size.
    """
    pages = pages.select(F.col(host_col).alias("host"), F.col(text_col).alias("text"))
    filled = F.filter(_lines(F.col("text")), lambda x: F.trim(x) != "")
    seen = pages.select("host", F.explode(F.array_distinct(F.transform(filled, _key))).alias("line"))
    totals = pages.groupBy(F.col("host").alias("site")).agg(F.countDistinct(F.xxhash64("text")).alias("total"))
    totals = stage(totals, "sites")
    shared = stage(_by_site(seen.groupBy("host", "line").agg(F.count("*").alias("pages")), totals, ratio, least_pages), "shared")

    is_shared = lambda x: F.array_contains("lines", _key(x))
    own = F.filter(filled, lambda x: ~is_shared(x))
    holding = stage(
        _with_site(pages, shared, "lines").where(F.exists(filled, is_shared)).select(
            "host", F.array_distinct(F.filter(filled, is_shared)).alias("held"),
            F.xxhash64(F.transform(own, F.trim)).alias("body"), F.array_distinct(F.flatten(F.transform(own, _pairs))).alias("pairs"),
        ),
        "holding",
    )
    held = holding.select("host", F.explode("held").alias("text")).distinct()
    known = held.select("host", F.explode(_pairs(F.col("text"))).alias("pair")).groupBy("host").agg(F.collect_set("pair").alias("known"))
    new = F.size(F.array_except("pairs", "known"))
    bodies = _with_site(holding, stage(known, "known"), "known").select(
        "host", F.explode(F.array_distinct(F.transform("held", _key))).alias("line"), F.when(new * 2 > F.size("pairs"), F.col("body")).otherwise(0).alias("body")
    )
    return _by_site(bodies.groupBy("host", "line").agg(F.countDistinct("body").alias("pages")), totals, ratio, least_pages)


def drop_boilerplate(
    pages: DataFrame,
    host_col: str = "source",
    text_col: str = "text",
    ratio: float = RATIO,
    least_pages: int = LEAST_PAGES,
) -> DataFrame:
    """All rows of ``pages``, their texts without the boilerplate lines of their site.

    The other lines stay as they are, in order. Null and empty texts stay as they are.
    Columns and their order don't change.
    """
    site, found = fresh(pages, "site"), fresh(pages, "boilerplate")
    sites = stage(boilerplate_lines(pages, host_col, text_col, ratio, least_pages), "boilerplate")
    size = sites.agg(F.sum(F.size("lines"))).first()[0] or 0
    sites = hint_if_small(sites.toDF(site, found), 40 + 8 * size // max(1, sites.count()))
    joined = pages.join(sites, pages[host_col].eqNullSafe(sites[site]), "left")
    text = F.col(text_col)
    kept = F.array_join(F.filter(_lines(text), lambda x: ~F.array_contains(F.col(found), _key(x)) | (F.trim(x) == "")), "\n")
    cleaned = F.when(F.col(found).isNotNull() & text.isNotNull(), kept).otherwise(text)
    return joined.select(*(cleaned.alias(c) if c == text_col else pages[c] for c in pages.columns))
