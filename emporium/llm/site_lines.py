"""Removal of lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.llm.sizes import broadcast_if_small
from emporium.session import work_root


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(F.regexp_replace(line, r"[\x20\x09-\x0D]+", " ")))


def site_boilerplate(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """site, drop: the keys of lines found on more than ``ratio`` of a site's pages, and on ``least_pages`` at least.

    ``pages`` has site and text.  Pages of equal text count once, so a page with
    many copies doesn't turn its own lines into boilerplate.
    """
    keys = F.array_distinct(F.transform(F.split("text", "\n"), _key))
    once = pages.select("site", F.xxhash64("text").alias("page"), keys.alias("keys")).groupBy("site", "page").agg(F.first("keys").alias("keys"))
    lines = once.select("site", F.explode("keys").alias("key")).groupBy("site", "key").agg(F.count("*").alias("pages"))
    totals = once.groupBy("site").agg(F.count("*").alias("total"))
    common = lines.where(F.col("pages") >= least_pages).alias("l").join(totals.alias("t"), F.col("l.site").eqNullSafe(F.col("t.site")))
    # A site has at most its mean number of lines per page, divided by the ratio, of such lines.
    return common.where(F.col("pages") > F.col("total") * ratio).groupBy("l.site").agg(F.collect_list("key").alias("drop"))


def drop_site_lines(docs: DataFrame, site: Column | str = "source", ratio: float = 0.05, least_pages: int = 5, text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that more than ``ratio`` of their site's pages hold.

    All columns stay; ``text_col`` is shortened and n_lines_dropped is added.
    ``site`` is a column or an expression such as ``parse_url(url, 'HOST')``; null
    is a site of its own.  Lines are equal if they differ only in white space;
    blank lines stay.  A page made of such lines alone gets an empty text.  A null text stays null.

    Boilerplate often stands on one section or template of a site only, so it may
    reach less than a tenth of the pages; the default ``ratio`` lies well below
    that.  ``least_pages`` protects chance repeats on small sites.
    """
    work_root(docs.sparkSession)
    site = F.col(site) if isinstance(site, str) else site
    text = F.col(text_col)
    drop = broadcast_if_small(site_boilerplate(docs.select(site.alias("site"), text.alias("text")).where("text is not null"), ratio, least_pages).checkpoint())
    blank = F.xxhash64(F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), site.alias("site"), F.split(text, "\n").alias("lines"))
    rows = rows.alias("p").join(drop.alias("s"), F.col("p.site").eqNullSafe(F.col("s.site")), "left").select("row", "lines", "drop")
    kept = F.when(F.col("drop").isNotNull(), F.filter("lines", lambda x: (_key(x) == blank) | ~F.array_contains("drop", _key(x))))
    rows = rows.withColumn("kept", kept)
    some = F.size("kept") < F.size("lines")
    dropped = F.when(some, F.size("lines") - F.size("kept")).otherwise(0)
    left = F.when(F.exists("kept", lambda x: _key(x) != blank), F.array_join("kept", "\n")).otherwise("")
    new = F.when(some, left).otherwise(F.col("row")[text_col])
    return rows.select(*[new.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns], dropped.alias("n_lines_dropped"))


def document_line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats on over a twentieth of its documents."""
    return drop_site_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
