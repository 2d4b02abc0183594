"""Credentials in texts: sure ones by pattern, weak ones only beside their complementary parts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from emporium.session import work_root

#: Patterns of the parts of credentials, in the order in which spans of one start are listed.
#: ``bare`` (a long token without a name) and ``endpoint`` are weak.
PARTS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "bare": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}(?![A-Za-z0-9+/_-])",
    "endpoint": r"\b(?:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\x20\x09-\x0D\"'<>]+",
}
#: For each weak part, the parts of which one must lie in the same scope.
COMPLEMENTS = {"bare": ("access", "endpoint"), "endpoint": ("access", "assign")}
LEAST_VALUE = 12
#: Plain strings of which a text must hold one for a part to be sought, so that most texts skip the pattern.
SIGNS = {"assign": ("=", ":"), "access": ("AKIA",), "bare": ("AKIA", "://"), "endpoint": ("://",)}


def _matches(text: Column, kind: str) -> Column:
    """The matches of a part, each with the length of the text since the match before; null if there are none."""
    pattern = PARTS[kind]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if kind == "assign" else found
    gaps = F.split(text, pattern, -1)
    each = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("found"), value.alias("value")), lambda x: F.struct(
        F.length(x["gap"]).alias("gap"), F.length(x["found"]).alias("size"), F.length(x["value"]).alias("value")))
    sought = reduce(Column.__or__, [text.contains(x) for x in SIGNS.get(kind, ("",))])
    return F.when(sought & text.rlike(pattern), F.struct(F.lit(list(PARTS).index(kind)).alias("kind"), each.alias("each")))


def credential_parts(docs: DataFrame) -> DataFrame:
    """id, mark, kind, start, end of every part in the texts of ``docs`` (id, mark, text), weak ones included.

    Matches of one kind are taken from the left and don't overlap.  Places count code points.
    """
    rows = docs.select("id", "mark", F.explode(F.filter(F.array(*[_matches(F.col("text"), k) for k in PARTS]), lambda x: x.isNotNull())).alias("part"))
    rows = rows.select("id", "mark", "part.kind", F.posexplode("part.each").alias("place", "x")).where("x.size is not null").distinct()
    so_far = Window.partitionBy("id", "mark", "kind").orderBy("place")
    end = F.sum(F.col("x.gap") + F.col("x.size")).over(so_far)
    long_enough = (F.col("kind") != 0) | (F.col("x.value") >= LEAST_VALUE)
    return rows.select("id", "mark", "kind", (end - F.col("x.size")).alias("start"), end.alias("end"), long_enough.alias("enough")).where("enough").drop("enough")


def link_weak_parts(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a complementary part within ``reach`` characters.

    An interval join: complementary parts are listed under every stretch of
    ``reach`` characters that their scope touches, weak ones under every stretch
    that they touch themselves.
    """
    kinds = list(PARTS)
    first, last = F.floor(F.col("start") / reach), F.floor(F.col("end") / reach)
    weak = parts.where(F.col("kind").isin([kinds.index(k) for k in COMPLEMENTS])).withColumn("stretch", F.explode(F.sequence(first, last)))
    scopes = parts.select(
        "id", "mark", F.col("kind").alias("by"), (F.col("start") - reach).alias("from"), (F.col("end") + reach).alias("to"),
        F.explode(F.sequence(first - 1, last + 1)).alias("stretch"))
    fits = F.lit(False)
    for kind, others in COMPLEMENTS.items():
        fits = fits | ((F.col("w.kind") == kinds.index(kind)) & F.col("s.by").isin([kinds.index(k) for k in others]))
    near = (F.col("w.start") <= F.col("s.to")) & (F.col("w.end") >= F.col("s.from"))
    same = F.col("w.id").eqNullSafe(F.col("s.id")) & (F.col("w.mark") == F.col("s.mark")) & (F.col("w.stretch") == F.col("s.stretch"))
    return weak.alias("w").join(scopes.alias("s"), same & fits & near, "left_semi").drop("stretch").distinct()


def find_secrets(docs: DataFrame, reach: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and spans for every row of ``docs``: its credentials as an array of (start, kind, end).

    ``kind`` is an index into ``PARTS``.  Assigned secrets, access identifiers and
    long hexadecimal tokens always count.  Bare tokens and endpoints count only
    with a complementary part within ``reach`` characters, and bare tokens only
    if no assigned secret covers them.  A null text has no
    spans; equal rows get equal spans; other columns are ignored.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("mark", F.xxhash64("text"))
    parts = credential_parts(docs).checkpoint()  # small beside the texts, which are searched once only
    sure = parts.where(~F.col("kind").isin([list(PARTS).index(k) for k in COMPLEMENTS]))
    listed = sure.unionByName(link_weak_parts(parts, reach))
    up_to = Window.partitionBy("id", "mark").orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = F.max(F.when(F.col("kind") == list(PARTS).index("assign"), F.col("end"))).over(up_to)
    covered = (F.col("kind") == list(PARTS).index("bare")) & (F.coalesce("assigned", F.lit(0)) >= F.col("end"))
    spans = listed.withColumn("assigned", assigned).where(~covered).groupBy("id", "mark").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans"))
    same = F.col("d.id").eqNullSafe(F.col("s.id")) & (F.col("d.mark") == F.col("s.mark"))
    none = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return docs.select("id", "mark").alias("d").join(spans.alias("s"), same, "left").select(F.col("d.id").alias(id_col), F.coalesce("spans", none).alias("spans"))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: counts of each sure kind of secret, a digest of their places, and the places of all secrets."""
    name = F.array(*[F.lit(k) for k in PARTS])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(name, x["kind"]), x["start"], x["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == list(PARTS).index(kind))).cast("long").alias(f"n_{kind}")

    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(F.filter("spans", lambda x: x["kind"] < 3)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
