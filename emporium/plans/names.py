"""Many names at once: a whole list of search terms run against the catalog, and products whose names are nearly the same.

Both find candidates through an inverted index of short pieces of the names and then compare the candidates exactly, so
no term meets all names and no product all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.sources.tables import read_tables


def pieces(text: Column, size: int) -> Column:
    """The distinct runs of ``size`` characters of a text; none if it is shorter."""
    starts = F.when(F.length(text) >= size, F.sequence(F.lit(1), F.length(text) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda k: F.substring(text, k, F.lit(size))))


def match_terms(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """term, id of every text (id, name) that contains a term, ignoring letter case, with ``%`` and ``_`` as wildcards.

    Texts are indexed by their runs of one, two and three characters.  Each term looks up the rarest run that its
    characters between wildcards hold; only a term without any such character is compared with all texts.
    """
    def runs(parts: Column) -> Column:
        return F.array_union(F.array(F.lit("")), F.flatten(F.transform(parts, lambda p: F.concat(*[pieces(p, n) for n in (1, 2, 3)]))))

    low = texts.select("id", F.lower("name").alias("text"))
    index = low.select("id", "text", F.explode(runs(F.array("text"))).alias("run"))
    sizes = index.groupBy("run").agg(F.count("*").alias("texts"))
    wanted = terms.select("term", F.explode(runs(F.split(F.lower("term"), "[%_]"))).alias("run")).join(sizes, "run", "left")
    rarest = wanted.groupBy("term").agg(F.min(F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "run")).alias("r")).select("term", "r.run")
    pattern = F.concat(F.lit("%"), F.replace(F.lower("term"), F.lit("\\"), F.lit("\\\\")), F.lit("%"))
    held = F.when(F.col("term").rlike("[%_]"), F.like(F.col("text"), pattern)).otherwise(F.contains(F.col("text"), F.lower("term")))
    return rarest.join(index, "run").where(held).select("term", "id")


def count_search_hits(terms: DataFrame, products: DataFrame, bridge: DataFrame, categories: DataFrame) -> DataFrame:
    """term, by_name, by_category for every distinct term: products whose name matches, and products in a matching category."""
    terms = terms.select("term").distinct()
    by_name = match_terms(terms, products).groupBy("term").agg(F.count("*").alias("by_name"))
    links = bridge.select("product_id", F.col("category_id").alias("id")).join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    by_category = match_terms(terms, categories).join(links, "id").groupBy("term").agg(F.countDistinct("product_id").alias("by_category"))
    found = terms.join(by_name, "term", "left").join(by_category, "term", "left")
    return found.select("term", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("by_name", "by_category")])


def similar_names(products: DataFrame, least: int = 3, of: int = 5, size: int = 3, part: int = 2000) -> DataFrame:
    """product_a, product_b, similarity of every pair of products whose names share ``least`` in ``of`` pieces or more.

    The pieces are the runs of ``size`` characters of the lower-cased name; the similarity is the number of common pieces
    through that of all.  The pieces of a name are ranked from the rarest on.  Two names of given sizes must have so many
    pieces in common that they share one of the first few of each, so only those are looked up: common endings bring no
    products together.  Each name also carries 128 bits, every piece flipping one.  Two names differ in at least as many
    pieces as bits, which rules out most pairs before their pieces are compared.  Frequent pieces are looked up in several
    parts of about ``part`` names.
    """
    named = products.select("id", pieces(F.lower("name"), size).alias("all")).where(F.size("all") > 0)
    each = named.select("id", F.explode("all").alias("piece"))
    bit = F.pmod(F.xxhash64("piece"), F.lit(128))
    flips = [F.bit_xor(F.when(F.floor(bit / 64) == k, F.expr("shiftleft(1L, cast(pmod(xxhash64(piece), 64) AS int))")).otherwise(F.lit(0).cast("long"))).alias(f"bits{k}") for k in (0, 1)]
    ranked = each.join(each.groupBy("piece").agg(F.count("*").alias("n")), "piece").groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("n", "piece"))).alias("ranked"), *flips)
    whole = F.size("ranked")
    must_share = F.ceil(whole * F.lit(least) / F.lit(of)).cast("int")
    rare = ranked.select("id", "bits0", "bits1", whole.alias("size"), F.transform("ranked", lambda x: x["piece"]).alias("all"),
                         F.posexplode(F.slice("ranked", F.lit(1), whole - must_share + 1)).alias("before", "x")).select("*", "x.piece", F.ceil(F.col("x.n") / part).cast("int").alias("parts")).drop("x")
    # a number of tasks, as many pairs come from few bytes
    tasks = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    b = rare.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")).repartition(tasks, "piece", "part").alias("b")
    # the name of fewer pieces has more of them in common with the other, so fewer are looked up
    fewer = F.col("before") <= F.col("size") - F.ceil(F.col("size") * F.lit(2 * least) / F.lit(least + of))
    a = rare.where(fewer).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).alias("a")
    sizes = F.col("a.size") + F.col("b.size")
    common = F.ceil(sizes * F.lit(least) / F.lit(least + of))  # the fewest pieces that a similar pair has in common
    left = F.least(F.col("a.size") - F.col("a.before"), F.col("b.size") - F.col("b.before"))  # the most there can be from this piece on
    differing = sum(F.bit_count(F.col(f"a.bits{k}").bitwiseXOR(F.col(f"b.bits{k}"))) for k in (0, 1))
    both = F.array_intersect("a.all", "b.all")
    # of the rare pieces that two names share, the pair is taken at the first one only
    similar = (F.size(both) >= common) & (F.get(both, F.lit(0)) == F.col("a.piece"))
    in_order = (F.col("a.size") < F.col("b.size")) | ((F.col("a.size") == F.col("b.size")) & (F.col("a.id") < F.col("b.id")))
    # in one expression, so that the pieces are compared last
    fits = F.when((left >= common) & (differing <= sizes - 2 * common), similar).otherwise(False)
    pairs = a.join(b, (F.col("a.piece") == F.col("b.piece")) & (F.col("a.part") == F.col("b.part")) & in_order & fits)
    return pairs.select(F.least("a.id", "b.id").alias("product_a"), F.greatest("a.id", "b.id").alias("product_b"), (F.size(both) / (sizes - F.size(both))).alias("similarity"))


def similar_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return similar_names(*read_tables(spark, tables_dir, "shop_products"))


SIMILAR_PRODUCT_NAMES_SQL = """
WITH p AS (
  SELECT id, list_distinct([substring(lower(name), i, 3) FOR i IN range(1, len(name) - 1)]) AS parts
  FROM shop_products WHERE len(name) >= 3
), pairs AS (
  SELECT a.id AS product_a, b.id AS product_b, len(list_intersect(a.parts, b.parts)) AS both_n, len(a.parts) + len(b.parts) AS sum_n
  FROM p a JOIN p b ON a.id < b.id
)
SELECT product_a, product_b, both_n / (sum_n - both_n) AS similarity FROM pairs WHERE 5 * both_n >= 3 * (sum_n - both_n)
"""
