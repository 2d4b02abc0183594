"""Catalog uploads: line checks, the all-or-nothing import, and search.

Import order matters only through names: an upload is refused when one of its
names belongs to a product of an earlier accepted upload.  Uploads that share
no name with another candidate are decided at once; the few that do are
settled in rounds, each of which accepts every undecided upload with no
earlier live rival and refuses every upload that meets an accepted earlier
one.  The earliest undecided upload is always decided, so the rounds end, and
each round is a couple of joins over the (upload, name) pairs of contested
uploads only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.functions.expressions import matches_term, parse_price, split_categories
from emporium.operators.ids import assign_ids
from emporium.plans.reports import product_category_lists_frame
from emporium.session import work_root
from emporium.sources.catalog_csv import CATALOG_RECORDS_SQL, catalog_records_frame
from emporium.sources.tables import read_tables



def _rank() -> Column:
    return F.struct("uploaded_at", "upload_id")


def checked_records(uploads: DataFrame, products: DataFrame) -> DataFrame:
    """Records with their own faults: arity_ok, price_value, stored, repeated, empty.

    Names grow with the catalog and the files, so they are met by merge joins and never gathered for a broadcast.
    """
    recs = catalog_records_frame(uploads).withColumn("lname", F.lower("name"))
    stored = products.select(F.lower("name").alias("lname")).distinct().withColumn("stored", F.lit(True))
    first_line = (
        recs.where(F.col("fields") == 3).groupBy("upload_id", "lname").agg(F.min("line_no").alias("first_line"))
    )
    r = recs.join(stored.hint("merge"), "lname", "left").join(first_line.hint("merge"), ["upload_id", "lname"], "left")
    return r.select(
        "upload_id", "line_no", "fields", "categories", "name", "price", "lname",
        (F.col("fields") == 3).alias("arity_ok"),
        parse_price("price").alias("price_value"),
        F.coalesce("stored", F.lit(False)).alias("stored"),
        F.coalesce((F.col("fields") == 3) & (F.col("line_no") > F.col("first_line")), F.lit(False))
        .alias("repeated"),
        (F.col("name") == "").alias("empty"),
    )


def _fault(error: str, detail: Column) -> Column:
    return F.struct(F.lit(error).alias("error"), detail.alias("detail"))


def line_errors(checked: DataFrame) -> DataFrame:
    """upload_id, line_no, error, detail: every fault of every record."""
    ok = F.col("arity_ok")
    errors = F.array(
        F.when(~ok, _fault("field_count", F.col("fields").cast("string"))),
        F.when(ok & F.col("price_value").isNull(), _fault("price", F.col("price"))),
        F.when(ok & F.col("stored"), _fault("existing_name", F.col("name"))),
        F.when(ok & F.col("repeated"), _fault("repeated_name", F.col("name"))),
        F.when(ok & F.col("empty"), _fault("empty_name", F.col("name"))),
    )
    return checked.select(
        "upload_id", "line_no", F.explode(F.filter(errors, lambda e: e.isNotNull())).alias("e")
    ).select("upload_id", "line_no", "e.error", "e.detail")


def _settle(candidates: DataFrame, pairs: DataFrame) -> DataFrame:
    """upload_id of accepted candidates, given (upload_id, rank, lname) pairs
    of candidates that pass their own checks."""
    spark = pairs.sparkSession
    work_root(spark)
    rivals = pairs.groupBy("lname").agg(F.count("*").alias("n")).where(F.col("n") > 1).select("lname")
    contested_pairs = pairs.join(rivals, "lname", "left_semi").checkpoint(eager=True)
    if contested_pairs.isEmpty():
        return candidates.select("upload_id")
    contested = contested_pairs.select("upload_id").distinct()
    accepted = candidates.join(contested, "upload_id", "left_anti").select("upload_id")
    undecided = contested_pairs.select("upload_id", "rank", "lname")
    decided_ok = None
    while True:
        if undecided.isEmpty():
            break
        live = undecided if decided_ok is None else undecided.unionByName(decided_ok)
        first_live = live.groupBy("lname").agg(F.min("rank").alias("first"))
        u = undecided.join(first_live, "lname")
        now_ok = (
            u.groupBy("upload_id").agg(F.min(F.col("rank") == F.col("first")).alias("alone"))
            .where("alone").select("upload_id")
        )
        if decided_ok is not None:
            acc_first = decided_ok.groupBy("lname").agg(F.min("rank").alias("acc_first"))
            now_bad = (
                undecided.join(acc_first, "lname").where(F.col("acc_first") < F.col("rank"))
                .select("upload_id").distinct()
            )
        else:
            now_bad = spark.createDataFrame([], "upload_id bigint")
        newly_ok = undecided.join(now_ok, "upload_id", "left_semi")
        decided_ok = newly_ok if decided_ok is None else decided_ok.unionByName(newly_ok)
        decided_ok = decided_ok.checkpoint(eager=True)
        undecided = (
            undecided.join(now_ok, "upload_id", "left_anti").join(now_bad, "upload_id", "left_anti")
            .checkpoint(eager=True)
        )
    if decided_ok is not None:
        accepted = accepted.unionByName(decided_ok.select("upload_id").distinct())
    return accepted


def judge_uploads(uploads: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(verdicts, checked records).  verdicts: upload_id, uploaded_at, accepted,
    message, products_added."""
    work_root(uploads.sparkSession)
    # parsed once: every later step (own faults, rivals, messages, loading) reads it
    checked = checked_records(uploads, products).checkpoint(eager=True)
    own = checked.groupBy("upload_id").agg(
        F.count("*").alias("records"),
        F.min(F.when(~F.col("arity_ok"), F.col("line_no"))).alias("arity_line"),
        F.min(F.when(F.col("arity_ok") & F.col("price_value").isNull(), F.col("line_no"))).alias("price_line"),
        F.min(F.when(F.col("stored") | F.col("repeated") | F.col("empty"), F.col("line_no"))).alias("name_line"),
    )
    u = uploads.select("upload_id", "uploaded_at", F.col("content").isNull().alias("no_file")).join(
        own, "upload_id", "left"
    ).withColumn("rank", _rank())
    passes_shape = ~F.col("no_file") & F.col("arity_line").isNull() & F.col("price_line").isNull()
    candidates = u.where(passes_shape & F.col("name_line").isNull()).select("upload_id", "rank")
    ranked = checked.join(u.select("upload_id", "rank"), "upload_id")
    pairs = ranked.join(candidates.select("upload_id"), "upload_id", "left_semi").select(
        "upload_id", "rank", "lname"
    ).distinct()
    accepted = _settle(candidates, pairs).withColumn("ok", F.lit(True))
    accepted_names = pairs.join(accepted, "upload_id", "left_semi").groupBy("lname").agg(
        F.min("rank").alias("acc_first")
    )
    shaped = u.where(passes_shape).select("upload_id")
    conflict = (
        ranked.join(shaped, "upload_id", "left_semi").join(accepted_names.hint("merge"), "lname")
        .where(F.col("acc_first") < F.col("rank"))
        .groupBy("upload_id").agg(F.min("line_no").alias("conflict_line"))
    )
    first_name_line = F.least("name_line", "conflict_line")
    name_of_line = (
        checked.select("upload_id", F.col("line_no").alias("bad_line"), F.col("name").alias("bad_name"))
    )
    v = (
        u.join(accepted, "upload_id", "left").join(conflict, "upload_id", "left")
        .withColumn("bad_line", F.when(passes_shape, first_name_line))
        .join(name_of_line.hint("merge"), ["upload_id", "bad_line"], "left")
    )
    message = (
        F.when(F.col("no_file"), "Field file is missing.")
        .when(F.col("arity_line").isNotNull(), F.format_string("Incorrect number of values on line %d.", "arity_line"))
        .when(F.col("price_line").isNotNull(), F.format_string("Incorrect price on line %d.", "price_line"))
        .when(F.col("bad_line").isNotNull(), F.format_string("Product %s already exists.", "bad_name"))
    )
    ok = message.isNull()
    verdicts = v.select(
        "upload_id", "uploaded_at", ok.alias("accepted"), message.alias("message"),
        F.when(ok, F.coalesce("records", F.lit(0))).otherwise(0).cast("int").alias("products_added"),
    )
    return verdicts, checked


def load_catalog(uploads: DataFrame, products: DataFrame, categories: DataFrame,
                 bridge: DataFrame, used_ids: DataFrame | None = None) -> dict[str, DataFrame]:
    """Verdicts plus the new products, categories and bridge tables (stored rows
    followed by the appended ones).

    New product ids follow the largest ``id`` of ``used_ids``, by default of
    ``products``.  ``dated_products`` holds the added products with the time
    of their upload as ``added_at``.

    Each returned table builds on the verdicts and the numbered products, so
    these are computed once and kept in checkpoint files.
    """
    verdicts, checked = judge_uploads(uploads, products)
    verdicts = verdicts.checkpoint()
    acc = verdicts.where("accepted").select("upload_id", "uploaded_at")
    recs = checked.join(acc, "upload_id").withColumn("rank", _rank())
    next_product = (products if used_ids is None else used_ids).agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    new_products = assign_ids(recs, F.col("rank"), ["line_no"], next_product, "product_id").select(
        "rank", "line_no", "product_id", "name", "price_value", "categories"
    ).checkpoint()
    dated_products = new_products.select(
        F.col("product_id").alias("id"), "name", F.col("price_value").alias("price"),
        F.col("rank.uploaded_at").alias("added_at"),
    )
    added_products = dated_products.drop("added_at")
    mentions = new_products.select(
        "rank", "line_no", "product_id",
        F.posexplode(split_categories("categories")).alias("pos", "category"),
    ).withColumn("lcat", F.lower("category"))
    stored_cats = categories.groupBy(F.lower("name").alias("lcat")).agg(F.min("id").alias("category_id"))
    fresh = (
        mentions.join(stored_cats, "lcat", "left_anti")
        .groupBy("lcat").agg(F.min(F.struct("rank", "line_no", "pos", "category")).alias("first"))
    )
    next_category = categories.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    fresh_ids = assign_ids(
        fresh.select("lcat", F.col("first.rank").alias("rank"), "first.line_no", "first.pos", "first.category"),
        F.col("rank"), ["line_no", "pos"], next_category, "category_id",
    ).checkpoint()
    added_categories = fresh_ids.select(F.col("category_id").alias("id"), F.col("category").alias("name"))
    cat_ids = stored_cats.unionByName(fresh_ids.select("lcat", "category_id"))
    next_link = bridge.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).scalar()
    links = assign_ids(
        mentions.join(cat_ids, "lcat"), F.col("rank"), ["line_no", "pos"], next_link, "id"
    ).select("id", "product_id", "category_id")
    return {
        "verdicts": verdicts.drop("uploaded_at"),
        "shop_products": products.unionByName(added_products),
        "shop_categories": categories.unionByName(added_categories),
        "product_categories": bridge.unionByName(links),
        "added_products": added_products,
        "dated_products": dated_products,
        "added_categories": added_categories,
        "added_links": links,
    }


# --------------------------------------------------------------- jobs -------

def catalog_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    (uploads,) = read_tables(spark, tables_dir, "catalog_uploads")
    return catalog_records_frame(uploads)


def catalog_line_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    uploads, products = read_tables(spark, tables_dir, "catalog_uploads", "shop_products")
    return line_errors(checked_records(uploads, products))


def catalog_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    uploads, products = read_tables(spark, tables_dir, "catalog_uploads", "shop_products")
    return judge_uploads(uploads, products)[0].drop("uploaded_at")


def write_catalog_snapshots(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write verdicts and new product, category and bridge snapshots under ``out_dir``."""
    tables = read_tables(spark, tables_dir, "catalog_uploads", "shop_products", "shop_categories",
                         "product_categories")
    out = load_catalog(*tables)
    for name in ("verdicts", "shop_products", "shop_categories", "product_categories"):
        out[name].write.mode("errorifexists").parquet(f"{out_dir}/{name}")


def search_products_frame(products: DataFrame, bridge: DataFrame, categories: DataFrame,
                          name_term: str, category_term: str) -> DataFrame:
    lists = product_category_lists_frame(products, bridge, categories).where(matches_term("name", name_term))
    if category_term:
        hits = bridge.join(
            categories.where(matches_term("name", category_term)).select(F.col("id").alias("category_id")),
            "category_id", "left_semi",
        ).select("product_id")
        lists = lists.join(hits, "product_id", "left_semi")
    return lists.select(F.col("product_id").alias("id"), "name", "price", "categories")


def search_categories_frame(products: DataFrame, bridge: DataFrame, categories: DataFrame,
                            name_term: str, category_term: str) -> DataFrame:
    named = products.where(matches_term("name", name_term)).select(F.col("id").alias("product_id"))
    linked = bridge.join(named, "product_id", "left_semi").select(F.col("category_id").alias("id"))
    return (
        categories.where(matches_term("name", category_term))
        .join(linked, "id", "left_semi").select("name").distinct()
    )


def product_search(spark: SparkSession, tables_dir: str, name_term: str = "kettle",
                   category_term: str = "kitchen") -> DataFrame:
    return search_products_frame(
        *read_tables(spark, tables_dir, "shop_products", "product_categories", "shop_categories"),
        name_term, category_term,
    )


def category_search(spark: SparkSession, tables_dir: str, name_term: str = "kettle",
                    category_term: str = "kitchen") -> DataFrame:
    return search_categories_frame(
        *read_tables(spark, tables_dir, "shop_products", "product_categories", "shop_categories"),
        name_term, category_term,
    )


CATEGORY_SEARCH_SQL = """
SELECT DISTINCT c.name FROM shop_categories c
WHERE c.name ILIKE '%kitchen%'
  AND EXISTS (SELECT 1 FROM product_categories b JOIN shop_products p ON p.id = b.product_id
              WHERE b.category_id = c.id AND p.name ILIKE '%kettle%')
"""

PRODUCT_SEARCH_SQL = """
SELECT p.id, p.name, p.price,
       COALESCE((SELECT list(DISTINCT c.name ORDER BY c.name) FROM product_categories b
                 JOIN shop_categories c ON c.id = b.category_id WHERE b.product_id = p.id), []) AS categories
FROM shop_products p
WHERE p.name ILIKE '%kettle%'
  AND EXISTS (SELECT 1 FROM product_categories b JOIN shop_categories c ON c.id = b.category_id
              WHERE b.product_id = p.id AND c.name ILIKE '%kitchen%')
"""


# every fault of every line, over the catalog record statement
CATALOG_LINE_ERRORS_SQL = f"""
WITH rec AS ({CATALOG_RECORDS_SQL}),
c AS (
  SELECT rec.*, lower(name) AS lname,
         regexp_replace(price, '^\\s+|\\s+$', '', 'g') AS tp,
         EXISTS (SELECT 1 FROM shop_products p WHERE lower(p.name) = lower(rec.name)) AS stored
  FROM rec
), firsts AS (
  SELECT upload_id, lname, MIN(line_no) AS first_line FROM c WHERE fields = 3 GROUP BY 1, 2
), k AS (
  SELECT c.*, c.fields = 3 AND c.line_no > f.first_line AS repeated,
         c.fields = 3 AND NOT COALESCE(
           regexp_matches(tp, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
           AND TRY_CAST(tp AS DECIMAL(38,6)) > 0, false) AS bad_price
  FROM c LEFT JOIN firsts f ON f.upload_id = c.upload_id AND f.lname = c.lname
)
SELECT upload_id, line_no, 'field_count' AS error, CAST(fields AS VARCHAR) AS detail FROM k WHERE fields <> 3
UNION ALL SELECT upload_id, line_no, 'price', price FROM k WHERE bad_price
UNION ALL SELECT upload_id, line_no, 'existing_name', name FROM k WHERE fields = 3 AND stored
UNION ALL SELECT upload_id, line_no, 'repeated_name', name FROM k WHERE repeated
UNION ALL SELECT upload_id, line_no, 'empty_name', name FROM k WHERE fields = 3 AND name = ''
"""
