"""Sales reports: units sold and waiting per product, categories ranked by
units sold, and the dashboards built on the same joins.

Plan shape, chosen for large order volumes: order lines are joined to orders
once (the only join of two fact tables, shuffled on ``order_id``), summed per
product with map-side partial aggregation, and only then joined to the catalog
tables, which stay small however much order data there is.  Products and
categories are never joined to raw lines, so a hot product cannot skew a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import customer_key, utc_date
from emporium.operators.spread import tasks_for
from emporium.sources.tables import read_tables

SOLD = "COMPLETE"
WAITING = ("CREATED", "PENDING")


# ------------------------------------------------------------ building blocks

def units_per_product(lines: DataFrame, orders: DataFrame, keep_orders_without_lines: bool = False) -> DataFrame:
    """product_id, sold, waiting: line quantities summed by the status of their order.

    With ``keep_orders_without_lines`` a row with NULL product_id stands for the
    orders that have no lines (sold and waiting 0), as a full outer chain makes.
    """
    o = orders.select(F.col("id").alias("order_id"), "status")
    l = lines.select("product_id", "order_id", "quantity")
    if keep_orders_without_lines:
        joined = l.join(o, "order_id", "full")
        has_line = F.col("quantity").isNotNull() | F.col("product_id").isNotNull()
    else:
        joined = l.join(o.where(F.col("status").isin(SOLD, *WAITING)), "order_id")
        has_line = F.lit(True)
    return joined.groupBy("product_id").agg(
        F.coalesce(F.sum(F.when(F.col("status") == SOLD, F.col("quantity"))), F.lit(0)).cast("long").alias("sold"),
        F.coalesce(F.sum(F.when(F.col("status").isin(*WAITING), F.col("quantity"))), F.lit(0))
        .cast("long").alias("waiting"),
        F.max(has_line).alias("has_line"),
    )


def product_statistics(products: DataFrame, lines: DataFrame, orders: DataFrame, keep_unknown: bool) -> DataFrame:
    """name, sold, waiting per product name, keeping rows with sold + waiting > 0.

    ``keep_unknown`` adds the NULL-name group of lines whose product is not in
    the catalog, as the full-outer report job does; without it only catalogued
    products are reported, as the owner service's left-join query does.
    """
    per_product = units_per_product(lines, orders).drop("has_line")
    how = "left" if keep_unknown else "inner"
    named = per_product.join(products.select(F.col("id").alias("product_id"), "name"), "product_id", how)
    return (
        named.groupBy("name")
        .agg(F.sum("sold").cast("long").alias("sold"), F.sum("waiting").cast("long").alias("waiting"))
        .where(F.col("sold") + F.col("waiting") > 0)
    )


def product_report(stats: DataFrame) -> DataFrame:
    """Statistics in code-point order of name (so ``Product10`` precedes ``Product2``)."""
    return stats.orderBy(F.col("name").asc_nulls_first())


def _complete_units(lines: DataFrame, orders: DataFrame) -> DataFrame:
    return units_per_product(lines, orders, keep_orders_without_lines=True).select(
        "product_id", F.col("sold").alias("units"), "has_line"
    )


def category_totals_full(categories: DataFrame, bridge: DataFrame, products: DataFrame,
                         lines: DataFrame, orders: DataFrame) -> DataFrame:
    """name, total_quantity as the five-table full outer chain gives it.

    Evaluated without joining raw lines to the catalog: completed units are
    summed per product first; each bridge row of a catalogued product then
    carries its product's units to its category (NULL when the category is
    missing); products without bridge rows, lines of unknown products and
    orders without lines fall into the NULL group.
    """
    units = _complete_units(lines, orders)
    prod = products.select(F.col("id").alias("product_id")).distinct()
    cats = categories.select(F.col("id").alias("category_id"), "name")
    links = bridge.select("product_id", "category_id").join(cats, "category_id", "left")
    known_units = units.where(F.col("product_id").isNotNull()).join(prod, "product_id")
    # bridge rows of catalogued products: units go to the linked category
    linked = (
        links.join(prod, "product_id")
        .join(known_units.select("product_id", "units"), "product_id", "left")
        .select("name", F.coalesce("units", F.lit(0)).alias("units"))
    )
    # bridge rows of unknown products add nothing, but one to a missing category makes the NULL group
    unknown_links = links.join(prod, "product_id", "left_anti").select("name", F.lit(0).cast("long").alias("units"))
    # catalogued products without any bridge row
    unlinked = (
        prod.join(bridge.select("product_id"), "product_id", "left_anti")
        .join(known_units.select("product_id", "units"), "product_id", "left")
        .select(F.lit(None).cast("string").alias("name"), F.coalesce("units", F.lit(0)).alias("units"))
    )
    # lines of unknown products, and (NULL product_id) orders without lines
    orphan = units.join(prod, "product_id", "left_anti").select(
        F.lit(None).cast("string").alias("name"), F.when(F.col("has_line"), F.col("units")).otherwise(0).alias("units")
    )
    every_category = cats.select("name", F.lit(0).cast("long").alias("units"))
    return (
        every_category.unionByName(linked).unionByName(unknown_links).unionByName(unlinked).unionByName(orphan)
        .groupBy("name")
        .agg(F.sum("units").cast("long").alias("total_quantity"))
    )


def category_totals_left(categories: DataFrame, bridge: DataFrame, products: DataFrame,
                         lines: DataFrame, orders: DataFrame) -> DataFrame:
    """name, total_quantity from every category through left joins: no NULL group."""
    units = _complete_units(lines, orders).where(F.col("product_id").isNotNull())
    prod = products.select(F.col("id").alias("product_id")).distinct()
    per_link = (
        bridge.select("product_id", "category_id")
        .join(prod, "product_id")
        .join(units.select("product_id", "units"), "product_id", "left")
        .groupBy("category_id")
        .agg(F.sum(F.coalesce("units", F.lit(0))).alias("units"))
    )
    return (
        categories.select(F.col("id").alias("category_id"), "name")
        .join(per_link, "category_id", "left")
        .groupBy("name")
        .agg(F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("total_quantity"))
    )


def rank_categories(totals: DataFrame, fold_case: bool) -> DataFrame:
    """rank, name, total_quantity by quantity descending, then name.

    The ranked table has one row per category name, which the catalog bounds,
    so the global ordering window runs over a small aggregate.
    """
    order = [F.col("total_quantity").desc()]
    if fold_case:
        order.append(F.lower("name").asc_nulls_first())
    order.append(F.col("name").asc_nulls_first())
    return totals.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "name", "total_quantity"
    ).orderBy("rank")


def product_order_lines(products: DataFrame, lines: DataFrame, orders: DataFrame, how: str = "left") -> DataFrame:
    """The product, line, order chain as the reports join it: ``how`` is
    "full" for the deployed job's form or "left" for the owner service's."""
    p = products.select(F.col("id").alias("p_id"), F.col("name").alias("name"), F.col("price").alias("unit_price"))
    l = lines.select(F.col("id").alias("line_id"), "quantity", "product_id", "order_id")
    o = orders.select(F.col("id").alias("o_id"), "status")
    return p.join(l, p["p_id"] == l["product_id"], how).join(o, l["order_id"] == o["o_id"], how)


def category_order_lines(categories: DataFrame, bridge: DataFrame, products: DataFrame, lines: DataFrame,
                         orders: DataFrame, how: str = "left") -> DataFrame:
    """The five-table chain from categories to orders, in ``how`` ("full" or "left") form."""
    c = categories.select(F.col("id").alias("c_id"), F.col("name").alias("name"))
    b = bridge.select(F.col("product_id").alias("b_product_id"), F.col("category_id").alias("b_category_id"))
    p = products.select(F.col("id").alias("p_id"))
    l = lines.select("quantity", "product_id", "order_id")
    o = orders.select(F.col("id").alias("o_id"), "status")
    return (
        c.join(b, c["c_id"] == b["b_category_id"], how)
        .join(p, b["b_product_id"] == p["p_id"], how)
        .join(l, p["p_id"] == l["product_id"], how)
        .join(o, l["order_id"] == o["o_id"], how)
    )


# ------------------------------------------------------------------- jobs ---

def product_statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployed report: full outer chain, NULL group for unknown products, name order."""
    products, lines, orders = read_tables(spark, tables_dir, "shop_products", "order_lines", "shop_orders")
    return product_report(product_statistics(products, lines, orders, keep_unknown=True))


def product_statistics_owner_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner service's form: catalogued products only."""
    products, lines, orders = read_tables(spark, tables_dir, "shop_products", "order_lines", "shop_orders")
    return product_report(product_statistics(products, lines, orders, keep_unknown=False))


def category_statistics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deployed ranking: full outer chain, byte-order names with NULL first."""
    tables = read_tables(spark, tables_dir, "shop_categories", "product_categories", "shop_products",
                         "order_lines", "shop_orders")
    return rank_categories(category_totals_full(*tables), fold_case=False)


def category_statistics_owner_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner service's ranking: every category, ties broken ignoring letter case."""
    tables = read_tables(spark, tables_dir, "shop_categories", "product_categories", "shop_products",
                         "order_lines", "shop_orders")
    return rank_categories(category_totals_left(*tables), fold_case=True)


def top_products_by_revenue(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` products with the most revenue in completed orders."""
    products, lines, orders = read_tables(spark, tables_dir, "shop_products", "order_lines", "shop_orders")
    done = orders.where(F.col("status") == SOLD).select(F.col("id").alias("order_id"))
    per_order = lines.join(done, "order_id").groupBy("product_id", "order_id").agg(F.sum("quantity").alias("q"))
    per_product = per_order.groupBy("product_id").agg(
        F.sum("q").cast("long").alias("units"), F.count("*").alias("orders")
    )
    priced = per_product.join(
        products.select(F.col("id").alias("product_id"), "name", "price"), "product_id"
    ).select(
        "product_id", "name", (F.col("price") * F.col("units")).cast("decimal(38,6)").alias("revenue"),
        "units", "orders",
    ).where(F.col("revenue") > 0)
    top = priced.orderBy(F.col("revenue").desc(), F.col("product_id").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("product_id").asc())).cast("int")
        .alias("rank"),
        "product_id", "name", "revenue", "units", "orders",
    )


def daily_category_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and distinct orders per (UTC day, category) in completed orders."""
    orders, lines, bridge, categories = read_tables(
        spark, tables_dir, "shop_orders", "order_lines", "product_categories", "shop_categories"
    )
    tasks = tasks_for(lines)
    done = orders.where(F.col("status") == SOLD).select(F.col("id").alias("order_id"), utc_date("timestamp").alias("day"))
    per_order_product = (
        lines.select("order_id", "product_id", "quantity").repartition(tasks, "order_id")
        .join(done.repartition(tasks, "order_id"), "order_id")
        .groupBy("day", "order_id", "product_id").agg(F.sum("quantity").alias("q"))
    )
    links = bridge.select("product_id", "category_id").join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")), "category_id"
    )
    # each order whole in one task, so that orders are counted without a set of their ids per day and category
    per_order = (
        per_order_product.join(links, "product_id").repartition(tasks, "order_id")
        .groupBy("order_id", "day", "category_id", "category_name").agg(F.sum("q").alias("q"))
    )
    return per_order.groupBy("day", "category_id", "category_name").agg(
        F.sum("q").cast("long").alias("units"), F.count("*").alias("orders")
    )


def daily_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, value and empty orders per (UTC day, stored status)."""
    (orders,) = read_tables(spark, tables_dir, "shop_orders")
    return orders.groupBy(utc_date("timestamp").alias("day"), "status").agg(
        F.count("*").alias("orders"),
        F.sum("price").cast("decimal(38,6)").alias("value"),
        F.count_if(F.col("price") == 0).alias("empty_orders"),
    )


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, units and mean distinct products per number of lines in an order."""
    orders, lines = read_tables(spark, tables_dir, "shop_orders", "order_lines")
    per_product = lines.groupBy("order_id", "product_id").agg(
        F.count("*").alias("n"), F.sum("quantity").alias("q")
    )
    per_order = per_product.groupBy("order_id").agg(
        F.sum("n").alias("lines"), F.sum("q").alias("units"), F.count("*").alias("distinct_products")
    )
    sized = orders.select(F.col("id").alias("order_id")).join(per_order, "order_id", "left").select(
        F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("distinct_products", F.lit(0)).alias("distinct_products"),
    )
    return sized.groupBy("lines").agg(
        F.count("*").alias("orders"),
        F.sum("units").cast("long").alias("units"),
        F.avg("distinct_products").cast("double").alias("distinct_products_avg"),
    )


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, completed orders, spend and first and last order per customer."""
    (orders,) = read_tables(spark, tables_dir, "shop_orders")
    return (
        orders.where(F.col("email").isNotNull())
        .groupBy(customer_key("email").alias("customer"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("status") == SOLD).alias("completed"),
            F.coalesce(F.sum(F.when(F.col("status") == SOLD, F.col("price"))), F.lit(0))
            .cast("decimal(38,6)").alias("spent"),
            F.min("timestamp").alias("first_order"),
            F.max("timestamp").alias("last_order"),
        )
    )


def order_line_facts_frame(lines: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    prod = products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"), F.col("price").alias("unit_price")
    )
    ords = orders.select(
        F.col("id").alias("order_id"), F.col("status").alias("order_status"), F.col("timestamp").alias("order_ts"),
        "email", "customer_address",
    )
    return (
        lines.join(prod, "product_id", "left")
        .join(ords, "order_id", "left")
        .select(
            F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "product_name", "unit_price",
            (F.col("unit_price") * F.col("quantity")).cast("decimal(29,6)").alias("amount"),
            "order_status", "order_ts", utc_date("order_ts").alias("order_day"), "email", "customer_address",
        )
    )


def order_line_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its product and order attributes."""
    lines, products, orders = read_tables(spark, tables_dir, "order_lines", "shop_products", "shop_orders")
    return order_line_facts_frame(lines, products, orders)


def write_order_line_facts(facts: DataFrame, path: str) -> None:
    """Write the fact table partitioned by order_day (lines of unknown orders go
    to the ``__HIVE_DEFAULT_PARTITION__`` folder)."""
    facts.repartition("order_day").write.partitionBy("order_day").parquet(path)


def product_category_lists_frame(products: DataFrame, bridge: DataFrame, categories: DataFrame) -> DataFrame:
    """product_id, name, price, categories: distinct linked names, sorted."""
    names = (
        bridge.select("product_id", "category_id")
        .join(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")), "category_id")
        .groupBy("product_id")
        .agg(F.array_sort(F.collect_set("category")).alias("categories"))
    )
    return products.select(F.col("id").alias("product_id"), "name", "price").join(names, "product_id", "left").select(
        "product_id", "name", "price",
        F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
    )


def product_category_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product with the sorted distinct names of its categories."""
    return product_category_lists_frame(
        *read_tables(spark, tables_dir, "shop_products", "product_categories", "shop_categories")
    )


def catalog_price_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, minimum, lower quartiles and maximum of product prices per category."""
    products, bridge, categories = read_tables(
        spark, tables_dir, "shop_products", "product_categories", "shop_categories"
    )
    pairs = bridge.select("category_id", "product_id").distinct().join(
        products.select(F.col("id").alias("product_id"), "price"), "product_id"
    )
    # Counted per distinct price, so that the quartiles stay exact decimals.
    by_price = pairs.groupBy("category_id", "price").agg(F.count("*").alias("n"))
    category = Window.partitionBy("category_id")
    priced = F.sum(F.when(F.col("price").isNotNull(), F.col("n")))
    running = by_price.select(
        "category_id", "price", "n", priced.over(category).alias("all"),
        priced.over(category.orderBy("price")).alias("upto"),
    )

    def quartile(k: int) -> Column:
        return F.min(F.when(F.col("upto") * 4 >= F.col("all") * k, F.col("price"))).alias(f"p{25 * k}")

    bands = running.groupBy("category_id").agg(
        F.sum("n").alias("products"), F.min("price").alias("min_price"),
        quartile(1), quartile(2), quartile(3), F.max("price").alias("max_price"),
    )
    return bands.join(
        categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name")), "category_id", "left"
    ).select("category_id", "category_name", "products", "min_price", "p25", "p50", "p75", "max_price")


# ------------------------------------------- the same results as SQL ---

PRODUCT_STATISTICS_REPORT_SQL = """
SELECT p.name AS name,
       CAST(COALESCE(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity END), 0) AS BIGINT) AS sold,
       CAST(COALESCE(SUM(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity END), 0) AS BIGINT) AS waiting
FROM shop_products p
FULL OUTER JOIN order_lines l ON p.id = l.product_id
FULL OUTER JOIN shop_orders o ON l.order_id = o.id
GROUP BY p.name
HAVING COALESCE(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity END), 0)
     + COALESCE(SUM(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity END), 0) > 0
"""

PRODUCT_STATISTICS_OWNER_SQL = """
SELECT p.name AS name,
       CAST(COALESCE(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity END), 0) AS BIGINT) AS sold,
       CAST(COALESCE(SUM(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity END), 0) AS BIGINT) AS waiting
FROM shop_products p
LEFT JOIN order_lines l ON p.id = l.product_id
LEFT JOIN shop_orders o ON l.order_id = o.id
GROUP BY p.name
HAVING COALESCE(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity END), 0)
     + COALESCE(SUM(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity END), 0) > 0
"""

CATEGORY_STATISTICS_REPORT_SQL = """
WITH t AS (
  SELECT c.name AS name,
         CAST(COALESCE(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END), 0) AS BIGINT) AS total_quantity
  FROM shop_categories c
  FULL OUTER JOIN product_categories b ON c.id = b.category_id
  FULL OUTER JOIN shop_products p ON b.product_id = p.id
  FULL OUTER JOIN order_lines l ON p.id = l.product_id
  FULL OUTER JOIN shop_orders o ON l.order_id = o.id
  GROUP BY c.name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_quantity DESC, name ASC NULLS FIRST) AS INTEGER) AS rank,
       name, total_quantity
FROM t
"""

CATEGORY_STATISTICS_OWNER_SQL = """
WITH t AS (
  SELECT c.name AS name,
         CAST(COALESCE(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END), 0) AS BIGINT) AS total_quantity
  FROM shop_categories c
  LEFT JOIN product_categories b ON c.id = b.category_id
  LEFT JOIN shop_products p ON b.product_id = p.id
  LEFT JOIN order_lines l ON p.id = l.product_id
  LEFT JOIN shop_orders o ON l.order_id = o.id
  GROUP BY c.name
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY total_quantity DESC, lower(name) ASC, name ASC) AS INTEGER) AS rank,
       name, total_quantity
FROM t
"""

TOP_PRODUCTS_BY_REVENUE_SQL = """
WITH r AS (
  SELECT p.id AS product_id, p.name AS name,
         CAST(SUM(l.quantity * p.price) AS DECIMAL(38,6)) AS revenue,
         CAST(SUM(l.quantity) AS BIGINT) AS units,
         COUNT(DISTINCT l.order_id) AS orders
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.id AND o.status = 'COMPLETE'
  JOIN shop_products p ON p.id = l.product_id
  GROUP BY p.id, p.name
  HAVING SUM(l.quantity * p.price) > 0
), k AS (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, * FROM r
)
SELECT rank, product_id, name, revenue, units, orders FROM k WHERE rank <= 100
"""

DAILY_CATEGORY_UNITS_SQL = """
SELECT CAST(o.timestamp AT TIME ZONE 'UTC' AS DATE) AS day, c.id AS category_id, c.name AS category_name,
       CAST(SUM(l.quantity) AS BIGINT) AS units, COUNT(DISTINCT l.order_id) AS orders
FROM order_lines l
JOIN shop_orders o ON o.id = l.order_id AND o.status = 'COMPLETE'
JOIN product_categories b ON b.product_id = l.product_id
JOIN shop_categories c ON c.id = b.category_id
GROUP BY 1, 2, 3
"""

DAILY_ORDER_TOTALS_SQL = """
SELECT CAST(timestamp AT TIME ZONE 'UTC' AS DATE) AS day, status, COUNT(*) AS orders,
       CAST(SUM(price) AS DECIMAL(38,6)) AS value, COUNT(*) FILTER (WHERE price = 0) AS empty_orders
FROM shop_orders GROUP BY 1, 2
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH per_order AS (
  SELECT o.id, COUNT(l.id) AS lines, COALESCE(SUM(l.quantity), 0) AS units,
         COUNT(DISTINCT l.product_id) AS distinct_products
  FROM shop_orders o LEFT JOIN order_lines l ON l.order_id = o.id
  GROUP BY o.id
)
SELECT CAST(lines AS BIGINT) AS lines, COUNT(*) AS orders, CAST(SUM(units) AS BIGINT) AS units,
       AVG(distinct_products)::DOUBLE AS distinct_products_avg
FROM per_order GROUP BY lines
"""

CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS customer,
       COUNT(*) AS orders, COUNT(*) FILTER (WHERE status = 'COMPLETE') AS completed,
       CAST(COALESCE(SUM(price) FILTER (WHERE status = 'COMPLETE'), 0) AS DECIMAL(38,6)) AS spent,
       MIN(timestamp) AS first_order, MAX(timestamp) AS last_order
FROM shop_orders WHERE email IS NOT NULL GROUP BY 1
"""

ORDER_LINE_FACTS_SQL = """
SELECT l.id AS line_id, l.order_id, l.product_id, l.quantity, p.name AS product_name, p.price AS unit_price,
       CAST(p.price * l.quantity AS DECIMAL(29,6)) AS amount, o.status AS order_status, o.timestamp AS order_ts,
       CAST(o.timestamp AT TIME ZONE 'UTC' AS DATE) AS order_day, o.email, o.customer_address
FROM order_lines l LEFT JOIN shop_products p ON p.id = l.product_id LEFT JOIN shop_orders o ON o.id = l.order_id
"""

PRODUCT_CATEGORY_LISTS_SQL = """
SELECT p.id AS product_id, p.name, p.price,
       COALESCE((SELECT list(DISTINCT c.name ORDER BY c.name)
                 FROM product_categories b JOIN shop_categories c ON c.id = b.category_id
                 WHERE b.product_id = p.id), []) AS categories
FROM shop_products p
"""

CATALOG_PRICE_BANDS_SQL = """
WITH pairs AS (
  SELECT DISTINCT b.category_id, p.id, p.price
  FROM product_categories b JOIN shop_products p ON p.id = b.product_id
)
SELECT pairs.category_id, c.name AS category_name, COUNT(*) AS products, MIN(price) AS min_price,
       quantile_disc(price, 0.25) AS p25, quantile_disc(price, 0.5) AS p50,
       quantile_disc(price, 0.75) AS p75, MAX(price) AS max_price
FROM pairs LEFT JOIN shop_categories c ON c.id = pairs.category_id
GROUP BY pairs.category_id, c.name
"""
