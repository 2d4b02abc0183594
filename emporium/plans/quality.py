"""Data quality and snapshots of the stored shop tables.

``constraint_check`` re-checks the rules the operational database declares
(keys, references, NOT NULL, lengths, enumerations) as one count per rule.
``shop_tables_snapshot`` copies the stored tables into typed columnar
snapshots; from a database it reads each table split into key ranges so the
copy runs in parallel instead of as one JDBC connection per table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from emporium.session import new_folder
from emporium.sources.tables import conform, read_tables

STATUSES = ("CREATED", "PENDING", "COMPLETE")
ROLES = ("owner", "customer", "courier")
SNAPSHOT_TABLES = (
    "shop_products", "shop_categories", "product_categories", "shop_orders", "order_lines", "users",
)


#: Keys that must be unique, as SQL; a missing one breaks a ``primary_key`` rule, too.
UNIQUE_KEYS = {
    "shop_products": {"id primary_key": "id", "name unique_ci": "lower(name)"},
    "shop_categories": {"id primary_key": "id", "name unique_ci": "lower(name)"},
    "product_categories": {"id primary_key": "id"},
    "shop_orders": {"id primary_key": "id"},
    "order_lines": {"id primary_key": "id"},
    "users": {"email primary_key": "email"},
}
#: Columns that name ids of another table.
REFERENCES = {
    "product_categories": {"product_id": "shop_products", "category_id": "shop_categories"},
    "order_lines": {"product_id": "shop_products", "order_id": "shop_orders"},
}
#: Rules that a row breaks by itself, as the SQL condition of a broken rule.
ROW_RULES = {
    "shop_products": {"name max_256": "length(name) > 256"},
    "shop_categories": {"name max_256": "length(name) > 256"},
    "product_categories": {},
    "shop_orders": {"status domain": f"status IS NULL OR status NOT IN {STATUSES}", "email max_256": "length(email) > 256"},
    "order_lines": {"quantity positive": "quantity IS NULL OR quantity <= 0"},
    "users": {"role_name domain": f"role_name IS NULL OR role_name NOT IN {ROLES}", "email max_256": "length(email) > 256"},
}


def _claims(name: str, df: DataFrame) -> DataFrame:
    """key_rule, id, word, rule: the keys that the rows of a table hold and name, and the rules that they break.

    ``key_rule`` is the rule whose keys are meant; a reference names keys of the other table's rule.
    """
    def claim(key_rule: str, key: str, rule: str) -> Column:
        text = key in ("email", "lower(name)")
        return F.struct(
            F.lit(key_rule).alias("key_rule"), F.expr("NULL" if text else key).cast("long").alias("id"),
            F.expr(key if text else "NULL").cast("string").alias("word"), F.lit(rule).alias("rule"),
        )

    keys = [claim(f"{name}.{rule}", key, f"{name}.{rule}") for rule, key in UNIQUE_KEYS[name].items()]
    named = [claim(f"{other}.id primary_key", key, f"{name}.{key} references") for key, other in REFERENCES.get(name, {}).items()]
    broken = [F.when(F.expr(bad), claim(f"{name}.{rule}", "NULL", f"{name}.{rule}")) for rule, bad in ROW_RULES[name].items()]
    return df.select(F.inline(F.filter(F.array(*keys, *named, *broken), lambda x: x.isNotNull())))


def constraint_violations(products, categories, bridge, orders, lines, users) -> DataFrame:
    """rule, violations for every rule, zero counts included.

    Each table is read once.  Every key is shuffled to one group, which knows how
    many rows own it and how many refer to it, so no rule needs a join; frequent
    keys are counted before the shuffle.
    """
    tables = dict(zip(SNAPSHOT_TABLES, (products, categories, bridge, orders, lines, users)))
    references = [f"{name}.{key} references" for name, keys in REFERENCES.items() for key in keys]
    groups = reduce(DataFrame.unionByName, [_claims(name, df) for name, df in tables.items()]).groupBy("key_rule", "id", "word").agg(
        F.count_if(F.col("rule") == F.col("key_rule")).alias("own"), *[F.count_if(F.col("rule") == r).alias(r) for r in references],
    )
    no_key = F.col("id").isNull() & F.col("word").isNull()
    counts = {}
    for name in tables:
        for rule in UNIQUE_KEYS[name]:
            bad = (F.col("own") > 1) | no_key if rule.endswith("primary_key") else F.col("own") > 1
            counts[f"{name}.{rule}"] = F.when((F.col("key_rule") == f"{name}.{rule}") & bad, F.col("own"))
        for rule in ROW_RULES[name]:
            counts[f"{name}.{rule}"] = F.when(F.col("key_rule") == f"{name}.{rule}", F.col("own"))
    for rule in references:
        counts[rule] = F.when((F.col("own") == 0) & ~no_key, F.col(f"`{rule}`"))
    sums = groups.agg(F.array(*[F.struct(F.lit(r).alias("rule"), F.coalesce(F.sum(n), F.lit(0)).alias("violations")) for r, n in counts.items()]).alias("rules"))
    return sums.select(F.inline("rules"))


def constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return constraint_violations(*read_tables(
        spark, tables_dir, "shop_products", "shop_categories", "product_categories", "shop_orders", "order_lines",
        "users",
    ))


def scan_jdbc(spark: SparkSession, url: str, table: str, name: str, user: str | None = None,
              password: str | None = None, partition_column: str | None = "id", num_partitions: int = 64,
              driver: str | None = None) -> DataFrame:
    """Read a whole database table with its declared schema.

    With a numeric ``partition_column`` the read is split into
    ``num_partitions`` key ranges between the column's minimum and maximum,
    one connection each; the bounds come from a small aggregate query.
    """
    opts = {"url": url, "dbtable": table}
    if user is not None:
        opts["user"] = user
    if password is not None:
        opts["password"] = password
    if driver is not None:
        opts["driver"] = driver
    reader = spark.read.format("jdbc").options(**opts)
    if partition_column:
        bounds = (
            spark.read.format("jdbc").options(**{**opts, "dbtable": f"(SELECT MIN({partition_column}) AS lo, "
                                                 f"MAX({partition_column}) AS hi FROM {table}) b"})
            .load().first()
        )
        if bounds is not None and bounds[0] is not None:
            reader = reader.options(
                partitionColumn=partition_column, lowerBound=str(int(bounds[0])), upperBound=str(int(bounds[1]) + 1),
                numPartitions=str(num_partitions),
            )
    return conform(reader.load(), name)


def copy_tables(tables: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write each table to ``out_dir/<name>``; how many of the rows written break each row rule.

    The rules are counted in the pass that writes the rows.
    """
    found = {}
    for name, df in tables.items():
        rules = [F.count_if(F.expr(bad)).alias(f"{name}.{rule}") for rule, bad in ROW_RULES[name].items()]
        seen = Observation(name)
        (df.observe(seen, *rules) if rules else df).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
        found |= seen.get if rules else {}
    return found


def snapshot_tables(tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<name>`` and return per-table counts of
    what was written, read back from the snapshot.

    ``out_dir/row_rules`` tells how many rows break each rule on lengths, domains
    and quantities (rule, violations), so that a reader can judge the snapshot."""
    spark = next(iter(tables.values())).sparkSession
    broken = copy_tables(tables, out_dir)
    spark.createDataFrame(sorted(broken.items()), "rule string, violations long").coalesce(1).write.parquet(f"{out_dir}/row_rules")
    return reduce(DataFrame.unionByName, [table_profile(name, spark.read.parquet(f"{out_dir}/{name}")) for name in tables])


def table_profile(name: str, df: DataFrame) -> DataFrame:
    key = df.columns[0]
    numeric = name != "users"
    return df.agg(
        F.lit(name).alias("table"),
        F.count("*").alias("rows"),
        (F.min(key) if numeric else F.lit(None)).cast("long").alias("min_key"),
        (F.max(key) if numeric else F.lit(None)).cast("long").alias("max_key"),
        F.countDistinct(key).alias("distinct_keys"),
    )


def shop_tables_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot the stored tables of ``tables_dir`` into a new folder under the
    session's work root and report rows and key ranges per table."""
    tables = dict(zip(SNAPSHOT_TABLES, read_tables(spark, tables_dir, *SNAPSHOT_TABLES)))
    return snapshot_tables(tables, new_folder(spark, "snapshots"))


CONSTRAINT_CHECK_SQL = """
SELECT 'shop_products.id primary_key' AS rule,
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT id, COUNT(*) n FROM shop_products GROUP BY id)
        WHERE id IS NULL OR n > 1)::BIGINT AS violations
UNION ALL SELECT 'shop_categories.id primary_key',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT id, COUNT(*) n FROM shop_categories GROUP BY id)
        WHERE id IS NULL OR n > 1)::BIGINT
UNION ALL SELECT 'product_categories.id primary_key',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT id, COUNT(*) n FROM product_categories GROUP BY id)
        WHERE id IS NULL OR n > 1)::BIGINT
UNION ALL SELECT 'shop_orders.id primary_key',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT id, COUNT(*) n FROM shop_orders GROUP BY id)
        WHERE id IS NULL OR n > 1)::BIGINT
UNION ALL SELECT 'order_lines.id primary_key',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT id, COUNT(*) n FROM order_lines GROUP BY id)
        WHERE id IS NULL OR n > 1)::BIGINT
UNION ALL SELECT 'users.email primary_key',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT email, COUNT(*) n FROM users GROUP BY email)
        WHERE email IS NULL OR n > 1)::BIGINT
UNION ALL SELECT 'shop_products.name unique_ci',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT lower(name) k, COUNT(*) n FROM shop_products GROUP BY 1)
        WHERE n > 1)::BIGINT
UNION ALL SELECT 'shop_categories.name unique_ci',
       (SELECT COALESCE(SUM(n), 0) FROM (SELECT lower(name) k, COUNT(*) n FROM shop_categories GROUP BY 1)
        WHERE n > 1)::BIGINT
UNION ALL SELECT 'product_categories.product_id references',
       (SELECT COUNT(*) FROM product_categories b WHERE b.product_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = b.product_id))
UNION ALL SELECT 'product_categories.category_id references',
       (SELECT COUNT(*) FROM product_categories b WHERE b.category_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM shop_categories c WHERE c.id = b.category_id))
UNION ALL SELECT 'order_lines.product_id references',
       (SELECT COUNT(*) FROM order_lines l WHERE l.product_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.id = l.product_id))
UNION ALL SELECT 'order_lines.order_id references',
       (SELECT COUNT(*) FROM order_lines l WHERE l.order_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.id = l.order_id))
UNION ALL SELECT 'shop_orders.status domain',
       (SELECT COUNT(*) FROM shop_orders WHERE status IS NULL OR status NOT IN ('CREATED', 'PENDING', 'COMPLETE'))
UNION ALL SELECT 'users.role_name domain',
       (SELECT COUNT(*) FROM users WHERE role_name IS NULL OR role_name NOT IN ('owner', 'customer', 'courier'))
UNION ALL SELECT 'shop_products.name max_256', (SELECT COUNT(*) FROM shop_products WHERE length(name) > 256)
UNION ALL SELECT 'shop_categories.name max_256', (SELECT COUNT(*) FROM shop_categories WHERE length(name) > 256)
UNION ALL SELECT 'shop_orders.email max_256', (SELECT COUNT(*) FROM shop_orders WHERE length(email) > 256)
UNION ALL SELECT 'users.email max_256', (SELECT COUNT(*) FROM users WHERE length(email) > 256)
UNION ALL SELECT 'order_lines.quantity positive',
       (SELECT COUNT(*) FROM order_lines WHERE quantity IS NULL OR quantity <= 0)
"""

SHOP_TABLES_SNAPSHOT_SQL = """
SELECT 'shop_products' AS "table", COUNT(*) AS rows, MIN(id) AS min_key, MAX(id) AS max_key,
       COUNT(DISTINCT id) AS distinct_keys FROM shop_products
UNION ALL SELECT 'shop_categories', COUNT(*), MIN(id), MAX(id), COUNT(DISTINCT id) FROM shop_categories
UNION ALL SELECT 'product_categories', COUNT(*), MIN(id), MAX(id), COUNT(DISTINCT id) FROM product_categories
UNION ALL SELECT 'shop_orders', COUNT(*), MIN(id), MAX(id), COUNT(DISTINCT id) FROM shop_orders
UNION ALL SELECT 'order_lines', COUNT(*), MIN(id), MAX(id), COUNT(DISTINCT id) FROM order_lines
UNION ALL SELECT 'users', COUNT(*), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), COUNT(DISTINCT email) FROM users
"""
