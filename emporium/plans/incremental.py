"""Product statistics kept current by merging daily batches of orders.

Each UTC day of order time is one batch.  The persistent table holds, per day,
the merged statistics of every product name that day touched: the name's totals
before the day plus the day's sold and waiting units (inserted when the name is
new, added to otherwise).  The current statistics are each name's row of its
latest day.

A run merges every day after the last committed one in one job, as a running
sum per name ordered by day on top of the committed state.  It writes to a
folder of its own, which counts only once its commit marker exists, so a
stopped run adds nothing and the next one merges the same days again.
``max_days`` limits one run to the next few days, as a scheduler running one
day at a time would.

The newest day of orders is still going on: it counts in the statistics that a
run returns, but is committed only once orders of a later day exist.  Changes
to days already committed are the matter of ``emporium.plans.history``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import utc_date
from emporium.session import new_folder
from emporium.sources.tables import read_tables
from emporium.streaming.epochs import EpochLog

TABLE_SCHEMA = "name STRING, sold BIGINT, waiting BIGINT, last_day DATE, day DATE"


def day_batch(products: DataFrame, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """name, day, sold, waiting per product name and order day (catalogued products only)."""
    o = orders.where(F.col("status").isin("COMPLETE", "CREATED", "PENDING")).select(
        F.col("id").alias("order_id"), "status", utc_date("timestamp").alias("day")
    )
    per = lines.join(o, "order_id").groupBy("product_id", "day").agg(
        F.sum(F.when(F.col("status") == "COMPLETE", F.col("quantity")).otherwise(0)).cast("long").alias("sold"),
        F.sum(F.when(F.col("status") != "COMPLETE", F.col("quantity")).otherwise(0)).cast("long").alias("waiting"),
    )
    return per.join(products.select(F.col("id").alias("product_id"), "name"), "product_id").groupBy("name", "day").agg(
        F.sum("sold").alias("sold"), F.sum("waiting").alias("waiting")
    )


def current(table: DataFrame) -> DataFrame:
    """Each name's statistics as of its latest committed day."""
    return table.groupBy("name").agg(
        F.max_by(F.struct("sold", "waiting", "last_day"), "day").alias("s")
    ).select("name", "s.sold", "s.waiting", "s.last_day")


def merge_days(committed: DataFrame, batches: DataFrame) -> DataFrame:
    """Rows to append: for every (name, day) of ``batches``, the name's
    committed totals plus its running sum over the batch days so far."""
    base = current(committed)
    w = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    run = batches.select(
        "name", "day", F.sum("sold").over(w).alias("run_sold"), F.sum("waiting").over(w).alias("run_waiting")
    )
    j = run.join(base, "name", "left")
    return j.select(
        "name",
        (F.coalesce("sold", F.lit(0)) + F.col("run_sold")).cast("long").alias("sold"),
        (F.coalesce("waiting", F.lit(0)) + F.col("run_waiting")).cast("long").alias("waiting"),
        F.col("day").alias("last_day"),
        "day",
    )


def run_incremental(spark: SparkSession, products: DataFrame, lines: DataFrame, orders: DataFrame,
                    table_path: str, max_days: int | None = None) -> DataFrame:
    """Merge the uncommitted closed days into the table at ``table_path``; return
    the current statistics (rows with sold + waiting > 0), which include the
    newest day unless ``max_days`` holds the run back."""
    runs = EpochLog(spark, table_path)
    committed = runs.read("days", TABLE_SCHEMA)
    last = committed.agg(F.max("day")).first()[0]
    if last is not None:
        next_day = datetime.combine(last + timedelta(days=1), datetime.min.time(), timezone.utc)
        orders = orders.where(F.col("timestamp") >= F.lit(next_day))
    batches = day_batch(products, lines, orders)
    newest = orders.agg(F.max(utc_date("timestamp"))).first()[0]
    pending = batches.where(F.col("day") < F.lit(newest))
    if max_days is not None:
        days = pending.select("day").distinct()
        first = days.select(
            "day", F.row_number().over(Window.orderBy("day")).alias("n")  # one row per day
        ).where(F.col("n") <= max_days).select("day")
        pending = pending.join(first, "day", "left_semi")
    runs.write(len(runs.committed()), {"days": merge_days(committed, pending)})
    table = runs.read("days", TABLE_SCHEMA)
    if max_days is None:
        table = table.unionByName(merge_days(table, batches.where(F.col("day") == F.lit(newest))))
    return current(table).where(F.col("sold") + F.col("waiting") > 0)


def incremental_product_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, lines, orders = read_tables(spark, tables_dir, "shop_products", "order_lines", "shop_orders")
    table = new_folder(spark, "incremental_product_statistics")
    return run_incremental(spark, products, lines, orders, table)


INCREMENTAL_PRODUCT_STATISTICS_SQL = """
SELECT p.name, CAST(SUM(CASE WHEN o.status = 'COMPLETE' THEN l.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN o.status IN ('CREATED', 'PENDING') THEN l.quantity ELSE 0 END) AS BIGINT) AS waiting,
       MAX(CAST(o.timestamp AT TIME ZONE 'UTC' AS DATE)) AS last_day
FROM order_lines l JOIN shop_orders o ON o.id = l.order_id AND o.status IN ('COMPLETE', 'CREATED', 'PENDING')
JOIN shop_products p ON p.id = l.product_id
GROUP BY p.name
HAVING SUM(l.quantity) > 0
"""
