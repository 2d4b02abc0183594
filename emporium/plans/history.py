"""Figures that follow the order events through time: the product report at the end of each day, the escrow balance, and
the stored report corrected after statuses changed.

Every figure is a sum of signed changes.  Changes are summed per product and day before anything is ordered, with partial
sums in every task, so a product on most lines is spread like any other; the running sums then go over one row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import utc_date
from emporium.plans.lifecycle import OUTCOMES_SQL, order_outcomes, replay_events, settle_orders, updated_orders
from emporium.plans.reports import SOLD, WAITING
from emporium.session import new_folder, work_root
from emporium.sources.tables import read_tables
from emporium.sources.versions import Draft, TableVersions


def statistics_history(products: DataFrame, lines: DataFrame, orders: DataFrame, verdicts: DataFrame) -> DataFrame:
    """day, product_id, name, sold, waiting at the end of every day on which an order of the product was created or delivered.

    Units wait from the order's creation until its accepted delivery and are sold from then on.
    """
    delivered = verdicts.where(F.col("accepted") & (F.col("action") == "deliver")).select("order_id", utc_date("ts").alias("delivered"))
    dated = orders.select(F.col("id").alias("order_id"), utc_date("timestamp").alias("created")).join(delivered, "order_id", "left")
    units = lines.join(dated, "order_id").groupBy("product_id", "created", "delivered").agg(F.sum("quantity").alias("units"))
    none = F.lit(0).cast("long")
    changes = F.array(
        F.struct(F.col("created").alias("day"), none.alias("sold"), F.col("units").alias("waiting")),
        F.struct(F.col("delivered").alias("day"), F.col("units").alias("sold"), (-F.col("units")).alias("waiting")),
    )
    daily = (
        units.select("product_id", F.explode(changes).alias("c")).where("c.day IS NOT NULL")
        .groupBy("product_id", "c.day").agg(F.sum("c.sold").alias("sold"), F.sum("c.waiting").alias("waiting"))
    )
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.join(products.select(F.col("id").alias("product_id"), "name"), "product_id").select(
        "day", "product_id", "name", F.sum("sold").over(so_far).alias("sold"), F.sum("waiting").over(so_far).alias("waiting")
    )


def product_statistics_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, lines, orders, events = read_tables(spark, tables_dir, "shop_products", "order_lines", "shop_orders", "order_events")
    return statistics_history(products, lines, orders, replay_events(events, orders))


def escrow_balance(verdicts: DataFrame) -> DataFrame:
    """day, paid_in, courier_out, owner_out, balance per UTC day with an accepted payment or delivery.

    ``verdicts`` carry the ``price`` of their order.  What a delivery leaves behind stays in the balance for good.  The
    job fails if more was ever paid out than had been paid in, as no valid event log can lead to that.
    """
    moves = settle_orders(verdicts.where(F.col("accepted") & F.col("action").isin("pay", "deliver")))

    def total(action: str, amount: str) -> Column:
        return F.sum(F.when(F.col("action") == action, F.col(amount)).otherwise(0)).cast("long")

    daily = moves.groupBy(utc_date("ts").alias("day")).agg(
        total("pay", "paid_amount").alias("paid_in"), total("deliver", "courier_share").alias("courier_out"),
        total("deliver", "owner_share").alias("owner_out"),
    )
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row per day
    balance = F.sum(F.col("paid_in") - F.col("courier_out") - F.col("owner_out")).over(so_far)
    overdrawn = F.raise_error(F.concat(F.lit("escrow overdrawn on "), F.col("day").cast("string")))
    return daily.withColumn("balance", balance).withColumn("balance", F.when(F.col("balance") < 0, overdrawn.cast("long")).otherwise(F.col("balance")))


def escrow_balance_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    events, orders = read_tables(spark, tables_dir, "order_events", "shop_orders")
    return escrow_balance(replay_events(events, orders, "price"))


# ------------------------------------------------- the stored report, corrected

def _counted_as(status: Column) -> Column:
    """'sold', 'waiting' or null for an order that the report leaves out."""
    return F.when(status == SOLD, "sold").when(status.isin(*WAITING), "waiting")


def update_units(draft: Draft, lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Bring the table ``product_units`` (product_id, sold, waiting) in line with ``orders``; return the changes.

    The table ``counted_orders`` remembers how each order is counted.  Orders that are new, gone or counted differently
    now have their old units taken off and their new ones added; the lines of all others are left alone.  So the first
    call counts everything and a repeated one changes nothing.
    """
    now = orders.select(F.col("id").alias("order_id"), _counted_as(F.col("status")).alias("now")).where("now IS NOT NULL")
    if "counted_orders" in draft.tables:
        before = draft.read("counted_orders").withColumnRenamed("now", "before")
        changed = now.join(before, "order_id", "full").where(~F.col("now").eqNullSafe(F.col("before")))
    else:
        changed = now.withColumn("before", F.lit(None).cast("string"))

    def moved(group: str) -> Column:
        sign = F.when(F.col("now") == group, 1).otherwise(0) - F.when(F.col("before") == group, 1).otherwise(0)
        return F.sum(F.col("quantity") * sign).cast("long").alias(group)

    changes = lines.join(changed, "order_id").groupBy("product_id").agg(moved("sold"), moved("waiting"))
    changes = draft.replace("unit_changes", changes)
    units = draft.read("product_units").unionByName(changes) if "product_units" in draft.tables else changes
    draft.replace("product_units", units.groupBy("product_id").agg(F.sum("sold").alias("sold"), F.sum("waiting").alias("waiting")))
    draft.replace("counted_orders", now)
    return changes


def correct_statistics(versions: TableVersions, products: DataFrame, lines: DataFrame, orders: DataFrame, events: DataFrame) -> DataFrame:
    """Publish the orders with the statuses that ``events`` give them and the product report that follows from them, together.

    Without an earlier version, the report over the stored statuses is published first.  Returns product_id, name,
    old_sold, old_waiting, new_sold, new_waiting of the products whose units moved; after a repeated run there are none.
    """
    work_root(versions.spark)
    known = lines.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")
    if not versions.tables():
        first = versions.draft()
        update_units(first, known, orders)
        first.publish()
    draft = versions.draft()
    corrected = draft.replace("shop_orders", updated_orders(orders, order_outcomes(replay_events(events, orders))))
    moved = update_units(draft, known, corrected).where("sold != 0 OR waiting != 0").toDF("product_id", "sold_change", "waiting_change")
    report = draft.read("product_units").join(moved, "product_id").join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
    draft.replace("corrections", report.select(
        "product_id", "name", (F.col("sold") - F.col("sold_change")).alias("old_sold"), (F.col("waiting") - F.col("waiting_change")).alias("old_waiting"),
        F.col("sold").alias("new_sold"), F.col("waiting").alias("new_waiting")))
    draft.publish()
    return versions.read("corrections")


def product_statistics_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, "shop_products", "order_lines", "shop_orders", "order_events")
    return correct_statistics(TableVersions(spark, new_folder(spark, "statistics_correction")), *tables)


PRODUCT_STATISTICS_HISTORY_SQL = f"""
WITH {OUTCOMES_SQL},
units AS (
  SELECT l.product_id, l.quantity, CAST(o.timestamp AT TIME ZONE 'UTC' AS DATE) AS created,
         CAST(x.delivered_at AT TIME ZONE 'UTC' AS DATE) AS delivered
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id LEFT JOIN outcomes x ON x.order_id = o.id
), days AS (
  SELECT product_id, created AS day FROM units UNION SELECT product_id, delivered FROM units WHERE delivered IS NOT NULL
)
SELECT d.day, d.product_id, p.name, CAST(SUM(CASE WHEN u.delivered <= d.day THEN u.quantity ELSE 0 END) AS BIGINT) AS sold,
       CAST(SUM(CASE WHEN u.delivered <= d.day THEN 0 ELSE u.quantity END) AS BIGINT) AS waiting
FROM days d JOIN units u ON u.product_id = d.product_id AND u.created <= d.day JOIN shop_products p ON p.id = d.product_id
GROUP BY d.day, d.product_id, p.name
"""

ESCROW_BALANCE_DAILY_SQL = f"""
WITH {OUTCOMES_SQL},
paid AS (
  SELECT CAST(x.paid_at AT TIME ZONE 'UTC' AS DATE) AS paid_on, CAST(x.delivered_at AT TIME ZONE 'UTC' AS DATE) AS out_on,
         CAST(ceil(o.price) AS BIGINT) AS amount
  FROM outcomes x JOIN shop_orders o ON o.id = x.order_id WHERE x.paid_at IS NOT NULL
), split AS (
  SELECT *, amount * 20 // 100 AS courier, (amount - amount * 20 // 100) * 80 // 100 AS owner FROM paid
), days AS (
  SELECT paid_on AS day FROM paid UNION SELECT out_on FROM paid WHERE out_on IS NOT NULL
)
SELECT day, CAST(COALESCE(SUM(amount) FILTER (WHERE paid_on = day), 0) AS BIGINT) AS paid_in,
       CAST(COALESCE(SUM(courier) FILTER (WHERE out_on = day), 0) AS BIGINT) AS courier_out,
       CAST(COALESCE(SUM(owner) FILTER (WHERE out_on = day), 0) AS BIGINT) AS owner_out,
       CAST(SUM(CASE WHEN out_on <= day THEN amount - courier - owner ELSE amount END) AS BIGINT) AS balance
FROM days JOIN split ON paid_on <= day
GROUP BY day
"""

PRODUCT_STATISTICS_CORRECTION_SQL = f"""
WITH {OUTCOMES_SQL},
units AS (
  SELECT l.product_id, l.quantity, o.status,
         CASE WHEN x.delivered_at IS NOT NULL THEN 'COMPLETE' ELSE 'CREATED' END AS replayed
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id LEFT JOIN outcomes x ON x.order_id = o.id
), both_reports AS (
  SELECT product_id,
         CAST(SUM(CASE WHEN status = 'COMPLETE' THEN quantity ELSE 0 END) AS BIGINT) AS old_sold,
         CAST(SUM(CASE WHEN status IN ('CREATED', 'PENDING') THEN quantity ELSE 0 END) AS BIGINT) AS old_waiting,
         CAST(SUM(CASE WHEN replayed = 'COMPLETE' THEN quantity ELSE 0 END) AS BIGINT) AS new_sold,
         CAST(SUM(CASE WHEN replayed = 'COMPLETE' THEN 0 ELSE quantity END) AS BIGINT) AS new_waiting
  FROM units GROUP BY product_id
)
SELECT product_id, name, old_sold, old_waiting, new_sold, new_waiting
FROM both_reports JOIN shop_products ON id = product_id
WHERE old_sold <> new_sold OR old_waiting <> new_waiting
"""
