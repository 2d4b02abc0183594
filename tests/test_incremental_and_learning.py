"""Incremental statistics across interrupted runs, and the learning jobs on
held-out data."""

import tempfile
from pyspark.sql import functions as F

from emporium.plans import incremental, reports
from emporium.sources.tables import read_tables
from emporium.streaming.epochs import EpochLog
from helpers import duck, rows


def test_resumed_runs_equal_one_pass(spark, sf001):
    products, lines, orders = read_tables(spark, sf001, "shop_products", "order_lines", "shop_orders")
    table = tempfile.mkdtemp(prefix="incr-") + "/stats"
    incremental.run_incremental(spark, products, lines, orders, table, max_days=40)
    incremental.run_incremental(spark, products, lines, orders, table, max_days=100)
    final = incremental.run_incremental(spark, products, lines, orders, table)
    again = incremental.run_incremental(spark, products, lines, orders, table)
    cols, want = duck(sf001, incremental.INCREMENTAL_PRODUCT_STATISTICS_SQL)
    assert final.columns == cols and rows(final) == want
    assert rows(again) == want
    owner = reports.product_statistics_owner_sql(spark, sf001)
    assert rows(final.drop("last_day")) == rows(owner)
    days = EpochLog(spark, table).read("days", incremental.TABLE_SCHEMA).groupBy("name", "day").count()
    assert days.where("count > 1").count() == 0


def test_half_written_run_is_ignored(spark, sf0001):
    products, lines, orders = read_tables(spark, sf0001, "shop_products", "order_lines", "shop_orders")
    table = tempfile.mkdtemp(prefix="incr-") + "/stats"
    incremental.run_incremental(spark, products, lines, orders, table, max_days=40)
    # a stopped run: only its latest day was written, and no commit marker
    late = incremental.day_batch(products, lines, orders).orderBy(F.desc("day")).limit(1)
    incremental.merge_days(spark.createDataFrame([], incremental.TABLE_SCHEMA), late).write.parquet(
        f"{table}/epoch={1:012d}/attempt=stopped/days")
    final = incremental.run_incremental(spark, products, lines, orders, table)
    assert rows(final) == duck(sf0001, incremental.INCREMENTAL_PRODUCT_STATISTICS_SQL)[1]
