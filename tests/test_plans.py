"""Plan shape of the batch jobs: no Python in the hot path, no cartesian
products, filters and column pruning reaching the scans, no needless shuffles."""

import tempfile
import uuid

import pytest
from emporium.plans import accounts, catalog, quality, reports
from emporium.sources.buckets import store_orders_in_buckets
from emporium.sources.tables import read_tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_are_pruned(spark, sf0001):
    plan = _plan(reports.product_statistics_report(spark, sf0001))
    assert "ReadSchema: struct<id:bigint,status:string>" in plan or "status:string" in plan
    assert "customer_address" not in plan and "email" not in plan


def test_constraint_check_reads_each_table_once_without_joins(spark, sf0001):
    plan = _plan(quality.constraint_check(spark, sf0001))
    assert plan.count("FileScan parquet") == 6
    assert "Join" not in plan


def test_bucketed_orders_join_without_exchange(spark, sf001):
    orders, lines, products = read_tables(spark, sf001, "shop_orders", "order_lines", "shop_products")
    stored = store_orders_in_buckets(orders, lines, tempfile.mkdtemp(prefix="buckets-"), 4, prefix=f"t{uuid.uuid4().hex[:8]}_")
    assert [df.count() for df in stored] == [orders.count(), lines.count()]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        def shuffles_by_order(orders, lines):
            plan = _plan(reports.units_per_product(lines, orders))
            assert "SortMergeJoin" in plan
            return plan.count("hashpartitioning(order_id")

        assert shuffles_by_order(orders, lines) == 2
        assert shuffles_by_order(*stored) == 0
        first, again = (reports.product_statistics(products, l, o, keep_unknown=True) for o, l in ((orders, lines), stored))
        assert sorted(first.collect(), key=repr) == sorted(again.collect(), key=repr)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_tables_of_an_import_share_its_verdicts(spark, sf0001):
    out = catalog.load_catalog(*read_tables(spark, sf0001, "catalog_uploads", "shop_products", "shop_categories", "product_categories"))
    for table in ("verdicts", "dated_products", "added_categories", "added_links"):
        assert "arity_ok" not in _plan(out[table]), table
