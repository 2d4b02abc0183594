"""Reports written as one JSON document, and the join chains in both forms."""

import json
import tempfile

from pyspark.sql import functions as F

from emporium.plans import report_job, reports
from emporium.sources.sinks import latest_report, sink_append
from emporium.sources.tables import read_tables


def test_product_report_document_round_trip(spark, sf0001):
    out = tempfile.mkdtemp(prefix="report-")
    report_job.run(spark, "products", sf0001, out)
    doc = json.loads(latest_report(spark, out))
    want = [tuple(r) for r in reports.product_statistics_report(spark, sf0001).collect()]
    assert all("name" in x for x in doc["statistics"])
    got = [(x["name"], x["sold"], x["waiting"]) for x in doc["statistics"]]
    assert got == want
    names = [g[0] for g in got if g[0] is not None]
    assert names == sorted(names)


def test_category_report_keeps_rank_order(spark, sf0001):
    out = tempfile.mkdtemp(prefix="report-")
    first = report_job.run(spark, "categories", sf0001, out)
    second = report_job.run(spark, "categories", sf0001, out)
    assert first != second
    doc = json.loads(latest_report(spark, out))
    want = [r.name for r in reports.category_statistics_report(spark, sf0001).orderBy("rank").collect()]
    assert doc["statistics"] == want


def test_chains_give_the_report_sums(spark, sf001):
    products, lines, orders = read_tables(spark, sf001, "shop_products", "order_lines", "shop_orders")
    full = reports.product_order_lines(products, lines, orders, "full")
    sums = full.groupBy("name").agg(
        F.coalesce(F.sum(F.when(F.col("status") == "COMPLETE", F.col("quantity"))), F.lit(0)).alias("sold"))
    want = {r.name: r.sold for r in reports.product_statistics_report(spark, sf001).collect()}
    got = {r.name: r.sold for r in sums.collect() if r.name in want}
    assert got == want


def test_append_sink_round_trip(spark, sf0001):
    path = tempfile.mkdtemp(prefix="append-") + "/t"
    (lines,) = read_tables(spark, sf0001, "order_lines")
    sink_append(lines, path)
    sink_append(lines, path)
    assert spark.read.parquet(path).count() == 2 * lines.count()
