"""Table-changing jobs: written snapshots and logs, and reruns that add
nothing twice."""

import datetime
import tempfile

from pyspark.sql import functions as F

import models
from emporium.plans import accounts, catalog, lifecycle, quality
from emporium.sources.tables import read_tables, schema


def test_catalog_snapshot_then_rerun_adds_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="catalog-")
    catalog.write_catalog_snapshots(spark, sf001, out)
    uploads, products = read_tables(spark, sf001, "catalog_uploads", "shop_products")
    new_products = spark.read.parquet(f"{out}/shop_products")
    added = catalog.judge_uploads(uploads, products)[0].agg(F.sum("products_added")).first()[0]
    assert new_products.count() == products.count() + added
    assert new_products.select("id").distinct().count() == new_products.count()
    rerun = catalog.load_catalog(uploads, new_products, spark.read.parquet(f"{out}/shop_categories"),
                                 spark.read.parquet(f"{out}/product_categories"))
    assert rerun["added_products"].count() == 0


def test_account_snapshot_matches_sequential_model(spark, sf001):
    out = tempfile.mkdtemp(prefix="accounts-")
    accounts.write_account_snapshots(spark, sf001, out)
    users, reqs = read_tables(spark, sf001, "users", "auth_requests")
    live = {u["email"].lower(): dict(u) for u in (r.asDict() for r in users.collect())}
    for r in sorted((r.asDict() for r in reqs.collect()), key=lambda r: (r["ts"], r["request_id"])):
        verdict = models.accounts(
            [dict(v) for v in live.values()], [r]
        )[r["request_id"]]
        key = r["email"].lower() if r["email"] is not None else None
        if verdict["message"] is None and r["kind"].startswith("register"):
            live[key] = {"email": r["email"], "credential_digest": r["credential_digest"], "forename": r["forename"],
                         "surname": r["surname"], "role_name": r["kind"].split("_")[1]}
        elif verdict["message"] is None and r["kind"] == "delete":
            live.pop(key)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{out}/users").collect())
    want = sorted((u["email"], u["credential_digest"], u["forename"], u["surname"], u["role_name"])
                  for u in live.values())
    assert got == want


def test_order_snapshot_is_new_folder(spark, sf0001):
    out = tempfile.mkdtemp(prefix="orders-") + "/snap"
    lifecycle.write_order_snapshot(lifecycle.order_status_update(spark, sf0001), out)
    assert spark.read.parquet(out).count() == read_tables(spark, sf0001, "shop_orders")[0].count()


def test_table_snapshot_counts(spark, sf0001):
    got = {r.table: (r.rows, r.distinct_keys) for r in quality.shop_tables_snapshot(spark, sf0001).collect()}
    for name in quality.SNAPSHOT_TABLES:
        (df,) = read_tables(spark, sf0001, name)
        assert got[name] == (df.count(), df.select(df.columns[0]).distinct().count())


def test_row_rules_are_counted_while_writing(spark, odd):
    out = tempfile.mkdtemp(prefix="snapshot-")
    tables = dict(zip(quality.SNAPSHOT_TABLES, read_tables(spark, odd, *quality.SNAPSHOT_TABLES)))
    quality.snapshot_tables(tables, out)
    counted = {r.rule: r.violations for r in spark.read.parquet(f"{out}/row_rules").collect()}
    checked = {r.rule: r.violations for r in quality.constraint_check(spark, odd).collect()}
    assert len(counted) == 7 and counted == {rule: checked[rule] for rule in counted}


def test_every_kind_of_rule_finds_its_rows(spark):
    """Rows made up for the test, each breaking rules on purpose."""
    def table(name, *rows):
        return spark.createDataFrame(list(rows), schema(name))

    at = datetime.datetime(2025, 3, 1)
    got = {r.rule: r.violations for r in quality.constraint_violations(
        table("shop_products", (1, "Tea", None), (1, "TEA", None), (None, "x" * 257, None)),
        table("shop_categories", (1, "Hot")),
        table("product_categories", (1, 1, 1), (2, 9, 1), (3, None, 8)),
        table("shop_orders", (1, None, "LOST", at, "a@b.c", None), (2, None, None, at, "e" * 300, None)),
        table("order_lines", (1, 0, 1, 1), (2, None, 1, 7), (3, 5, 7, 7), (3, 5, None, None)),
        table("users", ("a@b.c", "d", "f", "s", "guest"), (None, "d", "f", "s", "owner")),
    ).collect()}
    assert {rule: n for rule, n in got.items() if n} == {
        "shop_products.id primary_key": 3, "shop_products.name unique_ci": 2, "shop_products.name max_256": 1,
        "product_categories.product_id references": 1, "product_categories.category_id references": 1,
        "shop_orders.status domain": 2, "shop_orders.email max_256": 1,
        "order_lines.id primary_key": 2, "order_lines.quantity positive": 2,
        "order_lines.product_id references": 1, "order_lines.order_id references": 2,
        "users.email primary_key": 1, "users.role_name domain": 1,
    }
    assert len(got) == 19


def test_fact_table_is_partitioned_by_day(spark, sf0001):
    import os

    from emporium.plans import reports

    out = tempfile.mkdtemp(prefix="facts-") + "/facts"
    facts = reports.order_line_facts(spark, sf0001)
    reports.write_order_line_facts(facts, out)
    days = [d for d in os.listdir(out) if d.startswith("order_day=")]
    assert len(days) == facts.select("order_day").distinct().count()
    back = spark.read.parquet(out)
    assert back.count() == facts.count()
    assert back.where("order_day = '2025-03-01'").count() == facts.where("order_day = '2025-03-01'").count()


def test_verdicts_written_as_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="verdicts-") + "/v"
    verdicts = lifecycle.order_event_replay(spark, sf0001)
    lifecycle.write_verdicts(verdicts, out)
    assert spark.read.parquet(out).count() == verdicts.count()
