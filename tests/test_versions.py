"""Tables published together, and the jobs that publish them."""

import json
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

import models
from emporium.plans import history, refresh, reports
from emporium.session import _fs
from emporium.sources.tables import read_tables
from emporium.sources.versions import TableVersions
from helpers import rows


def test_readers_see_whole_versions_only(spark, tmp_path):
    versions = TableVersions(spark, str(tmp_path))
    assert versions.tables() == {}
    first = versions.draft()
    assert first.append("a", spark.range(3)).count() == 3
    first.replace("b", spark.range(2))
    assert versions.tables() == {}  # a run that stops here leaves nothing behind
    first.publish()
    late, second = versions.draft(), versions.draft()
    assert second.append("a", spark.range(5, 7).selectExpr("cast(id as int) id")).count() == 5
    second.append("b", spark.range(0))
    assert versions.read("a").count() == 3
    second.publish()
    assert sorted(r.id for r in versions.read("a").collect()) == [0, 1, 2, 5, 6]
    assert len(versions.tables()["a"]) == 2 and len(versions.tables()["b"]) == 1
    with pytest.raises(Exception, match="exists"):
        late.publish()
    fs, path = _fs(spark, f"{tmp_path}/versions/{2:012d}.json")
    out = fs.create(path, False)
    out.write(bytearray(b'{"a": ["cut sho'))  # a version file that was cut short on purpose
    out.close()
    assert versions.read("a").count() == 5
    third = versions.draft()
    third.replace("a", spark.range(1))
    third.publish()
    assert versions.read("a").count() == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_follows_the_sequential_model(spark, data_root, tmp_path, folder):
    names = [*refresh.STORED, *refresh.FEEDS]
    tables = dict(zip(names, read_tables(spark, f"{data_root}/{folder}", *names), strict=True))
    want = models.refreshed_statistics({k: [r.asDict() for r in t.collect()] for k, t in tables.items()})
    want = sorted(((name, *n) for name, n in want.items() if sum(n)), key=repr)
    versions = TableVersions(spark, str(tmp_path))
    stored, feeds = ({k: tables[k] for k in group} for group in (refresh.STORED, refresh.FEEDS))
    refresh.refresh_shop(versions, stored, feeds)
    assert rows(versions.read("product_statistics")) == want
    assert [(x["name"], x["sold"], x["waiting"]) for x in json.loads(versions.document("product_report"))["statistics"]] == sorted(want, key=lambda x: (x[0] is not None, x[0] or ""))
    before = {k: versions.read(k) for k in versions.tables() if not k.endswith("_report")}
    refresh.refresh_shop(versions, {}, feeds)  # the same logs again
    for name, table in before.items():
        assert rows(versions.read(name)) == rows(table), name


def test_refresh_in_two_runs_equals_one(spark, sf0001, tmp_path):
    names = [*refresh.STORED, *refresh.FEEDS]
    tables = dict(zip(names, read_tables(spark, sf0001, *names), strict=True))
    stored, feeds = ({k: tables[k] for k in group} for group in (refresh.STORED, refresh.FEEDS))
    times = {"catalog_uploads": "uploaded_at", "order_events": "received_at"}
    middle = feeds["auth_requests"].agg(F.percentile(F.unix_micros("ts"), 0.5)).first()[0]
    earlier = {k: t.where(F.unix_micros(times.get(k, "ts")) < middle) for k, t in feeds.items()}
    once, twice = (TableVersions(spark, f"{tmp_path}/{k}") for k in ("once", "twice"))
    refresh.refresh_shop(once, stored, feeds)
    refresh.refresh_shop(twice, stored, earlier)
    refresh.refresh_shop(twice, {}, feeds)
    for name in ("shop_products", "shop_categories", "users", "revocations", "product_statistics"):
        assert rows(twice.read(name)) == rows(once.read(name)), name
    assert rows(twice.read("account_verdicts")) == rows(once.read("account_verdicts"))


def test_corrections_follow_late_orders_and_statuses(spark, sf0001, tmp_path):
    products, lines, orders, events = read_tables(spark, sf0001, "shop_products", "order_lines", "shop_orders", "order_events")
    versions = TableVersions(spark, str(tmp_path))
    known = lines.join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi")

    def recount():
        units = reports.units_per_product(known, versions.read("shop_orders")).drop("has_line")
        return rows(units.where("sold + waiting > 0"))

    some = orders.where(F.col("id") % 3 != 0)
    assert history.correct_statistics(versions, products, lines, some, events.where(F.col("event_id") % 2 == 0)).count() > 0
    assert rows(versions.read("product_units").where("sold + waiting > 0")) == recount()
    history.correct_statistics(versions, products, lines, orders, events)  # late orders, further events
    assert rows(versions.read("product_units").where("sold + waiting > 0")) == recount()
    assert history.correct_statistics(versions, products, lines, orders, events).count() == 0
    assert versions.read("unit_changes").count() == 0


def test_escrow_holds_what_payouts_leave(spark, sf0001):
    from emporium.plans import lifecycle

    last = history.escrow_balance_daily(spark, sf0001).orderBy(F.desc("day")).first()
    retained = lifecycle.delivery_payouts(spark, sf0001).agg(F.sum("retained")).first()[0]
    open_orders = lifecycle.order_status_update(spark, sf0001).where("paid AND NOT ended")
    assert last.balance == retained + (open_orders.agg(F.sum(F.ceil("price"))).first()[0] or 0)


def test_overdrawn_escrow_fails(spark):
    moment = F.lit("2025-01-01").cast("timestamp")
    payout = spark.range(1).select(F.lit(True).alias("accepted"), F.lit("deliver").alias("action"), moment.alias("ts"), F.lit(10).cast("decimal(18,6)").alias("price"))
    with pytest.raises(Exception, match="escrow overdrawn on 2025-01-01"):
        history.escrow_balance(payout).collect()
    assert history.escrow_balance(payout.withColumn("ts", F.col("ts") + timedelta(days=1)).limit(0)).count() == 0
