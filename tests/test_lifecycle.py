"""Order lifecycle replay: against a sequential model, on a hand-written
lifecycle, and the payout arithmetic."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import models
from emporium.plans import lifecycle
from emporium.sources.tables import read_tables, schema

T0 = dt.datetime(2025, 3, 1, 12, 0, tzinfo=dt.timezone.utc)
# made-up wallets for the tests
CUSTOMER = "0x" + "ab" * 20
COURIER = "0x" + "cd" * 20


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_matches_sequential_model(spark, data_root, folder):
    events, orders = read_tables(spark, f"{data_root}/{folder}", "order_events", "shop_orders")
    want = models.replay([r.asDict() for r in events.collect()],
                         {r.id: (r.timestamp, r.customer_address) for r in orders.collect()})
    got = {r.event_id: (r.order_id, r.action, r.message)
           for r in lifecycle.replay_events(events, orders).collect()}
    assert got == want


def _event(i, action, oid, actor=CUSTOMER, keys=True, passphrase=True, creds=True, minutes=None):
    ts = T0 + dt.timedelta(minutes=minutes if minutes is not None else i)
    return (i, ts, ts, action, oid, actor, keys, passphrase, creds)


def test_lifecycle_of_one_order(spark):
    orders = spark.createDataFrame(
        [(1, Decimal("179.000000"), "CREATED", T0 - dt.timedelta(days=1), "a@b.cc", CUSTOMER)], schema("shop_orders")
    )
    steps = [
        ("pay", None, "Missing order id."),
        ("pay", "-1", "Invalid order id."),
        ("pay", '"x"', "Invalid order id."),
        ("pay", "10000000000", "Invalid order id."),
        ("pay", "1.0", "Invalid order id."),
        ("pickup", "1", "Missing address.", {"actor": None}),
        ("pickup", "1", "Invalid address.", {"actor": "0x12"}),
        ("pickup", "1", "Transfer not complete.", {"actor": COURIER}),
        ("deliver", "1", "Invalid order id."),
        ("pay", "1", "Missing keys.", {"keys": False}),
        ("pay", "1", "Missing passphrase.", {"passphrase": False}),
        ("pay", "1", "Invalid credentials.", {"creds": False}),
        ("pay", "1", "Insufficient funds.", {"actor": COURIER}),
        ("pay", "1", None),
        ("pay", "1", "Transfer already complete."),
        ("pickup", "1", None, {"actor": COURIER}),
        ("deliver", "1", "Invalid customer account.", {"actor": COURIER}),
        ("pickup", "1", "Invalid order id.", {"actor": COURIER}),
        ("deliver", "1", None, {"actor": CUSTOMER.upper().replace("0X", "")}),
        ("pickup", "1", "Invalid order id.", {"actor": COURIER}),
        ("refund", "1", "Unknown action."),
    ]
    rows = [_event(i, s[0], s[1], **(s[3] if len(s) > 3 else {})) for i, s in enumerate(steps)]
    events = spark.createDataFrame(rows, schema("order_events"))
    got = {r.event_id: r.message for r in lifecycle.replay_events(events, orders).collect()}
    assert got == {i: s[2] for i, s in enumerate(steps)}
    state = lifecycle.updated_orders(orders, lifecycle.order_outcomes(lifecycle.replay_events(events, orders)))
    r = state.first()
    assert (r.status, r.paid, r.courier_address, r.ended) == ("COMPLETE", True, COURIER, True)


def test_zero_courier_blocks_delivery(spark):
    orders = spark.createDataFrame(
        [(5, Decimal("10.000000"), "CREATED", T0 - dt.timedelta(days=1), "a@b.cc", CUSTOMER)], schema("shop_orders")
    )
    events = spark.createDataFrame([
        _event(1, "pay", "5"), _event(2, "pickup", "5", actor="0x" + "0" * 40), _event(3, "deliver", "5"),
    ], schema("order_events"))
    got = {r.event_id: r.message for r in lifecycle.replay_events(events, orders).collect()}
    assert got == {1: None, 2: None, 3: "Delivery not complete."}


def test_event_before_order_is_unknown(spark):
    orders = spark.createDataFrame(
        [(5, Decimal("10.000000"), "CREATED", T0 + dt.timedelta(days=1), "a@b.cc", CUSTOMER)], schema("shop_orders")
    )
    events = spark.createDataFrame([_event(1, "pay", "5")], schema("order_events"))
    assert lifecycle.replay_events(events, orders).first().message == "Invalid order id."


def test_redelivered_copy_counts_once(spark):
    orders = spark.createDataFrame(
        [(5, Decimal("10.000000"), "CREATED", T0 - dt.timedelta(days=1), "a@b.cc", CUSTOMER)], schema("shop_orders")
    )
    first = _event(1, "pay", "5")
    copy = first[:2] + (first[2] + dt.timedelta(hours=3),) + first[3:]
    events = spark.createDataFrame([first, copy], schema("order_events"))
    out = lifecycle.replay_events(events, orders).collect()
    assert [(r.event_id, r.accepted) for r in out] == [(1, True)]


@pytest.mark.parametrize("price, paid, courier, owner, kept", [
    ("179.00", 179, 35, 115, 29), ("386.20", 387, 77, 248, 62),
    ("742.06", 743, 148, 476, 119), ("789.90", 790, 158, 505, 127),
])
def test_payout_split(spark, price, paid, courier, owner, kept):
    df = spark.createDataFrame([(Decimal(price),)], "price decimal(18,6)")
    r = lifecycle.settle_orders(df).first()
    assert (r.paid_amount, r.courier_share, r.owner_share, r.retained) == (paid, courier, owner, kept)


def test_funnel_is_monotone(spark, sf001):
    for r in lifecycle.order_funnel_daily(spark, sf001).collect():
        assert r.created >= r.paid >= r.picked_up >= r.delivered


def test_status_history_periods_chain(spark, sf001):
    h = lifecycle.order_status_history(spark, sf001)
    assert h.where(F.col("is_current")).groupBy("order_id").count().where("count != 1").count() == 0
    assert h.where(F.col("valid_to") < F.col("valid_from")).count() == 0


def test_status_drift_lists_exactly_the_disagreements(spark, sf001):
    drift = {r.order_id: (r.stored_status, r.replayed_status)
             for r in lifecycle.order_status_drift(spark, sf001).collect()}
    updated = {r.id: r.status for r in lifecycle.order_status_update(spark, sf001).collect()}
    stored = {r.id: r.status for r in read_tables(spark, sf001, "shop_orders")[0].collect()}
    assert drift == {k: (stored[k], v) for k, v in updated.items() if stored[k] != v}


def test_courier_payouts_add_up(spark, sf001):
    per = lifecycle.courier_payouts(spark, sf001).collect()
    ledger = lifecycle.delivery_payouts(spark, sf001)
    assert sum(r.deliveries for r in per) == ledger.count()
    for r in per:
        assert r.courier_total + r.owner_total + r.retained_total == r.paid_total


def test_revert_reasons_are_counted_per_action(spark):
    from datetime import datetime

    from emporium.plans.lifecycle import revert_reason_summary

    day = datetime(2025, 1, 1)
    # Error texts made up for the test.
    rows = [(day, "pay", 1, "x: revert A revert B \n"), (day, "pay", 1, "y: revert A revert B"), (day, "pay", None, "no reason"), (day, "deliver", 2, None)]
    got = revert_reason_summary(spark.createDataFrame(rows, "logged_at timestamp, action string, order_id long, error string"))
    assert {tuple(r)[:4] for r in got.collect()} == {("pay", "A revert B", 2, 1), ("pay", None, 1, 0), ("deliver", None, 1, 1)}
