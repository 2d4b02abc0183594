"""Order intake: request verdicts, prices, new ids and the order views."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F
from emporium.sources.tables import schema

T0 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)
ADDR = "0x" + "1f" * 20  # made-up wallet for the tests


def _requests(spark, payloads):
    """Order requests made up for the tests, some deliberately malformed."""
    rows = [(i + 1, T0 + dt.timedelta(minutes=i), "buyer@shop.cc", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, schema("order_requests"))


def _catalog(spark):
    return spark.createDataFrame(
        [(1, "Product0", Decimal("27.340000")), (2, "Product1", Decimal("41.440000"))], schema("shop_products")
    )


def _stored(spark):
    o = spark.createDataFrame([(100, Decimal("1.000000"), "CREATED", T0, "x@y.zz", ADDR)], schema("shop_orders"))
    lines = spark.createDataFrame([(500, 1, 1, 100)], schema("order_lines"))
    return o, lines


def body(items, **fields):
    return json.dumps({"requests": items, **fields})


def test_sessions_split_on_gaps(spark):
    # exactly 30 minutes stays in the session, 31 minutes starts a new one
    ts = [0, 30, 61, 61, 200]
    rows = [(i, T0 + dt.timedelta(minutes=m), " Buyer@Shop.cc ", "{}") for i, m in enumerate(ts)]
    reqs = spark.createDataFrame(rows, schema("order_requests"))
    from emporium.operators.sequence import carry_non_null
    from emporium.functions.expressions import customer_key, utc_date

    r = reqs.select(customer_key("email").alias("customer"), "ts", "request_id", utc_date("ts").alias("day"))
    r = carry_non_null(r, ["customer"], ["ts", "request_id"], "day", F.col("ts"), "prev")
    assert sorted((x.request_id, x.prev) for x in r.collect())[1][1] == T0.replace(tzinfo=None)
