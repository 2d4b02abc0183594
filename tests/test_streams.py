"""Streaming jobs: final results equal their batch counterparts, also when the
input arrives in several files and the query is stopped and restarted."""

import datetime as dt
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from emporium.plans import accounts, lifecycle, reports
from emporium.sources.tables import SCHEMAS, read_tables, stream_table
from emporium.streaming import jobs
from helpers import rows


def _late_free_replay(spark, tables, delay_hours=48):
    events, shop_orders = read_tables(spark, tables, "order_events", "shop_orders")
    first = lifecycle.first_copies(events)
    late = (F.unix_micros("received_at") - F.unix_micros("ts")) > delay_hours * 3600 * 1_000_000
    on_time = events.join(first.where(~late).select("event_id"), "event_id", "left_semi")
    judged = lifecycle.replay_events(on_time, shop_orders).select("event_id", "order_id", "action", "accepted",
                                                                  "message")
    late_rows = first.where(late).select(
        "event_id", lifecycle.parsed_order_id(F.col("order_id_json")).alias("order_id"), "action",
        F.lit(False).alias("accepted"), F.lit("Late event.").alias("message"),
    )
    return judged.unionByName(late_rows)


def test_event_stream_equals_batch_replay(spark, sf001):
    assert rows(jobs.order_events_stream(spark, sf001)) == rows(_late_free_replay(spark, sf001))


def _split_by_received(spark, tables, name, parts, time_col="received_at"):
    """Copy a table into ``parts`` files cut by arrival time, to feed a stream."""
    df = read_tables(spark, tables, name)[0].withColumnRenamed(time_col, "__t")
    folder = tempfile.mkdtemp(prefix=f"{name}-")
    cuts = df.select(F.percentile_approx(F.unix_micros("__t"), [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None] + cuts + [None]
    paths = []
    for i in range(parts):
        c = F.lit(True)
        if bounds[i] is not None:
            c = c & (F.unix_micros("__t") > bounds[i])
        if bounds[i + 1] is not None:
            c = c & (F.unix_micros("__t") <= bounds[i + 1])
        p = f"{folder}/staging/part{i}"
        df.where(c).withColumnRenamed("__t", time_col).coalesce(1).write.parquet(p)
        paths.append(p)
    return folder, paths


def test_event_stream_survives_restarts(spark, sf0001):
    import shutil

    folder, parts = _split_by_received(spark, sf0001, "order_events", 3)
    src = f"{folder}/source"
    sink, cp = f"{folder}/sink", f"{folder}/cp"
    (shop_orders,) = read_tables(spark, sf0001, "shop_orders")
    for i, p in enumerate(parts):
        shutil.copytree(p, f"{src}/batch{i}")
        events = stream_table(spark, f"{src}/*", "order_events", max_files_per_trigger=1)
        jobs.order_events_verdict_stream(events, shop_orders, sink, cp).trigger(availableNow=True).start() \
            .awaitTermination()
    got = jobs.latest_verdicts(spark.read.schema(jobs.VERDICT_SCHEMA).parquet(sink))
    assert rows(got) == rows(_late_free_replay(spark, sf0001))


def test_state_of_past_events_is_dropped():
    import json

    import pandas as pd

    class State:  # stands in for Spark's group state
        exists, hasTimedOut, held, watermark = False, False, None, 0

        get = property(lambda self: self.held)

        def update(self, held):
            self.exists, self.held = True, held

        def getCurrentWatermarkMs(self):
            return self.watermark

        def setTimeoutTimestamp(self, at):
            pass

    def arrivals(ids, at):
        return pd.DataFrame({"event_id": ids, "order_id": 1, "action": "pay", "ts_us": at, "received_us": at, "keys": None, "customer": True, "address": None, "zero": False})

    state, judge = State(), jobs._lifecycle(1_000_000)
    first = pd.concat(judge((1,), iter([arrivals(range(500), 5_000_000)]), state))
    assert first.accepted.tolist() == [True] + [False] * 499
    assert len(json.loads(state.held[0])["pending"]) == 500
    state.watermark, state.hasTimedOut = 60_000, True
    assert list(judge((1,), iter([]), state)) == []
    assert len(state.held[0]) < 120
    state.hasTimedOut = False
    late = arrivals([0], 5_000_000).assign(received_us=61_000_000)
    (copy,) = judge((1,), iter([late]), state)
    assert copy.message.tolist() == ["Late event."] and copy.rev[0] < 0
    (again,) = judge((1,), iter([arrivals([900], 62_000_000)]), state)
    assert again.message.tolist() == ["Transfer already complete."]


def test_dedup_stream_passes_first_copies(spark, sf001):
    (events,) = read_tables(spark, sf001, "order_events")
    want = lifecycle.first_copies(events).drop("copies").select(*[c.split()[0] for c in SCHEMAS["order_events"].split(", ")])
    assert rows(jobs.stream_event_dedup(spark, sf001)) == rows(want)


def test_hourly_requests_stream(spark, sf001):
    import json

    (reqs,) = read_tables(spark, sf001, "order_requests")
    want = {}
    for r in reqs.collect():
        h = r.ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        w = want.setdefault(h, [0, set(), 0])
        w[0] += 1
        w[1].add(r.email.strip().lower())
        try:
            body = json.loads(r.payload)
        except ValueError:
            body = None
        items = body.get("requests") if isinstance(body, dict) else None
        if isinstance(items, list):
            for it in items:
                q = it.get("quantity") if isinstance(it, dict) else None
                if isinstance(q, int) and not isinstance(q, bool) and 1 <= q <= 2147483647:
                    w[2] += q
    got = {r.window_start.replace(tzinfo=None): (r.requests, r.buyers, r.units)
           for r in jobs.stream_order_requests_hourly(spark, sf001).collect()}
    assert got == {h: (w[0], len(w[1]), w[2]) for h, w in want.items()}


def test_access_denials_stream(spark, sf001):
    audit = accounts._access(spark, sf001).where(F.col("http_status").isin(401, 403))
    from emporium.functions.expressions import utc_floor

    want = audit.groupBy(utc_floor("ts", 300).alias("window_start"), "route", "http_status").agg(
        F.count("*").alias("requests"), F.countDistinct(F.lower("email")).alias("users")
    )
    assert rows(jobs.stream_access_denials(spark, sf001)) == rows(want)


def test_access_denials_do_not_depend_on_file_order(spark, sf0001):
    import shutil

    from emporium.streaming.epochs import EpochLog

    folder, parts = _split_by_received(spark, sf0001, "access_log", 3, time_col="ts")
    users, auth = read_tables(spark, sf0001, "users", "auth_requests")
    revoked = accounts.revocation_windows(users, auth)
    log = EpochLog(spark, f"{folder}/log")
    for i, p in enumerate(reversed(parts)):
        shutil.copytree(p, f"{folder}/source/batch{i}")
        log_rows = stream_table(spark, f"{folder}/source/*", "access_log", max_files_per_trigger=1)
        jobs.access_denials_stream(log_rows, revoked, log).option("checkpointLocation", f"{folder}/cp").trigger(
            availableNow=True).start().awaitTermination()
    denied = accounts._access(spark, sf0001).where(F.col("http_status").isin(401, 403)).count()
    assert jobs.denial_counts(log).agg(F.sum("requests")).first()[0] == denied > 0


def test_events_within_one_millisecond_keep_their_order(spark):
    t0 = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    customer, courier = "0x" + "ab" * 20, "0x" + "cd" * 20  # made-up wallets for the test
    shop_orders = spark.createDataFrame(
        [(1, Decimal(10), "CREATED", t0 - dt.timedelta(days=1), "a@b.cc", customer)], SCHEMAS["shop_orders"])
    paid, picked = t0 + dt.timedelta(microseconds=100), t0 + dt.timedelta(microseconds=400)
    folder = tempfile.mkdtemp(prefix="events-")
    spark.createDataFrame([
        (1, picked, picked, "pickup", "1", courier, True, True, True),
        (2, paid, paid, "pay", "1", customer, True, True, True),
        (3, paid, paid, "pay", None, customer, True, True, True),
    ], SCHEMAS["order_events"]).write.parquet(f"{folder}/in")
    jobs.order_events_verdict_stream(
        stream_table(spark, f"{folder}/in", "order_events"), shop_orders, f"{folder}/out", f"{folder}/cp"
    ).trigger(availableNow=True).start().awaitTermination()
    got = jobs.latest_verdicts(spark.read.schema(jobs.VERDICT_SCHEMA).parquet(f"{folder}/out")).collect()
    assert {r.event_id: r.message for r in got} == {1: None, 2: None, 3: "Missing order id."}


def test_many_orders_share_few_states(spark):
    t0 = dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc)
    customer = "0x" + "ab" * 20  # made-up wallet for the test
    shop_orders = spark.createDataFrame([(k, Decimal(10), "CREATED", t0, "a@b.cc", customer) for k in range(1, 700)], SCHEMAS["shop_orders"])
    at = t0 + dt.timedelta(hours=1)
    folder = tempfile.mkdtemp(prefix="events-")
    paid = [(2 * k + c, at, at, "pay", str(k), customer, True, True, True) for k in range(1, 700) for c in (0, 1)]
    spark.createDataFrame(paid, SCHEMAS["order_events"]).coalesce(1).write.parquet(f"{folder}/in")
    query = jobs.order_events_verdict_stream(
        stream_table(spark, f"{folder}/in", "order_events"), shop_orders, f"{folder}/out", f"{folder}/cp"
    ).trigger(availableNow=True).start()
    query.awaitTermination()
    got = jobs.latest_verdicts(spark.read.schema(jobs.VERDICT_SCHEMA).parquet(f"{folder}/out")).collect()
    assert {r.event_id: r.message for r in got} == {2 * k + c: "Transfer already complete." if c else None for k in range(1, 700) for c in (0, 1)}
    assert max(p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress if p["stateOperators"]) == 3


def test_product_statistics_stream(spark, sf001):
    want = reports.product_statistics_owner_sql(spark, sf001)
    assert rows(jobs.stream_product_statistics(spark, sf001)) == rows(want)


def test_catalog_stream_matches_batch(spark, sf001):
    from emporium.plans import catalog

    assert rows(jobs.catalog_import_stream(spark, sf001)) == rows(catalog.catalog_import(spark, sf001))


def test_catalog_stream_survives_restarts(spark, sf001):
    import shutil

    from emporium.plans import catalog
    from emporium.streaming.epochs import EpochLog

    folder, parts = _split_by_received(spark, sf001, "catalog_uploads", 3, time_col="uploaded_at")
    products, cats, bridge = read_tables(spark, sf001, "shop_products", "shop_categories", "product_categories")
    log = EpochLog(spark, f"{folder}/log")
    for i, p in enumerate(parts):
        shutil.copytree(p, f"{folder}/source/batch{i}")
        uploads = stream_table(spark, f"{folder}/source/*", "catalog_uploads", max_files_per_trigger=1)
        jobs.catalog_intake_stream(uploads, products, cats, bridge, log).option(
            "checkpointLocation", f"{folder}/cp").trigger(availableNow=True).start().awaitTermination()
    got = log.read("verdicts", jobs.CATALOG_VERDICTS)
    assert rows(got) == rows(catalog.catalog_import(spark, sf001))
    added = log.read("added_products", SCHEMAS["shop_products"])
    assert added.select("id").distinct().count() == added.count() == got.agg(F.sum("products_added")).first()[0]
