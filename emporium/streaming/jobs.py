"""Structured Streaming versions of the shop's jobs.

Every job reads its table as a file stream, keeps its progress in a
checkpoint folder, and writes to a sink that tolerates restarts: Spark's file
sink (exactly-once through its commit log) or ``foreachBatch`` outputs
committed per epoch (``emporium.streaming.epochs``).  Each ``*_stream``
function starts the query; the ``(spark, tables_dir)`` jobs run it over
everything currently in the source (``availableNow``) and return the final
result table.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from emporium.functions.expressions import customer_key, positive_int, utc_floor
from emporium.plans.accounts import judge_access, revocation_windows
from emporium.plans.catalog import load_catalog
from emporium.plans.lifecycle import validate_order_events
from emporium.plans.orders import PLACED_VERDICTS, largest_ids, place_new_requests
from emporium.session import new_folder
from emporium.sources.tables import SCHEMAS, read_tables, stream_path, stream_table
from emporium.streaming.epochs import EpochLog


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ------------------------------------------------------------ dedup ---------

DEDUP_STATE = "ids ARRAY<LONG>, first_ms ARRAY<LONG>"
EVENT_FIELDS = [c.split()[0] for c in SCHEMAS["order_events"].split(", ")]


def _first_copies_in_bucket(horizon_ms: int):
    """Per hash bucket of event ids: pass each unseen event's earliest copy
    and remember its id until ``horizon`` after its first arrival."""

    def fn(key, pdfs, state):
        seen = dict(zip(state.get[0], state.get[1])) if state.exists else {}
        wm = state.getCurrentWatermarkMs()
        if not state.hasTimedOut:
            rows = pd.concat(list(pdfs), ignore_index=True)
            rows = rows.sort_values(["received_at", "event_id"], kind="stable")
            fresh = rows[~rows["event_id"].isin(list(seen))].drop_duplicates("event_id", keep="first")
            if len(fresh):
                ms = fresh["received_at"].astype("int64") // 1_000_000
                seen.update(zip(fresh["event_id"].astype("int64").tolist(), ms.astype("int64").tolist()))
                yield fresh[EVENT_FIELDS]
        seen = {i: t for i, t in seen.items() if t + horizon_ms >= wm}
        if seen:
            state.update((list(seen), list(seen.values())))
            state.setTimeoutTimestamp(max(min(seen.values()) + horizon_ms, wm + 1))
        elif state.exists:
            state.remove()

    return fn


def event_dedup_stream(events: DataFrame, sink: str, checkpoint: str, horizon: str = "7 days",
                       buckets: int = 256):
    """Pass each event_id once: its earliest copy, remembered for ``horizon``.

    State is kept per hash bucket of event ids, so one call deduplicates a
    whole slice of a micro-batch at once instead of one event at a time.
    """
    horizon_ms = int(pd.Timedelta(horizon).total_seconds() * 1000)
    out = (
        events.withWatermark("received_at", horizon)
        .withColumn("bucket", F.pmod(F.xxhash64("event_id"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandasWithState(
            _first_copies_in_bucket(horizon_ms), SCHEMAS["order_events"], DEDUP_STATE, "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return out.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)


def stream_event_dedup(spark: SparkSession, tables_dir: str, horizon: str = "7 days") -> DataFrame:
    sink, cp = new_folder(spark, "event_dedup/out"), new_folder(spark, "event_dedup/cp")
    events = stream_table(spark, stream_path(tables_dir, "order_events"), "order_events")
    event_dedup_stream(events, sink, cp, horizon).trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(SCHEMAS["order_events"]).parquet(sink)


# ----------------------------------------------------- event lifecycle ------

VERDICT_SCHEMA = "event_id LONG, order_id LONG, action STRING, accepted BOOLEAN, message STRING, rev LONG"
LIFECYCLE_STATE = "blob STRING"


def _apply(st: dict, e: dict) -> str | None:
    """Apply one event to an order's state; return its message (None = accepted)."""
    a = e["action"]
    if a == "pay":
        m = e["keys"] or (None if e["customer"] else "Insufficient funds.")
        if m is None and st["paid"]:
            m = "Transfer already complete."
        if m is None:
            st["paid"] = True
        return m
    if a == "pickup":
        if st["status"] != "CREATED":
            return "Invalid order id."
        m = e["address"] or (None if st["paid"] else "Transfer not complete.")
        if m is None:
            st["status"], st["zero"] = "PENDING", bool(e["zero"])
        return m
    if st["status"] != "PENDING":
        return "Invalid order id."
    m = e["keys"] or (None if e["customer"] else "Invalid customer account.")
    if m is None and st["zero"]:
        m = "Delivery not complete."
    if m is None:
        st["status"] = "COMPLETE"
    return m


def _replay(order: dict, pending: list[dict], arrived: list[dict], wm_us: int, delay_us: int) -> tuple[list[dict], list[tuple]]:
    """Bring one order's state up to date with its pending and arrived events; (what stays pending, new verdicts)."""
    seen = {e["event_id"] for e in pending}
    out = []
    for r in arrived:
        if r["event_id"] in seen:
            continue
        if r["received_us"] - r["ts_us"] > delay_us or r["ts_us"] < wm_us:
            # a later copy of an event that was on time is late, too, and must not replace its verdict
            out.append((r["event_id"], r["order_id"], r["action"], False, "Late event.", -r["received_us"]))
            continue
        seen.add(r["event_id"])
        pending.append({
            "event_id": r["event_id"], "order_id": r["order_id"], "ts_us": r["ts_us"], "action": r["action"],
            "keys": r["keys"], "customer": bool(r["customer"]), "address": r["address"], "zero": bool(r["zero"]),
        })
    pending.sort(key=lambda e: (e["ts_us"], e["event_id"]))
    trial = dict(order["fold"])
    for e in pending:
        m = _apply(trial, e)
        if e.get("said") != [m]:
            e["said"] = [m]
            order["rev"] += 1
            out.append((e["event_id"], e["order_id"], e["action"], m is None, m, order["rev"]))
        if e["ts_us"] < wm_us:
            order["fold"] = dict(trial)
    return [e for e in pending if e["ts_us"] >= wm_us], out


def _lifecycle(delay_us: int):
    """Per group of orders: replay the events of each order on its own state."""

    def fn(key, pdfs, state):
        s = json.loads(state.get[0]) if state.exists else {"pending": [], "orders": {}}
        wm = state.getCurrentWatermarkMs()
        events = {}  # by order: (pending, arrived)
        for e in s["pending"]:
            events.setdefault(e["order_id"], ([], []))[0].append(e)
        if not state.hasTimedOut:
            rows = pd.concat(list(pdfs), ignore_index=True).sort_values(["received_us", "event_id"], kind="stable")
            for r in rows.to_dict("records"):
                events.setdefault(r["order_id"], ([], []))[1].append(r)
        s["pending"], out = [], []
        for oid, (pending, arrived) in events.items():
            order = s["orders"].setdefault(str(oid), {"fold": {"paid": False, "status": "CREATED", "zero": False}, "rev": 0})
            keep, said = _replay(order, pending, arrived, wm * 1000, delay_us)
            s["pending"] += keep
            out += said
        state.update((json.dumps(s),))
        if s["pending"]:
            state.setTimeoutTimestamp(max(min(e["ts_us"] for e in s["pending"]) // 1000 + 1, wm + 1))
        if out:
            yield pd.DataFrame(out, columns=["event_id", "order_id", "action", "accepted", "message", "rev"])

    return fn


def _stage_events(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Stateless parts of each event's checks, computed in Spark."""
    checked = validate_order_events(events, orders)
    return checked.select(
        "event_id", "order_id", "action", "received_at",
        F.unix_micros("ts").alias("ts_us"), F.unix_micros("received_at").alias("received_us"),
        F.col("id_error").alias("pre"), F.col("keys_error").alias("keys"), F.col("is_customer").alias("customer"),
        F.col("address_error").alias("address"), F.col("zero_actor").alias("zero"),
    )


def order_events_verdict_stream(events: DataFrame, orders: DataFrame, sink: str, checkpoint: str,
                                delay: str = "48 hours", together: int = 256):
    """Per-order state machine over the event stream.

    The states of ``together`` consecutive order ids are stored and handled as
    one group, since a call for every single order costs more than its events.
    Orders placed at about the same time see their events at about the same
    time, so a batch touches few groups, and no group grows with the table.

    Events buffer per order until the watermark (latest arrival minus
    ``delay``) passes them, and verdicts are recomputed for buffered events
    as earlier ones arrive; the sink keeps every revision and the newest
    revision of an event is its verdict.  Events that arrive more than
    ``delay`` after they happened get 'Late event.' and change nothing, and so
    do events older than the watermark, which a source in order of arrival
    never has otherwise.  Once the watermark has passed an order's events, its
    state is three values (paid, status, whether the courier's wallet is zero);
    ids of past events are not kept, as any further copy of them is late.

    Events that name no usable order need no state: each copy gets its verdict
    at once, and the earliest copy has the newest revision.
    """
    delay_us = int(pd.Timedelta(delay).total_seconds() * 1_000_000)
    staged = _stage_events(events, orders).withWatermark("received_at", delay)
    first = F.col("order_id") - F.pmod("order_id", F.lit(together))
    replayed = staged.where(F.col("pre").isNull()).withColumn("first_id", first).groupBy("first_id").applyInPandasWithState(
        _lifecycle(delay_us), VERDICT_SCHEMA, LIFECYCLE_STATE, "append", GroupStateTimeout.EventTimeTimeout
    )
    late = F.col("received_us") - F.col("ts_us") > delay_us
    refused = staged.where(F.col("pre").isNotNull()).select(
        "event_id", "order_id", "action", F.lit(False).alias("accepted"),
        F.when(late, "Late event.").otherwise(F.col("pre")).alias("message"), (-F.col("received_us")).alias("rev"),
    )
    return replayed.unionByName(refused).writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)


def latest_verdicts(revisions: DataFrame) -> DataFrame:
    return revisions.groupBy("event_id").agg(
        F.max_by(F.struct("order_id", "action", "accepted", "message"), "rev").alias("v")
    ).select("event_id", "v.*")


def order_events_stream(spark: SparkSession, tables_dir: str, delay: str = "48 hours") -> DataFrame:
    sink, cp = new_folder(spark, "order_events/out"), new_folder(spark, "order_events/cp")
    (orders,) = read_tables(spark, tables_dir, "shop_orders")
    events = stream_table(spark, stream_path(tables_dir, "order_events"), "order_events")
    order_events_verdict_stream(events, orders, sink, cp, delay).trigger(availableNow=True).start().awaitTermination()
    return latest_verdicts(spark.read.schema(VERDICT_SCHEMA).parquet(sink))


# ------------------------------------------------------ windowed counts -----

def _item_quantity(item: F.Column) -> F.Column:
    return F.coalesce(positive_int(F.try_variant_get(item, "$.quantity", "variant")), F.lit(0))


def _request_units() -> F.Column:
    """Sum of valid quantities in a payload's ``requests`` list (0 otherwise)."""
    items = F.try_variant_get(F.try_parse_json("payload"), "$.requests", "array<variant>")
    total = F.aggregate(items, F.lit(0).cast("long"), lambda acc, x: acc + _item_quantity(x))
    return F.coalesce(total, F.lit(0).cast("long"))


def _publish_updates(log: EpochLog):
    """foreachBatch handler storing each epoch's updated rows with the epoch."""

    def publish(batch: DataFrame, epoch: int) -> None:
        log.write(epoch, {"updates": batch.withColumn("epoch", F.lit(epoch).cast("long"))})

    return publish


def _latest_rows(log: EpochLog, keys: list[str], schema: str) -> DataFrame:
    """Newest version of every key among the committed epochs."""
    updates = log.read("updates", schema + ", epoch LONG")
    values = [c.split()[0] for c in schema.split(", ") if c.split()[0] not in keys]
    return updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "epoch").alias("v")).select(*keys, "v.*")


BUYER_HOURS = "window_start TIMESTAMP, buyer STRING, requests BIGINT, units BIGINT"


def hourly_requests_stream(requests: DataFrame, log: EpochLog, delay: str = "7 days"):
    """Requests and units per (clock hour, buyer), updated as rows arrive;
    rows more than ``delay`` behind the newest are dropped.  Each state row is
    one buyer's hour, so no state grows with the traffic of a whole hour."""
    per_buyer = (
        requests.withWatermark("ts", delay)
        .groupBy(F.window("ts", "1 hour").alias("w"), customer_key("email").alias("buyer"))
        .agg(F.count("*").alias("requests"), F.sum(_request_units()).cast("long").alias("units"))
        .select(F.col("w.start").alias("window_start"), "buyer", "requests", "units")
    )
    return per_buyer.writeStream.outputMode("update").foreachBatch(_publish_updates(log))


def hourly_totals(log: EpochLog) -> DataFrame:
    """window_start, requests, buyers, units from the committed updates."""
    latest = _latest_rows(log, ["window_start", "buyer"], BUYER_HOURS)
    return latest.groupBy("window_start").agg(
        F.sum("requests").cast("long").alias("requests"), F.count("buyer").alias("buyers"),
        F.sum("units").cast("long").alias("units"),
    )


def stream_order_requests_hourly(spark: SparkSession, tables_dir: str, delay: str = "7 days") -> DataFrame:
    log = EpochLog(spark, new_folder(spark, "requests_hourly/out"))
    requests = stream_table(spark, stream_path(tables_dir, "order_requests"), "order_requests")
    _run(hourly_requests_stream(requests, log, delay), new_folder(spark, "requests_hourly/cp"))
    return hourly_totals(log)


DENIED_REQUESTS = "window_start TIMESTAMP, route STRING, http_status INT, request_id BIGINT, user STRING"


def access_denials_stream(log_rows: DataFrame, revoked: DataFrame, out: EpochLog):
    """Append the 401 and 403 answers of each micro-batch with their five-minute window.

    Rows are judged one by one, so none is too late; repeated log rows of a
    request are told apart when ``denial_counts`` counts.
    """

    def publish(batch: DataFrame, epoch: int) -> None:
        denied = judge_access(batch, revoked).where(F.col("http_status").isin(401, 403))
        out.write(epoch, {"denied": denied.select(
            utc_floor("ts", 300).alias("window_start"), "route", "http_status", "request_id",
            F.lower("email").alias("user"),
        )})

    return log_rows.writeStream.foreachBatch(publish)


def denial_counts(out: EpochLog) -> DataFrame:
    """window_start, route, http_status, requests, users over the committed micro-batches."""
    once = out.read("denied", DENIED_REQUESTS).groupBy("window_start", "route", "http_status", "request_id").agg(
        F.max("user").alias("user")
    )
    return once.groupBy("window_start", "route", "http_status").agg(
        F.count("*").alias("requests"), F.countDistinct("user").alias("users")
    )


def stream_access_denials(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, auth = read_tables(spark, tables_dir, "users", "auth_requests")
    out = EpochLog(spark, new_folder(spark, "access_denials/out"))
    revoked = revocation_windows(users, auth).checkpoint()  # the same for every micro-batch
    log_rows = stream_table(spark, stream_path(tables_dir, "access_log"), "access_log")
    _run(access_denials_stream(log_rows, revoked, out), new_folder(spark, "access_denials/cp"))
    return denial_counts(out)


# ------------------------------------------------- product statistics -------

def product_statistics_stream(lines: DataFrame, orders: DataFrame, products: DataFrame, log: EpochLog):
    o = orders.select(F.col("id").alias("order_id"), "status")
    p = products.select(F.col("id").alias("product_id"), "name")
    totals = lines.join(o, "order_id").join(p, "product_id").groupBy("name").agg(
        F.sum(F.when(F.col("status") == "COMPLETE", F.col("quantity")).otherwise(0)).cast("long").alias("sold"),
        F.sum(F.when(F.col("status").isin("CREATED", "PENDING"), F.col("quantity")).otherwise(0))
        .cast("long").alias("waiting"),
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        log.write(epoch, {"stats": batch})

    return totals.writeStream.outputMode("complete").foreachBatch(publish)


def stream_product_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders, products = read_tables(spark, tables_dir, "shop_orders", "shop_products")
    log = EpochLog(spark, new_folder(spark, "product_statistics/out"))
    lines = stream_table(spark, stream_path(tables_dir, "order_lines"), "order_lines")
    _run(product_statistics_stream(lines, orders, products, log), new_folder(spark, "product_statistics/cp"))
    latest = log.committed()
    if not latest:
        return spark.createDataFrame([], "name STRING, sold BIGINT, waiting BIGINT")
    return spark.read.parquet(f"{latest[-1]}/stats").where(F.col("sold") + F.col("waiting") > 0)


# ------------------------------------------------------------ intake --------

def order_intake_stream(requests: DataFrame, products: DataFrame, orders: DataFrame, lines: DataFrame,
                        log: EpochLog):
    """Judge each micro-batch of requests against the stored orders plus those
    created by committed batches; a request id already judged is skipped."""

    def handle(batch: DataFrame, epoch: int) -> None:
        place_new_requests(batch, products, orders, lines, log, epoch)

    return requests.writeStream.foreachBatch(handle)


def order_placement_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, orders, lines = read_tables(spark, tables_dir, "shop_products", "shop_orders", "order_lines")
    top_order, top_line = largest_ids(spark, orders, lines)
    log = EpochLog(spark, new_folder(spark, "order_intake/out"))
    requests = stream_table(spark, stream_path(tables_dir, "order_requests"), "order_requests")
    _run(order_intake_stream(requests, products, top_order, top_line, log), new_folder(spark, "order_intake/cp"))
    return log.read("verdicts", PLACED_VERDICTS)


CATALOG_VERDICTS = "upload_id LONG, accepted BOOLEAN, message STRING, products_added INT"


def catalog_intake_stream(uploads: DataFrame, products: DataFrame, categories: DataFrame, bridge: DataFrame,
                          log: EpochLog):
    """Import each micro-batch of uploads against the stored catalog plus the
    rows loaded by committed batches."""

    def handle(batch: DataFrame, epoch: int) -> None:
        if log.committed_attempt(epoch) is not None:
            return
        judged = log.read("verdicts", CATALOG_VERDICTS).select("upload_id")
        fresh = batch.dropDuplicates(["upload_id"]).join(judged, "upload_id", "left_anti")
        out = load_catalog(
            fresh,
            products.unionByName(log.read("added_products", SCHEMAS["shop_products"])),
            categories.unionByName(log.read("added_categories", SCHEMAS["shop_categories"])),
            bridge.unionByName(log.read("added_links", SCHEMAS["product_categories"])),
        )
        log.write(epoch, {k: out[k] for k in ("verdicts", "added_products", "added_categories", "added_links")})

    return uploads.writeStream.foreachBatch(handle)


def catalog_import_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    products, categories, bridge = read_tables(
        spark, tables_dir, "shop_products", "shop_categories", "product_categories"
    )
    log = EpochLog(spark, new_folder(spark, "catalog_intake/out"))
    uploads = stream_table(spark, stream_path(tables_dir, "catalog_uploads"), "catalog_uploads")
    _run(catalog_intake_stream(uploads, products, categories, bridge, log), new_folder(spark, "catalog_intake/cp"))
    return log.read("verdicts", CATALOG_VERDICTS)

