"""Order lifecycle: replaying pay, pickup and deliver events through the
escrow state machine, and the reports built on the verdicts.

The state machine is a straight line (CREATED and unpaid, paid, picked up,
delivered), so it needs no per-event loop.  In (ts, event_id) order, the
accepted events of an order are fixed by three positions: the first pay that
passes its stateless checks, the first well-addressed pickup after it, and the
first deliver after that which passes its checks and whose courier is not the
zero address.  Each event's verdict follows from where it sits relative to
those three positions.  The whole replay is one shuffle on ``order_id``: the
join to the orders and the per-order windows share that partitioning, and the
groups are single orders, which stay small however much data there is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emporium.functions.expressions import (
    ZERO_WALLET,
    address_key,
    amount_due,
    is_valid_address,
    json_value,
    positive_long,
    revert_reason,
    utc_date,
    wallet_digits,
    whole_seconds_between,
)
from emporium.operators.quantiles import lower_quantile
from emporium.sources.tables import read_table, read_tables

ACTIONS = ("pay", "pickup", "deliver")
EVENT_COLUMNS = (
    "event_id", "ts", "received_at", "action", "order_id_json", "actor_address",
    "has_keys", "has_passphrase", "credentials_ok",
)


# ------------------------------------------------------------ staging -------

def first_copies(events: DataFrame) -> DataFrame:
    """One row per event_id, from its earliest received copy, with ``copies``."""
    return events.groupBy("event_id").agg(
        F.min_by(F.struct(*[c for c in EVENT_COLUMNS if c != "event_id"]), "received_at").alias("e"),
        F.count("*").alias("copies"),
    ).select("event_id", "e.*", "copies")


def parsed_order_id(order_id_json: Column) -> Column:
    return positive_long(json_value(F.trim(order_id_json)))


def clean_events_frame(events: DataFrame) -> DataFrame:
    """Staging form of the event log: first copy, parsed id, normalised wallet."""
    e = first_copies(events)
    oid = parsed_order_id(F.col("order_id_json"))
    digits = wallet_digits("actor_address")
    return e.select(
        "event_id", "ts", "received_at", "action",
        F.when(F.col("order_id_json").isNull(), "missing").when(oid.isNotNull(), "ok").otherwise("invalid")
        .alias("id_state"),
        oid.alias("order_id"),
        F.when(digits.isNotNull(), F.concat(F.lit("0x"), digits)).alias("actor"),
        digits.isNotNull().alias("actor_valid"),
        "has_keys", "has_passphrase", "credentials_ok", "copies",
    )


# ------------------------------------------------------------- replay -------

def _key_checks() -> Column:
    return (
        F.when(~F.coalesce(F.col("has_keys"), F.lit(False)), "Missing keys.")
        .when(~F.coalesce(F.col("has_passphrase"), F.lit(False)), "Missing passphrase.")
        .when(~F.coalesce(F.col("credentials_ok"), F.lit(False)), "Invalid credentials.")
    )


def _is_customer() -> Column:
    return F.coalesce(address_key("actor_address") == address_key("customer_address"), F.lit(False))


def validate_order_events(events: DataFrame, orders: DataFrame, *keep: str) -> DataFrame:
    """The checks of each event that need no order state; ``keep`` names columns of the order to carry along.

    Adds ``order_id`` (the parsed JSON id), ``jkey`` (the order id, or minus
    the event id when there is none, so that events without a usable id
    spread over all partitions instead of meeting in the NULL key's),
    ``id_error`` ('Unknown action.', 'Missing order id.' or 'Invalid order
    id.' for a non-integer, unknown or not yet created order), ``keys_error``,
    ``address_error``, ``is_customer`` and ``zero_actor``.
    """
    e = events.withColumn("order_id", parsed_order_id(F.col("order_id_json")))
    e = e.withColumn("jkey", F.coalesce(F.col("order_id"), -F.col("event_id")))
    o = orders.select(F.col("id").alias("jkey"), F.col("timestamp").alias("created_at"), "customer_address", *keep)
    j = e.join(o, "jkey", "left")
    known_action = F.col("action").isin(*ACTIONS)
    valid = (
        known_action & F.col("order_id").isNotNull() & F.col("created_at").isNotNull()
        & (F.col("created_at") <= F.col("ts"))
    )
    id_error = (
        F.when(~known_action, "Unknown action.")
        .when(F.col("order_id_json").isNull(), "Missing order id.")
        .when(~valid, "Invalid order id.")
    )
    address_error = (
        F.when(F.col("actor_address").isNull() | (F.col("actor_address") == ""), "Missing address.")
        .when(~is_valid_address("actor_address"), "Invalid address.")
    )
    return j.select(
        "*", id_error.alias("id_error"), _key_checks().alias("keys_error"), address_error.alias("address_error"),
        _is_customer().alias("is_customer"),
        F.coalesce(address_key("actor_address") == ZERO_WALLET, F.lit(False)).alias("zero_actor"),
    )


def replay_events(events: DataFrame, orders: DataFrame, *keep: str) -> DataFrame:
    """event_id, order_id, action, accepted, message, ts, actor_address, and the columns ``keep`` of the order.

    ``events`` may hold redelivered copies; each event_id gets one verdict.
    Events apply per order in (ts, event_id) order from CREATED, unpaid and
    without courier, whatever the stored status says.  One join and one
    partitioning: the per-order windows reuse the partitioning of the join
    in ``validate_order_events``.
    """
    j = validate_order_events(first_copies(events), orders, *keep)
    a = F.col("action")
    early = F.col("id_error")
    pay_fail = F.coalesce("keys_error", F.when(~F.col("is_customer"), "Insufficient funds."))
    address_fail = F.col("address_error")
    deliver_fail = F.coalesce("keys_error", F.when(~F.col("is_customer"), "Invalid customer account."))
    pos = F.struct("ts", "event_id")
    w = Window.partitionBy("jkey")

    staged = (
        j.withColumn("early", early)
        .withColumn("pos", pos)
        .withColumn("pay_fail", F.when(a == "pay", pay_fail))
        .withColumn("address_fail", F.when(a == "pickup", address_fail))
        .withColumn("deliver_fail", F.when(a == "deliver", deliver_fail))
        .withColumn(
            "paid_pos",
            F.min(F.when(F.col("early").isNull() & (a == "pay") & F.col("pay_fail").isNull(), F.col("pos"))).over(w),
        )
        .withColumn(
            "pickup",
            F.min(
                F.when(
                    F.col("early").isNull() & (a == "pickup") & F.col("address_fail").isNull()
                    & (F.col("pos") > F.col("paid_pos")),
                    F.struct(F.col("pos").alias("p"), F.col("actor_address").alias("actor")),
                )
            ).over(w),
        )
        .withColumn("pickup_pos", F.col("pickup.p"))
        .withColumn("zero_courier", address_key(F.col("pickup.actor")) == ZERO_WALLET)
        .withColumn(
            "deliver_pos",
            F.min(
                F.when(
                    F.col("early").isNull() & (a == "deliver") & F.col("deliver_fail").isNull()
                    & (F.col("pos") > F.col("pickup_pos")) & ~F.col("zero_courier"),
                    F.col("pos"),
                )
            ).over(w),
        )
    )
    p = F.col("pos")
    created = F.col("pickup_pos").isNull() | (p <= F.col("pickup_pos"))
    pending = (p > F.col("pickup_pos")) & (F.col("deliver_pos").isNull() | (p <= F.col("deliver_pos")))
    stateful = (
        F.when(a == "pay", F.coalesce("pay_fail", F.when(p != F.col("paid_pos"), "Transfer already complete.")))
        .when(
            a == "pickup",
            F.when(~created, "Invalid order id.").otherwise(
                F.coalesce(
                    "address_fail",
                    F.when(F.col("pickup_pos").isNull() | (p != F.col("pickup_pos")), "Transfer not complete."),
                )
            ),
        )
        .otherwise(
            F.when(~F.coalesce(pending, F.lit(False)), "Invalid order id.").otherwise(
                F.coalesce(
                    "deliver_fail",
                    F.when(F.col("zero_courier"), "Delivery not complete."),
                    F.when(F.col("deliver_pos").isNull() | (p != F.col("deliver_pos")), "Invalid order id."),
                )
            )
        )
    )
    message = F.coalesce(F.col("early"), stateful)
    return staged.select(
        "event_id", "order_id", "action", message.isNull().alias("accepted"), message.alias("message"), "ts",
        "actor_address", *keep,
    )


def order_outcomes(verdicts: DataFrame) -> DataFrame:
    """order_id, paid_at, picked_at, courier_address, delivered_at from accepted events."""
    acc = verdicts.where(F.col("accepted"))
    return acc.groupBy("order_id").agg(
        F.min(F.when(F.col("action") == "pay", F.col("ts"))).alias("paid_at"),
        F.min(F.when(F.col("action") == "pickup", F.col("ts"))).alias("picked_at"),
        F.min_by(F.when(F.col("action") == "pickup", F.col("actor_address")),
                 F.when(F.col("action") == "pickup", F.col("ts"))).alias("courier_address"),
        F.min(F.when(F.col("action") == "deliver", F.col("ts"))).alias("delivered_at"),
    )


def _verdicts(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    events, orders = read_tables(spark, tables_dir, "order_events", "shop_orders")
    return replay_events(events, orders), orders


# --------------------------------------------------------------- jobs -------

def order_events_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    (events,) = read_tables(spark, tables_dir, "order_events")
    return clean_events_frame(events)


def order_event_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One verdict per event_id."""
    verdicts, _ = _verdicts(spark, tables_dir)
    return verdicts.select("event_id", "order_id", "action", "accepted", "message")


def write_verdicts(verdicts: DataFrame, path: str) -> None:
    verdicts.write.parquet(path)


def updated_orders(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The order table after replay: status, paid, courier_address, ended."""
    j = orders.join(outcomes.withColumnRenamed("order_id", "id"), "id", "left")
    status = (
        F.when(F.col("delivered_at").isNotNull(), "COMPLETE")
        .when(F.col("picked_at").isNotNull(), "PENDING")
        .otherwise("CREATED")
    )
    return j.select(
        "id", "price", status.alias("status"), "timestamp", "email", "customer_address",
        F.col("paid_at").isNotNull().alias("paid"), "courier_address",
        F.col("delivered_at").isNotNull().alias("ended"),
    )


def order_status_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, orders = _verdicts(spark, tables_dir)
    return updated_orders(orders, order_outcomes(verdicts))


def write_order_snapshot(updated: DataFrame, path: str) -> None:
    """Write the replayed orders as a new snapshot; ``path`` must be a new folder."""
    updated.write.mode("errorifexists").parquet(path)


def settle_orders(delivered: DataFrame) -> DataFrame:
    """Payout split of the escrow: the courier gets 20% of the paid amount, then
    the owner gets 80% of what is left, and the rest stays in the contract."""
    paid = amount_due("price")
    courier = F.floor(F.col("paid_amount") * 20 / 100).cast("long")
    owner = F.floor((F.col("paid_amount") - F.col("courier_share")) * 80 / 100).cast("long")
    return (
        delivered.withColumn("paid_amount", paid)
        .withColumn("courier_share", courier)
        .withColumn("owner_share", owner)
        .withColumn("retained", F.col("paid_amount") - F.col("courier_share") - F.col("owner_share"))
    )


def delivery_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, orders = _verdicts(spark, tables_dir)
    delivered = order_outcomes(verdicts).where(F.col("delivered_at").isNotNull()).join(
        orders.select(F.col("id").alias("order_id"), "price"), "order_id"
    )
    return settle_orders(delivered).select(
        "order_id", "paid_amount", "courier_share", "owner_share", "retained", "courier_address", "delivered_at"
    )


def _delivered_with_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, orders = _verdicts(spark, tables_dir)
    return order_outcomes(verdicts).where(F.col("delivered_at").isNotNull()).join(
        orders.select(F.col("id").alias("order_id"), F.col("timestamp").alias("created_at")), "order_id"
    )


def delivery_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _delivered_with_times(spark, tables_dir)
    return d.select(
        "order_id",
        whole_seconds_between("created_at", "paid_at").alias("pay_s"),
        whole_seconds_between("paid_at", "picked_at").alias("pickup_s"),
        whole_seconds_between("picked_at", "delivered_at").alias("deliver_s"),
        whole_seconds_between("created_at", "delivered_at").alias("total_s"),
    )


def courier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups, deliveries and exact lower-median and worst delivery time per courier."""
    verdicts, _ = _verdicts(spark, tables_dir)
    outcomes = order_outcomes(verdicts).where(F.col("picked_at").isNotNull())
    courier = F.lower(F.regexp_replace("courier_address", r"^0x", ""))
    secs = whole_seconds_between("picked_at", "delivered_at")
    return _courier_stats(outcomes.withColumn("courier", courier).withColumn("s", secs))


def _courier_stats(o: DataFrame) -> DataFrame:
    counts = o.groupBy("courier").agg(
        F.count("*").alias("pickups"), F.count("delivered_at").alias("delivered"), F.max("s").alias("max_deliver_s")
    )
    # lower median: the value at position ceil(n/2) of the ascending delivery times
    median = lower_quantile(o, ["courier"], "s", 0.5, "median_deliver_s")
    return counts.join(median, "courier", "left").select(
        "courier", "pickups", "delivered", "median_deliver_s", "max_deliver_s"
    )


def order_funnel_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, orders = _verdicts(spark, tables_dir)
    j = orders.select(F.col("id").alias("order_id"), utc_date("timestamp").alias("day")).join(
        order_outcomes(verdicts), "order_id", "left"
    )
    return j.groupBy("day").agg(
        F.count("*").alias("created"),
        F.count("paid_at").alias("paid"),
        F.count("picked_at").alias("picked_up"),
        F.count("delivered_at").alias("delivered"),
    )


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CREATED, PENDING and COMPLETE periods of each order as a type-2 history."""
    verdicts, orders = _verdicts(spark, tables_dir)
    j = orders.select(F.col("id").alias("order_id"), F.col("timestamp").alias("created_at")).join(
        order_outcomes(verdicts), "order_id", "left"
    )
    periods = F.array(
        F.struct(F.lit("CREATED").alias("status"), F.col("created_at").alias("valid_from"),
                 F.col("picked_at").alias("valid_to"), F.col("paid_at").alias("paid_at")),
        F.when(F.col("picked_at").isNotNull(), F.struct(
            F.lit("PENDING").alias("status"), F.col("picked_at").alias("valid_from"),
            F.col("delivered_at").alias("valid_to"), F.lit(None).cast("timestamp").alias("paid_at"))),
        F.when(F.col("delivered_at").isNotNull(), F.struct(
            F.lit("COMPLETE").alias("status"), F.col("delivered_at").alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"), F.lit(None).cast("timestamp").alias("paid_at"))),
    )
    return (
        j.select("order_id", F.explode(F.filter(periods, lambda x: x.isNotNull())).alias("p"))
        .select("order_id", "p.status", "p.valid_from", "p.valid_to", F.col("p.valid_to").isNull().alias("is_current"),
                "p.paid_at")
    )


def stale_unpaid_orders(spark: SparkSession, tables_dir: str, as_of: str | None = None) -> DataFrame:
    """Orders at least seven days old at ``as_of`` without an accepted pay by then.

    ``as_of`` defaults to the latest event time in the log.
    """
    events, orders = read_tables(spark, tables_dir, "order_events", "shop_orders")
    verdicts = replay_events(events, orders)
    moment = F.lit(as_of).cast("timestamp") if as_of is not None else events.agg(F.max("ts")).scalar()
    base = orders
    paid = verdicts.where(F.col("accepted") & (F.col("action") == "pay")).select("order_id", F.col("ts").alias("paid_ts"))
    cand = base.where(F.col("timestamp") <= moment - F.expr("INTERVAL 7 DAYS"))
    paid_by = cand.select(F.col("id").alias("order_id"), moment.alias("m")).join(paid, "order_id").where(
        F.col("paid_ts") <= F.col("m")
    ).select("order_id")
    return cand.join(paid_by.withColumnRenamed("order_id", "id"), "id", "left_anti").select(
        F.col("id").alias("order_id"), "email", "price",
        F.floor((F.unix_micros(moment) - F.unix_micros("timestamp")) / 86_400_000_000).cast("int").alias("age_days"),
    )


def verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    verdicts, _ = _verdicts(spark, tables_dir)
    return verdicts.groupBy(utc_date("ts").alias("day"), "action", "message").agg(
        F.count("*").alias("events"), F.countDistinct("order_id").alias("orders")
    )


def late_event_audit(spark: SparkSession, tables_dir: str, threshold_seconds: int = 3600) -> DataFrame:
    """Events, late events, worst delay and redelivered events per (UTC day, action)."""
    (events,) = read_tables(spark, tables_dir, "order_events")
    e = first_copies(events)
    delay = F.unix_micros("received_at") - F.unix_micros("ts")
    return e.groupBy(utc_date("ts").alias("day"), "action").agg(
        F.count("*").alias("events"),
        F.count_if(delay > threshold_seconds * 1_000_000).alias("late"),
        F.floor(F.max(delay) / 1_000_000).cast("long").alias("max_delay_s"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
    )


def approx_delivery_time_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of order-to-delivery seconds per delivery week."""
    d = _delivered_with_times(spark, tables_dir)
    t = whole_seconds_between("created_at", "delivered_at").cast("double")
    day = utc_date("delivered_at")
    week = F.date_sub(day, F.pmod(F.dayofweek(day) + 5, 7).cast("int"))
    q = F.percentile_approx(t, [0.5, 0.9, 0.99], accuracy)
    return d.groupBy(week.alias("week")).agg(F.count("*").alias("deliveries"), q.alias("q")).select(
        "week", "deliveries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


ORDER_EVENTS_CLEAN_SQL = r"""
WITH f AS (
  SELECT event_id, arg_min(struct_pack(ts := ts, received_at := received_at, action := action,
                                       order_id_json := order_id_json, actor_address := actor_address,
                                       has_keys := has_keys, has_passphrase := has_passphrase,
                                       credentials_ok := credentials_ok), received_at) AS e,
         COUNT(*) AS copies
  FROM order_events GROUP BY event_id
), p AS (
  SELECT event_id, e.*, copies,
         CASE WHEN json_valid(trim(e.order_id_json)) AND json_type(trim(e.order_id_json)) IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(trim(e.order_id_json) AS HUGEINT) BETWEEN 1 AND 9223372036854775807
              THEN CAST(trim(e.order_id_json) AS BIGINT) END AS oid,
         CASE WHEN regexp_matches(e.actor_address, '^(0x)?[0-9a-fA-F]{40}$')
              THEN '0x' || lower(regexp_replace(e.actor_address, '^0x', '')) END AS actor
  FROM f
)
SELECT event_id, ts, received_at, action,
       CASE WHEN order_id_json IS NULL THEN 'missing' WHEN oid IS NOT NULL THEN 'ok' ELSE 'invalid' END AS id_state,
       oid AS order_id, actor, actor IS NOT NULL AS actor_valid, has_keys, has_passphrase, credentials_ok, copies
FROM p
"""

LATE_EVENT_AUDIT_SQL = """
WITH f AS (
  SELECT event_id, MIN(received_at) AS received_at, arg_min(ts, received_at) AS ts,
         arg_min(action, received_at) AS action, COUNT(*) AS copies
  FROM order_events GROUP BY event_id
)
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, action, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE epoch_us(received_at) - epoch_us(ts) > 3600000000) AS late,
       CAST(floor(MAX(epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_s,
       COUNT(*) FILTER (WHERE copies > 1) AS redelivered
FROM f GROUP BY 1, 2
"""


def order_status_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose stored status differs from the status the event log gives
    them, for reconciling the order table with the escrow's history."""
    verdicts, orders = _verdicts(spark, tables_dir)
    updated = updated_orders(orders, order_outcomes(verdicts))
    stored = orders.select("id", F.col("status").alias("stored_status"))
    return updated.join(stored, "id").where(~F.col("stored_status").eqNullSafe(F.col("status"))).select(
        F.col("id").alias("order_id"), "stored_status", F.col("status").alias("replayed_status"), "paid",
        "courier_address",
    )


def courier_payouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per courier wallet: delivered orders and the escrow payout totals."""
    payouts = delivery_payouts(spark, tables_dir)
    courier = F.lower(F.regexp_replace("courier_address", r"^0x", ""))
    return payouts.groupBy(courier.alias("courier")).agg(
        F.count("*").alias("deliveries"),
        F.sum("paid_amount").alias("paid_total"),
        F.sum("courier_share").alias("courier_total"),
        F.sum("owner_share").alias("owner_total"),
        F.sum("retained").alias("retained_total"),
    )


def revert_reason_summary(errors: DataFrame) -> DataFrame:
    """Why escrow calls failed: from logged errors (logged_at, action, order_id,
    error), the reason after the first ``revert `` per (action, reason) with its
    count, distinct orders and first and last time.  Trailing white space is cut;
    errors without a reason are counted under NULL."""
    reason = F.regexp_replace(revert_reason("error"), r"\s+\z", "")
    return errors.withColumn("reason", reason).groupBy("action", "reason").agg(
        F.count("*").alias("errors"), F.countDistinct("order_id").alias("orders"),
        F.min("logged_at").alias("first_logged"), F.max("logged_at").alias("last_logged"),
    )


def revert_reason_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reasons of the logged escrow errors, with how often and when they came up."""
    return revert_reason_summary(read_table(spark, tables_dir, "escrow_errors"))


# the replay as SQL: events ranked per order among those with a usable id, the
# three positions (first valid pay, pickup after it, deliver after that) found
# with filtered window minimums, and each verdict read off from them
REPLAY_SQL = r"""
WITH g AS (
  SELECT event_id, arg_min(struct_pack(ts := ts, action := action, order_id_json := order_id_json,
                                       actor_address := actor_address, has_keys := has_keys,
                                       has_passphrase := has_passphrase, credentials_ok := credentials_ok),
                           received_at) AS e
  FROM order_events GROUP BY event_id
), f AS (
  SELECT event_id, e.* FROM g
), p AS (
  SELECT f.*,
         CASE WHEN json_valid(trim(order_id_json)) AND json_type(trim(order_id_json)) IN ('BIGINT', 'UBIGINT')
              AND TRY_CAST(trim(order_id_json) AS HUGEINT) BETWEEN 1 AND 9223372036854775807
              THEN CAST(trim(order_id_json) AS BIGINT) END AS order_id
  FROM f
), c AS (
  SELECT p.*, o.customer_address,
         CASE WHEN p.action NOT IN ('pay', 'pickup', 'deliver') THEN 'Unknown action.'
              WHEN p.order_id_json IS NULL THEN 'Missing order id.'
              WHEN p.order_id IS NULL OR o.timestamp IS NULL OR o.timestamp > p.ts THEN 'Invalid order id.' END AS early,
         CASE WHEN NOT COALESCE(p.has_keys, false) THEN 'Missing keys.'
              WHEN NOT COALESCE(p.has_passphrase, false) THEN 'Missing passphrase.'
              WHEN NOT COALESCE(p.credentials_ok, false) THEN 'Invalid credentials.' END AS keys_error,
         COALESCE(lower(regexp_replace(p.actor_address, '^0[xX]', ''))
                  = lower(regexp_replace(o.customer_address, '^0[xX]', '')), false) AS is_customer,
         CASE WHEN p.actor_address IS NULL OR p.actor_address = '' THEN 'Missing address.'
              WHEN NOT COALESCE(regexp_matches(p.actor_address, '^(0x)?[0-9a-fA-F]{40}$'), false)
              THEN 'Invalid address.' END AS address_error
  FROM p LEFT JOIN shop_orders o ON o.id = p.order_id
), d AS (
  SELECT c.*,
         CASE WHEN action = 'pay' THEN COALESCE(keys_error, CASE WHEN NOT is_customer THEN 'Insufficient funds.' END) END
           AS pay_fail,
         CASE WHEN action = 'deliver'
              THEN COALESCE(keys_error, CASE WHEN NOT is_customer THEN 'Invalid customer account.' END) END AS deliver_fail,
         CASE WHEN early IS NULL
              THEN ROW_NUMBER() OVER (PARTITION BY early IS NULL, order_id ORDER BY ts, event_id) END AS k
  FROM c
), s1 AS (
  SELECT d.*, MIN(k) FILTER (WHERE action = 'pay' AND pay_fail IS NULL) OVER (PARTITION BY order_id) AS paid_k FROM d
), s2 AS (
  SELECT s1.*,
         MIN(k) FILTER (WHERE action = 'pickup' AND address_error IS NULL AND k > paid_k)
           OVER (PARTITION BY order_id) AS pickup_k,
         arg_min(actor_address, k) FILTER (WHERE action = 'pickup' AND address_error IS NULL AND k > paid_k)
           OVER (PARTITION BY order_id) AS courier
  FROM s1
), s3 AS (
  SELECT s2.*, COALESCE(lower(regexp_replace(courier, '^0[xX]', '')) = repeat('0', 40), false) AS zero FROM s2
), s4 AS (
  SELECT s3.*,
         MIN(k) FILTER (WHERE action = 'deliver' AND deliver_fail IS NULL AND k > pickup_k AND NOT zero)
           OVER (PARTITION BY order_id) AS deliver_k
  FROM s3
), v AS (
  SELECT event_id, order_id, action, ts, actor_address,
         COALESCE(early, CASE action
           WHEN 'pay' THEN COALESCE(pay_fail, CASE WHEN k <> paid_k THEN 'Transfer already complete.' END)
           WHEN 'pickup' THEN CASE WHEN pickup_k IS NOT NULL AND k > pickup_k THEN 'Invalid order id.'
                                   ELSE COALESCE(address_error, CASE WHEN pickup_k IS NULL OR k <> pickup_k
                                                                     THEN 'Transfer not complete.' END) END
           ELSE CASE WHEN NOT COALESCE(pickup_k IS NOT NULL AND k > pickup_k AND (deliver_k IS NULL OR k <= deliver_k),
                                       false) THEN 'Invalid order id.'
                     ELSE COALESCE(deliver_fail, CASE WHEN zero THEN 'Delivery not complete.' END,
                                   CASE WHEN deliver_k IS NULL OR k <> deliver_k THEN 'Invalid order id.' END) END
         END) AS message
  FROM s4
)
SELECT event_id, order_id, action, message IS NULL AS accepted, message, ts, actor_address FROM v
"""

OUTCOMES_SQL = f"""
verdicts AS ({REPLAY_SQL}),
outcomes AS (
  SELECT order_id, MIN(ts) FILTER (WHERE action = 'pay') AS paid_at,
         MIN(ts) FILTER (WHERE action = 'pickup') AS picked_at,
         arg_min(actor_address, ts) FILTER (WHERE action = 'pickup') AS courier_address,
         MIN(ts) FILTER (WHERE action = 'deliver') AS delivered_at
  FROM verdicts WHERE accepted GROUP BY order_id
)"""

ORDER_EVENT_REPLAY_SQL = f"""
WITH verdicts AS ({REPLAY_SQL})
SELECT event_id, order_id, action, accepted, message FROM verdicts
"""

ORDER_STATUS_UPDATE_SQL = f"""
WITH {OUTCOMES_SQL}
SELECT o.id, o.price,
       CASE WHEN delivered_at IS NOT NULL THEN 'COMPLETE' WHEN picked_at IS NOT NULL THEN 'PENDING' ELSE 'CREATED' END
         AS status,
       o.timestamp, o.email, o.customer_address, paid_at IS NOT NULL AS paid, courier_address,
       delivered_at IS NOT NULL AS ended
FROM shop_orders o LEFT JOIN outcomes ON outcomes.order_id = o.id
"""

DELIVERY_PAYOUTS_SQL = f"""
WITH {OUTCOMES_SQL},
d AS (
  SELECT x.order_id, CAST(ceil(o.price) AS BIGINT) AS paid_amount, x.courier_address, x.delivered_at
  FROM outcomes x JOIN shop_orders o ON o.id = x.order_id WHERE x.delivered_at IS NOT NULL
), s AS (SELECT d.*, paid_amount * 20 // 100 AS courier_share FROM d)
SELECT order_id, paid_amount, courier_share, (paid_amount - courier_share) * 80 // 100 AS owner_share,
       paid_amount - courier_share - (paid_amount - courier_share) * 80 // 100 AS retained,
       courier_address, delivered_at
FROM s
"""

ORDER_FUNNEL_DAILY_SQL = f"""
WITH {OUTCOMES_SQL}
SELECT CAST(o.timestamp AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS created, COUNT(paid_at) AS paid,
       COUNT(picked_at) AS picked_up, COUNT(delivered_at) AS delivered
FROM shop_orders o LEFT JOIN outcomes ON outcomes.order_id = o.id
GROUP BY 1
"""

VERDICT_SUMMARY_SQL = f"""
WITH verdicts AS ({REPLAY_SQL})
SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, action, message, COUNT(*) AS events,
       COUNT(DISTINCT order_id) AS orders
FROM verdicts GROUP BY 1, 2, 3
"""

DELIVERY_DURATIONS_SQL = f"""
WITH {OUTCOMES_SQL}
SELECT x.order_id,
       CAST(floor((epoch_us(paid_at) - epoch_us(o.timestamp)) / 1000000) AS BIGINT) AS pay_s,
       CAST(floor((epoch_us(picked_at) - epoch_us(paid_at)) / 1000000) AS BIGINT) AS pickup_s,
       CAST(floor((epoch_us(delivered_at) - epoch_us(picked_at)) / 1000000) AS BIGINT) AS deliver_s,
       CAST(floor((epoch_us(delivered_at) - epoch_us(o.timestamp)) / 1000000) AS BIGINT) AS total_s
FROM outcomes x JOIN shop_orders o ON o.id = x.order_id WHERE x.delivered_at IS NOT NULL
"""

STALE_UNPAID_ORDERS_SQL = f"""
WITH verdicts AS ({REPLAY_SQL}),
m AS (SELECT MAX(ts) AS as_of FROM order_events)
SELECT o.id AS order_id, o.email, o.price,
       CAST(floor((epoch_us(m.as_of) - epoch_us(o.timestamp)) / 86400000000) AS INTEGER) AS age_days
FROM shop_orders o, m
WHERE o.timestamp <= m.as_of - INTERVAL 7 DAY
  AND NOT EXISTS (SELECT 1 FROM verdicts v WHERE v.order_id = o.id AND v.accepted AND v.action = 'pay'
                  AND v.ts <= m.as_of)
"""

COURIER_PERFORMANCE_SQL = f"""
WITH {OUTCOMES_SQL},
c AS (
  SELECT lower(regexp_replace(courier_address, '^0x', '')) AS courier, delivered_at,
         CAST(floor((epoch_us(delivered_at) - epoch_us(picked_at)) / 1000000) AS BIGINT) AS s
  FROM outcomes WHERE picked_at IS NOT NULL
)
SELECT courier, COUNT(*) AS pickups, COUNT(delivered_at) AS delivered,
       CAST(quantile_disc(s, 0.5) AS BIGINT) AS median_deliver_s, MAX(s) AS max_deliver_s
FROM c GROUP BY courier
"""

ORDER_STATUS_DRIFT_SQL = f"""
WITH {OUTCOMES_SQL},
u AS (
  SELECT o.id AS order_id, o.status AS stored_status,
         CASE WHEN delivered_at IS NOT NULL THEN 'COMPLETE' WHEN picked_at IS NOT NULL THEN 'PENDING'
              ELSE 'CREATED' END AS replayed_status,
         paid_at IS NOT NULL AS paid, courier_address
  FROM shop_orders o LEFT JOIN outcomes ON outcomes.order_id = o.id
)
SELECT * FROM u WHERE stored_status IS DISTINCT FROM replayed_status
"""

COURIER_PAYOUTS_SQL = f"""
WITH p AS ({DELIVERY_PAYOUTS_SQL})
SELECT lower(regexp_replace(courier_address, '^0x', '')) AS courier, COUNT(*) AS deliveries,
       CAST(SUM(paid_amount) AS BIGINT) AS paid_total, CAST(SUM(courier_share) AS BIGINT) AS courier_total,
       CAST(SUM(owner_share) AS BIGINT) AS owner_total, CAST(SUM(retained) AS BIGINT) AS retained_total
FROM p GROUP BY 1
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH {OUTCOMES_SQL},
j AS (SELECT o.id AS order_id, o.timestamp AS created_at, x.* EXCLUDE (order_id)
      FROM shop_orders o LEFT JOIN outcomes x ON x.order_id = o.id)
SELECT order_id, 'CREATED' AS status, created_at AS valid_from, picked_at AS valid_to, picked_at IS NULL AS is_current,
       paid_at FROM j
UNION ALL
SELECT order_id, 'PENDING', picked_at, delivered_at, delivered_at IS NULL, CAST(NULL AS TIMESTAMPTZ)
FROM j WHERE picked_at IS NOT NULL
UNION ALL
SELECT order_id, 'COMPLETE', delivered_at, CAST(NULL AS TIMESTAMPTZ), true, CAST(NULL AS TIMESTAMPTZ)
FROM j WHERE delivered_at IS NOT NULL
"""
