"""All stored shop tables brought up to date together.

    python -m emporium.plans.refresh TABLES_DIR OUT_DIR

takes the stored tables and the logs of everything received (catalog uploads,
order requests, order events, account requests) from TABLES_DIR and publishes
the new tables, the verdicts and the owner's reports as one version under
OUT_DIR (see ``emporium.sources.versions``).  Later runs start from the tables
of the last version and apply only what has no verdict yet, so a log may be
given again, whole or longer.
"""

from __future__ import annotations

import sys
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.accounts import REGISTER_KINDS, account_timeline, deletions_frame, new_users, registrations_frame
from emporium.plans.catalog import load_catalog
from emporium.plans.lifecycle import order_outcomes, replay_events, updated_orders
from emporium.plans.orders import place_orders
from emporium.plans.reports import category_totals_full, product_report, product_statistics, rank_categories
from emporium.session import new_folder, work_root
from emporium.sources.sinks import category_report_document, product_report_document
from emporium.sources.tables import read_tables, schema
from emporium.sources.versions import Draft, TableVersions

STORED = ("shop_products", "shop_categories", "product_categories", "shop_orders", "order_lines", "users")
FEEDS = ("catalog_uploads", "order_requests", "order_events", "auth_requests")


def without_verdict(draft: Draft, feed: DataFrame, verdicts: str, key: str) -> DataFrame:
    """The rows of ``feed`` that no earlier run has judged, each key once."""
    fresh = feed.dropDuplicates([key])
    return fresh.join(draft.read(verdicts).select(key), key, "left_anti") if verdicts in draft.tables else fresh


def _ids(*columns: tuple[DataFrame, str]) -> DataFrame:
    """One row with the largest id in use anywhere."""
    return reduce(DataFrame.unionByName, [table.agg(F.max(name).alias("id")) for table, name in columns])


def refresh_catalog(draft: Draft, uploads: DataFrame) -> None:
    """Load the accepted uploads.  New product ids follow those of order lines and links, too, so that old lines never
    attach to new products."""
    products, bridge, lines = (draft.read(t) for t in ("shop_products", "product_categories", "order_lines"))
    used = _ids((products, "id"), (bridge, "product_id"), (lines, "product_id"))
    fresh = without_verdict(draft, uploads, "upload_verdicts", "upload_id")
    out = load_catalog(fresh, products.drop("added_at"), draft.read("shop_categories"), bridge, used)
    added = {"upload_verdicts": "verdicts", "shop_products": "dated_products", "shop_categories": "added_categories", "product_categories": "added_links"}
    for table, rows in added.items():
        draft.append(table, out[rows])


def refresh_orders(draft: Draft, orders: DataFrame, requests: DataFrame, events: DataFrame) -> None:
    """Place the new requests, then replay the whole event log over old and new orders."""
    lines = draft.read("order_lines")
    fresh = without_verdict(draft, requests, "request_verdicts", "request_id")
    placed = place_orders(fresh, draft.read("shop_products"), _ids((orders, "id"), (lines, "order_id")), _ids((lines, "id")), kept=True)
    draft.append("request_verdicts", placed["verdicts"])
    draft.append("order_lines", placed["lines"])
    every = orders.select(schema("shop_orders").names).unionByName(placed["orders"]).checkpoint()
    verdicts = draft.replace("event_verdicts", replay_events(events, every))
    draft.replace("shop_orders", updated_orders(every, order_outcomes(verdicts)))


def refresh_accounts(draft: Draft, users: DataFrame, requests: DataFrame) -> None:
    """Apply registrations and deletions; a registration also ends the open revocation of its email."""
    changes = requests.where(F.col("kind").isin("delete", *REGISTER_KINDS))
    timeline = account_timeline(users, without_verdict(draft, changes, "account_verdicts", "request_id")).checkpoint()
    registered, deleted = registrations_frame(timeline), deletions_frame(timeline)
    draft.append("account_verdicts", registered.drop("role_name").unionByName(deleted.drop("revoked_at", "expires_at")))
    draft.replace("users", new_users(users, timeline))
    windows = deleted.where("accepted").select("email", "revoked_at", "expires_at")
    if "revocations" in draft.tables:
        back = timeline.where(F.col("accepted") & (F.col("step") == "R")).select("key", F.col("ts").alias("back_at"))
        open_at = (F.lower("email") == F.col("key")) & (F.col("back_at") > F.col("revoked_at")) & (F.col("back_at") < F.col("expires_at"))
        ended = draft.read("revocations").join(back, open_at, "left").groupBy("email", "revoked_at").agg(F.least(F.min("expires_at"), F.min("back_at")).alias("expires_at"))
        windows = ended.unionByName(windows)
    draft.replace("revocations", windows)


def publish_reports(draft: Draft) -> None:
    """The owner's two reports over the new tables, as JSON documents; the product statistics as a table, too."""
    categories, bridge, products, lines, orders = (draft.read(t) for t in ("shop_categories", "product_categories", "shop_products", "order_lines", "shop_orders"))
    statistics = draft.replace("product_statistics", product_statistics(products, lines, orders, keep_unknown=True))
    draft.write_document("product_report", product_report_document(statistics))
    ranked = rank_categories(category_totals_full(categories, bridge, products, lines, orders), fold_case=False)
    draft.write_document("category_report", category_report_document(ranked))


def refresh_shop(versions: TableVersions, stored: dict[str, DataFrame], feeds: dict[str, DataFrame]) -> None:
    """Bring the tables of ``versions`` up to date and publish them together.

    ``stored`` (tables named in ``STORED``) is read only while there is no
    version yet.  ``feeds`` (``FEEDS``) are the whole logs received so far.
    Order requests see the stored products and those uploaded by their time.
    """
    work_root(versions.spark)
    draft = versions.draft()
    wide = {"shop_products": {"price": F.col("price").cast("decimal(38,6)"), "added_at": F.lit(None).cast("timestamp")}, "shop_orders": {"price": F.col("price").cast("decimal(38,6)")}}
    start = {t: draft.read(t) if t in draft.tables else stored[t].withColumns(wide.get(t, {})) for t in STORED}
    for table in ("shop_products", "shop_categories", "product_categories", "order_lines"):
        if table not in draft.tables:
            draft.append(table, start[table])
    refresh_catalog(draft, feeds["catalog_uploads"])
    refresh_orders(draft, start["shop_orders"], feeds["order_requests"], feeds["order_events"])
    refresh_accounts(draft, start["users"], feeds["auth_requests"])
    publish_reports(draft)
    draft.publish()


def refresh_from(spark: SparkSession, tables_dir: str, out_dir: str) -> TableVersions:
    versions = TableVersions(spark, out_dir)
    stored, feeds = (dict(zip(names, read_tables(spark, tables_dir, *names), strict=True)) for names in (STORED, FEEDS))
    refresh_shop(versions, stored, feeds)
    return versions


def shop_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units sold and waiting per product name after everything received has been applied to the stored tables."""
    return product_report(refresh_from(spark, tables_dir, new_folder(spark, "shop_refresh")).read("product_statistics"))


def main(argv: list[str]) -> int:
    if len(argv) != 2:
        print(__doc__, file=sys.stderr)
        return 2
    print(refresh_from(SparkSession.builder.appName("emporium refresh").getOrCreate(), *argv).document("product_report"))
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
