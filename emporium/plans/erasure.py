"""Removing the personal data of deleted account holders from everything stored, with all figures kept."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.plans.accounts import REGISTER_KINDS, account_timeline, new_users
from emporium.session import new_folder, work_root
from emporium.sources.tables import read_tables
from emporium.sources.versions import TableVersions

#: Tables with a customer's email, and the further columns that tell who the person is.
PERSONAL = {"shop_orders": (), "order_requests": (), "auth_requests": ("forename", "surname", "credential_digest"), "access_log": (), "marketplace_sales": ()}


def erase_deleted(versions: TableVersions, users: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Publish ``users`` without deleted accounts and the ``PERSONAL`` tables with pseudonyms; return what changed.

    A person is erased if an accepted deletion removed the account and none exists after all of ``auth_requests``.
    Emails compare ignoring letter case.  A pseudonym is a digest with a secret that only this run knows: it is the same
    in all tables, and nobody can work it out from an email afterwards.

    Returns table_name, rows_changed, persons, one row per table.
    """
    work_root(versions.spark)
    secret = F.lit(secrets.token_hex(32))
    changes = tables["auth_requests"].where(F.col("kind").isin("delete", *REGISTER_KINDS))
    timeline = account_timeline(users, changes).checkpoint()
    draft = versions.draft()
    left = draft.replace("users", new_users(users, timeline)).select(F.lower("email").alias("key"))
    deleted = timeline.where(F.col("accepted") & (F.col("step") == "D")).select("key").distinct()
    pseudonyms = deleted.join(left, "key", "left_anti").select(
        F.col("key").alias("person"), F.concat(F.lit("erased-"), F.sha2(F.concat(secret, "key"), 256)).alias("pseudonym")).checkpoint()
    report = []
    for name, identifying in PERSONAL.items():
        table = tables[name]
        found = table.join(pseudonyms, F.lower(table["email"]) == F.col("person"), "left")
        kept = {"email": F.coalesce("pseudonym", "email"), **{c: F.when(F.col("pseudonym").isNull(), F.col(c)) for c in identifying}}
        written = draft.replace(name, found.select([kept.get(c, F.col(c)).alias(c) for c in table.columns]))
        changed = written.join(pseudonyms.select(F.col("pseudonym").alias("email")), "email", "left_semi")
        report.append(changed.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows_changed"), F.countDistinct("email").alias("persons")))
    draft.replace("erasure_report", reduce(DataFrame.unionByName, report))
    draft.publish()
    return versions.read("erasure_report")


def deleted_customer_erasure(spark: SparkSession, tables_dir: str) -> DataFrame:
    users, *personal = read_tables(spark, tables_dir, "users", *PERSONAL)
    return erase_deleted(TableVersions(spark, new_folder(spark, "erasure")), users, dict(zip(PERSONAL, personal, strict=True)))
