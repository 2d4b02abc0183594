"""Sinks: the one-document JSON reports and append-only table writes.

A report is written to a new version folder ``<out>/v=<millis>-<id>/`` and is
current once Spark has written its ``_SUCCESS`` marker; a failed run leaves an
unmarked folder that readers skip, so the previous report stays in place.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporium.session import list_names, path_exists


# the unknown-product group and the NULL category name are reported as null
KEEP_NULLS = {"ignoreNullFields": "false"}


def product_report_document(stats: DataFrame) -> DataFrame:
    """One row, one column ``value``: {"statistics": [{name, sold, waiting}, ...]} by name."""
    items = F.sort_array(F.collect_list(F.struct("name", "sold", "waiting")))
    return stats.agg(F.to_json(F.struct(items.alias("statistics")), KEEP_NULLS).alias("value"))


def category_report_document(ranked: DataFrame) -> DataFrame:
    """One row: {"statistics": [category names in rank order]}."""
    names = F.transform(F.sort_array(F.collect_list(F.struct("rank", "name"))), lambda x: x["name"])
    return ranked.agg(F.to_json(F.struct(names.alias("statistics")), KEEP_NULLS).alias("value"))


def write_json_report(document: DataFrame, out_dir: str) -> str:
    """Write a one-row ``value`` document to a new version folder; return it."""
    path = f"{out_dir.rstrip('/')}/v={int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    document.coalesce(1).write.text(path)
    return path


def latest_report(spark: SparkSession, out_dir: str) -> str | None:
    """Text of the newest successfully written report, or None."""
    done = [v for v in list_names(spark, out_dir) if path_exists(spark, f"{out_dir}/{v}/_SUCCESS")]
    if not done:
        return None
    return spark.read.text(f"{out_dir}/{done[-1]}").first()[0]


def sink_append(rows: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append rows to a Parquet table (new files only; nothing is rewritten)."""
    w = rows.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
